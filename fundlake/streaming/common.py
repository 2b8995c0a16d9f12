"""Stream sources and the keyed update log shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlake.schemas import raw_schema


def read_feed_stream(spark: SparkSession, landing_dir: str, name: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of feed ``name`` as they land in ``landing_dir``.

    The feed's declared raw schema is used, so nothing is inferred from the
    first files.  ``file_glob`` selects the feed's files when the folder holds
    other feeds too.
    """
    reader = spark.readStream.schema(raw_schema(name))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_file_sink(df: DataFrame, path: str, checkpoint: str, name: str | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Append a stream to Parquet files at ``path`` with exactly-once commits."""
    writer = (df.writeStream.format("parquet").outputMode("append").option("path", path)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_update_log(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the latest rows of an updating aggregate in a keyed update log at ``path``.

    Each micro-batch's changed rows are written to ``path/batch=<id>`` with
    overwrite, so replaying a batch after a failure rewrites the same folder.
    ``read_update_log`` resolves the current value of every key.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    writer = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_update_log(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Current rows of a keyed update log: for each key, the row of the latest batch."""
    log = spark.read.parquet(path)
    latest = F.max(F.struct(F.col("batch"), *[F.col(v) for v in values]))
    return log.groupBy(*keys).agg(latest.alias("_l")).select(*keys, *[F.col(f"_l.{v}").alias(v) for v in values])


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for every query to finish (an available-now trigger stops after the backlog)."""
    for q in queries:
        q.awaitTermination()
