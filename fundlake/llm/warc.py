"""WARC archives: writing captures, reading records back, and joining them to one row per capture.

Each capture becomes three records: a response (or, where an equal payload is stored already, a
revisit that refers to it), the request and metadata.  The latter two name the first through
``WARC-Concurrent-To``, and the assembly joins them on it.  A record is text in UTF-8 and ends with an
empty line, so Spark's text writer stores archives on any file system with its usual guarantees.

Edge cases: a null payload is empty; a record without its response forms a capture with a null
response; of repeated records with one id, one counts; a damaged record ends its file's records with
an error that names the file.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
RECORD_SCHEMA = ("record_id string, type string, concurrent_to string, refers_to string, uri string, date string, "
                 "payload_bytes long, payload_digest string, payload binary")


def _record(kind: Column | str, record_id: Column, headers: dict[str, Column], block: Column) -> Column:
    """One record; headers with a null value are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    head = [F.lit("WARC/1.0" + END)]
    for name, value in {"WARC-Type": kind, "WARC-Record-ID": record_id, **headers,
                        "Content-Length": F.octet_length(block).cast("string")}.items():
        head.append(F.coalesce(F.concat(F.lit(name + ": "), value, F.lit(END)), F.lit("")))
    # The text writer adds the last line feed.
    return F.concat(*head, F.lit(END), block, F.lit(END + "\r"))


def write_archives(captures: DataFrame, path: str, *, id_col: str, uri_col: str, payload_col: str,
                   date: str = "1970-01-01T00:00:00Z", shared_from: int = 100, records_per_file: int = 30_000) -> None:
    """Write a compressed archive of all captures.

    Of captures with equal payloads of at least ``shared_from`` bytes, the one with the smallest id is
    the response and the others revisit it.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = captures.select(F.col(id_col).alias("id"), F.regexp_replace(uri_col, r"[\x00-\x20\x7F]", "").alias("uri"),
                           payload.alias("payload"), F.sha2(payload.cast("binary"), 256).alias("digest"),
                           F.octet_length(payload).cast("long").alias("size"))
    first = (rows.where(F.col("size") >= shared_from).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("digest", "first"))
    rows = rows.join(first, "digest", "left").withColumn("revisit", F.coalesce(F.col("first") != F.col("id"), F.lit(False)))

    def name(part: str, of: str = "id") -> Column:
        return F.concat(F.lit("<urn:capture:"), F.col(of).cast("string"), F.lit(f":{part}>"))

    common = {"WARC-Date": F.lit(date), "WARC-Target-URI": F.col("uri")}
    beside = {**common, "WARC-Concurrent-To": name("response")}
    http = F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}")
    response = _record(F.when(F.col("revisit"), "revisit").otherwise("response"), name("response"), {
        **common, "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Refers-To": F.when(F.col("revisit"), name("response", "first")),
        "Content-Type": F.lit("application/http; msgtype=response")},
        F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("payload"))))
    target = F.coalesce(F.regexp_replace("uri", r"^[^:/?#]+://[^/?#]*", ""), F.lit(""))
    request = _record("request", name("request"), {**beside, "Content-Type": F.lit("application/http; msgtype=request")},
                      F.concat(F.lit("GET "), F.when(target.startswith("/"), target).otherwise(F.concat(F.lit("/"), target)),
                               F.lit(f" HTTP/1.1{END}{END}")))
    metadata = _record("metadata", name("metadata"), {**beside, "Content-Type": F.lit("application/warc-fields")},
                       F.concat(F.lit("payload-bytes: "), F.col("size").cast("string"), F.lit(END)))
    (rows.select(F.explode(F.array(response, request, metadata)))
     .write.option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an uncompressed stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            headers[key.strip().lower()] = value.strip()
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        yield headers, block


def read_records(spark: SparkSession, path: str, *, with_payload: bool = True) -> DataFrame:
    """All records of the archives at ``path``, with size and SHA-256 digest of each payload.

    A revisit has the digest that its header states and no payload.  For requests and metadata the
    payload is the record's block.  Without ``with_payload`` that column is null.
    """
    def read(batches):
        names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                raw = pa.BufferReader(content.as_buffer())
                stream = gzip.GzipFile(fileobj=raw) if raw.read(2) == b"\x1f\x8b" else raw
                raw.seek(0)
                rows, size = [], 0
                try:
                    for headers, block in parse_records(io.BufferedReader(stream)):
                        kind = headers.get("warc-type")
                        if "msgtype=response" in headers.get("content-type", ""):
                            block = block.partition(b"\r\n\r\n")[2]
                        stated = headers.get("warc-payload-digest", "").removeprefix("sha256:")
                        revisit = kind == "revisit"
                        rows.append((headers.get("warc-record-id"), kind, headers.get("warc-concurrent-to"),
                                     headers.get("warc-refers-to"), headers.get("warc-target-uri"), headers.get("warc-date"),
                                     None if revisit else len(block), stated if revisit else hashlib.sha256(block).hexdigest(),
                                     block if kind != "response" or with_payload else None))
                        size += len(block) if with_payload else 200
                        if size > 8 << 20:
                            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                            rows, size = [], 0
                except (ValueError, EOFError) as error:
                    raise ValueError(f"{file}: {error}") from error
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    types = [pa.string()] * 6 + [pa.int64(), pa.string(), pa.binary()]
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, RECORD_SCHEMA)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``record_id`` and the structs ``response``, ``request`` and ``metadata``.

    Requests and metadata belong to the record that they are concurrent to.  If there are several of a
    kind, the one with the smallest record id counts.
    """
    whole = F.struct(*records.columns)
    beside = (records.where("type in ('request', 'metadata')").groupBy(F.col("concurrent_to").alias("record_id"))
              .agg(*[F.min(F.when(F.col("type") == kind, whole)).alias(kind) for kind in ("request", "metadata")]))
    main = (records.where("type in ('response', 'revisit')").select("record_id", whole.alias("response"))
            .dropDuplicates(["record_id"]))
    return main.join(beside, "record_id", "full_outer")
