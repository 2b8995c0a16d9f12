"""fundlake: a Spark-native analytics warehouse for mutual-fund data.

The package turns raw scheme, NAV, transaction, holdings and industry feeds into
a cleaned star schema and answers reports on prices, flows, costs, holdings and
performance with DataFrame operations that Catalyst plans and executors run.

Layout:

* ``functions``  column expressions (coercion, labels, flags, exact sums)
* ``sources``    readers and writers (raw tables, CSV, JSON payloads, tables)
* ``operators``  reusable table operators (dedup, fill, returns, as-of join, top-k)
* ``plans``      the cleaning pipelines, reports and analytics built from them
* ``streaming``  Structured Streaming versions of the incremental jobs
* ``jobs``       one ``(spark, source_dir)`` entry point per report or job
"""

__version__ = "0.1.0"
