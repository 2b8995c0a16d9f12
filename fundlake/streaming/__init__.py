"""Structured Streaming versions of the incremental jobs.

Every query keeps its progress in a checkpoint folder; sinks are either the
exactly-once file sink or a keyed update log written per micro-batch with
overwrite (so a replayed batch rewrites the same files).  A stopped query
restarted on the same checkpoint neither loses nor repeats rows.
"""
