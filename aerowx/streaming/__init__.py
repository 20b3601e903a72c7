"""Structured Streaming jobs: continuous ingest, live aggregates, panel refresh.

Ingest is stateless and written with ``foreachBatch``; every micro-batch's
output goes to partitions keyed by its batch id with dynamic partition
overwrite, so a batch replayed after a failure rewrites the same files
instead of adding rows twice.  No watermark is used anywhere: late readings
and replayed capture hours are stored and counted, never dropped.
"""
