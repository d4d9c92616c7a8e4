"""Structured Streaming versions of the ingest, bronze, quality and silver stages.

Each stream reads Parquet files with a fixed schema and merges every micro-batch into a
ticker-partitioned layer with ``foreachBatch``. The merges are idempotent per batch - a batch
replayed after a failure produces the same layer - so with the checkpointed source offsets a
restart neither loses nor repeats input. Nothing is dropped for lateness: there is no watermark,
and late rows are merged by their content, not by their arrival time.
"""
