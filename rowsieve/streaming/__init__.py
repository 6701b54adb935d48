"""Streaming jobs. Each reads a Parquet table as a file stream and maintains a result table under ``output``.

A call processes all available input in micro-batches of ``files_per_batch`` files and returns the current result.
Calling again with the same ``output`` resumes from the checkpoint with exactly-once semantics, even after an
interruption. Duplicates and late rows are handled however late they arrive, so no watermark is used and all seen IDs
are kept in state. On a cluster, use Spark's RocksDB state store.
"""
