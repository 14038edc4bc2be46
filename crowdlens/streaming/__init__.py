"""Streaming jobs that incrementally update tables from incoming Parquet files.

Each job reads its input directory as a file stream and upserts every micro-batch into a table. The tables hold
all state, so no watermark is needed and late rows are never dropped. Merges use only min, max and distinct,
so the result does not depend on arrival order, batch boundaries or restarts.
"""
