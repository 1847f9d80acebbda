"""Incremental ingest with Structured Streaming.

Each ingest reads a landing folder as a file stream (``trigger(availableNow=True)``
processes what has arrived, in bounded micro-batches, and stops) and merges
every micro-batch into a partitioned Parquet table with ``foreachBatch``. The
stream's checkpoint records which files were processed; :mod:`.merge` makes
each batch's table change exactly-once across stops and restarts.
"""
