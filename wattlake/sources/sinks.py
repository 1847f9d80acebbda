"""Table sinks: partitioned Parquet, headered CSV, Arrow IPC and JSON Lines."""

import itertools
import logging
import uuid
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Row limit above which the CSV copy of a table is skipped.
CSV_MAX_ROWS = 10_000_000


def write_partitioned(df: DataFrame, path: str, partition_cols=("year",), sort_cols=(), in_order: bool = False) -> None:
    """Write Parquet partitioned by ``partition_cols``, replacing only the partitions present.

    The rows of a partition are brought together first, in portions of a size that suits a file, so the number of files follows
    the data and not the number of tasks. With ``sort_cols`` they are brought into ranges and sorted, so that files hold them in that order. Rows that are ``in_order`` already (in ranges that begin with
    ``partition_cols``, as from ``latest_in_order``) are written as they come.
    """
    keys = [*partition_cols, *sort_cols]
    if in_order:
        out = df
    elif sort_cols:
        out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    else:
        out = df.hint("rebalance", *[F.col(c) for c in keys])
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path))


def export_csv(df: DataFrame, path: str, max_rows: int | None = CSV_MAX_ROWS) -> bool:
    """Headered CSV copy of a table; skipped with a warning above ``max_rows`` rows (None: never)."""
    n = 0 if max_rows is None else df.count()
    if max_rows is not None and n > max_rows:
        log.warning("CSV export of %s skipped: %d rows is above the limit of %d", path, n, max_rows)
        return False
    df.write.mode("overwrite").option("header", True).csv(path)
    return True


def filesystem(path: str):
    """The ``pyarrow`` file system and plain path of a folder URI (local, ``file:``, HDFS, S3, ...)."""
    u = urlparse(path)
    if u.scheme in ("", "file"):
        return pafs.LocalFileSystem(), u.path if u.scheme else path
    return pafs.FileSystem.from_uri(path)


def _arrow_writer(folder: str):
    def run(batches):
        fs, root = filesystem(folder)
        name, rows = f"part-{uuid.uuid4().hex}.arrow", 0
        first = next((batch for batch in batches if batch.num_rows), None)
        if first is None:
            return
        with fs.open_output_stream(f"{root}/{name}") as sink, pa.ipc.new_file(sink, first.schema) as writer:
            for batch in itertools.chain([first], batches):
                writer.write_batch(batch)
                rows += batch.num_rows
        # A task that is tried again writes another file; only the files told here belong to the table.
        yield pa.record_batch([pa.array([name]), pa.array([rows], type=pa.int64())], names=["file", "rows"])
    return run


def export_arrow(df: DataFrame, path: str) -> list:
    """Arrow IPC copy of a table in place of what ``path`` holds, one file per task; returns ``(file, rows)`` per file.

    Each task streams its rows into a file of its own in a folder beside ``path``. When all are written, Spark replaces the contents of ``path``
    by the list of files, and they are moved in. If a task fails for good, ``path`` stays as it was and
    the unfinished files are removed. ``path`` must be a folder every executor can write to.
    """
    staging = f"{path.rstrip('/')}-{uuid.uuid4().hex}"
    fs, unfinished = filesystem(staging)
    _, root = filesystem(path.rstrip("/"))
    fs.create_dir(unfinished, recursive=True)
    try:
        written = df.mapInArrow(_arrow_writer(staging), "file string, rows long").collect()
        names = [f"part-{i:05d}.arrow" for i in range(len(written))]
        listed = [(name, row["rows"]) for name, row in zip(names, written)]
        df.sparkSession.createDataFrame(listed, "file string, rows long").coalesce(1).write.mode("overwrite").json(path)
        for name, row in zip(names, written):
            fs.move(f"{unfinished}/{row['file']}", f"{root}/{name}")
    finally:
        fs.delete_dir(unfinished)
    return [(f"{root}/{name}", rows) for name, rows in listed]


def export_json(df: DataFrame, path: str) -> None:
    """JSON Lines copy of a table; nested structs and arrays are kept as nested JSON."""
    df.write.mode("overwrite").json(path)
