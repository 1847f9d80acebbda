"""Exactly-once merging of micro-batches into a partitioned Parquet table.

A micro-batch may be replayed after a failure: the stream commits a batch to its
checkpoint only after ``foreachBatch`` returns. Every batch therefore leaves two
durable traces in a work folder beside the table:

* ``pending/batch=<id>`` - the new contents of every table partition the batch
  touches, written completely before the table is changed;
* ``done/batch=<id>`` - a marker written after the table change.

A replayed batch with a marker is skipped; one with a complete pending copy
applies that copy again (overwriting the same partitions is idempotent) instead
of merging the table with itself twice. Only the partitions a batch touches are
read and rewritten, so a batch costs its own size plus the size of those
partitions, not the size of the table.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wattlake.sources.files import path_exists
from wattlake.sources.files import remove as _remove
from wattlake.sources.files import touch as _touch
from wattlake.sources.sinks import write_partitioned


# How much of the posted files one batch takes on.
BATCH_BYTES = 1 << 30


def batch_limit(max_files: int | None = None) -> dict[str, int]:
    """Reader options for the size of a batch of posted files: ``BATCH_BYTES``, or ``max_files`` files if given.

    A batch rewrites the partitions it touches. Limited by bytes, the number of batches follows the
    amount of data; many small files then don't rewrite the same partitions again and again.
    """
    return {"maxBytesPerTrigger": BATCH_BYTES} if max_files is None else {"maxFilesPerTrigger": max_files}


def merge_posted(files: DataFrame, merge, state: str) -> int:
    """Calls ``merge(batch, number)`` for what was posted to a file stream since the last run; returns how many batches that took.

    Spark lists the files of a batch with a task for each; when files are many and small, that takes longer than
    reading them. Here they are listed by a few tasks per core.
    """
    spark, listing = files.sparkSession, "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    batches = []

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge(batch, batch_id)
        batches.append(batch_id)

    before = spark.conf.get(listing)
    spark.conf.set(listing, 4 * spark.sparkContext.defaultParallelism)
    try:
        query = (files.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{state}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(listing, before)
    return len(batches)


def is_complete(spark: SparkSession, path: str) -> bool:
    """A Parquet folder whose writing job committed (it holds ``_SUCCESS``)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def read_table(spark: SparkSession, path: str):
    """The table at ``path``, or ``None`` while it holds no data file yet."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        # Only empty batches were written so far: the folder exists but has no data files.
        return None


def touched(current: DataFrame, batch: DataFrame, partition_cols) -> DataFrame:
    """The rows of ``current`` in the partitions that ``batch`` has rows for.

    The partition values of a micro-batch are few (a batch spans a few days), so
    they are collected and become a partition filter: only those folders are read.
    """
    cols = list(partition_cols)
    values = [tuple(r) for r in batch.select(*cols).distinct().collect()]
    if not values:
        return current.limit(0)
    from pyspark.sql import functions as F

    cond = None
    for v in values:
        term = None
        for c, x in zip(cols, v):
            t = F.col(c).isNull() if x is None else (F.col(c) == F.lit(x))
            term = t if term is None else term & t
        cond = term if cond is None else cond | term
    return current.filter(cond)


class BatchMerger:
    """Applies micro-batches to the table at ``table`` with the markers kept in ``work``.

    ``partition_cols`` are the table's partition columns; a batch's new rows for
    the partitions it touches come from ``build(batch_df, current)``, where
    ``current`` is the table (``None`` before the first batch) and the result
    holds the complete new contents of each touched partition. With
    ``append=True`` the result is instead appended; rows whose ``key_cols`` are
    already in the table's touched partitions are left out, so an append that
    is applied again after a failure adds nothing.
    """

    def __init__(self, spark: SparkSession, table: str, work: str, partition_cols, build, append: bool = False,
                 key_cols=()):
        self.spark = spark
        self.table = table.rstrip("/")
        self.work = work.rstrip("/")
        self.partition_cols = list(partition_cols)
        self.build = build
        self.append = append
        self.key_cols = list(key_cols)

    def done_marker(self, batch_id: int) -> str:
        return f"{self.work}/done/batch={batch_id}"

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.spark
        if path_exists(spark, self.done_marker(batch_id)):
            return
        pending = f"{self.work}/pending/batch={batch_id}"
        made_here = False
        if not is_complete(spark, pending):
            rows = batch_df.persist()  # read for its partitions first, then merged
            self.build(rows, read_table(spark, self.table)).write.mode("overwrite").parquet(pending)
            rows.unpersist()
            made_here = True
        staged = spark.read.parquet(pending)
        if self.append:
            current = read_table(spark, self.table)
            if current is not None:
                staged = staged.join(touched(current, staged, self.partition_cols).select(*self.key_cols),
                                     self.key_cols, "left_anti")
            staged.write.partitionBy(*self.partition_cols).mode("append").parquet(self.table)
        else:
            write_partitioned(staged, self.table, self.partition_cols)
        _touch(spark, self.done_marker(batch_id))
        if made_here:
            _remove(spark, pending)
