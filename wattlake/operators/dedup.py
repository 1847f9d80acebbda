"""Keyed deduplication: the latest publication of a business key wins.

A republished report replaces the earlier value of the same key. Rather than a
window ``row_number()`` (which shuffles every row), the winner is picked with
``max_by``: Spark combines the copies within each task before the shuffle, so a
heavily republished key costs one partial row per task. As rows hold text, this is a sort-based aggregation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Rows that a task can sort or group in a few hundred MB.
TASK_ROWS = 250_000


def portions(*tables: DataFrame) -> int:
    """How many partitions keep the rows of stored ``tables`` to ``TASK_ROWS`` in each.

    Spark sizes partitions by their compressed bytes, and reports take up to fifty times that in memory, so a task
    would need several GB. Parquet files know their number of rows, so none is read for this.
    """
    return 1 + sum(table.count() for table in tables) // TASK_ROWS


def latest_by_key(df: DataFrame, keys, priority, keep=None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``priority`` wins.

    ``priority`` is a list of columns or expressions compared left to right; add a
    final unique column to make ties deterministic. ``keep`` lists the columns to
    return besides the keys (default: all others).
    """
    keys = list(keys)
    keep = [c for c in (keep or df.columns) if c not in keys]
    order = F.struct(*[p.alias(f"_p{i}") if not isinstance(p, str) else F.col(p).alias(f"_p{i}")
                       for i, p in enumerate(priority)])
    payload = F.struct(*[F.col(c) for c in keep])
    out = df.groupBy(*keys).agg(F.max_by(payload, order).alias("_row"))
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in keep])


def latest_in_order(df: DataFrame, keys, priority, parts: int) -> DataFrame:
    """The same rows as :func:`latest_by_key`, in ranges of ``keys`` and sorted by them, for tables that are stored next.

    Rows are dealt into ``parts`` ranges (see :func:`portions`) and sorted once; that order serves the removal of earlier copies
    and the files written from it.
    """
    keys = list(keys)
    best = Window.partitionBy(*keys).orderBy(*[F.desc_nulls_last(p) for p in priority])
    ranged = df.repartitionByRange(parts, *keys)
    return ranged.withColumn("_place", F.row_number().over(best)).filter("_place = 1").drop("_place")


def union_drifted(frames) -> DataFrame:
    """UNION ALL of frames whose columns drift: matched by name, missing ones as nulls."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
