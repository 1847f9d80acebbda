"""Mixing sources to target weights by exact word budgets.

Each source gets a share of the mixture by weight, but at most ``max_epochs`` times its
own size. Its documents are put in an order of hash-random keys and taken in that order
until the source's budget is spent, starting over if the budget exceeds the source.

A source may hold a third of all rows, so no task orders a whole source: the random keys
are cut into ranges, the words of each range are summed, and running sums over the few
ranges tell every range where in its source's order it begins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.columns import private_name


def source_targets(sources: DataFrame, weights: Sequence[float], total_share: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to rows of ``source`` and its ``source_size``, one row per source.

    Sources in order of code point, null last, take ``weights`` in turn. Together they get
    ``total_share`` times all words. A source that would exceed ``max_epochs`` times its
    size stops there and the excess goes to the others by weight, until none exceeds: so
    with sources in order of limit over weight, the first ones stop at their limits and the
    rest share what is left. A source of size 0 gets 0.
    """
    name = F.col("source").cast("string").cast("binary")
    number = F.row_number().over(Window.orderBy(name.isNull(), name)) - 1
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(number, F.lit(len(weights))))
    rows = sources.withColumn("_weight", weight).withColumn("_limit", max_epochs * F.col("source_size"))
    saturation = F.col("_limit") / F.col("_weight")
    filling = Window.orderBy(saturation, name.isNull(), name)
    everything = Window.partitionBy()
    spent = F.coalesce(F.sum("_limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("_level", (total_share * F.sum("source_size").over(everything) - spent) / weight_left)
    # What a unit of weight gets from the first source on that stays within its limit.
    level = F.min(F.when(F.col("_level") <= saturation, F.struct(saturation.alias("at"), "_level"))).over(everything)
    rows = rows.withColumn("target", F.least(F.coalesce(level["_level"] * F.col("_weight"), F.col("_limit")), F.col("_limit")))
    return rows.drop("_weight", "_limit", "_level")


def mix_sources(docs: DataFrame, row_id: str, source: str, size: str, weights: Sequence[float],
                total_share: float = 1.0, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``taken`` to every row of ``docs``.

    ``size`` names a column of non-negative whole numbers (null counts as 0). ``taken`` is
    how much of the row the mixture takes, repeats counted: whole epochs, plus the row's
    overlap with what is left of the budget. A source's ``taken`` adds up to its target,
    rounded to a whole number. The order depends on ``seed``, the row's id and its size only,
    so reruns agree; equal rows are interchangeable. Null is a source of its own. Input columns
    named like an output are replaced. ``docs`` is read more than once: store it first if its
    columns are costly.
    """
    docs = docs.drop("source_size", "target", "taken").withColumn(
        size, F.coalesce(F.col(size).cast("long"), F.lit(0).cast("long")))
    # About as many ranges as a range has rows, so neither outgrows a task: the top bits of a key number its range.
    bits = max(1, docs.count().bit_length() // 2)
    group, span, key, start = (private_name(n) for n in ("source", "range", "key", "start"))
    # A null source must meet itself in the joins below.
    docs = docs.withColumns({group: F.struct(F.col(source).isNull(), F.coalesce(F.col(source).cast("string"), F.lit(""))),
                             key: F.xxhash64(F.lit(seed), F.col(row_id), F.col(size))})
    docs = docs.withColumn(span, F.shiftrightunsigned(F.col(key), 64 - bits))
    sums = docs.groupBy(group, span).agg(F.first(source).alias("source"), F.sum(size).alias("span_size"))
    sources = sums.groupBy(group).agg(F.first("source").alias("source"), F.sum("span_size").alias("source_size"))
    targets = source_targets(sources, weights, total_share, max_epochs).drop("source")
    running = F.sum("span_size").over(Window.partitionBy(group).orderBy(span))
    starts = sums.select(group, span, (running - F.col("span_size")).alias(start)).join(targets, group)
    placed = docs.join(starts, [group, span])
    within = Window.partitionBy(group, span).orderBy(key, row_id, size).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = F.col(start) + F.sum(size).over(within) - F.col(size)
    taken = taken_size(F.col(size), before, F.col("source_size"), F.col("target"))
    return placed.withColumn("taken", taken).drop(group, span, key, start)


def taken_size(size: Column, before: Column, source_size: Column, target: Column) -> Column:
    """Words taken of a row with ``before`` words ahead of it in its source's order."""
    budget = F.round(target).cast("long")
    epochs = F.when(source_size > 0, F.floor(budget / source_size)).otherwise(0)
    rest = budget - epochs * source_size
    return (epochs * size + F.least(size, F.greatest(rest - before, F.lit(0)))).cast("long")
