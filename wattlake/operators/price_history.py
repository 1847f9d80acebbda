"""One continuous price history from yearly archives and the daily reports that follow them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.operators.dedup import latest_by_key

KEY = ["market", "settlement_point", "interval_start", "dst_flag"]


def hub_price_history(archived: DataFrame, da_clean: DataFrame, rt_clean: DataFrame) -> DataFrame:
    """Archived and reported price of every interval of the archived points, in both markets.

    Of an interval found in several archives, the one with the greatest name counts. ``price`` is the archived price, or the
    reported one where there is none.
    """
    old = latest_by_key(archived, KEY, ["archive", "price"], keep=["price"]).withColumnRenamed("price", "archived_price")
    points = archived.select("market", "settlement_point").distinct()
    daily = da_clean.select(F.lit("DayAhead").alias("market"), "settlement_point", F.col("hour_start").alias("interval_start"),
                            "dst_flag", F.col("price").alias("reported_price")).unionByName(
        rt_clean.select(F.lit("RealTime15Min").alias("market"), "settlement_point", "interval_start", "dst_flag",
                        F.col("price").alias("reported_price")))
    both = old.join(daily.join(points, ["market", "settlement_point"], "left_semi"), KEY, "full")
    return both.select(*KEY, "archived_price", "reported_price", F.coalesce("archived_price", "reported_price").alias("price"),
                       F.year("interval_start").alias("year"))
