"""Operating patterns: when batteries charge and discharge, which reserves they sell, and who operates alike."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake import config
from wattlake.operators.dedup import portions

# What each number of a battery's profile stands for: clock hours, then reserve services.
PATTERNS = (*(f"hour {h:02d}" for h in range(24)), *config.DAM_SERVICES)


def operating_features(breakdown: DataFrame, priced: DataFrame, as_rev: DataFrame) -> DataFrame:
    """``resource_name`` and ``features`` of every battery with known power: one number per entry of ``PATTERNS``.

    For an hour it is the mean dispatch in that clock hour, for a service the mean award over all hours of the
    ledger's days, both as a share of the battery's power. What a battery never did is 0.
    """
    hour = F.hour("sced_timestamp")
    dispatch = priced.groupBy("resource_name").agg(
        F.array(*[F.avg(F.when(hour == h, F.col("base_point"))) for h in range(24)]).alias("by_hour"))
    awards = as_rev.groupBy("resource_name").agg(
        F.array(*[F.sum(F.when(F.col("service") == s, F.col("award_mwh"))) for s in config.DAM_SERVICES]).alias("by_service"))

    def shares(values: str, size: int, whole: Column) -> Column:
        none = F.array_repeat(F.lit(0.0), size)
        return F.coalesce(F.transform(values, lambda x: F.coalesce(x / whole, F.lit(0.0))), none)

    power = F.col("capacity_mw")
    return (breakdown.where(power > 0).join(dispatch, "resource_name", "left").join(awards, "resource_name", "left")
            .select("resource_name", F.concat(shares("by_hour", 24, power),
                                              shares("by_service", len(config.DAM_SERVICES), power * 24 * F.col("days"))).alias("features")))


def operating_profile(features: DataFrame) -> DataFrame:
    """The features as one row per battery and pattern, named."""
    named = F.array(*map(F.lit, PATTERNS))
    return features.select("resource_name", F.posexplode("features").alias("at", "share_of_power")).select(
        "resource_name", F.get(named, F.col("at")).alias("pattern"), "share_of_power")


def similar_rows(rows: DataFrame, k: int = 4, tries: int = 12) -> DataFrame:
    """Adds ``cluster`` (from 0) and ``distance`` to the mean of the cluster, by k-means on the array ``features``.

    Rows with equal features share a cluster. With no more than ``k`` distinct features each has its own. Otherwise
    the tightest of ``tries`` runs from different starts counts, and no cluster is empty.
    """
    distinct = rows.groupBy("features").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    if len(distinct.limit(k + 1).collect()) <= k:
        placed = distinct.withColumn("cluster", F.row_number().over(Window.orderBy("features")) - 1)
    else:
        # Every pass of k-means runs a task for each partition, so there are no more than the rows need.
        points = distinct.withColumn("point", array_to_vector("features")).repartition(portions(rows)).persist()

        def run(seed: int):
            model = KMeans(k=k, featuresCol="point", predictionCol="cluster", weightCol="weight", maxIter=200, tol=0.0,
                           seed=seed).fit(points)
            filled = sum(size > 0 for size in model.summary.clusterSizes)
            return -filled, model.summary.trainingCost, seed, model

        best = min((run(seed) for seed in range(tries)), key=lambda found: found[:3])[-1]
        placed = best.transform(points).drop("point")
        points.unpersist()
    assigned = rows.join(placed.select("features", "cluster"), "features")
    means = (assigned.select("cluster", F.posexplode("features").alias("at", "x")).groupBy("cluster", "at").agg(F.avg("x").alias("x"))
             .groupBy("cluster").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "x"))), lambda p: p["x"]).alias("mean")))
    apart = F.aggregate(F.zip_with("features", "mean", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x)
    return assigned.join(means, "cluster").select(*rows.columns, "cluster", F.sqrt(apart).alias("distance"))


def fleet_by_point(batteries: DataFrame, by_point: DataFrame, rt_clean: DataFrame) -> DataFrame:
    """Settlement points that batteries share: who is there, with how much power, and how far real-time prices swing."""
    power = batteries.groupBy("settlement_point").agg(F.count(F.lit(1)).alias("n_resources"), F.sum("mw").alias("capacity_mw"))
    prices = rt_clean.groupBy("settlement_point").agg(
        F.avg("price").alias("mean_price"), F.min("price").alias("lowest_price"), F.max("price").alias("highest_price"))
    return (by_point.join(power, "settlement_point").join(prices, "settlement_point", "left")
            .select("settlement_point", F.array_join("resources", ", ").alias("resources"), "n_resources", "capacity_mw",
                    "mean_price", "lowest_price", "highest_price"))
