"""Fleet revenue indices: benchmark numbers for the battery market.

All indices start from the per-resource annualized breakdown (revenue per
MW-year), so every aggregate and sort here runs over one row per battery; the
trimmed means sort that per-resource list, whose size the registry bounds.
Duration, commissioning date and availability come from the unit registry or
are derived from the disclosures.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake import config
from wattlake.functions.columns import ratio
from wattlake.operators.reports import array_median, sorted_values, strategy


def _zero():
    return F.lit(0.0)


def _specs_by_resource(specs: DataFrame) -> DataFrame:
    """Unit registry rolled up per resource: largest duration, earliest commissioning date."""
    return specs.filter(F.col("resource_name").isNotNull()).groupBy(
        F.trim("resource_name").alias("resource_name")).agg(
        F.max(F.when(F.col("duration_hours") > 0, F.col("duration_hours"))).alias("duration_hours"),
        F.min("commissioning_date").alias("commissioning_date"))


def capacity_weighted_index(breakdown: DataFrame) -> DataFrame:
    """Sum of revenue per MW-year x MW over the fleet's MW; 0 with no batteries."""
    b = breakdown.filter(F.col("capacity_mw") > 0)
    g = b.agg(F.sum(F.col("revenue_per_mw_year") * F.col("capacity_mw")).alias("_num"),
              F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("capacity_mw"), _zero()).alias("total_mw"))
    return g.select(F.coalesce(ratio("_num", "total_mw"), _zero()).alias("index"), "n", "total_mw")


def duration_normalized_index(breakdown: DataFrame, specs: DataFrame, base_hours: float = 2.0) -> DataFrame:
    """Median of revenue per MW-year scaled by ``sqrt(base_hours / duration)``."""
    j = breakdown.join(_specs_by_resource(specs), "resource_name", "inner").filter(F.col("duration_hours") > 0)
    adj = (F.col("revenue_per_mw_year") * F.sqrt(F.lit(base_hours) / F.col("duration_hours"))).alias("a")
    v = j.select(adj).filter(F.col("a").isNotNull())
    return v.agg(F.median("a").alias("index"), F.count(F.lit(1)).alias("n"))


def _trimmed_mean(values: DataFrame, lo, hi) -> DataFrame:
    """Mean of sorted ``v[i]`` for ``lo(n) <= i < hi(n)``, with ``n`` the count before trimming."""
    s = sorted_values(values, "a")
    n = F.col("n")
    kept = F.slice(F.col("v"), (lo(n) + 1).cast("int"), F.greatest(F.lit(0), hi(n) - lo(n)).cast("int"))
    total = F.aggregate(kept, _zero(), lambda acc, x: acc + x)
    return s.select(F.try_divide(total, F.size(kept)).alias("index"), n.cast("bigint").alias("n"))


def vintage_adjusted_index(breakdown: DataFrame, specs: DataFrame, ledger: DataFrame,
                           credit_per_year: float = 0.05, trim: float = 0.1) -> DataFrame:
    """10% trimmed mean of revenue per MW-year credited ``5%`` per operating year.

    Operating years run from the commissioning date to the last ledger date.
    """
    last = ledger.agg(F.max("date").alias("d"))
    j = breakdown.join(_specs_by_resource(specs), "resource_name", "inner").filter(
        F.col("commissioning_date").isNotNull())
    years = F.greatest(F.lit(0), F.datediff(last.scalar(), F.col("commissioning_date"))) / F.lit(365.25)
    v = j.select((F.col("revenue_per_mw_year") * (F.lit(1.0) + F.lit(credit_per_year) * years)).alias("a")) \
        .filter(F.col("a").isNotNull())
    return _trimmed_mean(v, lambda n: F.floor(n * trim), lambda n: n - F.floor(n * trim))


def location_neutral_index(breakdown: DataFrame, points: DataFrame, rt_clean: DataFrame,
                           hub: str = config.MARKET_HUB) -> DataFrame:
    """Interquartile mean of revenue per MW-year divided by the node-to-hub mean price ratio."""
    means = rt_clean.filter(F.col("price").isNotNull()).groupBy("settlement_point").agg(F.avg("price").alias("m"))
    hub_mean = means.filter(F.col("settlement_point") == hub).agg(F.max("m"))
    j = breakdown.join(points.select("resource_name", "settlement_point"), "resource_name", "inner") \
        .join(means, "settlement_point", "inner")
    r = F.try_divide(F.col("m"), hub_mean.scalar())
    v = j.select(F.try_divide(F.col("revenue_per_mw_year"), r).alias("a"), r.alias("r")) \
        .filter((F.col("r") > 0) & F.col("a").isNotNull()).select("a")
    return _trimmed_mean(v, lambda n: F.floor(n / 4), lambda n: F.ceil(n * 3 / 4))


def risk_adjusted_index(breakdown: DataFrame, monthly: DataFrame) -> DataFrame:
    """MW-weighted revenue per MW-year discounted by ``1 + monthly sd / monthly mean``."""
    vol = monthly.groupBy("resource_name").agg(F.avg("total").alias("m"),
                                               F.coalesce(F.stddev_samp("total"), _zero()).alias("s"))
    j = breakdown.filter(F.col("capacity_mw") > 0).join(vol, "resource_name", "left")
    factor = F.when(F.coalesce(F.col("m"), _zero()) == 0, F.lit(1.0)).otherwise(F.lit(1.0) + F.try_divide("s", "m"))
    adj = F.try_divide(F.col("revenue_per_mw_year"), factor)
    g = j.agg(F.sum(adj * F.col("capacity_mw")).alias("_num"), F.sum("capacity_mw").alias("_mw"),
              F.count(F.lit(1)).alias("n"))
    return g.select(F.coalesce(ratio("_num", "_mw"), _zero()).alias("index"), "n")


# Weights of the composite index, by component.
COMPOSITE_WEIGHTS = {"capacity_weighted": 0.3, "duration_normalized": 0.2, "location_neutral": 0.2,
                     "vintage_adjusted": 0.15, "risk_adjusted": 0.15}


def composite_index(components: dict) -> DataFrame:
    """Weighted blend of the component indices (each a one-row frame with ``index``); null counts 0."""
    names = list(COMPOSITE_WEIGHTS)
    row = components[names[0]].select(F.col("index").alias(names[0]))
    for name in names[1:]:
        row = row.withColumn(name, components[name].select("index").scalar())
    composite = sum((F.coalesce(F.col(n), _zero()) * F.lit(w) for n, w in COMPOSITE_WEIGHTS.items()), _zero())
    return row.select(composite.alias("composite"), *names)


# Weight of each operating strategy's benchmark, and whether that is the upper quartile or the median.
STRATEGY_BENCHMARKS = {"energy": (0.4, "upper"), "ancillary": (0.3, "upper"), "balanced": (0.25, "median"), "conservative": (0.05, "median")}


def strategy_composite_index(breakdown: DataFrame, rt_revenue: DataFrame, cycle_hours: float = 2.0,
                             least_cycles: float = 0.5) -> DataFrame:
    """Benchmark of each operating strategy in revenue per MW-year, and their weighted blend, in one row.

    A battery that discharges fewer than ``least_cycles`` times its ``cycle_hours`` of energy a day is ``conservative``; others
    go by the energy share of their revenue. A strategy without batteries has a null benchmark that counts as 0.
    """
    discharged = rt_revenue.groupBy("resource_name").agg(F.sum("discharged_mwh").alias("mwh"))
    fleet = breakdown.filter(F.col("capacity_mw") > 0).join(discharged, "resource_name", "left")
    cycles = F.coalesce("mwh", _zero()) / (F.col("capacity_mw") * cycle_hours * F.col("days"))
    kinds = F.when(cycles < least_cycles, F.lit("conservative")).otherwise(strategy())
    # One list entry per battery: the registry bounds their size.
    lists = fleet.select(kinds.alias("kind"), "revenue_per_mw_year").agg(
        F.count(F.lit(1)).alias("n_resources"),
        *[F.sort_array(F.collect_list(F.when(F.col("kind") == k, F.col("revenue_per_mw_year")))).alias(k) for k in STRATEGY_BENCHMARKS])
    benchmarks = lists.select("n_resources", *[
        (F.get(F.col(k), F.floor(F.size(k) * 0.75).cast("int")) if at == "upper" else array_median(F.col(k))).alias(k)
        for k, (_, at) in STRATEGY_BENCHMARKS.items()])
    blend = sum((F.coalesce(k, _zero()) * weight for k, (weight, _) in STRATEGY_BENCHMARKS.items()), _zero())
    return benchmarks.select(blend.alias("index"), *STRATEGY_BENCHMARKS, "n_resources")


def availability(sced_clean: DataFrame, storage_type: str = config.STORAGE_TYPE) -> DataFrame:
    """Share of each battery's dispatch runs in which it was not reported out of service."""
    s = sced_clean.filter(F.col("resource_type") == storage_type)
    return s.groupBy(F.trim("resource_name").alias("resource_name")).agg(
        (F.count_if(F.coalesce(F.col("resource_status"), F.lit("")) != "OUT") / F.count(F.lit(1)))
        .alias("availability"))


def top100_index(breakdown: DataFrame, specs: DataFrame, annual: DataFrame, avail: DataFrame,
                 min_mw: float = 10.0, min_months: int = 6, min_availability: float = 0.8, n: int = 100,
                 base_hours: float = 2.0, exponent: float = 0.3) -> DataFrame:
    """Index of the ``n`` largest qualifying batteries, adjusted for their mean duration.

    Qualifying batteries have at least ``min_mw``, ``min_months`` active months and
    ``min_availability``. The index is the capacity-weighted revenue per MW-year
    times ``(base_hours / mean duration) ^ exponent``; a battery without a known
    duration counts as ``base_hours``. Rows: ``all`` and one per duration class.
    """
    months = annual.groupBy("resource_name").agg(F.sum("active_months").alias("months"))
    j = (breakdown.join(months, "resource_name", "left").join(avail, "resource_name", "left")
         .join(_specs_by_resource(specs), "resource_name", "left"))
    q = j.filter((F.col("capacity_mw") >= min_mw) & (F.coalesce("months", F.lit(0)) >= min_months)
                 & (F.coalesce("availability", _zero()) >= min_availability))
    w = Window.orderBy(F.desc("capacity_mw"), F.asc("resource_name"))
    top = q.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
    dur = F.coalesce("duration_hours", F.lit(base_hours))
    cls = F.when(dur <= 1, F.lit("<=1h")).when(dur <= 2, F.lit("1-2h")).otherwise(F.lit(">2h"))
    top = top.withColumn("group", cls).withColumn("_d", dur)
    base = top.withColumn("group", F.lit("all")).unionByName(top)
    g = base.groupBy("group").agg(
        ratio(F.sum(F.col("revenue_per_mw_year") * F.col("capacity_mw")), F.sum("capacity_mw")).alias("_cw"),
        F.avg("_d").alias("mean_duration_hours"), F.count(F.lit(1)).alias("n"),
        F.sum("capacity_mw").alias("total_mw"))
    idx = F.col("_cw") * F.pow(F.lit(base_hours) / F.col("mean_duration_hours"), F.lit(exponent))
    return g.select("group", idx.alias("index"), "n", "total_mw", "mean_duration_hours")


def top100_subindices(breakdown: DataFrame, specs: DataFrame, ledger: DataFrame, avail: DataFrame, min_mw: float = 10.0,
                      min_hours: float = 0.5, min_age_months: int = 6, min_availability: float = 0.8, n: int = 100,
                      base_hours: float = 2.0, exponent: float = 0.3) -> DataFrame:
    """Duration-adjusted indices of the ``n`` largest eligible batteries by duration, strategy and age.

    Age is the number of full calendar months from commissioning to the ledger's last day. The strategy is
    ``ARB`` or ``AS`` where energy or reserves bring over 70% of revenue, else ``HYB``.
    """
    last, since = F.col("_last"), F.col("commissioning_date")
    age = ((F.year(last) - F.year(since)) * 12 + F.month(last) - F.month(since)
           - F.when(F.dayofmonth(last) < F.dayofmonth(since), 1).otherwise(0))
    j = (breakdown.join(_specs_by_resource(specs), "resource_name").join(avail, "resource_name")
         .withColumn("_last", ledger.agg(F.max("date")).scalar()).withColumn("_age", age))
    q = j.filter((F.col("capacity_mw") >= min_mw) & (F.col("duration_hours") >= min_hours)
                 & (F.col("_age") >= min_age_months) & (F.col("availability") >= min_availability))
    top = q.orderBy(F.desc("capacity_mw"), F.asc("resource_name")).limit(n)
    hours, share = F.col("duration_hours"), lambda c: ratio(c, "total_annual")
    bands = {
        "duration": F.when(hours < 1.5, "ST").when(hours < 3, "MT").otherwise("LT"),
        "strategy": F.when(share("energy_annual") > 0.7, "ARB").when(share("ancillary_annual") > 0.7, "AS").otherwise("HYB"),
        "vintage": F.when(F.col("_age") < 12, "NEW").when(F.col("_age") < 36, "EST").otherwise("VET"),
    }
    rows = top.select("capacity_mw", "revenue_per_mw_year", "duration_hours", F.inline(F.array(*[
        F.struct(F.lit(c).alias("category"), b.alias("band")) for c, b in bands.items()])))
    weighted = ratio(F.sum(F.col("revenue_per_mw_year") * F.col("capacity_mw")), F.sum("capacity_mw"))
    return rows.groupBy("category", "band").agg(
        (weighted * F.pow(F.lit(base_hours) / F.avg("duration_hours"), F.lit(exponent))).alias("index"),
        F.count(F.lit(1)).alias("n"))


def tiered_indices(ledger: DataFrame, breakdown: DataFrame, weight_cap_mw: float = 200.0,
                   top_quality: int = 25, top_plain: int = 10) -> DataFrame:
    """Daily all-fleet, top-25 and top-10 revenue-per-MW indices with ratios and changes.

    Daily revenue per MW of each battery is its ledger total over its MW. The fleet
    index weights batteries by MW capped at ``weight_cap_mw``. The top tiers are the
    best batteries by annualized revenue per MW-year: the top 25 weighted by a
    min-max normalised score of that revenue (a floor of 0.1 keeps the lowest in),
    the top 10 a plain mean. Changes are against the previous day with rows.
    """
    b = breakdown.filter(F.col("capacity_mw") > 0)
    lo, hi = F.min("revenue_per_mw_year").over(Window.partitionBy()), F.max("revenue_per_mw_year").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("revenue_per_mw_year"), F.asc("resource_name")))
    scored = b.select("resource_name", "capacity_mw", rank.alias("_rank"),
                      F.coalesce(F.try_divide(F.col("revenue_per_mw_year") - lo, hi - lo), F.lit(1.0)).alias("_s"))
    scored = scored.withColumn("_score", F.greatest(F.lit(0.1), F.col("_s")))
    d = ledger.join(scored, "resource_name", "inner").withColumn("_rpm", F.col("total") / F.col("capacity_mw"))
    wcap = F.least(F.col("capacity_mw"), F.lit(weight_cap_mw))
    g = d.groupBy("date").agg(
        ratio(F.sum(F.col("_rpm") * wcap), F.sum(wcap)).alias("fleet_index"),
        ratio(F.sum(F.when(F.col("_rank") <= top_quality, F.col("_rpm") * F.col("_score"))),
              F.sum(F.when(F.col("_rank") <= top_quality, F.col("_score")))).alias("top25_index"),
        F.avg(F.when(F.col("_rank") <= top_plain, F.col("_rpm"))).alias("top10_index"),
        F.count(F.lit(1)).alias("n_resources"))
    w = Window.orderBy("date")
    return g.select(
        "date", "n_resources", "fleet_index", "top25_index", "top10_index",
        F.try_divide(F.col("top25_index"), F.col("fleet_index")).alias("top25_ratio"),
        F.try_divide(F.col("top10_index"), F.col("fleet_index")).alias("top10_ratio"),
        (F.col("fleet_index") - F.lag("fleet_index").over(w)).alias("fleet_change"),
        (F.col("top25_index") - F.lag("top25_index").over(w)).alias("top25_change"),
        (F.col("top10_index") - F.lag("top10_index").over(w)).alias("top10_change"),
    )


def nodal_basis(rt_clean: DataFrame, hub: str = config.MARKET_HUB) -> DataFrame:
    """Per settlement point: mean and sample volatility of its price minus the hub's, and their correlation.

    The hub's prices are one row per interval of the calendar, joined on the
    interval key. Pearson correlation is computed from its moments with guarded
    division, so a constant series gives null instead of failing.
    """
    keys = ["delivery_date", "delivery_hour", "delivery_interval", "dst_flag"]
    p = rt_clean.filter(F.col("price").isNotNull())
    h = p.filter(F.col("settlement_point") == hub).select(*keys, F.col("price").alias("hp"))
    j = p.filter(F.col("settlement_point") != hub).join(h, keys, "inner")
    g = j.groupBy("settlement_point").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("price") - F.col("hp")).alias("mean_basis"),
        F.stddev_samp(F.col("price") - F.col("hp")).alias("sd_basis"),
        F.covar_samp("price", "hp").alias("_cov"), F.stddev_samp("price").alias("_sp"),
        F.stddev_samp("hp").alias("_sh")).filter(F.col("n") >= 2)
    corr = F.when((F.col("_sp") > 0) & (F.col("_sh") > 0), F.col("_cov") / (F.col("_sp") * F.col("_sh")))
    return g.select("settlement_point", "n", "mean_basis", "sd_basis", corr.alias("correlation"))
