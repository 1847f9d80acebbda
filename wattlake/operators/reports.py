"""Fleet reports over the daily revenue ledger.

Every report here starts from the ledger (one row per resource and day) or from
its per-resource and per-year rollups. Rollups are plain hash aggregations; the
rankings and fleet-wide windows run only after aggregation to one row per
resource, year, month or day, so no window ever sees raw fact rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.columns import ratio
from wattlake.operators.dedup import union_drifted
from wattlake.operators.settlement import LEDGER_SERVICES


def _zero():
    return F.lit(0.0)


def ancillary_col():
    return sum((F.col(s) for s in LEDGER_SERVICES), _zero())


def monthly_revenue(ledger: DataFrame) -> DataFrame:
    """Revenue per battery and calendar month (first day of the month), with active days."""
    month = F.trunc("date", "month").alias("month")
    return ledger.groupBy("resource_name", month).agg(
        F.sum("dam_energy").alias("dam_energy"), F.sum("rt_energy").alias("rt_energy"),
        F.sum("energy").alias("energy"), F.sum(ancillary_col()).alias("ancillary"),
        F.sum("total").alias("total"), F.count(F.lit(1)).alias("active_days"),
    )


def annual_revenue(ledger: DataFrame, master: DataFrame, mwh_hours: float = 2.0) -> DataFrame:
    """Per battery and year: revenue by stream, active days and months, $/MW, $/MWh and shares.

    ``capacity_mw`` is the master list's largest HSL. Zero capacity gives 0 per MW;
    unknown capacity gives null. ``revenue_per_mwh`` assumes ``mwh_hours`` of storage.
    """
    g = ledger.groupBy("resource_name", F.year("date").alias("year")).agg(
        F.sum("dam_energy").alias("dam_energy"), F.sum("rt_energy").alias("rt_energy"),
        F.sum(ancillary_col()).alias("ancillary"), F.sum("total").alias("total"),
        F.count(F.lit(1)).alias("active_days"),
        F.count_distinct(F.month("date")).alias("active_months"),
    )
    cap = master.select("resource_name", F.col("max_capacity_mw").alias("capacity_mw"))
    j = g.join(cap, "resource_name", "left")
    energy = F.col("dam_energy") + F.col("rt_energy")
    return j.select(
        "resource_name", "year", "dam_energy", "rt_energy", "ancillary", "total",
        "active_days", "active_months", "capacity_mw",
        ratio("total", "capacity_mw").alias("revenue_per_mw"),
        ratio(F.col("total"), F.col("capacity_mw") * mwh_hours).alias("revenue_per_mwh"),
        ratio(energy * 100.0, F.col("total")).alias("energy_pct"),
        ratio(F.col("ancillary") * 100.0, F.col("total")).alias("ancillary_pct"),
    )


def annualized_breakdown(ledger: DataFrame, master: DataFrame, days_per_year: float = 365.0) -> DataFrame:
    """Each battery's revenue streams scaled to a full year from its observed ledger days."""
    g = ledger.groupBy("resource_name").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("energy").alias("e"), F.sum("dam_energy").alias("de"), F.sum("rt_energy").alias("re"),
        F.sum(ancillary_col()).alias("a"), F.sum("total").alias("t"),
    )
    scale = F.lit(days_per_year) / F.col("days")
    cap = master.select("resource_name", F.col("max_capacity_mw").alias("capacity_mw"))
    j = g.join(cap, "resource_name", "left")
    total_annual = F.col("t") * scale
    return j.select(
        "resource_name", "days",
        (F.col("e") * scale).alias("energy_annual"), (F.col("de") * scale).alias("dam_energy_annual"),
        (F.col("re") * scale).alias("rt_energy_annual"), (F.col("a") * scale).alias("ancillary_annual"),
        total_annual.alias("total_annual"), "capacity_mw",
        ratio(total_annual, F.col("capacity_mw")).alias("revenue_per_mw_year"),
    )


def portfolio_summary(breakdown: DataFrame) -> DataFrame:
    """One-row fleet summary of the annualized breakdown."""
    g = breakdown.agg(
        F.count(F.lit(1)).alias("n_resources"),
        F.coalesce(F.sum("capacity_mw"), _zero()).alias("total_mw"),
        F.coalesce(F.sum("total_annual"), _zero()).alias("total_revenue"),
        F.coalesce(F.sum("energy_annual"), _zero()).alias("_e"),
        F.coalesce(F.sum("ancillary_annual"), _zero()).alias("_a"),
    )
    return g.select(
        "n_resources", "total_mw", "total_revenue",
        ratio("_e", "total_revenue").alias("energy_share"),
        ratio("_a", "total_revenue").alias("ancillary_share"),
        ratio("total_revenue", "total_mw").alias("revenue_per_mw_year"),
    )


def sorted_values(df: DataFrame, value: str) -> DataFrame:
    """One row holding the sorted array of ``value`` and its length.

    Only for per-resource tables: the array holds one entry per battery of the
    fleet, a size set by the registry, not by the volume of market data.
    """
    return df.agg(F.sort_array(F.collect_list(value)).alias("v")).select("v", F.size("v").alias("n"))


def at(pos):
    """Element ``pos`` (zero-based) of the sorted array ``v``."""
    return F.get(F.col("v"), pos.cast("int"))


def array_mean(arr):
    return F.try_divide(F.aggregate(arr, _zero(), lambda acc, x: acc + x), F.size(arr))


def array_median(arr):
    n = F.size(arr)
    lo = F.get(arr, ((n - 1) / 2).cast("int"))
    hi = F.get(arr, (n / 2).cast("int"))
    return (lo + hi) / 2.0


def market_index(breakdown: DataFrame) -> DataFrame:
    """Benchmark of revenue per MW-year over earning batteries.

    Percentiles are fixed positions of the sorted values (``v[floor(p n)]``,
    zero-based), as market reports quote them; all values are 0 with no rows.
    """
    s = sorted_values(breakdown.filter(F.col("revenue_per_mw_year") > 0), "revenue_per_mw_year")
    n = F.col("n")
    nz = lambda c: F.when(n > 0, c).otherwise(_zero())
    return s.select(
        n.cast("bigint").alias("n"),
        nz(array_mean(F.col("v"))).alias("mean"),
        nz(array_median(F.col("v"))).alias("median"),
        nz(at(F.floor(n * 0.25))).alias("p25"),
        nz(at(F.floor(n * 0.75))).alias("p75"),
        nz(at(F.floor(n * 0.9))).alias("p90"),
    )


def strategy(energy_above: float = 0.7, ancillary_below: float = 0.3) -> Column:
    """A battery's operating strategy from the energy share of its annualized revenue."""
    share = ratio("energy_annual", "total_annual")
    return (F.when(share > energy_above, F.lit("energy"))
            .when(share < ancillary_below, F.lit("ancillary")).otherwise(F.lit("balanced")))


def strategy_mix(breakdown: DataFrame, energy_above: float = 0.7, ancillary_below: float = 0.3) -> DataFrame:
    """Batteries counted by operating strategy."""
    return breakdown.groupBy(strategy(energy_above, ancillary_below).alias("strategy")).agg(F.count(F.lit(1)).alias("n_resources"))


def performance_tiers(breakdown: DataFrame, median: DataFrame) -> DataFrame:
    """Percentile rank, tier and gap to the market median of each battery's revenue per MW-year.

    Rank is ``100 x (1 - i / n)`` with ``i`` the zero-based position by value
    descending (null or non-finite as 0), ties by name. ``median`` is the one-row
    output of :func:`market_index`. The window runs over one row per battery.
    """
    v = F.col("revenue_per_mw_year")
    finite = F.when(v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")), _zero()).otherwise(v)
    w = Window.orderBy(F.desc("_v"), F.asc("resource_name"))
    ranked = breakdown.select("resource_name", finite.alias("_v"), v.alias("revenue_per_mw_year"))
    ranked = ranked.withColumn("_i", F.row_number().over(w) - 1).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy()))
    rank = F.lit(100.0) * (F.lit(1.0) - F.col("_i") / F.col("_n"))
    tier = (F.when(F.col("percentile_rank") >= 90, F.lit("Top 10%"))
            .when(F.col("percentile_rank") >= 75, F.lit("Top 25%"))
            .when(F.col("percentile_rank") >= 50, F.lit("Above Median"))
            .when(F.col("percentile_rank") >= 25, F.lit("Below Median"))
            .otherwise(F.lit("Bottom 25%")))
    out = ranked.withColumn("percentile_rank", rank).withColumn("tier", tier) \
        .withColumn("_m", median.select("median").scalar())
    gap = F.when(F.col("_m") != 0, F.try_divide((F.col("_v") - F.col("_m")) * 100.0, F.col("_m")))
    return out.select("resource_name", "revenue_per_mw_year", "percentile_rank", "tier",
                      gap.alias("gap_to_median_pct"))


def market_report(breakdown: DataFrame, ledger: DataFrame) -> DataFrame:
    """All fleet reports in one long table: ``section``, ``item``, ``metric`` and ``value``.

    An item is the report's key (a battery, revenue stream, strategy or month; ``fleet`` where the report is one row) and a
    metric each of its numbers, null ones included. Texts such as the tier are left out.
    """
    index = market_index(breakdown)
    sections = {
        "portfolio_summary": (portfolio_summary(breakdown), None),
        "market_index": (index, None),
        "performance_tiers": (performance_tiers(breakdown, index).drop("tier"), "resource_name"),
        "revenue_composition": (revenue_composition(ledger), "stream"),
        "strategy_mix": (strategy_mix(breakdown), "strategy"),
        "monthly_trends": (monthly_trends(ledger), "month"),
    }
    return union_drifted(df.select(
        F.lit(section).alias("section"), (F.col(key) if key else F.lit("fleet")).alias("item"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                           for c in df.columns if c != key])))
        for section, (df, key) in sections.items())


def cycling_report(meters: DataFrame, master: DataFrame, specs: DataFrame, monthly: DataFrame,
                   default_hours: float = 2.0) -> DataFrame:
    """Per battery and month: metered energy in and out, efficiency, full cycles and revenue per cycle.

    A full cycle discharges the battery's largest MW for its hours of storage (``default_hours`` where unknown). The
    efficiency may exceed 1 when a month ends emptier than it began. Quotients by zero are null.
    """
    value = F.col("interval_value")
    readings = meters.filter(value.isNotNull()).select(
        F.col("resource_code").alias("resource_name"), F.to_date("interval_time").alias("day"), "interval_value")
    g = readings.groupBy("resource_name", F.trunc("day", "month").alias("month")).agg(
        F.count_distinct("day").alias("days"), F.coalesce(F.sum(F.when(value > 0, value)), _zero()).alias("discharged_mwh"),
        F.coalesce(F.sum(F.when(value < 0, -value)), _zero()).alias("charged_mwh"))
    hours = specs.filter(F.col("duration_hours") > 0).groupBy(F.trim("resource_name").alias("resource_name")).agg(
        F.max("duration_hours").alias("hours"))
    j = (g.join(master.select("resource_name", "max_capacity_mw"), "resource_name").join(hours, "resource_name", "left")
         .join(monthly.select("resource_name", "month", F.col("total").alias("revenue")), ["resource_name", "month"], "left"))
    cycles = F.try_divide("discharged_mwh", F.col("max_capacity_mw") * F.coalesce("hours", F.lit(default_hours)))
    j = j.withColumn("full_cycles", cycles).withColumn("revenue", F.coalesce("revenue", _zero()))
    return j.select("resource_name", "month", "days", "discharged_mwh", "charged_mwh",
                    F.try_divide("discharged_mwh", "charged_mwh").alias("efficiency"), "full_cycles",
                    F.try_divide("full_cycles", "days").alias("cycles_per_day"), "revenue",
                    F.try_divide("revenue", "full_cycles").alias("revenue_per_cycle"))


def leaderboard(breakdown: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` batteries by annualized revenue per MW-year (ties by name)."""
    top = breakdown.orderBy(F.desc_nulls_last("revenue_per_mw_year"), F.asc("resource_name")).limit(n)
    w = Window.orderBy(F.desc_nulls_last("revenue_per_mw_year"), F.asc("resource_name"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "resource_name", "revenue_per_mw_year",
        "total_annual", "capacity_mw",
        ratio("energy_annual", "total_annual").alias("energy_share"),
        ratio("ancillary_annual", "total_annual").alias("ancillary_share"),
    )


def top_per_year(annual: DataFrame, metric: str = "revenue_per_mw", n: int = 10) -> DataFrame:
    """The ``n`` best batteries in each year by ``metric`` (ties by name)."""
    w = Window.partitionBy("year").orderBy(F.desc_nulls_last(metric), F.asc("resource_name"))
    r = annual.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    return r.select("year", "rank", "resource_name", metric, "total")


def _top(df: DataFrame, value, n: int, label: str) -> DataFrame:
    w = Window.orderBy(F.desc_nulls_last("value"), F.asc("resource_name"))
    top = df.select("resource_name", value.cast("double").alias("value")) \
        .orderBy(F.desc_nulls_last("value"), F.asc("resource_name")).limit(n)
    return top.select(F.lit(label).alias("list"), F.row_number().over(w).cast("int").alias("rank"),
                      "resource_name", "value")


def top_resources(master: DataFrame, ledger: DataFrame, n_capacity: int = 20, n_appearances: int = 10,
                  n_revenue: int = 10) -> DataFrame:
    """Three top lists: largest by MW, most disclosure rows, highest all-time ledger revenue."""
    revenue = ledger.groupBy("resource_name").agg(F.sum("total").alias("t"))
    return (_top(master, F.col("max_capacity_mw"), n_capacity, "capacity")
            .unionByName(_top(master, F.col("n_rows"), n_appearances, "appearances"))
            .unionByName(_top(revenue, F.col("t"), n_revenue, "revenue")))


def yearly_market_summary(annual: DataFrame) -> DataFrame:
    """Per-year fleet totals, stream shares, mean per resource and revenue per MW."""
    g = annual.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_resources"),
        F.count_if(F.col("total") > 0).alias("active_resources"),
        F.coalesce(F.sum("capacity_mw"), _zero()).alias("total_mw"),
        F.sum("rt_energy").alias("rt_revenue"), F.sum("dam_energy").alias("dam_revenue"),
        F.sum("ancillary").alias("ancillary_revenue"), F.sum("total").alias("total_revenue"),
    )
    return g.select(
        "year", "n_resources", "active_resources", "total_mw", "rt_revenue", "dam_revenue",
        "ancillary_revenue", "total_revenue",
        ratio("rt_revenue", "total_revenue").alias("rt_share"),
        ratio("dam_revenue", "total_revenue").alias("dam_share"),
        ratio("ancillary_revenue", "total_revenue").alias("ancillary_share"),
        ratio("total_revenue", "n_resources").alias("mean_per_resource"),
        ratio("total_revenue", "total_mw").alias("revenue_per_mw"),
    )


def energy_share_stats(annual: DataFrame) -> DataFrame:
    """Per year: mean and median energy share of earning batteries; counts by energy sign."""
    earning = F.col("total") > 0
    pct = F.when(earning, F.col("energy_pct"))
    energy = F.col("dam_energy") + F.col("rt_energy")
    g = annual.groupBy("year").agg(
        F.avg(pct).alias("m"), F.median(pct).alias("md"),
        F.count_if(energy > 0).alias("n_positive_energy"),
        F.count_if(energy < 0).alias("n_negative_energy"),
    )
    return g.select("year", F.coalesce("m", _zero()).alias("mean_energy_pct"),
                    F.coalesce("md", _zero()).alias("median_energy_pct"),
                    "n_positive_energy", "n_negative_energy")


def energy_share_trend(stats: DataFrame, since: int = 2022) -> DataFrame:
    """Last minus first yearly mean energy share since ``since``; empty with fewer than two years."""
    s = stats.filter(F.col("year") >= since)
    g = s.agg(
        F.count(F.lit(1)).alias("n"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("mean_energy_pct", "year").alias("f"), F.max_by("mean_energy_pct", "year").alias("l"),
    ).filter(F.col("n") >= 2)
    change = F.col("l") - F.col("f")
    return g.select("first_year", "last_year", change.alias("change"),
                    F.when(change > 0, F.lit("increasing")).otherwise(F.lit("decreasing")).alias("trend"))


def monthly_trends(ledger: DataFrame) -> DataFrame:
    """Per calendar month (``yyyy-MM``): fleet revenue sum and mean per battery-day."""
    month = F.coalesce(F.date_format("date", "yyyy-MM"), F.lit("Unknown")).alias("month")
    return ledger.groupBy(month).agg(
        F.sum("total").alias("total_sum"), F.avg("total").alias("mean_daily_total"),
        F.sum("energy").alias("energy_sum"), F.sum(ancillary_col()).alias("ancillary_sum"),
        F.count(F.lit(1)).alias("n_rows"),
    )


LEDGER_STREAMS = ("dam_energy", "rt_energy", *LEDGER_SERVICES)


def revenue_composition(ledger: DataFrame) -> DataFrame:
    """Fleet total and share of each revenue stream: always seven rows."""
    g = ledger.agg(*[F.coalesce(F.sum(s), _zero()).alias(s) for s in LEDGER_STREAMS],
                   F.coalesce(F.sum("total"), _zero()).alias("_total"))
    long = g.select("_total", F.inline(F.array(*[
        F.struct(F.lit(s).alias("stream"), F.col(s).alias("revenue")) for s in LEDGER_STREAMS])))
    return long.select("stream", "revenue", ratio("revenue", "_total").alias("share"))


def cumulative_revenue(ledger: DataFrame, grain: str = "day") -> DataFrame:
    """Running total, energy and reserve revenue of each battery in date order.

    The window is partitioned by resource, so its size is one resource's ledger days.
    ``grain="year"`` accumulates yearly sums instead.
    """
    rows = ledger.select("resource_name", "date", "total", "energy", ancillary_col().alias("ancillary"))
    if grain == "year":
        rows = rows.groupBy("resource_name", F.year("date").alias("year")).agg(
            F.sum("total").alias("total"), F.sum("energy").alias("energy"), F.sum("ancillary").alias("ancillary"))
        order = "year"
    else:
        order = "date"
    w = Window.partitionBy("resource_name").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("resource_name", order,
                       F.sum("total").over(w).alias("cum_total"),
                       F.sum("energy").over(w).alias("cum_energy"),
                       F.sum("ancillary").over(w).alias("cum_ancillary"))


def market_daily_rolling(ledger: DataFrame, n: int = 30) -> DataFrame:
    """Fleet revenue per day and its mean over that day and up to ``n - 1`` preceding days with rows.

    The window runs over one row per calendar day.
    """
    d = ledger.groupBy("date").agg(F.sum("total").alias("fleet_total"), F.count(F.lit(1)).alias("n_resources"))
    w = Window.orderBy("date").rowsBetween(-(n - 1), 0)
    return d.withColumn("rolling_mean", F.avg("fleet_total").over(w))


def operational_flags(ledger: DataFrame, master: DataFrame, mw_factor: float = 4800.0) -> DataFrame:
    """Suspicious day-to-day changes per battery, comparing each ledger row with the previous one.

    A charge violation is an energy-revenue change larger than ``capacity x mw_factor``.
    An AS failure is the loss of all of RegUp, RegDown, RRS and ECRS revenue together
    with the total falling below half of the previous day's.
    """
    w = Window.partitionBy("resource_name").orderBy("date")
    svc = ["regup", "regdown", "rrs", "ecrs"]
    cap = master.select("resource_name", F.col("max_capacity_mw").alias("_cap"))
    rows = ledger.join(cap, "resource_name", "left").select(
        "resource_name", "_cap", "energy", "total", *svc,
        F.lag("energy").over(w).alias("_pe"), F.lag("total").over(w).alias("_pt"),
        *[F.lag(s).over(w).alias(f"_p{s}") for s in svc],
    )
    charge = F.abs(F.col("energy") - F.col("_pe")) > F.col("_cap") * mw_factor
    had = F.greatest(*[F.col(f"_p{s}") for s in svc]) > 0
    lost = sum((F.abs(F.col(s)) for s in svc), _zero()) == 0
    fail = had & lost & (F.col("total") < F.col("_pt") * 0.5)
    return rows.groupBy("resource_name").agg(
        F.count_if(F.coalesce(charge, F.lit(False))).alias("charge_violations"),
        F.count_if(F.coalesce(fail, F.lit(False))).alias("as_failures"),
    )


def as_share_at_mean_price(dam_raw: DataFrame, storage_type: str = "PWRSTR") -> DataFrame:
    """Per year: batteries' reserve value at the year's mean positive clearing price, and its share.

    One pass: the mean positive price of each service over all resource types and
    the storage award sums are conditional aggregates of the same scan. RRS counts
    its primary-frequency part only and ECRS its ``ECRSSD`` award.
    """
    from wattlake.functions.columns import market_date

    services = (("regup_mcpc", "regup_awarded"), ("regdown_mcpc", "regdown_awarded"),
                ("rrs_mcpc", "rrspfr_awarded"), ("ecrs_mcpc", "ecrssd_awarded"),
                ("nonspin_mcpc", "nonspin_awarded"))
    storage = F.col("resource_type") == storage_type
    aggs = []
    for i, (price, award) in enumerate(services):
        aggs.append(F.avg(F.when(F.col(price) > 0, F.col(price))).alias(f"p{i}"))
        aggs.append(F.coalesce(F.sum(F.when(storage, F.col(award))), _zero()).alias(f"a{i}"))
    aggs.append(F.coalesce(F.sum(F.when(storage, F.col("awarded_quantity") * F.col("energy_settlement_point_price"))),
                           _zero()).alias("energy_value"))
    g = dam_raw.groupBy(F.year(market_date("delivery_date")).alias("year")).agg(*aggs)
    anc = sum((F.col(f"a{i}") * F.coalesce(F.col(f"p{i}"), _zero()) for i in range(len(services))), _zero())
    return g.select("year", anc.alias("ancillary_value"), "energy_value").select(
        "year", "ancillary_value", "energy_value",
        ratio(F.col("ancillary_value"), F.col("ancillary_value") + F.col("energy_value")).alias("as_share"))


def monthly_matrix(ledger: DataFrame, n: int = 20) -> DataFrame:
    """Resource-by-month revenue grid of the top ``n`` batteries by ledger total, zero-filled.

    The months are every ``yyyy-MM`` with a ledger row. The grid is built by giving
    each top battery the sorted month list (a scalar subquery over a table of
    months) and exploding it, so its size is ``n x months``.
    """
    tot = ledger.groupBy("resource_name").agg(F.sum("total").alias("t"))
    w = Window.orderBy(F.desc_nulls_last("t"), F.asc("resource_name"))
    top = tot.orderBy(F.desc_nulls_last("t"), F.asc("resource_name")).limit(n) \
        .select("resource_name", F.row_number().over(w).cast("int").alias("rank"))
    month = F.date_format("date", "yyyy-MM")
    months = ledger.select(month.alias("m")).distinct().agg(F.sort_array(F.collect_list("m")).alias("ms"))
    grid = top.select("resource_name", "rank", F.explode(months.scalar()).alias("month"))
    sums = ledger.join(top.select("resource_name"), "resource_name", "left_semi") \
        .groupBy("resource_name", month.alias("month")).agg(F.sum("total").alias("total"))
    return grid.join(sums, ["resource_name", "month"], "left").select(
        "resource_name", "rank", "month", F.coalesce("total", _zero()).alias("total"))


def resource_year_grid(master: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every master-list battery against every ledger year, zero-filled."""
    years = ledger.select(F.year("date").alias("y")).distinct().agg(F.sort_array(F.collect_list("y")).alias("ys"))
    grid = master.select("resource_name", F.explode(years.scalar()).alias("year"))
    sums = ledger.groupBy("resource_name", F.year("date").alias("year")).agg(
        F.sum("total").alias("total"), F.count(F.lit(1)).alias("active_days"))
    return grid.join(sums, ["resource_name", "year"], "left").select(
        "resource_name", "year", F.coalesce("total", _zero()).alias("total"),
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"))
