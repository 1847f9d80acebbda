"""Price-only arbitrage valuation of every settlement point and day.

Valuations are computed once per point and day for the whole market (one shuffle
on point and day), then joined to batteries by settlement point; a battery's
size only scales the result. Per point-day groups hold at most one day of prices
(24-25 hourly or 92-100 quarter-hourly values), so their sorts are bounded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.config import BatteryConfig
from wattlake.functions.columns import flag_order, ratio

def _zero():
    return F.lit(0.0)

# Markets of the arbitrage valuations: name, prices per hour.
MARKETS = {"DA": 1, "RT": 4}


def price_points(da_clean: DataFrame, rt_clean: DataFrame) -> DataFrame:
    """Non-null consolidated prices of both markets in one long table.

    Columns: ``settlement_point, date, market, ts, dst_flag, hour_ending, price,
    step_minutes``; ``ts`` is the interval start.
    """
    da = da_clean.filter(F.col("price").isNotNull()).select(
        "settlement_point", F.col("delivery_date").alias("date"), F.lit("DA").alias("market"),
        F.col("hour_start").alias("ts"), "dst_flag", "hour_ending", "price", F.lit(60).alias("step_minutes"))
    rt = rt_clean.filter(F.col("price").isNotNull()).select(
        "settlement_point", F.col("delivery_date").alias("date"), F.lit("RT").alias("market"),
        F.col("interval_start").alias("ts"), "dst_flag", F.col("delivery_hour").alias("hour_ending"),
        "price", F.lit(15).alias("step_minutes"))
    return da.unionByName(rt)


def tbx_windows(prices: DataFrame, cfg: BatteryConfig = BatteryConfig(), x_hours=(1, 2, 4)) -> DataFrame:
    """Top-X / bottom-X spread of every point, day and market, for each X in ``x_hours``.

    ``k = X x prices per hour``; a point-day needs ``2k`` prices. The charge set is
    the ``k`` lowest prices (ties to earlier times), the discharge set the ``k``
    highest (ties to later times): positions in one ascending order by price, time
    and repeated-hour flag. A row is kept when the spread reaches ``cfg.min_spread``;
    revenue is ``MW x X x spread x efficiency``. Window bounds are the earliest
    start and latest end of each set.
    """
    keys = ["settlement_point", "date", "market"]
    w = Window.partitionBy(*keys).orderBy("price", "ts", flag_order("dst_flag"))
    ranked = prices.select(
        *keys, "ts", "price", "step_minutes",
        F.row_number().over(w).alias("rn"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("n"),
    )
    per_hour = (F.lit(60) / F.col("step_minutes")).cast("int")
    aggs = [F.max("n").alias("n"), F.max(per_hour).alias("per_hour")]
    end = F.timestamp_add("MINUTE", F.col("step_minutes"), F.col("ts"))
    for x in x_hours:
        k = per_hour * x
        low = F.col("rn") <= k
        high = F.col("rn") > F.col("n") - k
        aggs += [
            F.avg(F.when(low, F.col("price"))).alias(f"lo{x}"),
            F.avg(F.when(high, F.col("price"))).alias(f"hi{x}"),
            F.min(F.when(low, F.col("ts"))).alias(f"cs{x}"), F.max(F.when(low, end)).alias(f"ce{x}"),
            F.min(F.when(high, F.col("ts"))).alias(f"ds{x}"), F.max(F.when(high, end)).alias(f"de{x}"),
        ]
    g = ranked.groupBy(*keys).agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(x).alias("x_hours"),
            (F.col("n") >= F.col("per_hour") * (2 * x)).alias("enough"),
            (F.col(f"hi{x}") - F.col(f"lo{x}")).alias("spread"),
            F.col(f"cs{x}").alias("charge_start"), F.col(f"ce{x}").alias("charge_end"),
            F.col(f"ds{x}").alias("discharge_start"), F.col(f"de{x}").alias("discharge_end"),
        ) for x in x_hours
    ])
    out = g.select(*keys, F.inline(rows)).filter(F.col("enough") & (F.col("spread") >= cfg.min_spread))
    revenue = F.lit(cfg.power_mw) * F.col("x_hours") * F.col("spread") * F.lit(cfg.round_trip_efficiency)
    return out.select(*keys, F.col("x_hours").cast("int").alias("x_hours"), "spread", revenue.alias("revenue"),
                      "charge_start", "charge_end", "discharge_start", "discharge_end")


def tbx_json_rows(windows: DataFrame, cfg: BatteryConfig = BatteryConfig()) -> DataFrame:
    """Arbitrage results nested for export: one record per point, day and market.

    Each record carries the battery configuration and the list of its windows
    (sorted by X), each with its charge and discharge interval.
    """
    win = F.struct(
        "x_hours", "spread", "revenue",
        F.struct(F.col("charge_start").alias("start"), F.col("charge_end").alias("end")).alias("charge"),
        F.struct(F.col("discharge_start").alias("start"), F.col("discharge_end").alias("end")).alias("discharge"),
    )
    conf = F.struct(F.lit(cfg.power_mw).alias("power_mw"), F.lit(cfg.duration_hours).alias("duration_hours"),
                    F.lit(cfg.capacity_mwh).alias("capacity_mwh"),
                    F.lit(cfg.round_trip_efficiency).alias("round_trip_efficiency"),
                    F.lit(cfg.min_spread).alias("min_spread_threshold"))
    return windows.groupBy("settlement_point", "date", "market").agg(
        F.sort_array(F.collect_list(win)).alias("windows")).withColumn("config", conf)


def tbx_daily(units: DataFrame, prices: DataFrame, windows: DataFrame, blended: DataFrame,
              cfg: BatteryConfig = BatteryConfig()) -> DataFrame:
    """Per battery unit and day: day-ahead, real-time and blended arbitrage revenue.

    ``units`` has ``unit_name, settlement_point, capacity_mw, duration_hours`` (both
    known); ``windows`` is :func:`tbx_windows` at 1 MW with X = 2, so revenue scales by
    the unit's MW; ``blended`` is the blended revenue per point, day and duration at
    1 MW (see ``backtest.blended_revenue``). Cycles are the larger window's MWh over
    the unit's MWh.
    """
    x = cfg.duration_hours
    days = prices.select("settlement_point", "date").distinct()
    w2 = windows.filter(F.col("x_hours") == int(x))
    da = w2.filter(F.col("market") == "DA").select("settlement_point", "date", F.col("spread").alias("da_spread"))
    rt = w2.filter(F.col("market") == "RT").select("settlement_point", "date", F.col("spread").alias("rt_spread"))
    j = (units.join(days, "settlement_point", "inner")
         .join(da, ["settlement_point", "date"], "left")
         .join(rt, ["settlement_point", "date"], "left")
         .join(blended, ["settlement_point", "date", "duration_hours"], "left"))
    mw = F.col("capacity_mw")
    rev = lambda s: F.coalesce(mw * F.lit(x) * F.col(s) * F.lit(cfg.round_trip_efficiency), _zero())
    any_window = F.col("da_spread").isNotNull() | F.col("rt_spread").isNotNull()
    cycles = F.when(any_window, ratio(mw * F.lit(x), mw * F.col("duration_hours"))).otherwise(_zero())
    return j.select(
        "unit_name", "date", "settlement_point",
        rev("da_spread").alias("da_revenue"), rev("rt_spread").alias("rt_revenue"),
        F.coalesce(F.col("blended_per_mw") * mw, _zero()).alias("blended_revenue"),
        F.coalesce("da_spread", _zero()).alias("da_spread"), F.coalesce("rt_spread", _zero()).alias("rt_spread"),
        cycles.alias("cycles"),
    )


def arbitrage_capture(ledger: DataFrame, daily: DataFrame, specs: DataFrame) -> DataFrame:
    """Share of the achievable two-hour arbitrage value that each battery earned from energy, by month.

    ``daily`` is :func:`tbx_daily`. A day's benchmark is the better market's value summed over the resource's
    units; only days with both a ledger row and a benchmark count. The share is null where there was nothing to earn.
    """
    owners = specs.filter(F.trim("resource_name") != "").select("unit_name", F.trim("resource_name").alias("resource_name"))
    best = daily.join(owners, "unit_name").groupBy("resource_name", "date").agg(
        F.greatest(F.sum("da_revenue"), F.sum("rt_revenue")).alias("potential"))
    days = ledger.select("resource_name", "date", "energy").join(best, ["resource_name", "date"])
    months = days.groupBy("resource_name", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("energy").alias("earned"), F.sum("potential").alias("potential"))
    return months.withColumn("capture", ratio("earned", "potential", zero=None))


def best_strategy(daily: DataFrame) -> DataFrame:
    """The best of the three strategies per unit and day; ties go to Blended, then RealTime."""
    best = F.greatest("da_revenue", "rt_revenue", "blended_revenue")
    strategy = (F.when(F.col("blended_revenue") == best, F.lit("Blended"))
                .when(F.col("rt_revenue") == best, F.lit("RealTime")).otherwise(F.lit("DayAhead")))
    return daily.select("unit_name", "date", strategy.alias("strategy"), best.alias("best_revenue"),
                        F.greatest("da_spread", "rt_spread").alias("best_spread"))


def tbx_summary(best: DataFrame, prices: DataFrame) -> DataFrame:
    """Total best-strategy revenue per unit and its mean per calendar day of the price period."""
    period = prices.agg((F.datediff(F.max("date"), F.min("date")) + 1).alias("days"))
    g = best.groupBy("unit_name").agg(F.sum("best_revenue").alias("total_revenue"),
                                      F.count(F.lit(1)).alias("n_days"))
    w = Window.orderBy(F.desc("total_revenue"), F.asc("unit_name"))
    return g.select(
        F.row_number().over(w).cast("int").alias("rank"), "unit_name", "total_revenue",
        ratio(F.col("total_revenue"), period.scalar()).alias("mean_daily"), "n_days",
    )


def point_day_extremes(prices: DataFrame, market: str) -> DataFrame:
    """Per point and day of one market: price count, two lowest and two highest, min and max."""
    p = prices.filter(F.col("market") == market)
    g = p.groupBy("settlement_point", "date").agg(F.sort_array(F.collect_list("price")).alias("v"))
    n = F.size("v")
    return g.select(
        "settlement_point", "date", n.cast("bigint").alias("n_prices"),
        ((F.get(F.col("v"), 0) + F.get(F.col("v"), 1)) / 2.0).alias("low2"),
        ((F.get(F.col("v"), n - 1) + F.get(F.col("v"), n - 2)) / 2.0).alias("high2"),
        F.get(F.col("v"), 0).alias("pmin"), F.get(F.col("v"), n - 1).alias("pmax"),
    )


def dam_arbitrage_potential(batteries: DataFrame, prices: DataFrame, min_hours: int = 4,
                            positive_only: bool = False, hours: float = 2.0, efficiency: float = 0.95) -> DataFrame:
    """Modelled two-hour day-ahead arbitrage value per battery and day.

    ``value = MW x 2 x (0.95 x mean of the 2 highest - mean of the 2 lowest / 0.95)``
    over days with at least ``min_hours`` prices; ``batteries`` has
    ``resource_name, settlement_point, mw``.
    """
    e = point_day_extremes(prices, "DA").filter(F.col("n_prices") >= min_hours)
    j = batteries.join(e, "settlement_point", "inner")
    value = F.col("mw") * F.lit(hours) * (F.lit(efficiency) * F.col("high2") - F.col("low2") / F.lit(efficiency))
    out = j.select("resource_name", "date", "n_prices", value.alias("value"))
    return out.filter(F.col("value") > 0) if positive_only else out


def rt_range_potential(batteries: DataFrame, prices: DataFrame, min_prices: int = 48, min_ratio: float = 1.1,
                       share: float = 0.5, efficiency: float = 0.9) -> DataFrame:
    """Modelled real-time price-range value per battery and day: ``MW x 0.5 x (max - min) x 0.9``.

    Only days with more than ``min_prices`` prices and ``max > 1.1 x min`` count.
    """
    e = point_day_extremes(prices, "RT").filter(
        (F.col("n_prices") > min_prices) & (F.col("pmax") > F.lit(min_ratio) * F.col("pmin")))
    j = batteries.join(e, "settlement_point", "inner")
    value = F.col("mw") * F.lit(share) * (F.col("pmax") - F.col("pmin")) * F.lit(efficiency)
    return j.select("resource_name", "date", "n_prices", value.alias("value"))


def modelled_daily_revenue(batteries: DataFrame, prices: DataFrame, da_prices: DataFrame, regup_rate: float = 5.0,
                           regdown_rate: float = 3.0, reg_share: float = 0.1) -> DataFrame:
    """Modelled daily revenue per battery on every calendar day from the first to the last of ``da_prices``.

    Energy is the day-ahead arbitrage plus the real-time range value (0 where none);
    regulation income is assumed at ``MW x share x rate``. Days with total 0 are dropped.
    """
    da_days = da_prices.agg(F.sequence(F.min("delivery_date"), F.max("delivery_date")).alias("days"))
    grid = batteries.select("resource_name", "mw", F.explode(da_days.scalar()).alias("date"))
    dam = dam_arbitrage_potential(batteries, prices).select("resource_name", "date", F.col("value").alias("dv"))
    rt = rt_range_potential(batteries, prices).select("resource_name", "date", F.col("value").alias("rv"))
    j = grid.join(dam, ["resource_name", "date"], "left").join(rt, ["resource_name", "date"], "left")
    energy = F.coalesce("dv", _zero()) + F.coalesce("rv", _zero())
    regup = F.col("mw") * F.lit(reg_share * regup_rate)
    regdown = F.col("mw") * F.lit(reg_share * regdown_rate)
    out = j.select("resource_name", "date", energy.alias("energy"), regup.alias("regup"), regdown.alias("regdown"))
    out = out.withColumn("total", F.col("energy") + F.col("regup") + F.col("regdown")).filter(F.col("total") != 0)
    return out.withColumn("cycles", F.when(F.col("energy") > 0, F.lit(1)).otherwise(F.lit(0)))


def modelled_annual_revenue(batteries: DataFrame, prices: DataFrame, min_hours: int = 20,
                            as_share: float = 0.2, as_rate: float = 10.0, hours_per_year: int = 8760,
                            mwh_hours: float = 2.0) -> DataFrame:
    """Modelled yearly revenue per battery from profitable day-ahead arbitrage days plus assumed reserves."""
    dam = dam_arbitrage_potential(batteries, prices, min_hours=min_hours, positive_only=True)
    g = dam.groupBy("resource_name", F.year("date").alias("year")).agg(
        F.sum("value").alias("energy"), F.count(F.lit(1)).alias("cycles"))
    j = g.join(batteries.select("resource_name", "mw"), "resource_name", "inner")
    anc = F.col("mw") * F.lit(as_share * as_rate * hours_per_year)
    out = j.select("resource_name", "year", "energy", anc.alias("ancillary"), "cycles", "mw")
    out = out.withColumn("total", F.col("energy") + F.col("ancillary"))
    return out.select(
        "resource_name", "year", "energy", "ancillary", "total", "cycles",
        (F.col("cycles") / F.lit(365.0)).alias("capacity_factor"),
        ratio("total", "mw").alias("revenue_per_mw"),
        ratio(F.col("total"), F.col("mw") * mwh_hours).alias("revenue_per_mwh"),
    )


def day_ahead_premium(da_clean: DataFrame, rt_clean: DataFrame) -> DataFrame:
    """How much more day-ahead pays than real time, per settlement point, month and hour of the day.

    An hour's real-time price is the mean of the quarter-hours that have one; hours priced in one market alone are left out. The repeated
    autumn hour is an hour of its own.
    """
    hour = ["settlement_point", "delivery_date", "hour_ending", "dst_flag"]
    rt = rt_clean.withColumnRenamed("delivery_hour", "hour_ending").groupBy(*hour).agg(F.avg("price").alias("rt"))
    da = da_clean.filter(F.col("price").isNotNull()).select(*hour, F.col("price").alias("da"))
    both = da.join(rt.filter(F.col("rt").isNotNull()), hour)
    premium = F.col("da") - F.col("rt")
    return both.groupBy("settlement_point", F.date_format("delivery_date", "yyyy-MM").alias("month"), "hour_ending").agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg("da").alias("mean_dam"), F.avg("rt").alias("mean_rt"),
        (F.avg("da") - F.avg("rt")).alias("mean_premium"), F.stddev_samp(premium).alias("sd_premium"),
        F.avg((premium > 0).cast("double")).alias("positive_share"))
