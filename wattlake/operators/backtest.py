"""Blended day-ahead / real-time dispatch heuristic, backtested on historical prices.

For every settlement point and day with prices in both markets, the trading
intervals are all day-ahead hours plus real-time quarter-hours that spike above
their hour. A greedy rule then charges and discharges a battery through the day
in time order, tracking its stored energy, and completed charge/discharge pairs
are valued as cycles. Each action depends on the state left by the previous
one, so the day is a sequential fold: it runs as Spark's higher-order
``aggregate`` over the day's sorted interval array, one group per point-day
(at most about 125 intervals). The prices of both markets are shuffled once, by
point and day; everything after that, the search for spikes included, stays in
that partitioning.

This is a heuristic, not a feasible schedule: stored energy is clamped to the
battery's range but the full interval energy is booked, and day-ahead hours
overlap the real-time quarter-hours inside them.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.config import BatteryConfig
from wattlake.functions.columns import flag_order

def _zero():
    return F.lit(0.0)


def trading_intervals(prices: DataFrame, power_mw: float = 1.0, spike_margin: float = 10.0,
                      spike_floor: float = 50.0) -> DataFrame:
    """Trading intervals of the blended heuristic, one row each.

    ``prices`` is ``arbitrage.price_points``. Only point-days with prices in both
    markets take part. Rows are every day-ahead hour plus every real-time
    quarter-hour priced above its hour's day-ahead price + ``spike_margin``
    (above ``spike_floor`` when the hour has no day-ahead price). A spike has full
    power; each day-ahead hour gives up ``MW / 4`` of available power per spike
    inside it, down to 0. The repeated autumn hour is its own hour (DST flag).
    A point has one price per market and interval, so windows over the day and its
    hours find all of this without joins.

    Columns: ``settlement_point, date, ts, dst_flag, market, price, available_mw,
    hours`` where ``hours`` is the interval length (1 DA, 0.25 RT).
    """
    day = Window.partitionBy("settlement_point", "date")
    hour = Window.partitionBy("settlement_point", "date", "hour_ending", "dst_flag")
    is_da = F.col("market") == "DA"
    rows = prices.withColumns({
        "_first": F.min("market").over(day), "_last": F.max("market").over(day),
    }).filter((F.col("_first") == "DA") & (F.col("_last") == "RT"))
    rows = rows.withColumn("_da_price", F.max(F.when(is_da, F.col("price"))).over(hour))
    rows = rows.withColumn("_spike", ~is_da & (
        F.col("price") > F.coalesce(F.col("_da_price") + F.lit(spike_margin), F.lit(spike_floor))))
    rows = rows.withColumn("_spikes", F.count_if("_spike").over(hour)).filter(is_da | F.col("_spike"))
    mw = F.lit(float(power_mw))
    return rows.select(
        "settlement_point", "date", "ts", "dst_flag", "market", "price",
        F.when(is_da, F.greatest(_zero(), mw - mw / 4.0 * F.col("_spikes"))).otherwise(mw).alias("available_mw"),
        F.when(is_da, F.lit(1.0)).otherwise(F.lit(0.25)).alias("hours"))


def point_days(intervals: DataFrame) -> DataFrame:
    """Each point-day's trading intervals as one time-ordered array with its price bands.

    A group holds one day (at most about 125 rows), and the rows of ``trading_intervals`` are
    partitioned for it already.
    ``iv`` is sorted by time, day-ahead before real-time at equal times, then by
    DST flag. ``n, mean_price`` and the fixed-position ``p10 = v[floor(n/10)]`` and
    ``p90 = v[floor(9n/10)]`` of the ascending prices ``v`` come from the same
    aggregation.
    """
    item = F.struct(
        F.col("ts"), F.when(F.col("market") == "DA", F.lit(0)).otherwise(F.lit(1)).alias("m_ord"),
        flag_order("dst_flag").alias("f_ord"), "market", "dst_flag", "price", "available_mw", "hours",
    )
    g = intervals.groupBy("settlement_point", "date").agg(
        F.array_sort(F.collect_list(item)).alias("iv"),
        F.array_sort(F.collect_list("price")).alias("_v"),
        F.count(F.lit(1)).alias("n"),
        F.avg("price").alias("mean_price"),
    )
    return g.select(
        "settlement_point", "date", "iv", "n", "mean_price",
        F.get(F.col("_v"), F.floor(F.col("n") / 10).cast("int")).alias("p10"),
        F.get(F.col("_v"), F.floor(F.col("n") * 9 / 10).cast("int")).alias("p90"),
    )


def with_dispatch(days: DataFrame, capacity_mwh, efficiency: float = 0.85, start_fraction: float = 0.5,
                  discharge_above: float = 0.2, charge_below: float = 0.8, rt_discharge_above: float = 0.1,
                  rt_spike_ratio: float = 1.5) -> DataFrame:
    """Adds ``acts``: the greedy dispatch of each point-day as an array of actions.

    The day starts ``start_fraction`` full. The first matching rule acts: price > p90
    with charge above ``discharge_above`` discharges; price < p10 with charge below
    ``charge_below`` charges; a real-time price above ``rt_spike_ratio x mean`` with
    charge above ``rt_discharge_above`` discharges. The interval energy
    ``E = available MW x hours`` changes stored energy by ``+E sqrt(eff)`` or
    ``-E / sqrt(eff)``, clamped to ``[0, capacity]``; E is booked in full.
    ``capacity_mwh`` is a column or number.

    The day's bands and capacity ride in the fold's accumulator, so the lambda reads
    only its own arguments and the optimizer cannot re-evaluate other columns per step.
    """
    cap = capacity_mwh if not isinstance(capacity_mwh, (int, float)) else F.lit(float(capacity_mwh))
    root = math.sqrt(efficiency)
    act_type = ("struct<ts:timestamp_ntz,dst_flag:string,market:string,action:string,mwh:double,"
                "price:double,state_mwh:double>")
    init = F.struct(
        (cap * start_fraction).alias("state"), F.array().cast(f"array<{act_type}>").alias("acts"),
        cap.cast("double").alias("cap"), F.col("p10").alias("p10"), F.col("p90").alias("p90"),
        F.col("mean_price").alias("mean"),
    )

    def step(acc, x):
        s, c = acc["state"], acc["cap"]
        p = x["price"]
        action = (F.when((p > acc["p90"]) & (s > c * discharge_above), F.lit("discharge"))
                  .when((p < acc["p10"]) & (s < c * charge_below), F.lit("charge"))
                  .when((x["market"] == "RT") & (p > acc["mean"] * rt_spike_ratio)
                        & (s > c * rt_discharge_above), F.lit("discharge")))
        e = x["available_mw"] * x["hours"]
        moved = F.when(action == "charge", s + e * root).otherwise(s - e / root)
        new_state = F.when(action.isNull(), s).otherwise(F.least(c, F.greatest(_zero(), moved)))
        rec = F.struct(x["ts"].alias("ts"), x["dst_flag"].alias("dst_flag"), x["market"].alias("market"),
                       action.alias("action"), e.alias("mwh"), p.alias("price"), new_state.alias("state_mwh"))
        acts = F.when(action.isNull(), acc["acts"]).otherwise(F.concat(acc["acts"], F.array(rec)))
        return F.struct(new_state.alias("state"), acts.alias("acts"), c.alias("cap"), acc["p10"].alias("p10"),
                        acc["p90"].alias("p90"), acc["mean"].alias("mean"))

    return days.withColumn("acts", F.aggregate("iv", init, step, lambda acc: acc["acts"]))


def with_cycles(days: DataFrame, efficiency: float = 0.85) -> DataFrame:
    """Adds ``n_cycles, cycle_mwh, cycle_revenue`` by pairing each day's charge and discharge legs.

    Legs accumulate separately (MWh and MWh-weighted price); once both sides have a
    leg a cycle of ``min(MWh)`` is valued at ``(mean sell - mean buy) x efficiency``
    and both sides reset. A leftover leg at day end is dropped.
    """
    init = F.struct(_zero().alias("cm"), _zero().alias("cv"), F.lit(0).alias("cn"),
                    _zero().alias("dm"), _zero().alias("dv"), F.lit(0).alias("dn"),
                    F.lit(0).alias("n"), _zero().alias("mwh"), _zero().alias("rev"))

    def step(acc, a):
        is_c = a["action"] == "charge"
        cm = acc["cm"] + F.when(is_c, a["mwh"]).otherwise(_zero())
        cv = acc["cv"] + F.when(is_c, a["mwh"] * a["price"]).otherwise(_zero())
        cn = acc["cn"] + F.when(is_c, F.lit(1)).otherwise(F.lit(0))
        dm = acc["dm"] + F.when(is_c, _zero()).otherwise(a["mwh"])
        dv = acc["dv"] + F.when(is_c, _zero()).otherwise(a["mwh"] * a["price"])
        dn = acc["dn"] + F.when(is_c, F.lit(0)).otherwise(F.lit(1))
        done = (cn > 0) & (dn > 0)
        mwh = F.least(cm, dm)
        spread = F.coalesce(F.try_divide(dv, dm), _zero()) - F.coalesce(F.try_divide(cv, cm), _zero())
        rev = mwh * spread * F.lit(efficiency)
        keep = lambda v, zero: F.when(done, zero).otherwise(v)
        return F.struct(
            keep(cm, _zero()).alias("cm"), keep(cv, _zero()).alias("cv"), keep(cn, F.lit(0)).alias("cn"),
            keep(dm, _zero()).alias("dm"), keep(dv, _zero()).alias("dv"), keep(dn, F.lit(0)).alias("dn"),
            (acc["n"] + F.when(done, F.lit(1)).otherwise(F.lit(0))).alias("n"),
            (acc["mwh"] + F.when(done, mwh).otherwise(_zero())).alias("mwh"),
            (acc["rev"] + F.when(done, rev).otherwise(_zero())).alias("rev"),
        )

    r = F.aggregate("acts", init, step)
    return days.withColumn("_r", r).select(
        "*", F.col("_r.n").cast("bigint").alias("n_cycles"), F.col("_r.mwh").alias("cycle_mwh"),
        F.col("_r.rev").alias("cycle_revenue")).drop("_r")


def rt_spike_intervals(prices: DataFrame, power_mw: float = 100.0) -> DataFrame:
    """The blended heuristic's trading intervals as rows."""
    return trading_intervals(prices, power_mw).select(
        "settlement_point", "date", F.col("ts").alias("interval_start"), "dst_flag", "market", "price",
        "available_mw")


def daily_price_bands(prices: DataFrame) -> DataFrame:
    """Per point and day: count, mean and fixed-position p10 and p90 of the trading-interval prices."""
    d = point_days(trading_intervals(prices))
    return d.select("settlement_point", "date", "n", "mean_price", "p10", "p90")


def _dispatched(prices: DataFrame, cfg: BatteryConfig) -> DataFrame:
    return with_dispatch(point_days(trading_intervals(prices, cfg.power_mw)), cfg.capacity_mwh,
                         cfg.round_trip_efficiency)


def dispatch_backtest(prices: DataFrame, cfg: BatteryConfig = BatteryConfig()) -> DataFrame:
    """Every action of the greedy dispatch, per point and day, with the stored energy after it."""
    return _dispatched(prices, cfg).select("settlement_point", F.inline("acts")).select(
        "settlement_point", F.col("ts").alias("interval_start"), "dst_flag", "market", "action", "mwh",
        "price", "state_mwh")


def pair_cycles(prices: DataFrame, cfg: BatteryConfig = BatteryConfig()) -> DataFrame:
    """Completed charge/discharge cycles of the greedy dispatch per point and day, valued."""
    c = with_cycles(_dispatched(prices, cfg), cfg.round_trip_efficiency).filter(F.col("n_cycles") > 0)
    return c.select("settlement_point", "date", "n_cycles", "cycle_mwh", F.col("cycle_revenue").alias("revenue"))


def blended_revenue(prices: DataFrame, durations: DataFrame, efficiency: float = 0.85) -> DataFrame:
    """Blended-strategy revenue per point, day and battery duration, for a 1 MW battery.

    The heuristic's decisions depend on duration but not on size, and every booked
    MWh scales with power, so one run per (point, duration) serves every battery of
    that duration at that point. ``durations`` has ``settlement_point,
    duration_hours``; its rows are few (one per battery).
    """
    d = point_days(trading_intervals(prices, 1.0))
    d = d.join(durations.distinct(), "settlement_point", "inner")
    d = with_cycles(with_dispatch(d, F.col("duration_hours"), efficiency), efficiency)
    return d.select("settlement_point", "date", "duration_hours", F.col("cycle_revenue").alias("blended_per_mw"))
