"""Settlement of battery revenue: day-ahead energy, real-time energy and reserves.

The plans follow one rule for scale: attach small dimension columns (a
resource's settlement point) with joins Spark can broadcast, join the big fact
tables (dispatch runs, prices) on their full interval keys, and aggregate to the
resource-day grain with map-side partial aggregation before anything else.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake import config
from wattlake.functions import columns as C
from wattlake.operators.consolidate import rrs_total, storage_rows

# Reserve products of the day-ahead disclosure: service, award column and price column.
AS_AWARD_COLUMNS = (
    ("REGUP", "regup_awarded", "regup_mcpc"),
    ("REGDOWN", "regdown_awarded", "regdown_mcpc"),
    ("RRS", None, "rrs_mcpc"),
    ("ECRS", "ecrssd_awarded", "ecrs_mcpc"),
    ("NONSPIN", "nonspin_awarded", "nonspin_mcpc"),
)


def _award(col_name):
    return rrs_total() if col_name is None else F.col(col_name)


def as_awards_long(dam_raw: DataFrame, storage_type: str = config.STORAGE_TYPE) -> DataFrame:
    """Reserve awards of batteries, one row per resource, hour and service.

    RRS is the sum of its three parts when any is present, else the old column.
    Services whose award is null give no row; zero awards are kept.
    """
    rows = storage_rows(dam_raw, storage_type)
    entries = F.array(*[
        F.struct(F.lit(s).alias("service"), _award(a).alias("award_mw"), F.col(p).alias("mcpc"))
        for s, a, p in AS_AWARD_COLUMNS
    ])
    long = rows.select(
        F.trim("resource_name").alias("resource_name"),
        C.market_date("delivery_date").alias("delivery_date"),
        F.col("hour_ending").try_cast("int").alias("hour_ending"),
        C.flag_or_n("repeated_hour_flag").alias("repeated_hour_flag"),
        F.inline(entries),
    )
    return long.filter(F.col("award_mw").isNotNull())


def as_revenue(awards_long: DataFrame, grain: str = "day") -> DataFrame:
    """Reserve revenue per resource, delivery date and service: sum of award x clearing price.

    A null clearing price contributes nothing. ``grain="year"`` sums per year instead.
    """
    period = F.col("delivery_date") if grain == "day" else F.year("delivery_date").alias("year")
    return awards_long.groupBy("resource_name", period, "service").agg(
        F.coalesce(F.sum(F.col("award_mw") * F.col("mcpc")), F.lit(0.0)).alias("revenue"),
        F.sum("award_mw").alias("award_mwh"),
    )


def dam_energy_revenue(dam_raw: DataFrame, storage_type: str = config.STORAGE_TYPE) -> DataFrame:
    """Day-ahead energy revenue per battery and day: charging cost, discharging sales and net.

    Each storage row contributes award x its own settlement point price; a row with
    either null contributes nothing but still makes the resource-day appear.
    """
    rows = storage_rows(dam_raw, storage_type).select(
        F.trim("resource_name").alias("resource_name"),
        C.market_date("delivery_date").alias("delivery_date"),
        F.col("awarded_quantity").alias("q"),
        (F.col("awarded_quantity") * F.col("energy_settlement_point_price")).alias("v"),
    )
    out = rows.groupBy("resource_name", "delivery_date").agg(
        F.coalesce(F.sum(F.when(F.col("q") < 0, F.col("v"))), F.lit(0.0)).alias("charging_revenue"),
        F.coalesce(F.sum(F.when(F.col("q") > 0, F.col("v"))), F.lit(0.0)).alias("discharging_revenue"),
    )
    return out.withColumn("net_revenue", F.col("charging_revenue") + F.col("discharging_revenue"))


INTERVAL_KEY = ["delivery_date", "delivery_hour", "delivery_interval", "dst_flag"]
PRICE_KEY = ["settlement_point", *INTERVAL_KEY]


def located_runs(sced_raw: DataFrame, points: DataFrame, storage_type: str = config.STORAGE_TYPE,
                 parts: int | None = None) -> DataFrame:
    """Storage dispatch runs of registered batteries, once each, clustered by price interval.

    The dispatch table is the largest input, so it is shuffled once: each run first
    gets its battery's settlement point (one row per
    battery, which Spark broadcasts while it is small) and its 15-minute interval, the rows are hash-partitioned by
    (point, interval) (into ``parts`` partitions if given), and re-posted copies are removed within that partitioning
    (the grouping keys include the partition keys, so no second exchange). The
    consolidated real-time prices come out of their own deduplication partitioned
    by the same key, so the price join that follows needs no further exchange if they have as many partitions.
    A run is (timestamp, repeated-hour flag, resource name as reported).
    """
    ts = F.col("sced_timestamp")
    rows = storage_rows(sced_raw, storage_type).select(
        F.col("resource_name").alias("_reported_name"), F.trim("resource_name").alias("resource_name"),
        "sced_timestamp", "repeated_hour_flag", "base_point")
    rows = rows.join(points.select("resource_name", "settlement_point"), "resource_name", "inner")
    rows = rows.select(
        "settlement_point", F.to_date(ts).alias("delivery_date"), (F.hour(ts) + 1).alias("delivery_hour"),
        (F.floor(F.minute(ts) / 15) + 1).cast("int").alias("delivery_interval"),
        C.flag_or_n("repeated_hour_flag").alias("dst_flag"),
        "resource_name", "_reported_name", "sced_timestamp", "repeated_hour_flag", "base_point")
    clustered = rows.repartition(parts, *PRICE_KEY) if parts else rows.repartition(*PRICE_KEY)
    runs = clustered.groupBy(*PRICE_KEY, "resource_name", "_reported_name", "sced_timestamp",
                             "repeated_hour_flag").agg(F.max("base_point").alias("base_point"))
    return runs.drop("_reported_name")


def price_runs(runs: DataFrame, rt_clean: DataFrame, fallback_hub: str = config.FALLBACK_HUB) -> DataFrame:
    """Attach to located runs the price of their interval: own point first (``node``), else the hub (``hub``).

    Runs without either price are dropped. The hub's prices are one row per
    interval of the calendar; Spark broadcasts them while they are small.
    """
    priced = rt_clean.filter(F.col("price").isNotNull())
    node = priced.select(*PRICE_KEY, F.col("price").alias("node_price"))
    hub = priced.filter(F.col("settlement_point") == fallback_hub).select(
        *INTERVAL_KEY, F.col("price").alias("hub_price"))
    j = runs.join(node, PRICE_KEY, "left").join(hub, INTERVAL_KEY, "left")
    return j.withColumn("price", F.coalesce("node_price", "hub_price")).withColumn(
        "price_source",
        F.when(F.col("node_price").isNotNull(), F.lit("node"))
         .when(F.col("hub_price").isNotNull(), F.lit("hub")),
    ).filter(F.col("price").isNotNull())


def _priced(facts: DataFrame, points: DataFrame, rt_clean: DataFrame, fallback_hub: str,
            name_col: str = "resource_name") -> DataFrame:
    """Attach the price of each fact row's interval: own point first, then the hub.

    ``points`` (one row per resource) is joined first, so the big fact table is
    joined to prices once on the full interval key. The hub's prices are one row per
    interval of the calendar, a side bounded by the number of days, not the fleet.
    """
    priced = rt_clean.filter(F.col("price").isNotNull())
    node = priced.select(F.col("settlement_point"), *INTERVAL_KEY, F.col("price").alias("node_price"))
    hub = priced.filter(F.col("settlement_point") == fallback_hub).select(
        *INTERVAL_KEY, F.col("price").alias("hub_price"))
    j = (facts.join(points.select(F.col("resource_name").alias(name_col), "settlement_point"), name_col, "inner")
         .join(node, ["settlement_point", *INTERVAL_KEY], "left")
         .join(hub, INTERVAL_KEY, "left"))
    return j.withColumn("price", F.coalesce("node_price", "hub_price")).withColumn(
        "price_source",
        F.when(F.col("node_price").isNotNull(), F.lit("node"))
         .when(F.col("hub_price").isNotNull(), F.lit("hub")),
    ).filter(F.col("price").isNotNull())


def priced_dispatch(sced_raw: DataFrame, points: DataFrame, rt_clean: DataFrame,
                    fallback_hub: str = config.FALLBACK_HUB, parts: int | None = None) -> DataFrame:
    """Every storage dispatch run of a registered battery with its 15-minute real-time price.

    ``points`` is the resolved settlement point per registered resource; runs of
    other resources are dropped (inner join). The price is the resource's own
    point's if present (``node``), else the fallback hub's (``hub``); runs with
    neither are dropped.
    """
    j = price_runs(located_runs(sced_raw, points, parts=parts), rt_clean, fallback_hub)
    return j.select("resource_name", "sced_timestamp", "repeated_hour_flag", "settlement_point",
                    "base_point", "price", "price_source", "delivery_date")


def rt_energy_revenue(priced: DataFrame, minutes: int = config.DISPATCH_MINUTES) -> DataFrame:
    """Real-time energy revenue per battery and day: sum of base point x price x 5/60.

    Discharged and charged MWh are reported as positive amounts.
    """
    h = minutes / 60.0
    p = priced.filter(F.col("base_point").isNotNull())
    mwh = F.col("base_point") * F.lit(h)
    return p.groupBy("resource_name", "delivery_date").agg(
        F.sum(mwh * F.col("price")).alias("rt_revenue"),
        F.coalesce(F.sum(F.when(F.col("base_point") > 0, mwh)), F.lit(0.0)).alias("discharged_mwh"),
        F.coalesce(F.sum(F.when(F.col("base_point") < 0, -mwh)), F.lit(0.0)).alias("charged_mwh"),
        F.count(F.lit(1)).alias("n_runs"),
    )


def meter_intervals(meter_clean: DataFrame) -> DataFrame:
    """Meter readings mapped to the real-time price calendar.

    ``interval_time`` is the interval start. On the autumn daylight-saving day the
    repeated hour 01:00-02:00 is numbered after the first one (intervals 9-12), so
    a reading in hour 1 whose number is four past its wall-clock slot carries the
    repeated-hour flag ``Y``.
    """
    t = F.col("interval_time")
    slot = F.hour(t) * 4 + F.floor(F.minute(t) / 15) + 1
    flag = F.when((F.hour(t) == 1) & (F.col("interval_number") == slot + 4), F.lit("Y")).otherwise(F.lit("N"))
    return meter_clean.select(
        F.col("resource_code").alias("resource_name"), "interval_time", "interval_number", "interval_value",
        F.to_date(t).alias("delivery_date"), (F.hour(t) + 1).alias("delivery_hour"),
        (F.floor(F.minute(t) / 15) + 1).cast("int").alias("delivery_interval"), flag.alias("dst_flag"),
    )


def metered_revenue(meter_clean: DataFrame, points: DataFrame, rt_clean: DataFrame,
                    fallback_hub: str = config.FALLBACK_HUB, factor: float = 1.0) -> DataFrame:
    """Real-time revenue per battery and day from settlement-meter energy.

    Readings are MWh per 15-minute interval (``factor`` scales other units). Null or
    zero readings are dropped; each kept reading is priced at its resource's point,
    else the fallback hub, else dropped.
    """
    readings = meter_intervals(meter_clean).filter(
        F.col("interval_value").isNotNull() & (F.col("interval_value") != 0))
    j = _priced(readings, points, rt_clean, fallback_hub)
    v = F.col("interval_value") * F.lit(factor)
    return j.groupBy("resource_name", "delivery_date").agg(
        F.sum(v * F.col("price")).alias("metered_revenue"),
        F.sum(v).alias("net_mwh"),
        F.count(F.lit(1)).alias("n_intervals"),
    )


def two_settlement_revenue(meter_clean: DataFrame, dam_raw: DataFrame, points: DataFrame, rt_clean: DataFrame,
                           fallback_hub: str = config.FALLBACK_HUB) -> DataFrame:
    """Net energy revenue per battery and day: the day-ahead award at its own price, and what the meter deviates from it at the real-time price.

    A reading is compared with a quarter of its hour's award (0 without one). Days need a priced reading. A battery
    that delivers exactly its award earns its day-ahead revenue alone.
    """
    hour = ["resource_name", "delivery_date", "delivery_hour", "dst_flag"]
    awards = storage_rows(dam_raw).groupBy(
        F.trim("resource_name").alias("resource_name"), C.market_date("delivery_date").alias("delivery_date"),
        F.col("hour_ending").try_cast("int").alias("delivery_hour"), C.flag_or_n("repeated_hour_flag").alias("dst_flag"),
    ).agg(F.coalesce(F.sum("awarded_quantity"), F.lit(0.0)).alias("award_mw"))
    readings = meter_intervals(meter_clean).filter(F.col("interval_value").isNotNull())
    priced = _priced(readings, points, rt_clean, fallback_hub).join(awards, hour, "left")
    deviation = F.col("interval_value") - F.coalesce("award_mw", F.lit(0.0)) / 4
    days = priced.groupBy("resource_name", "delivery_date").agg(
        F.count(F.lit(1)).alias("n_intervals"), F.sum(deviation).alias("deviation_mwh"),
        F.sum(deviation * F.col("price")).alias("deviation_revenue"))
    sold = dam_energy_revenue(dam_raw).select("resource_name", "delivery_date", F.col("net_revenue").alias("day_ahead_revenue"))
    both = days.join(sold, ["resource_name", "delivery_date"], "left").withColumn(
        "day_ahead_revenue", F.coalesce("day_ahead_revenue", F.lit(0.0)))
    return both.select("resource_name", "delivery_date", "n_intervals", "day_ahead_revenue", "deviation_mwh", "deviation_revenue",
                       (F.col("day_ahead_revenue") + F.col("deviation_revenue")).alias("energy_revenue"))


LEDGER_SERVICES = ("regup", "regdown", "rrs", "ecrs", "nonspin")


def daily_ledger(dam_rev: DataFrame, rt_rev: DataFrame, as_rev: DataFrame) -> DataFrame:
    """Gross daily revenue ledger: one row per resource-day found in any input, zero-filled.

    The full outer join of the three inputs is written as a union and one
    aggregation, so the three sides share a single shuffle on (resource, date).
    Real-time dispatch is not netted against the day-ahead award: the ledger is
    gross revenue by market.
    """
    zero = F.lit(0.0)
    svc = {s: zero for s in LEDGER_SERVICES}
    d = dam_rev.select("resource_name", F.col("delivery_date").alias("date"),
                       F.col("net_revenue").alias("dam_energy"), zero.alias("rt_energy"),
                       *[v.alias(k) for k, v in svc.items()])
    r = rt_rev.select("resource_name", F.col("delivery_date").alias("date"), zero.alias("dam_energy"),
                      F.col("rt_revenue").alias("rt_energy"), *[v.alias(k) for k, v in svc.items()])
    a = as_rev.select("resource_name", F.col("delivery_date").alias("date"), zero.alias("dam_energy"),
                      zero.alias("rt_energy"),
                      *[F.when(F.col("service") == k.upper(), F.col("revenue")).otherwise(zero).alias(k)
                        for k in LEDGER_SERVICES])
    return _ledger_rows(d.unionByName(r).unionByName(a))


def _ledger_rows(u: DataFrame) -> DataFrame:
    zero = F.lit(0.0)
    sums = ["dam_energy", "rt_energy", *LEDGER_SERVICES]
    g = u.groupBy("resource_name", "date").agg(*[F.sum(c).alias(c) for c in sums])
    energy = F.col("dam_energy") + F.col("rt_energy")
    total = energy + sum((F.col(s) for s in LEDGER_SERVICES), zero)
    return g.select("resource_name", "date", "dam_energy", "rt_energy", energy.alias("energy"),
                    *LEDGER_SERVICES, total.alias("total"))


def dam_daily(dam_raw: DataFrame, storage_type: str = config.STORAGE_TYPE) -> DataFrame:
    """Day-ahead energy and reserve revenue per battery and day from one scan and one aggregation.

    The same amounts as :func:`dam_energy_revenue` (net) and :func:`as_revenue` (per
    service), computed together: one row per resource-day with a storage row.
    """
    rows = storage_rows(dam_raw, storage_type)
    energy = F.col("awarded_quantity") * F.col("energy_settlement_point_price")
    sums = [F.coalesce(F.sum(energy), F.lit(0.0)).alias("dam_energy")]
    for (service, award, price), name in zip(AS_AWARD_COLUMNS, LEDGER_SERVICES):
        sums.append(F.coalesce(F.sum(_award(award) * F.col(price)), F.lit(0.0)).alias(name))
    return rows.groupBy(F.trim("resource_name").alias("resource_name"),
                        C.market_date("delivery_date").alias("delivery_date")).agg(*sums)


def ledger_from_disclosures(dam_raw: DataFrame, rt_rev: DataFrame) -> DataFrame:
    """The daily ledger from the day-ahead disclosure and real-time revenue (see :func:`daily_ledger`).

    The day-ahead side is one aggregation (:func:`dam_daily`) instead of two, and
    both sides meet in one shuffle on (resource, date). Every resource-day with a
    reserve award also has a storage row, so the rows are those of
    :func:`daily_ledger`.
    """
    zero = F.lit(0.0)
    d = dam_daily(dam_raw).select("resource_name", F.col("delivery_date").alias("date"), "dam_energy",
                                  zero.alias("rt_energy"), *LEDGER_SERVICES)
    r = rt_rev.select("resource_name", F.col("delivery_date").alias("date"), zero.alias("dam_energy"),
                      F.col("rt_revenue").alias("rt_energy"), *[zero.alias(k) for k in LEDGER_SERVICES])
    return _ledger_rows(d.unionByName(r))


def flat_price_estimate(sced_raw: DataFrame, points: DataFrame, rt_clean: DataFrame,
                        default_price: float = 50.0, minutes: int = config.DISPATCH_MINUTES, parts: int | None = None) -> DataFrame:
    """Quick real-time revenue estimate per battery and year at one mean price per point-year.

    Dispatch is first reduced to net MWh per resource and year, so the join to the
    point-year mean prices runs on a handful of rows per resource. A point without a
    price that year uses ``default_price``.
    """
    runs = located_runs(sced_raw, points, parts=parts).filter(F.col("base_point").isNotNull())
    net = runs.groupBy("resource_name", "settlement_point", F.year("delivery_date").alias("year")).agg(
        F.sum(F.col("base_point") * F.lit(minutes / 60.0)).alias("net_mwh"))
    mean = (rt_clean.filter(F.col("price").isNotNull())
            .groupBy("settlement_point", F.year("delivery_date").alias("year"))
            .agg(F.avg("price").alias("mean_price")))
    j = net.join(mean, ["settlement_point", "year"], "left")
    price = F.coalesce("mean_price", F.lit(default_price))
    return j.select("resource_name", "year", "net_mwh", price.alias("point_price"),
                    (F.col("net_mwh") * price).alias("estimate"),
                    F.col("mean_price").isNull().alias("used_default"))


def hourly_mcpc_revenue(dam_raw: DataFrame, storage_type: str = config.STORAGE_TYPE) -> DataFrame:
    """Reserve revenue with one clearing price per hour and service for every battery.

    The hour's prices are those of its first disclosure row (by file, then resource name, over all resource
    types) and applied to every battery's award in that hour; a service without a price in that row earns nothing. This is the quick
    method of early scripts; :func:`as_revenue` with each row's own price is the
    settlement method.
    """
    keys = [C.market_date("delivery_date").alias("delivery_date"),
            F.col("hour_ending").try_cast("int").alias("hour_ending"),
            C.flag_or_n("repeated_hour_flag").alias("repeated_hour_flag")]
    order = F.struct("source_file", "resource_name")
    prices = F.array(*[F.struct(F.lit(s).alias("service"), F.col(p).alias("hour_mcpc")) for s, _, p in AS_AWARD_COLUMNS])
    hourly = dam_raw.groupBy(*keys).agg(F.min_by(prices, order).alias("first")).select(
        "delivery_date", "hour_ending", "repeated_hour_flag", F.inline("first"))
    awards = as_awards_long(dam_raw, storage_type).drop("mcpc")
    j = awards.join(hourly, ["delivery_date", "hour_ending", "repeated_hour_flag", "service"], "left")
    return j.groupBy("resource_name", "delivery_date", "service").agg(
        F.coalesce(F.sum(F.col("award_mw") * F.col("hour_mcpc")), F.lit(0.0)).alias("revenue"),
        F.sum("award_mw").alias("award_mwh"),
    )


def location_premium(sced_raw: DataFrame, points: DataFrame, rt_clean: DataFrame,
                     hub: str = config.MARKET_HUB, minutes: int = config.DISPATCH_MINUTES, parts: int | None = None) -> DataFrame:
    """Real-time revenue at each battery's own node minus the same dispatch priced at the hub.

    Only runs where both the node and the hub have a price count. Runs meet node
    prices co-partitioned (see :func:`located_runs`).
    """
    runs = located_runs(sced_raw, points, parts=parts).filter(F.col("base_point").isNotNull())
    priced = rt_clean.filter(F.col("price").isNotNull())
    node = priced.select(*PRICE_KEY, F.col("price").alias("node_price"))
    hubp = priced.filter(F.col("settlement_point") == hub).select(*INTERVAL_KEY, F.col("price").alias("hub_price"))
    j = runs.join(node, PRICE_KEY, "inner").join(hubp, INTERVAL_KEY, "inner")
    mwh = F.col("base_point") * F.lit(minutes / 60.0)
    out = j.groupBy("resource_name").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.sum(mwh * F.col("node_price")).alias("node_revenue"),
        F.sum(mwh * F.col("hub_price")).alias("hub_revenue"),
    )
    return out.withColumn("premium", F.col("node_revenue") - F.col("hub_revenue"))


# Award columns of the supplemental ancillary-service market (SASM) report that make up each reserve service, and its price.
SASM_SERVICES = {
    "REGUP": (("regup_awarded",), "regup_mcpc"),
    "REGDOWN": (("regdn_awarded",), "regdn_mcpc"),
    "RRS": (("rrspfr_awarded", "rrsffr_awarded", "rrsufr_awarded"), "rrs_mcpc"),
    "ECRS": (("ecrss_awarded",), "ecrs_mcpc"),
    "NONSPIN": (("nspin_awarded",), "nspin_mcpc"),
}


def sasm_revenue(sasm: DataFrame, storage_type: str = config.STORAGE_TYPE) -> DataFrame:
    """Reserve revenue of batteries from supplemental ancillary-service market awards.

    The report has one row per market run, resource and hour, with award columns and a clearing
    price for every service. Each run buys on top of the earlier ones, so their awards add up.
    Returns award x clearing price summed per resource, day and service, like :func:`as_revenue`;
    an award without a price counts in ``award_mwh`` and earns nothing.
    """
    def award(names):
        held = F.coalesce(*names)
        return F.when(held.isNotNull(), sum((F.coalesce(F.col(n), F.lit(0.0)) for n in names), F.lit(0.0)))

    services = F.array(*[F.struct(F.lit(service).alias("service"), award(names).alias("award_mw"), F.col(price).alias("mcpc"))
                         for service, (names, price) in SASM_SERVICES.items()])
    awards = sasm.filter(F.col("resource_type") == storage_type).select(
        F.trim("resource_name").alias("resource_name"), C.market_date("delivery_date").alias("delivery_date"), F.inline(services))
    return (awards.filter(F.col("award_mw").isNotNull()).groupBy("resource_name", "delivery_date", "service")
            .agg(F.coalesce(F.sum(F.col("award_mw") * F.col("mcpc")), F.lit(0.0)).alias("revenue"),
                 F.sum("award_mw").alias("award_mwh")))
