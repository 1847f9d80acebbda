"""Raw market reports to clean, typed, deduplicated tables.

Each function takes a raw report table as it arrives after unpacking and returns
the consolidated table of that dataset: text dates and hours parsed, the
daylight-saving flag defaulted, calendar columns derived and republished rows
resolved to one row per business key. Writing is left to the caller
(see ``plans.jobs``), so the functions compose into larger plans.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake import config
from wattlake.functions import columns as C
from wattlake.functions import timecols as T
from wattlake.operators.dedup import latest_by_key, latest_in_order, portions
from wattlake.sources import reports as R


# ---------------------------------------------------------------- prices

RT_KEY = ["settlement_point", "delivery_date", "delivery_hour", "delivery_interval", "dst_flag"]


def rt_priority():
    """Which real-time price row wins a key: a correction file, then the later posting, then the file name."""
    return [F.col("source_file").endswith("_corr.csv"), C.posting_stamp("source_file"), F.col("source_file")]


RT_ORDER = ["year", "interval_start", "settlement_point", *[k for k in RT_KEY if k != "settlement_point"]]
DAM_ORDER = ["year", "hour_start", "settlement_point", "delivery_date", "hour_ending", "dst_flag"]


def rt_prices(raw: DataFrame, in_order: bool = False, parts: int | None = None) -> DataFrame:
    """15-minute real-time settlement point prices, one row per point and interval.

    Key: settlement point, delivery date, hour, interval and DST flag (absent = ``N``);
    the autumn repeated hour keeps both copies apart by the flag. A correction file
    (name ending ``_corr.csv``) wins over the original; between files of the same
    kind the later posting stamp wins. ``interval_start`` is
    ``date + (hour - 1) h + (interval - 1) x 15 min``, so hour ending 24 stays on
    its own day. Rows whose date, hour or interval do not parse are dropped. With ``in_order`` the rows
    come sorted by time and point (see :func:`latest_in_order`). With ``parts`` they are dealt into so many partitions by
    key before copies are looked for, which bounds the memory of a task (see :func:`portions`).
    """
    df = raw.select(
        C.market_date("delivery_date").alias("delivery_date"),
        F.col("delivery_hour").try_cast("int").alias("delivery_hour"),
        F.col("delivery_interval").try_cast("int").alias("delivery_interval"),
        C.flag_or_n("dst_flag").alias("dst_flag"),
        F.col("settlement_point_name").alias("settlement_point"),
        F.col("settlement_point_type").alias("point_type"),
        F.col("settlement_point_price").try_cast("double").alias("price"),
        F.col("source_file"),
    ).dropna(subset=["delivery_date", "delivery_hour", "delivery_interval", "settlement_point"])
    start = T.add_minutes(
        T.add_hours(T.day_start("delivery_date"), F.col("delivery_hour") - 1),
        (F.col("delivery_interval") - 1) * config.RT_INTERVAL_MINUTES,
    )
    columns = ["delivery_date", "delivery_hour", "delivery_interval", "dst_flag", "settlement_point",
               "point_type", start.alias("interval_start"), "price", F.year("delivery_date").alias("year"), "source_file"]
    if in_order:
        return latest_in_order(df.select(*columns), RT_ORDER, rt_priority(), parts or portions(raw))
    if parts:
        df = df.repartition(parts, *RT_KEY)
    return latest_by_key(df, RT_KEY, priority=rt_priority(), keep=["point_type", "price", "source_file"]).select(*columns)


def typed_dam_prices(raw: DataFrame) -> DataFrame:
    """Raw day-ahead price rows with typed columns; rows without a valid date, hour or point are dropped."""
    return raw.select(
        C.market_date("delivery_date").alias("delivery_date"),
        C.hour_ending("hour_ending").alias("hour_ending"),
        C.flag_or_n("dst_flag").alias("dst_flag"),
        F.col("settlement_point"),
        F.col("settlement_point_price").try_cast("double").alias("price"),
        F.col("source_file"),
    ).dropna(subset=["delivery_date", "hour_ending", "settlement_point"])


def dam_prices(raw: DataFrame, in_order: bool = False) -> DataFrame:
    """Hourly day-ahead settlement point prices, the latest posting winning per key.

    Hour ending may be written ``7`` or ``07:00``; ``hour_start = date + (HE - 1) h``. With ``in_order`` the rows
    come sorted by time and point.
    """
    if in_order:
        return latest_in_order(with_hour_start(typed_dam_prices(raw)), DAM_ORDER, [C.posting_stamp("source_file"), F.col("source_file")],
                               portions(raw))
    keys = ["settlement_point", "delivery_date", "hour_ending", "dst_flag"]
    return with_hour_start(latest_by_key(typed_dam_prices(raw), keys, priority=[C.posting_stamp("source_file"), "source_file"],
                                         keep=["price", "source_file"]))


def with_hour_start(best: DataFrame) -> DataFrame:
    """Consolidated day-ahead prices with the start of their hour and their year."""
    return best.select(
        "delivery_date", "hour_ending", "dst_flag", "settlement_point",
        T.add_hours(T.day_start("delivery_date"), F.col("hour_ending") - 1).alias("hour_start"),
        "price", F.year("delivery_date").alias("year"), "source_file",
    )


def as_prices(raw: DataFrame) -> DataFrame:
    """Hourly ancillary-service clearing prices (long layout), the latest posting winning."""
    df = raw.select(
        C.market_date("delivery_date").alias("delivery_date"),
        C.hour_ending("hour_ending").alias("hour_ending"),
        C.flag_or_n("dst_flag").alias("dst_flag"),
        F.upper(F.trim("ancillary_type")).alias("service"),
        F.col("mcpc").try_cast("double").alias("mcpc"),
        F.col("source_file"),
    ).dropna(subset=["delivery_date", "hour_ending", "service"])
    keys = ["delivery_date", "hour_ending", "dst_flag", "service"]
    best = latest_by_key(df, keys, priority=[C.posting_stamp("source_file"), "source_file"],
                         keep=["mcpc", "source_file"])
    return best.withColumn("year", F.year("delivery_date"))


def as_price_table(as_clean: DataFrame, products=config.AS_PRICE_PRODUCTS) -> DataFrame:
    """Wide hourly clearing prices: one column per product, null when it has no row.

    Conditional aggregation over the consolidated long table; the product list is
    fixed, so no pass is needed to discover pivot values.
    """
    aggs = [F.max(F.when(F.col("service") == p, F.col("mcpc"))).alias(p.lower()) for p in products]
    return as_clean.groupBy("delivery_date", "hour_ending", "dst_flag").agg(*aggs)


# ---------------------------------------------------------------- disclosures

def rrs_total():
    """RRS award: the sum of its three parts when any is reported, else the old single column."""
    parts = ["rrspfr_awarded", "rrsffr_awarded", "rrsufr_awarded"]
    any_part = F.coalesce(*[F.col(p) for p in parts]).isNotNull()
    summed = sum((F.coalesce(F.col(p), F.lit(0.0)) for p in parts), F.lit(0.0))
    return F.when(any_part, summed).otherwise(F.col("rrs_awarded"))


def dam_awards(raw: DataFrame) -> DataFrame:
    """Typed day-ahead resource disclosure with a unified reserve layout.

    One row per input row. Resource names are trimmed (case kept), the delivery date
    is parsed, ``hour_start`` derived and ``rrs_total`` unifies the old single RRS
    column with its later three-part layout. All source columns are kept.
    """
    date = C.market_date("delivery_date")
    derived = {
        "resource_name": F.trim("resource_name"),
        "delivery_date": date,
        "hour_ending": F.col("hour_ending").try_cast("int"),
        "repeated_hour_flag": C.flag_or_n("repeated_hour_flag"),
        "hour_start": T.add_hours(T.day_start(date), F.col("hour_ending").try_cast("int") - 1),
        "resource_type": F.col("resource_type"),
        "qse": F.col("qse"),
        "settlement_point_name": F.col("settlement_point_name"),
        "awarded_quantity": F.col("awarded_quantity"),
        "energy_price": F.col("energy_settlement_point_price"),
        "rrs_total": rrs_total(),
        "year": F.year(date),
    }
    rest = [F.col(c) for c in raw.columns if c not in derived]
    return raw.select(*[v.alias(k) for k, v in derived.items()], *rest)


def storage_rows(df: DataFrame, storage_type: str = config.STORAGE_TYPE) -> DataFrame:
    """Rows of battery storage resources."""
    return df.filter(F.col("resource_type") == storage_type)


def sced_dispatch(raw: DataFrame, in_order: bool = False) -> DataFrame:
    """5-minute dispatch disclosure without re-posted copies, with market-calendar columns.

    Rows equal in (timestamp, repeated-hour flag, resource) are copies of one
    dispatch run, so the run is kept once; copies are combined before the shuffle.
    ``hour_ending`` is the clock hour + 1, ``slot15`` the quarter within the hour
    and ``interval_start`` the run time floored to its 15-minute interval. With ``in_order`` the rows come in ranges of
    year, month and time for tables that are stored next: they are moved once, not for the copies and again for the files.
    """
    keys = ["sced_timestamp", "repeated_hour_flag", "resource_name"]
    ts = F.col("sced_timestamp")
    if in_order:
        keys = ["year", "month", *keys]
        raw = raw.withColumns({"year": F.year(ts), "month": F.month(ts)}).repartitionByRange(portions(raw), *keys)
    runs = raw.dropDuplicates(keys)
    derived = {
        "delivery_date": F.to_date(ts),
        "hour_ending": F.hour(ts) + 1,
        "slot15": (F.minute(ts) / 15).cast("int"),
        "interval_start": T.floor_to_minutes(ts, config.RT_INTERVAL_MINUTES),
    }
    first = ["sced_timestamp", "repeated_hour_flag", "resource_name", "resource_type"]
    rest = [c for c in raw.columns if c not in (*first, "year", "month")]
    out = runs.select(*first, *[v.alias(k) for k, v in derived.items()], *rest)
    return out.withColumn("year", F.year("delivery_date")).withColumn("month", F.month("delivery_date"))


# ---------------------------------------------------------------- shadow prices

SHADOW_MEASURES = {
    "shadow_price": "ShadowPrice",
    "max_shadow_price": "MaxShadowPrice",
    "limit_mw": "Limit",
    "value_mw": "Value",
    "violated_mw": "ViolatedMW",
}


def _shadow_measures():
    return [R.number(src).alias(dst) for dst, src in SHADOW_MEASURES.items()]


def sced_shadow_prices(lines: DataFrame, family: str = "sced_shadow_prices") -> DataFrame:
    """5-minute constraint shadow prices parsed from raw report lines by header name.

    XML archives and damaged-archive markers are skipped. Timestamps may be 24-hour
    or AM/PM. A row re-posted in another member is kept once; when copies differ,
    the one from the latest archive, member and line wins.
    """
    recs = R.records_by_header(R.usable_lines(lines, family))
    parsed = recs.select(
        T.parse_report_timestamp(R.field("SCEDTimestamp")).alias("sced_timestamp"),
        C.flag_or_n(R.field("RepeatedHourFlag")).alias("repeated_hour_flag"),
        R.field("ConstraintID").try_cast("bigint").alias("constraint_id"),
        R.field("ConstraintName").alias("constraint_name"),
        *_shadow_measures(),
        "archive", "member", "line_no",
    ).dropna(subset=["sced_timestamp", "constraint_id"])
    keys = ["sced_timestamp", "repeated_hour_flag", "constraint_id"]
    best = latest_by_key(parsed, keys, priority=["archive", "member", "line_no"],
                         keep=["constraint_name", *SHADOW_MEASURES, "archive"])
    return best.withColumn("year", F.year("sced_timestamp"))


def dam_shadow_prices(lines: DataFrame, family: str = "dam_shadow_prices") -> DataFrame:
    """Hourly day-ahead constraint shadow prices parsed from raw report lines by header name."""
    recs = R.records_by_header(R.usable_lines(lines, family))
    parsed = recs.select(
        C.market_date(R.field("DeliveryDate")).alias("delivery_date"),
        C.hour_ending(R.field("HourEnding")).alias("hour_ending"),
        C.flag_or_n(R.field("DSTFlag")).alias("dst_flag"),
        R.field("ConstraintID").try_cast("bigint").alias("constraint_id"),
        R.field("ConstraintName").alias("constraint_name"),
        *_shadow_measures(),
        "archive", "member", "line_no",
    ).dropna(subset=["delivery_date", "hour_ending", "constraint_id"])
    keys = ["delivery_date", "hour_ending", "dst_flag", "constraint_id"]
    best = latest_by_key(parsed, keys, priority=["archive", "member", "line_no"],
                         keep=["constraint_name", *SHADOW_MEASURES, "archive"])
    return best.withColumn("year", F.year("delivery_date"))


def skipped_archives(lines: DataFrame) -> DataFrame:
    """Archives a consolidation skips, with the reason: ``xml`` or ``damaged``."""
    return (lines.groupBy("archive")
            .agg(F.max(F.col("member").isNull().cast("int")).alias("_damaged"))
            .select("archive",
                    F.when(F.col("archive").endswith(R.XML_SUFFIX), F.lit("xml"))
                     .when(F.col("_damaged") == 1, F.lit("damaged")).alias("reason"))
            .filter(F.col("reason").isNotNull()))


# ---------------------------------------------------------------- meter readings

def meter_readings(raw: DataFrame) -> DataFrame:
    """Current settlement-meter value per resource and interval: the latest arrival wins.

    Resettlements repeat an interval with a later ``received_at``; ``n_versions``
    counts the readings seen for the interval.
    """
    keys = ["resource_code", "interval_time", "interval_number"]
    return raw.groupBy(*keys).agg(
        F.max_by("interval_value", "received_at").alias("interval_value"),
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_versions"),
    )
