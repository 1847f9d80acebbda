"""Data-quality and profiling reports computed over whole datasets.

Each report is a table, not a printout, so it can be stored, compared between
runs and alerted on. All are aggregations or per-key windows over the raw or
consolidated tables.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake import config
from wattlake.functions import columns as C
from wattlake.functions import timecols as T
from wattlake.operators.consolidate import rrs_total, storage_rows
from wattlake.operators.dedup import portions
from wattlake.sources import reports as R


def _price_keys():
    return [F.col("settlement_point_name").alias("settlement_point"), F.col("delivery_date"),
            F.col("delivery_hour"), F.col("delivery_interval"), C.flag_or_n("dst_flag").alias("dst_flag")]


def duplicate_keys(rt_raw: DataFrame) -> DataFrame:
    """Real-time price keys (point and interval, date as given) found in more than one raw row."""
    g = rt_raw.groupBy(*_price_keys()).agg(F.count(F.lit(1)).alias("n_rows"),
                                  F.count_distinct("settlement_point_price").alias("n_prices"))
    return g.filter(F.col("n_rows") > 1)


def time_gaps(rt_clean: DataFrame, step_minutes: int = 15, max_gap_minutes: int = 60) -> DataFrame:
    """Short holes in each point's price series: neighbouring interval starts more than one
    step and less than ``max_gap_minutes`` apart.

    The window is per settlement point over its distinct interval starts; Spark
    spills a long series to disk rather than holding it in memory.
    """
    starts = rt_clean.select("settlement_point", "interval_start").distinct()
    w = Window.partitionBy("settlement_point").orderBy("interval_start")
    prev = starts.withColumn("gap_start", F.lag("interval_start").over(w))
    minutes = F.timestamp_diff("MINUTE", F.col("gap_start"), F.col("interval_start"))
    return prev.select("settlement_point", "gap_start", F.col("interval_start").alias("gap_end"),
                       minutes.cast("bigint").alias("gap_minutes")).filter(
        (F.col("gap_minutes") > step_minutes) & (F.col("gap_minutes") < max_gap_minutes))


def order_violations(lines: DataFrame, family: str = "sced_shadow_prices", time_field: str = "SCEDTimestamp") -> DataFrame:
    """Whether each raw report file's data rows are in time order, and how many step back in time."""
    recs = R.records_by_header(R.usable_lines(lines, family)).filter(F.col("line_no").isNotNull())
    ts = recs.select("archive", "member", "line_no", T.parse_report_timestamp(R.field(time_field)).alias("ts"))
    w = Window.partitionBy("archive", "member").orderBy("line_no")
    back = F.col("ts") < F.lag("ts").over(w)
    flagged = ts.withColumn("_back", F.coalesce(back, F.lit(False)))
    g = flagged.groupBy("archive", "member").agg(F.count_if("_back").alias("n_violations"))
    files = R.usable_lines(lines, family).select("archive", "member").distinct()
    j = files.join(g, ["archive", "member"], "left")
    n = F.coalesce("n_violations", F.lit(0)).cast("bigint")
    return j.select("archive", "member", (n == 0).alias("in_order"), n.alias("n_violations"))


def quality_summary(rt_raw: DataFrame, rt_clean: DataFrame) -> DataFrame:
    """One-row health report of the real-time price data.

    The raw and the clean rows are read once each: the raw ones are counted by key, the clean ones by point and interval.
    """
    held = rt_raw.groupBy(*_price_keys()).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("settlement_point_price").isNull()).alias("nulls"))
    raw = held.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("raw_rows"), F.count_distinct("settlement_point").alias("distinct_points"),
                   F.count_if(F.col("n") > 1).alias("duplicate_keys"), F.coalesce(F.sum("nulls"), F.lit(0)).alias("null_prices"))
    starts = rt_clean.groupBy("settlement_point", "interval_start").agg(F.count(F.lit(1)).alias("n"))
    minutes = F.timestamp_diff("MINUTE", F.lag("interval_start").over(
        Window.partitionBy("settlement_point").orderBy("interval_start")), F.col("interval_start"))
    clean = starts.withColumn("minutes", minutes).agg(
        F.count_if((F.col("minutes") > 15) & (F.col("minutes") < 60)).alias("gaps"), F.coalesce(F.sum("n"), F.lit(0)).alias("clean_rows"))
    return raw.join(clean, how="cross").select("raw_rows", "distinct_points", "duplicate_keys", "gaps", "clean_rows", "null_prices")


def verify_stored_tables(stored: DataFrame, gap_datasets=("RT_Settlement_Point_Prices",), step_minutes: int = 15,
                         max_gap_minutes: int = 60) -> DataFrame:
    """Audit of a stored price table (``dataset, year, interval_start, location, dst_flag``) as its files lie, per dataset and year.

    Counts rows, locations, keys held twice, holes in the series of ``gap_datasets`` (see :func:`time_gaps`) and files in which a
    row is earlier than the one before it. The rows of a location and year are brought together once for all counts of keys.
    """
    group = ["dataset", "year"]
    parts = portions(stored)
    series = stored.select(*group, "location", "interval_start", "dst_flag").repartition(parts, *group, "location")
    keys = series.groupBy(*group, "location", "interval_start", "dst_flag").agg(F.count(F.lit(1)).alias("n"))
    sizes = keys.groupBy(*group).agg(F.sum("n").alias("n_rows"), F.count_distinct("location").alias("n_locations"),
                                     F.count_if(F.col("n") > 1).alias("duplicate_keys"))
    starts = series.filter(F.col("dataset").isin(*gap_datasets)).select(*group, "location", "interval_start").distinct()
    minutes = F.timestamp_diff("MINUTE", F.lag("interval_start").over(
        Window.partitionBy(*group, "location").orderBy("interval_start")), F.col("interval_start"))
    gaps = starts.withColumn("minutes", minutes).groupBy(*group).agg(
        F.count_if((F.col("minutes") > step_minutes) & (F.col("minutes") < max_gap_minutes)).alias("gaps"))
    rows = stored.select(*group, "interval_start", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place")).repartition(
        parts, *group, "file")
    back = F.col("interval_start") < F.lag("interval_start").over(Window.partitionBy(*group, "file").orderBy("place"))
    unsorted = rows.withColumn("back", back).filter("back").groupBy(*group).agg(F.count_distinct("file").alias("unsorted_files"))
    count = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    return sizes.join(gaps, group, "left").join(unsorted, group, "left").select(
        *group, "n_rows", "n_locations", "duplicate_keys", count("gaps").alias("gaps"), count("unsorted_files").alias("unsorted_files"),
        (F.col("duplicate_keys") + count("gaps") + count("unsorted_files")).alias("issues"))


def schema_evolution(lines: DataFrame) -> DataFrame:
    """Columns seen per report family over time, classed by name as price, time or location."""
    headers = lines.filter((F.col("line_no") == 1) & F.col("member").isNotNull()
                           & ~F.col("archive").endswith(R.XML_SUFFIX))
    cols = headers.select(R.archive_family().alias("family"), R.archive_date().alias("d"), "archive", "member",
                          F.explode(F.array_distinct(F.transform(F.split("line", ","), lambda x: F.trim(x))))
                          .alias("column_name"))
    g = cols.groupBy("family", "column_name").agg(
        F.count_distinct("archive", "member").alias("n_files"),
        F.min("d").alias("first_date"), F.max("d").alias("last_date"))

    def has(*words):
        cond = F.lit(False)
        for w in words:
            cond = cond | F.col("column_name").contains(w)
        return cond

    return g.select("family", "column_name", "n_files", "first_date", "last_date",
                    has("Price", "LMP", "MCPC").alias("is_price"),
                    has("Date", "Time", "Hour", "Interval").alias("is_time"),
                    has("SettlementPoint", "Bus", "Resource", "Zone").alias("is_location"))


def file_inventory(dam_raw: DataFrame, storage_type: str = config.STORAGE_TYPE) -> DataFrame:
    """Files, rows and storage rows per disclosure report family and year, from the file names."""
    pat = r"-(\d{2})-([A-Za-z]{3})-(\d{2})\.csv$"
    yy = F.regexp_extract("source_file", pat, 3)
    year = F.when(yy != "", F.when(yy.cast("int") < 50, yy.cast("int") + 2000).otherwise(yy.cast("int") + 1900))
    family = F.regexp_replace("source_file", pat, "")
    return dam_raw.groupBy(family.alias("family"), year.cast("int").alias("year")).agg(
        F.count_distinct("source_file").alias("n_files"), F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("resource_type") == storage_type).alias("storage_rows"))


def _award_products():
    return [("ENERGY", F.col("awarded_quantity")), ("REGUP", F.col("regup_awarded")),
            ("REGDOWN", F.col("regdown_awarded")), ("RRS", rrs_total()),
            ("ECRS", F.col("ecrssd_awarded")), ("NONSPIN", F.col("nonspin_awarded"))]


def award_profile(dam_raw: DataFrame, storage_type: str = config.STORAGE_TYPE) -> DataFrame:
    """Count, mean and sum of positive awards per battery and product, plus fleet rows (``*``).

    The per-battery and fleet groupings come from one scan through grouping sets.
    """
    rows = storage_rows(dam_raw, storage_type).select(
        F.trim("resource_name").alias("resource_name"),
        F.inline(F.array(*[F.struct(F.lit(p).alias("product"), v.alias("mw")) for p, v in _award_products()])),
    ).filter(F.col("mw") > 0)
    g = rows.groupingSets([["resource_name", "product"], ["product"]], "resource_name", "product").agg(
        F.count(F.lit(1)).alias("n_positive"), F.avg("mw").alias("mean_mw"), F.sum("mw").alias("sum_mw"),
        F.grouping("resource_name").alias("_fleet"))
    name = F.when(F.col("_fleet") == 1, F.lit("*")).otherwise(F.col("resource_name"))
    return g.select(name.alias("resource_name"), "product", "n_positive", "mean_mw", "sum_mw")


MCPC_COLUMNS = (("REGUP", "regup_mcpc"), ("REGDOWN", "regdown_mcpc"), ("RRS", "rrs_mcpc"),
                ("ECRS", "ecrs_mcpc"), ("NONSPIN", "nonspin_mcpc"))


def mcpc_profile(dam_raw: DataFrame) -> DataFrame:
    """Minimum, mean and maximum positive clearing price of each reserve service."""
    long = dam_raw.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("service"), F.col(c).alias("p")) for s, c in MCPC_COLUMNS]))).filter(F.col("p") > 0)
    return long.groupBy("service").agg(F.count(F.lit(1)).alias("n"), F.min("p").alias("min_mcpc"),
                                       F.avg("p").alias("mean_mcpc"), F.max("p").alias("max_mcpc"))


DEPLOYMENT_COLUMNS = ("as_regup", "as_regdn", "as_rrs", "as_ecrs", "as_nsrs")


def deployment_profile(sced_clean: DataFrame, storage_type: str = config.STORAGE_TYPE) -> DataFrame:
    """How often and how much batteries carry each reserve service in 5-minute dispatch.

    One aggregation over the dispatch table, then reshaped to one row per column.
    """
    s = storage_rows(sced_clean, storage_type)
    aggs = []
    for c in DEPLOYMENT_COLUMNS:
        aggs += [F.count_if(F.col(c) > 0).alias(f"{c}_np"), F.avg(F.when(F.col(c) > 0, F.col(c))).alias(f"{c}_mp"),
                 F.count_if(F.col(c) != 0).alias(f"{c}_nz")]
    g = s.agg(*aggs)
    return g.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("service_column"), F.col(f"{c}_np").alias("n_positive"),
                 F.col(f"{c}_mp").alias("mean_positive"), F.col(f"{c}_nz").alias("n_nonzero"))
        for c in DEPLOYMENT_COLUMNS])))


def dispatch_profile(sced_clean: DataFrame, storage_type: str = config.STORAGE_TYPE) -> DataFrame:
    """Fleet dispatch mix: discharging, charging and idle runs and the extreme base points."""
    s = storage_rows(sced_clean, storage_type).filter(F.col("base_point").isNotNull())
    bp = F.col("base_point")
    return s.agg(F.count_if(bp > 0).alias("discharging"), F.count_if(bp < 0).alias("charging"),
                 F.count_if(bp == 0).alias("idle"), F.max(bp).alias("max_base_point"),
                 F.min(bp).alias("min_base_point"))


def route_reports(lines: DataFrame) -> DataFrame:
    """One row per archive: report family, status (``xml``, ``damaged`` or ``report``) and sizes."""
    g = lines.groupBy("archive").agg(
        F.max(F.col("member").isNull().cast("int")).alias("_damaged"),
        F.count_distinct("member").alias("n_members"),
        F.count_if(F.col("line_no") > 1).alias("n_data_lines"))
    status = (F.when(F.col("archive").endswith(R.XML_SUFFIX), F.lit("xml"))
              .when(F.col("_damaged") == 1, F.lit("damaged")).otherwise(F.lit("report")))
    return g.select("archive", R.archive_family().alias("family"), status.alias("status"), "n_members",
                    "n_data_lines")


def drop_year_mismatch(lines: DataFrame) -> DataFrame:
    """Report files whose first data row falls in another year than their archive name's date.

    The first data row's time is its ``SCEDTimestamp`` or ``DeliveryDate``, found by
    header name. Consolidation can exclude these files when asked to.
    """
    routes = route_reports(lines).filter(F.col("status") == "report").select("archive")
    ok = lines.join(routes, "archive", "left_semi").filter(F.col("member").isNotNull())
    recs = R.records_by_header(ok)
    ts = F.coalesce(F.to_date(T.parse_report_timestamp(R.field("SCEDTimestamp"))),
                    C.market_date(R.field("DeliveryDate")))
    first = recs.groupBy("archive", "member").agg(F.min_by(ts, F.col("line_no")).alias("d"))
    out = first.select("archive", "member", F.year(R.archive_date()).alias("file_year"),
                       F.year("d").alias("row_year"))
    return out.filter(F.col("file_year") != F.col("row_year"))


def without_wrong_years(lines: DataFrame) -> DataFrame:
    """Report lines without the files that :func:`drop_year_mismatch` lists; damaged-archive markers stay."""
    return lines.join(drop_year_mismatch(lines).select("archive", "member"), ["archive", "member"], "left_anti")


def unregistered_storage(runs: DataFrame) -> DataFrame:
    """Dispatch of storage resources that the master list lacks, and that no revenue report therefore covers."""
    return runs.groupBy(F.trim("resource_name").alias("resource_name")).agg(
        F.count(F.lit(1)).alias("n_runs"), F.min("sced_timestamp").alias("first_run"), F.max("sced_timestamp").alias("last_run"),
        F.max("hsl").alias("max_capacity_mw"))
