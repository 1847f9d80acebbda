"""The market jobs: each takes a Spark session and a data folder and returns a DataFrame.

A data folder holds the raw report tables (see ``sources.tables``). Jobs that
produce stored tables write them below the session's checkpoint folder (a fresh
run folder each time, see ``sources.workspace``) or below ``out`` when given, and
return the table read back from what was written.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake import config
from wattlake.config import BatteryConfig
from wattlake.operators import (
    arbitrage,
    backtest,
    consolidate,
    indices,
    mixed_reports,
    patterns,
    price_history,
    quality,
    registry,
    reports,
    settlement,
)
from wattlake.plans.market import Market
from wattlake.sources import price_archives, sinks
from wattlake.sources.tables import read_table, table_path
from wattlake.sources.workspace import files_state, run_folder, shared_tables


def _out(spark, out, job):
    return out or run_folder(spark, job)


def _write_read(spark, df, path, partition_cols=("year",), in_order=False, cols=None):
    sinks.write_partitioned(df, path, partition_cols, in_order=in_order)
    back = spark.read.parquet(path)
    return back.select(*(cols or df.columns))


# =============================================================== consolidation

RT_COLUMNS = ["delivery_date", "delivery_hour", "delivery_interval", "dst_flag", "settlement_point",
              "point_type", "interval_start", "price", "year"]


def consolidate_rt_prices(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Raw real-time price reports to the clean 15-minute price table, stored by year.

    Rows of each year are written in interval-start and point order.
    """
    df = consolidate.rt_prices(Market(spark, root).raw("rt_prices"), in_order=True)
    return _write_read(spark, df.select(*RT_COLUMNS), _out(spark, out, "rt_prices"), in_order=True, cols=RT_COLUMNS)


def consolidate_dam_prices(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Raw day-ahead price reports to the clean hourly price table, stored by year in order of time and point."""
    cols = ["delivery_date", "hour_ending", "dst_flag", "settlement_point", "hour_start", "price", "year"]
    df = consolidate.dam_prices(Market(spark, root).raw("dam_prices"), in_order=True)
    return _write_read(spark, df.select(*cols), _out(spark, out, "dam_prices"), in_order=True, cols=cols)


def consolidate_as_prices(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Republished ancillary-service clearing price reports to one hourly table, stored by year."""
    cols = ["delivery_date", "hour_ending", "dst_flag", "service", "mcpc"]
    df = Market(spark, root).as_clean.select(*cols, "year")
    return _write_read(spark, df, _out(spark, out, "as_prices"), cols=cols)


def _report_lines(spark: SparkSession, root: str, skip_wrong_years: bool) -> DataFrame:
    lines = Market(spark, root).raw("report_lines")
    return quality.without_wrong_years(lines) if skip_wrong_years else lines


SHADOW_COLUMNS = ["constraint_id", "constraint_name", "shadow_price", "max_shadow_price", "limit_mw",
                  "value_mw", "violated_mw"]


def consolidate_sced_shadow_prices(spark: SparkSession, root: str, out: str = None,
                                   skip_wrong_years: bool = False) -> DataFrame:
    """Archived 5-minute shadow-price report lines to one typed table, stored by year.

    The archives skipped as XML or damaged are written beside the table
    (``skipped_archives``) so they can be followed up. With ``skip_wrong_years`` the files
    that :func:`drop_year_mismatch` lists are left out.
    """
    lines = _report_lines(spark, root, skip_wrong_years)
    path = _out(spark, out, "sced_shadow_prices")
    consolidate.skipped_archives(lines).write.mode("overwrite").parquet(path + "/skipped_archives")
    cols = ["sced_timestamp", "repeated_hour_flag", *SHADOW_COLUMNS]
    df = consolidate.sced_shadow_prices(lines).select(*cols, "year")
    return _write_read(spark, df, path + "/table", cols=cols)


def consolidate_dam_shadow_prices(spark: SparkSession, root: str, out: str = None,
                                  skip_wrong_years: bool = False) -> DataFrame:
    """Archived day-ahead shadow-price report lines to one typed hourly table, stored by year."""
    lines = _report_lines(spark, root, skip_wrong_years)
    cols = ["delivery_date", "hour_ending", "dst_flag", *SHADOW_COLUMNS]
    df = consolidate.dam_shadow_prices(lines).select(*cols, "year")
    return _write_read(spark, df, _out(spark, out, "dam_shadow_prices"), cols=cols)


def consolidate_dam_awards(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Day-ahead resource disclosures to one typed table with a unified reserve layout, stored by year."""
    df = consolidate.dam_awards(Market(spark, root).dam)
    return _write_read(spark, df, _out(spark, out, "dam_awards"))


def consolidate_sced_dispatch(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """5-minute dispatch disclosures without re-posted copies, stored by year and month."""
    df = consolidate.sced_dispatch(Market(spark, root).raw("sced_dispatch"), in_order=True)
    cols = [c for c in df.columns if c not in ("year", "month")]
    return _write_read(spark, df, _out(spark, out, "sced_dispatch"), partition_cols=("year", "month"), in_order=True, cols=cols)


def consolidate_mixed_reports(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Price and constraint reports of every family in one table, stored by dataset and year.

    Beside the table lie the files that were left out, with the reason (``left_out_files``), and
    the columns that each dataset's files have (``columns_seen``).
    """
    m = Market(spark, root)
    tables = m.raw("dam_prices"), m.raw("rt_prices"), m.raw("report_lines")
    path = _out(spark, out, "mixed_reports")
    mixed_reports.left_out_files(tables[-1]).write.mode("overwrite").parquet(path + "/left_out_files")
    mixed_reports.columns_seen(*tables).write.mode("overwrite").parquet(path + "/columns_seen")
    return _write_read(spark, mixed_reports.mixed_reports(*tables), path + "/table", partition_cols=("dataset", "year"),
                       in_order=True, cols=[*mixed_reports.KEYS, "price", "year"])


def verify_stored_tables(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the stored price and constraint tables by dataset and year; they are stored first if no run has done so."""
    state = files_state(spark, [table_path(root, name) for name in ("dam_prices", "rt_prices", "report_lines")])
    folder = shared_tables(spark, "mixed_reports_by_state", state, lambda out: consolidate_mixed_reports(spark, root, out))
    return quality.verify_stored_tables(spark.read.parquet(f"{folder}/table"))


def load_historical_prices(spark: SparkSession, root: str) -> DataFrame:
    """Typed prices of the yearly hub and zone archives, each with its archive and the year in its name."""
    return price_archives.archived_prices(price_archives.unpack_price_archives(read_table(spark, root, "historical_price_archives")))


def hub_price_history(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """One continuous hub and zone price history of both markets, stored by market and year.

    The archives that gave nothing are written beside it (``left_out_archives``).
    """
    m = Market(spark, root)
    path = _out(spark, out, "hub_price_history")
    price_archives.unpack_price_archives(m.raw("historical_price_archives")).write.mode("overwrite").parquet(f"{path}/archive_rows")
    rows = spark.read.parquet(f"{path}/archive_rows")
    price_archives.left_out_archives(rows).write.mode("overwrite").parquet(f"{path}/left_out_archives")
    history = price_history.hub_price_history(price_archives.archived_prices(rows), m.da, m.rt)
    return _write_read(spark, history, f"{path}/table", partition_cols=("market", "year"), cols=history.columns)


def congestion_by_constraint(spark: SparkSession, root: str) -> DataFrame:
    """Which constraints bind each month, at what shadow price, and whether the day-ahead market foresaw them."""
    rows = mixed_reports.shadow_rows(Market(spark, root).raw("report_lines"))
    return mixed_reports.congestion_by_constraint(mixed_reports.one_per_interval(rows))


def congestion_by_slot(spark: SparkSession, root: str) -> DataFrame:
    """At which quarter-hours of the day real-time constraints bind, and how hard, per year."""
    return mixed_reports.congestion_by_slot(consolidate.sced_shadow_prices(Market(spark, root).raw("report_lines")))


def as_price_table(spark: SparkSession, root: str) -> DataFrame:
    """Wide hourly ancillary-service clearing prices of the nine day-ahead products."""
    return consolidate.as_price_table(Market(spark, root).as_clean)


def read_price_series(spark: SparkSession, root: str, points=(config.FALLBACK_HUB, config.MARKET_HUB),
                      start: date = date(2024, 11, 1), end: date = date(2024, 11, 30)) -> DataFrame:
    """Long price series of ``points`` over an inclusive date range, from both markets.

    The point filter reaches the Parquet scans; the date filter is on a key of the
    deduplication, so Catalyst applies it before the aggregation.
    """
    m = Market(spark, root)
    pts = list(points)
    rt = consolidate.rt_prices(m.raw("rt_prices").filter(F.col("settlement_point_name").isin(pts)))
    da = consolidate.dam_prices(m.raw("dam_prices").filter(F.col("settlement_point").isin(pts)))
    rng = lambda c: F.col(c).between(F.lit(start), F.lit(end)) & F.col("price").isNotNull()
    a = da.filter(rng("delivery_date")).select(F.col("hour_start").alias("ts"), "dst_flag", "settlement_point",
                                               F.lit("DayAhead").alias("market"), "price")
    b = rt.filter(rng("delivery_date")).select(F.col("interval_start").alias("ts"), "dst_flag", "settlement_point",
                                               F.lit("RealTime15Min").alias("market"), "price")
    return a.unionByName(b)


# =============================================================== registry

def storage_master_list(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Battery master list from the day-ahead disclosures, written for the settlement job."""
    df = Market(spark, root).master
    path = _out(spark, out, "master_list")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def resource_activity(spark: SparkSession, root: str) -> DataFrame:
    """Storage disclosure rows per resource status and per resource."""
    return registry.resource_activity(Market(spark, root).dam)


def resolved_settlement_points(spark: SparkSession, root: str) -> DataFrame:
    """Every registered battery's settlement point: the override if any, else the master point."""
    return Market(spark, root).points


def units_registered(spark: SparkSession, root: str) -> DataFrame:
    """Battery units matched to the master list."""
    m = Market(spark, root)
    return registry.units_registered(m.specs, m.master)


def unit_point_map(spark: SparkSession, root: str) -> DataFrame:
    """Battery units with their settlement point, power and duration."""
    return Market(spark, root).units


def storage_name_search(spark: SparkSession, root: str) -> DataFrame:
    """Storage-looking names in resource, unit and scheduling-entity columns."""
    m = Market(spark, root)
    return registry.storage_name_search([
        ("dam_awards", m.dam, ["resource_name", "qse"]),
        ("battery_specs", m.specs, ["unit_name", "resource_name"]),
    ])


# =============================================================== settlement

def as_awards_long(spark: SparkSession, root: str) -> DataFrame:
    """Battery reserve awards, one row per resource, hour and service."""
    return Market(spark, root).awards_long


def as_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Day-ahead reserve revenue per battery, day and service."""
    return Market(spark, root).as_rev.select("resource_name", "delivery_date", "service", "revenue", "award_mwh")


def dam_energy_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Day-ahead energy revenue per battery and day."""
    return Market(spark, root).dam_rev


def priced_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """Battery dispatch runs with the real-time price of their interval and its source."""
    return Market(spark, root).priced.drop("delivery_date")


def rt_energy_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Real-time energy revenue per battery and day from 5-minute base points."""
    return Market(spark, root).rt_rev


def metered_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Real-time revenue per battery and day from settlement-meter energy."""
    m = Market(spark, root)
    return settlement.metered_revenue(m.meters, m.points, m.rt)


def two_settlement_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Net energy revenue per battery and day: day-ahead awards plus metered deviations at real-time prices."""
    m = Market(spark, root)
    return settlement.two_settlement_revenue(m.meters, m.dam, m.points, m.rt)


def daily_ledger(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """The settlement job: gross daily revenue ledger of every battery.

    Stores the master list and the ledger, by year, for all reports to start from, and a headered CSV copy of the ledger; returns
    the ledger as stored. ``out`` names a folder for further copies of the tables.
    """
    m = Market(spark, root, settled=True)
    path = _out(spark, out, "settlement_exports")
    led = m.ledger
    if out:
        m.master.write.mode("overwrite").parquet(path + "/master_list")
        led = _write_read(spark, led.withColumn("year", F.year("date")), path + "/ledger", cols=led.columns)
    sinks.export_csv(led, path + "/ledger_csv", max_rows=None)
    return led


def sasm_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Reserve revenue per battery, day and service from supplemental market awards."""
    return settlement.sasm_revenue(read_table(spark, root, "sasm_awards"))


def hourly_mcpc_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Reserve revenue with one clearing price per hour and service applied to every battery."""
    return settlement.hourly_mcpc_revenue(Market(spark, root).dam)


def flat_price_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Quick real-time revenue estimate per battery and year at one mean price per point-year."""
    m = Market(spark, root)
    return settlement.flat_price_estimate(m.raw("sced_dispatch"), m.points, m.rt, parts=m.parts)


def location_premium(spark: SparkSession, root: str) -> DataFrame:
    """Real-time revenue at each battery's node minus the same dispatch at the market hub."""
    m = Market(spark, root)
    return settlement.location_premium(m.raw("sced_dispatch"), m.points, m.rt, parts=m.parts)


# =============================================================== reports

def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per battery by stream."""
    return Market(spark, root, settled=True).monthly


def annual_revenue(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Yearly revenue per battery with $/MW, $/MWh and stream shares; writes the annual table."""
    df = Market(spark, root, settled=True).annual
    return _write_read(spark, df, _out(spark, out, "annual_revenue"), cols=df.columns)


def annualized_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Each battery's revenue streams scaled to a full year, and revenue per MW-year."""
    return Market(spark, root, settled=True).breakdown


def portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.portfolio_summary(Market(spark, root, settled=True).breakdown)


def market_index(spark: SparkSession, root: str) -> DataFrame:
    return reports.market_index(Market(spark, root, settled=True).breakdown)


def strategy_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.strategy_mix(Market(spark, root, settled=True).breakdown)


def performance_tiers(spark: SparkSession, root: str) -> DataFrame:
    b = Market(spark, root, settled=True).breakdown
    return reports.performance_tiers(b, reports.market_index(b))


def market_report(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Every section of the fleet's market report, from the stored ledger alone; writes the report table."""
    m = Market(spark, root, settled=True)
    path = _out(spark, out, "market_report")
    report = reports.market_report(m.breakdown, m.ledger)
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*report.columns)


def _operating_features(spark: SparkSession, root: str) -> DataFrame:
    settled, m = Market(spark, root, settled=True), Market(spark, root)
    return patterns.operating_features(settled.breakdown, m.priced, m.as_rev)


def operating_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each battery's mean dispatch per clock hour and mean award per reserve service, as shares of its power."""
    return patterns.operating_profile(_operating_features(spark, root))


def operating_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Batteries grouped into ``k`` operating patterns by their profile, with the distance to the pattern's mean."""
    path = run_folder(spark, "operating_features")
    _operating_features(spark, root).write.parquet(path)
    return patterns.similar_rows(spark.read.parquet(path), k).select("resource_name", "cluster", "distance", "features")


def fleet_by_point(spark: SparkSession, root: str) -> DataFrame:
    """Which batteries share a settlement point, with their power and the real-time prices they meet there."""
    m = Market(spark, root)
    return patterns.fleet_by_point(m.batteries, registry.resources_by_point(m.points), m.rt)


def cycling_report(spark: SparkSession, root: str) -> DataFrame:
    """How hard each battery works per month: energy in and out, efficiency, full cycles and revenue per cycle."""
    m = Market(spark, root, settled=True)
    return reports.cycling_report(m.meters, m.master, m.specs, m.monthly)


def leaderboard(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return reports.leaderboard(Market(spark, root, settled=True).breakdown, n)


def top_per_year(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return reports.top_per_year(Market(spark, root, settled=True).annual, "revenue_per_mw", n)


def top_resources(spark: SparkSession, root: str) -> DataFrame:
    m = Market(spark, root, settled=True)
    return reports.top_resources(m.master, m.ledger)


def yearly_market_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.yearly_market_summary(Market(spark, root, settled=True).annual)


def energy_share_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.energy_share_stats(Market(spark, root, settled=True).annual)


def energy_share_trend(spark: SparkSession, root: str, since: int = 2022) -> DataFrame:
    return reports.energy_share_trend(reports.energy_share_stats(Market(spark, root, settled=True).annual), since)


def monthly_trends(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_trends(Market(spark, root, settled=True).ledger)


def revenue_composition(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_composition(Market(spark, root, settled=True).ledger)


def cumulative_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.cumulative_revenue(Market(spark, root, settled=True).ledger)


def market_daily_rolling(spark: SparkSession, root: str) -> DataFrame:
    return reports.market_daily_rolling(Market(spark, root, settled=True).ledger)


def operational_flags(spark: SparkSession, root: str) -> DataFrame:
    m = Market(spark, root, settled=True)
    return reports.operational_flags(m.ledger, m.master)


def monthly_matrix(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return reports.monthly_matrix(Market(spark, root, settled=True).ledger, n)


def resource_year_grid(spark: SparkSession, root: str) -> DataFrame:
    m = Market(spark, root, settled=True)
    return reports.resource_year_grid(m.master, m.ledger)


def as_share_at_mean_price(spark: SparkSession, root: str) -> DataFrame:
    return reports.as_share_at_mean_price(Market(spark, root).dam)


def resource_year_export(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """The yearly per-battery revenue table exported as headered CSV, Arrow IPC and Parquet by year."""
    df = Market(spark, root, settled=True).annual
    path = _out(spark, out, "resource_year_export")
    stored = _write_read(spark, df, path + "/parquet", cols=df.columns)
    sinks.export_csv(stored, path + "/csv")
    sinks.export_arrow(stored, path + "/arrow")
    return stored


# =============================================================== arbitrage

def day_ahead_premium(spark: SparkSession, root: str) -> DataFrame:
    """Day-ahead minus real-time price per settlement point, month and hour of the day."""
    m = Market(spark, root)
    return arbitrage.day_ahead_premium(m.da, m.rt)


def tbx_windows(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """TB1, TB2 and TB4 arbitrage windows of every point and day in both markets.

    Also exports the results as JSON Lines, nested with the battery configuration.
    """
    cfg = BatteryConfig()
    w = arbitrage.tbx_windows(Market(spark, root).prices, cfg)
    path = _out(spark, out, "tbx")
    w.write.mode("overwrite").parquet(path + "/windows")
    stored = spark.read.parquet(path + "/windows").select(*w.columns)
    sinks.export_json(arbitrage.tbx_json_rows(stored, cfg), path + "/json")
    return stored


def _tbx_daily(m: Market) -> DataFrame:
    units = m.units.filter(F.col("capacity_mw").isNotNull() & F.col("duration_hours").isNotNull())
    windows = arbitrage.tbx_windows(m.prices, BatteryConfig(power_mw=1.0), x_hours=(2,))
    blended = backtest.blended_revenue(m.prices, units.select("settlement_point", "duration_hours"))
    return arbitrage.tbx_daily(units, m.prices, windows, blended)


def tbx_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per battery unit and day: day-ahead, real-time and blended arbitrage revenue."""
    return _tbx_daily(Market(spark, root, settled=True, store_prices=True))


def arbitrage_capture(spark: SparkSession, root: str) -> DataFrame:
    """Settled energy revenue of each battery against its price-only benchmark, by month."""
    m = Market(spark, root, settled=True, store_prices=True)
    return arbitrage.arbitrage_capture(m.ledger, _tbx_daily(m), m.specs)


def best_strategy(spark: SparkSession, root: str) -> DataFrame:
    return arbitrage.best_strategy(_tbx_daily(Market(spark, root, settled=True, store_prices=True)))


def tbx_summary(spark: SparkSession, root: str) -> DataFrame:
    m = Market(spark, root, settled=True, store_prices=True)
    return arbitrage.tbx_summary(arbitrage.best_strategy(_tbx_daily(m)), m.prices)


def rt_spike_intervals(spark: SparkSession, root: str) -> DataFrame:
    return backtest.rt_spike_intervals(Market(spark, root).prices)


def daily_price_bands(spark: SparkSession, root: str) -> DataFrame:
    return backtest.daily_price_bands(Market(spark, root).prices)


def dispatch_backtest(spark: SparkSession, root: str) -> DataFrame:
    return backtest.dispatch_backtest(Market(spark, root).prices)


def pair_cycles(spark: SparkSession, root: str) -> DataFrame:
    return backtest.pair_cycles(Market(spark, root).prices)


def dam_arbitrage_potential(spark: SparkSession, root: str) -> DataFrame:
    m = Market(spark, root)
    return arbitrage.dam_arbitrage_potential(m.batteries, m.prices)


def rt_range_potential(spark: SparkSession, root: str) -> DataFrame:
    m = Market(spark, root)
    return arbitrage.rt_range_potential(m.batteries, m.prices)


def modelled_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    m = Market(spark, root)
    return arbitrage.modelled_daily_revenue(m.batteries, m.prices, m.da)


def modelled_annual_revenue(spark: SparkSession, root: str) -> DataFrame:
    m = Market(spark, root)
    return arbitrage.modelled_annual_revenue(m.batteries, m.prices)


# =============================================================== data quality

def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(Market(spark, root).raw("rt_prices"))


def time_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.time_gaps(Market(spark, root).rt)


def order_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_violations(Market(spark, root).raw("report_lines"))


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    m = Market(spark, root)
    return quality.quality_summary(m.raw("rt_prices"), m.rt)


def schema_evolution(spark: SparkSession, root: str) -> DataFrame:
    return quality.schema_evolution(Market(spark, root).raw("report_lines"))


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    return quality.file_inventory(Market(spark, root).dam)


def award_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.award_profile(Market(spark, root).dam)


def mcpc_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.mcpc_profile(Market(spark, root).dam)


def deployment_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.deployment_profile(Market(spark, root).storage_runs)


def dispatch_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.dispatch_profile(Market(spark, root).storage_runs)


def route_reports(spark: SparkSession, root: str) -> DataFrame:
    return quality.route_reports(Market(spark, root).raw("report_lines"))


def drop_year_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.drop_year_mismatch(Market(spark, root).raw("report_lines"))


def unregistered_storage(spark: SparkSession, root: str) -> DataFrame:
    """Storage resources that are dispatched but missing from the master list, with the runs that go unsettled."""
    m = Market(spark, root)
    return quality.unregistered_storage(registry.registered_rows(m.storage_runs, m.master, invert=True))


# =============================================================== indices

def capacity_weighted_index(spark: SparkSession, root: str) -> DataFrame:
    return indices.capacity_weighted_index(Market(spark, root, settled=True).breakdown)


def duration_normalized_index(spark: SparkSession, root: str) -> DataFrame:
    m = Market(spark, root, settled=True)
    return indices.duration_normalized_index(m.breakdown, m.specs)


def vintage_adjusted_index(spark: SparkSession, root: str) -> DataFrame:
    m = Market(spark, root, settled=True)
    return indices.vintage_adjusted_index(m.breakdown, m.specs, m.ledger)


def location_neutral_index(spark: SparkSession, root: str) -> DataFrame:
    m = Market(spark, root, settled=True, store_prices=True)
    return indices.location_neutral_index(m.breakdown, m.points, m.rt)


def risk_adjusted_index(spark: SparkSession, root: str) -> DataFrame:
    m = Market(spark, root, settled=True)
    return indices.risk_adjusted_index(m.breakdown, m.monthly)


def composite_index(spark: SparkSession, root: str) -> DataFrame:
    m = Market(spark, root, settled=True, store_prices=True)
    return indices.composite_index({
        "capacity_weighted": indices.capacity_weighted_index(m.breakdown),
        "duration_normalized": indices.duration_normalized_index(m.breakdown, m.specs),
        "location_neutral": indices.location_neutral_index(m.breakdown, m.points, m.rt),
        "vintage_adjusted": indices.vintage_adjusted_index(m.breakdown, m.specs, m.ledger),
        "risk_adjusted": indices.risk_adjusted_index(m.breakdown, m.monthly),
    })


def strategy_composite_index(spark: SparkSession, root: str) -> DataFrame:
    """Fleet benchmark blended from the benchmarks of the operating strategies."""
    m = Market(spark, root, settled=True)
    return indices.strategy_composite_index(m.breakdown, m.rt_rev)


def top100_index(spark: SparkSession, root: str) -> DataFrame:
    m = Market(spark, root, settled=True)
    return indices.top100_index(m.breakdown, m.specs, m.annual, indices.availability(m.storage_runs))


def top100_subindices(spark: SparkSession, root: str) -> DataFrame:
    """Sub-indices of the 100 largest eligible batteries by duration, strategy and age."""
    m = Market(spark, root, settled=True)
    runs = consolidate.storage_rows(m.raw("sced_dispatch")).distinct()
    return indices.top100_subindices(m.breakdown, m.specs, m.ledger, indices.availability(runs))


def tiered_indices(spark: SparkSession, root: str) -> DataFrame:
    m = Market(spark, root, settled=True)
    return indices.tiered_indices(m.ledger, m.breakdown)


def nodal_basis(spark: SparkSession, root: str) -> DataFrame:
    return indices.nodal_basis(Market(spark, root).rt)
