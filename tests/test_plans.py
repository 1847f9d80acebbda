"""Plan checks: filters reach the Parquet scans, small sides are broadcast, settlement stays in the JVM."""

import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import data_root
from wattlake.operators import consolidate, reports
from wattlake.plans import jobs
from wattlake.plans.market import SETTLED_TABLES, Market


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_point_filter_reaches_the_price_scans(spark):
    df = jobs.read_price_series(spark, os.path.join(data_root(), "sf0.01"))
    text = df._jdf.queryExecution().optimizedPlan().toString() + plan_of(df)
    assert "PushedFilters: [IsNotNull(settlement_point_name), In(settlement_point_name" in plan_of(df) or \
        "In(settlement_point_name" in text


def test_scans_read_only_needed_columns(spark):
    m = Market(spark, os.path.join(data_root(), "sf0.01"))
    text = plan_of(m.rt_rev)
    assert "ReadSchema: struct<sced_timestamp:timestamp_ntz,repeated_hour_flag:string,resource_name:string" in text
    for unused in ("telemetered_net_output", "output_schedule", "as_regup", "hsl:"):
        assert unused not in text
    assert "EqualTo(resource_type,PWRSTR)" in text


def test_registry_is_broadcast_and_no_python_in_settlement(spark):
    m = Market(spark, os.path.join(data_root(), "sf0.01"))
    text = plan_of(m.ledger)
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_dispatch_is_shuffled_once_before_the_price_join(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        m = Market(spark, os.path.join(data_root(), "sf0.01"))
        df = m.priced
        df.count()
        text = df._jdf.queryExecution().executedPlan().toString()
        final = text.split("== Initial Plan ==")[0]
        exchanges = [line for line in final.splitlines() if "Exchange hashpartitioning(settlement_point" in line]
        assert "SortMergeJoin" in final
        assert len([line for line in exchanges if "REPARTITION" in line]) == 1, exchanges
        assert len(exchanges) == 3, exchanges  # dispatch, all prices and the fallback hub's prices
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_backtest_shuffles_consolidated_prices_once(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_of(jobs.dispatch_backtest(spark, os.path.join(data_root(), "sf0.01")))
        assert "Join" not in text
        assert text.count("FileScan parquet") == 2  # day-ahead and real-time prices
        assert text.count("Exchange hashpartitioning(") == 3  # one for each consolidation, one by point and day
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_settlement_stores_no_prices(spark):
    m = Market(spark, os.path.join(data_root(), "sf0.01"), settled=True)
    stored = {part for t in (m.master, m.ledger, m.rt, m.da) for f in t.inputFiles() for part in f.split("/")}
    assert {"master", "ledger"} <= stored
    assert not {"rt", "da"} & stored


def test_reports_start_from_the_settlement_of_an_earlier_run(spark, tmp_path):
    source = os.path.join(data_root(), "sf0.001")
    for name in SETTLED_TABLES:
        shutil.copy(os.path.join(source, f"{name}.parquet"), tmp_path)
    first, second = (Market(spark, str(tmp_path), settled=True) for _ in range(2))
    reports.market_report(first.breakdown, first.ledger).count()
    later = reports.market_report(second.breakdown, second.ledger)
    assert second.settlement_folder == first.settlement_folder
    stored = os.path.basename(first.settlement_folder)
    assert later.inputFiles() and all(f"/{stored}/" in f for f in later.inputFiles())
    assert str(tmp_path) not in plan_of(later)
    # A further report file settles the fleet anew.
    shutil.move(tmp_path / "point_overrides.parquet", tmp_path / "first.parquet")
    (tmp_path / "point_overrides.parquet").mkdir()
    shutil.move(tmp_path / "first.parquet", tmp_path / "point_overrides.parquet" / "first.parquet")
    assert Market(spark, str(tmp_path), settled=True).settlement_folder != first.settlement_folder


def test_prices_are_sorted_once_for_deduplication_and_storage(spark):
    raw = Market(spark, os.path.join(data_root(), "sf0.01")).raw("rt_prices")
    text = plan_of(consolidate.rt_prices(raw, in_order=True)).split("== Initial Plan ==")[0]
    assert text.count("Sort [") == 1 and text.count("Exchange ") == 1


def test_stored_files_follow_the_data_and_keep_time_order(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.01")
    for job in (jobs.consolidate_rt_prices, jobs.consolidate_dam_prices, jobs.consolidate_sced_dispatch):
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # many input tasks
        try:
            stored = job(spark, root, str(tmp_path / job.__name__))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert len(stored.inputFiles()) <= 4, job.__name__
    rows = spark.read.parquet(str(tmp_path / "consolidate_rt_prices")).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"), "interval_start")
    back = F.col("interval_start") < F.lag("interval_start").over(Window.partitionBy("file").orderBy("place"))
    assert rows.select(back.alias("back")).filter("back").count() == 0
