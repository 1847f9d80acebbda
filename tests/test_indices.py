"""Fleet indices on a handful of batteries, with the expected numbers worked out from the formulas."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattlake import config
from wattlake.operators import indices

LAST_DAY = dt.date(2024, 1, 1)
SPECS = "resource_name string, duration_hours double, commissioning_date date"


def breakdown(spark, rows):
    return spark.createDataFrame(rows, "resource_name string, revenue_per_mw_year double, capacity_mw double")


@pytest.fixture
def three(spark):
    return breakdown(spark, [("A", 100.0, 10.0), ("B", 200.0, 30.0), ("C", 400.0, 10.0)])


@pytest.fixture
def ledger(spark):
    return spark.createDataFrame([("A", LAST_DAY, 1.0)], "resource_name string, date date, total double")


def test_duration_is_scaled_to_two_hours(spark, three):
    specs = spark.createDataFrame([("A", 2.0, None), ("B", 0.5, None), ("C", 8.0, None), ("D", 1.0, None)], SPECS)
    # 100 x sqrt(2 / 2), 200 x sqrt(2 / 0.5), 400 x sqrt(2 / 8)
    row = indices.duration_normalized_index(three, specs).first()
    assert (row["index"], row["n"]) == (pytest.approx(200), 3)


def test_vintage_credits_five_percent_a_year(spark, three, ledger):
    specs = spark.createDataFrame([("A", 2.0, LAST_DAY), ("B", 2.0, dt.date(2020, 1, 1)), ("C", 2.0, dt.date(2025, 1, 1))], SPECS)
    # None for A, four years (1,461 days) for B, none for C, which starts later.
    row = indices.vintage_adjusted_index(three, specs, ledger).first()
    assert (row["index"], row["n"]) == (pytest.approx((100 + 240 + 400) / 3), 3)


def test_vintage_leaves_out_a_tenth_at_each_end(spark, ledger):
    values = [*range(1, 10), 1000]
    fleet = breakdown(spark, [(f"R{v}", float(v), 1.0) for v in values])
    specs = spark.createDataFrame([(f"R{v}", 2.0, LAST_DAY) for v in values], SPECS)
    row = indices.vintage_adjusted_index(fleet, specs, ledger).first()
    assert (row["index"], row["n"]) == (pytest.approx(5.5), 10)


def test_location_is_divided_out(spark):
    hub = config.MARKET_HUB
    fleet = breakdown(spark, [("A", 100.0, 1.0), ("B", 200.0, 1.0), ("C", 400.0, 1.0), ("D", 600.0, 1.0)])
    points = spark.createDataFrame([("A", "CHEAP"), ("B", "DEAR"), ("C", hub), ("D", hub)],
                                   "resource_name string, settlement_point string")
    prices = spark.createDataFrame([(hub, 10.0), (hub, 30.0), ("CHEAP", 10.0), ("DEAR", 40.0), ("DEAR", None)],
                                   "settlement_point string, price double")
    # 100 / 0.5, 200 / 2, 400 and 600; the middle half is 200 and 400.
    row = indices.location_neutral_index(fleet, points, prices).first()
    assert (row["index"], row["n"]) == (pytest.approx(300), 4)


def test_risk_discounts_uneven_months(spark, three):
    monthly = spark.createDataFrame([("A", 10.0), ("A", 10.0), ("B", 10.0), ("B", 30.0)], "resource_name string, total double")
    # B's months have mean 20 and standard deviation 10 x sqrt(2); C has no months.
    expected = (100 * 10 + 200 / (1 + 2**0.5 / 2) * 30 + 400 * 10) / 50
    row = indices.risk_adjusted_index(three, monthly).first()
    assert (row["index"], row["n"]) == (pytest.approx(expected), 3)


def test_composite_weighs_its_parts(spark):
    values = {"capacity_weighted": 100.0, "duration_normalized": 200.0, "location_neutral": 300.0,
              "vintage_adjusted": None, "risk_adjusted": 400.0}
    parts = {name: spark.range(1).select(F.lit(v).cast("double").alias("index")) for name, v in values.items()}
    assert indices.composite_index(parts).first()["composite"] == pytest.approx(30 + 40 + 60 + 0 + 60)


def test_tiers_day_by_day(spark):
    fleet = breakdown(spark, [("A", 100.0, 10.0), ("B", 200.0, 400.0)])
    next_day = LAST_DAY + dt.timedelta(days=1)
    ledger = spark.createDataFrame([("A", LAST_DAY, 10.0), ("B", LAST_DAY, 800.0), ("A", next_day, 30.0), ("B", next_day, 400.0)],
                                   "resource_name string, date date, total double")
    first, second = indices.tiered_indices(ledger, fleet).orderBy("date").collect()
    # Per MW, A earns 1 then 3 and B 2 then 1. B counts as 200 MW; A's score is the floor of 0.1.
    assert first["fleet_index"] == pytest.approx((1 * 10 + 2 * 200) / 210)
    assert first["top25_index"] == pytest.approx((1 * 0.1 + 2 * 1) / 1.1)
    assert first["top10_index"] == pytest.approx(1.5)
    assert first["fleet_change"] is None
    assert second["fleet_change"] == pytest.approx((3 * 10 + 1 * 200) / 210 - (1 * 10 + 2 * 200) / 210)


def test_availability_counts_runs_out_of_service(spark):
    runs = spark.createDataFrame([("A ", "PWRSTR", "ON"), ("A", "PWRSTR", "OUT"), ("A", "PWRSTR", None), ("A", "PWRSTR", "OFF"),
                                  ("G", "GAS", "OUT")], "resource_name string, resource_type string, resource_status string")
    assert [tuple(r) for r in indices.availability(runs).collect()] == [("A", 0.75)]


def test_top_100_takes_batteries_with_six_active_months(spark):
    fleet = breakdown(spark, [("A", 100.0, 30.0), ("B", 200.0, 10.0), ("SMALL", 900.0, 9.0), ("NEW", 900.0, 50.0), ("DOWN", 900.0, 50.0)])
    specs = spark.createDataFrame([("A", 4.0, None), ("B", 1.0, None)], SPECS)
    months = spark.createDataFrame([("A", 2), ("A", 4), ("B", 6), ("SMALL", 12), ("NEW", 5), ("DOWN", 12)], "resource_name string, active_months long")
    up = spark.createDataFrame([("A", 0.8), ("B", 1.0), ("SMALL", 1.0), ("NEW", 1.0), ("DOWN", 0.79)], "resource_name string, availability double")
    got = {r["group"]: (r["index"], r["n"], r["mean_duration_hours"]) for r in indices.top100_index(fleet, specs, months, up).collect()}
    # (100 x 30 + 200 x 10) / 40 MW = 125 for 2.5 hours on average; A has 4 hours and B one.
    assert got == {"all": (pytest.approx(125 * (2 / 2.5)**0.3), 2, 2.5), ">2h": (pytest.approx(100 * 0.5**0.3), 1, 4.0),
                   "<=1h": (pytest.approx(200 * 2**0.3), 1, 1.0)}
