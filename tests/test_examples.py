"""Hand-computed cases: small inputs built here whose answers are worked out from the formulas."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattlake.config import BatteryConfig
from wattlake.operators import arbitrage, backtest, consolidate, indices, reports, settlement

DAY = dt.date(2024, 1, 1)
PRICE_SCHEMA = ("settlement_point string, date date, market string, ts timestamp_ntz, dst_flag string, "
                "hour_ending int, price double, step_minutes int")


def hourly(spark, prices, market="DA", point="TEST_NODE"):
    """One day of hourly prices (``prices[h]`` for hour h) in the long price layout."""
    rows = [(point, DAY, market, dt.datetime(2024, 1, 1, h), "N", h + 1, float(p), 60) for h, p in enumerate(prices)]
    return spark.createDataFrame(rows, PRICE_SCHEMA)


def quarter_hourly(spark, hour_prices, point="TEST_NODE"):
    """Real-time quarter-hours each priced like their hour."""
    rows = [(point, DAY, "RT", dt.datetime(2024, 1, 1, h, 15 * q), "N", h + 1, float(p), 15)
            for h, p in enumerate(hour_prices) for q in range(4)]
    return spark.createDataFrame(rows, PRICE_SCHEMA)


# $20 in hours 0-5 and 21-23, $100 in hours 18-20, $50 otherwise.
TEST_CURVE = [20 if h <= 5 or h >= 21 else 100 if 18 <= h <= 20 else 50 for h in range(24)]


def windows(df):
    return {r["x_hours"]: r for r in df.collect()}


def test_tbx_on_the_test_curve(spark):
    w = windows(arbitrage.tbx_windows(hourly(spark, TEST_CURVE)))
    assert w[1]["spread"] == pytest.approx(80) and w[1]["revenue"] == pytest.approx(6800)
    assert w[2]["spread"] == pytest.approx(80) and w[2]["revenue"] == pytest.approx(13600)
    assert w[2]["charge_start"] == dt.datetime(2024, 1, 1, 0) and w[2]["charge_end"] == dt.datetime(2024, 1, 1, 2)
    assert w[2]["discharge_start"] == dt.datetime(2024, 1, 1, 19)
    assert w[2]["discharge_end"] == dt.datetime(2024, 1, 1, 21)
    assert w[4]["spread"] == pytest.approx(67.5) and w[4]["revenue"] == pytest.approx(22950)


def test_tb2_published_example(spark):
    prices = [50.0] * 24
    prices[2], prices[3], prices[17], prices[18] = 18.0, 19.0, 95.0, 88.0
    w = windows(arbitrage.tbx_windows(hourly(spark, prices), x_hours=(2,)))
    assert w[2]["spread"] == pytest.approx(73) and w[2]["revenue"] == pytest.approx(12410)


def test_tb2_needs_four_prices_and_the_minimum_spread(spark):
    assert arbitrage.tbx_windows(hourly(spark, [10, 20, 30]), x_hours=(2,)).count() == 0
    below = [10.0, 10.0, 14.99, 14.99]
    assert arbitrage.tbx_windows(hourly(spark, below), x_hours=(2,)).count() == 0
    exact = [10.0, 10.0, 15.0, 15.0]
    assert arbitrage.tbx_windows(hourly(spark, exact), x_hours=(2,)).count() == 1


def test_tbx_is_linear_in_power(spark):
    small = arbitrage.tbx_windows(hourly(spark, TEST_CURVE), BatteryConfig(power_mw=1.0), x_hours=(2,)).first()
    big = arbitrage.tbx_windows(hourly(spark, TEST_CURVE), BatteryConfig(power_mw=250.0), x_hours=(2,)).first()
    assert big["revenue"] == pytest.approx(250 * small["revenue"])


def test_dam_arbitrage_potential_on_the_test_curve(spark):
    bats = spark.createDataFrame([("B1", "TEST_NODE", 100.0)], "resource_name string, settlement_point string, mw double")
    v = arbitrage.dam_arbitrage_potential(bats, hourly(spark, TEST_CURVE)).first()["value"]
    assert v == pytest.approx(200 * (95 - 20 / 0.95))


def test_blended_backtest_one_cycle(spark):
    da = [10.0 * (h + 1) for h in range(24)]
    prices = hourly(spark, da).unionByName(quarter_hourly(spark, da))
    acts = backtest.dispatch_backtest(prices).orderBy("interval_start").collect()
    assert [(a["interval_start"].hour, a["action"]) for a in acts] == [(0, "charge"), (22, "discharge"),
                                                                       (23, "discharge")]
    assert all(0 <= a["state_mwh"] <= 200 for a in acts)
    cycles = backtest.pair_cycles(prices).collect()
    assert len(cycles) == 1 and cycles[0]["n_cycles"] == 1
    assert cycles[0]["revenue"] == pytest.approx(18700)


def test_blended_backtest_strict_bands_on_the_test_curve(spark):
    prices = hourly(spark, TEST_CURVE).unionByName(quarter_hourly(spark, TEST_CURVE))
    bands = backtest.daily_price_bands(prices).first()
    assert (bands["p10"], bands["p90"]) == (20.0, 100.0)
    assert backtest.dispatch_backtest(prices).count() == 0


DAM_RAW = ("resource_name string, resource_type string, delivery_date string, hour_ending int, "
           "repeated_hour_flag string, awarded_quantity double, energy_settlement_point_price double, "
           "regup_awarded double, regup_mcpc double, regdown_awarded double, regdown_mcpc double, "
           "rrs_awarded double, rrspfr_awarded double, rrsffr_awarded double, rrsufr_awarded double, rrs_mcpc double, "
           "ecrssd_awarded double, ecrs_mcpc double, nonspin_awarded double, nonspin_mcpc double")


def dam_rows(spark):
    # made up for the test: one battery charging at $20 in HE1 and discharging at $100 in HE2 with reserves.
    return spark.createDataFrame([
        ("BAT1 ", "PWRSTR", "01/01/2024", 1, "N", -10.0, 20.0, 5.0, 4.0, None, None,
         None, 1.0, 2.0, 3.0, 10.0, None, None, None, None),
        ("BAT1", "PWRSTR", "01/01/2024", 2, "N", 10.0, 100.0, None, None, None, None,
         None, None, None, None, None, None, None, None, None),
    ], DAM_RAW)


def test_dam_energy_and_reserve_revenue(spark):
    r = settlement.dam_energy_revenue(dam_rows(spark)).first()
    assert (r["resource_name"], r["charging_revenue"], r["discharging_revenue"], r["net_revenue"]) == \
        ("BAT1", -200.0, 1000.0, 800.0)
    rev = {x["service"]: x["revenue"] for x in settlement.as_revenue(settlement.as_awards_long(dam_rows(spark))).collect()}
    assert rev == {"REGUP": 20.0, "RRS": 60.0}


def rt_dispatch(spark):
    sced = spark.createDataFrame(
        [("BAT1", "PWRSTR", dt.datetime(2024, 1, 1, 0, m, 15), "N", 12.0) for m in (0, 5, 10)],
        "resource_name string, resource_type string, sced_timestamp timestamp_ntz, repeated_hour_flag string, "
        "base_point double")
    points = spark.createDataFrame([("BAT1", "NODE1")], "resource_name string, settlement_point string")
    rt = spark.createDataFrame([("NODE1", DAY, 1, 1, "N", 40.0)],
                               "settlement_point string, delivery_date date, delivery_hour int, "
                               "delivery_interval int, dst_flag string, price double")
    return settlement.rt_energy_revenue(settlement.priced_dispatch(sced, points, rt))


def test_rt_energy_revenue(spark):
    r = rt_dispatch(spark).first()
    assert r["discharged_mwh"] == pytest.approx(3.0) and r["rt_revenue"] == pytest.approx(120.0)
    assert r["n_runs"] == 3


def test_ledger_and_annualized_breakdown(spark):
    dam = dam_rows(spark)
    ledger = settlement.daily_ledger(settlement.dam_energy_revenue(dam), rt_dispatch(spark),
                                     settlement.as_revenue(settlement.as_awards_long(dam)))
    row = ledger.first()
    assert row["energy"] == pytest.approx(920) and row["total"] == pytest.approx(1000)
    master = spark.createDataFrame([("BAT1", 10.0)], "resource_name string, max_capacity_mw double")
    b = reports.annualized_breakdown(ledger, master).first()
    assert b["total_annual"] == pytest.approx(365000) and b["revenue_per_mw_year"] == pytest.approx(36500)


def breakdown(spark, rows):
    return spark.createDataFrame(rows, "resource_name string, revenue_per_mw_year double, capacity_mw double, "
                                       "energy_annual double, ancillary_annual double, total_annual double")


def test_market_index_fixed_positions(spark):
    b = breakdown(spark, [(f"R{i}", float(v), 1.0, 0.0, 0.0, 0.0) for i, v in enumerate([1, 2, 3, 4, 0, -1])])
    m = reports.market_index(b).first()
    assert (m["n"], m["mean"], m["median"], m["p25"], m["p75"], m["p90"]) == (4, 2.5, 2.5, 2.0, 4.0, 4.0)


def test_market_index_of_nothing_is_zero(spark):
    m = reports.market_index(breakdown(spark, [("R0", -5.0, 1.0, 0.0, 0.0, 0.0)])).first()
    assert (m["n"], m["mean"], m["median"], m["p90"]) == (0, 0.0, 0.0, 0.0)


def test_performance_tiers_of_four(spark):
    b = breakdown(spark, [(f"R{i}", float(v), 1.0, 0.0, 0.0, 0.0) for i, v in enumerate([40, 30, 20, 10])])
    ranks = sorted(r["percentile_rank"] for r in reports.performance_tiers(b, reports.market_index(b)).collect())
    assert ranks == [25.0, 50.0, 75.0, 100.0]


def test_capacity_weighted_index(spark):
    b = breakdown(spark, [("A", 150000.0, 100.0, 0.0, 0.0, 0.0), ("B", 120000.0, 50.0, 0.0, 0.0, 0.0),
                          ("C", 180000.0, 25.0, 0.0, 0.0, 0.0)])
    assert indices.capacity_weighted_index(b).first()["index"] == pytest.approx(145714.2857, rel=1e-6)


def test_interval_start_of_hour_ending_24(spark):
    raw = spark.createDataFrame(
        [("12/31/2023", 24, 4, "HB_TEST", "HU", 31.5, None, "rt_spp.20231231.235959.x.csv")],
        "delivery_date string, delivery_hour int, delivery_interval int, settlement_point_name string, "
        "settlement_point_type string, settlement_point_price double, dst_flag string, source_file string")
    r = consolidate.rt_prices(raw).first()
    assert r["interval_start"] == dt.datetime(2023, 12, 31, 23, 45) and r["dst_flag"] == "N"


def test_correction_wins_whatever_its_posting_time(spark):
    schema = ("delivery_date string, delivery_hour int, delivery_interval int, settlement_point_name string, "
              "settlement_point_type string, settlement_point_price double, dst_flag string, source_file string")
    rows = [("11/03/2024", 2, 1, "P", "RN", 10.0, "N", "rt_spp.20241103.020000.p.csv"),
            ("11/03/2024", 2, 1, "P", "RN", 12.0, "N", "rt_spp.20241103.010000.p_corr.csv"),
            ("11/03/2024", 2, 1, "P", "RN", 30.0, "Y", "rt_spp.20241103.030000.p.csv")]
    raw = spark.createDataFrame(rows, schema)
    got = {r["dst_flag"]: r["price"] for r in consolidate.rt_prices(raw).collect()}
    assert got == {"N": 12.0, "Y": 30.0}
    again = consolidate.rt_prices(raw.unionByName(raw).repartition(3))
    assert {r["dst_flag"]: r["price"] for r in again.collect()} == got


def test_sasm_revenue_adds_runs_and_skips_other_types(spark):
    # made up for the test: two runs buy regulation down for one hour; the non-spin award has no price.
    rows = [("1", "BAT1 ", "PWRSTR", 4.0, None, None, None, 3.0, None), ("2", "BAT1", "PWRSTR", 1.0, 2.0, 0.5, 1.0, 5.0, 10.0),
            ("1", "GEN1", "CCGT", 9.0, 9.0, 9.0, 9.0, 9.0, 9.0)]
    df = spark.createDataFrame(rows, "sasm_id string, resource_name string, resource_type string, regdn_awarded double, "
                                     "rrspfr_awarded double, rrsufr_awarded double, nspin_awarded double, regdn_mcpc double, rrs_mcpc double")
    df = df.withColumn("delivery_date", F.lit("01/01/2024")).withColumns({
        c: F.lit(None).cast("double") for c in ("regup_awarded", "rrsffr_awarded", "ecrss_awarded", "regup_mcpc", "ecrs_mcpc", "nspin_mcpc")})
    got = {(r["resource_name"], r["service"]): (r["revenue"], r["award_mwh"]) for r in settlement.sasm_revenue(df).collect()}
    assert got == {("BAT1", "REGDOWN"): (17.0, 5.0), ("BAT1", "RRS"): (25.0, 2.5), ("BAT1", "NONSPIN"): (0.0, 1.0)}


def test_drop_year_mismatch_finds_a_file_spanning_new_year(spark):
    from wattlake.operators import quality

    # made up for the test: an archive dated 2025-01-01 whose first data row is still in 2024.
    schema = "archive string, member string, line_no int, line string"
    header = "SCEDTimestamp,RepeatedHourFlag,ConstraintID,ConstraintName,ShadowPrice"
    lines = spark.createDataFrame([
        ("sced_shadow_prices.20250101.zip", "a.csv", 1, header),
        ("sced_shadow_prices.20250101.zip", "a.csv", 2, "12/31/2024 11:55:17 PM,N,1,X,5.0"),
        ("sced_shadow_prices.20250101.zip", "a.csv", 3, "01/01/2025 00:00:17,N,1,X,6.0"),
        ("sced_shadow_prices.20250101.zip", "b.csv", 1, header),
        ("sced_shadow_prices.20250101.zip", "b.csv", 2, "01/01/2025 00:05:17,N,1,X,6.0"),
        ("sced_shadow_prices.20250101_xml.zip", "c.xml", 1, "<xml/>"),
    ], schema)
    got = [(r["member"], r["file_year"], r["row_year"]) for r in quality.drop_year_mismatch(lines).collect()]
    assert got == [("a.csv", 2025, 2024)]


def test_hourly_prices_come_from_the_first_row_even_without_one(spark):
    # Made up: the first file's first resource has no price for regulation up.
    rows = [("11/01/2024", 1, "N", "PWRSTR", "BAT", 10.0, 2.0, 7.0, 3.0, "f1"), ("11/01/2024", 1, "N", "GAS", "A", None, None, None, 5.0, "f1")]
    df = spark.createDataFrame(rows, "delivery_date string, hour_ending int, repeated_hour_flag string, resource_type string, resource_name string, "
                               "regup_awarded double, regdown_awarded double, regup_mcpc double, regdown_mcpc double, source_file string")
    missing = ["rrs_awarded", "rrspfr_awarded", "rrsffr_awarded", "rrsufr_awarded", "ecrssd_awarded", "nonspin_awarded", "rrs_mcpc", "ecrs_mcpc",
               "nonspin_mcpc"]
    df = df.withColumns({c: F.lit(None).cast("double") for c in missing})
    got = {r["service"]: r["revenue"] for r in settlement.hourly_mcpc_revenue(df).collect()}
    assert got == {"REGUP": 0.0, "REGDOWN": 10.0}
