"""Price and constraint reports of different families in one layout, on small made-up rows."""

from datetime import date, datetime

from pyspark.sql import functions as F

from wattlake.operators import arbitrage

PRICE = "settlement_point_price double, dst_flag string, source_file string"


def _lines(spark):
    sced = "SCEDTimestamp,RepeatedHourFlag,ConstraintID,ConstraintName,ShadowPrice"
    rows = [
        ("sced_shadow_prices.20240101.zip", "a.csv", 1, sced),
        ("sced_shadow_prices.20240101.zip", "a.csv", 2, "01/01/2024 06:05:00,N,1,LINE1,10"),
        ("sced_shadow_prices.20240101.zip", "a.csv", 3, "01/01/2024 06:10:00,,1,LINE1,30"),
        ("sced_shadow_prices.20240102.zip", "old.csv", 1, sced),
        ("sced_shadow_prices.20240102.zip", "old.csv", 2, "12/31/2023 06:10:00,N,1,LINE1,99"),
        ("sced_shadow_prices.20240103.zip", "headless.csv", 2, "01/03/2024 06:10:00,N,1,LINE1,99"),
        ("dam_shadow_prices.20240101.zip", "d.csv", 1, "DeliveryDate,HourEnding,ConstraintName,ShadowPrice"),
        ("dam_shadow_prices.20240101.zip", "d.csv", 2, "01/01/2024,07:00,LINE1,5"),
        ("dam_shadow_prices.20240104.zip", None, None, "damaged"),
    ]
    return spark.createDataFrame(rows, "archive string, member string, line_no int, line string")


def test_capture_is_earned_over_achievable_value(spark):
    days = [date(2024, 1, 1), date(2024, 1, 2)]
    ledger = spark.createDataFrame([("B", days[0], 300.0), ("B", days[1], 100.0)], "resource_name string, date date, energy double")
    daily = spark.createDataFrame([("U1", days[0], 300.0, 100.0), ("U2", days[0], 200.0, 50.0), ("U1", days[1], 0.0, 300.0)],
                                  "unit_name string, date date, da_revenue double, rt_revenue double")
    specs = spark.createDataFrame([("U1", " B"), ("U2", "B "), ("U3", None)], "unit_name string, resource_name string")
    got = arbitrage.arbitrage_capture(ledger, daily, specs).select("days", "earned", "potential", F.round("capture", 9))
    assert tuple(got.first()) == (2, 400.0, 800.0, 0.5)
