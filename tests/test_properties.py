"""Properties: deduplication is idempotent and order-free; totals agree at every grain."""

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import data_root
from wattlake.operators import consolidate, reports
from wattlake.operators.dedup import latest_by_key
from wattlake.plans.market import Market

RAW_SCHEMA = ("delivery_date string, delivery_hour int, delivery_interval int, settlement_point_name string, "
              "settlement_point_type string, settlement_point_price double, dst_flag string, source_file string")

rows = st.lists(
    st.tuples(st.sampled_from(["11/02/2024", "11/03/2024"]), st.integers(1, 3), st.integers(1, 4),
              st.sampled_from(["P1", "P2"]), st.just("RN"),
              st.one_of(st.none(), st.floats(-50, 500, allow_nan=False).map(lambda x: round(x, 2))),
              st.sampled_from([None, "N", "Y"]),
              st.sampled_from(["rt_spp.20241103.010000.a.csv", "rt_spp.20241103.020000.a.csv",
                               "rt_spp.20241103.000500.a_corr.csv"])),
    min_size=1, max_size=25)


def _as_set(df):
    return sorted(tuple(r) for r in df.select("settlement_point", "delivery_date", "delivery_hour",
                                              "delivery_interval", "dst_flag", "price").collect())


@settings(max_examples=12, deadline=None)
@given(rows)
def test_rt_dedup_ignores_order_and_partitioning_and_is_idempotent(spark, data):
    raw = spark.createDataFrame(data, RAW_SCHEMA)
    once = consolidate.rt_prices(raw)
    shuffled = consolidate.rt_prices(spark.createDataFrame(list(reversed(data)), RAW_SCHEMA).repartition(5))
    assert _as_set(once) == _as_set(shuffled)
    keys = ["settlement_point", "delivery_date", "delivery_hour", "delivery_interval", "dst_flag"]
    assert once.groupBy(*keys).count().filter("count > 1").count() == 0
    twice = latest_by_key(once, keys, consolidate.rt_priority(), keep=["price"])
    assert _as_set(twice) == _as_set(once)


@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 50)), min_size=1, max_size=30))
@settings(max_examples=8, deadline=None)
def test_latest_by_key_takes_the_greatest_priority(spark, pairs):
    df = spark.createDataFrame([(k, p, f"v{p}") for k, p in pairs], "k int, p int, v string")
    got = {r["k"]: r["v"] for r in latest_by_key(df, ["k"], ["p"], keep=["v"]).collect()}
    want = {}
    for k, p in pairs:
        want[k] = max(want.get(k, -1), p)
    assert got == {k: f"v{p}" for k, p in want.items()}


def test_totals_agree_at_every_grain(spark):
    m = Market(spark, os.path.join(data_root(), "sf0.01"))
    daily = m.ledger.agg(F.sum("total")).first()[0]
    monthly = reports.monthly_revenue(m.ledger).agg(F.sum("total")).first()[0]
    annual = reports.annual_revenue(m.ledger, m.master).agg(F.sum("total")).first()[0]
    composition = reports.revenue_composition(m.ledger).agg(F.sum("revenue")).first()[0]
    assert abs(daily - monthly) < 1e-6 * max(1, abs(daily))
    assert abs(daily - annual) < 1e-6 * max(1, abs(daily))
    assert abs(daily - composition) < 1e-6 * max(1, abs(daily))
    assert m.ledger.groupBy("resource_name", "date").count().filter("count > 1").count() == 0
    assert m.ledger.filter(F.col("date") < dt.date(2000, 1, 1)).count() == 0


PRICE_SCHEMA = ("settlement_point string, date date, market string, ts timestamp_ntz, dst_flag string, "
                "hour_ending int, price double, step_minutes int")


@settings(max_examples=6, deadline=None)
@given(st.lists(st.floats(-100, 1000, allow_nan=False).map(lambda x: round(x, 2)), min_size=24, max_size=24),
       st.lists(st.floats(-100, 3000, allow_nan=False).map(lambda x: round(x, 2)), min_size=96, max_size=96))
def test_backtest_state_stays_within_the_battery(spark, da, rt):
    from wattlake.operators import backtest

    day = dt.date(2024, 1, 1)
    rows = [("P", day, "DA", dt.datetime(2024, 1, 1, h), "N", h + 1, p, 60) for h, p in enumerate(da)]
    rows += [("P", day, "RT", dt.datetime(2024, 1, 1, i // 4, 15 * (i % 4)), "N", i // 4 + 1, p, 15)
             for i, p in enumerate(rt)]
    acts = backtest.dispatch_backtest(spark.createDataFrame(rows, PRICE_SCHEMA)).collect()
    assert all(0.0 <= a["state_mwh"] <= 200.0 for a in acts)
    assert all(a["mwh"] >= 0 for a in acts)
    assert all(a["action"] in ("charge", "discharge") for a in acts)
