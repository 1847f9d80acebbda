"""Unpacking of report archives: any nesting depth, damaged parts and member order. All archives are made up for the test."""

import io
import zipfile

from pyspark.sql import functions as F
from wattlake.sources.archives import read_archives
from wattlake.sources.price_archives import archived_prices, left_out_archives, unpack_price_archives


def _zipped(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, body in members:
            archive.writestr(name, body)
    return buffer.getvalue()


def test_deep_nesting_damage_and_member_order(spark, tmp_path):
    deep = _zipped([("deep.csv", "h\n1\n")])
    for level in range(6):
        deep = _zipped([(f"level{level}.zip", deep)])
    (tmp_path / "a.zip").write_bytes(_zipped([
        ("prices.csv", "p\n2"), ("broken.zip", b"no archive"), ("about.csv", "a\n3"), ("deep.zip", deep)]))
    (tmp_path / "b.zip").write_bytes(b"no archive either")
    lines = read_archives(spark, str(tmp_path))
    rows = lines.collect()
    assert [r.line for r in rows if r.member and r.member.endswith("deep.csv")] == ["h", "1"]
    assert sorted(r.archive for r in rows if r.member is None) == ["a.zip", "b.zip"]
    assert [r.line for r in rows if r.member == "about.csv"] == ["a", "3"]


def test_price_archives_by_header_and_first_member(spark):
    # Made up: two years with their columns in another order, a damaged archive and one without a year.
    first = _zipped([("readme.txt", "x"), ("p.csv", "Delivery Date,Hour Ending,Settlement Point,Settlement Point Price,Repeated Hour Flag\n"
                                                    '11/03/2019,02:00,"HB, A",1.5,Y\n11/03/2019,24,HB,,N\nnever,1,HB,3,N\n'), ("q.csv", "Point\nHB\n")])
    second = _zipped([("p.csv", "Settlement Point Name,Delivery Interval,Delivery Hour,Delivery Date,Settlement Point Price\nHB,4,1,01/01/2020,-2\n")])
    rows = unpack_price_archives(spark.createDataFrame(
        [("dam_x_2019.zip", first), ("rt_x_2020.zip", second), ("rt_x_2021.zip", second[:80]), ("dam_latest.zip", first)],
        "archive string, content binary"))
    got = archived_prices(rows).select("market", "archive_year", "settlement_point", F.col("interval_start").cast("string"), "dst_flag", "price")
    assert sorted(map(tuple, got.collect())) == [
        ("DayAhead", 2019, "HB", "2019-11-03 23:00:00", "N", None), ("DayAhead", 2019, "HB, A", "2019-11-03 01:00:00", "Y", 1.5),
        ("RealTime15Min", 2020, "HB", "2020-01-01 00:45:00", "N", -2.0)]
    assert sorted(map(tuple, left_out_archives(rows).collect())) == [("dam_latest.zip", "no year"), ("rt_x_2021.zip", "damaged")]
