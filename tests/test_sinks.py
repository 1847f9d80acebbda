"""Sinks round-trip, and registry helpers on small made-up tables."""

import glob
import os
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from wattlake.operators import registry
from wattlake.sources import sinks

SCHEMA = "resource_name string, year int, total double"
ROWS = [("BAT1", 2024, 10.5), ("BAT2", 2024, -3.25), ("BAT1", 2025, 7.0), ("BAT3", 2025, None)]


def test_parquet_csv_arrow_json_round_trip(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    out = tempfile.mkdtemp(prefix="wattlake-sinks-", dir="/tmp")
    want = df.toPandas()

    sinks.write_partitioned(df, f"{out}/parquet", sort_cols=("resource_name",))
    assert sorted(d for d in os.listdir(f"{out}/parquet") if d.startswith("year=")) == ["year=2024", "year=2025"]
    assert_same(spark.read.parquet(f"{out}/parquet").select(*df.columns), want, "parquet")

    assert sinks.export_csv(df, f"{out}/csv")
    back = spark.read.option("header", True).schema(SCHEMA).csv(f"{out}/csv")
    assert_same(back, want, "csv")
    assert not sinks.export_csv(df, f"{out}/csv_small", max_rows=2)
    assert not os.path.exists(f"{out}/csv_small")

    files = sinks.export_arrow(df, f"{out}/arrow")
    assert sum(n for _, n in files) == len(ROWS)
    tables = [pa.ipc.open_file(p).read_all() for p in glob.glob(f"{out}/arrow/*.arrow")]
    arrow_rows = sorted(tuple(r.values()) for t in tables for r in t.to_pylist())
    assert arrow_rows == sorted(ROWS, key=lambda r: (r[0], r[1]))

    sinks.export_json(df, f"{out}/json")
    assert_same(spark.read.schema(SCHEMA).json(f"{out}/json"), want, "json")


def test_arrow_export_replaces_an_earlier_one_or_leaves_it(spark, tmp_path):
    folder = tmp_path / "arrow"
    df = spark.createDataFrame(ROWS, SCHEMA)
    sinks.export_arrow(df.repartition(4), str(folder))
    failing = df.withColumn("total", F.when(F.col("year") == 2025, F.raise_error(F.lit("made up"))).otherwise(F.col("total")).cast("double"))
    with pytest.raises(Exception, match="made up"):
        sinks.export_arrow(failing.repartition(4), str(folder))
    assert os.listdir(tmp_path) == ["arrow"]
    assert sum(pa.ipc.open_file(p).read_all().num_rows for p in glob.glob(f"{folder}/*.arrow")) == 4
    sinks.export_arrow(df.limit(1), str(folder))
    assert [pa.ipc.open_file(p).read_all().num_rows for p in glob.glob(f"{folder}/*.arrow")] == [1]


def test_registered_rows_and_resources_by_point(spark):
    master = spark.createDataFrame([("BAT1", "N1"), ("BAT2", "N1"), ("BAT3", "N2")],
                                   "resource_name string, settlement_point string")
    facts = spark.createDataFrame([("BAT1 ",), ("BAT9",), ("BAT3",)], "resource_name string")
    inside = sorted(r[0] for r in registry.registered_rows(facts, master).collect())
    outside = sorted(r[0] for r in registry.registered_rows(facts, master, invert=True).collect())
    assert inside == ["BAT1 ", "BAT3"] and outside == ["BAT9"]
    by_point = {r["settlement_point"]: r["resources"] for r in registry.resources_by_point(master).collect()}
    assert by_point == {"N1": ["BAT1", "BAT2"], "N2": ["BAT3"]}
