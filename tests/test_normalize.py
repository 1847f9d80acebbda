"""Normalisation operators and the header-name CSV scan on small made-up inputs."""

import csv
import tempfile

from pyspark.sql import functions as F
from wattlake.sources.csv_reports import read_reports


def test_read_reports_binds_values_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="wattlake-reports-", dir="/tmp")
    # made up for the test: two report files with their columns in different orders, and an empty file.
    with open(f"{folder}/a.csv", "w") as fh:
        fh.write("DeliveryDate,SettlementPoint,Price\n01/01/2024,P1,10.5\n")
    with open(f"{folder}/b.csv", "w") as fh:
        fh.write("Price,DeliveryDate,SettlementPoint,Extra\n20.5,01/02/2024,P2,z\n")
    with open(f"{folder}/c.csv", "w") as fh:
        fh.write("")
    with open(f"{folder}/d.csv", "w") as fh:
        fh.write("DeliveryDate,SettlementPoint\n01/01/2024,P3\n")
    rows, left_out = read_reports(spark, folder, "SettlementPoint string, Price double, Extra string", required=("Price",))
    assert sorted(map(tuple, rows.collect())) == [("P1", 10.5, None, "a.csv"), ("P2", 20.5, "z", "b.csv")]
    assert sorted(map(tuple, left_out.collect())) == [("c.csv", "empty"), ("d.csv", "lacks Price")]


def test_read_reports_keeps_text_and_splits_large_files(spark, tmp_path):
    # Made up: values with quotes, commas and line breaks, and a file larger than a task reads.
    texts = [' a "b", c ', "two\nlines", "carriage\rreturn", "é ü", None, "x\r\ny"]
    with open(tmp_path / "odd names.csv", "w", newline="") as fh:
        writer = csv.writer(fh, lineterminator="\n")
        writer.writerows([["n", "text"], *enumerate(texts)])
    (tmp_path / "large.csv").write_text("text,n\n" + "".join(f"line {i},{i}\n" for i in range(20000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        rows, _ = read_reports(spark, str(tmp_path), "n int, text string")
        odd = rows.filter("source_file = 'odd names.csv'").orderBy("n")
        assert [r["text"] for r in odd.collect()] == texts
        large = rows.filter("source_file = 'large.csv'")
        assert large.count() == 20000 and large.select(F.spark_partition_id()).distinct().count() > 3
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
