"""Yearly price history: ZIP archives with a year of hub and zone prices as one CSV file each.

An archive is unpacked row by row in the task that holds it, so a year of prices is never
held at once, and its rows go on from there without being grouped by archive.
"""

import csv
import io
import itertools
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions import columns as C
from wattlake.functions import timecols as T

# Fields of a price row and the column names that archives use for them.
FIELDS = {
    "delivery_date": ("Delivery Date", "DeliveryDate"),
    "hour": ("Hour Ending", "Delivery Hour", "HourEnding", "DeliveryHour"),
    "interval": ("Delivery Interval", "DeliveryInterval"),
    "flag": ("Repeated Hour Flag", "RepeatedHourFlag", "DSTFlag"),
    "point": ("Settlement Point", "Settlement Point Name", "SettlementPoint", "SettlementPointName"),
    "price": ("Settlement Point Price", "SettlementPointPrice"),
}
ROW_SCHEMA = ", ".join(f"{name} string" for name in ("archive", "problem", *FIELDS))
DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError, NotImplementedError, csv.Error, UnicodeDecodeError)
BATCH_ROWS = 8192


def _price_rows(archive: str, content):
    """The archive's price rows as text, or one row that names its problem, which may come after some prices."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as opened:
            members = [name for name in opened.namelist() if name.lower().endswith(".csv")]
            if not members:
                yield archive, "no prices", *[None] * len(FIELDS)
                return
            with opened.open(members[0]) as body:
                rows = csv.reader(io.TextIOWrapper(body, "utf-8-sig", newline=""))
                header = [name.strip() for name in next(rows, [])]
                places = [next((header.index(n) for n in names if n in header), None) for names in FIELDS.values()]
                for row in rows:
                    yield archive, None, *[row[i] if i is not None and i < len(row) else None for i in places]
    except DAMAGE:
        yield archive, "damaged", *[None] * len(FIELDS)


def unpack_price_archives(archives: DataFrame) -> DataFrame:
    """The text rows of the first CSV member of every archive (``archive``, ``content``), with a ``problem`` where one can't be read."""
    def run(batches):
        for batch in batches:
            for archive, content in zip(batch.column("archive").to_pylist(), batch.column("content")):
                rows = _price_rows(archive, content.as_buffer())
                while part := list(itertools.islice(rows, BATCH_ROWS)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*part)], names=["archive", "problem", *FIELDS])

    return archives.select("archive", "content").mapInArrow(run, ROW_SCHEMA)


def _year(archive: str = "archive") -> Column:
    return F.nullif(F.regexp_extract(archive, r"_(\d{4})\.zip$", 1), F.lit("")).try_cast("int")


def left_out_archives(rows: DataFrame) -> DataFrame:
    """``archive`` and ``reason`` of the archives that give no prices: ``damaged``, ``no prices`` or ``no year`` in the name."""
    return rows.groupBy("archive").agg(F.max("problem").alias("problem")).select(
        "archive", F.coalesce("problem", F.when(_year().isNull(), F.lit("no year"))).alias("reason")).filter("reason is not null")


def archived_prices(rows: DataFrame) -> DataFrame:
    """Typed prices from the text rows of yearly archives, with the market and year of each archive's name.

    Archives that :func:`left_out_archives` lists give nothing, and rows without a valid time or a point are dropped. An empty price is null.
    """
    market = F.when(F.col("archive").startswith("dam_"), F.lit("DayAhead")).when(F.col("archive").startswith("rt_"), F.lit("RealTime15Min"))
    quarter = F.when(F.col("archive").startswith("rt_"), F.col("interval").try_cast("int")).otherwise(F.lit(1))
    start = T.add_minutes(T.add_hours(T.day_start(C.market_date("delivery_date")), C.hour_ending("hour") - 1), (quarter - 1) * 15)
    usable = rows.filter(F.col("problem").isNull()).join(left_out_archives(rows), "archive", "left_anti")
    return usable.select(
        market.alias("market"), _year().alias("archive_year"), "archive", F.col("point").alias("settlement_point"),
        start.alias("interval_start"), C.flag_or_n(F.nullif(F.trim("flag"), F.lit(""))).alias("dst_flag"),
        F.trim("price").try_cast("double").alias("price"),
    ).filter(F.col("market").isNotNull() & F.col("interval_start").isNotNull() & (F.col("settlement_point") != ""))
