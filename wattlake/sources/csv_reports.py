"""Folders of headered CSV reports whose columns differ in number and order from file to file.

A CSV scan over many files binds columns by place, so one scan over all of them would shift values into
the wrong columns. Here the files are first grouped by their header; every distinct header gets a scan of
its own, and the results are matched by name. Spark splits large files between tasks, except those
with line breaks inside quotes, which have to be read from their start.
"""

import csv
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattlake.operators.dedup import union_drifted


def _plain_path(path: str) -> str:
    """A file's path as it is written on disk; Spark gives it as a URL, with one or three slashes after the scheme."""
    return re.sub("^([a-z]+:)/{2,}(?=/)", r"\1", unquote(path))


def _file_name() -> Column:
    """The name of a row's file as it is written on disk."""
    name = F.col("_metadata.file_name")
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def file_headers(lines: DataFrame) -> DataFrame:
    """``file_path``, ``header`` and whether a value holds a line break (``quoted_breaks``) of every file with text.

    ``lines`` is a text scan that splits at line feeds alone. A header that ends in a carriage return belongs to a file with two-character line breaks.
    """
    placed = lines.select(F.col("_metadata.file_path"), F.col("_metadata.file_block_start").alias("start"),
                          F.monotonically_increasing_id().alias("place"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return placed.groupBy("file_path").agg(
        F.min_by("value", F.struct("start", "place")).alias("header"),
        F.max((quotes % 2 == 1) | F.rtrim("value", F.lit("\r")).contains("\r")).alias("quoted_breaks"))


def _columns(header: str) -> list[str]:
    return [name.strip() for name in next(csv.reader([header.removeprefix("﻿")]))]


def _reason(header: str, required: tuple[str, ...]) -> str | None:
    """Why a file with this header is left out, if it is."""
    if not header:
        return "empty"
    missing = [name for name in required if name not in _columns(header)]
    return "lacks " + ", ".join(missing) if missing else None


def read_reports(spark: SparkSession, path: str, schema: str | StructType, required: tuple[str, ...] = (),
                 glob: str = "*.csv") -> tuple[DataFrame, DataFrame]:
    """The rows of all reports below ``path`` in one typed table, and the files left out with the ``reason``.

    Columns are found by header name; those that a file lacks are null, and so is a value that doesn't fit its type.
    Text stays as it is, but empty text is null. ``source_file`` names each row's file. Files that are empty or lack a
    ``required`` column are left out whole; a file with a header alone has no rows.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    lines = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
    # One entry per file, as in any Spark scan's own list of files.
    heads = {_plain_path(f["file_path"]): (f["header"], f["quoted_breaks"]) for f in file_headers(lines).collect()}
    groups = {}
    for file in map(_plain_path, lines.inputFiles()):
        groups.setdefault(heads.get(file, ("", False)), []).append(file)
    skipped, tables = [], []
    for (header, quoted_breaks), files in groups.items():
        if reason := _reason(header.rstrip("\r"), required):
            skipped += [(file.rsplit("/", 1)[-1], reason) for file in files]
            continue
        names = _columns(header.rstrip("\r"))
        reader = spark.read.option("header", True).option("multiLine", quoted_breaks).option("quote", '"').option("escape", '"')
        if not header.endswith("\r"):
            reader = reader.option("lineSep", "\n")
        places = [f"_{i}" for i in range(len(names))]
        rows = reader.schema(", ".join(f"{place} string" for place in places)).csv(files)
        tables.append(rows.select(_file_name().alias("source_file"), *[
            (F.col(place) if schema[name].dataType.typeName() == "string" else F.trim(place).try_cast(schema[name].dataType)).alias(name)
            for place, name in zip(places, names) if name in schema.names and name != "source_file"]))
    columns = [f for f in schema if f.name != "source_file"]
    empty = spark.createDataFrame([], StructType([*columns]).add("source_file", "string"))
    return (union_drifted([empty, *tables]).select(*[f.name for f in columns], "source_file"),
            spark.createDataFrame(skipped, "source_file string, reason string"))
