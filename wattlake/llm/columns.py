"""Small helpers for operators that add columns to tables they know little about."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.sources.workspace import run_folder


def private_name(name: str) -> str:
    """A column name that no input table holds, for values an operator drops again."""
    return f"_{name}_{uuid.uuid4().hex[:12]}"


def settled(condition: Column) -> Column:
    """The same condition, kept where it is computed.

    Spark moves a filter below the projections that prepare it by writing their expressions into
    it, which repeats costly ones many times over. It never does so for a value that depends on
    the row's number, as this one formally does.
    """
    return F.when(F.monotonically_increasing_id() >= 0, condition)


def stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` below the shared checkpoint folder and returns the written table.

    What follows starts from the files: it is never computed twice, and a lost
    executor costs no earlier stage.
    """
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
