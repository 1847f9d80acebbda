"""Reading the raw report tables of a market data folder.

A data folder holds one Parquet dataset per report table (``<root>/<name>.parquet``),
as the tables arrive after unpacking. Readers only name columns; Catalyst prunes
the scan to them and pushes filters into the Parquet reader.
"""

from pyspark.sql import DataFrame, SparkSession

# Raw report tables a market data folder holds.
MARKET_TABLES = (
    "sced_dispatch",
    "dam_awards",
    "rt_prices",
    "dam_prices",
    "as_prices",
    "meter_readings",
    "battery_specs",
    "point_overrides",
    "report_lines",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table of a data folder."""
    return spark.read.parquet(table_path(root, name))
