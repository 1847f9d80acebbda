"""Incremental merge of newly posted day-ahead price files into the consolidated hourly table.

Files (``<report>.<YYYYMMDD>.<HHMMSS>.<name>.csv``) are read once each by a file stream. A batch is
consolidated on its own and merged with the delivery dates it touches. Of a price posted several times the later
posting wins, whichever file arrives first, so the table equals a consolidation of all files at once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions import columns as C
from wattlake.operators import consolidate
from wattlake.operators.dedup import latest_by_key
from wattlake.streaming.merge import BatchMerger, batch_limit, merge_posted, touched

DAM_FILE_SCHEMA = "delivery_date string, hour_ending string, settlement_point string, settlement_point_price double, dst_flag string"
DAM_KEY = ["settlement_point", "delivery_date", "hour_ending", "dst_flag"]
DAM_TABLE_COLUMNS = [*DAM_KEY, "hour_start", "price"]
DAM_PARTITIONS = ["year", "delivery_date"]


def ingest_dam_price_files(spark: SparkSession, landing: str, table: str, state: str, max_files_per_batch: int | None = None) -> int:
    """Merges the price files in ``landing`` not seen before into the table at ``table``; returns the number of batches.

    ``state`` records the processed files and finished batches, so a run after a stop goes on where the last one ended.
    Files posted at the same time go by the higher price. For the size of a batch see :func:`batch_limit`.
    """
    state = state.rstrip("/")
    files = (spark.readStream.schema(DAM_FILE_SCHEMA).option("header", True).option("escape", '"')
             .options(**batch_limit(max_files_per_batch)).csv(landing)
             .withColumn("source_file", F.col("_metadata.file_name")))
    priority = [C.posting_stamp("source_file"), "price"]

    def build(batch: DataFrame, current):
        posted = consolidate.typed_dam_prices(batch)
        fresh = latest_by_key(posted, DAM_KEY, priority, keep=["price", "source_file"])
        fresh = consolidate.with_hour_start(fresh).select(*DAM_TABLE_COLUMNS, "source_file", "year")
        if current is None:
            return fresh
        old = touched(current, fresh, DAM_PARTITIONS).select(*fresh.columns)
        return latest_by_key(old.unionByName(fresh), DAM_KEY, priority, keep=["hour_start", "price", "source_file", "year"])

    merge = BatchMerger(spark, table, f"{state}/batches", DAM_PARTITIONS, build)
    return merge_posted(files, merge, state)


def read_dam_table(spark: SparkSession, table: str) -> DataFrame:
    """The merged day-ahead price table."""
    return spark.read.parquet(table).select(*DAM_TABLE_COLUMNS)
