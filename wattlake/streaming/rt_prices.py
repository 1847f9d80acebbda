"""Incremental merge of newly posted real-time price files into the consolidated table.

Price files (``rt_spp.<YYYYMMDD>.<HHMMSS>.<name>.csv``, corrections ending
``_corr.csv``) land in a folder. A CSV file stream reads each once; every
micro-batch is consolidated on its own (keys parsed, one winner per key) and then
merged with the table partitions (delivery dates) it touches, with the same rule
as the batch consolidation: a correction wins, then the later posting. The rule
does not depend on arrival order, so the table equals a full consolidation of
every file seen, whatever the batches were.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators import consolidate
from wattlake.operators.dedup import latest_by_key
from wattlake.streaming.merge import BatchMerger, batch_limit, merge_posted, touched

# Columns of a posted real-time price file, as they appear in its header.
RT_FILE_SCHEMA = ("delivery_date string, delivery_hour int, delivery_interval int, settlement_point_name string, "
                  "settlement_point_type string, settlement_point_price double, dst_flag string")

RT_TABLE_COLUMNS = ["settlement_point", "delivery_date", "delivery_hour", "delivery_interval", "dst_flag",
                    "point_type", "interval_start", "price", "source_file"]


def ingest_rt_price_files(spark: SparkSession, landing: str, table: str, state: str,
                          max_files_per_batch: int | None = None) -> int:
    """Merges the price files in ``landing`` not seen before into the table at ``table``.

    The table is partitioned by year and delivery date and keeps each winner's
    source file so later files can be compared with it. A price file holds a single
    interval, so batches are measured in bytes (see :func:`batch_limit`) unless
    ``max_files_per_batch`` is given. Returns the number of micro-batches this run processed.
    """
    state = state.rstrip("/")
    files = (spark.readStream.schema(RT_FILE_SCHEMA).option("header", True)
             .options(**batch_limit(max_files_per_batch))
             .csv(landing)
             .withColumn("source_file", F.col("_metadata.file_name")))

    def build(batch: DataFrame, current):
        fresh = consolidate.rt_prices(batch).select(*RT_TABLE_COLUMNS, "year")
        if current is None:
            return fresh
        old = touched(current, fresh, ["year", "delivery_date"]).select(*RT_TABLE_COLUMNS, "year")
        both = old.unionByName(fresh)
        return latest_by_key(both, consolidate.RT_KEY, consolidate.rt_priority(),
                             keep=["point_type", "interval_start", "price", "source_file", "year"])

    merge = BatchMerger(spark, table, f"{state}/batches", ["year", "delivery_date"], build)
    return merge_posted(files, merge, state)


def read_rt_table(spark: SparkSession, table: str) -> DataFrame:
    """The merged real-time price table."""
    return spark.read.parquet(table).select(*RT_TABLE_COLUMNS, "year")
