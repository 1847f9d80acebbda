"""Incremental ingest of constraint shadow-price report archives.

New ZIP archives land in a folder. A ``binaryFile`` file stream lists each
archive once (the stream checkpoint records what was processed); every
micro-batch unpacks its archives on the executors, parses the CSV lines by
header name exactly as the batch consolidation does, and merges them with the table's
days that it touches: of a row posted again, the latest archive's copy wins, as in the batch job. The archives of every batch, with the
reason when one was skipped, are recorded in a manifest table beside it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators import consolidate
from wattlake.operators.dedup import latest_by_key
from wattlake.sources.archives import unpack_archives
from wattlake.sources.reports import XML_SUFFIX
from wattlake.streaming.merge import BatchMerger, touched

# Schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

SHADOW_KEY = ["sced_timestamp", "repeated_hour_flag", "constraint_id"]
SHADOW_TABLE_COLUMNS = ["sced_timestamp", "repeated_hour_flag", "constraint_id", "constraint_name", "shadow_price",
                        "max_shadow_price", "limit_mw", "value_mw", "violated_mw", "archive"]
SHADOW_PARTITIONS = ["year", "report_day"]


def ingest_shadow_reports(spark: SparkSession, landing: str, table: str, state: str,
                          max_files_per_batch: int = 4, family: str = "sced_shadow_prices") -> int:
    """Processes the archives in ``landing`` not seen before into the table at ``table``.

    ``state`` holds the stream checkpoint, the batch markers and the manifest of
    processed archives (``state/manifest``); rerunning with the same ``state``
    resumes where the last run stopped, and a rerun without new archives adds
    nothing. Returns the number of micro-batches this run processed.
    """
    state = state.rstrip("/")
    archives = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
                .option("pathGlobFilter", f"{family}.*.zip")
                .option("maxFilesPerTrigger", max_files_per_batch)
                .load(landing))

    def build(batch: DataFrame, current):
        lines = unpack_archives(batch.filter(~F.col("path").endswith(XML_SUFFIX)))
        rows = consolidate.sced_shadow_prices(lines, family).withColumn("report_day", F.to_date("sced_timestamp"))
        rows = rows.select(*SHADOW_TABLE_COLUMNS, *SHADOW_PARTITIONS)
        if current is None:
            return rows
        both = touched(current, rows, SHADOW_PARTITIONS).select(*rows.columns).unionByName(rows)
        # An archive is never split over batches, so its name alone orders copies from different batches.
        return latest_by_key(both, SHADOW_KEY, ["archive"], keep=[c for c in rows.columns if c not in SHADOW_KEY])

    merger = BatchMerger(spark, table, f"{state}/batches", SHADOW_PARTITIONS, build)
    batches = []

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        names = batch.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("archive"))
        manifest = names.select(
            "archive", F.lit(batch_id).cast("long").alias("batch_id"),
            F.when(F.col("archive").endswith(XML_SUFFIX), F.lit("xml")).alias("skipped"))
        manifest.write.mode("overwrite").parquet(f"{state}/manifest/batch={batch_id}")
        merger(batch, batch_id)
        batches.append(batch_id)

    query = (archives.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{state}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return len(batches)
