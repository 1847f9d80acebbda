"""Current settlement-meter energy maintained from a stream of late and resettled readings.

Meter readings arrive for days or weeks after their interval, and a
resettlement repeats an interval with a later arrival time and a new value. The
table keeps one row per resource, interval start and interval number: the value
of the latest arrival and the number of readings seen. Each micro-batch is first
reduced to one row per key, then merged with only the table partitions (interval
dates) it touches. Nothing is dropped for lateness, so no watermark is used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.streaming.merge import BatchMerger, touched

METER_KEY = ["resource_code", "interval_time", "interval_number"]
METER_COLUMNS = [*METER_KEY, "interval_value", "received_at", "n_versions"]


def _combine(rows: DataFrame) -> DataFrame:
    """One row per key and interval date: the latest arrival's value, and the readings counted."""
    return rows.groupBy(*METER_KEY, "interval_date").agg(
        F.max_by("interval_value", "received_at").alias("interval_value"),
        F.max("received_at").alias("received_at"),
        F.sum("n_versions").alias("n_versions"),
    )


def ingest_meter_readings(spark: SparkSession, landing: str, table: str, state: str, schema=None,
                          max_files_per_batch: int = 2) -> int:
    """Merges the reading files in ``landing`` not seen before into the table at ``table``.

    ``landing`` holds Parquet files of raw readings (``resource_code,
    interval_time, interval_number, interval_value, received_at``); ``schema``
    defaults to the schema of the files already there. The table is partitioned
    by interval date. Returns the number of micro-batches this run processed.
    """
    state = state.rstrip("/")
    schema = schema or spark.read.parquet(landing).schema
    readings = (spark.readStream.schema(schema)
                .option("maxFilesPerTrigger", max_files_per_batch)
                .parquet(landing))

    def build(batch: DataFrame, current):
        fresh = _combine(batch.select(*METER_KEY, "interval_value", "received_at",
                                      F.to_date("interval_time").alias("interval_date"),
                                      F.lit(1).cast("long").alias("n_versions")))
        if current is None:
            return fresh
        old = touched(current, fresh, ["interval_date"]).select(*METER_COLUMNS, "interval_date")
        return _combine(old.unionByName(fresh))

    merger = BatchMerger(spark, table, f"{state}/batches", ["interval_date"], build)
    batches = []

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merger(batch, batch_id)
        batches.append(batch_id)

    query = (readings.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{state}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return len(batches)


def read_meter_table(spark: SparkSession, table: str) -> DataFrame:
    """The current meter table, one row per key."""
    return spark.read.parquet(table).select(*METER_COLUMNS)
