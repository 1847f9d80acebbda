"""Shared derived tables of one market data folder.

A :class:`Market` reads the raw report tables of a folder and exposes the
consolidated and derived tables the jobs build on (clean prices, the master
list, the daily ledger, ...). Each property is built once per ``Market``.

The fleet is settled once for each state of the raw reports: the master list and the
daily ledger, by year, are stored together below the session's checkpoint folder, and every report
with ``settled=True`` starts from them. A later run finds them there and opens no
raw report; a changed, added or removed report file leads to a new settlement.
Jobs of the settlement itself keep the default ``settled=False`` (one lazy plan, nothing stored). Settlement reads the prices once, straight from their
consolidation; jobs that use them for more than that pass ``store_prices=True``.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators import arbitrage, consolidate, registry, reports, settlement
from wattlake.operators.dedup import portions
from wattlake.sources import sinks
from wattlake.sources.tables import read_table, table_path
from wattlake.sources.workspace import files_state, run_folder, shared_tables

# The raw reports that the fleet is settled from.
SETTLED_TABLES = ("dam_awards", "sced_dispatch", "rt_prices", "point_overrides")


class Market:
    def __init__(self, spark: SparkSession, root: str, settled: bool = False, store_prices: bool = False):
        self.spark = spark
        self.root = root
        self.settled = settled
        self.store_prices = store_prices
        self._folder = None

    def _kept(self, df: DataFrame, name: str, wanted: bool) -> DataFrame:
        """``df``, if ``wanted`` as a Parquet table written once below the session's checkpoint folder."""
        if not wanted:
            return df
        if self._folder is None:
            self._folder = run_folder(self.spark, "market")
        path = f"{self._folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def settlement_folder(self) -> str:
        """Where the master list and the ledger of these raw reports lie; settles the fleet if no run has done so."""
        def settle(folder: str) -> None:
            fresh = Market(self.spark, self.root)
            fresh.master.write.parquet(f"{folder}/master")
            fresh.master = self.spark.read.parquet(f"{folder}/master")
            sinks.write_partitioned(fresh.ledger.withColumn("year", F.year("date")), f"{folder}/ledger")

        state = files_state(self.spark, [table_path(self.root, name) for name in SETTLED_TABLES])
        return shared_tables(self.spark, "settlement", state, settle)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    # ---- consolidated tables
    @cached_property
    def parts(self) -> int | None:
        """Partitions in which dispatch runs meet real-time prices; None while one for each core, as Spark makes at least, will do."""
        wanted = portions(self.raw("sced_dispatch"), self.raw("rt_prices"))
        return wanted if wanted > self.spark.sparkContext.defaultParallelism else None

    @cached_property
    def rt(self) -> DataFrame:
        return self._kept(consolidate.rt_prices(self.raw("rt_prices"), parts=self.parts), "rt", self.store_prices)

    @cached_property
    def da(self) -> DataFrame:
        return self._kept(consolidate.dam_prices(self.raw("dam_prices")), "da", self.store_prices)

    @cached_property
    def as_clean(self) -> DataFrame:
        return consolidate.as_prices(self.raw("as_prices"))

    @cached_property
    def sced(self) -> DataFrame:
        return consolidate.sced_dispatch(self.raw("sced_dispatch"))

    @cached_property
    def storage_runs(self) -> DataFrame:
        """Dispatch runs of batteries alone; the other plants' rows are left out in the scan."""
        return consolidate.sced_dispatch(consolidate.storage_rows(self.raw("sced_dispatch")))

    @cached_property
    def dam(self) -> DataFrame:
        return self.raw("dam_awards")

    @cached_property
    def meters(self) -> DataFrame:
        return consolidate.meter_readings(self.raw("meter_readings"))

    # ---- registry
    @cached_property
    def master(self) -> DataFrame:
        if self.settled:
            return self.spark.read.parquet(f"{self.settlement_folder}/master")
        return registry.master_list(self.dam)

    @cached_property
    def points(self) -> DataFrame:
        return registry.resolve_settlement_points(self.master, self.raw("point_overrides"))

    @cached_property
    def specs(self) -> DataFrame:
        return self.raw("battery_specs")

    @cached_property
    def units(self) -> DataFrame:
        return registry.unit_point_map(self.specs, self.raw("point_overrides"))

    @cached_property
    def batteries(self) -> DataFrame:
        """Registered batteries with their resolved point and MW (``max_capacity_mw``)."""
        return self.points.join(
            self.master.select("resource_name", F.col("max_capacity_mw").alias("mw")), "resource_name", "inner")

    # ---- settlement
    @cached_property
    def awards_long(self) -> DataFrame:
        return settlement.as_awards_long(self.dam)

    @cached_property
    def as_rev(self) -> DataFrame:
        return settlement.as_revenue(self.awards_long)

    @cached_property
    def dam_rev(self) -> DataFrame:
        return settlement.dam_energy_revenue(self.dam)

    @cached_property
    def priced(self) -> DataFrame:
        return settlement.priced_dispatch(self.raw("sced_dispatch"), self.points, self.rt, parts=self.parts)

    @cached_property
    def rt_rev(self) -> DataFrame:
        return settlement.rt_energy_revenue(self.priced)

    @cached_property
    def ledger(self) -> DataFrame:
        if self.settled:
            return self.spark.read.parquet(f"{self.settlement_folder}/ledger").drop("year")
        return settlement.ledger_from_disclosures(self.dam, self.rt_rev)

    # ---- rollups
    @cached_property
    def annual(self) -> DataFrame:
        return reports.annual_revenue(self.ledger, self.master)

    @cached_property
    def breakdown(self) -> DataFrame:
        return reports.annualized_breakdown(self.ledger, self.master)

    @cached_property
    def monthly(self) -> DataFrame:
        return reports.monthly_revenue(self.ledger)

    # ---- arbitrage
    @cached_property
    def prices(self) -> DataFrame:
        return arbitrage.price_points(self.da, self.rt)
