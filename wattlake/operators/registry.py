"""The battery registry: master list, settlement points and unit mappings.

The registry tables are one row per resource or unit, so they stay small next to
the fact tables (a fleet has thousands of batteries, not billions). Joins against
them are left to Spark's size-checked broadcast selection and AQE, which fall back
to a shuffle join if a registry ever outgrows the broadcast threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake import config
from wattlake.functions import columns as C
from wattlake.operators.consolidate import storage_rows


def master_list(dam_raw: DataFrame, storage_type: str = config.STORAGE_TYPE,
                capacity: str = "max") -> DataFrame:
    """Battery master list from the day-ahead disclosure.

    One row per storage resource (trimmed name, case kept) over rows with a QSE,
    DME and settlement point. Entities and point come from the latest row by
    delivery date, hour ending and repeated-hour flag. ``max_capacity_mw`` is the
    largest HSL (``capacity="last"``: the latest row's HSL) and ``min_capacity_mw``
    the smallest LSL, a null limit counting as 0.
    """
    rows = storage_rows(dam_raw, storage_type).filter(
        F.col("qse").isNotNull() & F.col("dme").isNotNull() & F.col("settlement_point_name").isNotNull()
    ).select(
        F.trim("resource_name").alias("resource_name"),
        C.market_date("delivery_date").alias("d"),
        F.col("hour_ending").try_cast("int").alias("he"),
        C.flag_order("repeated_hour_flag").alias("fl"),
        "qse", "dme", F.col("settlement_point_name").alias("settlement_point"),
        F.coalesce("hsl", F.lit(0.0)).alias("hsl"),
        F.coalesce("lsl", F.lit(0.0)).alias("lsl"),
        "source_file",
    )
    latest = F.max(F.struct("d", "he", "fl", "source_file", "qse", "dme", "settlement_point", "hsl"))
    out = rows.groupBy("resource_name").agg(
        latest.alias("_last"),
        F.max("hsl").alias("_max_hsl"),
        F.min("lsl").alias("min_capacity_mw"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    cap = F.col("_last.hsl") if capacity == "last" else F.col("_max_hsl")
    return out.select(
        "resource_name", F.col("_last.qse").alias("qse"), F.col("_last.dme").alias("dme"),
        F.col("_last.settlement_point").alias("settlement_point"),
        cap.alias("max_capacity_mw"), "min_capacity_mw", "n_rows",
    )


def _overrides_by_name(overrides: DataFrame) -> DataFrame:
    """Point overrides keyed by trimmed resource name, one row per name."""
    return (overrides.select(F.trim("resource_name").alias("resource_name"), "settlement_point")
            .groupBy("resource_name").agg(F.max("settlement_point").alias("override_point")))


def resolve_settlement_points(master: DataFrame, overrides: DataFrame) -> DataFrame:
    """Settlement point of every master-list resource: the override if any, else the master point."""
    o = _overrides_by_name(overrides)
    return master.select("resource_name", "settlement_point").join(o, "resource_name", "left").select(
        "resource_name",
        F.coalesce("override_point", "settlement_point").alias("settlement_point"),
        F.when(F.col("override_point").isNotNull(), F.lit("override")).otherwise(F.lit("master")).alias("source"),
    )


def registered_rows(df: DataFrame, master: DataFrame, name_col: str = "resource_name",
                    invert: bool = False) -> DataFrame:
    """Rows whose resource is in the master list (or, with ``invert``, those that are not)."""
    names = master.select(F.col("resource_name").alias("_name"))
    how = "left_anti" if invert else "left_semi"
    return df.join(names, F.trim(F.col(name_col)) == F.col("_name"), how)


def units_registered(specs: DataFrame, master: DataFrame) -> DataFrame:
    """Battery units matched to the master list by trimmed resource name."""
    m = master.select(F.col("resource_name").alias("_name"), F.col("settlement_point").alias("master_point"))
    j = specs.select("unit_name", "resource_name").join(m, F.trim("resource_name") == F.col("_name"), "left")
    return j.select("unit_name", "resource_name", F.col("_name").isNotNull().alias("registered"), "master_point")


def unit_point_map(specs: DataFrame, overrides: DataFrame) -> DataFrame:
    """Each battery unit's settlement point, with power and duration where both are known.

    The point is the override of the unit's resource if there is one, else the
    unit's resource node. One row per unit.
    """
    o = _overrides_by_name(overrides).withColumnRenamed("resource_name", "_name")
    j = specs.join(o, F.trim("resource_name") == F.col("_name"), "left")
    both = F.col("capacity_mw").isNotNull() & F.col("duration_hours").isNotNull()
    return j.select(
        "unit_name", "resource_name",
        F.coalesce("override_point", "resource_node").alias("settlement_point"),
        F.when(both, F.col("capacity_mw")).alias("capacity_mw"),
        F.when(both, F.col("duration_hours")).alias("duration_hours"),
        F.when(both, F.col("capacity_mw") * F.col("duration_hours")).alias("energy_mwh"),
    )


def resources_by_point(points: DataFrame) -> DataFrame:
    """The resources at each settlement point, sorted by name."""
    return points.groupBy("settlement_point").agg(F.sort_array(F.collect_list("resource_name")).alias("resources"))


def resource_activity(dam_raw: DataFrame, storage_type: str = config.STORAGE_TYPE) -> DataFrame:
    """Storage disclosure rows per resource status (null as ``UNKNOWN``) and per resource.

    Both groupings come from one scan through grouping sets.
    """
    rows = storage_rows(dam_raw, storage_type).select(
        F.trim("resource_name").alias("resource"),
        F.coalesce("resource_status", F.lit("UNKNOWN")).alias("status"),
    )
    g = rows.groupingSets([["status"], ["resource"]], "status", "resource").agg(
        F.count(F.lit(1)).alias("n_rows"), F.grouping_id().alias("_gid"))
    # grouping_id is 1 for the status set (resource aggregated away) and 2 for the resource set.
    return g.select(
        F.when(F.col("_gid") == 1, F.lit("status")).otherwise(F.lit("resource")).alias("grouping"),
        F.when(F.col("_gid") == 1, F.col("status")).otherwise(F.col("resource")).alias("name"),
        "n_rows",
    )


def storage_name_search(sources, tokens=config.STORAGE_NAME_TOKENS) -> DataFrame:
    """Distinct storage-looking values in the given columns, matched case-insensitively.

    ``sources`` is a list of ``(table_name, DataFrame, [column, ...])``. Values are
    reported as stored; nulls never match.
    """
    pattern = "|".join(tokens)
    frames = []
    for table_name, df, cols in sources:
        for c in cols:
            frames.append(df.select(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                                    F.col(c).alias("value")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.filter(F.lower("value").rlike(pattern)).distinct()
