"""Output folders for job results and stream state.

Jobs write their tables below the session's checkpoint folder
(``spark.checkpoint.dir``), the shared folder a cluster names for durable
intermediate data. Each run takes a new sub-folder, so no run overwrites or
deletes another run's files.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wattlake.sources.files import matching_paths, touch


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the session names none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/wattlake/{job}/{uuid.uuid4().hex}"


def files_state(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of change of all files below ``paths``.

    The files are listed by Spark and not opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count(F.lit(1)), F.sum(each)).first()
    return f"{count}-{total or 0}"


def shared_tables(spark: SparkSession, job: str, state: str, write: Callable[[str], None]) -> str:
    """The folder of the tables that belong together as the results of ``job`` for one ``state`` of its inputs.

    If no earlier run has finished them, ``write`` stores them in a new folder, and a marker then records that
    they are complete. Runs at the same time write folders of their own; later ones use the first by name.
    """
    home = f"{checkpoint_root(spark)}/wattlake/{job}/{state}"
    for marker in matching_paths(spark, f"{home}/*/_COMPLETE"):
        return marker.rsplit("/", 1)[0]
    folder = f"{home}/{uuid.uuid4().hex}"
    write(folder)
    touch(spark, f"{folder}/_COMPLETE")
    return folder
