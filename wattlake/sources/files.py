"""File operations on whatever file system a path names, through Hadoop's own clients."""

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _located(spark, path)
    return fs.exists(p)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in order; none if its folder does not exist."""
    fs, p = _located(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(p) or [])


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _located(spark, path)
    fs.create(p, True).close()


def remove(spark: SparkSession, path: str) -> None:
    fs, p = _located(spark, path)
    fs.delete(p, True)
