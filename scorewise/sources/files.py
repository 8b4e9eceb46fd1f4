"""Files as Spark sees them, and how many tasks or copies a table's size calls for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as its object."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that Spark would read it from."""
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def small_side(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast if it is counted to hold at most ``max_rows`` narrow rows.

    Beyond that it is returned as it is, and Spark joins it with a shuffle.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def spread(df: DataFrame, *keys: str, rows_each: int = 500_000, in_order: bool = False) -> DataFrame:
    """``df`` dealt by ``keys`` over the session's shuffle partitions, or more if these got over ``rows_each`` rows.

    With a fixed number of partitions, the memory of a task would grow with the table.
    ``in_order`` gives each task a range of the keys instead of a share of their hashes.
    """
    deal = df.repartitionByRange if in_order else df.repartition
    tasks = -(-df.count() // rows_each)
    return deal(tasks, *keys) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else deal(*keys)
