"""Intermediate tables on shared storage, removed once nobody needs them.

Tables lie in a new folder under the session's checkpoint folder
(``spark.checkpoint.dir``), or under the SQL warehouse where none is set. A lost
executor therefore costs a re-read, never a recomputation of the plan above.
"""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from scorewise.sources.files import file_system, small_side


__all__ = ["Scratch", "released_shuffles", "shared_root", "small_side"]

_RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, or the SQL warehouse where it is unset."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query run inside as soon as it ends.

    Otherwise they stay on the executors' disks until the session happens to collect garbage.
    """
    before = spark.conf.get(_RELEASE, None)
    spark.conf.set(_RELEASE, "true")
    try:
        yield
    finally:
        spark.conf.unset(_RELEASE) if before is None else spark.conf.set(_RELEASE, before)


class Scratch:
    """A folder for the tables of one job.

    Used as a context manager, it removes the tables written by ``save`` when
    the job ends. Tables written by ``keep`` back a returned DataFrame, so they
    stay until the Python process exits.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = f"{shared_root(spark)}/scorewise-scratch/{uuid.uuid4().hex}"

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc) -> None:
        self._remove(f"{self.path}/work")

    def _remove(self, path: str) -> None:
        fs, hpath = file_system(self.spark, path)
        fs.delete(hpath, True)

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        with released_shuffles(self.spark):
            df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate table and return it as read back."""
        return self._write(df, f"{self.path}/work/{name}")

    def drop(self, name: str) -> None:
        """Remove an intermediate table before the job ends."""
        self._remove(f"{self.path}/work/{name}")

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write a result table and return it as read back."""
        fs, hpath = file_system(self.spark, f"{self.path}/{name}")
        atexit.register(_remove_quietly, fs, hpath)
        return self._write(df, f"{self.path}/{name}")


def _remove_quietly(fs, hpath) -> None:
    try:
        fs.delete(hpath, True)
    except Exception:  # the JVM has already gone; its checkpoint folder goes with the cluster
        pass
