"""An index of the evaluation IDs that earlier loads stored.

IDs lie in buckets by their hash. A load looks its own IDs up in the buckets they fall into,
and reads no others. Each load adds one part; whenever ``FAN`` parts of a level are complete,
they are merged into one part of the next level. So the number of parts to read grows with
the logarithm of the number of loads, and an ID is rewritten once per level.

``part=0-N``  IDs that load N added
``part=L-N``  the merged parts ``N * FAN`` to ``N * FAN + FAN - 1`` of the level below

A load that is repeated after a stop replaces its own parts. Merged parts stay beside their
sources, which a reader falls back to if a merge was interrupted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.sources.files import path_exists, spread

BUCKETS, FAN = 64, 8
_SCHEMA = "id bigint, bucket int"


def _bucket(c: str) -> Column:
    return F.pmod(F.xxhash64(c), F.lit(BUCKETS)).cast("int")


def _read(spark: SparkSession, index: str, parts: list[str]) -> DataFrame:
    return spark.read.schema(_SCHEMA).option("basePath", index).parquet(*(f"{index}/part={p}" for p in parts)).select("id", "bucket")


def _write(ids: DataFrame, path: str) -> None:
    spread(ids, "bucket", "id", in_order=True).write.mode("overwrite").partitionBy("bucket").parquet(path)


def add_ids(firsts: DataFrame, load: int, index: str) -> None:
    """Add the IDs of ``firsts``, which load number ``load`` stored. Loads count from 0 without gaps."""
    _write(firsts.select(F.col("Evaluation_ID").alias("id"), _bucket("Evaluation_ID").alias("bucket")), f"{index}/part=0-{load}")
    level, part = 0, load
    while (part + 1) % FAN == 0:
        below = [f"{level}-{p}" for p in range(part + 1 - FAN, part + 1)]
        level, part = level + 1, part // FAN
        _write(_read(firsts.sparkSession, index, below), f"{index}/part={level}-{part}")


def parts_before(spark: SparkSession, load: int, index: str) -> list[str]:
    """The fewest complete parts that hold the IDs of all loads before ``load``."""
    found, at = [], 0
    while at < load:
        level = 0
        while at % FAN ** (level + 1) == 0 and at + FAN ** (level + 1) <= load:
            level += 1
        while level and not path_exists(spark, f"{index}/part={level}-{at // FAN ** level}/_SUCCESS"):
            level -= 1
        found.append(f"{level}-{at // FAN ** level}")
        at += FAN ** level
    return found


def without_known_ids(firsts: DataFrame, delivered: DataFrame, load: int, index: str) -> DataFrame:
    """Rows of ``firsts`` whose ID no load before ``load`` stored; all null IDs count as one.

    ``delivered`` are the rows that ``firsts`` comes from. Their IDs tell which buckets to read.
    """
    if load == 0:
        return firsts
    buckets = [r[0] for r in delivered.select(_bucket("Evaluation_ID")).distinct().collect()]  # at most BUCKETS
    spark = firsts.sparkSession
    known = _read(spark, index, parts_before(spark, load, index)).where(F.col("bucket").isin(*buckets)).select("id")
    return firsts.join(known, F.col("Evaluation_ID").eqNullSafe(F.col("id")), "left_anti")
