"""Ranks over whole tables without sorting them in one task.

Rows are dealt out by their value, rounded down to hundredths. Each part is ranked on its
own, and the sizes of the parts before it are added. Only those sizes, one row per
hundredth, pass through a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewise.sources.store import materialize


def rank_by_value(df: DataFrame, name: str, value: str, method=F.rank, ties=(), within=()) -> DataFrame:
    """Add ``name``: the rank of each row by descending ``value``, nulls last.

    ``method`` is ``F.rank``, ``F.dense_rank`` or ``F.row_number`` (with columns ``ties`` to
    settle equal values). With the columns ``within``, each of their combinations has ranks
    of its own. ``df`` is stored first, so it should hold aggregates rather than raw rows.
    """
    df = materialize(df.withColumn("_part", F.floor(F.col(value) * 100)))
    size: Column = F.countDistinct(value) + F.max(F.col(value).isNull().cast("int")) if method is F.dense_rank else F.count(F.lit(1))
    groups = [F.col(c).alias(f"_{c}") for c in within]
    sizes = df.groupBy(*groups, F.col("_part").alias("_of")).agg(size.alias("_size"))
    earlier = Window.partitionBy(*[f"_{c}" for c in within]).orderBy(F.col("_of").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    same = F.col("_part").eqNullSafe(F.col("_of"))
    for c in within:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    own = method().over(Window.partitionBy(*within, "_part").orderBy(F.col(value).desc_nulls_last(), *ties))
    ranked = df.withColumn("_own", own).join(sizes, same)
    return ranked.withColumn(name, (F.col("_own") + F.col("_before")).cast("int")).drop("_part", "_of", "_own", "_before", *[f"_{c}" for c in within])
