"""Approximate aggregates for very large data: medians, quantiles, distinct counts.

Each is a mergeable sketch (quantile summaries, HyperLogLog++) with partial
aggregation, so its memory per group stays bounded however many rows a
group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_LEVELS = (0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9)


def approx_csat_group_medians(dated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate CSAT median per raw (Agent, Process), with the exact count."""
    keyed = dated.where(
        F.col("Agent").isNotNull() & F.col("Process").isNotNull() & F.col("Customer_Satisfaction").isNotNull()
    )
    return keyed.groupBy("Agent", "Process").agg(
        F.count("Customer_Satisfaction").cast("long").alias("CSAT_Count"),
        F.percentile_approx("Customer_Satisfaction", 0.5, accuracy).alias("Approx_Median"),
    )


def approx_resolution_quantiles(valid: DataFrame, levels=QUANTILE_LEVELS, accuracy: int = 10000) -> DataFrame:
    q = valid.agg(F.percentile_approx("Resolution_Time_Min", list(levels), accuracy).alias("_q"))
    lv = F.array(*[F.lit(float(x)) for x in levels])
    return q.where(F.col("_q").isNotNull()).select(F.inline(F.arrays_zip(lv.alias("Quantile_Level"), F.col("_q").alias("Approx_Value"))))


def approx_distinct_agents(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    return valid.groupBy("Year", "Month").agg(
        F.count(F.lit(1)).cast("long").alias("Exact_Evaluations"),
        F.approx_count_distinct("Agent", rsd).cast("long").alias("Approx_Agents"),
    )
