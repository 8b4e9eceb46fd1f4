"""What cleaning rejects or drops: invalid evaluations and changed re-deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewise.config import BUSINESS_COLUMNS, DEFAULTS, QualityConfig
from scorewise.functions.numeric import round_even
from scorewise.operators import cleaning


def evaluation_quarantine(raw: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    """Evaluations that fail validation, as delivered, with their file and the columns at fault.

    ``raw`` must carry ``_row_order`` and ``_source_file``. A missing CSAT is judged by its fill value.
    """
    filled = cleaning.impute_missing_values(cleaning.deduplicated(raw), config)
    broken = [F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in cleaning.validity_rules(config).items()]
    failed = filled.select("_row_order", F.array_compact(F.array(*broken)).alias("Failed_Columns")).where(F.size("Failed_Columns") > 0)
    return raw.select(*cleaning.RAW_COLUMNS, "_source_file").join(failed, "_row_order").select(
        *cleaning.RAW_COLUMNS, "_source_file", "Failed_Columns")


def evaluation_revisions(raw: DataFrame) -> DataFrame:
    """IDs that were delivered with different values, and what changed from the first to the last row.

    Equal rows are counted first, in every task, so an ID with very many rows burdens no single one.
    """
    values = [c for c in BUSINESS_COLUMNS if c != "Evaluation_ID"]
    versions = raw.where("Evaluation_ID is not null").groupBy("Evaluation_ID", *values).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row_order").alias("_first"), F.max("_row_order").alias("_last"))
    row = F.struct(*values)
    found = versions.groupBy("Evaluation_ID").agg(
        F.sum("_n").alias("Deliveries"), F.count(F.lit(1)).alias("Versions"),
        F.min_by(row, "_first").alias("a"), F.max_by(row, "_last").alias("b"),
    ).where("Versions > 1")
    score = lambda side: F.col(f"{side}.Evaluation_Score")
    changed = [F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in values]
    return found.select(
        "Evaluation_ID", "Deliveries", "Versions", score("a").alias("First_Score"), score("b").alias("Last_Score"),
        round_even(score("b") - score("a")).alias("Score_Change"),
        F.col("a.Status").alias("First_Status"), F.col("b.Status").alias("Last_Status"),
        F.array_compact(F.array(*changed)).alias("Changed_Columns"),
    )
