"""The tables that the report charts plot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewise.config import DEFAULTS, QualityConfig
from scorewise.functions.numeric import safe_corr
from scorewise.operators.cleaning import CLEAN_EVALUATIONS_CTE
from scorewise.operators.performance import PROCESS_PERFORMANCE_SQL
from scorewise.operators.trends import MONTHLY_TREND_SQL


def monthly_vs_target(monthly: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    """Monthly score and CSAT against targets; the window runs over months."""
    latest = F.max(F.struct("Year", "Month")).over(Window.partitionBy())
    return monthly.select(
        "Year", "Month", "Month_Name", "Avg_QA_Score",
        F.lit(config.qa_score_target).alias("QA_Target"),
        F.coalesce(F.col("Avg_QA_Score") >= config.qa_score_target, F.lit(False)).alias("QA_Meets"),
        "Avg_CSAT",
        F.lit(config.csat_target).alias("CSAT_Target"),
        F.coalesce(F.col("Avg_CSAT") >= config.csat_target, F.lit(False)).alias("CSAT_Meets"),
        (F.struct("Year", "Month") == latest).alias("Is_Latest"),
    )


def process_vs_target(processes: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    return processes.select(
        "Process", "Critical_Error_Rate",
        F.lit(config.critical_rate_target).alias("Target"),
        F.coalesce(F.col("Critical_Error_Rate") < config.critical_rate_target, F.lit(False)).alias("Meets_Target"),
    )


def scatter_sample(valid: DataFrame, n: int = 2000, seed: int = 42) -> DataFrame:
    """A repeatable sample of min(n, rows) rows, chosen by a seeded hash.

    The hash covers the row's own values, so the choice does not depend on
    partitioning or file order, and it favours no team, agent or score. It
    is a top-k: each task keeps at most n candidates.
    """
    cols = [F.col(c) for c in valid.columns]
    key = F.xxhash64(F.lit(seed), *cols)
    return (
        valid.withColumn("_h", key)
        .orderBy("_h", F.col("Evaluation_ID").asc_nulls_first())
        .limit(n)
        .select("Evaluation_ID", "Evaluation_Score", "Customer_Satisfaction")
    )


def score_csat_regression(rows: DataFrame, points: int = 200) -> DataFrame:
    """Least-squares line of CSAT on score, r, and evenly spaced line points."""
    x, y = F.col("Evaluation_Score"), F.col("Customer_Satisfaction")
    a = rows.agg(
        F.count(F.lit(1)).cast("long").alias("Rows"),
        F.try_divide(F.covar_samp(x, y), F.var_samp(x)).alias("_slope"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        safe_corr(x, y).alias("Pearson_r"),
        F.min(x).alias("Score_Min"),
        F.max(x).alias("Score_Max"),
    )
    fit = (F.col("Rows") >= 2) & (F.col("Score_Max") > F.col("Score_Min"))
    slope = F.when(fit, F.col("_slope"))
    intercept = F.when(fit, F.col("_my") - F.col("_slope") * F.col("_mx"))
    a = a.select("Rows", slope.alias("Slope"), intercept.alias("Intercept"), F.when(fit, F.col("Pearson_r")).alias("Pearson_r"), "Score_Min", "Score_Max")
    step = (F.col("Score_Max") - F.col("Score_Min")) / F.lit(float(points - 1))
    idx = F.sequence(F.lit(0), F.lit(points - 1))
    xs = F.transform(idx, lambda i: F.when(i == points - 1, F.col("Score_Max")).otherwise(F.col("Score_Min") + i * step))
    empty = F.array().cast("array<double>")
    a = a.withColumn("Line_X", F.when(F.col("Slope").isNotNull(), xs).otherwise(empty))
    ys = F.transform(F.col("Line_X"), lambda v: F.col("Slope") * v + F.col("Intercept"))
    return a.withColumn("Line_Y", ys)


def error_distribution(valid: DataFrame) -> DataFrame:
    e = valid.groupBy("Errors").agg(F.count(F.lit(1)).cast("long").alias("Evaluations"))
    b = F.when(F.col("Errors") == 0, F.lit("0")).when(F.col("Errors") <= 2, F.lit("1-2")).otherwise(F.lit("3+"))
    return e.select("Errors", "Evaluations", b.alias("Error_Band"))


# ---------------------------------------------------------------- SQL statements of the same results, for tests

MONTHLY_VS_TARGET_SQL = f"""
SELECT Year, Month, Month_Name, Avg_QA_Score, CAST(85 AS DOUBLE) AS QA_Target, coalesce(Avg_QA_Score >= 85, false) AS QA_Meets,
       Avg_CSAT, CAST(4.2 AS DOUBLE) AS CSAT_Target, coalesce(Avg_CSAT >= 4.2, false) AS CSAT_Meets,
       (Year * 100 + Month) = max(Year * 100 + Month) OVER () AS Is_Latest
FROM ({MONTHLY_TREND_SQL})
"""

PROCESS_VS_TARGET_SQL = f"""
SELECT Process, Critical_Error_Rate, CAST(2 AS DOUBLE) AS Target, coalesce(Critical_Error_Rate < 2, false) AS Meets_Target
FROM ({PROCESS_PERFORMANCE_SQL})
"""

ERROR_DISTRIBUTION_SQL = CLEAN_EVALUATIONS_CTE + """
SELECT Errors, CAST(count(*) AS BIGINT) AS Evaluations,
       CASE WHEN Errors = 0 THEN '0' WHEN Errors <= 2 THEN '1-2' ELSE '3+' END AS Error_Band
FROM valid GROUP BY Errors
"""
