"""Global KPIs of the valid evaluations and their report tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewise.config import DEFAULTS, QualityConfig
from scorewise.functions.numeric import mean_of, round_even
from scorewise.operators.cleaning import (
    CLEAN_EVALUATIONS_CTE,
    sql_mean,
    sql_round_even,
)

KPI_NAMES = (
    "Total Evaluations",
    "Average QA Score",
    "Pass Rate",
    "Fail Rate",
    "Critical Error Rate",
    "Average Errors per Evaluation",
    "Average CSAT",
    "Average Resolution Time",
)


def kpi_summary(valid: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    """One row of rounded KPIs and target flags tested on the rounded values."""
    n = F.count(F.lit(1))

    def rate(flag: str) -> Column:
        return F.coalesce(F.try_divide(F.sum(flag).cast("double"), n) * 100.0, F.lit(0.0))

    s = valid.agg(
        n.cast("long").alias("total_evaluations"),
        round_even(mean_of("Evaluation_Score")).alias("average_qa_score"),
        round_even(rate("Pass_Flag")).alias("pass_rate"),
        round_even(rate("Critical_Error_Flag")).alias("critical_error_rate"),
        round_even(mean_of("Errors")).alias("average_errors"),
        round_even(mean_of("Customer_Satisfaction")).alias("average_csat"),
        round_even(mean_of("Resolution_Time_Min")).alias("average_resolution_time"),
    )
    s = s.withColumn("fail_rate", round_even(F.lit(100.0) - F.col("pass_rate")))

    def on(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    return s.select(
        "total_evaluations", "average_qa_score", "pass_rate", "fail_rate", "critical_error_rate",
        "average_errors", "average_csat", "average_resolution_time",
        on(F.col("average_qa_score") >= config.qa_score_target).alias("qa_score_on_target"),
        on(F.col("pass_rate") >= config.pass_rate_target).alias("pass_rate_on_target"),
        on(F.col("critical_error_rate") < config.critical_rate_target).alias("crit_err_on_target"),
        on(F.col("average_csat") >= config.csat_target).alias("csat_on_target"),
    )


def _shortest(x: Column) -> Column:
    """A double as text without a trailing ``.0`` (85.0 -> '85', 4.2 -> '4.2')."""
    return F.regexp_replace(x.cast("string"), r"\.0$", "")


def kpi_table(summary: DataFrame, targets: DataFrame) -> DataFrame:
    """The eight KPIs as report rows: value, target text, status and unit.

    ``targets`` is the KPI dimension table, one row per KPI; it is joined on
    the KPI name after the summary is turned into eight rows.
    """
    def entry(name: str, value: str, flag: str | None) -> Column:
        return F.struct(
            F.lit(name).alias("KPI"),
            F.col(value).cast("double").alias("Value"),
            (F.col(flag) if flag else F.lit(None).cast("boolean")).alias("_on"),
        )

    rows = summary.select(F.inline(F.array(
        entry("Total Evaluations", "total_evaluations", None),
        entry("Average QA Score", "average_qa_score", "qa_score_on_target"),
        entry("Pass Rate", "pass_rate", "pass_rate_on_target"),
        entry("Fail Rate", "fail_rate", "pass_rate_on_target"),
        entry("Critical Error Rate", "critical_error_rate", "crit_err_on_target"),
        entry("Average Errors per Evaluation", "average_errors", None),
        entry("Average CSAT", "average_csat", "csat_on_target"),
        entry("Average Resolution Time", "average_resolution_time", None),
    )))
    t = rows.join(F.broadcast(targets), "KPI", "inner")
    is_count = F.col("Unit") == "count"
    target_text = (
        F.when(is_count, F.lit("N/A"))
        .when(F.col("Target").isNull(), F.lit("Trend Analysis"))
        .otherwise(F.concat(
            F.col("Comparison"), F.lit(" "), _shortest(F.col("Target")),
            F.when(F.col("Unit") == "%", F.lit("%")).otherwise(F.lit("")),
        ))
    )
    miss = F.when(F.col("Comparison") == "<", F.lit("Above Target")).otherwise(F.lit("Below Target"))
    status = (
        F.when(is_count, F.lit("N/A"))
        .when(F.col("Target").isNull(), F.lit("Monitor"))
        .when(F.coalesce(F.col("_on"), F.lit(False)), F.lit("On Target"))
        .otherwise(miss)
    )
    return t.select("KPI", "Value", target_text.alias("Target"), status.alias("Status"), "Unit")


def category_distribution(valid: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    """Always four rows, best category first, zero-filled; no join needed."""
    labels = [label for _, label in config.category_bounds] + [config.category_floor_label]
    counts = valid.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col("QA_Category") == lab).alias(f"_c{i}") for i, lab in enumerate(labels)],
    )
    entries = [
        F.struct(F.lit(lab).alias("QA_Category"), F.col(f"_c{i}").cast("long").alias("Count"), F.lit(i + 1).alias("Sort_Order"))
        for i, lab in enumerate(labels)
    ]
    out = counts.select("_total", F.inline(F.array(*entries)))
    pct = round_even(F.try_divide(F.col("Count").cast("double"), F.col("_total")) * 100.0)
    return out.select("QA_Category", "Count", pct.alias("Percentage"), F.col("Sort_Order").cast("int"))


def kpi_cards(valid: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    """Workbook KPI cards: results rounded half to even, status on unrounded values."""
    n = F.count(F.lit(1))
    pass_mean = F.try_divide(F.sum("Pass_Flag").cast("double"), n)
    crit_mean = F.try_divide(F.sum("Critical_Error_Flag").cast("double"), n)
    a = valid.agg(
        n.cast("double").alias("total"),
        mean_of("Evaluation_Score").alias("score"),
        (pass_mean * 100.0).alias("pass"),
        ((F.lit(1.0) - pass_mean) * 100.0).alias("fail"),
        (crit_mean * 100.0).alias("crit"),
        mean_of("Errors").alias("errors"),
        mean_of("Customer_Satisfaction").alias("csat"),
        mean_of("Resolution_Time_Min").alias("minutes"),
        F.min("Date").alias("Period_Start"),
        F.max("Date").alias("Period_End"),
    )

    def meets(c: str, target: float, below: bool = False) -> Column:
        cond = F.col(c) < target if below else F.col(c) >= target
        return F.when(F.coalesce(cond, F.lit(False)), F.lit("On Target")).otherwise(F.lit("Above" if below else "Below"))

    def card(kpi: str, value: str, target: str, status: Column, unit: str) -> Column:
        return F.struct(
            F.lit(kpi).alias("KPI"),
            F.col(value).alias("_value"),
            F.lit(target).alias("Target"),
            status.alias("Status"),
            F.lit(unit).alias("Unit"),
        )

    na, monitor = F.lit("N/A"), F.lit("Monitor")
    cards = F.array(
        card("Total Evaluations", "total", "N/A", na, "count"),
        card("Average QA Score", "score", ">= 85", meets("score", config.qa_score_target), "%"),
        card("Pass Rate", "pass", ">= 85", meets("pass", config.pass_rate_target), "%"),
        card("Fail Rate", "fail", "< 15", na, "%"),
        card("Critical Error Rate", "crit", "< 2", meets("crit", config.critical_rate_target, below=True), "%"),
        card("Average Errors / Eval", "errors", "N/A", monitor, "count"),
        card("Average CSAT", "csat", ">= 4.2", meets("csat", config.csat_target), "1–5"),
        card("Average Resolution Time", "minutes", "Trend", monitor, "minutes"),
    )
    return a.select("Period_Start", "Period_End", F.inline(cards)).select(
        "KPI", round_even(F.col("_value")).alias("Result"), "Target", "Status", "Unit", "Period_Start", "Period_End"
    )


# ---------------------------------------------------------------- SQL statements of the same results, for tests

def _r(x: str) -> str:
    return sql_round_even(x)


KPI_SUMMARY_SQL = CLEAN_EVALUATIONS_CTE + f""",
s AS (
  SELECT CAST(count(*) AS BIGINT) AS total_evaluations,
         {_r(sql_mean('Evaluation_Score'))} AS average_qa_score,
         {_r("coalesce(CAST(sum(Pass_Flag) AS DOUBLE) / nullif(count(*), 0) * 100.0, 0.0)")} AS pass_rate,
         {_r("coalesce(CAST(sum(Critical_Error_Flag) AS DOUBLE) / nullif(count(*), 0) * 100.0, 0.0)")} AS critical_error_rate,
         {_r(sql_mean('Errors'))} AS average_errors,
         {_r(sql_mean('Customer_Satisfaction'))} AS average_csat,
         {_r(sql_mean('Resolution_Time_Min'))} AS average_resolution_time
  FROM valid
)
SELECT total_evaluations, average_qa_score, pass_rate, {_r('100.0 - pass_rate')} AS fail_rate,
       critical_error_rate, average_errors, average_csat, average_resolution_time,
       coalesce(average_qa_score >= 85, false) AS qa_score_on_target,
       coalesce(pass_rate >= 85, false) AS pass_rate_on_target,
       coalesce(critical_error_rate < 2, false) AS crit_err_on_target,
       coalesce(average_csat >= 4.2, false) AS csat_on_target
FROM s
"""

CATEGORY_DISTRIBUTION_SQL = CLEAN_EVALUATIONS_CTE + f""",
cats(QA_Category, Sort_Order) AS (VALUES ('Excellent', 1), ('Good', 2), ('Meets Target', 3), ('Below Target', 4)),
n AS (SELECT count(*) AS total FROM valid)
SELECT c.QA_Category, CAST(count(v.QA_Category) AS BIGINT) AS Count,
       {_r("CAST(count(v.QA_Category) AS DOUBLE) / nullif(max(n.total), 0) * 100.0")} AS Percentage,
       CAST(c.Sort_Order AS INTEGER) AS Sort_Order
FROM cats c CROSS JOIN n LEFT JOIN valid v ON v.QA_Category = c.QA_Category
GROUP BY c.QA_Category, c.Sort_Order
"""

KPI_TABLE_SQL = f"""
WITH s AS ({KPI_SUMMARY_SQL}),
v AS (
  SELECT * FROM (VALUES ('Total Evaluations', 1), ('Average QA Score', 2), ('Pass Rate', 3), ('Fail Rate', 4),
                        ('Critical Error Rate', 5), ('Average Errors per Evaluation', 6), ('Average CSAT', 7),
                        ('Average Resolution Time', 8)) t(KPI, i)
),
r AS (
  SELECT v.KPI,
         CASE v.i WHEN 1 THEN CAST(s.total_evaluations AS DOUBLE) WHEN 2 THEN s.average_qa_score WHEN 3 THEN s.pass_rate
                  WHEN 4 THEN s.fail_rate WHEN 5 THEN s.critical_error_rate WHEN 6 THEN s.average_errors
                  WHEN 7 THEN s.average_csat ELSE s.average_resolution_time END AS Value,
         CASE v.i WHEN 2 THEN s.qa_score_on_target WHEN 3 THEN s.pass_rate_on_target WHEN 4 THEN s.pass_rate_on_target
                  WHEN 5 THEN s.crit_err_on_target WHEN 7 THEN s.csat_on_target END AS on_t
  FROM v CROSS JOIN s
)
SELECT r.KPI, r.Value,
       CASE WHEN t.Unit = 'count' THEN 'N/A' WHEN t.Target IS NULL THEN 'Trend Analysis'
            ELSE t.Comparison || ' ' || regexp_replace(CAST(t.Target AS VARCHAR), '\\.0$', '')
                 || CASE WHEN t.Unit = '%' THEN '%' ELSE '' END END AS Target,
       CASE WHEN t.Unit = 'count' THEN 'N/A' WHEN t.Target IS NULL THEN 'Monitor'
            WHEN coalesce(r.on_t, false) THEN 'On Target'
            WHEN t.Comparison = '<' THEN 'Above Target' ELSE 'Below Target' END AS Status,
       t.Unit
FROM r JOIN kpi_targets t ON t.KPI = r.KPI
"""

KPI_CARDS_SQL = CLEAN_EVALUATIONS_CTE + f""",
a AS (
  SELECT CAST(count(*) AS DOUBLE) AS total, {sql_mean('Evaluation_Score')} AS score,
         CAST(sum(Pass_Flag) AS DOUBLE) / nullif(count(*), 0) AS pm, CAST(sum(Critical_Error_Flag) AS DOUBLE) / nullif(count(*), 0) AS cm,
         {sql_mean('Errors')} AS errors, {sql_mean('Customer_Satisfaction')} AS csat, {sql_mean('Resolution_Time_Min')} AS minutes,
         min(Date) AS Period_Start, max(Date) AS Period_End
  FROM valid
),
c AS (
  SELECT 'Total Evaluations' AS KPI, total AS v, 'N/A' AS Target, 'N/A' AS Status, 'count' AS Unit, Period_Start, Period_End FROM a
  UNION ALL SELECT 'Average QA Score', score, '>= 85', CASE WHEN coalesce(score >= 85, false) THEN 'On Target' ELSE 'Below' END, '%', Period_Start, Period_End FROM a
  UNION ALL SELECT 'Pass Rate', pm * 100.0, '>= 85', CASE WHEN coalesce(pm * 100.0 >= 85, false) THEN 'On Target' ELSE 'Below' END, '%', Period_Start, Period_End FROM a
  UNION ALL SELECT 'Fail Rate', (1.0 - pm) * 100.0, '< 15', 'N/A', '%', Period_Start, Period_End FROM a
  UNION ALL SELECT 'Critical Error Rate', cm * 100.0, '< 2', CASE WHEN coalesce(cm * 100.0 < 2, false) THEN 'On Target' ELSE 'Above' END, '%', Period_Start, Period_End FROM a
  UNION ALL SELECT 'Average Errors / Eval', errors, 'N/A', 'Monitor', 'count', Period_Start, Period_End FROM a
  UNION ALL SELECT 'Average CSAT', csat, '>= 4.2', CASE WHEN coalesce(csat >= 4.2, false) THEN 'On Target' ELSE 'Below' END, '1–5', Period_Start, Period_End FROM a
  UNION ALL SELECT 'Average Resolution Time', minutes, 'Trend', 'Monitor', 'minutes', Period_Start, Period_End FROM a
)
SELECT KPI, {sql_round_even('v')} AS Result, Target, Status, Unit, Period_Start, Period_End FROM c
"""
