"""Headline facts for the executive summary, built from the other reports.

Each input here is already aggregated (one row, or one row per team,
process or month), so they are combined side by side as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewise.config import DEFAULTS, QualityConfig
from scorewise.functions.numeric import round_even
from scorewise.operators.measures import side_by_side


def first_last_month(monthly: DataFrame) -> DataFrame:
    period = F.struct("Year", "Month")
    a = monthly.agg(
        F.count(F.lit(1)).alias("_months"),
        F.min_by(F.struct("Year", "Month", "Avg_QA_Score"), period).alias("_first"),
        F.max_by(F.struct("Year", "Month", "Avg_QA_Score"), period).alias("_last"),
    )

    def label(s: str) -> Column:
        return F.format_string("%04d-%02d", F.col(f"{s}.Year"), F.col(f"{s}.Month"))

    first, last = F.col("_first.Avg_QA_Score"), F.col("_last.Avg_QA_Score")
    enough = F.col("_months") >= 2
    direction = (
        F.when(~enough, F.lit("Insufficient Data"))
        .when(last > first, F.lit("Improving"))
        .when(last < first, F.lit("Declining"))
        .otherwise(F.lit("Stable"))
    )
    return a.select(
        F.when(F.col("_first").isNotNull(), label("_first")).alias("First_Period"),
        F.when(F.col("_last").isNotNull(), label("_last")).alias("Last_Period"),
        first.alias("First_Score"),
        last.alias("Last_Score"),
        F.when(enough, round_even(last - first)).alias("Difference"),
        direction.alias("Direction"),
    )


def quality_risks(summary: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    """Missed KPIs in fixed priority; an all-clear row when nothing is missed."""
    def cand(prio: int, kpi: str, flag: str, value: str, target: float) -> Column:
        return F.struct(
            F.lit(prio).alias("Priority"),
            F.lit(kpi).alias("KPI"),
            F.col(value).cast("double").alias("Value"),
            F.lit(target).cast("double").alias("Target"),
            (~F.col(flag)).alias("_missed"),
        )

    cands = F.array(
        cand(1, "Critical Error Rate", "crit_err_on_target", "critical_error_rate", config.critical_rate_target),
        cand(2, "Average QA Score", "qa_score_on_target", "average_qa_score", config.qa_score_target),
        cand(3, "Pass Rate", "pass_rate_on_target", "pass_rate", config.pass_rate_target),
        cand(4, "Average CSAT", "csat_on_target", "average_csat", config.csat_target),
    )
    missed = F.filter(cands, lambda c: c["_missed"])
    clear = F.array(F.struct(
        F.lit(0).alias("Priority"), F.lit("All Clear").alias("KPI"),
        F.lit(None).cast("double").alias("Value"), F.lit(None).cast("double").alias("Target"),
        F.lit(False).alias("_missed"),
    ))
    chosen = F.when(F.size(missed) > 0, missed).otherwise(clear)
    return summary.select(F.posexplode(chosen).alias("_pos", "_r")).select(
        F.col("_r.Priority").cast("int").alias("Priority"),
        F.col("_r.KPI").alias("KPI"),
        F.col("_r.Value").alias("Value"),
        F.col("_r.Target").alias("Target"),
        (F.col("_pos") == 0).alias("Is_Main_Risk"),
    )


def executive_facts(
    summary: DataFrame,
    teams: DataFrame,
    riskiest: DataFrame,
    eligibility: DataFrame,
    first_last: DataFrame,
    correlations: DataFrame,
    risks: DataFrame,
) -> DataFrame:
    """One row of headline facts; names read 'N/A' and scores 0 without data."""
    t = teams.agg(
        F.min_by(F.struct("Team", "Avg_QA_Score"), "Rank_Order").alias("_best"),
        F.max_by(F.struct("Team", "Avg_QA_Score"), "Rank_Order").alias("_worst"),
    )
    rp = riskiest.agg(F.first("Process").alias("_proc"), F.first("Critical_Error_Rate").alias("_proc_rate"))
    r = correlations.where(F.col("Relationship") == "QA Score vs CSAT").agg(F.first("Pearson_r").alias("QA_CSAT_r"))
    main = risks.where(F.col("Is_Main_Risk")).agg(F.first("KPI").alias("Main_Risk"))
    j = side_by_side(summary, t, rp, eligibility, first_last, r, main)
    na, zero = F.lit("N/A"), F.lit(0.0)
    return j.select(
        F.col("total_evaluations").alias("Total_Evaluations"),
        F.col("average_qa_score").alias("Avg_QA_Score"),
        F.col("pass_rate").alias("Pass_Rate"),
        F.col("critical_error_rate").alias("Critical_Error_Rate"),
        F.col("average_csat").alias("Avg_CSAT"),
        F.coalesce(F.col("_best.Team"), na).alias("Best_Team"),
        F.coalesce(F.col("_best.Avg_QA_Score"), zero).alias("Best_Team_Score"),
        F.coalesce(F.col("_worst.Team"), na).alias("Worst_Team"),
        F.coalesce(F.col("_worst.Avg_QA_Score"), zero).alias("Worst_Team_Score"),
        F.coalesce(F.col("_proc"), na).alias("Riskiest_Process"),
        F.coalesce(F.col("_proc_rate"), zero).alias("Riskiest_Process_Rate"),
        F.coalesce(F.col("Eligible_Agents"), F.lit(0)).cast("long").alias("Eligible_Agents"),
        F.coalesce(F.col("Eligible_Below_Target"), F.lit(0)).cast("long").alias("Eligible_Below_Target"),
        F.col("Direction").alias("Trend_Direction"),
        F.abs(F.col("Difference")).alias("Trend_Difference"),
        F.col("QA_CSAT_r"),
        F.coalesce(F.abs(F.col("QA_CSAT_r")) < 0.7, F.lit(False)).alias("QA_CSAT_Below_Strong"),
        F.col("Main_Risk"),
    )


def facts_of_tables(summary: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The facts row from the KPIs and the report tables of one valid subset, by their names."""
    from scorewise.operators import performance

    return executive_facts(
        summary,
        tables["team_performance"],
        performance.riskiest_process(tables["process_performance"]),
        performance.agent_eligibility(tables["agent_performance"]),
        first_last_month(tables["monthly_trend"]),
        tables["correlation_analysis"],
        quality_risks(summary),
    )


def executive_facts_of(valid: DataFrame) -> DataFrame:
    """The facts row computed from one valid subset."""
    from scorewise.operators import kpis, performance, stats, trends

    return facts_of_tables(kpis.kpi_summary(valid), {
        "team_performance": performance.team_performance(valid),
        "process_performance": performance.process_performance(valid),
        "agent_performance": performance.agent_performance(valid),
        "monthly_trend": trends.monthly_trend(valid),
        "correlation_analysis": stats.correlation_analysis(valid),
    })


# ---------------------------------------------------------------- SQL statements of the same results, for tests

def _first_last_sql() -> str:
    from scorewise.operators.cleaning import sql_round_even
    from scorewise.operators.trends import MONTHLY_TREND_SQL

    return f"""
WITH m AS ({MONTHLY_TREND_SQL}),
a AS (SELECT count(*) AS n, arg_min(struct_pack(y := Year, m := Month, s := Avg_QA_Score), Year * 100 + Month) AS f,
             arg_max(struct_pack(y := Year, m := Month, s := Avg_QA_Score), Year * 100 + Month) AS l FROM m)
SELECT CASE WHEN f IS NOT NULL THEN printf('%04d-%02d', f.y, f.m) END AS First_Period,
       CASE WHEN l IS NOT NULL THEN printf('%04d-%02d', l.y, l.m) END AS Last_Period,
       f.s AS First_Score, l.s AS Last_Score,
       CASE WHEN n >= 2 THEN {sql_round_even('l.s - f.s')} END AS Difference,
       CASE WHEN n < 2 THEN 'Insufficient Data' WHEN l.s > f.s THEN 'Improving' WHEN l.s < f.s THEN 'Declining'
            ELSE 'Stable' END AS Direction
FROM a
"""


def _quality_risks_sql() -> str:
    from scorewise.operators.kpis import KPI_SUMMARY_SQL

    return f"""
WITH s AS ({KPI_SUMMARY_SQL}),
c AS (
  SELECT 1 AS Priority, 'Critical Error Rate' AS KPI, critical_error_rate AS Value, 2.0 AS Target, NOT crit_err_on_target AS missed FROM s
  UNION ALL SELECT 2, 'Average QA Score', average_qa_score, 85.0, NOT qa_score_on_target FROM s
  UNION ALL SELECT 3, 'Pass Rate', pass_rate, 85.0, NOT pass_rate_on_target FROM s
  UNION ALL SELECT 4, 'Average CSAT', average_csat, 4.2, NOT csat_on_target FROM s
),
m AS (SELECT * FROM c WHERE missed)
SELECT CAST(Priority AS INTEGER) AS Priority, KPI, CAST(Value AS DOUBLE) AS Value, CAST(Target AS DOUBLE) AS Target,
       Priority = min(Priority) OVER () AS Is_Main_Risk FROM m
UNION ALL
SELECT 0, 'All Clear', NULL, NULL, true WHERE NOT EXISTS (SELECT 1 FROM m)
"""


FIRST_LAST_MONTH_SQL = _first_last_sql()
QUALITY_RISKS_SQL = _quality_risks_sql()
