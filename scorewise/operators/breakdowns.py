"""Cross views of valid evaluations: supervisors over time, teams by process,
and how well the roster covers the evaluated agents month by month.

All three are one partial (map-side) aggregate on their grain. Windows that
compare months run over the aggregated rows of one supervisor (a few dozen
months), never over evaluation rows, so a supervisor holding a large share
of all evaluations costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewise.config import DEFAULTS, QualityConfig
from scorewise.functions.numeric import mean_of, pct_of, round_half_up
from scorewise.operators.cleaning import (
    CLEAN_EVALUATIONS_CTE,
    sql_flag_pct,
    sql_mean,
    sql_pct,
    sql_round_even,
    sql_round_half_up,
)
from scorewise.operators.measures import PANDAS, pick, summarize

R = round_half_up


def supervisor_trend(valid: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    """Monthly scorecard per supervisor with the change in mean score since
    that supervisor's previous active month; unknown supervisors are left out.

    ``Below_Target`` tests the unrounded monthly mean against the score target.
    """
    s = valid.where(F.col("Supervisor") != config.unknown_supervisor)
    rows = F.count(F.lit(1))
    m = s.groupBy("Supervisor", "Year", "Month", "Month_Name").agg(
        rows.cast("long").alias("Evaluations"),
        F.countDistinct("Agent").cast("long").alias("Agents"),
        mean_of("Evaluation_Score").alias("_score"),
        R(pct_of(F.count_if(F.col("Status") == "Pass"), rows)).alias("Pass_Rate"),
        R(pct_of(F.count_if(F.col("Critical_Error") == "Yes"), rows)).alias("Critical_Error_Rate"),
        R(mean_of("Customer_Satisfaction")).alias("Avg_CSAT"),
    ).withColumn("Avg_QA_Score", R(F.col("_score")))
    prev = F.lag("Avg_QA_Score").over(Window.partitionBy("Supervisor").orderBy("Year", "Month"))
    m = m.withColumn("Prev_Month_QA", prev)
    return m.select(
        "Supervisor", "Year", "Month", "Month_Name", "Evaluations", "Agents", "Avg_QA_Score", "Prev_Month_QA",
        R(F.col("Avg_QA_Score") - F.col("Prev_Month_QA")).alias("QA_MoM_Change"), "Pass_Rate",
        "Critical_Error_Rate", "Avg_CSAT", (F.col("_score") < config.qa_score_target).alias("Below_Target"),
    )


def team_process_matrix(valid: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    """Core measures per (team, process) with the four target flags, tested on
    the rounded values as the team scorecard does; a missing measure misses."""
    m = pick(PANDAS, ["Evaluations", "Avg_QA_Score", "Pass_Rate", "Critical_Error_Rate", "Avg_CSAT", "Avg_Resolution_Time"])
    t = summarize(valid, ["Team", "Process"], m)
    flags = {
        "QA_On_Target": F.col("Avg_QA_Score") >= config.qa_score_target,
        "Pass_On_Target": F.col("Pass_Rate") >= config.pass_rate_target,
        "CritErr_On_Target": F.col("Critical_Error_Rate") < config.critical_rate_target,
        "CSAT_On_Target": F.col("Avg_CSAT") >= config.csat_target,
    }
    t = t.withColumns({k: F.coalesce(v, F.lit(False)) for k, v in flags.items()})
    on_target = sum(F.col(k).cast("int") for k in flags)
    return t.withColumn("Targets_Met", on_target.cast("int"))


def roster_coverage(enriched: DataFrame) -> DataFrame:
    """Per calendar month: how many valid evaluations found their agent in the
    roster on the evaluation day, and how many of those carry another team.

    ``enriched`` is the output of ``roster_enriched_agents``. Match rate is
    over all evaluations of the month, mismatch rate over matched ones.
    """
    matched = F.count("Agent_ID")
    mismatched = F.count_if(~F.col("Team_Matches"))
    rows = F.count(F.lit(1))
    m = enriched.groupBy(F.year("Date").alias("Year"), F.month("Date").alias("Month")).agg(
        rows.cast("long").alias("Evaluations"),
        matched.cast("long").alias("Matched"),
        R(pct_of(matched, rows)).alias("Match_Rate"),
        mismatched.cast("long").alias("Team_Mismatches"),
        R(pct_of(mismatched, matched)).alias("Mismatch_Rate"),
    )
    return m


# ---------------------------------------------------------------- SQL statements of the same results, for tests
# DuckDB statements over ``valid`` (see cleaning).

def _u(x: str) -> str:
    return sql_round_half_up(x)


def _e(x: str) -> str:
    return sql_round_even(x)


SUPERVISOR_TREND_SQL = CLEAN_EVALUATIONS_CTE + f""",
m AS (
  SELECT Supervisor, Year, Month, Month_Name, CAST(count(*) AS BIGINT) AS Evaluations,
         CAST(count(DISTINCT Agent) AS BIGINT) AS Agents, {sql_mean('Evaluation_Score')} AS s,
         {_u(sql_pct("count(*) FILTER (WHERE Status = 'Pass')"))} AS Pass_Rate,
         {_u(sql_pct("count(*) FILTER (WHERE Critical_Error = 'Yes')"))} AS Critical_Error_Rate,
         {_u(sql_mean('Customer_Satisfaction'))} AS Avg_CSAT
  FROM valid WHERE Supervisor <> 'Unknown' GROUP BY Supervisor, Year, Month, Month_Name
),
l AS (
  SELECT *, {_u('s')} AS Avg_QA_Score,
         lag({_u('s')}) OVER (PARTITION BY Supervisor ORDER BY Year, Month) AS Prev_Month_QA
  FROM m
)
SELECT Supervisor, Year, Month, Month_Name, Evaluations, Agents, Avg_QA_Score, Prev_Month_QA,
       {_u('Avg_QA_Score - Prev_Month_QA')} AS QA_MoM_Change, Pass_Rate, Critical_Error_Rate, Avg_CSAT,
       s < 85 AS Below_Target
FROM l
"""

TEAM_PROCESS_MATRIX_SQL = CLEAN_EVALUATIONS_CTE + f""",
t AS (
  SELECT Team, Process, CAST(count(Evaluation_ID) AS BIGINT) AS Evaluations, {_e(sql_mean('Evaluation_Score'))} AS Avg_QA_Score,
         {_e(sql_flag_pct('Pass_Flag'))} AS Pass_Rate, {_e(sql_flag_pct('Critical_Error_Flag'))} AS Critical_Error_Rate,
         {_e(sql_mean('Customer_Satisfaction'))} AS Avg_CSAT, {_e(sql_mean('Resolution_Time_Min'))} AS Avg_Resolution_Time
  FROM valid GROUP BY Team, Process
),
f AS (
  SELECT *, coalesce(Avg_QA_Score >= 85, false) AS QA_On_Target, coalesce(Pass_Rate >= 85, false) AS Pass_On_Target,
         coalesce(Critical_Error_Rate < 2, false) AS CritErr_On_Target, coalesce(Avg_CSAT >= 4.2, false) AS CSAT_On_Target
  FROM t
)
SELECT *, CAST(CAST(QA_On_Target AS INTEGER) + CAST(Pass_On_Target AS INTEGER) + CAST(CritErr_On_Target AS INTEGER)
               + CAST(CSAT_On_Target AS INTEGER) AS INTEGER) AS Targets_Met
FROM f
"""


def roster_coverage_sql(enriched_sql: str) -> str:
    """Monthly roster coverage over the rows of the ``enriched_sql`` statement."""
    return f"""
SELECT CAST(year(Date) AS INTEGER) AS Year, CAST(month(Date) AS INTEGER) AS Month, CAST(count(*) AS BIGINT) AS Evaluations,
       CAST(count(Agent_ID) AS BIGINT) AS Matched, {_u(sql_pct('count(Agent_ID)'))} AS Match_Rate,
       CAST(count(*) FILTER (WHERE NOT Team_Matches) AS BIGINT) AS Team_Mismatches,
       {_u(sql_pct('count(*) FILTER (WHERE NOT Team_Matches)', 'count(Agent_ID)'))} AS Mismatch_Rate
FROM ({enriched_sql}) e
GROUP BY 1, 2
"""
