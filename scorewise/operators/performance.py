"""Scorecards per team, process and agent, over valid evaluations.

Means and rates are rounded half to even to 2 places; target flags test
the rounded values. Global rank windows run over the aggregated scorecards
(one row per team, process or agent), never over evaluation rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewise.config import DEFAULTS, QualityConfig
from scorewise.operators.cleaning import CLEAN_EVALUATIONS_CTE, sql_flag_pct, sql_mean, sql_round_even
from scorewise.operators.measures import PANDAS, pick, summarize
from scorewise.operators.ranking import rank_by_value


def _rank_by(df: DataFrame, name: str, *order) -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def team_performance(valid: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    m = pick(PANDAS, ["Evaluations", "Avg_QA_Score", "Pass_Rate", "Critical_Error_Rate", "Avg_CSAT", "Avg_Resolution_Time"])
    t = summarize(valid, ["Team"], m).withColumns({
        "QA_On_Target": F.col("Avg_QA_Score") >= config.qa_score_target,
        "Pass_On_Target": F.col("Pass_Rate") >= config.pass_rate_target,
        "CritErr_On_Target": F.col("Critical_Error_Rate") < config.critical_rate_target,
        "CSAT_On_Target": F.col("Avg_CSAT") >= config.csat_target,
    })
    t = t.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("QA_On_Target", "Pass_On_Target", "CritErr_On_Target", "CSAT_On_Target")})
    return rank_by_value(t, "Rank_Order", "Avg_QA_Score", F.row_number, ["Team"])


def process_performance(valid: DataFrame) -> DataFrame:
    m = pick(PANDAS, [
        "Evaluations", "Avg_QA_Score", "Total_Errors", "Avg_Errors", "Total_Critical_Errors",
        "Critical_Error_Rate", "Avg_CSAT", "Avg_Resolution_Time",
    ])
    p = summarize(valid, ["Process"], m)
    return _rank_by(p, "Rank_Order", F.col("Critical_Error_Rate").desc_nulls_last(), F.col("Process").asc())


def agent_performance(valid: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    """One scorecard per (Agent, Team, Supervisor); ineligible groups are kept.

    A hot agent with a large share of all rows is cheap here: the partial
    aggregate collapses its rows in every map task before the shuffle.
    """
    m = pick(PANDAS, [
        "Evaluations", "Avg_QA_Score", "Pass_Rate", "Avg_CSAT", "Total_Errors", "Avg_Errors",
        "Total_Critical_Errors", "Critical_Error_Rate", "Avg_Resolution_Time",
    ])
    a = summarize(valid, ["Agent", "Team", "Supervisor"], m)
    return a.withColumns({
        "Eligible_for_Ranking": F.col("Evaluations") >= config.ranking_min_evaluations,
        "QA_Below_Target": F.coalesce(F.col("Avg_QA_Score") < config.qa_score_target, F.lit(False)),
    })


def _agent_extreme(agents: DataFrame, n: int, best: bool) -> DataFrame:
    score = F.col("Avg_QA_Score")
    order = [score.desc_nulls_last() if best else score.asc_nulls_last(), "Agent", "Team", "Supervisor"]
    w = Window.orderBy(*order)
    return (
        agents.where(F.col("Eligible_for_Ranking"))
        .withColumn("Position", F.row_number().over(w).cast("int"))
        .where(F.col("Position") <= n)
    )


def top_agents(agents: DataFrame, n: int = 10) -> DataFrame:
    """The n best eligible scorecards; a top-k, so only n rows per task reach the final sort."""
    return _agent_extreme(agents, n, best=True)


def bottom_agents(agents: DataFrame, n: int = 10) -> DataFrame:
    return _agent_extreme(agents, n, best=False)


def agent_eligibility(agents: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    return agents.agg(
        F.count(F.lit(1)).alias("Agent_Groups"),
        F.count_if(F.col("Eligible_for_Ranking")).alias("Eligible_Agents"),
        F.count_if(F.col("Eligible_for_Ranking") & F.col("QA_Below_Target")).alias("Eligible_Below_Target"),
    ).select(
        F.col("Agent_Groups").cast("long"),
        F.col("Eligible_Agents").cast("long"),
        F.col("Eligible_Below_Target").cast("long"),
        F.lit(config.ranking_min_evaluations).cast("int").alias("Min_Evaluations"),
    )


def riskiest_process(processes: DataFrame) -> DataFrame:
    return processes.where(F.col("Rank_Order") == 1).select(
        "Process", "Critical_Error_Rate", "Total_Critical_Errors", "Evaluations"
    )


# ---------------------------------------------------------------- SQL statements of the same results, for tests
# DuckDB statements of the scorecards over ``valid`` (see cleaning).

def _e(x: str) -> str:
    return sql_round_even(x)


_AGENTS_CTE = f""",
agents AS (
  SELECT Agent, Team, Supervisor, CAST(count(Evaluation_ID) AS BIGINT) AS Evaluations,
         {_e(sql_mean('Evaluation_Score'))} AS Avg_QA_Score, {_e(sql_flag_pct('Pass_Flag'))} AS Pass_Rate,
         {_e(sql_mean('Customer_Satisfaction'))} AS Avg_CSAT, CAST(sum(Errors) AS BIGINT) AS Total_Errors,
         {_e(sql_mean('Errors'))} AS Avg_Errors, CAST(sum(Critical_Error_Flag) AS BIGINT) AS Total_Critical_Errors,
         {_e(sql_flag_pct('Critical_Error_Flag'))} AS Critical_Error_Rate,
         {_e(sql_mean('Resolution_Time_Min'))} AS Avg_Resolution_Time
  FROM valid GROUP BY Agent, Team, Supervisor
),
scorecards AS (
  SELECT *, Evaluations >= 30 AS Eligible_for_Ranking, coalesce(Avg_QA_Score < 85, false) AS QA_Below_Target FROM agents
)
"""

TEAM_PERFORMANCE_SQL = CLEAN_EVALUATIONS_CTE + f"""
SELECT *, coalesce(Avg_QA_Score >= 85, false) AS QA_On_Target, coalesce(Pass_Rate >= 85, false) AS Pass_On_Target,
       coalesce(Critical_Error_Rate < 2, false) AS CritErr_On_Target, coalesce(Avg_CSAT >= 4.2, false) AS CSAT_On_Target,
       CAST(row_number() OVER (ORDER BY Avg_QA_Score DESC NULLS LAST, Team) AS INTEGER) AS Rank_Order
FROM (SELECT Team, CAST(count(Evaluation_ID) AS BIGINT) AS Evaluations, {_e(sql_mean('Evaluation_Score'))} AS Avg_QA_Score,
             {_e(sql_flag_pct('Pass_Flag'))} AS Pass_Rate, {_e(sql_flag_pct('Critical_Error_Flag'))} AS Critical_Error_Rate,
             {_e(sql_mean('Customer_Satisfaction'))} AS Avg_CSAT, {_e(sql_mean('Resolution_Time_Min'))} AS Avg_Resolution_Time
      FROM valid GROUP BY Team)
"""

PROCESS_PERFORMANCE_SQL = CLEAN_EVALUATIONS_CTE + f"""
SELECT *, CAST(row_number() OVER (ORDER BY Critical_Error_Rate DESC NULLS LAST, Process) AS INTEGER) AS Rank_Order
FROM (SELECT Process, CAST(count(Evaluation_ID) AS BIGINT) AS Evaluations, {_e(sql_mean('Evaluation_Score'))} AS Avg_QA_Score,
             CAST(sum(Errors) AS BIGINT) AS Total_Errors, {_e(sql_mean('Errors'))} AS Avg_Errors,
             CAST(sum(Critical_Error_Flag) AS BIGINT) AS Total_Critical_Errors,
             {_e(sql_flag_pct('Critical_Error_Flag'))} AS Critical_Error_Rate,
             {_e(sql_mean('Customer_Satisfaction'))} AS Avg_CSAT, {_e(sql_mean('Resolution_Time_Min'))} AS Avg_Resolution_Time
      FROM valid GROUP BY Process)
"""

AGENT_PERFORMANCE_SQL = CLEAN_EVALUATIONS_CTE + _AGENTS_CTE + "SELECT * FROM scorecards"

TOP_AGENTS_SQL = CLEAN_EVALUATIONS_CTE + _AGENTS_CTE + """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY Avg_QA_Score DESC NULLS LAST, Agent, Team, Supervisor) AS INTEGER) AS Position
  FROM scorecards WHERE Eligible_for_Ranking) WHERE Position <= 10
"""

BOTTOM_AGENTS_SQL = CLEAN_EVALUATIONS_CTE + _AGENTS_CTE + """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY Avg_QA_Score ASC NULLS LAST, Agent, Team, Supervisor) AS INTEGER) AS Position
  FROM scorecards WHERE Eligible_for_Ranking) WHERE Position <= 10
"""

AGENT_ELIGIBILITY_SQL = CLEAN_EVALUATIONS_CTE + _AGENTS_CTE + """
SELECT CAST(count(*) AS BIGINT) AS Agent_Groups, CAST(count(*) FILTER (WHERE Eligible_for_Ranking) AS BIGINT) AS Eligible_Agents,
       CAST(count(*) FILTER (WHERE Eligible_for_Ranking AND QA_Below_Target) AS BIGINT) AS Eligible_Below_Target,
       CAST(30 AS INTEGER) AS Min_Evaluations
FROM scorecards
"""

RISKIEST_PROCESS_SQL = f"""
SELECT Process, Critical_Error_Rate, Total_Critical_Errors, Evaluations FROM ({PROCESS_PERFORMANCE_SQL}) WHERE Rank_Order = 1
"""
