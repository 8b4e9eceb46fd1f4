"""Tables behind the report workbook: ranked teams, ranked agents, monthly trend.

Values are rounded half to even; statuses and colour bands test the rounded
values. Ranks are sequential (no shared ranks) with name ties ascending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewise.config import DEFAULTS, QualityConfig
from scorewise.functions.numeric import band, round_even
from scorewise.operators.cleaning import CLEAN_EVALUATIONS_CTE, sql_flag_pct, sql_mean, sql_round_even
from scorewise.operators.measures import PANDAS, pick, summarize
from scorewise.operators.ranking import rank_by_value
from scorewise.sources.store import materialize

_SHEET_MEASURES = ("Evaluations", "Avg_QA_Score", "Pass_Rate", "Critical_Error_Rate", "Avg_CSAT", "Avg_Resolution_Time")
_RENAME = {"Avg_Resolution_Time": "Avg_Resolution_Min"}


def score_band(score: Column) -> Column:
    return band(score, ((90.0, "Green"), (85.0, "Yellow")), "Red")


def team_ranked(valid: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    t = summarize(valid, ["Team"], pick(PANDAS, _SHEET_MEASURES, _RENAME))
    t = rank_by_value(t, "Rank", "Avg_QA_Score", F.row_number, ["Team"])
    status = F.when(F.col("Avg_QA_Score") >= config.qa_score_target, F.lit("On Target")).otherwise(F.lit("Below Target"))
    return t.select(
        "Rank", "Team", "Evaluations", "Avg_QA_Score", "Pass_Rate", "Critical_Error_Rate", "Avg_CSAT",
        "Avg_Resolution_Min", status.alias("QA_Status"), score_band(F.col("Avg_QA_Score")).alias("Score_Band"),
    )


def agent_ranked_extremes(valid: DataFrame, n: int = 10, config: QualityConfig = DEFAULTS) -> DataFrame:
    """Top and bottom n eligible agent scorecards, each with its global rank.

    The bottom section is the n largest global ranks.
    """
    a = summarize(valid, ["Agent", "Team", "Supervisor"], pick(PANDAS, _SHEET_MEASURES, _RENAME))
    a = a.where(F.col("Evaluations") >= config.ranking_min_evaluations)
    s = F.col("Avg_QA_Score")
    a = materialize(rank_by_value(a, "Global_Rank", "Avg_QA_Score", F.row_number, ["Agent", "Team", "Supervisor"]))
    last = a.agg(F.max("Global_Rank")).first()[0] or 0
    cols = [
        "Section", "Global_Rank", "Agent", "Team", "Supervisor", "Evaluations", "Avg_QA_Score", "Pass_Rate", "Avg_CSAT",
        "Critical_Error_Rate", "Avg_Resolution_Min", "Score_Band",
    ]
    a = a.withColumn("Score_Band", score_band(s))
    top = a.where(F.col("Global_Rank") <= n).withColumn("Section", F.lit("TOP 10"))
    bottom = a.where(F.col("Global_Rank") > last - n).withColumn("Section", F.lit("BOTTOM 10"))
    return top.select(*cols).unionByName(bottom.select(*cols))


def monthly_trend_labels(valid: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    m = summarize(valid, ["Year", "Month", "Month_Name"], pick(PANDAS, _SHEET_MEASURES, _RENAME))
    w = Window.orderBy("Year", "Month")
    qa_change = round_even(F.col("Avg_QA_Score") - F.lag("Avg_QA_Score").over(w))
    csat_change = round_even(F.col("Avg_CSAT") - F.lag("Avg_CSAT").over(w))
    m = m.withColumns({"QA_MoM_Change": qa_change, "CSAT_MoM_Change": csat_change})
    b = config.monthly_trend_band
    c = F.col("QA_MoM_Change")
    trend = F.when(c > b, F.lit("Improving")).when(c < -b, F.lit("Declining")).when(c.isNotNull(), F.lit("Stable"))
    return m.select(
        "Year", "Month", "Month_Name", "Evaluations", "Avg_QA_Score", "QA_MoM_Change", "Pass_Rate", "Critical_Error_Rate",
        "Avg_CSAT", "CSAT_MoM_Change", "Avg_Resolution_Min", trend.alias("Trend"),
        score_band(F.col("Avg_QA_Score")).alias("Score_Band"),
    )


# ---------------------------------------------------------------- SQL statements of the same results, for tests

_SHEET_SQL = ", ".join([
    "CAST(count(Evaluation_ID) AS BIGINT) AS Evaluations",
    f"{sql_round_even(sql_mean('Evaluation_Score'))} AS Avg_QA_Score",
    f"{sql_round_even(sql_flag_pct('Pass_Flag'))} AS Pass_Rate",
    f"{sql_round_even(sql_flag_pct('Critical_Error_Flag'))} AS Critical_Error_Rate",
    f"{sql_round_even(sql_mean('Customer_Satisfaction'))} AS Avg_CSAT",
    f"{sql_round_even(sql_mean('Resolution_Time_Min'))} AS Avg_Resolution_Min",
])
_BAND_SQL = "CASE WHEN Avg_QA_Score >= 90 THEN 'Green' WHEN Avg_QA_Score >= 85 THEN 'Yellow' ELSE 'Red' END"

TEAM_RANKED_SQL = CLEAN_EVALUATIONS_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY Avg_QA_Score DESC NULLS LAST, Team) AS INTEGER) AS Rank, Team, Evaluations,
       Avg_QA_Score, Pass_Rate, Critical_Error_Rate, Avg_CSAT, Avg_Resolution_Min,
       CASE WHEN Avg_QA_Score >= 85 THEN 'On Target' ELSE 'Below Target' END AS QA_Status, {_BAND_SQL} AS Score_Band
FROM (SELECT Team, {_SHEET_SQL} FROM valid GROUP BY Team)
"""

AGENT_RANKED_EXTREMES_SQL = CLEAN_EVALUATIONS_CTE + f""",
a AS (
  SELECT *, CAST(row_number() OVER (ORDER BY Avg_QA_Score DESC NULLS LAST, Agent, Team, Supervisor) AS INTEGER) AS Global_Rank,
         count(*) OVER () AS n
  FROM (SELECT Agent, Team, Supervisor, {_SHEET_SQL} FROM valid GROUP BY Agent, Team, Supervisor) WHERE Evaluations >= 30
)
SELECT 'TOP 10' AS Section, Global_Rank, Agent, Team, Supervisor, Evaluations, Avg_QA_Score, Pass_Rate, Avg_CSAT,
       Critical_Error_Rate, Avg_Resolution_Min, {_BAND_SQL} AS Score_Band FROM a WHERE Global_Rank <= 10
UNION ALL
SELECT 'BOTTOM 10', Global_Rank, Agent, Team, Supervisor, Evaluations, Avg_QA_Score, Pass_Rate, Avg_CSAT,
       Critical_Error_Rate, Avg_Resolution_Min, {_BAND_SQL} FROM a WHERE Global_Rank > n - 10
"""

MONTHLY_TREND_LABELS_SQL = CLEAN_EVALUATIONS_CTE + f""",
m AS (SELECT Year, Month, Month_Name, {_SHEET_SQL} FROM valid GROUP BY Year, Month, Month_Name),
l AS (SELECT *, {sql_round_even('Avg_QA_Score - lag(Avg_QA_Score) OVER (ORDER BY Year, Month)')} AS QA_MoM_Change,
             {sql_round_even('Avg_CSAT - lag(Avg_CSAT) OVER (ORDER BY Year, Month)')} AS CSAT_MoM_Change FROM m)
SELECT Year, Month, Month_Name, Evaluations, Avg_QA_Score, QA_MoM_Change, Pass_Rate, Critical_Error_Rate, Avg_CSAT,
       CSAT_MoM_Change, Avg_Resolution_Min,
       CASE WHEN QA_MoM_Change > 0.5 THEN 'Improving' WHEN QA_MoM_Change < -0.5 THEN 'Declining'
            WHEN QA_MoM_Change IS NOT NULL THEN 'Stable' END AS Trend,
       {_BAND_SQL} AS Score_Band
FROM l
"""
