"""Core measures over time: per day, ISO week and calendar month.

Days, weeks or months without rows are absent (no gap filling). Windows
that order periods run over the aggregated periods, a few hundred rows at
most, never over evaluation rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewise.config import DEFAULTS, QualityConfig
from scorewise.functions.numeric import exact_parts, merge_parts, parts_mean, round_even
from scorewise.operators import cleaning
from scorewise.operators.cleaning import CLEAN_EVALUATIONS_CTE, sql_flag_pct, sql_mean, sql_round_even
from scorewise.operators.measures import CORE_SIX, PANDAS, pick, summarize


def daily_trend(valid: DataFrame) -> DataFrame:
    return summarize(valid, ["Date"], pick(PANDAS, CORE_SIX))


def weekly_trend(valid: DataFrame) -> DataFrame:
    w = summarize(valid, ["Year", "Week"], pick(PANDAS, CORE_SIX))
    label = F.format_string("%d-W%02d", F.col("Year"), F.col("Week"))
    return w.select("Year", "Week", label.alias("Week_Label"), *CORE_SIX)


def monthly_trend(valid: DataFrame) -> DataFrame:
    m = summarize(valid, ["Year", "Month", "Month_Name"], pick(PANDAS, CORE_SIX))
    idx = F.row_number().over(Window.orderBy("Year", "Month")).cast("int")
    return m.withColumn("Period_Index", idx)


def monthly_restatements(raw: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    """The monthly trend as it was known at the end of each month in which rows arrived.

    ``raw`` must carry ``_ingested_at``. Rows are aggregated per evaluation month and month of
    arrival; running totals over those few rows give the figures known at the time.
    """
    filled = cleaning.impute_missing_values(cleaning.deduplicated(raw, ("_ingested_at",)), config)
    valid = cleaning.valid_evaluations(cleaning.finish_clean(filled, config))
    means = {"Avg_QA_Score": "Evaluation_Score", "Pass_Rate": "Pass_Flag", "Critical_Error_Rate": "Critical_Error_Flag",
             "Avg_CSAT": "Customer_Satisfaction", "Avg_Resolution_Time": "Resolution_Time_Min"}
    arrived = valid.groupBy("Year", "Month", F.last_day(F.to_date("_ingested_at")).alias("Known_At")).agg(
        F.count(F.lit(1)).alias("New_Evaluations"), *(exact_parts(c).alias(name) for name, c in means.items()))
    so_far = Window.partitionBy("Year", "Month").orderBy("Known_At").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.sum("New_Evaluations").over(so_far)

    def mean(name: str):
        x = parts_mean(merge_parts(name, so_far))
        return round_even(x * 100.0 if name.endswith("Rate") else x).alias(name)

    return arrived.select("Year", "Month", "Known_At", "New_Evaluations", known.alias("Known_Evaluations"), *map(mean, means))


# ---------------------------------------------------------------- SQL statements of the same results, for tests

_CORE_SIX_SQL = ", ".join([
    "CAST(count(Evaluation_ID) AS BIGINT) AS Evaluations",
    f"{sql_round_even(sql_mean('Evaluation_Score'))} AS Avg_QA_Score",
    f"{sql_round_even(sql_flag_pct('Pass_Flag'))} AS Pass_Rate",
    f"{sql_round_even(sql_flag_pct('Critical_Error_Flag'))} AS Critical_Error_Rate",
    f"{sql_round_even(sql_mean('Customer_Satisfaction'))} AS Avg_CSAT",
    f"{sql_round_even(sql_mean('Resolution_Time_Min'))} AS Avg_Resolution_Time",
])

DAILY_TREND_SQL = CLEAN_EVALUATIONS_CTE + f"SELECT Date, {_CORE_SIX_SQL} FROM valid GROUP BY Date"

WEEKLY_TREND_SQL = CLEAN_EVALUATIONS_CTE + f"""
SELECT Year, Week, printf('%d-W%02d', Year, Week) AS Week_Label, {_CORE_SIX_SQL}
FROM valid GROUP BY Year, Week
"""

MONTHLY_TREND_SQL = CLEAN_EVALUATIONS_CTE + f"""
SELECT *, CAST(row_number() OVER (ORDER BY Year, Month) AS INTEGER) AS Period_Index FROM (
  SELECT Year, Month, Month_Name, {_CORE_SIX_SQL} FROM valid GROUP BY Year, Month, Month_Name)
"""
