"""The stored SQL analyses, as DataFrame operators over valid evaluations.

These reports count percentages directly (``100 * hits / rows``) and round
half away from zero, as the SQL database they were first written for does.
Thresholds on levels and risk test the unrounded values. Windows that rank
or lag run over aggregated rows (agents, months, buckets) only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewise.config import DEFAULTS, QualityConfig
from scorewise.functions.numeric import band, exact_parts, mean_of, merge_parts, parts_mean, pct_of, round_half_up
from scorewise.operators.cleaning import (
    CLEAN_EVALUATIONS_CTE,
    qa_category,
    sql_mean,
    sql_pct,
    sql_round_half_up,
)
from scorewise.operators.ranking import rank_by_value
from scorewise.sources.store import materialize

R = round_half_up


def _rows() -> Column:
    return F.count(F.lit(1))


def _pct(cond: Column) -> Column:
    return pct_of(F.count_if(cond), _rows())


def _is_pass() -> Column:
    return F.col("Status") == "Pass"


def _is_crit() -> Column:
    return F.col("Critical_Error") == "Yes"


def kpi_overview(valid: DataFrame) -> DataFrame:
    return valid.agg(
        _rows().cast("long").alias("Total_Evaluations"),
        R(mean_of("Evaluation_Score")).alias("Avg_QA_Score"),
        R(_pct(_is_pass())).alias("Pass_Rate_Pct"),
        R(_pct(F.col("Status") == "Fail")).alias("Fail_Rate_Pct"),
        R(_pct(_is_crit())).alias("Critical_Error_Rate_Pct"),
        R(mean_of("Customer_Satisfaction")).alias("Avg_CSAT"),
        R(mean_of("Resolution_Time_Min")).alias("Avg_Resolution_Time_Min"),
        R(mean_of("Errors")).alias("Avg_Errors_Per_Eval"),
        F.min("Date").alias("Period_Start"),
        F.max("Date").alias("Period_End"),
    )


def team_levels(valid: DataFrame) -> DataFrame:
    t = valid.groupBy("Team").agg(
        _rows().cast("long").alias("Evaluations"),
        mean_of("Evaluation_Score").alias("_score"),
        R(_pct(_is_pass())).alias("Pass_Rate_Pct"),
        R(_pct(_is_crit())).alias("Critical_Error_Rate_Pct"),
        R(mean_of("Customer_Satisfaction")).alias("Avg_CSAT"),
        R(mean_of("Resolution_Time_Min")).alias("Avg_Resolution_Min"),
    )
    level = band(F.col("_score"), ((90.0, "Excellent"), (85.0, "On Target"), (80.0, "Needs Improvement")), "Critical")
    return t.select(
        "Team", "Evaluations", R(F.col("_score")).alias("Avg_QA_Score"), "Pass_Rate_Pct",
        "Critical_Error_Rate_Pct", "Avg_CSAT", "Avg_Resolution_Min", level.alias("Performance_Level"),
    )


def process_risk(valid: DataFrame) -> DataFrame:
    p = valid.groupBy("Process").agg(
        _rows().cast("long").alias("Total_Evaluations"),
        R(mean_of("Evaluation_Score")).alias("Avg_QA_Score"),
        F.sum("Errors").cast("long").alias("Total_Errors"),
        R(mean_of("Errors")).alias("Avg_Errors"),
        F.count_if(_is_crit()).cast("long").alias("Total_Critical_Errors"),
        _pct(_is_crit()).alias("_rate"),
        R(mean_of("Customer_Satisfaction")).alias("Avg_CSAT"),
        R(mean_of("Resolution_Time_Min")).alias("Avg_Resolution_Min"),
    )
    risk = band(F.col("_rate"), ((3.0, "HIGH RISK"), (2.0, "MEDIUM RISK")), "LOW RISK")
    return p.select(
        "Process", "Total_Evaluations", "Avg_QA_Score", "Total_Errors", "Avg_Errors", "Total_Critical_Errors",
        R(F.col("_rate")).alias("Critical_Error_Rate_Pct"), "Avg_CSAT", "Avg_Resolution_Min", risk.alias("Risk_Level"),
    )


def _ranked_agents(valid: DataFrame, config: QualityConfig) -> DataFrame:
    """Agent groups with enough rows, their ranks and the mean agent score G."""
    a = valid.groupBy("Agent", "Team", "Supervisor").agg(
        _rows().cast("long").alias("Evaluations"),
        R(mean_of("Evaluation_Score")).alias("Avg_QA_Score"),
        R(mean_of("Customer_Satisfaction")).alias("Avg_CSAT"),
        R(_pct(_is_pass())).alias("Pass_Rate"),
        R(_pct(_is_crit())).alias("Critical_Error_Rate"),
    ).where(F.col("Evaluations") >= config.ranking_min_evaluations)
    a = materialize(rank_by_value(a, "QA_Rank", "Avg_QA_Score"))
    mean = a.agg(mean_of("Avg_QA_Score")).first()[0]
    team = Window.partitionBy("Team").orderBy(F.col("Avg_QA_Score").desc())
    return a.withColumns({"Team_Rank": F.rank().over(team).cast("int"), "_g": F.lit(mean).cast("double")})


def agent_ranking(valid: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    a = _ranked_agents(valid, config)
    return a.select(
        "Agent", "Team", "Supervisor", "Evaluations", "Avg_QA_Score", "Pass_Rate", "Avg_CSAT", "Critical_Error_Rate",
        "QA_Rank", "Team_Rank", R(F.col("_g")).alias("Global_Avg_QA"),
        R(F.col("Avg_QA_Score") - F.col("_g")).alias("Deviation_From_Global_Avg"),
        qa_category(F.col("Avg_QA_Score"), config).alias("QA_Category"),
    )


def agent_leaderboard(valid: DataFrame, n: int = 20, config: QualityConfig = DEFAULTS) -> DataFrame:
    """The first n agent groups by global rank; a top-k over agent groups."""
    a = _ranked_agents(valid, config)
    pos = F.row_number().over(Window.orderBy("QA_Rank", "Agent", "Team", "Supervisor"))
    a = a.withColumn("_pos", pos).where(F.col("_pos") <= n)
    return a.select(
        "Agent", "Team", "Supervisor", F.col("Evaluations").alias("Evals"), F.col("Avg_QA_Score").alias("Avg_QA"),
        "Pass_Rate", "Avg_CSAT", F.col("QA_Rank").alias("Global_Rank"), "Team_Rank",
        R(F.col("_g")).alias("Global_Avg"), R(F.col("Avg_QA_Score") - F.col("_g")).alias("Vs_Global_Avg"),
    )


def agent_extremes(valid: DataFrame, n: int = 10, config: QualityConfig = DEFAULTS) -> DataFrame:
    a = valid.groupBy("Agent", "Team").agg(
        _rows().cast("long").alias("Evaluations"),
        R(mean_of("Evaluation_Score")).alias("Avg_QA_Score"),
        R(mean_of("Customer_Satisfaction")).alias("Avg_CSAT"),
    ).where(F.col("Evaluations") >= config.ranking_min_evaluations)
    score = F.col("Avg_QA_Score")

    def side(label: str, first: Column) -> DataFrame:
        r = F.row_number().over(Window.orderBy(first, "Agent", "Team")).cast("int")
        return a.withColumn("Rank", r).where(F.col("Rank") <= n).withColumn("Category", F.lit(label))

    cols = ["Agent", "Team", "Evaluations", "Avg_QA_Score", "Avg_CSAT", "Category", "Rank"]
    return side("TOP 10", score.desc()).select(*cols).unionByName(side("BOTTOM 10", score.asc()).select(*cols))


def _monthly_sql_measures(valid: DataFrame) -> DataFrame:
    return valid.groupBy("Year", "Month", "Month_Name").agg(
        _rows().cast("long").alias("Evaluations"),
        R(mean_of("Evaluation_Score")).alias("Avg_QA_Score"),
        R(_pct(_is_pass())).alias("Pass_Rate"),
        R(_pct(_is_crit())).alias("Critical_Error_Rate"),
        R(mean_of("Customer_Satisfaction")).alias("Avg_CSAT"),
        R(mean_of("Resolution_Time_Min")).alias("Avg_Resolution_Min"),
    )


def monthly_mom(valid: DataFrame) -> DataFrame:
    m = _monthly_sql_measures(valid)
    w = Window.orderBy("Year", "Month")
    m = m.withColumns({
        "Prev_Month_QA": F.lag("Avg_QA_Score").over(w),
        "Prev_Month_CSAT": F.lag("Avg_CSAT").over(w),
    })
    return m.select(
        F.col("Year").cast("string").alias("Year"), "Month_Name", "Evaluations", "Avg_QA_Score", "Prev_Month_QA",
        R(F.col("Avg_QA_Score") - F.col("Prev_Month_QA")).alias("QA_MoM_Change"), "Pass_Rate", "Critical_Error_Rate",
        "Avg_CSAT", "Prev_Month_CSAT", R(F.col("Avg_CSAT") - F.col("Prev_Month_CSAT")).alias("CSAT_MoM_Change"),
        "Avg_Resolution_Min",
    )


def agents_consistently_below(valid: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    monthly = valid.groupBy("Agent", "Team", "Year", "Month").agg(
        _rows().alias("_rows"), mean_of("Evaluation_Score").alias("_mean")
    ).withColumns({
        "_below": F.col("_mean") < config.qa_score_target,
        "_rounded": R(F.col("_mean")),
    })
    a = monthly.groupBy("Agent", "Team").agg(
        F.count(F.lit(1)).cast("long").alias("Months_Active"),
        F.count_if(F.col("_below")).cast("long").alias("Months_Below_Target"),
        F.sum("_rows").cast("long").alias("Total_Evaluations"),
        mean_of("_rounded").alias("_overall"),
    )
    a = a.where(
        (F.col("Total_Evaluations") >= config.ranking_min_evaluations) & (F.col("Months_Below_Target") >= 2)
    )
    return a.select(
        "Agent", "Team", "Months_Active", "Months_Below_Target",
        R(pct_of(F.col("Months_Below_Target"), F.col("Months_Active")), 1).alias("Pct_Months_Below_Target"),
        R(F.col("_overall")).alias("Overall_Avg_QA"), "Total_Evaluations",
    )


def supervisor_report(valid: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    """Per supervisor, with the number of distinct agents.

    Two-level aggregation instead of a distinct count: rows first collapse
    per (supervisor, agent) with exact partial sums, then per supervisor, so
    a supervisor holding a large share of rows is never one big distinct set.
    """
    s = valid.where(F.col("Supervisor") != config.unknown_supervisor)
    per_agent = s.groupBy("Supervisor", "Agent").agg(
        _rows().alias("_rows"),
        exact_parts("Evaluation_Score").alias("_score"),
        exact_parts("Customer_Satisfaction").alias("_csat"),
        F.count_if(_is_pass()).alias("_pass"),
        F.count_if(_is_crit()).alias("_crit"),
        F.count_if(F.col("Evaluation_Score") < config.qa_score_target).alias("_below"),
    )
    sup = per_agent.groupBy("Supervisor").agg(
        F.count(F.lit(1)).cast("long").alias("Agents_Under_Supervision"),
        F.sum("_rows").cast("long").alias("Total_Evaluations"),
        parts_mean(merge_parts("_score")).alias("_score"),
        parts_mean(merge_parts("_csat")).alias("_csat"),
        F.sum("_pass").alias("_pass"),
        F.sum("_crit").alias("_crit"),
        F.sum("_below").cast("long").alias("Evals_Below_Target"),
    )
    rows = F.col("Total_Evaluations")
    return sup.select(
        "Supervisor", "Agents_Under_Supervision", "Total_Evaluations", R(F.col("_score")).alias("Avg_QA_Score"),
        R(pct_of(F.col("_pass"), rows)).alias("Pass_Rate"), R(pct_of(F.col("_crit"), rows)).alias("Critical_Error_Rate"),
        R(F.col("_csat")).alias("Avg_CSAT"), "Evals_Below_Target",
        R(pct_of(F.col("Evals_Below_Target"), rows)).alias("Pct_Below_Target"),
    )


SCORE_BUCKETS = (
    # lower bound, label (the runs of spaces are part of the labels)
    (95.0, "95-100 (Excellent)"),
    (90.0, "90-94  (Good)"),
    (85.0, "85-89  (Meets Target)"),
    (80.0, "80-84  (Near Target)"),
    (75.0, "75-79  (Needs Improvement)"),
)
SCORE_FLOOR_BUCKET = "< 75   (Critical)"


def score_histogram(valid: DataFrame) -> DataFrame:
    order = band(F.col("Evaluation_Score"), [(b, i) for i, (b, _) in enumerate(SCORE_BUCKETS)], len(SCORE_BUCKETS))
    b = valid.groupBy(order.alias("_o")).agg(_rows().cast("long").alias("Evaluations"))
    labels = F.array(*[F.lit(lab) for _, lab in SCORE_BUCKETS], F.lit(SCORE_FLOOR_BUCKET))
    total = F.sum("Evaluations").over(Window.partitionBy())
    return b.select(
        F.element_at(labels, F.col("_o").cast("int") + 1).alias("Score_Bucket"), "Evaluations",
        R(pct_of(F.col("Evaluations"), total)).alias("Percentage"), "_o",
    ).orderBy("_o").drop("_o")


def critical_deep_dive(valid: DataFrame) -> DataFrame:
    return valid.where(_is_crit()).groupBy("Team", "Process").agg(
        _rows().cast("long").alias("Critical_Error_Evaluations"),
        R(mean_of("Evaluation_Score")).alias("Avg_QA_Score_On_Critical"),
        R(mean_of("Customer_Satisfaction")).alias("Avg_CSAT_On_Critical"),
        R(mean_of("Resolution_Time_Min")).alias("Avg_Resolution_On_Critical"),
        R(mean_of("Errors")).alias("Avg_Errors_On_Critical"),
    )


def weekday_pattern(valid: DataFrame) -> DataFrame:
    label = F.concat(F.dayofweek("Date").cast("string"), F.lit("-"), F.date_format("Date", "EEEE"))
    return valid.groupBy(label.alias("Day_of_Week")).agg(
        _rows().cast("long").alias("Evaluations"),
        R(mean_of("Evaluation_Score")).alias("Avg_QA_Score"),
        R(_pct(_is_crit())).alias("Critical_Error_Rate"),
        R(mean_of("Customer_Satisfaction")).alias("Avg_CSAT"),
    )


def equal_count_tiles(df: DataFrame, value: str, k: int) -> DataFrame:
    """Statistics of k equal-count tiles of ``value`` in ascending order.

    The same tiles as ``ntile(k)`` over all rows, without sorting the rows:
    rows collapse to one count per distinct value (partial aggregation), a
    running total gives each value its positions ``(cum - c, cum]``, and
    each value is spread over the one or few tiles its positions fall in.
    With N = q * k + r, tile t ends at position t * q + min(t, r). The
    ordering window runs over distinct values, not rows.
    """
    vc = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy(value)
    vc = vc.withColumns({
        "_cum": F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_n": F.sum("_c").over(Window.partitionBy()),
    })
    q = F.floor(F.col("_n") / k)
    r = F.col("_n") - q * k
    big = q + 1  # size of the first r tiles

    def tile_of(pos: Column) -> Column:
        rest = F.ceil(F.try_divide(pos - r * big, q))
        return F.when(pos <= r * big, F.ceil(pos / big)).otherwise(r + rest).cast("int")

    def tile_end(t: Column) -> Column:
        return t * q + F.least(t, r)

    first, last = tile_of(F.col("_cum") - F.col("_c") + 1), tile_of(F.col("_cum"))
    spread = vc.withColumn("_t", F.explode(F.sequence(first, last)))
    start = tile_end(F.col("_t") - 1)
    overlap = F.least(F.col("_cum"), tile_end(F.col("_t"))) - F.greatest(F.col("_cum") - F.col("_c"), start)
    spread = spread.withColumn("_w", overlap)
    return spread.groupBy(F.col("_t").alias("Tile")).agg(
        F.sum("_w").cast("long").alias("Rows"),
        F.min(value).alias("Min"),
        parts_mean(exact_parts(value, "_w")).alias("Mean"),
        F.max(value).alias("Max"),
    )


def resolution_quartiles(valid: DataFrame, k: int = 4) -> DataFrame:
    t = equal_count_tiles(valid, "Resolution_Time_Min", k)
    return t.select(
        F.col("Tile").alias("Quartile"), F.col("Rows").alias("Evaluations"),
        R(F.col("Min"), 1).alias("Min_Min"), R(F.col("Mean"), 1).alias("Avg_Min"), R(F.col("Max"), 1).alias("Max_Min"),
    )


QA_BANDS = ((95.0, "A: 95-100"), (90.0, "B: 90-94"), (85.0, "C: 85-89"), (80.0, "D: 80-84"))
QA_FLOOR_BAND = "E: <80"


def csat_by_score_band(valid: DataFrame) -> DataFrame:
    return valid.groupBy(band(F.col("Evaluation_Score"), QA_BANDS, QA_FLOOR_BAND).alias("QA_Band")).agg(
        _rows().cast("long").alias("Evaluations"),
        R(mean_of("Customer_Satisfaction"), 3).alias("Avg_CSAT"),
        R(F.min("Customer_Satisfaction"), 1).alias("Min_CSAT"),
        R(F.max("Customer_Satisfaction"), 1).alias("Max_CSAT"),
        R(mean_of("Resolution_Time_Min")).alias("Avg_Resolution_Min"),
    )


def cumulative_pass_rate(valid: DataFrame) -> DataFrame:
    m = valid.groupBy("Year", "Month").agg(
        _rows().cast("long").alias("Monthly_Evals"), F.count_if(_is_pass()).cast("long").alias("Monthly_Pass")
    )
    w = Window.orderBy("Year", "Month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m = m.withColumns({
        "Cumulative_Evaluations": F.sum("Monthly_Evals").over(w).cast("long"),
        "Cumulative_Pass": F.sum("Monthly_Pass").over(w).cast("long"),
    })
    return m.select(
        F.format_string("%04d-%02d", "Year", "Month").alias("YearMonth"), "Monthly_Evals", "Monthly_Pass",
        "Cumulative_Evaluations", "Cumulative_Pass",
        R(pct_of(F.col("Cumulative_Pass"), F.col("Cumulative_Evaluations"))).alias("Cumulative_Pass_Rate_Pct"),
    )


def agent_improvement(valid: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    period = F.format_string("%04d-%02d", "Year", "Month")
    g = valid.groupBy("Agent", "Team", period.alias("Period")).agg(
        _rows().alias("_rows"), R(mean_of("Evaluation_Score")).alias("Avg_QA")
    ).where(F.col("_rows") >= config.agent_month_min_evaluations)
    w = Window.partitionBy("Agent").orderBy("Period", "Team")
    g = g.withColumn("Prev_QA", F.lag("Avg_QA").over(w)).where(F.col("Prev_QA").isNotNull())
    # Both are rounded to two places; the difference of their doubles would miss a gap of exactly the band.
    diff = R(F.col("Avg_QA") - F.col("Prev_QA"))
    band_ = config.agent_trend_band
    trend = F.when(diff > band_, F.lit("Improving")).when(diff < -band_, F.lit("Declining")).otherwise(F.lit("Stable"))
    return g.select("Agent", "Team", "Period", "Avg_QA", "Prev_QA", diff.alias("MoM_Change"), trend.alias("Trend"))


def agent_biggest_movers(improvement: DataFrame, n: int = 20) -> DataFrame:
    w = Window.orderBy(F.abs("MoM_Change").desc(), "Agent", "Team", "Period")
    return improvement.withColumn("Position", F.row_number().over(w).cast("int")).where(F.col("Position") <= n)


def dimension_cardinalities(valid: DataFrame) -> DataFrame:
    return valid.agg(
        _rows().cast("long").alias("total_records"),
        F.count_distinct("Agent").cast("long").alias("agents"),
        F.count_distinct("Team").cast("long").alias("teams"),
        F.count_distinct("Process").cast("long").alias("processes"),
    )


def team_status(valid: DataFrame) -> DataFrame:
    t = valid.groupBy("Team").agg(
        _rows().cast("long").alias("Evaluations"),
        mean_of("Evaluation_Score").alias("_score"),
        R(_pct(_is_pass())).alias("Pass_Rate"),
        R(_pct(_is_crit())).alias("Crit_Error_Rate"),
        R(mean_of("Customer_Satisfaction")).alias("Avg_CSAT"),
    )
    status = band(F.col("_score"), ((90.0, "Excellent"), (85.0, "On Target")), "Below Target")
    return t.select(
        "Team", "Evaluations", R(F.col("_score")).alias("Avg_QA_Score"), "Pass_Rate", "Crit_Error_Rate", "Avg_CSAT",
        status.alias("Status"),
    )


# ---------------------------------------------------------------- SQL statements of the same results, for tests
# DuckDB statements of the same analyses over ``valid`` (see cleaning).

def _u(x: str, places: int = 2) -> str:
    return sql_round_half_up(x, places)


_PASS = "count(*) FILTER (WHERE Status = 'Pass')"
_FAIL = "count(*) FILTER (WHERE Status = 'Fail')"
_CRIT = "count(*) FILTER (WHERE Critical_Error = 'Yes')"

KPI_OVERVIEW_SQL = CLEAN_EVALUATIONS_CTE + f"""
SELECT CAST(count(*) AS BIGINT) AS Total_Evaluations, {_u(sql_mean('Evaluation_Score'))} AS Avg_QA_Score,
       {_u(sql_pct(_PASS))} AS Pass_Rate_Pct, {_u(sql_pct(_FAIL))} AS Fail_Rate_Pct,
       {_u(sql_pct(_CRIT))} AS Critical_Error_Rate_Pct, {_u(sql_mean('Customer_Satisfaction'))} AS Avg_CSAT,
       {_u(sql_mean('Resolution_Time_Min'))} AS Avg_Resolution_Time_Min, {_u(sql_mean('Errors'))} AS Avg_Errors_Per_Eval,
       min(Date) AS Period_Start, max(Date) AS Period_End
FROM valid
"""

TEAM_LEVELS_SQL = CLEAN_EVALUATIONS_CTE + f"""
SELECT Team, Evaluations, {_u('s')} AS Avg_QA_Score, Pass_Rate_Pct, Critical_Error_Rate_Pct, Avg_CSAT, Avg_Resolution_Min,
       CASE WHEN s >= 90 THEN 'Excellent' WHEN s >= 85 THEN 'On Target' WHEN s >= 80 THEN 'Needs Improvement'
            ELSE 'Critical' END AS Performance_Level
FROM (SELECT Team, CAST(count(*) AS BIGINT) AS Evaluations, {sql_mean('Evaluation_Score')} AS s,
             {_u(sql_pct(_PASS))} AS Pass_Rate_Pct, {_u(sql_pct(_CRIT))} AS Critical_Error_Rate_Pct,
             {_u(sql_mean('Customer_Satisfaction'))} AS Avg_CSAT, {_u(sql_mean('Resolution_Time_Min'))} AS Avg_Resolution_Min
      FROM valid GROUP BY Team)
"""

PROCESS_RISK_SQL = CLEAN_EVALUATIONS_CTE + f"""
SELECT Process, Total_Evaluations, Avg_QA_Score, Total_Errors, Avg_Errors, Total_Critical_Errors,
       {_u('rate')} AS Critical_Error_Rate_Pct, Avg_CSAT, Avg_Resolution_Min,
       CASE WHEN rate >= 3 THEN 'HIGH RISK' WHEN rate >= 2 THEN 'MEDIUM RISK' ELSE 'LOW RISK' END AS Risk_Level
FROM (SELECT Process, CAST(count(*) AS BIGINT) AS Total_Evaluations, {_u(sql_mean('Evaluation_Score'))} AS Avg_QA_Score,
             CAST(sum(Errors) AS BIGINT) AS Total_Errors, {_u(sql_mean('Errors'))} AS Avg_Errors,
             CAST({_CRIT} AS BIGINT) AS Total_Critical_Errors, {sql_pct(_CRIT)} AS rate,
             {_u(sql_mean('Customer_Satisfaction'))} AS Avg_CSAT, {_u(sql_mean('Resolution_Time_Min'))} AS Avg_Resolution_Min
      FROM valid GROUP BY Process)
"""

_RANKED_AGENTS_SQL = f""",
agents AS (
  SELECT Agent, Team, Supervisor, CAST(count(*) AS BIGINT) AS Evaluations,
         {_u(sql_mean('Evaluation_Score'))} AS Avg_QA_Score, {_u(sql_mean('Customer_Satisfaction'))} AS Avg_CSAT,
         {_u(sql_pct(_PASS))} AS Pass_Rate, {_u(sql_pct(_CRIT))} AS Critical_Error_Rate
  FROM valid GROUP BY Agent, Team, Supervisor HAVING count(*) >= 30
),
ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY Avg_QA_Score DESC) AS INTEGER) AS QA_Rank,
         CAST(rank() OVER (PARTITION BY Team ORDER BY Avg_QA_Score DESC) AS INTEGER) AS Team_Rank,
         CAST(sum(CAST(Avg_QA_Score AS DECIMAL(20,6))) OVER () AS DOUBLE) / count(Avg_QA_Score) OVER () AS g
  FROM agents
)
"""

AGENT_RANKING_SQL = CLEAN_EVALUATIONS_CTE + _RANKED_AGENTS_SQL + f"""
SELECT Agent, Team, Supervisor, Evaluations, Avg_QA_Score, Pass_Rate, Avg_CSAT, Critical_Error_Rate, QA_Rank, Team_Rank,
       {_u('g')} AS Global_Avg_QA, {_u('Avg_QA_Score - g')} AS Deviation_From_Global_Avg,
       CASE WHEN Avg_QA_Score >= 95 THEN 'Excellent' WHEN Avg_QA_Score >= 90 THEN 'Good'
            WHEN Avg_QA_Score >= 85 THEN 'Meets Target' ELSE 'Below Target' END AS QA_Category
FROM ranked
"""

AGENT_LEADERBOARD_SQL = CLEAN_EVALUATIONS_CTE + _RANKED_AGENTS_SQL + f"""
SELECT Agent, Team, Supervisor, Evaluations AS Evals, Avg_QA_Score AS Avg_QA, Pass_Rate, Avg_CSAT,
       QA_Rank AS Global_Rank, Team_Rank, {_u('g')} AS Global_Avg, {_u('Avg_QA_Score - g')} AS Vs_Global_Avg
FROM ranked ORDER BY QA_Rank, Agent, Team, Supervisor LIMIT 20
"""

AGENT_EXTREMES_SQL = CLEAN_EVALUATIONS_CTE + f""",
a AS (
  SELECT Agent, Team, CAST(count(*) AS BIGINT) AS Evaluations, {_u(sql_mean('Evaluation_Score'))} AS Avg_QA_Score,
         {_u(sql_mean('Customer_Satisfaction'))} AS Avg_CSAT
  FROM valid GROUP BY Agent, Team HAVING count(*) >= 30
)
SELECT Agent, Team, Evaluations, Avg_QA_Score, Avg_CSAT, 'TOP 10' AS Category, CAST(r AS INTEGER) AS Rank
FROM (SELECT *, row_number() OVER (ORDER BY Avg_QA_Score DESC, Agent, Team) AS r FROM a) WHERE r <= 10
UNION ALL
SELECT Agent, Team, Evaluations, Avg_QA_Score, Avg_CSAT, 'BOTTOM 10', CAST(r AS INTEGER)
FROM (SELECT *, row_number() OVER (ORDER BY Avg_QA_Score ASC, Agent, Team) AS r FROM a) WHERE r <= 10
"""

MONTHLY_MOM_SQL = CLEAN_EVALUATIONS_CTE + f""",
m AS (
  SELECT Year, Month, Month_Name, CAST(count(*) AS BIGINT) AS Evaluations, {_u(sql_mean('Evaluation_Score'))} AS Avg_QA_Score,
         {_u(sql_pct(_PASS))} AS Pass_Rate, {_u(sql_pct(_CRIT))} AS Critical_Error_Rate,
         {_u(sql_mean('Customer_Satisfaction'))} AS Avg_CSAT, {_u(sql_mean('Resolution_Time_Min'))} AS Avg_Resolution_Min
  FROM valid GROUP BY Year, Month, Month_Name
),
l AS (
  SELECT *, lag(Avg_QA_Score) OVER (ORDER BY Year, Month) AS Prev_Month_QA,
         lag(Avg_CSAT) OVER (ORDER BY Year, Month) AS Prev_Month_CSAT
  FROM m
)
SELECT CAST(Year AS VARCHAR) AS Year, Month_Name, Evaluations, Avg_QA_Score, Prev_Month_QA,
       {_u('Avg_QA_Score - Prev_Month_QA')} AS QA_MoM_Change, Pass_Rate, Critical_Error_Rate, Avg_CSAT, Prev_Month_CSAT,
       {_u('Avg_CSAT - Prev_Month_CSAT')} AS CSAT_MoM_Change, Avg_Resolution_Min
FROM l
"""

AGENTS_CONSISTENTLY_BELOW_SQL = CLEAN_EVALUATIONS_CTE + f""",
m AS (
  SELECT Agent, Team, Year, Month, count(*) AS n, {sql_mean('Evaluation_Score')} AS s FROM valid
  GROUP BY Agent, Team, Year, Month
),
a AS (
  SELECT Agent, Team, CAST(count(*) AS BIGINT) AS Months_Active, CAST(count(*) FILTER (WHERE s < 85) AS BIGINT) AS Months_Below_Target,
         CAST(sum(n) AS BIGINT) AS Total_Evaluations,
         CAST(sum(CAST({_u('s')} AS DECIMAL(20,6))) AS DOUBLE) / count(*) AS o
  FROM m GROUP BY Agent, Team
)
SELECT Agent, Team, Months_Active, Months_Below_Target,
       {_u(sql_pct('Months_Below_Target', 'Months_Active'), 1)} AS Pct_Months_Below_Target,
       {_u('o')} AS Overall_Avg_QA, Total_Evaluations
FROM a WHERE Total_Evaluations >= 30 AND Months_Below_Target >= 2
"""

SUPERVISOR_REPORT_SQL = CLEAN_EVALUATIONS_CTE + f"""
SELECT Supervisor, CAST(count(DISTINCT Agent) AS BIGINT) AS Agents_Under_Supervision, CAST(count(*) AS BIGINT) AS Total_Evaluations,
       {_u(sql_mean('Evaluation_Score'))} AS Avg_QA_Score, {_u(sql_pct(_PASS))} AS Pass_Rate,
       {_u(sql_pct(_CRIT))} AS Critical_Error_Rate, {_u(sql_mean('Customer_Satisfaction'))} AS Avg_CSAT,
       CAST(count(*) FILTER (WHERE Evaluation_Score < 85) AS BIGINT) AS Evals_Below_Target,
       {_u(sql_pct('count(*) FILTER (WHERE Evaluation_Score < 85)'))} AS Pct_Below_Target
FROM valid WHERE Supervisor <> 'Unknown' GROUP BY Supervisor
"""

SCORE_HISTOGRAM_SQL = CLEAN_EVALUATIONS_CTE + f"""
SELECT Score_Bucket, Evaluations, {_u(sql_pct('Evaluations', 'sum(Evaluations) OVER ()'))} AS Percentage FROM (
  SELECT CASE WHEN Evaluation_Score >= 95 THEN '95-100 (Excellent)' WHEN Evaluation_Score >= 90 THEN '90-94  (Good)'
              WHEN Evaluation_Score >= 85 THEN '85-89  (Meets Target)' WHEN Evaluation_Score >= 80 THEN '80-84  (Near Target)'
              WHEN Evaluation_Score >= 75 THEN '75-79  (Needs Improvement)' ELSE '< 75   (Critical)' END AS Score_Bucket,
         CAST(count(*) AS BIGINT) AS Evaluations
  FROM valid GROUP BY 1)
"""

CRITICAL_DEEP_DIVE_SQL = CLEAN_EVALUATIONS_CTE + f"""
SELECT Team, Process, CAST(count(*) AS BIGINT) AS Critical_Error_Evaluations,
       {_u(sql_mean('Evaluation_Score'))} AS Avg_QA_Score_On_Critical, {_u(sql_mean('Customer_Satisfaction'))} AS Avg_CSAT_On_Critical,
       {_u(sql_mean('Resolution_Time_Min'))} AS Avg_Resolution_On_Critical, {_u(sql_mean('Errors'))} AS Avg_Errors_On_Critical
FROM valid WHERE Critical_Error = 'Yes' GROUP BY Team, Process
"""

WEEKDAY_PATTERN_SQL = CLEAN_EVALUATIONS_CTE + f"""
SELECT CAST(dayofweek(Date) + 1 AS VARCHAR) || '-' || dayname(Date) AS Day_of_Week, CAST(count(*) AS BIGINT) AS Evaluations,
       {_u(sql_mean('Evaluation_Score'))} AS Avg_QA_Score, {_u(sql_pct(_CRIT))} AS Critical_Error_Rate,
       {_u(sql_mean('Customer_Satisfaction'))} AS Avg_CSAT
FROM valid GROUP BY 1
"""

RESOLUTION_QUARTILES_SQL = CLEAN_EVALUATIONS_CTE + f"""
SELECT CAST(t AS INTEGER) AS Quartile, CAST(count(*) AS BIGINT) AS Evaluations, {_u('min(Resolution_Time_Min)', 1)} AS Min_Min,
       {_u(sql_mean('Resolution_Time_Min'), 1)} AS Avg_Min, {_u('max(Resolution_Time_Min)', 1)} AS Max_Min
FROM (SELECT Resolution_Time_Min, ntile(4) OVER (ORDER BY Resolution_Time_Min) AS t FROM valid) GROUP BY t
"""

CSAT_BY_SCORE_BAND_SQL = CLEAN_EVALUATIONS_CTE + f"""
SELECT CASE WHEN Evaluation_Score >= 95 THEN 'A: 95-100' WHEN Evaluation_Score >= 90 THEN 'B: 90-94'
            WHEN Evaluation_Score >= 85 THEN 'C: 85-89' WHEN Evaluation_Score >= 80 THEN 'D: 80-84' ELSE 'E: <80' END AS QA_Band,
       CAST(count(*) AS BIGINT) AS Evaluations, {_u(sql_mean('Customer_Satisfaction'), 3)} AS Avg_CSAT,
       {_u('min(Customer_Satisfaction)', 1)} AS Min_CSAT, {_u('max(Customer_Satisfaction)', 1)} AS Max_CSAT,
       {_u(sql_mean('Resolution_Time_Min'))} AS Avg_Resolution_Min
FROM valid GROUP BY 1
"""

CUMULATIVE_PASS_RATE_SQL = CLEAN_EVALUATIONS_CTE + f""",
m AS (SELECT Year, Month, CAST(count(*) AS BIGINT) AS Monthly_Evals, CAST({_PASS} AS BIGINT) AS Monthly_Pass
      FROM valid GROUP BY Year, Month),
c AS (SELECT *, CAST(sum(Monthly_Evals) OVER (ORDER BY Year, Month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ce,
             CAST(sum(Monthly_Pass) OVER (ORDER BY Year, Month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cp
      FROM m)
SELECT printf('%04d-%02d', Year, Month) AS YearMonth, Monthly_Evals, Monthly_Pass, ce AS Cumulative_Evaluations,
       cp AS Cumulative_Pass, {_u(sql_pct('cp', 'ce'))} AS Cumulative_Pass_Rate_Pct
FROM c
"""

_AGENT_IMPROVEMENT_CTE = f""",
g AS (
  SELECT Agent, Team, printf('%04d-%02d', Year, Month) AS Period, {_u(sql_mean('Evaluation_Score'))} AS Avg_QA
  FROM valid GROUP BY Agent, Team, Year, Month HAVING count(*) >= 5
),
imp AS (
  SELECT Agent, Team, Period, Avg_QA, Prev_QA, {_u('Avg_QA - Prev_QA')} AS MoM_Change,
         CASE WHEN Avg_QA - Prev_QA > 2 THEN 'Improving' WHEN Avg_QA - Prev_QA < -2 THEN 'Declining' ELSE 'Stable' END AS Trend
  FROM (SELECT *, lag(Avg_QA) OVER (PARTITION BY Agent ORDER BY Period, Team) AS Prev_QA FROM g)
  WHERE Prev_QA IS NOT NULL
)
"""

AGENT_IMPROVEMENT_SQL = CLEAN_EVALUATIONS_CTE + _AGENT_IMPROVEMENT_CTE + "SELECT * FROM imp"

AGENT_BIGGEST_MOVERS_SQL = CLEAN_EVALUATIONS_CTE + _AGENT_IMPROVEMENT_CTE + """
SELECT *, CAST(row_number() OVER (ORDER BY abs(MoM_Change) DESC, Agent, Team, Period) AS INTEGER) AS Position
FROM imp ORDER BY Position LIMIT 20
"""

DIMENSION_CARDINALITIES_SQL = CLEAN_EVALUATIONS_CTE + """
SELECT CAST(count(*) AS BIGINT) AS total_records, CAST(count(DISTINCT Agent) AS BIGINT) AS agents,
       CAST(count(DISTINCT Team) AS BIGINT) AS teams, CAST(count(DISTINCT Process) AS BIGINT) AS processes
FROM valid
"""

TEAM_STATUS_SQL = CLEAN_EVALUATIONS_CTE + f"""
SELECT Team, Evaluations, {_u('s')} AS Avg_QA_Score, Pass_Rate, Crit_Error_Rate, Avg_CSAT,
       CASE WHEN s >= 90 THEN 'Excellent' WHEN s >= 85 THEN 'On Target' ELSE 'Below Target' END AS Status
FROM (SELECT Team, CAST(count(*) AS BIGINT) AS Evaluations, {sql_mean('Evaluation_Score')} AS s,
             {_u(sql_pct(_PASS))} AS Pass_Rate, {_u(sql_pct(_CRIT))} AS Crit_Error_Rate,
             {_u(sql_mean('Customer_Satisfaction'))} AS Avg_CSAT
      FROM valid GROUP BY Team)
"""
