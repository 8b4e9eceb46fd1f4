"""BI model measures over any grouping and slicer selection.

The BI model reads every clean row, invalid ones included, and leaves
values unrounded. Slicers become a ``where`` before the ``groupBy``, so
they reach the Parquet scan. Distinct agent counts are two-level
aggregates (per group and agent, then per group) rather than one distinct
set per group, which keeps a group that holds a large share of rows cheap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewise.config import DEFAULTS, QualityConfig
from scorewise.functions.dates import bi_week, day_name, month_name
from scorewise.functions.numeric import band, mean_of
from scorewise.operators.cube import cell_measures, measure_cells
from scorewise.operators.ranking import rank_by_value
from scorewise.sources.store import materialize

SLICEABLE = ("Team", "Process", "Supervisor", "Agent", "QA_Category", "Year", "Month")


@dataclass(frozen=True)
class Slicers:
    """Report filters: an inclusive date range and exact-match value lists."""

    date_from: str | None = None
    date_to: str | None = None
    teams: tuple | None = None
    supervisors: tuple | None = None
    processes: tuple | None = None
    agents: tuple | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        cond = F.lit(True)
        if self.date_from is not None:
            cond = cond & (F.col("Date") >= F.to_date(F.lit(self.date_from)))
        if self.date_to is not None:
            cond = cond & (F.col("Date") <= F.to_date(F.lit(self.date_to)))
        for col, values in (("Team", self.teams), ("Supervisor", self.supervisors), ("Process", self.processes), ("Agent", self.agents)):
            if values is not None:
                cond = cond & F.col(col).isin(*values)
        return df.where(cond)


NO_SLICERS = Slicers()


def _check_grouping(by) -> list[str]:
    by = list(by or [])
    unknown = [c for c in by if c not in SLICEABLE]
    if unknown:
        raise ValueError(f"cannot group by {unknown}; choose from {SLICEABLE}")
    return by


def bi_measures_by_slice(clean: DataFrame, by=("Team",), slicers: Slicers = NO_SLICERS, config: QualityConfig = DEFAULTS) -> DataFrame:
    by = _check_grouping(by)
    cells = measure_cells(slicers.apply(clean), list(dict.fromkeys([*by, "Agent"])))
    return with_targets(cell_measures(cells, by), by, config)


def with_targets(g: DataFrame, by: list[str], config: QualityConfig = DEFAULTS) -> DataFrame:
    """Measures of the BI model with their percentages and gaps to the targets, in order."""
    return g.select(
        *by, "Total_Evaluations", "Agents_Evaluated", "Avg_QA_Score",
        (F.col("Avg_QA_Score") - config.qa_score_target).alias("QA_Score_vs_Target"),
        "Pass_Rate", (F.lit(1.0) - F.col("Pass_Rate")).alias("Fail_Rate"), (F.col("Pass_Rate") * 100.0).alias("Pass_Rate_Pct"),
        "Critical_Error_Rate", (F.col("Critical_Error_Rate") * 100.0).alias("Critical_Error_Rate_Pct"), "Critical_Errors",
        "Avg_Errors", "Total_Errors", "Avg_CSAT", (F.col("Avg_CSAT") - config.csat_target).alias("CSAT_vs_Target"),
        "Avg_Resolution_Min", "Max_Resolution_Min", "Min_Resolution_Min",
    )


def _agent_means(clean: DataFrame, by, slicers: Slicers) -> DataFrame:
    df = slicers.apply(clean)
    return df.groupBy(*by, "Agent").agg(
        F.count(F.lit(1)).cast("long").alias("Evaluations"), mean_of("Evaluation_Score").alias("Score")
    )


def agents_below_target(clean: DataFrame, by=(), slicers: Slicers = NO_SLICERS, config: QualityConfig = DEFAULTS) -> DataFrame:
    by = _check_grouping(by)
    a = _agent_means(clean, by, slicers)
    below = F.count_if(F.col("Score") < config.qa_score_target).cast("long").alias("Agents_Below_Target")
    return (a.groupBy(*by).agg(below) if by else a.agg(below)).select(*by, "Agents_Below_Target")


def top_agent_ties(clean: DataFrame, slicers: Slicers = NO_SLICERS) -> DataFrame:
    a = materialize(_agent_means(clean, [], slicers).where(F.col("Score").isNotNull()))
    best = a.agg(F.max("Score")).first()[0]
    return a.where(F.col("Score") == F.lit(best).cast("double")).select("Agent", "Score")


def best_worst_agent(clean: DataFrame, slicers: Slicers = NO_SLICERS) -> DataFrame:
    a = _agent_means(clean, [], slicers).where(F.col("Score").isNotNull())
    top = F.min_by(F.struct("Agent", "Score"), F.struct(-F.col("Score"), F.col("Agent")))
    bottom = F.min_by(F.struct("Agent", "Score"), F.struct(F.col("Score"), F.col("Agent")))
    r = a.agg(top.alias("_t"), bottom.alias("_b"))
    return r.select(
        F.col("_t.Agent").alias("Top_Agent"), F.col("_t.Score").alias("Top_Score"),
        F.col("_b.Agent").alias("Bottom_Agent"), F.col("_b.Score").alias("Bottom_Score"),
    )


def _target_bands(targets: DataFrame) -> DataFrame:
    """The colour thresholds of the targets table as one row."""
    def v(kpi: str, col: str) -> Column:
        return F.max(F.when(F.col("KPI") == kpi, F.col(col)))

    return targets.agg(
        v("Average QA Score", "Green_From").alias("_qa_g"), v("Average QA Score", "Amber_From").alias("_qa_a"),
        v("Average CSAT", "Green_From").alias("_cs_g"), v("Average CSAT", "Amber_From").alias("_cs_a"),
        v("Pass Rate", "Green_From").alias("_pass_g"), v("Critical Error Rate", "Green_From").alias("_crit_g"),
    )


def status_bands(team_measures: DataFrame, targets: DataFrame) -> DataFrame:
    """Green, amber or red per team; thresholds come from the targets table.

    The thresholds are six numbers of the small KPI dimension table, read
    once and applied as literals.
    """
    b = _target_bands(targets).first()

    def lit(name: str) -> Column:
        return F.lit(b[name]).cast("double")

    def three(value: str, g: str, a: str) -> Column:
        x = F.coalesce(F.col(value), F.lit(0.0))
        return F.when(x >= lit(g), F.lit("Green")).when(x >= lit(a), F.lit("Amber")).otherwise(F.lit("Red"))

    qa = three("Avg_QA_Score", "_qa_g", "_qa_a")
    cs = three("Avg_CSAT", "_cs_g", "_cs_a")
    ps = F.when(F.coalesce(F.col("Pass_Rate_Pct"), F.lit(0.0)) >= lit("_pass_g"), F.lit("Green")).otherwise(F.lit("Red"))
    cr = F.when(F.coalesce(F.col("Critical_Error_Rate_Pct"), F.lit(0.0)) < lit("_crit_g"), F.lit("Green")).otherwise(F.lit("Red"))
    return team_measures.select("Team", qa.alias("QA_Color"), ps.alias("Pass_Color"), cr.alias("Critical_Color"), cs.alias("CSAT_Color"))


def calendar_table(clean: DataFrame) -> DataFrame:
    """Every day of the whole calendar years that the evaluation dates span.

    One row of bounds is expanded into days; the output size depends on the
    years covered, not on the number of evaluations.
    """
    span = clean.agg(F.min("Date").alias("_lo"), F.max("Date").alias("_hi")).where(F.col("_lo").isNotNull())
    days = span.select(
        F.explode(F.sequence(F.make_date(F.year("_lo"), F.lit(1), F.lit(1)), F.make_date(F.year("_hi"), F.lit(12), F.lit(31)))).alias("Date")
    )
    d = F.col("Date")
    return days.select(
        d,
        F.year(d).cast("int").alias("Year"),
        F.month(d).cast("int").alias("Month_Number"),
        month_name(d).alias("Month_Name"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("Quarter"),
        bi_week(d).alias("Week"),
        day_name(d).alias("Day_of_Week"),
        (F.weekday(d) < 5).alias("Is_Weekday"),
    )


def calendar_trend(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly measures through the calendar dimension (star join on Date).

    The calendar holds one row per day of the years covered, a size bound
    independent of the fact rows, so it is broadcast.
    """
    facts = clean.select("Date", "Evaluation_Score", "Customer_Satisfaction", "Resolution_Time_Min")
    j = facts.join(F.broadcast(calendar.select("Date", "Year", "Month_Number", "Month_Name")), "Date", "inner")
    return j.groupBy("Year", "Month_Number", "Month_Name").agg(
        F.count(F.lit(1)).cast("long").alias("Total_Evaluations"),
        mean_of("Evaluation_Score").alias("Avg_QA_Score"),
        mean_of("Customer_Satisfaction").alias("Avg_CSAT"),
        mean_of("Resolution_Time_Min").alias("Avg_Resolution_Min"),
    )


def agent_matrix(clean: DataFrame, slicers: Slicers = NO_SLICERS) -> DataFrame:
    df = slicers.apply(clean)
    a = df.groupBy("Agent", "Team", "Supervisor").agg(
        F.count(F.lit(1)).cast("long").alias("Evaluations"),
        mean_of("Evaluation_Score").alias("QA_Score"),
        F.try_divide(F.count_if(F.col("Status") == "Pass").cast("double") * 100.0, F.count(F.lit(1))).alias("Pass_Rate_Pct"),
        mean_of("Customer_Satisfaction").alias("CSAT"),
        mean_of("Errors").alias("Avg_Errors"),
        F.count_if(F.col("Critical_Error") == "Yes").cast("long").alias("Critical_Errors"),
        mean_of("Resolution_Time_Min").alias("Resolution_Time"),
    )
    qa_band = band(F.col("QA_Score"), ((95.0, "Green"), (85.0, "Amber")), "Red")
    crit_band = F.when(F.col("Critical_Errors") == 0, F.lit("Green")).otherwise(F.lit("Red"))
    return a.withColumns({"QA_Band": qa_band, "Critical_Band": crit_band})


def agent_matrix_top_bottom(clean: DataFrame, n: int = 10, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Rows of ``agent_matrix`` of the ``n`` best and the ``n`` worst agents by mean score, ties included."""
    a = materialize(_agent_means(clean, [], slicers).where(F.col("Score").isNotNull()).select("Agent", "Score"))
    score = F.col("Score")
    taken = []
    for selection, order, edge, reaches in (
        ("Top", score.desc(), F.min, lambda limit: score >= limit), ("Bottom", score.asc(), F.max, lambda limit: score <= limit)
    ):
        limit = a.orderBy(order).limit(n).agg(edge("Score")).first()[0]
        taken.append(a.where(reaches(F.lit(limit).cast("double"))).select(F.lit(selection).alias("Selection"), F.col("Agent").alias("_agent")))
    taken = taken[0].unionByName(taken[1])
    matrix = agent_matrix(clean, slicers)
    return matrix.join(taken, F.col("Agent").eqNullSafe(F.col("_agent"))).select("Selection", *matrix.columns)


def agent_dense_rank(clean: DataFrame, min_evaluations: int = 0, slicers: Slicers = NO_SLICERS, by=()) -> DataFrame:
    """Dense rank of agents by mean score, over all or within each combination of ``by``."""
    by = _check_grouping(by)
    a = _agent_means(clean, by, slicers).where(F.col("Evaluations") >= min_evaluations)
    a = rank_by_value(a, "_rank", "Score", F.dense_rank, within=by)
    return a.select(
        *by, "Agent", "Evaluations", F.col("Score").alias("Avg_QA_Score"),
        F.when(F.col("Score").isNotNull(), F.col("_rank")).alias("Rank_QA_Score"),
    )


# Narrow views of the BI measures, one per family of measures.
MEASURE_FAMILIES = {
    "volume": ("Total_Evaluations", "Agents_Evaluated"),
    "score": ("Avg_QA_Score", "QA_Score_vs_Target", "QA_Score_Target"),
    "pass_fail": ("Pass_Rate", "Fail_Rate", "Pass_Rate_Pct"),
    "critical": ("Critical_Error_Rate", "Critical_Error_Rate_Pct", "Critical_Errors"),
    "errors": ("Avg_Errors", "Total_Errors"),
    "csat": ("Avg_CSAT", "CSAT_vs_Target", "CSAT_Target"),
    "resolution": ("Avg_Resolution_Min", "Max_Resolution_Min", "Min_Resolution_Min"),
}


def bi_measures(
    clean: DataFrame, family: str, by=("Team",), slicers: Slicers = NO_SLICERS, config: QualityConfig = DEFAULTS
) -> DataFrame:
    """One family of BI measures; the optimiser drops the aggregates it does not need."""
    by = _check_grouping(by)
    m = bi_measures_by_slice(clean, by, slicers, config).withColumns({
        "QA_Score_Target": F.lit(config.qa_score_target),
        "CSAT_Target": F.lit(config.csat_target),
    })
    return m.select(*by, *MEASURE_FAMILIES[family])


# ---------------------------------------------------------------- SQL statements of the same results, for tests
# DuckDB statements over ``clean`` (all rows; see cleaning), without slicers.

def _bi_sql():
    from scorewise.operators.cleaning import CLEAN_EVALUATIONS_CTE, sql_mean

    pass_n = "count(*) FILTER (WHERE Status = 'Pass')"
    crit_n = "count(*) FILTER (WHERE Critical_Error = 'Yes')"
    measures = CLEAN_EVALUATIONS_CTE + f""",
bi AS (
  SELECT Team, CAST(count(*) AS BIGINT) AS Total_Evaluations, CAST(count(DISTINCT Agent) AS BIGINT) AS Agents_Evaluated,
         {sql_mean('Evaluation_Score')} AS Avg_QA_Score,
         coalesce(CAST({pass_n} AS DOUBLE) / nullif(count(*), 0), 0.0) AS Pass_Rate,
         coalesce(CAST({crit_n} AS DOUBLE) / nullif(count(*), 0), 0.0) AS Critical_Error_Rate,
         CAST({crit_n} AS BIGINT) AS Critical_Errors, {sql_mean('Errors')} AS Avg_Errors, CAST(sum(Errors) AS BIGINT) AS Total_Errors,
         {sql_mean('Customer_Satisfaction')} AS Avg_CSAT, {sql_mean('Resolution_Time_Min')} AS Avg_Resolution_Min,
         max(Resolution_Time_Min) AS Max_Resolution_Min, min(Resolution_Time_Min) AS Min_Resolution_Min
  FROM clean GROUP BY Team
),
m AS (
  SELECT Team, Total_Evaluations, Agents_Evaluated, Avg_QA_Score, Avg_QA_Score - CAST(85 AS DOUBLE) AS QA_Score_vs_Target,
         CAST(85 AS DOUBLE) AS QA_Score_Target, CAST(Pass_Rate AS DOUBLE) AS Pass_Rate, CAST(1 AS DOUBLE) - Pass_Rate AS Fail_Rate,
         Pass_Rate * CAST(100 AS DOUBLE) AS Pass_Rate_Pct, CAST(Critical_Error_Rate AS DOUBLE) AS Critical_Error_Rate,
         Critical_Error_Rate * CAST(100 AS DOUBLE) AS Critical_Error_Rate_Pct, Critical_Errors, Avg_Errors, Total_Errors,
         Avg_CSAT, Avg_CSAT - CAST(4.2 AS DOUBLE) AS CSAT_vs_Target, CAST(4.2 AS DOUBLE) AS CSAT_Target,
         Avg_Resolution_Min, Max_Resolution_Min, Min_Resolution_Min
  FROM bi
)
"""
    agents = CLEAN_EVALUATIONS_CTE + f""",
a AS (SELECT Agent, CAST(count(*) AS BIGINT) AS Evaluations, {sql_mean('Evaluation_Score')} AS Score FROM clean GROUP BY Agent)
"""
    strip = r"regexp_replace({}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"
    calendar = CLEAN_EVALUATIONS_CTE + """,
b AS (SELECT min(Date) AS lo, max(Date) AS hi FROM clean),
d AS (SELECT CAST(unnest(generate_series(make_date(year(lo), 1, 1), make_date(year(hi), 12, 31), INTERVAL 1 DAY)) AS DATE) AS Date
      FROM b WHERE lo IS NOT NULL),
cal AS (
  SELECT Date, CAST(year(Date) AS INTEGER) AS Year, CAST(month(Date) AS INTEGER) AS Month_Number, monthname(Date) AS Month_Name,
         'Q' || CAST(quarter(Date) AS VARCHAR) AS Quarter,
         CAST(floor((dayofyear(Date) - 1 + isodow(make_date(year(Date), 1, 1)) - 1) / 7) + 1 AS INTEGER) AS Week,
         dayname(Date) AS Day_of_Week, isodow(Date) <= 5 AS Is_Weekday
  FROM d
)
"""
    fam = {k: ", ".join(("Team",) + v) for k, v in MEASURE_FAMILIES.items()}
    return {
        "BI_MEASURES_BY_SLICE_SQL": measures + """
SELECT Team, Total_Evaluations, Agents_Evaluated, Avg_QA_Score, QA_Score_vs_Target, Pass_Rate, Fail_Rate, Pass_Rate_Pct,
       Critical_Error_Rate, Critical_Error_Rate_Pct, Critical_Errors, Avg_Errors, Total_Errors, Avg_CSAT, CSAT_vs_Target,
       Avg_Resolution_Min, Max_Resolution_Min, Min_Resolution_Min FROM m
""",
        **{f"MEASURES_{k.upper()}_SQL": measures + f"SELECT {cols} FROM m" for k, cols in fam.items()},
        "STATUS_BANDS_SQL": measures + """,
t AS (
  SELECT max(CASE WHEN KPI = 'Average QA Score' THEN Green_From END) AS qg, max(CASE WHEN KPI = 'Average QA Score' THEN Amber_From END) AS qa,
         max(CASE WHEN KPI = 'Average CSAT' THEN Green_From END) AS cg, max(CASE WHEN KPI = 'Average CSAT' THEN Amber_From END) AS ca,
         max(CASE WHEN KPI = 'Pass Rate' THEN Green_From END) AS pg, max(CASE WHEN KPI = 'Critical Error Rate' THEN Green_From END) AS kg
  FROM kpi_targets
)
SELECT Team,
       CASE WHEN coalesce(Avg_QA_Score, 0) >= qg THEN 'Green' WHEN coalesce(Avg_QA_Score, 0) >= qa THEN 'Amber' ELSE 'Red' END AS QA_Color,
       CASE WHEN coalesce(Pass_Rate_Pct, 0) >= pg THEN 'Green' ELSE 'Red' END AS Pass_Color,
       CASE WHEN coalesce(Critical_Error_Rate_Pct, 0) < kg THEN 'Green' ELSE 'Red' END AS Critical_Color,
       CASE WHEN coalesce(Avg_CSAT, 0) >= cg THEN 'Green' WHEN coalesce(Avg_CSAT, 0) >= ca THEN 'Amber' ELSE 'Red' END AS CSAT_Color
FROM m CROSS JOIN t
""",
        "AGENTS_BELOW_TARGET_SQL": agents + "SELECT CAST(count(*) FILTER (WHERE Score < 85) AS BIGINT) AS Agents_Below_Target FROM a",
        "TOP_AGENT_TIES_SQL": agents + "SELECT Agent, Score FROM a WHERE Score = (SELECT max(Score) FROM a)",
        "BEST_WORST_AGENT_SQL": agents + """,
s AS (SELECT * FROM a WHERE Score IS NOT NULL)
SELECT (SELECT Agent FROM s ORDER BY Score DESC, Agent LIMIT 1) AS Top_Agent, (SELECT Score FROM s ORDER BY Score DESC, Agent LIMIT 1) AS Top_Score,
       (SELECT Agent FROM s ORDER BY Score ASC, Agent LIMIT 1) AS Bottom_Agent, (SELECT Score FROM s ORDER BY Score ASC, Agent LIMIT 1) AS Bottom_Score
""",
        "AGENT_DENSE_RANK_SQL": agents + """
SELECT Agent, Evaluations, Score AS Avg_QA_Score,
       CASE WHEN Score IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY Score DESC NULLS LAST) AS INTEGER) END AS Rank_QA_Score
FROM a
""",
        "AGENT_MATRIX_SQL": CLEAN_EVALUATIONS_CTE + f""",
a AS (
  SELECT Agent, Team, Supervisor, CAST(count(*) AS BIGINT) AS Evaluations, {sql_mean('Evaluation_Score')} AS QA_Score,
         CAST({pass_n} AS DOUBLE) * 100.0 / nullif(count(*), 0) AS Pass_Rate_Pct, {sql_mean('Customer_Satisfaction')} AS CSAT,
         {sql_mean('Errors')} AS Avg_Errors, CAST({crit_n} AS BIGINT) AS Critical_Errors,
         {sql_mean('Resolution_Time_Min')} AS Resolution_Time
  FROM clean GROUP BY Agent, Team, Supervisor
)
SELECT *, CASE WHEN QA_Score >= 95 THEN 'Green' WHEN QA_Score >= 85 THEN 'Amber' ELSE 'Red' END AS QA_Band,
       CASE WHEN Critical_Errors = 0 THEN 'Green' ELSE 'Red' END AS Critical_Band
FROM a
""",
        "CALENDAR_TABLE_SQL": calendar + "SELECT * FROM cal",
        "CALENDAR_TREND_SQL": calendar + f"""
SELECT c.Year, c.Month_Number, c.Month_Name, CAST(count(*) AS BIGINT) AS Total_Evaluations,
       {sql_mean('f.Evaluation_Score')} AS Avg_QA_Score, {sql_mean('f.Customer_Satisfaction')} AS Avg_CSAT,
       {sql_mean('f.Resolution_Time_Min')} AS Avg_Resolution_Min
FROM clean f JOIN cal c ON f.Date = c.Date GROUP BY c.Year, c.Month_Number, c.Month_Name
""",
        "ROSTER_ENRICHED_AGENTS_SQL": CLEAN_EVALUATIONS_CTE + f""",
r AS (SELECT DISTINCT * FROM qa_agents),
j AS (
  SELECT v.Evaluation_ID, v.Date, v.Agent, v.Team, r.Agent_ID, r.Team AS Roster_Team, r.Supervisor AS Roster_Supervisor, r.Site,
         row_number() OVER (PARTITION BY v.Evaluation_ID, v.Date, v.Agent, v.Team
                            ORDER BY r.Agent_ID ASC NULLS LAST, r.Valid_From DESC NULLS LAST) AS rn
  FROM valid v LEFT JOIN r
    ON lower({strip.format('r.Agent')}) = lower({strip.format('v.Agent')})
   AND r.Valid_From <= v.Date AND (r.Valid_To IS NULL OR v.Date < r.Valid_To)
)
SELECT Evaluation_ID, Date, Agent, Team, Agent_ID, Roster_Team, Roster_Supervisor, Site,
       CASE WHEN Agent_ID IS NOT NULL THEN lower(Team) = lower(Roster_Team) END AS Team_Matches
FROM j WHERE rn = 1
""",
    }


_STATEMENTS = _bi_sql()
BI_MEASURES_BY_SLICE_SQL = _STATEMENTS["BI_MEASURES_BY_SLICE_SQL"]
MEASURES_VOLUME_SQL = _STATEMENTS["MEASURES_VOLUME_SQL"]
MEASURES_SCORE_SQL = _STATEMENTS["MEASURES_SCORE_SQL"]
MEASURES_PASS_FAIL_SQL = _STATEMENTS["MEASURES_PASS_FAIL_SQL"]
MEASURES_CRITICAL_SQL = _STATEMENTS["MEASURES_CRITICAL_SQL"]
MEASURES_ERRORS_SQL = _STATEMENTS["MEASURES_ERRORS_SQL"]
MEASURES_CSAT_SQL = _STATEMENTS["MEASURES_CSAT_SQL"]
MEASURES_RESOLUTION_SQL = _STATEMENTS["MEASURES_RESOLUTION_SQL"]
STATUS_BANDS_SQL = _STATEMENTS["STATUS_BANDS_SQL"]
AGENTS_BELOW_TARGET_SQL = _STATEMENTS["AGENTS_BELOW_TARGET_SQL"]
TOP_AGENT_TIES_SQL = _STATEMENTS["TOP_AGENT_TIES_SQL"]
BEST_WORST_AGENT_SQL = _STATEMENTS["BEST_WORST_AGENT_SQL"]
AGENT_DENSE_RANK_SQL = _STATEMENTS["AGENT_DENSE_RANK_SQL"]
AGENT_MATRIX_SQL = _STATEMENTS["AGENT_MATRIX_SQL"]
CALENDAR_TABLE_SQL = _STATEMENTS["CALENDAR_TABLE_SQL"]
CALENDAR_TREND_SQL = _STATEMENTS["CALENDAR_TREND_SQL"]
ROSTER_ENRICHED_AGENTS_SQL = _STATEMENTS["ROSTER_ENRICHED_AGENTS_SQL"]
