"""Reviews that lead to action: whom to coach first, and where quality stays below target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewise.config import DEFAULTS, QualityConfig
from scorewise.functions.numeric import EXACT_SUM_TYPE, round_even
from scorewise.operators.ranking import rank_by_value
from scorewise.sources.store import materialize

CARD = ["Agent", "Team", "Supervisor"]


def coaching_plan(valid: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    """Ranked scorecards below the score target, those that lost most points first.

    Each comes with the process that cost most points and a mentor: the best agent on
    target in the same team. The rows are aggregated once, per scorecard and process.
    """
    score, target = F.col("Evaluation_Score").cast(EXACT_SUM_TYPE), F.lit(config.qa_score_target).cast(EXACT_SUM_TYPE)
    cells = materialize(valid.groupBy(*CARD, "Process").agg(
        F.count("Evaluation_ID").alias("ids"), F.count(score).alias("n"), F.sum(score).alias("total"), F.sum(target - score).alias("lost")))
    lost = F.bround("lost", 2)
    focus = F.min_by("Process", F.struct((-lost).alias("lost"), "Process"))
    cards = cells.groupBy(*CARD).agg(
        F.sum("ids").alias("Evaluations"), round_even(F.try_divide(F.sum("total").cast("double"), F.sum("n"))).alias("Avg_QA_Score"),
        F.bround(F.sum("lost"), 2).cast("double").alias("Points_Lost"), focus.alias("Focus_Process"),
    ).where(F.col("Evaluations") >= config.ranking_min_evaluations)
    on_target = F.col("Avg_QA_Score") >= config.qa_score_target

    # An agent on target under another supervisor can't mentor itself, so the second best is kept too.
    best = Window.partitionBy("Team").orderBy(F.desc("best"), "Agent")
    mentors = cards.where(on_target).groupBy("Team", "Agent").agg(F.max("Avg_QA_Score").alias("best")).withColumn("at", F.row_number().over(best)).where("at <= 2")
    mentors = mentors.groupBy("Team").agg(F.sort_array(F.collect_list(F.struct("at", "Agent"))).alias("mentors"))
    plan = rank_by_value(cards.where(~on_target), "Priority", "Points_Lost", F.row_number, CARD).join(mentors, "Team", "left")
    others = F.filter("mentors", lambda m: m["Agent"] != F.col("Agent"))
    return plan.select(*CARD, "Priority", "Evaluations", "Avg_QA_Score", "Points_Lost", "Focus_Process", F.get(others, F.lit(0))["Agent"].alias("Mentor"))


def weekly_target_alerts(valid: DataFrame, min_weeks: int = 3, config: QualityConfig = DEFAULTS) -> DataFrame:
    """Unbroken runs of weeks with a mean score below target: overall, per process, team and agent.

    Weeks start on Monday. The rows are aggregated once per week and combination of names;
    the four levels are summed from that.
    """
    week = F.trunc("Date", "week").alias("week")
    names = ["Process", "Team", "Agent"]
    cells = materialize(valid.groupBy(week, *names).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("Evaluation_Score").cast(EXACT_SUM_TYPE)).alias("total")))
    latest = cells.agg(F.max("week")).first()[0]
    subject = F.explode(F.array(F.struct(F.lit("All").alias("Level"), F.lit("All").alias("Name")), *(F.struct(F.lit(c).alias("Level"), F.col(c).alias("Name")) for c in names)))
    weeks = cells.select("week", "n", "total", subject.alias("s")).groupBy("s.Level", "s.Name", "week").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    below = weeks.where(F.col("total") < F.lit(config.qa_score_target).cast("decimal(8,2)") * F.col("n"))
    # Within a run, the week and its number among the weeks below target advance together.
    nth = F.row_number().over(Window.partitionBy("Level", "Name").orderBy("week"))
    runs = below.withColumn("run", F.date_sub("week", 7 * nth)).groupBy("Level", "Name", "run").agg(
        F.min("week").alias("First_Week"), F.max("week").alias("Last_Week"), F.count(F.lit(1)).cast("int").alias("Weeks"),
        F.sum("n").alias("Evaluations"), (F.sum("total").cast("double") / F.sum("n")).alias("Avg_QA_Score"))
    return runs.where(F.col("Weeks") >= min_weeks).drop("run").withColumn("Ongoing", F.col("Last_Week") == F.lit(latest))
