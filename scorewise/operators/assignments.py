"""Which team and supervisor each agent worked under, from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewise.config import DEFAULTS, QualityConfig
from scorewise.sources.store import materialize

MISSING = "Nan"


def agent_assignment_history(valid: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    """One row per agent and unbroken series of evaluated days with one team.

    The team of a day is the one on most of the agent's rows. A span lasts until the next one
    begins, so spans neither overlap nor leave gaps. The supervisor is the known one on most rows
    of the span, null if there is none; ties go to the first name. Rows without agent or team are left out.
    """
    named = valid.where((F.col("Agent") != MISSING) & (F.col("Team") != MISSING))
    cells = materialize(named.groupBy("Agent", "Date", "Team", "Supervisor").agg(F.count(F.lit(1)).alias("n")))
    most = lambda name: F.min_by(name, F.struct((-F.col("n")).alias("n"), F.col(name).alias("name")))
    days = cells.groupBy("Agent", "Date", "Team").agg(F.sum("n").alias("n")).groupBy("Agent", "Date").agg(most("Team").alias("Team"))
    in_order = Window.partitionBy("Agent").orderBy("Date")  # at most one row a day
    starts = F.coalesce(F.lag("Team").over(in_order) != F.col("Team"), F.lit(True))
    days = days.withColumn("starts", starts).withColumn("span", F.sum(F.col("starts").cast("int")).over(in_order))
    spans = days.where("starts").select("Agent", "span", F.col("Date").alias("Valid_From"), F.lead("Date").over(in_order).alias("Valid_To"), "Team")
    rows = cells.join(days.select("Agent", "Date", "span"), ["Agent", "Date"]).groupBy("Agent", "span", "Supervisor").agg(F.sum("n").alias("n"))
    known = ~F.col("Supervisor").isin(config.unknown_supervisor, MISSING)
    led = rows.groupBy("Agent", "span").agg(
        F.min_by(F.when(known, F.col("Supervisor")), F.when(known, F.struct((-F.col("n")).alias("n"), "Supervisor"))).alias("Supervisor"), F.sum("n").alias("Evaluations"))
    return spans.join(led, ["Agent", "span"]).select("Agent", "Valid_From", "Valid_To", "Team", "Supervisor", "Evaluations")
