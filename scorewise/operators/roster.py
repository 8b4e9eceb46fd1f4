"""Attach evaluations to the roster assignment valid on the evaluation day.

The join key is the agent name without case or outer spaces, plus a
validity interval. One agent may hold a large share of all evaluations, so
every agent's evaluations spread over ``salts`` sub-keys, and the far fewer
roster rows are copied to each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewise.functions.text import strip_spaces


def name_key(c: str):
    return F.lower(strip_spaces(c))


def roster_enriched_agents(valid: DataFrame, roster: DataFrame, salts: int = 16) -> DataFrame:
    ev = valid.select("Evaluation_ID", "Date", "Agent", "Team").withColumn("_key", name_key("Agent"))
    ro = roster.dropDuplicates().select(
        name_key("Agent").alias("_key"), "Agent_ID", F.col("Team").alias("Roster_Team"),
        F.col("Supervisor").alias("Roster_Supervisor"), "Site", "Valid_From", "Valid_To",
    )
    ev = ev.withColumn("_salt", F.pmod(F.xxhash64("Evaluation_ID", "Date", "Agent", "Team"), F.lit(salts)).cast("int"))
    ro = ro.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    cond = (
        (ev["_key"] == ro["_key"]) & (ev["_salt"] == ro["_salt"])
        & (ro["Valid_From"] <= ev["Date"]) & (ro["Valid_To"].isNull() | (ev["Date"] < ro["Valid_To"]))
    )
    j = ev.join(ro, cond, "left").select(
        ev["_key"], ev["_salt"], "Evaluation_ID", "Date", "Agent", "Team",
        "Agent_ID", "Roster_Team", "Roster_Supervisor", "Site", "Valid_From",
    )
    # One evaluation's candidate rows share its (key, salt), so this window
    # reuses the join's partitioning instead of shuffling again.
    pick = F.row_number().over(
        Window.partitionBy("_key", "_salt", "Evaluation_ID", "Date", "Agent", "Team")
        .orderBy(F.col("Agent_ID").asc_nulls_last(), F.col("Valid_From").desc_nulls_last())
    )
    j = j.withColumn("_pick", pick).where(F.col("_pick") == 1)
    matches = F.when(F.col("Agent_ID").isNotNull(), F.lower("Team") == F.lower("Roster_Team"))
    return j.select(
        "Evaluation_ID", "Date", "Agent", "Team", "Agent_ID", "Roster_Team", "Roster_Supervisor", "Site",
        matches.alias("Team_Matches"),
    )
