"""Cells of partial sums from which every BI measure follows.

A cell holds the exact partial sums of all evaluations that agree in some columns. Cells
merge without loss, so measures taken from stored cells equal those taken from the
evaluations. Because every cell belongs to one agent, distinct agents stay exact, too:
cells merge per agent first, then the agents are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewise.functions.numeric import exact_parts, merge_parts, parts_mean
from scorewise.sources.files import spread

#: Means of the BI model: measure, column and name of the stored sum.
MEANS = (
    ("Avg_QA_Score", "Evaluation_Score", "score"), ("Avg_Errors", "Errors", "errors"),
    ("Avg_CSAT", "Customer_Satisfaction", "csat"), ("Avg_Resolution_Min", "Resolution_Time_Min", "minutes"),
)
#: Columns that any grouping or filter of the BI model needs, apart from the time.
CELL_KEYS = ("Agent", "Team", "Supervisor", "Process", "QA_Category")
LEVEL_KEYS = ("Period", "Team", "Supervisor", "Process")


def measure_cells(clean: DataFrame, by: list) -> DataFrame:
    """One cell per combination of ``by`` (names or columns)."""
    return clean.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("Status") == "Pass").alias("passed"),
        F.count_if(F.col("Critical_Error") == "Yes").alias("critical"), F.sum("Errors").cast("long").alias("error_total"),
        *(exact_parts(c).alias(name) for _, c, name in MEANS),
        F.max("Resolution_Time_Min").alias("minutes_max"), F.min("Resolution_Time_Min").alias("minutes_min"),
    )


def _merged() -> list[Column]:
    return [*(F.sum(c).alias(c) for c in ("rows", "passed", "critical", "error_total")), *(merge_parts(name).alias(name) for *_, name in MEANS),
            F.max("minutes_max").alias("minutes_max"), F.min("minutes_min").alias("minutes_min")]


def merge_cells(cells: DataFrame, by: list) -> DataFrame:
    """Coarser cells from finer ones: one per combination of ``by`` (names or columns)."""
    return cells.groupBy(*by).agg(*_merged())


def _measures(cells: DataFrame) -> dict[str, Column]:
    """The measures of merged cells that also hold ``agents``."""
    share = lambda hits: F.coalesce(F.try_divide(F.col(hits).cast("double"), F.col("rows")), F.lit(0.0))
    return {
        "Total_Evaluations": F.coalesce("rows", F.lit(0)).cast("long"), "Agents_Evaluated": F.col("agents").cast("long"),
        "Pass_Rate": share("passed"), "Critical_Error_Rate": share("critical"), "Critical_Errors": F.col("critical").cast("long"),
        "Total_Errors": F.col("error_total").cast("long"), "Max_Resolution_Min": F.col("minutes_max"), "Min_Resolution_Min": F.col("minutes_min"),
        **{measure: parts_mean(name) for measure, _, name in MEANS},
    }


def cell_measures(cells: DataFrame, by: list[str]) -> DataFrame:
    """BI measures per combination of ``by``; the cells must hold those columns and ``Agent``."""
    per_agent = merge_cells(cells, list(dict.fromkeys([*by, "Agent"])))
    g = per_agent.groupBy(*by).agg(F.count("Agent").alias("agents"), *_merged())
    return g.select(*by, *(c.alias(k) for k, c in _measures(g).items()))


def cube_levels(cells: DataFrame) -> DataFrame:
    """BI measures for each set of period, team, supervisor and process, and for all evaluations.

    ``Level`` names the columns of the set; the others are null. ``cells`` must hold ``Year`` and ``Month``.
    """
    period = F.format_string("%04d-%02d", "Year", "Month")
    # All cells of an agent meet in one task. There they merge for each set, so only totals without agents move on.
    cells = spread(cells.withColumn("Period", F.when(F.col("Year").isNotNull(), period)), "Agent", rows_each=50_000)
    base = merge_cells(cells, [*LEVEL_KEYS, "Agent"])
    inside = {k: F.col("_set").bitwiseAND(1 << i) != 0 for i, k in enumerate(LEVEL_KEYS)}
    level = F.concat_ws("+", *(F.when(c, F.lit(k)) for k, c in inside.items()))
    each = base.withColumn("_set", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(LEVEL_KEYS) - 1))))
    each = each.withColumns({"Level": level, **{k: F.when(c, F.col(k)) for k, c in inside.items()}})
    per_agent = merge_cells(each, ["Level", *LEVEL_KEYS, "Agent"])
    g = per_agent.groupBy("Level", *LEVEL_KEYS).agg(F.count("Agent").alias("agents"), *_merged())
    m = _measures(g)
    order = ("Total_Evaluations", "Agents_Evaluated", "Avg_QA_Score", "Pass_Rate", "Critical_Errors", "Critical_Error_Rate", "Total_Errors",
             "Avg_Errors", "Avg_CSAT", "Avg_Resolution_Min", "Max_Resolution_Min", "Min_Resolution_Min")
    return g.select(F.when(F.col("Level") == "", F.lit("All")).otherwise(F.col("Level")).alias("Level"), *LEVEL_KEYS, *(m[c].alias(c) for c in order))
