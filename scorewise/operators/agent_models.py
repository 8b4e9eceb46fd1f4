"""Statistical views of agents: scores adjusted for process difficulty, and forecasts."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewise.config import DEFAULTS, QualityConfig
from scorewise.functions.numeric import exact_sum
from scorewise.sources.store import materialize


def process_adjusted_agents(valid: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    """Mean score per agent, and the mean expected under the overall mix of processes.

    Fits score = agent effect + process effect by least squares. Agents are eliminated
    from the equations by Spark sums, which leaves one equation per process to solve here;
    the list of processes is short and does not grow with the evaluations.
    """
    cells = materialize(valid.groupBy("Agent", "Process").agg(F.count(F.lit(1)).alias("n"), exact_sum("Evaluation_Score").alias("total")))
    totals = cells.groupBy("Process").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("Process").collect()
    names = [r.Process for r in totals]
    counts = F.array(*(F.sum(F.when(F.col("Process") == p, F.col("n")).otherwise(0)).cast("double") for p in names)) if names else F.array().cast("array<double>")
    agents = materialize(cells.groupBy("Agent").agg(F.sum("n").alias("Evaluations"), (F.sum("total") / F.sum("n")).alias("Avg_QA_Score"), counts.alias("mix")))
    size = np.array([r.n for r in totals], float)
    effects = np.zeros(len(names))
    if names:
        k = range(len(names))
        shared = [F.sum(F.get("mix", F.lit(i)) * F.get("mix", F.lit(j)) / F.col("Evaluations")) for i in k for j in k]
        expected = [F.sum(F.get("mix", F.lit(i)) * F.col("Avg_QA_Score")) for i in k]
        sums = np.array(agents.agg(*(c.alias(f"s{i}") for i, c in enumerate(shared + expected))).first(), float)
        left = np.diag(size) - sums[:len(names) ** 2].reshape(len(names), -1)
        right = np.array([r.total for r in totals]) - sums[len(names) ** 2:]
        effects = np.linalg.lstsq(left, right, rcond=1e-11)[0]  # only differences between processes are determined
        effects -= effects @ size / size.sum()
    harder = F.aggregate(F.zip_with("mix", F.array(*map(F.lit, effects.tolist())), lambda n, e: n * e), F.lit(0.0), lambda a, b: a + b) if names else F.lit(0.0)
    return agents.select("Agent", "Evaluations", "Avg_QA_Score", (F.col("Avg_QA_Score") - harder / F.col("Evaluations")).alias("Adjusted_QA_Score"),
                         (F.col("Evaluations") >= config.ranking_min_evaluations).alias("Eligible_for_Ranking"))


def agent_score_forecast(valid: DataFrame, month: date | None = None, config: QualityConfig = DEFAULTS) -> DataFrame:
    """Each agent's expected mean score in ``month``, learned from the rows before it.

    ``month`` is any day of it; by default it is the month before the latest one. An agent's
    mean is drawn towards the mean of all rows, the more so the fewer rows it rests on. How
    much is estimated from the spread within agents and between them.
    """
    if month is None:
        latest = valid.agg(F.max("Date")).first()[0] or date(1970, 2, 1)
        first = F.add_months(F.trunc(F.lit(latest), "month"), -1)
    else:
        first = F.trunc(F.lit(month), "month")
    score, earlier = F.col("Evaluation_Score"), F.col("Date") < first
    within = (F.col("Date") >= first) & (F.col("Date") < F.add_months(first, 1))
    agents = materialize(valid.groupBy("Agent").agg(
        F.count_if(earlier).alias("n"), exact_sum(F.when(earlier, score)).alias("total"), exact_sum(F.when(earlier, score * score)).alias("squares"),
        F.count_if(within).alias("Evaluations"), exact_sum(F.when(within, score)).alias("actual")).where("n > 0"))
    s = agents.agg(F.count(F.lit(1)).alias("agents"), F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"),
                   F.sum(F.col("total") * F.col("total") / F.col("n")).alias("means"), F.sum(F.col("n").cast("double") * F.col("n")).alias("n2")).first()
    overall, weight = 0.0, 0.0
    if s.agents:
        overall = s.total / s.n
        noise = (s.squares - s.means) / max(1, s.n - s.agents)
        between = (s.means - s.n * overall ** 2 - (s.agents - 1) * noise) / max(1.0, s.n - s.n2 / s.n)
        weight = noise / max(between, 1e-6)  # rows that the overall mean counts for
    predicted = (F.col("total") + weight * overall) / (F.col("n") + weight)
    return agents.select("Agent", "Evaluations", F.try_divide("actual", "Evaluations").alias("Actual_Score"), predicted.alias("Predicted_Score"),
                         (predicted < config.qa_score_target).alias("At_Risk"))
