"""Why quality and satisfaction change, and which verdicts contradict their scores."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewise.functions.numeric import exact_parts, merge_parts, parts_mean, round_even
from scorewise.operators.stats import exact_moments
from scorewise.sources.store import materialize

MEASURES = ("Evaluation_Score", "Errors", "Critical_Error_Flag", "Resolution_Time_Min")


def verdict_contradictions(valid: DataFrame) -> DataFrame:
    """Evaluations whose verdict contradicts their score.

    The pass mark is the score for which "passed exactly from this score on" disagrees with the
    fewest verdicts, the lowest one on a tie. It is found from one count per distinct score.
    """
    passed = F.col("Status") == "Pass"
    counts = valid.groupBy("Evaluation_Score").agg(F.count_if(passed).alias("passed"), F.count_if(~passed).alias("failed"))
    below, from_here = (Window.orderBy("Evaluation_Score").rowsBetween(*r) for r in ((Window.unboundedPreceding, -1), (Window.currentRow, Window.unboundedFollowing)))
    wrong = F.coalesce(F.sum("passed").over(below), F.lit(0)) + F.sum("failed").over(from_here)
    best = counts.select("Evaluation_Score", wrong.alias("wrong")).agg(F.min_by("Evaluation_Score", F.struct("wrong", "Evaluation_Score"))).first()[0]
    mark = F.lit(best).cast("double")
    found = valid.where(passed != (F.col("Evaluation_Score") >= mark))
    return found.select("Evaluation_ID", "Date", "Agent", "Team", "Supervisor", "Process", "Evaluation_Score", "Status", mark.alias("Pass_Mark"))


def score_change_drivers(valid: DataFrame) -> DataFrame:
    """Each month's change in mean score, split by process, team and agent into performance and mix.

    A month is compared with the latest earlier one that has rows. For every name, the
    performance effect is its own change at its mean share, the mix effect the change of its
    share at its distance from the overall mean. Both add up to the change in the mean score.
    """
    levels = ("Process", "Team", "Agent")
    cells = materialize(valid.groupBy("Year", "Month", *levels).agg(exact_parts("Evaluation_Score").alias("score")))
    months = cells.groupBy("Year", "Month").agg(merge_parts("score").alias("all"))  # one row a month
    months = months.select("Year", "Month", F.row_number().over(Window.orderBy("Year", "Month")).alias("k"), F.col("all.n").alias("total"), parts_mean("all").alias("mean"))
    months = materialize(months)
    names = F.explode(F.array(*(F.struct(F.lit(c).alias("Level"), F.col(c).alias("Name")) for c in levels)))
    by_name = cells.select("Year", "Month", names.alias("x"), "score").groupBy("x.Level", "x.Name", "Year", "Month").agg(merge_parts("score").alias("score"))
    own = by_name.join(F.broadcast(months.select("Year", "Month", "k")), ["Year", "Month"]).select("Level", "Name", "k", F.col("score.n").alias("n"), parts_mean("score").alias("m"))
    # A month's figures count for that month and, as the earlier ones, for the next.
    sides = own.select("Level", "Name", "k", F.lit(1).alias("side"), "n", "m").unionByName(own.select("Level", "Name", (F.col("k") + 1).alias("k"), F.lit(0).alias("side"), "n", "m"))
    side = lambda c, s: F.max(F.when(F.col("side") == s, F.col(c)))
    pairs = sides.groupBy("Level", "Name", "k").agg(*(side(c, s).alias(f"{c}{s}") for c in "nm" for s in (0, 1)))
    later = months.select("k", "Year", "Month", F.col("total").alias("total1"), F.col("mean").alias("mean1"))
    earlier = months.select((F.col("k") + 1).alias("k"), F.col("total").alias("total0"), F.col("mean").alias("mean0"))
    joined = pairs.join(F.broadcast(later.join(earlier, "k")), "k")
    n0, n1 = (F.coalesce(c, F.lit(0)) for c in ("n0", "n1"))
    s0, s1 = n0 / F.col("total0"), n1 / F.col("total1")
    m0, m1 = F.coalesce("m0", "m1"), F.coalesce("m1", "m0")
    return joined.select(
        "Year", "Month", "Level", "Name", n1.cast("long").alias("Evaluations"),
        round_even((m1 - m0) * (s0 + s1) / 2, 6).alias("Performance_Effect"),
        round_even((s1 - s0) * (m0 + m1 - F.col("mean0") - F.col("mean1")) / 2, 6).alias("Mix_Effect"))


def csat_drivers(valid: DataFrame) -> DataFrame:
    """Least-squares effect of four measures on satisfaction, each with the others equal.

    Spark adds up the measures and their products, exactly, so the result does not depend on how
    rows are split; the five equations are solved from these twenty sums. All values are null where
    the fit is not unique, for fewer than 6 rows, and where satisfaction is constant.
    """
    names = (*MEASURES, "Customer_Satisfaction")
    columns = [F.col(c).cast("double") for c in names]
    rows = valid.where(reduce(lambda a, b: a & b, (c.isNotNull() for c in columns)))
    n, total, products, _ = exact_moments(rows, columns)
    if None in (*total, *products.values()):  # an infinite value leaves no fit
        n = 0
    spread = np.zeros((5, 5))
    if n > 5:
        for (i, j), product in products.items():
            spread[i, j] = spread[j, i] = float(product - total[i] * total[j] / n)
    size = np.sqrt(np.maximum(np.diag(spread), 0))
    found = [(None,) * 4] * 4
    # A measure without spread, or one that follows from the others, leaves no unique fit.
    means = np.array([float(t / n) if n else 0.0 for t in total])
    if n > 5 and (size > 1e-7 * (1 + np.abs(means))).all():
        r = spread / np.outer(size, size)
        if np.linalg.eigvalsh(r[:4, :4])[0] > 1e-10:
            inverse = np.linalg.inv(r[:4, :4])
            beta = inverse @ r[:4, 4]
            explained = float(beta @ r[:4, 4])
            error = np.sqrt(max(1 - explained, 0.0) / (n - 5) * np.diag(inverse)) * size[4] / size[:4]
            found = [(float(beta[i] * size[4] / size[i]), float(error[i]), float(beta[i]), explained) for i in range(4)]
    return valid.sparkSession.createDataFrame(
        [(m, *f) for m, f in zip(MEASURES, found)], "Measure string, Effect double, Std_Error double, Relative_Effect double, R_Squared double")
