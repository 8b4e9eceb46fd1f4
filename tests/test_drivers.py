"""Score changes add up, verdicts follow the best pass mark, and effects equal numpy's fit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewise import queries
from scorewise.operators import drivers


@pytest.fixture(scope="module")
def valid(spark, sf001):
    from scorewise.sources.store import materialize

    return materialize(queries.valid_evaluations(spark, sf001))


def test_verdicts_against_every_possible_mark(valid):
    rows = valid.select("Evaluation_ID", "Evaluation_Score", "Status").collect()
    wrong = lambda s: {r.Evaluation_ID for r in rows if (r.Status == "Pass") != (r.Evaluation_Score >= s)}
    mark = min({r.Evaluation_Score for r in rows}, key=lambda s: (len(wrong(s)), s))
    found = drivers.verdict_contradictions(valid).collect()
    assert {r.Pass_Mark for r in found} == {mark} and {r.Evaluation_ID for r in found} == wrong(mark)
    assert drivers.verdict_contradictions(valid.limit(0)).count() == 0


def test_effects_add_up_to_the_change(valid):
    months = valid.groupBy("Year", "Month").agg(F.avg("Evaluation_Score").alias("m")).orderBy("Year", "Month").collect()
    change = {(b.Year, b.Month): b.m - a.m for a, b in zip(months, months[1:])}
    found = drivers.score_change_drivers(valid)
    sums = found.groupBy("Year", "Month", "Level").agg(F.sum(F.col("Performance_Effect") + F.col("Mix_Effect")).alias("s"), F.sum("Evaluations").alias("n")).collect()
    assert len(sums) == 3 * len(change)
    assert all(abs(r.s - change[r.Year, r.Month]) < 1e-4 for r in sums)
    assert sum(r.n for r in sums) == 3 * (valid.count() - valid.where((F.col("Year") == months[0].Year) & (F.col("Month") == months[0].Month)).count())


def test_satisfaction_model_equals_numpy(valid):
    data = np.array(valid.select("Customer_Satisfaction", *drivers.MEASURES).collect(), float)
    x, y = np.column_stack([np.ones(len(data)), data[:, 1:]]), data[:, 0]
    beta, rss, *_ = np.linalg.lstsq(x, y, rcond=None)
    error = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss[0] / (len(y) - 5))
    got = drivers.csat_drivers(valid).collect()
    assert np.allclose([r.Effect for r in got], beta[1:], rtol=1e-7) and np.allclose([r.Std_Error for r in got], error[1:], rtol=1e-7)
    assert np.allclose([r.R_Squared for r in got], 1 - rss[0] / ((y - y.mean()) ** 2).sum(), rtol=1e-7)
    assert np.allclose([r.Relative_Effect for r in got], beta[1:] * data[:, 1:].std(0) / y.std(), rtol=1e-7)
    for odd in (valid.limit(5), valid.limit(0), valid.withColumn("Errors", F.lit(0.1)), valid.withColumn("Errors", F.col("Evaluation_Score") * 2)):
        assert [tuple(r)[1:] for r in drivers.csat_drivers(odd).collect()] == [(None,) * 4] * 4
