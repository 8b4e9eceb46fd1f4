"""Rounded means equal the rounding of exact fractions."""

from __future__ import annotations

from fractions import Fraction

import pytest

from scorewise import queries


def _even(x: Fraction) -> float:
    return float(round(x, 2))


def _half_up(x: Fraction) -> float:
    scaled = abs(x) * 100 + Fraction(1, 2)
    return float(Fraction(scaled.numerator // scaled.denominator, 100) * (1 if x >= 0 else -1))


@pytest.mark.parametrize(
    "report, keys, column, measure, rounding",
    [
        ("daily_trend", ["Date"], "Avg_CSAT", "Customer_Satisfaction", _even),
        ("daily_trend", ["Date"], "Avg_QA_Score", "Evaluation_Score", _even),
        ("agent_performance", ["Agent", "Team", "Supervisor"], "Avg_QA_Score", "Evaluation_Score", _even),
        ("critical_deep_dive", ["Team", "Process"], "Avg_QA_Score_On_Critical", "Evaluation_Score", _half_up),
    ],
)
def test_rounded_means_are_exact(spark, sf01, report, keys, column, measure, rounding):
    valid = queries.valid_evaluations(spark, sf01)
    if report == "critical_deep_dive":
        valid = valid.where("Critical_Error = 'Yes'")
    sums = {}
    for r in valid.select(*keys, measure).collect():
        total, n = sums.get(r[:-1], (0, 0))
        if r[-1] is not None:
            sums[r[:-1]] = (total + Fraction(str(r[-1])), n + 1)
    got = getattr(queries, report)(spark, sf01)
    for r in got.select(*keys, column).collect():
        total, n = sums[r[:-1]]
        assert r[-1] == rounding(total / n), r
