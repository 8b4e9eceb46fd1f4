"""Raw data-quality checks: hand-built cases and agreement with SQL."""

from __future__ import annotations

import pytest

from scorewise.operators import quality
from scorewise.sources.tables import read_evaluations_table

from oracle import assert_same
from test_cleaning import RAW_DDL, row


@pytest.mark.parametrize("name", ["dq_missing_values", "dq_duplicates", "dq_range_checks", "dq_categories", "dq_dates"])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_checks_match_sql(spark, request, name, which):
    d = request.getfixturevalue(which)
    raw = read_evaluations_table(spark, d)
    sql = getattr(quality, name.upper() + "_SQL")
    assert_same(getattr(quality, name)(raw), sql, d)


def test_duplicates_hand_case(spark):
    rows = [row(1, 1, score=90.0), row(1, 2, score=90.0), row(1, 3, score=70.0)]
    d = quality.dq_duplicates(spark.createDataFrame(rows, RAW_DDL)).first()
    assert (d.Full_Duplicate_Rows, d.Duplicate_Evaluation_IDs) == (1, 2)


def test_score_counts_a_null_twice(spark):
    rows = [row(i, i) for i in range(9)] + [row(9, 9, csat=None)]
    s = quality.dq_score(spark.createDataFrame(rows, RAW_DDL)).first()
    assert (s.Total_Issues, s.Quality_Score, s.Tier) == (2, 80.0, "Low")


def test_empty_input(spark):
    empty = spark.createDataFrame([], RAW_DDL)
    assert quality.dq_dimensions(empty).first().Total_Records == 0
    assert quality.dq_score(empty).first().Quality_Score == 0.0
    d = quality.dq_duplicates(empty).first()
    assert (d.Full_Duplicate_Rows, d.Duplicate_Evaluation_IDs) == (0, 0)
    assert {r.Missing_Pct for r in quality.dq_missing_values(empty).collect()} == {0.0}


def test_report_has_28_rows(spark, sf001):
    rep = quality.dq_report(read_evaluations_table(spark, sf001), "2026-01-01T00:00:00")
    rows = rep.collect()
    assert len(rows) == 28
    by = {r.Metric: r for r in rows}
    assert by["Report Generated At"].Value_Text == "2026-01-01T00:00:00"
    assert by["Total Columns"].Value == 12.0
    assert by["Missing — Supervisor"].Category == "Missing by Column"
