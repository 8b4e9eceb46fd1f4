"""The change feed turns one clean table into the next, and names every difference."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scorewise import schema
from scorewise.operators import cleaning
from scorewise.operators.change_feed import evaluation_change_feed
from scorewise.sources.tables import read_evaluations_table

OLD, NEW = "2026-09-01 00:00:00", "2026-11-15 12:00:00"


def _close(a, b) -> bool:
    return a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) < 1e-9)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_feed_equals_comparing_both_tables(spark, request, folder):
    raw = read_evaluations_table(spark, request.getfixturevalue(folder), keep_load_columns=True)

    def table(moment):
        rows = cleaning.clean_evaluations(raw.where(F.col("_ingested_at") < F.lit(moment).cast("timestamp_ntz")))
        return {r.Evaluation_ID: r for r in rows.collect()}

    before, after = table(OLD), table(NEW)
    expect = {}
    for key, row in after.items():
        if key not in before:
            expect[key] = ("Insert", [], row)
        elif changed := [c for c in schema.CLEAN_COLUMNS if not _close(row[c], before[key][c])]:
            expect[key] = ("Update", changed, row)
    got = evaluation_change_feed(raw, OLD, NEW).collect()
    assert len(got) == len(expect) and {r.Change for r in got} == {"Insert", "Update"}
    for r in got:
        change, changed, row = expect[r.Evaluation_ID]
        assert (r.Change, r.Changed_Columns) == (change, changed)
        assert all(_close(r[c], row[c]) for c in schema.CLEAN_COLUMNS)


def test_nothing_changes_between_equal_moments(spark, sf001):
    raw = read_evaluations_table(spark, sf001, keep_load_columns=True)
    assert evaluation_change_feed(raw, OLD, OLD).count() == 0
    assert evaluation_change_feed(raw.limit(0), OLD, NEW).count() == 0
