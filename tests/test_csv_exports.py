"""CSV exports written by Python's csv module read back exactly, however they are split."""

from __future__ import annotations

import csv
import os
import random
import tempfile

import pytest

from scorewise.config import BUSINESS_COLUMNS
from scorewise.plans import csv_intake
from scorewise.sources.tables import MissingInputError, read_csv_exports, read_raw_csv

#: Made-up labels that need quotes, or look as if they did.
LABELS = ["Billing", "a,b", 'say "hi"', "two\nlines", "ends in a backslash\\", '\\"x', " padded ", "x\r\ny", '"', "\n\n", "Zoë", "tab\there", None]


def _write(folder: str, name: str, rows: list[list], end: str = "\n") -> None:
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, lineterminator=end)
        w.writerow(BUSINESS_COLUMNS)
        w.writerows(rows)


def _rows(rng: random.Random, n: int) -> list[list]:
    return [[k, "2026-01-05", rng.choice(LABELS), "Team A", rng.choice(LABELS), rng.choice(LABELS), 88.5, rng.randint(0, 5), "No", None, 12.0, "Pass"] for k in range(n)]


@pytest.mark.parametrize("split_bytes", ["400", "128m"])
def test_records_keep_their_fields_and_order(spark, split_bytes):
    folder, rng = tempfile.mkdtemp(prefix="csv-"), random.Random(3)
    files = {"a.csv": _rows(rng, 300), "b.csv": _rows(rng, 50), "c d.csv": _rows(rng, 1)}
    for name, rows in files.items():
        _write(folder, name, rows, "\r\n" if name == "b.csv" else "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = read_csv_exports(spark, folder).orderBy("_row_order").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = [(name, k + 1, None, *row) for name, rows in files.items() for k, row in enumerate(rows)]
    assert [(r._source_file, r.Record, r.Reject_Reason, *(r[c] for c in BUSINESS_COLUMNS)) for r in got] == want


def test_damaged_records_wait_in_their_own_table(spark):
    folder, out = tempfile.mkdtemp(prefix="csv-"), tempfile.mkdtemp(prefix="intake-")
    rows = _rows(random.Random(4), 40)
    rows[3], rows[7], rows[11] = rows[3][:-1], [*rows[7], "more"], [*rows[11][:7], "x", *rows[11][8:]]
    _write(folder, "a.csv", rows)
    found = {r.Record: r for r in csv_intake.load_csv_exports(spark, folder, out).collect()}
    assert {k: r.Reject_Reason for k, r in found.items() if r.Reject_Reason} == {4: "Missing field", 8: "Extra field", 12: "Wrong type"}
    assert len(found) == 40 and all(found[k][c] is None for k in (4, 8, 12) for c in BUSINESS_COLUMNS)
    assert found[5].Agent == rows[4][2] and found[13].Process == rows[12][5]
    rejected = spark.read.parquet(os.path.join(out, "rejected_records")).orderBy("Record").collect()
    assert [r.Text.split(",")[0] for r in rejected] == ["3", "7", "11"]
    assert spark.read.parquet(os.path.join(out, "raw_evaluations")).count() == 37 == read_raw_csv(spark, folder).count()


def test_no_file_is_a_clear_error(spark):
    with pytest.raises(MissingInputError):
        csv_intake.load_csv_exports(spark, tempfile.mkdtemp() + "/none", tempfile.mkdtemp())
    with pytest.raises(MissingInputError):
        csv_intake.load_csv_exports(spark, tempfile.mkdtemp(), tempfile.mkdtemp())


def test_lines_are_put_together_where_they_are_read(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    _write(folder, "a.csv", _rows(random.Random(5), 30))
    plan = read_csv_exports(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "hashpartitioning" not in plan and "SortMergeJoin" not in plan
