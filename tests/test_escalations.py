"""Streamed escalations equal a plain count over all first deliveries, and IDs are found by their buckets."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from scorewise import queries
from scorewise.sources import files, known_ids
from scorewise.sources.tables import table_path
from scorewise.streaming import escalations, ingest


def _expected(spark, data_dir, least, days):
    """Escalations counted day by day in plain Python."""
    firsts = queries.parse_evaluation_dates(spark, data_dir).where("Agent is not null and Date is not null")
    rows = firsts.select(F.initcap(F.trim("Agent")).alias("a"), "Date", F.lower(F.trim("Critical_Error")).alias("c")).where("c = 'yes'").collect()
    per_day = Counter((r.a.lower(), r.Date) for r in rows)
    out = set()
    for agent, date in per_day:
        near = [(d, n) for (a, d), n in per_day.items() if a == agent and date - timedelta(days - 1) <= d <= date]
        if sum(n for _, n in near) >= least:
            out.add((agent, date, sum(n for _, n in near), min(d for d, _ in near)))
    return out


def test_escalations_with_late_files_and_a_restart(spark, sf001):
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="escalations-")
    table = pq.read_table(table_path(sf001, "qa_evaluations"))
    parts = [table.slice(at, len(table) // 3 + 1) for at in range(0, len(table), len(table) // 3 + 1)]
    pattern = ingest.landing_pattern(landing)
    for k, part in enumerate(parts):
        pq.write_table(part, os.path.join(landing, f"qa_evaluations_{k}.parquet"))
        if k != 1:  # the second and third file come together, after a restart
            found = escalations.run_escalations(spark, pattern, root, files_per_trigger=1, least=2, days=45)
    got = {(r.Agent.lower(), r.Date, r.Critical_Errors, r.First_Date) for r in found.collect()}
    assert got == _expected(spark, sf001, 2, 45) and got
    assert found.count() == len(got)


def test_window_ends_and_late_rows(spark):
    errors = spark.sql("select agent Agent, date(d) Date, n from values ('A', '2026-01-01', 1L), ('A', '2026-01-30', 2L), ('A', '2026-01-31', 1L), ('B', '2026-01-01', 2L) t(agent, d, n)")
    found = {(r.Agent, str(r.Date), r.Critical_Errors, str(r.First_Date)) for r in escalations.escalate(errors, 3, 30).collect()}
    assert found == {("A", "2026-01-30", 3, "2026-01-01"), ("A", "2026-01-31", 3, "2026-01-30")}


def test_known_ids_are_merged_and_read_by_bucket(spark, monkeypatch):
    monkeypatch.setattr(known_ids, "FAN", 2)
    index, seen = os.path.join(tempfile.mkdtemp(prefix="ids-"), "index"), set()
    for load in range(5):
        ids = [None, *range(load * 3, load * 3 + 7)]
        batch = spark.createDataFrame([(i,) for i in ids], "Evaluation_ID bigint")
        for _ in range(2):  # a load that is repeated changes nothing
            new = known_ids.without_known_ids(batch, batch, load, index)
            assert {r[0] for r in new.collect()} == set(ids) - seen
            known_ids.add_ids(spark.createDataFrame([(i,) for i in set(ids) - seen], "Evaluation_ID bigint"), load, index)
        seen |= set(ids)
    assert known_ids.parts_before(spark, 5, index) == ["2-0", "0-4"]
    one = spark.createDataFrame([(3,)], "Evaluation_ID bigint")
    files = known_ids.without_known_ids(one, one, 5, index)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in files or "PartitionFilters: [(bucket" in files


def test_stored_ids_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(known_ids, "spread", partial(files.spread, rows_each=20))
    index = os.path.join(tempfile.mkdtemp(prefix="ids-"), "index")
    known_ids.add_ids(spark.range(2000).select(F.col("id").alias("Evaluation_ID")), 0, index)
    stored = spark.read.parquet(f"{index}/part=0-0")
    tasks = stored.groupBy(F.regexp_extract(F.input_file_name(), r"part-(\d+)-", 1)).count().collect()
    assert sum(n for _, n in tasks) == 2000 and max(n for _, n in tasks) < 100  # 250 each over the session's 8 partitions
