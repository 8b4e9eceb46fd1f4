"""Writing jobs, incremental loads and streams agree with the batch reports."""

from __future__ import annotations

import os
import tempfile
import threading

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scorewise import queries, schema
from scorewise.operators import cleaning, trends
from scorewise.plans import catalog, incremental, report_run, workbook_build
from scorewise.sources.store import reload_clean_table
from scorewise.sources.tables import MissingInputError, read_evaluations_table, table_path
from scorewise.streaming import daily_kpis, ingest


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def _split_landing(src_file: str, folder: str, parts: int) -> list[str]:
    """Write the export table as several files, one group of export days each."""
    table = pq.read_table(src_file)
    files = sorted(set(table.column("_source_file").to_pylist()))
    paths = []
    for i in range(parts):
        chunk = sorted(files)[i * len(files) // parts:(i + 1) * len(files) // parts]
        mask = [f in set(chunk) for f in table.column("_source_file").to_pylist()]
        path = os.path.join(folder, f"qa_evaluations_part{i:02d}.parquet")
        pq.write_table(table.filter(mask), path)
        paths.append(path)
    return paths


def test_report_run_writes_ten_outputs_and_replaces_them(spark, sf001):
    out = tempfile.mkdtemp(prefix="report-")
    first = {r.Output: r.Rows for r in report_run.run_quality_report(spark, sf001, out, "2026-01-01").collect()}
    again = {r.Output: r.Rows for r in report_run.run_quality_report(spark, sf001, out, "2026-01-01").collect()}
    assert len(first) == 10 and first == again
    assert first["dq_report"] == 28 and first["kpi_table"] == 8 and first["executive_facts"] == 1
    clean = reload_clean_table(spark, os.path.join(out, "clean_evaluations"))
    assert clean.count() == first["clean_evaluations"]


def test_report_run_fails_clearly_without_input(spark):
    with pytest.raises(MissingInputError):
        report_run.run_quality_report(spark, tempfile.mkdtemp(), tempfile.mkdtemp(), "x")


def test_reload_round_trip_keeps_text(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="clean-"), "clean")
    clean = queries.clean_evaluations(spark, sf001)
    clean.write.mode("overwrite").parquet(path)
    back = reload_clean_table(spark, path)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in clean.schema]
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0
    assert reload_clean_table(spark, path, valid_only=True).count() == clean.where("data_valid").count()


def test_publish_and_suite(spark, sf001):
    counts = catalog.sql_database_load(spark, sf001).first()
    audit = queries.cleaning_audit(spark, sf001).first()
    assert (counts.Total_Rows, counts.Valid_Rows) == (audit.Total_Rows, audit.Valid_Rows)
    plan = spark.table("evaluations").where("Year = 2026 AND Month = 3")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partition" in plan.lower()
    suite = catalog.run_analysis_suite(spark, tempfile.mkdtemp(prefix="suite-"))
    got = {r.Output: r.Rows for r in suite.collect()}
    assert len(got) == 15
    assert got["team_levels"] == queries.team_levels(spark, sf001).count()


def test_suite_runs_analyses_side_by_side(spark, sf001, monkeypatch):
    catalog.sql_database_load(spark, sf001).collect()
    both, write = threading.Barrier(2, timeout=60), catalog.write_dataset

    def write_in_pairs(df, path):
        if path.endswith(catalog.ANALYSES[:2]):
            both.wait()  # fails unless the first two analyses are under way at once
        write(df, path)

    monkeypatch.setattr(catalog, "write_dataset", write_in_pairs)
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    out = tempfile.mkdtemp(prefix="suite-")
    got = {r.Output: r.Rows for r in catalog.run_analysis_suite(spark, out).collect()}
    assert list(got) == list(catalog.ANALYSES) and spark.conf.get(setting, None) == before
    for name in ("agent_ranking", "team_levels"):
        assert spark.read.parquet(f"{out}/{name}").exceptAll(getattr(queries, name)(spark, sf001)).count() == 0


def test_workbook_needs_stored_table(spark):
    with pytest.raises(MissingInputError):
        workbook_build.build_workbook(spark, os.path.join(tempfile.mkdtemp(), "none"), tempfile.mkdtemp())


def test_bi_refresh_calendar_covers_every_fact_day(spark, sf001):
    root = tempfile.mkdtemp(prefix="bi-")
    clean_path = os.path.join(root, "clean")
    queries.clean_evaluations(spark, sf001).write.parquet(clean_path)
    counts = {r.Output: r.Rows for r in workbook_build.refresh_bi_model(spark, clean_path, root).collect()}
    fact = spark.read.parquet(os.path.join(root, "qa_clean"))
    cal = spark.read.parquet(os.path.join(root, "calendar_table"))
    assert counts["calendar_table"] in (365 * 2, 365 + 366, 366 * 2) or counts["calendar_table"] % 365 in (0, 1, 2)
    matched = fact.where("Date IS NOT NULL").join(cal, "Date", "left_anti").count()
    assert matched == 0
    assert cal.groupBy("Date").count().where("count > 1").count() == 0


def test_incremental_load_equals_batch_and_resumes(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    raw_path = table_path(sf001, "qa_evaluations")
    part = incremental.incremental_load(spark, raw_path, store, files_per_run=60, max_runs=2)
    assert part.count() > 0
    runs = incremental.committed_runs(spark, store)
    assert runs == [0, 1]
    # a run that stopped before its manifest leaves no trace in what readers see
    os.makedirs(os.path.join(store, "firsts", "run=2"), exist_ok=True)
    assert incremental.read_clean_store(spark, store).count() == part.count()
    full = incremental.incremental_load(spark, raw_path, store, files_per_run=60)
    batch = queries.clean_evaluations(spark, sf001)
    assert full.count() == batch.count()
    assert full.exceptAll(batch).count() == 0 and batch.exceptAll(full).count() == 0
    loaded = spark.read.parquet(os.path.join(store, "manifest"))
    assert loaded.count() == loaded.select("_source_file").distinct().count()


def test_stream_ingest_equals_dedup_after_restart(spark, sf001):
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="ingest-")
    paths = _split_landing(table_path(sf001, "qa_evaluations"), landing, 4)
    hidden = paths[2:]
    for p in hidden:
        os.rename(p, p + ".later")
    pattern = ingest.landing_pattern(landing)
    ingest.run_ingest(spark, pattern, f"{root}/sink", f"{root}/ck", files_per_trigger=1)
    for p in hidden:
        os.rename(p + ".later", p)
    out = ingest.run_ingest(spark, pattern, f"{root}/sink", f"{root}/ck", files_per_trigger=1)
    expect = queries.dedup_evaluations(spark, sf001)
    assert out.count() == expect.count()
    assert out.exceptAll(expect).count() == 0


def test_replayed_batches_store_first_deliveries_once(spark):
    sink = tempfile.mkdtemp(prefix="firsts-")

    def batch(*rows):  # made-up deliveries: (Evaluation_ID, _row_order)
        df = spark.createDataFrame(list(rows), "Evaluation_ID bigint, _row_order bigint")
        rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.RAW_EVALUATIONS if f.name in ingest.RAW_COLUMNS and f.name not in df.columns]
        return df.select("*", *rest).select(*ingest.RAW_COLUMNS)

    first, second = batch((1, 2), (1, 1), (None, 3)), batch((1, 4), (None, 5), (2, 7), (2, 6))
    for n, df in ((0, first), (0, first), (1, second), (1, second)):
        ingest.store_first_deliveries(df, n, sink)
    got = {(r.Evaluation_ID, r._row_order) for r in ingest.stored_deliveries(spark, sink).collect()}
    assert got == {(1, 1), (None, 3), (2, 6)} and ingest.stored_deliveries(spark, sink).count() == 3


def test_stream_daily_kpis_equal_batch_trend(spark, sf001):
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="daily-")
    paths = _split_landing(table_path(sf001, "qa_evaluations"), landing, 3)
    os.rename(paths[2], paths[2] + ".later")
    pattern = ingest.landing_pattern(landing)
    daily_kpis.run_daily_kpis(spark, pattern, root, files_per_trigger=1)
    os.rename(paths[2] + ".later", paths[2])
    out = daily_kpis.run_daily_kpis(spark, pattern, root, files_per_trigger=1)
    expect = queries.daily_trend(spark, sf001)
    assert _rows(out, ["Date"]) == _rows(expect, ["Date"])
