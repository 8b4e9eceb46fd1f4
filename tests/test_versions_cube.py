"""Published versions stay whole; the stored cube answers slicers without the evaluations."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from scorewise import queries, schema
from scorewise.operators import bi, cube
from scorewise.plans import catalog, cube_store, incremental
from scorewise.sources.tables import read_evaluations_table, table_path


def test_one_version_for_each_month_of_arrivals(spark, sf001):
    raw = read_evaluations_table(spark, sf001, keep_load_columns=True)
    early = raw.where("_ingested_at < '2026-03-15'")
    first = catalog.publish_by_month(spark, early, "monthly").collect()
    assert [r.Version for r in first] == [1, 2, 3] and [r.Is_Current for r in first] == [False, False, True]
    assert catalog.publish_by_month(spark, early, "monthly").collect() == first  # nothing new, nothing published
    later = catalog.publish_by_month(spark, raw.where("_ingested_at < '2026-05-01'"), "monthly").collect()
    assert [str(r.Loaded_Until) for r in later] == ["2026-01-31", "2026-02-28", "2026-03-31", "2026-03-31", "2026-04-30"]
    clean = queries.cleaning.clean_evaluations(raw.where("_ingested_at < '2026-05-01'"))
    stored = spark.table("monthly").select(*clean.columns)
    assert stored.exceptAll(clean).isEmpty() and clean.exceptAll(stored).isEmpty()


def test_months_share_the_rows_that_no_longer_change(spark, sf001):
    raw = read_evaluations_table(spark, sf001, keep_load_columns=True).where("_ingested_at < '2026-05-01'")
    catalog.publish_by_month(spark, raw, "shared_months")
    files = [set(spark.table(f"shared_months_v{v}").inputFiles()) for v in (1, 4)]
    assert files[0] & files[1]
    for v, until in ((1, "2026-02-01"), (3, "2026-04-01")):
        clean = queries.cleaning.clean_evaluations(raw.where(F.col("_ingested_at") < until))
        stored = spark.table(f"shared_months_v{v}")
        assert stored.columns == clean.columns and stored.exceptAll(clean).isEmpty() and clean.exceptAll(stored).isEmpty()


def test_adhoc_statements_only_read(spark):
    spark.range(4).createOrReplaceTempView("four")
    assert catalog.adhoc_sql(spark, "SELECT id FROM four WHERE id > :least ORDER BY id; ", {"least": 1}).collect() == [(2,), (3,)]
    assert catalog.adhoc_sql(spark, "SELECT :x AS x", {"x": "' OR 1 = 1 --"}).first().x == "' OR 1 = 1 --"
    for statement in ("DROP VIEW four", "CREATE TABLE t (a INT)", "INSERT INTO four VALUES (1)", "WITH a AS (SELECT 1) INSERT INTO four SELECT * FROM a"):
        with pytest.raises(ParseException):
            catalog.adhoc_sql(spark, statement)


def test_levels_merge_where_their_agents_are(spark):
    evaluations = spark.createDataFrame([], schema.CLEAN_EVALUATIONS)
    cells = cube.measure_cells(evaluations, ["Year", "Month", *cube.CELL_KEYS]).localCheckpoint()
    plan = cube.cube_levels(cells)._jdf.queryExecution().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_cube_answers_equal_those_from_evaluations(spark, sf001):
    clean = queries.clean_evaluations(spark, sf001)
    clean = clean.unionByName(clean.limit(1).withColumn("Resolution_Time_Min", F.lit(1e15)).withColumn("Evaluation_Score", F.lit(84.9999999)))
    cube_store.store_cube(spark, clean, "test_cube")
    team = clean.where("Team like 'Team%'").first().Team
    asked = [
        (("Team",), bi.NO_SLICERS), ((), bi.Slicers(date_from="2026-02-10", date_to="2026-05-20")), (("Process", "Month"), bi.Slicers(date_from="2026-03-01")),
        (("QA_Category",), bi.Slicers(date_to="2026-03-31", teams=(team,))), (("Agent",), bi.Slicers(date_from="2026-04-03", date_to="2026-04-09")),
        (("Year", "Supervisor"), bi.Slicers(processes=("Billing", "Sales"))),
    ]
    for by, slicers in asked:
        direct, stored = bi.bi_measures_by_slice(clean, by, slicers), cube_store.measures_from_cube(spark, by, slicers, "test_cube")
        key = lambda r: str(r[:max(1, len(by))])
        assert sorted(direct.collect(), key=key) == sorted(stored.collect(), key=key), (by, slicers)
    plan = cube_store.read_cells(spark, asked[1][1], "test_cube")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(Grain" in plan


def test_first_load_resumes_after_a_stop_at_any_step(spark, sf001, monkeypatch):
    raw, store = table_path(sf001, "qa_evaluations"), tempfile.mkdtemp(prefix="store-")
    os.makedirs(os.path.join(store, "manifest", "run=0", "_temporary"))  # what a stop while the first manifest is written leaves
    assert incremental.committed_runs(spark, store) == []
    finish = incremental._finish

    def stop(*args):
        raise RuntimeError("made to stop")

    monkeypatch.setattr(incremental, "_finish", stop)
    with pytest.raises(RuntimeError):
        incremental.incremental_load(spark, raw, store)
    monkeypatch.setattr(incremental, "_finish", finish)
    loaded, clean = incremental.incremental_load(spark, raw, store), queries.clean_evaluations(spark, sf001)
    assert loaded.exceptAll(clean).isEmpty() and clean.exceptAll(loaded).isEmpty()
    assert incremental.committed_runs(spark, store) == [0]
