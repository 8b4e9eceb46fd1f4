"""Ranks dealt over many tasks, agent selections, the CSV form and default output folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewise import queries, schema
from scorewise.functions.text import normalize_label
from scorewise.operators.ranking import rank_by_value
from scorewise.plans import catalog
from scorewise.sources import store


@pytest.mark.parametrize("method", [F.rank, F.dense_rank, F.row_number])
@pytest.mark.parametrize("within", [(), ("g",)])
def test_ranks_equal_a_global_window(spark, method, within):
    rows = [(i, None if i % 17 == 0 else (i * 37 % 400) / 30.0 - 3, None if i % 5 == 0 else i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, v double, g int")
    want = method().over(Window.partitionBy(*within).orderBy(F.col("v").desc_nulls_last(), *(["id"] if method is F.row_number else [])))
    got = rank_by_value(df, "r", "v", method, ["id"] if method is F.row_number else [], within)
    key = lambda d: sorted((r.id, r.r) for r in d.collect())
    assert key(got) == key(df.withColumn("r", want))


def test_ranks_within_groups_and_extremes(spark, sf001):
    clean = queries.clean_evaluations(spark, sf001)
    means = clean.groupBy("Process", "Agent").agg(F.avg("Evaluation_Score").alias("m")).collect()
    ranks = {(r.Process, r.Agent): r.Rank_QA_Score for r in queries.agent_rank_within_group(spark, sf001).collect()}
    assert ranks.keys() == {(r.Process, r.Agent) for r in means}
    best = {p: max(r.m for r in means if r.Process == p and r.m is not None) for p, _ in ranks}
    assert all(ranks[r.Process, r.Agent] == 1 for r in means if r.m == best[r.Process])
    both = queries.agent_matrix_top_bottom(spark, sf001, n=3)
    assert both.columns == ["Selection", *queries.agent_matrix(spark, sf001).columns]
    overall = {r.Agent: r.m for r in clean.groupBy("Agent").agg(F.avg("Evaluation_Score").alias("m")).where("m is not null").collect()}
    taken = {s: {r.Agent for r in both.where(F.col("Selection") == s).collect()} for s in ("Top", "Bottom")}
    assert len(taken["Top"]) >= 3 and len(taken["Bottom"]) >= 3
    assert min(overall[a] for a in taken["Top"]) >= max(m for a, m in overall.items() if a not in taken["Top"])
    assert max(overall[a] for a in taken["Bottom"]) <= min(m for a, m in overall.items() if a not in taken["Bottom"])


def test_csv_form_keeps_texts(spark, monkeypatch):
    # Made-up labels with everything that CSV finds hard.
    texts = ["a,b", 'say "x"', "line\nbreak", "cr\r\nlf", "back\\slash", "", " padded ", None, "\\", "é"]
    values = {"string": lambda k: texts[k % len(texts)], "double": lambda k: k / 10, "date": lambda k: dt.date(2026, 1, 1 + k), "boolean": lambda k: k % 2 == 0}
    rows = [tuple(values.get(f.dataType.typeName(), lambda k: k)(k) for f in schema.CLEAN_EVALUATIONS.fields) for k in range(len(texts))]
    df = spark.createDataFrame(rows, schema.CLEAN_EVALUATIONS)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "clean")
    monkeypatch.setattr(store, "_ROWS_A_CSV_FILE", 3)
    store.write_clean_table(df.coalesce(1), path, "csv")
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 4  # 10 rows
    order = lambda d: sorted(map(tuple, d.collect()), key=repr)
    assert order(store.reload_clean_table(spark, path, fmt="csv")) == order(df.select(*schema.CLEAN_COLUMNS))


def test_normalising_twice_changes_nothing(spark):
    df = spark.createDataFrame([("aİb",), ("İSTANBUL",), ("o'neil de la CRUZ",)], "x string")
    once = df.select(normalize_label("x").alias("x"))
    assert once.select(normalize_label("x").alias("x")).collect() == once.collect()


def test_published_table_follows_the_latest_load(spark, sf001, odd_dir):
    catalog.adhoc_sql_report(spark, odd_dir).collect()
    loaded = catalog.sql_database_load(spark, sf001).first()
    assert loaded.Total_Rows == queries.cleaning_audit(spark, sf001).first().Total_Rows
