"""Quarantined evaluations and changed re-deliveries."""

from __future__ import annotations

from pyspark.sql import functions as F

from scorewise import queries, schema
from scorewise.operators.deliveries import evaluation_revisions


def test_quarantine_holds_what_validation_rejects(spark, sf001):
    got = queries.evaluation_quarantine(spark, sf001).cache()
    audit = queries.cleaning_audit(spark, sf001).first()
    assert got.count() == audit.Invalid_Rows == got.select("_row_order").distinct().count()
    assert got.where("size(Failed_Columns) = 0 or size(array_distinct(Failed_Columns)) < size(Failed_Columns)").isEmpty()
    assert got.where("Evaluation_Score not between 0 and 100 and not array_contains(Failed_Columns, 'Evaluation_Score')").isEmpty()
    delivered = queries.dedup_evaluations(spark, sf001)
    assert got.drop("_source_file", "Failed_Columns").exceptAll(delivered).isEmpty()


def test_revisions_of_made_up_deliveries(spark):
    rows = [(1, 80.1, "Pass", 1), (1, 88.3, "Fail", 3), (1, 80.1, "Pass", 2), (2, 70.0, "Pass", 4), (2, 70.0, "Pass", 5),
            (3, None, None, 6), (3, 5.0, None, 7), (3, None, None, 8), (None, 1.0, "Pass", 9), (None, 2.0, "Pass", 10), (4, 9.0, "Pass", 11)]
    df = spark.createDataFrame(rows, "Evaluation_ID bigint, Evaluation_Score double, Status string, _row_order bigint")
    rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.RAW_EVALUATIONS if f.name not in df.columns]
    got = [tuple(r) for r in evaluation_revisions(df.select("*", *rest)).orderBy("Evaluation_ID").collect()]
    assert got == [(1, 3, 2, 80.1, 88.3, 8.2, "Pass", "Fail", ["Evaluation_Score", "Status"]), (3, 3, 2, None, None, None, None, None, [])]


def test_revisions_are_counted_before_rows_meet(spark, sf001):
    plan = queries.evaluation_revisions(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "collect_set" not in plan
