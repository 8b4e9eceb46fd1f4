"""Cleaning steps: hand-built cases and agreement with the SQL statement."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scorewise import schema
from scorewise.operators import cleaning
from scorewise.sources.files import spread
from scorewise.sources.tables import read_evaluations_table

from oracle import assert_same

RAW_DDL = (
    "Evaluation_ID bigint, Date string, Agent string, Team string, Supervisor string, "
    "Process string, Evaluation_Score double, Errors bigint, Critical_Error string, "
    "Customer_Satisfaction double, Resolution_Time_Min double, Status string, _row_order bigint"
)


def row(i, order, score=90.0, csat=4.0, agent="Ann Lee", process="Billing", date="2026-03-02",
        status="Pass", crit="No", minutes=10.0, errors=1, sup="Sam Boss", team="Team A"):
    return (i, date, agent, team, sup, process, score, errors, crit, csat, minutes, status, order)


def test_dedup_keeps_first_delivery(spark):
    rows = [row(1, 3, score=70.0), row(1, 1, score=90.0), row(1, 2, score=90.0), row(None, 5), row(None, 4, score=50.0)]
    out = cleaning.dedup_evaluations(spark.createDataFrame(rows, RAW_DDL)).orderBy("_row_order").collect()
    assert [(r.Evaluation_ID, r._row_order, r.Evaluation_Score) for r in out] == [(1, 1, 90.0), (None, 4, 50.0)]


def test_dedup_sorts_no_input_split(spark):
    plan = cleaning.dedup_evaluations(spark.createDataFrame([row(1, 1)], RAW_DDL))._jdf.queryExecution().toString()
    assert "Sort [" not in plan.split("Exchange hashpartitioning")[-1]
    assert spread(spark.range(1000), "id", rows_each=10).rdd.getNumPartitions() == 100


def test_dates_parse_strictly(spark):
    vals = ["2026-02-28", "2026-02-30", "2026-13-01", "02/03/2026", "2026-03-02 10:00", "not-a-date", "", None, "0000-00-00"]
    df = spark.createDataFrame([(v,) for v in vals], "Date string")
    got = [r.Date for r in cleaning.parse_evaluation_dates(df).collect()]
    assert got == [dt.date(2026, 2, 28)] + [None] * 8


def test_group_median_and_global_fallback(spark):
    rows = [
        row(1, 1, csat=3.0), row(2, 2, csat=4.0), row(3, 3, csat=4.5), row(4, 4, csat=5.0), row(5, 5, csat=None),
        row(6, 6, agent="Bo", csat=1.0), row(7, 7, agent="Bo", csat=1.0), row(8, 8, agent="Bo", csat=None),
        row(9, 9, agent=None, csat=2.0), row(10, 10, agent=None, csat=None),
    ]
    df = cleaning.impute_missing_values(spark.createDataFrame(rows, RAW_DDL))
    got = {r.Evaluation_ID: r.Customer_Satisfaction for r in df.collect()}
    assert got[5] == 4.25
    # global median of 3, 4, 4.5, 5, 1, 1, 2 is 3
    assert got[8] == 3.0
    assert got[10] == 3.0
    assert got[9] == 2.0


def test_validity_and_labels(spark):
    rows = [
        row(1, 1, score=0.0, csat=1.0), row(2, 2, score=100.0, csat=5.0), row(3, 3, minutes=0.0),
        row(4, 4, status=" PASS "), row(5, 5, agent="o'neil", team=" mary-jane\t"), row(6, 6, agent="agent_01a", sup=None),
        row(7, 7, crit="yes"), row(8, 8, errors=-1), row(9, 9, date="2026-02-30"),
    ]
    df = cleaning.clean_evaluations(spark.createDataFrame(rows, RAW_DDL))
    got = {r.Evaluation_ID: r for r in df.collect()}
    assert [got[i].data_valid for i in range(1, 10)] == [True, True, False, False, True, True, False, False, False]
    assert got[4].Status == "Pass" and got[4].Pass_Flag == 1
    assert got[5].Agent == "O'Neil" and got[5].Team == "Mary-Jane"
    assert got[6].Agent == "Agent_01A" and got[6].Supervisor == "Unknown"
    assert got[7].Critical_Error == "Yes" and got[7].Critical_Error_Flag == 1


def test_null_label_becomes_nan_and_categories(spark):
    scores = [95.0, 94.99, 85.0, 84.99, 110.0, -5.0, None]
    rows = [row(i, i, score=s, agent=None) for i, s in enumerate(scores)]
    df = cleaning.clean_evaluations(spark.createDataFrame(rows, RAW_DDL)).orderBy("Evaluation_ID")
    got = df.collect()
    assert [r.QA_Category for r in got] == ["Excellent", "Good", "Meets Target", "Below Target", "Excellent", "Below Target", "Unknown"]
    assert {r.Agent for r in got} == {"Nan"}


def test_iso_week_and_calendar_year(spark):
    rows = [row(1, 1, date="2027-01-01"), row(2, 2, date="2026-12-31")]
    got = {r.Evaluation_ID: r for r in cleaning.clean_evaluations(spark.createDataFrame(rows, RAW_DDL)).collect()}
    assert (got[1].Year, got[1].Week, got[1].Day_of_Week, got[1].Month_Name) == (2027, 53, "Friday", "January")
    assert (got[2].Year, got[2].Week) == (2026, 53)


def test_clean_table_matches_sql(spark, sf01):
    clean = cleaning.clean_evaluations(read_evaluations_table(spark, sf01))
    assert_same(clean, cleaning.CLEAN_EVALUATIONS_SQL, sf01)


def test_clean_table_matches_sql_on_odd_rows(spark, odd_dir):
    clean = cleaning.clean_evaluations(read_evaluations_table(spark, odd_dir))
    assert_same(clean, cleaning.CLEAN_EVALUATIONS_SQL, odd_dir)


def test_result_does_not_depend_on_partitioning(spark, sf001):
    raw = read_evaluations_table(spark, sf001)
    a = cleaning.clean_evaluations(raw).orderBy("Evaluation_ID").collect()
    b = cleaning.clean_evaluations(raw.repartition(13)).orderBy("Evaluation_ID").collect()
    assert a == b


def test_audit_laws(spark, sf01):
    a = cleaning.cleaning_audit(read_evaluations_table(spark, sf01)).first()
    assert a.Input_Rows - a.Identical_Rows_Removed - a.Duplicate_IDs_Removed == a.Total_Rows
    assert a.Total_Rows == a.Valid_Rows + a.Invalid_Rows


def test_overall_median_needs_no_counts_per_agent(spark):
    rows = [row(i, i, agent=agent, csat=csat) for i, (agent, csat) in enumerate([("Ann", 1.0), ("Ann", 2.0), (None, 4.0), ("Bo", 5.0), ("Bo", None)])]
    _, overall = cleaning.csat_fill_values(spark.createDataFrame(rows, RAW_DDL))
    assert "Agent" not in overall._jdf.queryExecution().optimizedPlan().toString().split("LogicalRDD")[0]
    assert [tuple(r) for r in overall.collect()] == [(3.0,)]
