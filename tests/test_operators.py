"""Operators without a SQL statement, checked against brute force or known laws."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewise import queries
from scorewise.functions.text import normalize_label, strip_spaces, title_case
from scorewise.operators import approx, bi, charts, kpis, roster, sql_analyses, stats
from scorewise.sources.store import materialize

from test_cleaning import RAW_DDL, row


def test_equal_count_tiles_match_builtin_ntile(spark):
    # ties, repeats and fewer rows than tiles
    for values, k in [([1, 2, 3, 4, 5, 6, 7, 8, 9, 10], 4), ([5, 5, 5, 1, 1, 9, 9, 9, 9], 4), ([3.5, 1.0], 4), ([2.0] * 7, 3)]:
        df = spark.createDataFrame([(float(v),) for v in values], "Resolution_Time_Min double")
        got = sorted(tuple(r) for r in sql_analyses.equal_count_tiles(df, "Resolution_Time_Min", k).collect())
        w = Window.orderBy("Resolution_Time_Min")
        ref = (
            df.withColumn("t", F.ntile(k).over(w)).groupBy("t")
            .agg(F.count(F.lit(1)), F.min("Resolution_Time_Min"), F.avg("Resolution_Time_Min"), F.max("Resolution_Time_Min"))
        )
        want = sorted(tuple(r) for r in ref.collect())
        assert len(got) == len(want)
        for g, w_ in zip(got, want):
            assert g[:3] == w_[:3] and g[4] == w_[4] and math.isclose(g[3], w_[3])


def test_tile_sizes_three_three_two_two(spark, sf001):
    df = spark.createDataFrame([(float(v),) for v in range(1, 11)], "Resolution_Time_Min double")
    assert [r.Evaluations for r in sql_analyses.resolution_quartiles(df).orderBy("Quartile").collect()] == [3, 3, 2, 2]


def test_roster_salted_join_equals_plain_join(spark, sf001):
    valid = queries.valid_evaluations(spark, sf001)
    from scorewise.sources.tables import read_roster

    ro = read_roster(spark, sf001)
    salted = roster.roster_enriched_agents(valid, ro, salts=8)
    plain = roster.roster_enriched_agents(valid, ro, salts=1)
    assert salted.count() == valid.count()
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_roster_match_rules(spark):
    ev = spark.createDataFrame(
        [(1, dt.date(2026, 3, 1), "ann lee ", "team a"), (2, dt.date(2026, 6, 1), "Ann Lee", "Team B"),
         (3, dt.date(2026, 3, 1), "Bo", "Team A")],
        "Evaluation_ID bigint, Date date, Agent string, Team string",
    )
    ro = spark.createDataFrame(
        [(7, "Ann Lee", "Team A", "S", "X", dt.date(2020, 1, 1), dt.date(2020, 1, 1), dt.date(2026, 5, 1)),
         (7, "Ann Lee", "Team B", "S", "X", dt.date(2020, 1, 1), dt.date(2026, 5, 1), None),
         (7, "Ann Lee", "Team B", "S", "X", dt.date(2020, 1, 1), dt.date(2026, 5, 1), None)],
        "Agent_ID bigint, Agent string, Team string, Supervisor string, Site string, Hire_Date date, Valid_From date, Valid_To date",
    )
    got = {r.Evaluation_ID: r for r in roster.roster_enriched_agents(ev, ro).collect()}
    assert got[1].Roster_Team == "Team A" and got[1].Team_Matches is True
    assert got[2].Roster_Team == "Team B" and got[2].Team_Matches is True
    assert got[3].Agent_ID is None and got[3].Team_Matches is None
    assert len(got) == 3


def test_correlations_do_not_depend_on_partitions(spark, sf001):
    valid = materialize(queries.valid_evaluations(spark, sf001))
    found = [stats.correlations(valid.repartition(n)) for n in (1, 7)]
    assert found[0] == found[1] and None not in found[0].values()
    endless = valid.withColumn("Resolution_Time_Min", F.lit(float("inf")) + F.col("Errors"))
    r = stats.correlations(endless)
    assert r["Errors", "Resolution_Time_Min"] is None and r["Errors", "Customer_Satisfaction"] == found[0]["Errors", "Customer_Satisfaction"]


def test_moments_equal_fractions_in_compiled_aggregates(spark, monkeypatch):
    values = [(-0.5, 9999.999, 3.0), (1 / 3, 2.25, 3.0), (1e20, 7.1, 3.0), (75.1, -12345.5, 3.0)]
    df, aggregates = spark.createDataFrame(values, "a double, b double, c double").repartition(3), []
    agg = type(df).agg
    monkeypatch.setattr(type(df), "agg", lambda self, *columns: aggregates.append(agg(self, *columns)) or aggregates[-1])
    n, total, products, varies = stats.exact_moments(df, [F.col(c) for c in "abc"])
    exact = [[Fraction(repr(v)) for v in row] for row in values]
    assert n == 4 and varies == [True, True, False]
    assert all(math.isclose(total[i], sum(r[i] for r in exact), rel_tol=1e-15) for i in range(3))
    assert all(math.isclose(p, sum(r[i] * r[j] for r in exact), rel_tol=1e-15) for (i, j), p in products.items())
    # Spark interprets an aggregate with more than a hundred fields row by row, many times slower.
    aggregates.clear()
    stats.exact_moments(df.where("a = -0.5"), [F.col("a") + k for k in range(5)])
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan isn't final before it runs
    try:
        plans = [a._jdf.queryExecution().executedPlan().toString() for a in aggregates]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(plans) == 1 and plans[0].count("HashAggregate") == plans[0].count(") HashAggregate") == 2


def test_correlation_matrix_matches_pandas(spark, sf001):
    valid = queries.valid_evaluations(spark, sf001)
    cols = list(stats.VARIABLES)
    pdf = valid.select(*cols).toPandas().astype(float)
    ref = pdf.corr()
    got = {r.Variable: r for r in stats.correlation_matrix(valid).collect()}
    for a in cols:
        for b in cols:
            assert math.isclose(got[a][b], ref.loc[a, b], rel_tol=1e-9, abs_tol=1e-12)


def test_constant_column_gives_null_r(spark):
    rows = [row(i, i, csat=4.0, score=80.0 + i) for i in range(5)]
    df = spark.createDataFrame(rows, RAW_DDL).withColumn("Critical_Error_Flag", F.lit(0))
    ana = {r.Relationship: r for r in stats.correlation_analysis(df).collect()}
    r = ana["QA Score vs CSAT"]
    assert r.Pearson_r is None and r.Strength == "Negligible" and r.Direction == "None"
    assert r.Interpretation == "Negligible none correlation (r = nan)"


def test_regression_matches_numpy(spark, sf001):
    valid = queries.valid_evaluations(spark, sf001)
    pdf = valid.select("Evaluation_Score", "Customer_Satisfaction").toPandas()
    slope, intercept = np.polyfit(pdf.Evaluation_Score, pdf.Customer_Satisfaction, 1)
    got = charts.score_csat_regression(valid).first()
    assert math.isclose(got.Slope, slope, rel_tol=1e-7) and math.isclose(got.Intercept, intercept, rel_tol=1e-7)
    xs = np.linspace(pdf.Evaluation_Score.min(), pdf.Evaluation_Score.max(), 200)
    assert len(got.Line_X) == 200 and np.allclose(got.Line_X, xs) and got.Line_X[-1] == got.Score_Max


def test_regression_degenerate(spark):
    df = spark.createDataFrame([row(1, 1, score=90.0)], RAW_DDL)
    got = charts.score_csat_regression(df).first()
    assert got.Rows == 1 and got.Slope is None and got.Line_X == [] and got.Line_Y == []


def test_scatter_sample_is_repeatable_and_partition_free(spark, sf001):
    valid = queries.valid_evaluations(spark, sf001)
    a = sorted(r.Evaluation_ID for r in charts.scatter_sample(valid, 200).collect())
    b = sorted(r.Evaluation_ID for r in charts.scatter_sample(valid.repartition(7), 200).collect())
    c = sorted(r.Evaluation_ID for r in charts.scatter_sample(valid, 200, seed=7).collect())
    assert a == b and len(a) == 200 and len(set(a)) == 200 and a != c
    assert charts.scatter_sample(valid, 10 ** 7).count() == valid.count()


def test_approximations_within_bounds(spark, sf001):
    valid = queries.valid_evaluations(spark, sf001)
    n = valid.count()
    minutes = sorted(r[0] for r in valid.select("Resolution_Time_Min").collect())
    prev = -1.0
    for r in approx.approx_resolution_quantiles(valid).orderBy("Quantile_Level").collect():
        target = math.ceil(r.Quantile_Level * n)
        ranks = [i + 1 for i, v in enumerate(minutes) if v == r.Approx_Value]
        assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.001 * n)
        assert r.Approx_Value >= prev
        prev = r.Approx_Value
    exact = valid.groupBy("Year", "Month").agg(F.count_distinct("Agent").alias("e"))
    for r in approx.approx_distinct_agents(valid).join(exact, ["Year", "Month"]).collect():
        assert abs(r.Approx_Agents - r.e) <= (1 if r.e < 20 else 0.05 * r.e)


def test_approx_group_medians_within_rank_bound(spark, sf001):
    dated = queries.parse_evaluation_dates(spark, sf001)
    pdf = dated.select("Agent", "Process", "Customer_Satisfaction").toPandas().dropna()
    for r in approx.approx_csat_group_medians(dated).collect():
        vals = sorted(pdf[(pdf.Agent == r.Agent) & (pdf.Process == r.Process)].Customer_Satisfaction)
        assert len(vals) == r.CSAT_Count
        mid = (r.CSAT_Count + 1) / 2
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.Approx_Median]
        assert min(abs(x - mid) for x in ranks) <= max(1, 0.01 * r.CSAT_Count)


def test_bi_measures_add_up_and_respect_slicers(spark, sf001):
    clean = queries.clean_evaluations(spark, sf001)
    total = clean.count()
    by_team = bi.bi_measures_by_slice(clean)
    assert by_team.agg(F.sum("Total_Evaluations")).first()[0] == total
    s = bi.Slicers(date_from="2026-03-01", date_to="2026-03-31", processes=("Billing",))
    sliced = bi.bi_measures_by_slice(clean, ("Process", "Year", "Month"), s).collect()
    assert {(r.Process, r.Year, r.Month) for r in sliced} == {("Billing", 2026, 3)}
    expect = clean.where("Date BETWEEN '2026-03-01' AND '2026-03-31' AND Process = 'Billing'")
    r = sliced[0]
    assert r.Total_Evaluations == expect.count()
    assert r.Agents_Evaluated == expect.select("Agent").distinct().count()
    assert math.isclose(r.Avg_QA_Score, expect.agg(F.avg("Evaluation_Score")).first()[0], rel_tol=1e-12)


def test_bi_agent_measures_on_hand_rows(spark):
    rows = [row(1, 1, score=90.0, agent="A"), row(2, 2, score=110.0, agent="A", status="Fail"),
            row(3, 3, score=80.0, agent="B"), row(4, 4, score=80.0, agent="C"), row(5, 5, score=None, agent="D")]
    clean = spark.createDataFrame(rows, RAW_DDL)
    assert bi.agents_below_target(clean).first().Agents_Below_Target == 2
    assert {(r.Agent, r.Score) for r in bi.top_agent_ties(clean).collect()} == {("A", 100.0)}
    bw = bi.best_worst_agent(clean).first()
    assert (bw.Top_Agent, bw.Bottom_Agent, bw.Bottom_Score) == ("A", "B", 80.0)
    ranks = {r.Agent: r.Rank_QA_Score for r in bi.agent_dense_rank(clean).collect()}
    assert ranks == {"A": 1, "B": 2, "C": 2, "D": None}
    assert bi.agents_below_target(clean.limit(0)).first().Agents_Below_Target == 0


def test_calendar_table_covers_whole_years(spark, sf001):
    cal = queries.calendar_table(spark, sf001)
    years = sorted({r.Year for r in cal.select("Year").distinct().collect()})
    expect = sum(366 if (y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)) else 365 for y in years)
    assert cal.count() == expect
    jan1 = cal.where("Date = '2027-01-01'").first()
    assert (jan1.Week, jan1.Quarter, jan1.Day_of_Week, jan1.Is_Weekday) == (1, "Q1", "Friday", True)


def test_kpi_table_texts(spark, sf001):
    got = {r.KPI: r for r in queries.kpi_table(spark, sf001).collect()}
    assert len(got) == 8
    assert got["Pass Rate"].Target == ">= 85%" and got["Fail Rate"].Target == "< 15%"
    assert got["Average CSAT"].Target == ">= 4.2" and got["Total Evaluations"].Target == "N/A"
    assert got["Average Resolution Time"].Status == "Monitor" and got["Average Resolution Time"].Target == "Trend Analysis"


def test_empty_valid_subset_never_fails(spark):
    empty = spark.createDataFrame([], RAW_DDL)
    from scorewise.operators import cleaning, insights

    valid = cleaning.valid_evaluations(cleaning.clean_evaluations(empty))
    s = kpis.kpi_summary(valid).first()
    assert (s.total_evaluations, s.pass_rate, s.fail_rate, s.critical_error_rate, s.average_qa_score) == (0, 0.0, 100.0, 0.0, None)
    f = insights.executive_facts_of(valid).first()
    assert (f.Best_Team, f.Best_Team_Score, f.Riskiest_Process) == ("N/A", 0.0, "N/A")
    assert kpis.category_distribution(valid).count() == 4


ALPHABET = st.sampled_from(list("aAbBéÉßǆİ' -_1\t xyzXYZ"))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=20))
def test_fast_label_path_equals_full_normalisation(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    full = F.coalesce(title_case(strip_spaces("v")), F.lit("Nan"))
    for r in df.select(normalize_label("v").alias("a"), full.alias("b")).collect():
        assert r.a == r.b
