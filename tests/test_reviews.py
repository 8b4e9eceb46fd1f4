"""Coaching plan, weekly alerts, restated months, adjusted scores, forecasts and exports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from scorewise import queries
from scorewise.operators import agent_models
from scorewise.operators.reviews import weekly_target_alerts
from scorewise.plans.workbook_build import build_star_schema
from scorewise.sources.store import materialize, reload_clean_table, write_clean_table


@pytest.fixture(scope="module")
def valid(spark, sf01):
    return queries.valid_evaluations(spark, sf01).toPandas()


def test_coaching_plan_matches_a_plain_count(spark, sf01, valid):
    got = queries.coaching_plan(spark, sf01).toPandas().sort_values("Priority")
    assert list(got.Priority) == list(range(1, len(got) + 1)) and len(got)
    cards = queries.agent_performance(spark, sf01).where("Eligible_for_Ranking").toPandas()
    key = ["Agent", "Team", "Supervisor"]
    same = got.merge(cards[cards.QA_Below_Target], on=key, suffixes=("", "_card"))
    assert len(same) == len(got) == cards.QA_Below_Target.sum()
    assert (same.Evaluations == same.Evaluations_card).all() and (same.Avg_QA_Score == same.Avg_QA_Score_card).all()
    valid = valid.assign(lost=[Decimal(85) - Decimal(str(x)) for x in valid.Evaluation_Score])
    lost = valid.groupby(key).lost.sum()
    assert [float(lost[tuple(r)]) for r in got[key].to_numpy()] == pytest.approx(list(got.Points_Lost), abs=1e-9)
    ordered = got.sort_values(["Points_Lost", *key], ascending=[False, True, True, True])
    assert list(ordered.Priority) == list(got.Priority)
    per_process = valid.groupby([*key, "Process"]).lost.sum()
    for r in got.itertuples():
        p = per_process[(r.Agent, r.Team, r.Supervisor)]
        assert r.Focus_Process == min(p.index, key=lambda x: (-p[x], x))
        mentors = cards[(cards.Team == r.Team) & (cards.Agent != r.Agent) & ~cards.QA_Below_Target]
        assert (None if pd.isna(r.Mentor) else r.Mentor) == (min(zip(-mentors.Avg_QA_Score, mentors.Agent))[1] if len(mentors) else None)


def test_weekly_alerts_end_at_gaps_and_good_weeks(spark):
    day = lambda n: dt.date(2026, 12, 14) + dt.timedelta(days=n)  # a Monday; the run crosses New Year
    rows = [("A", day(7 * k + k % 7), 80.0) for k in range(4)] + [("B", day(7 * k), 84.9 if k != 2 else 85.0) for k in range(6)] \
        + [("C", day(7 * k), 10.0) for k in (0, 1, 3, 4)]
    df = spark.createDataFrame([(a, "T", "P", d, s) for a, d, s in rows], "Agent string, Team string, Process string, Date date, Evaluation_Score double")
    got = {(r.Level, r.Name): tuple(r)[2:] for r in weekly_target_alerts(df).collect()}
    assert got.pop(("Agent", "A")) == (day(0), day(21), 4, 4, 80.0, False)
    level = got.pop(("Agent", "B"))
    assert level[:4] == (day(21), day(35), 3, 3) and level[5]
    assert set(got) == {("All", "All"), ("Team", "T"), ("Process", "P")} and all(x[2] == 6 for x in got.values())
    assert weekly_target_alerts(df.limit(0)).isEmpty()


def test_restatements_end_at_the_monthly_trend(spark, sf01):
    got = queries.monthly_restatements(spark, sf01).toPandas().sort_values(["Year", "Month", "Known_At"])
    assert (got.groupby(["Year", "Month"]).New_Evaluations.cumsum() == got.Known_Evaluations).all()
    last = got.groupby(["Year", "Month"]).last().reset_index()
    trend = queries.monthly_trend(spark, sf01).toPandas().sort_values(["Year", "Month"])
    for c in ("Avg_QA_Score", "Pass_Rate", "Critical_Error_Rate", "Avg_CSAT", "Avg_Resolution_Time"):
        assert list(last[c]) == list(trend[c])


def test_adjusted_scores_equal_least_squares(spark, sf01, valid):
    got = queries.process_adjusted_agents(spark, sf01).toPandas().set_index("Agent").sort_index()
    agents, processes = pd.get_dummies(valid.Agent, dtype=float), pd.get_dummies(valid.Process, dtype=float)
    fit = np.linalg.lstsq(np.hstack([agents, processes]), valid.Evaluation_Score, rcond=None)[0]
    expected = pd.Series(fit[:agents.shape[1]], agents.columns).sort_index() + (processes @ fit[agents.shape[1]:]).mean()
    assert np.allclose(got.Adjusted_QA_Score, expected.loc[got.index], atol=1e-6)
    assert (got.Evaluations * (got.Adjusted_QA_Score - got.Avg_QA_Score)).sum() == pytest.approx(0, abs=1e-4)


def test_forecast_beats_plain_forecasts_and_ignores_the_future(spark, sf01, valid):
    clean = materialize(queries.valid_evaluations(spark, sf01))
    for month in (dt.date(2026, 7, 1), dt.date(2026, 12, 1)):
        got = agent_models.agent_score_forecast(clean, month).toPandas().set_index("Agent")
        before = valid[pd.to_datetime(valid.Date) < pd.Timestamp(month)]
        assert set(got.index) == set(before.Agent) and got.Predicted_Score.notna().all()
        latest = before.groupby(["Agent", "Month"]).Evaluation_Score.mean().groupby("Agent").last()
        seen = got[got.Evaluations > 0]
        error = lambda p: ((p - seen.Actual_Score) ** 2 * seen.Evaluations).sum()
        assert error(seen.Predicted_Score) < min(error(latest[seen.index]), error(before.Evaluation_Score.mean()))
        past = agent_models.agent_score_forecast(clean.where(f"Date < '{month}'"), month).toPandas().set_index("Agent")
        assert (past.Predicted_Score == got.Predicted_Score.loc[past.index]).all()


def test_csv_and_star_schema_lose_nothing(spark, odd_dir, tmp_path):
    clean = materialize(queries.valid_evaluations(spark, odd_dir).limit(12))
    first = clean.toPandas().astype(object).where(lambda d: d.notna(), None)
    # Made-up names that a careless export would damage.
    first["Agent"] = ["", " a ", "a,b", 'say "x"', "\\", "\\N", "x\ny", "x\r\ny", "\t", "é", '"', "long " * 20_000][:len(first)]
    first["Day_of_Week"] = [None, ""] * (len(first) // 2) + [None] * (len(first) % 2)
    rows = materialize(spark.createDataFrame(first.values.tolist(), clean.schema))
    for _ in range(2):
        write_clean_table(rows, f"{tmp_path}/csv", "csv")
    back = reload_clean_table(spark, f"{tmp_path}/csv", fmt="csv")
    assert back.exceptAll(rows).isEmpty() and rows.exceptAll(back).isEmpty()

    facts = build_star_schema(spark, rows, f"{tmp_path}/star")
    for name in ("Agent", "Team", "Process", "Supervisor"):
        names = spark.read.parquet(f"{tmp_path}/star/dim_{name.lower()}")
        assert names.count() == names.select(f"{name}_Key").distinct().count() == rows.select(name).distinct().count()
        facts = facts.join(names, f"{name}_Key")
    assert facts.select(*rows.columns).exceptAll(rows).isEmpty() and facts.count() == rows.count()
