"""Cross views checked on small hand-built rows against brute force in pandas."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd

from scorewise.operators import breakdowns

VALID_DDL = (
    "Evaluation_ID bigint, Agent string, Team string, Supervisor string, Process string, Year int, Month int, "
    "Month_Name string, Evaluation_Score double, Status string, Critical_Error string, Pass_Flag int, "
    "Critical_Error_Flag int, Customer_Satisfaction double, Resolution_Time_Min double"
)
MONTHS = ["January", "February", "March", "April"]
# All agent, supervisor and team names below are made up for the tests.


def _half_up(x: float) -> float:
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return math.copysign(math.floor(abs(x) * 100 + 0.5), x) / 100 + 0.0


def _rows(n: int, seed: int = 7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # one supervisor holds about a third of the rows; "Unknown" must be left out
        sup = "Hot Lead" if i % 3 == 0 else rnd.choice(["Ada Moss", "Unknown", "Rui Sol"])
        month = rnd.choice([1, 2, 4]) if sup == "Rui Sol" else rnd.randint(1, 4)
        status = rnd.choice(["Pass", "Fail"])
        crit = rnd.choice(["Yes", "No", "No", "No"])
        out.append((
            i, rnd.choice(["Al", "Bea", "Cy", "Di"]), rnd.choice(["T1", "T2"]), sup, rnd.choice(["Billing", "Sales"]),
            2026, month, MONTHS[month - 1], float(rnd.randint(60, 100)), status, crit, int(status == "Pass"),
            int(crit == "Yes"), None if rnd.random() < 0.2 else float(rnd.randint(1, 5)), float(rnd.randint(1, 40)),
        ))
    return out


def test_supervisor_trend_matches_pandas(spark):
    rows = _rows(400)
    got = breakdowns.supervisor_trend(spark.createDataFrame(rows, VALID_DDL)).toPandas()
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in VALID_DDL.split(", ")])
    pdf = pdf[pdf.Supervisor != "Unknown"]
    want = []
    for sup, g in pdf.groupby("Supervisor"):
        prev = None
        for month, m in g.groupby("Month"):
            score = m.Evaluation_Score.mean()
            avg = _half_up(score)
            want.append({
                "Supervisor": sup, "Month": month, "Evaluations": len(m), "Agents": m.Agent.nunique(), "Avg_QA_Score": avg,
                "Prev_Month_QA": prev, "QA_MoM_Change": None if prev is None else _half_up(avg - prev),
                "Pass_Rate": _half_up(100.0 * (m.Status == "Pass").sum() / len(m)),
                "Critical_Error_Rate": _half_up(100.0 * (m.Critical_Error == "Yes").sum() / len(m)),
                "Avg_CSAT": _half_up(m.Customer_Satisfaction.mean()), "Below_Target": bool(score < 85),
            })
            prev = avg
    assert "Unknown" not in set(got.Supervisor)
    assert len(got) == len(want)
    # "Rui Sol" has no March rows: April compares with February
    g = got.set_index(["Supervisor", "Month"])
    for w in want:
        r = g.loc[(w["Supervisor"], w["Month"])]
        for k, v in w.items():
            if k in ("Supervisor", "Month"):
                continue
            if v is None:
                assert r[k] is None or (isinstance(r[k], float) and math.isnan(r[k])), (w, k)
            else:
                assert r[k] == v, (w["Supervisor"], w["Month"], k, r[k], v)


def test_team_process_matrix_flags_and_missing_csat(spark):
    rows = [
        # Billing: all on target but satisfaction is missing everywhere
        (1, "Al", "T1", "S", "Billing", 2026, 1, "January", 96.0, "Pass", "No", 1, 0, None, 10.0),
        (2, "Bea", "T1", "S", "Billing", 2026, 1, "January", 90.0, "Pass", "No", 1, 0, None, 20.0),
        # Sales: below on score, pass and critical rate; satisfaction on target
        (3, "Al", "T1", "S", "Sales", 2026, 2, "February", 70.0, "Fail", "Yes", 0, 1, 5.0, 30.0),
        (4, "Al", "T1", "S", "Sales", 2026, 2, "February", 88.0, "Pass", "No", 1, 0, 4.0, 31.0),
    ]
    got = {r.Process: r for r in breakdowns.team_process_matrix(spark.createDataFrame(rows, VALID_DDL)).collect()}
    b, s = got["Billing"], got["Sales"]
    assert (b.Evaluations, b.Avg_QA_Score, b.Pass_Rate, b.Avg_CSAT) == (2, 93.0, 100.0, None)
    assert (b.QA_On_Target, b.Pass_On_Target, b.CritErr_On_Target, b.CSAT_On_Target, b.Targets_Met) == (True, True, True, False, 3)
    assert (s.Avg_QA_Score, s.Pass_Rate, s.Critical_Error_Rate, s.Avg_CSAT, s.Avg_Resolution_Time) == (79.0, 50.0, 50.0, 4.5, 30.5)
    assert (s.QA_On_Target, s.Pass_On_Target, s.CritErr_On_Target, s.CSAT_On_Target, s.Targets_Met) == (False, False, False, True, 1)


def test_roster_coverage_counts(spark):
    enriched = spark.createDataFrame(
        [
            (1, dt.date(2026, 3, 1), "Ann", "T1", 7, "T1", True),
            (2, dt.date(2026, 3, 9), "Ann", "T2", 7, "T1", False),
            (3, dt.date(2026, 3, 9), "Bo", "T1", None, None, None),
            (4, dt.date(2026, 4, 2), "Bo", "T1", None, None, None),
        ],
        "Evaluation_ID bigint, Date date, Agent string, Team string, Agent_ID bigint, Roster_Team string, Team_Matches boolean",
    )
    got = {(r.Year, r.Month): r for r in breakdowns.roster_coverage(enriched).collect()}
    mar, apr = got[(2026, 3)], got[(2026, 4)]
    assert (mar.Evaluations, mar.Matched, mar.Match_Rate, mar.Team_Mismatches, mar.Mismatch_Rate) == (3, 2, 66.67, 1, 50.0)
    # no matched rows: the mismatch share has no denominator
    assert (apr.Evaluations, apr.Matched, apr.Match_Rate, apr.Team_Mismatches, apr.Mismatch_Rate) == (1, 0, 0.0, 0, None)
