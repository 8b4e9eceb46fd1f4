"""Assignment spans equal a plain walk through each agent's days."""

from __future__ import annotations

from collections import Counter, defaultdict

from scorewise import queries
from scorewise.operators import assignments


def _most(counts: Counter) -> str | None:
    return min(counts, key=lambda k: (-counts[k], k)) if counts else None


def _spans(rows) -> set[tuple]:
    by_agent, out = defaultdict(lambda: defaultdict(list)), set()
    for r in rows:
        if "Nan" not in (r.Agent, r.Team):
            by_agent[r.Agent][r.Date].append(r)
    for agent, days in by_agent.items():
        spans = []
        for day in sorted(days):
            team = _most(Counter(r.Team for r in days[day]))
            if not spans or spans[-1][1] != team:
                spans.append((day, team, []))
            spans[-1][2].extend(days[day])
        for k, (start, team, found) in enumerate(spans):
            leader = _most(Counter(r.Supervisor for r in found if r.Supervisor not in ("Unknown", "Nan")))
            out.add((agent, start, spans[k + 1][0] if k + 1 < len(spans) else None, team, leader, len(found)))
    return out


def test_spans_of_all_agents(spark, sf001):
    valid = queries.valid_evaluations(spark, sf001)
    found = [tuple(r) for r in assignments.agent_assignment_history(valid).collect()]
    assert len(found) == len(set(found)) and set(found) == _spans(valid.collect())


def test_made_up_days(spark):
    day = lambda d, team, leader, agent="A": (agent, f"2026-01-{d:02d}", team, leader)
    rows = [day(1, "X", "L"), day(1, "Y", "M"), day(2, "X", "Unknown"), day(5, "Y", "Nan"), day(5, "Y", "Unknown"), day(7, "X", "P"), day(7, "X", "O"), day(1, "Nan", "L", "B"), day(1, "Z", "L", "Nan")]
    valid = spark.createDataFrame(rows, "Agent string, Date string, Team string, Supervisor string").selectExpr("Agent", "cast(Date as date) Date", "Team", "Supervisor")
    found = {tuple(r) for r in assignments.agent_assignment_history(valid).collect()}
    assert found == _spans(valid.collect()) and len(found) == 3
