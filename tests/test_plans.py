"""Physical plans: no Python row functions, no nested-loop or cartesian joins,
and filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from scorewise import queries
from scorewise.sources.tables import read_evaluations_table

BATCH_REPORTS = [
    "dedup_evaluations", "cleaning_audit", "dq_score", "dq_missing_values", "kpi_summary", "kpi_table",
    "team_performance", "process_performance", "agent_performance", "top_agents", "monthly_trend",
    "correlation_matrix", "correlation_analysis", "executive_facts", "agent_ranking", "agent_extremes",
    "monthly_mom", "agents_consistently_below", "supervisor_report", "score_histogram", "resolution_quartiles",
    "cumulative_pass_rate", "agent_improvement", "dimension_cardinalities", "kpi_cards", "agent_ranked_extremes",
    "monthly_trend_labels", "scatter_sample", "score_csat_regression", "bi_measures_by_slice", "status_bands",
    "calendar_trend", "agent_matrix", "agent_dense_rank", "top_agent_ties", "best_worst_agent",
    "approx_resolution_quantiles", "approx_distinct_agents", "roster_enriched_agents", "supervisor_trend",
    "team_process_matrix", "roster_coverage",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_plan_stays_in_the_jvm_without_pair_joins(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plan contains {node}"


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    raw = read_evaluations_table(spark, sf001)
    # Score and label cells are rewritten (NaN and missing-value tokens become
    # null), so only filters on untouched columns can reach the raw scan.
    plan = _plan(raw.where("_row_order > 5").select("Agent", "Evaluation_Score"))
    assert "PushedFilters: [IsNotNull(_row_order), GreaterThan(_row_order,5)]" in plan
    assert "ReadSchema: struct<Agent:string,Evaluation_Score:double,_row_order:bigint>" in plan


def test_valid_rows_filter_reaches_stored_table(spark, sf001, tmp_path):
    from scorewise.sources.store import reload_clean_table, write_clean_table

    path = str(tmp_path / "clean")
    write_clean_table(queries.clean_evaluations(spark, sf001), path)
    plan = _plan(reload_clean_table(spark, path, valid_only=True).select("Team"))
    assert "PushedFilters: [IsNotNull(data_valid), EqualTo(data_valid,true)]" in plan
    assert "ReadSchema: struct<Team:string,data_valid:boolean>" in plan
