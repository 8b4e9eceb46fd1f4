"""Reports agree with their SQL statements; every report runs with its columns."""

from __future__ import annotations

import pytest

from scorewise import queries
from scorewise.operators import bi, breakdowns, charts, cleaning, insights, kpis, performance, quality, sql_analyses, trends, workbook

from oracle import assert_same

WITH_SQL = {
    "kpi_summary": kpis.KPI_SUMMARY_SQL,
    "category_distribution": kpis.CATEGORY_DISTRIBUTION_SQL,
    "daily_trend": trends.DAILY_TREND_SQL,
    "weekly_trend": trends.WEEKLY_TREND_SQL,
    "monthly_trend": trends.MONTHLY_TREND_SQL,
    "kpi_overview": sql_analyses.KPI_OVERVIEW_SQL,
    "team_levels": sql_analyses.TEAM_LEVELS_SQL,
    "process_risk": sql_analyses.PROCESS_RISK_SQL,
    "agent_ranking": sql_analyses.AGENT_RANKING_SQL,
    "agent_leaderboard": sql_analyses.AGENT_LEADERBOARD_SQL,
    "agent_extremes": sql_analyses.AGENT_EXTREMES_SQL,
    "monthly_mom": sql_analyses.MONTHLY_MOM_SQL,
    "agents_consistently_below": sql_analyses.AGENTS_CONSISTENTLY_BELOW_SQL,
    "supervisor_report": sql_analyses.SUPERVISOR_REPORT_SQL,
    "score_histogram": sql_analyses.SCORE_HISTOGRAM_SQL,
    "critical_deep_dive": sql_analyses.CRITICAL_DEEP_DIVE_SQL,
    "weekday_pattern": sql_analyses.WEEKDAY_PATTERN_SQL,
    "resolution_quartiles": sql_analyses.RESOLUTION_QUARTILES_SQL,
    "csat_by_score_band": sql_analyses.CSAT_BY_SCORE_BAND_SQL,
    "cumulative_pass_rate": sql_analyses.CUMULATIVE_PASS_RATE_SQL,
    "agent_improvement": sql_analyses.AGENT_IMPROVEMENT_SQL,
    "agent_biggest_movers": sql_analyses.AGENT_BIGGEST_MOVERS_SQL,
    "dimension_cardinalities": sql_analyses.DIMENSION_CARDINALITIES_SQL,
    "team_status": sql_analyses.TEAM_STATUS_SQL,
    "clean_evaluations": cleaning.CLEAN_EVALUATIONS_SQL,
    "valid_evaluations": cleaning.VALID_EVALUATIONS_SQL,
    "dq_missing_values": quality.DQ_MISSING_VALUES_SQL,
    "read_raw_evaluations": cleaning.READ_RAW_EVALUATIONS_SQL,
    "dedup_evaluations": cleaning.DEDUP_EVALUATIONS_SQL,
    "parse_evaluation_dates": cleaning.PARSE_EVALUATION_DATES_SQL,
    "impute_missing_values": cleaning.IMPUTE_MISSING_VALUES_SQL,
    "validate_evaluations": cleaning.VALIDATE_EVALUATIONS_SQL,
    "normalize_labels": cleaning.NORMALIZE_LABELS_SQL,
    "derive_columns": cleaning.DERIVE_COLUMNS_SQL,
    "cleaning_audit": cleaning.CLEANING_AUDIT_SQL,
    "team_performance": performance.TEAM_PERFORMANCE_SQL,
    "process_performance": performance.PROCESS_PERFORMANCE_SQL,
    "agent_performance": performance.AGENT_PERFORMANCE_SQL,
    "top_agents": performance.TOP_AGENTS_SQL,
    "bottom_agents": performance.BOTTOM_AGENTS_SQL,
    "agent_eligibility": performance.AGENT_ELIGIBILITY_SQL,
    "riskiest_process": performance.RISKIEST_PROCESS_SQL,
    "kpi_table": kpis.KPI_TABLE_SQL,
    "kpi_cards": kpis.KPI_CARDS_SQL,
    "team_ranked": workbook.TEAM_RANKED_SQL,
    "agent_ranked_extremes": workbook.AGENT_RANKED_EXTREMES_SQL,
    "monthly_trend_labels": workbook.MONTHLY_TREND_LABELS_SQL,
    "monthly_vs_target": charts.MONTHLY_VS_TARGET_SQL,
    "process_vs_target": charts.PROCESS_VS_TARGET_SQL,
    "error_distribution": charts.ERROR_DISTRIBUTION_SQL,
    "first_last_month": insights.FIRST_LAST_MONTH_SQL,
    "quality_risks": insights.QUALITY_RISKS_SQL,
    "bi_measures_by_slice": bi.BI_MEASURES_BY_SLICE_SQL,
    "measures_volume": bi.MEASURES_VOLUME_SQL,
    "measures_score": bi.MEASURES_SCORE_SQL,
    "measures_pass_fail": bi.MEASURES_PASS_FAIL_SQL,
    "measures_critical": bi.MEASURES_CRITICAL_SQL,
    "measures_errors": bi.MEASURES_ERRORS_SQL,
    "measures_csat": bi.MEASURES_CSAT_SQL,
    "measures_resolution": bi.MEASURES_RESOLUTION_SQL,
    "status_bands": bi.STATUS_BANDS_SQL,
    "agents_below_target": bi.AGENTS_BELOW_TARGET_SQL,
    "top_agent_ties": bi.TOP_AGENT_TIES_SQL,
    "best_worst_agent": bi.BEST_WORST_AGENT_SQL,
    "agent_dense_rank": bi.AGENT_DENSE_RANK_SQL,
    "agent_matrix": bi.AGENT_MATRIX_SQL,
    "calendar_table": bi.CALENDAR_TABLE_SQL,
    "calendar_trend": bi.CALENDAR_TREND_SQL,
    "roster_enriched_agents": bi.ROSTER_ENRICHED_AGENTS_SQL,
    "supervisor_trend": breakdowns.SUPERVISOR_TREND_SQL,
    "team_process_matrix": breakdowns.TEAM_PROCESS_MATRIX_SQL,
    "roster_coverage": breakdowns.roster_coverage_sql(bi.ROSTER_ENRICHED_AGENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_report_matches_sql(spark, sf01, name):
    assert_same(getattr(queries, name)(spark, sf01), WITH_SQL[name], sf01)


@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(queries, name)(spark, odd_dir), WITH_SQL[name], odd_dir)
