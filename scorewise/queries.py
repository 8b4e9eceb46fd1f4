"""Named reports, each a function of (spark, data_dir) returning a DataFrame.

``data_dir`` holds the input tables as ``qa_evaluations.parquet``,
``qa_agents.parquet`` and ``kpi_targets.parquet``. Every report reads the
whole tables. The result is computed when the caller acts on it; what several
parts of a report share, such as the deduplicated rows, is computed and stored
while the plan is built. Reports that write datasets put them under the session's
output root (see ``scorewise.sources.store``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewise.operators import (
    agent_models,
    approx,
    bi,
    assignments,
    breakdowns,
    change_feed,
    charts,
    cleaning,
    deliveries,
    drivers,
    insights,
    kpis,
    performance,
    quality,
    reviews,
    roster,
    sql_analyses,
    stats,
    trends,
    workbook,
)
from scorewise.sources import store
from scorewise.sources.tables import read_evaluations_table, read_kpi_targets, read_roster, table_path

REPORT_TIME = "1970-01-01T00:00:00"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_evaluations_table(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_evaluations(_raw(spark, data_dir))


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_evaluations(_clean(spark, data_dir))


def _stored_path(spark: SparkSession, name: str, data_dir: str) -> str:
    from scorewise.plans.incremental import source_key

    return store.dataset_path(spark, f"{name}/{source_key(spark, table_path(data_dir, 'qa_evaluations'))}")


def _store_and_reload(spark: SparkSession, name: str, data_dir: str, df: DataFrame) -> DataFrame:
    """Write a report as a dataset (replacing an earlier copy) and return the stored rows."""
    path = _stored_path(spark, name, data_dir)
    store.write_dataset(df, path)
    return spark.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- sources and cleaning

def read_raw_evaluations(spark, data_dir):
    return _raw(spark, data_dir)


def dedup_evaluations(spark, data_dir):
    return cleaning.dedup_evaluations(_raw(spark, data_dir))


def parse_evaluation_dates(spark, data_dir):
    return cleaning.parse_evaluation_dates(cleaning.dedup_evaluations(_raw(spark, data_dir)))


def impute_missing_values(spark, data_dir):
    return cleaning.impute_missing_values(cleaning.deduplicated(_raw(spark, data_dir)))


def validate_evaluations(spark, data_dir):
    return cleaning.validate_evaluations(impute_missing_values(spark, data_dir))


def normalize_labels(spark, data_dir):
    return cleaning.normalize_labels(validate_evaluations(spark, data_dir))


def derive_columns(spark, data_dir):
    return cleaning.derive_columns(normalize_labels(spark, data_dir))


def clean_evaluations(spark, data_dir):
    """Build the clean table, store it (all rows, replacing an earlier copy) and return it."""
    path = _stored_path(spark, "clean_evaluations", data_dir)
    store.write_clean_table(_clean(spark, data_dir), path)
    return store.reload_clean_table(spark, path)


def reload_clean_table(spark, data_dir, valid_only: bool = False):
    """Read back the clean table stored by ``clean_evaluations`` for this input."""
    path = _stored_path(spark, "clean_evaluations", data_dir)
    if not store.path_exists(spark, path):
        clean_evaluations(spark, data_dir)
    return store.reload_clean_table(spark, path, valid_only)


def clean_csv_export(spark, data_dir):
    """Export the clean table as CSV files with a header, replacing an earlier export, and read them back."""
    path = _stored_path(spark, "clean_csv_export", data_dir)
    store.write_clean_table(_clean(spark, data_dir), path, "csv")
    return store.reload_clean_table(spark, path, fmt="csv")


def valid_evaluations(spark, data_dir):
    return _valid(spark, data_dir)


def cleaning_audit(spark, data_dir):
    return cleaning.cleaning_audit(_raw(spark, data_dir))


def evaluation_quarantine(spark, data_dir):
    """Store the evaluations that fail validation, for data stewards, and return them."""
    raw = read_evaluations_table(spark, data_dir, keep_load_columns=True)
    return _store_and_reload(spark, "evaluation_quarantine", data_dir, deliveries.evaluation_quarantine(raw))


def evaluation_revisions(spark, data_dir):
    return deliveries.evaluation_revisions(_raw(spark, data_dir))


# ---------------------------------------------------------------- raw data quality

def dq_dimensions(spark, data_dir):
    return quality.dq_dimensions(_raw(spark, data_dir))


def dq_duplicates(spark, data_dir):
    return quality.dq_duplicates(_raw(spark, data_dir))


def dq_missing_values(spark, data_dir):
    return quality.dq_missing_values(_raw(spark, data_dir))


def dq_range_checks(spark, data_dir):
    return quality.dq_range_checks(_raw(spark, data_dir))


def dq_categories(spark, data_dir):
    return quality.dq_categories(_raw(spark, data_dir))


def dq_dates(spark, data_dir):
    return quality.dq_dates(_raw(spark, data_dir))


def dq_score(spark, data_dir):
    return quality.dq_score(_raw(spark, data_dir))


def dq_report(spark, data_dir, generated_at: str = REPORT_TIME):
    return _store_and_reload(spark, "dq_report", data_dir, quality.dq_report(_raw(spark, data_dir), generated_at))


# ---------------------------------------------------------------- KPIs and scorecards

def kpi_summary(spark, data_dir):
    return kpis.kpi_summary(_valid(spark, data_dir))


def kpi_table(spark, data_dir):
    return kpis.kpi_table(kpi_summary(spark, data_dir), read_kpi_targets(spark, data_dir))


def category_distribution(spark, data_dir):
    return kpis.category_distribution(_valid(spark, data_dir))


def team_performance(spark, data_dir):
    return performance.team_performance(_valid(spark, data_dir))


def process_performance(spark, data_dir):
    return performance.process_performance(_valid(spark, data_dir))


def agent_performance(spark, data_dir):
    return performance.agent_performance(_valid(spark, data_dir))


def top_agents(spark, data_dir, n: int = 10):
    return performance.top_agents(agent_performance(spark, data_dir), n)


def bottom_agents(spark, data_dir, n: int = 10):
    return performance.bottom_agents(agent_performance(spark, data_dir), n)


def agent_eligibility(spark, data_dir):
    return performance.agent_eligibility(agent_performance(spark, data_dir))


def riskiest_process(spark, data_dir):
    return performance.riskiest_process(process_performance(spark, data_dir))


def daily_trend(spark, data_dir):
    return trends.daily_trend(_valid(spark, data_dir))


def weekly_trend(spark, data_dir):
    return trends.weekly_trend(_valid(spark, data_dir))


def monthly_trend(spark, data_dir):
    return trends.monthly_trend(_valid(spark, data_dir))


def monthly_restatements(spark, data_dir):
    return trends.monthly_restatements(read_evaluations_table(spark, data_dir, keep_load_columns=True))


def coaching_plan(spark, data_dir):
    return reviews.coaching_plan(_valid(spark, data_dir))


def weekly_target_alerts(spark, data_dir):
    return reviews.weekly_target_alerts(_valid(spark, data_dir))


def process_adjusted_agents(spark, data_dir):
    return agent_models.process_adjusted_agents(_valid(spark, data_dir))


def agent_score_forecast(spark, data_dir, month=None):
    return agent_models.agent_score_forecast(_valid(spark, data_dir), month)


def correlation_matrix(spark, data_dir):
    return stats.correlation_matrix(_valid(spark, data_dir))


def correlation_analysis(spark, data_dir):
    return stats.correlation_analysis(_valid(spark, data_dir))


def first_last_month(spark, data_dir):
    return insights.first_last_month(monthly_trend(spark, data_dir))


def quality_risks(spark, data_dir):
    return insights.quality_risks(kpi_summary(spark, data_dir))


def executive_facts(spark, data_dir):
    """Headline facts; the valid rows feed seven summaries, so they are materialised once."""
    valid = store.materialize(_valid(spark, data_dir))
    return _store_and_reload(spark, "executive_facts", data_dir, insights.executive_facts_of(valid))


# ---------------------------------------------------------------- SQL analyses

def kpi_overview(spark, data_dir):
    return sql_analyses.kpi_overview(_valid(spark, data_dir))


def team_levels(spark, data_dir):
    return sql_analyses.team_levels(_valid(spark, data_dir))


def process_risk(spark, data_dir):
    return sql_analyses.process_risk(_valid(spark, data_dir))


def agent_ranking(spark, data_dir):
    return sql_analyses.agent_ranking(_valid(spark, data_dir))


def agent_extremes(spark, data_dir):
    return sql_analyses.agent_extremes(_valid(spark, data_dir))


def monthly_mom(spark, data_dir):
    return sql_analyses.monthly_mom(_valid(spark, data_dir))


def agents_consistently_below(spark, data_dir):
    return sql_analyses.agents_consistently_below(_valid(spark, data_dir))


def supervisor_report(spark, data_dir):
    return sql_analyses.supervisor_report(_valid(spark, data_dir))


def score_histogram(spark, data_dir):
    return sql_analyses.score_histogram(_valid(spark, data_dir))


def critical_deep_dive(spark, data_dir):
    return sql_analyses.critical_deep_dive(_valid(spark, data_dir))


def weekday_pattern(spark, data_dir):
    return sql_analyses.weekday_pattern(_valid(spark, data_dir))


def resolution_quartiles(spark, data_dir, k: int = 4):
    return sql_analyses.resolution_quartiles(_valid(spark, data_dir), k)


def csat_by_score_band(spark, data_dir):
    return sql_analyses.csat_by_score_band(_valid(spark, data_dir))


def cumulative_pass_rate(spark, data_dir):
    return sql_analyses.cumulative_pass_rate(_valid(spark, data_dir))


def agent_improvement(spark, data_dir):
    return sql_analyses.agent_improvement(_valid(spark, data_dir))


def dimension_cardinalities(spark, data_dir):
    return sql_analyses.dimension_cardinalities(_valid(spark, data_dir))


def team_status(spark, data_dir):
    return sql_analyses.team_status(_valid(spark, data_dir))


def agent_leaderboard(spark, data_dir, n: int = 20):
    return sql_analyses.agent_leaderboard(_valid(spark, data_dir), n)


def agent_biggest_movers(spark, data_dir, n: int = 20):
    return sql_analyses.agent_biggest_movers(agent_improvement(spark, data_dir), n)


# ---------------------------------------------------------------- workbook and charts

def kpi_cards(spark, data_dir):
    return kpis.kpi_cards(_valid(spark, data_dir))


def team_ranked(spark, data_dir):
    return workbook.team_ranked(_valid(spark, data_dir))


def agent_ranked_extremes(spark, data_dir):
    return workbook.agent_ranked_extremes(_valid(spark, data_dir))


def monthly_trend_labels(spark, data_dir):
    return workbook.monthly_trend_labels(_valid(spark, data_dir))


def monthly_vs_target(spark, data_dir):
    return charts.monthly_vs_target(monthly_trend(spark, data_dir))


def process_vs_target(spark, data_dir):
    return charts.process_vs_target(process_performance(spark, data_dir))


def scatter_sample(spark, data_dir, n: int = 2000, seed: int = 42):
    return charts.scatter_sample(_valid(spark, data_dir), n, seed)


def score_csat_regression(spark, data_dir):
    return charts.score_csat_regression(_valid(spark, data_dir))


def error_distribution(spark, data_dir):
    return charts.error_distribution(_valid(spark, data_dir))


# ---------------------------------------------------------------- BI model

def bi_measures_by_slice(spark, data_dir, by=("Team",), slicers: bi.Slicers = bi.NO_SLICERS):
    return bi.bi_measures_by_slice(_clean(spark, data_dir), by, slicers)


def measures_volume(spark, data_dir, by=("Team",), slicers: bi.Slicers = bi.NO_SLICERS):
    return bi.bi_measures(_clean(spark, data_dir), "volume", by, slicers)


def measures_score(spark, data_dir, by=("Team",), slicers: bi.Slicers = bi.NO_SLICERS):
    return bi.bi_measures(_clean(spark, data_dir), "score", by, slicers)


def measures_pass_fail(spark, data_dir, by=("Team",), slicers: bi.Slicers = bi.NO_SLICERS):
    return bi.bi_measures(_clean(spark, data_dir), "pass_fail", by, slicers)


def measures_critical(spark, data_dir, by=("Team",), slicers: bi.Slicers = bi.NO_SLICERS):
    return bi.bi_measures(_clean(spark, data_dir), "critical", by, slicers)


def measures_errors(spark, data_dir, by=("Team",), slicers: bi.Slicers = bi.NO_SLICERS):
    return bi.bi_measures(_clean(spark, data_dir), "errors", by, slicers)


def measures_csat(spark, data_dir, by=("Team",), slicers: bi.Slicers = bi.NO_SLICERS):
    return bi.bi_measures(_clean(spark, data_dir), "csat", by, slicers)


def measures_resolution(spark, data_dir, by=("Team",), slicers: bi.Slicers = bi.NO_SLICERS):
    return bi.bi_measures(_clean(spark, data_dir), "resolution", by, slicers)


def agents_below_target(spark, data_dir, by=(), slicers: bi.Slicers = bi.NO_SLICERS):
    return bi.agents_below_target(_clean(spark, data_dir), by, slicers)


def top_agent_ties(spark, data_dir, slicers: bi.Slicers = bi.NO_SLICERS):
    return bi.top_agent_ties(_clean(spark, data_dir), slicers)


def best_worst_agent(spark, data_dir, slicers: bi.Slicers = bi.NO_SLICERS):
    return bi.best_worst_agent(_clean(spark, data_dir), slicers)


def status_bands(spark, data_dir):
    return bi.status_bands(bi_measures_by_slice(spark, data_dir), read_kpi_targets(spark, data_dir))


def calendar_table(spark, data_dir):
    return bi.calendar_table(_clean(spark, data_dir))


def calendar_trend(spark, data_dir):
    clean = _clean(spark, data_dir)
    return bi.calendar_trend(clean, bi.calendar_table(clean))


def agent_matrix(spark, data_dir, slicers: bi.Slicers = bi.NO_SLICERS):
    return bi.agent_matrix(_clean(spark, data_dir), slicers)


def agent_matrix_top_bottom(spark, data_dir, n: int = 10, slicers: bi.Slicers = bi.NO_SLICERS):
    return bi.agent_matrix_top_bottom(_clean(spark, data_dir), n, slicers)


def agent_rank_within_group(spark, data_dir, by=("Process",), min_evaluations: int = 0, slicers: bi.Slicers = bi.NO_SLICERS):
    return bi.agent_dense_rank(_clean(spark, data_dir), min_evaluations, slicers, by)


def agent_dense_rank(spark, data_dir, min_evaluations: int = 0, slicers: bi.Slicers = bi.NO_SLICERS):
    return bi.agent_dense_rank(_clean(spark, data_dir), min_evaluations, slicers)


# ---------------------------------------------------------------- approximate and roster

def approx_csat_group_medians(spark, data_dir):
    return approx.approx_csat_group_medians(parse_evaluation_dates(spark, data_dir))


def approx_resolution_quantiles(spark, data_dir):
    return approx.approx_resolution_quantiles(_valid(spark, data_dir))


def approx_distinct_agents(spark, data_dir):
    return approx.approx_distinct_agents(_valid(spark, data_dir))


def roster_enriched_agents(spark, data_dir):
    return roster.roster_enriched_agents(_valid(spark, data_dir), read_roster(spark, data_dir))


def supervisor_trend(spark, data_dir):
    return breakdowns.supervisor_trend(_valid(spark, data_dir))


def team_process_matrix(spark, data_dir):
    return breakdowns.team_process_matrix(_valid(spark, data_dir))


def roster_coverage(spark, data_dir):
    return breakdowns.roster_coverage(roster_enriched_agents(spark, data_dir))


# ---------------------------------------------------------------- drivers and contradictions

def verdict_contradictions(spark, data_dir):
    return drivers.verdict_contradictions(_valid(spark, data_dir))


def score_change_drivers(spark, data_dir):
    return drivers.score_change_drivers(_valid(spark, data_dir))


def csat_drivers(spark, data_dir):
    return drivers.csat_drivers(_valid(spark, data_dir))


def agent_assignment_history(spark, data_dir):
    return assignments.agent_assignment_history(_valid(spark, data_dir))


def evaluation_change_feed(spark, data_dir, old: str = "2026-12-01 00:00:00", new: str = "2027-01-01 00:00:00"):
    """What changed in the clean table from the moment ``old`` to ``new``."""
    return change_feed.evaluation_change_feed(read_evaluations_table(spark, data_dir, keep_load_columns=True), old, new)
