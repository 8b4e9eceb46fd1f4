"""End-to-end batch report: profile, clean, store, then report from the store.

The clean table is written once and every report reads it back from
storage. That cuts the lineage (a lost executor re-reads Parquet instead of
redoing dedup and imputation) and lets the ten outputs share one cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewise.operators import cleaning, insights, kpis, performance, quality, stats, trends
from scorewise.sources.store import dataset_path, materialize, output_counts, reload_clean_table, write_clean_table, write_dataset
from scorewise.sources.tables import read_evaluations_table, read_kpi_targets


def report_tables(valid: DataFrame, summary: DataFrame, targets: DataFrame) -> dict[str, DataFrame]:
    """The seven analysis tables of one valid subset, whose KPIs are ``summary``."""
    return {
        "kpi_table": kpis.kpi_table(summary, targets),
        "category_distribution": kpis.category_distribution(valid),
        "team_performance": performance.team_performance(valid),
        "process_performance": performance.process_performance(valid),
        "agent_performance": performance.agent_performance(valid),
        "monthly_trend": trends.monthly_trend(valid),
        "correlation_analysis": stats.correlation_analysis(valid),
    }


def run_quality_report(
    spark: SparkSession, data_dir: str, out_root: str, generated_at: str
) -> DataFrame:
    """Write the quality report, the clean table and the report tables under ``out_root``.

    A rerun replaces every output. Fails with a clear error when the raw
    table is missing; dirty values or an empty valid subset never fail it.
    """
    raw = read_evaluations_table(spark, data_dir)
    targets = read_kpi_targets(spark, data_dir)
    root = out_root.rstrip("/")
    written: list[tuple[str, str]] = []

    path = f"{root}/dq_report"
    write_dataset(quality.dq_report(raw, generated_at), path)
    written.append(("dq_report", path))

    clean_path = f"{root}/clean_evaluations"
    write_clean_table(cleaning.clean_evaluations(raw), clean_path)
    written.append(("clean_evaluations", clean_path))

    valid = reload_clean_table(spark, clean_path, valid_only=True)
    summary = materialize(kpis.kpi_summary(valid))
    stored = {}
    for name, df in report_tables(valid, summary, targets).items():
        path = f"{root}/{name}"
        write_dataset(df, path)
        stored[name] = spark.read.schema(df.schema).parquet(path)
        written.append((name, path))

    # The facts come from the stored tables, so the evaluations aren't read again for them.
    path = f"{root}/executive_facts"
    write_dataset(insights.facts_of_tables(summary, stored), path)
    written.append(("executive_facts", path))
    return output_counts(spark, written)


def quality_report_run(spark: SparkSession, data_dir: str, generated_at: str = "1970-01-01T00:00:00") -> DataFrame:
    return run_quality_report(spark, data_dir, dataset_path(spark, "quality_report_run"), generated_at)

