"""Report-workbook tables and the BI star model, both built from the stored clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.operators import bi, cleaning, kpis, workbook
from scorewise.sources.store import dataset_path, materialize, output_counts, reload_clean_table, write_clean_table, write_dataset
from scorewise.sources.tables import read_evaluations_table


def build_workbook(spark: SparkSession, clean_path: str, out_root: str) -> DataFrame:
    """KPI cards, ranked teams, ranked agents and the labelled monthly trend.

    Fails with a clear error when the stored clean table is missing.
    """
    valid = reload_clean_table(spark, clean_path, valid_only=True)
    tables = {
        "kpi_cards": kpis.kpi_cards(valid),
        "team_ranked": workbook.team_ranked(valid),
        "agent_ranked_extremes": workbook.agent_ranked_extremes(valid),
        "monthly_trend_labels": workbook.monthly_trend_labels(valid),
    }
    written = []
    for name, df in tables.items():
        path = f"{out_root.rstrip('/')}/{name}"
        write_dataset(df, path)
        written.append((name, path))
    return output_counts(spark, written)


def refresh_bi_model(spark: SparkSession, clean_path: str, out_root: str) -> DataFrame:
    """Write the fact table ``qa_clean`` (all rows) and its calendar dimension."""
    clean = reload_clean_table(spark, clean_path, valid_only=False)
    root = out_root.rstrip("/")
    fact_path, cal_path = f"{root}/qa_clean", f"{root}/calendar_table"
    write_dataset(clean, fact_path)
    stored = reload_clean_table(spark, fact_path)
    write_dataset(bi.calendar_table(stored), cal_path)
    return output_counts(spark, [("qa_clean", fact_path), ("calendar_table", cal_path)])


def build_star_schema(spark: SparkSession, clean: DataFrame, out_root: str) -> DataFrame:
    """Write a fact table with agent, team, process, supervisor and calendar dimensions; returns the facts.

    A dimension's keys are given out while it is written, by many tasks at once, and the
    facts are joined with the stored keys.
    """
    facts, root = materialize(clean), out_root.rstrip("/")
    columns = facts.columns
    write_dataset(bi.calendar_table(facts), f"{root}/calendar_table")
    for name in ("Agent", "Team", "Process", "Supervisor"):
        path, key = f"{root}/dim_{name.lower()}", f"{name}_Key"
        write_dataset(facts.select(name).distinct().select(F.monotonically_increasing_id().alias(key), name), path)
        facts = facts.join(spark.read.parquet(path), name)
        columns = [key if c == name else c for c in columns]
    facts = facts.select(*columns)
    write_dataset(facts, f"{root}/fact_evaluations")
    return spark.read.schema(facts.schema).parquet(f"{root}/fact_evaluations")


def store_clean(spark: SparkSession, data_dir: str, name: str) -> str:
    path = dataset_path(spark, f"{name}/clean_evaluations")
    write_clean_table(cleaning.clean_evaluations(read_evaluations_table(spark, data_dir)), path)
    return path


def workbook_report_build(spark: SparkSession, data_dir: str) -> DataFrame:
    clean_path = store_clean(spark, data_dir, "workbook_report_build")
    return build_workbook(spark, clean_path, dataset_path(spark, "workbook_report_build"))


def bi_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    clean_path = store_clean(spark, data_dir, "bi_model_refresh/source")
    return refresh_bi_model(spark, clean_path, dataset_path(spark, "bi_model_refresh"))


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.clean_evaluations(read_evaluations_table(spark, data_dir))
    return build_star_schema(spark, clean, dataset_path(spark, "star_schema_build"))
