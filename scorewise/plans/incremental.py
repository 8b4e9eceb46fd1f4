"""Incremental load of delivered export files into the stored clean table.

Files arrive in order of their smallest ``_row_order``, and a repeat always
lands after its first copy, so the first delivery of an ID is final once it
is stored. The store is therefore append-only for every row whose values do
not depend on other rows:

``firsts/run=N``       first deliveries of IDs new in run N (raw values)
``ids/``               index of the IDs in ``firsts``, see ``known_ids``
``hist/run=N``         CSAT value counts of those rows per raw (Agent, Process)
``clean_fixed/run=N``  clean rows of those firsts that carry their own CSAT
``clean_filled/v=N``   clean rows of all firsts with a missing CSAT, refilled
                       from the medians of all histograms after run N
``manifest/run=N``     the export files loaded by run N; written last

Only the missing-CSAT rows (a small share) are recomputed each run, because
their fill value is a median over everything delivered so far. A run is
committed when its manifest exists; readers take the committed runs only,
so they never see a half-merged table, and a run stopped midway is redone
from scratch on restart without loading any file twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise import schema
from scorewise.config import DEFAULTS, QualityConfig
from scorewise.operators import cleaning
from scorewise.sources.known_ids import add_ids, without_known_ids
from scorewise.sources.store import dataset_path
from scorewise.sources.tables import file_system, path_exists


def committed_runs(spark: SparkSession, store: str) -> list[int]:
    """Run numbers whose manifest was fully written (small metadata)."""
    base = f"{store}/manifest"
    if not path_exists(spark, base):
        return []
    fs, hpath = file_system(spark, base)
    runs = [f.getPath().getName() for f in fs.listStatus(hpath)]  # a stop can leave folders without files
    return sorted(int(r[4:]) for r in runs if r.startswith("run=") and path_exists(spark, f"{base}/{r}/_SUCCESS"))


def _union_runs(spark: SparkSession, store: str, part: str, runs: list[int], schema_=None) -> DataFrame | None:
    paths = [f"{store}/{part}/run={r}" for r in runs]
    if not paths:
        return None
    reader = spark.read.schema(schema_) if schema_ is not None else spark.read
    return reader.parquet(*paths)


FIRSTS_SCHEMA = "Evaluation_ID bigint, Date string, Agent string, Team string, Supervisor string, Process string, " \
    "Evaluation_Score double, Errors bigint, Critical_Error string, Customer_Satisfaction double, " \
    "Resolution_Time_Min double, Status string, _row_order bigint"
HIST_SCHEMA = "Agent string, Process string, Customer_Satisfaction double, _n bigint"


def source_key(spark: SparkSession, path: str) -> str:
    """A short stable name for an input path, so stores of different inputs never mix."""
    fs, hpath = file_system(spark, path)
    return hashlib.sha1(fs.makeQualified(hpath).toString().encode()).hexdigest()[:12]


def read_clean_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored clean table as of the last committed run."""
    runs = committed_runs(spark, store)
    if not runs:
        return spark.createDataFrame([], schema.CLEAN_EVALUATIONS)
    fixed = _union_runs(spark, store, "clean_fixed", runs, schema.CLEAN_EVALUATIONS)
    filled = spark.read.schema(schema.CLEAN_EVALUATIONS).parquet(f"{store}/clean_filled/v={runs[-1]}")
    return fixed.unionByName(filled).select(*schema.CLEAN_COLUMNS)


def _medians(hist: DataFrame, config: QualityConfig):
    """Group and global CSAT medians from histogram partials of several runs."""
    summed = hist.groupBy("Agent", "Process", "Customer_Satisfaction").agg(F.sum("_n").alias("_n"))
    return cleaning.medians_from_csat_histogram(summed, config)


def _finish(df: DataFrame, config: QualityConfig) -> DataFrame:
    """Parse dates, fill supervisors and finish cleaning rows whose CSAT is settled."""
    df = cleaning.parse_evaluation_dates(df).withColumn(
        "Supervisor", F.coalesce("Supervisor", F.lit(config.unknown_supervisor))
    )
    return cleaning.finish_clean(df, config).select(*schema.CLEAN_COLUMNS)


def pending_files(spark: SparkSession, raw: DataFrame, store: str) -> list[str]:
    """Export files that no committed run has loaded, in order of arrival.

    ``raw`` must carry ``_source_file`` (see ``read_raw_evaluations``).
    """
    files = raw.groupBy("_source_file").agg(F.min("_row_order").alias("_first"))
    if runs := committed_runs(spark, store):
        loaded = _union_runs(spark, store, "manifest", runs, "_source_file string")
        files = files.join(loaded, "_source_file", "left_anti")
    return [r._source_file for r in files.orderBy("_first", "_source_file").collect()]  # one name per file


def load_files(spark: SparkSession, raw: DataFrame, store: str, names: list[str], config: QualityConfig = DEFAULTS) -> None:
    """Load the rows of the export files ``names`` as one run."""
    runs = committed_runs(spark, store)
    run = (runs[-1] + 1) if runs else 0
    listed = F.broadcast(spark.createDataFrame([(n,) for n in names], "_source_file string"))  # one name per file
    new_rows = raw.join(listed, "_source_file", "left_semi").select(*cleaning.RAW_COLUMNS)
    firsts = without_known_ids(cleaning.dedup_evaluations(new_rows), new_rows, run, f"{store}/ids")
    firsts_path = f"{store}/firsts/run={run}"
    firsts.write.mode("overwrite").parquet(firsts_path)
    firsts = spark.read.schema(FIRSTS_SCHEMA).parquet(firsts_path)
    add_ids(firsts, run, f"{store}/ids")

    hist = firsts.where(F.col("Customer_Satisfaction").isNotNull()).groupBy(
        "Agent", "Process", "Customer_Satisfaction"
    ).agg(F.count(F.lit(1)).alias("_n"))
    hist.write.mode("overwrite").parquet(f"{store}/hist/run={run}")

    fixed = _finish(firsts.where(F.col("Customer_Satisfaction").isNotNull()), config)
    fixed.write.mode("overwrite").parquet(f"{store}/clean_fixed/run={run}")

    all_runs = runs + [run]
    group, overall = _medians(_union_runs(spark, store, "hist", all_runs, HIST_SCHEMA), config)
    missing = _union_runs(spark, store, "firsts", all_runs, FIRSTS_SCHEMA).where(F.col("Customer_Satisfaction").isNull())
    filled = _finish(cleaning.fill_csat(missing, group, overall).select(*cleaning.RAW_COLUMNS), config)
    filled.write.mode("overwrite").parquet(f"{store}/clean_filled/v={run}")

    manifest = spark.createDataFrame([(n,) for n in names], "_source_file string").coalesce(1)
    manifest.write.mode("overwrite").parquet(f"{store}/manifest/run={run}")


def incremental_load(
    spark: SparkSession, raw_path: str, store: str, files_per_run: int | None = None, max_runs: int | None = None
) -> DataFrame:
    """Load every file delivered by now that the store lacks; return the stored table.

    All new files make one run, or as many runs of ``files_per_run`` files as it takes, at most ``max_runs``.
    """
    raw = read_evaluations_table_at(spark, raw_path)
    names = pending_files(spark, raw, store)
    size = files_per_run or max(1, len(names))
    for at in list(range(0, len(names), size))[:max_runs]:
        load_files(spark, raw, store, names[at:at + size])
    return read_clean_store(spark, store)


def read_evaluations_table_at(spark: SparkSession, path: str) -> DataFrame:
    from scorewise.sources.tables import read_raw_evaluations

    return read_raw_evaluations(spark, path, keep_load_columns=True)


def incremental_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new export files of ``data_dir`` into the shared store."""
    from scorewise.sources.tables import table_path

    source = table_path(data_dir, "qa_evaluations")
    store = dataset_path(spark, f"incremental_export_load/{source_key(spark, source)}")
    return incremental_load(spark, source, store)
