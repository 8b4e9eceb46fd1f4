"""Quality of every export file as it arrives, alone and together with all earlier ones.

``manifest/run=N``  one profile per file that run N added; written last
``seen/run=N``      evaluation IDs and digests of the rows that no earlier file holds, in buckets by ID

A profile's counts add up over files. Only repeated rows and IDs depend on what came before:
for these, a new file is compared with the buckets its IDs fall into. Evaluations of
earlier files are never read again, and their profiles never change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewise.config import BUSINESS_COLUMNS, DEFAULTS, QualityConfig
from scorewise.functions.dates import parse_iso_date
from scorewise.functions.numeric import band, round_even
from scorewise.operators.quality import RANGE_CHECKS
from scorewise.plans.incremental import committed_runs, source_key
from scorewise.sources.scratch import Scratch
from scorewise.sources.store import dataset_path
from scorewise.sources.tables import read_evaluations_table, table_path

BUCKETS = 64
PROFILE = "_source_file string, first bigint, Records bigint, issues bigint, own_rows bigint, new_rows bigint, new_ids bigint"
SEEN = "Evaluation_ID bigint, digest binary, bucket int"


def row_issues(config: QualityConfig = DEFAULTS) -> Column:
    """Missing and invalid values of one raw row, as the quality score counts them."""
    checks = [F.col(c).isNull() for c in BUSINESS_COLUMNS] + [bad(F.col(c)) for c, bad in RANGE_CHECKS] + [parse_iso_date("Date").isNull()]
    checks += [~F.coalesce(F.col(c).isin(*allowed), F.lit(False)) for c, allowed in (("Critical_Error", config.allowed_critical), ("Status", config.allowed_status))]
    return sum((F.coalesce(c, F.lit(False)).cast("int") for c in checks), F.lit(0))


def add_files(spark: SparkSession, raw: DataFrame, store: str, config: QualityConfig = DEFAULTS) -> None:
    """Profile the files of ``raw`` (with ``_source_file``) that ``store`` does not know yet."""
    runs = committed_runs(spark, store)
    if runs:
        known = spark.read.schema(PROFILE).parquet(*(f"{store}/manifest/run={r}" for r in runs)).select("_source_file")
        raw = raw.join(F.broadcast(known), "_source_file", "left_anti")  # one name per file
    digest = F.unhex(F.substring(F.sha2(F.to_json(F.struct(*BUSINESS_COLUMNS)), 256), 1, 32))
    rows = raw.select("_source_file", "_row_order", "Evaluation_ID", digest.alias("digest"), row_issues(config).alias("issues"))
    with Scratch(spark) as scratch:
        # Copies within a file collapse before anything else.
        rows = rows.groupBy("_source_file", "Evaluation_ID", "digest").agg(F.min("_row_order").alias("at"), F.count(F.lit(1)).alias("n"), F.sum("issues").alias("issues"))
        rows = scratch.save(rows.withColumn("bucket", F.pmod(F.xxhash64("Evaluation_ID"), F.lit(BUCKETS)).cast("int")), "rows")
        files = rows.groupBy("_source_file").agg(F.min("at").alias("first"), F.sum("n").alias("Records"), F.sum("issues").alias("issues"), F.count(F.lit(1)).alias("own_rows"))
        files = scratch.save(files, "files")
        if files.isEmpty():
            return
        placed = rows.join(F.broadcast(files.select("_source_file", "first")), "_source_file")
        new_rows = placed.groupBy("Evaluation_ID", "digest", "bucket").agg(F.min(F.struct("first", "_source_file")).alias("f"))
        new_ids = placed.groupBy("Evaluation_ID", "bucket").agg(F.min(F.struct("first", "_source_file")).alias("f"))
        if runs:
            buckets = [r.bucket for r in rows.select("bucket").distinct().collect()]  # at most BUCKETS
            seen = spark.read.schema(SEEN).option("basePath", f"{store}/seen").parquet(*(f"{store}/seen/run={r}" for r in runs)).where(F.col("bucket").isin(*buckets))
            old_rows, old_ids = seen.select(F.col("Evaluation_ID").alias("id"), F.col("digest").alias("d")), seen.select(F.col("Evaluation_ID").alias("id")).distinct()
            new_rows = new_rows.join(old_rows, (F.col("digest") == F.col("d")) & F.col("Evaluation_ID").eqNullSafe(F.col("id")), "left_anti")
            new_ids = new_ids.join(old_ids, F.col("Evaluation_ID").eqNullSafe(F.col("id")), "left_anti")
        new_rows = scratch.save(new_rows, "new_rows")
        run = runs[-1] + 1 if runs else 0
        new_rows.select("Evaluation_ID", "digest", "bucket").repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{store}/seen/run={run}")
        counts = [df.groupBy(F.col("f._source_file").alias("_source_file")).agg(F.count(F.lit(1)).alias(name)) for df, name in ((new_rows, "new_rows"), (new_ids, "new_ids"))]
        profile = files.join(counts[0], "_source_file", "left").join(counts[1], "_source_file", "left").fillna(0, ["new_rows", "new_ids"])
        profile.select(*(c.split()[0] for c in PROFILE.split(", "))).coalesce(1).write.mode("overwrite").parquet(f"{store}/manifest/run={run}")


def file_quality(spark: SparkSession, store: str, config: QualityConfig = DEFAULTS) -> DataFrame:
    """One row per profiled file, in order of arrival, with the running score of all files so far."""
    runs = committed_runs(spark, store)
    files = spark.read.schema(PROFILE).parquet(*(f"{store}/manifest/run={r}" for r in runs)) if runs else spark.createDataFrame([], PROFILE)
    so_far = Window.orderBy("first", "_source_file").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per file

    def score(issues: Column, records: Column) -> Column:
        return round_even(F.greatest(F.lit(0.0), F.lit(1.0) - issues.cast("double") / records) * 100.0)

    own = F.col("issues") + F.col("Records") - F.col("own_rows")
    records = F.sum("Records").over(so_far)
    quality = score(own, F.col("Records"))
    return files.select(
        "_source_file", F.row_number().over(Window.orderBy("first", "_source_file")).cast("int").alias("File_Number"), "Records", own.alias("Total_Issues"),
        quality.alias("Quality_Score"), band(quality, config.quality_tiers, config.quality_floor_tier).alias("Tier"),
        (F.col("Records") - F.col("new_ids")).alias("Repeated_IDs"), records.alias("Running_Records"),
        score(F.sum("issues").over(so_far) + records - F.sum("new_rows").over(so_far), records).alias("Running_Quality_Score"))


def export_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the export files of ``data_dir`` that are new, and list all."""
    store = dataset_path(spark, f"export_file_quality/{source_key(spark, table_path(data_dir, 'qa_evaluations'))}")
    add_files(spark, read_evaluations_table(spark, data_dir, keep_load_columns=True), store)
    return file_quality(spark, store)
