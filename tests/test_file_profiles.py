"""Profiles of single files add up to the profile of the whole table, in however many runs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from scorewise.operators import quality
from scorewise.plans import file_profiles
from scorewise.sources.tables import read_evaluations_table


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_runs_over_new_files_equal_one_over_all(spark, sf001, odd_dir, table):
    raw = read_evaluations_table(spark, sf001 if table == "sf0.001" else odd_dir, keep_load_columns=True)
    files = [r[0] for r in raw.groupBy("_source_file").agg(F.min("_row_order").alias("at")).orderBy("at").select("_source_file").collect()]
    once, steps = tempfile.mkdtemp(prefix="once-"), tempfile.mkdtemp(prefix="steps-")
    file_profiles.add_files(spark, raw, once)
    half = raw.where(F.col("_source_file").isin(files[:len(files) // 2]))
    file_profiles.add_files(spark, half, steps)
    early = file_profiles.file_quality(spark, steps).orderBy("File_Number").collect()
    file_profiles.add_files(spark, raw, steps)
    file_profiles.add_files(spark, raw, steps)  # nothing new
    found = file_profiles.file_quality(spark, steps).orderBy("File_Number").collect()
    assert found == file_profiles.file_quality(spark, once).orderBy("File_Number").collect()
    assert found[:len(early)] == early and [r._source_file for r in found] == files
    whole, repeats = quality.dq_score(raw).first(), quality.dq_duplicates(raw).first()
    assert found[-1].Running_Quality_Score == whole.Quality_Score and found[-1].Running_Records == raw.count()
    assert sum(r.Repeated_IDs for r in found) == repeats.Duplicate_Evaluation_IDs
    assert early[-1].Running_Quality_Score == quality.dq_score(half).first().Quality_Score
    one = found[len(found) // 2]
    alone = quality.dq_score(raw.where(F.col("_source_file") == one._source_file)).first()
    assert (one.Total_Issues, one.Quality_Score, one.Tier) == tuple(alone)
