"""Intermediate tables leave nothing else behind on disk."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from scorewise.sources.scratch import Scratch, released_shuffles


def _shuffle_files(spark) -> set[str]:
    found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for k in range(found.size()) if (name := found.apply(k).getName()).startswith("shuffle_")}


def test_shuffle_files_go_with_the_write(spark):
    before = _shuffle_files(spark)
    with Scratch(spark) as scratch:
        saved = scratch.save(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count(), "groups")
        until = time.monotonic() + 20
        while _shuffle_files(spark) - before and time.monotonic() < until:
            time.sleep(0.2)
        assert not _shuffle_files(spark) - before
        assert saved.count() == 100


def test_the_session_keeps_its_setting(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with released_shuffles(spark):
        assert spark.conf.get(name) == "true"
    assert spark.conf.get(name, None) in (None, "false")
