"""Stored tables of a run leave nothing else behind."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from routewatch.session import SHUFFLE_CLEANUP, RunFolder


def _shuffle_files(spark) -> set:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = disk.getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_storing_a_table_leaves_no_shuffle_files(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    RunFolder(spark, "test").materialize(spark.range(10_000).groupBy(F.col("id") % 1_000).count(), "counts")
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    for _ in range(100):  # they are deleted in the background
        if not _shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
