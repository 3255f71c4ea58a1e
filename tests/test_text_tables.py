"""Text tables and streams keep every row and every character."""

from __future__ import annotations

import os
import shutil

import numpy as np
from pyspark.sql import functions as F

from routewatch.operators.profile import approx_box_stats
from routewatch.plans import streams
from routewatch.plans.feature_table import build_feature_table, feature_table
from routewatch.sources.tables import read_csv, write_csv


def test_text_survives_writing_and_reading(spark, tmp_path):
    # names made up for the test
    rows = [(1, "  padded "), (2, ""), (3, None), (4, 'two\nlines, "quoted"\r'), (5, "50% \\ %0A"), (6, "\\"), (7, '"')]
    df = spark.createDataFrame(rows, "id long, name string")
    write_csv(df, str(tmp_path / "t"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "t"), df.schema).collect())) == rows


def test_the_feature_job_stores_its_text_compressed(spark, sf0001):
    stored = build_feature_table(spark, sf0001)
    assert stored.count() == feature_table(spark, sf0001).count()
    assert stored.inputFiles() and all(name.endswith(".csv.gz") for name in stored.inputFiles())


def test_alerts_stream_from_a_file_and_from_a_folder_of_parts(spark, sf0001, tmp_path):
    table = "forecast_snapshots.parquet"
    os.makedirs(tmp_path / "file")
    shutil.copy(os.path.join(sf0001, table), tmp_path / "file" / table)
    spark.read.parquet(os.path.join(sf0001, table)).repartition(3).write.parquet(str(tmp_path / "parts" / table))
    one, many = (sorted(map(str, streams.stream_alert_feed(spark, str(tmp_path / kind)).collect())) for kind in ("file", "parts"))
    assert one and one == many


def test_sketched_quartiles_stay_near_their_ranks(spark):
    sizes = [1, 2, 3, 4, 5, 7, 50, 300, 2221, 10_000]
    df = spark.createDataFrame([(n,) for n in sizes], "g long").select("g", F.explode(F.sequence(F.lit(0), F.col("g") - 1)).alias("v"))
    df = df.withColumn("v", F.col("v").cast("double"))
    for r in approx_box_stats(spark, df, "g", "v").collect():
        ranks = np.array([0.25, 0.5, 0.75]) * (r.g - 1)
        assert (abs(np.array([r.q1, r.median, r.q3]) - ranks) <= max(0.001 * r.g, 0.5)).all(), r
