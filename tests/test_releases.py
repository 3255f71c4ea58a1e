"""Results that last between runs: daily forecasts, released models and their scores."""

from __future__ import annotations

import dataclasses
import random
import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from routewatch.config import DEFAULT
from routewatch.operators import daily
from routewatch.operators import stress as st
from routewatch.plans.inputs import config_tables, routed
from routewatch.sources.releases import Releases
from routewatch.sources.tables import read_table


def _copy_until(spark, source, target, day):
    """The data folder as it was at the end of a day."""
    shutil.copytree(source, target, ignore=lambda _, names: [n for n in names if n == "payments.parquet"])
    spark.read.parquet(f"{source}/payments.parquet").where(F.to_date("ingested_at") <= day).write.parquet(f"{target}/payments.parquet")


def test_unfinished_releases_are_not_seen(spark, tmp_path):
    kept = Releases(spark, str(tmp_path))
    assert kept.latest() is None
    first, stopped = kept.new(), kept.new()
    spark.range(3).write.parquet(stopped)
    assert kept.all() == []
    kept.release(first)
    second = kept.new()
    kept.release(second)
    assert kept.all() == [first, second] and kept.latest() == second


def test_draws_are_made_once_however_many_days_a_payment_counts(spark, sf0001):
    raw, cfg = read_table(spark, sf0001, "payments"), config_tables(spark, sf0001)
    versions = daily.with_draws(spark, routed(spark, daily.valid_versions(raw), cfg), cfg.label_noise).cache()
    banded = st.with_timeouts(versions.withColumn("band", F.lit("High")).withColumn("stress_score", F.lit(0.5)))
    banded = st.with_label(banded, st.label_intervals(spark, cfg.label_noise))
    again = st.with_timeouts(banded.withColumnRenamed("timeout_rate", "before"), z=F.col("timeout_draw"))
    assert versions.count() and not again.where("timeout_rate != before or not (failure_risk <=> label_High)").count()
    days = [date(2024, 1, 5), date(2024, 1, 9)]
    counts = {r[0]: r[1] for r in daily.on_days(versions, days).groupBy(daily.DAY).count().collect()}
    assert counts == {d: versions.where((F.col("since") <= d) & (F.col("until").isNull() | (F.col("until") > d))).count() for d in days}


@pytest.fixture(scope="module")
def small_models():
    """Fewer and smaller trees, so that both models fit quickly."""
    params = dataclasses.replace(DEFAULT.models, forest_trees=10, forest_depth=6, boost_rounds=4, boost_depth=4)
    return dataclasses.replace(DEFAULT, models=params)
