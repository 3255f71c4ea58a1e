"""Profiling jobs over the clean transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewatch.config import DEFAULT
from routewatch.operators import profile as pf
from routewatch.operators import stress as st
from routewatch.plans.inputs import clean_transactions
from routewatch.session import RunFolder


def _clean(spark: SparkSession, data_dir: str, run: RunFolder | None = None) -> DataFrame:
    clean = clean_transactions(spark, data_dir, columns=()).select("txn_id", "step", "type", "amount")
    return run.materialize(clean, "clean") if run is not None else clean


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """80-bin equal-width histogram of amounts."""
    run = RunFolder(spark, "amount_histogram")
    return pf.histogram(spark, _clean(spark, data_dir, run), "amount", DEFAULT.histogram_bins)


def log_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """80-bin equal-width histogram of ln(1 + amount)."""
    run = RunFolder(spark, "log_amount_histogram")
    tx = st.with_time_features(_clean(spark, data_dir, run))
    return pf.histogram(spark, tx, "log_amount", DEFAULT.histogram_bins)


def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions per channel, most frequent first."""
    return pf.value_counts(_clean(spark, data_dir), "type")


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions per hour of day."""
    return pf.hourly_volume(st.with_time_features(_clean(spark, data_dir)))


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot statistics of amounts per channel."""
    run = RunFolder(spark, "amount_box_stats")
    return pf.box_stats(spark, _clean(spark, data_dir, run), "type", "amount")


def approx_amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based box-plot statistics of amounts per channel."""
    run = RunFolder(spark, "approx_amount_box_stats")
    return pf.approx_box_stats(spark, _clean(spark, data_dir, run), "type", "amount")


def profile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole profiling run; each profile is stored in the run folder.

    Returns one row per profile with its row count and location.
    """
    run = RunFolder(spark, "profile_payments")
    tx = st.with_time_features(_clean(spark, data_dir, run))
    profiles = {
        "amount_histogram": pf.histogram(spark, tx, "amount", DEFAULT.histogram_bins),
        "log_amount_histogram": pf.histogram(spark, tx, "log_amount", DEFAULT.histogram_bins),
        "channel_counts": pf.value_counts(tx, "type"),
        "hourly_volume": pf.hourly_volume(tx),
        "amount_box_stats": pf.box_stats(spark, tx, "type", "amount"),
    }
    rows = []
    for name, table in profiles.items():
        path = run.table(name)
        table.coalesce(1).write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "profile string, n_rows bigint, path string")
