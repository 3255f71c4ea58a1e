"""Engineered features: spike ratio, channel z-score, rolling stress rate, provider load.

Each feature is a property of a small group (a cell, a route, a provider window,
a channel). The group statistics are aggregated first and windows run on those
small tables; no window ever runs over the transactions themselves, which would
shuffle every row into a handful of tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewatch.functions.numeric import min_max_norm
from routewatch.operators.small import local_table

MAX_SMALL = 100_000


def route_baseline(spark: SparkSession, cells: DataFrame) -> DataFrame:
    """Per route: unweighted mean of its observed cells' volumes, and their number."""
    out = cells.groupBy("route_id").agg(
        F.avg(F.col("volume_in_window").cast("double")).alias("route_avg_volume"),
        F.count(F.lit(1)).alias("n_windows"),
    )
    return local_table(spark, out, MAX_SMALL, "route baseline")


def spike_ratio(spark: SparkSession, cells: DataFrame) -> DataFrame:
    """Per observed cell: volume over the route's usual (mean per-window) volume."""
    by_route = Window.partitionBy("route_id")
    out = cells.select(
        "route_id", "time_window", "volume_in_window",
        (F.col("volume_in_window") / F.avg(F.col("volume_in_window").cast("double")).over(by_route))
        .alias("volume_spike_ratio"),
    )
    return local_table(spark, out, MAX_SMALL, "spike ratio")


def rolling_failure_rate(spark: SparkSession, cell_stress: DataFrame, frame: int = 3) -> DataFrame:
    """Mean stressed flag over each cell and the previous observed cells of its route.

    Cells are ordered by window start within a route; gaps are skipped, and the
    first window does not look back past midnight.
    """
    w = (Window.partitionBy("route_id").orderBy("time_window")
         .rowsBetween(-(frame - 1), Window.currentRow))
    out = cell_stress.select(
        "route_id", "time_window", "window_stressed",
        F.avg(F.col("window_stressed").cast("double")).over(w).alias("rolling_failure_rate"),
    )
    return local_table(spark, out, MAX_SMALL, "rolling rate")


def provider_load(spark: SparkSession, tx: DataFrame) -> DataFrame:
    """Transactions per (provider, window) over all routes, with global min-max scaling."""
    loads = local_table(
        spark,
        tx.groupBy("provider_id", "time_window").agg(F.count(F.lit(1)).alias("provider_load")),
        MAX_SMALL, "provider load")
    everything = Window.partitionBy()
    out = loads.select(
        "provider_id", "time_window", "provider_load",
        min_max_norm(F.col("provider_load"), F.min("provider_load").over(everything),
                     F.max("provider_load").over(everything)).alias("provider_load_norm"),
    )
    return local_table(spark, out, MAX_SMALL, "provider load")


def channel_stats(spark: SparkSession, tx: DataFrame) -> DataFrame:
    """Per channel: count, mean and sample deviation of log_amount."""
    out = tx.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("log_amount").alias("mean_log"),
        F.stddev_samp("log_amount").alias("sd_log"),
    )
    return local_table(spark, out, MAX_SMALL, "channel stats")


def with_channel_zscore(tx: DataFrame, stats: DataFrame) -> DataFrame:
    """amount_channel_deviation = (log_amount - channel mean) / channel sample sd.

    Null for a one-row channel or a constant one.
    """
    s = F.broadcast(stats.select("type", "mean_log", "sd_log"))
    z = F.when(F.col("sd_log").isNull() | (F.col("sd_log") == 0), F.lit(None).cast("double")).otherwise(
        (F.col("log_amount") - F.col("mean_log")) / F.col("sd_log"))
    return tx.join(s, "type", "left").withColumn("amount_channel_deviation", z).drop("mean_log", "sd_log")
