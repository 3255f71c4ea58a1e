"""The 25-column feature table built from the enriched table.

Group statistics come from three small aggregations of the enriched table (per
cell and stress value, per provider window, per channel); the rest is a single
projection of every transaction joined to broadcast copies of those tables.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewatch.config import DEFAULT, ENGINEERED_FEATURES, RiskConfig
from routewatch.functions.numeric import round9
from routewatch.operators import features as ft
from routewatch.operators.small import collect_bounded, local_table
from routewatch.operators.stress import MAX_GROUPS, quantile_from_counts
from routewatch.sources import schemas


def cell_stress_from_enriched(spark: SparkSession, enriched: DataFrame,
                              config: RiskConfig = DEFAULT) -> tuple[DataFrame, float]:
    """Per cell: volume, n, nine-decimal mean stress and stressed flag; and the High threshold."""
    groups = local_table(
        spark,
        enriched.groupBy("route_id", "time_window", "stress_score").agg(F.count(F.lit(1)).alias("n")),
        MAX_GROUPS, "cell stress values")
    freq = collect_bounded(
        groups.where(F.col("stress_score").isNotNull()).groupBy("stress_score")
        .agg(F.sum("n").alias("n")).orderBy("stress_score"), MAX_GROUPS, "stress values")
    high = quantile_from_counts([(r["stress_score"], int(r["n"])) for r in freq],
                                config.stress.high_quantile)
    high = None if high is None else math.floor(high * 1e9 + 0.5) / 1e9
    cells = groups.groupBy("route_id", "time_window").agg(
        F.sum("n").cast("long").alias("volume_in_window"),
        round9(F.sum(F.col("stress_score") * F.col("n")) / F.sum("n")).alias("window_avg_stress"),
    ).withColumn(
        "window_stressed",
        F.when(F.col("window_avg_stress").isNull() | F.lit(high is None), F.lit(None).cast("int"))
        .otherwise((F.col("window_avg_stress") >= F.lit(high)).cast("int")),
    )
    return local_table(spark, cells, MAX_GROUPS, "cells"), high


def build_feature_table(spark: SparkSession, enriched: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """txn_id plus the 25 feature-table columns, one row per enriched transaction."""
    cells, _ = cell_stress_from_enriched(spark, enriched, config)
    spikes = ft.spike_ratio(spark, cells).select("route_id", "time_window", "volume_spike_ratio")
    rolling = ft.rolling_failure_rate(spark, cells).select("route_id", "time_window", "rolling_failure_rate")
    cell_features = local_table(spark, spikes.join(rolling, ["route_id", "time_window"]),
                                ft.MAX_SMALL, "cell features")
    providers = ft.provider_load(spark, enriched)
    channels = ft.channel_stats(spark, enriched)
    t = config.time
    out = (
        enriched
        .withColumn("is_peak_hour", F.col("hour_of_day").between(t.peak_start, t.peak_end).cast("int"))
        .join(F.broadcast(cell_features), ["route_id", "time_window"], "left")
        .join(F.broadcast(providers), ["provider_id", "time_window"], "left")
    )
    out = ft.with_channel_zscore(out, channels)
    return out.select(*schemas.names(schemas.FEATURES))


def feature_correlations(features: DataFrame, target: str = "stress_score",
                         names: tuple = ENGINEERED_FEATURES) -> DataFrame:
    """Pearson r of each feature with the target over rows where both are present.

    One pass computes all of them. r is null for fewer than two pairs or a constant side.
    """
    aggs = []
    for i, name in enumerate(names):
        both = F.col(name).isNotNull() & F.col(target).isNotNull()
        x = F.when(both, F.col(name).cast("double"))
        y = F.when(both, F.col(target).cast("double"))
        aggs += [
            F.corr(x, y).alias(f"r{i}"),
            F.count_if(both).alias(f"n{i}"),
            F.stddev_pop(x).alias(f"sx{i}"),
            F.stddev_pop(y).alias(f"sy{i}"),
        ]
    wide = features.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("feature"),
            F.when((F.col(f"n{i}") < 2) | (F.col(f"sx{i}") == 0) | (F.col(f"sy{i}") == 0),
                   F.lit(None).cast("double")).otherwise(F.col(f"r{i}")).alias("r"),
            F.col(f"n{i}").cast("long").alias("n_pairs"),
        )
        for i, name in enumerate(names)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("x")).select("x.*")


def null_counts(df: DataFrame, columns: tuple) -> DataFrame:
    """Missing values per column, with the table's row count; one pass."""
    wide = df.agg(F.count(F.lit(1)).alias("n_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("long").alias("n_null"),
                     F.col("n_rows").cast("long").alias("n_rows")) for i, c in enumerate(columns)]
    return wide.select(F.explode(F.array(*rows)).alias("x")).select("x.*")


def route_scorecard(spark: SparkSession, enriched: DataFrame, routes: DataFrame,
                    config: RiskConfig = DEFAULT) -> DataFrame:
    """One line per route: traffic, label mix, mean stress and timeout, fragility, worst window."""
    from pyspark.sql import Window
    cells, _ = cell_stress_from_enriched(spark, enriched, config)
    worst = Window.partitionBy("route_id").orderBy(F.col("window_avg_stress").desc(), "time_window")
    per_route_cells = cells.withColumn("_r", F.row_number().over(worst)).groupBy("route_id").agg(
        F.min(F.when(F.col("_r") == 1, F.col("time_window"))).alias("worst_window"),
        F.count_if(F.col("window_stressed") == 1).cast("long").alias("stressed_windows"),
    )
    per_route = enriched.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("failure_risk") == "High").alias("_h"),
        F.count_if(F.col("failure_risk") == "Medium").alias("_m"),
        F.count_if(F.col("failure_risk") == "Low").alias("_l"),
        F.avg("stress_score").alias("mean_stress"),
        F.avg("timeout_rate").alias("mean_timeout_rate"),
    )
    per_route = local_table(spark, per_route, ft.MAX_SMALL, "routes")
    return (
        per_route.join(F.broadcast(routes.select("route_id", "fragility")), "route_id", "left")
        .join(per_route_cells, "route_id", "left")
        .select(
            "route_id", "n",
            (F.col("_h") / F.col("n")).alias("high_share"),
            (F.col("_m") / F.col("n")).alias("medium_share"),
            (F.col("_l") / F.col("n")).alias("low_share"),
            "mean_stress", "mean_timeout_rate", "fragility", "worst_window", "stressed_windows",
        )
    )
