"""Route stress model: cell load, stress score, thresholds, bands and noisy labels.

A cell is a (route, three-hour window of the day) pair pooled over all days. The
model is fitted as small tables - cell statistics and two thresholds - computed
by partial aggregation over the transactions, then applied to every transaction
through a broadcast join. Keeping fitting apart from applying lets later
transactions be scored against a saved baseline.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewatch.config import DEFAULT, DrawParams, RiskConfig, StressParams, TimeParams, TimeoutParams
from routewatch.functions.draws import gaussian, keyed_uniform
from routewatch.functions.numeric import clip01, min_max_norm, round9
from routewatch.functions.time import (
    hour_of_day, hour_risk_weight, is_peak_hour, log_amount, time_window, window_label,
)
from routewatch.operators.assign import interval_table, weighted_assign
from routewatch.operators.small import collect_bounded, local_table

# Bounds of the fitted tables: routes x windows x hour weights.
MAX_CELLS = 100_000
MAX_GROUPS = 300_000


def with_time_features(tx: DataFrame, params: TimeParams = DEFAULT.time) -> DataFrame:
    """Add hour_of_day, time_window, time_window_label, hour_risk_weight, is_peak_hour, log_amount."""
    hour = hour_of_day(F.col("step"))
    return (
        tx.withColumn("hour_of_day", hour)
        .withColumn("time_window", time_window(F.col("hour_of_day"), params.window_hours))
        .withColumn("time_window_label", window_label(F.col("time_window"), params.window_hours))
        .withColumn("hour_risk_weight", hour_risk_weight(F.col("hour_of_day"), params))
        .withColumn("is_peak_hour", is_peak_hour(F.col("hour_of_day"), params))
        .withColumn("log_amount", log_amount(F.col("amount")))
    )


def route_intervals(spark: SparkSession, channel_routes: DataFrame) -> DataFrame:
    return interval_table(spark, channel_routes, "type", "route_id", "weight", "route_id")


def provider_intervals(spark: SparkSession, route_providers: DataFrame) -> DataFrame:
    return interval_table(spark, route_providers, "route_id", "provider_id", "weight", "provider_id")


def label_intervals(spark: SparkSession, label_noise: DataFrame) -> DataFrame:
    return interval_table(spark, label_noise, "band", "outcome", "probability", "draw_order")


def assign_routes(tx: DataFrame, intervals: DataFrame, draws: DrawParams = DEFAULT.draws) -> DataFrame:
    """Draw a route per transaction with its channel's probabilities; unknown channels raise."""
    return weighted_assign(tx, "type", keyed_uniform("txn_id", draws.route_salt, draws.seed),
                           intervals, "route_id", missing_error="channel without routes")


def assign_providers(tx: DataFrame, intervals: DataFrame, draws: DrawParams = DEFAULT.draws) -> DataFrame:
    """Draw a provider per transaction with its route's probabilities."""
    return weighted_assign(tx, "route_id", keyed_uniform("txn_id", draws.provider_salt, draws.seed),
                           intervals, "provider_id", missing_error="route without providers")


def stress_expr(vol_norm: Column, amt_norm: Column, weight: Column, fragility: Column,
                params: StressParams = DEFAULT.stress) -> Column:
    """Nine-decimal composite stress score of a transaction."""
    raw = (
        F.lit(params.volume_weight) * vol_norm
        + F.lit(params.amount_weight) * amt_norm
        + F.lit(params.hour_weight) * (weight / F.lit(params.hour_weight_scale))
        + F.lit(params.fragility_weight) * fragility
    )
    return round9(raw)


def band_expr(score: Column, high: float, medium: float) -> Column:
    """High at or above the high threshold, Medium at or above the medium one, else Low."""
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score >= F.lit(high), F.lit("High"))
        .when(score >= F.lit(medium), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


@dataclass
class StressBaseline:
    """The fitted stress model: cell table, route fragility, weight groups and thresholds.

    ``cells``: route_id, time_window, volume_in_window, avg_log_amount_in_window, vol_norm, amt_norm.
    ``groups``: route_id, time_window, hour_risk_weight, n, stress_score (one value per group).
    All are local relations of bounded size.
    """

    cells: DataFrame
    groups: DataFrame
    routes: DataFrame
    n: int
    high_threshold: float | None
    medium_threshold: float | None


def cell_weight_counts(tx: DataFrame) -> DataFrame:
    """Transactions and summed log amounts per (route, window, hour weight)."""
    return tx.groupBy("route_id", "time_window", "hour_risk_weight").agg(
        F.count(F.lit(1)).alias("n"), F.sum("log_amount").alias("sum_log"),
    )


def cells_from_counts(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """Cell table with global min-max normalisation, from per-weight counts (local, small)."""
    cells = counts.groupBy("route_id", "time_window").agg(
        F.sum("n").cast("long").alias("volume_in_window"),
        (F.sum("sum_log") / F.sum("n")).alias("avg_log_amount_in_window"),
    )
    cells = local_table(spark, cells, MAX_CELLS, "cells")
    everything = Window.partitionBy()
    return local_table(spark, cells.select(
        "route_id", "time_window", "volume_in_window", "avg_log_amount_in_window",
        min_max_norm(F.col("volume_in_window"), F.min("volume_in_window").over(everything),
                     F.max("volume_in_window").over(everything)).alias("vol_norm"),
        min_max_norm(F.col("avg_log_amount_in_window"), F.min("avg_log_amount_in_window").over(everything),
                     F.max("avg_log_amount_in_window").over(everything)).alias("amt_norm"),
    ), MAX_CELLS, "cells")


def quantile_from_counts(rows: list, p: float) -> float | None:
    """Exact linearly interpolated p-quantile of values given as sorted (value, count) pairs."""
    n = sum(c for _, c in rows)
    if n == 0:
        return None
    h = (n - 1) * p
    j = math.floor(h)
    frac = h - j

    def at(pos: int) -> float:
        seen = 0
        for value, count in rows:
            seen += count
            if seen > pos:
                return value
        return rows[-1][0]

    lo = at(j)
    hi = at(min(j + 1, n - 1))
    return lo + frac * (hi - lo)


def fit_stress(spark: SparkSession, tx: DataFrame, routes: DataFrame,
               config: RiskConfig = DEFAULT) -> StressBaseline:
    """Fit cells, per-group stress and the two thresholds over transactions with routes and time features."""
    counts = local_table(spark, cell_weight_counts(tx), MAX_GROUPS, "cell weight groups")
    cells = cells_from_counts(spark, counts)
    routes_local = local_table(spark, routes.select("route_id", "fragility"), MAX_CELLS, "routes")
    groups = (
        counts.join(cells, ["route_id", "time_window"])
        .join(routes_local, "route_id", "left")
        .select(
            "route_id", "time_window", "hour_risk_weight", "n",
            stress_expr(F.col("vol_norm"), F.col("amt_norm"), F.col("hour_risk_weight"),
                        F.col("fragility"), config.stress).alias("stress_score"),
        )
    )
    groups = local_table(spark, groups, MAX_GROUPS, "stress groups")
    freq = collect_bounded(
        groups.where(F.col("stress_score").isNotNull()).groupBy("stress_score")
        .agg(F.sum("n").alias("n")).orderBy("stress_score"),
        MAX_GROUPS, "stress values")
    pairs = [(r["stress_score"], int(r["n"])) for r in freq]
    n = sum(c for _, c in pairs)
    high = quantile_from_counts(pairs, config.stress.high_quantile)
    medium = quantile_from_counts(pairs, config.stress.medium_quantile)

    def q9(x):
        return None if x is None else math.floor(x * 1e9 + 0.5) / 1e9

    return StressBaseline(cells, groups, routes_local, n, q9(high), q9(medium))


def thresholds_frame(spark: SparkSession, baseline: StressBaseline) -> DataFrame:
    """One row: n, high_threshold, medium_threshold."""
    return spark.createDataFrame(
        [(baseline.n, baseline.high_threshold, baseline.medium_threshold)],
        "n bigint, high_threshold double, medium_threshold double",
    )


def apply_stress(tx: DataFrame, baseline: StressBaseline, params: StressParams = DEFAULT.stress) -> DataFrame:
    """Attach cell statistics, fragility and the stress score to every transaction.

    A transaction whose cell is absent from the baseline gets null statistics and score.
    """
    cells = F.broadcast(baseline.cells)
    routes = F.broadcast(baseline.routes.select("route_id", F.col("fragility").alias("route_fragility")))
    scored = tx.join(cells, ["route_id", "time_window"], "left").join(routes, "route_id", "left")
    return scored.withColumn(
        "stress_score",
        stress_expr(F.col("vol_norm"), F.col("amt_norm"), F.col("hour_risk_weight"),
                    F.col("route_fragility"), params),
    )


def with_band(tx: DataFrame, baseline: StressBaseline) -> DataFrame:
    return tx.withColumn("band", band_expr(F.col("stress_score"), baseline.high_threshold,
                                           baseline.medium_threshold))


def with_label(tx: DataFrame, intervals: DataFrame, draws: DrawParams = DEFAULT.draws) -> DataFrame:
    """Draw the noisy failure_risk label from the band's outcome probabilities."""
    return weighted_assign(tx, "band", keyed_uniform("txn_id", draws.label_salt, draws.seed),
                           intervals, "failure_risk")


def timeout_draw(draws: DrawParams = DEFAULT.draws) -> Column:
    """The standard normal draw of a transaction's timeout rate."""
    return gaussian("txn_id", draws.timeout_salts, draws.seed)


def with_timeouts(tx: DataFrame, params: TimeoutParams = DEFAULT.timeout,
                  draws: DrawParams = DEFAULT.draws, z: Column | None = None) -> DataFrame:
    """timeout_rate = clip(scale * stress + sigma * z); success_rate = 1 - timeout_rate.

    ``z`` is the transaction's ``timeout_draw``, where it is already at hand.
    """
    z = timeout_draw(draws) if z is None else z
    rate = clip01(F.lit(params.scale) * F.col("stress_score") + F.lit(params.sigma) * z)
    return tx.withColumn("timeout_rate", rate).withColumn("success_rate", F.lit(1.0) - F.col("timeout_rate"))


def cell_stress(spark: SparkSession, baseline: StressBaseline) -> DataFrame:
    """Per cell: n, nine-decimal mean stress, stressed flag and rank (local, small).

    The mean over transactions is the count-weighted mean of the cell's group scores.
    A mean equal to the High threshold counts as stressed.
    """
    high = baseline.high_threshold
    per_cell = baseline.groups.groupBy("route_id", "time_window").agg(
        F.sum("n").cast("long").alias("n"),
        round9(F.sum(F.col("stress_score") * F.col("n")) / F.sum("n")).alias("window_avg_stress"),
    )
    rank = Window.orderBy(F.col("window_avg_stress").desc(), "route_id", "time_window")
    out = per_cell.select(
        "route_id", "time_window", "n", "window_avg_stress",
        F.when(F.col("window_avg_stress").isNull() | F.lit(high is None), F.lit(None).cast("int"))
        .otherwise((F.col("window_avg_stress") >= F.lit(high)).cast("int")).alias("window_stressed"),
        F.row_number().over(rank).alias("stress_rank"),
    )
    return local_table(spark, out, MAX_CELLS, "cell stress")
