"""What happens to stress when a route fails and its traffic moves to the others.

Every transaction belongs to one route, so its new route if that one fails is drawn once,
and one aggregation covers all failures: it counts what moves from which route to which.
The state after each failure is put together from these counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewatch.config import DEFAULT, RiskConfig
from routewatch.functions.draws import keyed_uniform
from routewatch.functions.numeric import min_max_norm, round9
from routewatch.operators.assign import interval_table, weighted_assign
from routewatch.operators.stress import StressBaseline, cell_stress, stress_expr


def failover_intervals(spark: SparkSession, channel_routes: DataFrame) -> DataFrame:
    """For each channel and failed route the shares of the channel's other routes; the key is "channel route"."""
    failed = channel_routes.select("type", F.col("route_id").alias("failed"))
    others = channel_routes.join(failed, "type").where("route_id <> failed").withColumn("key", F.concat_ws(" ", "type", "failed"))
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy("key"))
    return interval_table(spark, others.select("key", "route_id", share.alias("weight")), "key", "route_id", "weight", "route_id")


def outage_impact(spark: SparkSession, tx: DataFrame, channel_routes: DataFrame, baseline: StressBaseline,
                  config: RiskConfig = DEFAULT) -> DataFrame:
    """Per failed route, and route and window that then hold transactions: volume and stress before and after.

    ``tx``: transactions with routes and time features; ``baseline``: the stress model fitted
    on them. Its minima, maxima and High threshold also measure the state after the failure.
    A channel without another route raises an error.
    """
    moved = weighted_assign(tx, F.concat_ws(" ", "type", "route_id"), keyed_uniform("txn_id", "failover", config.draws.seed),
                            failover_intervals(spark, channel_routes), "new_route", missing_error="channel without another route")
    group = ["time_window", "hour_risk_weight"]
    moves = moved.groupBy("route_id", "new_route", *group).agg(F.count(F.lit(1)).alias("n"), F.sum("log_amount").alias("amount"))
    moves = spark.createDataFrame(moves.collect(), moves.schema)  # routes squared, windows and weights
    stay = moves.groupBy("route_id", *group).agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    failures = channel_routes.select(F.col("route_id").alias("failed_route")).distinct()
    after = failures.join(stay, F.col("failed_route") != F.col("route_id")).unionByName(
        moves.select(F.col("route_id").alias("failed_route"), F.col("new_route").alias("route_id"), *group, "n", "amount"))

    after = after.groupBy("failed_route", "route_id", *group).agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    cell = Window.partitionBy("failed_route", "route_id", "time_window")
    present = baseline.cells.agg(*[f(c).alias(f"{name}_{c}") for c in ("volume_in_window", "avg_log_amount_in_window")
                                   for name, f in (("low", F.min), ("high", F.max))])

    def norm(value, column):
        return min_max_norm(value, F.col(f"low_{column}"), F.col(f"high_{column}"))

    volume = F.sum("n").over(cell)
    stress = stress_expr(norm(volume, "volume_in_window"), norm(F.sum("amount").over(cell) / volume, "avg_log_amount_in_window"),
                         F.col("hour_risk_weight"), F.col("fragility"), config.stress)
    after = after.crossJoin(F.broadcast(present)).join(baseline.routes, "route_id", "left").withColumn("stress", stress)
    after = after.groupBy("failed_route", "route_id", "time_window").agg(
        F.sum("n").alias("volume_after"), round9(F.sum(F.col("stress") * F.col("n")) / F.sum("n")).alias("stress_after"))
    before = cell_stress(spark, baseline).select("route_id", "time_window", "n", "window_avg_stress", "window_stressed")
    return after.join(before, ["route_id", "time_window"], "left").select(
        "failed_route", "route_id", "time_window", F.coalesce("n", F.lit(0)).alias("volume_before"), "volume_after",
        F.col("window_avg_stress").alias("stress_before"), "stress_after", F.coalesce("window_stressed", F.lit(0)).alias("stressed_before"),
        (F.col("stress_after") >= F.lit(baseline.high_threshold)).cast("int").alias("stressed_after"))
