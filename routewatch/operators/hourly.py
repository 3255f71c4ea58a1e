"""Traffic and stress of routes by actual hour: sudden surges and stress incidents.

An hour is a ``step`` since the start of the feed, not an hour of the day. Transactions are
reduced to one row per route and hour first; everything after that works on this small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewatch.config import DEFAULT, RiskConfig
from routewatch.functions.numeric import min_max_norm, round9
from routewatch.functions.time import hour_of_day, hour_risk_weight
from routewatch.operators.running import counted_quantiles
from routewatch.operators.stress import stress_expr


def traffic_surges(tx: DataFrame, surge: float = DEFAULT.rules.spike, days: int = 7) -> DataFrame:
    """Each route's volume per hour against its mean at the same hour of the ``days`` days before.

    An hour without transactions counts as 0. Hours before the first of the whole table are
    left out of the mean, which is null on the first day. ``is_surge`` marks hours with at
    least ``surge`` times the usual volume.
    """
    volumes = tx.groupBy("route_id", "step").agg(F.count(F.lit(1)).alias("volume"))
    first = volumes.agg(F.min("step")).first()[0]
    same_hour = Window.partitionBy("route_id", F.pmod("step", F.lit(24))).orderBy("step").rangeBetween(-24 * days, -24)
    n_days = F.least(F.lit(days), F.floor((F.col("step") - F.lit(first)) / 24))
    usual = F.when(n_days > 0, F.coalesce(F.sum("volume").over(same_hour), F.lit(0)) / n_days)
    ratio = F.when(F.col("usual_volume") > 0, round9(F.col("volume") / F.col("usual_volume")))
    return (volumes.withColumn("usual_volume", usual).withColumn("surge_ratio", ratio)
            .withColumn("is_surge", F.coalesce(F.col("surge_ratio") >= surge, F.lit(False))))


def stress_incidents(tx: DataFrame, routes: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """Runs of consecutive hours in which a route was stressed, one row per run.

    Stress is scored as for the pooled hours of the day, but over single hours. An hour is
    stressed from the High quantile of the scores of all transactions on.
    """
    everything = Window.partitionBy()
    hours = tx.groupBy("route_id", "step").agg(F.count(F.lit(1)).alias("n"), F.avg("log_amount").alias("amount"))
    norm = {c: min_max_norm(F.col(c), F.min(c).over(everything), F.max(c).over(everything)) for c in ("n", "amount")}
    hours = hours.join(routes.select("route_id", "fragility"), "route_id", "left").select(
        "route_id", "step", "n", stress_expr(norm["n"], norm["amount"], hour_risk_weight(hour_of_day(F.col("step")), config.time),
                                             F.col("fragility"), config.stress).alias("stress"))
    high = counted_quantiles(hours, [], "stress", "n", {"high": config.stress.high_quantile}).select(round9(F.col("high")).alias("high"))
    stressed = hours.crossJoin(F.broadcast(high)).where("stress >= high")
    run = F.col("step") - F.row_number().over(Window.partitionBy("route_id").orderBy("step"))
    worst = F.max(F.struct("stress", (-F.col("step")).alias("earliest")))
    return stressed.withColumn("run", run).groupBy("route_id", "run").agg(
        F.min("step").alias("start_step"), F.max("step").alias("end_step"), F.count(F.lit(1)).alias("n_hours"),
        F.sum("n").alias("n_transactions"), worst.alias("worst")).select(
        "route_id", "start_step", "end_step", "n_hours", "n_transactions", F.col("worst.stress").alias("peak_stress"),
        (-F.col("worst.earliest")).alias("peak_step"))
