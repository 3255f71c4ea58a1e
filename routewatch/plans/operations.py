"""Operational summaries: is traffic split as configured, and how loaded is each provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewatch.plans.feature_table import enriched_table
from routewatch.plans.inputs import clean_transactions, config_tables, routed
from routewatch.session import RunFolder


def route_share_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and route: observed share of the channel's transactions against the configured weight.

    A large deviation points at a broken assignment table or a skewed draw.
    """
    cfg = config_tables(spark, data_dir)
    tx = routed(spark, clean_transactions(spark, data_dir, columns=()), cfg, providers=False)
    counts = tx.groupBy("type", "route_id").agg(F.count(F.lit(1)).alias("n"))
    by_channel = Window.partitionBy("type")
    observed = counts.withColumn("share", F.col("n") / F.sum("n").over(by_channel))
    weights = F.broadcast(cfg.channel_routes.select("type", "route_id", "weight"))
    return observed.join(weights, ["type", "route_id"], "full").select(
        "type", "route_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("share", F.lit(0.0)).alias("share"), "weight",
        (F.coalesce("share", F.lit(0.0)) - F.col("weight")).alias("deviation"))


def provider_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and window: load, label mix, mean stress and mean timeout rate."""
    run = RunFolder(spark, "provider_risk_summary")
    enriched = enriched_table(spark, data_dir, run)
    return enriched.groupBy("provider_id", "time_window").agg(
        F.count(F.lit(1)).alias("provider_load"),
        (F.count_if(F.col("failure_risk") == "High") / F.count(F.lit(1))).alias("high_share"),
        F.avg("stress_score").alias("mean_stress"),
        F.avg("timeout_rate").alias("mean_timeout_rate"),
    )
