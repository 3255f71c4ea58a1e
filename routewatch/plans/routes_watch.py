"""Jobs for operations that look at routes by actual hour, or at what a failure would do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewatch.config import DEFAULT
from routewatch.operators import drift, hourly, outage
from routewatch.operators import forecast as fo
from routewatch.operators import sampling as sp
from routewatch.operators import stress as st
from routewatch.plans.feature_table import feature_table
from routewatch.plans.inputs import clean_transactions, config_tables, routed, routed_table
from routewatch.session import RunFolder


def traffic_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sudden traffic spikes: each route's volume per hour against the same hour of the seven days before."""
    tx = st.assign_routes(clean_transactions(spark, data_dir, columns=()),
                          st.route_intervals(spark, config_tables(spark, data_dir).channel_routes))
    return hourly.traffic_surges(tx)


def stress_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each route came under stress, for how long and how badly."""
    cfg = config_tables(spark, data_dir)
    run = RunFolder(spark, "stress_incidents")
    tx = routed(spark, clean_transactions(spark, data_dir, columns=()), cfg, providers=False)
    return run.materialize(hourly.stress_incidents(tx, cfg.routes), "incidents")


def route_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """If a route went down: where its traffic would go, and which routes would become stressed."""
    tx, cfg = routed_table(spark, data_dir, RunFolder(spark, "route_outage_impact"), providers=False)
    return outage.outage_impact(spark, tx, cfg.channel_routes, st.fit_stress(spark, tx, cfg.routes))


def feature_drift(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT.baseline_cutoff_step) -> DataFrame:
    """Whether transactions from the cutoff on still look like the earlier ones, feature by feature."""
    features = feature_table(spark, data_dir)
    vectors = sp.feature_vectors(features, extra=("step",))
    return drift.feature_drift(vectors, F.col("step") >= cutoff)


def alert_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which High-risk alerts put most customers and money at risk, worst first."""
    run = RunFolder(spark, "alert_priorities")
    features = feature_table(spark, data_dir, run)
    alerts = run.materialize(fo.forecast(features, "failure_risk", DEFAULT.rules), "forecast").where("failure_risk = 'High'")
    return fo.prioritised(alerts, spark.read.parquet(run.table("enriched")))
