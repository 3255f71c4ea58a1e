"""Feature jobs: the 25-column training table and the checks run on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewatch.config import DEFAULT, ENGINEERED_FEATURES
from routewatch.operators import features as ft
from routewatch.operators import feature_table as fx
from routewatch.operators import stress as st
from routewatch.operators.small import local_table
from routewatch.plans.enrichment import enrich
from routewatch.plans.inputs import clean_transactions, config_tables, log, routed
from routewatch.session import RunFolder
from routewatch.sources import schemas
from routewatch.sources.tables import read_csv, write_csv

NULL_CHECKED = ("volume_spike_ratio", "amount_channel_deviation", "rolling_failure_rate",
                "is_peak_hour", "provider_load", "provider_load_norm")


def enriched_table(spark: SparkSession, data_dir: str, run: RunFolder) -> DataFrame:
    """Enrich a folder's clean transactions and store the result in the run folder."""
    enriched, _ = enrich(spark, clean_transactions(spark, data_dir), config_tables(spark, data_dir), DEFAULT, run)
    return run.materialize(enriched, "enriched")


def feature_table(spark: SparkSession, data_dir: str, run: RunFolder | None = None) -> DataFrame:
    """The stored feature table of a folder (enrich, then build features)."""
    run = run or RunFolder(spark, "feature_table")
    enriched = enriched_table(spark, data_dir, run)
    return run.materialize(fx.build_feature_table(spark, enriched, DEFAULT), "features")


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature job: enriched text table in, feature text table out, with checks logged."""
    run = RunFolder(spark, "build_feature_table")
    enriched, _ = enrich(spark, clean_transactions(spark, data_dir), config_tables(spark, data_dir), DEFAULT, run)
    enriched_path = run.table("enriched")
    write_csv(enriched, enriched_path, compression="gzip")
    reloaded = read_csv(spark, enriched_path, schemas.ENRICHED)
    features = fx.build_feature_table(spark, reloaded, DEFAULT)
    features_path = run.table("features")
    write_csv(features, features_path, compression="gzip")
    stored = read_csv(spark, features_path, schemas.FEATURES)
    log.info("correlations with stress: %s",
             [r.asDict() for r in fx.feature_correlations(stored).collect()])
    log.info("null counts: %s", [r.asDict() for r in fx.null_counts(stored, NULL_CHECKED).collect()])
    return stored


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of the five engineered features with the stress score."""
    return fx.feature_correlations(feature_table(spark, data_dir), "stress_score", ENGINEERED_FEATURES)


def feature_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per engineered feature column."""
    return fx.null_counts(feature_table(spark, data_dir), NULL_CHECKED)


def _cells(spark: SparkSession, data_dir: str, providers: bool = False):
    cfg = config_tables(spark, data_dir)
    tx = routed(spark, clean_transactions(spark, data_dir, columns=()), cfg, providers=providers)
    return tx, cfg


def route_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's usual volume: mean transactions per observed window."""
    tx, _ = _cells(spark, data_dir)
    counts = local_table(spark, st.cell_weight_counts(tx), st.MAX_GROUPS, "cell weight groups")
    return ft.route_baseline(spark, st.cells_from_counts(spark, counts))


def volume_spike_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell: volume over the route's usual volume."""
    tx, _ = _cells(spark, data_dir)
    counts = local_table(spark, st.cell_weight_counts(tx), st.MAX_GROUPS, "cell weight groups")
    return ft.spike_ratio(spark, st.cells_from_counts(spark, counts))


def channel_amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score of each transaction's log amount within its channel."""
    tx = st.with_time_features(clean_transactions(spark, data_dir, columns=()))
    tx = ft.with_channel_zscore(tx, ft.channel_stats(spark, tx))
    return tx.select("txn_id", "type", "log_amount", "amount_channel_deviation")


def rolling_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of stressed windows over each window and the two previous observed ones of its route."""
    run = RunFolder(spark, "rolling_failure_rate")
    from routewatch.plans.inputs import routed_table
    tx, cfg = routed_table(spark, data_dir, run, DEFAULT, providers=False)
    baseline = st.fit_stress(spark, tx, cfg.routes, DEFAULT)
    return ft.rolling_failure_rate(spark, st.cell_stress(spark, baseline))


def provider_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per provider and window across routes, min-max normalised."""
    tx, _ = _cells(spark, data_dir, providers=True)
    return ft.provider_load(spark, tx)


def route_risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per route for operations."""
    run = RunFolder(spark, "route_risk_scorecard")
    enriched = enriched_table(spark, data_dir, run)
    return fx.route_scorecard(spark, enriched, config_tables(spark, data_dir).routes, DEFAULT)
