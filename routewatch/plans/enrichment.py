"""Enrichment: clean transactions to the enriched risk table.

Steps: time features, keyed route and provider draws, cell load, stress score,
thresholds, noisy timeout rates and the noisy High/Medium/Low label. The facts
are scanned once to fit the small statistics tables and once more to apply them;
only partial aggregates are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewatch.config import DEFAULT, RiskConfig
from routewatch.functions.numeric import percent
from routewatch.operators import stress as st
from routewatch.operators.small import local_table
from routewatch.plans.inputs import (
    ConfigTables, clean_transactions, config_tables, log, routed, routed_table,
)
from routewatch.session import RunFolder
from routewatch.sources import schemas
from routewatch.sources.payments import (
    counts_from_latest, ingestion_counts as count_ingestion, latest_versions, clean_from_latest,
    quarantine_from_latest,
    quarantined_payments as quarantine_of,
)
from routewatch.sources.tables import read_csv, read_table, write_csv


# ---------------------------------------------------------------- library API

def enrich(spark: SparkSession, clean: DataFrame, cfg: ConfigTables,
           config: RiskConfig = DEFAULT, run: RunFolder | None = None) -> tuple[DataFrame, st.StressBaseline]:
    """The enriched table (txn_id plus the 21 enriched columns) and the fitted stress model."""
    tx = routed(spark, clean, cfg, config)
    if run is not None:
        tx = run.materialize(tx, "routed")
    baseline = st.fit_stress(spark, tx, cfg.routes, config)
    out = st.apply_stress(tx, baseline, config.stress)
    out = st.with_timeouts(out, config.timeout, config.draws)
    out = st.with_band(out, baseline)
    out = st.with_label(out, st.label_intervals(spark, cfg.label_noise), config.draws)
    return out.select(*schemas.names(schemas.ENRICHED)), baseline


def label_distribution_of(df: DataFrame, column: str = "failure_risk") -> DataFrame:
    """Counts, one-decimal shares and frequency rank of a label column (small output)."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window
    everything = Window.partitionBy()
    rank = Window.orderBy(F.col("n").desc(), F.col(column))
    return counts.select(
        column, "n",
        percent(F.col("n"), F.sum("n").over(everything), 1).alias("pct"),
        F.row_number().over(rank).alias("count_rank"),
    )


# ---------------------------------------------------------------- jobs

def ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingestion job: latest valid version per transaction, written as the clean table.

    Writes the clean table (overwriting) and the quarantined versions with their
    reason to the run folder, logs the counts, and returns the stored clean table.
    """
    run = RunFolder(spark, "ingest_payments")
    raw = read_table(spark, data_dir, "payments")
    latest = run.materialize(latest_versions(raw, with_counts=True), "latest_versions")
    clean_path, quarantine_path = run.table("clean_payments"), run.table("quarantined_payments")
    clean_from_latest(latest).write.mode("overwrite").parquet(clean_path)
    quarantine_from_latest(latest).write.mode("overwrite").parquet(quarantine_path)
    counts = counts_from_latest(latest).first()
    log.info("ingestion: %s", counts.asDict())
    return spark.read.parquet(clean_path)


def quarantined_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest versions that fail validation, with the first failed rule and the raw type."""
    return quarantine_of(read_table(spark, data_dir, "payments"))


def ingestion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, exact repeats, superseded versions, quarantined and kept transactions."""
    return count_ingestion(read_table(spark, data_dir, "payments"))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day, window, window label, hour weight, peak flag and log amount per transaction."""
    tx = st.with_time_features(clean_transactions(spark, data_dir, columns=()), DEFAULT.time)
    return tx.select("txn_id", "hour_of_day", "time_window", "time_window_label",
                     "hour_risk_weight", "is_peak_hour", "log_amount")


def route_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route per transaction, drawn with channel-dependent probabilities."""
    cfg = config_tables(spark, data_dir)
    tx = st.assign_routes(clean_transactions(spark, data_dir, columns=()),
                          st.route_intervals(spark, cfg.channel_routes), DEFAULT.draws)
    return tx.select("txn_id", "type", "route_id")


def provider_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider per transaction, drawn with route-dependent probabilities."""
    cfg = config_tables(spark, data_dir)
    tx = routed(spark, clean_transactions(spark, data_dir, columns=()), cfg)
    return tx.select("txn_id", "route_id", "provider_id")


def _fitted(spark: SparkSession, data_dir: str, job: str, providers: bool = False):
    run = RunFolder(spark, job)
    tx, cfg = routed_table(spark, data_dir, run, DEFAULT, providers=providers)
    return tx, cfg, st.fit_stress(spark, tx, cfg.routes, DEFAULT)


def cell_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and mean log amount per (route, window), min-max normalised over cells."""
    cfg = config_tables(spark, data_dir)
    tx = routed(spark, clean_transactions(spark, data_dir, columns=()), cfg, providers=False)
    counts = local_table(spark, st.cell_weight_counts(tx), st.MAX_GROUPS, "cell weight groups")
    return st.cells_from_counts(spark, counts)


def stress_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress score per transaction from its cell, hour weight and route fragility."""
    tx, _, baseline = _fitted(spark, data_dir, "stress_scores")
    return st.apply_stress(tx, baseline).select(
        "txn_id", "route_id", "time_window", "hour_risk_weight", "route_fragility", "stress_score")


def stress_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """High and Medium thresholds: exact interpolated 0.85 and 0.5 quantiles of stress."""
    _, _, baseline = _fitted(spark, data_dir, "stress_thresholds")
    return st.thresholds_frame(spark, baseline)


def route_window_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stress per (route, window), stressed flag and rank: the flagship view."""
    _, _, baseline = _fitted(spark, data_dir, "route_window_stress")
    return st.cell_stress(spark, baseline)


def timeout_injection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noisy timeout and success rates per transaction."""
    tx, _, baseline = _fitted(spark, data_dir, "timeout_injection")
    out = st.with_timeouts(st.apply_stress(tx, baseline))
    return out.select("txn_id", "stress_score", "timeout_rate", "success_rate")


def risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress band and noisy failure-risk label per transaction."""
    tx, cfg, baseline = _fitted(spark, data_dir, "risk_labels")
    out = st.with_band(st.apply_stress(tx, baseline), baseline)
    out = st.with_label(out, st.label_intervals(spark, cfg.label_noise))
    return out.select("txn_id", "stress_score", "band", "failure_risk")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of the noisy labels."""
    return label_distribution_of(risk_labels(spark, data_dir))


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrichment job: write the enriched table as text with a header, reload it, check it.

    Returns the reloaded table (declared schema). Logs label counts and thresholds.
    """
    run = RunFolder(spark, "enrich_transactions")
    clean = clean_transactions(spark, data_dir)
    enriched, baseline = enrich(spark, clean, config_tables(spark, data_dir), DEFAULT, run)
    path = run.table("enriched")
    write_csv(enriched, path, compression="gzip")
    reloaded = read_csv(spark, path, schemas.ENRICHED)
    expected = baseline.n
    found = reloaded.count()
    if found != expected:
        raise RuntimeError(f"enriched table holds {found} rows, expected {expected}")
    log.info("thresholds: high=%s medium=%s", baseline.high_threshold, baseline.medium_threshold)
    log.info("labels: %s", [r.asDict() for r in label_distribution_of(reloaded).collect()])
    return reloaded


def baseline_stress_scoring(spark: SparkSession, data_dir: str, cutoff: int | None = None) -> DataFrame:
    """Fit the stress model on steps before the cutoff, save it, and score later rows from it.

    The saved baseline (cells with their reference statistics, fragility and the two
    thresholds) is the only input of scoring; nothing is refitted on the new rows.
    """
    from routewatch.operators.baseline import load_baseline, save_baseline, score_with_baseline
    cutoff = DEFAULT.baseline_cutoff_step if cutoff is None else cutoff
    run = RunFolder(spark, "baseline_stress_scoring")
    tx, cfg = routed_table(spark, data_dir, run, DEFAULT, providers=False)
    reference = tx.where(F.col("step") < cutoff)
    baseline = st.fit_stress(spark, reference, cfg.routes, DEFAULT)
    path = run.table("baseline")
    save_baseline(baseline, path)
    saved = load_baseline(spark, path)
    later = tx.where(F.col("step") >= cutoff)
    return score_with_baseline(later, saved).select("txn_id", "route_id", "time_window", "stress_score", "band")
