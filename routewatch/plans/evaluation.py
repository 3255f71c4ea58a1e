"""Evaluation jobs over saved holdout scores (the ``model_scores`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routewatch.config import DEFAULT
from routewatch.operators import metrics as mt
from routewatch.plans.inputs import log
from routewatch.session import RunFolder
from routewatch.sources.tables import read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-by-three actual-by-predicted counts per model, zeros kept."""
    return mt.confusion(_scores(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class and model, with averages."""
    return mt.class_report(_scores(spark, data_dir))


def roc_auc_ovr(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest AUC per class and model, and the support-weighted average."""
    return mt.roc_auc_ovr(_scores(spark, data_dir))


def alarm_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """False alarm and missed incident rates for High, per model."""
    return mt.alarm_rates(_scores(spark, data_dir))


def alarm_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """False alarm and missed incident rates at every possible High-risk alarm threshold."""
    return mt.threshold_curve(_scores(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline metrics side by side and the selected model."""
    return mt.compare_models(_scores(spark, data_dir), DEFAULT.models.auc_tolerance)


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selected model's headline metrics for the monitoring page."""
    return mt.model_summary(model_comparison(spark, data_dir))


def evaluate_scores(spark: SparkSession, scores: DataFrame, run: RunFolder) -> DataFrame:
    """Write every report table of a scored holdout and return the model comparison."""
    scores = scores.cache()
    reports = {
        "confusion_matrix": mt.confusion(scores),
        "class_report": mt.class_report(scores),
        "roc_auc_ovr": mt.roc_auc_ovr(scores),
        "alarm_rates": mt.alarm_rates(scores),
        "model_comparison": mt.compare_models(scores, DEFAULT.models.auc_tolerance),
    }
    for name, table in reports.items():
        table.coalesce(1).write.mode("overwrite").parquet(run.table(name))
    scores.unpersist()
    comparison = spark.read.parquet(run.table("model_comparison"))
    log.info("model comparison: %s", [r.asDict() for r in comparison.collect()])
    return comparison


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation run: confusion matrices, class reports, AUCs, alarm rates and the model choice.

    The report tables are written to the run folder; the comparison is returned.
    """
    return evaluate_scores(spark, _scores(spark, data_dir), RunFolder(spark, "evaluate_models"))
