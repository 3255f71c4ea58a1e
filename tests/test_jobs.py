"""Jobs whose result is a set of stored tables: each table is written and has the expected shape."""

from __future__ import annotations

from routewatch.plans import evaluation, profiling


def test_profile_run_stores_every_profile(spark, sf0001):
    rows = {r["profile"]: r for r in profiling.profile_payments(spark, sf0001).collect()}
    assert set(rows) == {"amount_histogram", "log_amount_histogram", "channel_counts", "hourly_volume",
                         "amount_box_stats"}
    assert rows["amount_histogram"]["n_rows"] == 80 and rows["log_amount_histogram"]["n_rows"] == 80
    assert 1 <= rows["channel_counts"]["n_rows"] <= 5 and 1 <= rows["hourly_volume"]["n_rows"] <= 24
    stored = spark.read.parquet(rows["amount_histogram"]["path"])
    counts = spark.read.parquet(rows["channel_counts"]["path"])
    assert stored.agg({"n": "sum"}).first()[0] == counts.agg({"n": "sum"}).first()[0]


def test_evaluation_run_selects_exactly_one_model(spark, sf0001):
    comparison = evaluation.evaluate_models(spark, sf0001).collect()
    assert len(comparison) == 2 and sum(r["selected"] for r in comparison) == 1
    assert all(0 <= r["accuracy"] <= 1 for r in comparison)
