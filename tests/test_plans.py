"""Physical plans of the per-transaction passes: JVM-only, broadcast joins, no window over the facts."""

from __future__ import annotations

from routewatch.operators.feature_table import build_feature_table
from routewatch.plans.enrichment import enrich
from routewatch.plans.inputs import clean_transactions, config_tables
from routewatch.session import RunFolder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_and_features_stay_in_the_jvm_without_shuffling_facts(spark, sf0001):
    run = RunFolder(spark, "plan_test")
    enriched, _ = enrich(spark, clean_transactions(spark, sf0001), config_tables(spark, sf0001), run=run)
    stored = run.materialize(enriched, "enriched")
    for df in (enriched, build_feature_table(spark, stored)):
        plan = _plan(df)
        assert "EvalPython" not in plan
        assert "Window" not in plan
        assert "BroadcastHashJoin" in plan
        assert "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    from routewatch.plans.profiling import channel_counts
    plan = _plan(channel_counts(spark, sf0001))
    read = [line for line in plan.split("\n") if "FileScan" in line or "Scan parquet" in line]
    assert read and all("nameOrig" not in line and "oldbalanceOrg" not in line for line in read)


def test_enrichment_does_not_depend_on_partitioning(spark, sf0001):
    from tests.oracle import assert_same
    cfg = config_tables(spark, sf0001)
    clean = clean_transactions(spark, sf0001).cache()
    three, _ = enrich(spark, clean.repartition(3), cfg)
    seven, _ = enrich(spark, clean.repartition(7, "type"), cfg)
    # Draws, routes, providers, nine-decimal scores and labels match exactly; floating
    # means may differ in the last bit, since a sum depends on the order of its terms.
    exact = ["txn_id", "route_id", "provider_id", "stress_score", "timeout_rate", "failure_risk"]
    assert_same(three.select(*exact), seven.select(*exact).toPandas(), tol=0.0)
    assert_same(three, seven.toPandas(), tol=1e-12)
