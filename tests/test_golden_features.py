"""The feature table of twelve hand-built transactions with known routes and providers.

Covers a zero amount, a cell pooled across days, a cell tied with the High
threshold, a rolling frame over a gap, two hour weights in one cell and a channel
with a single transaction.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from routewatch.operators import stress as st
from routewatch.operators.feature_table import build_feature_table
from routewatch.sources import schemas

# txn_id, step, type, amount, route, provider
ROWS = [
    (1, 1, "PAYMENT", 0.0, "A", 1), (2, 2, "PAYMENT", 99.0, "A", 2), (3, 10, "TRANSFER", 999.0, "A", 1),
    (4, 18, "TRANSFER", 9999.0, "A", 1), (5, 19, "CASH_OUT", 99.0, "A", 2), (6, 42, "CASH_OUT", 999.0, "A", 1),
    (7, 9, "PAYMENT", 9.0, "E", 3), (8, 18, "CASH_OUT", 999.0, "E", 3), (9, 19, "TRANSFER", 9999.0, "E", 3),
    (10, 20, "CASH_OUT", 999.0, "E", 3), (11, 21, "PAYMENT", 99.0, "E", 3), (12, 22, "DEBIT", 9.0, "E", 3),
]

# txn_id: window, volume, vol_norm, amt_norm, stress, spike, z-score, rolling, load, load_norm
GOLDEN = {
    1: (0, 2, 0.5, 0, 0.288333, 1.0, -1.305582, 0, 1, 0),
    2: (0, 2, 0.5, 0, 0.288333, 1.0, 0.783349, 0, 1, 0),
    3: (9, 1, 0, 0.857143, 0.394286, 0.5, -1.154701, 0, 1, 0),
    4: (18, 3, 1, 0.857143, 0.784286, 1.5, 0.577350, 0, 2, 0.5),
    5: (18, 3, 1, 0.857143, 0.784286, 1.5, -1.5, 0, 1, 0),
    6: (18, 3, 1, 0.857143, 0.784286, 1.5, 0.5, 0, 2, 0.5),
    7: (9, 1, 0, 0, 0.32, 0.5, -0.261116, 0, 1, 0),
    8: (18, 3, 1, 1, 0.96, 1.5, 0.5, 0.5, 3, 1),
    9: (18, 3, 1, 1, 0.96, 1.5, 0.577350, 0.5, 3, 1),
    10: (18, 3, 1, 1, 0.96, 1.5, 0.5, 0.5, 3, 1),
    11: (21, 2, 0.5, 0.214286, 0.588571, 1.0, 0.783349, 0.333333, 2, 0.5),
    12: (21, 2, 0.5, 0.214286, 0.481905, 1.0, None, 0.333333, 2, 0.5),
}
COLUMNS = ("time_window", "volume_in_window", "vol_norm", "amt_norm", "stress_score", "volume_spike_ratio",
           "amount_channel_deviation", "rolling_failure_rate", "provider_load", "provider_load_norm")


def test_golden_feature_table(spark):
    tx = spark.createDataFrame(
        [(t, s, c, a, f"Route_{r}", f"Provider_{p}", "C1", "M1") for t, s, c, a, r, p in ROWS],
        "txn_id long, step long, type string, amount double, route_id string, provider_id string, "
        "nameOrig string, nameDest string")
    tx = st.with_time_features(tx)
    routes = spark.createDataFrame([("Route_A", 0.1), ("Route_E", 0.8)], schemas.ROUTES)
    noise = spark.createDataFrame([("High", 1, "High", 1.0), ("Medium", 1, "Medium", 1.0),
                                   ("Low", 1, "Low", 1.0)], schemas.LABEL_NOISE)
    baseline = st.fit_stress(spark, tx, routes)
    assert baseline.high_threshold == pytest.approx(0.96)
    assert baseline.medium_threshold == pytest.approx(0.686429, abs=1e-6)
    enriched = st.with_label(st.with_band(st.with_timeouts(st.apply_stress(tx, baseline)), baseline),
                             st.label_intervals(spark, noise))
    features = build_feature_table(spark, enriched.select(*schemas.names(schemas.ENRICHED)))
    got = {r["txn_id"]: r for r in features.collect()}
    assert sorted(got) == sorted(GOLDEN)
    for tid, expected in GOLDEN.items():
        for name, value in zip(COLUMNS, expected):
            if value is None:
                assert got[tid][name] is None, (tid, name)
            else:
                assert got[tid][name] == pytest.approx(value, abs=1e-6), (tid, name, got[tid][name])
    stressed = features.where(F.col("failure_risk") == "High").select("txn_id").collect()
    assert sorted(r[0] for r in stressed) == [8, 9, 10]


def test_saved_baseline_scores_new_rows_and_leaves_unknown_cells_null(spark):
    import tempfile

    from routewatch.operators.baseline import load_baseline, save_baseline, score_with_baseline
    tx = spark.createDataFrame(
        [(t, s, c, a, f"Route_{r}", f"Provider_{p}") for t, s, c, a, r, p in ROWS],
        "txn_id long, step long, type string, amount double, route_id string, provider_id string")
    tx = st.with_time_features(tx)
    routes = spark.createDataFrame([("Route_A", 0.1), ("Route_E", 0.8)], schemas.ROUTES)
    fitted = st.fit_stress(spark, tx, routes)
    path = tempfile.mkdtemp(prefix="routewatch-baseline-") + "/baseline"
    save_baseline(fitted, path)
    saved = load_baseline(spark, path)
    assert saved.high_threshold == fitted.high_threshold and saved.n == 12
    later = st.with_time_features(spark.createDataFrame(
        [(100, 42, "CASH_OUT", 5.0, "Route_E", "Provider_3"), (101, 13, "PAYMENT", 5.0, "Route_E", "Provider_3")],
        "txn_id long, step long, type string, amount double, route_id string, provider_id string"))
    got = {r["txn_id"]: r for r in score_with_baseline(later, saved).collect()}
    assert got[100]["stress_score"] == pytest.approx(0.96) and got[100]["band"] == "High"
    assert got[101]["stress_score"] is None and got[101]["band"] is None
