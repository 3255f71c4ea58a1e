"""Operators on small hand-built rows: edge cases, golden values and brute-force checks."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from routewatch.functions.draws import keyed_uniform
from routewatch.functions.numeric import percent
from routewatch.functions.time import hour_risk_weight, time_window, window_label
from routewatch.operators import profile as pf
from routewatch.operators.stress import quantile_from_counts


def test_keyed_draws_match_known_values(spark):
    rows = spark.createDataFrame([(0,), (1,)], "txn_id long").select(
        "txn_id", keyed_uniform("txn_id", "route").alias("route"), keyed_uniform("txn_id", "provider").alias("prov"),
        keyed_uniform("txn_id", "label").alias("label")).orderBy("txn_id").collect()
    assert rows[0]["route"] == 0.679049866021268
    assert rows[1]["route"] == 0.7322264241402305
    assert rows[0]["prov"] == 0.062311530162943995
    assert rows[0]["label"] == 0.046332769999447576


def test_hour_weights_and_window_labels(spark):
    hours = [8, 9, 17, 18, 21, 22]
    got = spark.createDataFrame([(h,) for h in hours], "h int").select(
        "h", hour_risk_weight(F.col("h")).alias("w")).orderBy("h").collect()
    assert [r["w"] for r in got] == [0.7, 1.2, 1.2, 1.5, 1.5, 0.7]
    labels = spark.createDataFrame([(0,), (23,), (24,)], "step long").select(
        window_label(time_window(F.pmod("step", F.lit(24)))).alias("l")).collect()
    assert [r["l"] for r in labels] == ["00-02", "21-23", "00-02"]


def test_whole_number_share_rounds_half_to_even(spark):
    got = spark.range(1).select(percent(F.lit(1), F.lit(8), 0).alias("p")).first()["p"]
    assert got == 12.0


def test_interpolated_quantile_from_counts():
    assert quantile_from_counts([(1, 1), (2, 1), (3, 1), (4, 1), (100, 1)], 0.85) == pytest.approx(42.4)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(x),) for x in range(5)], "v double")
    assert [r["n"] for r in pf.histogram(spark, df, "v", 4).orderBy("bin").collect()] == [1, 1, 1, 2]
    const = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    rows = pf.histogram(spark, const, "v", 4).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [0, 0, 2, 0]
    assert rows[0]["bin_lo"] == 4.5 and rows[-1]["bin_hi"] == 5.5


def test_box_stats_example(spark):
    df = spark.createDataFrame([("A", float(x)) for x in (1, 2, 3, 4, 100)], "g string, v double")
    r = pf.box_stats(spark, df, "g", "v").first()
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert (r["whisker_lo"], r["whisker_hi"], r["n_outliers"]) == (1.0, 4.0, 1)


# The golden metrics rows: labels High, High, Low, Low, Low, Medium (codes 0, 0, 1, 1, 1, 2).
_SCORES = [
    (1, "m", 0, 0, [0.7, 0.1, 0.2]),
    (2, "m", 0, 2, [0.4, 0.1, 0.5]),
    (3, "m", 1, 1, [0.1, 0.8, 0.1]),
    (4, "m", 1, 1, [0.1, 0.6, 0.3]),
    (5, "m", 1, 0, [0.4, 0.3, 0.3]),
    (6, "m", 2, 2, [0.2, 0.3, 0.5]),
]


def _scores(spark):
    return spark.createDataFrame(_SCORES, "txn_id long, model string, label int, prediction int, probability array<double>")


def _forecast_rows(spark, levels):
    rows = [(1, None, f"Route_{chr(65 + i % 5)}", "PAYMENT", f"{(i % 8) * 3:02d}-{(i % 8) * 3 + 2:02d}",
             f"Provider_{i % 3 + 1}", lvl, 1, 1.0, 1.0, 99.0, "r", "a") for i, lvl in enumerate(levels)]
    schema = ("run_id long, published_at timestamp_ntz, route string, channel string, time_window_label string, "
              "provider string, failure_risk string, transaction_count long, volume_spike_ratio double, "
              "timeout_pct double, success_pct double, reason string, recommended_action string")
    return spark.createDataFrame(rows, schema)


def _brute_knn(points, k):
    """Exact k nearest other rows of each row by Euclidean distance, ties at the k-th included."""
    out = {}
    for i, (tid, lab, f) in enumerate(points):
        others = [(math.dist(f, g), tid2) for tid2, lab2, g in points if lab2 == lab and tid2 != tid]
        if not others:
            out[tid] = [tid]
            continue
        others.sort()
        dk = others[min(k, len(others)) - 1][0]
        out[tid] = [t for d, t in others if d <= dk]
    return out


def test_sketch_box_stats_stay_within_the_stated_rank_error(spark):
    rnd = random.Random(11)
    rows = [("hot", round(rnd.lognormvariate(8, 2), 2)) for _ in range(20000)]
    rows += [("cold", round(rnd.random() * 100, 2)) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r["g"]: r for r in pf.approx_box_stats(spark, df, "g", "v").collect()}
    for g in ("hot", "cold"):
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        assert got[g]["n"] == n
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            q = got[g][name]
            assert q in set(vals)
            lo = sum(1 for v in vals if v < q)
            hi = sum(1 for v in vals if v <= q) - 1
            target = p * (n - 1)
            # An actual value can be no closer than the nearest whole rank, so small
            # groups are held to half a rank.
            slack = max(0.001 * n, 0.5)
            assert lo - slack <= target <= hi + slack
        outside = sum(1 for v in vals if v < got[g]["whisker_lo"] or v > got[g]["whisker_hi"])
        assert outside == got[g]["n_outliers"]


def test_min_max_of_a_constant_column_is_zero(spark):
    from routewatch.operators.features import provider_load
    tx = spark.createDataFrame([("P1", 0), ("P1", 3)], "provider_id string, time_window int")
    rows = provider_load(spark, tx).collect()
    assert [r["provider_load_norm"] for r in rows] == [0.0, 0.0]
