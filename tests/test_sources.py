"""Readers, ingestion rules and replay-safe keyed tables on small built rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from routewatch.operators import stress as st
from routewatch.sources import schemas
from routewatch.sources.keyed_table import CountsTable, KeyedTable
from routewatch.sources.payments import clean_payments, ingestion_counts, quarantined_payments
from routewatch.sources.tables import read_declared
from routewatch.streaming.payments import clean_table, merge_deliveries, quarantine_table

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def _feed(spark, rows):
    full = [(tid, step, typ, amt, "C1", 0.0, 0.0, "M1", 0.0, 0.0, 0, 0, T0 + dt.timedelta(hours=h))
            for tid, step, typ, amt, h in rows]
    return spark.createDataFrame(full, schemas.RAW_PAYMENTS)


# Made-up deliveries: repeats, a later correction, a later invalid version and junk codes.
ROWS = [
    (1, 5, " payment ", 10.0, 0), (1, 5, " payment ", 10.0, 0),
    (2, 6, "CASH_OUT", 20.0, 0), (2, 6, "CASH_OUT", 25.0, 3),
    (3, 7, "TRANSFER", 30.0, 0), (3, 7, "TRANSFER", -1.0, 5),
    (4, None, "DEBIT", 1.0, 0),
    (5, 8, "REVERSAL", 1.0, 0),
    (6, 9, None, 1.0, 0),
    (7, 10, "cash_in", 0.0, 0),
]


def test_latest_valid_version_wins(spark):
    clean = {r["txn_id"]: r for r in clean_payments(_feed(spark, ROWS)).collect()}
    assert sorted(clean) == [1, 2, 7]
    assert clean[1]["type"] == "PAYMENT" and clean[2]["amount"] == 25.0 and clean[7]["amount"] == 0.0
    reasons = {r["txn_id"]: r["reason"] for r in quarantined_payments(_feed(spark, ROWS)).collect()}
    assert reasons == {3: "negative amount", 4: "missing step", 5: "unknown type", 6: "missing type"}
    counts = ingestion_counts(_feed(spark, ROWS)).first().asDict()
    assert counts == {"rows_read": 10, "exact_repeats": 1, "superseded": 2, "quarantined": 4, "kept": 3}


def test_missing_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="routewatch-src-")
    path = os.path.join(folder, "payments.parquet")
    _feed(spark, ROWS).drop("amount").write.parquet(path)
    with pytest.raises(ValueError):
        read_declared(spark, path, schemas.RAW_PAYMENTS)


def test_unknown_channel_raises(spark):
    routes = spark.createDataFrame([("PAYMENT", "Route_A", 1.0)], schemas.CHANNEL_ROUTES)
    tx = spark.createDataFrame([(1, "DEBIT")], "txn_id long, type string")
    with pytest.raises(Exception):
        st.assign_routes(tx, st.route_intervals(spark, routes)).collect()


def test_batches_merge_in_any_order_and_replays_change_nothing(spark):
    base = tempfile.mkdtemp(prefix="routewatch-keyed-")
    table = os.path.join(base, "clean")
    feed = _feed(spark, ROWS)
    late = feed.where(F.col("ingested_at") > F.lit(T0))
    early = feed.where(F.col("ingested_at") <= F.lit(T0))
    for batch in (late, early, early):
        merge_deliveries(spark, batch, table)
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(clean_table(spark, table)) == rows(clean_payments(feed))
    assert rows(quarantine_table(spark, table)) == rows(quarantined_payments(feed))


def test_keyed_table_takes_the_latest_version_in_any_order(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="routewatch-keyed-"), "table")
    schema = "k long, t long, v string, gone boolean"
    table = KeyedTable(spark, path, spark.createDataFrame([], schema).schema, "k", "t")
    assert table.current().isEmpty()
    table.merge(spark.createDataFrame([(1, 1, "a", False), (2, 1, "b", False)], schema))
    table.merge(spark.createDataFrame([(2, 3, None, True)], schema))
    table.merge(spark.createDataFrame([(2, 2, "old", False), (1, 5, "new", False), (3, None, "c", False)], schema))
    assert sorted((r["k"], r["v"]) for r in table.current().where("not gone").collect()) == [(1, "new"), (3, "c")]


def test_a_batch_of_counts_that_runs_again_counts_once(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="routewatch-counts-"), "table")
    schema = "hour int, n long"
    table = CountsTable(spark, path, ["hour"], ["n"], spark.createDataFrame([], schema).schema)
    first, second = ([(1, 10), (2, 4)], [(1, -3), (2, -4)])
    for rows, batch in ((first, "epoch-0"), (first, "epoch-0"), (second, "epoch-1")):
        table.apply(spark.createDataFrame(rows, schema), batch)
    assert [tuple(r) for r in table.current().collect()] == [(1, 7)]
