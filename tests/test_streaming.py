"""Streaming jobs stopped and restarted from their checkpoints end where batch jobs do.

The feed is staged as one file per arrival day (the order a live feed would
deliver them); the first half is streamed, the job stops, the rest arrives, and
the job resumes from its checkpoint.
"""

from __future__ import annotations

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from routewatch.operators.profile import hourly_volume
from routewatch.operators.stress import with_time_features
from routewatch.sources import schemas
from routewatch.sources.payments import clean_payments
from routewatch.sources.tables import read_table
from routewatch.streaming import payments as sp
from tests.oracle import assert_same


def _stage_days(spark, folder, landing):
    raw = read_table(spark, folder, "payments")
    days = sorted(r[0] for r in raw.select(F.to_date("ingested_at")).distinct().collect())
    for i, day in enumerate(days):
        raw.where(F.to_date("ingested_at") == F.lit(day)).coalesce(1).write.parquet(
            os.path.join(landing, f"staging-{i:03d}"))
    return raw, len(days)


def _arrive(landing, inbox, first, last):
    for i in range(first, last):
        src = os.path.join(landing, f"staging-{i:03d}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(inbox, f"day-{i:03d}-{name}"))


def _wait(query):
    query.awaitTermination()
    assert query.exception() is None


def test_ingest_and_hourly_counts_resume_without_loss_or_doubles(spark, odd):
    base = tempfile.mkdtemp(prefix="routewatch-stream-")
    landing, inbox = os.path.join(base, "landing"), os.path.join(base, "inbox")
    os.makedirs(inbox)
    raw, n_days = _stage_days(spark, odd, landing)
    table = os.path.join(base, "clean")
    hourly = os.path.join(base, "hourly")

    def start_both():
        stream = sp.read_stream(spark, inbox, schemas.RAW_PAYMENTS, max_files=3)
        a = sp.start_ingest(spark, stream, table, os.path.join(base, "ck-ingest"))
        stream = sp.read_stream(spark, inbox, schemas.RAW_PAYMENTS, max_files=5)
        b = sp.start_hourly_volume(spark, stream, hourly, os.path.join(base, "ck-hourly"))
        _wait(a)
        _wait(b)

    _arrive(landing, inbox, 0, n_days // 2)
    start_both()
    _arrive(landing, inbox, n_days // 2, n_days)
    start_both()
    start_both()

    expected = clean_payments(raw)
    got = sp.clean_table(spark, table)
    assert_same(got.select(*schemas.names(schemas.CLEAN_PAYMENTS)), expected.toPandas())
    counts = sp.CountsTable(spark, hourly, ["hour_of_day"], ["n"], sp.HOURLY_SCHEMA).current()
    assert_same(counts, hourly_volume(with_time_features(expected)).toPandas())


def test_alert_stream_emits_each_high_row_once_across_republished_files(spark, odd):
    import shutil

    from routewatch.streaming import alerts as al
    from routewatch.sources.forecasts import clean_snapshots

    base = tempfile.mkdtemp(prefix="routewatch-alerts-")
    inbox, table, ck = os.path.join(base, "inbox"), os.path.join(base, "alerts"), os.path.join(base, "ck")
    os.makedirs(inbox)
    source = os.path.join(odd, "forecast_snapshots.parquet")
    shutil.copy(source, os.path.join(inbox, "run-a.parquet"))
    _wait(al.start_alerts(spark, sp.read_stream(spark, inbox, schemas.FORECAST_SNAPSHOTS), table, ck))
    shutil.copy(source, os.path.join(inbox, "run-a-again.parquet"))
    _wait(al.start_alerts(spark, sp.read_stream(spark, inbox, schemas.FORECAST_SNAPSHOTS), table, ck))
    got = al.current_alerts(spark, table)
    expected = clean_snapshots(read_table(spark, odd, "forecast_snapshots")).where(F.col("failure_risk") == "High")
    assert got.count() == expected.count()
    assert got.select("run_id", "route", "channel", "time_window_label", "provider").distinct().count() == got.count()


class _State:
    """What a group keeps between batches."""

    exists, kept = False, None

    @property
    def get(self):
        return self.kept

    def update(self, value):
        self.exists, self.kept = True, value


def test_one_group_updates_many_transactions_at_once():
    """Payments made up for the test: a first batch, then one correction, one repeat and one late older version."""
    def batch(rows):
        return iter([pd.DataFrame(rows, columns=["txn_id", "ingested_us", "valid", "step", "type", "amount"])])

    state, many = _State(), range(1, 20_001)
    first = pd.concat(sp._latest_changes((0,), batch([(i, 100, True, i % 50, "PAYMENT", 1.5) for i in many]), state))
    assert sorted(first["txn_id"]) == list(many) and not first["prev_valid"].any() and first["prev_step"].isna().all()
    second = pd.concat(sp._latest_changes((0,), batch([
        (7, 150, True, 3, "DEBIT", 2.0), (7, 200, False, None, None, 2.5), (8, 100, True, 9, "DEBIT", 9.0), (9, 50, True, 9, "DEBIT", 9.0)]), state))
    assert second.astype(object).where(second.notna(), None).values.tolist() == [[7, True, 7, "PAYMENT", 1.5, False, None, None, 2.5]]
    assert not list(sp._latest_changes((0,), batch([(7, 150, True, 3, "DEBIT", 2.0)]), state))
