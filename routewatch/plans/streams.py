"""Streaming jobs over a data folder's tables, each run twice from one checkpoint.

The second start resumes from the checkpoint of the first and finds nothing new,
so the final tables show that a stopped job resumes without losing or doubling
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routewatch.plans.inputs import log
from routewatch.session import RunFolder
from routewatch.sources import schemas
from routewatch.sources.tables import read_table
from routewatch.streaming import alerts as al
from routewatch.streaming import payments as sp


def _twice(start) -> None:
    for attempt in (1, 2):
        query = start()
        query.awaitTermination()
        if query.exception():
            raise query.exception()
        log.info("stream attempt %d finished: %s", attempt, query.lastProgress and query.lastProgress.get("batchId"))


def _payment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.read_stream(spark, data_dir, schemas.RAW_PAYMENTS, table="payments")


def stream_ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payment feed into the keyed clean table; returns the table."""
    run = RunFolder(spark, "stream_ingest_payments")
    _twice(lambda: sp.start_ingest(spark, _payment_stream(spark, data_dir), run.table("clean"),
                                   run.table("checkpoint")))
    return sp.clean_table(spark, run.table("clean"))


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of clean transactions per hour of day from the streaming feed."""
    run = RunFolder(spark, "stream_hourly_volume")
    path = run.table("hourly_volume")
    _twice(lambda: sp.start_hourly_volume(spark, _payment_stream(spark, data_dir), path, run.table("checkpoint")))
    return sp.CountsTable(spark, path, ["hour_of_day"], ["n"], sp.HOURLY_SCHEMA).current()


def stream_cell_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running transaction count and mean log amount per (route, window) from the streaming feed."""
    run = RunFolder(spark, "stream_cell_load")
    path = run.table("cell_load")
    routes = read_table(spark, data_dir, "channel_routes")
    _twice(lambda: sp.start_cell_load(spark, _payment_stream(spark, data_dir), routes, path,
                                      run.table("checkpoint")))
    table = sp.CountsTable(spark, path, ["route_id", "time_window"], ["n", "sum_log"], sp.CELL_SCHEMA).current()
    return sp.cell_load_view(table)


def stream_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator alerts for every High forecast row as runs are published."""
    run = RunFolder(spark, "stream_alert_feed")
    path = run.table("alerts")
    stream = sp.read_stream(spark, data_dir, schemas.FORECAST_SNAPSHOTS, table="forecast_snapshots")
    _twice(lambda: al.start_alerts(spark, stream, path, run.table("checkpoint")))
    return al.current_alerts(spark, path)
