"""Streaming operator alerts: one alert per High forecast row, exactly once, across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from routewatch.functions.text import alert_message, normalise_risk
from routewatch.sources.forecasts import RUN_KEYS
from routewatch.sources.keyed_table import KeyedTable

ALERTS = T.StructType([
    T.StructField("alert_key", T.StringType()),
    T.StructField("run_id", T.LongType()), T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("route", T.StringType()), T.StructField("channel", T.StringType()),
    T.StructField("time_window_label", T.StringType()), T.StructField("provider", T.StringType()),
    T.StructField("message", T.StringType()),
])


def alert_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ALERTS, "alert_key", "published_at")


def high_alerts(snapshots: DataFrame) -> DataFrame:
    """Alert rows for High forecast rows, keyed by run and group (works on batch or stream)."""
    high = snapshots.where(normalise_risk(F.col("failure_risk")) == "High")
    return high.select(
        F.to_json(F.struct(*RUN_KEYS)).alias("alert_key"),
        "run_id", "published_at", "route", "channel", "time_window_label", "provider",
        alert_message(F.col("channel"), F.col("route"), F.col("provider"), F.col("time_window_label"),
                      F.col("reason"), F.col("recommended_action")).alias("message"),
    )


def start_alerts(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append each new High row of the published runs to the alert table, once."""
    table = alert_table(spark, table_path)

    def sink(batch: DataFrame, epoch: int) -> None:
        table.merge(batch)

    deduped = high_alerts(stream).dropDuplicates(["alert_key"])
    writer = deduped.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_alerts(spark: SparkSession, path: str) -> DataFrame:
    return alert_table(spark, path).current().drop("alert_key")
