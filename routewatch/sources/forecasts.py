"""Published forecast tables: display-header files and the forecast history.

A forecast run holds one row per group (route, channel, time window, provider).
Snapshots may repeat rows identically and spell the risk level in any case with
padding; cleaning keeps one row per group and run with High, Medium or Low, and
quarantines rows whose level is none of them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewatch.functions.text import normalise_risk
from routewatch.session import path_exists
from routewatch.sources import schemas
from routewatch.sources.tables import read_csv, write_csv

GROUP_KEYS = ("route", "channel", "time_window_label", "provider")
RUN_KEYS = ("run_id",) + GROUP_KEYS


def normalised_snapshots(raw: DataFrame) -> DataFrame:
    """Snapshots with identical repeats once and the risk level normalised (null if unknown).

    Rows equal in run and group are copies, so one row per (run, group) remains.
    """
    return (
        raw.dropDuplicates(list(RUN_KEYS))
        .withColumn("raw_failure_risk", F.col("failure_risk"))
        .withColumn("failure_risk", normalise_risk(F.col("failure_risk")))
    )


def clean_snapshots(raw: DataFrame) -> DataFrame:
    """The clean forecast history: one row per (run, group) with a known risk level."""
    return (
        normalised_snapshots(raw)
        .where(F.col("failure_risk").isNotNull())
        .select(*schemas.names(schemas.FORECAST_SNAPSHOTS))
    )


def quarantined_snapshots(raw: DataFrame) -> DataFrame:
    """Rows whose risk level is not High, Medium or Low, as delivered."""
    return (
        normalised_snapshots(raw)
        .where(F.col("failure_risk").isNull())
        .select(*[c for c in schemas.names(schemas.FORECAST_SNAPSHOTS) if c != "failure_risk"],
                F.col("raw_failure_risk").alias("failure_risk"))
    )


def to_display_headers(forecast: DataFrame) -> DataFrame:
    """Rename forecast columns to the display headers of the published file."""
    return forecast.select(*[F.col(c).alias(h) for c, h in schemas.FORECAST_HEADERS])


def write_forecast_file(forecast: DataFrame, path: str) -> None:
    """Write the forecast as a text table with display headers, overwriting."""
    write_csv(to_display_headers(forecast).coalesce(1), path)


def read_forecast_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a forecast file with display headers into the declared column names."""
    header_schema = schemas.FORECAST
    from pyspark.sql import types as T
    display = T.StructType([
        T.StructField(h, header_schema[c].dataType) for c, h in schemas.FORECAST_HEADERS
    ])
    df = read_csv(spark, path, display)
    return df.select(*[F.col(h).alias(c) for c, h in schemas.FORECAST_HEADERS])


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Read published snapshot files (display headers plus run_id, published_at)."""
    from pyspark.sql import types as T
    fields = [T.StructField("run_id", T.LongType()), T.StructField("published_at", T.TimestampNTZType())]
    fields += [T.StructField(h, schemas.FORECAST[c].dataType) for c, h in schemas.FORECAST_HEADERS]
    df = (spark.read.schema(T.StructType(fields)).option("header", True)
          .option("enforceSchema", False).csv(path))
    return df.select("run_id", "published_at",
                     *[F.col(h).alias(c) for c, h in schemas.FORECAST_HEADERS])


def append_new_runs(spark: SparkSession, clean: DataFrame, history_path: str) -> int:
    """Append to the stored history only the runs it does not hold yet.

    Returns the number of rows appended. Rerunning with the same input appends nothing.
    """
    if path_exists(spark, history_path):
        stored = spark.read.parquet(history_path).select("run_id").distinct()
        new_rows = clean.join(stored, "run_id", "left_anti")
    else:
        new_rows = clean
    new_rows = new_rows.select(*schemas.names(schemas.FORECAST_SNAPSHOTS))
    counted = new_rows.cache()
    n = counted.count()
    if n:
        counted.write.mode("append").parquet(history_path)
    counted.unpersist()
    return n


def publish_run(spark: SparkSession, forecast: DataFrame, history_path: str,
                run_id: int | None = None, published_at: datetime | None = None) -> DataFrame:
    """Append a forecast as a new run of the history, with a run id and publication time.

    The run id defaults to one more than the greatest stored id.
    """
    if run_id is None:
        if path_exists(spark, history_path):
            top = spark.read.parquet(history_path).agg(F.max("run_id")).first()[0]
            run_id = 1 if top is None else int(top) + 1
        else:
            run_id = 1
    stamp = published_at or datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)
    run = forecast.select(
        F.lit(run_id).cast("long").alias("run_id"),
        F.lit(stamp).cast("timestamp_ntz").alias("published_at"),
        *[F.col(c) for c in schemas.names(schemas.FORECAST)],
    )
    append_new_runs(spark, run, history_path)
    return run
