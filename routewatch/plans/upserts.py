"""Merging newly arrived deliveries into the clean transactions table in daily batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewatch.plans.inputs import log
from routewatch.session import RunFolder
from routewatch.sources.tables import read_table
from routewatch.streaming.payments import clean_table, merge_deliveries


def stage_by_arrival_day(raw: DataFrame, landing: str) -> None:
    """Store the feed partitioned by calendar day of arrival, one folder per daily batch."""
    raw.withColumn("arrival_day", F.to_date("ingested_at")).write.mode("overwrite") \
        .partitionBy("arrival_day").parquet(landing)


def merge_daily_batches(spark: SparkSession, landing: str, table_path: str, since: date | None = None) -> list:
    """Merge each day's deliveries in day order, from ``since`` on; returns the days."""
    staged = spark.read.parquet(landing)
    days = sorted(r["arrival_day"] for r in staged.select("arrival_day").distinct().collect())
    days = [day for day in days if since is None or day >= since]
    for day in days:
        merge_deliveries(spark, staged.where(F.col("arrival_day") == F.lit(day)).drop("arrival_day"), table_path)
    return days


def upsert_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed day by day, then the last day again, as after a stop: that changes nothing."""
    run = RunFolder(spark, "upsert_payments")
    landing, table_path = run.table("landing"), run.table("clean")
    stage_by_arrival_day(read_table(spark, data_dir, "payments"), landing)
    days = merge_daily_batches(spark, landing, table_path)
    log.info("merged %d daily batches", len(days))
    if days:
        merge_daily_batches(spark, landing, table_path, since=days[-1])
    return clean_table(spark, table_path)
