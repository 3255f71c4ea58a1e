"""Importing transactions from the payment system's own CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewatch.functions.text import normalise_channel
from routewatch.plans.inputs import log
from routewatch.session import RunFolder
from routewatch.sources import schemas
from routewatch.sources.csv_records import read_records
from routewatch.sources.payments import failed_rule

#: An exported record: a payment without key and arrival time.
EXPORTED = T.StructType([f for f in schemas.RAW_PAYMENTS.fields if f.name not in ("txn_id", "ingested_at")])


def import_transaction_csv(spark: SparkSession, path: str, run: RunFolder | None = None) -> DataFrame:
    """Load exported CSV files into a clean transactions table with keys of its own.

    Records have no key, so equal records are separate transactions. Each valid one gets a
    ``txn_id`` that is stored with it. Invalid ones go to the run's table
    ``quarantined_records``, with the first failed rule and the text of the record.
    """
    run = run or RunFolder(spark, "import_transaction_csv")
    rows = read_records(spark, path, EXPORTED).withColumn("raw_type", F.col("type")).withColumn("type", normalise_channel(F.col("type")))
    rows = rows.withColumn("reason", failed_rule(F.col("step"), F.col("type"), F.col("amount")))
    stored = run.materialize(rows.withColumn("txn_id", F.monotonically_increasing_id()), "records")
    clean = run.materialize(stored.where("reason is null").select("txn_id", *schemas.names(EXPORTED)), "clean_payments")
    invalid = run.materialize(stored.where("reason is not null").select("reason", "raw_type", "step", "amount", "record"), "quarantined_records")
    log.info("imported %s records, quarantined %s", clean.count(), invalid.count())
    run.discard("records")
    return clean
