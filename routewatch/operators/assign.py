"""Weighted keyed assignment: split traffic or draw noisy labels repeatably.

Each key (a channel, a route, a stress band) has outcomes with probabilities.
Ordered outcomes take consecutive intervals [lo, hi) of [0, 1) whose lengths are
the probabilities; cumulative bounds are summed in decimal arithmetic so they are
exact, and the last interval ends at exactly 1. A row takes the outcome whose
interval holds its keyed draw. The interval table is small and broadcast; the
facts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewatch.operators.small import local_table

# Outcome tables are configuration: at most this many (key, outcome) rows.
MAX_OUTCOMES = 10_000


def interval_table(spark: SparkSession, weights: DataFrame, key: str, outcome: str,
                   weight: str, order: str) -> DataFrame:
    """Local table (key, outcome, lo, hi) of cumulative intervals per key."""
    w_run = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_last = Window.partitionBy(key).orderBy(F.col(order).desc())
    dec = F.col(weight).cast("decimal(38,18)")
    hi = F.sum(dec).over(w_run)
    table = (
        weights.select(key, outcome, weight, order)
        .withColumn("_hi", hi)
        .withColumn("_is_last", F.row_number().over(w_last) == 1)
        .select(
            F.col(key).alias("_key"),
            F.col(outcome).alias("_outcome"),
            (F.col("_hi") - dec).cast("double").alias("_lo"),
            F.when(F.col("_is_last"), F.lit(1.0)).otherwise(F.col("_hi").cast("double")).alias("_hi"),
        )
    )
    return local_table(spark, table, MAX_OUTCOMES, f"outcomes of {key}")


def weighted_assign(df: DataFrame, key: Column | str, draw: Column, intervals: DataFrame,
                    out: str, missing_error: str | None = None) -> DataFrame:
    """Add column ``out``: the outcome of the row's key whose interval holds ``draw``.

    A key absent from the table gives null, or raises ``missing_error`` when given.
    A null key gives null.
    """
    key = F.col(key) if isinstance(key, str) else key
    staged = df.withColumn("_akey", key).withColumn("_draw", draw)
    iv = F.broadcast(intervals)
    joined = staged.join(
        iv,
        (staged["_akey"] == iv["_key"]) & (staged["_draw"] >= iv["_lo"]) & (staged["_draw"] < iv["_hi"]),
        "left",
    )
    value = F.col("_outcome")
    if missing_error:
        value = F.when(
            F.col("_akey").isNotNull() & F.col("_outcome").isNull(),
            F.raise_error(F.concat(F.lit(missing_error + ": "), F.col("_akey").cast("string"))),
        ).otherwise(value)
    return joined.withColumn(out, value).drop("_akey", "_draw", "_key", "_outcome", "_lo", "_hi")
