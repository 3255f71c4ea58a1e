"""Exploratory profiles of the clean transactions: histograms, counts and box statistics."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewatch.functions.numeric import percent
from routewatch.operators.quantiles import exact_quantiles


def histogram(spark: SparkSession, df: DataFrame, value: str, bins: int = 80) -> DataFrame:
    """Equal-width histogram from the smallest to the largest value, empty bins kept.

    Bin k covers [lo + (k - 1) w, lo + k w); the last bin also holds the maximum. A
    constant column spans its value plus and minus 0.5.
    """
    lo, hi = df.agg(F.min(value), F.max(value)).first()
    if lo is None:
        return spark.range(1, bins + 1).select(
            F.col("id").cast("int").alias("bin"), F.lit(None).cast("double").alias("bin_lo"),
            F.lit(None).cast("double").alias("bin_hi"), F.lit(0).cast("long").alias("n"))
    lo, hi = float(lo), float(hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    v = F.col(value)
    k0 = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(1)), F.lit(bins))
    k = (F.when(v < F.lit(lo) + (k0 - 1) * F.lit(w), k0 - 1)
         .when((k0 < bins) & (v >= F.lit(lo) + k0 * F.lit(w)), k0 + 1)
         .otherwise(k0))
    counts = df.where(v.isNotNull()).groupBy(k.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("bin_lo"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per value, one-decimal share, and rank by frequency (ties by value)."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        column, "n",
        percent(F.col("n"), F.sum("n").over(Window.partitionBy()), 1).alias("pct"),
        F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(column))).alias("count_rank"),
    )


def hourly_volume(tx: DataFrame) -> DataFrame:
    """Transactions per hour of day, pooled over days; hours without traffic have no row."""
    return tx.groupBy("hour_of_day").agg(F.count(F.lit(1)).alias("n"))


def _box_schema(group_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("_grp", group_type), T.StructField("n", T.LongType()),
        T.StructField("q1", T.DoubleType()), T.StructField("median", T.DoubleType()),
        T.StructField("q3", T.DoubleType()),
    ])


def _whiskers(df: DataFrame, group: str, value: str, quartiles: DataFrame) -> DataFrame:
    """Whiskers at the furthest values within 1.5 IQR of the quartiles, and outlier counts.

    ``quartiles`` is keyed by ``_grp``; the fences are broadcast to one more scan.
    """
    q = quartiles.withColumn("_iqr", F.col("q3") - F.col("q1")).withColumn(
        "_lo_f", F.col("q1") - F.lit(1.5) * F.col("_iqr")).withColumn(
        "_hi_f", F.col("q3") + F.lit(1.5) * F.col("_iqr"))
    v = F.col(value)
    fences = F.broadcast(q.select("_grp", "_lo_f", "_hi_f"))
    joined = df.where(v.isNotNull()).join(fences, df[group] == fences["_grp"])
    w = joined.groupBy("_grp").agg(
        F.min(F.when(v >= F.col("_lo_f"), v)).alias("whisker_lo"),
        F.max(F.when(v <= F.col("_hi_f"), v)).alias("whisker_hi"),
        F.count_if((v < F.col("_lo_f")) | (v > F.col("_hi_f"))).cast("long").alias("n_outliers"),
    )
    return q.join(w, "_grp", "left").select(
        F.col("_grp").alias(group), "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")


def box_stats(spark: SparkSession, df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact quartiles (linear interpolation), whiskers and outlier counts per group."""
    qs = exact_quantiles(spark, df, group, value, (0.25, 0.5, 0.75))
    rows = [(g, n, *q) for g, (n, q) in qs.items()]
    quartiles = spark.createDataFrame(rows, _box_schema(df.schema[group].dataType))
    return _whiskers(df, group, value, quartiles)


def approx_box_stats(spark: SparkSession, df: DataFrame, group: str, value: str,
                     accuracy: int = 10_000) -> DataFrame:
    """Box statistics whose quartiles are actual values, from mergeable quantile sketches.

    A quartile lies within 0.001 n ranks of p (n - 1), or within half a rank in small
    groups. The sketch rounds ranks up, so the first quartile is taken from above.
    """
    upper = F.percentile_approx(value, [0.5, 0.75], accuracy)
    quartiles = df.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("_grp")).agg(
        F.count(F.lit(1)).alias("n"), (-F.percentile_approx(-F.col(value), 0.75, accuracy)).alias("q1"),
        upper[0].alias("median"), upper[1].alias("q3"))
    return _whiskers(df, group, value, quartiles)
