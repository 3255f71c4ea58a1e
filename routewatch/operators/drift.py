"""Comparing the values of features in two sets of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewatch.config import MODEL_FEATURES
from routewatch.operators.running import running_totals
from routewatch.session import RunFolder


def feature_drift(vectors: DataFrame, is_recent: Column, names: tuple = MODEL_FEATURES) -> DataFrame:
    """Per feature: number and mean of its values on both sides, and the distance of their distributions.

    The distance is the largest difference between the shares of both sides' values that are
    at most v, over all v: 0 for equal distributions, 1 for values that do not overlap. It is
    null when a side is empty, as is that side's mean.
    """
    values = vectors.select(is_recent.alias("recent"), F.posexplode("features").alias("place", "value")).where("value is not null")
    counts = values.groupBy("place", "value").agg(F.count_if(~F.col("recent")).alias("old"), F.count_if("recent").alias("new"))
    counts = RunFolder(vectors.sparkSession, "feature_drift").materialize(counts, "counts")  # read several times
    totals = counts.groupBy("place").agg(
        F.sum("old").alias("n_reference"), F.sum("new").alias("n_recent"),
        *[F.try_divide(F.sum(F.col("value") * F.col(n)), F.sum(n)).alias(f"{side}_mean") for n, side in (("old", "reference"), ("new", "recent"))])
    apart = running_totals(counts, ["place"], "value", ["old", "new"]).join(F.broadcast(totals), "place").groupBy("place").agg(
        F.max(F.abs(F.try_divide("old_upto", "n_reference") - F.try_divide("new_upto", "n_recent"))).alias("distance"))
    known = vectors.sparkSession.createDataFrame(list(enumerate(names)), "place int, feature string")
    return known.join(totals, "place", "left").join(apart, "place", "left").select(
        "feature", *[F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in ("n_reference", "n_recent")],
        "reference_mean", "recent_mean", "distance")
