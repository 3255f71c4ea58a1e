"""Connected components of a table of links, by spreading the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewatch.llm import tables


def components(links: DataFrame) -> DataFrame:
    """For every id in links (a, b): ``component``, the smallest id it reaches.

    Each step gives an id the smallest component among its neighbours, then the component
    of that one, so long chains shorten quickly. Every step is a stored table.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = tables.stored(both.where("a <> b").distinct(), "links")
    found = tables.stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")), "components")
    while True:
        near = both.join(found.select(F.col("a").alias("b"), "component"), "b").groupBy("a").agg(
            F.min("component").alias("near"))
        step = found.join(near, "a").select("a", "component", F.least("component", "near").alias("best"))
        further = found.select(F.col("a").alias("best"), F.col("component").alias("beyond"))
        step = step.join(further, "best", "left").select(
            "a", F.col("component").alias("before"), F.coalesce(F.least("best", "beyond"), "best").alias("component"))
        step = tables.stored(step, "components")
        found = step.select("a", "component")
        if step.where("component <> before").isEmpty():
            return found.select(F.col("a").alias("doc_id"), "component")
