"""Saving a fitted stress model and scoring new transactions from the saved copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewatch.operators import stress as st
from routewatch.operators.small import local_table


def save_baseline(baseline: st.StressBaseline, path: str) -> None:
    """Store the cell table (with route fragility) and the thresholds as two small tables."""
    cells = baseline.cells.join(baseline.routes, "route_id", "left")
    cells.coalesce(1).write.mode("overwrite").parquet(f"{path}/cells")
    spark = baseline.cells.sparkSession
    st.thresholds_frame(spark, baseline).coalesce(1).write.mode("overwrite").parquet(f"{path}/thresholds")


def load_baseline(spark: SparkSession, path: str) -> st.StressBaseline:
    cells = local_table(spark, spark.read.parquet(f"{path}/cells"), st.MAX_CELLS, "saved cells")
    t = spark.read.parquet(f"{path}/thresholds").first()
    routes = cells.select("route_id", "fragility").distinct()
    return st.StressBaseline(
        cells.drop("fragility"), cells.limit(0), routes, int(t["n"]),
        t["high_threshold"], t["medium_threshold"],
    )


def score_with_baseline(tx: DataFrame, baseline: st.StressBaseline) -> DataFrame:
    """Stress and band of new rows from saved cell statistics; unknown cells give nulls.

    The hour weight is the row's own; fragility comes from the saved route table.
    """
    cells = F.broadcast(baseline.cells.select("route_id", "time_window", "vol_norm", "amt_norm"))
    routes = F.broadcast(baseline.routes.select("route_id", F.col("fragility").alias("route_fragility")))
    out = tx.drop("vol_norm", "amt_norm", "route_fragility").join(cells, ["route_id", "time_window"], "left")
    out = out.join(routes, "route_id", "left")
    score = st.stress_expr(F.col("vol_norm"), F.col("amt_norm"), F.col("hour_risk_weight"),
                           F.col("route_fragility"))
    out = out.withColumn("stress_score", F.when(F.col("vol_norm").isNull(), None).otherwise(score))
    return out.withColumn("band", st.band_expr(F.col("stress_score"), baseline.high_threshold,
                                               baseline.medium_threshold))
