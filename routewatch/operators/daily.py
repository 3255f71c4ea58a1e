"""Forecasts as of many days at once, each from what had arrived by then.

A delivery counts from the day it arrives until a later version of its transaction replaces
it. So each transaction is a short list of versions with the days they are valid for, and one
pass over these covers all days: every statistic gets the day as a further key. The tables
of statistics have one row per day and cell, so they stay small for a limited number of days.
A version counts on many days, so what does not depend on the day is worked out before.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewatch.config import DEFAULT, RISK_LEVELS, RiskConfig
from routewatch.functions.draws import keyed_uniform
from routewatch.functions.numeric import min_max_norm, round9
from routewatch.functions.text import normalise_channel
from routewatch.operators import forecast as fo
from routewatch.operators import stress as st
from routewatch.operators.assign import weighted_assign
from routewatch.operators.running import counted_quantiles
from routewatch.session import RunFolder
from routewatch.sources.payments import failed_rule

DAY = "published_on"


def valid_versions(raw: DataFrame) -> DataFrame:
    """Valid versions (txn_id, step, type, amount) with the first day each counts and the day it is replaced."""
    by_day = raw.groupBy("txn_id", F.to_date("ingested_at").alias("since")).agg(
        F.max_by(F.struct("step", "type", "amount"), "ingested_at").alias("v"))
    until = F.lead("since").over(Window.partitionBy("txn_id").orderBy("since"))
    rows = by_day.withColumn("until", until).select("txn_id", "v.*", "since", "until").withColumn("type", normalise_channel(F.col("type")))
    return rows.where(failed_rule(F.col("step"), F.col("type"), F.col("amount")).isNull())


def with_draws(spark: SparkSession, versions: DataFrame, label_noise: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """Add each version's timeout draw, and the label it gets in each stress band (``label_High`` and so on)."""
    intervals = st.label_intervals(spark, label_noise)
    out = versions.withColumn("timeout_draw", st.timeout_draw(config.draws)).withColumn(
        "label_draw", keyed_uniform("txn_id", config.draws.label_salt, config.draws.seed))
    for level in RISK_LEVELS:
        out = weighted_assign(out, F.lit(level), F.col("label_draw"), intervals, f"label_{level}")
    return out.drop("label_draw")


def on_days(versions: DataFrame, days: list[date]) -> DataFrame:
    """Every version (or group of versions) once for each of the days on which it counts."""
    since, until = F.col("_since"), F.col("_until")
    counts = F.filter(F.array(*[F.lit(d) for d in days]), lambda d: (d >= since) & (until.isNull() | (d < until)))
    spans = versions.select(F.col("since").alias("_since"), F.col("until").alias("_until")).distinct().withColumn("_days", counts)
    found = versions.join(F.broadcast(spans), (F.col("since") == since) & F.col("until").eqNullSafe(until))
    return found.withColumn(DAY, F.explode("_days")).drop("since", "until", "_since", "_until", "_days")


def forecasts(spark: SparkSession, versions: DataFrame, days: list[date], routes: DataFrame, run: RunFolder,
              config: RiskConfig = DEFAULT) -> DataFrame:
    """The forecast of each day, from versions with routes, providers, time features and draws."""
    day, cell = Window.partitionBy(DAY), [DAY, "route_id", "time_window"]
    spans = run.materialize(versions.groupBy(*cell[1:], "provider_id", "hour_risk_weight", "since", "until").agg(
        F.count(F.lit(1)).alias("n"), F.sum("log_amount").alias("amount")), "span_counts")
    fine = run.materialize(on_days(spans, days).groupBy(*cell, "provider_id", "hour_risk_weight").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount")), "day_counts")

    def scaled(name: str):
        return min_max_norm(F.col(name), F.min(name).over(day), F.max(name).over(day))

    cells = fine.groupBy(*cell).agg(F.sum("n").alias("volume"), (F.sum("amount") / F.sum("n")).alias("amount"))
    cells = cells.select(*cell, scaled("volume").alias("vol_norm"), scaled("amount").alias("amt_norm"), (
        F.col("volume") / F.avg("volume").over(Window.partitionBy(DAY, "route_id"))).alias("volume_spike_ratio"))
    groups = fine.groupBy(*cell, "hour_risk_weight").agg(F.sum("n").alias("n")).join(cells, cell).join(
        F.broadcast(routes.select("route_id", F.col("fragility").alias("route_fragility"))), "route_id", "left")
    groups = run.materialize(groups.withColumn("stress_score", st.stress_expr(
        F.col("vol_norm"), F.col("amt_norm"), F.col("hour_risk_weight"), F.col("route_fragility"), config.stress)), "day_groups")
    limits = counted_quantiles(groups.groupBy(DAY, "stress_score").agg(F.sum("n").alias("n")), [DAY], "stress_score", "n",
                               {"high": config.stress.high_quantile, "medium": config.stress.medium_quantile})
    limits = limits.select(DAY, round9(F.col("high")).alias("high"), round9(F.col("medium")).alias("medium"))

    stressed = groups.groupBy(*cell).agg(round9(F.sum(F.col("stress_score") * F.col("n")) / F.sum("n")).alias("mean")).join(limits, DAY)
    last_three = Window.partitionBy(DAY, "route_id").orderBy("time_window").rowsBetween(-2, Window.currentRow)
    stressed = stressed.select(*cell, "high", "medium", F.avg((F.col("mean") >= F.col("high")).cast("double")).over(last_three)
                               .alias("rolling_failure_rate"))
    groups = run.materialize(groups.drop("n", "vol_norm", "amt_norm").join(stressed, cell), "day_statistics")
    loads = fine.groupBy(DAY, "provider_id", "time_window").agg(F.sum("n").alias("load"))
    loads = run.materialize(loads.select(DAY, "provider_id", "time_window", scaled("load").alias("provider_load_norm")), "day_loads")

    features = on_days(versions, days).join(F.broadcast(groups), [*cell, "hour_risk_weight"]).join(F.broadcast(loads), [DAY, "provider_id", "time_window"])
    features = st.with_timeouts(features, config.timeout, config.draws, F.col("timeout_draw"))
    band, label = st.band_expr(F.col("stress_score"), F.col("high"), F.col("medium")), F.lit(None).cast("string")
    for level in RISK_LEVELS:
        label = F.when(band == level, F.col(f"label_{level}")).otherwise(label)
    features = features.withColumn("failure_risk", label)
    keys = (DAY, *[k for k, _ in fo.KEY_SOURCES])
    return fo.forecast_rows(fo.signals(fo.fine_sums(features, "failure_risk", (DAY,)), keys, config.rules), keys)
