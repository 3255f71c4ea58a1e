"""Ingestion of the raw payment feed.

The feed delivers each transaction one or more times: identical repeats, and
later re-sends with corrections. The valid version of a transaction is its
latest delivery (greatest ``ingested_at``); copies with the same ``ingested_at``
are identical. The latest version is then validated; a transaction whose latest
version fails a rule is quarantined with the first failed rule, even when an
older version was valid.

All of it is one aggregation keyed by ``txn_id`` (partial aggregation on the map
side, one shuffle), so it scales with the feed and is independent of delivery
order. ``txn_id`` is a high-cardinality key: no group is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewatch.config import CHANNELS
from routewatch.functions.text import normalise_channel
from routewatch.sources import schemas

# Validation rules in the order they are checked; the first failure is the reason.
RULES = (
    ("missing step", lambda step, typ, amount: step.isNull()),
    ("negative step", lambda step, typ, amount: step < 0),
    ("missing type", lambda step, typ, amount: typ.isNull()),
    ("unknown type", lambda step, typ, amount: ~typ.isin(*CHANNELS)),
    ("missing amount", lambda step, typ, amount: amount.isNull()),
    ("negative amount", lambda step, typ, amount: amount < 0),
)


def failed_rule(step: Column, channel: Column, amount: Column) -> Column:
    """Name of the first failed validation rule, or null for a valid version."""
    out = F.lit(None).cast("string")
    for name, rule in reversed(RULES):
        out = F.when(rule(step, channel, amount), F.lit(name)).otherwise(out)
    return out


# Columns every version needs: the key, the validated fields and the version order.
CORE = ("txn_id", "step", "type", "amount", "ingested_at")


def latest_versions(raw: DataFrame, columns: tuple | None = None, with_counts: bool = False) -> DataFrame:
    """One row per txn_id: the raw columns of its latest delivery plus ``reason``.

    ``type`` is normalised (trimmed, upper case); the text as delivered is kept as
    ``raw_type``. ``reason`` is null when the version is valid. ``columns`` limits
    the carried columns (the core ones are always kept), so a job that needs few
    columns scans and shuffles only those. ``with_counts`` adds ``deliveries`` and
    ``versions`` (distinct ingestion times) per transaction, from the same aggregation.
    """
    wanted = schemas.names(schemas.RAW_PAYMENTS) if columns is None else [
        c for c in schemas.names(schemas.RAW_PAYMENTS) if c in CORE or c in columns]
    cols = [c for c in wanted if c != "txn_id"]
    aggs = [F.max_by(F.struct(*cols), F.col("ingested_at")).alias("v")]
    extra = []
    if with_counts:
        aggs += [F.count(F.lit(1)).alias("deliveries"),
                 F.size(F.collect_set("ingested_at")).cast("long").alias("versions")]
        extra = ["deliveries", "versions"]
    latest = raw.groupBy("txn_id").agg(*aggs).select("txn_id", "v.*", *extra)
    channel = normalise_channel(F.col("type"))
    return latest.select(
        *[F.col(c) for c in wanted if c != "type"],
        channel.alias("type"),
        F.col("type").alias("raw_type"),
        failed_rule(F.col("step"), channel, F.col("amount")).alias("reason"),
        *extra,
    )


def clean_from_latest(latest: DataFrame) -> DataFrame:
    """Valid latest versions in the clean-table layout (the columns present)."""
    present = set(latest.columns)
    return latest.where(F.col("reason").isNull()).select(
        *[c for c in schemas.names(schemas.CLEAN_PAYMENTS) if c in present])


def quarantine_from_latest(latest: DataFrame) -> DataFrame:
    """Invalid latest versions with the first failed rule."""
    return latest.where(F.col("reason").isNotNull()).select(*schemas.names(schemas.QUARANTINED_PAYMENTS))


def clean_payments(raw: DataFrame, columns: tuple | None = None) -> DataFrame:
    """The clean transactions table: one valid latest version per txn_id.

    ``columns`` limits the carried columns beyond txn_id, step, type, amount, ingested_at.
    """
    return clean_from_latest(latest_versions(raw, columns))


def quarantined_payments(raw: DataFrame) -> DataFrame:
    """Transactions whose latest version fails validation, with the reason."""
    return quarantine_from_latest(latest_versions(raw))


def counts_from_latest(latest: DataFrame) -> DataFrame:
    """One row of ingestion counts from ``latest_versions(..., with_counts=True)``."""
    names = ("rows_read", "exact_repeats", "superseded", "quarantined", "kept")
    totals = latest.agg(
        F.sum("deliveries").cast("long").alias("rows_read"),
        F.sum(F.col("deliveries") - F.col("versions")).cast("long").alias("exact_repeats"),
        F.sum(F.col("versions") - 1).cast("long").alias("superseded"),
        F.count_if(F.col("reason").isNotNull()).cast("long").alias("quarantined"),
        F.count_if(F.col("reason").isNull()).cast("long").alias("kept"),
    )
    return totals.select(*[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in names])


def ingestion_counts(raw: DataFrame) -> DataFrame:
    """One row: deliveries read, exact repeats, superseded versions, quarantined, kept.

    Copies share (txn_id, ingested_at), so distinct rows are distinct such pairs.
    """
    return counts_from_latest(latest_versions(raw, columns=(), with_counts=True))
