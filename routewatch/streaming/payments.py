"""Streaming ingestion of the payment feed and running aggregates over it.

The feed is read as a file stream with the declared schema. Deliveries may be
repeated, corrected later or arrive late, so a transaction counts once, by its
latest valid version:

* ``start_ingest`` adds the latest version of each micro-batch to a ``KeyedTable`` by
  txn_id. Valid and invalid versions are stored alike, with the reason, so the clean table
  and the quarantine always agree, and a repeated epoch changes nothing.
* ``start_hourly_volume`` and ``start_cell_load`` keep, in Spark's state store
  (checkpointed), the latest version seen of each transaction, for many transactions
  at a time. When a newer version arrives the operator emits a change record
  (previous and new version); the sink turns it into count deltas - minus one
  where the previous version counted, plus one where the new one counts - and
  adds them to a small ``CountsTable``, where each epoch counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from routewatch.config import DEFAULT, RiskConfig
from routewatch.functions.text import normalise_channel
from routewatch.functions.time import hour_of_day, log_amount, time_window
from routewatch.operators import stress as st
from routewatch.sources import schemas
from routewatch.sources.keyed_table import CountsTable, KeyedTable
from routewatch.sources.payments import clean_from_latest, failed_rule, latest_versions, quarantine_from_latest


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, table: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder``, or of one table there: a file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # as a pattern, since a stream cannot start from the plain path of a file
    return reader.parquet(f"{folder.rstrip('/')}/{table}.parque[t]" if table else folder)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ------------------------------------------------------------------ ingestion

VERSIONS = T.StructType([
    *schemas.CLEAN_PAYMENTS.fields, T.StructField("raw_type", T.StringType()), T.StructField("reason", T.StringType())])


def _versions(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, VERSIONS, "txn_id", "ingested_at")


def clean_table(spark: SparkSession, path: str) -> DataFrame:
    """Transactions whose latest version so far is valid."""
    return clean_from_latest(_versions(spark, path).current())


def quarantine_table(spark: SparkSession, path: str) -> DataFrame:
    """Transactions whose latest version so far is invalid, with the reason."""
    return quarantine_from_latest(_versions(spark, path).current())


def merge_deliveries(spark: SparkSession, deliveries: DataFrame, table_path: str) -> None:
    """Merge one batch of deliveries; merging it again changes nothing."""
    _versions(spark, table_path).merge(latest_versions(deliveries))


def start_ingest(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Upsert every micro-batch of the feed into the table of transactions."""
    def sink(batch: DataFrame, epoch: int) -> None:
        merge_deliveries(spark, batch, table_path)

    return _run(stream.writeStream.foreachBatch(sink), checkpoint, available_now)


# ------------------------------------------------------------------ latest-version state

#: Transactions are dealt into so many groups, each updated at once.
GROUPS = 2_048
#: The latest version of each transaction of a group, as a compressed Arrow table.
_STATE = T.StructType([T.StructField("versions", T.BinaryType())])
_VERSION = pa.schema([("txn_id", pa.int64()), ("ingested_us", pa.int64()), ("valid", pa.bool_()), ("step", pa.int64()),
                      ("type", pa.string()), ("amount", pa.float64())])

_CHANGES = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("prev_valid", T.BooleanType()), T.StructField("prev_step", T.LongType()),
    T.StructField("prev_type", T.StringType()), T.StructField("prev_amount", T.DoubleType()),
    T.StructField("new_valid", T.BooleanType()), T.StructField("new_step", T.LongType()),
    T.StructField("new_type", T.StringType()), T.StructField("new_amount", T.DoubleType()),
])


def _packed(versions: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, _VERSION, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(versions)
    return out.getvalue().to_pybytes()


def _latest_changes(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """For one group of transactions: emit (previous, new) where the batch holds a later version than the state."""
    arrived = pd.concat(list(batches), ignore_index=True).sort_values(
        ["txn_id", "ingested_us"], ascending=[True, False], kind="stable").drop_duplicates("txn_id")
    new = pa.Table.from_pandas(arrived[_VERSION.names], _VERSION, preserve_index=False)
    old = pa.ipc.open_stream(state.get[0]).read_all() if state.exists else _VERSION.empty_table()
    at = pd.Index(old["txn_id"].to_numpy()).get_indexer(new["txn_id"].to_numpy())
    known = at >= 0
    later = ~known
    later[known] = new["ingested_us"].to_numpy()[known] > old["ingested_us"].to_numpy()[at[known]]
    if not later.any():
        return
    new, at, known = new.filter(pa.array(later)), at[later], known[later]
    before = old.take(pa.array(at, pa.int64(), mask=~known))  # nulls where there was no version
    stays = np.ones(len(old), bool)
    stays[at[known]] = False
    state.update((_packed(pa.concat_tables([old.filter(pa.array(stays)), new])),))
    changes = {"txn_id": new["txn_id"], "prev_valid": before["valid"].fill_null(False)}
    changes |= {f"prev_{name}": before[name] for name in ("step", "type", "amount")}
    changes |= {f"new_{name}": new[name] for name in ("valid", "step", "type", "amount")}
    yield pa.table(changes).select(_CHANGES.names).to_pandas(integer_object_nulls=True)


def latest_changes(stream: DataFrame) -> DataFrame:
    """Change records (previous and new latest version) of transactions as versions arrive."""
    channel = normalise_channel(F.col("type"))
    staged = stream.select(
        "txn_id",
        F.unix_micros(F.col("ingested_at").cast("timestamp")).alias("ingested_us"),
        failed_rule(F.col("step"), channel, F.col("amount")).isNull().alias("valid"),
        "step", channel.alias("type"), "amount", F.pmod(F.xxhash64("txn_id"), F.lit(GROUPS)).alias("txn_group"),
    )
    return staged.groupBy("txn_group").applyInPandasWithState(
        _latest_changes, _CHANGES, _STATE, "append", GroupStateTimeout.NoTimeout)


def contributions(changes: DataFrame) -> DataFrame:
    """One row per counted version in a batch of change records: -1 for a previous
    version that counted, +1 for a new version that counts (one pass over the changes)."""
    sides = F.array(*[
        F.when(F.col(f"{side}_valid"), F.struct(
            F.col("txn_id"), F.col(f"{side}_step").alias("step"), F.col(f"{side}_type").alias("type"),
            F.col(f"{side}_amount").alias("amount"), F.lit(sign).alias("sign")))
        for side, sign in (("prev", -1), ("new", 1))
    ])
    return changes.select(F.explode(sides).alias("c")).where(F.col("c").isNotNull()).select("c.*")


# ------------------------------------------------------------------ hourly volume

HOURLY_SCHEMA = T.StructType([T.StructField("hour_of_day", T.IntegerType()), T.StructField("n", T.LongType())])


def start_hourly_volume(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Running count of clean transactions per hour of day, updated per micro-batch."""
    counts = CountsTable(spark, table_path, ["hour_of_day"], ["n"], HOURLY_SCHEMA)

    def sink(changes: DataFrame, epoch: int) -> None:
        deltas = contributions(changes).groupBy(
            hour_of_day(F.col("step")).alias("hour_of_day")).agg(F.sum("sign").cast("long").alias("n"))
        counts.apply(deltas, f"epoch-{epoch}")

    return _run(latest_changes(stream).writeStream.foreachBatch(sink), checkpoint, available_now)


# ------------------------------------------------------------------ cell load

CELL_SCHEMA = T.StructType([
    T.StructField("route_id", T.StringType()), T.StructField("time_window", T.IntegerType()),
    T.StructField("n", T.LongType()), T.StructField("sum_log", T.DecimalType(38, 18)),
])


def start_cell_load(spark: SparkSession, stream: DataFrame, channel_routes: DataFrame, table_path: str,
                    checkpoint: str, config: RiskConfig = DEFAULT, available_now: bool = True) -> StreamingQuery:
    """Running volume and summed log amount per (route, window), routes drawn per transaction.

    Sums are kept in decimal so retractions cancel exactly.
    """
    counts = CountsTable(spark, table_path, ["route_id", "time_window"], ["n", "sum_log"], CELL_SCHEMA)
    intervals = st.route_intervals(spark, channel_routes)

    def sink(changes: DataFrame, epoch: int) -> None:
        rows = contributions(changes).select(
            "txn_id", "type", "sign",
            time_window(hour_of_day(F.col("step")), config.time.window_hours).alias("time_window"),
            log_amount(F.col("amount")).cast(T.DecimalType(38, 18)).alias("log_amount"))
        rows = st.assign_routes(rows, intervals, config.draws)
        deltas = rows.groupBy("route_id", "time_window").agg(
            F.sum("sign").cast("long").alias("n"),
            F.sum(F.when(F.col("sign") < 0, -F.col("log_amount")).otherwise(F.col("log_amount")))
            .cast(T.DecimalType(38, 18)).alias("sum_log"))
        counts.apply(deltas, f"epoch-{epoch}")

    return _run(latest_changes(stream).writeStream.foreachBatch(sink), checkpoint, available_now)


def cell_load_view(table: DataFrame) -> DataFrame:
    """Volume and mean log amount per cell from the running sums."""
    return table.select("route_id", "time_window", F.col("n").alias("volume_in_window"),
                        (F.col("sum_log").cast("double") / F.col("n")).alias("avg_log_amount_in_window"))
