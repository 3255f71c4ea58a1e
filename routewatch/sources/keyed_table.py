"""Tables fed by batches that may arrive again, and in any order.

Batches are only ever appended. ``KeyedTable`` keeps every version of a key and answers with
the latest, so a batch that is stored twice, or in part and then as a whole, changes nothing.
``CountsTable`` keeps the changes of each batch and adds them up when read. The changes of a
batch are one small file, which appears whole or not at all; when a stop makes a batch run
again, only one of its files counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewatch.session import path_exists


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows under ``path``, none before the first batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class KeyedTable:
    """Versions of rows by key; the one with the greatest ``order`` column is valid."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, order: str):
        self.spark, self.path, self.schema, self.key, self.order = spark, path.rstrip("/"), schema, key, order

    def merge(self, versions: DataFrame) -> None:
        versions.select(*self.schema.names).write.mode("append").parquet(self.path)

    def current(self) -> DataFrame:
        """One row per key: its latest version (one without an order comes before all others)."""
        row = F.struct(*[c for c in self.schema.names if c != self.key])
        latest = _stored(self.spark, self.path, self.schema).groupBy(self.key).agg(
            F.max_by(row, F.struct(self.order)).alias("v"))
        return latest.select(self.key, "v.*").select(*self.schema.names)


class CountsTable:
    """Sums per group, kept as the changes that each batch made."""

    def __init__(self, spark: SparkSession, path: str, keys: list, sums: list, schema: T.StructType):
        self.spark, self.path, self.keys, self.sums, self.schema = spark, path.rstrip("/"), keys, sums, schema

    def apply(self, deltas: DataFrame, batch_id: str) -> None:
        """Add a batch of deltas (keys plus summed columns, one row per group)."""
        deltas.select(*self.schema.names, F.lit(batch_id).alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt")) \
            .coalesce(1).write.mode("append").parquet(self.path)

    def current(self) -> DataFrame:
        """The sums over all batches; groups that are back at zero rows are left out."""
        fields = [*self.schema.fields, T.StructField("batch", T.StringType()), T.StructField("attempt", T.StringType())]
        rows = _stored(self.spark, self.path, T.StructType(fields))
        counted = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
        sums = rows.join(counted, ["batch", "attempt"]).groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.sums])
        return sums.where(F.col(self.sums[0]) != 0).select(
            *[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
