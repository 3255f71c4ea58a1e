"""Reading corpus tables, and narrow helper tables of one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewatch.session import RunFolder

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table into a new run folder and read it back.

    Later steps then start from stored rows: they survive lost executors, and a join on
    them lets Spark split the partitions of hot keys.
    """
    return RunFolder(df.sparkSession, "corpus").materialize(df, name)


class Scratch:
    """Helper tables of one computation, each deleted as soon as nothing reads it any more."""

    def __init__(self, spark: SparkSession):
        self.run = RunFolder(spark, "corpus")
        self.names: list[tuple[DataFrame, str]] = []

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        name = f"{name}_{len(self.names)}"
        self.names.append((self.run.materialize(df, name), name))
        return self.names[-1][0]

    def discard(self, *stored: DataFrame) -> None:
        for frame, name in self.names:
            if any(frame is s for s in stored):
                self.run.discard(name)


def bounded_sample(labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` labelled ids, always the same ones: those with the smallest hashes."""
    rows = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    rows = rows.groupBy("doc_id").agg(F.max(label).alias("label"))
    return rows.orderBy(F.xxhash64(F.col("doc_id").cast("long")), "doc_id").limit(most)
