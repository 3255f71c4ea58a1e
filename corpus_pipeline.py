"""From crawled documents to token ids, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents that stay, with their
columns; the last one returns token ids. Every stage's result is stored before the next
one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routewatch.llm import bpe, decontamination, exact_dedup, near_duplicates, quality, tables


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.drop_poor(docs, tables.read(spark, data_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.drop_contaminated(docs, tables.read(spark, data_dir, "benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode(docs, bpe.read_ranks())


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_distinct),
    ("near duplicates", keep_one_of_similar),
    ("benchmark passages", keep_uncontaminated),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = tables.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
