"""Exact deduplication in two passes over a Bloom filter.

The first pass counts how often each cell of the filter is hit and keeps one bit for
every cell hit twice or more. The second pass looks up each text's cells: a text with a
cell hit only once has no copy and passes straight through. Only the others are shuffled
and grouped by their SHA-256. The filter has a fixed number of cells, so what is sent to
the executors never exceeds 16 MB; with more texts than cells more rows take the
grouping, and the result stays the same.

Null texts count as empty. Texts that differ only in the length or kind of their white
space are equal. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewatch.llm import bit_filter, tables

def fingerprint(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text with each run of white space made one space."""
    spaces = r"[\x20\x09-\x0D]+"
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), spaces, " ").cast("binary"), 256)


def find_copies(docs: DataFrame) -> DataFrame:
    """For every row of (doc_id, text): the row that stays for its text, and how many share it."""
    rows = tables.stored(docs.select("doc_id", fingerprint(F.col("text")).alias("text_sha256")), "fingerprints")
    pieces = tables.stored(bit_filter.build(rows, "text_sha256", least_hits=2), "repeated_cells")
    marked = bit_filter.mark(rows, "text_sha256", pieces, "maybe_repeated")
    groups = tables.stored(
        marked.where("maybe_repeated").groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "groups")
    single = marked.where("not maybe_repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    shared = marked.where("maybe_repeated").join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", "text_sha256")
    return single.unionByName(shared).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row per text, the one with the smallest doc_id, with all its columns.

    Of rows repeated with the same doc_id and text one stays. A row without doc_id stays
    only when no copy has one.
    """
    keyed = docs.withColumn("__key", fingerprint(F.col("text")))
    pieces = tables.stored(bit_filter.build(keyed, "__key", least_hits=2), "repeated_cells")
    marked = bit_filter.mark(keyed, "__key", pieces, "maybe_repeated")
    row = F.struct(*[F.col(c) for c in docs.columns])
    first = F.struct(F.col("doc_id").isNull(), F.col("doc_id"))
    shared = marked.where("maybe_repeated").groupBy("__key").agg(F.min_by(row, first).alias("row")).select("row.*")
    return marked.where("not maybe_repeated").select(*docs.columns).unionByName(shared)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one word for word, and which copy of each stays."""
    return find_copies(tables.read(spark, data_dir, "documents"))


#: What exact_copies returns, for DuckDB.
EXACT_COPIES = r"""
with t as (
  select doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) as text_sha256
  from documents)
select doc_id, min(doc_id) over w as keep_id, count(*) over w as group_size,
       doc_id = min(doc_id) over w as kept, text_sha256
from t window w as (partition by text_sha256)
"""
