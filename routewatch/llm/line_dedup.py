"""Line deduplication that can be undone: cuckoo filters over exact reference counts.

``LineIndex`` keeps, in stored tables, which documents hold which line (the exact
references) and, sharded by the line's hash, a cuckoo filter of all known lines. A new
batch asks the filters first: only lines they may know are looked up in the exact table,
which decides. Every line has one mark, in the filter of the batch that brought it.
Unlike a Bloom filter, a cuckoo filter can forget a line, so documents can be removed
again and lines they had claimed return to the next document that holds them.

A line's key is the line without white space at its ends and with A to Z lower-cased.
Keys shorter than ``MIN_LENGTH`` characters are never counted or dropped. A null or empty
text is one empty line. A document inserted twice counts once. An empty table adds no line.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewatch.llm import bit_filter, tables

MIN_LENGTH = 10
#: Lines that one filter is meant for; the number of filters follows the number of lines.
LINES_PER_SHARD = 200_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class CuckooFilter:
    """Set of 64-bit hashes with deletion: 16-bit marks in buckets of four, two buckets per hash.

    Never denies a hash that is in it. Made in one go from all its hashes, at a size where
    every mark finds a place; afterwards hashes can only be removed.
    """

    def __init__(self, buckets: int, slots: np.ndarray | None = None):
        self.buckets = buckets
        self.slots = (np.zeros(4 * buckets, np.uint16) if slots is None else slots).tolist()

    @classmethod
    def of(cls, hashes: list[int]) -> CuckooFilter:
        buckets = 1
        while buckets * 3 < len(hashes):
            buckets *= 2
        while True:
            made = cls(buckets)
            if all(made._add(h) for h in hashes):
                return made
            buckets *= 2

    def _places(self, h: int) -> tuple[int, int, int]:
        mark = (h >> 48 & 0xFFFF) or 1
        first = h & self.buckets - 1
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ mark * 0x5BD1E995) & self.buckets - 1

    def __contains__(self, h: int) -> bool:
        mark, a, b = self._places(h)
        return mark in self.slots[4 * a:4 * a + 4] or mark in self.slots[4 * b:4 * b + 4]

    def _add(self, h: int) -> bool:
        """Add a hash; false when there is no room."""
        mark, at, other = self._places(h)
        for bucket in (at, other):
            for slot in range(4 * bucket, 4 * bucket + 4):
                if not self.slots[slot]:
                    self.slots[slot] = mark
                    return True
        for turn in range(500):  # move marks to their other bucket until one finds room
            slot = 4 * at + turn % 4
            self.slots[slot], mark = mark, self.slots[slot]
            at = self._other(at, mark)
            for slot in range(4 * at, 4 * at + 4):
                if not self.slots[slot]:
                    self.slots[slot] = mark
                    return True
        return False

    def remove(self, h: int) -> None:
        mark, a, b = self._places(h)
        for slot in (*range(4 * a, 4 * a + 4), *range(4 * b, 4 * b + 4)):
            if self.slots[slot] == mark:
                self.slots[slot] = 0
                return

    def tobytes(self) -> bytes:
        return np.array(self.slots, np.uint16).tobytes()

    @classmethod
    def frombytes(cls, data: bytes) -> CuckooFilter:
        slots = np.frombuffer(data, np.uint16)
        return cls(len(slots) // 4, slots)


def line_references(docs: DataFrame) -> DataFrame:
    """One row per document and distinct countable line: doc_id and the line's 128-bit ``line``."""
    key = F.translate(F.btrim(F.col("line"), F.lit(tables.SPACES)), _UPPER, _LOWER)
    lines = docs.where("doc_id is not null").select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    return lines.select("doc_id", key.alias("key")).where(F.length("key") >= MIN_LENGTH).select(
        "doc_id", F.substring(F.unhex(F.sha2(F.col("key").cast("binary"), 256)), 1, 16).alias("line")).distinct()


class LineIndex:
    """Reference counts of lines over documents that come and go.

    Every batch adds one filter per shard, for the lines that are new with it.
    """

    def __init__(self, spark: SparkSession, shards: int = 1):
        self.shards, self.batches = shards, 0
        self.references = spark.createDataFrame([], "doc_id long, line binary")
        self.counts = spark.createDataFrame([], "line binary, holders long, first_id long, batch int")
        self.filters = spark.createDataFrame([], "batch int, shard int, filter binary")

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64("line"), F.lit(self.shards)).cast("int").alias("shard")

    def _ask(self, lines: DataFrame) -> DataFrame:
        """Of the distinct lines those that the filters may know."""

        def asked(own: pd.DataFrame, kept: pd.DataFrame) -> pd.DataFrame:
            filters = [CuckooFilter.frombytes(data) for data in kept["filter"]]
            return own.loc[[any(_hash(line) in f for f in filters) for line in own["line"]], ["line"]]

        return lines.select(self._shard(), "line").groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInPandas(
            asked, "line binary")

    def _learn(self, lines: DataFrame) -> None:
        """Add this batch's filters, made of lines that are new."""
        batch = self.batches

        def learnt(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
            made = CuckooFilter.of([_hash(line) for line in own["line"]])
            return pd.DataFrame({"batch": [batch], "shard": [key[0]], "filter": [made.tobytes()]})

        self.filters = self.filters.unionByName(tables.stored(
            lines.select(self._shard(), "line").groupBy("shard").applyInPandas(learnt, self.filters.schema), "filters"))

    def _forget(self, lines: DataFrame) -> None:
        """Take the marks of lines, with their batch, out of the filters."""

        def forgotten(own: pd.DataFrame, kept: pd.DataFrame) -> pd.DataFrame:
            filters = [CuckooFilter.frombytes(data) for data in kept["filter"]]
            for line in own["line"]:
                filters[0].remove(_hash(line))
            return kept.assign(filter=[f.tobytes() for f in filters])

        self.filters = tables.stored(
            lines.select("batch", self._shard(), "line").groupBy("batch", "shard")
            .cogroup(self.filters.groupBy("batch", "shard")).applyInPandas(forgotten, self.filters.schema), "filters")

    def insert(self, docs: DataFrame) -> None:
        """Add the lines of new documents."""
        new = tables.stored(line_references(docs), "references")
        counted = _count(new)
        batch = F.lit(self.batches).alias("batch")
        if self.batches:
            known = tables.stored(self.counts.join(self._ask(counted.select("line")), "line", "left_semi"), "known_lines")
            self._learn(counted.join(known, "line", "left_anti"))
            merged = counted.select("*", batch).unionByName(known).groupBy("line").agg(
                F.sum("holders").alias("holders"), F.min("first_id").alias("first_id"), F.min("batch").alias("batch"))
            self.counts = tables.stored(merged.unionByName(self.counts.join(known, "line", "left_anti")), "counts")
        else:
            self._learn(counted)
            self.counts = counted.select("*", batch)
        self.references = self.references.unionByName(new)
        self.batches += 1

    def remove(self, ids: DataFrame) -> None:
        """Take out documents (a column doc_id); their lines pass to the next document that holds them."""
        gone = tables.stored(self.references.join(ids, "doc_id", "left_semi").select("line").distinct(), "gone")
        self.references = tables.stored(self.references.join(ids, "doc_id", "left_anti"), "references")
        left = _count(self.references.join(gone, "line", "left_semi")).join(self.counts.select("line", "batch"), "line")
        self._forget(self.counts.join(gone, "line", "left_semi").join(left, "line", "left_anti"))
        self.counts = tables.stored(self.counts.join(gone, "line", "left_anti").unionByName(left), "counts")

    def dropped(self) -> DataFrame:
        """Per document that loses lines: doc_id and ``drop``, the lines that an earlier one holds."""
        shared = tables.stored(self.counts.where("holders > 1").select("line", "first_id"), "shared_lines")
        return tables.stored(self.references.join(shared, "line").where("doc_id <> first_id").groupBy("doc_id").agg(
            F.collect_list("line").alias("drop")), "dropped_lines")

    def clean(self, docs: DataFrame) -> DataFrame:
        """Per row: doc_id, n_lines, n_dropped and ``text``, the lines that stay."""
        dropped = self.dropped()
        docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        some, others = bit_filter.split(docs, "doc_id", dropped.select("doc_id"))

        def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for doc_id, text, drop in zip(batch["doc_id"], batch["text"], batch["drop"]):
                    lines, drop = text.split("\n"), set() if drop is None else {bytes(x) for x in drop}
                    kept = [x for x in lines if line_key(x) not in drop] if drop else lines
                    rows.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
                yield pd.DataFrame(rows, columns=["doc_id", "n_lines", "n_dropped", "text"])

        whole = others.select("doc_id", F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
                              F.lit(0).cast("long").alias("n_dropped"), "text")
        return some.join(dropped, "doc_id", "left").mapInPandas(
            cut, "doc_id long, n_lines long, n_dropped long, text string").unionByName(whole)


def _count(references: DataFrame) -> DataFrame:
    return tables.stored(references.groupBy("line").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("first_id")), "line_counts")


def _hash(line: bytes) -> int:
    return int.from_bytes(line[:8], "little")


def line_key(line: str) -> bytes | None:
    """The key of a line as in ``line_references``."""
    key = line.strip(tables.SPACES)
    return sha256(key.encode().lower()).digest()[:16] if len(key) >= MIN_LENGTH else None


def repeated_lines(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """What remains of each document once lines that an earlier document holds are gone.

    Each of the ``batches`` in which the table is inserted asks the filters of those before it.
    """
    docs = tables.read(spark, data_dir, "documents")
    n_lines = docs.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1)).first()[0] or 0
    index = LineIndex(spark, shards=1 + n_lines // LINES_PER_SHARD)
    for batch in range(batches):
        index.insert(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


#: What repeated_lines returns, for DuckDB.
REPEATED_LINES = r"""
with lines as (
  select doc_id, unnest(string_split(coalesce(text, ''), chr(10))) as line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) as place
  from documents),
keyed as (
  select *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as key
  from lines),
shared as (
  select key, min(doc_id) as first_id from keyed where length(key) >= 10
  group by key having count(distinct doc_id) > 1),
marked as (
  select k.*, s.key is not null and k.doc_id <> s.first_id as gone from keyed k left join shared s using (key))
select doc_id, count(*) as n_lines, count(*) filter (gone) as n_dropped,
       sha256(coalesce(string_agg(line, chr(10) order by place) filter (not gone), '')) as kept_sha256
from marked group by doc_id
"""
