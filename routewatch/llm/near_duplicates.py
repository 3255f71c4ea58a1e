"""Near duplicates by Jaccard similarity of five-word shingles: an exact prefix-tree join.

Two texts link when their sets share at least four fifths of their union. All sets are
put in one global order, widespread shingles last. Sets that link then share a shingle
among their first fifth, so only documents that meet there are compared. Equal sets are one
class from the start, however many copies there are. ``set_links`` compares the classes
that meet, by walks through a prefix tree, and no link between different texts is lost.

Null or empty texts have no shingles and are linked with nothing. Texts under five words
are one shingle, the whole sequence. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewatch.llm import bit_filter, tables
from routewatch.llm.set_links import MAX_WIDESPREAD, GlobalOrder, SetLinks, beside, of_documents
from routewatch.llm.shingles import chunks, mix, shingle_sets


#: Shingles of different sets that a task counts at a time to find the widespread ones.
COUNTED = 2_000_000


def _repeated(sets: list[np.ndarray]) -> pd.DataFrame:
    """The shingles that several of the sets have, each with minus their number as ``n``."""
    shingles, hits = np.unique(np.concatenate(sets), return_counts=True)
    often = hits >= 2
    return pd.DataFrame({"doc_id": None, "n": -hits[often], "key": shingles[often].view(np.int64), "key2": 0})


def _classes(docs: DataFrame) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """Per document its set's size and key; per key the smallest doc_id; the widespread shingles."""

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # a shingle that few texts in a thousand share still makes a crowd of a large table, so many are counted together
        different: dict[int, np.ndarray] = {}
        size = 0
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"]
            for a, b in chunks(texts):
                sets = list(shingle_sets(texts[a:b]))
                sums = [(len(s), mix(s).sum(), mix(s + np.uint64(77)).sum()) for s in sets]
                yield pd.DataFrame({
                    "doc_id": ids[a:b].to_numpy(), "n": [x[0] for x in sums],
                    "key": [int(x[1].astype(np.int64)) for x in sums], "key2": [int(x[2].astype(np.int64)) for x in sums]})
                for s, (n, key, _) in zip(sets, sums):
                    if n and int(key) not in different:
                        different[int(key)] = s
                        size += n
                if size >= COUNTED:
                    yield _repeated(list(different.values()))
                    different, size = {}, 0
        if different:
            yield _repeated(list(different.values()))

    rows = tables.stored(docs.select("doc_id", "text").mapInPandas(
        keyed, "doc_id long, n long, key long, key2 long"), "shingle_sets")
    spread = (rows.where("n < 0").groupBy("key").agg((-F.sum("n")).alias("hits")).where("hits >= 20")
              .orderBy(F.desc("hits"), "key").limit(MAX_WIDESPREAD).toPandas())
    order = spread.sort_values(["hits", "key"])["key"].to_numpy(np.int64).view(np.uint64)
    members = rows.where("n >= 0")
    classes = members.where("n > 0 and doc_id is not null").groupBy("key", "key2").agg(
        F.min("doc_id").alias("first_id"), F.first("n").alias("n"))
    return members, tables.stored(classes, "classes"), order


def _meetings(docs: DataFrame, classes: DataFrame, widespread: np.ndarray, scratch: tables.Scratch) -> DataFrame:
    """Per shared early shingle and class (first_id): the set's size and the shingle's place in it."""
    shared = docs.sparkSession.sparkContext.broadcast(GlobalOrder(widespread))

    def early(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        order, seen = shared.value, set()
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in chunks(texts):
                parts, keys, sizes = [], [], []
                for s in shingle_sets(texts[a:b]):
                    key = int(mix(s).sum().astype(np.int64)) if len(s) else 0
                    if len(s) and key not in seen:  # copies within a task add nothing
                        if len(seen) < 1_000_000:
                            seen.add(key)
                        parts.append(order.arrange(s)[:len(s) - -(-4 * len(s) // 5) + 1])
                        keys.append(key)
                        sizes.append(len(s))
                if parts:
                    counts = [len(p) for p in parts]
                    yield pd.DataFrame({
                        "shingle": np.concatenate(parts).view(np.int64), "key": np.repeat(keys, counts),
                        "n": np.repeat(sizes, counts).astype(np.int32),
                        "place": np.concatenate([np.arange(c, dtype=np.int32) for c in counts])})

    early_rows = scratch.stored(docs.select("text").mapInPandas(
        early, "shingle long, key long, n int, place int"), "early_shingles")
    met = early_rows.groupBy("shingle").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high")
    met = tables.stored(met.select("shingle"), "met")
    rows = bit_filter.only(early_rows, "shingle", met)
    ids = classes.select("key", "first_id", F.col("n").cast("int").alias("n"))
    met_rows = rows.join(ids, ["key", "n"]).select(F.col("shingle").alias("point"), "first_id", "n", "place").distinct()
    meetings = scratch.stored(met_rows, "meetings")
    scratch.discard(early_rows)
    return meetings


def _leaders(meetings: DataFrame) -> DataFrame:
    """Per shingle the class that has most early shingles in common with others, and fewest alone."""
    early = F.first("n") - F.ceil(F.first("n") * 4 / 5) + 1
    central = meetings.groupBy("first_id").agg((2 * F.count("*") - early).alias("central"))
    row = F.struct("central", F.xxhash64("first_id"), *meetings.columns)
    leads = meetings.join(central, "first_id").groupBy("point").agg(F.max(row).alias("lead"))
    return tables.stored(beside(leads.select("lead.*").select(*meetings.columns), "point"), "leaders")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): n_shingles, and component_id, the smallest doc_id linked to it."""
    scratch = tables.Scratch(docs.sparkSession)
    members, classes, widespread = _classes(docs)
    meetings = _meetings(docs, classes, widespread, scratch)
    found = SetLinks(docs, scratch, widespread=widespread).components(meetings, _leaders(meetings))
    return of_documents(members, classes, found)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id."""
    groups = near_duplicate_groups(docs)
    dropped = tables.stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "dropped")
    return bit_filter.without(docs, "doc_id", dropped)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, directly or through others."""
    return near_duplicate_groups(tables.read(spark, data_dir, "documents"))
