"""Near duplicates by MinHash signatures: a join on the Hamming distance, confirmed on whole sets.

A signature has 60 values of 16 bits. Each is taken from the smallest of the text's
four-word shingles under one hash function, so two texts agree in a value about as often as
their sets overlap. The signatures are split into 12 chunks of 5 values. If two differ in at
most 23 values, some chunk differs in at most one. So for each chunk, the four values that
remain when any one is left out are looked up, and every pair within that distance meets.
At a similarity of 0.8, where 12 values differ on average, a pair misses all chunks once in
some ten million times. Pairs that differ in over ``FARTHEST`` values are dropped; all others are
compared by their whole sets, and link when these share at least four fifths of their union.

Texts with equal sets are one class from the start. How many texts meet at one chunk is not
limited; ``set_links`` describes how crowds are compared without taking all pairs.

Null or empty texts have no shingles and are linked with nothing. Texts under four words
are one shingle, the whole sequence. Repeated doc_ids each get a row. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewatch.llm import bit_filter, tables
from routewatch.llm.set_links import SetLinks, beside, of_documents
from routewatch.llm.shingles import chunks, mix, shingle_sets

#: Words in a shingle.
SIZE = 4
#: Values of a signature, and of a chunk. A value has 16 bits.
VALUES, CHUNK = 60, 5
#: Differing values up to which pairs are compared. Similar texts are hardly ever farther apart (once in 10 ** 9).
FARTHEST = 33

#: Texts at a point that are compared with each other; edited copies meet at many points, so only few.
FEW = 10

_places = mix(np.arange(1, 2 * VALUES + 1, dtype=np.uint64))
#: A hash function of shingles is a flip of bits and an odd factor.
FLIPS, FACTORS = _places[:VALUES], _places[VALUES:] | np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of values per set of shingles; sets must not be empty."""
    flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    values = np.empty((len(sets), VALUES), np.uint16)
    for k in range(VALUES):
        smallest = np.minimum.reduceat((flat ^ FLIPS[k]) * FACTORS[k], starts)
        values[:, k] = mix(smallest).astype(np.uint16)
    return values


def _signed(docs: DataFrame) -> DataFrame:
    """Per document: its set's size and key, and its signature (null for an empty set)."""

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in chunks(texts):
                sets = list(shingle_sets(texts[a:b], SIZE))
                full = [s for s in sets if len(s)]
                found = iter(signatures(full) if full else ())
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"][a:b].to_numpy(), "n": [len(s) for s in sets],
                    "key": [int(mix(s).sum().astype(np.int64)) for s in sets],
                    "key2": [int(mix(s + np.uint64(77)).sum().astype(np.int64)) for s in sets],
                    "signature": [next(found).tobytes() if len(s) else None for s in sets]})

    return docs.select("doc_id", "text").mapInPandas(signed, "doc_id long, n int, key long, key2 long, signature binary")


def chunk_points(signature: Column) -> Column:
    """For each chunk and each value left out of it: one hash of the others."""
    points = []
    for start in range(0, VALUES, CHUNK):
        for out in range(CHUNK):
            kept = [F.substring(signature, 2 * (start + i) + 1, 2) for i in range(CHUNK) if i != out]
            points.append(F.xxhash64(F.lit(start + out), *kept))
    return F.array(*points)


def _meetings(classes: DataFrame, scratch: tables.Scratch) -> DataFrame:
    """Per point where several classes meet: each class (first_id) and the size of its set."""
    at = classes.select(F.explode(chunk_points(F.col("signature"))).alias("point"), "first_id", "n")
    shared = at.groupBy("point").agg(F.min("first_id").alias("low"), F.max("first_id").alias("high")).where("low <> high")
    shared = scratch.stored(shared.select("point"), "shared_points")
    return scratch.stored(bit_filter.only(at, "point", shared).withColumn("place", F.lit(0)), "meetings")


def _leaders(meetings: DataFrame) -> DataFrame:
    """Per point the class that meets most others, over all its points."""
    crowds = meetings.groupBy("point").agg(F.count("*").alias("k"))
    often = meetings.join(crowds, "point").groupBy("first_id").agg(F.sum("k").alias("met"))
    row = F.struct("met", F.xxhash64("first_id"), *meetings.columns)
    leads = meetings.join(often, "first_id").groupBy("point").agg(F.max(row).alias("lead"))
    return tables.stored(beside(leads.select("lead.*").select(*meetings.columns), "point"), "leaders")


def within_distance(pairs: DataFrame, classes: DataFrame, farthest: int = FARTHEST) -> DataFrame:
    """The pairs (a, b) whose signatures differ in at most so many values."""
    def side(name: str) -> DataFrame:
        return classes.select(F.col("first_id").alias(name), F.col("signature").alias(f"signature_{name}"))

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = lambda column: np.frombuffer(b"".join(column), np.uint16).reshape(-1, VALUES)
        for batch in batches:
            differ = (read(batch["signature_a"]) != read(batch["signature_b"])).sum(1)
            yield batch.loc[differ <= farthest, ["a", "b"]]

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(near, "a long, b long")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): n_shingles, component_id (the smallest doc_id linked to it) and whether it is kept."""
    scratch = tables.Scratch(docs.sparkSession)
    signed = tables.stored(_signed(docs), "signatures")
    classes = scratch.stored(signed.where("n > 0 and doc_id is not null").groupBy("key", "key2").agg(
        F.min("doc_id").alias("first_id"), F.first("n").alias("n"), F.first("signature").alias("signature")), "classes")
    meetings = _meetings(classes, scratch)
    joined = SetLinks(docs, scratch, SIZE, likely=lambda pairs: within_distance(pairs, classes), few=FEW)
    found = of_documents(signed, classes, joined.components(meetings, _leaders(meetings)))
    return found.select("doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), "component_id",
                        (F.col("doc_id") == F.col("component_id")).alias("kept"))


def signature_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep so that no two near copies remain linked."""
    return near_duplicate_classes(tables.read(spark, data_dir, "documents"))
