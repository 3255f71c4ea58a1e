"""Benchmark decontamination: item-sized windows compared by SimHash, then exactly.

For every benchmark item, windows of its length in words are looked for in all texts; a
text shorter than the item is one window. A window's fingerprint sums the bits of its
five-word shingles. Fingerprints are compared block by block: two that differ in at most
``RADIUS`` of 64 bits differ in at most two bits in some block of eight, so looking up each
block and its neighbours up to two bits away misses none within the radius. Candidates are
verified by the exact weighted Jaccard similarity of their shingles, where shingles that
many items share weigh less.

A window as similar as asked for holds all of an item's weight but a fifth. So it holds one
of the item's anchors, its rarest shingles that together weigh more than that, and only
windows around an item's own anchors are compared with it: the time grows with the text and
with the passages in it, not with their product.

An item under five words is one shingle and is found where exactly its words stand. Null and
empty texts hold no window, null and empty items are not looked for. Of equally similar
windows the first counts. Repeated documents and items each get their own rows, and without
documents or items there are none. The items are taken in blocks of ``ITEMS_PER_BLOCK``, one
pass each, which bounds what is sent to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewatch.llm import bit_filter, tables
from routewatch.llm.shingles import chunks, rolling, word_hashes

SIZE = 5
RADIUS = 23
SIMILARITY = 0.8
ITEMS_PER_BLOCK = 20_000

#: Whether two blocks with this difference are equal or neighbours, up to two bits apart.
_NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)) <= 2


def running_bits(shingles: np.ndarray) -> np.ndarray:
    """Per place and bit how many of the shingles before it have the bit set."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    return np.vstack([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def fingerprints(sums: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the ``length`` shingles from each of the starts on, as eight bytes."""
    return np.packbits(2 * (sums[starts + length] - sums[starts]) > length, axis=1)


class Items:
    """Benchmark items ready for lookup by their anchors and by fingerprint block."""

    def __init__(self, ids: list[int], texts: list[str], least: float = SIMILARITY):
        words, starts = word_hashes(texts)
        self.least, self.ids, self.own, self.exact = least, [], [], {}
        for i, a, b in zip(ids, starts[:-1], starts[1:]):
            if b - a >= SIZE:
                self.ids.append(i)
                self.own.append(np.sort(rolling(words[a:b], SIZE)))
            elif b > a:
                self.exact.setdefault(int(b - a), {}).setdefault(int(rolling(words[a:b], b - a)[0]), []).append(i)
        self.lengths = np.array([len(s) for s in self.own], int)
        self.known, holders = np.unique(np.concatenate([np.unique(s) for s in self.own] or [words[:0]]), return_counts=True)
        self.weight = 1.0 / holders
        anchors = [self._anchors(s) for s in self.own]
        held = np.concatenate(anchors or [words[:0]])
        order = np.argsort(held, kind="stable")
        # the items with the k-th anchor are holders[first[k]:first[k + 1]], as places in own
        self.anchors, first = np.unique(held[order], return_index=True)
        self.holders = np.repeat(np.arange(len(anchors)), [len(x) for x in anchors])[order]
        self.first = np.append(first, len(held))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.anchors & np.uint64(0xFFFFF)] = True
        self.marks = np.vstack([np.zeros((0, 8), np.uint8), *(
            fingerprints(running_bits(s), np.array([0]), len(s)) for s in self.own)])

    def _anchors(self, item: np.ndarray) -> np.ndarray:
        """The item's rarest shingles, as many as no window similar enough can lack."""
        own, times = np.unique(item, return_counts=True)
        weight = self.weighted(own)
        order = np.argsort(-weight, kind="stable")
        total = np.cumsum((weight * times)[order])
        return own[order[:1 + np.searchsorted(total, (1 - self.least) * total[-1] + 1e-9, "right")]]

    def weighted(self, shingles: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return np.where(self.known[at] == shingles, self.weight[at], 1.0)

    def similarity(self, window: np.ndarray, item: np.ndarray) -> float:
        """Weighted Jaccard similarity, repeated shingles counted as often as they occur."""
        every = np.union1d(window, item)
        count = lambda s: np.searchsorted(s, every, "right") - np.searchsorted(s, every, "left")
        a, b, weight = count(np.sort(window)), count(item), self.weighted(every)
        return float((weight * np.minimum(a, b)).sum() / (weight * np.maximum(a, b)).sum())

    def find(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, float]]:
        """Best window per text and item: place of the text, item, first word, words, similarity."""
        words, starts = word_hashes(texts)
        yield from self._find_exact(words, starts)
        shingles = rolling(words, SIZE)
        hits = np.flatnonzero(self.maybe[shingles & np.uint64(0xFFFFF)])
        hits = hits[np.isin(shingles[hits], self.anchors)]
        text_of = np.searchsorted(starts, hits, "right") - 1
        inside = hits + SIZE <= starts[text_of + 1]
        hits, text_of = hits[inside], text_of[inside]
        # one row per hit and item that has the anchor, then all hits of a text and item together
        anchor = np.searchsorted(self.anchors, shingles[hits])
        many = self.first[anchor + 1] - self.first[anchor]
        row = np.repeat(np.arange(len(hits)), many)
        item = self.holders[np.arange(len(row)) - np.repeat(np.cumsum(many) - many - self.first[anchor], many)]
        order = np.lexsort((hits[row], item, text_of[row]))
        row, item = row[order], item[order]
        cuts = np.flatnonzero(np.diff(item) | np.diff(text_of[row])) + 1
        for own, group in zip(np.split(item, cuts), np.split(row, cuts)) if len(row) else ():
            i, k = int(text_of[group[0]]), int(own[0])
            begin = starts[i]
            best = self._best_window(shingles[begin:starts[i + 1] - SIZE + 1], hits[group] - begin, k)
            if best:
                yield i, self.ids[k], *best

    def _find_exact(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """Items too short for a shingle, at the first place of each text where their words stand."""
        for size, items in self.exact.items():
            shingles = rolling(words, size)
            hits = np.flatnonzero(np.isin(shingles, np.array(list(items), np.uint64)))
            text_of, seen = np.searchsorted(starts, hits, "right") - 1, set()
            for at, i in zip(hits.tolist(), text_of.tolist()):
                key = i, int(shingles[at])
                if at + size <= starts[i + 1] and key not in seen:
                    seen.add(key)
                    yield from ((i, item, at - int(starts[i]), size, 1.0) for item in items[key[1]])

    def _best_window(self, text: np.ndarray, hits: np.ndarray, k: int) -> tuple[int, int, float] | None:
        """First word, words and similarity of the text's best window that holds one of the hits."""
        length, best = min(int(self.lengths[k]), len(text)), (0.0, 0)
        # windows that hold a hit start up to length - 1 before it; no window is looked at twice
        lows = np.maximum(hits - length + 1, np.append(0, hits[:-1] + 1))
        highs = np.minimum(hits, len(text) - length)
        gaps = np.flatnonzero(lows[1:] > highs[:-1] + 1) + 1
        for low, high in zip(lows[np.append(0, gaps)], highs[np.append(gaps - 1, -1)]):
            for begin in range(int(low), int(high) + 1, 4096):  # bounds memory where passages follow each other
                part = text[begin:min(begin + 4096, int(high) + 1) + length - 1]
                windows = fingerprints(running_bits(part), np.arange(len(part) - length + 1), length)
                apart = windows ^ self.marks[k]
                bits = np.bitwise_count(apart).sum(1)
                near = np.flatnonzero(_NEAR[apart].any(1) & (bits <= RADIUS))
                for start in near[np.argsort(bits[near], kind="stable")].tolist():
                    value = self.similarity(part[start:start + length], self.own[k])
                    best = max(best, (value, -begin - start))  # of equal ones the first
                    if value == 1:
                        return -best[1], length + SIZE - 1, value
        return (-best[1], length + SIZE - 1, best[0]) if best[0] >= self.least else None


def find_passages(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Per document and benchmark item found in it: the best window and its similarity."""
    spark, found = docs.sparkSession, None
    benchmark = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    blocks = 1 + benchmark.count() // ITEMS_PER_BLOCK
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(Items([r[0] for r in rows], [r[1] for r in rows], least))

        def searched(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                texts, out = batch["text"].tolist(), []
                for a, b in chunks(texts):
                    out += [(batch["doc_id"].iloc[a + i], *hit) for i, *hit in shared.value.find(texts[a:b])]
                yield pd.DataFrame(out, columns=["doc_id", "item_id", "first_word", "n_words", "similarity"])

        part = docs.select("doc_id", "text").mapInPandas(
            searched, "doc_id long, item_id long, first_word long, n_words long, similarity double")
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, with their columns."""
    ids = tables.stored(find_passages(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return bit_filter.without(docs, "doc_id", ids)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and where."""
    return find_passages(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"))
