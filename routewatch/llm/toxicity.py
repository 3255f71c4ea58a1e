"""Toxicity by a string kernel that tolerates gaps, with Nyström landmarks and a linear SVM.

The kernel compares two words by the letter triples they share in order, each weighted
down by the letters that stand between; its third power, a kernel as well, sets close
matches apart from chance ones. An insult with letters inserted, left out or
spread over single letters keeps most of its triples. Landmarks are fragments that mark
labelled toxic texts. A text is described by how fully its best word matches each landmark;
the landmarks' own kernel matrix turns that into coordinates in which a support vector
machine draws a straight border. Texts are not split into sentences, as labels are given
for whole texts and do not say which sentence is toxic. So a very long text can add up weak
matches from unrelated places.

Word counts for choosing landmarks come from the labelled documents, of which at most
``MAX_LABELLED`` are used. Scoring reads every text as a whole, in one pass without a
shuffle. Null and empty texts match no landmark. Without labels of both kinds every text
scores the share of toxic labels (0 without any).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewatch.llm import tables
from routewatch.llm.shingles import chunks

MAX_LABELLED = 20_000
LANDMARKS = 64
#: Weight of every letter left out inside a triple, and the longest span of a triple.
GAP, SPAN = 0.6, 5
#: Similarity to a landmark below which a word counts as unrelated.
FLOOR = 0.12
#: Letters by number; 0 stands for everything that is no letter and matches nothing.
LETTERS = {**{c: i for i, c in enumerate("abcdefghijklmnopqrstuvwxyz", 1)}, "0": 15, "1": 9, "3": 5, "4": 1,
           "5": 19, "@": 1, "$": 19, "ä": 27, "ö": 28, "ü": 29, "ß": 19, "ñ": 14, "é": 30, "è": 30, "ê": 30,
           "á": 1, "à": 1, "â": 1, "ç": 3, "í": 9, "ó": 15, "ú": 21}
SPREAD = re.compile(r"(?<!\S)\w(?: \w){3,}(?!\S)")
#: Where a letter is inserted in every longer word, to learn each text in a disguised form as well.
DISGUISE = re.compile(r"\b(\w{3})(\w)")
OFFSETS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]


def letter_codes(text: str) -> np.ndarray:
    codes = _CODES[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 1023)]
    return codes.astype(np.int32)


_CODES = np.zeros(1024, np.uint8)
for _letter, _number in LETTERS.items():
    _CODES[ord(_letter)] = _number


def triples(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Places and numbers of all letter triples within SPAN letters, and their weight."""
    codes = np.concatenate([codes, np.zeros(SPAN, np.int32)])
    for a, b in OFFSETS:
        x, y, z = codes[:len(codes) - b], codes[a:len(codes) - b + a], codes[b:]
        at = np.flatnonzero((x > 0) & (y > 0) & (z > 0))
        yield at, (x[at] * 32 + y[at]) * 32 + z[at], GAP ** (b - 2)


class Landmarks:
    """Fragments with the triples they consist of."""

    def __init__(self, fragments: list[str]):
        self.fragments = fragments
        self.table = np.zeros((32 ** 3, len(fragments)), np.float32)
        for k, fragment in enumerate(fragments):
            for _, number, weight in triples(letter_codes(fragment)):
                np.add.at(self.table[:, k], number, weight)
        self.table /= np.maximum((self.table ** 2).sum(0), 1e-9)
        self.used = self.table.any(1)

    def similarity(self, words: list[str]) -> np.ndarray:
        """How fully each word matches each landmark: 1 where it holds the landmark, less with gaps."""
        out = np.zeros((len(words), len(self.fragments)), np.float32)
        if words and self.fragments:
            codes = letter_codes(("." * SPAN).join(words))
            starts = np.cumsum([0, *(len(w) + SPAN for w in words[:-1])])
            for at, number, weight in triples(codes):
                hit = self.used[number]
                of, first = np.unique(np.searchsorted(starts, at[hit], "right") - 1, return_index=True)
                if len(of):
                    out[of] += weight * np.add.reduceat(self.table[number[hit]], first, axis=0)
        return np.minimum(out, 1) ** 3


class Matcher:
    """Best match of a text's words with each landmark; remembers words it has seen."""

    def __init__(self, landmarks: Landmarks, most: int = 1_000_000):
        self.landmarks, self.most = landmarks, most
        self.plain: set[str] = set()
        self.near: dict[str, np.ndarray] = {}

    def describe(self, texts: list[str | None]) -> np.ndarray:
        bags = []
        for text in texts:
            text = (text or "").lower()
            words = set(text.split())
            words.update(run.replace(" ", "") for run in SPREAD.findall(text))
            bags.append(words)
        new = list(set().union(*bags) - self.plain - self.near.keys()) if bags else []
        if len(self.plain) > self.most:
            self.plain.clear()
        for a in range(0, len(new), 50_000):
            part = new[a:a + 50_000]
            found = self.landmarks.similarity(part)
            close = (found >= FLOOR).any(1)
            self.plain.update(w for w, c in zip(part, close) if not c)
            self.near.update((part[i], found[i]) for i in np.flatnonzero(close))
        out = np.zeros((len(texts), len(self.landmarks.fragments)), np.float32)
        for i, words in enumerate(bags):
            if near := self.near.keys() & words:
                out[i] = np.max([self.near[w] for w in near], axis=0)
        if len(self.near) > self.most // 4:
            self.near.clear()
        return np.where(out >= FLOOR, out, 0)


def choose_landmarks(words: dict[str, int], score: dict[str, float], least: float, most: int = LANDMARKS) -> list[str]:
    """Fragments that occur in toxic texts and hardly in others.

    ``words`` counts the toxic texts of each word that no clean text has, ``score`` says by
    how many toxic texts a fragment exceeds what is usual. Each next fragment is the one
    that explains most of what no earlier fragment does.
    """
    holders: dict[str, list[str]] = {}
    for word in words:
        for part in {word[i:i + n] for n in range(4, 8) for i in range(len(word) - n + 1)} & score.keys():
            holders.setdefault(part, []).append(word)
    chosen, left, score = [], dict(words), {p: score[p] for p in holders}
    parts = {}
    for part, own in holders.items():
        for word in own:
            parts.setdefault(word, []).append(part)
    while score and len(chosen) < most:
        best = max(score, key=lambda p: (score[p], len(p), p))
        if score.pop(best) < least:
            break
        chosen.append(best)
        for word in holders[best]:
            for part in parts[word] if (n := left.pop(word, 0)) else ():
                if part in score:
                    score[part] -= n
    return chosen


class ToxicityModel:
    """Linear SVM on Nyström coordinates, with its margins turned into chances."""

    def __init__(self, landmarks: Landmarks, x: np.ndarray, y: np.ndarray, cost: float = 10.0):
        self.landmarks = landmarks
        self.share = float(y.mean()) if len(y) else 0.0
        self.flat = not landmarks.fragments or self.share in (0.0, 1.0)
        if self.flat:
            return
        own = landmarks.similarity(landmarks.fragments)
        values, vectors = np.linalg.eigh((own + own.T) / 2)
        self.to_space = vectors / np.sqrt(np.maximum(values, 0.05))
        rows = np.column_stack([x @ self.to_space, np.ones(len(x))])
        sign = 2 * y - 1
        self.line = np.zeros(rows.shape[1])
        for _ in range(30):  # squared hinge loss: Newton steps on the rows inside the margin
            inside = sign * (rows @ self.line) < 1
            active = rows[inside]
            new = np.linalg.solve(np.eye(len(self.line)) + cost * active.T @ active, cost * active.T @ sign[inside])
            if np.allclose(new, self.line, atol=1e-6):
                break
            self.line = new

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.flat:
            return np.full(len(x), self.share)
        margin = np.column_stack([x @ self.to_space, np.ones(len(x))]) @ self.line
        return 1 / (1 + np.exp(-4 * np.clip(margin, -20, 20)))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", allowed: Column | None = None,
        max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from the labelled documents among ``docs`` for which ``allowed`` (on doc_id) holds."""
    chosen = tables.bounded_sample(labels if allowed is None else labels.where(allowed), label, max_labelled)
    known = tables.stored(docs.select("doc_id", "text").where("text is not null").join(
        F.broadcast(chosen), "doc_id").select("label", "text").distinct(), "labelled_texts")
    words = (known.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
             .where("length(word) > 3").groupBy("word")
             .agg(F.sum("label").cast("long").alias("toxic"), F.sum(1 - F.col("label")).cast("long").alias("clean")))
    words = tables.stored(words, "labelled_words")
    n_toxic, n_clean = known.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    usual = (n_toxic or 0) / max(n_clean or 0, 1)
    sizes = F.sequence(F.lit(4), F.least(F.length("word"), F.lit(7)))
    parts = F.array_distinct(F.flatten(F.transform(sizes, lambda n: F.transform(
        F.sequence(F.lit(1), F.length("word") - n + 1), lambda i: F.substring(F.col("word"), i, n)))))
    fragments = (words.select(F.explode(parts).alias("part"), "toxic", "clean").groupBy("part")
                 .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                 .where(F.col("toxic") >= 3).where(F.col("toxic") >= 6 * usual * F.col("clean"))
                 .select("part", (F.col("toxic") - 2 * usual * F.col("clean")).alias("score"))
                 .orderBy(F.desc("score"), "part").limit(20_000).collect())
    toxic = words.where("toxic > 0 and clean = 0").orderBy(F.desc("toxic"), "word").limit(50_000).collect()
    landmarks = Landmarks(choose_landmarks(
        {r.word: r.toxic for r in toxic}, {r.part: r.score for r in fragments}, max(3, (n_toxic or 0) / 200)))

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(landmarks)
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in chunks(texts):
                for own in (texts[a:b], [DISGUISE.sub(r"\1x\2", t) for t in texts[a:b]]):
                    yield pd.DataFrame({"label": batch["label"][a:b], "x": list(matcher.describe(own))})

    rows = known.mapInPandas(described, "label int, x array<float>").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(landmarks.fragments))
    return ToxicityModel(landmarks, x, rows["label"].to_numpy(float))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row: doc_id and ``score``, the chance that the text is toxic."""
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(model.landmarks)
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in chunks(texts):
                yield pd.DataFrame({"doc_id": batch["doc_id"][a:b], "score": model.score(matcher.describe(texts[a:b]))})

    return docs.select("doc_id", "text").mapInPandas(scored, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the ids never serves for learning."""
    docs, labels = tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(docs, labels, allowed=~held_out)
    return score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
