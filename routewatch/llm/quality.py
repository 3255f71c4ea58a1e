"""Quality classifier: measures of a text's form, scored by an additive model.

The measures describe case, symbols, punctuation, repetition and layout, and read the
whole text. The model is fitted on a bounded sample of the labelled documents
(``max_labelled``); scoring is one pass over the corpus without a shuffle. Null and empty
texts have all measures 0 and get the score of that form. Without any label every
document scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewatch.llm import tables
from routewatch.llm.additive_model import AdditiveModel

#: Labelled documents used for fitting, at most.
MAX_LABELLED = 20_000

#: Byte classes: 0 other, 1 A-Z, 2 a-z, 3 digits, 4 white space, 5 sentence marks, 6 symbols, 7 beyond ASCII.
BYTE_CLASS = np.zeros(256, np.uint8)
for _class, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789",
                                 b" \t\n\x0b\x0c\r", b".,;:?'\"()-", b"!#$%&*+/<=>@[\\]^_`{|}~"), 1):
    BYTE_CLASS[list(_bytes)] = _class
BYTE_CLASS[128:] = 7

MEASURES = ("words", "word_length", "upper", "digits", "marks", "symbols", "beyond_ascii", "spaces",
            "distinct_words", "repeated_next", "line_length", "distinct_lines")


def measures(text: str | None) -> list[float]:
    """The text's measures, in the order of MEASURES."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(MEASURES)
    raw = text.encode("utf-8", "replace")
    share = np.bincount(BYTE_CLASS[np.frombuffer(raw, np.uint8)], minlength=8) / len(raw)
    n, lines = len(words), text.split("\n")
    return [
        float(np.log1p(n)), (len(text) - n) / n, share[1] / (share[1] + share[2] + 1e-9), share[3], share[5], share[6],
        share[7], share[4], len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
        float(np.log1p(n / len(lines))), len(set(lines)) / len(lines),
    ]


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", allowed: Column | None = None,
        max_labelled: int = MAX_LABELLED) -> AdditiveModel:
    """Fit on the labelled documents among ``docs`` for which ``allowed`` (on doc_id) holds."""
    if allowed is not None:
        labels = labels.where(allowed)
    chosen = tables.bounded_sample(labels, label, max_labelled)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "x": [measures(t) for t in batch["text"]]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
            .mapInPandas(measured, "label int, x array<double>").toPandas())
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(MEASURES))
    return AdditiveModel().fit(x, rows["label"].to_numpy(float)) if len(rows) else AdditiveModel().fit(x, np.zeros(0))


def score(docs: DataFrame, model: AdditiveModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row, with ``score``: the chance that the text is good."""
    from pyspark.sql.types import DoubleType, StructType

    schema = StructType([docs.schema[c] for c in keep]).add("score", DoubleType())

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array([measures(t) for t in batch["__text"]], float).reshape(len(batch), len(MEASURES))
            yield batch[keep].assign(score=model.score(x))

    return docs.select(*keep, F.col("text").alias("__text")).mapInPandas(scored, schema)


def drop_poor(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose score reaches the threshold, with their columns."""
    model = fit(docs, labels)

    @F.pandas_udf("boolean")
    def passes(texts: pd.Series) -> pd.Series:
        x = np.array([measures(t) for t in texts], float).reshape(len(texts), len(MEASURES))
        return pd.Series(model.score(x) >= threshold)

    return docs.where(passes("text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good text; a third of the ids never serves for learning."""
    docs, labels = tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit(docs, labels, allowed=~held_out)
    return score(docs, model, ["doc_id"]).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
