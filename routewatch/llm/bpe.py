"""Byte-level BPE encoding and decoding of a corpus.

Encoding is one pass over the documents without a shuffle; each Python worker keeps its
vocabulary between tasks. The vocabulary comes from a rank file read once by the caller
(under 1 MB) and is sent along with the job.

Null texts count as empty, which has no tokens. Long texts are encoded whole. Repeated rows
each get their own result, and an empty table gives an empty one.
"""

from __future__ import annotations

import gc
import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from routewatch.llm import tables
from routewatch.llm.transducer import Decoder, TextEncoder, parse_ranks

RANK_FILE = "byte_bpe_50k.tiktoken"

_coders: dict[int, tuple[TextEncoder, Decoder]] = {}


@contextmanager
def coder(ranks_text: bytes) -> Iterator[tuple[TextEncoder, Decoder]]:
    """The worker's encoder and decoder for a vocabulary, for the time of a task.

    One vocabulary is kept between tasks. The encoder's tables of words and states are not:
    they take some 200 MB, which later stages need.
    """
    key = hash(ranks_text)
    if key not in _coders:
        _coders.clear()
        ranks = parse_ranks(ranks_text)
        _coders[key] = TextEncoder(ranks), Decoder(ranks)
    try:
        yield _coders[key]
    finally:
        _coders[key][0].forget()
        gc.collect()  # states refer to each other


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file's text; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks_text: bytes) -> DataFrame:
    """Per row: doc_id and ``ids``, the token ids as little-endian unsigned 32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks_text)

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with coder(shared.value) as (encoder, _):
            for batch in batches:
                yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [encoder.encode(t or "") for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(encoded, "doc_id long, ids binary")


def text_of(decoder: Decoder, ids: bytes, chunk: int = 65_536) -> str:
    """The decoded text, ``chunk`` ids at a time."""
    return "".join(decoder.stream(ids[i:i + 4 * chunk] for i in range(0, len(ids), 4 * chunk)))


def decode(encoded: DataFrame, ranks_text: bytes) -> DataFrame:
    """Per row of (doc_id, ids): doc_id and the decoded ``text``."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks_text)

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with coder(shared.value) as (_, decoder):
            for batch in batches:
                yield pd.DataFrame({"doc_id": batch["doc_id"], "text": [text_of(decoder, ids or b"") for ids in batch["ids"]]})

    return encoded.select("doc_id", "ids").mapInPandas(decoded, "doc_id long, text string")


def digest(docs: DataFrame, ranks_text: bytes) -> DataFrame:
    """Per row: token count, and digests of the ids and of what they decode to.

    Encodes and decodes in one step, so that the ids need not leave the worker.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks_text)
    sha = lambda data: hashlib.sha256(data).hexdigest()

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with coder(shared.value) as (encoder, decoder):
            for batch in batches:
                ids = [encoder.encode(t or "") for t in batch["text"]]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"], "n_tokens": [len(i) // 4 for i in ids], "ids_sha256": [sha(i) for i in ids],
                    "decoded_sha256": [sha(text_of(decoder, i).encode()) for i in ids]})

    return docs.select("doc_id", "text").mapInPandas(
        digested, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again, to check a vocabulary against a corpus."""
    return digest(tables.read(spark, data_dir, "documents"), read_ranks())
