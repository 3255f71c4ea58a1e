"""The corpus pipeline on a small made-up corpus: what goes, what stays, and that the token ids give the text back."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from routewatch.llm import bpe
from routewatch.llm.transducer import SPLIT_PATTERN, TextEncoder, parse_ranks


def _prose(rng, n):
    word = lambda: "".join(rng.choice("aeiou") + rng.choice("bdlmnrst") for _ in range(rng.randint(1, 4)))
    return [word() + ("." if rng.random() < 0.1 else "") for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng, folder = random.Random(8), tmp_path_factory.mktemp("corpus")
    item = " ".join(_prose(rng, 60))
    texts = {i: " ".join(_prose(rng, 150)) for i in range(120)}
    texts |= {i: " ".join(rng.choice(["CLICK", "$$$", "!!!", "free", "###", "|"]) for _ in range(60)) for i in range(200, 320)}
    near = texts[1].split()
    near[70] = "changed"
    texts |= {400: texts[0].replace(" ", "  ", 3), 401: " ".join(near), 402: " ".join([*_prose(rng, 80), item, *_prose(rng, 80)])}
    spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(not 200 <= i < 320), 0) for i in texts if i % 4],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), texts


def test_each_stage_takes_its_part(spark, corpus):
    folder, texts = corpus
    found = corpus_pipeline.run(spark, folder)
    assert sorted(r.doc_id for r in found.select("doc_id").collect()) == list(range(120))
    decoded = bpe.decode(found, bpe.read_ranks()).collect()
    assert {r.doc_id: r.text for r in decoded} == {i: texts[i] for i in range(120)}


def test_small_word_tables_change_nothing():
    tiktoken = pytest.importorskip("tiktoken")
    ranks = parse_ranks(bpe.read_ranks(os.environ["TOKENIZER_DIR"]))
    expected = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, rng = TextEncoder(ranks, max_words=5), random.Random(1)
    for n in range(60):
        text = " ".join(rng.choice(["the", "Word,", "été", "a\nb", "", "\n", "x1", "it's", "　", "longer" * 30]) for _ in range(n))
        assert encoder.encode(text) == expected.encode_to_numpy(text).astype("<u4").tobytes()
        if n == 30:
            encoder.forget()
