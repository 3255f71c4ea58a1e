"""Corpus operators on small tables made up for the tests, against plain versions of the same rule."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
from itertools import combinations

import duckdb
import numpy as np
import pytest

from routewatch.llm import (
    bpe,
    decontamination,
    exact_dedup,
    licenses,
    line_dedup,
    near_duplicates,
    page_text,
    quality,
    set_links,
    toxicity,
    training_order,
)
from routewatch.llm.transducer import SPLIT_PATTERN, Decoder, Encoder, TextEncoder, parse_ranks

SCHEMA = "doc_id long, text string, lang string, key string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abdegilmnorstu") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Invented prose with copies, near copies, shared lines, empty and very long texts."""
    rng = random.Random(7)
    shared = " ".join(words(rng, 30))
    rows: list[str | None] = [None, "", " \n\t ", "One", "one", "Two words", "a b c d", "a b c d e", " \x1c odd 　"]
    for _ in range(12):
        base = words(rng, rng.choice([12, 60, 200]))
        rows += [" ".join(base), "  ".join(base) + "\n" + shared, " ".join(base).upper()]
        for _ in range(rng.randint(0, 6)):
            other = list(base)
            for _ in range(rng.randint(1, 4)):
                other[rng.randrange(len(other))] = rng.choice(words(rng, 3))
            rows.append(" ".join(other))
    rows += [" ".join(words(rng, 20_000)), "x" * 50_000, shared, shared + "\n" + shared]
    return list(enumerate(rows, 3))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "k") for i, t in texts], SCHEMA)


def in_duckdb(sql: str, texts: list) -> list[tuple]:
    with duckdb.connect() as db:
        db.execute("create table documents (doc_id bigint, text varchar)")
        db.executemany("insert into documents values (?, ?)", texts)
        return sorted(db.sql(sql).fetchall())


def test_exact_copies_match_sql_and_keep_all_columns(docs, texts):
    rows = sorted(tuple(r) for r in exact_dedup.find_copies(docs).collect())
    assert rows == in_duckdb(exact_dedup.EXACT_COPIES, texts)
    kept = exact_dedup.drop_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in rows if r[3])


def near_groups(texts: list) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked id of every text, by comparing all pairs."""
    sets = {}
    for i, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


def test_near_duplicates_match_all_pairs(docs, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == near_groups(texts)
    assert len({component for _, component in found.values()}) < len(found) - 10


def test_near_duplicates_in_a_crowd_match_all_pairs(spark, monkeypatch):
    """Copies edited so much that many link only with each other, or with nothing."""
    monkeypatch.setattr(set_links, "FEW", 8)  # so that this small table holds crowds
    rng = random.Random(3)
    texts = []
    for _ in range(2):
        base = words(rng, 150)
        for _ in range(110):
            copy = list(base)
            for _ in range(rng.randint(0, 9)):
                at = rng.randrange(len(copy) - 5)
                copy[at:at + rng.randint(0, 4)] = words(rng, rng.randint(0, 3))
            texts.append(" ".join(copy))
            if rng.random() < 0.4:  # a copy of the copy
                copy[rng.randrange(len(copy))] = "again"
                texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = near_groups(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected
    assert 20 < len({component for _, component in expected.values()}) < len(rows) - 100


def test_a_crowd_reduced_in_passes_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(set_links, "PASSES", 3)
    monkeypatch.setattr(set_links, "LEAST_IN_PASS", 1)
    test_near_duplicates_in_a_crowd_match_all_pairs(spark, monkeypatch)


def test_shingles_that_few_texts_at_a_time_share_are_widespread(spark, monkeypatch):
    texts = [" ".join(["one phrase that all share", *(f"w{i}x{k}" for k in range(20))]) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    monkeypatch.setattr(near_duplicates, "chunks", lambda texts: ((i, i + 1) for i in range(len(texts))))
    _, _, widespread = near_duplicates._classes(docs)
    assert len(widespread) == 1


def test_repeated_lines_match_sql_and_can_be_undone(spark, docs, texts):
    def state(index, frame):
        return sorted((r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256(r.text.encode()).hexdigest())
                      for r in index.clean(frame).collect())

    index = line_dedup.LineIndex(spark, shards=3)
    first, second = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")
    index.insert(first)
    before = state(index, first)
    index.insert(second)
    assert state(index, docs) == in_duckdb(line_dedup.REPEATED_LINES, texts)
    index.remove(second.select("doc_id"))
    assert state(index, first) == before == in_duckdb(line_dedup.REPEATED_LINES, [t for t in texts if t[0] % 2 == 0])


def test_repeated_lines_of_a_folder_need_filters_that_never_deny(spark, docs, texts, tmp_path, monkeypatch):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = lambda: sorted(tuple(r) for r in line_dedup.repeated_lines(spark, str(tmp_path), batches=2).collect())
    expected = in_duckdb(line_dedup.REPEATED_LINES, texts)
    assert found() == expected
    asked = line_dedup.LineIndex._ask
    monkeypatch.setattr(line_dedup.LineIndex, "_ask", lambda self, lines: asked(self, lines).limit(0))
    assert found() != expected


def test_lines_with_equal_marks_are_forgotten_one_by_one(spark):
    marks: dict[bytes, str] = {}
    for i in range(100_000):  # two lines that a small filter cannot tell apart
        one, other = marks.setdefault(line_dedup.line_key(f"line number {i}")[6:8], f"line number {i}"), f"line number {i}"
        if one != other:
            break
    docs = spark.createDataFrame([(1, one), (2, other), (3, one), (4, other)], "doc_id long, text string")
    for gone, left, again in ((2, 1, 3), (1, 2, 4)):
        index = line_dedup.LineIndex(spark)
        index.insert(docs.where("doc_id = 1"))
        index.insert(docs.where("doc_id = 2"))
        index.remove(docs.where(f"doc_id = {gone}").select("doc_id"))
        index.insert(docs.where(f"doc_id = {again}"))
        kept = {r.doc_id: r.n_dropped for r in index.clean(docs.where(f"doc_id in ({left}, {again})")).collect()}
        assert kept == {left: 0, again: 1}


def test_benchmark_passages_are_found_whole_and_edited(spark):
    rng = random.Random(3)
    items = [(i, " ".join(words(rng, 20 + i))) for i in range(12)] + [(90, None), (91, "too short")]
    edited = items[5][1].split()
    edited[-1] = "changed"
    around = lambda middle: " ".join([*words(rng, 300), middle, *words(rng, 50)])
    rows = [(1, around(items[2][1].upper())), (2, around(" ".join(edited))), (3, items[7][1]), (4, around("clean")), (5, None), (6, "")]
    found = decontamination.find_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    # with its last word changed, the window that starts a word earlier is as similar, and comes first
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found) == [(1, 2, 300), (2, 5, 299), (3, 7, 0)]


def test_benchmark_items_are_found_in_texts_shorter_than_they_are():
    item = words(random.Random(4), 60)
    found = decontamination.Items([7], [" ".join(item)]).find([" ".join(item[:-1]), " ".join(item[:20])])
    assert [hit[:4] for hit in found] == [(0, 7, 0, 59)]


def test_benchmark_items_with_a_word_changed_are_all_found():
    rng = random.Random(5)
    items = [words(rng, 50) for _ in range(1000)]
    edited = [" ".join([*words(rng, 9), *item[:25], "changed", *item[26:], *words(rng, 9)]) for item in items]
    found = decontamination.Items(list(range(1000)), [" ".join(item) for item in items]).find(edited)
    assert [hit[:2] for hit in found] == [(i, i) for i in range(1000)]


def test_benchmark_passages_match_all_windows():
    """Invented items that share sentences, in texts that quote them whole, cut and edited, against every window."""
    rng = random.Random(8)
    shared = words(rng, 12)
    items = [[*words(rng, rng.randint(4, 30)), *(shared if i % 3 else []), *words(rng, 5)] for i in range(25)] + [shared, shared]
    texts = ["", None, "one"]
    for _ in range(40):
        text = words(rng, 20)
        for item in rng.choices(items, k=3):
            copy = list(item)
            if rng.random() < 0.6:
                copy[rng.randrange(len(copy))] = "changed"
            text += copy[rng.randint(0, 2):] + words(rng, rng.randint(0, 9))
        texts.append(" ".join(text))
    looked_up = decontamination.Items(list(range(len(items))), [" ".join(item) for item in items])
    expected = {}
    for i, text in enumerate(texts):
        own = decontamination.rolling(decontamination.word_hashes([text])[0], 5)
        for k, item in enumerate(looked_up.own):
            size = min(len(item), len(own))
            values = [looked_up.similarity(own[a:a + size], item) for a in range(len(own) - size + 1)] if size else []
            if values and max(values) >= 0.8:
                expected[i, k] = values.index(max(values)), size + 4, max(values)
    assert {(i, k): tuple(hit) for i, k, *hit in looked_up.find(texts)} == expected and len(expected) > 60


def test_benchmark_items_under_five_words_are_found_as_they_stand():
    items = decontamination.Items([1, 2, 3, 4], ["Two words", "", "one", "two words"])
    found = items.find(["now two  WORDS and two words", "two", "words one", None])
    assert sorted(found) == [(0, 1, 1, 2, 1.0), (0, 4, 1, 2, 1.0), (2, 3, 1, 1, 1.0)]


def test_transducer_gives_the_library_tokens(spark, docs, texts):
    tiktoken = pytest.importorskip("tiktoken")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    raw = bpe.read_ranks()
    ranks = parse_ranks(raw)
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    own, decoder, rng = TextEncoder(ranks), Decoder(ranks), random.Random(5)
    pieces = ["ab", " ", "  ", "\n", "'ll", "the", "ä中😀", "123", "\x1c", "--", "　", "Zz"]
    for text in ["".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(3000)] + [t or "" for _, t in texts]:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert "".join(decoder.stream(ids[i:i + 4] for i in range(0, len(ids), 4))) == text
    decoded = bpe.decode(bpe.encode(docs, raw), raw)
    assert {r.doc_id: r.text for r in decoded.collect()} == {i: t or "" for i, t in texts}


def test_transducer_finds_each_move_once():
    encoder = Encoder({b"a": 0, b"b": 1, b"ab": 2})
    after, token = encoder.start[ord("a")]
    assert token == 0
    assert encoder.encode_piece(b"aab") == [0, 2]
    assert encoder.start[ord("a")][0] is after


def test_training_order_is_a_permutation_that_can_be_read_back(spark, docs, tmp_path):
    for count in (1, 2, 5, 1000):
        assert sorted(training_order.permute(np.arange(count), count, key=9)) == list(range(count))
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    raw, end = bpe.read_ranks(), training_order.SEPARATOR
    rows = training_order.sequences(docs, raw, length=64)
    index = training_order.write_shards(rows, str(tmp_path), per_shard=100).collect()
    assert sorted(r.slot for r in index) == list(range(rows.count()))
    stored = dict(enumerate(training_order.read_slots(str(tmp_path), 0, len(index), 64, 100)))
    slots = training_order.permute(np.arange(len(index)), len(index), key=1)
    tokens = {r.slot: stored[r.slot][:r.n_tokens].tolist() for r in index}
    found = "".join(map(chr, (t for slot in slots for t in tokens[slot]))).split(chr(end))  # one character per id
    want = ["".join(map(chr, np.frombuffer(r.ids, "<u4"))) for r in bpe.encode(docs, raw).collect()]
    assert found == [*want, ""]
    assert {i for r in index for i in r.doc_ids} == {r.doc_id for r in docs.collect()}


def test_sequences_are_kept_compressed_until_they_are_written(spark, docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    kept = [len(r.packed) for r in training_order.sequences(docs, bpe.read_ranks()).collect()]
    assert sum(kept) < 0.8 * 2 * training_order.LENGTH * len(kept)


def test_a_dictionary_makes_sequences_smaller_and_changes_no_shard(spark, docs, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    raw, size, shards = bpe.read_ranks(), {}, {}
    for examples in (b"", training_order.dictionary(docs, raw)):
        rows, path = training_order.sequences(docs, raw, 64, examples), str(tmp_path / str(len(size)))
        index = training_order.write_shards(rows, path, per_shard=100, examples=examples)
        size[path] = rows.selectExpr("sum(length(packed))").first()[0]
        shards[path] = [s.tolist() for s in training_order.read_slots(path, 0, index.count(), 64, 100)]
    (plain, small), (one, other) = size.values(), shards.values()
    assert small < 0.9 * plain and one == other


def test_page_text_leaves_out_template_and_reader_comments(spark):
    page = ("<html><head><title>t</title></head><body><nav>Menu</nav><div class='x'>Best site</div>{}"
            "<div class='comments'><p>Nice!</p></div><form>Name</form><script>var a='</p>';</script></body>")
    rows = [(i, f"http://a.example/{i}", page.format(f"<p>Text &amp; {i}<br> goes\n on<p>Second")) for i in range(6)]
    rows += [(10, None, None), (11, "", ""), (12, "u", "<main><h1>Head</h1><ul><li>a<li>b</ul></main><footer>f</footer>")]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Text & 3 goes on"  # what all pages of a host share is template
    assert (found[10], found[11], found[12]) == ("", "", "Head\na\nb")


def test_page_text_is_not_lost_to_names_or_empty_drawings():
    """Made-up pages whose layout names speak of what the page lacks or has beside the article."""
    prose = "<h1>Head</h1><p>The first words.<p>And more of them."
    pages = [
        f'<div class="layout no-sidebar"><article>{prose}</article></div>',
        f'<body class="has-sidebar"><div class="menu">Home</div><div>{prose}</div>',
        f'<body><article><div class="content search-result">{prose}</div><div class="ad">Buy</div></article>',
        f'<body><div class="with-comments">{prose}<div id="comments"><article class="comment"><p>{"Long answer. " * 30}</article></div></div>',
        f'<body><svg class="logo"/><article>{prose}</article>',
        f'<body><header><h1>Site</h1><p>Claim</header><div>{prose}</div>',
        f'<body><main><header><h1>Head</h1></header>{prose[13:]}</main>',
    ]
    for page in pages:
        assert page_text.page_text(page_text.parse(page)) == "Head\nThe first words.\nAnd more of them.", page


def test_page_text_keeps_words_and_items_that_recur_on_some_pages(spark):
    """Made-up pages: the same words in bold on all of them, the same list item on a few."""
    page = "<body><article><h1>Title {0}</h1><p>Some <b>bold words</b> of {0}.</p>{1}</article></body>"
    item = "<ul><li>Salt</li><li>Item {}</li></ul>"
    rows = [(i, "http://a.example/x", page.format(i, item.format(i) if i < 6 else "")) for i in range(20)]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\nSome bold words of 3.\nSalt\nItem 3"
    assert found[9] == "Title 9\nSome bold words of 9."


def test_page_text_drops_notices_but_not_republished_articles(spark):
    """Made-up pages: a notice with a paragraph in every article, and one article published often."""
    page = "<body><article><h1>Title {0}</h1><p>About {0}.</p><div class='x'><p>Read our <em>terms</em>.</p></div></article></body>"
    rows = [(i, "http://a.example/x", page.format(i if i < 20 else "again")) for i in range(60)]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\nAbout 3."
    assert found[30] == "Title again\nAbout again."


def test_licenses_name_the_wording_and_its_differences(spark):
    rows = [(1, "Prose.\nReleased under the MIT License."), (2, "Licensed under the Apache License, Version 3.0."),
            (3, "A driving licence is needed."), (4, None), (5, "")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.license, tuple(r.differs)) for r in found} == {
        (1, 1, "MIT", ()), (2, 0, "unknown", ("2.0", "3.0"))}  # there is no such version


def test_licenses_are_found_over_wrapped_lines():
    notices = {
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
               "documentation files (the Software), to deal in the Software without restriction",
        "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
               "the following conditions are met:",
        "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                   "Public License as published by the Free Software Foundation, either version 3 of the License, or later."}
    scanner = licenses.Scanner(licenses.TEMPLATES)
    for width in (30, 72, 80, 1000):
        text = "\n".join("Some prose.\n" + textwrap.fill(notice, width, initial_indent="# ", subsequent_indent="# ") for notice in notices.values())
        assert [(row[1], row[4]) for row in scanner.find(text)] == [(name, []) for name in notices]


def test_licenses_without_a_wording_are_unknown():
    scanner = licenses.Scanner(licenses.TEMPLATES)
    texts = {"Released under the ISC License.": ["isc", "mit"], "Licensed under CC BY-ND 4.0.": None,
             "This work is licensed under the GNU General Public License, version 2.": ["2", "3"],
             "This work is licensed under the GNU Lesser General Public License, version 3.": ["lesser"]}
    for text, differs in texts.items():
        (row,) = scanner.find("Prose.\n" + text + "\nMore prose.")
        assert row[:2] == (1, "unknown") and (differs is None or row[4] == differs)
    both = scanner.find("Released under the MIT License.\nLicensed under CC BY 4.0.")
    assert [row[:2] for row in both] == [(0, "MIT"), (1, "CC-BY-4.0")]


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented prose; some in capitals (poor), some with made-up insults (toxic)."""
    rng, rows, labels = random.Random(11), [], []
    for i in range(600):
        own, poor, toxic = words(rng, rng.randint(30, 120)), i % 5 == 0, i % 4 == 0
        if toxic:
            insult = rng.choice(["zorkpuff", "quibbelwack"])
            own[rng.randrange(len(own))] = insult if i < 500 else insult[:4] + "x" + insult[4:]
        text = " ".join(own)
        rows.append((i, text.upper() + "!!" if poor else text))
        labels.append((i, int(not poor), int(toxic)))
    rows += [(1000, None), (1001, "")]
    return (spark.createDataFrame(rows, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_quality_and_toxicity_on_held_out_rows(labelled):
    docs, labels = labelled
    truth = {r.doc_id: r for r in labels.collect()}
    good = {r.doc_id: r.score for r in quality.score(docs, quality.fit(docs, labels.where("doc_id < 400")), ["doc_id"]).collect()}
    bad = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels.where("doc_id < 400"))).collect()}
    assert len(good) == len(bad) == 602
    share = lambda score, name, ids: np.mean([(score[i] >= 0.5) == getattr(truth[i], name) for i in ids])
    assert share(good, "quality", range(400, 600)) > 0.97
    assert share(bad, "toxic", range(400, 500)) > 0.97
    assert share(bad, "toxic", range(500, 600)) > 0.9  # insults with an inserted letter


def test_empty_tables_give_empty_results(spark, labelled):
    none = spark.createDataFrame([], SCHEMA)
    labels = labelled[1].limit(0)
    assert exact_dedup.find_copies(none).isEmpty() and exact_dedup.drop_copies(none).isEmpty()
    assert near_duplicates.near_duplicate_groups(none).isEmpty()
    assert quality.drop_poor(none, labels).isEmpty() and toxicity.score(none, toxicity.fit(none, labels)).isEmpty()
    assert page_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()
    assert licenses.find_licenses(none).isEmpty()
