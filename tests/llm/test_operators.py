"""Operators against brute force and exact round trips, on small rows made up
for the tests, with missing values, empty tables and columns that clash with
the operators' own."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from playstar.llm.decontamination import common_in_order, find_leaks
from playstar.llm.elias_fano import EliasFano
from playstar.llm.licences import SENTENCES, scan_licences
from playstar.llm.packing import pack_documents, plan_sequences
from playstar.llm.simhash import fingerprint, near_duplicate_groups, near_links
from playstar.llm.syncmers import likeness, sketch, with_anchors, with_next
from playstar.llm.token_files import arrow_uri, read_token_files, write_token_files
from playstar.llm.token_totals import commit_changes, read_totals
from playstar.llm.tokenizing import tokenizer_path
from playstar.llm.tool_calls import Parameter, link_tool_calls
from playstar.llm.toxicity import fit, fit_toxicity, parts, score_toxicity
from playstar.llm.url_filter import Rule, build_cascade, judge_urls

# Columns that operators add themselves must not disturb them.
SCHEMA = "doc_id long, text string, score double, piece int, print long, `_id` long, length int"
RANDOM = random.Random(3)
WORDS = [a + c + b for a in "ba ce di fo gu ha je ki lo mu".split() for c in ("", "na", "ro", "ti") for b in "ran sel tin vop wux yad zem".split()]


def text_of(n):
    return " ".join(RANDOM.choice(WORDS) for _ in range(n)) + "."


LONG = text_of(6000)
TEXTS = [None, "", "  \n", "one", text_of(40), text_of(40), LONG, LONG + " tail", "été 中文。\nline", None]


def documents(spark, texts, ids=None):
    ids = list(range(1, len(texts) + 1)) if ids is None else ids
    return spark.createDataFrame([(i, t, 0.5, 1, 2, 3, 4) for i, t in zip(ids, texts)], SCHEMA)


@pytest.mark.parametrize("n, top", [(0, 1), (1, 0), (1, 10**12), (700, 5), (3000, 10**7), (2000, 2**40)])
def test_elias_fano_gives_back_every_value(n, top):
    values = np.sort(np.random.default_rng(n).integers(0, top + 1, n))
    code = EliasFano.encode(values)
    code = EliasFano(n, code.low_bits, *code.parts())
    assert [code[i] for i in range(0, n, 7)] == values[::7].tolist()
    for a, b in ((0, n), (n // 3, n // 2), (n, n)):
        assert code.read(a, b).tolist() == values[a:b].tolist()


def test_token_files_give_back_all_ids(spark, scratch_dir):
    ids = [5, 3, None, 9, 9, -4, 7, 2**40, 1, None]
    path = tokenizer_path("byte_bpe_50k.json")
    write_token_files(documents(spark, TEXTS, ids), f"file://{scratch_dir}/a", path, end_id=2)
    got = read_token_files(spark, f"file://{scratch_dir}/a").orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, None, -4, 1, 3, 5, 7, 9, 9, 2**40]
    whole = Tokenizer.from_file(path)
    want = sorted(whole.encode(t or "", add_special_tokens=False).ids + [2] for t in TEXTS)
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in got) == want
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    write_token_files(documents(spark, []), f"file://{scratch_dir}/b", path, end_id=2)
    assert read_token_files(spark, f"file://{scratch_dir}/b").collect() == []


@pytest.mark.parametrize("path, want", [
    ("s3a://bucket/a b/c", "s3://bucket/a b/c"), ("S3N://bucket/a", "s3://bucket/a"), ("s3://bucket/a", "s3://bucket/a"),
    ("hdfs://host:8020/s3a://a", "hdfs://host:8020/s3a://a"), ("file:/tmp/s3a", "file:/tmp/s3a"), ("/tmp/s3a", "/tmp/s3a"),
])
def test_folders_by_their_arrow_name(path, want):
    assert arrow_uri(path) == want


def test_every_piece_is_packed_once_without_gaps(spark):
    got = pack_documents(documents(spark, TEXTS), tokenizer_path("word_bpe_49k.json"), end_id=0, capacity=100).collect()
    places = sorted((r.sequence_id, r.offset, r.length) for r in got)
    ends = {}
    for sequence, offset, length in places:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 100
    whole = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    for doc_id, text in enumerate(TEXTS, 1):
        own = sorted((r for r in got if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in own] == [100 * r.piece for r in own]
    assert pack_documents(documents(spark, []), tokenizer_path("word_bpe_49k.json"), 0).collect() == []


def test_plans_cover_all_lengths():
    for _ in range(200):
        counts = {RANDOM.randint(1, 30): RANDOM.randint(1, 50) for _ in range(RANDOM.randint(0, 12))}
        plan = plan_sequences(counts, 30)
        seen = {}
        for n, lengths in plan:
            assert n > 0 and sum(lengths) <= 30
            for a in lengths:
                seen[a] = seen.get(a, 0) + n
        assert seen == counts
    assert sum(n for n, _ in plan_sequences({20: 5, 10: 5}, 30)) == 5


def _components(prints, radius):
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    return {i: top(i) for i in prints}


def test_near_duplicate_groups_equal_brute_force(spark):
    base = [text_of(60) for _ in range(12)]
    texts = [*TEXTS, *base, *base[:5], *(t.replace(" ", "  ", 9).upper() for t in base[:4]), *(t + " end" for t in base)]
    got = {r.doc_id: r for r in near_duplicate_groups(documents(spark, texts)).collect()}
    prints = {i: fingerprint(t) for i, t in enumerate(texts, 1)}
    assert {i: r["print"] % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == _components(prints, 4)
    assert near_duplicate_groups(documents(spark, [])).collect() == []
    assert fingerprint("A  b") == xxh64_intdigest(b"a b", 42)


def test_links_hold_crowded_places_together(spark):
    # 5,000 fingerprints around one, and a chain of steps of four bits away from it.
    near = {sum(1 << b for b in RANDOM.sample(range(64), RANDOM.randint(1, 2))) for _ in range(9000)} | {0}
    chain = [(1 << 4 * k) - 1 for k in range(1, 16)]
    rows = [(p - 2**64 if p >> 63 else p,) for p in near | set(chain)]
    links = near_links(spark.createDataFrame(rows, "print long"), 4).collect()
    root = {r[0]: r[0] for r in rows}

    def top(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for a, b in links:
        assert ((a ^ b) % 2**64).bit_count() <= 4
        root[top(a)] = top(b)
    assert len({top(r[0]) for r in rows}) == 1


def test_toxicity_is_learned_and_located(spark):
    # Made-up insults and texts.
    texts = [text_of(30) + (f" You grubnax{i % 3}. " if i % 4 == 0 else " You there. ") + text_of(30) for i in range(400)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i + 1, int(i % 4 == 0), 1) for i in range(300)] + [(None, 1, 1), (7, None, 1)], "doc_id long, toxic int, text int")
    model = fit_toxicity(docs, labels)
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert len(got) == 402 and got[401].score == got[402].score == 0
    assert all((got[i + 1].score >= 0.5) == (i % 4 == 0) for i in range(400))
    span = got[1].offending[0]
    assert "grubnax" in texts[0][span.start : span.end] and len(got[1].offending) == 1
    assert all(r.score < 1e-6 for r in score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).collect())


@pytest.fixture(scope="module")
def insults():
    # A model of made-up insults and texts.
    texts = [text_of(30) + (f" You grubnax{i % 3}. " if i % 4 == 0 else " You there. ") + text_of(30) for i in range(400)]
    return fit(texts, np.arange(400) % 4 == 0)


def test_long_clean_texts_are_not_toxic(insults):
    score = insults.scorer()
    clean = "".join(text_of(4) for _ in range(100_000))
    assert score(clean)[0] < 0.5 and score(clean + " You grubnax1.")[0] >= 0.5


def test_scores_are_noisy_or_of_telling_sentences(insults):
    def plain(text):
        clean = 1.0
        for sentence in text.lower().replace("!", ".").split("."):
            weights = [sum(insults.weights.get(p, 0.0) for p in parts(w)) for w in sentence.split()]
            if any(weights):
                clean *= 1 - 1 / (1 + math.exp(-insults.bias - sum(weights)))
        return 1 - clean

    score = insults.scorer()
    for text in ("", "You there.", "You grubna.", "A rubna. No ubnax! " * 3, text_of(30) + " You grubnax1. " + text_of(30)):
        assert score(text)[0] == pytest.approx(plain(text), abs=1e-9)


def test_text_without_spaces_is_scored(insults):
    score = insults.scorer()
    plain = text_of(40).replace(" ", "")
    assert score(plain[:-1] + "grubnax1" + plain)[0] > score(plain[:-1] + plain)[0]


def test_leaks_are_found_and_clean_documents_left(spark):
    items = [text_of(30) + " " + text_of(8) for _ in range(10)]
    reworded = items[3].split()
    reworded[5], reworded[17] = "other", "words"
    texts = [f"{text_of(50)} {items[1].upper()} {text_of(200)}", " ".join(reworded), items[2][: len(items[2]) // 3], *TEXTS]
    benchmark = spark.createDataFrame([*enumerate(items), (None, items[1]), (99, None), (98, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(documents(spark, texts), benchmark).collect()}
    assert got == {(1, 1), (1, None), (2, 3)}
    assert find_leaks(documents(spark, []), benchmark).collect() == []
    assert find_leaks(documents(spark, texts), benchmark.limit(0)).collect() == []


def test_short_leaks_are_found_at_every_place(spark):
    items = [text_of(n) for n in (15, 16) * 8]
    texts = [f"{text_of(32 + at)} {item} {text_of(40)}" for item in items for at in range(16)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(documents(spark, texts), benchmark).collect()}
    assert got == {(i + 1, i // 16) for i in range(len(texts))}


def test_leaks_between_repeated_lines_are_found(spark):
    # Reworded at every fourth word, so that no four words in a row are left.
    items = [text_of(34) for _ in range(12)]
    reworded = [" ".join("other" if k % 4 == 3 else w for k, w in enumerate(i.split())) for i in items]
    lines = [f"{word} " * 40 for word in items[-1].split()]
    texts = [f"{text_of(20 + k)} {lines[k]}{t} {lines[k]}" for k, t in enumerate(reworded[:-1])] + [text_of(2000) for _ in range(9)]
    benchmark = spark.createDataFrame([(i, t, " ".join(t.split()[:3])) for i, t in enumerate(items)], "item_id long, text string, answer string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(documents(spark, texts), benchmark).collect()}
    assert got == {(i + 1, i) for i in range(11)}


def test_common_subsequence():
    for _ in range(100):
        a, b = ([RANDOM.randint(0, 4) for _ in range(RANDOM.randint(1, 15))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y and x else max(best[i][j + 1], best[i + 1][j])
        assert common_in_order(np.array(a), np.array(b)) == best[-1][-1]


def test_fingerprints_show_shared_text(spark):
    t = text_of(300)
    docs = documents(spark, [t, t.upper(), t[: len(t) // 2] + text_of(150), text_of(300), None, " "])
    own = with_anchors(docs, "text", "anchors").withColumn("sketch", sketch("anchors"))
    first = own.where("doc_id = 1").selectExpr("sketch as other")
    got = {r.doc_id: r.near for r in own.crossJoin(first).select("doc_id", likeness("sketch", "other").alias("near")).collect()}
    assert got[1] == got[2] == 1 and 0.2 < got[3] < 0.5 and got[4] < 0.05 and got[5] == got[6] == 0


def test_fingerprints_of_long_texts_show_small_changes(spark):
    words = text_of(8000).split()
    passage, half = " ".join(words[4000:4050]), len(words) // 2
    texts = [words, [*words[:half], "other", *words[half:]], [*words[half:], *words[:half]], [*text_of(8000).split(), passage]]
    own = with_anchors(documents(spark, [" ".join(t) for t in texts]), "text", "anchors").withColumn("sketch", sketch("anchors"))
    first = own.where("doc_id = 1").selectExpr("sketch as other")
    got = {r.doc_id: r.near for r in own.crossJoin(first).select("doc_id", likeness("sketch", "other").alias("near")).collect()}
    assert got[1] == 1 and 0.99 < got[2] < 1 and 0.4 < got[3] < 0.6 and 0 < got[4] < 0.02


def test_likeness_of_very_long_texts_with_moved_sentences(spark):
    words = [f"w{RANDOM.randrange(50_000)}" for _ in range(200_000)]
    sentences = [words[i : i + 10] for i in range(0, len(words), 10)]
    moved = sorted(range(len(sentences)), key=lambda i: i + RANDOM.randrange(40))
    mixed = RANDOM.sample(range(len(sentences)), len(sentences))
    texts = [" ".join(w for i in order for w in sentences[i]) for order in (range(len(sentences)), moved, mixed)]
    own = with_anchors(documents(spark, texts), "text", "anchors").withColumn("sketch", sketch("anchors"))
    first = own.where("doc_id = 1").selectExpr("sketch as other")
    got = {r.doc_id: r.near for r in own.crossJoin(first).select("doc_id", likeness("sketch", "other").alias("near")).collect()}
    assert got[1] == 1 and got[2] > 0.3 and got[3] < got[2] / 3


@pytest.mark.parametrize("more", [[], [RANDOM.randrange(-(2**63), 2**63) for _ in range(500)]])
def test_next_document_in_descending_order(spark, more):
    ids = [0, 1, 5, 1023, 1024, 5000, 2**21, 2**21 + 1, -7, *more]
    got = {r.doc_id: r.next_text for r in with_next(documents(spark, [str(i) for i in ids], ids), ["text"]).collect()}
    order = sorted(ids, reverse=True)
    assert got == {a: str(b) for a, b in zip(order, order[1:] + order[:1])}
    assert with_next(documents(spark, []), ["text"]).collect() == []


def test_licences_need_their_sentences_in_order(spark):
    mit = [SENTENCES[k] for k in ("mit-grant", "mit-notice", "as-is")]
    wrapped = " ".join(mit).replace(" of ", "\nof ")
    got = scan_licences(documents(spark, ["Title\nReleased under the MIT License.", wrapped, " ".join(reversed(mit)), *TEXTS])).collect()
    assert {r.doc_id: r.licences for r in got} == {1: ["MIT"], 2: ["MIT"], **{i: [] for i in range(3, 14)}}


def test_licence_notices(spark):
    boxed = "\n".join(f" * {line:<70} *" for line in " ".join(
        SENTENCES[k] for k in ("mit-grant", "mit-notice", "as-is")).replace(", ", ",\n").split("\n"))
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General "
           "Public License as published by the Free Software Foundation{} either version {} of the License, or (at your "
           "option) any later version.")
    notices = {
        boxed: "MIT",
        "This project is licensed under the MIT License.": "MIT",
        "The software is released under the terms of the Apache License 2.0.": "Apache-2.0",
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;": "GPL-2.0-or-later",
        "# SPDX-License-Identifier: MIT": "MIT",
        gnu.format("program", "", ";", "2"): "GPL-2.0-or-later",
        gnu.format("program", "", ",", "3").replace(";", ":"): "GPL-3.0-or-later",
        gnu.format("library", "Lesser ", ";", "2.1"): "LGPL-2.1-or-later",
        gnu.format("program", "Affero ", ",", "3"): "AGPL-3.0-or-later",
        SENTENCES["mozilla-terms"] + " 2.0. " + SENTENCES["mozilla-copy"]: "MPL-2.0",
        SENTENCES["isc-grant"]: "ISC",
        SENTENCES["cc0-grant"]: "CC0-1.0",
        "Notice.\n" + SENTENCES["unlicense-grant"]: "Unlicense",
        "Licensed under the Mozilla Public License, version 2.0.": "MPL-2.0",
    }
    got = {r.doc_id: r.licences for r in scan_licences(documents(spark, list(notices))).collect()}
    assert got == {i: [licence] for i, licence in enumerate(notices.values(), 1)}


def test_url_rules(spark):
    urls = ["http://A.Example.com/en/x?y", "https://example.com/en", "https://notexample.com/en/", "ftp://b.net#x", None, "x", "http://com/"]
    pages = spark.createDataFrame([(i, u, "?") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = [Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("net", "/", "block")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {
        0: ("a.example.com", "/en/x", "example.com/en/", "block"), 1: ("example.com", "/en", "com/", "allow"),
        2: ("notexample.com", "/en/", "com/", "allow"), 3: ("b.net", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("com", "/", "com/", "allow"),
    }
    assert judge_urls(pages.limit(0), rules).collect() == []


def test_a_single_rule_and_small_filters(spark):
    # Few keys leave most of a filter's words 0.
    hosts = [f"site{i}.org" for i in range(200)]
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(hosts)], "page_id long, url string")
    for i in range(60, 72):
        got = judge_urls(pages, [Rule(hosts[i], "/", "block")]).where("verdict = 'block'").collect()
        assert [r.page_id for r in got] == [i]


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(60_000).select(F.concat(F.lit("k"), "id").alias("key"), "id")
    listed = universe.where("id % 7 = 3")
    cascade = build_cascade(universe, listed)
    assert len(cascade.levels) > 2
    wrong = universe.where(cascade.lists(F.col("key")) != (F.col("id") % 7 == 3))
    assert wrong.count() == 0


def test_tool_calls(spark):
    # Made-up calls.
    calls = spark.createDataFrame(
        [(1, f"c{i}", f"c{i - 1}", 9 - i, "f", f'{{"b": {i}, "a": "x"}}') for i in range(9)]
        + [(2, "x", "y", 0, "f", "{}"), (2, "y", "x", 1, "g", "no"), (2, "y", "x", 2, "g", "no"), (None, None, None, None, None, None)],
        "conv_id long, call_id string, after_id string, turn long, name string, arguments string",
    )
    results = spark.createDataFrame([(1, "c3", 5, "ok"), (3, "z", 1, None)], "conv_id long, call_id string, turn long, content string")
    tools = {"f": (Parameter("a", "string"), Parameter("b", "integer"))}
    got = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, tools).collect()}
    assert [got[1, f"c{i}"].level for i in range(9)] == list(range(9))
    assert got[1, "c3"].problems == [] and got[1, "c3"].call == '{"arguments":{"a":"x","b":3},"id":"c3","name":"f"}'
    assert got[1, "c3"].result == '{"content":"ok","role":"tool","tool_call_id":"c3"}'
    assert got[2, "x"].problems == ["no result", "circular", "missing a", "missing b"]
    assert got[2, "y"].problems == ["no result", "repeated call", "circular", "unknown tool"]
    assert got[3, "z"].problems == ["no call"] and len(got) == 13
    assert link_tool_calls(calls.limit(0), results.limit(0), tools).collect() == []


def test_totals_count_each_batch_once(spark, scratch_dir):
    schema = "change string, source string, lang string, tokenizer string, tokens long, old_tokens long"
    first = spark.createDataFrame([("insert", "a", "en", "v1", 5, None), ("insert", "a", "en", "v1", 7, None), ("insert", None, "en", "v1", None, None)], schema)
    second = spark.createDataFrame([("delete", "a", "en", "v1", 5, None), ("revise", "a", "en", "v1", 4, 7), ("delete", None, "en", "v1", 0, None)], schema)
    store = f"file://{scratch_dir}/totals"
    assert read_totals(spark, store).collect() == []
    assert commit_changes(first, store, "1") and not commit_changes(first, store, "1")
    assert commit_changes(second, store, "2") and commit_changes(second.limit(0), store, "3")
    assert [tuple(r) for r in read_totals(spark, store).collect()] == [("a", "en", "v1", 1, 4)]
