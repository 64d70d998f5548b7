"""Quality, personal data, benchmark passages, packing and toxicity over small made-up texts."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from tests.llm.frames import documents, sentence

from tripworks.llm import decontamination, packing, personal_data, quality, textscan, toxicity


def prose(rng, words: int) -> str:
    return " ".join(sentence(rng, 10) + "." for _ in range(words // 10))


def test_quality_counts_and_verdicts(spark):
    rng = np.random.default_rng(5)
    texts = {i: prose(rng, 100) for i in range(60)}
    texts |= {i: " ".join(w + "###" for w in sentence(rng, 80).split()) for i in range(100, 110)}
    texts |= {200: None, 201: "", 202: "a b c a b c\na b c a b c\n \nx $1", 203: "word " * 200}
    found = {r.doc_id: r for r in quality.judged(documents(spark, texts)).collect()}
    assert [i for i, r in found.items() if r.kept] == [i for i in found if i < 60]
    r = found[202]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (14, 15, 1, 1, 12)
    assert found[200].n_words == 0 and found[200].base_failed and found[203].base_failed


def test_quality_stage_keeps_rows_whole(spark):
    rng = np.random.default_rng(6)
    rows = documents(spark, [(1, prose(rng, 80)), (1, None), (None, prose(rng, 80)), (None, "short")])
    left = quality.without_poor_documents(rows)
    assert left.columns == rows.columns and sorted(r.doc_id or -1 for r in left.collect()) == [-1, 1]
    assert quality.without_poor_documents(rows.limit(0)).count() == 0


# Addresses, numbers and secrets below are made up for these tests.
PERSONAL = ("é me@example.com_x@example.org 1.2.3.4 300.1.1.1, card 4111 1111 1111 1111 and +1 (555) 010-9999, "
            "password=9f8e7d6c5b4a39281706 version 2.0-beta12 a@b. +12")


def test_personal_data_spans(spark):
    secrets = {i: f"some token = \"{i:x}c0ffee1234567890abcdef{i:x}\" here and order 20240{i}-77" for i in range(1, 20)}
    found = {r.doc_id: r["_spans"] for r in personal_data.marked(documents(spark, {0: PERSONAL, 50: None, 51: "", **secrets})).collect()}
    cut = [(s.kind, PERSONAL[s.start:s.end]) for s in found[0]]
    assert cut == [("email", "me@example.com"), ("email", "_x@example.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
                   ("phone", "+1 (555) 010-9999"), ("secret", "9f8e7d6c5b4a39281706")]
    assert found[50] == found[51] == []
    assert all([s.kind for s in found[i]] == ["secret"] for i in secrets)


def test_personal_data_is_replaced(spark):
    rows = documents(spark, [(0, "write to me@example.com now"), (1, None), (2, "clean")]).withColumnRenamed("key", "n_chars")
    found = personal_data.redacted(rows)
    assert found.columns == rows.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in found.collect()} == {0: ("write to [EMAIL] now", 20), 1: (None, 1), 2: ("clean", 1)}
    assert personal_data.redacted(rows.limit(0)).count() == 0


def test_patterns_take_long_runs_in_linear_time(spark):
    long = "9" * 300_000 + " " + "a" * 300_000 + " " + "a." * 100_000 + "@" + "b.c" * 50_000
    assert len(personal_data.marked(documents(spark, {1: long})).first()["_spans"]) == 1


def test_benchmark_passages_are_found(spark):
    rng = np.random.default_rng(8)
    items = {i: sentence(rng, int(rng.integers(9, 70))) for i in range(40)}
    texts = {100 + i: f"{sentence(rng, i % 7)} {text.upper().replace(' ', ', ')} {sentence(rng, 30)}" for i, text in items.items()}
    texts[192] = "before four words only here after"
    texts |= {i: sentence(rng, 200) for i in range(30)} | {30: None, 31: ""}
    half = items[5].split()
    texts[32] = " ".join(half[:len(half) // 2])
    benchmark = spark.createDataFrame([*items.items(), (90, None), (91, ""), (92, "Four words, only here")], "item_id long, text string")
    docs = documents(spark, texts)
    assert {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()} == {(100 + i, i) for i in [*items, 92]}
    left = decontamination.without_leaks(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(range(33))
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == decontamination.leaks(docs.limit(0), benchmark).count() == 0


def test_large_benchmarks_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PART_BYTES", 300)
    rng = np.random.default_rng(9)
    items = {i: sentence(rng, 12) for i in range(20)}
    docs = documents(spark, {i: f"{sentence(rng, 5)} {text}" for i, text in items.items()} | {50: sentence(rng, 40)})
    benchmark = spark.createDataFrame([*items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()} == {(i, i) for i in items}


def test_edited_benchmark_passages_are_found():
    rng = np.random.default_rng(4)
    items = [sentence(rng, int(rng.integers(50, 60))).split() for _ in range(90)]
    texts = []
    for i, words in enumerate(items):
        at = int(rng.integers(len(words)))
        edited = words[:at] + [["changed"], ["added", words[at]], []][i % 3] + words[at + 1:]
        texts.append(" ".join([*sentence(rng, i % 7).split(), *edited, *sentence(rng, 20).split()]))
    index = decontamination.Benchmark(list(range(90)), [" ".join(words) for words in items])
    (_, data, offsets), = textscan.text_slices(pa.array(texts))
    words, offsets = decontamination._words(data, offsets)
    best = {}
    for i, item in enumerate(items):
        passages = range(offsets[i] - len(item) + 1, offsets[i + 1])
        best[i, i] = max(index.similarity(i, words[max(at, offsets[i]):min(at + len(item), offsets[i + 1])]) for at in passages)
    expected = {k: alike for k, alike in best.items() if alike >= decontamination.SIMILARITY}
    assert len(expected) > 80
    assert {k: alike for k, (alike, _) in index.leaks(words, offsets).items()} == pytest.approx(expected)


def test_near_fingerprints_are_all_found():
    rng = np.random.default_rng(2)
    index = decontamination._Index(12, {0: rng.integers(1, 2**63, 40, dtype=np.uint64)})
    prints = np.array([p ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, k, replace=False))) for p in index.prints for k in range(6)], np.uint64)
    close = {(i, j) for i, p in enumerate(prints) for j, q in enumerate(index.prints) if (int(p) ^ int(q)).bit_count() <= decontamination.RADIUS}
    assert set(zip(*(x.tolist() for x in index.near(prints)))) == close


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    rng = np.random.default_rng(9)
    texts = {0: None, 1: "", 2: "It's  a\ttest,\nÉté ΑΣ   é 　x <|endoftext|> 3.14", 3: sentence(rng, 5000), 4: "x" * 20_000,
             5: "ΑΣ.Β ~ a~ b~~ ~", 6: "It's. I'M, X.5 e\u0301. A.\u0301 ... É.Éa:b,, x.'s <|endoftext|>."}
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    found = packing.packed(documents(spark, texts), packing.default_tokenizer()).collect()
    for i, text in texts.items():
        pieces = sorted((r.start, r.length, bytes(r.tokens)) for r in found if r.doc_id == i)
        ids = np.frombuffer(b"".join(t for _, _, t in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [s for s, _, _ in pieces] == np.cumsum([0, *(n for _, n, _ in pieces)])[:-1].tolist()
    assert all(r.length in {1 << k for k in range(12)} for r in found)
    assert len({r.sequence_id for r in found}) == len(found)


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(4)
    texts, labels = {9000: None, 9001: ""}, []
    for i in range(1200):
        bad = i % 4 == 0
        texts[i] = f"{sentence(rng, 30)} {'grumpish' + rng.choice(['', 'ly', 'ness']) if bad else 'kind'} {sentence(rng, 10)}"
        labels.append((i, int(bad)))
    docs, known = documents(spark, texts), spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.scored(docs, toxicity.trained(docs, known)).collect()}
    held = [(found[i].predicted, y) for i, y in labels if found[i].held_out]
    assert len(held) > 200 and sum(p == y for p, y in held) >= 0.97 * len(held)
    assert found[9000].score == found[9001].score and 0 <= found[9000].score <= 1
    assert toxicity.scored(docs, toxicity.trained(docs, known.limit(0))).count() == len(texts)


def test_words_follow_the_pattern_of_white_space():
    from tripworks.llm import textscan
    import pyarrow as pa

    texts = ["a b\tc", None, "", "\x0bé f \x1c", "  "]
    for _, data, offsets in textscan.text_slices(pa.array(texts)):
        assert np.diff(textscan.word_hashes(data, offsets)[1]).tolist() == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
