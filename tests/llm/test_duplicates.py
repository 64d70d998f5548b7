"""Near duplicates and repeated passages against plain Python over small made-up texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from tests.llm.frames import documents, sentence

from tripworks.llm import near_duplicates, repeated_passages
from tripworks.llm.components import connected_components


def linked(texts: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] | sets[b])
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * both:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n ", 3: "one two", 4: "One  TWO", 5: "one two three"}
    for base in range(12):
        words = sentence(rng, 150).split()
        for copy in range(8):
            changed = list(words)
            for _ in range(copy):
                changed[rng.integers(150)] = "changed"
            texts[10 + 10 * base + copy] = " ".join(changed)
    texts[500] = sentence(rng, 30_000)
    texts[501] = texts[500].upper()
    found = near_duplicates.near_duplicates(documents(spark, texts), 4, 80).collect()
    assert {r.doc_id: r.component_id for r in found} == linked(texts, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


@pytest.mark.parametrize("block", [16, 512])
def test_copies_that_only_resemble_their_original(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = np.random.default_rng(5)
    original = sentence(rng, 200).split()
    texts = {100: " ".join(original)}
    for copy in [*range(100), *range(101, 200)]:
        changed = list(original)
        for at in rng.choice(49, 4, replace=False):
            changed[4 * at + 2] = f"changed{copy}"
        texts[copy] = " ".join(changed)
    expected = linked(texts, 4, 80)
    assert set(expected.values()) == {0}
    found = near_duplicates.near_duplicates(documents(spark, texts), 4, 80).collect()
    assert {r.doc_id: r.component_id for r in found} == expected


def test_near_duplicates_of_odd_rows(spark):
    text = "a b c d e f g h"
    rows = documents(spark, [(7, text), (7, text), (None, text), (3, text), (7, "x y z v w u"), (9, "x y z v w u"), (8, None)])
    found = sorted((r.doc_id or -1, r.component_id, r.kept) for r in near_duplicates.near_duplicates(rows).collect())
    assert found == [(-1, None, True), (3, 3, True), (7, 3, False), (7, 3, False), (7, 3, False), (8, 8, True), (9, 3, False)]
    left = near_duplicates.without_near_duplicates(rows)
    assert left.columns == rows.columns
    assert sorted(((r.doc_id or -1), r.text) for r in left.collect() if r.text) == [(-1, text), (3, text), (7, "x y z v w u")]
    assert left.where("doc_id = 8").count() == 1
    assert near_duplicates.without_near_duplicates(rows.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def without_repeats(texts: list[tuple[int, str | None]], span: int = 50) -> list[tuple[int, int, bytes]]:
    out = []
    for i, text in texts:
        data, covered = (text or "").encode(), set()
        earlier = {d[k:k + span] for j, t in texts if j < i for d in [(t or "").encode()] for k in range(len(d) - span + 1)}
        for k in range(len(data) - span + 1):
            if data[k:k + span] in earlier:
                covered.update(range(k, k + span))
        gaps = sum(1 for k in covered if k - 1 not in covered)
        out.append((i, gaps, bytes(b for k, b in enumerate(data) if k not in covered)))
    return sorted(out)


@pytest.mark.parametrize("seed", range(3))
def test_repeated_passages_match_all_strings(spark, seed):
    rng = np.random.default_rng(seed)
    passages = [sentence(rng, n)[:length] for n, length in ((9, 49), (9, 50), (9, 51), (30, 200))] + ["ab" * 60, "é" * 40, "\0" * 70]
    texts = [(0, None), (1, ""), (2, passages[1]), (2, passages[1])]
    for i in range(3, 40):
        parts = [x for _ in range(3) for x in (sentence(rng, int(rng.integers(0, 12))), passages[rng.integers(len(passages))])]
        texts.append((i, "".join(parts)))
    found = repeated_passages.without_repeated_passages(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_spans, bytes(r.kept)) for r in found) == without_repeats(texts)
    assert all(r.n_bytes == r.n_removed + len(r.kept) for r in found)


def test_repeated_passages_of_no_rows_and_missing_ids(spark):
    text = "one passage that is long enough to be found again in another text"
    rows = documents(spark, [(None, text), (5, text)])
    assert {r.doc_id: r.n_removed for r in repeated_passages.without_repeated_passages(rows).collect()} == {None: len(text), 5: 0}
    assert repeated_passages.without_repeated_passages(rows.limit(0)).count() == 0


def test_anchors_of_a_batch_take_no_more_room_in_many_parts():
    rng = np.random.default_rng(5)
    batch = pa.record_batch([pa.array(np.arange(2000) * 7919), pa.array([sentence(rng, 100) for _ in range(2000)])], names=["key", "text"])
    sent = {parts: sum(len(cell.as_py()) for out in repeated_passages._hashed(parts)(iter([batch])) for column in out.columns[1:] for cell in column)
            for parts in (26, 4000)}
    assert sent[4000] < 3 * sent[26]


def test_merged_runs_are_sorted_with_true_prefixes():
    rng = np.random.default_rng(1)
    width = repeated_passages._STRING
    strings = sorted({bytes(rng.integers(97, 99, 8, dtype=np.uint8)).ljust(width, b"x") for _ in range(150)})
    runs = [sorted(rng.choice(strings, 40, replace=False).tolist()) for _ in range(5)]
    shared = lambda a, b: next((k for k in range(width) if a[k] != b[k]), width)
    coded = [(run, [0, *(shared(a, b) for a, b in zip(run, run[1:]))]) for run in runs]
    at, out = [0] * 5, []
    for run, prefix in repeated_passages.merged(coded):
        out.append((runs[run][at[run]], prefix))
        at[run] += 1
    assert [s for s, _ in out] == sorted(s for run in runs for s in run)
    assert all(min(p, width) == shared(a, b) for (a, _), (b, p) in zip(out, out[1:]))
