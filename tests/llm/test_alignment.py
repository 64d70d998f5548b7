"""Aligned tokens against whole texts given to both tokenizers and compared token by token, over made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from tests.llm.frames import documents

from tripworks.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], file) for file in (alignment.BYTE_FILE, alignment.PIECE_FILE)]
NO_TOKENS = (0, 0, 0, 0, 0, 0, "")


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    bytes_, pieces = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    bytes_.encode_special_tokens = True
    return bytes_, pieces


def spans(parts: list[bytes]) -> list[tuple[int, int]]:
    ends = [0]
    for part in parts:
        ends.append(ends[-1] + len(part))
    return list(zip(ends, ends[1:]))


def plainly_aligned(tokenizers, text: str | None):
    """(ids of a, ids of b, groups, links) or None, from whole texts and all pairs of tokens."""
    if not text:
        return None
    whole, characters = " " + text, alignment.byte_characters()
    a = tokenizers[0].encode(whole, add_special_tokens=False)
    b = tokenizers[1].encode(text, num_threads=1)
    a_parts = [bytes(characters[c] for c in token) for token in a.tokens]
    pieces = [(i, tokenizers[1].id_to_piece(i)) for i in b]
    b_parts = [bytes([int(p[3:5], 16)]) if tokenizers[1].is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
    if not b"".join(a_parts) == b"".join(b_parts) == whole.encode():
        return None
    a_spans, b_spans = spans(a_parts), spans(b_parts)
    shared = sorted({end for _, end in a_spans} & {end for _, end in b_spans})
    inside = lambda ids, of, start, end: ",".join(str(i) for i, (x, y) in zip(ids, of) if start <= x and y <= end)
    groups = [f"{inside(a.ids, a_spans, start, end)}|{inside(b, b_spans, start, end)}" for start, end in zip([0, *shared], shared)]
    links = [(i, k) for i, (x, y) in zip(a.ids, a_spans) for k, (u, v) in zip(b, b_spans) if max(x, u) < min(y, v)]
    return a.ids, b, groups, links


def expected(tokenizers, texts: list[tuple[int, str | None]]):
    aligned = [(i, plainly_aligned(tokenizers, text)) for i, text in texts]
    counts = Counter(pair for _, found in aligned if found for pair in set(found[3]))
    most = defaultdict(int)
    for (left, _), n in counts.items():
        most[left] = max(most[left], n)
    out = []
    for i, found in aligned:
        if found is None:
            out.append((i, *NO_TOKENS))
            continue
        a, b, groups, links = found
        out.append((i, len(a), len(b), len(groups), len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links),
                    hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return sorted(out)


#: Made-up texts with odd spaces, signs of other scripts, strings of special tokens and bytes a tokenizer changes.
TEXTS = [None, "", " ", "  ", "a", "The quick brown fox, it's 12345 times unbelievable!", "two  spaces and   three", " leading", "trailing ",
         "line\nnext\n\n  indented\ttab \n end", "  hard  space 　 wide", "no▁token", "<|endoftext|> <s> </s> <unk> <0x41>",
         "naïve café ＡＢＣ é 日本語のテキスト 한국어 🙂🙂 \U0001F468‍\U0001F469", "don't we'll 's 've x's'd", "\x00 \x01\x1c y \x85 z \x0b w", "\r\n\r\n x",
         "ungrammatischerweise " * 3, "the cat", "the cat", "\U000F0000 private use"]


def test_made_up_texts_match_whole_encodings(spark, tokenizers):
    texts = [*enumerate(TEXTS), (5, "the cat"), (900, "antidisestablishment " * 300), (901, "abc日本" * 400)]
    found = alignment.token_alignment(documents(spark, texts), *FILES).collect()
    assert sorted(map(tuple, found)) == expected(tokenizers, texts)


def test_documents_match_whole_encodings(spark, tokenizers, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    texts = [(r.doc_id, r.text) for r in docs.where("length(text) < 2000").select("doc_id", "text").collect()]
    found = alignment.token_alignment(docs.where("length(text) < 2000"), *FILES).collect()
    assert sorted(map(tuple, found)) == expected(tokenizers, texts)


def test_pieces_without_shared_cuts_stay_whole():
    assert list(alignment.divided([1, 3, 5, 9], [2, 4, 5, 6, 9])) == [(0, 3, 0, 3), (3, 4, 3, 5)]
    assert list(alignment.divided([1, 2, 3], [3])) == [(0, 3, 0, 1)]
    assert list(alignment.overlapping([1, 3, 5], [2, 4, 5], (0, 3, 0, 3))) == [(0, 0), (1, 0), (1, 1), (2, 1), (2, 2)]


def test_empty_table_gives_no_rows(spark):
    assert alignment.token_alignment(documents(spark, []), *FILES).collect() == []
