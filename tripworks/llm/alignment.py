"""Align the tokens of two tokenizers over the same text, and count which tokens stand for each other.

Both tokenizers cut a text's bytes into tokens. Where two tokens end at the same byte, the text can be cut without
breaking a token of either side. A piece is divided at such a shared cut near its middle, found by bisection, and
both halves are divided in turn; a piece without a shared cut is a group of tokens that only fit together.

A space after a word always is a shared cut, as both tokenizers put it in front of the next word. Texts are
therefore first divided there, and a worker divides each distinct word once and puts documents together from words.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripworks.llm.tables import bounded, read, stored

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Texts are put together up to about this size, and this many words are remembered, which bounds a worker's memory.
BATCH_BYTES, CACHED_WORDS = 1 << 21, 150_000
LONG_WORD = 10_000
#: How the byte-level tokenizer cuts a text before it merges bytes, as published with GPT-2.
BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space of either tokenizer; a space after it belongs to it, so texts are not cut there.
BLANK = r"\s\x0b\x1c-\x1f\x{85}\pZ"
ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<pair: long, times: int>>"


def divided(a_ends: list[int], b_ends: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """(first and last + 1 of a, first and last + 1 of b) of each group of tokens, in order; both end at the same byte."""
    open_ = [(0, len(a_ends), 0, len(b_ends))]
    while open_:
        a, a_end, b, b_end = piece = open_.pop()
        middle, last = (a + a_end - 1) // 2, a_end - 1
        for step in range(max(middle - a + 1, last - middle) if b_end - b > 1 else 0):
            for at in (middle - step, middle + step):
                if a <= at < last:
                    end = a_ends[at]
                    found = bisect_left(b_ends, end, b, b_end)
                    if b_ends[found] == end:
                        break
            else:
                continue
            open_ += [(at + 1, a_end, found + 1, b_end), (a, at + 1, b, found + 1)]
            break
        else:
            yield piece


def overlapping(a_ends: list[int], b_ends: list[int], group: tuple[int, int, int, int]) -> Iterator[tuple[int, int]]:
    """Positions of tokens of a group whose bytes overlap."""
    a, a_end, b, b_end = group
    while a < a_end and b < b_end:
        yield a, b
        x, y = a_ends[a], b_ends[b]
        a, b = a + (x <= y), b + (y <= x)


class Shape(NamedTuple):
    """How tokens of given lengths fit together, whatever their ids."""

    n_groups: int
    template: str
    order: Callable[[list[int]], tuple[int, ...]]
    links: list[tuple[int, int]]


def shape(a_sizes: tuple[int, ...], b_sizes: tuple[int, ...]) -> Shape:
    """Groups and links of tokens with these numbers of bytes; ``order`` sorts a's ids followed by b's for ``template``."""
    a_ends, b_ends = list(accumulate(a_sizes)), list(accumulate(b_sizes))
    groups = list(divided(a_ends, b_ends))
    template = ";".join(",".join(["%d"] * (a_end - a)) + "|" + ",".join(["%d"] * (b_end - b)) for a, a_end, b, b_end in groups)
    order = [i for a, a_end, b, b_end in groups for i in (*range(a, a_end), *range(len(a_ends) + b, len(a_ends) + b_end))]
    return Shape(len(groups), template, itemgetter(*order), [link for group in groups for link in overlapping(a_ends, b_ends, group)])


#: Words are short and of few shapes, so most need no division of their own.
known_shape = lru_cache(1 << 16)(shape)


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it prints, else one from 256 on."""
    prints = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = sorted(set(range(256)) - set(prints))
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokenizer:
    """Ids of a byte-level tokenizer file whose ids follow its merges, as those of GPT-2 do.

    Such a vocabulary is a ranking, which ``tiktoken`` reads several times faster; only very long words, which
    exhaust its stack, go to ``tokenizers``.
    """

    def __init__(self, byte_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        model = json.loads(byte_json)["model"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        if any(model["vocab"]["".join(merge)] != 256 + i for i, merge in enumerate(merges)):
            raise ValueError("the byte-level tokenizer's ids don't follow its merges")
        characters, ranked = byte_characters(), 256 + len(model["merges"])
        self.bytes = {i: bytes(map(characters.__getitem__, token)) for token, i in model["vocab"].items() if i < ranked}
        self.ranks = Encoding("ranks", pat_str=BYTE_PATTERN, mergeable_ranks={b: i for i, b in self.bytes.items()}, special_tokens={})
        self.slow = Tokenizer.from_str(byte_json)
        self.slow.encode_special_tokens = True

    def encode(self, text: str) -> list[int]:
        return self.ranks.encode_ordinary(text) if len(text) <= LONG_WORD else self.slow.encode(text, add_special_tokens=False).ids


#: Numbers of a's tokens, b's tokens and groups; the groups as text; the pair of ids of each link.
Word = tuple[int, int, int, str, tuple[int, ...]]


class Words:
    """Alignments by word (None where a tokenizer changes the word's bytes), of which the last used ones are kept."""

    def __init__(self, byte_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.recent: dict[str, Word | None] = {}
        self.older: dict[str, Word | None] = {}
        self.a, self.b = ByteTokenizer(byte_json), SentencePieceProcessor(model_proto=piece_model)
        #: What is left of a text that ends in a space.
        self.space = [self.b.piece_to_id("▁")]
        pieces = enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        if any(b" " in piece.lstrip(b" ") for piece in self.b_bytes):
            raise ValueError("the piece tokenizer joins words, so texts can't be aligned word by word")

    def _aligned(self, word: str, b_ids: list[int]) -> Word | None:
        text = " " + word
        a_ids = self.a.encode(text)
        a, b = [self.a.bytes[i] for i in a_ids], [self.b_bytes[i] for i in b_ids]
        if b"".join(b) != text.encode():  # those of the byte-level tokenizer always are the text's
            return None
        of = (known_shape if len(a) + len(b) < 64 else shape)(tuple(map(len, a)), tuple(map(len, b)))
        return len(a), len(b), of.n_groups, of.template % of.order(a_ids + b_ids), tuple([a_ids[i] << 32 | b_ids[k] for i, k in of.links])

    def look_up(self, words: list[str]) -> list[Word | None]:
        """The alignment of each of ``words``, which are distinct."""
        if len(self.recent) > CACHED_WORDS:
            self.recent, self.older = {}, self.recent
        self.recent.update((word, self.older[word]) for word in words if word in self.older)
        new = [word for word in words if word not in self.recent]
        b_ids = (ids or self.space for ids in self.b.encode(new, num_threads=1))
        self.recent.update(zip(new, map(self._aligned, new, b_ids)))
        return [self.recent[word] for word in words]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for sizes[0] numbers, and so on for each start."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their times."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times


def _documents(words: Words, docs: pa.RecordBatch, split: pa.ListArray) -> pa.RecordBatch:
    """``docs`` (row, doc_id, text) put together from their words."""
    coded = split.flatten().dictionary_encode()
    known = words.look_up(coded.dictionary.to_pylist())
    counts = np.array([(*w[:3], len(w[4]), 0) if w else (0, 0, 0, 0, 1) for w in known], np.int64).reshape(-1, 5)
    codes, ends = coded.indices.to_numpy(), np.cumsum(pc.list_value_length(split).to_numpy())
    sums = np.diff(np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(counts[codes], axis=0)])[np.concatenate([[0], ends])], axis=0)
    whole = (sums[:, 4] == 0) & (pc.binary_length(docs["text"]).to_numpy() > 0)
    sums *= whole[:, None]
    texts, listed = [w[3] if w else "" for w in known], codes.tolist()
    groups = [";".join(map(texts.__getitem__, listed[start:end])) if ok else "" for start, end, ok in zip([0, *ends], ends.tolist(), whole)]

    # Links: first how often each document has each word, then how often it has each pair.
    document = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    used = whole[document]
    at, times = _summed(document[used] * len(known) + codes[used], np.ones(used.sum(), np.int64))
    document, word = np.divmod(at, max(1, len(known)))
    pairs, links = np.unique(np.array([pair for w in known if w for pair in w[4]], np.int64), return_inverse=True)
    sizes = counts[:, 3]
    links = links[_ranges((np.cumsum(sizes) - sizes)[word], sizes[word])]
    at, times = _summed(np.repeat(document, sizes[word]) * len(pairs) + links, np.repeat(times, sizes[word]))
    document, link = np.divmod(at, max(1, len(pairs)))
    offsets = np.searchsorted(document, np.arange(len(ends) + 1)).astype(np.int32)
    linked = pa.StructArray.from_arrays([pa.array(pairs[link]), pa.array(times.astype(np.int32))], ["pair", "times"])
    return pa.RecordBatch.from_arrays([docs["row"], docs["doc_id"], *map(pa.array, sums[:, :3].T), pa.array(groups, pa.string()), pa.ListArray.from_arrays(offsets, linked)],
                                      ["row", "doc_id", "n_a", "n_b", "n_groups", "groups", "links"])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about ``BATCH_BYTES`` of text each; a longer text comes whole."""
    sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_BYTES)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(start, end - start)


def _split(texts: pa.Array) -> pa.ListArray:
    """Texts cut at each space that follows a word; the space goes."""
    mark = next(c for c in map(chr, range(0xF0000, 0x10FFFF)) if not pc.any(pc.match_substring(texts, c)).as_py())
    return pc.split_pattern(pc.replace_substring_regex(texts, f"([^{BLANK}]) ", rf"\1{mark}"), mark)


def _aligner(byte_json: str, piece_model: bytes):
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(byte_json, piece_model)
        for batch in (part for whole in batches if whole.num_rows for part in _slices(whole)):
            # In most texts every space follows a word; they are cut without a pattern, which is much faster.
            plain = pc.invert(pc.match_substring_regex(batch["text"], f"(^|[{BLANK}]) "))
            for rows, cut in ((batch.filter(plain), lambda texts: pc.split_pattern(texts, " ")), (batch.filter(pc.invert(plain)), _split)):
                if rows.num_rows:
                    yield _documents(words, rows, cut(rows["text"]))
    return align


def token_groups(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """The tokens of two tokenizers for each of ``docs`` (doc_id, text), in groups that share no token.

    Returns (row, doc_id, n_a, n_b, n_groups, groups, links), one row per row of ``docs`` with a number of its own.
    ``groups`` is text like ``a1,a2|b1;a3|b2,b3`` with the ids of a byte-level tokenizer left and of a piece
    tokenizer right of each bar; a space is put before the text. ``links`` holds each pair of ids whose tokens
    overlap (the left id times 2 ** 32 plus the right one) and how often they do. A null or empty text has no tokens,
    nor has one whose bytes a tokenizer changes: zeros, '' and no links. Files are read where the job starts.
    """
    with open(byte_file, encoding="utf-8") as byte_json, open(piece_file, "rb") as piece_model:
        align = _aligner(byte_json.read(), piece_model.read())
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(align, ALIGNED)


def with_link_counts(groups: DataFrame) -> DataFrame:
    """``groups`` (stored, as ``token_groups`` returns them) with n_links, n_best and count_sum in place of their links.

    A pair's count is the number of rows that hold it. ``count_sum`` adds up the counts of a document's links, and
    ``n_best`` is how many of them have the highest count of all pairs with their left id, ties included.
    """
    links = groups.select("row", F.inline("links"))
    left = F.shiftright("pair", 32)
    counts = stored(links.groupBy("pair").agg(F.count("*").alias("documents")), "pair-counts")
    most = counts.groupBy(left.alias("left")).agg(F.max("documents").alias("most"))
    judged = stored(counts.withColumn("left", left).join(most, "left").select("pair", "documents", (F.col("documents") == F.col("most")).cast("long").alias("best")), "pairs")
    sums = links.join(bounded(judged), "pair").groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return groups.drop("links").join(sums, "row", "left").na.fill(0, ["n_links", "n_best", "count_sum"])


def token_alignment(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Per document: numbers of tokens, groups and links, how common its links are, and a digest of its groups."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    groups = stored(token_groups(docs, byte_file, piece_file).select("row", "doc_id", "n_a", "n_b", "n_groups", digest, "links"), "token-groups")
    return with_link_counts(groups).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def token_alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned tokens of a folder's documents, with the tokenizer files that TOKENIZER_DIR holds."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], file) for file in (BYTE_FILE, PIECE_FILE))
    return token_alignment(read(spark, folder, "documents"), *files)
