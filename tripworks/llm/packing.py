"""Pack tokenised documents into training sequences of power-of-two lengths.

A document of n tokens is cut into full sequences and then, for each set bit of the rest, one piece of
that many tokens, longest first. Every piece is a sequence of its own, so no sequence mixes documents
and none needs padding. Pieces of equal length form a bucket, from which batches of equal shape are
drawn (Pouransari et al., "Dataset Decomposition", 2024).

Texts are tokenised by distinct word, which needs a tokenizer that never joins text across white space.
A worker keeps the ids of words it has met and calls the tokenizer for new ones only, many at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripworks.llm.tables import read

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 500_000
LONGEST_CACHED_WORD = 64
WORDS_A_CALL = 512
#: Stands between words that are tokenised together; a rare word of one token.
SEPARATOR = "~"
#: Texts are tokenised together up to about this size, which bounds a worker's arrays.
BATCH_BYTES = 1 << 20


class WordIds(dict):
    """Little-endian 32-bit token ids by word; forgets all words when it is full and never keeps long ones."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.separator = self._ids(SEPARATOR)
        same = lambda a, b: np.array_equal(self._ids(a), self._ids(b))
        self.ignores_case, self.parts_marks = same("Word", "word"), same("word.", "word .")

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _new(self, words: list[str]) -> list[bytes]:
        """Ids per word, from one call for all words, as a call costs more than a word."""
        if len(self.separator) == 1:
            ids = self._ids(f" {SEPARATOR} ".join(words))
            ends = (4 * np.flatnonzero(ids == self.separator[0])).tolist()
            if len(ends) == len(words) - 1:
                ids = ids.tobytes()
                return [ids[start:end] for start, end in zip([0, *(end + 4 for end in ends)], [*ends, len(ids)])]
        # A word holds the separator itself.
        return [self._ids(word).tobytes() for word in words]

    def look_up(self, words: list[str]) -> list[bytes]:
        """Ids of each of ``words``, which are distinct."""
        missing = [word for word in words if word not in self]
        groups = (missing[i:i + WORDS_A_CALL] for i in range(0, len(missing), WORDS_A_CALL))
        new = {word: ids for group in groups for word, ids in zip(group, self._new(group))}
        found = [new[word] if word in new else self[word] for word in words]
        if len(self) + len(new) > CACHED_WORDS:
            self.clear()
        self.update((word, ids) for word, ids in new.items() if len(word) <= LONGEST_CACHED_WORD)
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts on end, each text closed by the end id; number of ids per text).

        Each distinct word is looked up once, and array operations put its ids wherever it occurs.
        """
        texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        # Fewer distinct words remain without capitals and closing marks, where the tokenizer treats them alike.
        if self.ignores_case:
            texts = pc.ascii_lower(texts)
        if self.parts_marks:
            texts = pc.replace_substring_regex(texts, r"(\pL)([.,;:!?])", r"\1 \2")
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        known = self.look_up(coded.dictionary.to_pylist())
        table = np.frombuffer(b"".join(known), "<u4")
        # One slice has far fewer than 2 ** 31 ids, unless it is a single text of gigabytes.
        kind = np.int32 if pc.sum(pc.binary_length(texts)).as_py() < 1 << 28 else np.int64
        sizes = np.fromiter(map(len, known), kind, len(known)) // 4
        codes = coded.indices.to_numpy()
        lengths = sizes[codes]
        ends = np.cumsum(lengths, dtype=kind)
        at = np.repeat((np.cumsum(sizes, dtype=kind) - sizes)[codes] - (ends - lengths), lengths)
        at += np.arange(len(at), dtype=kind)
        ids = table[at]
        text_ends = ends[np.cumsum(pc.list_value_length(split).to_numpy()) - 1]
        return np.insert(ids, text_ends, END_OF_DOCUMENT), np.diff(text_ends, prepend=0) + 1


def piece_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Powers of two, longest first, that add up to ``tokens``; none is above ``longest``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def _by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` with about ``BATCH_BYTES`` of text each; a longer text comes whole."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_BYTES)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)


def _cutter(tokenizer_json: str, longest: int):
    names = ["doc_id", "start", "length", "doc_tokens", "tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer_json)
        for batch in (part for whole in batches for part in _by_size(whole)):
            ids, sizes = words.encode(batch.column(1))
            pieces = [piece_lengths(size, longest) for size in sizes.tolist()]
            counts, lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)), np.fromiter(chain.from_iterable(pieces), np.int64)
            ends = np.cumsum(lengths)
            starts = ends - lengths - np.repeat(np.cumsum(sizes) - sizes, counts)
            # The pieces follow each other as the ids do, so they share the ids' memory.
            offsets = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int64))
            tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, offsets, pa.py_buffer(ids.astype("<u4", copy=False))])
            docs = batch.column(0).take(pa.array(np.repeat(np.arange(len(pieces)), counts)))
            columns = [docs, pa.array(starts), pa.array(lengths), pa.array(np.repeat(sizes, counts)), tokens.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names)
    return cut


def packed(docs: DataFrame, tokenizer: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text): its place in the document, ``tokens`` and sequence.

    ``tokens`` holds little-endian 32-bit ids; each document ends with the id 1, so an empty or null
    text gives one piece of one token. ``length`` is also the sequence's length and names its bucket;
    ``sequence_id`` is unique within one run and ``offset`` always 0. ``tokenizer`` is the path of a
    tokenizer file on the machine that starts the job; ``longest`` must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, got {longest}")
    with open(tokenizer, encoding="utf-8") as file:
        cut = _cutter(file.read(), longest)
    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, tokens binary")
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write sequences as Parquet, one folder per length."""
    pieces.write.partitionBy("length").parquet(path)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of a folder's documents, described by piece."""
    return with_checksums(packed(read(spark, folder, "documents"), default_tokenizer()))
