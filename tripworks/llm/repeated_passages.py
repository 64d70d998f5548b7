"""Remove passages that an earlier document already has, by sorting suffixes across the cluster.

Only some suffixes need sorting. A position is an anchor if the hash of the ``GRAM`` bytes from it on is the
least in some stretch of ``SPAN - GRAM + 1`` positions, so each string of ``SPAN`` bytes holds an anchor, and equal
strings hold equal anchors at equal places (minimizers: Roberts et al., 2004).

1. Each task hashes its texts' anchors; hashes found in two documents or more name the anchors to go on with.
2. Around those, tasks take the suffix up to ``SPAN`` bytes, then the bytes before the anchor. They sort these
   strings and send them as front-coded runs: each string only from where it departs from the one before.
3. Each receiving task merges its runs with a loser tree that keeps, for every run, the length of the prefix
   shared with the last string put out, and never compares these bytes again (Bingmann, Eberle and Sanders,
   "Engineering Parallel String Sorting", 2015). The merged order puts equal anchors together, and among them
   tells which ``SPAN``-byte strings around an anchor also start in a document with a smaller id.

A hash shared by chance costs work but changes nothing, as step 3 compares the bytes themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripworks.llm import textscan
from tripworks.llm.tables import read

SPAN = 50
GRAM = 20
PART_BYTES = 32 << 20
RUN_ANCHORS = 200_000
STRINGS_AT_ONCE = 20_000

_SIDE = SPAN - GRAM
_STRING = SPAN + _SIDE + 2
_LAST = np.iinfo(np.int64).max


def _extreme(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The minimum or maximum (``pick``) of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, row, position in the row) of the anchors of rows of bytes."""
    if len(data) < SPAN:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(textscan.BYTE_CODES[data] * textscan.powers(textscan._BASE, len(data)), out=sums[1:])
    grams = textscan.mix((sums[GRAM:] - sums[:-GRAM]) * textscan.powers(textscan._INVERSE, len(data))[:len(data) - GRAM + 1])
    least = np.pad(_extreme(grams, _SIDE + 1, np.minimum), _SIDE)
    at = np.flatnonzero(grams == _extreme(least, _SIDE + 1, np.maximum))
    rows = np.searchsorted(offsets, at, "right") - 1
    whole = (at + GRAM <= offsets[rows + 1]) & (offsets[rows + 1] - offsets[rows] >= SPAN)
    at, rows = at[whole], rows[whole]
    return grams[at], rows, at - offsets[rows]


def _packed(values: np.ndarray) -> bytes:
    """An array's bytes, compressed; the items' first bytes come together, then their second ones, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T if len(values) else values
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpacked(cell: pa.Scalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(cell.as_py()), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _by_bucket(keys: np.ndarray, values: np.ndarray, buckets: int) -> pa.Table:
    """Values with their row keys, in one row per bucket of keys."""
    bucket = keys % buckets
    order = np.lexsort([keys, bucket])
    keys, values = keys[order], values[order]
    found, first = np.unique(bucket[order], return_index=True)
    last = np.append(first[1:], len(keys))
    return pa.table({"bucket": pa.array(found, pa.int64()),
                     "keys": pa.array([_packed(np.diff(keys[a:b], prepend=0)) for a, b in zip(first, last)], pa.binary()),
                     "found": pa.array([_packed(values[a:b]) for a, b in zip(first, last)], pa.binary())})


def _of_rows(keys: np.ndarray, table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(values, start, end): the values of a bucket's cells, and where those of each row key lie."""
    known = np.concatenate([np.zeros(0, np.int64), *(np.cumsum(_unpacked(x, np.int64)) for x in table["keys"])])
    order = np.argsort(known, kind="stable")
    values = np.concatenate([np.zeros(0, kind), *(_unpacked(x, kind) for x in table["found"])])[order]
    return values, np.searchsorted(known[order], keys, "left"), np.searchsorted(known[order], keys, "right")


def _hashed(parts: int):
    """Per batch and part: sorted 32-bit hashes with row and position. Hashes that two rows share are settled here.

    A part gets the keys of only those rows that have an anchor in it, so a batch never sends more keys than anchors.
    """
    names = ["part", "hashes", "rows", "places", "seen", "own_rows", "own_places", "keys"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(h, (row + first).astype(np.int32), at.astype(np.int32))
                     for first, data, offsets in textscan.text_slices(batch.column(1)) for h, row, at in [anchors(data, offsets)]]
            if not sum(len(h) for h, _, _ in found):
                continue
            hashes, rows, places = map(np.concatenate, zip(*found))
            del found
            order = np.argsort((hashes % np.uint64(parts) << np.uint64(32)) | hashes >> np.uint64(32), kind="stable")
            part, short = (hashes[order] % np.uint64(parts)).astype(np.int32), (hashes[order] >> np.uint64(32)).astype(np.uint32)
            rows, places = rows[order], places[order]
            first = np.flatnonzero(np.append(True, (short[1:] != short[:-1]) | (part[1:] != part[:-1])))
            several = np.minimum.reduceat(rows, first) != np.maximum.reduceat(rows, first)
            own = np.repeat(several, np.diff(np.append(first, len(short))))
            keys, cells = batch.column(0).to_numpy(), []
            found, start = np.unique(part, return_index=True)
            for p, a, b in zip(found.tolist(), start, np.append(start[1:], len(part))):
                used, row = np.unique(rows[a:b], return_inverse=True)
                row, place, hashed, mine = row.astype(np.int32), places[a:b], short[a:b], own[a:b]
                shared = hashed[mine]
                cells.append((p, *map(_packed, (
                    np.diff(hashed[~mine], prepend=np.uint32(0)), row[~mine], place[~mine],
                    shared[np.diff(shared, prepend=~shared[:1]) != 0], row[mine], place[mine], keys[used]))))
            columns = list(zip(*cells))
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], names=names)
    return run


def _shared(part: pa.Table, buckets: int) -> pa.Table:
    """The anchors of one part whose hash two rows or more have."""
    take = lambda name, kind: [_unpacked(x, kind) for x in part[name]]
    hashes, seen, keys = [np.cumsum(x, dtype=np.uint32) for x in take("hashes", np.uint32)], take("seen", np.uint32), take("keys", np.int64)
    everything = np.concatenate([*hashes, *seen])
    run = np.repeat(np.tile(np.arange(len(hashes), dtype=np.int32), 2), [len(x) for x in [*hashes, *seen]])
    order = np.argsort(everything, kind="stable")
    first = np.flatnonzero(np.append(True, everything[order][1:] != everything[order][:-1])) if len(order) else np.zeros(0, np.int64)
    twice = np.zeros(len(everything), bool)
    if len(order):
        several = np.minimum.reduceat(run[order], first) != np.maximum.reduceat(run[order], first)
        twice[order] = np.repeat(several, np.diff(np.append(first, len(order))))
    names, places, start = [], [], 0
    for k, h, r, p, own_r, own_p in zip(keys, hashes, take("rows", np.int32), take("places", np.int32), take("own_rows", np.int32), take("own_places", np.int32)):
        keep = twice[start:start + len(h)]
        start += len(h)
        names += [k[r[keep]], k[own_r]]
        places += [p[keep], own_p]
    return _by_bucket(np.concatenate(names), np.concatenate(places), buckets)


def front_coded(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared prefix with the row before, and the bytes after it, for sorted distinct rows of bytes."""
    shared = np.zeros(len(strings), np.uint8)
    shared[1:] = (strings[1:] != strings[:-1]).argmax(axis=1)
    return shared, strings[np.arange(strings.shape[1]) >= shared[:, None]]


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Per anchor at ``at`` in a text from ``start`` to ``end``: the suffix, the bytes before it backwards, and how far both go."""
    places = np.concatenate([np.arange(SPAN), -1 - np.arange(_SIDE)])
    index = at[:, None] + places
    inside = (index >= start[:, None]) & (index < end[:, None])
    out = np.empty((len(at), _STRING), np.uint8)
    out[:, :-2] = np.where(inside, data[np.clip(index, 0, len(data) - 1)], 0)
    out[:, -2] = inside[:, :SPAN].sum(axis=1) + 1
    out[:, -1] = inside[:, SPAN:].sum(axis=1) + 1
    return out


def _runs(parts: int):
    """Sorted, front-coded runs of the strings around shared anchors, per part."""
    names = ["part", "shared", "rest", "sizes", "keys", "docs", "which", "places"]

    def pack(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        strings, keys, docs, places = map(np.concatenate, zip(*held))
        grams = strings[:, :GRAM].astype(np.uint64) @ (textscan.powers(textscan._BASE, GRAM + 1)[1:])
        part = (textscan.mix(grams) % np.uint64(parts)).astype(np.int32)
        order = np.lexsort([strings.view(f"V{_STRING}").ravel().view(f"S{_STRING}"), part])
        strings, keys, docs, places, part = strings[order], keys[order], docs[order], places[order], part[order]
        new = np.append(True, (strings[1:] != strings[:-1]).any(axis=1))
        cells = []
        for p in np.unique(part):
            here = part == p
            shared, rest = front_coded(strings[here & new])
            sizes = np.diff(np.append(np.flatnonzero(new[here]), here.sum())).astype(np.int32)
            documents, which = np.unique(np.stack([keys[here], docs[here]], axis=1), axis=0, return_inverse=True)
            cells.append((int(p), *map(_packed, (shared, rest, sizes, documents[:, 0], documents[:, 1], which.ravel().astype(np.int32), places[here]))))
        columns = list(zip(*cells))
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                          names=names)

    def run(rows: pa.Table, shared: pa.Table) -> pa.Table:
        keys, docs = rows["key"].to_numpy(), rows["doc"].to_numpy()
        known, starts, ends = _of_rows(keys, shared, np.int32)
        done, held, size = [], [], 0
        for first, data, offsets in textscan.text_slices(rows["text"]):
            last = first + len(offsets) - 1
            counts = (ends - starts)[first:last]
            row = np.repeat(np.arange(last - first), counts)
            at = np.arange(len(row)) + np.repeat(starts[first:last] - np.cumsum(counts) + counts, counts)
            for a in range(0, len(row), STRINGS_AT_ONCE):
                r, p = row[a:a + STRINGS_AT_ONCE], known[at[a:a + STRINGS_AT_ONCE]]
                held.append((_strings(data, offsets[r], offsets[r + 1], offsets[r] + p), keys[first + r], docs[first + r], p))
                size += len(r)
                if size >= RUN_ANCHORS:
                    done.append(pack(held))
                    held, size = [], 0
        if size:
            done.append(pack(held))
        return pa.Table.from_batches(done, pa.schema([(n, pa.int32() if n == "part" else pa.binary()) for n in names]))
    return run


def merged(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int]]:
    """(run, prefix shared with the string before) in sorted order over all runs' strings.

    A run has, per string, the bytes and the prefix it shares with the string before it in the run. All
    strings have one length. Equal strings come from the first run first.
    """
    width = 1
    while width < len(runs):
        width *= 2
    end = 1 << 30
    strings, at = [iter(s) for s, _ in runs], [iter(h) for _, h in runs]
    now: list[bytes | None] = [next(s, None) for s in strings] + [None] * (width - len(runs))
    # A run's prefix shared with the last string put out; -1 once it has ended, so that it loses to all others.
    prefix = [-1 if s is None else 0 for s in now]
    for h in at:
        next(h, None)
    losers = [-1] * width

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser's prefix becomes the one it shares with the winner."""
        if prefix[a] != prefix[b]:
            return (a, b) if prefix[a] > prefix[b] else (b, a)
        known = prefix[a]
        if known < 0:
            return a, b
        x, y = now[a][known:], now[b][known:]
        if x == y:
            a, b = min(a, b), max(a, b)
            prefix[b] = end
            return a, b
        differ = int.from_bytes(x) ^ int.from_bytes(y)
        same = len(x) - (differ.bit_length() + 7) // 8
        winner, loser = (a, b) if x < y else (b, a)
        prefix[loser] = known + same
        return winner, loser

    def build(node: int) -> int:
        if node >= width:
            return node - width
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    while prefix[winner] >= 0:
        yield winner, prefix[winner]
        now[winner] = following = next(strings[winner], None)
        prefix[winner] = -1 if following is None else next(at[winner])
        node = (winner + width) // 2
        while node:
            other = losers[node]
            if prefix[winner] <= prefix[other]:
                winner, losers[node] = play(winner, other)
            node //= 2


def _decoded(shared: np.ndarray, rest: bytes) -> list[bytes]:
    strings, last, at = [], b"", 0
    for h in shared.tolist():
        last = last[:h] + rest[at:at + _STRING - h]
        at += _STRING - h
        strings.append(last)
    return strings


def _earlier_windows(strings: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which of the ``SPAN``-byte strings around each row's anchor some row of a smaller document has, too."""
    left, right = strings[:, -1].astype(int) - 1, strings[:, -2].astype(int) - 1
    # Columns from left to right: the bytes before the anchor, which are stored backwards, then the suffix.
    codes = lambda place: textscan.BYTE_CODES[strings[:, _STRING - 3 - place if place < _SIDE else place - _SIDE]]
    base, inverse = textscan.powers(textscan._BASE, SPAN), textscan.powers(textscan._INVERSE, 2)[1]
    hashes = np.zeros(len(strings), np.uint64)
    for place in range(SPAN):
        hashes += codes(place) * base[place]
    earlier = np.zeros((len(strings), _SIDE + 1), bool)
    for shift in range(_SIDE + 1):
        rows = np.flatnonzero((left >= _SIDE - shift) & (right >= GRAM + shift))
        found, which = np.unique(hashes[rows], return_inverse=True)
        first = np.full(len(found), _LAST)
        np.minimum.at(first, which, docs[rows])
        earlier[rows, shift] = first[which] < docs[rows]
        if shift < _SIDE:
            hashes = (hashes - codes(shift)) * inverse + codes(shift + SPAN) * base[SPAN - 1]
    return earlier


def _covered(part: pa.Table, buckets: int) -> pa.Table:
    """Byte ranges that earlier documents have, from one part's runs."""
    take = lambda name, kind: [_unpacked(x, kind) for x in part[name]]
    shared = take("shared", np.uint8)
    runs = [_decoded(h, rest.tobytes()) for h, rest in zip(shared, take("rest", np.uint8))]
    order = np.array(list(merged([(strings, h.tolist()) for strings, h in zip(runs, shared)])), np.int64)
    run, prefix = order[:, 0], order[:, 1]
    new, fresh = prefix < _STRING, prefix < GRAM
    text_of = np.cumsum(new) - 1
    # Runs in merged order, each from its first string to its last.
    at = np.argsort(run, kind="stable")
    occurrence = np.repeat(text_of[at], np.concatenate(take("sizes", np.int32)))
    which, places = take("which", np.int32), np.concatenate(take("places", np.int32))
    keys, docs = (np.concatenate([x[w] for x, w in zip(take(name, np.int64), which)]) for name in ("keys", "docs"))
    first = np.full(text_of[-1] + 1, _LAST)
    np.minimum.at(first, occurrence, docs)
    within = np.empty(len(run), np.int64)
    within[at] = np.arange(len(run)) - np.repeat(np.cumsum([0, *map(len, runs)])[:-1], list(map(len, runs)))
    strings = np.frombuffer(b"".join(runs[r][i] for r, i in zip(run[new].tolist(), within[new].tolist())), np.uint8).reshape(-1, _STRING)
    # Where all strings around an anchor are the same, nothing more is to be learned about its first document.
    group = (np.cumsum(fresh) - 1)[new]
    several = np.flatnonzero(np.bincount(group)[group] > 1)
    earlier = _earlier_windows(strings[several], first[several])
    low, high = np.full(len(strings), _SIDE + 1), np.full(len(strings), -1)
    some = earlier.any(axis=1)
    low[several[some]], high[several[some]] = earlier[some].argmax(axis=1), _SIDE - earlier[some, ::-1].argmax(axis=1)
    later = docs > first[occurrence]
    left, right = strings[:, -1].astype(np.int64) - 1, strings[:, -2].astype(np.int64) - 1
    low = np.where(later, np.maximum(0, _SIDE - left)[occurrence], low[occurrence])
    high = np.where(later, np.minimum(_SIDE, right - GRAM)[occurrence], high[occurrence])
    hit = low <= high
    start, end = (places - _SIDE + low)[hit], (places - _SIDE + high + SPAN)[hit]
    return _by_bucket(keys[hit], start | end << 32, buckets)


def _cut(rows: pa.Table, covered: pa.Table) -> pa.Table:
    """Take the covered ranges out of each text."""
    spans, first, last = _of_rows(rows["key"].to_numpy(), covered, np.int64)
    removed, gaps, kept = [], [], []
    for text, a, b in zip(rows["text"], first, last):
        text = (text.as_py() or "").encode()
        found = spans[a:b][np.argsort(spans[a:b] & 0xFFFFFFFF)]
        starts, ends = found & 0xFFFFFFFF, np.maximum.accumulate(found >> 32)
        heads = np.flatnonzero(np.append(True, starts[1:] > ends[:-1])) if len(found) else found
        starts, ends = starts[heads].tolist(), ends[np.append(heads[1:], len(found)) - 1].tolist() if len(found) else []
        kept.append(b"".join(text[i:j] for i, j in zip([0, *ends], [*starts, len(text)])))
        removed.append(len(text) - len(kept[-1]))
        gaps.append(len(starts))
    sizes = [len(k) + n for k, n in zip(kept, removed)]
    return pa.table({"doc_id": rows["doc_id"], "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                     "n_spans": pa.array(gaps, pa.int64()), "kept": pa.array(kept, pa.binary())})


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) per row of ``docs`` (doc_id, text).

    Every byte covered by a string of ``SPAN`` bytes that also starts in a document with a smaller doc_id is
    removed from the text's UTF-8 bytes; ``kept`` is the rest, ``n_spans`` the number of gaps. A null text is
    empty. Rows without doc_id come after all others. Rows that share a doc_id never take from each other.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    key = F.xxhash64("doc_id", "text")
    rows = rows.select(F.pmod(key, F.lit(parts)).alias("bucket"), key.alias("key"), "doc_id", F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), "text")
    texts, cells = rows.groupBy("bucket"), "bucket long, keys binary, found binary"
    hashed = rows.select("key", "text").mapInArrow(
        _hashed(parts), "part int, hashes binary, rows binary, places binary, seen binary, own_rows binary, own_places binary, keys binary")
    shared = hashed.groupBy("part").applyInArrow(lambda part: _shared(part, parts), cells)
    runs = texts.cogroup(shared.groupBy("bucket")).applyInArrow(
        _runs(parts), "part int, shared binary, rest binary, sizes binary, keys binary, docs binary, which binary, places binary")
    covered = runs.groupBy("part").applyInArrow(lambda part: _covered(part, parts), cells)
    return texts.cogroup(covered.groupBy("bucket")).applyInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of a folder's documents without repeated passages, as digests."""
    found = without_repeated_passages(read(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
