"""Near-duplicate documents by MinHash banding, odd sketches and exact set comparison.

1. Each text becomes the set of its distinct word shingles. ``BANDS`` x ``BAND_ROWS`` MinHash
   samples are taken of the set. Bands of samples propose candidates; all samples together are
   folded into an odd sketch (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High
   Similarities using Odd Sketches", 2014): a bitmap in which each sample flips one bit. The
   population count of two bitmaps' XOR estimates a high similarity closely.
2. Documents with equal sets form a class, and one of them stands for it from then on.
3. In each band's bucket every document is first paired with four members (the smallest and largest
   id, and the smallest and largest of a hash that differs by band). Two documents at the required
   similarity meet in 13 of 40 buckets on average and miss each other in all with a chance of about
   one in ten million.
4. Pairs whose sketches put them well below the required similarity are dropped. The rest are
   compared on their full shingle sets: first one pair for each document, then all others that could
   still join two groups. This joins most of a large group at a cost that grows with its rows.
5. Larger buckets may hold further pairs. All their members that are still in different groups are
   compared by sketch, block against block. Documents that look alike form clusters, and within a
   cluster all members of different groups are compared on their full sets, again block against block.
   Only the groups that result leave a task, never the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from tripworks.llm import textscan
from tripworks.llm.components import connected_components
from tripworks.llm.tables import bounded, read, stored, text_key, without

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BAND_ROWS = 5
BANDS = 40
SKETCH_BITS = 512
#: Sketch estimates are off by 0.03 at one standard deviation near the required similarity.
SKETCH_MARGIN = 0.13
#: Buckets of up to three documents have no pair without the smallest or largest id.
PAIRED = 3
#: Documents on either side of a comparison of blocks.
BLOCK = 512

_SAMPLES = BANDS * BAND_ROWS
_RNG = np.random.default_rng(1409)
_FACTORS = _RNG.integers(1, 2**32, _SAMPLES, dtype=np.uint32) | np.uint32(1)
_SALTS = _RNG.integers(1, 2**63, _SAMPLES, dtype=np.uint64)
_MIX_A, _MIX_B = _RNG.integers(1, 2**63, 2, dtype=np.uint64) | np.uint64(1)


def _samples(shingles: np.ndarray) -> np.ndarray:
    """The MinHash samples of one set: the least of each hash function over its members."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(_SAMPLES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(least, (short[at:at + 1024, None] * _FACTORS).min(axis=0), out=least)
    return least


def _fold(samples: np.ndarray) -> np.ndarray:
    """One row of samples to one odd sketch, as eight 64-bit words."""
    bit = (textscan.mix(samples + _SALTS) % np.uint64(SKETCH_BITS)).astype(np.int64)
    rows = np.repeat(np.arange(len(samples)), _SAMPLES)
    flips = np.bincount(rows * SKETCH_BITS + bit.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(flips.astype(np.uint8).reshape(-1, 8)).view(np.int64).reshape(len(samples), -1)


def _lists(values: np.ndarray, filled: np.ndarray) -> pa.Array:
    """One list of longs per row; rows that aren't filled get an empty one."""
    sizes = np.where(filled, values.shape[1], 0)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                    pa.array(values[filled].ravel(), pa.int64()))


def _signer(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            counts = np.zeros(rows, np.int64)
            keys = np.zeros((rows, 2), np.uint64)
            samples = np.zeros((rows, _SAMPLES), np.uint64)
            for first, data, offsets in textscan.text_slices(batch.column(1)):
                words, at = textscan.word_hashes(data, offsets, textscan.LOWER_CODES)
                shingles, at = textscan.shingle_hashes(words, at, size)
                for row in np.flatnonzero(np.diff(at)):
                    found = np.unique(shingles[at[row]:at[row + 1]])
                    counts[first + row] = len(found)
                    keys[first + row] = textscan.mix(found * _MIX_A).sum(), textscan.mix(found * _MIX_B).sum()
                    samples[first + row] = _samples(found)
            bands = np.zeros((rows, BANDS), np.uint64)
            for j in range(BAND_ROWS):
                bands = textscan.mix(bands + samples[:, j * BANDS:(j + 1) * BANDS] + _SALTS[:BANDS])
            filled = counts > 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), pa.array(keys[:, 0].view(np.int64)),
                 pa.array(keys[:, 1].view(np.int64)), _lists(bands.view(np.int64), filled),
                 _lists(_fold(samples), filled)],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])
    return sign


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row of ``docs``: set size, set key, band keys and odd sketch."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _signer(shingle_words),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>")


def _estimate(a: str, b: str) -> Column:
    """The Jaccard similarity that two odd sketches suggest."""
    differ = sum(F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_BITS // 64))
    share = F.least(differ * (2 / SKETCH_BITS), F.lit(0.999))
    return 1 + SKETCH_BITS / (4 * _SAMPLES) * F.log(1 - share)


def _hubs(classes: DataFrame) -> DataFrame:
    """(bucket, n, hubs) of the buckets that several class representatives share."""
    rows = classes.select("doc_id", F.explode("bands").alias("bucket"))
    order = F.struct(F.xxhash64("doc_id", "bucket"), "doc_id")
    return (rows.groupBy("bucket")
            .agg(F.count("*").alias("n"), F.min("doc_id").alias("h1"), F.max("doc_id").alias("h2"),
                 F.min(order)["doc_id"].alias("h3"), F.max(order)["doc_id"].alias("h4"))
            .where("n > 1").select("bucket", "n", F.array_distinct(F.array("h1", "h2", "h3", "h4")).alias("hubs")))


def _candidates(classes: DataFrame, hubs: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b, estimate) of class representatives and their buckets' hubs that look similar enough."""
    rows = classes.select("doc_id", F.explode("bands").alias("bucket"))
    pairs = (rows.join(hubs, "bucket").select("doc_id", F.explode("hubs").alias("hub")).where("doc_id != hub")
             .select(F.greatest("doc_id", "hub").alias("a"), F.least("doc_id", "hub").alias("b")).distinct())
    sketches = classes.select("doc_id", "sketch")
    return (pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
            .select("a", "b", _estimate("sketch_a", "sketch_b").alias("estimate"))
            .where(F.col("estimate") >= similarity - SKETCH_MARGIN))


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, in order."""
    for _, data, offsets in textscan.text_slices(texts):
        words, at = textscan.word_hashes(data, offsets, textscan.LOWER_CODES)
        shingles, at = textscan.shingle_hashes(words, at, size)
        yield from (np.unique(shingles[i:j]) for i, j in zip(at[:-1], at[1:]))


def _comparer(size: int, percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for a, b in zip(_sets(batch.column(2), size), _sets(batch.column(3), size)):
                shared = len(a) + len(b) - len(np.union1d(a, b))
                alike.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select([0, 1]).filter(pa.array(alike, pa.bool_()))
    return compare


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(bounded(ids), "doc_id", "left_semi")
    return (pairs.select("a", "b").join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b")
            .mapInArrow(_comparer(size, percent), "a long, b long"))


def _dealt(rows: DataFrame) -> DataFrame:
    """``rows`` (key, doc_id, group, ...) dealt to parts (key, i, j), with a column ``probe``.

    Any two rows of a key that are in different groups meet in a part, one of them as a probe. Rows of the key's
    largest group are no probes, so what a key costs grows with its rows times those outside that group.
    """
    groups = rows.groupBy("key", "group").agg(F.count("*").alias("n"))
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    keys = stored(groups.groupBy("key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("main"))
                  .where("n > main.n").select("key", F.col("main.group").alias("main"), blocks(F.col("n")).alias("across"),
                                              blocks(F.col("n") - F.col("main.n")).alias("down")), "keys")
    known = rows.join(bounded(keys), "key")
    place = lambda n: F.pmod(F.xxhash64("doc_id", "key"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    members = known.select(*rows.columns, place("across").alias("i"), each("down").alias("j"), F.lit(False).alias("probe"))
    probes = known.where("group != main").select(*rows.columns, each("across").alias("i"), place("down").alias("j"), F.lit(True).alias("probe"))
    return members.unionAll(probes)


def _joined(part: pa.Table, alike: Callable[[pa.Array, pa.Array], np.ndarray]) -> pa.Table:
    """Links (u, v) that connect what ``alike`` connects between a part's probes and its members of other groups."""
    probe = part.column("probe").combine_chunks()
    probes, members = part.filter(probe).combine_chunks(), part.filter(pc.invert(probe)).combine_chunks()
    column = lambda table, name: table.column(name).to_numpy()
    (a, b), none = (column(t, "doc_id") for t in (probes, members)), np.iinfo(np.int64).max
    linked = np.zeros((len(a), len(b)), bool)
    if len(a) and len(b):
        linked = alike(probes.column("value"), members.column("value"))
        linked &= column(probes, "group")[:, None] != column(members, "group")
    if not linked.any():
        return pa.table({"u": pa.array([], pa.int64()), "v": pa.array([], pa.int64())})
    least, before = a, None
    while before is None or (least != before).any():
        before = least
        reached = np.where(linked, least[:, None], none).min(axis=0)
        least = np.minimum(least, np.where(linked, reached, none).min(axis=1))
    rows, columns = linked.any(axis=1), linked.any(axis=0)
    return pa.table({"u": np.concatenate([a[rows], b[columns]]), "v": np.concatenate([least[rows], reached[columns]])})


def _sketches_alike(similarity: float):
    """Whether sketches suggest at least ``similarity``, for all pairs of two columns."""
    most = SKETCH_BITS / 2 * (1 - np.exp((similarity - 1) * 4 * _SAMPLES / SKETCH_BITS))

    def alike(a: pa.ChunkedArray, b: pa.ChunkedArray) -> np.ndarray:
        x, y = (pc.list_flatten(v).to_numpy().reshape(len(v), -1).view(np.uint64) for v in (a, b))
        return sum(np.bitwise_count(x[:, k, None] ^ y[:, k]).astype(np.uint16) for k in range(x.shape[1])) <= most
    return alike


def _sets_alike(size: int, percent: int):
    """Whether full shingle sets are similar enough, for all pairs of two columns of texts."""
    def alike(a: pa.ChunkedArray, b: pa.ChunkedArray) -> np.ndarray:
        members = list(_sets(b.combine_chunks(), size))
        sizes = np.array([len(s) for s in members])
        known, codes = np.unique(np.concatenate(members), return_inverse=True)
        ends, out = np.cumsum(sizes), []
        for probe in _sets(a.combine_chunks(), size):
            at = np.minimum(np.searchsorted(known, probe), len(known) - 1)
            held = np.zeros(len(known), np.int64)
            held[at[known[at] == probe]] = 1
            hits = np.concatenate([[0], np.cumsum(held[codes])])
            shared = hits[ends] - hits[ends - sizes]
            out.append((shared > 0) & (100 * shared >= percent * (len(probe) + sizes - shared)))
        return np.array(out)
    return alike


def _remaining_links(classes: DataFrame, crowded: DataFrame, groups: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (u, v) that join all groups with similar members in the same ``crowded`` bucket."""
    of = groups.toDF("doc_id", "group")
    group = F.coalesce("group", "doc_id").alias("group")
    rows = classes.select("doc_id", F.col("sketch").alias("value"), F.explode("bands").alias("key")).join(bounded(crowded), "key")
    rows = stored(rows.join(of, "doc_id", "left").select("key", "doc_id", group, "value"), "crowded-rows")
    looks = _sketches_alike(percent / 100 - SKETCH_MARGIN)
    near = stored(_dealt(rows).groupBy("key", "i", "j").applyInArrow(lambda part: _joined(part, looks), "u long, v long"), "alike")
    clusters = stored(connected_components(near).toDF("doc_id", "key"), "clusters")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("value")).where("value is not null")
    rows = texts.join(bounded(clusters), "doc_id").join(of, "doc_id", "left").select("key", "doc_id", group, "value")
    same = _sets_alike(size, percent)
    return _dealt(stored(rows, "cluster-texts")).groupBy("key", "i", "j").applyInArrow(lambda part: _joined(part, same), "u long, v long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per row of ``docs`` (doc_id, text).

    Documents are linked if ``100 * |A & B| >= similarity_percent * |A | B|`` for their sets of
    distinct shingles, A-Z in lower case. component_id is the smallest doc_id reachable by links,
    kept marks the document that has it. A null text, or one without words, has no shingles and
    links with nothing; one with fewer words than a shingle has a single shingle of all its words.
    Rows that repeat a doc_id count as one document. A row without doc_id links with nothing, has a
    null component_id and is kept. Columns other than doc_id and text are not read.
    """
    signed = stored(signatures(docs, shingle_words), "signatures")
    known = signed.where("doc_id is not null and n_shingles > 0")
    heads = known.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("head"))
    copies = stored(known.select("doc_id", "set_a", "set_b").join(heads, ["set_a", "set_b"]).where("doc_id != head"), "copies")
    classes = known.join(bounded(copies), ["doc_id", "set_a", "set_b"], "left_anti")
    links = copies.select(F.col("doc_id").alias("u"), F.col("head").alias("v"))
    hubs = stored(_hubs(classes), "hubs")
    pairs = stored(_candidates(classes, hubs, similarity_percent / 100), "candidates")
    turn = Window.partitionBy("a").orderBy(F.col("estimate") < (1 + similarity_percent / 100) / 2, "b")
    ranked = stored(pairs.withColumn("turn", F.row_number().over(turn)), "ranked")
    found = stored(_confirmed(ranked.where("turn = 1"), docs, shingle_words, similarity_percent), "links")
    groups = connected_components(links.union(found))
    a, b = groups.toDF("a", "group_a"), groups.toDF("b", "group_b")
    open_pairs = stored(ranked.where("turn > 1").join(a, "a", "left").join(b, "b", "left")
                        .where("coalesce(group_a, a) != coalesce(group_b, b)").select("a", "b"), "open")
    more = stored(_confirmed(open_pairs, docs, shingle_words, similarity_percent), "more-links")
    if not more.isEmpty():
        groups = connected_components(groups.toDF("u", "v").union(more))
    crowded = stored(hubs.where(F.col("n") > PAIRED).select(F.col("bucket").alias("key")), "crowded")
    if not crowded.isEmpty():
        rest = stored(_remaining_links(classes, crowded, groups, docs, shingle_words, similarity_percent), "remaining-links")
        if not rest.isEmpty():
            groups = connected_components(groups.toDF("u", "v").union(rest))
    groups = groups.toDF("doc_id", "component")
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates, with all its columns.

    The one with the smallest doc_id stays, and of rows that repeat both doc_id and text only one. Rows of one
    doc_id with different texts are different documents. Rows without doc_id stay.
    """
    keys = docs.where("doc_id is not null").select(F.xxhash64("doc_id", text_key()).alias("key"), "doc_id", text_key().alias("text_key"), "text")
    rows = stored(keys.drop("text").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.min("text_key").alias("text_key"), F.count("*").alias("n")), "documents")
    groups = near_duplicates(keys.select(F.col("key").alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), F.col("component_id").alias("group")).distinct()
    grouped = stored(rows.join(groups, "key"), "grouped")
    # Groups of one row need no choice, and most rows are in one.
    first = grouped.groupBy("group").agg(F.min(F.struct("doc_id", "key")).alias("first"), F.count("*").alias("rows")).where("rows > 1")
    left = without(docs, grouped.join(bounded(stored(first, "groups")), "group").where("key != first.key"), "dropped")
    repeated = stored(rows.where("n > 1").select("doc_id", "text_key"), "repeated")
    if repeated.isEmpty():
        return left
    # A row of its own number stays of each repeated one.
    same = ["doc_id", "text_key"]
    held = left.select(F.struct("*").alias("row"), "doc_id", text_key().alias("text_key"))
    once = held.join(bounded(repeated), same, "left_semi").groupBy(same).agg(F.first("row").alias("row"))
    return held.join(bounded(repeated), same, "left_anti").select("row.*").unionAll(once.select("row.*"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among a folder's documents on four-word shingles."""
    return near_duplicates(read(spark, folder, "documents"), shingle_words=4)
