"""Near-duplicate texts by consistent weighted sampling of TF-IDF shingles.

A text is the weighted set of its runs of five words. Improved consistent
weighted sampling draws one element per random seed, such that two texts draw
the same one with a probability equal to their weighted Jaccard similarity.
Texts that agree on all samples of a band are candidates. Within each band's
group, every text is first compared with one leader; each band chooses its
leaders anew, so most groups of near copies hang together after that. Whatever
candidates are then still apart are compared with each other, in blocks. So
only pairs that are already connected are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from arrcraft.llm.components import components
from arrcraft.llm.text import split_words, utf8
from arrcraft.session import cut_lineage

SHINGLE_WORDS = 5
BANDS, ROWS = 12, 4
# Shingles share this many document counters. One that few documents hold is
# then taken to be in about 1% of them, which changes its weight a little but
# equally in every text.
_COUNTERS = 1 << 16
# The rarest shingles weigh half as much again as those in every document. A
# wider range would let a large group's common wording fade against its edits.
_IDF_STEPS, _IDF_RANGE = 6, 0.5
_STEP = 50_000
# Texts, and bytes of them, in a block of candidates: two blocks are compared at once.
_BLOCK_TEXTS, _BLOCK_BYTES = 1000, 8 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes and how often each occurs. A text of fewer than
    five words, but not none, is one shingle."""
    words = split_words(text)
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(SHINGLE_WORDS, len(words))
    mixed = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX + hashes[i : i + len(mixed)]
    return np.unique(mixed * _MIX, return_counts=True)


def _counters(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_COUNTERS, np.int64)
    for batch in batches:
        for text in utf8(batch.column(0)):
            counts += np.bincount(np.unique(_counters(shingles(text)[0])), minlength=_COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "documents"])


def idf(docs: DataFrame) -> np.ndarray:
    """The weight of each shingle counter, from all documents."""
    counted = docs.select("text").mapInArrow(_count_documents, "counter long, documents long")
    # At most one row per counter.
    rows = counted.groupBy("counter").agg(F.sum("documents")).collect()
    counts = np.ones(_COUNTERS)
    for counter, documents in rows:
        counts[counter] = documents
    rarity = np.floor(np.log2(max(1, counts.max()) / counts)).clip(0, _IDF_STEPS)
    return (1 + _IDF_RANGE * rarity / _IDF_STEPS).astype(np.float32)


@lru_cache(1)
def _draws() -> tuple[np.ndarray, ...]:
    """Random tables for the sampling: 1/r, r and beta by one half of a hash,
    ln c by the other; r and c are Gamma(2, 1), beta is uniform."""
    random = np.random.default_rng(7)
    r, c = random.gamma(2.0, 1.0, (2, 1 << 16)).astype(np.float32)
    seeds = random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
    return 1 / r, r, random.random(1 << 16, dtype=np.float32), np.log(c), seeds


def signatures(texts: list[bytes | None], weights: np.ndarray) -> list[list[int]]:
    """The band keys of each text; none for a text without words.

    The sample of a seed is the smallest ln c - r (t - beta + 1), where
    t = floor(ln weight / r + beta). Its value identifies the element drawn."""
    keys: list[list[int]] = [[] for _ in texts]
    own, size = [], 0
    for i, text in enumerate(texts):
        hashes, counts = shingles(text)
        if len(hashes):
            own.append((i, hashes, np.log(weights[_counters(hashes)] * counts).astype(np.float32)))
            size += len(hashes)
        if own and (size >= _STEP or i == len(texts) - 1):
            for (row, *_), bands in zip(own, _band_keys([x[1] for x in own], [x[2] for x in own])):
                keys[row] = bands.tolist()
            own, size = [], 0
    return keys


def _band_keys(hashes: list[np.ndarray], log_weights: list[np.ndarray]) -> np.ndarray:
    inverse, r, beta, log_c, seeds = _draws()
    starts = np.cumsum([0, *map(len, hashes[:-1])])
    elements, log_weight = np.concatenate(hashes), np.concatenate(log_weights)
    keys = np.zeros((BANDS, len(hashes)), np.uint64)
    for i, seed in enumerate(seeds):
        mixed = elements * seed
        first, second = (mixed >> np.uint64(48)).astype(np.int64), (mixed >> np.uint64(32) & np.uint64(0xFFFF)).astype(np.int64)
        shift = beta[first]
        t = np.floor(log_weight * inverse[first] + shift)
        smallest = np.minimum.reduceat(log_c[second] - r[first] * (t - shift + 1), starts)
        band = keys[i // ROWS]
        band[:] = (band ^ (band >> np.uint64(31))) * _MIX + smallest.view(np.uint32)
    return keys.T.view(np.int64)


def similarity(a: bytes | None, b: bytes | None, weights: np.ndarray) -> float:
    """Weighted Jaccard similarity: the smaller weights over the larger ones."""
    (x, n), (y, m) = _shingles_again(a), _shingles_again(b)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    own = weights[_counters(x)]
    shared = float(own[i] @ np.minimum(n[i], m[j]))
    union = float(own @ n + weights[_counters(y)] @ m) - shared
    return shared / union if union else 0.0


# A leader is compared with many texts in a row.
_shingles_again = lru_cache(64)(shingles)


def _verified(pairs: DataFrame, texts: DataFrame, weights: Broadcast, threshold: float) -> DataFrame:
    """The ``pairs`` of text keys whose texts are similar enough."""

    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([similarity(x, y, weights.value) for x, y in zip(utf8(a), utf8(b))], pa.float64())

    compare = F.arrow_udf(similar, "double").asNondeterministic()
    return (
        pairs.join(texts.select(F.col("key").alias("dst"), F.col("text").alias("_b")), "dst")
        .join(texts.select(F.col("key").alias("src"), F.col("text").alias("_a")), "src")
        .withColumn("similarity", compare("_a", "_b")).where(F.col("similarity") >= threshold)
        .select("src", "dst", "similarity")
    )


def _elements(text: bytes | None, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles with their weights. The second and later occurrences of one are
    elements of their own, so that what two texts share is a plain intersection."""
    hashes, counts = shingles(text)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(hashes, counts) + nth.astype(np.uint64) * _MIX, np.repeat(weights[_counters(hashes)], counts).astype(np.float64)


def _connect(texts: pa.Table, weights: np.ndarray, threshold: float) -> pa.Table:
    """Links between the texts of two blocks, or within one, that lie in
    different components: one link for each two components that meet. Pairs
    that also share an earlier band are compared there."""
    texts = texts.sort_by("key")
    keys, band = texts["key"].to_pylist(), texts["band"][0].as_py()
    earlier = np.array(texts["bands"].to_pylist(), np.int64)[:, :band]
    block = texts["block"].to_numpy()
    across = block.min() < block.max()
    component = np.unique(np.array([c.hex() for c in texts["component"].to_pylist()]), return_inverse=True)[1]
    elements, own_weights = zip(*(_elements(t, weights) for t in utf8(texts["text"])))
    sizes = np.array([len(e) for e in elements])
    total = np.array([w.sum() for w in own_weights])
    numbers = np.unique(np.concatenate(elements), return_inverse=True)[1]
    elements = np.split(numbers, np.cumsum(sizes)[:-1])
    held, out = np.zeros(numbers.max() + 1), []
    for i in range(len(keys) - 1):
        rest = slice(i + 1, None)
        # The lighter text's weight is the most that two texts can share.
        open_ = (component[rest] != component[i]) & (np.minimum(total[rest], total[i]) >= threshold * 0.999 * np.maximum(total[rest], total[i]))
        if across:
            open_ &= block[rest] != block[i]
        others = i + 1 + np.flatnonzero(open_)
        others = others[~(earlier[others] == earlier[i]).any(1)]
        if not len(others):
            continue
        held[elements[i]] = own_weights[i]
        starts = np.cumsum(sizes[others]) - sizes[others]
        shared = np.add.reduceat(held[np.concatenate([elements[j] for j in others])], starts)
        held[elements[i]] = 0
        alike = shared / (total[others] + total[i] - shared)
        for j, similar in zip(others[alike >= threshold], alike[alike >= threshold]):
            if component[j] != component[i]:
                component[component == component[j]] = component[i]
                out.append((keys[j], keys[i], float(similar)))
    kinds = [pa.binary(), pa.binary(), pa.float64()]
    return pa.table([pa.array(c, k) for c, k in zip([*zip(*out)] or [[]] * 3, kinds)], names=["src", "dst", "similarity"])


def _remaining(members: DataFrame, crowded: DataFrame, found: DataFrame, texts: DataFrame, weights: Broadcast, threshold: float) -> DataFrame:
    """Links between candidates that the links ``found`` leave in different
    components. ``crowded`` are the buckets of more than two texts."""
    placed = cut_lineage(
        members.join(crowded, ["band", "bucket"]).join(components(found).withColumnRenamed("node", "key"), "key", "left")
        .withColumn("component", F.coalesce("component", "key"))
    )
    # Texts of the bucket's largest component need no comparison with each other.
    # They are dealt to the first blocks, all others to the ones after these.
    parts = placed.groupBy("band", "bucket", "component").agg(F.count("*").alias("size"), F.sum("bytes").alias("bytes"))
    blocks = lambda size, bytes_: F.ceil(F.greatest(size / _BLOCK_TEXTS, bytes_ / _BLOCK_BYTES))
    apart = (
        parts.groupBy("band", "bucket")
        .agg(F.max(F.struct("size", "bytes", "component")).alias("main"), F.sum("size").alias("size"), F.sum("bytes").alias("bytes"))
        .where("size > main.size")
        .select(
            "band", "bucket", F.col("main.component").alias("largest"), blocks(F.col("main.size"), F.col("main.bytes")).alias("first"),
            blocks(F.col("size") - F.col("main.size"), F.col("bytes") - F.col("main.bytes")).alias("rest"))
    )
    in_main, number = F.col("component") == F.col("largest"), F.xxhash64("key")
    dealt = (
        placed.drop("bytes").join(apart, ["band", "bucket"])
        .withColumn("block", F.when(in_main, F.pmod(number, "first")).otherwise(F.col("first") + F.pmod(number, "rest")))
        .withColumn("other", F.explode(F.sequence(F.when(in_main, F.col("first")).otherwise(0), F.col("first") + F.col("rest") - 1)))
        .withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")})
        .select("key", "band", "bucket", "bands", "component", "block", "one", "two")
    )
    return (
        dealt.join(texts, "key").groupBy("band", "bucket", "one", "two")
        .applyInArrow(lambda t: _connect(t, weights.value, threshold), "src binary, dst binary, similarity double")
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"), "similarity")
        .dropDuplicates(["src", "dst"])
    )


def text_key(text: str = "text"):
    """Equal texts share a key; a null text has none."""
    return F.unhex(F.md5(F.col(text).cast("binary")))


def links(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Verified links between different texts: ``src``, ``dst`` (text keys) and
    ``similarity``. Exact copies share a key and need no link, and candidates
    that other links connect may have none of their own."""
    weights = docs.sparkSession.sparkContext.broadcast(idf(docs))

    def bands(texts: pa.Array) -> pa.Array:
        return pa.array(signatures(utf8(texts), weights.value), pa.list_(pa.int64()))

    signed = docs.select(text_key().alias("key"), F.octet_length("text").alias("bytes"), F.arrow_udf(bands, "array<long>")("text").alias("bands"))
    signed = cut_lineage(
        signed.where("key is not null").groupBy("key").agg(F.first("bands").alias("bands"), F.first("bytes").cast("long").alias("bytes"))
    )
    members = signed.select("key", "bytes", "bands", F.posexplode("bands").alias("band", "bucket"))
    leaders = cut_lineage(
        members.groupBy("band", "bucket")
        .agg(F.min(F.struct(F.xxhash64("key", "band"), "key")).alias("first"), F.count("*").alias("size"))
        .where("size > 1").select("band", "bucket", F.col("first.key").alias("leader"), "size")
    )
    pairs = cut_lineage(
        members.join(leaders, ["band", "bucket"]).where("key <> leader")
        .select(F.greatest("key", "leader").alias("src"), F.least("key", "leader").alias("dst")).distinct()
    )
    wanted = pairs.select(F.col("src").alias("key")).union(pairs.select("dst")).distinct()
    texts = (
        docs.select(text_key().alias("key"), "text").join(wanted, "key", "left_semi").groupBy("key").agg(F.first("text").alias("text"))
    )
    found = cut_lineage(_verified(pairs, texts, weights, threshold))
    crowded = leaders.where("size > 2").select("band", "bucket")
    return found.union(_remaining(members, crowded, found, texts, weights, threshold))


def groups(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per distinct text: ``key``, ``group`` (the smallest key of all
    texts it is linked with, directly or through others), ``links`` (verified
    links to other texts), ``copies`` (its documents) and ``first_id`` (the
    smallest doc_id of the whole group)."""
    found = cut_lineage(links(docs, threshold))
    ends = found.select(F.col("src").alias("key")).union(found.select("dst"))
    linked = components(found).withColumnsRenamed({"node": "key", "component": "group"}).join(
        ends.groupBy("key").agg(F.count("*").alias("links")), "key"
    )
    texts = (
        docs.select(text_key().alias("key"), "doc_id").where("key is not null")
        .groupBy("key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("_first"))
        .join(linked, "key", "left")
        .select("key", F.coalesce("group", "key").alias("group"), F.coalesce("links", F.lit(0)).alias("links"), "copies", "_first")
    )
    firsts = texts.groupBy("group").agg(F.min("_first").alias("first_id"))
    return texts.join(firsts, "group").drop("_first")


def remove_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest
    doc_id. Documents without a text are all kept.

    Whole documents are shuffled once, to find their group's choice."""
    found = cut_lineage(groups(docs, threshold).select("key", "group", "first_id"))
    ids = docs.select(text_key().alias("key"), "doc_id").distinct()
    chosen = cut_lineage(
        ids.join(found, "key").where("doc_id <=> first_id").groupBy("group").agg(F.min(F.struct("key", "doc_id")).alias("c")).select("c.*")
    )
    keyed = docs.where("text is not null").select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), "doc_id", text_key().alias("key"))
    kept = keyed.join(chosen.withColumnRenamed("doc_id", "_id"), "key").where("doc_id <=> _id")
    # Rows that share both the id and the text are told apart by their number.
    nth = F.row_number().over(Window.partitionBy("key").orderBy("doc_id"))
    return kept.withColumn("nth", nth).where("nth = 1").select("document.*").union(docs.where("text is null"))
