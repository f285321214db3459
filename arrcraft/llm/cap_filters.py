"""Near-duplicate vectors by spherical-cap filters.

Filters are directions on the unit sphere. Each is a combination of one short
code word per block of coordinates, so a few code words make very many
directions, and all that a vector comes close to can be listed block by block
without trying the others. Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrcraft.llm.components import components
from arrcraft.session import cut_lineage

_BLOCKS = 2
# Filters per vector on average, and vectors compared at once.
_LISTED, _TOGETHER = 32, 512
# A vector far from all filters takes those nearly as close as its closest one.
_NEARLY = 0.06


@lru_cache(8)
def _codes(dimensions: int, words: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per block, its coordinates and random code words; the same everywhere."""
    random, codes = np.random.default_rng(dimensions), []
    for block in np.array_split(np.arange(dimensions), min(_BLOCKS, dimensions)):
        directions = random.normal(size=(words, len(block)))
        codes.append((block, directions / np.linalg.norm(directions, axis=1, keepdims=True)))
    return codes


def list_decode(vectors: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """All (row, filter) with the unit vector in the filter's cap.

    A partial combination is followed up only if the best code words of the
    remaining blocks could still lift it over the threshold."""
    dimensions = vectors.shape[1]
    codes = _codes(dimensions, words)
    scores = [vectors[:, block] @ code.T / math.sqrt(len(codes)) for block, code in codes]
    best = np.array([s.max(1) for s in scores])
    share = min(0.5, _LISTED / words ** len(codes))
    threshold = np.minimum(NormalDist().inv_cdf(1 - share) / math.sqrt(dimensions), best.sum(0) - _NEARLY)
    rows, filters, reached = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
    for i, own in enumerate(scores):
        total = reached[:, None] + own[rows]
        at, word = np.nonzero(total + best[i + 1 :].sum(0)[rows, None] >= threshold[rows, None])
        rows, filters, reached = rows[at], filters[at] * words + word, total[at, word]
    return rows, filters


def _filters(words: int):
    def filters(embeddings: pa.Array) -> pa.Array:
        vectors, found = embeddings.to_pylist(), [[] for _ in range(len(embeddings))]
        by_length = defaultdict(list)
        for i, vector in enumerate(vectors):
            by_length[len(vector)].append(i)
        for places in by_length.values():
            for part in range(0, len(places), _TOGETHER):
                own = places[part : part + _TOGETHER]
                block = _unit(np.array([vectors[i] for i in own], np.float64))
                for row, name in zip(*(x.tolist() for x in list_decode(block, words))):
                    found[own[row]].append(name)
        return pa.array(found, pa.list_(pa.int64()))

    return F.arrow_udf(filters, "array<long>")


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small values stay finite.
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _comparer(threshold: float):
    def linked(one: pa.Array, other: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(one, other):
            x, y = (_unit(np.array([v["embedding"] for v in side], np.float64)) for side in (a.as_py(), b.as_py()))
            keys = [[v["key"] for v in side] for side in (a.as_py(), b.as_py())]
            near = zip(*(i.tolist() for i in np.nonzero(x @ y.T >= threshold)))
            out.append([{"src": keys[0][i], "dst": keys[1][j]} for i, j in near if keys[0][i] != keys[1][j]])
        return pa.array(out, pa.list_(pa.struct([("src", pa.binary()), ("dst", pa.binary())])))

    return F.arrow_udf(linked, "array<struct<src:binary,dst:binary>>").asNondeterministic()


def links(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Pairs (``src`` > ``dst``) of distinct vectors with a cosine of at least
    ``threshold``. ``vectors`` has ``key``, ``label`` and ``embedding``; only
    equal labels and lengths are compared. All pairs returned are exact; about
    one in a thousand true pairs shares no filter and is missed.

    A filter's vectors are dealt into blocks, and pairs of blocks are compared
    as matrices, so a crowded filter is many tasks of bounded size."""
    # About four vectors per filter before each is listed several times over.
    words = max(32, math.isqrt(vectors.count() // 4))
    listed = vectors.select(
        "label", F.size("embedding").alias("length"), F.explode(_filters(words)("embedding")).alias("filter"),
        F.struct("key", "embedding").alias("vector"),
    )
    place = ["label", "length", "filter"]
    crowd = listed.groupBy(place).agg(F.ceil(F.count("*") / _TOGETHER).alias("blocks"), F.count("*").alias("size")).where("size > 1")
    blocks = cut_lineage(
        listed.join(crowd, place).groupBy(*place, F.pmod(F.xxhash64("vector.key"), "blocks").alias("block"))
        .agg(F.collect_list("vector").alias("vectors"))
    )
    others = blocks.select(*place, F.col("block").alias("other_block"), F.col("vectors").alias("others"))
    return (
        blocks.join(others, place).where("block <= other_block")
        .select(F.explode(_comparer(threshold)("vectors", "others")).alias("link"))
        .select(F.greatest("link.src", "link.dst").alias("src"), F.least("link.src", "link.dst").alias("dst")).distinct()
    )


def groups(embeddings: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Adds to every row of ``embeddings`` (``vec_id``, ``embedding``,
    ``label``) ``n_links``, the other vectors it is linked with directly, and
    ``component_id``, the smallest vec_id it reaches through links.

    Rows without a label, without a vector, or with a zero vector or one that
    holds null, NaN or infinite values link with nothing; their component is
    their own vec_id. Equal vectors are compared once and counted as often as
    they occur. Columns of these names are replaced."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    key = F.when(usable, F.unhex(F.md5(F.concat_ws(" ", F.col("label").cast("string"), F.col("embedding").cast("string")).cast("binary"))))
    keyed = embeddings.drop("n_links", "component_id").withColumn("_key", key)
    vectors = cut_lineage(
        keyed.where("_key is not null").groupBy(F.col("_key").alias("key"))
        .agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    )
    found = cut_lineage(links(vectors, threshold))
    both = found.union(found.select("dst", "src"))
    sizes = vectors.select("key", "copies", "first_id")
    degree = (
        both.join(sizes.withColumnRenamed("key", "dst"), "dst").groupBy(F.col("src").alias("key")).agg(F.sum("copies").alias("linked"))
    )
    placed = sizes.join(degree, "key", "left").join(
        components(found).withColumnsRenamed({"node": "key"}), "key", "left"
    ).withColumn("component", F.coalesce("component", "key"))
    firsts = placed.groupBy("component").agg(F.min("first_id").alias("_component_id"))
    results = placed.join(firsts, "component").select(
        F.col("key").alias("_key"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("_n_links"), "_component_id"
    )
    return keyed.join(results, "_key", "left").withColumns({
        "n_links": F.coalesce("_n_links", F.lit(0)), "component_id": F.coalesce("_component_id", "vec_id"),
    }).drop("_key", "_n_links", "_component_id")
