"""Rank a whole corpus for many short queries by the terms they share.

Only terms that some query asks for can score, so a document is reduced to its
bag: how often it holds each of those terms, and its length measure. Documents
with equal bags score alike for every query. They form a class, which is scored
once; its members enter the ranking by ascending ``doc_id``.

Scores are integers, so the ranking is the same however Spark splits the work.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrcraft.llm.text import split_words, utf8, words
from arrcraft.session import scratch_path

_CELLS = 1 << 21


def _query_blocks(items: DataFrame, block_terms: int) -> Iterator[list[tuple[object, list[str]]]]:
    """The queries with their distinct terms, in lists of about ``block_terms``
    terms: what the driver and a broadcast hold at once has a fixed size."""
    pairs = items.select("item_id", F.explode(words(F.col("text"))).alias("term")).distinct().orderBy("item_id")
    block: list[tuple[object, list[str]]] = []
    size = 0
    for item_id, term in pairs.toLocalIterator():
        if not block or block[-1][0] != item_id:
            if size >= block_terms:
                yield block
                block, size = [], 0
            block.append((item_id, []))
        block[-1][1].append(term)
        size += 1
    if block:
        yield block


class QueryTerms:
    """Which queries ask for each term, as flat arrays."""

    def __init__(self, queries: list[tuple[object, list[str]]]):
        self.queries = len(queries)
        self.places: dict[bytes, int] = {}
        term = [self.places.setdefault(t.encode(), len(self.places)) for _, terms in queries for t in terms]
        query = np.repeat(np.arange(len(queries)), [len(terms) for _, terms in queries])
        order = np.argsort(term, kind="stable")
        self.asked_by = query[order]
        self.starts = np.searchsorted(np.array(term, np.int64)[order], np.arange(len(self.places) + 1))

    def bag(self, text: bytes | None) -> tuple[int, list[tuple[int, int]]]:
        """The number of words of a text, and how often it holds each term."""
        own = split_words(text)
        return len(own), sorted((self.places[w], n) for w, n in Counter(own).items() if w in self.places)


def _bags(docs: DataFrame, terms: QueryTerms) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def bags(texts: pa.Array) -> pa.Array:
        rows = [shared.value.bag(t) for t in utf8(texts)]
        return pa.array([{"n": n, "terms": [t for t, _ in bag], "counts": [c for _, c in bag]} for n, bag in rows], pa.struct(
            [("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))]))

    # Declared nondeterministic so that Spark never computes it twice.
    bag = F.arrow_udf(bags, "n long, terms array<int>, counts array<long>").asNondeterministic()
    return docs.select("doc_id", bag("text").alias("bag")).select("doc_id", "bag.*")


def _first(k: int, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Places of the first ``k`` rows of each query: best scores first, equal
    ones by ascending document."""
    order = np.lexsort((doc, -score, query))
    ranked = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def _scorer(terms: QueryTerms, weights: np.ndarray, k: int):
    """A function that gives the best ``k`` documents of each query among the
    classes of one task."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        enough = np.ones(terms.queries, np.int64)  # what a document needs to enter
        step = max(1, _CELLS // terms.queries)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                bag, count, members = (part.column(c) for c in ("terms", "counts", "members"))
                row = np.repeat(np.arange(part.num_rows), bag.value_lengths().to_numpy(zero_copy_only=False))
                term, tf = bag.flatten().to_numpy(), count.flatten().to_numpy()
                m = part.column("m").to_numpy()[row]
                value = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * m))
                scores = np.zeros(part.num_rows * terms.queries, np.int64)
                asked = terms.starts[term + 1] - terms.starts[term]
                # Each term of each class, once for every query that asks for it;
                # a few million at a time, as many queries may share a term.
                ends = np.cumsum(asked)
                cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] + _CELLS, _CELLS)).clip(0, len(ends)))
                for a, b in zip(cuts[:-1], cuts[1:]):
                    n = asked[a:b]
                    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(terms.starts[term[a:b]], n)
                    np.add.at(scores, np.repeat(row[a:b], n) * terms.queries + terms.asked_by[place], np.repeat(value[a:b], n))
                found = np.flatnonzero(scores >= np.tile(enough, part.num_rows))
                row, query, score = found // terms.queries, found % terms.queries, scores[found]
                size = members.value_lengths().to_numpy(zero_copy_only=False)
                docs, first = members.flatten().to_numpy(), np.cumsum(size) - size
                # A class behind k others has no document among the first k.
                ahead = _first(k, query, docs[first[row]], score)
                row, query, score = row[ahead], query[ahead], score[ahead]
                n = size[row]
                place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[row], n)
                new = [np.repeat(query, n), docs[place], np.repeat(score, n)]
                held = [np.concatenate(x) for x in zip(held, new)]
                kept = _first(k, *held)
                held = [x[kept] for x in held]
                full = np.flatnonzero(np.bincount(held[0], minlength=terms.queries) == k)
                enough[full] = held[2][np.searchsorted(held[0], full, side="right") - 1]
        yield pa.record_batch(held, ["query", "doc_id", "score"])

    return best


def _rank_block(docs: DataFrame, queries: list[tuple[object, list[str]]], items: DataFrame, k: int) -> DataFrame:
    spark, terms = docs.sparkSession, QueryTerms(queries)
    path = scratch_path(spark, "term-bags")
    _bags(docs, terms).write.parquet(path)
    bags = spark.read.parquet(path)
    holding, total = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row per term of the queries.
    df = dict(bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * holding + 2) / (2 * df.get(t, 0) + 1))) for t in range(len(terms.places))])

    length = F.expr(f"50 + CAST(50 * n AS DECIMAL(20, 0)) * {holding}L div {max(total, 1)}L").cast("long")
    classes = bags.where("doc_id IS NOT NULL AND size(terms) > 0").select(
        "doc_id", "terms", "counts", length.alias("m")).withColumn("hash", F.xxhash64("terms", "counts", "m"))
    # The hash brings equal bags together; the bags themselves tell them apart.
    same = ["hash", "terms", "counts", "m"]
    place = F.row_number().over(Window.partitionBy(*same).orderBy("doc_id"))
    members = classes.withColumn("place", place).where(F.col("place") <= k).groupBy(*same).agg(
        F.array_sort(F.collect_list("doc_id")).alias("members"))
    best = members.select("terms", "counts", "m", "members").mapInArrow(
        _scorer(terms, weights, k), "query long, doc_id long, score long")
    ranked = best.withColumn("rank", F.row_number().over(
        Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id"))).where(F.col("rank") <= k)
    ids = spark.createDataFrame(
        [(i, item_id) for i, (item_id, _) in enumerate(queries)],
        f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
    return ranked.join(ids, "query").select("item_id", "rank", "doc_id", "score")


def rank(docs: DataFrame, items: DataFrame, k: int = 50, block_terms: int = 1_000_000) -> DataFrame:
    """The ``k`` documents that fit each item best: ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``.

    A document's score sums, over the distinct terms of the item, the term's
    rarity times its saturated count, damped by the document's length. Documents
    without a term of the item are not listed, nor those without a ``doc_id``.
    Equal scores rank by ascending ``doc_id``; a repeated row counts and is listed
    each time. Rows with one ``item_id`` are one item with the terms of all of
    them. Null and empty texts have no terms, and other columns are ignored.

    More than ``block_terms`` item terms are ranked in blocks, one at a time; each
    takes another pass over the documents."""
    spark, done = docs.sparkSession, []
    for queries in _query_blocks(items, block_terms):
        done.append(scratch_path(spark, "ranking"))
        _rank_block(docs, queries, items, k).write.parquet(done[-1])
    id_type = items.schema["item_id"].dataType.simpleString()
    columns = f"item_id {id_type}, rank int, doc_id long, score long"
    return spark.read.schema(columns).parquet(*done) if done else spark.createDataFrame([], columns)
