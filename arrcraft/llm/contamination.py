"""Find and remove benchmark passages in training text.

A benchmark item is cut into windows of consecutive words. Their hashes are
broadcast, every window of every training text is looked up, and each hit is
verified word by word. A benchmark too large for one broadcast is scanned in
blocks: each takes another pass over the texts and adds its hits.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from arrcraft.llm.text import packed, split_words, utf8
from arrcraft.session import scratch_path

_MIX = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class WindowIndex:
    """The distinct windows of some benchmark items, by length.

    An item shorter than ``window`` words is one window of its own length."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item_id, item in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in item]
            length = min(window, len(ids))
            for start in range(len(ids) - length + 1 if ids else 0):
                found = owners[length][tuple(ids[start : start + length])]
                if item_id is not None:
                    found.add(str(item_id))
        self.by_length = {}
        for length, windows in owners.items():
            rows, owning = np.array(list(windows), np.int64), list(windows.values())
            hashes = self._hashes(rows.ravel(), length)[::length]
            order = np.argsort(hashes, kind="stable")
            self.by_length[length] = hashes[order], rows[order], [owning[i] for i in order]

    @staticmethod
    def _hashes(ids: np.ndarray, length: int) -> np.ndarray:
        """A hash of the ``length`` ids from each place on."""
        ids = ids.astype(np.uint64)
        total = np.zeros(max(0, len(ids) - length + 1), np.uint64)
        for i in range(length):
            total = total * _MIX + ids[i : i + len(total)]
        return total ^ (total >> np.uint64(29))

    def find(self, ids: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """Every occurrence of a window: (start, length, items)."""
        for length, (hashes, rows, items) in self.by_length.items():
            own = self._hashes(ids, length)
            at = np.searchsorted(hashes, own)
            for start in np.flatnonzero(hashes[np.minimum(at, len(hashes) - 1)] == own):
                i = at[start]
                while i < len(hashes) and hashes[i] == own[start]:  # windows may share a hash
                    if np.array_equal(rows[i], ids[start : start + length]):
                        yield int(start), length, items[i]
                    i += 1


def _merge(spans: list[tuple[int, int]]) -> list[int]:
    """Disjoint spans, flat: start, end, start, end, ..."""
    out: list[int] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def _blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[WindowIndex]:
    """Indexes of at most about ``block_words`` words each."""
    items, size = [], 0
    for row in benchmark.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        item = split_words(row[1])
        items.append((row[0], item))
        size += len(item)
        if size >= block_words:
            yield WindowIndex(items, window)
            items, size = [], 0
    if items:
        yield WindowIndex(items, window)


def _finder(shared: Broadcast):
    """A function of a text and its earlier hits that adds those of one index."""

    def hits(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        known, rows = shared.value.vocabulary, []
        for text, before in zip(utf8(texts), earlier.to_pylist()):
            words = split_words(text)
            # Words that the benchmark lacks are 0 and part of no window.
            ids = np.fromiter((known.get(w, 0) for w in words), np.int64, len(words))
            found = [*shared.value.find(ids)] if ids.any() else []
            spans = [(s, s + n) for s, n, _ in found]
            items = set().union(*(x for _, _, x in found))
            if before:
                spans += [*zip(before["spans"][::2], before["spans"][1::2])]
                items |= {*before["items"]}
            rows.append({"n_words": len(words), "spans": _merge(spans), "items": sorted(items)})
        return pa.array(rows, _HIT_TYPE)

    # Declared nondeterministic so that Spark never computes it twice.
    return F.arrow_udf(hits, "n_words long, spans array<int>, items array<string>").asNondeterministic()


def mark(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_words: int = 1_000_000) -> DataFrame:
    """Adds to every row of ``docs`` what it shares with the ``benchmark``.

    ``n_words``; ``spans``, the words inside any occurrence of a window, as
    flat pairs of start and end; ``n_hit``, their number; ``items``, the sorted
    ids of the benchmark items with an occurring window. Columns of these names
    are replaced. Null and empty texts have no words and no hits; items without
    words match nothing; an item without an id is found but not listed.

    More than ``block_words`` words of benchmark are scanned in blocks. The hits of
    one are written before the next is built, so that one index at a time is held."""
    spark, shared = docs.sparkSession, None
    marked = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), "text", F.lit(None).cast(_HITS).alias("hits"))
    for index in _blocks(benchmark, window, block_words):
        if shared:
            path = scratch_path(spark, "benchmark-hits")
            marked.write.parquet(path)
            marked = spark.read.parquet(path)
            shared.unpersist()
        shared = spark.sparkContext.broadcast(index)
        marked = marked.withColumn("hits", _finder(shared)("text", "hits"))
    if not shared:
        marked = marked.withColumn("hits", _finder(spark.sparkContext.broadcast(WindowIndex([], window)))("text", "hits"))
    signed = F.transform("hits.spans", lambda edge, i: F.when(i % 2 == 1, edge).otherwise(-edge))
    found = {
        "n_words": F.col("hits.n_words"), "spans": F.col("hits.spans"), "items": F.col("hits.items"),
        "n_hit": F.aggregate(signed, F.lit(0).cast("long"), lambda total, n: total + n),
    }
    kept = [c for c in docs.columns if c.lower() not in found]
    return marked.select(*[F.col("document")[c].alias(c) for c in kept], *[value.alias(name) for name, value in found.items()])


_HITS = "struct<n_words:bigint,spans:array<int>,items:array<string>>"
_HIT_TYPE = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])


def contaminated(share: float = 0.05):
    """Whether hits make up at least ``share`` of a marked document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") / F.greatest("n_words", F.lit(1)) >= F.lit(share))


@F.arrow_udf(StringType())
def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept = []
    for text, own in zip(utf8(texts), spans.to_pylist()):
        if own:
            places, out, at = [m.span() for m in _WORD.finditer(text)], [], 0
            for start, end in zip(own[::2], own[1::2]):
                out.append(text[at : places[start][0]])
                at = places[end - 1][1]
            text = b"".join([*out, text[at:]])
        kept.append(None if text is None else text.decode())
    return pa.array(kept, pa.string())


def remove_spans(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` with every benchmark passage cut out of its text."""
    marked = mark(packed(docs), benchmark, **options)
    clean = F.when(F.size("spans") > 0, _without_spans("text", "spans")).otherwise(F.col("text"))
    return marked.select(*[
        (clean if c.lower() == "text" else F.col("document")[c]).alias(c) for c in docs.columns
    ])


def remove_documents(docs: DataFrame, benchmark: DataFrame, share: float = 0.05, **options) -> DataFrame:
    """``docs`` without those whose words are benchmark passages by ``share``."""
    return mark(packed(docs), benchmark, **options).where(~contaminated(share)).select("document.*")
