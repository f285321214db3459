"""Tokenized corpora as compact files of byte-aligned token ids.

Ids are ranked by frequency over the whole corpus, so most take one byte. A
document's row holds its ranks in two runs of bytes: control bytes with the
lengths of four ranks each (2 bits per rank: 1 to 4 bytes), and the ranks' low
bytes. A table of all 256 control bytes then gives numpy every length at once,
without a loop over ids.

A corpus is a folder with two Parquet tables. ``vocabulary`` maps ranks to
token ids. ``documents`` holds the rows in ascending order of doc_id, with the
number of ids before each row in its file part; ``part_starts`` adds up parts.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arrcraft.llm.text import utf8

_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_BYTES = np.arange(4)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ranks."""
    low = np.ascontiguousarray(ranks, "<u4").view(np.uint8).reshape(-1, 4)
    lengths = 1 + (ranks >= 1 << 8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), low[_BYTES < lengths[:, None]].tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ranks that ``encode_ranks`` was given."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    low = np.zeros((count, 4), np.uint8)
    low[_BYTES < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return low.view("<u4").ravel()


class _Words:
    """Encodes texts word by word and remembers each word's ids.

    For tokenizers that drop white space, ignore case and keep a run of letters
    whole: their ids for a text are those of its words in turn."""

    def __init__(self, tokenizer: Tokenizer, kind: str, limit: int = 1_000_000):
        self.tokenizer, self.model, self.kind, self.limit = tokenizer, tokenizer.model, kind, limit
        self.known: dict[bytes, bytes] = {}
        self.stops = {s: self._encoded(s) for s in (b".", b",")}

    def _encoded(self, word: bytes) -> bytes:
        return array(self.kind, self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()

    def _new(self, word: bytes) -> bytes:
        # A full stop or comma between a letter and white space stands alone.
        if word[-1:] in self.stops and word[-2:-1].isalpha():
            return (self.known.get(word[:-1]) or self._new(word[:-1])) + self.stops[word[-1:]]
        if word.isalpha() and word.islower():  # ASCII letters that need no normalization
            ids = array(self.kind, [t.id for t in self.model.tokenize(word.decode())]).tobytes()
        else:
            ids = self._encoded(word)
        self.known[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if len(self.known) > self.limit:
            self.known.clear()
        # Only a text without special tokens reads the same in lower case.
        words = (text if b"<|" in text else text.lower()).split()
        ids = [*map(self.known.get, words)]
        if None in ids:
            ids = [self._new(w) if i is None else i for w, i in zip(words, ids)]
        return b"".join(ids)


@lru_cache(1)
def _words(source: str, kind: str) -> _Words:
    """One memory per worker process: later tasks find the words of earlier ones."""
    return _Words(Tokenizer.from_str(source), kind)


def _id_type(tokenizer_json: str, end_id: int) -> str:
    """The narrowest unsigned type, as a code of ``array`` and of numpy."""
    return "H" if max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) <= 1 << 16 else "I"


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int, word_wise: bool = False) -> DataFrame:
    """``doc_id`` and ``ids``: the text's token ids and ``end_id``, as unsigned
    16-bit integers, or 32-bit ones if the vocabulary needs them. A null text
    counts as empty.

    ``word_wise`` is for tokenizers that drop white space, ignore case and keep
    a run of letters whole: each distinct word is then encoded once per worker,
    to the same ids."""
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    kind = _id_type(tokenizer_json, end_id)
    end = array(kind, [end_id]).tobytes()

    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _words(source.value, kind)
        for batch in texts:
            if word_wise:
                rows = [words.encode(t or b"") + end for t in utf8(batch)]
            else:
                rows = [
                    array(kind, words.tokenizer.encode(t or "", add_special_tokens=False).ids).tobytes() + end
                    for t in batch.to_pylist()
                ]
            yield pa.array(rows, pa.binary())

    return docs.select("doc_id", F.arrow_udf(ids, "binary")("text").alias("ids"))


def _counter(kind: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind))
            seen = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(uses[seen])], ["id", "uses"])

    return count


def write(docs: DataFrame, path: str, scratch: str, tokenizer_json: str, end_id: int, word_wise: bool = False) -> None:
    """Tokenizes ``docs`` into the new folder ``path``.

    ``scratch`` is a new shared folder for the ids before they are ranked:
    texts are tokenized once, and lost tasks resume from there. Rows that
    share a doc_id stand together; null ids come first."""
    spark, kind = docs.sparkSession, _id_type(tokenizer_json, end_id)
    tokenize(docs, tokenizer_json, end_id, word_wise).write.option("compression", "zstd").parquet(scratch)
    tokenized = spark.read.schema("doc_id long, ids binary").parquet(scratch)
    uses = tokenized.select("ids").mapInArrow(_counter(kind), "id long, uses long").groupBy("id").agg(F.sum("uses").alias("uses"))
    # No longer than the tokenizer's vocabulary.
    by_rank = [r[0] for r in uses.orderBy(F.desc("uses"), "id").collect()]
    spark.createDataFrame(list(enumerate(by_rank)), "rank long, id long").coalesce(1).write.parquet(f"{path}/vocabulary")
    ranks = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    shared = spark.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = shared.value[np.frombuffer(ids, kind)]
                rows.append((doc_id, part, before, len(found), *encode_ranks(found)))
                before += len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), _ROW_TYPES)], names=_ROW_NAMES
            ) if rows else _EMPTY

    in_order = ["doc_id", F.crc32("ids"), F.octet_length("ids")]
    (
        tokenized.repartitionByRange(*in_order).sortWithinPartitions(*in_order)
        .mapInArrow(encode, _ROWS).write.option("compression", "none").parquet(f"{path}/documents")
    )


_ROWS = "doc_id long, part int, part_offset long, n_tokens long, control binary, data binary"
_ROW_NAMES = [c.split()[0] for c in _ROWS.split(", ")]
_ROW_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
_EMPTY = pa.RecordBatch.from_arrays([pa.array([], t) for t in _ROW_TYPES], names=_ROW_NAMES)


def part_starts(rows: DataFrame) -> DataFrame:
    """``part`` and ``part_start``, the number of ids in all earlier parts."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("_size"))
    return sizes.select("part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("part_start"))


def read(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids`` as little-endian unsigned 32-bit integers."""
    rows = spark.read.schema(_ROWS).parquet(f"{path}/documents")
    vocabulary = spark.read.schema("rank long, id long").parquet(f"{path}/vocabulary").orderBy("rank").collect()
    by_rank = spark.sparkContext.broadcast(np.array([r[1] for r in vocabulary], "<u4"))

    def ids(control: pa.Array, data: pa.Array, n_tokens: pa.Array) -> pa.Array:
        rows = zip(control.to_pylist(), data.to_pylist(), n_tokens.to_pylist())
        return pa.array([by_rank.value[decode_ranks(c, d, n)].tobytes() for c, d, n in rows], pa.binary())

    return rows.join(F.broadcast(part_starts(rows)), "part").select(
        "doc_id", (F.col("part_start") + F.col("part_offset")).alias("start"), "n_tokens",
        F.arrow_udf(ids, "binary")("control", "data", "n_tokens").alias("ids"),
    )
