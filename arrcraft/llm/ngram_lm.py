"""Word-pair language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and pairs of neighbouring words over the whole corpus. The
model is a folder of sorted arrays of hashes with their counts, cut into shards
by hash. Workers map these files into memory, so all workers of a machine share
one copy and read only the pages they look up.

All three rounds of counting (words; pairs; how many different neighbours each
word has) run alike: a task counts its own keys, packs the sorted keys into one
small row per shard, and each shard's rows are merged and written to a file.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from arrcraft.llm.shared_files import located
from arrcraft.llm.text import portions, utf8
from arrcraft.session import cut_lineage

# Ends every text and, as a context, also starts it. Words hold no spaces.
_END = b" "
_TOGETHER = 2_000_000
_MIX = 0x9E3779B97F4A7C15
_UNMIX = np.uint64(pow(_MIX, -1, 1 << 64))
_CHUNKS = "shard int, chunk binary"


def hashes(text: bytes | None) -> np.ndarray:
    """The text's words, lower-cased from A to Z and cut at white space, as
    hashes, followed by the end."""
    words = [*(text or b"").lower().split(), _END]
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _save(folder: str, name: str, array: np.ndarray) -> None:
    """Written aside and moved, so that a repeated task leaves a whole file."""
    files, path = located(folder)
    files.create_dir(path, recursive=True)
    aside = f"{path}/_{uuid.uuid4().hex}"
    with files.open_output_stream(aside) as out:
        out.write(np.ascontiguousarray(array).tobytes())
    files.move(aside, f"{path}/{name}")


def _mapped(folder: str, name: str, kind: str) -> np.ndarray:
    """A file mapped into memory; one in a remote store is copied first, to a
    nameless local file that goes with the worker."""
    files, path = located(folder)
    if not files.get_file_info(f"{path}/{name}").size:
        return np.zeros(0, kind)
    if isinstance(files, LocalFileSystem):
        return np.memmap(f"{path}/{name}", kind, "r")
    with tempfile.TemporaryFile() as local, files.open_input_stream(f"{path}/{name}") as remote:
        while block := remote.read(1 << 24):
            local.write(block)
        return np.memmap(local, kind, "r")


def _pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted keys as differences, byte by byte of each place, compressed."""
    planes = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes() + counts.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(chunk: bytes) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(zstandard.decompress(chunk), np.uint8)
    n = len(raw) // 12
    keys = np.ascontiguousarray(raw[: 8 * n].reshape(8, n).T).view(np.uint64).ravel()
    return np.cumsum(keys, dtype=np.uint64), np.ascontiguousarray(raw[8 * n :].reshape(4, n).T).view("<u4").ravel()


def _edges(shards: int, highest: int) -> np.ndarray:
    """The first key of each shard of the keys 0 to ``highest`` - 1."""
    return np.array([-(-highest * s // shards) for s in range(shards)], np.uint64)


def _chunks(keys: list[np.ndarray], edges: np.ndarray) -> pa.RecordBatch:
    """Counted keys, packed by shard."""
    distinct, counts = np.unique(np.concatenate(keys), return_counts=True)
    cuts = [*np.searchsorted(distinct, edges), len(distinct)]
    rows = [(s, _pack(distinct[a:b], counts[a:b])) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["shard", "chunk"]
    )


def _count(texts: DataFrame, edges: np.ndarray, keys_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Packed counts of the keys that ``keys_of`` makes of each text's hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for text in utf8(batch.column(0)):
                waiting.append(hashes(text))
                size += len(waiting[-1])
                if size >= _TOGETHER:
                    yield _chunks([keys_of(np.concatenate(waiting))], edges)
                    waiting, size = [], 0
        if waiting:
            yield _chunks([keys_of(np.concatenate(waiting))], edges)

    return texts.mapInArrow(count, _CHUNKS)


def _merged(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    """One shard's keys with their total counts."""
    keys, counts = (np.concatenate(x) for x in zip(*map(_unpack, table["chunk"].to_pylist())))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))
    return table["shard"][0].as_py(), keys[first], np.add.reduceat(counts.astype(np.uint64), first)


class _Sorted:
    """Sorted keys with counts, in mapped files by shard."""

    def __init__(self, folder: str, edges: np.ndarray, present: list[int]):
        self.edges = edges
        self.keys = {s: _mapped(folder, f"keys-{s}", "<u8") for s in present}
        self.counts = {s: _mapped(folder, f"counts-{s}", "<u8") for s in present}
        sizes = [len(self.keys[s]) if s in self.keys else 0 for s in range(len(edges))]
        self.starts = np.cumsum([0, *sizes])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place among all keys (-1 if absent) and count (then 0) of each key."""
        distinct, back = np.unique(keys, return_inverse=True)
        places, counts = np.full(len(distinct), -1), np.zeros(len(distinct), np.int64)
        cuts = [*np.searchsorted(distinct, self.edges), len(distinct)]
        for shard, own in self.keys.items():
            a, b = cuts[shard], cuts[shard + 1]
            if b > a:
                at = np.minimum(np.searchsorted(own, distinct[a:b]), len(own) - 1)
                known = own[at] == distinct[a:b]
                places[a:b][known] = at[known] + self.starts[shard]
                counts[a:b][known] = self.counts[shard][at[known]]
        return places[back], counts[back]


def _save_sorted(folder: str, shard: int, keys: np.ndarray, counts: np.ndarray) -> None:
    _save(folder, f"keys-{shard}", keys.astype("<u8"))
    _save(folder, f"counts-{shard}", counts.astype("<u8"))


def _pair_keys(places: np.ndarray) -> np.ndarray:
    """One key per word and the word before it: both places, then mixed, so
    that the pairs of a frequent word spread over all shards."""
    before = np.roll(places, 1)
    return ((before.astype(np.uint64) << np.uint64(32)) | places.astype(np.uint64)) * np.uint64(_MIX)


@lru_cache(4)
def _sorted(folder: str, shards: int, present: tuple[int, ...]) -> _Sorted:
    """Mapped once per worker process."""
    return _Sorted(folder, _edges(shards, 1 << 64), [*present])


@lru_cache(2)
def _neighbour_files(folder: str, shards: int) -> list[np.ndarray]:
    return [_mapped(folder, str(s), "<u4").reshape(-1, 4) for s in range(shards)]


def _neighbours(folder: str, shards: int, distinct: int, places: np.ndarray) -> np.ndarray:
    """For the word at each place: how many different words follow it once,
    twice, and more often, and how many different words it follows. Zeros for
    the place -1."""
    own, back = np.unique(places, return_inverse=True)
    edges = _edges(shards, distinct)
    cuts = [*np.searchsorted(own, edges.astype(np.int64)), len(own)]
    found = np.zeros((len(own), 4))
    for shard, table in enumerate(_neighbour_files(folder, shards)):
        a, b = cuts[shard], cuts[shard + 1]
        if b > a:
            found[a:b] = table[own[a:b] - int(edges[shard])]
    return found[back]


def _discounts(n: list[int]) -> np.ndarray:
    """What to take off a count of 0, 1, 2, and 3 or more, from the numbers of
    keys that were counted 1, 2, 3 and 4 times. Too few keys for the estimate
    give it a value in its usual range."""
    y = n[0] / (n[0] + 2 * n[1]) if n[0] and n[1] else 0.5
    found = [i - (i + 1) * y * n[i] / n[i - 1] if n[i - 1] else 0.5 * i for i in (1, 2, 3)]
    return np.array([0.0, *(min(max(d, 0.05), 0.95 * i) for i, d in enumerate(found, 1))])


@dataclass(frozen=True)
class LanguageModel:
    """Where the model's files are, and its few global numbers."""

    folder: str
    shards: int
    word_shards: tuple[int, ...]
    pair_shards: tuple[int, ...]
    tokens: int
    distinct: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_rest: float

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the vocabulary and count of each word."""
        return _sorted(f"{self.folder}/words", self.shards, self.word_shards).find(keys)

    def score(self, texts: list[bytes | None]) -> list[tuple[int, int, float, float]]:
        """Tokens, known tokens, log10 probability by add-one counts of single
        words, and log10 probability by this model, of each text."""
        own = [hashes(t) for t in texts]
        starts = np.cumsum([0, *map(len, own[:-1])])
        places, counts = self.places(np.concatenate(own))
        base = np.log10((counts + 1) / (self.tokens + self.distinct + 1))
        neighbours = _neighbours(f"{self.folder}/neighbours", self.shards, self.distinct, places)
        # A single word is as likely as it follows many different words.
        follows = neighbours[:, 3]
        single = (follows - self.word_discounts[np.minimum(follows, 3).astype(int)]) / max(1, self.pairs)
        single += self.word_rest / (self.distinct + 1)
        # Every text ends with an end, so one also stands before each text.
        before = np.roll(np.arange(len(places)), 1)
        both = (counts > 0) & (counts[before] > 0)
        paired = np.zeros(len(places), np.int64)
        paired[both] = _sorted(f"{self.folder}/pairs", self.shards, self.pair_shards).find(_pair_keys(places)[both])[1]
        context = np.maximum(1, counts[before])
        left = neighbours[before, :3] @ self.pair_discounts[1:] / context
        discounted = (paired - self.pair_discounts[np.minimum(paired, 3)]) / context
        probability = np.where(counts[before] > 0, discounted + left * single, single)
        sums = [np.add.reduceat(x, starts).tolist() for x in ((counts > 0).astype(np.int64), base, np.log10(probability))]
        return [*zip(map(len, own), *sums)]


def _seen(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4, and how many there are."""
    return [*np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist(), len(counts)]


def train(texts: DataFrame, folder: str) -> LanguageModel:
    """Counts the ``text`` column into model files under ``folder``, a new
    folder that all executors share. Null texts count as empty; each text adds
    one end. No rows give a model that knows no word."""
    texts = texts.select("text")
    # As many shards as the input has parts: their size stays the same.
    shards = max(1, texts.rdd.getNumPartitions())
    edges = _edges(shards, 1 << 64)

    def save_words(table: pa.Table) -> pa.Table:
        shard, keys, counts = _merged(table)
        _save_sorted(f"{folder}/words", shard, keys, counts)
        return pa.table({"shard": pa.array([shard], pa.int32()), "seen": pa.array([[len(keys), int(counts.sum())]], pa.list_(pa.int64()))})

    words = _count(texts, edges, lambda keys: keys).groupBy("shard").applyInArrow(save_words, "shard int, seen array<long>").collect()
    word_shards = tuple(sorted(r[0] for r in words))
    distinct, tokens = (sum(r[1][i] for r in words) for i in (0, 1))
    if distinct >= 1 << 32:
        raise ValueError(f"{distinct} different words; pairs can be told apart for up to 2**32")
    if not distinct:
        return LanguageModel(folder, 0, (), (), 0, 0, 0, np.zeros(4), np.zeros(4), 1.0)

    def pair_keys(keys: np.ndarray) -> np.ndarray:
        return _pair_keys(_sorted(f"{folder}/words", shards, word_shards).find(keys)[0])

    # Four counters per word; a word's stay in one shard.
    counter_edges = _edges(shards, distinct) * np.uint64(4)

    def save_pairs(table: pa.Table) -> pa.Table:
        shard, keys, counts = _merged(table)
        _save_sorted(f"{folder}/pairs", shard, keys, counts)
        pairs = keys * _UNMIX
        first, second = pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)
        four = np.uint64(4)
        chunks = _chunks([first * four + np.minimum(counts, 3) - np.uint64(1), second * four + np.uint64(3)], counter_edges)
        seen = [[shard, *_seen(counts)]] + [None] * (len(chunks) - 1)
        return pa.Table.from_batches([chunks]).append_column("seen", pa.array(seen, pa.list_(pa.int64())))

    pairs = cut_lineage(
        _count(texts, edges, pair_keys).groupBy("shard").applyInArrow(save_pairs, f"{_CHUNKS}, seen array<long>")
    )
    pair_seen = [r[0] for r in pairs.where("seen is not null").select("seen").collect()]

    def save_neighbours(table: pa.Table) -> pa.Table:
        shard, keys, counts = _merged(table)
        start, end = (int(e) for e in [*counter_edges, np.uint64(4 * distinct)][shard : shard + 2])
        counters = np.zeros(end - start, "<u4")
        counters[(keys - np.uint64(start)).astype(np.int64)] = counts
        _save(f"{folder}/neighbours", str(shard), counters)
        return pa.table({"seen": pa.array([_seen(counters[3::4])], pa.list_(pa.int64()))})

    word_seen = [r[0] for r in pairs.select("shard", "chunk").groupBy("shard").applyInArrow(save_neighbours, "seen array<long>").collect()]
    of_pairs, of_words = ([sum(x) for x in zip(*seen)] for seen in ([s[1:] for s in pair_seen], word_seen))
    word_discounts = _discounts(of_words)
    more = of_words[4] - of_words[0] - of_words[1]
    rest = float(word_discounts[1:] @ [of_words[0], of_words[1], more]) / of_pairs[4]
    return LanguageModel(
        folder, shards, word_shards, tuple(sorted(s[0] for s in pair_seen)), tokens, distinct, of_pairs[4],
        _discounts(of_pairs), word_discounts, rest,
    )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``n_tokens`` (words and the end), ``n_known`` (those seen in
    training), ``base_score`` (log10 probability by add-one counts of single
    words), ``score`` (log10 probability by the model) and ``perplexity`` (per
    token), replacing columns of these names. A null text counts as empty."""

    def scores(texts: pa.Array) -> pa.Array:
        rows = [row for part in portions(utf8(texts)) for row in model.score(part)]
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip([*zip(*rows)] or [[]] * 4, [pa.int64(), pa.int64(), pa.float64(), pa.float64()])],
            names=["n_tokens", "n_known", "base_score", "score"],
        )

    # Declared nondeterministic so that Spark never computes it twice.
    scorer = F.arrow_udf(scores, "n_tokens long, n_known long, base_score double, score double").asNondeterministic()
    scored = docs.withColumn("_scored", scorer("text"))
    return scored.withColumns({
        **{c: F.col(f"_scored.{c}") for c in ("n_tokens", "n_known", "base_score", "score")},
        "perplexity": F.pow(F.lit(10.0), -F.col("_scored.score") / F.col("_scored.n_tokens")),
    }).drop("_scored")
