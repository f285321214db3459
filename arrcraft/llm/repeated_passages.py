"""Remove passages that already stand elsewhere in the corpus.

A byte goes if it is part of a string of 100 bytes that also starts earlier.
Strings are named by fingerprints: sums over their bytes, each eight mixed into one
number and weighted by place. The name of any string is a difference of two running
sums, so all names of a text take a few passes over it, whatever the length.
Spark brings equal names together, which tells which strings are repeated.

Not every position has to be compared. Each string of 100 bytes is represented by
the 32 bytes in it with the smallest name, its anchor; the last if there are
several. Neighbouring strings mostly share an anchor, and equal strings have it
in the same place. So positions leave in three rounds: anchors that occur once,
with all strings around them; then runs of strings with a common anchor, which
are repeats as a whole if an equal run stands earlier; and only where runs with
the same anchor differ are their strings compared one by one.

Texts are large, so they are not shuffled. They are written once, each with the
number of its part and row, and scanned once per round. What was found out about
a part's rows is looked up by these stored numbers, so it does not matter which
task reads a row, or how the files are split. Tasks settle repeats among their own rows
and send on one entry per name, packed by columns, so a passage that fills the
corpus is never more than a few entries per task.

Texts are named many at a time, joined into one string: most are short, and numpy's
cost per call would exceed that of the bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrcraft.llm.shared_files import located
from arrcraft.llm.text import utf8

_ANCHOR = 32
_MIX, _TURN = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)
_BASE = 0xD1342543DE82EF95
_LOW = np.uint64(0xFFFFFFFF)
# Names that a task settles and sends at once. Each time it sends a chunk to every shard.
_TOGETHER = 1_000_000
# Bytes of text that are named at once: their names fit a processor's cache.
_JOINED = 1 << 16
# Bytes of text per shard.
_SHARD_BYTES = 16 << 20
# A row's place: its part's number, then this many bits for its own.
_ROW_BITS = 33
_NO_ID = np.iinfo(np.int64).max
_SENT = "shard int, part int, turn int, chunk binary"
_FOUND = "part int, kind string, chunk binary"
Columns = dict[str, np.ndarray]


class _Joined(NamedTuple):
    """Texts of one part, one after another: where each begins in ``text``, its
    length, its row in the part and its doc_id."""

    part: int
    text: bytes
    begins: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    docs: np.ndarray


def _joined(batch: pa.RecordBatch, least: int = 0) -> Iterator[_Joined]:
    """The texts of ``least`` bytes and more in turn, joined to about ``_JOINED``
    bytes. A null counts as empty."""
    texts = [t or b"" for t in utf8(batch.column(1))]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    chosen = np.flatnonzero(lengths >= least)
    if not len(chosen):
        return
    docs = batch.column(0).fill_null(_NO_ID).to_numpy()[chosen]
    places, lengths = batch.column(2).to_numpy()[chosen], lengths[chosen]
    parts, ends = places >> _ROW_BITS, np.cumsum(lengths)
    cuts = np.flatnonzero((np.diff(parts) != 0) | (np.diff((ends - lengths) // _JOINED) != 0)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(chosen)]):
        own = lengths[a:b]
        yield _Joined(
            int(parts[a]), b"".join([texts[i] for i in chosen[a:b]]), np.cumsum(own) - own, own,
            places[a:b] & (1 << _ROW_BITS) - 1, docs[a:b],
        )


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _MIX
    x ^= x >> _TURN
    return x


@lru_cache(maxsize=1)
def _weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and those of its inverse."""
    powers = [np.full(n, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64))]
    for own in powers:
        own[0] = 1
        np.multiply.accumulate(own, out=own)
    return powers[0], powers[1]


class _Names:
    """Names of the strings of a text. Equal strings of 8 bytes and more have equal
    names; others of the same length differ but for a chance of about 2**-64."""

    def __init__(self, text: bytes):
        n = len(text) - 7
        weights, self.inverse = _weights(-(-n // _JOINED) * _JOINED)
        # The eight bytes at each position are one number.
        eights = _mixed(np.ndarray(n, "<u8", text, strides=(1,)))
        eights *= weights[:n]
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(eights, out=self.sums[1:])

    def all(self, length: int) -> np.ndarray:
        """At each position, the name of the string of ``length`` bytes."""
        name = self.sums[length - 7 :] - self.sums[: 7 - length]
        name *= self.inverse[: len(name)]
        return name

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self.sums[starts + lengths - 7] - self.sums[starts]) * self.inverse[starts]


def _runs(texts: _Joined, length: int) -> tuple[np.ndarray, ...]:
    """Anchor name, content name, start and size of each run of strings. No
    string reaches into the next text."""
    named = _Names(texts.text)
    short = named.all(_ANCHOR)
    # Ordered by half of the name, then from the last position to the first.
    least, n, window = short & ~_LOW, 1, length - _ANCHOR + 1
    least |= _LOW - np.arange(len(short), dtype=np.uint64)
    while n < window:
        step = min(n, window - n)
        least = np.minimum(least[:-step], least[step:])
        n += step
    new = np.ones(len(least) + 1, bool)
    np.not_equal(least[1:], least[:-1], out=new[1:-1])
    # Between a text's last string and the next text's first, strings belong to neither.
    strings = texts.lengths - length + 1
    new[texts.begins] = new[texts.begins + strings] = True
    edges = np.flatnonzero(new)
    starts, sizes = edges[:-1], np.diff(edges)
    text = np.searchsorted(texts.begins, starts, "right") - 1
    inside = starts < (texts.begins + strings)[text]
    starts, sizes = starts[inside], sizes[inside]
    anchor = (_LOW - (least[starts] & _LOW)).astype(np.int64)
    # Equal runs have equal bytes, as many strings, and the anchor in the same place.
    place = (sizes << 32) + anchor - starts
    content = _mixed(named.at(starts, sizes + length - 1) + _mixed(place.astype(np.uint64)))
    return short[anchor], content, starts, sizes


def _packed(columns: Columns) -> bytes:
    table, out = pa.table(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _unpacked(chunks: list[bytes]) -> Columns:
    table = pa.concat_tables([pa.ipc.open_stream(c).read_all() for c in chunks])
    return {name: table[name].to_numpy() for name in table.column_names}


def _found(folders: list[str], part: int, kind: str) -> Columns | None:
    """What earlier rounds found out about a part's rows."""
    chunks = []
    for folder in folders:
        files, path = located(f"{folder}/part={part}")
        if files.get_file_info(path).type.name == "Directory":
            rows = ds.dataset(path, format="parquet", filesystem=files).to_table(["kind", "chunk"])
            chunks += [c for k, c in zip(*(x.to_pylist() for x in rows.columns)) if k == kind]
    return _unpacked(chunks) if chunks else None


class _ByRow:
    """Positions by the number of their row."""

    def __init__(self, found: Columns | None):
        self.found = found and {n: v[np.argsort(found["row"], kind="stable")] for n, v in found.items()}

    def within(self, texts: _Joined) -> tuple[np.ndarray, np.ndarray]:
        """Starts in the joined texts, and sizes."""
        if not self.found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        first, end = (np.searchsorted(self.found["row"], texts.rows, side) for side in ("left", "right"))
        own = _ranges(first, end - first)
        starts = self.found["start"][own] + np.repeat(texts.begins, end - first)
        return starts, self.found["size"][own].astype(np.int64)


def _sorted(columns: Columns) -> tuple[Columns, np.ndarray]:
    """By name and doc_id, else in the order given; and where names begin."""
    name = columns["name"]
    order = np.argsort(name)
    again = np.r_[False, name[order[1:]] == name[order[:-1]], False]
    # Most names occur once; only the others have an order among themselves.
    several = np.flatnonzero(again[1:] | again[:-1])
    own = order[several]
    order[several] = own[np.lexsort([own, *[columns[n][own] for n in ("doc", "name") if n in columns]])]
    columns = {n: v[order] for n, v in columns.items()}
    return columns, np.flatnonzero(np.r_[True, columns["name"][1:] != columns["name"][:-1]])


def _picked(columns: Columns, chosen: np.ndarray, names: str = "row start size") -> Columns:
    return {n: columns[n][chosen] for n in names.split()}


def _send(waiting: list[Columns], part: int, turn: int, shards: int) -> pa.RecordBatch:
    """One entry per name, its earliest, to the name's shard. The others are
    repeats already; they go past the shards under a negative number."""
    columns, first = _sorted({n: np.concatenate([w[n] for w in waiting]) for n in waiting[0]})
    later = np.ones(len(columns["name"]), bool)
    later[first] = False
    rows = [(-1 - part, part, turn, _packed(_picked(columns, later)))] if "doc" in columns and later.any() else []
    columns = {n: v[first] for n, v in columns.items()} | {"seen": np.diff(first, append=len(later)).astype(np.int32)}
    shard = (columns["name"] >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    cuts = np.searchsorted(shard, np.arange(shards + 1, dtype=np.uint64))
    rows += [(s, part, turn, _packed({n: v[a:b] for n, v in columns.items()})) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["shard", "part", "turn", "chunk"])


def _judge(table: pa.Table) -> pa.Table:
    """Of one shard's names, for the parts they came from: ``repeat``, entries
    with an earlier one elsewhere, and ``differ``, earliest entries of fewer runs
    than share their anchor; or, of names without positions, the ``known`` ones,
    which were seen repeatedly."""
    rows = sorted(table.select(["part", "turn", "shard", "chunk"]).to_pylist(), key=lambda r: (r["part"], r["turn"]))
    if rows[0]["shard"] < 0:
        out = [(r["part"], "repeat", r["chunk"]) for r in rows]
    else:
        chunks = [_unpacked([r["chunk"]]) for r in rows]
        columns = {n: np.concatenate([c[n] for c in chunks]) for n in chunks[0]}
        columns["part"] = np.repeat([r["part"] for r in rows], [len(c["name"]) for c in chunks])
        columns, first = _sorted(columns)
        counts = np.diff(first, append=len(columns["name"]))
        columns["total"] = np.repeat(np.add.reduceat(columns["seen"].astype(np.int64), first), counts)
        if "doc" in columns:
            earliest = np.zeros(len(columns["name"]), bool)
            earliest[first] = True
            verdicts = {"repeat": ~earliest, "differ": earliest & (columns["total"] < columns["sharing"])}
        else:
            verdicts = {"known": columns["total"] > 1}
        out = []
        for kind, chosen in verdicts.items():
            own = _picked(columns, chosen, "part name total" if kind == "known" else "part row start size")
            order = np.argsort(own["part"], kind="stable")
            parts = own.pop("part")[order]
            cuts = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]]) if len(parts) else []
            for start, end in zip(cuts, [*cuts[1:], len(parts)]):
                out.append((int(parts[start]), kind, _packed({n: v[order[start:end]] for n, v in own.items()})))
    kinds = [pa.int32(), pa.string(), pa.binary()]
    return pa.table([pa.array(c, k) for c, k in zip([*zip(*out)] or [[]] * 3, kinds)], names=["part", "kind", "chunk"])


def _round(texts: DataFrame, folder: str, prepare: Callable, shards: int, length: int) -> None:
    """``prepare(part)`` gives a function of joined texts that returns their
    names, alone or with their start, size and ``sharing``, the number of runs
    that share the anchor. Findings are written to ``folder`` by part."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, turn, waiting, size = -1, 0, [], 0
        for batch in batches:
            for own in _joined(batch, length):
                if waiting and (size >= _TOGETHER or own.part != part):
                    yield _send(waiting, part, turn, shards)
                    waiting, size = [], 0
                if own.part != part:
                    part = own.part
                    names_of = prepare(part)
                name, *where = names_of(own)
                if n := len(name):
                    turn = turn if waiting else int(own.rows[0])
                    waiting.append({"name": name})
                    if where:
                        at, sizes, sharing = where
                        text = np.searchsorted(own.begins, at, "right") - 1
                        waiting[-1] |= {"doc": own.docs[text], "row": own.rows[text].astype(np.int32)}
                        waiting[-1] |= {"start": (at - own.begins[text]).astype(np.int32), "size": sizes.astype(np.int32), "sharing": sharing}
                    size += n
        if waiting:
            yield _send(waiting, part, turn, shards)

    judged = texts.mapInArrow(scan, _SENT).groupBy("shard").applyInArrow(_judge, _FOUND)
    judged.repartition("part").write.partitionBy("part").parquet(folder)


_NOTHING = (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 3


def stored(docs: DataFrame, scratch: str) -> DataFrame:
    """``doc_id``, ``text`` and ``place`` of every row, as written to ``scratch``,
    a new shared folder: the same rows have the same places in every scan."""
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("place"))
    texts.write.parquet(f"{scratch}/texts", compression="zstd")
    return docs.sparkSession.read.schema(texts.schema).parquet(f"{scratch}/texts")


def mark(texts: DataFrame, scratch: str, length: int = 100) -> list[str]:
    """Finds all positions of ``stored`` texts where a string of ``length`` bytes starts
    that also starts earlier: in a smaller doc_id, null last; in an earlier row
    of the same id; or earlier in the same text. Returns the folders in
    ``scratch`` that hold the findings by part."""
    # A shard's entries are judged in memory; they take more than its share of the text does.
    shards = 64 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _SHARD_BYTES
    anchors, runs, strings = (f"{scratch}/{name}" for name in ("anchors", "runs", "strings"))

    def by_anchor(part: int):
        return lambda own: _runs(own, length)[:1]

    def by_run(part: int):
        known = _found([anchors], part, "known") or {"name": np.zeros(0, np.uint64), "total": np.zeros(0, np.int64)}
        order = np.argsort(known["name"])
        met, total = known["name"][order], known["total"][order]

        def names_of(own: _Joined):
            if not len(met):
                return _NOTHING
            anchor, content, starts, sizes = _runs(own, length)
            at = np.minimum(np.searchsorted(met, anchor), len(met) - 1)
            again = met[at] == anchor
            return content[again], starts[again], sizes[again], total[at[again]]

        return names_of

    def by_string(part: int):
        differing = _ByRow(_found([runs], part, "differ"))

        def names_of(own: _Joined):
            starts, sizes = differing.within(own)
            if not len(starts):
                return _NOTHING
            at = np.sort(_ranges(starts, sizes))
            return _Names(own.text).at(at, length), at, np.ones(len(at), np.int64), np.zeros(len(at), np.int64)

        return names_of

    for folder, prepare in ((anchors, by_anchor), (runs, by_run), (strings, by_string)):
        _round(texts, folder, prepare, shards, length)
    return [runs, strings]


def _kept(texts: _Joined, repeats: _ByRow, length: int) -> Iterator[tuple[bytes, int, int]]:
    """What is left of each text, how many bytes are gone, and in how many runs."""
    starts, sizes = repeats.within(texts)
    n = len(texts.text) + 1
    edges = np.bincount(starts, minlength=n) - np.bincount(starts + sizes + length - 1, minlength=n)
    stays = np.cumsum(edges[:-1]) == 0
    gone = np.r_[0, np.cumsum(~stays)]
    ends = texts.begins + texts.lengths
    for start, end, lost in zip(texts.begins.tolist(), ends.tolist(), (gone[ends] - gone[texts.begins]).tolist()):
        left, spans = texts.text[start:end], 0
        if lost:
            own = stays[start:end]
            left = np.frombuffer(left, np.uint8)[own].tobytes()
            spans = int(np.count_nonzero(own[:-1] & ~own[1:])) + int(not own[0])
        yield left, lost, spans


def remove(docs: DataFrame, scratch: str, length: int = 100, digest: bool = False) -> DataFrame:
    """``doc_id`` and ``text`` of every row, without its repeated passages; a
    character that is cut in two by this is left out. With ``digest``, instead
    of the text: ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept_sha256`` (of the other bytes, joined).

    Everything is judged on the texts as given, not on what is left of them.
    Null texts count as empty; texts shorter than ``length`` bytes stay whole."""
    texts = stored(docs, scratch)
    folders = mark(texts, scratch, length)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = -1
        for batch in batches:
            out = []
            for own in _joined(batch):
                if own.part != part:
                    part = own.part
                    repeats = _ByRow(_found(folders, part, "repeat"))
                for left, lost, spans in _kept(own, repeats, length):
                    if digest:
                        out.append((len(left) + lost, lost, spans, hashlib.sha256(left).hexdigest()))
                    else:
                        out.append((left.decode(errors="ignore"),))
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*out))], ["doc_id", *columns])

    columns = ["n_bytes", "n_removed", "n_spans", "kept_sha256"] if digest else ["text"]
    kinds = ["long", "long", "long", "string"] if digest else ["string"]
    return texts.mapInArrow(clean, ", ".join(["doc_id long", *map(" ".join, zip(columns, kinds))]))
