"""Repair the structure of conversations with as few edits as possible.

A sound conversation may open with one system message; then user and assistant
take turns, and the assistant has the last word. Broken ones are repaired by the
cheapest edits: keep a message, give it another role, delete it, or insert an
empty one.

The cheapest edits follow from costs computed backwards, message by message. Long
conversations are cut into chunks that are computed side by side. A chunk does not
know the costs behind it and starts from a guess. After a few messages the guess
only shifts all costs by a constant, which changes no decision. Chunks for which it
mattered run again from the costs that the next chunk found, until none is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from arrcraft.session import cut_lineage, scratch_path

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# States: nothing kept yet, then the last message kept is of system, user or
# assistant. The state that a role leads to, and the turn that is due next.
_LEADS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
_DUE = {0: "u", 1: "u", 2: "a", 3: "u"}
_STATES = range(4)
# Cost to complete a conversation that ends in each state.
_END = [0, 2 * INSERT, INSERT, 0]
_CHUNK_BITS = 16
_ROLES = {"u": "user", "a": "assistant"}
_LEGAL = {"su", "ua", "au"}


def _options(code: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a message in a state: edit, cost and next state, in
    the order of the edits' letters. A code is the initial of the message's
    role, in upper case if its text is cut off, or d if it has to go."""
    found = [("D", DELETE, state)]
    if code != "d":
        extra = TRUNCATED if code.isupper() else 0
        if (kept := _LEADS[state].get(code.lower())) is not None:
            found.append(("K", extra, kept))
        found.append((f"R{_DUE[state]}", REROLE + extra, _LEADS[state][_DUE[state]]))
    return found


_OPTIONS = {code: [_options(code, state) for state in _STATES] for code in "suaxSUAXd"}


def _with_inserts(costs: list[int]) -> list[int]:
    """Costs when messages may be inserted first; two are always enough."""
    for _ in range(2):
        costs = [min(costs[s], INSERT + costs[_LEADS[s][_DUE[s]]]) for s in _STATES]
    return costs


def backward(codes: str, end: list[int]) -> list[list[int]]:
    """The cheapest cost from before each message to the end, by state, and
    ``end`` itself. Adding a constant to ``end`` adds it to all costs."""
    costs = [end]
    for code in reversed(codes):
        after = costs[-1]
        costs.append(_with_inserts([min(c + after[t] for _, c, t in _OPTIONS[code][s]) for s in _STATES]))
    return costs[::-1]


def trace(codes: str, end: list[int], state: int, last: bool) -> tuple[list[str], int, int]:
    """The cheapest edits of each message from ``state`` on, the first in the
    alphabet among equal ones; the state they end in; and their cost. Inserts
    stand before the message they precede, or behind the last one."""
    costs, edits, total = backward(codes, end), [], 0
    for i, code in enumerate(codes):
        made = ""
        while True:
            best, turn = costs[i][state], _LEADS[state][_DUE[state]]
            fitting = [o for o in _OPTIONS[code][state] if o[1] + costs[i + 1][o[2]] == best]
            if INSERT + costs[i][turn] != best or fitting and fitting[0][0] == "D":
                break
            made, state, total = f"{made}I{_DUE[state]}", turn, total + INSERT
        edit, cost, state = fitting[0]
        edits.append(made + edit)
        total += cost
    while last and _END[state]:
        edits[-1] += f"I{_DUE[state]}"
        state, total = _LEADS[state][_DUE[state]], total + INSERT
    return edits, state, total


def _relative(costs: list[int]) -> list[int]:
    return [c - min(costs) for c in costs]


@F.arrow_udf(ArrayType(IntegerType()))
def _start_costs(codes: pa.Array, ends: pa.Array) -> pa.Array:
    """Costs before the first message of each chunk, up to a constant."""
    return pa.array([c and _relative(backward(c, e)[0]) for c, e in zip(codes.to_pylist(), ends.to_pylist())], pa.list_(pa.int32()))


@F.arrow_udf(ArrayType(IntegerType()))
def _exits(codes: pa.Array, ends: pa.Array) -> pa.Array:
    """The state behind each chunk for every state before it."""
    return pa.array([[trace(c, e, s, False)[1] for s in _STATES] for c, e in zip(codes.to_pylist(), ends.to_pylist())],
                    pa.list_(pa.int32()))


_EDITS = pa.struct([("edits", pa.list_(pa.string())), ("cost", pa.int64())])


@F.arrow_udf(StructType([StructField("edits", ArrayType(StringType())), StructField("cost", LongType())]))
def _edits(codes: pa.Array, ends: pa.Array, states: pa.Array, last: pa.Array) -> pa.Array:
    traced = [trace(*x) for x in zip(codes.to_pylist(), ends.to_pylist(), states.to_pylist(), last.to_pylist())]
    return pa.array([{"edits": edits, "cost": cost} for edits, _, cost in traced], _EDITS)


def in_order(messages: DataFrame) -> DataFrame:
    """The messages with their ``place`` in the order of conversation and turn.

    Messages without a turn come first; of one turn, they are ordered by role and
    text. A conversation may spread over many tasks: the places of its messages
    still follow each other, with gaps between tasks only."""
    spark = messages.sparkSession
    whole = messages.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    keys = ["conv_id", "turn", "role"]
    path = scratch_path(spark, "conversations")
    whole.repartitionByRange(*keys, F.substring("text", 1, 100)).sortWithinPartitions(*keys, "text").withColumn(
        "place", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def with_faults(ordered: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, the role's ``initial`` and the first ``fault`` of
    each message: blank, duplicate (role and text stood earlier in the
    conversation) or truncated (the text does not end with . ! or ?)."""
    # Only first places are joined, so no task meets all copies of a text.
    first = ordered.groupBy("conv_id", "role", "text").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    spaces = F.lit(" \t\n\x0b\x0c\r")
    closing = F.right(F.rtrim("text", spaces), F.lit(1))
    own = ordered.select("conv_id", "place", F.left("role", F.lit(1)).alias("initial"), closing.alias("closing"))
    return own.join(first, "place", "left").select(
        "conv_id", "place", "initial",
        F.when(F.col("closing") == "", "blank").when(F.col("new").isNull(), "duplicate").when(
            ~F.col("closing").isin(".", "!", "?"), "truncated").alias("fault"))


def _chunks(faults: DataFrame) -> DataFrame:
    """The messages of each conversation in chunks of one letter a message. The
    ``place`` of its first message names a chunk."""
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    rows = F.array_sort(F.collect_list(F.struct("place", code.alias("code"))))
    return faults.groupBy("conv_id", F.shiftright("place", _CHUNK_BITS)).agg(rows.alias("rows")).select(
        "conv_id", F.col("rows")[0]["place"].alias("place"), F.concat_ws("", "rows.code").alias("codes"))


def _with_ends(chunks: DataFrame) -> DataFrame:
    """Every chunk with the costs behind it and the state before it."""
    w = Window.partitionBy("conv_id").orderBy("place")
    ends = lambda costs: F.array(*[F.lit(c) for c in costs]).cast("array<int>")
    # Only places and four costs a chunk pass through the windows.
    last = chunks.select("place", F.lead("place").over(w).isNull().alias("last"))
    done = cut_lineage(chunks.join(last, "place").withColumn(
        "end", F.when(F.col("last"), ends(_END)).otherwise(ends([0] * 4))).withColumn("start", _start_costs("codes", "end")))
    while True:
        found = done.select("place", "end", F.lead("start").over(w).alias("found")).where("found <> end").select("place", "found")
        if found.isEmpty():
            break
        again = done.join(found, "place", "left").withColumn("end", F.coalesce("found", "end"))
        costs = _start_costs(F.when(F.col("found").isNotNull(), F.col("codes")), F.col("end"))
        done = cut_lineage(again.withColumn("start", F.coalesce(costs, "start")).drop("found"))
    # From the empty conversation on, each chunk's exit is the next one's entry.
    ways = done.withColumn("exits", _exits("codes", "end")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "exits"))).alias("way"))
    step = lambda states, c: F.concat(states, F.array(F.element_at(c["exits"], F.element_at(states, -1) + 1)))
    states = F.aggregate("way", F.array(F.lit(0)), step)
    entries = F.arrays_zip("way.place", F.slice(states, 1, F.size("way"))).cast("array<struct<place:bigint,state:int>>")
    return done.join(ways.select(F.inline(entries)), "place")


def repair(messages: DataFrame) -> DataFrame:
    """Each message of ``messages`` (``conv_id``, ``turn``, ``role``, ``text``)
    with its ``place``, ``initial``, ``fault`` and ``edit``; ``repaired`` carries
    the edits out.

    An edit is K (keep), D (delete) or R with the new role's initial; I with an
    initial, an inserted empty message, may stand before it and behind the last
    one. ``cost`` is that of the whole chunk, on its first message. A null role or
    text counts as one space; repeated rows are duplicates; other columns are
    left out. A table without rows gives none."""
    ordered = in_order(messages)
    faults = cut_lineage(with_faults(ordered))
    traced = _with_ends(_chunks(faults)).withColumn("way", _edits("codes", "end", "state", "last"))
    edits = traced.select("place", "way.cost", F.posexplode("way.edits").alias("i", "edit")).select(
        (F.col("place") + F.col("i")).alias("place"), "edit", F.when(F.col("i") == 0, F.col("cost")).otherwise(0).alias("cost"))
    return ordered.join(faults.drop("conv_id"), "place").join(edits, "place")


def repaired(edited: DataFrame) -> DataFrame:
    """The messages after their edits, in the order of ``place`` and ``step``."""
    steps = edited.select("*", F.posexplode(F.regexp_extract_all("edit", F.lit("([IR][ua]|[KD])"), 1)).alias("step", "do"))
    role = F.when(F.col("do") == "K", F.col("role")).when(F.right("do", F.lit(1)) == "u", "user").otherwise("assistant")
    return steps.where("do <> 'D'").select(
        "conv_id", "place", "step", role.alias("role"), F.when(F.col("do").startswith("I"), "").otherwise(F.col("text")).alias("text"))


class _Summary:
    """What is known of a conversation after its messages so far."""

    def __init__(self, conv_id: object):
        self.row = {"conv_id": conv_id, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0}
        self.audit: list[str] = []
        self.hash = hashlib.sha256()
        self.first_turn = self.turn = self.initial = None
        self.kept = 0

    def add(self, m: dict) -> None:
        if m["turn"] is not None:
            if self.first_turn is None:
                self.first_turn = m["turn"]
            elif m["turn"] != self.turn:
                self.row["gaps"] += m["turn"] - self.turn - 1
            self.turn = m["turn"]
        if m["fault"]:
            self.row[m["fault"]] += 1
        if self.initial is not None and self.initial + m["initial"] not in _LEGAL:
            self.row["illegal"] += 1
        self.initial = m["initial"]
        self.row["cost"] += m["cost"]
        edits = m["edit"]
        for at, letter in enumerate(edits):
            if letter in "DIKR":
                self.audit.append(letter)
            if letter in "IKR":
                role = m["role"] if letter == "K" else _ROLES[edits[at + 1]]
                text = "" if letter == "I" else m["text"]
                self.hash.update(f"{chr(10) if self.kept else ''}{role}:{text}".encode())
                self.kept += 1

    def finished(self) -> dict:
        return {**self.row, "audit": "".join(self.audit), "repaired_sha256": self.hash.hexdigest()}


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def report(edited: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair``: missing turns (``gaps``),
    messages by first fault, neighbours whose roles must not follow each other
    (``illegal``), the ``cost`` of all edits, their letters (``audit``) and the
    SHA-256 of the repaired messages, as lines of role:text.

    Such a hash runs over a conversation from its start, so one task reads each
    conversation in order; it holds one batch of messages at a time."""
    id_type = edited.schema["conv_id"].dataType

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, names = None, ["conv_id", *_COUNTS, "audit", "repaired_sha256"]
        for batch in batches:
            done = []
            for m in batch.to_pylist():
                if now is None or now.row["conv_id"] != m["conv_id"]:
                    done += [now.finished()] if now else []
                    now = _Summary(m["conv_id"])
                now.add(m)
            ids = batch.schema.field("conv_id").type
            types = [ids, *[pa.int64()] * len(_COUNTS), pa.string(), pa.string()]
            yield pa.RecordBatch.from_pylist(done, pa.schema([*zip(names, types)]))
        if now:
            yield pa.RecordBatch.from_pylist([now.finished()], pa.schema([*zip(names, types)]))

    rows = edited.select("conv_id", "place", "turn", "role", "text", "initial", "fault", "edit", "cost")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        summaries, f"conv_id {id_type.simpleString()}, {' long, '.join(_COUNTS)} long, audit string, repaired_sha256 string")
