"""Repaired conversations against the cheapest of all possible repairs. All
messages are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from arrcraft.llm import conversations

MESSAGES = "conv_id long, turn long, role string, text string, place string"
TEXTS = ["Sure.", "What?", "And then", "", " \n", "Fine!", "so"]


def cheapest(rows):
    """Searches all edits by cost, then by letters, and checks the roles by pattern."""
    seen, faults = set(), []
    for role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    queue, known = [(0, "", 0, "", ())], {}
    while True:
        cost, audit, i, roles, kept = heapq.heappop(queue)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in kept), faults
        if not re.fullmatch("s?(ua)*u?", roles) or known.get((i, roles[-2:]), (cost, audit)) < (cost, audit):
            continue
        known[i, roles[-2:]] = cost, audit
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", i, roles + role[0], (*kept, (role, ""))))
        if i < len(rows):
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, roles, kept))
            if faults[i] not in ("blank", "duplicate"):
                role, text = rows[i]
                extra = 5 * (faults[i] == "truncated")
                heapq.heappush(queue, (cost + extra, audit + "K", i + 1, roles + (role[:1] or "-"), (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 1 + extra, audit + "R", i + 1, roles + new[0], (*kept, (new, text))))


@pytest.mark.parametrize("bits", [16, 1])
def test_repairs_are_the_cheapest(spark, monkeypatch, bits):
    """With one bit, a chunk holds two messages, so that guesses have to be mended."""
    monkeypatch.setattr(conversations, "_CHUNK_BITS", bits)
    r, rows = random.Random(5), []
    for conv in range(120):
        for turn in range(r.randint(1, 8)):
            role = r.choice(["user", "assistant", "user", "assistant", "system", "tool"])
            rows.append((conv, turn + (turn > 3), role, f"{r.choice(TEXTS)}{r.choice(['', ' ', ''])}", "x"))
    rows += [(None, None, None, None, None), (None, None, "user", "Hi.", "x"), (None, 4, "user", "Hi.", "x"), (None, 4, "user", "Hi.", "x")]
    edited = conversations.repair(spark.createDataFrame(rows, MESSAGES).repartition(3)).cache()
    found = {x["conv_id"]: x for x in conversations.report(edited).collect()}
    merged = {}
    for x in conversations.repaired(edited).orderBy("place", "step").collect():
        merged.setdefault(x["conv_id"], []).append(f"{x['role']}:{x['text']}")
    assert len(found) == len({x[0] for x in rows})
    for conv, got in found.items():
        own = sorted((x for x in rows if x[0] == conv), key=lambda x: (x[1] is not None, x[1] or 0, x[2] or " ", x[3] or " "))
        cost, audit, text, faults = cheapest([(x[2] or " ", x[3] if x[3] is not None else " ") for x in own])
        assert (got["cost"], got["audit"]) == (cost, audit), own
        assert got["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert "\n".join(merged.get(conv, [])) == text
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        turns = [x[1] for x in own if x[1] is not None]
        assert got["gaps"] == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)


def test_a_guess_differs_by_a_constant_after_a_few_messages():
    r = random.Random(1)
    codes = "".join(r.choices("uaUAdsx", [9, 9, 1, 1, 1, 1, 1], k=200))
    right, guess = conversations.backward(codes, conversations._END), conversations.backward(codes, [0] * 4)
    assert conversations._relative(right[0]) == conversations._relative(guess[0])


def test_one_long_conversation_spans_many_chunks(spark, monkeypatch):
    monkeypatch.setattr(conversations, "_CHUNK_BITS", 6)
    turn = F.col("id")
    rows = spark.range(0, 3000, 1, 6).select(
        F.lit(1).alias("conv_id"), turn.alias("turn"), F.when(turn % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.when(turn == 1500, "").otherwise(F.concat(turn.cast("string"), F.lit("."))).alias("text"))
    [found] = conversations.report(conversations.repair(rows)).collect()
    # One message went missing in the middle, so one more has to go or change.
    assert found["audit"].count("K") == 2998 and found["cost"] == 4 and found["blank"] == 1


def test_no_messages_give_no_report(spark):
    assert conversations.report(conversations.repair(spark.createDataFrame([], MESSAGES))).isEmpty()
