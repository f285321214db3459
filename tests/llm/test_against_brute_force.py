"""Near duplicates and benchmark passages against plain comparisons of
everything with everything. All texts are made up for the tests."""

import itertools
import random
import re
import time

import numpy as np
import pytest

from arrcraft.llm import contamination, ngram_lm, weighted_minhash
from tests.llm.test_corpus_operators import prose, table


def test_near_duplicate_recall(spark):
    """Edits of every size: nine in ten pairs that are similar enough share a group."""
    rows = []
    for g in range(60):
        words = prose(g, 150).split()
        for c in range(6):
            r, own = random.Random(100 * g + c), list(words)
            for i in r.sample(range(150), r.randint(0, 3)):
                own[i] = f"edit{c}"
            rows.append((10 * g + c, " ".join(own), "a"))
    docs = table(spark, rows)
    weights = weighted_minhash.idf(docs)
    keys = docs.select("doc_id", weighted_minhash.text_key().alias("key"))
    group = {r["doc_id"]: r["first_id"] for r in keys.join(weighted_minhash.groups(docs), "key").collect()}
    pairs = [(a, b) for a, b in itertools.combinations(rows, 2)
             if weighted_minhash.similarity(a[1].encode(), b[1].encode(), weights) >= 0.8]
    assert len(pairs) > 300
    assert sum(group[a[0]] == group[b[0]] for a, b in pairs) >= 0.9 * len(pairs)
    # Only texts of one origin are alike.
    assert all(first // 10 == doc // 10 for doc, first in group.items())


@pytest.mark.parametrize("block_words", [1_000_000, 20])
def test_benchmark_hits_equal_brute_force(spark, block_words):
    r, window = random.Random(2), 4
    text = lambda n: " ".join(r.choices("ab", k=n))
    docs = [(i, text(r.randint(0, 40))) for i in range(80)] + [(90, None), (91, "A, a! B-b a")]
    items = [(i, text(r.randint(0, 9))) for i in range(12)] + [(3, text(8)), (20, "a x"), (21, None)]
    cut = lambda t: re.findall("[a-z0-9]+", (t or "").lower())
    found = contamination.mark(
        table(spark, [(i, t, "s") for i, t in docs]), spark.createDataFrame(items, "item_id long, text string"), window, block_words)
    for row in found.select("doc_id", "n_words", "n_hit", "items").collect():
        words, hit, owners = cut(dict(docs)[row["doc_id"]]), set(), set()
        for item_id, t in items:
            own = cut(t)
            n = min(window, len(own))
            for a in range(len(own) - n + 1 if own else 0):
                for b in range(len(words) - n + 1):
                    if own[a : a + n] == words[b : b + n]:
                        hit |= {*range(b, b + n)}
                        owners.add(str(item_id))
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(owners))


def test_a_large_benchmark_is_indexed_in_time():
    items = [(i, [b"%d" % random.randrange(50_000) for _ in range(1000)]) for i in range(300)]
    start = time.monotonic()
    contamination.WindowIndex(items, 13)
    assert time.monotonic() - start < 30


def test_counts_beyond_four_billion_are_kept(tmp_path):
    keys, counts = np.array([3, 9], np.uint64), np.array([5, 7 << 33], np.uint64)
    ngram_lm._save_sorted(f"file:{tmp_path}", 0, keys, counts)
    found = ngram_lm._Sorted(f"file:{tmp_path}", np.zeros(1, np.uint64), [0]).find(np.array([9, 3, 4], np.uint64))
    assert found[1].tolist() == [7 << 33, 5, 0]
