"""The ranking against one that scores every document for every item. All texts
are made up for the tests."""

import math
import random
import re

import pytest

from arrcraft.llm import ranked_search

DOCS = "doc_id long, text string, query string, m long"
ITEMS = "item_id long, text string, rank int"


def table(spark, rows, columns=DOCS):
    return spark.createDataFrame([(i, t, None, None)[: len(columns.split(","))] for i, t in rows], columns)


def brute_force(docs, items, k):
    cut = lambda t: [re.sub("[A-Z]", lambda x: x[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    own = [(i, cut(t)) for i, t in docs]
    total, holding = sum(len(t) for _, t in own), sum(bool(t) for _, t in own)
    terms = {}
    for item_id, t in items:
        terms.setdefault(item_id, set()).update(cut(t))
    out = set()
    for item_id, wanted in terms.items():
        weight = {}
        for term in wanted:
            df = sum(term in t for _, t in own)
            weight[term] = math.floor(1000 * math.log((2 * holding + 2) / (2 * df + 1)))
        scores = []
        for doc_id, t in own:
            m = 50 + (50 * len(t) * holding) // total
            score = sum(weight[w] * ((10**9 * t.count(w)) // (1000 * t.count(w) + 20 * m)) for w in wanted if w in t)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out |= {(item_id, r + 1, doc_id, -s) for r, (s, doc_id) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("block_terms, cells", [(1_000_000, 1 << 21), (7, 64)])
def test_ranking_equals_brute_force(spark, monkeypatch, block_terms, cells):
    monkeypatch.setattr(ranked_search, "_CELLS", cells)
    r = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["Ünï", "É"]
    text = lambda n: " ".join(r.choices(vocabulary, range(1, 43), k=n))
    docs = [(i, text(r.randint(1, 60))) for i in range(300)]
    docs += [(1000 + i, docs[7][1].upper() + " zzz") for i in range(20)]  # a class of equal bags
    docs += [(900, None), (901, ""), (902, "!?"), (None, "w1 w2"), (5, docs[5][1]), (2000, "w3 " * 20_000)]
    r.shuffle(docs)
    items = [(1, "w1, w2; W2!"), (2, text(15)), (2, "w40"), (3, "nowhere"), (4, None), (None, "w5 w6"), (5, "É"), (6, text(30))]
    found = ranked_search.rank(table(spark, docs), table(spark, items, ITEMS), 12, block_terms).collect()
    assert {tuple(x) for x in found} == brute_force(docs, items, 12)
    assert len(found) == len({(x[0], x[1]) for x in found})


def test_tables_without_rows_give_no_ranking(spark):
    some = [(1, "a b")]
    for docs, items in [([], some), (some, []), ([], []), ([(1, "")], some)]:
        result = ranked_search.rank(table(spark, docs), table(spark, items, ITEMS))
        assert result.collect() == [] and result.columns == ["item_id", "rank", "doc_id", "score"]


def test_large_classes_are_cut_before_they_are_shuffled(spark):
    docs = table(spark, [(i, "same words") for i in range(500)] + [(i, "others") for i in range(500, 900)])
    [first, *_] = found = ranked_search.rank(docs, table(spark, [(1, "words")], ITEMS), 3).orderBy("rank").collect()
    assert [r["doc_id"] for r in found] == [0, 1, 2] and first["score"] > 0
