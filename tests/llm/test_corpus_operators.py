"""The corpus operators against brute force, on small texts made up for the
tests: nulls, empty and long texts, repeated rows, ties, empty tables, and
columns named like an operator's own."""

import collections
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from arrcraft.llm import (
    cap_filters, components, contamination, licenses, mixing, ngram_lm, repeated_passages, shards, text, token_files,
    toxicity, weighted_minhash,
)
from arrcraft.session import scratch_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abdeiklmnorstu", k=r.randint(2, 9))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, None) for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """A null, an empty and a long text, a repeated row, a shared and a null id."""
    long = prose(1, 30_000)
    return table(spark, [
        (1, None, "a"), (2, "", "a"), (3, long, "b"), (4, prose(2, 50), None), (4, prose(2, 50), None),
        (5, "Ünï çödé! " * 30, "b"), (5, "another text of the same id", "b"), (None, "no id", "c"), (7, " \n\t", "c"),
    ])


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, [])


def test_words_agree_between_python_and_spark(spark, odd):
    for r in odd.select("text", text.words(F.col("text")).alias("w"), text.count_spaced_words(F.col("text")).alias("n")).collect():
        assert [w.encode() for w in r["w"]] == text.split_words(r["text"] and r["text"].encode())
        assert r["n"] == len((r["text"] or "").encode().split())


def test_toxic_wording_is_learnt_and_found(spark, odd, empty):
    bad = ["grumblefink", "snotwhistle", "muckbrained"]
    rows, labels = [], []
    for i in range(400):
        own = prose(100 + i, 60).split()
        if i % 4 == 0:
            own[i % 50] = bad[i % 3]
            own[(i * 7) % 50 + 5] = bad[(i // 4) % 3]
        rows.append((i, " ".join(own), "s"))
        labels.append((i, int(i % 4 == 0)))
    docs = table(spark, rows)
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(docs, known.where("doc_id < 300"))
    scored = toxicity.score(docs.where("doc_id >= 300"), model).join(known, "doc_id").collect()
    assert sum((r["score"] >= 0.5) == (r["toxic"] == 1) for r in scored) >= 95
    assert all(0 <= r["score"] < 0.5 for r in toxicity.score(odd.where("text is null or text = ''"), model).collect())
    assert toxicity.remove_toxic(odd, model).columns == odd.columns
    assert toxicity.score(empty, toxicity.train(empty, known)).count() == 0


def test_stray_uses_do_not_rule_toxic_wording_out():
    # Made up: every toxic word also stands in one of the ordinary texts.
    bad = ["grumblefink", "snotwhistle", "muckbrained"]
    toxic = [f"{prose(i, 30)} {bad[i % 3]} {bad[i // 3 % 3]} {prose(500 + i, 30)}".encode() for i in range(120)]
    ordinary = [f"{prose(1000 + i, 60)} {bad[i // 2] if i in (0, 2, 4) else ''}".encode() for i in range(600)]
    model = toxicity.fit(toxic, ordinary)
    windows = toxicity.Windows(model.toxic, model.ordinary)
    assert all(saved >= model.least_saved for saved in windows.savings(" ".join(bad).encode()))


def test_toxicity_odds_do_not_depend_on_the_sample_size(spark):
    rows = [(i, prose(i, 40) + (" grumblefink" if i % 10 == 0 and i % 30 else ""), "a") for i in range(2000)]
    docs, labels = table(spark, rows), spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(2000)], "doc_id long, toxic int")
    clean = [toxicity.score(docs.limit(1).withColumn("text", F.lit(prose(9999, 40))), toxicity.train(docs, labels, n)).first() for n in (2000, 200)]
    odds = [math.log(r["score"] / (1 - r["score"])) for r in clean]
    assert abs(odds[0] - odds[1]) < 1  # the sample of 200 a class alone would add log(9)


def test_toxic_wording_is_not_learnt_from_copies():
    # Made up: forty edited copies of one toxic text share wording that is not toxic by itself.
    copied = prose(77, 60).split()
    copies = [" ".join(copied[:i] + ["grumblefink"] + copied[i + 1 :]).encode() for i in range(40)]
    toxic = copies + [f"{prose(i, 30)} grumblefink {prose(500 + i, 30)}".encode() for i in range(80)]
    model = toxicity.fit(toxic, [prose(1000 + i, 60).encode() for i in range(600)])
    windows = toxicity.Windows(model.toxic, model.ordinary)
    assert windows.savings(b"Grumblefink")[0] >= model.least_saved
    assert sum(s >= model.least_saved for s in windows.savings(" ".join(copied).encode())) <= 1


def test_toxicity_training_takes_a_bounded_part_of_long_texts(spark):
    rows = [(i, prose(i, 400) + " grumblefink" * (i % 2), "a") for i in range(200)]
    docs, labels = table(spark, rows), spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    assert toxicity.train(docs, labels, class_bytes=1 << 18).per_hit > 0
    assert toxicity.train(docs, labels, class_bytes=1 << 10).per_hit == 0  # no text is short enough


def test_license_templates_match_like_brute_force(spark, odd, empty):
    said = "Released under\nthe MIT License. " + prose(3, 20) + " GNU general, public license GNU general public license"
    docs = odd.union(table(spark, [(10, said, "a"), (11, "version 2 0 the apache license under licensed", "a")]))
    for r in licenses.scan(docs).collect():
        words = [w.decode() for w in text.split_words(r["text"] and r["text"].encode())]
        want = set()
        for t in licenses.PHRASES + licenses.STATEMENTS:
            own = set(t.words)
            for i in range(len(words)):
                block = words[i : i + len(t.words)]
                share = len(own & set(block)) / len(own)
                if block == t.words if t.exact else share >= t.threshold:
                    want.add((t.label, i, round(share, 9)))
        # Blocks before the first word, and those too short to match, do not exist.
        assert {(m["label"], m["start"], round(m["share"], 9)) for m in r["matches"]} == want
        assert r["n_words"] == len(words)
    assert licenses.scan(empty).count() == 0


def test_shards_are_even_and_places_have_no_gaps(spark, odd, empty):
    docs = odd.union(table(spark, [(100 + i, prose(i, 5 + i % 40), "a") for i in range(800)]))
    placed = shards.with_positions(shards.assign(docs, scratch_path(spark, "map"), 4)).collect()
    size, places = collections.Counter(), collections.defaultdict(list)
    for r in placed:
        size[r["shard"]] += r["size"]
        places[r["shard"]].append(r["slot"])
    assert len(placed) == docs.count()
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sorted(size.values())[-2] - min(size.values()) < 1000  # the long text alone may fill a shard
    assert shards.assign(empty, scratch_path(spark, "map")).count() == 0


def test_a_new_shard_takes_slots_only_into_itself():
    loads = {s: 1 + s % 7 for s in range(512)}
    before = shards.rebalance({s: s % 4 for s in loads}, loads, 4)
    after = shards.rebalance(before, loads, 5)
    moved = [s for s in loads if before[s] != after[s]]
    to_new = sum(loads[s] for s in moved if after[s] == 4)
    assert sum(loads[s] for s in moved) < 0.25 * sum(loads.values()) and to_new > 0.19 * sum(loads.values())


def test_sources_come_near_their_targets(spark, odd, empty):
    rows = [(i, prose(i, 20), "abcd"[min(3, i % 10)]) for i in range(1500)] + [(9000 + i, prose(i, 20), None) for i in range(20)]
    planned = mixing.schedule(table(spark, rows)).collect()
    taken, target = collections.Counter(), {}
    for r in planned:
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = (r["target"], r["source_size"])
        assert 0 <= r["copies"] <= 2
    assert sum(t for t, _ in target.values()) == pytest.approx(1.5 * sum(s for _, s in target.values()))
    for source, (goal, size) in target.items():
        assert goal <= 2 * size + 1e-6 and abs(taken[source] - goal) <= 20
    weights = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1]))
    open_ended = [goal / weights[s] for s, (goal, size) in target.items() if goal < 2 * size - 1e-6]
    assert max(open_ended) == pytest.approx(min(open_ended))
    assert mixing.mix(table(spark, rows)).count() == sum(r["copies"] for r in planned)
    assert mixing.mix(odd).columns == odd.columns and mixing.mix(empty).count() == 0


def test_benchmark_passages_are_found_counted_and_removed(spark, odd, empty):
    item = prose(50, 30)
    bench = spark.createDataFrame([(1, item), (2, "tiny item"), (2, "tiny item"), (3, None), (None, prose(51, 15))], "item_id long, text string")
    inside = f"{prose(52, 40)} {item.upper()}, {prose(53, 40)} tiny, item"
    docs = odd.union(table(spark, [(20, inside, "a"), (21, " ".join(item.split()[:12]), "a"), (22, prose(51, 15), "a")]))
    for block_words in (1_000_000, 1):  # in one pass, and in one pass per item
        found = {r["doc_id"]: r for r in contamination.mark(docs, bench, block_words=block_words).collect()}
        assert (found[20]["n_hit"], found[20]["items"], found[20]["n_words"]) == (32, ["1", "2"], 112)
        assert found[21]["n_hit"] == 0 and (found[22]["n_hit"], found[22]["items"]) == (15, [])
    left = {r["doc_id"]: r["text"] for r in contamination.remove_spans(docs, bench).collect()}
    assert left[20].split()[:40] == prose(52, 40).split() and "tiny" not in left[20] and left[1] is None
    assert contamination.remove_documents(docs, bench).count() == docs.count() - 2
    assert contamination.mark(empty, bench).count() == 0 and contamination.mark(odd, bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    got = dict(components.components(spark.createDataFrame(edges, "src long, dst long")).collect())
    assert got == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 140), 100), 200: 200, 201: 200}
    assert components.components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_components_of_few_edges_take_few_tasks(spark, monkeypatch):
    written, write = [], components.cut_lineage
    monkeypatch.setattr(components, "cut_lineage", lambda df: written.append(write(df)) or written[-1])
    conf = {"spark.sql.shuffle.partitions": "12", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        found = components.components(spark.range(5).selectExpr("id AS src", "id + 1 AS dst"))
        assert {r["component"] for r in found.collect()} == {0} and found.count() == 6
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    tasks = [df.rdd.getNumPartitions() for df in written[1:]]
    assert tasks and max(tasks) <= spark.sparkContext.defaultParallelism


def test_near_duplicates_share_a_group_and_others_do_not(spark, odd, empty):
    rows = []
    for g in range(30):
        words = prose(700 + g, 200).split()
        for c in range(4):
            own = list(words)
            own[17 * c + 3] = f"changed{c}"
            rows.append((1000 + 10 * g + c, " ".join(own), "a"))
        rows.append((1000 + 10 * g + 4, " ".join(words[:100]) + " " + prose(900 + g, 100), "a"))  # half of it only
    docs = odd.union(table(spark, rows))
    keys = docs.select("doc_id", weighted_minhash.text_key().alias("key"))
    first = {r["doc_id"]: r["first_id"] for r in keys.join(weighted_minhash.groups(docs), "key").collect()}
    for g in range(30):
        assert [first[1000 + 10 * g + c] - 1000 - 10 * g for c in range(5)] == [0, 0, 0, 0, 4]
    kept = weighted_minhash.remove_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = collections.Counter(r["doc_id"] for r in kept.select("doc_id").collect())
    assert ids[4] == 1 and ids[5] == 2 and ids[1] == 1 and ids[None] == 1
    assert weighted_minhash.remove_near_duplicates(empty).count() == 0


def test_copies_edited_in_different_places_are_linked_through_their_original(spark, monkeypatch):
    # Made up: each copy is about 0.85 like the original, and less than 0.8 like any other copy.
    words = prose(800, 400).split()
    rows = [(0, " ".join(words), "a")]
    for c in range(1, 301):
        own, r = list(words), random.Random(c)
        for block in r.sample(range(40), 6):
            own[10 * block + 5] = f"edit{c}x{block}"
        rows.append((c, " ".join(own), "a"))
    docs = table(spark, rows)
    weights = weighted_minhash.idf(docs)
    alike = [weighted_minhash.similarity(rows[0][1].encode(), t.encode(), weights) for _, t, _ in rows[1:]]
    assert min(alike) >= 0.8
    for size in (1000, 50):  # in one block and in several
        monkeypatch.setattr(weighted_minhash, "_BLOCK_TEXTS", size)
        found = weighted_minhash.groups(docs).select("first_id").collect()
        # A copy that shares no band with the original is no candidate.
        assert sum(r["first_id"] == 0 for r in found) >= 299


def test_near_vectors_are_linked_and_unusable_ones_are_not(spark):
    r = np.random.default_rng(3)
    centres = r.normal(size=(60, 32))
    rows = [(10 * i + c, (v + 0.01 * c * r.normal(size=32)).tolist(), i % 3) for i, v in enumerate(centres) for c in range(4)]
    rows += [(5000, rows[0][1], 0), (5001, rows[0][1], 1), (5002, rows[0][1], None), (5003, [0.0] * 32, 0), (5004, None, 0),
             (5005, [math.nan] * 32, 0), (5006, [None] * 32, 0), (5007, [], 0), (5008, [math.inf] + [1.0] * 31, 0)]
    got = cap_filters.groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    usable = [x for x in rows if x[0] < 5002]
    units = np.array([x[1] for x in usable]) / np.linalg.norm([x[1] for x in usable], axis=1)[:, None]
    near = (units @ units.T >= 0.98) & np.equal.outer([x[2] for x in usable], [x[2] for x in usable])
    want = {x[0]: n - 1 for x, n in zip(usable, near.sum(1))} | {i: 0 for i in range(5002, 5009)}
    assert {x["vec_id"]: x["n_links"] for x in got} == want
    assert {x["vec_id"]: x["component_id"] for x in got}[5000] == 0


def test_language_model_beats_word_counts(spark, odd, empty, tmp_path):
    r = random.Random(5)
    follows = {w: r.sample(range(60), 4) for w in range(60)}

    def sentence():
        w, out = r.randrange(60), []
        for _ in range(50):
            out.append(f"w{w}")
            w = r.choice(follows[w])
        return " ".join(out)

    train = table(spark, [(i, sentence(), "a") for i in range(300)])
    model = ngram_lm.train(train, scratch_path(spark, "lm"))
    [s] = ngram_lm.score(table(spark, [(1, sentence(), "a")]), model).collect()
    assert s["n_tokens"] == s["n_known"] == 51 and s["score"] > s["base_score"] + 20
    assert ngram_lm.score(odd, ngram_lm.train(empty, scratch_path(spark, "lm"))).where("isnan(score) or n_known > 0").count() == 0


def _kneser_ney(texts):
    """The same model from plain dictionaries: a function of a text's words."""
    count = collections.Counter(w for t in texts for w in t)
    pairs = collections.Counter(p for t in texts for p in zip(["", *t], t))
    follows = collections.Counter(b for _, b in pairs)

    def discounts(counts):
        n = collections.Counter(counts.values())
        y = n[1] / (n[1] + 2 * n[2])
        return [0] + [min(max(i - (i + 1) * y * n[i + 1] / n[i] if n[i] else 0.5 * i, 0.05), 0.95 * i) for i in (1, 2, 3)]

    off, off_single = discounts(pairs), discounts(follows)
    rest = sum(off_single[min(3, f)] for f in follows.values()) / len(pairs)
    left = collections.Counter()
    for (a, _), c in pairs.items():
        left[a] += off[min(3, c)]

    def probability(a, b):
        single = (follows[b] - off_single[min(3, follows[b])]) / len(pairs) + rest / (len(count) + 1)
        return (pairs[a, b] - off[min(3, pairs[a, b])] + left[a] * single) / count[a] if count[a] else single

    assert sum(probability("", b) for b in [*count, "never seen"]) == pytest.approx(1)
    return lambda words: sum(math.log10(probability(a, b)) for a, b in zip(["", *words], words))


def test_language_model_equals_one_of_plain_dictionaries(spark):
    # An empty string stands for the end of a text.
    texts = [prose(i % 37, 30 + i % 5) + " " + prose(i, 8) for i in range(150)]
    train, other = texts[:120], texts[100:] + ["", "Unseen words only"]
    model = ngram_lm.train(table(spark, [(i, t, "a") for i, t in enumerate(train)]).repartition(3), scratch_path(spark, "lm"))
    expected = _kneser_ney([[*t.lower().split(), ""] for t in train])
    for t, (_, _, _, score) in zip(other, model.score([t.encode() for t in other])):
        assert score == pytest.approx(expected([*t.lower().split(), ""]))


def test_repeated_passages_are_removed_like_brute_force(spark, odd, empty):
    shared = prose(60, 40)
    rows = [(i, f"{prose(300 + i, 9)} {shared[: 250 - 13 * (i % 9)]} {prose(400 + i, 9)}", "a") for i in range(100, 140)]
    rows += [(200, "ab" * 300, "a"), (201, "x" * 500, "a"), (202, "x" * 99, "a"), (203, ("line of text " * 9 + "\n") * 5, "a")]
    docs = odd.union(table(spark, rows))
    got = collections.Counter(tuple(r)[:4] for r in repeated_passages.remove(docs, scratch_path(spark, "r"), digest=True).collect())
    seen, want = set(), collections.Counter()
    for i, t in sorted(((r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()), key=lambda x: (x[0] is None, x[0] or 0)):
        gone = np.zeros(len(t) + 1, bool)
        for j in range(len(t) - 99):
            if t[j : j + 100] in seen:
                gone[j : j + 100] = True
            seen.add(t[j : j + 100])
        want[(i, len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) > 0).sum()))] += 1
    assert got == want
    assert repeated_passages.remove(empty, scratch_path(spark, "r")).count() == 0


def test_passages_are_removed_from_the_right_texts_whatever_task_reads_them(spark):
    shared = prose(61, 60)
    docs = table(spark, [(i, f"{prose(i, 20)} {shared if i % 3 else ''}", "a") for i in range(60)]).repartition(4, "doc_id")
    left = repeated_passages.remove(docs, scratch_path(spark, "r")).coalesce(1).collect()
    assert len(left) == 60 and [r["doc_id"] for r in left if shared in r["text"]] == [1]
    # A passage may begin a few letters early, where the texts before it end alike.
    assert all(r["text"].startswith(prose(r["doc_id"], 20)[:80]) for r in left)


def test_short_texts_are_named_together_with_the_same_runs_as_alone():
    texts = [prose(i % 90, 5 + i % 40) for i in range(400)] + [None, "", "x" * 99, "x" * 100, "ab" * 200]
    places = list(range(len(texts)))
    batch = lambda own: pa.record_batch([own, [texts[i] for i in own], own], ["doc_id", "text", "place"])
    runs = collections.Counter()
    together = list(repeated_passages._joined(batch(places), 100))
    for own in together:
        anchor, content, starts, sizes = repeated_passages._runs(own, 100)
        text = np.searchsorted(own.begins, starts, "right") - 1
        runs.update(zip(own.rows[text].tolist(), (starts - own.begins[text]).tolist(), anchor.tolist(), content.tolist(), sizes.tolist()))
    alone = collections.Counter()
    for own in (x for i in places for x in repeated_passages._joined(batch([i]), 100)):
        anchor, content, starts, sizes = repeated_passages._runs(own, 100)
        alone.update(zip([int(own.rows[0])] * len(starts), starts.tolist(), anchor.tolist(), content.tolist(), sizes.tolist()))
    assert runs == alone and len(together) <= 2
    assert sum(r[4] * n for r, n in runs.items()) == sum(max(0, len(t or "") - 99) for t in texts)


def test_token_files_round_trip(spark, odd, empty):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        source = f.read()
    tokenizer = token_files.Tokenizer.from_str(source)
    docs = odd.union(table(spark, [(30, "Wait... what?! it's 3.5, e.g. A.B. ça. va", "a"), (31, "end <|endoftext|> End.", "a")]))
    for word_wise in (True, False):
        path = scratch_path(spark, "tokens")
        token_files.write(docs, path, scratch_path(spark, "ids"), source, 2, word_wise)
        rows = sorted(token_files.read(spark, path).collect(), key=lambda r: r["start"])
        assert [r["doc_id"] for r in rows] == sorted((r["doc_id"] for r in docs.collect()), key=lambda i: (i is not None, i))
        assert [r["start"] for r in rows] == [sum(x["n_tokens"] for x in rows[:i]) for i in range(len(rows))]
        got = collections.Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows)
        assert got == collections.Counter(
            (r["doc_id"], (*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2)) for r in docs.collect()
        )
    path = scratch_path(spark, "tokens")
    token_files.write(empty, path, scratch_path(spark, "ids"), source, 2)
    assert token_files.read(spark, path).count() == 0


def test_ranks_of_all_lengths_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 5], "<u4")
    assert np.array_equal(token_files.decode_ranks(*token_files.encode_ranks(ranks), len(ranks)), ranks)


def test_pipeline_stages_return_the_columns_they_got(spark, odd, tmp_path):
    docs = odd.union(table(spark, [(50 + i, prose(i, 60), "ab"[i % 2]) for i in range(40)])).withColumn("score", F.lit("own"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 0) for i in range(90)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(3, 60))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    result = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r["doc_id"] for r in result.collect()}
    assert 53 not in ids and len(ids) > 20 and {r["score"] for r in result.select("score").distinct().collect()} == {"own"}
