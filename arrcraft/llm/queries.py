"""Corpus jobs: each applies one operator, with its production settings, to a
folder of tables and returns one digest row per document or vector.

The folder holds ``documents`` (doc_id, text, source), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding,
label) and ``pages`` (page_id, url, html) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrcraft.llm import (
    cap_filters, contamination, licenses, main_text, mixing, ngram_lm, ranked_search, repeated_passages, shards,
    token_files, toxicity, weighted_minhash,
)
from arrcraft.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed pseudo-random fold of each doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Trained on the labelled documents outside the held-out fold."""
    return toxicity.train(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(_fold(5) != 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, judged by its text alone. A fifth of
    the documents is held out from training, to measure accuracy on."""
    scored = toxicity.score(_table(spark, folder, "documents").select("doc_id", "text"), toxicity_model(spark, folder))
    return scored.select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "windows", "hits",
    )


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and statements per document: how many exact phrases,
    where the first and last start, and the labels of all that was found."""
    scanned = licenses.scan(_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("matches", lambda m: m["exact"])
    labels = lambda found: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(found, lambda m: m["label"]))))
    starts = F.transform("_base", lambda m: m["start"])
    return scanned.withColumn("_base", base).select(
        "doc_id", "n_words", F.size("_base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("_base").alias("base_labels"), labels("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document and its place there; shards are nearly equal
    in bytes."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    assigned = shards.assign(docs, scratch_path(spark, "slot-map"))
    placed = shards.with_positions(assigned.withColumn("text_crc32", F.crc32("text")).drop("text"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, against its source's
    target."""
    planned = mixing.schedule(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return planned.orderBy("virtual_time").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "virtual_time"
    )


def token_files_of(spark: SparkSession, folder: str, path: str, tokenizer_json: str, end_id: int) -> DataFrame:
    """Writes all documents to token files under ``path`` and reads them back."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    token_files.write(docs, path, scratch_path(spark, "token-ids"), tokenizer_json, end_id, word_wise=True)
    return token_files.read(spark, path)


def token_file_digests(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Position, length and checksum of each document's ids, as read back from
    the token files. The tokenizer, by default ``word_bpe_49k.json`` in
    $TOKENIZER_DIR, ignores case and white space; id 2 ends a document."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        rows = token_files_of(spark, folder, scratch_path(spark, "token-files"), f.read(), end_id=2)
    return rows.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What each document shares with the benchmark, and whether that is enough
    to count as contaminated."""
    marked = contamination.mark(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark")
    )
    return marked.select(
        "doc_id", "n_words", F.col("n_hit").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), contamination.contaminated().alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate documents each document belongs to, named
    after its smallest doc_id, which is the one to keep."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = weighted_minhash.groups(docs)
    keyed = docs.select("doc_id", weighted_minhash.text_key().alias("key"))
    return keyed.join(found, "key", "left").select(
        "doc_id", F.coalesce("first_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("copies", F.lit(1)).alias("n_copies"), F.coalesce(F.col("first_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well a language model trained on six sevenths of the documents
    predicts each document, and how well plain word counts do."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(7) == 2, F.lit(False))
    model = ngram_lm.train(docs.where(~held_out), scratch_path(spark, "language-model"))
    return ngram_lm.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity",
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.98 or more within a label; the
    one with the smallest vec_id is kept."""
    found = cap_filters.groups(_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    return found.select("vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of 100 bytes that
    stand earlier in the corpus."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.remove(docs, scratch_path(spark, "repeated-passages"), digest=True)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page, without the page around it."""
    pages = main_text.extract(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def item_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return ranked_search.rank(docs, _table(spark, folder, "benchmark").select("item_id", "text"), k=50)
