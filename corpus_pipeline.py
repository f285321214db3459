"""From raw documents to a sharded training corpus.

Five stages, each a function of (spark, docs, folder): drop toxic documents,
keep one of each group of near duplicates, drop documents that contain
benchmark passages, mix the sources to their target weights, and place the
result in shards. ``run`` writes every stage's result to the shared checkpoint
folder and gives it to the next one, so lost work resumes from there. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrcraft.llm import contamination, mixing, queries, shards, toxicity, weighted_minhash
from arrcraft.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.remove_toxic(docs, queries.toxicity_model(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return weighted_minhash.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return contamination.remove_documents(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mix(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return shards.assign(docs, scratch_path(spark, "slot-map"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
