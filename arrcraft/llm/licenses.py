"""Find license statements by an exact set-similarity join of text and templates.

A text block is any run of as many consecutive words as the template has. It
matches when it holds at least the template's threshold of the template's
distinct words. Comparing every block with every template is avoided by
prefix filtering. Each template's words are ordered from rare to frequent over
the whole corpus. A block that lacks the first few of them can no longer reach
the threshold, so only blocks around these rare words are compared.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrcraft.llm.text import words


@dataclass(frozen=True)
class Template:
    """A license text, its label, and the share of its distinct words a block
    needs. An ``exact`` template's words must also stand in their order."""

    label: str
    text: str
    threshold: float = 0.8
    exact: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()


PHRASES = (
    Template("gpl", "gnu general public license", 1.0, exact=True),
    Template("apache", "apache license", 1.0, exact=True),
    Template("cc-by", "cc by", 1.0, exact=True),
    Template("mit", "mit license", 1.0, exact=True),
)
STATEMENTS = (
    Template("apache-2.0-notice", "licensed under the apache license version 2 0"),
    Template("bsd-terms", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by-nc-notice", "licensed under cc by nc 4 0"),
    Template("gpl-3.0-notice", "this work is licensed under the gnu general public license version 3"),
    Template("mit-notice", "released under the mit license"),
    Template("mit-terms", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
)


def word_counts(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How often each word of ``vocabulary`` stands in all texts."""
    found = F.filter(words(F.col("text")), lambda w: w.isin(vocabulary))
    counts = docs.select(F.explode(found).alias("word")).groupBy("word").count()
    return dict.fromkeys(vocabulary, 0) | {r[0]: r[1] for r in counts.collect()}


def _blocks(tokens: Column, template: Template, frequency: dict[str, int], places: Column) -> Column:
    """Matching blocks of one template as (label, start, share, exact)."""
    length = len(template.words)
    ordered = sorted(set(template.words), key=lambda w: (frequency[w], w))
    needed = math.ceil(template.threshold * len(ordered))
    probes = ordered[: len(ordered) - needed + 1]
    wanted = F.array(*[F.lit(w) for w in ordered])
    if template.exact:
        # The only block that can hold the phrase starts where its rarest word puts it.
        offsets = [i for i, w in enumerate(template.words) if w == probes[0]][:1]
    else:
        offsets = range(length)
    starts = F.filter(
        F.array_distinct(F.flatten(F.transform(
            F.filter(places, lambda p: p["word"].isin(probes)),
            lambda p: F.array(*[p["at"] - o for o in offsets]),
        ))),
        # Length filter: a block at the edge of the text has too few words left.
        lambda s: (s >= 0) & (s + needed <= F.size(tokens)),
    )
    blocks = F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice(tokens, s + 1, length).alias("block")))
    if template.exact:
        phrase = F.array(*[F.lit(w) for w in template.words])
        blocks = F.filter(blocks, lambda b: b["block"] == phrase)
    scored = F.transform(blocks, lambda b: F.struct(
        F.lit(template.label).alias("label"), b["start"].cast("long").alias("start"),
        (F.size(F.array_intersect(b["block"], wanted)) / len(ordered)).alias("share"),
        F.lit(template.exact).alias("exact"),
    ))
    return F.filter(scored, lambda b: b["share"] >= needed / len(ordered))


def scan(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + STATEMENTS) -> DataFrame:
    """Adds ``n_words`` and ``matches``: every matching block of every template
    as (label, start in words from 0, share of the template's words, exact).

    Columns of these names are replaced. A null or empty text has no words and
    no matches. Everything is computed within the row, so texts never move."""
    vocabulary = sorted({w for t in templates for w in t.words})
    frequency = word_counts(docs, vocabulary)
    tokenized = docs.withColumn("_words", words(F.col("text")))
    tokens = F.col("_words")
    rare = sorted({
        w for t in templates for own in [sorted(set(t.words), key=lambda w: (frequency[w], w))]
        for w in own[: len(own) - math.ceil(t.threshold * len(own)) + 1]
    })
    places = F.array_compact(F.transform(
        tokens, lambda w, i: F.when(w.isin(rare), F.struct(i.alias("at"), w.alias("word")))
    ))
    located = tokenized.withColumn("_places", places)
    matches = F.when(
        F.size("_places") > 0, F.concat(*[_blocks(tokens, t, frequency, F.col("_places")) for t in templates])
    )
    return located.withColumns({
        "n_words": F.size(tokens).cast("long"),
        "matches": F.coalesce(matches, F.expr("cast(array() as array<struct<label:string,start:bigint,share:double,exact:boolean>>)")),
    }).drop("_words", "_places")
