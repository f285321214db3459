"""Tell toxic from ordinary text by how well two dictionaries compress it.

One zstandard dictionary holds wording typical of toxic texts, one ordinary
wording, both learnt from labelled texts. A window, here one word, that the
toxic dictionary shortens by a larger share than the ordinary one is a hit.
That share and the weight of the hits are calibrated on labelled texts
from which neither dictionary learnt.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrcraft.llm.text import packed, split_words, utf8

_LEVEL = 12
_WHOLE = 12  # parts of a window in which savings are counted
_MOST_WORDS = 1000
# Stands before each window and each word of both dictionaries. A known word is
# then one match with what precedes it, which saves bytes even for short words;
# alone, a word is too short for the compressor to use a dictionary at all.
_LEAD = bytes(range(1, 5)) + b" "
# A word is typical of toxic texts if they use it so many times as often as
# ordinary ones and twice the log of the likelihood ratio reaches the second number.
_CLEARLY, _SURELY = 4.0, 15.0


def _compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL, min_match=3, write_content_size=False, write_dict_id=False, write_checksum=False
    )
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT), compression_params=parameters
    ).compress


class Windows:
    """What the toxic dictionary saves over the ordinary one, by window, in
    twelfths of the window, so that a likeness to part of a word counts little.
    Frequent windows are remembered; the memory starts anew when full."""

    def __init__(self, toxic: bytes, ordinary: bytes, limit: int = 500_000):
        self.toxic, self.ordinary = _compressor(toxic), _compressor(ordinary)
        self.saved: dict[bytes, int] = {}
        self.limit = limit

    def savings(self, text: bytes | None) -> list[int]:
        if len(self.saved) > self.limit:
            self.saved.clear()
        windows = split_words(text)
        saved = [*map(self.saved.get, windows)]
        if None in saved:
            saved = [self._new(w) if s is None else s for w, s in zip(windows, saved)]
        return saved

    def _new(self, word: bytes) -> int:
        window = _LEAD + word + b" "
        self.saved[word] = saved = (len(self.ordinary(window)) - len(self.toxic(window))) * _WHOLE // (len(word) + 1)
        return saved


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and their calibration: the log odds of a toxic text are
    ``intercept + per_hit * hits + per_window * windows``."""

    toxic: bytes
    ordinary: bytes
    least_saved: int
    intercept: float
    per_hit: float
    per_window: float


def _without_copies(texts: list[bytes]) -> list[bytes]:
    """The texts without near copies of earlier ones, whose wording would look
    typical by copying alone. Long words are rare, so a text is taken for a copy
    if earlier texts had most of its eight longest words among theirs."""
    known: set[bytes] = set()
    kept = []
    for text in texts:
        longest = {*sorted({*split_words(text)}, key=lambda w: (-len(w), w))[:8]}
        if not longest or 2 * len(longest & known) <= len(longest):
            kept.append(text)
        known |= longest
    return kept


def _typical(toxic: Counter, ordinary: Counter, share: float) -> set[bytes]:
    """Words that toxic texts use clearly more often than ordinary ones.
    ``share`` is the number of toxic texts per ordinary text. Stray uses in
    ordinary texts lower the smoothed ratio but do not rule a word out; the
    likelihood ratio leaves out what may be chance."""
    typical = set()
    for word, n in toxic.items():
        m = ordinary[word]
        if n > 1 and (n + 0.5) / (m + 0.5) >= _CLEARLY * share:
            likelihood = n * math.log(n / (n + m) * (1 + share) / share) + (m and m * math.log(m / (n + m) * (1 + share)))
            if 2 * likelihood >= _SURELY:
                typical.add(word)
    return typical


def _dictionary(used: Counter, words: set[bytes], most: int) -> bytes:
    """The ``most`` used of the words, the most frequent last, where matches cost least."""
    chosen = sorted(words, key=lambda w: (used[w], w))[-most:]
    return b" ".join([*(_LEAD + w for w in chosen), _LEAD])


def _ranking(score: np.ndarray, toxic: np.ndarray) -> float:
    """How often a toxic text scores above an ordinary one; ties count half."""
    values, place, counts = np.unique(score, return_inverse=True, return_counts=True)
    middle = np.cumsum(counts) - (counts - 1) / 2
    n = toxic.sum()
    return (middle[place][toxic].sum() - n * (n + 1) / 2) / max(1, n * (len(toxic) - n))


def fit(toxic: list[bytes], ordinary: list[bytes]) -> ToxicityModel:
    """Learns wording from three of four distinct texts of each class and
    calibrates on the rest. Without texts of both classes, the score is the toxic share."""
    toxic, ordinary = _without_copies(toxic), _without_copies(ordinary)
    prior = math.log((len(toxic) + 1) / (len(ordinary) + 1))
    if min(len(toxic), len(ordinary)) < 4:
        return ToxicityModel(b" ", b" ", _WHOLE, prior, 0.0, 0.0)
    learnt, rest = ([[t for i, t in enumerate(texts) if (i % 4 == 3) == last] for texts in (toxic, ordinary)] for last in (False, True))
    used = [Counter(w for t in texts for w in {*split_words(t)}) for texts in learnt]
    typical = _typical(*used, len(learnt[0]) / len(learnt[1]))
    most = min(_MOST_WORDS, max(1, len(typical)))
    dictionaries = _dictionary(used[0], typical, most), _dictionary(used[1], {*used[1]} - typical, most)
    windows = Windows(*dictionaries)
    is_toxic = np.arange(len(rest[0]) + len(rest[1])) < len(rest[0])
    hits = np.array([np.bincount(np.clip(windows.savings(t), 0, _WHOLE), minlength=_WHOLE + 1) for t in rest[0] + rest[1]])
    total = hits.sum(1)
    best = (-1.0,)
    for least_saved in range(3, _WHOLE + 1):
        own = hits[:, least_saved:].sum(1)
        often, seldom = ((own[c].sum() + 0.5) / (total[c].sum() + 1) for c in (is_toxic, ~is_toxic))
        if often > seldom:
            # Log likelihood ratio of two Poisson rates of hits per window.
            ratio = own * math.log(often / seldom) - total * (often - seldom)
            best = max(best, (_ranking(ratio, is_toxic), least_saved, math.log(often / seldom), often - seldom))
    if len(best) == 1:
        return ToxicityModel(*dictionaries, _WHOLE, prior, 0.0, 0.0)
    _, least_saved, per_hit, per_window = best
    # Real texts vary more than the two rates say: logistic regression on the
    # ratio, by Newton's method, turns it into calibrated odds.
    ratio = np.clip(hits[:, least_saved:].sum(1) * per_hit - total * per_window, -20, 20)
    x = np.column_stack([np.ones(len(ratio)), ratio])
    weights = np.array([prior, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        weights += np.linalg.solve(curvature, x.T @ (is_toxic - p) - 1e-3 * weights)
    return ToxicityModel(*dictionaries, least_saved, weights[0], weights[1] * per_hit, -weights[1] * per_window)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 8000, class_bytes: int = 64 << 20) -> ToxicityModel:
    """Fits on about ``per_class`` labelled documents of each class at most, and
    on about ``class_bytes`` of their text; single texts above a 64th of that are
    not learnt from.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null). The sample is
    chosen by a hash of doc_id, so reruns agree. Where that takes the classes at
    different rates, the odds are set back to those of all labelled documents."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    rates = {0: 1.0, 1: 1.0} | {t: min(1.0, per_class / n) for t, n in known.groupBy("toxic").count().collect()}

    def sampled(rows: DataFrame) -> DataFrame:
        rate = F.when(F.col("toxic") == 1, rates[1]).otherwise(rates[0])
        return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_000)) < rate * 1e9)

    # At most about 2 x per_class small rows, so this broadcast is bounded.
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(sampled(known)), "doc_id")
    rows = rows.where(F.octet_length("text") <= class_bytes // 64)
    for toxic, size in rows.groupBy("toxic").agg(F.sum(F.octet_length("text"))).collect():
        rates[toxic] *= min(1.0, class_bytes / max(1, size))
    texts: dict[int, list[bytes]] = {0: [], 1: []}
    for toxic, text in sorted(sampled(rows).select("toxic", "text").collect()):
        texts[toxic].append(bytes(text))
    model = fit(texts[1], texts[0])
    return replace(model, intercept=model.intercept - math.log(rates[1] / rates[0]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``windows``, ``hits`` and ``score``, the probability that a text is
    toxic, replacing columns of these names. A null text counts as empty; an
    empty text gets the score of a text without hits."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        windows = Windows(shared.value.toxic, shared.value.ordinary)
        for batch in texts:
            saved = [windows.savings(t) for t in utf8(batch)]
            hits = [sum(s >= shared.value.least_saved for s in own) for own in saved]
            yield pa.StructArray.from_arrays(
                [pa.array([len(s) for s in saved], pa.int64()), pa.array(hits, pa.int64())], names=["windows", "hits"]
            )

    # Declared nondeterministic so that Spark never computes it twice.
    counted = docs.withColumn("_counted", F.arrow_udf(find, "windows long, hits long").asNondeterministic()("text"))
    odds = F.lit(model.intercept) + F.col("_counted.hits") * model.per_hit + F.col("_counted.windows") * model.per_window
    return counted.withColumns({
        "windows": F.col("_counted.windows"), "hits": F.col("_counted.hits"),
        "score": 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), odds)))),
    }).drop("_counted")


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    return score(packed(docs), model).where(F.col("score") < threshold).select("document.*")
