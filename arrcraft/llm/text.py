"""Words, sizes and row packing shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z
# lower-cased. In UTF-8 every byte of a non-ASCII character is 0x80 or above,
# so words can be cut from the raw bytes.
_WORD_BYTES = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else 0x20
    for c in range(256)
)
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPACED_WORD = r"[^\x20\x09-\x0D]+"


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; none for a null."""
    return text.translate(_WORD_BYTES).split() if text else []


def words(text: Column) -> Column:
    """The same words as ``split_words``, as a DataFrame expression."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, _NOT_WORD), "")


def count_spaced_words(text: Column) -> Column:
    """Number of runs of characters between ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(_SPACED_WORD)), F.lit(0)).cast("long")


def utf8(column: pa.Array) -> list[bytes | None]:
    """The values of an Arrow string column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def portions(texts: list[bytes | None], size: int = 4 << 20) -> Iterator[list[bytes | None]]:
    """The texts in turn, in lists of about ``size`` bytes: what a task holds
    at once then depends on their length, not their number."""
    own, total = [], 0
    for text in texts:
        own.append(text)
        total += len(text or b"")
        if total >= size:
            yield own
            own, total = [], 0
    if own:
        yield own


def packed(docs: DataFrame) -> DataFrame:
    """Each row as one column ``document``, beside its ``text``: an operator
    can then add columns without touching one of the same name."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), "text")
