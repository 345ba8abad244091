"""Helpers that keep work on texts of any length within bounded memory."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def blocks(texts: Sequence[str], size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges (start, stop) of neighbouring texts with at most `size` characters together, or of one longer text."""
    start = held = 0
    for i, text in enumerate(texts):
        if held + len(text) + 1 > size and i > start:
            yield start, i
            start, held = i, 0
        held += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def sections(text: str | bytes, size: int = 1 << 20) -> Iterator[str | bytes]:
    """The text in order, cut after a blank or line feed about `size` characters on; words stay whole."""
    blank, feed = (" ", "\n") if isinstance(text, str) else (b" ", b"\n")
    start = 0
    while len(text) - start > size:
        stop = max(text.rfind(blank, start, start + size), text.rfind(feed, start, start + size))
        if stop < 0:
            later = [at for at in (text.find(blank, start + size), text.find(feed, start + size)) if at >= 0]
            stop = min(later, default=len(text) - 1)
        yield text[start : stop + 1]
        start = stop + 1
    yield text[start:]


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo `folds` (a null id: null)."""
    return F.crc32(doc_id.cast("string").cast("binary")) % F.lit(folds)


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About `size` rows, or all if there are no more, chosen by a hash of `key`.

    The choice depends on the keys alone, so it is the same in every run and
    after a lost executor. Rows with a null key are not chosen.
    """
    total = rows.where(F.col(key).isNotNull()).count()
    if total <= size:
        return rows.where(F.col(key).isNotNull())
    share = int(size / total * (1 << 30))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < share)
