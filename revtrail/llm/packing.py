"""Packing of tokenised documents into sequences of a fixed length.

What fits together depends on lengths alone, and there are no more different
lengths than a sequence has places. So the plan is made from the number of
pieces of each length: single lengths, pairs and triples that exactly fill
the gap beside a piece are used up as often as all of them last, and what
remains goes where it leaves the smallest gap. Spark then deals the pieces
to the planned places by their number among those of their length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtrail.llm.vocabularies import rank_encoding, vocabulary_path
from revtrail.workspace import ensure_checkpoint_dir

END_OF_TEXT = "<|endoftext|>"
# Pieces of one length are numbered in so many parts, so that no task numbers all of a common length.
PARTS = 256
# More than the pieces of any length.
SPAN = 1 << 50


def token_pieces(spark: SparkSession, documents: DataFrame, ranks_path: str, capacity: int, end_id: int) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of the pieces of each document's ids, `end_id` last.

    Longer documents are cut so that all pieces but the first are full.
    """
    ranks = spark.sparkContext.broadcast(Path(ranks_path).read_text())

    @F.pandas_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def cut(texts: pd.Series) -> pd.Series:
        encoding = rank_encoding(ranks.value, END_OF_TEXT)

        def pieces(text: str | None) -> list[dict]:
            ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
            stops = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
            return [
                {"piece": i, "start": max(0, stop - capacity), "length": min(stop, capacity), "ids_crc32": zlib.crc32(ids[max(0, stop - capacity) : stop])}
                for i, stop in enumerate(stops)
            ]

        return texts.map(pieces, na_action=None)

    return documents.select("doc_id", F.inline(cut("text")))


def complement(counts: np.ndarray, gap: int) -> list[int]:
    """One, two or three available lengths that together are exactly `gap`, the longest first; else none."""

    def pair(total: int, longest: int) -> list[int]:
        first = np.arange(min(total - 1, longest), (total - 1) // 2, -1)
        second = total - first
        fits = np.flatnonzero((counts[first] > 0) & (counts[second] > (first == second)))
        return [int(first[fits[0]]), int(second[fits[0]])] if len(fits) else []

    if counts[gap]:
        return [gap]
    if found := pair(gap, gap):
        return found
    for first in np.flatnonzero(counts[:gap])[::-1].tolist():
        if 3 * first < gap:
            break
        counts[first] -= 1
        rest = pair(gap - first, first)
        counts[first] += 1
        if rest:
            return [first, *rest]
    return []


def plan_sequences(lengths: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """How often each combination of lengths is to fill a sequence, from the number of pieces of each length."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in lengths.items():
        counts[length] = n
    plan: list[tuple[tuple[int, ...], int]] = [((capacity,), int(counts[capacity]))] if counts[capacity] else []
    counts[capacity] = 0
    left = np.zeros_like(counts)
    for length in range(capacity - 1, 0, -1):
        while counts[length]:
            counts[length] -= 1
            beside = complement(counts, capacity - length)
            counts[length] += 1
            if not beside:
                left[length], counts[length] = counts[length], 0
                break
            used = Counter([length, *beside])
            times = min(int(counts[k]) // n for k, n in used.items())
            plan.append(((length, *beside), times))
            for k, n in used.items():
                counts[k] -= n * times
    open_sequences: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in np.flatnonzero(left)[::-1].tolist():
        todo = int(left[length])
        while todo:
            gap = next((g for g in range(length, capacity) if open_sequences[g]), None)
            if gap is None:
                each = min(capacity // length, todo)
                times = todo // each
                open_sequences[capacity - each * length].append(((length,) * each, times))
                todo -= each * times
                continue
            held, times = open_sequences[gap].pop()
            used = min(times, todo)
            if times > used:
                open_sequences[gap].append((held, times - used))
            open_sequences[gap - length].append(((*held, length), used))
            todo -= used
    return plan + [group for groups in open_sequences.values() for group in groups]


def places(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """Where the pieces of each length go: those numbered from `first` on to sequences from `sequence` on, at `offset`."""
    rows, dealt, sequence = [], Counter(), 0
    for held, times in plan:
        offset = 0
        for length in held:
            rows.append((length, dealt[length], sequence, offset))
            dealt[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """The pieces with their sequence_id and offset; `pieces` has doc_id, piece and length and can be read again."""
    spark = pieces.sparkSession
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS))
    dealt = pieces.withColumn("part", part)
    sizes = dealt.groupBy("length", "part").agg(F.count("*").alias("n")).toPandas()  # capacity x PARTS rows at most
    plan = places(plan_sequences(sizes.groupby("length")["n"].sum().to_dict(), capacity))
    sizes = sizes.sort_values(["length", "part"])
    before = sizes.groupby("length")["n"].cumsum() - sizes["n"]
    starts = np.zeros((capacity + 1, PARTS), np.int64)
    starts[sizes["length"], sizes["part"]] = before
    table = spark.sparkContext.broadcast((starts, *(plan[c].to_numpy(np.int64) for c in ("length", "first", "sequence", "offset"))))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, part: pd.Series, number: pd.Series) -> pd.DataFrame:
        starts, lengths, firsts, sequences, offsets = table.value
        rank = starts[length, part] + number.to_numpy() - 1
        at = np.searchsorted(lengths * SPAN + firsts, length.to_numpy() * SPAN + rank, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank - firsts[at], "offset": offsets[at]})

    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = dealt.withColumn("number", F.row_number().over(order))
    return numbered.withColumn("place", placed("length", "part", "number")).select(*pieces.columns, "place.*")


def pack_documents(spark: SparkSession, documents: DataFrame, capacity: int = 2048, ranks_path: str | None = None, end_id: int = 0) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id and offset of every piece of every document.

    Ids are those of the byte-level vocabulary at `ranks_path`, with `end_id`
    after each document. A null text counts as empty and takes one place.
    Repeated rows and null doc_ids are packed like others.
    """
    ensure_checkpoint_dir(spark)
    pieces = token_pieces(spark, documents, ranks_path or vocabulary_path("byte_bpe_50k.tiktoken"), capacity, end_id)
    return pack_pieces(pieces.checkpoint(), capacity)
