"""Aligning the tokens of two vocabularies over the same text.

Token A and token B are linked where their bytes overlap. One state vector holds
two pointers, to an A and to a B token, for every document of a batch, and all of them move on
together: each step links the tokens pointed at, advances the pointer of the token that
ends first, or both and cuts there if they end together, and drops
finished documents from the vector. Long documents count as several, which begin
where an A token does, so that a few of them don't keep the others waiting.

How many documents of the corpus link two tokens is counted from each batch's
distinct links, and the counts return to the batches in the same way.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from revtrail.llm.texts import blocks
from revtrail.llm.vocabularies import rank_encoding, vocabulary_path
from revtrail.workspace import fresh_folder

# Characters of a batch whose documents advance together.
BATCH = 1 << 21
# A tokens after which a long document counts as another one.
LANE = 256
# Runs of letters that a worker remembers, and the longest of them.
KEPT_RUNS, KEPT_LENGTH = 400_000, 40
# In neither vocabulary does a token go on with a blank or line feed after another character.
RUNS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
OTHER_BLANKS = re.compile(r"[^\S \n]")
SPACE = "▁"


class TwoVocabularies:
    """Encodes texts with a byte-level vocabulary (A) and a piece vocabulary (B)."""

    def __init__(self, ranks: str, model: bytes):
        self._a, self._b = rank_encoding(ranks), SentencePieceProcessor(model_proto=model)
        self.bytes_a = [self._a.decode_single_token_bytes(i) for i in range(self._a.n_vocab)]
        pieces = map(self._b.id_to_piece, range(self._b.vocab_size()))
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)
        ]
        self.lengths = [np.array([len(t) for t in tokens], np.int64) for tokens in (self.bytes_a, self.bytes_b)]
        self._blank = self._b.piece_to_id(SPACE)
        self._known: dict[str, tuple[bytes, bytes] | None] = {}

    def _pieces(self, run: str) -> list[int]:
        """B's ids of a part of a text; the vocabulary puts a space before what it is given."""
        if run[0] != " ":
            return self._b.encode(run)[1:]
        return self._b.encode(run[1:]) or [self._blank]

    def _learn(self, runs: list[str]) -> None:
        """Encode runs that may follow each other in a text, all at once."""
        if not runs:
            return
        whole = "".join(runs)
        ids = self._a.encode_ordinary(whole), self._pieces(whole)
        if b"".join(map(self.bytes_b.__getitem__, ids[1])) != whole.encode():
            if len(runs) == 1:
                self._known[whole] = None
            else:
                self._learn(runs[: len(runs) // 2])
                self._learn(runs[len(runs) // 2 :])
            return
        ends = np.cumsum([len(run.encode()) for run in runs])
        parts = []
        for lengths, own in zip(self.lengths, ids):
            data = np.array(own, "<u4")
            stops = np.searchsorted(np.cumsum(lengths[data]), ends, side="right") * 4
            data, stops = data.tobytes(), stops.tolist()
            parts.append([data[i:j] for i, j in zip([0, *stops], stops)])
        self._known.update(zip(runs, zip(*parts)))

    def encode(self, texts: Sequence[str | None]) -> list[tuple[bytes, bytes]]:
        """Ids of A and of B for a space and each text; none where B doesn't give back the text."""
        split = []
        for text in texts:
            whole = f" {text}" if text else ""
            split.append([whole] if OTHER_BLANKS.search(whole) else RUNS.findall(whole))
        if len(self._known) > KEPT_RUNS:
            self._known.clear()
        new = list(set(chain.from_iterable(split)).difference(self._known))
        self._learn([run for run in new if not run[-1].isspace()])
        for run in new:
            if run[-1].isspace():
                self._learn([run])
        coded = []
        for runs in split:
            parts = list(map(self._known.__getitem__, runs))
            coded.append((b"", b"") if None in parts else (b"".join([p[0] for p in parts]), b"".join([p[1] for p in parts])))
        for run in new:
            if len(run) > KEPT_LENGTH:
                del self._known[run]
        return coded


@lru_cache(maxsize=1)
def vocabularies(ranks: str, model: bytes) -> TwoVocabularies:
    """One pair of vocabularies for each worker process."""
    return TwoVocabularies(ranks, model)


def align(ends_a: np.ndarray, ends_b: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Linked pairs of tokens, and pairs of tokens that end together.

    `ends_a` and `ends_b` are where the tokens end in the bytes of all documents one after another;
    `firsts` are the first A tokens of each document that has any.
    """
    if not len(ends_a):
        return (np.zeros(0, np.int64),) * 4
    stops = np.append(firsts[1:], len(ends_a))
    lanes = -(-(stops - firsts) // LANE)
    a = np.repeat(firsts - LANE * (np.cumsum(lanes) - lanes), lanes) + LANE * np.arange(lanes.sum())
    stop = np.minimum(a + LANE, np.repeat(stops, lanes))
    b = np.searchsorted(ends_b, np.where(a > 0, ends_a[a - 1], 0), side="right")
    links_a, links_b, cuts_a, cuts_b = [], [], [], []
    while len(a):
        links_a.append(a)
        links_b.append(b)
        end_a, end_b = ends_a[a], ends_b[b]
        together = end_a == end_b
        cuts_a.append(a[together])
        cuts_b.append(b[together])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        if not (going := a < stop).all():
            a, b, stop = a[going], b[going], stop[going]
    return tuple(map(np.concatenate, (links_a, links_b, cuts_a, cuts_b)))


def _digests(ids: list[np.ndarray], starts: list[np.ndarray], cuts: list[np.ndarray]) -> list[str]:
    """SHA-256 of each document's groups, written `a1,a2|b1;a3|b2,b3`; without tokens an empty string."""
    size = 1 + max(int(i.max(initial=0)) for i in ids)
    names = [b"%d%c" % (i, mark) for mark in b",|;" for i in range(size)]
    codes, order = [], []
    ends = [np.sort(c) for c in cuts]
    for own, mark in ((0, 1), (1, 2)):
        code = ids[own].astype(np.int64)
        code[ends[own]] += mark * size
        group = np.searchsorted(ends[own], np.arange(len(code)))
        other = np.concatenate(([0], ends[1 - own] + 1))
        codes.append(code)
        order.append(np.arange(len(code)) + other[group + own])
    merged = np.zeros(len(codes[0]) + len(codes[1]), np.int64)
    for code, at in zip(codes, order):
        merged[at] = code
    texts = list(map(names.__getitem__, merged.tolist()))
    bounds = (starts[0] + starts[1]).tolist()
    return [hashlib.sha256(b"".join(texts[i:j])[:-1]).hexdigest() if j > i else "" for i, j in zip(bounds, bounds[1:])]


def aligned_batch(own: TwoVocabularies, texts: Sequence[str | None]) -> dict:
    """Counts and digests of each text, and the batch's distinct links with the texts that hold them."""
    coded = own.encode(texts)
    ids = [np.frombuffer(b"".join(c[side] for c in coded), "<u4") for side in (0, 1)]
    starts = [np.concatenate(([0], np.cumsum([len(c[side]) // 4 for c in coded]))) for side in (0, 1)]
    ends = [np.cumsum(length[i]) for length, i in zip(own.lengths, ids)]
    sizes = np.diff(starts[0])
    link_a, link_b, *cuts = align(*ends, starts[0][:-1][sizes > 0])
    text_of = np.repeat(np.arange(len(texts)), sizes)
    pairs = ids[0][link_a].astype(np.int64) << 32 | ids[1][link_b]
    distinct, place = np.unique(pairs, return_inverse=True)
    held, times = np.unique(text_of[link_a] * max(len(distinct), 1) + place, return_counts=True)
    holder, place = np.divmod(held, max(len(distinct), 1))
    return {
        "n_a": sizes,
        "n_b": np.diff(starts[1]),
        "n_groups": np.bincount(text_of[cuts[0]], minlength=len(texts)),
        "n_links": np.bincount(text_of[link_a], minlength=len(texts)),
        "groups_sha256": _digests(ids, starts, cuts),
        "pairs": distinct,
        "texts": np.bincount(place, minlength=len(distinct)),
        "held": packed(np.bincount(holder, minlength=len(texts)), np.diff(held, prepend=0), times),
    }


def packed(*arrays: np.ndarray) -> bytes:
    """Whole numbers from 0 in little room."""
    size = np.array([len(a) for a in arrays], "<i8").tobytes()
    return zstandard.compress(size + b"".join(a.astype("<i8").reshape(-1, 1).view(np.uint8).T.tobytes() for a in arrays))


def unpacked(data: bytes, n: int) -> list[np.ndarray]:
    """The `n` arrays that `packed` was given."""
    data = zstandard.decompress(data)
    sizes, at, arrays = np.frombuffer(data, "<i8", n).tolist(), 8 * n, []
    for size in sizes:
        planes = np.frombuffer(data, np.uint8, 8 * size, at).reshape(8, size)
        arrays.append(np.ascontiguousarray(planes.T).view("<i8").reshape(-1))
        at += 8 * size
    return arrays


BATCHES = (
    "doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "groups_sha256 array<string>, pairs array<long>, texts array<long>, held binary"
)
COUNTED = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")


def pair_counts(batches: DataFrame) -> DataFrame:
    """pair (A's id x 2^32 + B's id), n (how many documents link it) and best (no B token is linked to its A token by more)."""
    entries = batches.select(F.inline(F.arrays_zip("pairs", "texts")))
    counts = entries.groupBy(F.col("pairs").alias("pair")).agg(F.sum("texts").alias("n"))
    # An A token has no more links than B has tokens.
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.withColumn("best", F.col("n") == most)


def align_documents(spark: SparkSession, documents: DataFrame, ranks_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """Each document's tokens in two vocabularies, and how usual the links between them are.

    Returns doc_id, n_a, n_b (tokens), n_groups (parts between common ends),
    n_links, n_best (links as frequent in the corpus as any of their A token), count_sum (over the links, the number of documents
    with the same link) and groups_sha256. Texts that are null or empty, or that the piece vocabulary changes,
    have no tokens: zeros and an empty digest. Repeated rows and null doc_ids count as documents of their own.
    """
    ranks = spark.sparkContext.broadcast(Path(ranks_path or vocabulary_path("byte_bpe_50k.tiktoken")).read_text())
    model = spark.sparkContext.broadcast(Path(model_path or vocabulary_path("piece_bpe_32k.model")).read_bytes())

    def aligned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = vocabularies(ranks.value, model.value)
        for frame in frames:
            texts = frame["text"].where(frame["text"].notna(), "").tolist()
            for start, stop in blocks(texts, BATCH):
                found = aligned_batch(own, texts[start:stop])
                doc_ids = [None if pd.isna(i) else int(i) for i in frame["doc_id"].iloc[start:stop]]
                yield pd.DataFrame({"doc_ids": [doc_ids], **{name: [value] for name, value in found.items()}})

    path = fresh_folder(spark, "aligned-batches")
    rows = documents.select("doc_id", "text").mapInPandas(aligned, BATCHES)
    rows.withColumn("batch", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    batches = spark.read.parquet(path)
    entries = batches.select("batch", F.posexplode("pairs").alias("place", "pair"))
    returned = entries.join(pair_counts(batches), "pair").groupBy("batch")
    returned = returned.agg(*[F.collect_list(name).alias(name) for name in ("place", "n", "best")])

    @F.pandas_udf("n_best array<long>, count_sum array<long>")
    def summed(held: pd.Series, places: pd.Series, counts: pd.Series, best: pd.Series) -> pd.DataFrame:
        rows = []
        for data, place, n, top in zip(held, places, counts, best):
            sizes, keys, times = unpacked(data, 3)
            links = 0 if place is None else len(place)
            usual, first = np.zeros(links, np.int64), np.zeros(links, np.int64)
            if links:
                usual[place], first[place] = n, top
            at, text = np.cumsum(keys) % max(links, 1), np.repeat(np.arange(len(sizes)), sizes)
            sums = [np.zeros(len(sizes), np.int64) for _ in range(2)]
            for total, values in zip(sums, (first, usual)):
                np.add.at(total, text, values[at] * times)
            rows.append(sums)
        return pd.DataFrame(rows, columns=["n_best", "count_sum"])

    joined = batches.drop("pairs", "texts").join(returned, "batch", "left").select("doc_ids", *COUNTED, summed("held", "place", "n", "best").alias("sums"))
    each = joined.select(F.inline(F.arrays_zip(F.col("doc_ids").alias("doc_id"), *COUNTED, F.col("sums.n_best").alias("n_best"), F.col("sums.count_sum").alias("count_sum"))))
    return each.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
