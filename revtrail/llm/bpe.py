"""Byte-level BPE encoding by forced boundaries, and decoding.

A byte pair that occurs inside no token of the vocabulary can never be
merged, so a token ends between its two bytes in every encoding. Words are
cut at those certain boundaries, the fragments are encoded on their own, and
their ids are joined again. Fragments recur far more often than texts, so
each worker keeps the ids of those it has met.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf
from tokenizers import Tokenizer

from revtrail.llm.texts import blocks
from revtrail.llm.vocabularies import WORD_PATTERN, vocabulary_path

WORDS = regex.compile(WORD_PATTERN)
# A text without other blanks can first be cut into runs of these, each with the characters after it.
RUNS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
OTHER_BLANKS = re.compile(r"[^\S \n]")
# What a worker keeps of the runs that it has met, with about ENTRY bytes for each besides its characters and ids.
KEPT_BYTES = 100_000_000
ENTRY = 150


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    seen = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in seen else next(spare)) for b in range(256)]


class ForcedBoundaryEncoder:
    """Encodes and decodes with the vocabulary in a tokenizer file's JSON text."""

    def __init__(self, spec_text: str):
        spec = json.loads(spec_text)
        if spec["model"]["type"] != "BPE" or spec.get("normalizer") or spec["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        letters = byte_letters()
        self._letters = {b: letter for b, letter in enumerate(letters)}
        to_byte = {letter: b for b, letter in enumerate(letters)}
        vocabulary = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self._added = added
        self._bytes = [b""] * (max([*vocabulary.values(), *added.values()]) + 1)
        self._mergeable = np.zeros((256, 256), bool)
        for token, i in vocabulary.items():
            if token in added:
                continue
            data = bytes(map(to_byte.__getitem__, token))
            self._bytes[i] = data
            pairs = np.frombuffer(data, np.uint8)
            self._mergeable[pairs[:-1], pairs[1:]] = True
        for token, i in added.items():
            self._bytes[i] = token.encode()
        # The merge rules alone: fragments need no further splitting.
        self._merger = Tokenizer.from_str(
            json.dumps(spec | {"pre_tokenizer": None, "post_processor": None, "decoder": None, "added_tokens": [], "truncation": None, "padding": None})
        )
        self._known: dict[str, bytes] = {}
        self.kept_bytes = 0

    def fragments(self, words: Sequence[str]) -> list[list[str]]:
        """Each word's bytes, as letters, cut between bytes that no token holds side by side."""
        data = [w.encode("utf-8", "replace") for w in words]
        whole = b"".join(data)
        joined = np.frombuffer(whole, np.uint8)
        cut = np.ones(len(joined) + 1, bool)
        cut[1:-1] = ~self._mergeable[joined[:-1], joined[1:]]
        ends = np.cumsum([len(d) for d in data])
        cut[ends] = True
        letters = whole.decode("latin-1").translate(self._letters)
        at = np.flatnonzero(cut)
        stops = np.searchsorted(at, ends).tolist()
        at = at.tolist()
        pieces = [letters[a:b] for a, b in zip(at, at[1:])]
        return [pieces[a:b] for a, b in zip([0, *stops], stops)]

    def _learn(self, runs: list[str]) -> None:
        """Encode runs not met before."""
        words = [WORDS.findall(run) for run in runs]
        cut = self.fragments(list(chain.from_iterable(words)))
        distinct = list(set(chain.from_iterable(cut)))
        coded = self._merger.encode_batch_fast(distinct, add_special_tokens=False)
        ids = {piece: np.array(e.ids, "<u4").tobytes() for piece, e in zip(distinct, coded)}
        start = 0
        for run, own in zip(runs, words):
            pieces = chain.from_iterable(cut[start : start + len(own)])
            known = self._known[run] = b"".join(map(ids.__getitem__, pieces))
            self.kept_bytes += ENTRY + len(known) + (len(run) if run.isascii() else 4 * len(run))
            start += len(own)

    def _split(self, text: str) -> list[str]:
        if self._special is not None and self._special.search(text):
            parts = self._special.split(text)
            return [run for part in parts for run in ([part] if part in self._added else self._runs(part))]
        return self._runs(text)

    @staticmethod
    def _runs(text: str) -> list[str]:
        """The text cut wherever a blank follows another character, which no word spans."""
        return WORDS.findall(text) if OTHER_BLANKS.search(text) else RUNS.findall(text)

    def encode(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """The ids of each text, in order, as little-endian 32-bit integers."""
        for start, stop in blocks(texts):
            split = [self._split(text) for text in texts[start:stop]]
            if self.kept_bytes > KEPT_BYTES:
                self._known.clear()
                self.kept_bytes = 0
            self._known.update((token, np.array([i], "<u4").tobytes()) for token, i in self._added.items())
            if unseen := list(set(chain.from_iterable(split)).difference(self._known)):
                self._learn(unseen)
            for runs in split:
                yield np.frombuffer(b"".join(map(self._known.__getitem__, runs)), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(spec_text: str) -> ForcedBoundaryEncoder:
    """One encoder for each vocabulary and worker process."""
    return ForcedBoundaryEncoder(spec_text)


def encode_documents(spark: SparkSession, documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, ids (array<int>) and decoded (string) for every document.

    A null text counts as empty and has no ids. Rows stand for themselves:
    repeated rows and null doc_ids stay. Other columns are not read.
    """
    spec = spark.sparkContext.broadcast(Path(vocabulary or vocabulary_path("byte_bpe_50k.json")).read_text())

    @pandas_udf("ids array<int>, decoded string")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = encoder(spec.value)
        for texts in batches:
            ids = list(own.encode(texts.fillna("").tolist()))
            yield pd.DataFrame({"ids": ids, "decoded": list(map(own.decode, ids))})

    return documents.select("doc_id", coded("text").alias("coded")).select("doc_id", "coded.*")


def token_digests(spark: SparkSession, documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 digests of the ids (little-endian 32-bit) and of the decoded text.

    As `encode_documents`, for comparing two tokenisers without moving their output.
    """
    spec = spark.sparkContext.broadcast(Path(vocabulary or vocabulary_path("byte_bpe_50k.json")).read_text())

    @pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = encoder(spec.value)
        for texts in batches:
            rows = [
                (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(own.decode(ids).encode()).hexdigest())
                for ids in own.encode(texts.fillna("").tolist())
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digests("text").alias("coded")).select("doc_id", "coded.*")
