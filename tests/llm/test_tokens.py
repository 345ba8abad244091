"""Tokenising and packing against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from revtrail.llm import bpe
from revtrail.llm.bpe import encode_documents, token_digests
from revtrail.llm.packing import pack_documents, plan_sequences
from tests.llm.rows import documents, odd_documents, prose

PIECES = ["a", "the", " ", "  ", "\n", "\t", "'s", "ñ", "漢", "<|endoftext|>", "\0", "\x1c", "\x85", "\u00a0", "½", "😀", "!", "x" * 40]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_ids_and_text_equal_the_library(spark, library):
    own = random.Random(3)
    texts = ["".join(own.choices(PIECES, k=own.randint(0, 25))) for _ in range(400)]
    for row in encode_documents(spark, documents(spark, texts)).collect():
        assert row.ids == ids_of(library, texts[row.doc_id])
        assert row.decoded == texts[row.doc_id]


def test_odd_rows_are_tokenised(spark, library):
    table = odd_documents(spark)
    counts = sorted(r.n_tokens for r in token_digests(spark, table).collect())
    assert counts == sorted(len(ids_of(library, r.text)) for r in table.collect())
    assert token_digests(spark, table.limit(0)).count() == 0


def test_packing_keeps_every_token_once(spark, library):
    capacity = 64
    texts = [prose(i, i % 70) for i in range(150)] + [None, "", "same", "same"]
    packed = pack_documents(spark, documents(spark, texts), capacity=capacity).toPandas()
    for doc_id, pieces in packed.sort_values("piece").groupby("doc_id"):
        ids = np.array([*ids_of(library, texts[doc_id]), 0], "<u4")
        assert pieces["length"].sum() == len(ids)
        assert (pieces["length"].iloc[1:] == capacity).all()
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        assert pieces["length"].sum() <= capacity
        assert (pieces["length"].cumsum() - pieces["length"] == pieces["offset"]).all()
    assert packed["sequence_id"].nunique() <= 1.03 * packed["length"].sum() / capacity + 1


def test_packing_takes_odd_rows(spark):
    table = odd_documents(spark)
    packed = pack_documents(spark, table)
    assert packed.select("doc_id", "start").where("start = 0").count() == table.count()
    assert pack_documents(spark, table.limit(0)).count() == 0


def test_plan_uses_exact_complements():
    plan = plan_sequences({7: 4, 3: 4, 5: 2, 4: 1, 2: 3}, 10)
    assert sum(times for _, times in plan) == 6
    assert sum(sum(held) * times for held, times in plan) == 60


def test_long_lines_fill_no_cache(library, monkeypatch):
    """Made up: lines without blanks, which hardly ever recur, are kept up to a number of bytes."""
    monkeypatch.setattr(bpe, "KEPT_BYTES", 50_000)
    own, rows = bpe.ForcedBoundaryEncoder(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read()), random.Random(6)
    for _ in range(100):
        line = "".join(chr(rows.randint(0x4E00, 0x4FFF)) for _ in range(300))
        assert next(own.encode([line])).tolist() == ids_of(library, line)
        assert own.kept_bytes < 50_000 + 8_000
