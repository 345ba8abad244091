"""Texts longer than the parts in which they are worked on give what they give as a whole."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from revtrail.llm import compression, fertility, language, simhash, texts, toxicity
from revtrail.llm.bpe import encoder
from revtrail.llm.vocabularies import rank_encoding, vocabulary_path
from tests.llm.rows import prose
from tests.llm.test_near_duplicates import slow_fingerprint
from tests.llm.test_rules import slow_counts

PART = 1000
LONG = {
    "words": prose(1, 1500),
    "lines": "\n".join([prose(i, 12) for i in range(80)] + [prose(3, 12), prose(70, 40), prose(70, 40)]),
    "other_blanks": "\t".join(prose(2, 900).split()) + " \r\n\x0b end",
    "one_word": "é" * 2500 + "漢字" * 400,
    "runs_of_blanks": ("a" + " " * 990 + "\n\n") * 6 + "z",
    "blank": " " * 3000,
}


@pytest.fixture(params=LONG)
def text(request):
    return LONG[request.param]


@pytest.fixture(autouse=True)
def short_parts(monkeypatch):
    """Parts of a thousand characters, in place of a million."""
    whole = texts.sections
    for module in (fertility, simhash, toxicity):
        monkeypatch.setattr(module, "sections", lambda text, size=PART: whole(text, PART))
    monkeypatch.setattr(language, "SLICE", PART)
    monkeypatch.setattr(toxicity, "SLICE", PART)


def test_parts_join_to_the_text(text):
    parts = list(texts.sections(text, PART))
    assert "".join(parts) == text
    assert len(parts) > 1 or " " not in text


def test_fingerprint(text):
    assert simhash.fingerprint(text.encode(), 3) == slow_fingerprint(text)


def test_word_counts(text):
    assert tuple(fertility.word_counts(text).values()) == slow_counts(text)


def test_token_measures_hardly_change(text):
    encoding = rank_encoding(open(vocabulary_path("byte_bpe_multi_50k.tiktoken")).read())
    found = fertility.token_measures(text, encoding, np.array([0]))
    assert found["n_tokens"] == pytest.approx(len(encoding.encode(text)), rel=0.02, abs=8)


def test_ids_equal_the_library(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own = encoder(open(path).read())
    ids = next(own.encode([text * 3]))
    assert ids.tolist() == Tokenizer.from_file(path).encode(text * 3, add_special_tokens=False).ids
    assert own.decode(ids) == text * 3


def test_trigram_sums(text, monkeypatch):
    weights = np.random.default_rng(1).normal(size=(language.BUCKETS + 1, 2))
    weights[-1] = 0
    parted = language.bucket_sums(["short", text, ""], weights)
    monkeypatch.setattr(language, "SLICE", 1 << 20)
    assert parted == pytest.approx(language.bucket_sums(["short", text, ""], weights))


def test_terms_at_the_end_count(text):
    """A word made up for the test, behind the long text."""
    _, hashes = toxicity.term_hashes(b"vilegrub")
    machine = toxicity.FactorizationMachine(np.unique(hashes))
    rows, columns = machine.presence(["none", text + " vilegrub", None, "vilegrub first " + text])
    assert set(zip(rows.tolist(), columns.tolist())) == {(row, i) for row in (1, 3) for i in range(len(machine.terms))}


def test_compression_takes_every_part(text):
    model = compression.CompressionClassifier(prose(5, 300).encode(), b"### *** " * 100)
    assert -compression.FAR <= model.difference(text) <= compression.FAR
