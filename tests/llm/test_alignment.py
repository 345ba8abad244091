"""Token alignment against a plain merge of both libraries' tokens."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revtrail.llm import alignment
from revtrail.llm.alignment import align_documents, vocabularies
from tests.llm.rows import ODD_TEXTS, documents, odd_documents, prose

PIECES = ["a", "the", " ", "  ", "\n", "\t", "'s", "ñ", "漢", "<|endoftext|>", "\0", "\x85", "½", "😀", "!", "x" * 50, "<s>", "　", "ﬁ", "\r", " \n", "hello world"]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def libraries():
    a = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))


def expected(libraries, texts):
    """Each text's counts and digest, from the byte ranges of its tokens."""
    own = vocabularies(open(_file("byte_bpe_50k.tiktoken")).read(), open(_file("piece_bpe_32k.model"), "rb").read())
    rows, corpus = [], Counter()
    for text in texts:
        ids = (libraries[0].encode(f" {text}", add_special_tokens=False).ids, libraries[1].encode(text)) if text else ([], [])
        tokens = [[table[i] for i in side] for table, side in zip((own.bytes_a, own.bytes_b), ids)]
        if not text or any(b"".join(t) != f" {text}".encode() for t in tokens):
            rows.append(([], []))
            continue
        spans = []
        for side in tokens:
            ends = [0]
            for token in side:
                ends.append(ends[-1] + len(token))
            spans.append(list(zip(ends, ends[1:])))
        links = [(a, b) for a, (i, j) in zip(ids[0], spans[0]) for b, (k, m) in zip(ids[1], spans[1]) if i < m and k < j]
        corpus.update(set(links))
        cuts = [0, *sorted({j for _, j in spans[0]} & {j for _, j in spans[1]})]
        groups = [
            "|".join(",".join(str(x) for x, (k, _) in zip(ids[side], spans[side]) if i <= k < j) for side in (0, 1)) for i, j in zip(cuts, cuts[1:])
        ]
        rows.append((links, [len(ids[0]), len(ids[1]), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest()]))
    best = Counter()
    for (a, _), n in corpus.items():
        best[a] = max(best[a], n)
    return [
        (*own[:4], sum(corpus[x] == best[x[0]] for x in links), sum(corpus[x] for x in links), own[4]) if own else (0,) * 6 + ("",) for links, own in rows
    ]


@pytest.mark.parametrize("lane", [3, 256])
def test_links_equal_a_plain_merge(spark, libraries, monkeypatch, lane):
    """Long documents count as several; how many makes no difference."""
    monkeypatch.setattr(alignment, "LANE", lane)
    own = random.Random(5)
    texts = ["".join(own.choices(PIECES, k=own.randint(0, 25))) for _ in range(250)]
    texts += [*ODD_TEXTS, "▁", "a ▁ b", " ", "\n", prose(1, 400), "same text", "same text"]
    want = expected(libraries, texts)
    if lane == 3:
        vocabulary = vocabularies(open(_file("byte_bpe_50k.tiktoken")).read(), open(_file("piece_bpe_32k.model"), "rb").read())
        found = alignment.aligned_batch(vocabulary, texts)
        got = list(zip(*(found[name] for name in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256"))))
        assert got == [(*row[:4], row[6]) for row in want]
        return
    for row in align_documents(spark, documents(spark, texts)).collect():
        assert tuple(row)[1:] == want[row.doc_id], texts[row.doc_id]


def test_odd_rows_are_aligned(spark):
    table = odd_documents(spark)
    assert align_documents(spark, table).count() == table.count()
    assert align_documents(spark, table.limit(0)).count() == 0
