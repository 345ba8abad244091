"""Near-duplicate documents and vectors against brute force."""

import re

import numpy as np
import xxhash

from revtrail.llm import simhash
from revtrail.llm.components import connected_components
from revtrail.llm.embeddings import near_vectors
from tests.llm.rows import documents, odd_documents, prose


def slow_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    """The smallest id reachable from each, from a symmetric 0/1 matrix."""
    lowest = np.array(ids)
    while True:
        after = np.minimum(lowest, np.where(linked, lowest[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (after == lowest).all():
            return dict(zip(ids, lowest.tolist()))
        lowest = after


def near_copies():
    """Texts of 300 words, each with copies that differ in a few words, and short texts."""
    texts = []
    for seed in range(12):
        words = prose(seed, 300).split()
        texts.append(" ".join(words))
        for change in range(5):
            own = list(words)
            own[17 * change + seed] = "changed"
            texts.append(" ".join(own))
    return texts + ["One two", "one TWO", "", None, " \t"]


def check_against_brute_force(spark, texts):
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = np.array([slow_fingerprint(t) for t in texts], np.uint64)
    expected = components(list(range(len(texts))), np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert all(int(r.fingerprint, 16) == prints[i] for i, r in found.items())


def test_documents_match_brute_force(spark):
    check_against_brute_force(spark, near_copies())


def test_crowded_files_are_filed_anew(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 2)
    check_against_brute_force(spark, near_copies()[:40])


def test_every_close_pair_agrees_in_some_mask():
    own = np.random.default_rng(1)
    masks = np.array(simhash.block_masks(6, 3), np.int64).view(np.uint64)
    for _ in range(200):
        flips = np.uint64(sum(1 << int(b) for b in own.choice(64, 3, replace=False)))
        assert (flips & masks == 0).any()


def test_odd_documents(spark):
    table = odd_documents(spark)
    found = simhash.near_duplicates(table)
    assert found.count() == table.count()
    assert {r.component_id for r in found.where("doc_id in (0, 1, 2)").collect()} == {0}
    assert simhash.near_duplicates(table.limit(0)).count() == 0


def test_components_of_paths_and_rings(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in (100, 101, 102)}}


def test_vectors_match_brute_force(spark):
    own = np.random.default_rng(2)
    base = own.normal(size=(60, 48))
    near = np.repeat(base[:10], 6, axis=0) + own.normal(scale=0.08, size=(60, 48))
    vectors = np.concatenate([base, near, base[:3]]).astype(np.float32)
    labels = [i % 2 for i in range(len(vectors))]
    rows = [(i, v.tolist(), labels[i], "kept") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 48, [float("nan")] * 48, [float("inf")] + [1.0] * 47, [None] + [1.0] * 47, [1.0, 2.0]]
    rows += [(1000 + i, v, 0, None) for i, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, kept string")
    found = {r.vec_id: r for r in near_vectors(table).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.subtract.outer(labels, labels) == 0)
    np.fill_diagonal(linked, False)
    assert {i: found[i].n_links for i in range(len(vectors))} == dict(enumerate(linked.sum(axis=1)))
    assert {i: found[i].component_id for i in range(len(vectors))} == components(list(range(len(vectors))), linked)
    assert all(found[i].n_links == 0 and found[i].kept for i in [*range(1000, 1007), 2000])
    assert near_vectors(table.limit(0)).count() == 0
