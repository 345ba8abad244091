"""SimHash near-duplicates: fingerprints of word shingles, linked when few bits differ.

Fingerprints are compared only within blocks. Cut into equal blocks of bits,
two fingerprints that differ in at most `distance` bits agree in all blocks
but that many, so each fingerprint is filed once for every choice of blocks
that may differ, and any close pair meets in a file. Files too crowded for
one task are filed anew by more and smaller blocks, whose files hold at most
as many different values as their few free bits allow.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from revtrail.llm.components import connected_components
from revtrail.llm.runs import run_bounds, whole_runs
from revtrail.llm.texts import sections
from revtrail.workspace import ensure_checkpoint_dir

SEED = 42
BITS = 64
# Numbers of blocks, tried in turn for the fingerprints in crowded files.
BLOCKS = (6, 10, 16)
CROWDED = 1 << 14


def shingle_hashes(text: bytes, words: int) -> Iterator[np.ndarray]:
    """XXH64 of each shingle of the text with A-Z in lower case, in parts."""
    carried: list[bytes] = []
    hashed = False
    for part in sections(text.lower()):
        own = carried + part.split()
        shingles = list(map(b" ".join, zip(*(own[i:] for i in range(words)))))
        if shingles:
            hashed = True
            yield np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
        carried = own[-(words - 1) :] if words > 1 else []
    if not hashed and carried:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(carried), SEED)], np.uint64)


def fingerprint(text: bytes | None, words: int) -> int:
    """The bits set in over half of the text's shingle hashes; 0 for a text without words."""
    total, ones = 0, np.zeros(BITS, np.int64)
    for hashes in shingle_hashes(text or b"", words):
        total += len(hashes)
        for start in range(0, len(hashes), 1 << 14):
            bits = np.unpackbits(hashes[start : start + (1 << 14)].view(np.uint8), bitorder="little")
            ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, words: int) -> DataFrame:
    """doc_id and print (the fingerprint's 64 bits as a long) for every document."""

    @pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, words) for text in texts], dtype=np.uint64).astype(np.int64)

    return documents.select("doc_id", printed(F.col("text").cast("binary")).alias("print"))


def block_masks(blocks: int, distance: int) -> list[int]:
    """Masks of the bits that must agree, one for each choice of `distance` blocks that may differ."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(p for i, p in enumerate(parts) if i not in free) for free in combinations(range(blocks), distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def star_links(prints: np.ndarray, ids: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what close pairs connect, each from a member to the first id of its component."""
    links = []
    rest = np.arange(len(prints))
    while len(rest):
        first, rest = rest[0], rest[1:]
        reached, turn = [first], 0
        while turn < len(reached) and len(rest):
            near = np.bitwise_count(prints[rest] ^ prints[reached[turn]]) <= distance
            reached += rest[near].tolist()
            rest = rest[~near]
            turn += 1
        links += [(int(ids[i]), int(ids[first])) for i in reached[1:]]
    return links


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """a, b: links between different fingerprints that join exactly what pairs within `distance` bits join.

    `prints` has a print and the id that stands for it, each once.
    """
    ensure_checkpoint_dir(prints.sparkSession)

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_runs(batches, ["mask", "key"]):
            values, ids = frame["print"].to_numpy().view(np.uint64), frame["id"].to_numpy()
            links, crowded = [], []
            for start, stop in run_bounds(frame, ["mask", "key"]):
                if stop - start > CROWDED and not last:
                    crowded.append(frame.iloc[start:stop][["id", "print"]])
                else:
                    links += star_links(values[start:stop], ids[start:stop], distance)
            yield pd.DataFrame(links, columns=["a", "b"], dtype=np.int64).assign(print=None)
            for part in crowded:
                yield pd.DataFrame({"a": part["id"], "b": part["id"], "print": part["print"]})

    found = None
    for blocks in BLOCKS:
        last = blocks == BLOCKS[-1]
        masks = F.explode(F.array([F.lit(m).cast("long") for m in block_masks(blocks, distance)]))
        filed = prints.select("id", "print", masks.alias("mask")).withColumn("key", F.col("print").bitwiseAND(F.col("mask")))
        met = (
            filed.repartition("mask", "key").sortWithinPartitions("mask", "key").mapInPandas(linked, "a long, b long, print long").checkpoint()
        )
        links = met.where("print is null").select("a", "b")
        found = links if found is None else found.union(links)
        prints = met.where("print is not null").select(F.col("a").alias("id"), "print").distinct()
        if last or prints.isEmpty():
            return found


def near_duplicates(documents: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every document.

    Documents whose fingerprints differ in at most `distance` bits are linked;
    component_id is the smallest doc_id reachable over links, itself included.
    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows stay and get equal results. A null doc_id stands for
    nothing: its component is that of the others with its fingerprint, or
    null. Copies share a fingerprint and are compared as one.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    printed = fingerprints(documents, words).checkpoint()
    distinct = printed.groupBy("print").agg(F.min("doc_id").alias("id"))
    joined = connected_components(close_links(distinct.where("id is not null"), distance))
    component = distinct.join(joined, distinct["id"] == joined["node"], "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return printed.join(component, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
