"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by fast Hadamard rotations with random signs; its bucket
is the axis that it comes to lie nearest to. Each table joins the buckets of
three rotations, and a vector is also filed under the next best choices, so
that pairs on either side of a border still meet. All pairs that meet are
verified by their cosine. Buckets are compared in tiles of bounded size, and
a pair counts only where it first meets, so no list of pairs is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtrail.llm.components import connected_components
from revtrail.llm.runs import run_bounds, whole_runs
from revtrail.workspace import ensure_checkpoint_dir

TABLES = 8
ROTATIONS = 3
PROBES = 1 + ROTATIONS
TILE = 1024


@lru_cache(maxsize=16)
def hadamard_matrix(size: int) -> np.ndarray:
    return np.ones((1, 1)) if size == 1 else np.kron([[1, 1], [1, -1]], hadamard_matrix(size // 2))


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Each row times the Hadamard matrix of its length, a power of two.

    The matrix is the Kronecker product of two of about the root of its size,
    applied one after the other to the row as a rectangle.
    """
    n, size = rows.shape
    height = 1 << (size.bit_length() - 1) // 2
    wide = (rows.reshape(-1, size // height) @ hadamard_matrix(size // height)).reshape(n, height, -1)
    return np.matmul(hadamard_matrix(height), wide).reshape(n, size)


@lru_cache(maxsize=8)
def signs(size: int, tables: int) -> np.ndarray:
    """Three rounds of random signs for each rotation of each table."""
    return np.random.default_rng(7).choice([-1.0, 1.0], (tables, ROTATIONS, 3, size))


def bucket_keys(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """The PROBES buckets of each vector in each table, as one row of distinct numbers."""
    n, width = vectors.shape
    size = 1 << max(1, (width - 1).bit_length())
    padded = np.zeros((n, size))
    padded[:, :width] = vectors
    rows, keys = np.arange(n), np.empty((n, tables, PROBES), np.int64)
    for table, turns in enumerate(signs(size, tables)):
        best, second = np.empty((ROTATIONS, n), np.int64), np.empty((ROTATIONS, n), np.int64)
        for r, rounds in enumerate(turns):
            turned = padded
            for sign in rounds:
                turned = hadamard(turned * sign)
            far = np.abs(turned)
            top = np.argmax(far, axis=1)
            far[rows, top] = -1
            after = np.argmax(far, axis=1)
            best[r] = 2 * top + (turned[rows, top] < 0)
            second[r] = 2 * after + (turned[rows, after] < 0)
        for probe in range(PROBES):
            key = np.full(n, table)
            for r in range(ROTATIONS):
                key = key * (2 * size) + (second[r] if probe == r + 1 else best[r])
            keys[:, table, probe] = key
    return keys.reshape(n, -1)


def compare(ids: np.ndarray, vectors: np.ndarray, copies: np.ndarray, keys: np.ndarray, key: int, chunk: np.ndarray, sides: tuple[int, int], cosine: float):
    """Links of the members of a tile: ids with their number of linked vectors, and links that connect them.

    A pair counts here only if it shares no smaller key than this one.
    """
    near = vectors @ vectors.T >= cosine
    np.fill_diagonal(near, False)
    a, b = np.nonzero(np.triu(near))
    mine = (np.minimum(chunk[a], chunk[b]) == sides[0]) & (np.maximum(chunk[a], chunk[b]) == sides[1])
    a, b = a[mine], b[mine]
    tables = np.where(keys < key, keys, -1).reshape(len(ids), -1, PROBES)
    for start in range(0, len(a), 1 << 16):
        part = slice(start, start + (1 << 16))
        left, right = tables[a[part]], tables[b[part]]
        before = np.zeros(len(left), bool)
        for i in range(PROBES):
            for j in range(PROBES):
                before |= ((left[:, :, i] == right[:, :, j]) & (left[:, :, i] >= 0)).any(axis=1)
        a[part][before] = -1
    a, b = a[a >= 0], b[a >= 0]
    found = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    roots, rest = np.full(len(ids), -1), near.any(axis=1)
    for first in np.flatnonzero(rest):
        if rest[first]:
            rest[first], turn, reached = False, 0, [first]
            while turn < len(reached):
                new = np.flatnonzero(near[reached[turn]] & rest)
                rest[new] = False
                reached += new.tolist()
                turn += 1
            roots[reached] = ids[first]
    kept = roots >= 0
    return ids[kept], found[kept].astype(np.int64), roots[kept]


def near_vectors(vectors: DataFrame, cosine: float = 0.93, tables: int = TABLES) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of `vectors` (vec_id, embedding, label).

    Vectors of equal label and length are linked at `cosine` or more; links
    are verified, and hashing finds nearly all of them. A vector that is null
    or zero, holds a null or non-finite component, or has a null label links
    with nothing. Equal vectors are compared as one and counted each;
    repeated rows count as equal vectors. Other columns are not read.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select("vec_id", "label", "embedding")
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)

    @F.pandas_udf("array<long>")
    def keyed(arrays: pd.Series) -> pd.Series:
        keys = pd.Series([None] * len(arrays), dtype=object)
        for _, same in arrays.groupby(arrays.map(len).to_numpy()).indices.items():
            for part in np.array_split(same, -(-len(same) // 4096)):
                keys.iloc[part] = list(bucket_keys(np.stack(arrays.iloc[part].to_list()), tables))
        return keys

    distinct = (
        rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & sound)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .withColumn("keys", keyed("embedding"))
        .checkpoint()
    )
    group = ["label", "width", "key"]
    filed = distinct.select("id", "label", F.size("embedding").alias("width"), F.explode(F.array_distinct("keys")).alias("key"))
    shared = filed.groupBy(group).agg(F.ceil(F.count("*") / TILE).alias("chunks"), F.count("*").alias("n")).where("n > 1").drop("n")
    tiles = (
        filed.join(shared, group)
        .withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
        .select("id", *group, "chunk", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))
        .join(distinct.select("id", "embedding", "copies", "keys"), "id")
    )
    tile = [*group, "low", "high"]

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_runs(batches, tile):
            for start, stop in run_bounds(frame, tile):
                run = frame.iloc[start:stop]
                own = np.stack(run["embedding"].to_list()).astype(float)
                own = own / np.abs(own).max(axis=1, keepdims=True)
                own /= np.linalg.norm(own, axis=1, keepdims=True)
                ids, links, roots = compare(
                    run["id"].to_numpy(), own, run["copies"].to_numpy(), np.stack(run["keys"].to_list()), run["key"].iloc[0],
                    run["chunk"].to_numpy(), (run["low"].iloc[0], run["high"].iloc[0]), cosine,
                )
                if len(ids):
                    yield pd.DataFrame({"a": ids, "b": roots, "links": links})

    found = tiles.repartition(*tile).sortWithinPartitions(*tile).mapInPandas(linked, "a long, b long, links long").checkpoint()
    known = (
        distinct.select("label", "embedding", "id", "copies")
        .join(found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links")), "id", "left")
        .join(connected_components(found).withColumnRenamed("node", "id"), "id", "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    return rows.join(known, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").cast("long").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
    )
