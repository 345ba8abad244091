"""Toxicity by a factorization machine over hashed terms.

Terms are a text's words, the beginnings of its words and, in scripts without
blanks, pairs of neighbouring characters, all as hashes. The machine has a
weight for each term and a short vector for each, whose products weigh every
pair of terms that a text has: an insult can count for more beside the mention
of a group. All labelled texts tell which terms stand out by their share of toxic
texts, and give each a first weight, so rare insults count too; a long text's
many neutral words add nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrail.llm.texts import blocks, bounded_sample, sections

# Labelled texts that the weights are fitted to, at most about; half of them toxic, if there are as many.
SAMPLE = 8_000
# A term is learned from this value of the chi-squared statistic on, over all labelled texts.
STANDS_OUT = 25.0
BEGINNINGS = (4, 5, 6)
FACTORS = 4
SLICE = 1 << 19
# Terms that a task counts before it hands them on.
HELD_TERMS = 1 << 20
# Slots for each label, and slots at most, that tell the texts their labels; a slot has four bits.
SLOTS_PER_LABEL = 64
MOST_SLOTS = 1 << 26
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
SIEVE = 20


@lru_cache(maxsize=1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    base = 0x9E3779B97F4A7C15
    up, down = (np.full(4 * SLICE + 64, b, np.uint64) for b in (base, pow(base, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def term_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Each term of lower-case UTF-8 text: the place where its word begins, and the hash."""
    up, down = powers()
    points = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(points) + 2, np.int8)
    inside[1:-1] = LETTERS[points]
    edges = np.diff(inside)
    starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum((points.astype(np.uint64) + np.uint64(1)) * up[: len(points)], out=sums[1:])
    places, hashes = [], []
    for length in (0, *BEGINNINGS):
        at = starts if not length else starts[stops - starts > length]
        ends = stops if not length else at + length
        places.append(at)
        hashes.append(((sums[ends] - sums[at]) * down[at] + np.uint64(length)) * np.uint64(0xBF58476D1CE4E5B9))
    # Characters of three bytes: scripts from the Indic ones on, of which many have no blanks.
    wide = (points >= 0xE0) & (points < 0xF0)
    at = np.flatnonzero(wide[:-5] & wide[3:-2])
    places.append(at)
    hashes.append(((sums[at + 6] - sums[at]) * down[at] + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9))
    hashes = np.concatenate(hashes)
    return np.concatenate(places), hashes ^ (hashes >> np.uint64(29))


def text_terms(texts: Sequence[str | None], only: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of texts: the index of the first, and each text's terms as (text, hash), some perhaps twice.

    `only`, a sorted array, leaves out other hashes.
    """
    sieve = None
    if only is not None:
        sieve = np.zeros(1 << SIEVE, bool)
        sieve[only >> np.uint64(64 - SIEVE)] = True
    data = [(text or "").lower() for text in texts]
    for start, stop in blocks(data, SLICE):
        whole = "\n".join(data[start:stop])
        parts = (part[at : at + SLICE] for part in sections(whole, SLICE) for at in range(0, len(part), SLICE)) if stop == start + 1 else [whole]
        for part in parts:
            coded = part.encode("utf-8", "replace")
            places, hashes = term_hashes(coded)
            if only is not None:
                near = np.flatnonzero(sieve[hashes >> np.uint64(64 - SIEVE)])
                near = near[np.isin(hashes[near], only)]
                places, hashes = places[near], hashes[near]
            begins = np.cumsum([0, *(len(text.encode("utf-8", "replace")) + 1 for text in data[start : stop - 1])])
            yield start, np.searchsorted(begins, places, side="right") - 1, hashes


class FactorizationMachine:
    """Weights and factors of the learned terms; gives the probability that a text is toxic."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms)
        self.bias, self.weights, self.factors = -5.0, np.zeros(len(terms)), np.zeros((len(terms), FACTORS))

    def presence(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(text, term) pairs, each once, for the terms that each text has."""
        found = [np.empty(0, np.int64)]
        for start, owner, hashes in text_terms(texts, self.terms):
            found.append((start + owner) * max(1, len(self.terms)) + np.searchsorted(self.terms, hashes))
        return np.divmod(np.unique(np.concatenate(found)), max(1, len(self.terms)))

    def margin(self, rows: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
        total = self.bias + np.bincount(rows, self.weights[columns], n)
        for factor in self.factors.T:
            total += (np.bincount(rows, factor[columns], n) ** 2 - np.bincount(rows, factor[columns] ** 2, n)) / 2
        return total

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(*self.presence(texts), len(texts)), -30, 30)))

    def fit(self, rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, toxic_share: float, first_weights: np.ndarray, steps: int = 300, rate: float = 0.05, decay: float = 1e-4) -> None:
        """Learn from the (text, term) pairs of a sample, sorted; `toxic_share` is that of all texts.

        Weights are drawn towards `first_weights`, which those of terms that the sample lacks keep.
        """
        n, width = len(toxic), len(self.terms)
        own = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
        share = np.clip(toxic_share, 1e-3, 1 - 1e-3)
        values = [np.zeros(1), first_weights.copy(), np.random.default_rng(5).normal(0, 0.05, self.factors.shape)]
        first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]

        def by_term(each: np.ndarray) -> np.ndarray:
            return np.bincount(columns, each, width)

        for step in range(1, steps + 1):
            bias, weights, factors = values
            sums = np.stack([np.bincount(rows, factor[columns], n) for factor in factors.T], axis=1)
            margin = bias + np.bincount(rows, (weights - (factors**2).sum(axis=1) / 2)[columns], n) + (sums**2).sum(axis=1) / 2
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) / n
            each = by_term(error[rows])
            paired = np.stack([by_term(side[rows]) for side in (error[:, None] * sums).T], axis=1)
            slopes = [error.sum(keepdims=True), each + decay * (weights - first_weights), paired - factors * each[:, None] + decay * factors]
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                values[i] = values[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
        self.bias = float(values[0][0] + np.log(share / (1 - share)) - np.log(own / (1 - own)))
        self.weights, self.factors = values[1], values[2]


def told_labels(documents: DataFrame, labels: DataFrame, n_labels: int) -> tuple[DataFrame, Callable[[pd.DataFrame], pd.DataFrame], DataFrame]:
    """Bring the labels to the texts: (text, slot) of all documents, what labels a batch of them, and the others.

    A hash of its id gives each document a slot. Where all documents of a slot have the same
    single label, or none, the slot tells it, and their texts stay where they are read. Only texts of
    the other slots are joined with the labels by id. The slots are of bounded size. A batch keeps the
    documents whose label is told, and like the others they have text and toxic, once for each label.
    """
    slots = min(MOST_SLOTS, 1 << max(10, (SLOTS_PER_LABEL * n_labels).bit_length()))
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots)).alias("slot")
    documents = documents.where("doc_id is not null")
    # Bits of a slot: 1 a document without label, 2 a clean one, 4 a toxic one; 2 and 4 one with several labels.
    kinds = labels.groupBy("doc_id").agg(F.when(F.count("*") > 1, 6).otherwise(2 + 2 * F.max("toxic")).cast("long").alias("kind"))
    found = documents.select("doc_id").join(kinds, "doc_id", "left").select(slot, F.coalesce("kind", F.lit(1).cast("long")).alias("kind"))
    words = found.groupBy(F.shiftright("slot", 4).alias("word")).agg(F.expr("bit_or(shiftleft(kind, cast(4 * (slot % 16) as int)))").alias("bits"))
    words = words.where(F.col("bits").bitwiseAND(F.lit(0x6666666666666666)) != 0).toPandas()
    table = np.zeros(slots // 16, np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def kinds_of(slot: pd.Series) -> np.ndarray:
        places = slot.to_numpy(np.int64)
        return shared.value[places >> 4] >> 4 * (places & 15) & 7

    def labelled(batch: pd.DataFrame) -> pd.DataFrame:
        kind = kinds_of(batch["slot"])
        told = (kind == 2) | (kind == 4)
        return pd.DataFrame({"text": batch["text"][told], "toxic": (kind[told] == 4).astype(np.int32)})

    @F.pandas_udf("boolean")
    def mixed(slot: pd.Series) -> pd.Series:
        return pd.Series(~np.isin(kinds_of(slot), (0, 1, 2, 4)))

    others = documents.select("doc_id", "text", slot).where(mixed("slot")).select("doc_id", "text")
    return documents.select("text", slot), labelled, others.join(labels, "doc_id").select("text", "toxic")


def count_terms(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """term, n and bad of batches of text and toxic; a term may come more than once."""
    held: list[pd.DataFrame] = []

    def added() -> pd.DataFrame:
        return pd.concat(held).groupby("term", as_index=False, sort=False).sum()

    for batch in batches:
        toxic = batch["toxic"].to_numpy()
        data = batch["text"].fillna("").tolist()
        for start, stop in blocks(data, 8 * SLICE):
            found = [(start + first + owner, hashes) for first, owner, hashes in text_terms(data[start:stop])]
            if not found:
                continue
            owner, hashes = (np.concatenate(side) for side in zip(*found))
            order = np.lexsort((owner, hashes))
            owner, hashes = owner[order], hashes[order]
            new = np.ones(len(owner), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
            term, at, n = np.unique(hashes[new], return_inverse=True, return_counts=True)
            held.append(pd.DataFrame({"term": term.view(np.int64), "n": n, "bad": np.bincount(at, toxic[owner[new]], len(term)).astype(np.int64)}))
            if sum(map(len, held)) > HELD_TERMS:
                held = [added()]
                if len(held[0]) > HELD_TERMS // 2:
                    yield held.pop()
    if held:
        yield added()


def term_counts(documents: DataFrame, labels: DataFrame, n_labels: int) -> DataFrame:
    """term, n and bad: how many labelled texts, and how many toxic ones, have each term."""
    texts, labelled, others = told_labels(documents, labels, n_labels)
    columns = "term long, n long, bad long"
    # Labelled and counted in one step, so that a task needs one Python worker.
    counts = texts.mapInPandas(lambda batches: count_terms(map(labelled, batches)), columns).union(others.mapInPandas(count_terms, columns))
    return counts.groupBy("term").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))


def learn_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorizationMachine:
    """Learn from `labels` (doc_id, toxic: 0 or 1) and the texts they belong to.

    Terms are counted in all labelled texts; weights are fitted to a bounded
    sample. Null labels are left out. The driver gets the terms that stand out, and which of
    them each sampled text has. Without toxic texts every text gets the same low score.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    sizes = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    bad, good = float(sizes.get(1, 0)), float(sizes.get(0, 0))
    total = bad + good
    miss = F.col("bad") * F.lit(good) - (F.col("n") - F.col("bad")) * F.lit(bad)
    outstanding = miss * miss * total / (F.lit(max(bad * good, 1.0)) * F.col("n") * (total - F.col("n") + 1))
    terms = term_counts(documents, labels, int(total)).where(outstanding >= STANDS_OUT).toPandas().sort_values("term", key=lambda t: t.to_numpy().view(np.uint64))
    model = FactorizationMachine(terms["term"].to_numpy(np.int64).view(np.uint64))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    chosen = bounded_sample(labels.where("toxic = 1"), "doc_id", sample // 2).union(bounded_sample(labels.where("toxic = 0"), "doc_id", sample // 2))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, columns = shared.value.presence(batch["text"].tolist())
            parts = np.split(columns, np.searchsorted(rows, np.arange(1, len(batch))))
            yield pd.DataFrame({"toxic": batch["toxic"], "terms": parts[: len(batch)]})

    seen = texts.mapInPandas(present, "toxic int, terms array<long>").toPandas()
    if len(seen):
        # Rows arrive in any order; sorted, they give the same sums in every run.
        seen = sorted(zip(seen["toxic"], map(tuple, seen["terms"])))
        columns = np.array([term for _, own in seen for term in own], np.int64)
        rows = np.repeat(np.arange(len(seen)), [len(own) for _, own in seen])
        odds = np.log((terms["bad"] + 0.5) / (bad + 1)) - np.log((terms["n"] - terms["bad"] + 0.5) / (good + 1))
        # A word and its beginnings say the same thing, so each has its part of the odds.
        model.fit(rows, columns, np.array([toxic for toxic, _ in seen], float), bad / total, odds.to_numpy(float) / (1 + len(BEGINNINGS)))
    return model


def toxicity_of(spark: SparkSession, model: FactorizationMachine):
    """A column function: the probability that a text is toxic; null and empty texts get that of a text without learned terms."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.tolist()))

    return scored
