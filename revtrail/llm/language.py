"""Language identification by naive Bayes over hashed character trigrams.

The probability of the best language only compares it with the others, so it
is near one for any longer text, also in a language that was never learned.
The fit tells those apart: it compares the text's mean log-probability per
trigram with what labelled texts of that language reach.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrail.llm.texts import blocks, bounded_sample

BUCKETS = 1 << 16
# Rows to learn from, at most about.
SAMPLE = 20_000
UNKNOWN = "und"
SLICE = 1 << 20
# One labelled text in so many is held back to see what texts of its language reach.
HELD_BACK = 4
# How far below its language's median a text may lie, per trigram: so many times as far as all but
# one in a hundred labelled texts do, and at least this far.
SLACK = 2.0
LEAST_SLACK = 1.0
# Standard errors by which a short text's mean may be lower still.
ERRORS = 4.0


def trigrams(text: str) -> np.ndarray:
    """The bucket of each three characters of the text in lower case, a blank at either end.

    Texts can be joined with NUL between them: trigrams that hold one get
    bucket BUCKETS, which has no weight.
    """
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    first, second, third = points[:-2], points[1:-1], points[2:]
    mixed = (first * np.uint32(0x9E3779B1)) ^ (second * np.uint32(0x85EBCA6B)) ^ (third * np.uint32(0xC2B2AE35))
    mixed = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    return np.where((first != 0) & (second != 0) & (third != 0), mixed, BUCKETS)


def bucket_sums(texts: Sequence[str], weights: np.ndarray) -> np.ndarray:
    """For each text the sum of its trigrams' rows of `weights`, which has BUCKETS + 1 rows."""
    sums = np.zeros((len(texts), weights.shape[1]))
    for start, stop in blocks(texts, SLICE):
        if stop - start == 1 and len(texts[start]) > SLICE:
            text = f" {texts[start].lower()} ".replace("\0", " ")
            for at in range(0, len(text) - 2, SLICE):
                sums[start] += weights[trigrams(text[at : at + SLICE + 2])].sum(axis=0)
            continue
        own = [f" {text.lower()} ".replace("\0", " ") for text in texts[start:stop]]
        begins = np.cumsum([0, *(len(text) + 1 for text in own[:-1])])
        sums[start:stop] = np.add.reduceat(weights[trigrams("\0".join(own) + "\0\0")], begins, axis=0)
    return sums


class LanguageModel:
    """Log-probabilities of trigram buckets by language, broadcast to the workers."""

    def __init__(self, languages: Sequence[str], counts: np.ndarray, documents: np.ndarray):
        self.languages = np.array([*languages, UNKNOWN], object)
        smooth = counts + 0.1
        self.weights = np.zeros((BUCKETS + 1, len(languages)), np.float32)
        self.weights[:BUCKETS] = np.log(smooth / smooth.sum(axis=0)) if len(languages) else smooth
        self.prior = np.log(documents / max(documents.sum(), 1)) if len(languages) else documents
        shares, logs = np.exp(self.weights[:BUCKETS]), self.weights[:BUCKETS]
        self.deviation = np.sqrt(np.maximum((shares * logs**2).sum(axis=0) - (shares * logs).sum(axis=0) ** 2, 0))
        # Until texts held back say more: what a text of evenly drawn trigrams would reach.
        self.floors = np.full(len(languages), -np.log(BUCKETS))

    def means(self, texts: Sequence[str]) -> np.ndarray:
        """For each text and language, the mean log-probability of the text's trigrams."""
        return bucket_sums(texts, self.weights) / np.maximum([[len(text)] for text in texts], 1)

    def set_floors(self, language: np.ndarray, means: np.ndarray) -> None:
        """Learn what is accepted from the languages, by index, and means of labelled texts that were held back."""
        medians = {i: np.median(means[language == i]) for i in np.unique(language)}
        if medians:
            below = np.array([medians[i] for i in language]) - means
            slack = max(LEAST_SLACK, SLACK * np.quantile(below, 0.99))
            self.floors[list(medians)] = np.array(list(medians.values())) - slack

    def predict(self, texts: Sequence[str | None]) -> pd.DataFrame:
        """lang, score and fit; `und`, 0 and 0 for texts without a letter.

        score is the probability of the language among those learned. fit is
        negative for texts too unlike the labelled ones of that language.
        """
        texts = [text or "" for text in texts]
        known = np.array([len(self.prior) > 0 and any(map(str.isalpha, text)) for text in texts], bool)
        best, score, fit = np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts))
        if known.any():
            lengths = np.array([len(text) for text, k in zip(texts, known) if k])
            sums = bucket_sums([text for text, k in zip(texts, known) if k], self.weights)
            logs = sums + self.prior
            best[known] = own = logs.argmax(axis=1)
            score[known] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            fit[known] = sums[np.arange(len(own)), own] / lengths - self.floors[own] + ERRORS * self.deviation[own] / np.sqrt(lengths)
        return pd.DataFrame({"lang": self.languages[best], "score": score, "fit": fit})


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from the texts of a bounded sample of `labelled` (doc_id, text, lang) with a language.

    The driver gets two counts at most for each bucket and language that occur,
    and one number for each text held back. Those texts are judged by a model
    without them; the model returned has learned from all.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (lang, held), texts in batch.groupby(["lang", "held"])["text"]:
                counts = np.zeros(BUCKETS + 1, np.int64)
                for text in texts:
                    text = f" {text.lower()} ".replace("\0", " ")
                    for at in range(0, len(text) - 2, SLICE):
                        counts += np.bincount(trigrams(text[at : at + SLICE + 2]), minlength=BUCKETS + 1)
                seen = np.flatnonzero(counts[:BUCKETS])
                yield pd.DataFrame({"lang": lang, "held": held, "bucket": seen, "n": counts[seen]})
                yield pd.DataFrame({"lang": [lang], "held": [held], "bucket": [-1], "n": [len(texts)]})

    usable = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    held = F.pmod(F.xxhash64(F.lit("held"), "doc_id"), F.lit(HELD_BACK)) == 0
    chosen = bounded_sample(usable, "doc_id", sample).select("text", "lang", held.alias("held"))
    found = (
        chosen.mapInPandas(counted, "lang string, held boolean, bucket int, n long")
        .groupBy("lang", "held", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(found["lang"].unique())
    index = {lang: i for i, lang in enumerate(languages)}
    counts = np.zeros((2, BUCKETS + 1, len(languages)))
    # Bucket -1, the number of texts, is the last row.
    counts[found["held"].to_numpy(np.int64), found["bucket"], found["lang"].map(index).to_numpy(np.int64)] = found["n"]
    both = counts.sum(axis=0)
    model = LanguageModel(languages, both[:BUCKETS], both[-1])
    if counts[0].any() and counts[1].any():
        # A language whose texts are all held back can't be judged by the others'.
        trial = labelled.sparkSession.sparkContext.broadcast(LanguageModel(languages, counts[0][:BUCKETS], np.maximum(counts[0][-1], 1)))

        def reached(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                language = batch["lang"].map(index).to_numpy(np.int64)
                yield pd.DataFrame({"language": language, "mean": trial.value.means(batch["text"].tolist())[np.arange(len(batch)), language]})

        judged = [lang for lang in languages if counts[0][-1, index[lang]]]
        means = chosen.where(F.col("held") & F.col("lang").isin(judged)).mapInPandas(reached, "language int, mean double").toPandas()
        model.set_floors(means["language"].to_numpy(), means["mean"].to_numpy())
    return model


def language_of(spark: SparkSession, model: LanguageModel):
    """A column function: struct(lang, score, fit) of a text column, null and letterless texts being `und`."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, fit double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts.tolist())

    return predicted
