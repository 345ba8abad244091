"""Text quality by compression: a text that compresses better beside good text than beside bad is good.

Two zstandard dictionaries are filled with labelled text, one good and one
bad. Each text is compressed with both, section by section, and the
difference of the sizes relative to their sum becomes a probability by a
logistic curve fitted to other labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrail.llm.texts import bounded_sample, sections
from revtrail.workspace import ensure_checkpoint_dir

# Labelled texts to learn from, at most about; each is used whole.
SAMPLE = 3_000
SECTION = 4_000
LEVEL = 9
# Differences beyond this say no more; copies of learned text reach far beyond.
FAR = 0.15


class CompressionClassifier:
    """Two dictionaries and the curve that turns their difference into a probability."""

    def __init__(self, good: bytes, bad: bytes):
        self.good, self.bad = good, bad
        self.slope, self.middle = 0.0, 0.0

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """One for each dictionary, made once in each worker."""
        made = []
        for content in (self.good, self.bad):
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            # The level's own window and tables would forget the beginning of a large dictionary.
            reach = min(27, max(18, (len(content) + SECTION).bit_length()))
            # With its size, a small dictionary is searched for shorter matches.
            settings = zstandard.ZstdCompressionParameters.from_level(LEVEL, dict_size=len(content), window_log=reach, chain_log=reach, hash_log=reach)
            held.precompute_compress(compression_params=settings)
            made.append(zstandard.ZstdCompressor(dict_data=held, write_content_size=False, write_dict_id=False))
        return made

    def difference(self, text: str | None) -> float:
        """From -FAR to FAR, positive for text more like the good: bad size less good size, over their sum."""
        good = bad = 0
        for part in sections((text or "").encode("utf-8", "replace"), SECTION):
            good += len(self._compressors[0].compress(part))
            bad += len(self._compressors[1].compress(part))
        return min(FAR, max(-FAR, (bad - good) / (bad + good)))

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        differences = np.fromiter(map(self.difference, texts), float, len(texts))
        return 1 / (1 + np.exp(-np.clip(self.slope * (differences - self.middle), -30, 30)))

    def calibrate(self, x: np.ndarray, good: np.ndarray, good_share: float) -> None:
        """Fit the curve to the differences `x` by Newton's method; `good_share` is that of all texts, not of these."""
        spread = x.std() or 1.0
        design = np.column_stack([np.ones(len(x)), (x - x.mean()) / spread])
        weight = np.where(good == 1, good_share / max(good.mean(), 1e-9), (1 - good_share) / max(1 - good.mean(), 1e-9))
        curve = np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
            slope = design.T @ (weight * (good - p)) - 1e-2 * curve
            curve += np.linalg.solve((design * (weight * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), slope)
        self.slope = curve[1] / spread
        self.middle = x.mean() - curve[0] / self.slope if self.slope else 0.0


def learn_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> CompressionClassifier:
    """Learn from the whole texts of a bounded sample of `labels` (doc_id, quality: 1 good, 0 bad).

    Half of the sample fills the dictionaries, half fits the curve, of which
    the driver gets only the differences. Null labels and texts are left out.
    Unless both halves have texts of both kinds, every text gets 0.5.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("doc_id is not null and quality in (0, 1)")
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    chosen = bounded_sample(labels.where("quality = 1"), "doc_id", sample // 2).union(bounded_sample(labels.where("quality = 0"), "doc_id", sample // 2))
    order = F.xxhash64(F.lit("order"), "doc_id")
    texts = documents.where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "quality", order.alias("order")).checkpoint()
    filling = texts.where("order % 2 = 0").toPandas().sort_values(["order", "text"])
    good, bad = ("\n".join(filling[filling["quality"] == q]["text"]).encode("utf-8", "replace") for q in (1, 0))
    model = CompressionClassifier(good or b"good text", bad or b"bad text")
    if good and bad:
        shared = spark.sparkContext.broadcast(model)

        def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"x": batch["text"].map(shared.value.difference).astype(float), "quality": batch["quality"]})

        rest = texts.where("order % 2 != 0").mapInPandas(compared, "x double, quality int").toPandas().sort_values(["x", "quality"])
        if rest["quality"].nunique() == 2:
            model.calibrate(rest["x"].to_numpy(), rest["quality"].to_numpy(), share)
    return model


def quality_of(spark: SparkSession, model: CompressionClassifier):
    """A column function: the probability that a text is good; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.tolist()))

    return scored
