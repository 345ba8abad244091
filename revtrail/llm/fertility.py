"""Quality rules on how a public tokeniser takes a text.

Prose gives a vocabulary long tokens of many kinds. Text that falls apart
into short tokens or single bytes, or that repeats a few tokens, is encoded
text, symbols, headings or filler. The accepted bands depend on the script.
Counts of words, symbols and repeats go with the verdict.
"""

from __future__ import annotations

from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from revtrail.llm.texts import sections
from revtrail.llm.vocabularies import rank_encoding, vocabulary_path

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 20  # percent of the words


class Band(NamedTuple):
    """What is accepted: characters per token from and to, share of byte tokens to, bits of token entropy from.

    The bits are one number, or one for each of ENTROPY_AT, as longer texts reach more.
    """

    shortest: float
    longest: float
    bytes_share: float
    entropy: float | tuple[float, ...]


# Numbers of tokens.
ENTROPY_AT = (16, 24, 32, 48, 64, 128, 256, 512, 1024, 2048, 4096)
# Four standard deviations below the mean of good labelled texts of about that many tokens.
LATIN_ENTROPY = (3.0, 3.5, 3.8, 4.25, 4.87, 5.43, 5.8, 6.11, 6.3, 6.44, 6.54)
# By the script of most letters, with its first and last code point.
SCRIPTS = {
    "latin": (0x41, 0x24F),
    "greek": (0x370, 0x3FF),
    "cyrillic": (0x400, 0x52F),
    "semitic": (0x590, 0x77F),
    "devanagari": (0x900, 0x97F),
    "indic": (0x980, 0xDFF),
    "thai": (0xE00, 0xE7F),
    "east_asian": (0x2E80, 0xD7FF),
}
# Between what prose reaches and what random words of the same letters do. In the scripts of "indic" and
# "other" both fall apart into bytes, so there only the entropy tells.
BANDS = {
    "latin": Band(1.75, 12.0, 0.15, LATIN_ENTROPY),
    "greek": Band(1.45, 12.0, 0.1, 5.0),
    "cyrillic": Band(1.8, 12.0, 0.1, 5.0),
    "semitic": Band(1.5, 12.0, 0.2, 5.0),
    "devanagari": Band(0.82, 12.0, 0.35, 4.4),
    "indic": Band(0.3, 12.0, 0.9, 4.4),
    "thai": Band(1.07, 12.0, 0.2, 4.5),
    "east_asian": Band(0.68, 8.0, 0.35, 4.5),
    "other": Band(0.25, 16.0, 1.0, 4.0),
}
# Texts with fewer tokens vary more, so their tokens may be shorter and more of them bytes.
SHORT = 64
SLACK = 4.0


def script_of(text: str) -> str:
    """The script that most letters of the text belong to, by code point; without letters, latin."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    counts = {name: int(np.count_nonzero((points >= first) & (points <= last))) for name, (first, last) in SCRIPTS.items()}
    best = max(counts, key=counts.get)
    small = points | np.uint32(0x20)
    letters = np.count_nonzero((points >= 0x80) | ((small >= 0x61) & (small <= 0x7A)))
    return best if 2 * counts[best] >= letters else "other"


def repeated_words(hashes: np.ndarray, window: int = WINDOW) -> int:
    """How many words lie in windows of words that occur twice or more."""
    if len(hashes) <= window:
        return 0
    mixed = np.zeros(len(hashes) - window + 1, np.uint64)
    for i in range(window):
        mixed = (mixed ^ hashes[i : len(hashes) - window + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    _, which, counts = np.unique(mixed, return_inverse=True, return_counts=True)
    if counts.max() == 1:
        return 0
    edges = np.zeros(len(hashes) + 1, np.int64)
    again = np.flatnonzero(counts[which] > 1)
    edges[again] += 1
    np.subtract.at(edges, again + window, 1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def word_counts(text: str) -> dict:
    """Words, their characters, symbols, lines that repeat an earlier one, and repeated words."""
    hashes = [np.empty(0, np.uint64)]
    for part in sections(text):
        words = part.encode("utf-8", "replace").split()
        hashes.append(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64))
    chars = len(text) - sum(map(text.count, BLANKS))
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    hashes = np.concatenate(hashes)
    return {
        "n_words": len(hashes),
        "word_chars": chars,
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(hashes),
    }


def token_measures(text: str, encoding: tiktoken.Encoding, byte_ids: np.ndarray) -> dict:
    """Tokens, characters per token, share of tokens that are part of a character, and entropy in bits."""
    counts = np.zeros(encoding.n_vocab, np.int64)
    for part in sections(text):
        ids, n = np.unique(encoding.encode_to_numpy(part, disallowed_special=()), return_counts=True)
        counts[ids] += n
    total = int(counts.sum())
    seen = counts[counts > 0] / max(total, 1)
    return {
        "n_tokens": total,
        "token_chars": len(text) / max(total, 1),
        "byte_share": int(counts[byte_ids].sum()) / max(total, 1),
        "entropy": float(-(seen * np.log2(seen)).sum()) if total else 0.0,
    }


def least_entropy(n_tokens: int, band: Band) -> float:
    """The bits that a text of so many tokens needs; short texts need fewer, as they cannot have more."""
    if isinstance(band.entropy, tuple):
        return min(float(np.interp(np.log2(n_tokens), np.log2(ENTROPY_AT), band.entropy)), 0.8 * float(np.log2(n_tokens)))
    return min(band.entropy, 0.72 * float(np.log2(n_tokens)))


def in_band(tokens: dict, band: Band) -> bool:
    """Whether the measures lie in the band; a text without tokens has none."""
    n = tokens["n_tokens"]
    if not n:
        return False
    slack = SLACK * max(0.0, n**-0.5 - SHORT**-0.5)
    return bool(
        band.shortest * (1 - slack) <= tokens["token_chars"] <= band.longest
        and tokens["byte_share"] <= band.bytes_share + slack
        and tokens["entropy"] >= least_entropy(n, band)
    )


COLUMNS = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long", "base_failed": "boolean",
    "n_tokens": "long", "token_chars": "double", "byte_share": "double", "entropy": "double", "script": "string", "kept": "boolean",
}


def quality_rules(spark: SparkSession, ranks_path: str | None = None, bands: dict[str, Band] | None = None):
    """A column function: a struct of COLUMNS for a text.

    base_failed marks texts with few words or many repeated ones; kept, those
    that pass and lie in their script's band. A null text counts as empty.
    """
    ranks = spark.sparkContext.broadcast(Path(ranks_path or vocabulary_path("byte_bpe_multi_50k.tiktoken")).read_text())
    bands = bands or BANDS

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in COLUMNS.items()))
    def judged(texts: pd.Series) -> pd.DataFrame:
        encoding = rank_encoding(ranks.value)
        byte_ids = np.array([encoding.encode_single_token(bytes([b])) for b in range(128, 256)])
        rows = []
        for text in texts:
            text = text or ""
            row = word_counts(text)
            row["base_failed"] = row["n_words"] < LEAST_WORDS or 100 * row["n_repeat_words"] > MOST_REPEATED * row["n_words"]
            row |= token_measures(text, encoding, byte_ids) | {"script": script_of(text)}
            row["kept"] = not row["base_failed"] and in_band(row, bands[row["script"]])
            rows.append(row)
        return pd.DataFrame(rows, columns=list(COLUMNS))

    return judged
