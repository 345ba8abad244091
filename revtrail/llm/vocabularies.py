"""Public byte-level vocabularies as rank files, shared by the operators that only count or cut tokens."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

# How byte-level vocabularies split a text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def vocabulary_path(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def rank_encoding(ranks_text: str, end_of_text: str | None = None) -> tiktoken.Encoding:
    """An encoding from lines of `base64-token rank`, one for each worker process.

    `end_of_text`, if given, is the string of the one special token, whose id
    follows the last rank.
    """
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks_text.splitlines())}
    special = {end_of_text: len(ranks)} if end_of_text else {}
    return tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
