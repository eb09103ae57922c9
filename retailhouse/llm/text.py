"""Words, shingles and stored intermediate tables shared by the text operators.

A word is a run of characters other than the six ASCII white-space
characters; that is exactly how ``bytes.split`` cuts UTF-8 text.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailhouse.config import new_location

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd multipliers that give each position of a shingle its own weight.
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                         0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame below the shared work folder and read it back, so that no later job repeats its work."""
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that sums of hashes behave like fresh hashes."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word, with the letters A-Z lower-cased."""
    words = text.encode().lower().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def shingles(text: str, width: int = 5) -> np.ndarray:
    """The sorted distinct hashes of all runs of `width` words; a shorter text is one shingle, an empty one has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total += words[i:len(words) - width + 1 + i] * _MULTIPLIERS[i % len(_MULTIPLIERS)]
        total = mix(total)
    return np.unique(total)
