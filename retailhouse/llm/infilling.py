"""Fill-in-the-middle: texts rearranged so that a model learns to write what belongs between two parts.

A text is cut into a prefix, a middle and a suffix, and the middle moves to
the end.  Both orders come from the same buffer: sentinels are inserted at the
cuts, and two neighbouring blocks then change places by three reversals.
Running the same rotation backwards and deleting the sentinels restores the
text exactly.

A document's cuts and order depend on its doc_id and the seed alone, so a
rerun gives the same rows.  A missing text counts as empty, a missing doc_id as
an empty one.  Empty texts, and texts that contain a sentinel themselves, stay
as they are.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailhouse.llm.text import text_or_empty

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
# Shares in percent: texts that are rearranged at all, and those of them that start with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20

CUT = "n long, form string, prefix_chars long, middle_chars long, output string"


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Swap the blocks buffer[start:middle] and buffer[middle:end] in place, each block keeping its order."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def cuts(text: str, doc_id: str, seed: int) -> tuple[str, int, int]:
    """The form of a text and where its prefix and its middle end, in code points."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    first, second = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    marked = any(mark.decode() in text for mark in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or h3 % 100 >= REARRANGED:
        return PLAIN, 0, 0
    return (SPM if h4 % 100 < SUFFIX_FIRST else PSM), first, second


def rearrange(text: str, form: str, first: int, second: int) -> str:
    """The text as the model reads it: <P>prefix<S>suffix<M>middle, or <S>suffix<P>prefix<M>middle."""
    if form == PLAIN:
        return text
    buffer = bytearray(text.encode())
    first_byte = len(text[:first].encode())
    second_byte = first_byte + len(text[first:second].encode())
    for at, mark in ((second_byte, SUFFIX), (first_byte, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    middle, suffix = first_byte + len(PREFIX), second_byte + len(PREFIX) + len(MIDDLE)
    exchange(buffer, middle if form == PSM else 0, suffix, len(buffer))
    return buffer.decode()


def restore(output: str, form: str) -> str:
    """The text that ``rearrange`` was given."""
    if form == PLAIN:
        return output
    buffer = bytearray(output.encode())
    exchange(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE if form == PSM else PREFIX), len(buffer))
    for mark in (PREFIX, MIDDLE, SUFFIX):
        at = buffer.index(mark)
        del buffer[at:at + len(mark)]
    return buffer.decode()


def cut_texts(text: Column | str, doc_id: Column | str, seed: int = 1) -> Column:
    """Per text a struct of its length n, its form, the lengths of prefix and middle, and the rearranged output."""
    @F.pandas_udf(CUT)
    def apply(texts: pd.Series, ids: pd.Series) -> pd.DataFrame:
        rows = []
        for value, doc in zip(texts, ids, strict=True):
            form, first, second = cuts(value, doc, seed)
            sizes = (None, None) if form == PLAIN else (first, second - first)
            rows.append((len(value), form, *sizes, rearrange(value, form, first, second)))
        columns = ["n", "form", "prefix_chars", "middle_chars", "output"]
        return pd.DataFrame(rows, columns=columns).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return apply(text_or_empty(text), F.coalesce(key.cast("string"), F.lit("")))


@F.pandas_udf(T.StringType())
def restored_texts(output: pd.Series, form: pd.Series) -> pd.Series:
    """The original of each rearranged text."""
    return pd.Series([restore(*pair) for pair in zip(output, form, strict=True)], dtype=object)


def rearrange_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """One row per document: doc_id, n, form, prefix_chars, middle_chars (null if plain) and the output text."""
    return docs.select("doc_id", cut_texts("text", "doc_id", seed).alias("cut")).select("doc_id", "cut.*")


def infilling_report(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The cuts of every document, with digests of its output and of the text restored from it."""
    made = rearrange_documents(docs, seed)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_texts("output", "form"), 256).alias("restored_sha256"))
