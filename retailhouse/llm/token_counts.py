"""Token counts under a unigram model, with shared prefixes scored once.

The distinct words of a batch are visited in sorted order, which is the
order of a walk over their trie: the forward scores of a shared prefix are
still there when the next word arrives, and only its new characters are
scored.  Each word's count is remembered for the texts that hold it.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailhouse.llm.text import text_or_empty

WORD_START = "▁"
CACHED_WORDS = 600_000


def piece_scores(model_path: str) -> dict[str, float]:
    """Log-probabilities of a vocabulary's pieces.

    The files list pieces from frequent to rare but hold no frequencies, so
    these follow Zipf's law over the rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


def count_tokens(words: list[str], scores: dict[str, float]) -> dict[str, int]:
    """The number of pieces in the most likely split of each distinct word.

    A character that no piece covers costs one token per UTF-8 byte, each
    less likely than any piece.  Of equally likely splits the one with fewer
    tokens counts.
    """
    longest = max(map(len, scores), default=1)
    byte_score = min(scores.values(), default=0.0) - 10
    counts: dict[str, int] = {}
    forward, previous = [(0.0, 0)], ""
    for word in sorted(WORD_START + word for word in set(words)):
        shared = len(os.path.commonprefix((previous, word)))
        del forward[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            n_bytes = len(word[end - 1].encode())
            score, less = forward[end - 1]
            best = (score + n_bytes * byte_score, less - n_bytes)
            for start in range(max(0, end - longest), end):
                piece = scores.get(word[start:end])
                if piece is not None:
                    score, less = forward[start]
                    best = max(best, (score + piece, less - 1))
            forward.append(best)
        counts[word[1:]] = -forward[-1][1]
        previous = word
    return counts


def token_count(text: Column | str, model_path: str) -> Column:
    """Per text, a struct of its number of words (split at white space) and of tokens; an empty text has none."""
    @F.pandas_udf("n_words long, n_tokens long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores, known = piece_scores(model_path), {}
        for texts in batches:
            split = [text.split() for text in texts]
            if len(known) > CACHED_WORDS:
                known.clear()
            known.update(count_tokens([word for words in split for word in words if word not in known], scores))
            yield pd.DataFrame({"n_words": [len(words) for words in split],
                                "n_tokens": [sum(map(known.__getitem__, words)) for words in split]})

    return counted(text_or_empty(text))


def token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """One row per document: doc_id, n_words and n_tokens."""
    return docs.select("doc_id", token_count("text", model_path).alias("found")).select("doc_id", "found.*")
