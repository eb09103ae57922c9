"""Best-fit packing of tokenised documents into training sequences.

Packing is planned on the histogram of piece lengths, which never has more
entries than a sequence has tokens.  The plan says which ranks within each
length go to which sequences; pieces then take their slots by joining on
their rank within their length.
"""

from __future__ import annotations

import bisect
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailhouse.llm.ranks import number_within
from retailhouse.llm.text import stored, text_or_empty

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# How byte-level vocabularies cut a text into the parts that merges stay within.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The splitter of the rank encoder overflows on white space of some 100,000 characters.
LONG_SPACE = re.compile(r"\s{1000}")


class Encoder:
    """Encodes texts with a byte-level vocabulary whose ids follow the order of its merges.

    The rank encoder takes a third of the time of the vocabulary's own
    library, for the same ids.  Texts with the name of a special token or with
    very long white space go through that library.
    """

    def __init__(self, tokenizer_path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        # the vocabulary writes printable Latin-1 bytes as themselves, the others as the characters from 256 on
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in printable]
        byte_of = dict(zip(map(chr, [*printable, *range(256, 256 + len(others))]), printable + others, strict=True))
        ranks = {bytes(map(byte_of.__getitem__, token)): rank
                 for token, rank in self.tokenizer.get_vocab().items() if token not in self.special}
        self.by_rank = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        if LONG_SPACE.search(text) or any(name in text for name in self.special):
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids)
        else:
            ids = self.by_rank.encode_to_numpy(text, disallowed_special=())
        return ids.astype("<u4").tobytes()


@cache
def _encoder(tokenizer_path: str) -> Encoder:
    """One encoder per Python worker, which later tasks of that worker find ready."""
    return Encoder(tokenizer_path)


def tokenize_pieces(text: Column | str, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> Column:
    """Per text, an array of pieces (piece, start, length, ids) of at most `size` tokens.

    A document is its ids and a closing 0.  Only one that is longer than
    `size` is cut; then its first piece takes the remainder.  An empty or
    missing text is one piece of one token.
    """
    @F.pandas_udf("array<struct<piece: int, start: long, length: long, ids: binary>>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = _encoder(tokenizer_path)
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for texts in batches:
            out = []
            for text in texts:
                ids = encoder.encode(text) + end
                n = len(ids) // 4
                edges = [0, *range(n % size or size, n, size), n] if n > size else [0, n]
                out.append([{"piece": i, "start": a, "length": b - a, "ids": ids[4 * a:4 * b]}
                            for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))])
            yield pd.Series(out)

    return pieces(text_or_empty(text))


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Plan slots for `counts` pieces of each length: (length, first rank, pieces, first sequence, offset).

    Lengths are taken from the longest down.  Each goes to the open sequences
    with the least room that still fits it, all of them at once, and to new
    sequences when none has room.
    """
    slots, sequences = [], 0
    open_by_room: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in open_by_room:
                open_by_room[room] = []
                bisect.insort(rooms, room)
            open_by_room[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room]
                    rooms.pop(at)
                taken = min(n, left)
                leave(room, first + taken, n - taken)
            else:
                room, first = size, sequences
                taken = -(-left // (size // length))
                sequences += taken
            slots.append((length, rank, taken, first, size - room))
            leave(room - length, first, taken)
            rank, left = rank + taken, left - taken
    return slots


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces of doc_id, piece and length, in as few sequences as best fit finds.

    The given table is read twice, so it should be stored.  Repeated rows are
    packed each for itself.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = pieces.sparkSession.createDataFrame(
        plan_sequences(counts, size), "slot_length long, first_rank long, pieces long, first_sequence long, offset long")
    ranked = number_within(pieces, "length", ["doc_id", "piece"], "rank", max(counts.values(), default=0))
    # the plan is bounded by the sequence size, whatever the number of documents
    fits = ((F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first_rank"))
            & (F.col("rank") < F.col("first_rank") + F.col("pieces")))
    return (ranked.join(F.broadcast(slots), fits)
            .select(*pieces.columns, (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
                    "offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per piece of each document: doc_id, piece, start, length, ids_crc32, sequence_id and offset."""
    pieces = (docs.select("doc_id", F.explode(tokenize_pieces("text", tokenizer_path)).alias("p"))
              .select("doc_id", "p.piece", "p.start", "p.length", F.crc32("p.ids").alias("ids_crc32")))
    return pack(stored(pieces, "pieces"))
