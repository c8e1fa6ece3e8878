"""Best-fit packing of tokenized documents into fixed-length training sequences.

Documents are tokenized and cut into pieces no longer than a sequence.  Best-fit
decreasing places the longest pieces first, each into the open sequence with the
least room that still takes it.  Pieces of one length are interchangeable, so the
plan needs only the number of pieces per length: at most ``capacity`` numbers reach
the driver, whatever the size of the corpus, and a segment tree over remaining
capacities finds the tightest open sequence in logarithmic time.  The plan's ranges
are then looked up by every piece in parallel.  The result is the packing that a
one-by-one best-fit decreasing of the whole corpus gives.

A null text counts as empty; an empty document is its end token alone.  Repeated rows
are packed as often as they occur.  A special token's string inside a text becomes that token.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.llm.shared import documents, number_within

CAPACITY = 1024
END_TOKEN = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the byte-level vocabulary's tokenizer splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoder(path: str):
    """The tokenizer of a rank file (one per Python worker).  The JSON file of the same name beside it
    lists the special tokens."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as whole:
        special = {token["content"]: token["id"] for token in json.load(whole)["added_tokens"]}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def whole_encoder(path: str):
    """The same tokenizer from the JSON file beside the rank file: slower, but without limits on a text's form."""
    import tokenizers

    return tokenizers.Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def ids_of(text: str, vocabulary: str) -> list[int]:
    """The token ids of a text; special tokens' strings become single ids."""
    try:
        return encoder(vocabulary).encode(text, allowed_special="all")
    except ValueError:  # runs of some hundred thousand blanks overflow the splitting pattern's stack
        return whole_encoder(vocabulary).encode(text, add_special_tokens=False).ids


class RoomTree:
    """A segment tree over remaining capacities 0..capacity that marks which occur."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.marks = [False] * (2 * self.leaves)

    def mark(self, room: int, occurs: bool) -> None:
        node = room + self.leaves
        self.marks[node] = occurs
        while node > 1:
            node //= 2
            self.marks[node] = self.marks[2 * node] or self.marks[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least marked room that is ``length`` or more."""
        node = length + self.leaves
        while not self.marks[node]:
            while node & 1:  # a right child: everything to the right lies above
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.marks[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Best-fit decreasing for ``counts[length]`` pieces of each length.

    Returns rows (length, first, per_sequence, sequence, offset), sorted: the pieces of
    that length numbered from ``first`` fill sequences from ``sequence`` on, ``per_sequence``
    to each, starting at ``offset``.
    """
    tree, open_at, plan, opened = RoomTree(capacity), [[] for _ in range(capacity + 1)], [], 0

    def leave(room: int, first: int, number: int) -> None:
        if number and room:
            open_at[room].append((first, number))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        placed, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, number = capacity, -(-left // (capacity // length))
                first, opened = opened, opened + number
            else:
                first, number = open_at[room].pop()
                tree.mark(room, bool(open_at[room]))
            each = min(room // length, left)
            filled = min(number, left // each)
            plan.append((length, placed, each, first, capacity - room))
            leave(room - each * length, first, filled)
            leave(room, first + filled, number - filled)
            placed, left = placed + filled * each, left - filled * each
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY,
                     end_token: int = END_TOKEN) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32 (of the ids as little-endian
    32-bit numbers).  Only a document longer than a sequence is cut; its first piece takes the
    remainder, so all others are full."""

    @F.arrow_udf("struct<tokens: bigint, sums: array<bigint>>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            sizes, sums = [], []
            for text in batch:
                ids = np.array([*ids_of(text.as_py() or "", vocabulary), end_token], "<u4")
                head = len(ids) % capacity or capacity
                cuts = [0, *range(head, len(ids) + 1, capacity)]
                sizes.append(len(ids))
                sums.append([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])])
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(sums, pa.list_(pa.int64()))], ["tokens", "sums"])

    head = (F.col("tokens") - 1) % capacity + 1
    return (docs.select("doc_id", encode("text").alias("e")).select("doc_id", "e.tokens", F.posexplode("e.sums"))
            .select("doc_id", F.col("pos").alias("piece"),
                    F.when(F.col("pos") == 0, F.lit(0)).otherwise(head + (F.col("pos") - 1) * capacity)
                    .cast("long").alias("start"),
                    F.when(F.col("pos") == 0, head).otherwise(F.lit(capacity)).cast("long").alias("length"),
                    F.col("col").alias("ids_crc32")))


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """Place every piece of every document: the columns of :func:`tokenized_pieces` with
    sequence_id and offset."""
    pieces = number_within(tokenized_pieces(docs, vocabulary, capacity, end_token),
                           ["length"], ["doc_id", "piece"], "nth")
    plan = best_fit_plan({r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()},
                         capacity)
    starts = plan[:, 0] << 44 | plan[:, 1]

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, nth: pa.Array) -> pa.Array:
        size, number = length.to_numpy(zero_copy_only=False), nth.to_numpy(zero_copy_only=False)
        row = plan[np.searchsorted(starts, size << 44 | number, "right") - 1]
        step = number - row[:, 1]
        return pa.StructArray.from_arrays([pa.array(row[:, 3] + step // row[:, 2]),
                                           pa.array(row[:, 4] + step % row[:, 2] * size)],
                                          ["sequence_id", "offset"])

    return pieces.withColumn("p", place("length", "nth")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "p.sequence_id", "p.offset")


def run_pack_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into 1024-token sequences with the tokenizer in ``tokenizers``
    (the folder named by TOKENIZER_DIR unless given)."""
    return pack(documents(spark, folder), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
