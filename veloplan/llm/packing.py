"""Best-fit packing of documents into training sequences of fixed length.

Texts are tokenised once.  Only the number of pieces of each length decides the
packing, so the plan is made on that histogram, which never has more rows than a
sequence has tokens; the pieces then find their places with a join.
"""

from __future__ import annotations

import base64
import bisect
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veloplan.session import stored
from veloplan.llm.text import slices

#: How the byte-level BPE vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space too long for the fast encoder, whose pattern search needs stack for each character of it.
LONG_BLANK = re.compile(r"\s{50000}")
#: Pieces of one length that are numbered together.
PIECES_PER_GROUP = 100_000


class Vocabulary(NamedTuple):
    """One byte-level BPE vocabulary in the two forms that tasks need."""

    ranks: bytes
    definition: str


def load_ranks(path: str) -> Vocabulary:
    """A vocabulary, read where the job starts and sent to its tasks.

    ``path`` is a file of token ranks; the tokenizer definition of the same name, ending in .json, stands beside it.
    """
    with open(path, "rb") as ranks, open(f"{os.path.splitext(path)[0]}.json", encoding="utf-8") as definition:
        return Vocabulary(ranks.read(), definition.read())


def encoder(vocabulary: Vocabulary, special: bool = False) -> Callable[[str], list[int]]:
    """Text to token ids; strings of special tokens in a text get their own ids only if ``special``."""
    import tiktoken
    from tokenizers import Tokenizer

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
    added = {token["content"]: token["id"] for token in json.loads(vocabulary.definition)["added_tokens"]} if special else {}
    fast = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)

    @cache
    def steady() -> Tokenizer:  # takes more memory than the fast one, and few texts need it
        tokenizer = Tokenizer.from_str(vocabulary.definition)
        tokenizer.encode_special_tokens = not special
        return tokenizer

    def encode(text: str) -> list[int]:
        if LONG_BLANK.search(text):
            return steady().encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all", disallowed_special=())

    return encode


def _pieces(ranks: Vocabulary, capacity: int, separator: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks, special=True)
        for batch in batches:
            for part in slices(batch, "text"):
                out: list[tuple] = []
                for name, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = np.array([*encode(text or ""), separator], dtype="<u4")
                    first = len(ids) % capacity or capacity
                    edges = [0, *range(first, len(ids) + 1, capacity)]
                    out += [(name, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)], ["id", "piece", "start", "length", "ids_crc32"])

    return run


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Fill sequences best-two-fit: a list of (number of sequences, lengths in each).

    Each sequence starts with the longest piece left and takes the longest that fits
    until none does.  If a gap remains, the shortest piece in it gives way to two
    pieces left over that together fill more of the room.  Sequences of the same
    lengths are planned at once, so the work depends on the lengths that occur, not on
    the number of pieces.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    lengths = sorted(left)
    plan = []

    def best(room: int, taken: dict[int, int]) -> int:
        """Longest piece left that fits the room, or 0."""
        k = bisect.bisect_right(lengths, room) - 1
        while k >= 0 and left[lengths[k]] <= taken.get(lengths[k], 0):
            k -= 1
        return lengths[k] if k >= 0 else 0

    while lengths:
        taken: dict[int, int] = {}
        filled: list[int] = []
        gap = capacity
        while length := best(gap, taken):
            filled.append(length)
            taken[length] = taken.get(length, 0) + 1
            gap -= length
        if gap and len(filled) > 1:
            least = filled[-1]
            room, pair, most = gap + least, None, least
            for a in reversed(lengths[: bisect.bisect_left(lengths, room)]):
                if 2 * a < most:
                    break
                if left[a] > taken.get(a, 0):
                    b = best(min(room - a, a), taken | {a: taken.get(a, 0) + 1})
                    if b and a + b > most:
                        pair, most = (a, b), a + b
                        if most == room:
                            break
            if pair:
                taken[least] -= 1
                filled[-1:] = pair
                for length in pair:
                    taken[length] = taken.get(length, 0) + 1
        times = min(left[length] // n for length, n in taken.items() if n)
        plan.append((times, filled))
        for length, n in taken.items():
            left[length] -= times * n
            if not left[length]:
                lengths.remove(length)
    return plan


def pack_documents(docs: DataFrame, ranks: Vocabulary, id_column: str = "doc_id", text_column: str = "text", capacity: int = 2048, separator: int = 0) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    A document is its token ids and then the id ``separator``; the string of a special token, such as
    ``<|endoftext|>``, is that one token.  Longer ones are cut into
    pieces of ``capacity`` ids, of which the first may be shorter.  Returns a row per piece:
    the id, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``, ``ids_crc32``
    (of its ids as little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``, its place in
    the sequence; pieces follow each other from 0 without gaps.

    Null and empty texts are documents of one separator.  Repeated rows and null ids are placed
    like any other.  Other columns are ignored.  No rows give no rows.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    pieces = stored(texts.mapInArrow(_pieces(ranks, capacity, separator), "id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots, sequence, used = [], 0, dict.fromkeys(counts, 0)
    for times, lengths in plan_sequences(counts, capacity):
        offsets = np.cumsum([0, *lengths[:-1]]).tolist()
        for length, offset in zip(lengths, offsets, strict=True):  # pieces first .. first + times of this length go to this place
            slots.append((length, used[length], times, sequence, offset))
            used[length] += times
        sequence += times
    spark = docs.sparkSession
    groups = max(counts.values(), default=0) // PIECES_PER_GROUP + 1
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = grouped.groupBy("length", "group").agg(F.count("*").alias("n")).select("length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "group").orderBy("id", "piece", "ids_crc32")
    numbered = grouped.withColumn("rank", F.row_number().over(order) - 1).join(sizes, ["length", "group"]).withColumn("rank", F.col("rank") + F.col("before"))
    places = spark.createDataFrame(slots, "length long, first long, times long, sequence long, offset long")
    places = places.groupBy("length").agg(F.array_sort(F.collect_list(F.struct("first", "times", "sequence", "offset"))).alias("places"))
    place = F.element_at(F.filter("places", lambda p: (p["first"] <= F.col("rank")) & (F.col("rank") < p["first"] + p["times"])), 1)
    placed = numbered.join(F.broadcast(places), "length").withColumn("place", place)
    return placed.select(F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32", (F.col("place.sequence") + F.col("rank") - F.col("place.first")).alias("sequence_id"), F.col("place.offset").alias("offset"))


def default_ranks() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
