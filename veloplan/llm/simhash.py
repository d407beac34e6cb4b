"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints that differ in at most ``k`` bits differ in at most ``e`` bits of one
part, for any parts and limits ``e`` with ``sum(e + 1) = k + 1``.  Bits that tend to agree
go to the same part.  The number of parts, and the limit of each, come from the least
estimated number of keys and candidates.  Fingerprints meet where a part agrees within
its limit and are then compared in full.

Groups that share a part are joined to trees of links, never to all pairs.  A group too
large for that is joined through centres: fingerprints differ in at most four bits
exactly if some value lies within two bits of both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veloplan.llm.text import slices
from veloplan.operators.components import connected_components
from veloplan.session import stored

BITS = 64
#: Bits that differ between linked fingerprints, at most.
DISTANCE = 4
#: Fingerprints that share a part and are compared with each other in one task, at most.
CROWD = 1 << 15
#: Hashes whose bits are counted at a time.
_CHUNK = 1 << 16
_BLOCK = 8
_ONE = np.uint64(1)


def fingerprint(text: bytes, size: int = 4) -> int:
    """SimHash of a text: each bit is set if more than half of its word n-grams have it in their XXH64 with seed 42.

    Words are runs of other bytes than white space, A-Z in lower case.  A shorter text counts as
    one n-gram; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    size = min(size, len(words))
    number = len(words) - size + 1
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, number, _CHUNK):
        upto = min(at + _CHUNK, number)
        hashes = [xxhash.xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip(starts[at:upto], starts[at + size : upto + size], strict=True)]
        counts += np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > number).view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found = np.array([fingerprint((t or "").encode()) for t in part.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found.view(np.int64))], ["id", "print"])


def _values(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("print").to_numpy(zero_copy_only=False).view(np.uint64)


def _summed(prints: DataFrame, count: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``count(fingerprints)``, an array of fixed length, over all fingerprints."""

    def run(batches):
        total = sum((count(_values(batch)) for batch in batches if batch.num_rows), np.zeros(1, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "n"])

    rows = prints.mapInArrow(run, "i long, n long").groupBy("i").agg(F.sum("n").alias("n")).toPandas().sort_values("i")
    return rows["n"].to_numpy()


def _shared_bits(values: np.ndarray) -> np.ndarray:
    bits = ((values[:, None] >> np.arange(BITS, dtype=np.uint64)) & _ONE).astype(np.float64)
    return (bits.T @ bits).astype(np.int64).ravel()


def _blocks(shared: np.ndarray, number: int) -> list[list[int]]:
    """Bits in blocks of eight; each block gathers those that agree most with its first."""
    both = shared.reshape(BITS, BITS) / number
    rate = np.diag(both)
    spread = np.sqrt(np.maximum(rate * (1 - rate), 1e-9))
    alike = np.abs((both - np.outer(rate, rate)) / np.outer(spread, spread))
    left, blocks = list(range(BITS)), []
    while left:
        block = sorted(left, key=lambda b: (-alike[left[0], b], b))[:_BLOCK]
        blocks.append(block)
        left = [b for b in left if b not in block]
    return blocks


def _gathered(values: np.ndarray, block: list[int]) -> np.ndarray:
    return sum(((values >> np.uint64(bit)) & _ONE) << np.uint64(k) for k, bit in enumerate(block)).astype(np.int64)


def _keys_of(width: int, limit: int) -> float:
    """Keys that a fingerprint has in a part: its value, for limit 1 also those with a set bit less, for 2 with any bit changed."""
    return (0, 1, 1 + width / 2, 1 + width)[limit + 1]


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Limits ``e`` from -1, one for each part, with ``sum(e + 1) = total`` and the least sum of ``costs[part][e + 1]``."""
    best = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, limits) in best.items():
            for share, more in enumerate(part):
                if used + share <= total and (used + share not in step or cost + more < step[used + share][0]):
                    step[used + share] = (cost + more, [*limits, share - 1])
        best = step
    return best.get(total, (float("inf"), []))


def plan_parts(prints: DataFrame, number: int) -> list[tuple[int, int]]:
    """Parts of the fingerprint, each a mask and the bits it may differ in, estimated over all fingerprints."""
    blocks = _blocks(_summed(prints, _shared_bits), number)
    held = _summed(prints, lambda v: np.concatenate([np.bincount(_gathered(v, b), minlength=256) for b in blocks])).reshape(-1, 256) / number
    apart = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256))
    chances = [np.bincount(apart.ravel(), np.outer(h, h).ravel())[:3] for h in held]  # of 0, 1 and 2 bits between any two
    best = (float("inf"), [])
    for parts in range(2, DISTANCE + 2):
        groups = np.array_split(np.arange(len(blocks)), parts)
        costs = []
        for group in groups:
            near = np.cumsum(reduce(lambda a, b: np.convolve(a, b)[:3], (chances[b] for b in group)))
            width = _BLOCK * len(group)
            # a key passes a shuffle; a comparison is far cheaper
            costs.append([0.0] + [number * _keys_of(width, e) + near[e] * number * number / 200 for e in range(3)])
        cost, limits = allocate(costs, DISTANCE + 1)
        if cost < best[0]:
            masks = [sum(1 << bit for b in group for bit in blocks[b]) for group in groups]
            best = (cost, [(mask, limit) for mask, limit in zip(masks, limits) if limit >= 0])
    return best[1]


def _keys(parts: list[tuple[int, int]]) -> Callable:
    """``(key, print)`` of every fingerprint: two that agree within the limit of a part share a key."""

    def run(batches):
        for batch in batches:
            values = _values(batch)
            for k, (mask, limit) in enumerate(parts):
                own = values & np.uint64(mask)
                bits = [np.uint64(1 << b) for b in range(BITS) if mask >> b & 1] if limit else []
                for bit in [np.uint64(0), *bits]:
                    # of two values one bit apart, one has the bit set
                    some = (own & bit) == bit if limit == 1 else np.ones(len(own), dtype=bool)
                    key = (own[some] ^ bit) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(values[some].view(np.int64))], ["key", "print"])

    return run


def _centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(key, print)``: every value within two bits of every fingerprint."""
    changes = [0, *(1 << a for a in range(BITS)), *(1 << a | 1 << b for a, b in combinations(range(BITS), 2))]
    for batch in batches:
        values = _values(batch)
        for change in changes:
            yield pa.RecordBatch.from_arrays([pa.array((values ^ np.uint64(change)).view(np.int64)), batch.column("print")], ["key", "print"])


def _tree(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join fingerprints of one group as all its close pairs would, each fingerprint reached once."""
    left, found = values, []
    while len(left):
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            one = todo.pop()
            near = np.bitwise_count(left ^ one) <= DISTANCE
            if near.any():
                reached, left = left[near], left[~near]
                found.append((np.full(len(reached), one), reached))
                todo.extend(reached)
    return tuple(np.concatenate([f[i] for f in found] or [np.zeros(0, np.uint64)]) for i in (0, 1))


def _links(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a key; rows come in the order of keys."""
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    sizes = np.diff(edges)
    found = [_tree(values[edges[g] : edges[g + 1]]) for g in np.flatnonzero(sizes > 32)]
    small = np.repeat(sizes <= 32, sizes)
    keys, values = keys[small], values[small]
    at = np.arange(len(keys))
    for step in range(1, 32):
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        near = at[np.bitwise_count(values[at] ^ values[at + step]) <= DISTANCE]
        found.append((values[near], values[near + step]))
    return tuple(np.concatenate([f[i] for f in found] or [np.zeros(0, np.uint64)]) for i in (0, 1))


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each key of a partition that is sorted by key; the last key of a batch waits for the next one."""
    keys, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def linked(upto):
        a, b = _links(keys[:upto], values[:upto])
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    for batch in batches:
        keys = np.concatenate([keys, batch.column("key").to_numpy()])
        values = np.concatenate([values, _values(batch)])
        if len(keys) and (upto := int(np.searchsorted(keys, keys[-1]))):
            yield linked(upto)
            keys, values = keys[upto:], values[upto:]
    yield linked(len(keys))


def _linked(keyed: DataFrame) -> DataFrame:
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_met, "a long, b long")


def close_fingerprints(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` that join distinct fingerprints as all pairs at most four bits apart would."""
    number = prints.count()
    if number < 2:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).limit(0)
    keyed = stored(prints.mapInArrow(_keys(plan_parts(prints, number)), "key long, print long"), "simhash-keys")
    crowded = stored(keyed.groupBy("key").count().where(F.col("count") > crowd).select("key"), "simhash-crowds")
    if crowded.isEmpty():
        return _linked(keyed)
    # all that share a crowded key meet at centres instead
    apart = keyed.join(crowded, "key", "left_anti")
    members = keyed.join(crowded, "key", "left_semi").select("print").distinct()
    return _linked(apart).union(_linked(members.mapInArrow(_centres, "key long, print long").distinct()))


def simhash_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", crowd: int = CROWD) -> DataFrame:
    """SimHash fingerprint of every document, and the group that it belongs to.

    Documents link if their fingerprints differ in at most four bits.  Returns, for every row, the id
    (a whole number), ``fingerprint`` as 16 hexadecimal digits, and ``component_id``, the least id that
    links reach, the document's own included.  Every other column of ``docs`` is ignored.

    A null, empty or blank text has fingerprint 0 and links like any other.  A row with a null id
    has a fingerprint and the component of its like, but is no one's least id; it joins no documents
    by itself.  Repeated rows stay.  No rows give no rows.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    named = stored(texts.mapInArrow(_fingerprints, "id long, print long"), "fingerprints")
    prints = stored(named.where("id is not null").groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("n")), "distinct-fingerprints")
    groups = prints.join(connected_components(close_fingerprints(prints.select("print"), crowd)).toDF("print", "root"), "print", "left")
    groups = groups.withColumn("root", F.coalesce("root", "print"))
    least = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = stored(groups.join(least, "root").select("print", "n", "component_id"), "simhash-groups")
    # fewer than a thousand fingerprints can each hold more than a thousandth of the rows: those are joined without a shuffle
    common = F.broadcast(labels.where(F.col("n") > named.count() / 1000).select("print", F.col("component_id").alias("known")))
    marked = named.join(common, "print", "left")
    rare = marked.where("known is null").join(labels.select("print", "component_id"), "print", "left")
    every = marked.where("known is not null").withColumn("component_id", F.col("known")).unionByName(rare)
    return every.select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
