"""Trie of conversation prefixes, with what each shared prefix saves.

Conversations are sorted by their turns and cut into shards of consecutive ones.  A shard's
trie is a sequence of balanced parentheses in that order: a node opens, its subtree
follows, it closes.  The closing parenthesis, found through a tree of least excess, delimits
the subtree, so sums over it are differences of running totals: pairs ``()`` are leaves.

Neighbouring shards share the prefixes that lead to their common border, the spine.
Each fact about a spine node is counted in one shard only, so its parts simply add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veloplan.session import stored

#: Turns that one shard holds on average.
SHARD_TURNS = 500_000
#: Length of a turn's digest in a path.
_DIGEST = 32
_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, spine string, parent_spine string, ends string, shard int"
)


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Position of the parenthesis that closes each open one: the first later place of less excess."""
    levels = [excess]
    while len(levels[-1]) > 1:
        below = levels[-1]
        if len(below) % 2:
            below = levels[-1] = np.append(below, np.iinfo(below.dtype).max)
        levels.append(np.minimum(below[::2], below[1::2]))
    target, node = excess[opens] - 1, opens.copy()
    height = np.full(len(opens), -1)
    for level, least in enumerate(levels[:-1]):  # up, until the block to the right goes low enough
        rising = np.flatnonzero(height < 0)
        beside = rising[node[rising] % 2 == 0]
        found = beside[least[node[beside] + 1] <= target[beside]]
        node[found] += 1
        height[found] = level
        node[height < 0] >>= 1
    for level in range(len(levels) - 2, 0, -1):  # down, to its first place that does
        inner = np.flatnonzero(height >= level)
        node[inner] *= 2
        node[inner] += levels[level - 1][node[inner]] > target[inner]
    return node


def _shared_depths(blocks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Leading turns that each path shares with the one before it."""
    lengths = np.diff(offsets)
    shared = np.zeros(len(lengths), dtype=np.int64)
    shared[1:] = np.minimum(lengths[1:], lengths[:-1])
    rows = np.repeat(np.arange(len(lengths)), lengths)
    depth = np.arange(len(blocks)) - offsets[rows]
    both = np.flatnonzero(depth < shared[rows])
    before = offsets[rows[both] - 1] + depth[both]
    differ = both[blocks[both] != blocks[before]]
    np.minimum.at(shared, rows[differ], depth[differ])
    return shared


def _spine_names(path: str, depth: int) -> list[str]:
    """Name of every prefix of a path down to ``depth``, equal in all shards."""
    digest, names = hashlib.md5(), ["0"]
    for k in range(depth):
        digest.update(path[k * _DIGEST : (k + 1) * _DIGEST].encode())
        names.append(f"{k + 1}:{digest.hexdigest()}")
    return names


def _trie(borders: dict[int, tuple[int, int]]) -> Callable:
    """Nodes of one shard; ``borders`` gives the depths it shares with the shards before and after it, -1 for none."""

    def run(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [("path", "ascending"), ("conv_id", "ascending")])).combine_chunks()
        before, after = borders[table.column("shard")[0].as_py()]
        ids, paths = table.column("conv_id").to_numpy(), table.column("path")
        lengths = pc.binary_length(paths).to_numpy() // _DIGEST
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        blocks = np.frombuffer(b"".join(p.encode() for p in paths.to_pylist()), dtype=f"S{_DIGEST}")
        shared = _shared_depths(blocks, offsets)

        rows = np.repeat(np.arange(len(ids)), lengths)
        depth = np.arange(len(blocks)) - offsets[rows]
        new = depth >= shared[rows]
        rows, depth, sizes = rows[new], depth[new], table.column("sizes").combine_chunks().flatten().to_numpy()[new]
        closing = np.concatenate([[0], lengths[:-1] - shared[1:]])
        starts = 1 + np.concatenate([[0], np.cumsum(closing + lengths - shared)])  # of each conversation's parentheses
        opens = np.concatenate([[0], starts[rows] + closing[rows] + depth - shared[rows]])
        depth, sizes = np.concatenate([[0], depth + 1]), np.concatenate([[0], sizes]).astype(np.int64)
        step = np.full(2 * len(opens), -1, dtype=np.int64)
        step[opens] = 1
        closes = find_close(np.cumsum(step), opens)

        first = np.searchsorted(starts, opens, side="right") - 1
        first[0] = 0
        n_convs = np.where(closes >= starts[-1], len(ids), np.searchsorted(starts, closes, side="right") - 1) - first
        on_first, on_last = first == 0, first + n_convs == len(ids)
        told = on_first & (depth <= before)  # the shard before has this node too
        goes_on = on_last & (depth <= after)

        def below(values: np.ndarray) -> np.ndarray:
            total = np.zeros(len(step) + 1, dtype=np.int64)
            total[opens + 1] = values
            total = np.cumsum(total)
            return total[closes + 1] - total[opens]

        leaves = below((closes == opens + 1) & ~goes_on)
        saved = below(n_convs * sizes - sizes * ~told)

        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
        end = np.cumsum(np.bincount(rows, minlength=len(ids)))  # node where each conversation ends
        end[lengths == 0] = 0
        least = np.full(len(opens), np.iinfo(np.int64).max)
        np.minimum.at(least, end, ids)
        parent = np.full(len(opens), -1)
        for upper, lower in zip(levels[-2::-1], levels[:0:-1]):
            parent[lower] = upper[np.searchsorted(upper, lower) - 1]
            np.minimum.at(least, parent[lower], least[lower])
        children = np.bincount(parent[1:][~told[1:]], minlength=len(opens))

        spine = np.full(len(opens), None, dtype=object)
        for path, here in ((paths[0].as_py(), told), (paths[-1].as_py(), goes_on)):
            names = _spine_names(path, int(depth[here].max(initial=0)))
            spine[here] = [names[d] for d in depth[here]]
        ends = np.full(len(opens), "", dtype=object)
        cuts = np.flatnonzero(np.concatenate([[True], end[1:] != end[:-1], [True]]))
        for a, b in zip(cuts[:-1], cuts[1:]):
            ends[end[a]] = ",".join(map(str, ids[a:b].tolist()))
        whole = np.equal(spine, None)
        hashes = [hashlib.sha256(e.encode()).hexdigest() if w else None for e, w in zip(ends, whole)]
        above = np.maximum(parent, 0)
        inner = parent >= 0
        return pa.table(
            [
                pa.array(least), pa.array(depth), pa.array(least[above], mask=~inner), pa.array(n_convs), pa.array(children), pa.array(leaves), pa.array(saved),
                pa.array(hashes, pa.string()), pa.array(spine, pa.string()), pa.array(np.where(inner, spine[above], None), pa.string()),
                pa.array(np.where(whole, None, ends), pa.string()), pa.array(np.full(len(opens), table.column("shard")[0].as_py(), np.int32)),
            ],
            [c.split()[0] for c in _NODES.split(", ")],
        )

    return run


def _joined_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids that end at each spine node, from rows in the order of node and shard."""
    name, digest, empty = None, hashlib.sha256(), True
    for batch in batches:
        done = []
        for spine, ends in zip(batch.column("spine").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if spine != name:
                if name is not None:
                    done.append((name, digest.hexdigest()))
                name, digest, empty = spine, hashlib.sha256(), True
            if ends:
                digest.update((ends if empty else "," + ends).encode())
                empty = False
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["spine", "ends_sha256"])
    if name is not None:
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([digest.hexdigest()])], ["spine", "ends_sha256"])


def _shards(chats: DataFrame, shard_turns: int) -> DataFrame:
    """``conv_id, path, sizes, shard``: consecutive conversations, in the order of their turns, share a shard."""
    turn = lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))
    turns = chats.where("conv_id is not null").select("conv_id", F.transform(F.coalesce("turns", F.array().cast(chats.schema["turns"].dataType)), turn).alias("turns"))
    digest = lambda t: F.md5(F.concat(F.octet_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]).cast("binary"))
    paths = stored(turns.select("conv_id", F.array_join(F.transform("turns", digest), "").alias("path"), F.transform("turns", lambda t: F.octet_length(t["text"])).alias("sizes")), "conversation-paths")
    number = (paths.agg(F.sum(F.size("sizes"))).first()[0] or 0) // shard_turns + paths.sparkSession.sparkContext.defaultParallelism
    return stored(paths.repartitionByRange(number, "path", "conv_id").withColumn("shard", F.spark_partition_id()), "conversation-shards")


def _borders(shards: DataFrame) -> dict[int, tuple[int, int]]:
    """Turns that each shard's first and last path share with the shards beside it."""
    found: dict[int, tuple[int, int]] = {}
    name = last = None
    for shard, least, greatest in shards.groupBy("shard").agg(F.min("path"), F.max("path")).orderBy("shard").toLocalIterator():
        depth = -1 if last is None else len(commonprefix([last, least])) // _DIGEST
        if last is not None:
            found[name] = (found[name][0], depth)
        found[shard] = (depth, -1)
        name, last = shard, greatest
    return found


def conversation_trie(chats: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All distinct prefixes of conversations, and the text that storing each once would save.

    ``chats`` has ``conv_id`` (a whole number, once each) and ``turns``, an array of (role, text).  A prefix of ``depth``
    turns is a node; its members are the conversations that start with it.  Returns for each node
    ``conv_id`` (its least member), ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` and
    ``saved_tokens`` (over its subtree, itself included: the UTF-8 bytes of each node's last text for every member but
    one), and ``ends_sha256``, the SHA-256 of the ascending, comma-joined ids that end at the node.

    A null role or text is an empty one, null turns are none; such a conversation belongs to the root alone.
    Rows with a null id are left out.  No conversations give no nodes.
    """
    shards = _shards(chats, shard_turns)
    names = [c.split()[0] for c in _NODES.split(", ")[:8]]
    nodes = stored(shards.groupBy("shard").applyInArrow(_trie(_borders(shards)), _NODES), "trie-shards")
    parts = nodes.where("spine is not null")
    added = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    hashes = parts.select("spine", "shard", "ends").repartition("spine").sortWithinPartitions("spine", "shard").mapInArrow(_joined_hashes, "spine string, ends_sha256 string")
    merged = parts.groupBy("spine", "depth", "parent_spine").agg(F.min("conv_id").alias("conv_id"), *added).join(hashes, "spine")
    spine = stored(merged, "trie-spine")
    # a child of the spine may have its parent's least member in another shard
    above = spine.select(F.col("spine").alias("parent_spine"), F.col("conv_id").alias("above"))
    own = nodes.where("spine is null").unionByName(spine, allowMissingColumns=True)
    return own.join(above, "parent_spine", "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")).select(names)
