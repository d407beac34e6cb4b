"""Near-duplicate documents by an exact Jaccard join on word n-grams.

The join is prefix filtering with rare n-grams first.  Two sets of similarity
``t`` or more share one of the first ``n - ceil(t n) + 1`` members of each set in
any order that all sets agree on; with rare members first, most sets have
nothing but unshared n-grams there and never meet another.

1. Sets are hashed, and equal sets become one class.
2. Every n-gram that stands in two or more classes gets its document frequency.
   N-grams go to buckets of bounded size; very common ones, found while hashing,
   skip the count, so that no bucket holds a crowd.
3. Classes with too few shared n-grams to link with anything leave.
4. Classes that share a prefix n-gram are candidates if their sizes, the
   positions of that n-gram and the spread of their members over hash ranges allow
   the similarity (of two sets, the smaller one needs a shorter prefix); each candidate pair is verified once.  Crowds of near copies are
   joined through hubs and in random groups first, and only pairs still apart are compared after that.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veloplan.operators.components import connected_components, spanning_links
from veloplan.session import stored
from veloplan.llm.text import mix, shingle_sets, slices

#: N-grams that one bucket of the frequency count holds on average.
BUCKET_SHINGLES = 2_000_000
#: An n-gram in one document of so many is very common; at most this many times the mean set size are.
COMMON_SHARE = 256
#: Hash ranges whose member counts bound how far two sets can overlap.
RANGES = 8
#: All pairs left are compared once they are at most so many for each class.
PAIRS_PER_CLASS = 4
#: Size of the first random groups; classes that meet no more than twice as many others are compared with all of them.
GROUP = 64
#: Prefix n-grams before one that are kept with it, to tell whether two classes have met already.
BEFORE = 4

_PACKET = "bucket int, class array<long>, n array<int>, held array<int>, gram array<long>"


def _set_keys(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Order-free 64-bit key of every set; sets of equal key and size count as equal."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams), dtype=np.uint64)])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]])


def _profile(id_column: str, text_column: str, size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column):
                grams, offsets = shingle_sets(part.column(text_column), size)
                found, counts = np.unique(grams, return_counts=True)
                often = counts >= max(4, part.num_rows // COMMON_SHARE)
                found, counts = found[often].view(np.int64), counts[often]
                first = np.minimum(np.arange(part.num_rows + 1), 1) * len(found)  # the slice's common n-grams ride on its first row
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(id_column),
                        pa.array(_set_keys(grams, offsets).view(np.int64)),
                        pa.array(np.diff(offsets).astype(np.int32)),
                        pa.ListArray.from_arrays(first.astype(np.int32), pa.array(found)),
                        pa.ListArray.from_arrays(first.astype(np.int32), pa.array(counts)),
                    ],
                    ["id", "class", "n", "common", "common_n"],
                )

    return run


def _packets(text_column: str, size: int, buckets: int, common: np.ndarray) -> Callable:
    """Deal the members of each class to buckets by hash, the very common ones by class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch, text_column):
                grams, offsets = shingle_sets(part.column(text_column), size)
                sizes, keys = np.diff(offsets), _set_keys(grams, offsets)
                new = np.zeros(len(keys), dtype=bool)
                for k, key in enumerate(keys.tolist()):
                    if sizes[k] and key not in seen:
                        seen.add(key)
                        new[k] = True
                rows = np.repeat(np.arange(len(keys)), sizes)
                grams, rows = grams[new[rows]], rows[new[rows]]
                if not len(grams):
                    continue
                at = np.where(np.isin(grams, common), keys[rows], mix(grams)) % np.uint64(buckets)
                order = np.argsort(at.astype(np.uint16) if buckets < 1 << 16 else at, kind="stable")
                at, grams, rows = at[order], grams[order], rows[order]
                runs = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (at[1:] != at[:-1]), [True]]))
                packet = np.flatnonzero(np.concatenate([[True], at[runs[1:-1]] != at[runs[:-2]], [True]])) if len(runs) > 2 else np.array([0, 1])
                held = pa.array(packet.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(at[runs[packet[:-1]]].astype(np.int32)),
                        pa.ListArray.from_arrays(held, pa.array(keys[rows[runs[:-1]]].view(np.int64))),
                        pa.ListArray.from_arrays(held, pa.array(sizes[rows[runs[:-1]]].astype(np.int32))),
                        pa.ListArray.from_arrays(held, pa.array(np.diff(runs).astype(np.int32))),
                        pa.ListArray.from_arrays(pa.array(runs[packet].astype(np.int32)), pa.array(grams.view(np.int64))),
                    ],
                    ["bucket", "class", "n", "held", "gram"],
                )

    return run


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in table.column(column).chunks] or [np.zeros(0, np.int64)])


def _shared(buckets: int, common: np.ndarray, common_n: np.ndarray) -> Callable:
    """Of one bucket, the n-grams that two or more classes hold, with their frequency, dealt by class."""

    def run(table: pa.Table) -> pa.Table:
        grams, held = _flat(table, "gram"), _flat(table, "held")
        keys, sizes = np.repeat(_flat(table, "class"), held), np.repeat(_flat(table, "n"), held)
        order = np.argsort(grams, kind="stable")
        grams, keys, sizes = grams[order], keys[order], sizes[order]
        runs = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1], [True]]))
        often = np.isin(grams, common)
        keep = (np.repeat(np.diff(runs), np.diff(runs)) > 1) | often
        grams, keys, sizes, often = grams[keep], keys[keep], sizes[keep], often[keep]
        order = np.lexsort((keys, grams))  # tasks that met the same class sent it more than once
        grams, keys, sizes, often = grams[order], keys[order], sizes[order], often[order]
        once = np.ones(len(grams), dtype=bool)
        once[1:] = (grams[1:] != grams[:-1]) | (keys[1:] != keys[:-1])
        grams, keys, sizes, often = grams[once], keys[once], sizes[once], often[once]
        runs = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1], [True]])) if len(grams) else np.array([0])
        count = np.repeat(np.diff(runs), np.diff(runs))
        if len(common):
            count = np.where(often, common_n[np.minimum(np.searchsorted(common, grams), len(common) - 1)], count)
        keep = (count > 1) | often
        grams, keys, sizes, count = grams[keep], keys[keep], sizes[keep], count[keep]
        at = mix(keys.view(np.uint64)) % np.uint64(buckets)
        order = np.lexsort((keys, at))
        at, grams, keys, sizes, count = at[order], grams[order], keys[order], sizes[order], count[order]
        edges = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1], [True]])) if len(at) else np.array([0])
        lists = pa.array(edges.astype(np.int32))
        return pa.table(
            [
                pa.array(at[edges[:-1]].astype(np.int32)),
                *(pa.ListArray.from_arrays(lists, pa.array(v)) for v in (keys, sizes.astype(np.int32), count.astype(np.int32), grams)),
            ],
            ["bucket", "class", "n", "held", "gram"],
        )

    return run


def _signatures(percent: int) -> Callable:
    """Of the classes of one bucket, those that can link: their shared n-grams, rare first, and prefix."""

    def run(table: pa.Table) -> pa.Table:
        keys, sizes, count, grams = (_flat(table, c) for c in ("class", "n", "held", "gram"))
        order = np.lexsort((grams, count, sizes, keys))
        keys, sizes, grams = keys[order], sizes[order], grams[order]
        edges = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (sizes[1:] != sizes[:-1]), [True]])) if len(keys) else np.array([0])
        shared, n = np.diff(edges), sizes[edges[:-1]].astype(np.int64)
        least = -(-percent * n // 100)
        able = shared >= least
        members = np.repeat(able, shared)
        able_n, able_shared = n[able], shared[able]
        lists = np.concatenate([[0], np.cumsum(able_shared)])
        ranges = np.repeat(np.arange(len(able_n)), able_shared) * RANGES + (mix(grams[members].view(np.uint64)) % np.uint64(RANGES)).astype(np.int64)
        spread = np.bincount(ranges, minlength=len(able_n) * RANGES).astype(np.int32)
        return pa.table(
            [
                pa.array(keys[edges[:-1]][able]),
                pa.array(able_n.astype(np.int32)),
                pa.array((able_shared - least[able] + 1).astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(able_n) + 1, dtype=np.int32) * RANGES), pa.array(spread)),
                pa.ListArray.from_arrays(pa.array(lists.astype(np.int32)), pa.array(grams[members])),
            ],
            ["class", "n", "prefix", "spread", "gram"],
        )

    return run


def _least_overlap(percent: int) -> Column:
    return F.ceil(F.lit(percent) * (F.col("x.n") + F.col("y.n")) / (100 + percent))


def _possible(percent: int) -> Column:
    """Length and range filters of a candidate pair x, y."""
    length = F.lit(100) * F.least("x.n", "y.n") >= F.lit(percent) * F.greatest("x.n", "y.n")
    apart = sum((F.abs(F.col("x.spread")[k] - F.col("y.spread")[k]) for k in range(RANGES)), F.lit(0))
    return length & (F.col("x.shared") + F.col("y.shared") - apart >= 2 * _least_overlap(percent))


def _allowed(percent: int) -> Column:
    """Length, position and range filters of a candidate pair x, y that meets at a prefix n-gram."""
    position = 1 + F.least("x.rest", "y.rest") >= _least_overlap(percent)  # holds at the first n-gram that two similar sets share
    return position & _possible(percent)


def _verified(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity, each compared once on whole sets."""
    sets = classes.select("class", "n", "gram")
    met = pairs.join(sets.toDF("b", "n_b", "gram_b"), "b").join(sets.toDF("a", "n_a", "gram_a"), "a")
    both = F.size(F.array_intersect("gram_a", "gram_b"))
    return met.where(F.lit(100) * both >= F.lit(percent) * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")


def _hub_pairs(postings: DataFrame, tokens: DataFrame) -> DataFrame:
    """Each class with the one that stands first at most of its prefix n-grams."""
    votes = postings.join(tokens, "token").where("root <> hub.root").groupBy("class", F.col("hub.first").alias("hub")).count()
    return votes.groupBy("class").agg(F.max_by("hub", F.struct("count", "hub")).alias("hub")).select(F.least("class", "hub").alias("a"), F.greatest("class", "hub").alias("b")).distinct()


def _postings(classes: DataFrame, percent: int) -> DataFrame:
    """The prefix n-grams of each class, each with those just before it."""
    entry = classes.select("class", "n", F.size("gram").alias("shared"), "spread", F.posexplode(F.transform(F.slice("gram", F.lit(1), F.col("prefix")), lambda gram, i: F.struct(
        gram.alias("token"), F.slice("gram", F.greatest(i - BEFORE, F.lit(0)) + 1, F.least(i, F.lit(BEFORE))).alias("before")))).alias("i", "at"))
    needed = F.ceil(F.lit(2 * percent) * F.col("n") / (100 + percent))  # overlap with any set that is not smaller
    return entry.select("class", "n", "shared", "spread", "at.token", "at.before", (F.col("shared") - F.col("i") - 1).alias("rest"), (F.col("i") <= F.col("shared") - needed).alias("early"))


def _meetings(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of classes of different roots that can link.

    Near copies share most of their prefix.  They count where they meet first, not at each n-gram
    after that: a common n-gram just before says that they have met.  Few pairs come more than once.
    """
    smaller = (F.col("x.n") < F.col("y.n")) | ((F.col("x.n") == F.col("y.n")) & (F.col("x.class") < F.col("y.class")))
    new = ~F.arrays_overlap("x.before", "y.before")
    met = postings.where("early").alias("x").join(postings.alias("y"), (F.col("x.token") == F.col("y.token")) & smaller & (F.col("x.root") != F.col("y.root")) & new & _allowed(percent))
    return met.select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b"))


def _chance_links(postings: DataFrame, tokens: DataFrame, classes: DataFrame, width: int, turn: int, percent: int) -> DataFrame:
    """Links within random groups of about ``width`` classes that share their most crowded n-gram; each turn deals other groups."""
    crowded = postings.join(tokens.select("token", "held"), "token").groupBy("class", "root").agg(F.max(F.struct("held", "token")).alias("at"))
    group = F.pmod(F.xxhash64("class", F.lit(turn), "at.token"), F.ceil(F.col("at.held") / width))
    dealt = crowded.select("class", "root", F.col("at.token").alias("token"), group.alias("group")).join(classes.select("class", "n", F.size("gram").alias("shared"), "spread", "gram"), "class")
    met = dealt.alias("x").join(dealt.alias("y"), ["token", "group"]).where("x.class < y.class and x.root <> y.root")
    both = F.size(F.array_intersect("x.gram", "y.gram"))
    return met.where(_possible(percent) & (both >= _least_overlap(percent))).select(F.col("x.class").alias("a"), F.col("y.class").alias("b"))


def _linked_classes(classes: DataFrame, percent: int) -> DataFrame | None:
    """Components (node, root) of the similarity graph of classes, or None if there is no link.

    Only pairs of classes still apart need a comparison.  Crowds are joined first: through hubs
    and then, where copies of one text differ too much from any hub, in random groups.  These double
    in size while they join little, so the pairs left in the end, which are all compared, stay few.
    """
    postings = stored(_postings(classes, percent), "postings")
    parts = postings.select(F.col("class").alias("node"), F.col("class").alias("root")).limit(0)
    number = classes.count()
    linked, tried, waiting, width, turn = False, None, math.inf, 0, 0
    while True:
        open_postings = postings.join(parts.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
        held = open_postings.groupBy("token", "root").agg(F.count("*").alias("c"), F.min("class").alias("first"))
        tokens = held.groupBy("token").agg(F.sum("c").alias("held"), ((F.sum("c") * F.sum("c") - F.sum(F.col("c") * F.col("c"))) / 2).alias("pairs"), F.max_by(F.struct("first", "root"), F.struct("c", -F.col("first").cast("decimal(20,0)"))).alias("hub")).where("pairs > 0")
        tokens = stored(tokens, "tokens")
        left, entries = tokens.agg(F.sum("pairs"), F.sum("held")).first()
        if not left:
            return parts if linked else None
        if left > 0.7 * waiting:
            width = max(2 * width, GROUP)
        last = left <= PAIRS_PER_CLASS * number or (width > 0 and left <= 2 * width * entries)
        if width and not last:
            turn += 1
            found = _chance_links(open_postings, tokens, classes, width, turn, percent)
        else:
            if last:
                pairs = _meetings(open_postings.join(tokens.select("token"), "token", "left_semi"), percent).distinct()
            else:
                pairs = _hub_pairs(open_postings, tokens)
            if tried is not None:
                pairs = pairs.join(tried, ["a", "b"], "left_anti")
            pairs = stored(pairs, "pairs")
            tried = pairs if tried is None else tried.union(pairs)
            found = _verified(pairs, classes, percent)
        links = stored(spanning_links(found), "verified").union(parts.toDF("a", "b"))
        parts = stored(connected_components(links), "joined")
        linked = linked or not parts.isEmpty()
        if last:
            return parts if linked else None
        waiting = left


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of word n-grams overlap by ``percent`` or more.

    A document's set holds its distinct ``size``-word n-grams, or its whole word
    sequence if that is shorter.  Two documents link when 100 * intersection >=
    ``percent`` * union.  Returns, for every row, the id, ``n_shingles`` (size of the
    set) and ``component_id``, the least id that links reach, the document's own
    included.  Every other column of ``docs`` is ignored.

    A null, empty or blank text has an empty set and links with nothing, its like
    included.  Rows with a null id keep their set size, have no component of their own and
    take no part in links.  Repeated rows are copies of each other.  No rows give no rows.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    profile = stored(texts.mapInArrow(_profile("id", "text", size), "id long, class long, n int, common array<long>, common_n array<long>"), "set-profile")
    totals = profile.agg(F.count("*").alias("rows"), F.sum("n").alias("grams")).first()
    named = profile.select("id", "class", "n")
    copies = named.where("n > 0 and id is not null").groupBy("class", "n").agg(F.min("id").alias("first"))
    result = named.select(F.col("id").alias(id_column), F.col("n").cast("long").alias("n_shingles"), F.col("id").alias("component_id"))
    if not totals["grams"]:
        return result
    common = (
        profile.where("size(common) > 0").select(F.explode(F.arrays_zip("common", "common_n")).alias("c"))
        .groupBy("c.common").agg(F.sum("c.common_n").alias("n")).where(F.col("n") >= max(8, totals["rows"] // COMMON_SHARE)).toPandas().sort_values("common")
    )
    grams, grams_n = common["common"].to_numpy(np.int64), common["n"].to_numpy(np.int64)
    buckets = totals["grams"] // BUCKET_SHINGLES + docs.sparkSession.sparkContext.defaultParallelism
    classes = (
        texts.where(F.col("id").isNotNull()).select("text").mapInArrow(_packets("text", size, buckets, grams.view(np.uint64)), _PACKET)
        .groupBy("bucket").applyInArrow(_shared(buckets, grams, grams_n), _PACKET)
        .groupBy("bucket").applyInArrow(_signatures(percent), "class long, n int, prefix int, spread array<int>, gram array<long>")
    )
    firsts = copies.withColumnRenamed("first", "id")
    classes = classes.join(firsts, ["class", "n"]).select(F.col("id").alias("class"), "n", "prefix", "spread", "gram")
    parts = _linked_classes(stored(classes, "classes"), percent)
    if parts is not None:
        copies = copies.join(parts, F.col("first") == F.col("node"), "left").select("class", "n", F.coalesce("root", "first").alias("first"))
    joined = named.join(copies, ["class", "n"], "left")
    return joined.select(
        F.col("id").alias(id_column),
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("first", "id")).alias("component_id"),
    )
