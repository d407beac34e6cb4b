"""Collocations: word pairs to five-word phrases that occur far more often than their parts would by chance.

Words that are frequent in their language get numbers, and a phrase is its numbers packed
into one 125-bit code.  Codes are counted in quotient filters: an invertible
permutation spreads them evenly, its upper bits (the quotient) say where a code stands,
and the remainder is kept in full, so counts are exact and codes can be read back.  Tasks
fill sorted filters; filters of the same quotients are merged by adding their counters.

A phrase is at most as frequent as any phrase within it.  So rare words never enter a
filter, and phrases of three or more words enter only if all their pairs are frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veloplan.llm.text import column_bytes, mix, slices, span_hashes, word_spans
from veloplan.session import stored

WORD_BITS = 25
#: Frequent words that fit one numbering; languages beyond it are counted in turns.
MOST_WORDS = (1 << WORD_BITS) - 1
LONGEST = 5
QUOTIENT_BITS = 16
#: Codes that a task gathers before it writes a filter, and that a merged filter holds on average.
FILTER_CODES = 2_000_000
#: Bits of the table that marks frequent pairs.
PAIR_BITS = 27

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True
_FILTER = "part int, held array<int>, high array<long>, low array<long>, n array<long>"


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Of a batch (lang, text): its bytes, start and end of every word, its key, row, and whether a phrase can go on after it."""
    text, edges = column_bytes(batch.column("text"))
    starts, ends = word_spans(text, edges, _GAP)
    rows = np.searchsorted(edges, starts, side="right") - 1
    languages = batch.column("lang").dictionary_encode()
    seeds = np.array([xxhash.xxh64_intdigest(name) for name in languages.dictionary.to_pylist()], dtype=np.uint64)
    keys = mix(span_hashes(text, starts, ends) ^ seeds[languages.indices.to_numpy()[rows]]) if len(starts) else np.zeros(0, np.uint64)
    marks = np.concatenate([[0], np.cumsum(_BREAK[text], dtype=np.int32)])
    goes_on = np.zeros(len(starts), dtype=bool)
    goes_on[:-1] = (rows[1:] == rows[:-1]) & (marks[starts[1:]] == marks[ends[:-1]])
    return text, starts, ends, keys, rows, goes_on


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            text, starts, ends, keys, rows, _ = _words(part)
            found, first, n = np.unique(keys, return_index=True, return_counts=True)
            words = [text[a:b].tobytes().lower().decode() for a, b in zip(starts[first], ends[first], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), part.column("lang").take(pa.array(rows[first])), pa.array(words, pa.string()), pa.array(n)], ["key", "lang", "word", "n"]
            )


def _permute(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    for _ in range(2):
        high = high ^ mix(low)
        low = low ^ mix(high)
    return high, low


def _restore(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    for _ in range(2):
        low = low ^ mix(high)
        high = high ^ mix(low)
    return high, low


def _push(high: np.ndarray, low: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Append a word's number to packed phrases."""
    bits = np.uint64(WORD_BITS)
    return (high << bits) | (low >> np.uint64(64 - WORD_BITS)), (low << bits) | words


def _unpack(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Word numbers of packed phrases, one row each; a shorter phrase starts with zeros."""
    found = np.zeros((len(high), LONGEST), dtype=np.int32)
    bits, mask = np.uint64(WORD_BITS), np.uint64(MOST_WORDS)
    for k in range(LONGEST - 1, -1, -1):
        found[:, k] = low & mask
        low = (low >> bits) | (high << np.uint64(64 - WORD_BITS))
        high = high >> bits
    return found


def _added(high: np.ndarray, low: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal codes become one with the sum of their counters, in ascending order."""
    order = np.lexsort((low, high))
    high, low, n = high[order], low[order], n[order]
    new = np.flatnonzero(np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])) if len(high) else np.zeros(0, np.int64)
    return high[new], low[new], np.add.reduceat(n, new) if len(new) else n


def _filters(high: np.ndarray, low: np.ndarray, parts: int) -> pa.RecordBatch:
    """A quotient filter of phrases, cut into ``parts`` ranges of quotients."""
    high, low = _permute(high, low)
    high, low, n = _added(high, low, np.ones(len(high), np.int64))
    rest = np.uint64(64 - QUOTIENT_BITS)
    quotients = 1 << QUOTIENT_BITS
    held = np.bincount((high >> rest).astype(np.int64), minlength=quotients)
    cuts = np.arange(parts + 1) * quotients // parts
    at = pa.array(np.concatenate([[0], np.cumsum(held)])[cuts].astype(np.int32))
    columns = [((high << np.uint64(QUOTIENT_BITS)) >> np.uint64(QUOTIENT_BITS)).view(np.int64), low.view(np.int64), n]
    runs = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(held.astype(np.int32)))
    return pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), runs, *(pa.ListArray.from_arrays(at, pa.array(c)) for c in columns)], ["part", "held", "high", "low", "n"])


def _pair_place(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix((first.astype(np.uint64) << np.uint64(32)) | second.astype(np.uint64)) >> np.uint64(64 - PAIR_BITS)


def _count_phrases(sizes: tuple[int, ...], keys, pairs, parts: int) -> Callable:
    """Filters of the phrases of ``sizes`` words; ``keys`` holds the frequent words, ``pairs`` marks the frequent pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                *_, found, _, goes_on = _words(part)
                at = np.minimum(np.searchsorted(keys.value, found), len(keys.value) - 1)
                words = np.where(keys.value[at] == found, at + 1, 0).astype(np.uint64)
                joined = goes_on[:-1] & (words[:-1] > 0) & (words[1:] > 0)
                if pairs is not None:
                    place = _pair_place(words[:-1], words[1:])
                    joined &= (pairs.value[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1
                open_ = np.flatnonzero(joined)
                high, low = _push(np.zeros(len(open_), np.uint64), words[open_], words[open_ + 1])
                for size in range(2, max(sizes) + 1):
                    if size > 2:
                        goes = open_ + size - 2 < len(joined)
                        goes[goes] = joined[open_[goes] + size - 2]
                        open_ = open_[goes]
                        high, low = _push(high[goes], low[goes], words[open_ + size - 1])
                    if size in sizes:
                        waiting.append((high, low))
                if sum(len(w[0]) for w in waiting) > FILTER_CODES:
                    yield _filters(*map(np.concatenate, zip(*waiting)), parts)
                    waiting = []
        if waiting:
            yield _filters(*map(np.concatenate, zip(*waiting)), parts)

    return run


def _merge(parts: int, least: int) -> Callable:
    """Merge the filters of one range of quotients; phrases with ``least`` occurrences come back as word numbers."""

    def run(table: pa.Table) -> pa.Table:
        held, high, low, n = (table.column(c).combine_chunks() for c in ("held", "high", "low", "n"))
        first = table.column("part")[0].as_py() * (1 << QUOTIENT_BITS) // parts
        quotients = np.concatenate([first + np.arange(len(runs)) for runs in held])
        upper = np.repeat(quotients.astype(np.uint64), held.flatten().to_numpy()) << np.uint64(64 - QUOTIENT_BITS)
        high, low, n = _added(upper | high.flatten().to_numpy().view(np.uint64), low.flatten().to_numpy().view(np.uint64), n.flatten().to_numpy())
        often = n >= least
        words = _unpack(*_restore(high[often], low[often]))
        sizes = (words > 0).sum(axis=1)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(words[words > 0]))
        return pa.table([lists, pa.array(n[often])], ["words", "n"])

    return run


def _frequent(texts: DataFrame, vocabulary: DataFrame, least: int, total: int) -> tuple[DataFrame, DataFrame]:
    """Frequent words ``(id, lang, word, n)`` and all frequent phrases ``(words, n)``, single words among them."""
    context = texts.sparkSession.sparkContext
    keys = context.broadcast(np.sort(vocabulary.select("key").toPandas()["key"].to_numpy().view(np.uint64)))

    def numbered(batches):
        for batch in batches:
            at = np.searchsorted(keys.value, batch.column("key").to_numpy().view(np.uint64)) + 1
            yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), *(batch.column(c) for c in ("lang", "word", "n"))], ["id", "lang", "word", "n"])

    words = stored(vocabulary.mapInArrow(numbered, "id int, lang string, word string, n long"), "frequent-words")

    def phrases(sizes, pairs):
        parts = int(min(1 << QUOTIENT_BITS, len(sizes) * total // FILTER_CODES + context.defaultParallelism))
        counted = texts.mapInArrow(_count_phrases(sizes, keys, pairs, parts), _FILTER).where("size(n) > 0")
        return stored(counted.groupBy("part").applyInArrow(_merge(parts, least), "words array<int>, n long"), "phrases")

    pairs = phrases((2,), None)

    def places(batches):
        for batch in batches:
            both = batch.column("words").flatten().to_numpy().reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(_pair_place(both[:, 0], both[:, 1]).astype(np.int64))], ["place"])

    # at most 2**21 rows, however many pairs there are
    marks = pairs.mapInArrow(places, "place long").groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toPandas()
    table = np.zeros(1 << PAIR_BITS - 6, dtype=np.uint64)
    table[marks["at"].to_numpy(np.int64)] = marks["bits"].to_numpy(np.int64).view(np.uint64)
    longer = phrases(tuple(range(3, LONGEST + 1)), context.broadcast(table))
    return words, words.select(F.array("id").alias("words"), "n").union(pairs).union(longer)


def _scored(words: DataFrame, phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Every phrase that no equally frequent longer one contains, with its text and the score of its weakest cut."""
    longer = phrases.where("size(words) > 2")
    inner = [F.slice("words", F.lit(k), F.size("words") - 1) for k in (1, 2)]
    contained = longer.select(F.explode(F.array(*inner)).alias("words"), "n").distinct()
    kept = phrases.where("size(words) > 1").join(contained, ["words", "n"], "left_anti").withColumnRenamed("n", "a")
    cut = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cut = cut.withColumns({"left": F.slice("words", F.lit(1), F.col("k")), "right": F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))})
    cut = cut.join(phrases.toDF("left", "l"), "left").join(phrases.toDF("right", "r"), "right")
    languages = words.select("id", "lang").join(F.broadcast(totals), "lang")
    cut = cut.withColumn("id", F.get("words", F.lit(0))).join(languages, "id")
    exact = {c: F.col(c).cast("decimal(38,0)") for c in ("a", "total", "l", "r")}
    product, chance = F.lit(1000).cast("decimal(4,0)") * exact["a"] * exact["total"], exact["l"] * exact["r"]
    cut = cut.withColumns({"product": product.cast("decimal(38,0)"), "chance": chance.cast("decimal(38,0)")}).withColumn("score", F.expr("product div chance"))
    weakest = cut.groupBy("words", "lang", "a", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    texts = kept.select("words", F.posexplode("words").alias("at", "id")).join(words.select("id", "word"), "id")
    texts = texts.groupBy("words").agg(F.concat_ws(" ", F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"])).alias("phrase"))
    return weakest.join(texts, "words").select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def collocations(docs: DataFrame, text_column: str = "text", language_column: str = "lang", least: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of two to five words in each language.

    Words are in lower case (A-Z) and phrases do not cross punctuation or line ends.  A phrase counts with
    ``least`` occurrences ``a``.  Cut after any word, it scores 1000 * a * n / (l * r), rounded down: ``l`` and ``r`` count
    its two parts, ``n`` all words of the language.  Its weakest cut is its score.  A phrase within an equally
    frequent longer one is left out.  Returns ``lang, rank, phrase, a, l, r, n, score``; equal scores go by
    ``a``, then by phrase.

    A null language counts as ``und``; a null or empty text has no words.  Repeated rows count each time.  Other
    columns are ignored.  No frequent phrase gives no rows.
    """
    texts = docs.select(F.coalesce(language_column, F.lit("und")).alias("lang"), F.coalesce(text_column, F.lit("")).alias("text"))
    counted = texts.mapInArrow(_count_words, "key long, lang string, word string, n long")
    vocabulary = stored(counted.groupBy("key").agg(F.min("lang").alias("lang"), F.min("word").alias("word"), F.sum("n").alias("n")), "vocabulary")
    totals = stored(vocabulary.groupBy("lang").agg(F.sum("n").alias("total"), F.count_if(F.col("n") >= least).alias("frequent")), "language-totals")
    turns: list[list] = []
    for row in totals.where("frequent > 0").orderBy("frequent").toLocalIterator():
        if row.frequent > MOST_WORDS:
            raise ValueError(f"{row.frequent} words of language {row.lang} occur {least} times; at most {MOST_WORDS} can be numbered: raise least")
        if not turns or sum(r.frequent for r in turns[-1]) + row.frequent > MOST_WORDS:
            turns.append([])
        turns[-1].append(row)
    found = None
    for turn in turns:
        chosen = F.col("lang").isin([r.lang for r in turn])
        words, phrases = _frequent(texts.where(chosen), vocabulary.where(chosen & (F.col("n") >= least)), least, sum(r.total for r in turn))
        scored = _scored(words, phrases, totals.select("lang", "total"))
        found = scored if found is None else found.union(scored)
    if found is None:
        return docs.sparkSession.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
