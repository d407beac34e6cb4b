"""Benchmark items in training texts: a BM25 index of the items, searched with every passage.

Items are few and texts are many, so the items are indexed and each passage of each
text is a query.  Item scores are divided by what the item scores against itself, so one
threshold suits all items.  Blocks of items keep the greatest score that each word can
add to any of them; a passage skips all blocks whose sum of these stays below the
threshold, and most passages skip every block.  What is retrieved must then share word
n-grams with both the question and the answer of the item.

Items of like length have an index of their own, searched with passages twice as long as
the items and moved by half a passage, so that one passage holds the whole item wherever it stands.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veloplan.llm.text import row_words, shingle_hashes, slices

#: BM25 saturation and length weight.
K1, B = 1.2, 0.75
#: Words from one passage to the next for items of up to so many words; longer items have longer steps.  A passage is two steps.
STEP = 64
#: Share of an item's own score that a passage must reach.
LEAST_SCORE = 0.5
#: Items of one block, and items searched in one pass over the texts.
BLOCK_ITEMS, PASS_ITEMS = 8, 20_000


class ItemIndex:
    """Inverted index of test items with the greatest word scores of each block."""

    def __init__(self, ids: list[int], texts: list[str], size: int) -> None:
        words, edges = row_words(pa.array(texts, pa.string()))
        lengths = np.diff(edges)
        item = np.repeat(np.arange(len(ids)), lengths)
        pairs, counts = np.unique(np.stack([words, item.astype(np.uint64)], 1), axis=0, return_counts=True)
        self.ids, self.terms = np.array(ids, np.int64), np.unique(words)
        term, self.item = np.searchsorted(self.terms, pairs[:, 0]), pairs[:, 1].astype(np.int64)
        often = np.bincount(term, minlength=len(self.terms))
        rare = np.log1p((len(ids) - often + 0.5) / (often + 0.5))
        score = rare[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[self.item] / max(lengths.mean(), 1)))
        self.score = score / np.bincount(self.item, weights=score, minlength=len(ids))[self.item]
        self.files = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.block_best = np.zeros((len(self.terms), -(-len(ids) // BLOCK_ITEMS)), np.float32)
        np.maximum.at(self.block_best, (term, self.item // BLOCK_ITEMS), self.score)
        self.best = np.append(self.block_best.max(1, initial=0), 0).astype(np.float64)  # the last is for words of no item
        grams, edges = shingle_hashes(words, edges, size)
        self.parts = []
        for at, upto in zip(edges[:-1], edges[1:], strict=True):
            answer = max(1, (upto - at) // 4)  # an item ends with its answer
            self.parts.append((np.unique(grams[at : upto - answer]) if upto - at > answer else grams[at:upto], np.unique(grams[upto - answer : upto])))

    def lookup(self, words: np.ndarray) -> np.ndarray:
        """Term number of each word, or the number of terms for words of no item."""
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, len(self.terms))

    def retrieve(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items that score at least ``LEAST_SCORE`` for a passage of distinct terms, with their scores."""
        open_blocks = self.block_best[terms].sum(0) >= LEAST_SCORE - 1e-6
        if not open_blocks.any():
            return np.zeros(0, np.int64), np.zeros(0)
        sizes = self.files[terms + 1] - self.files[terms]
        held = np.repeat(self.files[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        held = held[open_blocks[self.item[held] // BLOCK_ITEMS]]
        total = np.bincount(self.item[held], self.score[held], len(self.ids))
        kept = np.flatnonzero(total >= LEAST_SCORE)
        return kept, total[kept]


def indexes_by_step(ids: list[int], texts: list[str], size: int) -> list[tuple[int, ItemIndex]]:
    """An index for the items of each step: ``STEP`` or its least double that is as long as the item."""
    lengths = np.diff(row_words(pa.array(texts, pa.string()))[1])
    steps = STEP << np.ceil(np.log2(np.maximum(lengths / STEP, 1))).astype(np.int64)
    return [(int(step), ItemIndex([ids[k] for k in np.flatnonzero(steps == step)], [texts[k] for k in np.flatnonzero(steps == step)], size)) for step in np.unique(steps)]


def _search(index: ItemIndex, step: int, words: np.ndarray, edges: np.ndarray, size: int, percent: int) -> Iterator[tuple]:
    """Row, item, first word, score and shares of every passage that holds an item."""
    terms = index.lookup(words)
    counts = np.diff(edges)
    steps = -(-counts // step)  # a passage spans two steps; what a step can add at most bounds it
    first = np.cumsum(steps) - steps
    at = np.repeat(first, counts) + (np.arange(len(words)) - np.repeat(edges[:-1], counts)) // step
    held = terms < len(index.terms)
    once = np.unique(at[held] * len(index.terms) + terms[held])
    bound = np.bincount(once // len(index.terms), index.best[once % len(index.terms)], steps.sum() + 1)
    rows = np.repeat(np.arange(len(counts)), steps)
    nth = np.arange(len(rows)) - first[rows]
    following = np.where(nth + 1 < steps[rows], bound[1:], 0)
    near = np.flatnonzero((bound[:-1] + following >= LEAST_SCORE - 1e-6) & ((nth == 0) | (nth + 1 < steps[rows])))
    starts = edges[rows] + nth * step
    ends = np.minimum(starts + 2 * step, edges[rows + 1])
    for k in near:
        held = np.unique(terms[starts[k] : ends[k]])
        items, scores = index.retrieve(held[held < len(index.terms)])
        if not len(items):
            continue
        grams, _ = shingle_hashes(words[starts[k] : ends[k]], np.array([0, ends[k] - starts[k]]), size)
        for item, score in zip(items, scores, strict=True):
            shares = [float(np.isin(p, grams).mean()) for p in index.parts[item]]
            if min(shares) * 100 >= percent:
                yield int(rows[k]), int(index.ids[item]), int(starts[k] - edges[rows[k]]), float(score), *shares


def _matches(indexes: list[tuple[int, ItemIndex]], size: int, percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, edges = row_words(part.column("text"))
                if not len(words):
                    continue
                names = part.column("id")
                out = [(names[row].as_py(), *found) for step, index in indexes for row, *found in _search(index, step, words, edges, size, percent)]
                if out:
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], ["id", "item_id", "word", "score", "question_share", "answer_share"])

    return run


def benchmark_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", size: int = 5, percent: int = 50) -> DataFrame:
    """Find benchmark items in texts: a row for each document and item that it holds.

    A passage holds an item if its BM25 score reaches half of the item's own, and it has
    ``percent`` or more of the distinct ``size``-word n-grams of both the question and the answer,
    the last quarter of the item.  Returns the id, the item's id, and of the best passage ``word`` (where it
    starts), ``score``, ``question_share`` and ``answer_share``.

    Items are searched ``PASS_ITEMS`` at a time, so any number of them fits a task's memory; each
    pass reads the texts once.  Items without text or id, texts that are null or blank, and documents with a null id
    match nothing.  Repeated rows count once, and other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null and text is not null")
    usable = items.select(F.col(item_column).cast("long").alias("item_id"), F.col(text_column).alias("text")).where(r"item_id is not null and text rlike '[^ \\t\\n\\x0B\\f\\r]'").distinct()
    passes = usable.count() // PASS_ITEMS + 1
    found = None
    for k in range(passes):
        some = usable.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        if not some:
            continue
        indexes = indexes_by_step([r["item_id"] for r in some], [r["text"] for r in some], size)
        part = texts.mapInArrow(_matches(indexes, size, percent), "id long, item_id long, word long, score double, question_share double, answer_share double")
        found = part if found is None else found.union(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], f"`{id_column}` long, item_id long, word long, score double, question_share double, answer_share double")
    best = found.groupBy("id", "item_id").agg(F.max_by(F.struct("word", "score", "question_share", "answer_share"), F.struct("score", -F.col("word"))).alias("best"))
    return best.select(F.col("id").alias(id_column), "item_id", "best.*")
