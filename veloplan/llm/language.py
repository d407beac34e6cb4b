"""Language of a text: known words by their frequency in each language, then shorter and shorter letter n-grams.

Each word of a text votes with the logarithm of its frequency per language.  A word
that the training texts lack votes with its 4-letter n-grams, or, if none of these is
known, with its 3-letter ones, and so on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veloplan.llm.text import column_bytes, slices, span_hashes, word_spans

#: Letters of the n-grams that unseen words fall back to, in this order; 0 stands for whole words.
ORDERS = (0, 4, 3, 2, 1)
#: Words or n-grams kept for each language and order, and the least count of a kept one.
KEPT, LEAST = 20_000, 2

#: ASCII bytes that are not letters separate words; all other bytes belong to them.
_GAP = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    keys: tuple[np.ndarray, ...]
    scores: tuple[np.ndarray, ...]


def _tokens(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words or letter n-grams of the given spans, and the span that each is from."""
    if not order:
        return span_hashes(text, starts, ends), np.arange(len(starts))
    letters = np.flatnonzero((text & 0xC0) != 0x80)  # first bytes of characters
    first, last = np.searchsorted(letters, starts), np.searchsorted(letters, ends)
    held = np.maximum(last - first - order + 1, 0)
    span = np.repeat(np.arange(len(starts)), held)
    at = first[span] + np.arange(len(span)) - np.repeat(np.cumsum(held) - held, held)
    edges = np.append(letters, len(text))
    return span_hashes(text, edges[at], edges[at + order]), span


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            text, edges = column_bytes(part.column("text"))
            starts, ends = word_spans(text, edges, _GAP)
            names, row_language = np.unique(np.array(part.column("lang").to_pylist(), dtype=object).astype(str), return_inverse=True)
            language = row_language[np.searchsorted(edges, starts, side="right") - 1]
            for order in ORDERS:
                keys, span = _tokens(text, starts, ends, order)
                for k, name in enumerate(names):
                    found, n = np.unique(keys[language[span] == k], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(np.full(len(found), order, np.int32)), pa.array(found.view(np.int64)), pa.array(n)], ["lang", "letters", "key", "n"])


def fit_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Count words and n-grams per language; the caller bounds the rows, and a few thousand do.

    Rows without text or language are ignored.  The model holds ``KEPT`` entries for each language and order at most.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where("text is not null and lang is not null")
    counts = rows.mapInArrow(_counts, "lang string, letters int, key long, n long").groupBy("lang", "letters", "key").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST)
    place = F.row_number().over(Window.partitionBy("lang", "letters").orderBy(F.desc("n"), "key"))
    table = counts.withColumn("place", place).where(F.col("place") <= KEPT).select("lang", "letters", "key", "n").toPandas()
    languages = tuple(sorted(table["lang"].unique()))
    keys, scores = [], []
    for order in ORDERS:
        part = table[table["letters"] == order]
        found, at = np.unique(part["key"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
        n = np.zeros((len(found), len(languages)))
        n[at, np.searchsorted(languages, part["lang"].to_numpy(str)) if len(part) else []] = part["n"]
        keys.append(found)
        scores.append(np.log((n + 0.5) / (n.sum(0) + 0.5 * len(found) + 1)).astype(np.float32))
    return LanguageModel(languages, tuple(keys), tuple(scores))


def _votes(model: LanguageModel, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Log score of each word in each language; words with no known part do not vote."""
    votes = np.zeros((len(starts), len(model.languages)), np.float32)
    left = np.arange(len(starts))
    for order, keys, scores in zip(ORDERS, model.keys, model.scores, strict=True):
        if not len(left) or not len(keys):
            continue
        hashes, span = _tokens(text, starts[left], ends[left], order)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        known = keys[at] == hashes
        span, at = span[known], at[known]
        n = np.bincount(span, minlength=len(left))
        for k in range(votes.shape[1]):
            votes[left, k] = np.bincount(span, scores[at, k], len(left)) / np.maximum(n, 1)
        left = left[n == 0]
    return votes


def _predicted(model: LanguageModel) -> Callable:
    letter = regex.compile(r"\p{L}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, edges = column_bytes(part.column("text"))
                starts, ends = word_spans(text, edges, _GAP)
                sums = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(_votes(model, text, starts, ends), axis=0, dtype=np.float64)])
                at = np.searchsorted(starts, edges)
                total = sums[at[1:]] - sums[at[:-1]]
                total = np.exp(total - total.max(1, keepdims=True))
                share = total / total.sum(1, keepdims=True)
                best = share.argmax(1)
                lettered = [t is not None and letter.search(t) is not None for t in part.column("text").to_pylist()]
                names = [model.languages[b] if ok else "und" for b, ok in zip(best, lettered, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names, pa.string()), pa.array(np.where(lettered, share.max(1), 0.0))], ["id", "lang_pred", "score"])

    return run


def predict_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Name the language of every text: the id, ``lang_pred`` and ``score`` (its share of belief, 0 to 1).

    Texts that are null or have no letter get ``und`` with score 0, as do all if the model knows no language.
    Texts with letters but no known word or letter get the first language, with an even share.
    Null ids and repeated rows are judged like any other; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if model.languages:
        texts = texts.mapInArrow(_predicted(model), f"id {texts.schema['id'].dataType.simpleString()}, lang_pred string, score double")
    else:
        texts = texts.select("id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return texts.select(F.col("id").alias(id_column), "lang_pred", "score")
