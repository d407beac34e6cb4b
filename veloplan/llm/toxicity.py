"""Toxic texts by compression distance: which of two zstandard dictionaries shortens a text more.

One dictionary is made from toxic text and one from ordinary text.  Letters of
a short insult cost about as much as a reference to a dictionary, so words are first
spelled as fixed codes of their beginnings; a code that a dictionary holds then saves
its whole length, and one that it lacks saves nothing.  Each window of a text is
compressed with both dictionaries; how much shorter the toxic one makes it is the window's
gain, and a logistic curve over the gains, fitted on labelled texts, gives the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veloplan.llm.text import column_bytes, slices, span_hashes, word_spans

#: Bytes from the start of a word that make its codes; the last covers whole words.
BEGINNINGS = (4, 6, 40)
#: Words of a window.
WINDOW = 8
#: Codes in each dictionary that tell the classes apart, and that both share.
TELLING, SHARED = 256, 256
#: A code tells the classes apart from this log-likelihood ratio on, if it is so many times as frequent in its own class.
LEAST_RATIO, LEAST_TIMES = 25.0, 4
#: Codes with less than this share of the best code's ratio are left out; they come from near copies of a few texts.
LEAST_OF_BEST = 0.05
LEVEL = 3


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def _codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    text, edges = column_bytes(column)
    starts, ends = word_spans(text, edges)
    return np.stack([span_hashes(text, starts, np.minimum(ends, starts + n)) for n in BEGINNINGS], 1), np.searchsorted(starts, edges)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    held.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False, write_dict_id=False)


def _gains(toxic: bytes, ordinary: bytes) -> Callable[[pa.Array], np.ndarray]:
    """Function from texts to their greatest, mean and mean positive window gain."""
    first, second = _compressor(toxic), _compressor(ordinary)

    def measure(column: pa.Array) -> np.ndarray:
        codes, edges = _codes(column)
        out = np.zeros((len(column), 3))
        for k, (at, upto) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)):
            if upto > at:
                windows = (codes[w : min(w + WINDOW, upto)].tobytes() for w in range(at, upto, WINDOW))
                gain = np.array([len(second.compress(w)) - len(first.compress(w)) for w in windows])
                out[k] = gain.max(), gain.mean(), np.maximum(gain, 0).mean()
        return out

    return measure


def _code_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            codes, edges = _codes(part.column("text"))
            row = np.repeat(np.arange(part.num_rows, dtype=np.uint64), np.diff(edges) * len(BEGINNINGS))
            once = np.unique(np.stack([codes.ravel(), row], 1), axis=0)
            toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)[once[:, 1].astype(np.int64)]
            found, at = np.unique(once[:, 0], return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.bincount(at, toxic, len(found)).astype(np.int64)), pa.array(np.bincount(at, minlength=len(found)))], ["code", "toxic", "n"])


def _logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Ridge logistic regression by Newton steps on scaled features."""
    scale = np.maximum(features.std(0), 1e-9)
    x = np.column_stack([np.ones(len(features)), features / scale])
    weights = np.zeros(x.shape[1])
    ridge = np.diag([1e-6, *[1e-2] * features.shape[1]])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (labels - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple((weights / np.array([1.0, *scale])).tolist())


def fit_toxicity(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Make both dictionaries and the score from texts labelled 1 (toxic) or 0.

    The caller bounds the rows; a few thousand do.  Equal texts count once, and rows
    without text or label are ignored.  With one class only, all texts get its share as score.
    """
    rows = labelled.where(F.col(text_column).isNotNull() & F.col(label_column).isin(0, 1)).select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("toxic")).dropDuplicates(["text"]).persist()
    sizes = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        rows.unpersist()
        return ToxicityModel(b"", b"", (20.0 if 1 in sizes else -20.0, 0.0, 0.0, 0.0))
    toxic_rows, other_rows = sizes[1], sizes[0]
    counts = rows.mapInArrow(_code_counts, "code long, toxic long, n long").groupBy("code").agg(F.sum("toxic").alias("a"), (F.sum("n") - F.sum("toxic")).alias("b")).where("a + b >= 5")

    def entropy(k: Column, n: Column) -> Column:
        return F.when(k > 0, k * F.log(k / n)).otherwise(0) + F.when(k < n, (n - k) * F.log((n - k) / n)).otherwise(0)

    a, b = F.col("a"), F.col("b")
    ratio = 2 * (entropy(a, F.lit(toxic_rows)) + entropy(b, F.lit(other_rows)) - entropy(a + b, F.lit(toxic_rows + other_rows)))
    in_toxic, in_other = a / toxic_rows, b / other_rows
    side = F.when(in_toxic >= LEAST_TIMES * in_other, 1).when(in_other >= LEAST_TIMES * in_toxic, -1).otherwise(0)
    scored = counts.select("code", (side * ratio).alias("ratio"), F.least(in_toxic, in_other).alias("common")).persist()

    def best(value: Column, n: int) -> list[tuple[int, float]]:
        return [(r["code"], r["value"]) for r in scored.select("code", value.alias("value")).orderBy(F.desc("value"), "code").limit(n).collect()]

    def telling(ratio: Column) -> list[int]:
        ranked = best(ratio, TELLING)
        return [code for code, value in ranked if value >= max(LEAST_RATIO, LEAST_OF_BEST * ranked[0][1])]

    toxic, ordinary = telling(F.col("ratio")), telling(-F.col("ratio"))
    shared = [code for code, _ in best(F.col("common"), SHARED) if code not in {*toxic, *ordinary}]
    content = [np.array([*own[::-1], *shared[::-1]], np.int64).tobytes() for own in (toxic, ordinary)]
    measured = rows.mapInArrow(_measured(*content, ["toxic"]), "toxic int, greatest double, mean double, positive double").toPandas()
    scored.unpersist()
    rows.unpersist()
    return ToxicityModel(*content, _logistic(measured[["greatest", "mean", "positive"]].to_numpy(), measured["toxic"].to_numpy()))


def _measured(toxic: bytes, ordinary: bytes, kept: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = _gains(toxic, ordinary)
        for batch in batches:
            for part in slices(batch, "text"):
                gains = measure(part.column("text"))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *(pa.array(g) for g in gains.T)], [*kept, "greatest", "mean", "positive"])

    return run


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text: the id, ``score`` (0 to 1, higher is more likely toxic) and ``predicted`` (1 from 0.5 on).

    Null, empty and blank texts have no gain and get the score of a text without any sign of
    either class.  Null ids and repeated rows are scored like any other; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    if model.toxic or model.ordinary:
        gains = texts.mapInArrow(_measured(model.toxic, model.ordinary, ["id"]), f"id {kind}, greatest double, mean double, positive double")
    else:
        gains = texts.select("id", *[F.lit(0.0).alias(c) for c in ("greatest", "mean", "positive")])
    base, *weights = model.weights
    line = sum((F.col(c) * w for c, w in zip(("greatest", "mean", "positive"), weights, strict=True)), F.lit(base))
    score = 1 / (1 + F.exp(-line))
    return gains.select(F.col("id").alias(id_column), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
