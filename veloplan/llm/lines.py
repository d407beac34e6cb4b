"""Boilerplate lines of a site: lines that stand on many of its pages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veloplan.session import stored
from veloplan.llm.text import mix, row_words, shingle_hashes, slices

#: Keys of a page, and least n-gram hashes that make up a key.  Of two pages that share 84 % of their
#: n-grams, 99 % have a key in common; of two that share 20 %, 2 %.
KEYS, PARTS = 10, 4
#: Words of an n-gram.
SIZE = 3


def _page_keys(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``KEYS`` hashes for each row; every row must have an n-gram.

    N-grams are dealt to bins by hash, and each bin keeps its least one.  An empty bin takes the value
    of another, tried in an order that is the same for all rows.
    """
    bins, none = KEYS * PARTS, np.uint64(0xFFFFFFFFFFFFFFFF)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    least = np.full((len(offsets) - 1) * bins, none)
    np.minimum.at(least, rows * bins + (grams % np.uint64(bins)).astype(np.int64), mix(grams))
    least = least.reshape(-1, bins)
    filled = least.copy()
    for turn in range(bins):
        empty = filled == none
        if not empty.any():
            break
        other = (mix(np.arange(bins, dtype=np.uint64) + np.uint64(bins * (turn + 1))) % np.uint64(bins)).astype(np.int64)
        filled = np.where(empty, least[:, other], filled)
    filled = np.where(filled == none, least.min(1, keepdims=True), filled).reshape(-1, KEYS, PARTS)
    factors = mix(np.arange(1, PARTS + 1, dtype=np.uint64)) | np.uint64(1)
    return mix((filled * factors).sum(2, dtype=np.uint64) + np.arange(KEYS, dtype=np.uint64))


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            grams, offsets = shingle_hashes(*row_words(part.column("text")), SIZE)
            worded = np.diff(offsets) > 0
            keys = _page_keys(grams, np.append(offsets[:-1][worded], offsets[-1]))
            held = np.concatenate([[0], np.cumsum(worded * KEYS)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(held), pa.array(keys.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("host"), part.column("page"), part.column("lines"), lists], ["host", "page", "lines", "keys"])


def distinct_pages(pages: DataFrame, host_column: str, text_column: str) -> DataFrame:
    """Pages of different text with the group of near copies that each belongs to: host, page, lines, original.

    ``page`` is a hash of the text and ``lines`` has the hashes of its distinct lines that are not blank.
    ``original`` is the least page of the same host that has a key in common, so near copies of
    one page have the same one, but for a few where very many words differ.
    """
    known = pages.where(F.col(host_column).isNotNull() & F.col(text_column).isNotNull()).select(F.col(host_column).cast("string").alias("host"), F.col(text_column).alias("text"))
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda line: F.trim(line) != ""), lambda line: F.xxhash64(line)))
    hashed = known.select("host", "text", F.xxhash64("text").alias("page"), lines.alias("lines"))
    hashed = stored(hashed.mapInArrow(_with_keys, "host string, page long, lines array<long>, keys array<long>"), "page-keys")
    keyed = hashed.select("host", "page", F.explode("keys").alias("key"))
    shared = keyed.groupBy("host", "key").agg(F.min("page").alias("original"), F.max("page").alias("last")).where("original < last").drop("last")
    copies = keyed.join(shared, ["host", "key"]).groupBy("host", "page").agg(F.min("original").alias("original"))
    once = hashed.select("host", "page", "lines").distinct()
    return once.join(copies, ["host", "page"], "left").withColumn("original", F.coalesce("original", "page"))


def boilerplate_lines(pages: DataFrame, host_column: str, text_column: str, ratio: float, least_pages: int) -> DataFrame:
    """Hashes of the lines on more than ``ratio`` of a host's pages: one row of (host, lines) per host.

    Near copies of a page count once, among the pages with a line and among all pages, so that a
    much-copied page is not mistaken for boilerplate.  A host has at most mean lines per page / ratio such lines.
    """
    page = stored(distinct_pages(pages, host_column, text_column), "distinct-pages")
    totals = page.groupBy("host").agg(F.count_distinct("original").alias("pages"))
    lines = page.select("host", "original", F.explode("lines").alias("line"))
    often = lines.groupBy("host", "line").agg(F.count_distinct("original").alias("n")).where(F.col("n") >= least_pages)
    return often.join(totals, "host").where(F.col("n") > ratio * F.col("pages")).groupBy("host").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(pages: DataFrame, host_column: str = "source", text_column: str = "text", ratio: float = 0.01, least_pages: int = 5) -> DataFrame:
    """Remove from every page the lines that stand on more than ``ratio`` of its host's pages.

    Writers hardly ever repeat a whole line on one page in a hundred, while menus, notices and footers of
    just a part of a site do reach that, so this is the default.  Near copies of a page count as one page.

    Returns all rows and columns of ``pages`` with the text cleaned, and
    ``lines_dropped``, the number of lines removed.  A line must stand on ``least_pages``
    pages or more, so hosts with few pages lose nothing.  Blank lines never count.

    A page that would lose all its lines keeps them: it is a copy, not boilerplate.
    Null texts, and texts without a host, stay as they are.
    """
    common = boilerplate_lines(pages, host_column, text_column, ratio, least_pages).select(F.col("host").alias("__host"), F.col("lines").alias("__lines"))
    split = pages.join(common, F.col(host_column) == F.col("__host"), "left").withColumn("__all", F.when(F.col("__lines").isNotNull(), F.split(text_column, "\n")))
    kept = split.withColumn("__kept", F.filter("__all", lambda line: ~F.array_contains("__lines", F.xxhash64(line))))
    cleaned = F.array_join("__kept", "\n")
    changed = (F.size("__kept") < F.size("__all")) & (F.trim(cleaned) != "")
    dropped = F.when(changed, F.size("__all") - F.size("__kept")).otherwise(0)
    return kept.withColumns({"lines_dropped": dropped, text_column: F.when(changed, cleaned).otherwise(F.col(text_column))}).drop("__host", "__lines", "__all", "__kept")
