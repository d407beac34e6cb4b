"""Vectorised word and shingle hashes over Arrow string columns.

Words are runs of bytes other than space, tab, newline, vertical tab, form feed
and carriage return, with A-Z lower-cased.  Hashes are unsigned 64-bit, equal on
every machine and in every process, and need no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time.
BLOCK_BYTES = 1 << 17
#: Bytes of text in one slice of a batch; a task holds about 15 times this at once, beside the batch.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser: equal inputs stay equal, near inputs spread out."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def _powers(inverse: bool) -> np.ndarray:
    base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
    steps = np.full(BLOCK_BYTES + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text bytes of a string column and the offset of each row in them (nulls are empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    edges = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    text = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return text[edges[0] : edges[-1]], edges - edges[0]


def word_spans(text: np.ndarray, edges: np.ndarray, gap: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; no word crosses a row edge or a byte that ``gap`` marks."""
    filled = ~gap[text]
    if not filled.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.zeros(len(text) + 1, dtype=bool)
    cut[edges] = True
    before = np.empty(len(text), dtype=bool)
    before[0] = False
    before[1:] = filled[:-1]
    starts = np.flatnonzero(filled & (~before | cut[:-1]))
    after = np.empty(len(text), dtype=bool)
    after[-1] = False
    after[:-1] = filled[1:]
    return starts, np.flatnonzero(filled & (~after | cut[1:])) + 1


def span_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the lower-cased bytes of each span; spans are in order and do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    powers, inverse = _powers(False), _powers(True)
    at = 0
    while at < len(starts):
        base = starts[at]
        upto = max(int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")), at)
        if upto == at:  # one span longer than a block: fold its blocks
            folded = np.uint64(0)
            for k in range(int(base), int(ends[at]), BLOCK_BYTES):
                piece = _LOWER[text[k : min(k + BLOCK_BYTES, int(ends[at]))]]
                folded = mix(np.array([folded + (piece * powers[: len(piece)]).sum(dtype=np.uint64)]))[0]
            out[at] = folded
            at += 1
            continue
        block = _LOWER[text[base : ends[upto - 1]]]
        block *= powers[: len(block)]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(block, out=sums[1:])
        first, last = starts[at:upto] - base, ends[at:upto] - base
        out[at:upto] = (sums[last] - sums[first]) * inverse[first]
        at = upto
    return mix(out)


def row_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, and the offset of each row's first word."""
    text, edges = column_bytes(column)
    starts, ends = word_spans(text, edges)
    return span_hashes(text, starts, ends), np.searchsorted(starts, edges)


def shingle_hashes(words: np.ndarray, edges: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of every row, in order, and each row's offset in them.

    A row with fewer than ``size`` words has one shingle, its whole word
    sequence; a row without words has none.
    """
    counts = np.diff(edges)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    rolled = np.zeros(len(words), dtype=np.uint64)
    for k in range(size):
        rolled += padded[k : k + len(words)] * factors[k]
    last = np.repeat(edges[1:], counts) - np.arange(len(words))  # words from here to the end of the row
    keep = last >= size
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        at = edges[row]
        rolled[at] = (words[at : edges[row + 1]] * factors[: counts[row]]).sum(dtype=np.uint64) + np.uint64(counts[row])
        keep[at] = True
    kept = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    return mix(rolled[keep]), np.concatenate([[0], np.cumsum(kept)])


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-gram hashes of every row, ascending, and each row's offset in them."""
    hashes, offsets = shingle_hashes(*row_words(column), size)
    keep = np.ones(len(hashes), dtype=bool)
    for at, upto in zip(offsets[:-1], offsets[1:], strict=True):
        part = hashes[at:upto]
        part.sort()
        np.not_equal(part[1:], part[:-1], out=keep[at + 1 : upto])
    sizes = np.add.reduceat(np.append(keep, False), offsets[:-1], dtype=np.int64) if len(hashes) else np.zeros(len(offsets) - 1, np.int64)
    sizes[np.diff(offsets) == 0] = 0
    return hashes[keep], np.concatenate([[0], np.cumsum(sizes)])


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with at most ``most`` bytes of text each, or one row."""
    if batch.num_rows == 0:
        return
    _, edges = column_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        upto = max(int(np.searchsorted(edges, edges[at] + most, side="right")) - 1, at + 1)
        yield batch.slice(at, upto - at)
        at = upto
