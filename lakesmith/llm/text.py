"""Vectorised access to the words of Arrow text columns, shared by the text operators.

A task receives texts in Arrow batches.  :func:`per_document` cuts each batch
into slices of bounded size and hands them to a numpy function, so memory
follows the slice (or the longest single text), not the partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


_worker_objects: dict = {}


def worker_object(name: str, make: Callable[[], object]):
    """What ``make`` returned the first time in this Python worker, which runs many tasks.

    One object is kept, so an earlier job's model does not stay in memory.
    """
    if name not in _worker_objects:
        _worker_objects.clear()
        _worker_objects[name] = make()
    return _worker_objects[name]


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of at most ``max_bytes`` of text (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def per_document(df: DataFrame, measure: Callable[[pa.Array], dict], schema: str, key: str = "doc_id") -> DataFrame:
    """One row per document: ``key`` and the columns that ``measure`` computes from its whole text.

    ``measure`` gets an Arrow string array without nulls (a null text is empty)
    and returns arrays of the same length by column name.  Only ``key`` and
    ``text`` are read; other columns of ``df`` do not matter.
    """
    key_type = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                columns = measure(pc.fill_null(part.column("text"), ""))
                arrays = [part.column(0), *(pa.array(v) for v in columns.values())]
                yield pa.RecordBatch.from_arrays(arrays, names=[key, *columns])

    return df.select(F.col(key), F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"`{key}` {key_type}, {schema}")


def filter_documents(df: DataFrame, accept: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``df`` whose whole text ``accept`` marks true, with all their columns, in one pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield part.filter(pa.array(accept(pc.fill_null(part.column("text"), ""))))

    return df.mapInArrow(run, df.schema)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, end to end, and where each text starts (with the end last)."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    both = []
    for base in (_BASE, inverse):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        both.append(np.cumprod(p, out=p))
    return both[0], both[1]


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class SpanHashes:
    """64-bit hashes of any byte spans of a buffer, each in constant time, from one running sum."""

    def __init__(self, data: np.ndarray):
        size = max(SLICE_BYTES + 1, 1 << int(len(data)).bit_length())
        self._up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        terms = _byte_values()[data]
        terms *= self._up[:len(data)]
        np.cumsum(terms, out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self._sums[ends] - self._sums[starts]) * self._down[starts])


def byte_set(chars: bytes) -> np.ndarray:
    """A lookup table over byte values: true for those in ``chars``."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true bytes that do not cross texts: starts, ends and each text's first run (with the end last)."""
    n = len(inside)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < n)]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(twice, keys)
    at[at == len(twice)] = 0
    return twice[at] == keys


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words ``data[starts:ends]`` end to end with one space after each, and where each word starts (with the end last)."""
    sizes = ends - starts
    places = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(sizes + 1, out=places[1:])
    out = np.full(places[-1], 32, np.uint8)
    inside = np.ones(len(out), bool)
    inside[places[1:] - 1] = False
    out[inside] = data[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]
    return out, places


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]
