"""Importance resampling: draw documents whose word n-grams look like those of a target text.

Every run of one or two words is a feature, hashed into a bucket by the CRC-32
of its bytes.  How much commoner a bucket is in the target than in the corpus
is its gain; a document's weight is the mean gain of its features, and a
reproducible Gumbel number added to the weight turns "highest score first" into
a draw without replacement in proportion to the weights.

The CRCs of all features come from one scan of the text.  Words are laid end to
end with one space between them and the running CRC is kept at every word's
bounds.  CRC-32 is linear over GF(2), so the CRC of any run of words is the one
at its end, after the one at its start, shifted by the run's length, has been
cancelled from it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.llm.storage import stored
from lakesmith.llm.text import byte_set, joined, per_document, spans, text_slices, totals, utf8, worker_object

WORD_BYTES = byte_set(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
MAX_WORDS = 2
BUCKETS = 10_000
MIN_WORDS = 20
SHARE_PERCENT = 25
SEED = 7
#: Texts are scanned in blocks of this many lanes, each this long, side by side.
LANES, LANE = 8192, 256


class CrcShift:
    """CRC-32 values moved on by any number of zero bytes, by one table for each base-256 digit of that number."""

    def __init__(self):
        one = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
        self.byte = one
        unit = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        step = lambda values: one[values & 0xFF] ^ (values >> np.uint32(8))
        self._tables = []
        for _ in range(5):
            digits = [unit]
            for _ in range(256):
                digits.append(step(digits[-1]))
            self._tables.append(np.stack(digits[:256]))
            step = lambda values, by=digits[256]: self._apply(by[None], values, np.zeros(values.shape, np.int64))

    @staticmethod
    def _apply(tables: np.ndarray, values: np.ndarray, digit: np.ndarray) -> np.ndarray:
        out = tables[digit, 0, values & 0xFF]
        for part in range(1, 4):
            out ^= tables[digit, part, values >> np.uint32(8 * part) & 0xFF]
        return out

    def __call__(self, values: np.ndarray, count: np.ndarray) -> np.ndarray:
        """``values`` followed by ``count`` zero bytes each."""
        out = self._apply(self._tables[0], values, count & 0xFF)
        for level, tables in enumerate(self._tables[1:], 1):
            far = np.flatnonzero(count >> 8 * level)
            if not len(far):
                break
            out[far] = self._apply(tables, out[far], count[far] >> 8 * level & 0xFF)
        return out


def running_crcs(data: np.ndarray, at: np.ndarray, shift: CrcShift) -> np.ndarray:
    """CRC-32 of ``data[:p]`` for every ``p`` of the ascending positions ``at``, from one scan.

    A block's lanes are scanned side by side; the lanes before each one are then
    put in front of it by shifts, in as many steps as the number of lanes has bits.
    """
    out = np.zeros(len(at), np.uint32)
    before = np.zeros(1, np.uint32)
    for start in range(0, len(data), LANES * LANE):
        block = data[start:start + LANES * LANE]
        lanes = -(-len(block) // LANE)
        columns = np.zeros(lanes * LANE, np.uint8)
        columns[:len(block)] = block
        columns = np.ascontiguousarray(columns.reshape(lanes, LANE).T)
        state = np.full(lanes, 0xFFFFFFFF, np.uint32)
        local = np.zeros((LANE + 1, lanes), np.uint32)
        for i in range(LANE):
            state = shift.byte[(state ^ columns[i]) & np.uint32(0xFF)] ^ (state >> np.uint32(8))
            np.invert(state, out=local[i + 1])
        heads = np.concatenate([before, local[LANE]])
        reach = 1
        while reach < len(heads):
            heads[reach:] ^= shift(heads[:-reach], np.full(len(heads) - reach, reach * LANE))
            reach *= 2
        first, last = np.searchsorted(at, [start, start + len(block)])
        lane, column = np.divmod(at[first:last] - start, LANE)
        out[first:last] = shift(heads[lane], column) ^ local[column, lane]
        # The last lane may be padded: what the next block starts from is taken at the true end.
        lane, column = divmod(len(block) - 1, LANE)
        before = shift(heads[lane:lane + 1], np.array([column + 1])) ^ local[column + 1, lane:lane + 1]
    out[np.searchsorted(at, len(data)):] = before[0]
    return out


def features(texts: pa.Array, max_words: int = MAX_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of 1 to ``max_words`` words of each text: the CRCs, their texts and each text's words."""
    data, offsets = utf8(texts)
    data = LOWER[data]
    starts, ends, first = spans(WORD_BYTES[data], offsets)
    words, places = joined(data, starts, ends)
    shift = worker_object("crc shift", CrcShift)
    bounds = np.stack([places[:-1], places[1:] - 1], axis=1).ravel()
    at_start, at_end = running_crcs(words, bounds, shift).reshape(-1, 2).T
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    crcs, docs = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for n in range(1, min(max_words, len(doc)) + 1):
        whole = np.flatnonzero(doc[:len(doc) - n + 1] == doc[n - 1:])
        sizes = places[whole + n] - 1 - places[whole]
        crcs.append(at_end[whole + n - 1] ^ shift(at_start[whole], sizes))
        docs.append(doc[whole])
    return np.concatenate(crcs), np.concatenate(docs), np.diff(first)


def bucket_counts(texts: DataFrame, max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """How many features of all ``text`` rows fall in each bucket; buckets without any are left out.

    Each task sends one row for a bucket, however often its features occur.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch):
                crcs, _, _ = features(pc.fill_null(part.column("text"), ""), max_words)
                total += np.bincount(crcs % buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    return counts.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket, 1000 times the log of its smoothed share in ``target`` over that in ``corpus``, rounded down.

    Only the counts reach the driver, at most ``buckets`` rows a side.
    """
    counts = []
    for side in (corpus, target):
        counts.append([0] * buckets)
        for row in bucket_counts(side, max_words, buckets).collect():
            counts[-1][row["bucket"]] = row["n"]
    s_all, t_all = map(sum, counts)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
                     for s, t in zip(*counts, strict=True)], np.int64)


def document_weights(documents: DataFrame, gains: np.ndarray, max_words: int = MAX_WORDS) -> DataFrame:
    """``n_features``, the mean gain of them (``weight``, rounded down) and ``n_words`` of every document."""
    def weigh(texts: pa.Array) -> dict[str, np.ndarray]:
        crcs, docs, n_words = features(texts, max_words)
        order = np.argsort(docs, kind="stable")
        bounds = np.searchsorted(docs[order], np.arange(len(texts) + 1))
        n = np.diff(bounds)
        return {"n_features": n, "weight": totals(gains[crcs[order] % len(gains)], bounds) // np.maximum(n, 1), "n_words": n_words}

    return per_document(documents, weigh, "n_features long, weight long, n_words long")


def gumbel(key: str, seed: int) -> Column:
    """1000 times a Gumbel-distributed number that depends only on ``seed`` and the key, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def resample(documents: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT, min_words: int = MIN_WORDS,
             seed: int = SEED, max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``share_percent`` of the documents of at least ``min_words`` words, those most like ``target`` likeliest.

    Returns every document with ``n_features``, ``weight``, ``score``, its
    ``rank`` in the draw (null if not drawn) and ``n_words``.  Ties go to the
    smaller ``doc_id``.  A null text is empty and has weight 0; a document
    without id has no score and is not drawn; repeated rows each take a rank.

    Ranks need no global sort.  Scores are whole numbers within a range set by
    the logarithms of the largest counts, so there are at most some ten
    thousands of them whatever the size of the corpus.  A rank is the number of
    documents with a higher score plus the place among those of the same one,
    which are few: the Gumbel number alone spreads equal weights over thousands.
    """
    weights = document_weights(documents, bucket_gains(documents, target, max_words, buckets), max_words)
    scored = stored(weights.withColumn("score", F.col("weight") + gumbel("doc_id", seed)), "importance")
    may = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    of_all, higher = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing), Window.orderBy(F.desc("score"))
    drawn = F.floor(F.sum("n").over(of_all) * share_percent / 100)
    levels = scored.filter(may).groupBy("score").agg(F.count(F.lit(1)).alias("n")).select(
        "score", drawn.alias("_drawn"), (F.sum("n").over(higher) - F.col("n")).alias("_above"))
    placed = scored.join(F.broadcast(levels), "score", "left").withColumn("_in", F.coalesce(may & (F.col("_above") < F.col("_drawn")), F.lit(False)))
    rank = F.col("_above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = placed.filter("_in").select(*columns, F.when(rank <= F.col("_drawn"), rank).alias("rank"), "n_words")
    return ranked.unionByName(placed.filter("NOT _in").select(*columns, F.lit(None).cast("long").alias("rank"), "n_words"))


def resample_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents in ``folder``, those most like its benchmark texts likeliest."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
