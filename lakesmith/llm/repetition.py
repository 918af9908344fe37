"""Quality rules: how much of a document lies inside text that it repeats.

Words are runs of anything but ASCII white space.  Hashes of word windows of
several lengths roll over the words of a slice of documents at once; windows
that occur twice or more in the same document mark their words as repeated,
and the marked characters, with those of repeated lines, decide whether the
document is kept.  Every document is measured whole, in one pass, without a
shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakesmith.llm.text import SpanHashes, byte_set, filter_documents, per_document, repeated, scramble, spans, totals, utf8

WHITE_SPACE = byte_set(b" \t\n\v\f\r")
SYMBOLS = byte_set(b"#*$%&|<>")
BASE_WINDOW = 8
MIN_WORDS = 20
#: Largest share of a document's word characters inside repeated windows, by the window's words.
MAX_REPEATED = {3: 0.45, 5: 0.40, BASE_WINDOW: 0.35}
#: Largest share of the characters of lines that repeat an earlier line.
MAX_LINE_SHARE = 0.25
#: Most symbols for each word.
MAX_SYMBOLS = 0.3

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept boolean, "
            "repeat_share_3 double, repeat_share_5 double, repeat_share_8 double, line_share double")


def _seen_before(keys: np.ndarray) -> np.ndarray:
    """True where a key equals an earlier one."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return again


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Repetition measures and the verdict for each text."""
    data, offsets = utf8(texts)
    inside = ~WHITE_SPACE[data]
    starts, ends, first = spans(inside, offsets)
    hashes = SpanHashes(data)
    letters = np.zeros(len(data) + 1, np.int64)
    np.cumsum(inside & ((data & 0xC0) != 0x80), out=letters[1:])
    n_words, chars = np.diff(first), letters[offsets[1:]] - letters[offsets[:-1]]
    word_chars = letters[ends] - letters[starts]
    doc = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)
    salt = scramble(doc + np.uint64(1))

    rolled, words = np.zeros(len(starts), np.uint64), hashes.of(starts, ends)
    counts, shares = {}, {}
    for n in range(1, max(MAX_REPEATED) + 1):
        rolled = rolled[:max(0, len(starts) - n + 1)] * np.uint64(0xC2B2AE3D27D4EB4F) + words[n - 1:]
        if n not in MAX_REPEATED or not len(rolled):
            continue
        whole = np.flatnonzero(doc[:len(rolled)] == doc[n - 1:])
        twice = whole[repeated(scramble(rolled[whole]) ^ salt[whole])]
        edges = np.zeros(len(starts) + 1, np.int32)
        edges[twice] += 1
        edges[twice + n] -= 1
        covered = np.cumsum(edges[:-1]) > 0
        counts[n] = totals(covered, first)
        shares[n] = totals(word_chars * covered, first) / np.maximum(chars, 1)
    nothing = np.zeros(len(texts))

    # A line belongs to its text; only lines with a word count.
    line_starts, line_ends = _lines(data, offsets)
    in_line = letters[line_ends] - letters[line_starts]
    line_starts, line_ends, in_line = (x[in_line > 0] for x in (line_starts, line_ends, in_line))
    line_doc = np.searchsorted(offsets, line_starts, side="right") - 1
    again = _seen_before(hashes.of(line_starts, line_ends) ^ scramble(line_doc.astype(np.uint64) + np.uint64(1)))
    by_doc = np.searchsorted(line_starts, offsets)
    dup_lines = totals(again, by_doc)
    line_share = totals(in_line * again, by_doc) / np.maximum(chars, 1)

    symbols = totals(SYMBOLS[data], offsets)
    repeat_words = counts.get(BASE_WINDOW, nothing.astype(np.int64))
    failed = (n_words < MIN_WORDS) | (100 * repeat_words > 30 * n_words)
    kept = ~failed & (line_share <= MAX_LINE_SHARE) & (symbols <= MAX_SYMBOLS * n_words)
    for n, most in MAX_REPEATED.items():
        kept &= shares.get(n, nothing) <= most
    return {
        "n_words": n_words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": dup_lines,
        "n_repeat_words": repeat_words, "base_failed": failed, "kept": kept,
        **{f"repeat_share_{n}": shares.get(n, nothing) for n in MAX_REPEATED}, "line_share": line_share,
    }


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the non-empty pieces between line feeds, cut at the bounds of texts."""
    starts, ends, _ = spans(data != 10, offsets)
    return starts, ends


def repetition_measures(documents: DataFrame) -> DataFrame:
    """Measures and verdict for every document, by ``doc_id``.

    A null or empty text has no words and fails the base rules.  Repeated rows
    each get their own equal result; an empty table gives an empty result.
    """
    return per_document(documents, measure, MEASURES)


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents whose text passes the quality rules, with all their columns."""
    return filter_documents(documents, lambda texts: measure(texts)["kept"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document in ``folder``."""
    return repetition_measures(spark.read.parquet(f"{folder}/documents.parquet"))
