"""Packing of tokenized documents into training sequences by best-two-fit.

Documents are tokenized once; only ids, lengths and checksums of the pieces
travel further.  Pieces are dealt to groups of bounded size by a hash, so no
task sees more than its share.  A group fills one sequence at a time with the
largest pieces that fit, then looks for two unpacked pieces that, in place of
the sequence's smallest, fill it more tightly.  Sequences that stay loose in
their group are opened again and packed together in a second round.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakesmith.llm.storage import stored
from lakesmith.llm.text import text_slices, worker_object

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
GROUP_PIECES = 8192
#: A sequence with more free places than this is packed again.
LOOSE_GAP = 8
MEMORY_CHUNKS = 700_000
PIECES = "piece int, start long, length long, ids_crc32 long"


def _byte_letters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class ChunkTokenizer(dict):
    """Token ids of whole texts from the ids of their blank-separated chunks, which recur.

    Made for lower-casing, byte-level vocabularies that split texts into runs
    of letters, digits and signs; tokens then never reach across white space,
    and a word's ids do not depend on the signs after it.  As a dictionary it
    holds each chunk's ids as little-endian unsigned 32-bit numbers.
    """

    #: Signs after a word that are one run of their own.
    _SIGNS = ".,;:!?)"
    #: Letters below this (Latin, Greek, Cyrillic) are classed alike by all Unicode versions in use.
    _OLD_LETTERS = "\u0530"

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._letters = _byte_letters()
        self._tokenize = self._tokenizer.model.tokenize

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.rstrip(self._SIGNS)
        if not word.isalpha() or max(word) >= self._OLD_LETTERS or not is_normalized("NFC", word) or word != word.lower():
            ids = self._encode(chunk)
        elif word != chunk:
            ids = self[word] + self[chunk[len(word):]]
        else:
            spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self._letters)
            ids = np.array([t.id for t in self._tokenize(spelled)], "<u4").tobytes()
        self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, as the tokenizer gives them without adding special tokens."""
        lowered = text.lower()
        if any(s in lowered for s in self._special):  # only as written are these cut out before anything else
            return self._encode(text)
        if "\u03a3" not in text:  # Python lowers a sigma by its place in the word
            text = lowered
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def tidy(self) -> None:
        """Forget all chunks once there are too many."""
        if len(self) > MEMORY_CHUNKS:
            self.clear()


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
                     with_ids: bool = False) -> DataFrame:
    """Each document's pieces of at most ``sequence_tokens`` ids, its end mark included; the ids themselves if asked for."""
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_object(f"chunks {tokenizer_file}", lambda: ChunkTokenizer(tokenizer_file))
        for batch in batches:
            for part in text_slices(batch):
                tokenizer.tidy()
                out, all_ids = [], []
                for i, text in enumerate(pc.fill_null(part.column("text"), "")):
                    ids = tokenizer.encode(text.as_py()) + end
                    if with_ids:
                        all_ids.append(ids)
                    for piece, at in enumerate(range(0, len(ids), 4 * sequence_tokens)):
                        cut = ids[at:at + 4 * sequence_tokens]
                        out.append((i, piece, at // 4, len(cut) // 4, zlib.crc32(cut)))
                row, piece, start, length, crc = np.array(out, np.int64).reshape(-1, 5).T
                columns = [part.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(all_ids), "<i4"))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, {PIECES}" + (", ids array<int>" if with_ids else ""))


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there; every length is from 1 to ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    ends = np.searchsorted(lengths[order], np.arange(capacity + 1), side="right")
    left = np.diff(ends, prepend=0)  # unpacked items of each length
    sizes = np.arange(capacity + 1)
    largest = np.maximum.accumulate(np.where(left > 0, sizes, 0))  # the largest unpacked length up to each length

    def take(size: int, n: int = 1) -> None:
        nonlocal largest
        had, left[size] = left[size] > 0, left[size] - n
        if had != (left[size] > 0):
            largest = np.maximum.accumulate(np.where(left > 0, sizes, 0))

    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    n_bins = 0
    while largest[capacity]:
        chosen, gap = [], capacity
        while size := int(largest[gap]):
            take(size)
            chosen.append(size)
            gap -= size
        if gap and len(chosen) > 1:
            smallest = chosen[-1]
            room = gap + smallest
            first = sizes[1:room][left[1:room] > 0]
            second = largest[room - first]
            second = np.where((second == first) & (left[first] < 2), largest[first - 1], second)
            pair = np.where(second > 0, first + second, 0)
            if len(pair) and pair.max() > smallest:
                best = int(pair.argmax())
                take(smallest, -1)
                chosen[-1:] = sorted((int(first[best]), int(second[best])), reverse=True)
                for size in chosen[-2:]:
                    take(size)
        at = 0
        for size in chosen:
            ends[size] -= 1
            item = order[ends[size]]
            bins[item], offsets[item] = n_bins, at
            at += size
        n_bins += 1
    return bins, offsets


def _pack_groups(pieces: DataFrame, groups: int, round_no: int, capacity: int) -> DataFrame:
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        bins, offsets = best_two_fit(group["length"].to_numpy(), capacity)
        filled = np.bincount(bins, weights=group["length"]).astype(np.int64)
        first = (2 * int(group["_group"].iloc[0]) + round_no) << 32
        return group.drop(columns="_group").assign(sequence_id=first + bins, offset=offsets, _gap=capacity - filled[bins])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return (pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "start", F.lit(round_no)), F.lit(groups)))
            .groupBy("_group").applyInPandas(pack, f"{schema}, sequence_id long, offset long, _gap long"))


def pack_documents(documents: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   with_ids: bool = False) -> DataFrame:
    """Place every document in sequences of at most ``sequence_tokens`` tokens.

    One row for each piece: where it starts in its document (``start``), its
    ``length``, the checksum of its ids, its ``sequence_id`` and its place
    there (``offset``, without gaps from 0).  Only documents longer than a
    sequence are cut.  A null or empty text is its end mark alone.  Repeated
    rows are packed as often as they occur; an empty table gives an empty
    result.  ``with_ids`` adds each piece's token ids, ready for training; they
    join the result at the end and take no part in the packing.
    """
    pieces = tokenized_pieces(documents, tokenizer_file, sequence_tokens, with_ids)
    if with_ids:
        whole = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
        pieces = whole.drop("ids")
    else:
        pieces = stored(pieces, "pieces")
    groups = lambda rows: max(1, -(-rows // GROUP_PIECES))
    first = stored(_pack_groups(pieces, groups(pieces.count()), 0, sequence_tokens), "packed")
    loose = first.filter(F.col("_gap") > LOOSE_GAP).select(pieces.columns)
    again = _pack_groups(loose, groups(loose.count()), 1, sequence_tokens)
    packed = first.filter(F.col("_gap") <= LOOSE_GAP).unionByName(again).drop("_gap")
    return packed.join(whole.select("_row", "ids"), "_row").drop("_row") if with_ids else packed


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents in ``folder`` into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
