"""Byte-level BPE encoding and decoding in numpy.

Distinct pre-tokens are laid out as rows of matrices, one matrix for each
length bucket.  In every round each row merges its leftmost pair of lowest
rank, found by a hashed lookup of all adjacent pairs, and closes the gap;
finished rows leave the matrix.  Ids of recent pre-tokens are remembered
between slices of documents.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from lakesmith.llm.text import per_document, worker_object

#: How texts are split before merging, as the rank files expect.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMORY_TOKENS = 500_000
#: Longer pre-tokens are merged one by one with a heap, whose cost does not grow with the square of the length.
LONGEST_ROW = 512
MATRIX_CELLS = 1 << 20
NO_PAIR = np.int32(np.iinfo(np.int32).max)


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte string of every token and its rank, from a tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PairTable:
    """Open-addressing hash table from pairs of ids to the id (and rank) of their merge."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys = np.fromiter(pairs.keys(), np.uint64, len(pairs))
        merged = np.fromiter(pairs.values(), np.int32, len(pairs))
        self._shift = np.uint64(64 - max(4, int(len(pairs) * 4).bit_length()))
        self._mask = (1 << 64 - int(self._shift)) - 1
        self._keys = np.full(self._mask + 1, np.iinfo(np.uint64).max, np.uint64)
        self._merged = np.full(self._mask + 1, NO_PAIR, np.int32)
        self._probes = 1
        at, left = self._slots(keys), np.arange(len(keys))
        while len(left):  # of the keys that meet in a free slot one stays, the others move on
            free = left[self._merged[at[left]] == NO_PAIR]
            self._keys[at[free]], self._merged[at[free]] = keys[free], merged[free]
            left = left[self._keys[at[left]] != keys[left]]
            at[left] = at[left] + 1 & self._mask
            self._probes += bool(len(left))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self._shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge of each pair, or ``NO_PAIR``; ids below 0 are padding."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint32)
        at = self._slots(keys)
        found = np.where(self._keys[at] == keys, self._merged[at], NO_PAIR)
        open_ = np.flatnonzero((self._keys[at] != keys) & (self._merged[at] != NO_PAIR))
        for _ in range(1, self._probes):
            if not len(open_):
                break
            at.flat[open_] = at.flat[open_] + 1 & self._mask
            slot = at.flat[open_]
            hit = self._keys[slot] == keys.flat[open_]
            found.flat[open_[hit]] = self._merged[slot[hit]]
            open_ = open_[~hit & (self._merged[slot] != NO_PAIR)]
        return found


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self._ranks = ranks
        self._pairs = PairTable(ranks)
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern).findall
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self._known) > MEMORY_TOKENS:
            self._known.clear()
        known, split = self._known, [self._split(text) for text in texts]
        new = list(set().union(*split).difference(known))
        known.update(zip(new, self._encode_words([w.encode("utf-8") for w in new]), strict=True))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that a text's ids stand for."""
        return b"".join(map(self._tokens.__getitem__, ids.tolist()))

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Each pre-token's ids as the bytes of 32-bit numbers."""
        out: list[bytes] = [b""] * len(words)
        buckets: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if (whole := self._ranks.get(word)) is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(word) > LONGEST_ROW:
                out[i] = self._merge_long(word)
            else:
                buckets.setdefault(len(word) + 3 & ~3, []).append(i)
        for width, rows in buckets.items():
            step = max(1, MATRIX_CELLS // width)
            for start in range(0, len(rows), step):
                part = rows[start:start + step]
                for i, ids in zip(part, self._merge_rows([words[i] for i in part], width), strict=True):
                    out[i] = ids
        return out

    def _merge_rows(self, words: list[bytes], width: int) -> list[bytes]:
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        sizes = np.array([len(w) for w in words])
        ids = np.where(np.arange(width) < sizes[:, None], self._bytes[raw], np.int32(-1))
        ranks = self._pairs.find(ids[:, :-1], ids[:, 1:])
        done: list[bytes] = [b""] * len(words)
        rows = np.arange(len(words))
        while len(rows):
            at = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), at]
            ended = merged == NO_PAIR
            if ended.any():
                for row, line, size in zip(rows[ended].tolist(), ids[ended], sizes[ended].tolist(), strict=True):
                    done[row] = line[:size].tobytes()
                go = ~ended
                rows, ids, ranks, sizes, at, merged = (x[go] for x in (rows, ids, ranks, sizes, at, merged))
                if not len(rows):
                    break
            line = np.arange(len(rows))
            ids[line, at] = merged
            # Close the gap behind the merge: ids and pair ranks after it move one to the left.
            places = np.arange(ids.shape[1] - 1)
            ids[:, :-1] = np.where(places > at[:, None], ids[:, 1:], ids[:, :-1])
            ids[:, -1] = -1
            ranks[:, :-1] = np.where(places[:-1] > at[:, None], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = NO_PAIR
            sizes -= 1
            before = np.maximum(at - 1, 0)
            after = np.minimum(at + 1, ids.shape[1] - 1)
            left = self._pairs.find(ids[line, before], merged)
            right = self._pairs.find(merged, ids[line, after])
            has_right = (at < ranks.shape[1]) & (after > at)
            ranks[line[has_right], at[has_right]] = right[has_right]
            inner = at > 0
            ranks[line[inner], before[inner]] = left[inner]
        return done

    def _merge_long(self, word: bytes) -> bytes:
        """The same merges for one long pre-token: a heap of pairs over a linked list of ids."""
        ids = self._bytes[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        tokens, ranks = self._tokens, self._ranks
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i] if i >= 0 else len(ids)
            if j < len(ids):
                rank = ranks.get(tokens[ids[i]] + tokens[ids[j]])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, ids[i], ids[j]))

        for i in range(len(ids) - 1):
            offer(i)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue  # one of the two has been merged since
            ids[i], ids[j] = rank, -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return np.array([x for x in ids if x >= 0], np.int32).tobytes()


def shared_codec(rank_file: str) -> ByteBpe:
    """The codec of this Python worker for a rank file that every executor can read."""
    return worker_object(f"byte bpe {rank_file}", lambda: ByteBpe(read_ranks(rank_file)))


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """``ids`` of every document's whole text, by ``doc_id``; a null text has none."""
    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        rows = shared_codec(rank_file).encode(texts.to_pylist())
        offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return {"ids": pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *rows]))}

    return per_document(documents, encode, "ids array<int>")


def round_trip_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """Token count and SHA-256 digests of the ids (decimal, joined by commas) and of the bytes decoded from them.

    Special-token strings in a text are ordinary text.  A null text is empty;
    repeated rows get equal results; an empty table gives an empty result.
    """
    def digest(texts: pa.Array) -> dict[str, list]:
        codec = shared_codec(rank_file)
        rows = codec.encode(texts.to_pylist())
        sha = lambda data: hashlib.sha256(data).hexdigest()
        return {"n_tokens": np.array([len(ids) for ids in rows], np.int64),
                "ids_sha256": pa.array([sha(",".join(map(str, ids.tolist())).encode()) for ids in rows], pa.string()),
                "decoded_sha256": pa.array([sha(codec.decode(ids)) for ids in rows], pa.string())}

    return per_document(documents, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document in ``folder``; digests of both directions."""
    return round_trip_digests(spark.read.parquet(f"{folder}/documents.parquet"),
                              os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
