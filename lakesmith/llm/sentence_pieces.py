"""SentencePiece BPE encoding and decoding by a table of last tokens.

A prefix of a text has exactly one BPE encoding, and what comes before that
encoding's last token is the encoding of a shorter prefix.  So one entry for
each prefix, its last token, is enough to recover all ids backwards.  An
automaton finds the pieces that end at a character; the last token is the one
that merging would leave beside the last token of the prefix before it.  Each
character is looked at a bounded number of times, however long the text.
"""

from __future__ import annotations

import hashlib
import os
import re
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from lakesmith.llm.text import per_document, worker_object

SPACE = "▁"
#: Characters of remembered units, and pairs of tokens with a known answer, that a worker keeps.
MEMORY_CHARS = 8_000_000
MEMORY_PAIRS = 1_000_000
#: Longer units are encoded each time they occur.
LONGEST_KEPT = 64


class PieceBpe:
    """Encoder and decoder for one SentencePiece BPE model with byte fallback and no normalisation rules."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self._pieces = {i: model.id_to_piece(i) for i in plain}
        self._ids = {piece: i for i, piece in self._pieces.items()}
        #: Merging prefers low values, so a score counts negative.
        self._rank = {i: -model.get_score(i) for i in plain}
        in_bytes = {i: bytes([int(model.id_to_piece(i)[3:5], 16)]) for i in every if model.is_byte(i)}
        self._byte_ids = {value[0]: i for i, value in in_bytes.items()}
        self._controls = {i for i in every if model.is_control(i)}
        self._bytes = {i: model.decode([i]).encode() for i in every if i in self._controls or model.is_unknown(i)} | in_bytes | {
            i: piece.replace(SPACE, " ").encode() for i, piece in self._pieces.items()}
        self._merge = {(self._ids[piece[:cut]], self._ids[piece[cut:]]): i for piece, i in self._ids.items()
                       for cut in range(1, len(piece)) if piece[:cut] in self._ids and piece[cut:] in self._ids}

        self._first_edges, self._last_edges, found = {}, {}, ahocorasick.Automaton()
        for piece, i in self._ids.items():
            left = self._replay(piece)
            if left is not None:  # merging never leaves the other pieces in a text
                self._first_edges[i], self._last_edges[i] = left
                found.add_word(piece, (i, len(piece)))
        found.make_automaton()
        self._matches = found.iter
        self._units = re.compile(self._unit_pattern()).findall
        self._sizes = {i: len(piece) for i, piece in self._pieces.items()}
        self._fits: dict[int, bool] = {}
        self._known: dict[str, tuple[int, ...]] = {}
        self._held = 0

    def _unit_pattern(self) -> str:
        """Text is cut where no piece can span the cut: before the spaces that start a word, and around line feeds."""
        spanned = any(SPACE in piece.lstrip(SPACE) for piece in self._ids)
        if spanned or any("\n" in piece and len(piece) > 1 for piece in self._ids):
            return r"(?s).+"
        return f"{SPACE}*[^{SPACE}\\n]+|{SPACE}+|\\n"

    def _replay(self, piece: str) -> tuple[list[tuple[float, int]], list[tuple[float, int]]] | None:
        """Merge a piece from its characters; None if something else is left.

        Returns, for its first and for its last token, the ranks of all merges
        in order, each with the token that is then at that edge.  The list
        starts with the single character.
        """
        if any(char not in self._ids for char in piece):
            return None
        tokens = [self._ids[char] for char in piece]
        first, last = [(0.0, tokens[0])], [(0.0, tokens[-1])]
        while len(tokens) > 1:
            options = [(self._rank[self._merge[pair]], at) for at, pair in enumerate(zip(tokens, tokens[1:])) if pair in self._merge]
            if not options:
                return None
            rank, at = min(options)
            tokens[at:at + 2] = [self._merge[tokens[at], tokens[at + 1]]]
            first.append((rank, tokens[0]))
            last.append((rank, tokens[-1]))
        return (first, last) if tokens[0] == self._ids[piece] else None

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves two neighbouring tokens as they are.

        The merges inside both are run side by side.  They stay apart unless,
        at some moment, joining what then lies at the common edge comes first.
        """
        lefts, rights = self._last_edges[left], self._first_edges[right]
        i = j = 0
        while True:
            joint = self._merge.get((lefts[i][1], rights[j][1]))
            next_left = lefts[i + 1][0] if i + 1 < len(lefts) else inf
            next_right = rights[j + 1][0] if j + 1 < len(rights) else inf
            # Of merges of equal rank the leftmost comes first.
            if joint is not None and self._rank[joint] < next_left and self._rank[joint] <= next_right:
                return False
            if next_left is inf and next_right is inf:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def _encode_unit(self, unit: str) -> tuple[int, ...]:
        if (whole := self._ids.get(unit)) in self._first_edges:
            return (whole,)
        # The last token of the prefix that ends at each character, and -1 for the empty prefix, which stands at
        # the end of the list.  A character without a piece is no token and fits everything.
        last, fits, done = [-1] * (len(unit) + 1), self._fits, -1
        for end, (token, size) in self._matches(unit):
            if end == done:
                continue
            before = last[end - size]
            if before >= 0:
                fit = fits.get(before << 32 | token)
                if fit is None:
                    fit = fits[before << 32 | token] = self._stay_apart(before, token)
                if not fit:
                    continue
            last[end], done = token, end
        ids, end, sizes = [], len(unit) - 1, self._sizes
        while end >= 0:
            token = last[end]
            if token >= 0:
                ids.append(token)
                end -= sizes[token]
            else:
                ids.extend(self._byte_ids[b] for b in reversed(unit[end].encode()))
                end -= 1
        ids.reverse()
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """The ids of a text, without begin or end ids."""
        if not text:
            return []
        known, ids = self._known, []
        for unit in self._units(SPACE + text.replace(" ", SPACE)):
            found = known.get(unit)
            if found is None:
                found = self._encode_unit(unit)
                if len(unit) <= LONGEST_KEPT:
                    known[unit] = found
                    self._held += len(unit)
            ids += found
        if self._held > MEMORY_CHARS:
            known.clear()
            self._held = 0
        if len(self._fits) > MEMORY_PAIRS:
            self._fits.clear()
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for, without the space that encoding puts first.

        Bytes that are no UTF-8 each give one replacement character.
        """
        data = b"".join(map(self._bytes.__getitem__, ids))
        first = next((i for i in ids if i not in self._controls), None)
        if self._pieces.get(first, "").startswith(SPACE):
            data = data[1:]
        try:
            return data.decode()
        except UnicodeDecodeError:
            return _decode_with_gaps(data)


def _decode_with_gaps(data: bytes) -> str:
    """UTF-8 text in which every byte that belongs to no character is a replacement character."""
    out = []
    while data:
        try:
            return "".join([*out, data.decode()])
        except UnicodeDecodeError as gap:
            out += [data[:gap.start].decode(), "\ufffd"]
            data = data[gap.start + 1:]
    return "".join(out)


def shared_codec(model_file: str) -> PieceBpe:
    """The codec of this Python worker for a model file that every executor can read."""
    return worker_object(f"piece bpe {model_file}", lambda: PieceBpe(model_file))


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """``ids`` of every document's whole text, by ``doc_id``; a null text has none."""
    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        codec = shared_codec(model_file)
        return {"ids": pa.array([codec.encode(text) for text in texts.to_pylist()], pa.list_(pa.int32()))}

    return per_document(documents, encode, "ids array<int>")


def round_trip_digests(documents: DataFrame, model_file: str) -> DataFrame:
    """Token count and SHA-256 digests of the ids (decimal, joined by commas) and of the text decoded from them.

    Strings of special tokens are ordinary text.  A null text is empty;
    repeated rows get equal results; an empty table gives an empty result.
    """
    def digest(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        codec = shared_codec(model_file)
        sizes, of_ids, of_texts = [], [], []
        for text in texts.to_pylist():
            ids = codec.encode(text)
            sizes.append(len(ids))
            of_ids.append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
            of_texts.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
        return {"n_tokens": np.array(sizes, np.int64), "ids_sha256": pa.array(of_ids, pa.string()),
                "decoded_sha256": pa.array(of_texts, pa.string())}

    return per_document(documents, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document in ``folder``; digests of both directions."""
    return round_trip_digests(spark.read.parquet(f"{folder}/documents.parquet"),
                              os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
