"""Token counts, byte-level BPE and packing against plain statements of what they compute."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from lakesmith.llm import byte_bpe, packing, token_counts
from tests.llm.conftest import prose, table


def best_segmentation(word: str, vocabulary: token_counts.UnigramVocabulary) -> int:
    """Tokens of the best segmentation of one word, without any sharing."""
    best = [(0.0, 0)] + [(-math.inf, 0)] * len(word)
    for end in range(1, len(word) + 1):
        options = [(best[s][0] + vocabulary.scores[word[s:end]], best[s][1] - 1)
                   for s in range(end) if word[s:end] in vocabulary.scores]
        if word[end - 1] not in vocabulary.scores:
            size = len(word[end - 1].encode())
            options.append((best[end - 1][0] + size * vocabulary.byte_score, best[end - 1][1] - size))
        best[end] = max(options)
    return -best[-1][1]


def test_token_counts_equal_word_by_word_segmentation(spark, odd_texts, tokenizers):
    model = os.path.join(tokenizers, "piece_bpe_32k.model")
    vocabulary = token_counts.UnigramVocabulary(model)
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(table(spark, odd_texts), model).collect()}
    short = {i: t for i, t in odd_texts.items() if not t or len(t) < 20_000}
    assert {i: got[i] for i in short} == {
        i: sum(best_segmentation("▁" + w, vocabulary) for w in (t or "").split()) for i, t in short.items()}
    assert got.keys() == odd_texts.keys()
    assert token_counts.count_tokens(table(spark, {}), model).count() == 0


def test_byte_bpe_equals_tiktoken_and_decodes_to_the_text(spark, odd_texts, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    other = tiktoken.Encoding("same", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    r = random.Random(4)
    texts = odd_texts | {100 + i: "".join(r.choices("einrst ab<|éß\n日", k=r.randint(1, 1500))) for i in range(60)}
    sha = lambda x: hashlib.sha256(x).hexdigest()
    expected = {}
    for i, text in texts.items():
        ids = other.encode_ordinary(text or "")
        expected[i] = (len(ids), sha(",".join(map(str, ids)).encode()), sha((text or "").encode()))
    docs = table(spark, texts)
    assert {r[0]: tuple(r[1:]) for r in byte_bpe.round_trip_digests(docs, path).collect()} == expected
    assert {r[0]: len(r[1]) for r in byte_bpe.encode_documents(docs, path).collect()} == {i: e[0] for i, e in expected.items()}


def test_packing_places_every_token_once_without_gaps(spark, odd_texts, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = odd_texts | {100 + i: " ".join(prose(i, i)) for i in range(250)}
    texts |= {400: "a <|ENDOFTEXT|> b", 401: "<|StartOfText|>x Σ", 402: "A <|endoftext|> B <|ENDOFTEXT|>"}
    rows = packing.pack_documents(table(spark, [*texts.items(), (9, odd_texts[9])]), path).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        cuts = [(p, s, len(ids[s:s + 4096]), zlib.crc32(ids[s:s + 4096].tobytes())) for p, s in enumerate(range(0, len(ids), 4096))]
        got = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in pieces[i])
        assert got == sorted(cuts * (2 if i == 9 else 1))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= math.ceil(sum(r["length"] for r in rows) / 4096) + 1
    assert packing.pack_documents(table(spark, {}), path).count() == 0


def test_packing_can_return_the_token_ids_of_each_piece(spark, odd_texts, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    docs = table(spark, [*odd_texts.items(), (9, odd_texts[9])])
    plain = packing.pack_documents(docs, path)
    rows = packing.pack_documents(docs, path, with_ids=True)
    assert rows.columns == [*plain.columns, "ids"]
    key = lambda r: (r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"])
    rows = rows.collect()
    assert sorted(map(key, rows)) == sorted(map(key, plain.collect()))
    for r in rows:
        assert len(r["ids"]) == r["length"] and zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"]
    assert packing.pack_documents(table(spark, {}), path, with_ids=True).count() == 0


def test_best_two_fit_replaces_the_smallest_by_a_tighter_pair():
    bins, offsets = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert len({*bins[[0, 2, 3]]}) == 1 and bins[1] != bins[0]
    assert sorted(offsets[[0, 2, 3]]) == [0, 6, 8]
