"""Importance resampling, piece encoding and periodic runs against plain statements of what they compute."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
import sentencepiece

from lakesmith.llm import importance, periodic, sentence_pieces
from tests.llm.conftest import prose, table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets_of(text: str | None) -> tuple[list[str], list[int]]:
    """Words of a text and the buckets of its runs of one or two words, each hashed on its own."""
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2) for i in range(len(words) - n + 1)]
    return words, [zlib.crc32(run.encode()) % importance.BUCKETS for run in runs]


def test_importance_draw_equals_a_plain_computation(spark, odd_texts):
    texts = odd_texts | {100 + i: " ".join(prose(i, 5 + i % 60)) for i in range(200)}
    target = {1: " ".join(prose(5, 400)), 2: None, 3: "ONE two"}
    source, wanted = Counter(), Counter()
    for text in texts.values():
        source.update(buckets_of(text)[1])
    for text in target.values():
        wanted.update(buckets_of(text)[1])
    s_all, t_all, b = source.total(), wanted.total(), importance.BUCKETS
    gain = lambda k: math.floor(1000 * math.log((wanted[k] + 1) * (s_all + b) / ((source[k] + 1) * (t_all + b))))
    expected, eligible = {}, []
    for i, text in texts.items():
        words, held = buckets_of(text)
        weight = sum(map(gain, held)) // len(held) if held else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [len(held), weight, score, None]
        if len(words) >= 20:
            eligible.append((-score, i))
    for rank, (_, i) in enumerate(sorted(eligible)[:25 * len(eligible) // 100], 1):
        expected[i][3] = rank
    got = importance.resample(table(spark, texts), table(spark, target)).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in got} == expected
    assert len(got) == len(texts)


def test_importance_draw_of_ties_repeated_rows_and_empty_tables(spark):
    text = " ".join(prose(1, 30))
    target = table(spark, {1: text})
    rows = importance.resample(table(spark, [(7, text)] * 8 + [(None, text), (8, "short")]), target).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2]
    assert [r["score"] for r in rows if r["doc_id"] is None] == [None]
    assert importance.resample(table(spark, {}), target).count() == 0
    assert importance.resample(target, table(spark, {})).count() == 1


def test_pieces_equal_the_library_in_both_directions(spark, odd_texts, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    r = random.Random(4)
    texts = odd_texts | {100 + i: "".join(r.choices("einrst  ab<|éß\n\t▁日🙂;')\r", k=r.randint(1, 300))) for i in range(300)}
    texts |= {500 + i: " " * i + "a" * i for i in range(40)} | {600: "<s> </s> <unk> <0x0A>", 601: "ab" * 50_000}
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    expected = {}
    for i, text in texts.items():
        ids = library.encode(text or "")
        expected[i] = (ids, (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))))
    docs = table(spark, [*texts.items(), (9, odd_texts[9])])
    assert {r[0]: r[1] for r in sentence_pieces.encode_documents(docs, path).collect()} == {i: e[0] for i, e in expected.items()}
    rows = sentence_pieces.round_trip_digests(docs, path).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == {i: e[1] for i, e in expected.items()} and len(rows) == len(texts) + 1
    assert sentence_pieces.round_trip_digests(table(spark, {}), path).count() == 0


def test_pieces_decode_any_ids_as_the_library_does(tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library, codec, r = sentencepiece.SentencePieceProcessor(model_file=path), sentence_pieces.PieceBpe(path), random.Random(2)
    for _ in range(3000):
        ids = [r.randrange(260 if r.random() < 0.5 else 32_000) for _ in range(r.randint(0, 6))]
        assert codec.decode(ids) == library.decode(ids), ids


def plain_runs(words: list, least: int, periods: int) -> list[tuple[int, int, int]]:
    """Runs by comparing all words that lie one period apart, for every period."""
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // periods + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(least, periods * p):
                found.setdefault((i, j + p - i), p)  # a stretch counts with its smallest period
            i = max(j, i + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize(("least", "periods"), [(24, 3), (6, 3), (3, 3)])
def test_runs_equal_those_found_period_by_period(least, periods):
    r = random.Random(least)
    for _ in range(800):
        letters: list[int] = []
        while len(letters) < 100:
            letters += [r.randrange(r.randint(1, 4)) for _ in range(r.randint(1, 9))] * r.choice([1, 1, 2, 3, 5])
        assert periodic.runs_of(letters, least, periods) == plain_runs(letters, least, periods), letters


def test_collapsed_documents_keep_one_period_of_every_run(spark, odd_texts):
    r = random.Random(9)
    texts = dict(odd_texts)
    for i in range(100, 250):
        words = prose(i, r.randint(0, 60))
        for _ in range(r.randint(0, 3)):
            words += prose(r.randint(0, 5), r.randint(1, 12)) * r.randint(1, 30) + prose(i + 1, r.randint(0, 9))
        texts[i] = r.choice([" ", "\n", " \t "]).join(words)
    texts[300] = "la " * 40_000
    expected = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, 24, 3) if len(words) < 5000 else [(0, 40_000, 1)] * (i == 300)
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        expected[i] = (runs, " ".join(w for k, w in enumerate(words) if k not in dropped))
    docs = table(spark, [*texts.items(), (9, odd_texts[9])])
    rows = periodic.collapse_runs(docs).collect()
    assert {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["text"]) for r in rows} == expected and len(rows) == len(texts) + 1
    for row in periodic.run_digests(docs).collect():
        runs, text = expected[row["doc_id"]]
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None,) * 3)
        assert row["n_runs"] == len(runs) and (row["start"], row["length"], row["period"]) == best
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert periodic.run_digests(table(spark, {})).count() == 0
