"""The web archive as an exact round trip, and neighbour search against brute force."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import tempfile

import numpy as np

from lakesmith.llm import neighbours, warc_archive


def test_archive_rebuilds_every_page(spark):
    pages = [(1, "http://a/1", "<p>é</p>"), (2, None, None), (3, "http://a/\r\n3", "<p>é</p>"), (4, "http://a/4", ""),
             (5, "http://a/5", "x" * 100_000), (6, "http://a/6", "<p>é</p>"), (6, "http://a/6", "<p>é</p>"),
             (1, "http://a/1", "<p>é</p>"), (5, "http://a/5", "y"), (7, None, "y")]  # repeated ids, with equal and other pages
    folder = tempfile.mkdtemp(prefix="archive-")
    warc_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder + "/a")
    first: dict[str, int] = {}
    expected = []
    for page, _, html in pages:
        payload = (html or "").encode()
        to = first.setdefault(html or "", page)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page, len(payload), digest, "response" if to == page else "revisit", None if to == page else to))
    assert sorted(map(tuple, warc_archive.record_index(spark, folder + "/a").collect()), key=repr) == sorted(expected, key=repr)

    warc_archive.export_warc(spark, folder + "/a", folder + "/warc")
    raw = b"".join(gzip.open(os.path.join(folder, "warc", f)).read() for f in os.listdir(folder + "/warc") if f.endswith(".gz"))
    records = 0
    while raw:
        head, _, rest = raw.partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\n")
        size = int(head.rpartition(b"Content-Length: ")[2])
        assert rest[size:size + 4] == b"\r\n\r\n"
        raw, records = rest[size + 4:], records + 1
    assert records == len(pages)


def test_a_limit_on_size_keeps_small_pages_whole(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="archive-") + "/a"
    warc_archive.write_archive(pages, folder, min_revisit_bytes=3)
    assert {r["record_type"] for r in warc_archive.record_index(spark, folder).collect()} == {"response"}


def test_neighbours_reach_brute_force_recall(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(3000, 24)).astype(np.float32)
    vectors[1000:1900] = vectors[7]  # a third of all rows are equal
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [None] * 24), (5200, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(table, table.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert got.keys() == set(range(0, 3000, 50))
    exact = vectors.astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for query, found in got.items():
        score = exact @ exact[query]
        score[query] = -2
        best = np.lexsort((np.arange(3000), -score.round(12)))[:5]
        hits += len({*best.tolist()} & {i for i, _ in found})
        assert np.allclose([s for _, s in found], score[[i for i, _ in found]], atol=1e-12)
    assert hits / (5 * len(got)) >= 0.95


def test_few_vectors_give_all_others(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    got = [(r["rank"], r["vec_id"]) for r in neighbours.nearest_neighbours(table, table.filter("vec_id = 0")).orderBy("rank").collect()]
    assert got == [(1, 2), (2, 1)]
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
