"""Near-duplicate documents by Order MinHash over five-word shingles.

Shingles are labelled with their occurrence in the document, so a repeated
phrase counts as often as it is repeated.  Each of many random orders picks a
document's few smallest labelled shingles and keeps them in text order; two
documents that agree in one such sketch are candidates.  Sketches therefore
agree when texts are alike in content and order, as edited copies are.
Candidates count as near duplicates only if an alignment of their shingles,
within the band that the threshold allows, matches enough of them.

Exact copies are folded into one representative first.  Large groups are then
linked through leaders: a first member of each sketch's group is compared with
the others, and only documents that this leaves in different classes are
compared one by one.  Classes are the connected components of all links.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.repetition import WHITE_SPACE
from lakesmith.llm.storage import stored
from lakesmith.llm.text import SpanHashes, per_document, scramble, spans, utf8

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At a similarity of 0.8 a sketch of 5 shingles agrees with probability 0.33 in long texts, so 32 sketches all differ once in 300,000 pairs.
SKETCH_SHINGLES = 5
#: In short texts it agrees less often, or never, so texts of up to so many shingles (right) also get sketches of fewer (left).
#: With them all sketches differ at most once in 100,000 pairs, whatever the texts' length.
SMALLER_SKETCHES = {4: 40, 3: 5}
SKETCHES = 32
LEADER_ROUNDS = 2
#: Leftover groups of more documents than this are compared inside tasks, not as rows of pairs, in blocks of this size.
PAIRED_GROUP = 64
BLOCK = 256
_CELLS = 1 << 20


def labelled_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles in text order, the same with their occurrence, and where each text's begin."""
    data, offsets = utf8(texts)
    starts, ends, first = spans(~WHITE_SPACE[data], offsets)
    words = SpanHashes(data).of(starts, ends)
    n_words = np.diff(first)
    # A text of fewer words than a shingle is one shingle of all its words.
    size = np.repeat(np.minimum(n_words, SHINGLE_WORDS), n_words)
    left = np.repeat(first[1:], n_words) - np.arange(len(words))
    begins = np.flatnonzero(left >= size)
    shingles = np.zeros(len(begins), np.uint64)
    for i in range(SHINGLE_WORDS):
        inside = size[begins] > i
        shingles[inside] = shingles[inside] * np.uint64(0xC2B2AE3D27D4EB4F) + words[begins[inside] + i]
    shingles = scramble(shingles)
    bounds = np.searchsorted(begins, first)
    doc = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
    keys = shingles ^ scramble(doc + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    run_start = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    occurrence = np.zeros(len(keys), np.uint64)
    occurrence[order] = np.arange(len(keys)) - run_start
    return shingles, scramble(shingles + occurrence * np.uint64(0x9E3779B97F4A7C15)), bounds


def _order_sketches(shingles: np.ndarray, labelled: np.ndarray, size: int) -> np.ndarray:
    """One value for each random order: the document's ``size`` smallest labelled shingles, or all it has, in text order."""
    seeds = np.random.default_rng(5).integers(1, 1 << 63, (2, SKETCHES, 1), dtype=np.uint64)
    size, out = min(size, len(labelled)), np.zeros(SKETCHES, np.uint64)
    step = max(1, _CELLS // len(labelled))
    for at in range(0, SKETCHES, step):
        ranks = (labelled ^ seeds[0, at:at + step]) * (seeds[1, at:at + step] | np.uint64(1))
        ranks ^= ranks >> np.uint64(29)
        picked = np.argpartition(ranks, size - 1, axis=1)[:, :size] if size < len(labelled) else np.tile(np.arange(size), (len(ranks), 1))
        picked.sort(axis=1)
        values = np.zeros(len(ranks), np.uint64)
        for column in shingles[picked].T:
            values = values * np.uint64(0x9E3779B97F4A7C15) + column
        out[at:at + step] = scramble(values + np.arange(at, at + len(ranks), dtype=np.uint64))
    return out


def _all_sketches(shingles: np.ndarray, labelled: np.ndarray) -> np.ndarray:
    """The document's sketches of every size that applies to it."""
    sizes = [SKETCH_SHINGLES, *(size for size, most in SMALLER_SKETCHES.items() if size < len(labelled) <= most)]
    return np.concatenate([_order_sketches(shingles, labelled, size) for size in sizes])


def sketch(texts: pa.Array) -> dict[str, pa.Array | list | np.ndarray]:
    """Digest, shingle count, order sketches and the labelled shingles of each text."""
    shingles, labelled, bounds = labelled_shingles(texts)
    short = labelled.astype(np.uint32)
    rows, sequences = [], []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        rows.append(_all_sketches(shingles[start:end], labelled[start:end]).view(np.int64) if end > start else [])
        sequences.append(short[start:end].tobytes())
    return {"digest": pa.array([hashlib.sha256(t.as_buffer()).digest()[:16] for t in texts], pa.binary()),
            "n_shingles": np.diff(bounds), "sketches": pa.array(rows, pa.list_(pa.int64())),
            "shingles": pa.array(sequences, pa.binary())}


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Matched shingles of the best banded alignment over all shingles of both, or 0 where that is below ``least``.

    Labelled shingles occur once in a document, so an alignment is a rising
    run of matched places.  More than ``band`` insertions and deletions would
    leave too few matches, so matches further apart cannot be part of one that
    counts.
    """
    total = len(a) + len(b)
    needed = least * total / (1 + least) - 1e-9
    if min(len(a), len(b)) < needed:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, return_indices=True)
    band = total - 2 * needed
    near = np.abs(at_a - at_b) <= band
    places = at_b[near][np.argsort(at_a[near])]
    matched = len(places)
    if matched >= needed and (np.diff(places) < 0).any():
        tails: list[int] = []
        for place in places.tolist():
            at = bisect_left(tails, place)
            tails[at:at + 1] = [place]
        matched = len(tails)
    return matched / (total - matched) if matched and matched >= needed else 0.0


def _verified(pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingles align."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [aligned_similarity(np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)) > 0
                     for x, y in zip(batch.column("seq_a"), batch.column("seq_b"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    side = lambda name: sketched.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"seq_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "seq_a", "seq_b").mapInArrow(align, "a long, b long")


def _similar_in_block(group: pd.DataFrame) -> pd.DataFrame:
    """Links between documents of different classes in one pair of blocks.

    Common shingles of all pairs are counted by matrix products, which bounds
    the aligned similarity from above; only pairs that can reach it are aligned.
    """
    group = group.sort_values("doc_id", ignore_index=True)
    sequences = [np.frombuffer(x, np.uint32) for x in group["shingles"]]
    sizes = np.array([len(x) for x in sequences])
    _, places, counts = np.unique(np.concatenate(sequences), return_inverse=True, return_counts=True)
    shared = counts > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[places]
    row = np.repeat(np.arange(len(group)), sizes)[column >= 0]
    column = column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(group), len(group)), np.float32)
    width = 2048
    for start in range(0, int(shared.sum()), width):
        now = slice(*np.searchsorted(column, (start, start + width)))
        has = np.zeros((len(group), width), np.float32)
        has[row[now], column[now] - start] = 1
        common += has @ has.T
    label, part = group["label"].to_numpy(), group["block"].to_numpy()
    possible = np.triu(common * (1 + SIMILARITY) >= SIMILARITY * (sizes[:, None] + sizes) - 1e-3, 1)
    possible &= (label[:, None] != label) & ((part[:, None] != part) | (part.min() == part.max()))
    pairs = [(i, j) for i, j in np.argwhere(possible).tolist() if aligned_similarity(sequences[i], sequences[j])]
    ids = group["doc_id"].to_numpy()
    return pd.DataFrame({"a": [ids[i] for i, _ in pairs], "b": [ids[j] for _, j in pairs]}, dtype="int64")


def _links_in_large_groups(entries: DataFrame, sizes: DataFrame, sketched: DataFrame) -> DataFrame:
    """All links between classes within the groups listed in ``sizes``, each split into blocks that meet in pairs."""
    blocks = F.ceil(F.col("_n") / BLOCK).cast("int")
    dealt = (entries.join(sizes, "key").withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("key", "doc_id", "label", "block", F.least("block", "_other").alias("_lo"), F.greatest("block", "_other").alias("_hi")))
    return (dealt.join(sketched.select("doc_id", "shingles"), "doc_id").groupBy("key", "_lo", "_hi")
            .applyInPandas(_similar_in_block, "a long, b long").distinct())


def connected_classes(links: DataFrame) -> DataFrame:
    """The smallest id of each linked document's connected component, as ``doc_id`` and ``class_id``.

    Alternates two steps that keep components and pull every document towards
    the smallest id around it, until nothing moves: larger neighbours go to the
    smallest neighbour, then smaller ones do.
    """
    def pull(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")).filter("a != b") if larger else edges
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.join(least, "a")
        moved = moved.filter("b > a") if larger else moved.filter("b != m")
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
        return (moved if larger else moved.union(least.select("a", F.col("m").alias("b")))).filter("a != b").distinct()

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        edges = stored(pull(pull(edges, True), False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("class_id"))
        mark = now


def duplicate_classes(documents: DataFrame) -> DataFrame:
    """``class_id`` of every document: the smallest id among the documents it is linked to, itself included.

    Documents are linked by equal texts, or by an aligned similarity of their
    five-word shingles of 0.8 or more, directly or through others.  Texts
    without a word have only exact copies; a null text equals an empty one.
    Ids are whole numbers; rows that repeat an id are one document.  An empty
    table gives an empty result.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = stored(per_document(documents, sketch, "digest binary, n_shingles long, sketches array<long>, shingles binary"), "sketches")
    copies = stored(sketched.join(sketched.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "digest")
                    .select("doc_id", "first_id"), "copies")
    firsts = sketched.join(copies.filter("doc_id = first_id").select("doc_id").distinct(), "doc_id", "left_semi")
    entries = firsts.select("doc_id", "n_shingles", F.explode("sketches").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("_n")).filter("_n > 1").select("key")
    entries = stored(entries.join(shared, "key"), "entries")

    alike_size = F.least("n_a", "n_b") >= SIMILARITY * F.greatest("n_a", "n_b")
    side = lambda rows, x: rows.select("key", F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("label").alias(f"label_{x}"))

    def compare(pairs: DataFrame) -> DataFrame:
        pairs = pairs.filter((F.col("label_a") != F.col("label_b")) & alike_size)
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        return stored(_verified(pairs, firsts), "found")

    # Leaders: one member of each group against the others, another one in each round.
    entries = entries.withColumn("label", F.col("doc_id"))
    links = None
    for round_no in range(LEADER_ROUNDS):
        order = F.col("doc_id") if round_no == 0 else F.xxhash64("doc_id", F.lit(round_no))
        leaders = entries.groupBy("key").agg(F.min_by(F.struct("doc_id", "n_shingles", "label"), order).alias("l"))
        found = compare(side(entries, "b").join(side(leaders.select("key", "l.*"), "a"), "key"))
        links = found if links is None else links.union(found)
        labels = entries.drop("label").join(connected_classes(links), "doc_id", "left")
        labels = labels.withColumn("label", F.coalesce("class_id", "doc_id")).drop("class_id")
        # Groups that are in one class by now have nothing left to compare.
        open_ = labels.groupBy("key").agg(F.min("label").alias("x"), F.max("label").alias("y")).filter("x != y").select("key")
        entries = stored(labels.join(open_, "key"), "entries")

    # The rest: every pair of documents of a group that are still in different classes.
    sizes = entries.groupBy("key").agg(F.count("*").alias("_n")).filter(F.col("_n") > PAIRED_GROUP)
    small = entries.join(sizes, "key", "left_anti")
    links = links.union(compare(side(small, "a").join(side(small, "b"), "key").filter("a < b")))
    links = links.union(_links_in_large_groups(entries, sizes, firsts))
    classes = connected_classes(links).withColumnRenamed("doc_id", "first_id")
    return copies.join(classes, "first_id", "left").select("doc_id", F.coalesce("class_id", "first_id").alias("class_id"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The first document of each class of near duplicates, with all its columns."""
    first = duplicate_classes(documents).filter("doc_id = class_id").select("doc_id").distinct()
    return documents.join(first, "doc_id", "left_semi")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document in ``folder``."""
    return duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
