"""Approximate nearest neighbours by NN-descent and greedy graph search.

Equal vectors are folded into one node, and nodes are dealt by a hash to
shards of bounded size.  A neighbour graph starts at random; every round joins
each node, through its neighbours in both directions, with their neighbours,
and keeps the nearest of those it meets.  Queries walk the finished graph of
every shard from a few entry nodes towards ever nearer ones; the best of all
shards are the answer.  All rows are indexed and every query meets every shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.llm.storage import stored

SHARD_NODES = 4096
QUERY_BLOCK = 4096
NEIGHBOURS = 16
ROUNDS = 3
#: Nodes that a query keeps in view while it walks, and how many it expands at once.
BEAM = 128
STEP = 4


def usable(vector: Column) -> Column:
    """True for vectors with finite components only, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _nearest(owner: np.ndarray, other: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the met pairs (owner, other), each owner's nearest ``NEIGHBOURS``."""
    keys = np.unique(owner.astype(np.int64) * len(unit) + other)
    owner, other = keys // len(unit), keys % len(unit)
    owner, other = owner[owner != other], other[owner != other]
    near = np.concatenate([np.zeros(0, np.float32), *(
        np.einsum("ij,ij->i", unit[owner[i:i + 100_000]], unit[other[i:i + 100_000]]) for i in range(0, len(owner), 100_000))])
    order = np.lexsort((other, -near, owner))
    owner, other = owner[order], other[order]
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    return owner[rank < NEIGHBOURS], other[rank < NEIGHBOURS]


def _graph_rows(shard: int, owner: np.ndarray, other: np.ndarray) -> pd.DataFrame:
    nodes, first = np.unique(owner, return_index=True)
    lists = np.split(other.astype(np.int32), first[1:])
    return pd.DataFrame({"shard": shard, "node": nodes.astype(np.int32), "near": lists,
                         "packed": [x.tobytes() for x in lists]})[:len(nodes)]


_GRAPH = "shard int, node int, near array<int>, packed binary"


def _start(nodes: pd.DataFrame) -> pd.DataFrame:
    """Random first neighbours for every node of a shard."""
    nodes = nodes.sort_values("node")
    n, shard = len(nodes), int(nodes["shard"].iloc[0])
    random = np.random.default_rng(shard)
    owner = np.repeat(np.arange(n), NEIGHBOURS)
    other = (owner + random.integers(1, max(2, n), len(owner))) % n
    return _graph_rows(shard, *_nearest(owner, other, _unit(_matrix(nodes["vector"]))))


def _refine(met: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
    """Keep each node's nearest among the neighbours of neighbours that it has met."""
    if not len(met):
        return pd.DataFrame({"shard": [], "node": [], "near": [], "packed": []})
    unit = _unit(_matrix(nodes.sort_values("node")["vector"]))
    lengths = met["packed"].str.len().to_numpy() // 4
    other = np.frombuffer(b"".join(met["packed"]), np.int32)
    return _graph_rows(int(met["shard"].iloc[0]), *_nearest(np.repeat(met["node"].to_numpy(), lengths), other, unit))


def neighbour_graph(nodes: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """NN-descent over nodes (shard, node, vector): each node's nearest found, as ``near`` and packed in bytes."""
    by_shard = nodes.select("shard", "node", "vector")
    graph = stored(by_shard.groupBy("shard").applyInPandas(_start, _GRAPH), "graph")
    for _ in range(rounds):
        links = graph.select("shard", "node", F.explode("near").alias("via"))
        both = links.union(links.select("shard", F.col("via"), F.col("node"))).distinct()
        theirs = graph.select("shard", F.col("node").alias("via"), "packed")
        met = both.join(theirs, ["shard", "via"]).select("shard", "node", "packed").union(graph.select("shard", "node", "packed"))
        graph = stored(met.groupBy("shard").cogroup(by_shard.groupBy("shard")).applyInPandas(_refine, _GRAPH), "graph")
    return graph


def greedy_search(unit: np.ndarray, table: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """Nodes that each query ends up with on its walk, nearest first; -1 where there are fewer.

    ``table`` has each node's neighbours in a row, padded with -1.
    """
    n, lines = len(unit), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, n] = True  # stands for padding
    entries = np.linspace(0, n - 1, min(n, beam)).astype(np.int64)
    view = np.tile(entries, (len(queries), 1))
    seen[lines, view] = True
    near = queries @ unit[entries].T
    done = np.zeros(view.shape, bool)
    while True:
        order = np.argsort(-near, axis=1, kind="stable")[:, :beam]
        view, near, done = (np.take_along_axis(x, order, axis=1) for x in (view, near, done))
        # The nearest nodes in view whose neighbours have not been looked at.
        pick = np.argsort(done, axis=1, kind="stable")[:, :STEP]
        fresh = ~np.take_along_axis(done, pick, axis=1) & (np.take_along_axis(near, pick, axis=1) > -2)
        if not fresh.any():
            return np.where(near > -2, view, -1)
        np.put_along_axis(done, pick, True, axis=1)
        found = np.where(fresh[:, :, None], table[np.take_along_axis(view, pick, axis=1)], -1).reshape(len(queries), -1)
        found[found < 0] = n
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = n
        found[seen[lines, found]] = n
        seen[lines, found] = True
        row, column = np.nonzero(found < n)
        score = np.full(found.shape, -3, np.float32)
        score[row, column] = np.einsum("ij,ij->i", queries[row], unit[found[row, column]])
        view = np.concatenate([view, np.minimum(found, n - 1)], axis=1)
        near = np.concatenate([near, score], axis=1)
        done = np.concatenate([done, score < -2], axis=1)


def neighbour_table(node: np.ndarray, near: list[np.ndarray], n: int) -> np.ndarray:
    """Neighbours in both directions, a row for each node, padded with -1."""
    owner = np.repeat(node, [len(x) for x in near]).astype(np.int64)
    other = np.concatenate([np.zeros(0, np.int64), *near]).astype(np.int64)
    keys = np.unique(np.concatenate([owner * n + other, other * n + owner]))
    owner, other = keys // n, keys % n
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    table = np.full((n, int(place.max(initial=0)) + 1), -1, np.int64)
    table[owner, place] = other
    return table


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by cosine in double precision.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is a part of its
    rows.  A query's own row is no answer, equal scores go to the smaller id,
    and a query has fewer answers only where there are fewer other vectors.
    Vectors that are null, zero or not finite take no part; vectors of another
    length are never compared.  An empty table gives an empty result.
    """
    clean = lambda rows: rows.filter(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    # Of a group of equal vectors, the k + 1 smallest ids can be answers.
    rank = Window.partitionBy("vector").orderBy("vec_id")
    folded = (clean(vectors).distinct().withColumn("_n", F.row_number().over(rank)).filter(F.col("_n") <= k + 1)
              .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    folded = stored(folded.withColumn("size", F.size("vector")), "vectors")
    shards = max(1, -(-folded.count() // SHARD_NODES))
    dealt = folded.withColumn("shard", (F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)) + F.col("size") * shards).cast("int"))
    node = F.row_number().over(Window.partitionBy("shard").orderBy(F.col("ids")[0])) - 1
    nodes = stored(dealt.withColumn("node", node.cast("int")), "nodes")
    graph = neighbour_graph(nodes)

    asked = stored(clean(queries).distinct().withColumn("size", F.size("vector")), "queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    to_shards = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).select(
        (F.col("part") + F.col("size") * shards).cast("int").alias("shard"), block.alias("block"), "vec_id", "vector")
    indexed = nodes.join(graph.select("shard", "node", "packed"), ["shard", "node"], "left").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(asked: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(nodes):
            return pd.DataFrame({"query_id": [], "ids": [], "score": []})
        nodes = nodes.sort_values("node", ignore_index=True)
        near = [np.frombuffer(x or b"", np.int32) for x in nodes["packed"]]
        table = neighbour_table(np.arange(len(nodes)), near, len(nodes))
        vectors, out = _matrix(nodes["vector"]), []
        unit, norms = _unit(vectors), np.linalg.norm(vectors, axis=1)
        for start in range(0, len(asked), 256):
            part = asked.iloc[start:start + 256]
            wanted = _matrix(part["vector"])
            for query, vector, found in zip(part["vec_id"], wanted, greedy_search(unit, table, _unit(wanted)), strict=True):
                found = found[found >= 0][:4 * (k + 1)]
                score = vectors[found] @ vector / (norms[found] * np.linalg.norm(vector))
                out += [(query, nodes["ids"][found[i]], score[i]) for i in np.lexsort((found, -score))[:k + 1]]
        return pd.DataFrame(out, columns=["query_id", "ids", "score"])

    found = (to_shards.groupBy("shard", "block").cogroup(indexed.groupBy("shard", "block"))
             .applyInPandas(search, "query_id long, ids array<long>, score double"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.select("query_id", F.explode("ids").alias("vec_id"), "score").filter("vec_id != query_id")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding in ``folder`` among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))
