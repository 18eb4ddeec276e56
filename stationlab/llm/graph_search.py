"""Approximate nearest neighbours: a navigable small-world graph with layers for each shard.

A shard's different vectors are dealt over layers, each about sixteen times smaller
than the one below. A layer is a flat table with the neighbours of each vector. A
search walks from the top down, always on to the vectors nearest to the query; many
queries walk at once, so that each step is a few array operations. Graphs are
written as a table, every query visits every shard, and the shards' results are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationlab.llm.tables import stored, table_of
from stationlab.runtime import load_table

#: Each layer has one vector in so many of the layer below.
THINNING = 16
#: Vectors that enter a layer, or queries that search it, at the same time.
TOGETHER = 512
#: Vectors that a walk moves on from in one step.
STRIDE = 4


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest vectors that each query meets in a layer, nearest first, and their inner products.

    ``start`` has vectors to begin at for each query. Free places are -1, at minus infinity.
    """
    count = len(queries)
    seen = np.zeros((count, len(vectors)), bool)
    beam = np.full((count, width), -1)
    near = np.full((count, width), -np.inf, np.float32)
    open_ = np.zeros((count, width), bool)
    rows, found = np.repeat(np.arange(count), start.shape[1]), start.ravel()
    while len(rows):
        # Each new vector once a query, then into the beam of its query by its place in the row.
        keys = rows * len(vectors) + found
        keys = np.sort(keys[~seen.ravel()[keys]])
        keys = keys[np.diff(keys, prepend=-1) > 0]
        seen.ravel()[keys] = True
        rows, found = np.divmod(keys, len(vectors))
        scores = np.einsum("ij,ij->i", vectors[found], queries[rows])
        better = scores > near[rows, -1]
        rows, found, scores = rows[better], found[better], scores[better]
        if len(rows):
            touched, first, sizes = np.unique(rows, return_index=True, return_counts=True)
            at = np.repeat(np.arange(len(touched)), sizes), np.arange(len(rows)) - np.repeat(first, sizes)
            more = np.full((len(touched), sizes.max()), -1)
            score = np.full(more.shape, -np.inf, np.float32)
            more[at], score[at] = found, scores
            score = np.hstack([near[touched], score])
            order = np.argsort(-score, axis=1, kind="stable")[:, :width]
            near[touched] = np.take_along_axis(score, order, 1)
            beam[touched] = np.take_along_axis(np.hstack([beam[touched], more]), order, 1)
            open_[touched] = np.take_along_axis(np.hstack([open_[touched], more >= 0]), order, 1)
        rows, places = np.nonzero(open_ & (np.cumsum(open_, axis=1) <= STRIDE))
        open_[rows, places] = False
        nexts = links[beam[rows, places]]
        rows, found = np.repeat(rows, links.shape[1]), nexts.ravel()
        rows, found = rows[found >= 0], found[found >= 0]
    return beam, near


def chosen(vectors: np.ndarray, candidates: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of each row's candidates (nearest first, -1 for none), in different directions.

    A candidate is left out if it is nearer to one that was chosen before than to
    the vector itself; free places go to the nearest of those.
    """
    width = candidates.shape[1]
    held = vectors[candidates]
    between = held @ held.transpose(0, 2, 1)
    taken = np.zeros(candidates.shape, bool)
    closest = np.full(candidates.shape, -np.inf, np.float32)
    for place in range(width):
        take = (candidates[:, place] >= 0) & (near[:, place] > closest[:, place]) & (taken.sum(axis=1) < most)
        taken[:, place] = take
        closest[take] = np.maximum(closest[take], between[take, place])
    order = np.argsort(np.where(candidates < 0, 2, ~taken), axis=1, kind="stable")[:, :most]
    kept = np.take_along_axis(candidates, order, 1)
    return np.pad(kept, ((0, 0), (0, most - kept.shape[1])), constant_values=-1)


def link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Make every link of the ``new`` vectors mutual; a full row chooses its neighbours again."""
    sources, targets = np.repeat(new, links.shape[1]), links[new].ravel()
    used = targets >= 0
    sources, targets = sources[used], targets[used]
    used = ~(links[targets] == sources[:, None]).any(axis=1)
    order = np.argsort(targets[used], kind="stable")
    sources, targets = sources[used][order], targets[used][order]
    touched, first, sizes = np.unique(targets, return_index=True, return_counts=True)
    # A vector that very many new ones chose gets rows of its own size, apart from the others.
    for low, high in ((0, 64), (64, 512), (512, math.inf)):
        for some in np.array_split(np.flatnonzero((sizes > low) & (sizes <= high)), 8 if low else 1):
            if len(some):
                most = sizes[some].max()
                extra = np.full((len(some), most), -1)
                place = np.arange(most) < sizes[some][:, None]
                extra[place] = sources[(first[some][:, None] + np.arange(most))[place]]
                both = np.hstack([links[touched[some]], extra])
                near = np.where(both < 0, -np.inf, np.einsum("ijk,ik->ij", vectors[both], vectors[touched[some]]))
                order = np.argsort(-near, axis=1, kind="stable")[:, :4 * links.shape[1]]
                links[touched[some]] = chosen(vectors, np.take_along_axis(both, order, 1), np.take_along_axis(near, order, 1), links.shape[1])


def descend(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """A vector to begin at in the layer below ``layers``, for each query."""
    start = np.zeros((len(queries), 1), np.int64)
    for links in layers:
        start = walk(vectors[:len(links)], links, queries, start, 8)[0][:, :1]
    return start


def build(vectors: np.ndarray, degree: int, width: int) -> list[np.ndarray]:
    """Neighbours of each vector in each layer, from the top down; a layer has the first of the vectors.

    ``degree`` limits the neighbours of a vector, ``width`` the vectors among which they are chosen.
    """
    sizes = [len(vectors)]
    while sizes[-1] > TOGETHER:
        sizes.append(sizes[-1] // THINNING)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, degree), -1)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + min(TOGETHER, max(done, TOGETHER // 4))))
            # The new ones may link to each other, too.
            own = vectors[new] @ vectors[new].T
            np.fill_diagonal(own, -np.inf)
            near_new = np.argsort(-own, axis=1, kind="stable")[:, :min(width, len(new) - 1)]
            candidates, near = new[near_new], np.take_along_axis(own, near_new, 1)
            if done:
                start = descend(vectors, layers, vectors[new]) if layers and done >= len(layers[-1]) else np.zeros((len(new), 1), np.int64)
                met, score = walk(vectors[:done], links[:done], vectors[new], start, width)
                candidates, near = np.hstack([met, candidates]), np.hstack([score, near])
            order = np.argsort(-near, axis=1, kind="stable")[:, :width]
            links[new] = chosen(vectors, np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1), degree)
            link_back(vectors, links, new)
            done = new[-1] + 1
        layers.append(links)
    return layers


def search(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int) -> np.ndarray:
    """The vectors that each query meets, nearest first, -1 for free places."""
    found = [walk(vectors, layers[-1], some, descend(vectors, layers[:-1], some), width)[0]
             for some in np.array_split(queries, -(-len(queries) // TOGETHER))]
    return np.vstack(found)


GRAPH = "shard long, size int, vectors binary, members binary, layers array<int>, links binary"


def graph_of_shard(table: pa.Table, size: int, per_vector: int, degree: int, width: int) -> pa.Table:
    """The shard's vectors, the rows that hold them, and its graph, as flat arrays."""
    vectors = table_of(table["vector"].combine_chunks(), size)
    ids = table["ids"].combine_chunks()
    members = table_of(ids, per_vector + 1)
    members[:, -1] = ids.value_lengths().to_numpy()
    layers = build(directions(vectors), degree, width)
    return pa.table({"shard": table["shard"][:1], "size": pa.array([len(vectors)], pa.int32()), "vectors": [vectors.astype(float).tobytes()],
                     "members": [members.tobytes()], "layers": pa.array([[len(x) for x in layers]], pa.list_(pa.int32())),
                     "links": [np.vstack(layers).astype(np.int32).tobytes()]})


def directions(vectors: np.ndarray) -> np.ndarray:
    return unit(vectors.astype(float)).astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; powers of two are taken out first, which keeps squares in range."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, initial=0))[1][:, None])
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def nearest_of_shard(queries: pa.Table, graphs: pa.Table, size: int, per_vector: int, k: int, reach: int) -> pa.Table:
    """The k rows of the shard nearest to each query among those that its walk meets, the query's own left out."""
    found = []
    if queries.num_rows and graphs.num_rows:
        graph = graphs.to_pylist()[0]
        vectors = np.frombuffer(graph["vectors"]).reshape(-1, size)
        members = np.frombuffer(graph["members"], np.int64).reshape(len(vectors), -1)
        links = np.frombuffer(graph["links"], np.int32).reshape(sum(graph["layers"]), -1)
        layers = np.split(links, np.cumsum(graph["layers"])[:-1])
        asked, ids = table_of(queries["vector"].combine_chunks(), size).astype(float), queries["id"].to_numpy()
        own, others = unit(asked), unit(vectors)
        narrow = others.astype(np.float32)
        for some in np.array_split(np.arange(len(ids)), -(-len(ids) // TOGETHER)):
            # Float products may misplace close vectors, so more than k are measured in double precision.
            met = search(narrow, layers, own[some].astype(np.float32), reach)[:, :4 * (k + 1)]
            score = np.einsum("ijk,ik->ij", others[met], own[some])
            holders = members[met]
            used = (met >= 0)[:, :, None] & (np.arange(per_vector) < holders[:, :, -1:]) & (holders[:, :, :-1] != ids[some][:, None, None])
            row, at, member = np.nonzero(used)
            vec_id, value = holders[row, at, member], score[row, at]
            order = np.lexsort((vec_id, -value, row))
            row, vec_id, value = row[order], vec_id[order], value[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < k
            found.append((ids[some][row[first]], vec_id[first], value[first]))
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, shard_vectors: int = 8192, queries_per_part: int = 16384,
                       degree: int = 24, width: int = 48, reach: int = 128) -> DataFrame:
    """Return query_id, rank (from 1), vec_id and score: about the k nearest rows of each query by cosine.

    ``vectors`` has vec_id (bigint) and vector (array of float or double); other
    columns are left out. Rows without an id take no part, nor do vectors that are
    null, zero or hold a null or non-finite component; shorter ones are filled up
    with zeros. Ties go to the smaller vec_id. Queries that share an id count once,
    with the first of their vectors; candidates that share one are ranked row by row.

    ``degree`` is the number of neighbours in a graph, ``width`` that of the vectors
    they are chosen from, and ``reach`` how many a query keeps in view; more of each finds more true neighbours. Equal vectors enter a graph
    once, with their k + 1 smallest ids: no result can hold more of them.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & sound).select(F.col("vec_id").cast("long").alias("id"), "vector", is_query.alias("asks"))
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    different = stored(rows.select("id", "vector").withColumn("copy", copy).where(F.col("copy") <= k + 1)
                       .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "different-vectors")
    queries = stored(rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    n, size = different.agg(F.count("*"), F.max(F.size("vector"))).first()
    shards, parts = max(1, math.ceil(n / shard_vectors)), max(1, math.ceil(queries.count() / queries_per_part))

    graphs = stored(different.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards))).groupBy("shard")
                    .applyInArrow(lambda t: graph_of_shard(t, size, k + 1, degree, width), GRAPH), "graphs")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = queries.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"), every(shards).alias("shard"))
    held = graphs.select("*", every(parts).alias("part"))
    found = (asked.groupBy("shard", "part").cogroup(held.groupBy("shard", "part"))
             .applyInArrow(lambda q, g: nearest_of_shard(q, g, size, k + 1, k, reach), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_graph_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = load_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.select("vec_id", F.col("embedding").alias("vector")), F.col("vec_id") % 50 == 0)
