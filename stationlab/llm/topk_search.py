"""Exact top-k search by inner product, term at a time.

Candidates are dealt over blocks, each kept as postings (for every term, the rows
that have it and their weights). A query's terms scatter their weighted postings
into an array with a score for each row of the block; the best k are selected by
partition and merged over the blocks. Every pair of a query and a candidate is
scored, so the result is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationlab.runtime import load_table


def sparse_rows(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and weight of every entry that isn't 0."""
    lists = column.combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    weights = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    terms = np.arange(len(weights)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    used = weights != 0
    return rows[used], terms[used], weights[used]


def postings(rows: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    order = np.argsort(terms, kind="stable")
    names, starts = np.unique(terms[order], return_index=True)
    cuts = starts[1:]
    return dict(zip(names.tolist(), zip(np.split(rows[order], cuts), np.split(weights[order], cuts))))


def best_of_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k best candidates of the block for each query, the query's own id left out."""
    ids = candidates["id"].to_numpy()
    by_term = postings(*sparse_rows(candidates["terms"]))
    rows, terms, weights = sparse_rows(queries["terms"])
    ends = np.searchsorted(rows, np.arange(queries.num_rows + 1))
    found = []
    for q, query in enumerate(queries["id"].to_pylist()):
        scores = np.zeros(len(ids), np.int64)
        for term, weight in zip(terms[ends[q]:ends[q + 1]].tolist(), weights[ends[q]:ends[q + 1]].tolist()):
            if term in by_term:
                at, held = by_term[term]
                if len(at) == len(ids):
                    scores += weight * held
                else:
                    scores[at] += weight * held
        others = np.flatnonzero(ids != query)
        if len(others) > k:
            own = scores[others]
            others = others[own >= np.partition(own, len(own) - k)[len(own) - k]]
        others = others[np.lexsort((ids[others], -scores[others]))[:k]]
        found.append((np.full(len(others), query), ids[others], scores[others]))
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 10, candidates_per_block: int = 4096,
                queries_per_block: int = 1024) -> DataFrame:
    """Return query_id, rank (from 1), vec_id and score: the k highest inner products of each query.

    ``vectors`` has vec_id (bigint) and terms (array<bigint>, null where a row
    takes no part); other columns are left out. Ties go to the smaller vec_id. Rows
    without an id take no part. Queries that share an id count once, with the first
    of their vectors; candidates that share one are ranked row by row. Vectors of
    different lengths are compared as if filled up with zeros. Scores must fit in
    64 bits.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("terms").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), "terms", is_query.alias("asks"))
    queries = rows.where("asks").groupBy("id").agg(F.min("terms").alias("terms"))
    n_blocks = max(1, math.ceil(rows.count() / candidates_per_block))
    n_parts = max(1, math.ceil(queries.count() / queries_per_block))
    block, part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_blocks)), F.pmod(F.xxhash64("id", F.lit(2)), F.lit(n_parts))
    # Each block of candidates meets each part of the query set once.
    asked = queries.select("id", "terms", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
    held = rows.select("id", "terms", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))).alias("part"))
    keys = [F.col("block").cast("long").alias("block"), F.col("part").cast("long").alias("part")]
    found = (asked.select("id", "terms", *keys).groupBy("block", "part")
             .cogroup(held.select("id", "terms", *keys).groupBy("block", "part"))
             .applyInArrow(lambda q, c: best_of_block(q, c, k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled_terms(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component; null for a vector that is null or has a null, NaN or infinite one."""
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale)))))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    vectors = load_table(spark, data_dir, "embeddings")
    return exact_top_k(vectors.select("vec_id", scaled_terms(F.col("embedding")).alias("terms")), F.col("vec_id") % 100 == 0)
