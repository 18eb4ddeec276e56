import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlab.llm.graph_search import embedding_graph_search, nearest_neighbours


def cosine(a, b):
    return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))


def brute_force(rows, every, k):
    out = {}
    for q, x in rows:
        if q is not None and q % every == 0 and usable(x):
            near = sorted((-round(cosine(x, y), 12), i) for i, y in rows if i not in (q, None) and usable(y))[:k]
            out[q] = [(i, -s) for s, i in near]
    return out


def usable(x):
    return x is not None and all(v is not None and math.isfinite(v) for v in x) and any(x)


def result(frame):
    out = {}
    for r in sorted(frame.collect()):
        out.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
        assert r["rank"] == len(out[r.query_id])
    return out


@pytest.mark.parametrize("shard_vectors", [8192, 40])
def test_small_tables_are_exact(spark, shard_vectors):
    rng = np.random.default_rng(11)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(150, 5)))]
    rows += [(i, rows[3][1]) for i in range(200, 260)] + [(300, None), (310, [0.0] * 5), (320, [1.0, None, 0.0]), (330, [math.nan, 1.0]),
                                                          (340, [math.inf]), (350, [2.0]), (360, []), (None, [1.0, 2.0]), (370, [1e-300, 1e-300])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, vector array<double>, id int").repartition(4)
    got = result(nearest_neighbours(docs, F.col("vec_id") % 10 == 0, 5, shard_vectors, 7))
    rows[-1] = (370, [1.0, 1.0])
    assert got == brute_force(rows, 10, 5)


def test_few_and_no_candidates(spark):
    schema = "vec_id long, vector array<float>"
    search = lambda rows: result(nearest_neighbours(spark.createDataFrame(rows, schema), F.col("vec_id") % 2 == 0))
    assert search([]) == {} and search([(0, [1.0])]) == {} and search([(1, [1.0])]) == {}
    assert search([(0, [1.0, 0.0]), (1, [0.0, 2.0])]) == {0: [(1, 0.0)]}


def test_recall_on_embeddings(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = result(embedding_graph_search(spark, folder))
    table = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).select("vec_id", "embedding").toPandas()
    ids, x = table["vec_id"].to_numpy(), np.stack(table["embedding"]).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[q]
        scores[q] = -2
        hits += len({i for i, _ in found[ids[q]]} & set(ids[np.argsort(-scores)[:5]]))
    assert hits >= 0.9 * 5 * len(found) and len(found) == (ids % 50 == 0).sum()
