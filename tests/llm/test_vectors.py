"""Vector groups and nearest neighbours against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starledger.llm import vector_duplicates, vector_search
from starledger.llm.vector_duplicates import near_duplicate_vectors
from starledger.llm.vector_search import nearest

from .test_deduplication import groups

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(n=600, size=24, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((12, size))
    points = centres[rng.integers(0, 12, n)] + rng.standard_normal((n, size)) * rng.choice([0.05, 0.3, 1.0], n)[:, None]
    points[50:90] = points[50]
    rows = [(i, [float(x) for x in np.float32(p)], 0) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * size, [float("nan")] * size, [1.0, None, *[0.0] * (size - 2)], [float("inf")] * size]
    return rows + [(n + i, v, None) for i, v in enumerate(odd)] + [(n + 10, [2 * x for x in rows[5][1]], 1)]


def usable(rows):
    return [(i, np.array(v)) for i, v, _ in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]


def cosines(rows):
    points = np.array([v for _, v in rows])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    return points @ points.T


def test_vector_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", 60)
    rows = vectors()
    good = usable(rows)
    near = cosines(good) >= 0.95
    keys = [i for i, _ in good]
    root = groups([r[0] for r in rows], [(keys[i], keys[j]) for i, j in zip(*np.nonzero(near))])
    links = dict(zip(keys, near.sum(axis=1) - 1))
    expected = sorted((i, int(links.get(i, 0)), root[i], root[i] == i) for i, *_ in rows)
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == expected
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("block", [64, 4096])
def test_nearest_vectors_reach_their_recall(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block)
    rows = vectors(1500)
    table = spark.createDataFrame(rows, SCHEMA)
    good = usable(rows)
    near = cosines(good)
    found = {}
    for r in nearest(table, table.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = total = 0
    for k, (i, _) in enumerate(good):
        if i % 10 == 0:
            best = sorted((-near[k, j], good[j][0]) for j in range(len(good)) if j != k)[:5]
            assert len(found[i]) == 5
            hits += sum(score >= -best[-1][0] - 1e-12 for _, score in found[i])
            total += 5
    assert hits / total >= 0.9
    assert set(found) == {i for i, _ in good if i % 10 == 0}


def test_copies_of_one_vector_are_dealt_to_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 64)
    plain = vector_search.scan

    def bounded_scan(queries, rows, *others):
        assert len(queries) <= 128 and len(np.unique(rows.round(9), axis=0)) == len(rows)
        return plain(queries, rows, *others)

    monkeypatch.setattr(vector_search, "scan", bounded_scan)
    points = np.random.default_rng(4).standard_normal((700, 24)).round(3)
    points[100:] = points[100]
    # Key 3 occurs seven more times on the common vector, and must neither answer itself nor push others out.
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)] + [(3, points[100].tolist(), 0)] * 7
    table = spark.createDataFrame(rows, SCHEMA.replace("float", "double"))
    found = {}
    for r in nearest(table, table.where("vec_id >= 100")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {i: [3] * 5 for i in range(100, 700)}
    own = nearest(table, table.where((F.col("vec_id") == 3) & (F.col("embedding")[0] == float(points[100][0]))))
    assert [r.vec_id for r in own.orderBy("rank").collect()] == [100, 101, 102, 103, 104]


def test_fewer_rows_than_asked_are_all_found(spark):
    table = spark.createDataFrame(vectors()[:3], SCHEMA)
    assert [r.rank for r in nearest(table, table.where("vec_id = 0")).orderBy("rank").collect()] == [1, 2]
    assert nearest(table.limit(0), table.limit(0)).count() == 0
