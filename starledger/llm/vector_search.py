"""Nearest neighbours by cosine: cells to probe, and within them an adaptive scan over blocks of dimensions."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .vectors import matrix, sampled_vectors, spherical_kmeans, unit, usable_vectors

#: Rows the index is fitted on; rows in one block of a cell; queries compared with a block at a time; cells at most.
SAMPLE_ROWS, BLOCK_ROWS, QUERY_ROWS, MAX_CELLS = 20_000, 4096, 1024, 1024
#: Dimensions in a column block, and the width of the test that abandons candidates, in standard errors.
COLUMNS, CAUTION = 16, 2.1
#: Queries whose candidates are held at a time, and numbers gathered at a time to multiply pairs of vectors.
SCANNED_QUERIES, GATHERED = 128, 1 << 21
#: Stands for a missing key where keys are compared.
NO_KEY = np.iinfo(np.int64).max


def probes_needed(sample: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """How many of its nearest cells a query must probe to find that share of its k nearest, measured on the sample."""
    if len(sample) < 2 or len(centres) < 2:
        return 1
    queries = sample[: min(400, len(sample))]
    near = queries @ sample.T
    near[np.arange(len(queries)), np.arange(len(queries))] = -2
    best = np.argpartition(-near, min(k, len(sample) - 1) - 1, axis=1)[:, :k]
    rank = (-(queries @ centres.T)).argsort(axis=1).argsort(axis=1)
    ranks = np.take_along_axis(rank, (sample @ centres.T).argmax(axis=1)[best], axis=1)
    return int(np.quantile(ranks, recall, method="higher")) + 1


def products(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The product of left[i] and right[j] for each pair; only a bounded number of pairs is gathered at a time."""
    out, step = np.empty(len(i)), max(1, GATHERED // left.shape[1])
    for at in range(0, len(i), step):
        part = slice(at, at + step)
        out[part] = np.einsum("ij,ij->i", left[i[part]], right[j[part]])
    return out


def scan(queries: np.ndarray, rows: np.ndarray, query_keys: np.ndarray, row_keys: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (query, row) that may belong to the k nearest rows of each query, for some queries at a time.

    Both sides are rotated unit vectors, so a distance over the first d of D
    columns estimates d/D of the whole.  The first rows are measured in full and
    give each query a bound.  From then on, a candidate is abandoned after any
    column block whose estimate is significantly beyond the bound.
    """
    size = queries.shape[1]
    pilot = min(len(rows), max(256, 4 * k))
    allowed = lambda d: 1.0 if d >= size else (1 + CAUTION / np.sqrt(d)) ** 2 * d / size
    for start in range(0, len(queries), SCANNED_QUERIES):
        some = queries[start : start + SCANNED_QUERIES]
        near = some @ rows[:pilot].T
        near[query_keys[start : start + SCANNED_QUERIES, None] == row_keys[:pilot]] = -2
        bound = 2 - 2 * np.partition(near, -min(k, pilot), axis=1)[:, -min(k, pilot)] if pilot >= k else np.full(len(some), 6.0)
        i, j, sums = None, None, None
        for at in range(0, size, COLUMNS):
            q, x = some[:, at : at + COLUMNS], rows[:, at : at + COLUMNS]
            q_length, x_length = (q**2).sum(axis=1), (x**2).sum(axis=1)
            if i is None:
                sums = q_length[:, None] + x_length - 2 * q @ x.T
                i, j = np.nonzero(sums <= bound[:, None] * allowed(COLUMNS) + 1e-9)
                sums = sums[i, j]
            else:
                sums += q_length[i] + x_length[j] - 2 * products(q, x, i, j)
                stay = sums <= bound[i] * allowed(at + COLUMNS) + 1e-9
                i, j, sums = i[stay], j[stay], sums[stay]
        yield start + i, j


def distinct_vectors(rows: DataFrame, k: int, key: str, vector: str) -> DataFrame:
    """Every distinct vector once, with the keys of all its rows that can be among the k nearest of a query.

    Returns vector, ids (the k + 1 smallest keys, as one of them may be the
    query's own, each as often as it occurs but k times at most), least and
    second (the two smallest) and n_keys (at most k + 1).
    """
    counted = rows.groupBy(vector, key).agg(F.least(F.count("*"), F.lit(k)).cast("int").alias("copies"))
    turn = F.row_number().over(Window.partitionBy(vector).orderBy(F.col(key).asc_nulls_last()))
    held = counted.withColumn("turn", turn).where(F.col("turn") <= k + 1).groupBy(vector).agg(
        F.sort_array(F.collect_list(F.struct("turn", F.col(key).cast("long").alias("id"), "copies"))).alias("held")
    )
    nth = lambda n: F.coalesce(F.get("held", F.lit(n))["id"], F.lit(int(NO_KEY)))
    ids = F.flatten(F.transform("held", lambda h: F.array_repeat(h["id"], h["copies"])))
    return held.select(vector, ids.alias("ids"), nth(0).alias("least"), nth(1).alias("second"), F.size("held").alias("n_keys"))


def nearest(table: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.97, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank from 1, key, score): the k rows of the table found nearest to each query by cosine.

    Fewer rows come back only if the table has fewer.  Ties go to the smaller
    key.  Rows that share the query's key are not its candidates.  Vectors that
    can't be compared take no part, on either side.  Scores are computed in
    double precision from the vectors as given.

    The cells are fitted on a bounded sample, every row is indexed, and the
    number of cells to probe is the one that reaches the asked recall on the
    sample.  Equal vectors are compared once and stand for all their rows.  Large
    cells are split into blocks, and every block returns its k best, so no task
    holds more than one block of distinct vectors and one of queries, however
    many rows or queries are copies of each other.
    """
    rows = usable_vectors(table, key, vector)
    asked = usable_vectors(queries, key, vector).distinct().select(F.col(key).alias("query_id"), F.col(vector).alias("query"), F.xxhash64(key, vector).alias("query_hash"))
    distinct = distinct_vectors(rows, k, key, vector).checkpoint()
    count = distinct.count()
    sample = sampled_vectors(distinct.withColumn("node", F.xxhash64(vector)), "node", vector, SAMPLE_ROWS)
    centres = spherical_kmeans(sample, min(MAX_CELLS, max(1, round(4 * (count / 100) ** 0.5))))
    probes = probes_needed(sample, centres, k, recall)
    rotation = np.linalg.qr(np.random.default_rng(11).standard_normal((sample.shape[1],) * 2))[0]

    @F.pandas_udf("int")
    def nearest_cell(vectors: pd.Series) -> pd.Series:
        return pd.Series((unit(matrix(vectors)) @ centres.T).argmax(axis=1).astype(np.int32))

    celled = distinct.withColumn("cell", nearest_cell(vector)).checkpoint()
    sizes = {r["cell"]: (r["vectors"], r["keys"]) for r in celled.groupBy("cell").agg(F.count("*").alias("vectors"), F.sum("n_keys").alias("keys")).collect()}
    vectors_held, held = np.array([sizes.get(c, (0, 0)) for c in range(len(centres))]).T

    @F.pandas_udf("array<int>")
    def probed_cells(vectors: pd.Series) -> pd.Series:
        """The nearest cells, and more of them while they hold too few rows for an answer."""
        order = np.argsort(-(unit(matrix(vectors)) @ centres.T), axis=1, kind="stable").astype(np.int32)
        enough = np.maximum(probes, (np.cumsum(held[order], axis=1) <= k).sum(axis=1) + 1)
        return pd.Series([cells[:n] for cells, n in zip(order, enough)])

    probing = asked.withColumn("cell", F.explode(probed_cells("query"))).checkpoint()
    probed = {r["cell"]: r["count"] for r in probing.groupBy("cell").count().collect()}
    # Rows are copied only as often as the queries that probe their own cell need it.
    per_cell = lambda counts, size: F.get(F.array(*(F.lit(ceil(n / size)) for n in counts)), F.col("cell"))
    blocks, chunks = per_cell(vectors_held.tolist(), BLOCK_ROWS), per_cell([probed.get(c, 0) for c in range(len(centres))], QUERY_ROWS)
    each = lambda parts: F.explode(F.sequence(F.lit(0), parts - 1))
    dealt = celled.where(chunks > 0).withColumn("block", F.pmod(F.xxhash64(vector, F.lit(1)), blocks).cast("int")).withColumn("chunk", each(chunks))
    probing = probing.where(blocks > 0).withColumn("block", each(blocks)).withColumn("chunk", F.pmod("query_hash", chunks).cast("int"))

    def search(points: pa.Table, questions: pa.Table) -> pa.Table:
        """The k vectors of the block that are nearest to each query, less those that only the query's own key has."""
        found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0))]
        if len(points) and len(questions):
            x, q = matrix(points[vector].to_pandas()), matrix(questions["query"].to_pandas())
            least, second, lone = points["least"].to_numpy(), points["second"].to_numpy(), points["n_keys"].to_numpy() == 1
            asking = questions["query_id"].fill_null(-NO_KEY - 1).to_numpy()
            x_length, q_length = np.einsum("ij,ij->i", x, x), np.einsum("ij,ij->i", q, q)
            for i, j in scan(unit(q) @ rotation, unit(x) @ rotation, asking, least, k):
                own = least[j] == asking[i]
                i, j, own = (a[~(own & lone[j])] for a in (i, j, own))
                scores = products(q, x, i, j) / np.sqrt(q_length[i] * x_length[j])
                order = np.lexsort((np.where(own, second[j], least[j]), -scores, i))
                best = order[np.arange(len(i)) - np.searchsorted(i[order], i[order]) < k]
                found.append((i[best], j[best], scores[best]))
        i, j, scores = map(np.concatenate, zip(*found))
        return pa.table({
            "query_id": questions["query_id"].take(i).cast(pa.int64()), "query_hash": questions["query_hash"].take(i),
            "ids": points["ids"].take(j).cast(pa.list_(pa.int64())), "score": scores,
        })

    tile = ["cell", "block", "chunk"]
    found = dealt.groupBy(tile).cogroup(probing.groupBy(tile)).applyInArrow(search, "query_id long, query_hash long, ids array<long>, score double")
    found = found.select("query_id", "query_hash", "score", F.explode("ids").alias(key)).where(F.coalesce(F.col("query_id") != F.col(key), F.lit(True)))
    best = Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), F.col(key).asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", key, "score")
