"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products, one representative per group."""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graphs import connected_components, local_components
from .vectors import comparable, matrix, sampled_vectors, spherical_kmeans, unit, usable_vectors

#: Distinct vectors in one block of a cell; a task compares two blocks at a time.  A vector is
#: sent to every block in reach, so larger blocks send less; two of 1024 dimensions take 134 MB.
BLOCK_ROWS = 8192
#: Vectors that the cells' centres are fitted on, and cells at most.
SAMPLE_ROWS, MAX_CELLS = 20_000, 256


def near_duplicate_vectors(table: DataFrame, threshold: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per row of the table: key, n_links, component_id and kept.

    Vectors with a cosine of at least threshold (above 0) are linked.  n_links
    counts the other rows linked directly, component_id is the smallest key
    reachable over links, and kept marks the row that represents its component.
    Vectors that can't be compared (see usable_vectors) link with nothing.
    Repeated keys are rows of their own.  A null key is never a representative
    of others.

    Equal vectors are compared once and counted as often as they occur.  The
    rest is assigned to the cells of a spherical k-means, and each cell is dealt
    into blocks of bounded size.  Two blocks are compared by the rows that can
    have a partner there: a vector linked to one in cell c is no farther than
    the link's length from the plane between c and its own cell.  That test
    loses no link, however the cells lie.
    """
    rows = usable_vectors(table, key, vector)
    distinct = rows.groupBy(vector).agg(F.min(key).alias("least"), F.count("*").alias("copies"))
    distinct = distinct.withColumn("node", F.xxhash64(vector)).checkpoint()
    count = distinct.count()
    centres = spherical_kmeans(sampled_vectors(distinct, "node", vector, SAMPLE_ROWS), min(MAX_CELLS, ceil(count / BLOCK_ROWS) or 1))
    reach = np.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)

    def assign(batches):
        for rows in batches:
            if len(rows):
                near = unit(matrix(rows[vector])) @ centres.T
                cell = near.argmax(axis=1)
                gap = near.max(axis=1, keepdims=True) - near
                yield rows.assign(cell=cell, others=[np.flatnonzero(x).astype(np.int32) for x in gap <= reach * apart[cell]])

    celled = distinct.select("node", "copies", vector).mapInPandas(assign, f"node long, copies long, {vector} array<double>, cell int, others array<int>").checkpoint()
    sizes = {r["cell"]: ceil(r["count"] / BLOCK_ROWS) for r in celled.groupBy("cell").count().collect()}
    starts = np.cumsum([0] + [sizes.get(c, 0) for c in range(len(centres))])
    start, blocks = F.array(*map(F.lit, starts.tolist())), F.array(*(F.lit(sizes.get(c, 1)) for c in range(len(centres))))
    own = F.get(start, F.col("cell")) + F.pmod(F.xxhash64("node", F.lit(1)), F.get(blocks, F.col("cell")))
    targets = F.flatten(F.transform("others", lambda c: F.when(F.get(start, c + 1) > F.get(start, c), F.sequence(F.get(start, c), F.get(start, c + 1) - 1)).otherwise(F.array().cast("array<int>"))))
    # Single-precision vectors travel as such; they were widened without loss, and are again for the comparison.
    stored = table.schema[vector].dataType.simpleString()
    sent = F.col(vector).cast(stored if stored == "array<float>" else "array<double>").alias(vector)
    dealt = celled.withColumn("own", own).withColumn("other", F.explode(targets)).select(
        "node", "copies", sent, "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        points, copies, side = unit(matrix(rows[vector])), rows["copies"].to_numpy(), rows["own"].to_numpy()
        left, right = np.flatnonzero(side == low), np.flatnonzero(side == high)
        links, root = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        for at in range(0, len(left), 512):
            part = left[at : at + 512]
            i, j = np.nonzero(points[part] @ points[right].T >= threshold)
            i, j = part[i], right[j]
            i, j = i[i != j], j[i != j]
            np.add.at(links, i, copies[j])
            if low != high:
                np.add.at(links, j, copies[i])
            root = local_components(len(rows), np.r_[np.arange(len(rows)), i], np.r_[root, j])
        nodes = rows["node"].to_numpy()
        some = np.flatnonzero((links > 0) | (root != np.arange(len(rows))))
        return pd.DataFrame({"a": nodes[some], "b": nodes[root[some]], "links": links[some]})

    found = dealt.groupBy("low", "high").applyInPandas(compare, "a long, b long, links long").checkpoint()
    roots = connected_components(found.select("a", "b"))
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    grouped = (
        distinct.join(roots, "node", "left").join(links.withColumnRenamed("a", "node"), "node", "left")
        .select("node", "least", F.coalesce("component", "node").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    joined = grouped.join(least, "root").select("node", "n_links", "component_id")
    linked = rows.withColumn("node", F.xxhash64(vector)).join(joined, "node").select(key, "n_links", "component_id")
    lone = table.where(~comparable(vector)).select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"))
    return linked.union(lone).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
