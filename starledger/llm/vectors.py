"""Shared steps for tables of embeddings: usable unit vectors, spherical k-means and blocks of bounded size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import bounded_sample


def comparable(vector: str) -> Column:
    """Whether a vector can be compared: not null, empty or zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """(key, vector as array of double) of the rows whose vector is comparable; shorter vectors are filled up with zeros."""
    rows = table.where(comparable(vector)).select(key, F.transform(F.col(vector).cast("array<double>"), lambda x: x + 0.0).alias(vector))
    least, most = rows.agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    if least == most:
        return rows
    return rows.withColumn(vector, F.concat(vector, F.array_repeat(F.lit(0.0), F.lit(most) - F.size(vector))))


def matrix(column: pd.Series) -> np.ndarray:
    """The vectors of an Arrow batch as one matrix."""
    return np.stack(column.to_numpy()).astype(np.float64, copy=False)


def unit(rows: np.ndarray) -> np.ndarray:
    """Each row divided by its length; scaled first, so that very large and very small values neither overflow nor vanish."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(sample: np.ndarray, cells: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """Unit centres of at most that many cells, fitted on unit vectors; one centre if there is no sample."""
    if not len(sample):
        return np.ones((1, 1))
    sample = np.unique(sample, axis=0)
    centres = sample[np.random.default_rng(seed).permutation(len(sample))[:cells]]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centres)
    return centres


def sampled_vectors(vectors: DataFrame, key: str, vector: str, at_most: int) -> np.ndarray:
    """Unit vectors of at most that many rows."""
    rows = bounded_sample(vectors.select(key, vector), at_most, key).select(vector).toPandas()
    return unit(matrix(rows[vector])) if len(rows) else np.empty((0, 1))
