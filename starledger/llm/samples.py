"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of one text that a model learns from, at most, where it learns from words.
PIECE_CHARS = 20_000


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all ids that no classifier may learn from; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def bounded_sample(rows: DataFrame, at_most: int, *columns: str) -> DataFrame:
    """All rows if there are no more than at_most, else nearly that many, chosen by a hash of the columns.

    The share of the hash range stays three standard deviations below the bound,
    so the final limit hardly ever cuts, and reruns agree.  No row is sorted, and
    only chosen rows leave their task.
    """
    count = rows.count()
    if count <= at_most:
        return rows
    share = at_most / count * (1 - 3 / at_most**0.5)
    return rows.where(F.shiftrightunsigned(F.xxhash64(*columns), 1) < int(share * 2**63)).limit(at_most)


def piece(text: str, at_most: int = PIECE_CHARS) -> Column:
    """The text, or so many characters of a longer one, from a place that its hash decides."""
    places = F.greatest(F.length(text) - at_most + 1, F.lit(1))
    return F.substr(text, (F.pmod(F.xxhash64(text), places) + 1).cast("int"), F.lit(at_most))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, at_most: dict[int, int], text: str = "text") -> DataFrame:
    """doc_id, text and label of at most at_most[v] training documents with label v.

    Only the chosen ids, which are bounded, are broadcast to the scan of the documents.
    Ids with contradicting labels, and documents without text, are left out.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out())
        .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("most")).where("label = most").drop("most")
    )
    chosen = reduce(DataFrame.union, (
        bounded_sample(known.where(F.col("label") == value), n, "doc_id") for value, n in at_most.items()
    ))
    texts = documents.select("doc_id", F.col(text).alias("text")).where("text is not null")
    return texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
