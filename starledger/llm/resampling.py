"""Documents drawn to resemble a target: importance weights from hashed features, and ranks by a distributed radix sort."""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Longest run of words that is a feature; bytes of text that are cut into words at a time.
LONGEST, SLICE_BYTES = 3, 1 << 20
#: Bits of the key that one pass sorts by; rows of one block, as a power of two.
DIGIT_BITS, BLOCK_BITS = 12, 20
#: Every byte as words see it: A-Z lowered, other ASCII than digits and letters a space.
FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
SIGN = -(1 << 63)


def feature_hashes(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """(words, hashes of the features that end in them) for one slice of the text after the other.

    Features are all runs of 1 to 3 words, joined by a space.  Their CRC-32
    continues from that of the run without its last word.
    """
    before, at = [], 0
    while at < len(text):
        end = text.find(b" ", at + SLICE_BYTES)
        end = len(text) if end < 0 else end
        words = text[at:end].split()
        run = before + words
        following, hashes, found = [b" " + w for w in run], list(map(crc32, run)), []
        for length in range(1, LONGEST + 1):
            found += hashes[max(0, len(before) + 1 - length) :]
            hashes = list(map(crc32, following[length:], hashes))
        yield len(words), np.array(found, dtype=np.int64)
        before, at = run[1 - LONGEST :], end


def bucket_counts(texts: DataFrame, text: str, buckets: int) -> np.ndarray:
    """Features of all texts in each bucket of their hash; every task sends one short table."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for content in batch["text"]:
                for _, hashes in feature_hashes((content or b"").translate(FOLDED)):
                    total += np.bincount(hashes % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "features": total[used]})

    found = texts.select(F.col(text).cast("binary").alias("text")).mapInPandas(counted, "bucket long, features long")
    total = np.zeros(buckets, dtype=np.int64)
    for row in found.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        total[row.bucket] = row.features
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature adds to a document's weight, by bucket: how much likelier the target has it, in thousandths of e-folds."""
    all_corpus, all_target, n = int(corpus.sum()), int(target.sum()), len(corpus)
    ratio = lambda s, t: (t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))
    return np.array([floor(1000 * log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """The rows with new places, ordered by the digit; rows with equal digits keep their order.

    A row's destination is the number of rows with a smaller digit, and of those
    with its own digit in earlier blocks and before it in its block.  The first
    two are sums over the counts of digits by block, so the rows move once, to
    the task of their block.
    """
    placed = rows.withColumns({"digit": digit, "block": F.shiftright("place", BLOCK_BITS)})
    counts = placed.groupBy("digit", "block").agg(F.count("*").alias("n"))
    first = Window.unboundedPreceding
    smaller = F.coalesce(F.sum("n").over(Window.orderBy("digit").rowsBetween(first, -1)), F.lit(0))
    digits = counts.groupBy("digit").agg(F.sum("n").alias("n")).select("digit", smaller.alias("smaller"))  # one row for each value of the digit
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy("digit").orderBy("block").rowsBetween(first, -1)), F.lit(0))
    starts = counts.join(F.broadcast(digits), "digit").select("digit", "block", (F.col("smaller") + earlier).alias("start"))
    inside = F.row_number().over(Window.partitionBy("block", "digit").orderBy("place"))
    return placed.join(starts, ["digit", "block"]).withColumn("place", F.col("start") + inside - 1).drop("digit", "block", "start")


def radix_sorted(rows: DataFrame, *keys: Column) -> DataFrame:
    """The rows with their place, from 0, in the order of the keys (longs, the first decides most).

    Passes go from the last digit of the last key to the first of the first.
    Leading bits that all rows share need no pass.  Rows with equal keys keep
    the order of the table.  Every pass is written to the checkpoint folder.
    """
    unsigned = [key.bitwiseXOR(F.lit(SIGN)) for key in keys]
    bounds = rows.agg(*(f(key) for key in keys for f in (F.min, F.max))).first()
    rows = rows.withColumns({"place": F.monotonically_increasing_id(), **{f"key{i}": key for i, key in enumerate(unsigned)}}).checkpoint()
    for i in reversed(range(len(keys))):
        low, high = (bound or 0 for bound in bounds[2 * i : 2 * i + 2])
        bits = (low ^ high).bit_length() if (low < 0) == (high < 0) else 64
        for shift in range(0, max(bits, i == 0), DIGIT_BITS):  # at least one pass, so that places are gapless
            rows = counting_pass(rows, F.shiftrightunsigned(f"key{i}", shift).bitwiseAND((1 << DIGIT_BITS) - 1)).checkpoint()
    return rows.drop(*(f"key{i}" for i in range(len(keys))))


def importance_ranks(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42, key: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """One row per document: key, n_features, weight, score and rank.

    weight says how much likelier the document's words, and runs of two and
    three, are in the target than in the documents.  score adds seeded noise, so
    that the highest scores are a sample drawn by weight without replacement.
    Of the documents with at least least_words words, percent (rounded down)
    are drawn; they have ranks from 1, highest score first, ties to the smaller
    key, a null key last.  All others have no rank.

    Null and empty texts have no features and weight 0.  Null keys share the
    noise of an empty one; repeated rows are rows like others.  An empty table
    gives no rows, and an empty target weighs documents against even chances.
    """
    gains = bucket_gains(bucket_counts(documents, text, buckets), bucket_counts(target, target_text, buckets))

    @F.pandas_udf("words long, features long, weight long")
    def weighed(texts: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(texts), 3), dtype=np.int64)
        for row, content in enumerate(texts):
            for words, hashes in feature_hashes((content or b"").translate(FOLDED)):
                out[row] += words, len(hashes), gains[hashes % buckets].sum()
        return pd.DataFrame(out, columns=["words", "features", "weight"])

    drawn = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8)
    noise = F.floor(-1000 * F.log(-F.log((F.conv(drawn, 16, 10).cast("long") + 0.5) / float(1 << 32))))
    scored = (
        documents.select(F.col(key).alias("id"), weighed(F.col(text).cast("binary")).alias("found"))
        .select("id", "found.*").withColumn("score", F.col("weight") + noise).checkpoint()
    )
    enough = scored.where(F.col("words") >= least_words)
    last = (1 << 63) - 1
    ordered = radix_sorted(enough, -F.col("score"), F.coalesce(F.col("id").cast("long"), F.lit(last)))
    rank = F.when(F.col("place") < enough.count() * percent // 100, F.col("place") + 1)
    rest = scored.where(F.col("words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ordered.withColumn("rank", rank).drop("place").unionByName(rest).select(
        F.col("id").alias(key), F.col("features").alias("n_features"), "weight", "score", "rank"
    )


def resampled(documents: DataFrame, target: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents drawn by importance_ranks, with all their columns; rows that share a drawn key all come."""
    drawn = importance_ranks(documents, target, key=key, **options).where("rank is not null").select(F.col(key).alias("drawn key"))
    return documents.join(drawn, F.col(key).eqNullSafe(F.col("drawn key")), "left_semi")
