"""Near-duplicate documents by SimHash: fingerprints of word shingles, linked when few bits differ."""

from __future__ import annotations

from itertools import combinations
from math import ceil, log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .graphs import connected_components, local_components

#: Distinct fingerprints that one region of the search should start from.
REGION_SIZE = 4096
#: Variants that one task compares at a time, at most about; variants made at a time.
#: An ordinary region has up to 2.2 million (530 a fingerprint), so only crowded ones are dealt out.
SLICE_VARIANTS, STEP = 3_000_000, 1 << 20


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Words are what ASCII white space separates, with A-Z lowered.  Every run
    of shingle_words words counts, repeats included; a shorter text is one
    shingle, a text without words (or null) has fingerprint 0.  A bit is set
    if more than half of the shingles' XXH64 values (seed 42) have it set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n, counts = max(1, len(words) - shingle_words + 1), np.zeros(64, dtype=np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for at in range(0, n, 1 << 16):
        block = words[at : min(n, at + (1 << 16)) + shingle_words - 1]
        shingles = zip(*(block[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.fromiter((digest(join(s), 42) for s in shingles), dtype=np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.int64)[0])


def with_fingerprint(documents: DataFrame, shingle_words: int, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """The documents with their SimHash in a column of longs."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return documents.withColumn(into, hashed(text))


def _flips(max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit patterns that variants differ by: (near, far).

    near: all patterns of at most half the distance, rounded down.  far, for
    an odd distance 2h + 1: the patterns of h + 1 bits within one half of the
    word.  Of 2h + 1 differing bits, h + 1 lie in one half, so these are enough.
    """
    h = max_bits // 2
    mask = lambda bits: sum(1 << b for b in bits)
    near = [mask(c) for k in range(h + 1) for c in combinations(range(64), k)]
    far = [mask(c) for half in (range(32), range(32, 64)) for c in combinations(half, h + 1)] if max_bits % 2 else []
    return np.array(near, dtype=np.uint64), np.array(far, dtype=np.uint64)


def collisions(prints: np.ndarray, region: int, lead: int, part: int, parts: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a variant in this region, of those variants whose hash falls to this part.

    The variants are made in steps, and those of other parts dropped at once, so
    memory depends on the part's own variants, however many near copies there are.
    """
    near, far = _flips(max_bits)
    shift, even = np.uint64(64 - lead), np.bitwise_count(prints) % 2 == 0
    away = (prints >> shift) ^ np.uint64(region)
    variants, members, outer = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, bool)]
    for flips, who, is_far in ((near, np.ones(len(prints), dtype=bool), False), (far, even, True)):
        for pattern in np.unique(away[who]):
            masks = flips[flips >> shift == pattern]
            at = np.flatnonzero(who & (away == pattern))
            step = max(1, STEP // max(1, len(masks)))
            for some in (at[i : i + step] for i in range(0, len(at), step)):
                made = (prints[some, None] ^ masks[None, :]).ravel()
                mine = np.flatnonzero((made * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts) == part)
                variants.append(made[mine])
                members.append(some[mine // len(masks)])
                outer.append(np.full(len(mine), is_far))
    variants, members, outer = map(np.concatenate, (variants, members, outer))
    order = np.lexsort((outer, variants))
    variants, members, outer = variants[order], members[order], outer[order]
    first = np.flatnonzero(np.r_[True, variants[1:] != variants[:-1]][: len(variants)])
    centre = np.repeat(first, np.diff(np.r_[first, len(variants)]))
    use = ~outer[centre] & (members[centre] != members)
    a, b = members[centre][use], members[use]
    close = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
    root = local_components(len(prints), a[close], b[close])
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return prints[linked], prints[root[linked]]


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within max_bits of each other, directly or over others.

    Meet in the middle: every fingerprint emits its variants within half the
    distance, and fingerprints that share a variant collide.  For an odd
    distance, those with an even number of set bits go one bit further.  Two
    of these that collide at their outermost variants may lie one bit too far
    apart, but each is near enough to any other member of the collision.  So a
    collision links its members to one of the others: as many links as members,
    and no candidate that fails the check of the distance.

    Variants are not shuffled one by one.  A region holds all variants with the
    same leading bits; a fingerprint is sent to the regions it reaches and its
    variants are made there.  A region crowded by near copies is dealt to several
    tasks, by a hash of the variants, so that each has a bounded number of them.
    """
    count = fingerprints.count()
    lead = min(20, max(1, ceil(log2(max(2, count / REGION_SIZE)))))
    near, far = _flips(max_bits)

    def reach(flips: np.ndarray) -> Column:
        """How the leading bits of variants differ from the fingerprint's, and how many variants do so."""
        return F.array(*(F.struct(F.lit(int(x)).alias("away"), F.lit(int(n)).alias("variants")) for x, n in zip(*np.unique(flips >> np.uint64(64 - lead), return_counts=True))))

    top = F.shiftrightunsigned("fingerprint", 64 - lead)
    reached = F.when(F.bit_count("fingerprint") % 2 == 0, reach(np.concatenate([near, far]))).otherwise(reach(near))
    sent = fingerprints.select("fingerprint", F.explode(reached).alias("to")).select("fingerprint", top.bitwiseXOR(F.col("to.away").cast("long")).alias("region"), "to.variants")
    crowded = sent.groupBy("region").agg(F.ceil(F.sum("variants") / SLICE_VARIANTS).cast("int").alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    dealt = sent.join(F.broadcast(crowded), "region", "left").select("fingerprint", "region", parts.alias("parts"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))

    def collide(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        a, b = collisions(prints, *(int(x) for x in (rows["region"].iloc[0], lead, rows["part"].iloc[0], rows["parts"].iloc[0], max_bits)))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.groupBy("region", "part").applyInPandas(collide, "a long, b long")


def fingerprint_groups(documents: DataFrame, shingle_words: int, max_bits: int, text: str, key: str) -> tuple[DataFrame, DataFrame]:
    """(key, fingerprint) of every document, and (fingerprint, least, root) of every fingerprint.

    least is the smallest key with that fingerprint.  root, the smallest
    fingerprint reachable over links, tells the groups apart whatever their keys.
    """
    prints = with_fingerprint(documents.select(key, text), shingle_words, text).select(key, "fingerprint").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("least")).checkpoint()
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    return prints, distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")
    )


def near_duplicates(documents: DataFrame, shingle_words: int, max_bits: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, fingerprint (long) and component_id.

    Documents whose fingerprints differ in at most max_bits bits are linked;
    component_id is the smallest key reachable over links, a document's own
    included.  Null keys are ignored in that minimum, so it is null only if no
    document of the component has a key.  Texts without words share
    fingerprint 0 and are linked like any others; repeated rows are returned
    as often as they occur.  An empty table gives no rows.
    """
    prints, grouped = fingerprint_groups(documents, shingle_words, max_bits, text, key)
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(grouped.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The documents less all but one of each near-duplicate group: one with the smallest doc_id stays.

    Exactly one row of each group stays, also where groups share a doc_id, a
    doc_id is repeated within a group, or a whole group lacks ids.
    """
    prints, grouped = fingerprint_groups(documents, shingle_words, max_bits, "text", "doc_id")
    first = F.min(F.struct(F.col("least").isNull(), F.col("least").alias("doc_id"), "fingerprint")).alias("first")
    kept = grouped.groupBy("root").agg(first).select("first.doc_id", "first.fingerprint").checkpoint()
    copies = prints.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("copies"))
    lacking = kept.where("doc_id is null").withColumn("copies", F.lit(None).cast("long"))
    kept = kept.join(copies, "doc_id").select("doc_id", "fingerprint", "copies").union(lacking).checkpoint()
    found = documents.join(kept.where("copies = 1"), "doc_id", "left_semi").select(documents.columns)
    # An id that several rows have, or none, doesn't tell which row to keep: the fingerprint does.
    unclear = kept.where("copies is null or copies > 1").select("doc_id", "fingerprint")
    if unclear.isEmpty():
        return found
    rest = documents.join(unclear.select("doc_id"), "doc_id", "left_semi").select(documents.columns).union(documents.where("doc_id is null"))
    same = F.expr("d.doc_id <=> r.doc_id and d.`its fingerprint` = r.fingerprint")
    again = with_fingerprint(rest, shingle_words, into="its fingerprint").alias("d").join(unclear.alias("r"), same, "left_semi")
    return found.union(again.dropDuplicates(["doc_id", "its fingerprint"]).select(documents.columns))
