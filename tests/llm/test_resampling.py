"""Importance resampling against its definition, with ties, odd rows and small blocks of the sort."""

import hashlib
import random
import re
from collections import Counter
from math import floor, log
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from starledger.llm import resampling
from starledger.llm.resampling import importance_ranks, radix_sorted, resampled

from .helpers import documents, odd_rows, words


def features(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return found, [crc32(" ".join(found[i : i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(found) - k + 1)]


def plain(rows, target):
    corpus, wanted = Counter(), Counter()
    for _, text, *_ in rows:
        corpus.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    everything, sought = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: floor(1000 * log((wanted[b] + 1) * (everything + 10_000) / ((corpus[b] + 1) * (sought + 10_000))))
    out = []
    for doc_id, text, *_ in rows:
        found, buckets = features(text)
        weight = sum(map(gain, buckets))
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(buckets), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), len(found)])
    enough = sorted((r for r in out if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    ranks = {id(r): i + 1 for i, r in enumerate(enough[: 5 * len(enough) // 100])}
    return sorted(((*r[:4], ranks.get(id(r))) for r in out), key=str)


@pytest.mark.parametrize("slice_bytes", [64, 1 << 20])
def test_ranks_match_their_definition(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(resampling, "SLICE_BYTES", slice_bytes)
    rng = random.Random(5)
    rows = odd_rows() + [(500 - i, words(rng, rng.randint(1, 60)).title() + ", é.", None, None, 0) for i in range(300)]
    target = [rows[60][1], rows[400 % len(rows)][1], None, "", "Some other-words"]
    table = documents(spark, rows).withColumns({"rank": F.lit("x"), "place": F.lit(1)})
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance_ranks(table, benchmark).collect()
    assert sorted(map(tuple, found), key=str) == plain(rows, target)
    drawn = {r.doc_id for r in found if r["rank"]}
    kept = resampled(table, benchmark)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == drawn != set()
    assert importance_ranks(documents(spark, []), benchmark).count() == 0


def test_rows_are_sorted_by_all_keys_and_stay_in_order_where_these_agree(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_BITS", 4)
    rng = random.Random(7)
    most = (1 << 63) - 1
    rows = [(rng.choice([-most - 1, -5, 0, 7, most]), rng.randint(-3000, 3000) // rng.choice([1, 1000]), i) for i in range(400)]
    table = spark.createDataFrame(rows, "a long, b long, i long")
    found = [(r.a, r.b, r.i) for r in sorted(radix_sorted(table, F.col("a"), F.col("b")).collect(), key=lambda r: r.place)]
    assert found == sorted(rows)
    same = radix_sorted(table.withColumn("a", F.lit(3).cast("long")).repartition(3), F.col("a")).collect()
    assert sorted(r.place for r in same) == list(range(400))
    assert radix_sorted(table.limit(0), F.col("a")).count() == 0
