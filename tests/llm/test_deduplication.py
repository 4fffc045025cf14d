"""SimHash groups and repeated passages against brute force over small rows."""

import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from starledger.llm import repeated_passages, simhash
from starledger.llm.graphs import local_components
from starledger.llm.repeated_passages import without_repeats
from starledger.llm.simhash import collisions, drop_near_duplicates, fingerprint_links, near_duplicates

from .helpers import documents, odd_rows, words


def plain_simhash(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ")
    parts = [w for w in low.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(parts[i : i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0


def groups(keys, linked):
    root = {k: k for k in keys}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {k: find(k) for k in keys}


def test_fingerprints_and_groups_match_brute_force(spark):
    rows = odd_rows()
    prints = {(d, t): plain_simhash(t) for d, t, *_ in rows}
    values = sorted(set(prints.values()))
    root = groups(values, [(a, b) for i, a in enumerate(values) for b in values[i:] if (a ^ b).bit_count() <= 3])
    least = {}
    for (d, _), p in prints.items():
        if d is not None:
            least[root[p]] = min(d, least.get(root[p], d))
    expected = sorted(((d, prints[d, t], least.get(root[prints[d, t]])) for d, t, *_ in rows), key=str)
    found = near_duplicates(documents(spark), 3, 3).collect()
    assert sorted(((r[0], r[1] % 2**64, r[2]) for r in found), key=str) == expected


@pytest.mark.parametrize("max_bits", [1, 2, 3, 4])
def test_links_connect_what_lies_within_the_distance(spark, max_bits):
    rng = random.Random(max_bits)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values)[:30]:
        for _ in range(4):
            v ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            values.add(v)
    near = groups(values, [(a, b) for a in values for b in values if (a ^ b).bit_count() <= max_bits])
    signed = lambda v: v - (v >> 63 << 64)
    table = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    links = [(r.a % 2**64, r.b % 2**64) for r in fingerprint_links(table, max_bits).collect()]
    assert groups(values, links) == near


def test_crowded_regions_are_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE_VARIANTS", 3000)
    monkeypatch.setattr(simhash, "STEP", 700)
    test_links_connect_what_lies_within_the_distance(spark, 3)


def test_memory_stays_bounded_for_many_near_copies():
    rng = np.random.default_rng(3)
    flips = np.uint64(1) << rng.integers(0, 64, (20_000, 6)).astype(np.uint64)
    prints = np.unique(np.uint64(0x0123456789ABCDEF) ^ np.bitwise_xor.reduce(flips[:, : 3], axis=1))
    parts, found = 10, []
    tracemalloc.start()
    for part in range(parts):
        found.append(np.array(collisions(prints, 0, 1, part, parts, 3)))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(prints) > 14_000 and most < 200 << 20
    # Nearly all copies lie in one half of the space, so the links of that region join nearly all.
    a, b = np.searchsorted(prints, np.concatenate(found, axis=1))
    assert np.bincount(local_components(len(prints), a, b)).max() > 0.9 * len(prints)


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(21)
    rows = odd_rows()
    # Unrelated texts under one id, and near copies without any id.
    rows += [(7, words(rng, 50), "en", "s1", 0) for _ in range(3)]
    long = words(rng, 3000)
    rows += [(None, long + end, "en", "s1", 0) for end in ("", " a", " b", " c d", " e")]
    prints = [plain_simhash(t) for _, t, *_ in rows]
    values = sorted(set(prints))
    root = groups(values, [(a, b) for i, a in enumerate(values) for b in values[i:] if (a ^ b).bit_count() <= 3])
    assert len({root[p] for p in prints[-5:]}) == 1 < len(set(prints[-5:]))
    least = {}
    for (d, *_), p in zip(rows, prints):
        least[root[p]] = min(float("inf") if d is None else d, least.get(root[p], float("inf")))
    kept = drop_near_duplicates(documents(spark, rows), 3, 3)
    assert kept.columns == documents(spark).columns
    found = [(root[plain_simhash(r.text)], float("inf") if r.doc_id is None else r.doc_id) for r in kept.collect()]
    assert sorted(found) == sorted(least.items())
    assert drop_near_duplicates(documents(spark, []), 3, 3).count() == 0


def plain_repeats(rows, length):
    owner = defaultdict(lambda: float("inf"))
    texts = [((float("inf") if d is None else d), (t or "").encode()) for d, t, *_ in rows]
    for d, t in texts:
        for i in range(len(t) - length + 1):
            owner[t[i : i + length]] = min(owner[t[i : i + length]], d)
    out = []
    for (d, t), row in zip(texts, rows):
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if owner[t[i : i + length]] < d:
                gone[i : i + length] = b"\1" * length
        out.append((row[0], len(t), sum(gone), bytes(gone).replace(b"\0", b" ").split().__len__(), bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("length", [24, 50])
def test_repeated_passages_match_brute_force(spark, length):
    rng = random.Random(9)
    passage = words(rng, 40)
    rows = odd_rows()
    for i in range(100, 180):
        a = rng.randint(0, 150)
        rows.append((i, words(rng, 9) + " " + passage[a : a + rng.randint(20, 90)] + words(rng, 5), None, None, 0))
    found = without_repeats(documents(spark, rows), length=length).collect()
    digest = [(r.doc_id, r.n_bytes, sum(x.end - x.start for x in r.removed), len(r.removed), bytes(r.kept)) for r in found]
    assert sorted(digest, key=str) == plain_repeats(rows, length)


@pytest.mark.parametrize("key", [None, 7])
def test_passages_of_another_partition_leave_all_documents_that_share_an_id(spark, monkeypatch, key):
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", 64)
    rng = random.Random(12)
    passage = words(rng, 30)
    holder = [(1, words(rng, 5) + " " + passage, None, None, 0)]
    others = [(key, f"{words(rng, 8)} {passage} {words(rng, 8)}", None, None, 0) for _ in range(12)]
    table = documents(spark, spark.sparkContext.parallelize([holder, others], 2).flatMap(list))
    found = without_repeats(table).collect()
    digest = [(r.doc_id, r.n_bytes, sum(x.end - x.start for x in r.removed), len(r.removed), bytes(r.kept)) for r in found]
    assert sorted(digest, key=str) == plain_repeats(holder + others, 50)


def test_repeated_passages_of_an_empty_table(spark):
    assert without_repeats(documents(spark, [])).count() == 0
