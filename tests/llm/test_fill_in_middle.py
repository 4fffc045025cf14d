"""Filling in the middle: cuts against a plain tokenizer, and exact round trips."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from starledger.llm import fill_in_middle
from starledger.llm.fill_in_middle import CutIndex, infilled, restored

from .helpers import documents, odd_rows, words

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def test_cuts_match_a_plain_tokenizer(monkeypatch):
    rng = random.Random(6)
    for block in (1, 3, 8, 4096):
        monkeypatch.setattr(fill_in_middle, "BLOCK", block)
        monkeypatch.setattr(fill_in_middle, "SEGMENT", block * 5)
        for _ in range(200):
            text = "".join(rng.choice("ab é漢😀 \n\t ") for _ in range(rng.randint(0, 60)))
            index, ends = CutIndex(text.encode()), [0, *(m.end() for m in UNIT.finditer(text))]
            assert index.units == len(ends) - 1
            assert [index.cut(n) for n in range(len(ends))] == ends


def plain(doc_id, text):
    """Everything that the operator returns, by its definition."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_rewritten_and_restored(spark):
    rng = random.Random(4)
    rows = odd_rows() + [(1000 + i, words(rng, rng.randint(1, 60)) + rng.choice(["", " ", "\n\n", " é<", "<P"]), None, None, 0) for i in range(200)]
    rows += [(2000 + i, f"a {mark} b", None, None, 0) for i, mark in enumerate(["<P>", "<S>", "<M>"] * 4)]
    found = infilled(documents(spark, rows).withColumn("first", F.lit(1))).select("doc_id", "text", "infilled", restored(F.col("infilled.text"), F.col("infilled.form")).alias("again")).collect()
    assert sorted(((r.doc_id, *r.infilled) for r in found), key=str) == sorted(((d, *plain(d, t)) for d, t, *_ in rows), key=str)
    assert all(r.again == (r.text or "") for r in found)
    assert {r.infilled.form for r in found} == {"plain", "psm", "spm"}
    assert infilled(documents(spark, [])).count() == 0
