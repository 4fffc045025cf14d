"""Invented documents for the tests, with all the odd rows that the operators must take."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnopq") for _ in range(rng.randint(2, 9))) for _ in range(n))


def odd_rows(seed: int = 1) -> list[tuple]:
    """Null, empty, blank, very long, repeated and near-equal texts; null and repeated ids and sources."""
    rng = random.Random(seed)
    base = [words(rng, rng.randint(5, 120)) for _ in range(40)]
    texts = [None, "", " \t\n", "x", "é" * 30, *base, base[0], base[0], base[1] + " end", base[2][:-3], words(rng, 30_000)]
    texts += [base[3][:70] + words(rng, 10) + base[4][-90:], "a" * 400, "a" * 400, "ab" * 120]
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[6], rows[6], (7, "another text under an id that is taken " + base[5], None, "s1", None)]
    return rows + [(None, base[6], "en", "s2", 1), (None, base[6], "en", "s2", 1), (None, None, None, None, None)]


def documents(spark, rows=None):
    return spark.createDataFrame(odd_rows() if rows is None else rows, SCHEMA)
