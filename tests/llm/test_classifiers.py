"""Quality, toxicity and personal data: held-out accuracy, and a plain form of the fixed patterns."""

import os
import re
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starledger.llm import personal_data, quality
from starledger.llm.personal_data import pattern_spans, redacted, with_personal_data, without_personal_data
from starledger.llm.quality import with_quality
from starledger.llm.samples import held_out
from starledger.llm.toxicity import chain_messages, with_toxicity

from .helpers import documents


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def shares(scored, labels, label, score, least):
    rows = scored.select("doc_id", score.alias("score")).join(labels, "doc_id").where(held_out()).select(label, "score").collect()
    yes = [r.score >= least for r in rows if r[0] == 1]
    no = [r.score >= least for r in rows if r[0] == 0]
    return sum(yes) / len(yes), sum(no) / len(no)


def test_toxicity_of_held_out_documents(tables):
    found, wrong = shares(with_toxicity(*tables), tables[1], "toxic", F.col("toxicity.score"), 0.5)
    # About a tenth of the documents labelled toxic hold no word that tells them from others.
    assert found > 0.85 and wrong < 0.01


def test_quality_of_held_out_documents(tables):
    kept, wrong = shares(with_quality(*tables), tables[1], "quality", F.col("quality"), 0.3)
    assert kept > 0.98 and wrong < 0.1


def test_odd_rows_are_scored(spark):
    odd = documents(spark)
    labels = odd.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"), F.lit(1).alias("quality"))
    for scored, score in ((with_toxicity(odd, labels), "toxicity.score"), (with_quality(odd, labels.limit(0)), "quality")):
        assert scored.count() == odd.count()
        assert scored.where(f"{score} is null or {score} < 0 or {score} > 1").isEmpty()
    assert with_toxicity(odd.limit(0), labels.limit(0)).count() == 0
    assert with_quality(odd.limit(0), labels.limit(0)).count() == 0


def test_messages_give_exact_marginals():
    rng = np.random.default_rng(2)
    scores, agreement = rng.normal(0, 2, 9), 1.3
    total, toxic = 0.0, np.zeros(9)
    for state in range(2**9):
        y = np.array([state >> i & 1 for i in range(9)])
        joined = (y[1:] == y[:-1]) & (np.arange(1, 9) != 4)  # a document begins at word 4
        weight = np.exp((scores * y).sum() + agreement * joined.sum())
        total += weight
        toxic += weight * y
    first = np.isin(np.arange(9), [0, 4])
    odds = scores + chain_messages(scores, first, agreement) + chain_messages(scores[::-1], np.r_[first[1:], True][::-1], agreement)[::-1]
    assert np.allclose(1 / (1 + np.exp(-odds)), toxic / total)


#: Personal data made up for the test.
TEXTS = [
    None, "", "no digits", "a" * 300_000, "1" * 300_000, "@" * 1000, "mail a.b@c.de, x@y and a@b.c+d@e.f or é@f.org a@@b.de -@-.-",
    "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.004 1.2.3", "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111 5",
    "call +49 (30) 1234-5678 or +1 23 or +49 (30) 1234-5678 4111111111111111", "1.1.1.1@x.de +12345678901@y.z",
]


def plain_spans(text):
    """The patterns as regular expressions that search from every place."""
    digits = lambda t: [int(c) for c in t if c in "0123456789"]

    def luhn(t):
        d = digits(t)[::-1]
        return 14 <= len(d) <= 19 and (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", luhn),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(digits(t)) <= 15),
    ]
    return sorted((m.start(), kind, m.end()) for kind, (rule, check) in enumerate(rules) for m in re.finditer(rule, text) if check(m[0]))


def test_patterns_match_their_plain_form():
    rng = np.random.default_rng(4)
    made = ["".join(rng.choice(list("ab1234567890.+- @()"), 60)) for _ in range(3000)]
    for text in [*made, *(t for t in TEXTS if t is not None and len(t) < 2000)]:
        assert pattern_spans(text) == plain_spans(text), text


def test_personal_data_is_found_and_replaced(spark):
    table = documents(spark, [(i, t, None, None, None) for i, t in enumerate(TEXTS)])
    found = with_personal_data(table).withColumn("clean", redacted("text", "personal_data")).orderBy("doc_id").collect()
    for row in found:
        fixed = [(s.start, personal_data.KINDS.index(s.kind), s.end) for s in row.personal_data if s.pattern]
        assert fixed == (pattern_spans(row.text) if row.text else [])
    assert found[6].clean.startswith("mail [EMAIL], x@y and [EMAIL][EMAIL] or é@f.org")
    assert [found[i].clean for i in range(4)] == TEXTS[:4]
    assert [r.text for r in without_personal_data(table).orderBy("doc_id").collect()] == [r.clean for r in found]
    assert with_personal_data(table.limit(0)).count() == 0


def test_a_repeated_number_takes_the_label_of_its_other_place():
    model = personal_data.SkipChainField({"n11": np.array([0, 0, 0, 0, 1.0]), "s+9": np.array([0, 0, 0, 0, 6.0])}, np.zeros((5, 5)), 4.0)
    chances = lambda text: [w := personal_data.Words(), w.add(0, text), model.chances(w)][2]
    assert chances("reach +15550001111 or write to 15550001111 soon")[1, 4] > chances("write to 15550001111 soon")[0, 4] + 0.2


def test_spans_are_given_for_every_text():
    assert personal_data.find_spans(pd.Series([None, ""]), personal_data.fit([])) == [[], []]


def test_skips_and_chains_give_exact_chances_without_loops():
    rng = np.random.default_rng(6)
    words = personal_data.Words()
    words.add(0, "a1 b2 and then c3 a1")
    names = sorted({f for fs in words.features for f in fs})
    model = personal_data.SkipChainField({f: rng.normal(0, 1, 5) for f in names}, rng.normal(0, 1, (5, 5)), 1.5)
    words.skip = [(1, 2)]  # joins the two chains into one without a loop
    own = np.array([sum(model.weights[f] for f in fs) for fs in words.features])
    total = np.zeros((len(own), 5))
    for state in product(range(5), repeat=len(own)):
        weight = own[range(len(own)), state].sum() + sum(model.steps[state[a], state[b]] for a, b in words.chain) + sum(1.5 * (state[a] == state[b]) for a, b in words.skip)
        total[range(len(own)), state] += np.exp(weight)
    assert words.chain == [(0, 1), (2, 3)]
    assert np.allclose(model.chances(words), total / total.sum(axis=1, keepdims=True), atol=0.01)


def test_additive_scores_are_sums_of_table_entries():
    rng = np.random.default_rng(9)
    values = rng.normal(0, 1, (3000, 3))
    labels = (values[:, 0] + values[:, 1] * values[:, 2] + rng.normal(0, 0.3, 3000) > 0).astype(float)
    model = quality.fit(values, labels)
    for row, score in zip(values[:200], model.score(values[:200])):
        odds = model.base + sum(table[sum(row[c] >= edge for edge in edges)] for c, (edges, table) in enumerate(zip(model.edges, model.tables)))
        odds += sum(table[sum(row[a] >= e for e in model.pair_edges[a]), sum(row[b] >= e for e in model.pair_edges[b])] for (a, b), table in model.pairs.items())
        assert abs(1 / (1 + np.exp(-odds)) - score) < 1e-9
    assert ((model.score(values) > 0.5) == labels).mean() > 0.8
