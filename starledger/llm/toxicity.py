"""Toxic spans in documents, by a linear-chain conditional random field over words."""

from __future__ import annotations

import re
from array import array
from collections import Counter, defaultdict
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import labelled_sample, piece

#: Labelled documents that the field is fitted on, at most, by label; words that they share for the weights.
SAMPLE_DOCUMENTS, SAMPLE_WORDS = {1: 1000, 0: 3000}, 300_000
#: Lengths of the word beginnings that count as features beside the word itself.
BEGINNINGS = (4, 5, 6)
#: Evidence (log-likelihood ratio) and purity that make a feature a sign of toxic words.
EVIDENCE, PURITY = 13.0, 0.97
#: Words in one lane of the message passing; words scored at a time.
LANE, BLOCK_WORDS = 256, 250_000
#: Words whose own score a task remembers, at most.
CACHED_WORDS = 100_000
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def features(word: str) -> list[str]:
    """A word without its outer punctuation, in lower case, and its beginnings."""
    word = word.strip(punctuation).lower()
    return [f"={word}", *(word[:n] for n in BEGINNINGS if len(word) >= n)] if word else []


@dataclass
class ToxicField:
    """The field: a weight for each feature, a bias, and the agreement of neighbouring words."""

    weights: dict[str, float]
    bias: float
    agreement: float

    def messages(self, scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What reaches each word from those before it and from those after it, in log odds.

        scores are the words' own log odds, one document after the other; first
        marks where a document begins.  With both messages, they add up to the
        log odds that the word is toxic.
        """
        last = np.r_[first[1:], True]
        return chain_messages(scores, first, self.agreement), chain_messages(scores[::-1], last[::-1], self.agreement)[::-1]


def chain_messages(scores: np.ndarray, first: np.ndarray, agreement: float) -> np.ndarray:
    """The message that reaches each word from those before it, in log odds; 0 at the beginning of a document.

    The chain is cut into lanes that advance together.  A lane enters with what
    the one before it ended with.  As that is known only afterwards, lanes run
    again from their beginning, up to where the messages no longer change:
    influence fades along the chain within a few words.
    """
    n, t = len(scores), np.tanh(agreement / 2)
    lanes = -(-n // LANE)
    padded, starts = np.zeros(lanes * LANE), np.ones(lanes * LANE, dtype=bool)
    padded[:n], starts[:n] = scores, first
    own, inside = np.ascontiguousarray(padded.reshape(lanes, LANE).T), np.ascontiguousarray(~starts.reshape(lanes, LANE).T)
    out, entering, ending = np.full_like(own, np.inf), np.zeros(lanes), np.zeros(lanes)
    while True:
        message = entering
        for step in range(LANE):
            message = message * inside[step]
            if np.abs(message - out[step]).max() < 1e-12:
                break
            out[step] = message
            message = 2 * np.arctanh(t * np.tanh((own[step] + message) / 2))
        else:
            ending = message
        following = np.r_[0.0, ending[:-1]]
        if np.array_equal(following, entering):
            return out.T.reshape(-1)[:n]
        entering = following


def toxic_signs(documents: list[list[str]], known: dict[str, list[str]], labels: np.ndarray) -> set[str]:
    """Features that stand almost only in toxic documents, and too often for chance.

    What counts is in how many contexts (the words on both sides) a feature
    first stands in toxic documents, so copies of one document count once.
    """
    toxic, clean = Counter(), Counter()
    for words, label in zip(documents, labels):
        (toxic if label else clean).update({f for w in set(words) for f in known[w]})
    share = labels.mean()

    def evident(a: int, b: int) -> bool:
        return a >= PURITY * (a + b) and a * np.log(a / (a + b) / share) + (b * np.log(b / (a + b) / (1 - share)) if b else 0) > EVIDENCE

    signs = {f for f, a in toxic.items() if evident(a, clean[f])}
    contexts = defaultdict(set)
    for words, label in zip(documents, labels):
        missing = set(signs) if label else set()
        for before, word, after in zip(["", *words], words, [*words[1:], ""]) if label else ():
            for f in missing.intersection(known[word]):
                missing.remove(f)
                contexts[f].add((before, after))
    return {f for f in signs if evident(min(toxic[f], len(contexts[f])), clean[f])}


def fit(texts: list[str], labels: np.ndarray, rounds: int = 40, rate: float = 0.5) -> ToxicField:
    """Fit the field to labelled documents.

    Labels of words come from those of the documents: a word is toxic if it
    stands in a toxic document and shows a toxic sign.  The weights then follow the
    gradient of the field's likelihood, with steps scaled by feature.
    """
    if not len(texts) or labels.min() == labels.max():
        return ToxicField({}, -6.0, 0.0)
    shared: dict[str, str] = {}  # equal words are one object, as most words are repeated
    documents = [[shared.setdefault(w, w) for w in (w.strip(punctuation).lower() for w in WORD.findall(t))] for t in texts]
    known = {word: features(word) for word in shared}
    signs = toxic_signs(documents, known, labels)
    share = max(1, SAMPLE_WORDS // len(documents))
    index: dict[str, int] = {}
    rows, columns, truth, first = array("l"), array("l"), [], []
    for words, label in zip(documents, labels):
        # Around the first toxic sign, so that every toxic document is learned from.
        near = next((k for k, word in enumerate(words) if label and not signs.isdisjoint(known[word])), len(words) // 2)
        begin = max(0, min(near - share // 2, len(words) - share))
        for k, word in enumerate(words[begin : begin + share]):
            own = known[word]
            truth.append(bool(label) and not signs.isdisjoint(own))
            first.append(k == 0)
            for f in own:
                rows.append(len(truth) - 1)
                columns.append(index.setdefault(f, len(index)))
    rows, columns = np.array(rows), np.array(columns)
    truth, first = np.array(truth, dtype=float), np.array(first)
    weights, bias, agreement = np.zeros(len(index)), -4.0, 0.1
    seen, bias_seen, agreement_seen = np.full(len(index), 1e-6), 1e-6, 1e-6
    pairs = ~first[1:]
    agree = (truth[1:] == truth[:-1])[pairs].sum()
    for _ in range(rounds):
        scores = bias + np.bincount(rows, weights[columns], minlength=len(truth))
        before, after = ToxicField({}, bias, agreement).messages(scores, first)
        error = truth - 1 / (1 + np.exp(-(scores + before + after)))
        left, right = (scores + before)[:-1][pairs], (scores + after)[1:][pairs]
        both, either = np.exp(agreement) * (1 + np.exp(left + right)), np.exp(left) + np.exp(right)
        slope = np.bincount(columns, error[rows], minlength=len(index)) - 0.01 * weights
        seen += slope**2
        weights += rate * slope / np.sqrt(seen)
        bias_seen += error.sum() ** 2
        bias += rate * error.sum() / np.sqrt(bias_seen)
        off = agree - (both / (both + either)).sum()
        agreement_seen += off**2
        agreement = min(4.0, max(0.0, agreement + 0.2 * rate * off / np.sqrt(agreement_seen)))
    # Toxic words are rarer in whole documents than around toxic signs.
    signal = sum(not signs.isdisjoint(known[word]) for words, label in zip(documents, labels) if label for word in words)
    odds = lambda toxic, all_words: np.log((toxic + 1) / (all_words - toxic + 1))
    bias += min(0.0, odds(signal, sum(map(len, documents))) - odds(truth.sum(), len(truth)))
    return ToxicField({f: float(weights[i]) for f, i in index.items() if abs(weights[i]) > 0.05}, float(bias), float(agreement))


def score_texts(texts: pd.Series, field: ToxicField) -> pd.DataFrame:
    """Score and toxic spans of each text; see with_toxicity."""
    weights, known = field.weights, {}

    def own_score(word: str) -> float:
        if len(known) >= CACHED_WORDS:
            known.clear()
        known[word] = score = field.bias + sum(weights.get(f, 0.0) for f in features(word))
        return score

    scores, spans = np.zeros(len(texts)), [[] for _ in texts]
    block, counts = [], []

    def finish() -> None:
        values = np.array(block)
        starts = np.r_[0, np.cumsum([c for _, c in counts])[:-1]].astype(int)
        first = np.zeros(len(values), dtype=bool)
        first[starts] = True
        before, after = field.messages(values, first)
        chance = 1 / (1 + np.exp(-(values + before + after)))
        for (row, count), at, most in zip(counts, starts, np.maximum.reduceat(chance, starts)):
            scores[row] = most
            if most >= 0.5:
                toxic = chance[at : at + count] >= 0.5
                for word, is_toxic, p in zip(WORD.finditer(texts.iloc[row]), toxic, chance[at : at + count]):
                    if is_toxic:
                        spans[row].append({"start": word.start(), "end": word.end(), "score": float(p)})
        block.clear()
        counts.clear()

    for row, text in enumerate(texts):
        words = WORD.findall(text or "")
        if words:
            block.extend([known[w] if w in known else own_score(w) for w in words])
            counts.append((row, len(words)))
            if len(block) >= BLOCK_WORDS:
                finish()
    if counts:
        finish()
    return pd.DataFrame({"score": scores, "spans": spans})


def with_toxicity(documents: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """The documents with a column toxicity: score (0 to 1) and spans of toxic words (start, end, score; in code points).

    The field is fitted on pieces of a bounded sample of labelled documents, never on
    held out ones, and then tags every word of every text.  A document's score is
    that of its most certainly toxic word.  Null texts and texts without words
    score 0.  Without labels of both kinds nothing is toxic.
    """
    sample = labelled_sample(documents, labels, "toxic", SAMPLE_DOCUMENTS, text).select("doc_id", piece("text").alias("text"), "label").toPandas().sort_values("doc_id")
    field = fit(sample["text"].tolist(), sample["label"].to_numpy())

    @F.pandas_udf("score double, spans array<struct<start: int, end: int, score: double>>")
    def tagged(texts: pd.Series) -> pd.DataFrame:
        return score_texts(texts, field)

    return documents.withColumn("toxicity", tagged(text))
