"""Personal data in documents: fixed patterns, and a skip-chain conditional random field for what they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import bounded_sample, piece

KINDS = ("email", "ip", "card", "phone")
#: Documents with digits or an @ that the field is fitted on, at most.
SAMPLE_DOCUMENTS = 4000
#: Certainty that a word must reach to be tagged beyond the fixed patterns; rounds of message passing.
CERTAIN, ROUNDS = 0.9, 12

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CANDIDATE = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*")
SOME = re.compile("[0-9@]")
DIGITS, LETTERS, CORE = re.compile("[0-9]+"), re.compile(r"[^\W\d_]+"), re.compile(r"[\W_]+")


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each reaches back to the last address, @ or character it can't contain."""
    free, at = 0, text.find("@")
    while at >= 0:
        head = text[free:at]
        start = free + len(head.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the fixed patterns find, in order; matches that fail their check are dropped."""
    found = [(a, 0, b) for a, b in emails(text)]
    digits = lambda m: "".join(DIGITS.findall(m[0]))
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if m.end() - m.start() >= 14 and 14 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return sorted(found)


def features(word: str, before: str, after: str) -> list[str]:
    """Shape of a word and of its neighbours: digits as 9, letters as a."""
    shape = lambda w: LETTERS.sub("a", DIGITS.sub("9", w))[:20]
    return [f"s{shape(word)}", f"n{sum(map(len, DIGITS.findall(word)))}", f"b{shape(before)}", f"a{shape(after)}", f"w{before.lower()[-12:]}"]


@dataclass
class Words:
    """The words of some texts that can be personal data, with their links.

    A word without digits and @ never is, so the chain falls apart there:
    only candidates that follow each other are linked.  Skips link a
    candidate to the last one of the same document that is the same but for
    case and punctuation.
    """

    row: list[int] = field(default_factory=list)
    start: list[int] = field(default_factory=list)
    end: list[int] = field(default_factory=list)
    features: list[list[str]] = field(default_factory=list)
    chain: list[tuple[int, int]] = field(default_factory=list)
    skip: list[tuple[int, int]] = field(default_factory=list)

    def add(self, row: int, text: str) -> None:
        last: dict[str, int] = {}
        for found in CANDIDATE.finditer(text):
            a, b, k = found.start(), found.end(), len(self.row)
            before, after = text[max(0, a - 40) : a].split(), text[b : b + 40].split()
            if k and self.row[-1] == row and not text[self.end[-1] : a].strip():
                self.chain.append((k - 1, k))
            core = CORE.sub("", found[0]).lower()
            if len(core) >= 4:
                if core in last:
                    self.skip.append((last[core], k))
                last[core] = k
            self.row.append(row)
            self.start.append(a)
            self.end.append(b)
            self.features.append(features(found[0], before[-1] if before else "", after[0] if after else ""))


@dataclass
class SkipChainField:
    """Weights of features by label, of neighbouring labels, and of equal labels across a skip; label 0 is no personal data."""

    weights: dict[str, np.ndarray]
    steps: np.ndarray
    agreement: float

    def chances(self, words: Words) -> np.ndarray:
        """The chance of each label for each word, by loopy message passing over chain and skips."""
        n, zero = len(words.row), np.zeros(len(KINDS) + 1)
        own = np.array([sum((self.weights.get(f, zero) for f in fs), zero) for fs in words.features]).reshape(n, -1)
        pairs = np.array([*words.chain, *words.skip], dtype=np.int64).reshape(-1, 2)
        ties = np.concatenate([np.repeat(self.steps[None], len(words.chain), 0), np.repeat(self.agreement * np.eye(len(zero))[None], len(words.skip), 0)])
        source, target = np.r_[pairs[:, 0], pairs[:, 1]], np.r_[pairs[:, 1], pairs[:, 0]]
        ties, back = np.exp(np.concatenate([ties, ties.transpose(0, 2, 1)])), np.r_[np.arange(len(pairs)) + len(pairs), np.arange(len(pairs))]
        messages = np.zeros((len(source), len(zero)))
        for _ in range(ROUNDS if len(source) else 0):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = belief[source] - messages[back]
            sent = np.exp(sent - sent.max(axis=1, keepdims=True))
            new = np.log(np.einsum("ea,eab->eb", sent, ties))
            messages = (messages + new - new.max(axis=1, keepdims=True)) / 2
        np.add.at(own, target, messages)
        chance = np.exp(own - own.max(axis=1, keepdims=True))
        return chance / chance.sum(axis=1, keepdims=True)


def fit(texts: list[str], rounds: int = 80, rate: float = 0.5) -> SkipChainField:
    """Fit the field by pseudo-likelihood: each word's label given those of its neighbours and skips.

    The fixed patterns label the words, so the field learns how what they find
    looks and where it stands.
    """
    words, labels = Words(), []
    for row, text in enumerate(texts):
        words.add(row, text)
        spans = pattern_spans(text)
        for a, b in zip(words.start[len(labels) :], words.end[len(labels) :]):
            labels.append(next((kind + 1 for start, kind, end in spans if start < b and a < end), 0))
    count = len(KINDS) + 1
    steps, agreement, index = np.zeros((count, count)), 1.0, {}
    if not labels:
        return SkipChainField({}, steps, agreement)
    truth = np.eye(count)[labels]
    rows = np.repeat(np.arange(len(labels)), [len(f) for f in words.features])
    columns = np.array([index.setdefault(f, len(index)) for fs in words.features for f in fs])
    chain, skip = (np.array(x, dtype=np.int64).reshape(-1, 2).T for x in (words.chain, words.skip))
    weights = np.zeros((len(index), count))
    seen, steps_seen, agreement_seen = np.full_like(weights, 1e-6), np.full_like(steps, 1e-6), 1e-6
    across = np.zeros_like(truth)
    np.add.at(across, skip[0], truth[skip[1]])
    np.add.at(across, skip[1], truth[skip[0]])
    for _ in range(rounds):
        logits = agreement * across
        np.add.at(logits, rows, weights[columns])
        np.add.at(logits, chain[1], truth[chain[0]] @ steps)
        np.add.at(logits, chain[0], truth[chain[1]] @ steps.T)
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = truth - chance / chance.sum(axis=1, keepdims=True)
        slope = -0.1 * weights
        np.add.at(slope, columns, error[rows])
        seen += slope**2
        weights += rate * slope / np.sqrt(seen)
        slope = truth[chain[0]].T @ error[chain[1]] + error[chain[0]].T @ truth[chain[1]] - 0.1 * steps
        steps_seen += slope**2
        steps += rate * slope / np.sqrt(steps_seen)
        off = (error * across).sum() - (agreement - 1)
        agreement_seen += off**2
        agreement = max(0.0, agreement + rate * off / np.sqrt(agreement_seen))
    return SkipChainField({f: weights[i] for f, i in index.items()}, steps, float(agreement))


def find_spans(texts: pd.Series, model: SkipChainField) -> list[list[dict]]:
    """All personal data of each text, in order; see with_personal_data."""
    words, out = Words(), [[] for _ in texts]
    for row, text in enumerate(texts):
        if text and SOME.search(text):
            out[row] = [{"start": a, "end": b, "kind": KINDS[kind], "pattern": True} for a, kind, b in pattern_spans(text)]
            words.add(row, text)
    if words.row:
        chances = model.chances(words)
        labels = np.where(chances[:, 1:].max(axis=1) >= CERTAIN, chances.argmax(axis=1), 0)
        joined, added = set(words.chain), []
        for k in np.flatnonzero(labels):
            text, row = texts.iloc[words.row[k]], words.row[k]
            a, b = words.start[k], words.end[k]
            while a < b and not text[a].isalnum() and text[a] not in "+(":
                a += 1
            while a < b and not text[b - 1].isalnum() and text[b - 1] != ")":
                b -= 1
            if a == b:
                continue
            if added and added[-1][0] == k - 1 and (k - 1, k) in joined and labels[k] == labels[k - 1]:
                added[-1] = (k, row, labels[k], added[-1][3], b)
            else:
                added.append((k, row, labels[k], a, b))
        for _, row, label, a, b in added:
            if not any(s["start"] < b and a < s["end"] for s in out[row]):
                out[row].append({"start": a, "end": b, "kind": KINDS[label - 1], "pattern": False})
    return [sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"]))) for spans in out]


def replace_spans(text: str | None, spans: list[dict]) -> str | None:
    """The text with every span replaced by its kind in brackets; of spans that overlap, the first counts."""
    parts, at = [], 0
    for span in spans if text else ():
        if span["start"] >= at:
            parts += [text[at : span["start"]], f"[{span['kind'].upper()}]"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]]) if parts else text


def fitted(documents: DataFrame, text: str) -> SkipChainField:
    """The field, fitted on a bounded sample of pieces of the documents themselves."""
    sample = documents.where(F.col(text).rlike("[0-9@]")).select(piece(text).alias("text"))
    return fit(bounded_sample(sample, SAMPLE_DOCUMENTS, "text").toPandas()["text"].tolist())


def with_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with a column personal_data: start, end (in code points), kind and pattern of each span.

    Spans with pattern true are e-mail and IP addresses, payment card and phone
    numbers as the fixed patterns define them.  The others are words that the
    field tags with certainty, outside these: what looks like them, stands where
    they stand, or repeats one of them in another form.  Null and empty texts
    have none.
    """
    model = fitted(documents, text)

    @F.pandas_udf("array<struct<start: int, end: int, kind: string, pattern: boolean>>")
    def tagged(texts: pd.Series) -> pd.Series:
        return pd.Series(find_spans(texts, model), dtype=object)

    return documents.withColumn("personal_data", tagged(text))


def without_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with all that with_personal_data finds replaced by its kind in brackets.

    Null texts stay null.  Finding and replacing is one step, so a task needs one Python worker.
    """
    model = fitted(documents, text)

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return pd.Series([replace_spans(t, spans) for t, spans in zip(texts, find_spans(texts, model))], dtype=object)

    return documents.withColumn(text, cleaned(text))


def redacted(text: str, spans: str) -> Column:
    """The text with every span of a column like personal_data replaced by its kind in brackets; null texts stay null."""

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([replace_spans(t, s) for t, s in zip(texts, found)], dtype=object)

    return replaced(text, spans)
