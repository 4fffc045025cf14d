"""Document quality by a generalised additive model with pairwise interactions."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import labelled_sample

#: Labelled documents that the model is fitted on, at most, by label.
SAMPLE_DOCUMENTS = {0: 5000, 1: 10_000}
FEATURES = (
    "log_words", "word_length", "long_words", "distinct_words", "top_word", "repeated_next",
    "upper", "digits", "marks", "top_mark", "lines", "line_repeats", "words_ending_in_marks", "capitals",
)
#: Bins of a feature alone and in a pair, pairs kept, and steps of the boosting.
BINS, PAIR_BINS, PAIRS, ROUNDS, RATE = 32, 8, 6, 150, 0.15

UPPER, DIGIT = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
UPPER[65:91], DIGIT[48:58] = True, True
#: ASCII marks other than letters, digits and white space.
MARK = np.zeros(256, dtype=bool)
MARK[33:127] = True
MARK[65:91] = MARK[97:123] = MARK[48:58] = False
ENDINGS = tuple(bytes([c]) for c in range(33, 127) if MARK[c] and chr(c) not in ".,;:")


def text_features(text: str | None) -> list[float]:
    """The features of a whole text, in the order of FEATURES; all zero if it has no words."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, counts, lines = len(words), np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256), raw.split(b"\n")
    used = Counter(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=n)
    return [
        np.log1p(n), lengths.mean(), (lengths > 14).mean(), len(used) / n ** 0.9, max(used.values()) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
        counts[UPPER].sum() / len(raw), counts[DIGIT].sum() / len(raw), counts[MARK].sum() / len(raw), counts[MARK].max() / len(raw),
        len(lines) / n, 1 - len(set(lines)) / len(lines), sum(w.endswith(ENDINGS) for w in words) / n, sum(w[:1].isupper() for w in words) / n,
    ]


@dataclass
class AdditiveModel:
    """Lookup tables of log odds, one for each feature and each chosen pair of features."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Chance of good quality: the tables' entries at each row's bins, added up."""
        odds = np.full(len(values), self.base)
        for column, (edges, table) in enumerate(zip(self.edges, self.tables)):
            odds += table[np.searchsorted(edges, values[:, column], side="right")]
        coarse = [np.searchsorted(edges, values[:, column], side="right") for column, edges in enumerate(self.pair_edges)]
        for (a, b), table in self.pairs.items():
            odds += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-odds))


def cut_once(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins in two."""
    left, left_weight = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    gain = left**2 / (left_weight + 1) + (slope.sum() - left) ** 2 / (weight.sum() - left_weight + 1)
    best = int(gain.argmax())
    return gain[best] - slope.sum() ** 2 / (weight.sum() + 1), best + 1


def shallow_tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Steps for each bin from a tree of at most four leaves over the bins."""
    cuts = [0, len(slope)]
    for _ in range(2):
        for a, b in list(zip(cuts[:-1], cuts[1:])):
            if b - a > 1:
                gain, at = cut_once(slope[a:b], weight[a:b])
                if gain > 1e-3:
                    cuts.append(a + at)
        cuts.sort()
    step = np.zeros(len(slope))
    for a, b in zip(cuts[:-1], cuts[1:]):
        step[a:b] = slope[a:b].sum() / (weight[a:b].sum() + 1)
    return step


def fit(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the tables by cyclic boosting: each round gives every feature one small step, so none explains what another does.

    The pairs are then those whose joint bins explain most of what is left, and
    are boosted in the same way, by trees with one cut along each feature.
    """
    if not len(labels) or labels.min() == labels.max():
        return AdditiveModel(4.0 if len(labels) == 0 or labels.max() else -4.0)
    share = labels.mean()
    model = AdditiveModel(float(np.log(share / (1 - share))))
    quantiles = lambda n: [np.unique(np.quantile(values[:, c], np.linspace(0, 1, n + 1)[1:-1])) for c in range(values.shape[1])]
    model.edges, model.pair_edges = quantiles(BINS), quantiles(PAIR_BINS)
    bins = [np.searchsorted(e, values[:, c], side="right") for c, e in enumerate(model.edges)]
    coarse = [np.searchsorted(e, values[:, c], side="right") for c, e in enumerate(model.pair_edges)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    odds = np.full(len(labels), model.base)
    for _ in range(ROUNDS):
        for own, table in zip(bins, model.tables):
            chance = 1 / (1 + np.exp(-odds))
            step = RATE * shallow_tree(np.bincount(own, labels - chance, len(table)), np.bincount(own, chance * (1 - chance), len(table)))
            table += step
            odds += step[own]

    def joint(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        chance, shape = 1 / (1 + np.exp(-odds)), (len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1)
        cell = coarse[a] * shape[1] + coarse[b]
        return tuple(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (labels - chance, chance * (1 - chance)))

    def gain(pair: tuple[int, int]) -> float:
        slope, weight = joint(*pair)
        return float((slope**2 / (weight + 1)).sum())

    columns = range(values.shape[1])
    for a, b in sorted(((a, b) for a in columns for b in columns if a < b), key=gain, reverse=True)[:PAIRS]:
        model.pairs[a, b] = np.zeros((len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1))
    for _ in range(ROUNDS // 3):
        for (a, b), table in model.pairs.items():
            slope, weight = joint(a, b)
            i, j = (cut_once(slope.sum(axis=x), weight.sum(axis=x))[1] if table.shape[1 - x] > 1 else 0 for x in (1, 0))
            step = np.zeros_like(table)
            for rows in (slice(0, i), slice(i, None)):
                for cols in (slice(0, j), slice(j, None)):
                    step[rows, cols] = RATE * slope[rows, cols].sum() / (weight[rows, cols].sum() + 1)
            table += step
            odds += step[coarse[a], coarse[b]]
    return model


def with_quality(documents: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """The documents with a column quality, the chance (0 to 1) that the text is of good quality.

    The model sees only the text.  It is fitted on a bounded sample of labelled
    documents, never on held out ones, and scores every text as a whole.  Texts are
    measured where they are: only the sample's features reach the driver.  Null
    texts and texts without words have all features at zero and are scored like
    any others.  Without bad labels all is good, and the other way round.
    """

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([[float(v) for v in text_features(t)] for t in texts], dtype=object)

    sample = labelled_sample(documents, labels, "quality", SAMPLE_DOCUMENTS, text).select("doc_id", measured("text").alias("values"), "label")
    sample = sample.toPandas().sort_values("doc_id")
    model = fit(np.array(sample["values"].tolist()).reshape(-1, len(FEATURES)), sample["label"].to_numpy(dtype=float))

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_features(t) for t in texts]).reshape(-1, len(FEATURES))))

    return documents.withColumn("quality", scored(text))
