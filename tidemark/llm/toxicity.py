"""A convolutional text classifier for toxicity, trained in numpy and applied as a column."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
BUCKETS = 1 << 16
SIZE = 8  # numbers in an embedding
WIDTHS = (1, 2, 3)  # words under a filter
FILTERS = 8  # of each width
PREFIX = 4  # letters of a word's stem, which has an embedding of its own
PADDING = max(WIDTHS) - 1
# Words of a text that are in memory as numbers at once; pooling joins the parts.
PART = 50_000
# A language needs this many toxic texts in the calibration set for a threshold of its own.
MIN_TOXIC = 8


@dataclass
class ToxicityModel:
    """Embeddings, filters and output weights; row 0 of the embeddings is padding and stays zero."""

    words: np.ndarray
    stems: np.ndarray
    filters: list[np.ndarray]  # for each width: (width, SIZE, FILTERS)
    bias: np.ndarray
    output: np.ndarray
    offset: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def features(self, texts: Iterable[str | None]) -> np.ndarray:
        """The largest response of every filter anywhere in each whole text."""
        seen: dict[str, int] = {}
        parts: list[tuple[int, np.ndarray]] = []
        count = 0
        for count, text in enumerate(texts, 1):
            found = [seen.setdefault(w, len(seen) + 1) for w in WORD.findall((text or "").lower())]
            ids = np.array(found + [0] * PADDING, np.int32)
            parts += [(count - 1, ids[at : at + PART + PADDING]) for at in range(0, max(1, len(found)), PART)]
        rows = np.array([(0, 0), *map(buckets_of, seen)])
        vectors = self.words[rows[:, 0]] + self.stems[rows[:, 1]]
        # A filter's response to a word at each of its places, once per distinct word.
        responses = [[vectors @ place for place in width] for width in self.filters]
        pooled = np.full((count, len(self.bias)), -np.inf, np.float32)
        for doc, ids in parts:
            most = []
            for width, places in zip(WIDTHS, responses, strict=True):
                n = len(ids) - PADDING
                total = places[0][ids[:n]]
                for k in range(1, width):
                    total = total + places[k][ids[k : k + n]]
                most.append(total.max(axis=0) if n else np.zeros(FILTERS, np.float32))
            pooled[doc] = np.maximum(pooled[doc], np.concatenate(most))
        return np.maximum(pooled + self.bias, 0)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        return sigmoid(self.features(texts).astype(np.float64) @ self.output + self.offset)

    def threshold(self, lang: str | None) -> float:
        return self.thresholds.get(lang or "", 0.5)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def buckets_of(word: str) -> tuple[int, int]:
    stem = word[:PREFIX]
    return crc32(word.encode("utf-8", "replace")) % (BUCKETS - 1) + 1, crc32(stem.encode("utf-8", "replace")) % (
        BUCKETS - 1
    ) + 1


def train_toxicity(
    texts: list[str], toxic: np.ndarray, steps: int = 1500, batch: int = 32, rate: float = 0.05, min_texts: int = 3
) -> ToxicityModel:
    """Fit the classifier by ``steps`` steps of gradient descent on the log loss.

    Max pooling sends a filter's gradient only to the words where it responded most. An
    embedding that fewer than ``min_texts`` texts use stays zero, so the model can't learn
    texts by their rare words. The first number of each embedding starts as how much oftener
    than chance toxic texts use it, in standard deviations: a small sample then suffices.
    """
    rng = np.random.default_rng(0)
    docs = []
    used, toxic_uses, share = np.zeros((2, BUCKETS)), np.zeros((2, BUCKETS)), toxic.mean()
    known: dict[str, tuple[int, int]] = {}
    for text, label in zip(texts, toxic, strict=True):
        rows = [known.get(w) or known.setdefault(w, buckets_of(w)) for w in WORD.findall(text.lower())]
        ids = np.array(rows + [(0, 0)] * PADDING, np.int32).T
        docs.append(ids)
        for table in (0, 1):
            used[table, unique := np.unique(ids[table])] += 1
            toxic_uses[table, unique] += label
    surplus = (toxic_uses - used * share) / np.sqrt(used * share * (1 - share) + 1)
    tables = [rng.normal(0, 0.02, (BUCKETS, SIZE)).astype(np.float32) for _ in used]
    for table, n, start in zip(tables, used, surplus, strict=True):
        table[:, 0] = start / 10
        table[n < min_texts] = 0
    for ids in docs:
        for table in (0, 1):
            ids[table][used[table][ids[table]] < min_texts] = 0
    for table in tables:
        table[0] = 0
    filters = [rng.normal(0, 0.5, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    bias = np.full(FILTERS * len(WIDTHS), 0.1, np.float32)
    output = rng.normal(0, 0.3, len(bias)).astype(np.float32)
    offset = np.array([-1.0], np.float32)
    params = [*tables, *filters, bias, output, offset]
    squares = [np.full(p.shape, 1e-4, np.float32) for p in params]
    columns = np.arange(FILTERS)

    def descend(at: int, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        """Adagrad, on some rows of a parameter or on all."""
        squares[at][rows] += gradient**2
        params[at][rows] -= rate * gradient / np.sqrt(squares[at][rows])

    for _ in range(-(-steps * batch // len(docs))):
        order = rng.permutation(len(docs))
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            pooled, peaks = np.zeros((len(chosen), len(bias)), np.float32), []
            for i, d in enumerate(chosen):
                x = tables[0][docs[d][0]] + tables[1][docs[d][1]]
                n, own = len(x) - PADDING, []
                for k, (width, f) in enumerate(zip(WIDTHS, filters, strict=True)):
                    if not n:
                        own.append(np.zeros(FILTERS, np.int64))
                        continue
                    total = x[:n] @ f[0]
                    for j in range(1, width):
                        total += x[j : j + n] @ f[j]
                    own.append(total.argmax(axis=0))
                    pooled[i, k * FILTERS : (k + 1) * FILTERS] = total[own[-1], columns]
                peaks.append(own)
            active = np.maximum(pooled + bias, 0)
            error = (sigmoid(active @ output + offset[0]) - toxic[chosen]).astype(np.float32) / len(chosen)
            back = np.outer(error, output) * (active > 0)
            rows: list[list[np.ndarray]] = [[], []]
            grads: list[np.ndarray] = []
            turned = [np.zeros_like(f) for f in filters]
            for i, d in enumerate(chosen):
                for k, width in enumerate(WIDTHS):
                    g = back[i, k * FILTERS : (k + 1) * FILTERS]
                    for j in range(width):
                        at = docs[d][:, peaks[i][k] + j]
                        x = tables[0][at[0]] + tables[1][at[1]]
                        turned[k][j] += (g[:, None] * x).T
                        grads.append(g[:, None] * filters[k][j].T)
                        rows[0].append(at[0])
                        rows[1].append(at[1])
            gradient = np.concatenate(grads)
            for table in (0, 1):
                unique, place = np.unique(np.concatenate(rows[table]), return_inverse=True)
                summed = np.zeros((len(unique), SIZE), np.float32)
                np.add.at(summed, place, gradient)
                summed[unique == 0] = 0
                descend(table, summed, unique)
            for k in range(len(filters)):
                descend(2 + k, turned[k])
            descend(2 + len(filters), back.sum(axis=0))
            descend(3 + len(filters), active.T @ error)
            descend(4 + len(filters), error.sum(keepdims=True))
    return ToxicityModel(tables[0], tables[1], filters, bias, output, float(offset[0]))


def calibrate(model: ToxicityModel, texts: list[str], toxic: np.ndarray, langs: list[str | None]) -> None:
    """Set each language's threshold to the middle of the scores that split its texts with the fewest errors."""
    scores = model.scores(texts)
    names = np.array([lang or "" for lang in langs])
    for lang in np.unique(names):
        own, truth = scores[names == lang], toxic[names == lang].astype(bool)
        if truth.sum() < MIN_TOXIC or truth.all():
            continue
        order = np.argsort(own)
        own, truth = own[order], truth[order]
        # Errors if the lowest i texts are called clean and the others toxic.
        errors = np.concatenate(([0], np.cumsum(truth))) + np.concatenate((np.cumsum(~truth[::-1])[::-1], [0]))
        best = np.flatnonzero(errors == errors.min())
        edges = np.concatenate(([0.0], own, [1.0]))
        middles = (edges[best] + edges[best + 1]) / 2
        model.thresholds[str(lang)] = float(middles[np.argmin(np.abs(middles - 0.5))])


def fit_toxicity(labelled: DataFrame, max_texts: int = 9_000, max_chars: int = 20_000) -> ToxicityModel:
    """Train on at most ``max_texts`` rows of ``(doc_id, text, lang, toxic)``, chosen by a hash of the id.

    Only texts of up to ``max_chars`` characters are learned from, so the sample's size has
    a bound. Four fifths train the network, the others calibrate the thresholds by language.
    Rows with a null text or label are left out. Without both labels every score is the
    share of toxic rows.
    """
    usable = labelled.where("text IS NOT NULL AND toxic IS NOT NULL").where(F.length("text") <= max_chars)
    order = F.xxhash64(F.col("doc_id").cast("string"))
    chosen = usable.select(order.alias("h"), "doc_id").orderBy("h", "doc_id").limit(max_texts)
    last = chosen.agg(F.max("h")).first()[0]
    rows = usable.where(order <= F.lit(last)).select("text", "lang", "toxic", order.alias("h")).collect() if (
        last is not None
    ) else []
    rows = sorted(rows, key=lambda r: (r.h, r.text))[:max_texts]
    texts, toxic = [r.text for r in rows], np.array([int(r.toxic) for r in rows], np.int64)
    if not rows or toxic.min() == toxic.max():
        share = float(np.clip(toxic.mean(), 0.01, 0.99)) if rows else 0.01
        zero = np.zeros((BUCKETS, SIZE), np.float32)
        filters = [np.zeros((w, SIZE, FILTERS), np.float32) for w in WIDTHS]
        none = np.zeros(FILTERS * len(WIDTHS), np.float32)
        return ToxicityModel(zero, zero, filters, none, none, float(np.log(share / (1 - share))))
    held = np.arange(len(rows)) % 5 == 4
    model = train_toxicity([t for t, h in zip(texts, held, strict=True) if not h], toxic[~held])
    calibrate(
        model,
        [t for t, h in zip(texts, held, strict=True) if h],
        toxic[held],
        [r.lang for r, h in zip(rows, held, strict=True) if h],
    )
    return model


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The probability (0 to 1) that a whole text is toxic; null and empty texts are scored as texts without words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return score(text.cast("string"))


def language_threshold(model: ToxicityModel, lang: Column) -> Column:
    """The score from which a text of this language is called toxic; 0.5 for languages without one of their own."""
    threshold = F.lit(0.5)
    for name, value in model.thresholds.items():
        threshold = F.when(F.coalesce(lang, F.lit("")) == name, F.lit(value)).otherwise(threshold)
    return threshold
