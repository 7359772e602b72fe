"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its evidence is the make-up of the line and of its
neighbours; a transition weight makes neighbouring lines prefer the same label.
Forward-backward gives each line's probability of being good, and the mean over
lines, weighted by length, is the document's quality, which a two-parameter
logistic curve turns into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorfold.llm.common import slices

#: Classes of bytes whose shares describe a line.
CLASSES = {"lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
           "digit": b"0123456789", "space": b" \t\r\x0b\x0c", "stop": b".,;:'\"()-?",
           "shout": b"!", "bar": b"|<>{}[]\\/_=~^`", "symbol": b"#$%&*+@",
           "other": bytes(range(128, 256))}
FEATURES = 2 * len(CLASSES) + 4
TRAINING_DOCUMENTS = 4000


def _table() -> np.ndarray:
    table = np.full(256, len(CLASSES), np.uint8)
    for i, chars in enumerate(CLASSES.values()):
        table[list(chars)] = i
    return table


def _repeats(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many words of each line are the word before them, by a sum of their bytes' codes."""
    words = np.flatnonzero((flat == 32) | (flat == 10)) + 1
    words = np.concatenate([[0], words[:-1]])
    codes = np.random.default_rng(1).integers(1, 1 << 40, 256)
    codes[[10, 32]] = 0
    sums = np.add.reduceat(codes[flat], words)
    again = np.concatenate([[False], (sums[1:] == sums[:-1]) & (sums[1:] > 0)])
    return np.add.reduceat(again.astype(np.int64), np.searchsorted(words, starts))


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line of `texts`, and how many lines each text has.

    Lines end at a line feed; an empty text is one empty line.
    """
    data = [t.encode("utf-8", "replace") for t in texts]
    flat = np.frombuffer(b"\n".join(data) + b"\n", np.uint8)
    ends = np.flatnonzero(flat == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    lengths = ends - starts
    kinds = _table()[flat]
    count = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int64)
                      for k in range(len(CLASSES))], axis=1)
    words = count[:, list(CLASSES).index("space")] + 1
    own = np.concatenate([count / np.maximum(lengths, 1)[:, None],
                          np.minimum(count / words[:, None], 1),
                          (_repeats(flat, starts) / words)[:, None],
                          np.log1p(lengths)[:, None] / 8,
                          np.minimum(lengths / words, 30)[:, None] / 10,
                          (lengths == 0)[:, None]], axis=1)
    return own, lengths, np.array([d.count(b"\n") + 1 for d in data], np.int64)


def with_neighbours(own: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each line's features, those of the lines before and after it (zero at a text's ends), and 1."""
    first = np.cumsum(counts) - counts
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[first + counts - 1] = 0, 0
    return np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1)


def forward_backward(evidence: np.ndarray, counts: np.ndarray,
                     stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of good against bad that flow into each line from before and from after it.

    A line's marginal log-odds are its evidence plus both.  Texts advance side
    by side, longest first, so the loop is as long as the longest text.
    """
    order = np.argsort(-counts, kind="stable")
    first, size = (np.cumsum(counts) - counts)[order], counts[order]
    before, after = np.zeros(len(evidence)), np.zeros(len(evidence))
    step = lambda x: np.logaddexp(x + stay, 0) - np.logaddexp(x, stay)
    live = np.searchsorted(-size, -np.arange(1, size[0] + 1), side="right")
    for t in range(1, size[0]):
        at = first[:live[t]] + t
        before[at] = step(before[at - 1] + evidence[at - 1])
        back = (first + size)[:live[t]] - 1 - t
        after[back] = step(after[back + 1] + evidence[back + 1])
    return before, after


@dataclass(frozen=True)
class QualityModel:
    """Line weights, transition weight, and the curve from mean line quality to probability."""

    weights: tuple[float, ...]
    stay: float
    slope: float
    offset: float

    def line_odds(self, own: np.ndarray, counts: np.ndarray) -> np.ndarray:
        evidence = with_neighbours(own, counts) @ np.array(self.weights)
        before, after = forward_backward(evidence, counts, self.stay)
        return evidence + before + after

    def mean_quality(self, own: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        good = 1 / (1 + np.exp(-np.clip(self.line_odds(own, counts), -50, 50)))
        starts, weight = np.cumsum(counts) - counts, lengths + 1.0
        return np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)

    def score(self, own: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        mean = self.mean_quality(own, lengths, counts)
        return 1 / (1 + np.exp(-(self.slope * mean + self.offset)))


def _ascend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam: follow `gradient` uphill from `start`."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x += rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-9)
    return x


def fit(own: np.ndarray, lengths: np.ndarray, counts: np.ndarray,
        quality: np.ndarray) -> QualityModel:
    """Fit the field to documents marked good (1) or bad (0).

    Only documents carry marks, so lines start with their document's.  Lines of
    bad documents that a line-only model finds good are then taken as good, and
    the field is fitted to the lines so marked by maximum likelihood.
    """
    if len(set(quality.tolist())) < 2:  # nothing to tell apart: the one mark seen, or even odds
        sure = float(quality.mean()) * 2 - 1 if len(quality) else 0.0
        return QualityModel((0.0,) * (3 * FEATURES + 1), 0.0, 0.0, 3 * sure)
    x, good = with_neighbours(own, counts), np.repeat(quality, counts).astype(float)
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1)  # so that rare traits learn as fast
    x /= scale
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -50, 50)))
    weight = (lengths + 1) / np.mean(lengths + 1)
    alone = x[:, [*range(FEATURES), -1]]
    single = _ascend(lambda w: alone.T @ (weight * (good - sigmoid(alone @ w))) / len(x)
                     - 1e-4 * w, np.zeros(FEATURES + 1), 400, 0.1)
    good = np.maximum(good, sigmoid(alone @ single) > 0.9)
    inner = np.ones(len(x), bool)
    inner[np.cumsum(counts) - 1] = False
    pair = np.flatnonzero(inner)
    same = (good[pair] == good[pair + 1]).sum()

    def gradient(w: np.ndarray) -> np.ndarray:
        evidence, stay = x @ w[:-1], w[-1]
        before, after = forward_backward(evidence, counts, stay)
        left, right = (evidence + before)[pair], (evidence + after)[pair + 1]
        both = np.logaddexp(left + right, 0) + stay
        kept = sigmoid(both - np.logaddexp(left, right)).sum()
        lines = x.T @ (good - sigmoid(evidence + before + after))
        return np.append(lines, same - kept) / len(x) - 1e-5 * w

    w = _ascend(gradient, np.zeros(x.shape[1] + 1), 150, 0.1)
    field = QualityModel(tuple((w[:-1] / scale).tolist()), float(w[-1]), 1.0, 0.0)
    mean = field.mean_quality(own, lengths, counts)
    curve = _ascend(lambda c: np.array([((quality - sigmoid(c[0] * mean + c[1])) * mean).mean(),
                                        (quality - sigmoid(c[0] * mean + c[1])).mean()])
                    - 1e-4 * c, np.zeros(2), 600, 0.2)
    return QualityModel(field.weights, field.stay, float(curve[0]), float(curve[1]))


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for quality, text in zip(batch["quality"], batch["text"]):
            own, lengths, _ = line_features([text or ""])
            yield pd.DataFrame({"quality": [quality], "lengths": [lengths.tobytes()],
                                "own": [own.astype(np.float32).tobytes()]})


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit a model to labelled documents: `labels` has doc_id and quality (1 good, 0 bad).

    At most `most` labelled documents, chosen by a hash of their id, are used;
    lines become features where the texts lie, and only those reach the
    Spark driver.  Rows with a null quality or id are left out, and an id that several
    documents have counts once.
    """
    chosen = F.broadcast(labels.filter("quality is not null and doc_id is not null")
                         .select("doc_id", "quality").distinct()
                         .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))
    rows = (docs.select("doc_id", "text").join(chosen, "doc_id")
            .groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
            .mapInPandas(_packed, "quality int, lengths binary, own binary").collect())
    if not rows:
        return fit(*[np.empty(0)] * 3, np.empty(0))
    lengths = [np.frombuffer(r.lengths, np.int64) for r in rows]
    own = np.frombuffer(b"".join(r.own for r in rows), np.float32).reshape(-1, FEATURES)
    return fit(own.astype(float), np.concatenate(lengths), np.array([len(x) for x in lengths]),
               np.array([r.quality for r in rows]))


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a text is good; null texts are scored as empty ones."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        texts = ["" if t is None else t for t in texts]
        out = [model.score(*line_features(texts[i:j])) for i, j in slices(list(map(len, texts)))]
        return pd.Series(np.concatenate(out) if out else np.empty(0))

    return score(text)
