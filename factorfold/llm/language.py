"""Languages of a text as a mixture: each word comes from one of them.

Letter trigrams counted over all labelled texts give each word its likelihood in
every language.  Expectation-maximisation estimates the shares of the languages in
a text, and languages are dropped one by one as long as the likelihood falls by
less than the penalty for keeping another language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorfold.llm.common import blocks, gather, slices

BUCKETS = 1 << 16
ROUNDS = 8
UNKNOWN = "und"
#: Log-likelihood that a further language must add, besides half the log of the word count.
PENALTY = 5.0
#: Characters from which a text's equal words are counted first, a part of the text at a time.
LONG_TEXT = 1_000_000
WORD = re.compile(rb"[a-z\x80-\xff]+")


def _letters() -> np.ndarray:
    """Byte to its lower-case letter; 0 for other ASCII characters."""
    table = np.zeros(256, np.uint32)
    table[128:] = np.arange(128, 256)
    table[97:123] = table[65:91] = np.arange(97, 123)
    return table


def trigrams(texts: list[str | bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram bucket of every letter, where each word starts among them, and each word's text."""
    data = [t if isinstance(t, bytes) else t.encode("utf-8", "replace") for t in texts]
    letters = _letters()[np.frombuffer(b" " + b" ".join(data) + b" ", np.uint8)]
    at = np.flatnonzero(letters)
    code = letters[at - 1] << 16 | letters[at] << 8 | letters[at + 1]
    bucket = (code * np.uint32(2654435761)) >> np.uint32(16)
    starts = np.flatnonzero(letters[at - 1] == 0)
    ends = np.cumsum([len(d) + 1 for d in data])
    return bucket, starts, np.searchsorted(ends, at[starts], side="left")


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each trigram bucket (rows) in each language (columns)."""

    languages: tuple[str, ...]
    table: np.ndarray

    def shares_of_long(self, text: str) -> np.ndarray:
        """The same as `shares` of one text, in memory for its different words only."""
        words: Counter[bytes] = Counter()
        for block in blocks(text, LONG_TEXT):
            words.update(WORD.findall(block.encode("utf-8", "replace").lower()))
        return self.shares([b" ".join(words)], np.array([*words.values()], np.float32))

    def shares(self, texts: list[str | bytes], times: np.ndarray | None = None) -> np.ndarray:
        """Estimated share of each language in each text; zeros for texts without words.

        For a single text, `times` may say how often each of its words counts.
        """
        out = np.zeros((len(texts), len(self.languages)), np.float32)
        bucket, starts, text = trigrams(texts)
        if not len(starts) or not self.languages:
            return out
        word = np.add.reduceat(self.table[bucket], starts)
        word = np.exp(word - word.max(axis=1, keepdims=True))
        some, counts = np.unique(text, return_counts=True)
        shares, fit = self._fit(word, counts, np.ones((len(some), len(self.languages)), bool), times)
        live = np.arange(len(some))
        words = counts if times is None else times.sum(keepdims=True)
        cost = PENALTY + 0.5 * np.log(words)
        firsts = np.cumsum(counts) - counts
        while len(live):  # drop the smallest language of each text that still has two
            live = live[(shares[live] > 0).sum(axis=1) > 1]
            if not len(live):
                break
            allowed = shares[live] > 0
            allowed[np.arange(len(live)), np.where(allowed, shares[live], 2).argmin(axis=1)] = False
            fewer, worse = self._fit(word[gather(firsts[live], counts[live])], counts[live], allowed,
                                     times)
            better = worse + cost[live] >= fit[live]
            live, fewer, worse = live[better], fewer[better], worse[better]
            shares[live], fit[live] = fewer, worse
        out[some] = shares
        return out

    def _fit(self, word: np.ndarray, counts: np.ndarray, allowed: np.ndarray,
             times: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Shares of the allowed languages, and the log-likelihood they give each text."""
        firsts = np.cumsum(counts) - counts
        total = counts if times is None else times.sum(keepdims=True)
        shares = (allowed / allowed.sum(axis=1, keepdims=True)).astype(np.float32)
        for step in range(ROUNDS + 1):
            part = word * np.repeat(shares, counts, axis=0)
            whole = np.maximum(part.sum(axis=1, keepdims=True), 1e-30)
            if step < ROUNDS:
                part /= whole
                if times is not None:
                    part *= times[:, None]
                shares = np.add.reduceat(part, firsts) / total[:, None].astype(np.float32)
                shares[shares < 1e-4] = 0
        fit = np.log(whole[:, 0])
        return shares, np.add.reduceat(fit if times is None else fit * times, firsts, dtype=np.float64)


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trigram counts of one task, by language."""
    found: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            total, texts = found.setdefault(lang, np.zeros(BUCKETS, np.int64)), texts.tolist()
            for i, j in slices(list(map(len, texts))):
                total += np.bincount(trigrams(texts[i:j])[0], minlength=BUCKETS)
    for lang, total in found.items():
        some = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": some, "n": total[some]})


def train(docs: DataFrame) -> LanguageModel:
    """Count trigrams over all rows of `docs` with a text and a lang.

    The model has one column of 65,536 numbers for each language, however many
    texts there are.
    """
    counts = (docs.select("text", "lang").filter("text is not null and lang is not null")
              .mapInPandas(_counts, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[counts["bucket"], counts["lang"].map({k: i for i, k in enumerate(languages)})] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def language(text: str | Column, model: LanguageModel) -> Column:
    """Struct of lang, the language with the largest share of a text's words, and that share.

    Null texts and texts without a letter are "und" with score 0, as are all texts if no
    language was learned.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    @F.pandas_udf("lang string, score double")
    def most(texts: pd.Series) -> pd.DataFrame:
        texts = ["" if t is None else t for t in texts]
        parts = [model.shares(texts[i:j]) if j - i > 1 or len(texts[i]) < LONG_TEXT
                 else model.shares_of_long(texts[i]) for i, j in slices(list(map(len, texts)))]
        shares = np.concatenate(parts) if parts else np.zeros((0, len(model.languages)))
        score = shares.max(axis=1, initial=0).astype(float)
        known = np.array([s > 0 and any(map(str.isalpha, t)) for s, t in zip(score, texts)], bool)
        best = shares.argmax(axis=1) if model.languages else np.zeros(len(texts), int)
        return pd.DataFrame({"lang": names[np.where(known, best, -1)],
                             "score": np.where(known, np.minimum(score, 1), 0)})

    return most(text)
