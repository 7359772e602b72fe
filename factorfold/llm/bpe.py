"""Byte-level BPE in numpy: the symbols of many words lie in one flat array and merge together.

In each round, every word finds its adjacent pair of lowest rank by binary search
over the sorted pair keys and merges all places where that pair occurs.  Words are
merged once for each worker process and looked up afterwards.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from factorfold.llm.common import gather, slices
from factorfold.llm.vocabulary import WORDS, parse, vocabulary_file

#: Words of more bytes merge one pair at a time, since each of their rounds would pass over all of them.
LONG_WORD = 1000
KNOWN_WORDS = 250_000
#: Bytes of text or ids that are worked on at once.
SLICE = 1_000_000
NO_PAIR = np.iinfo(np.int64).max


class Codec:
    """Encoder and decoder for one vocabulary, with the words it has met."""

    def __init__(self, content: bytes) -> None:
        known = parse(content)
        self.words = regex.compile(WORDS)
        self.special = known.special
        self.split = regex.compile("(" + "|".join(map(regex.escape, known.special)) + ")") \
            if known.special else None
        text = {i: b for b, i in known.ids.items()} | {i: s.encode() for s, i in known.special.items()}
        self.span = max(text) + 1
        sizes = np.zeros(self.span, np.int64)
        sizes[list(text)] = [len(b) for b in text.values()]
        self.token_sizes, self.token_starts = sizes, np.cumsum(sizes) - sizes
        self.token_bytes = np.frombuffer(b"".join(text[i] for i in sorted(text)), np.uint8)
        self.first = np.array([known.ids[bytes([b])] for b in range(256)], np.int64)
        merged = np.array([known.ids[text[a] + text[b]] for a, b in known.merges], np.int64)
        keys = np.array([a * self.span + b for a, b in known.merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, merged[order]
        self.pairs = {k: (r, m) for r, (k, m) in enumerate(zip(keys.tolist(), merged.tolist()))}
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.sizes = np.empty(0, np.int64)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of `words`, flat, and how many each word has."""
        sizes = np.array([len(w) for w in words], np.int64)
        symbols = self.first[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_words = [], []
        for w in np.flatnonzero(sizes > LONG_WORD):
            merged = self._merge_long(symbols[word == w].tolist())
            done_symbols.append(np.array(merged))
            done_words.append(np.full(len(merged), w))
        short = (sizes <= LONG_WORD)[word]
        symbols, word = symbols[short], word[short]
        while len(symbols):
            key = symbols[:-1] * self.span + symbols[1:]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            pair = (self.keys[place] == key) & (word[:-1] == word[1:])
            rank = np.append(np.where(pair, self.ranks[place], NO_PAIR), NO_PAIR)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, starts),
                              np.diff(starts, append=len(word)))
            final = least == NO_PAIR
            done_symbols.append(symbols[final])
            done_words.append(word[final])
            at = np.flatnonzero((rank == least) & ~final)
            # where one symbol repeats, pairs overlap: take every second one from the left
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            nth = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
            at = at[nth % 2 == 0]
            symbols[at] = self.merged[place[at]]
            left = ~final
            left[at + 1] = False
            symbols, word = symbols[left], word[left]
        ids, word = np.concatenate(done_symbols or [symbols]), np.concatenate(done_words or [word])
        return (ids[np.argsort(word, kind="stable")].astype(np.uint32),
                np.bincount(word.astype(np.int64), minlength=len(words)))

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one long word by a heap of its pairs."""
        n, span, pairs = len(symbols), self.span, self.pairs
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [(pairs[k][0], i, pairs[k][1], k) for i in range(n - 1)
                if (k := symbols[i] * span + symbols[i + 1]) in pairs]
        heapq.heapify(heap)
        while heap:
            _, i, new, k = heapq.heappop(heap)
            j = after[i]
            if symbols[i] < 0 or j >= n or symbols[i] * span + symbols[j] != k:
                continue
            symbols[i], symbols[j], after[i] = new, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (k := symbols[a] * span + symbols[b]) in pairs:
                    heapq.heappush(heap, (pairs[k][0], a, pairs[k][1], k))
        return [s for s in symbols if s >= 0]

    def _words(self, text: str) -> list[str]:
        if not any(mark in text for mark in self.special):
            return self.words.findall(text)
        parts = self.split.split(text)
        return [w for i, part in enumerate(parts)
                for w in ([part] if i % 2 else self.words.findall(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, flat, and how many each text has."""
        if len(self.index) > KNOWN_WORDS:
            self.forget()
        cut, index = [self._words(t) for t in texts], self.index
        new = list(dict.fromkeys(w for words in cut for w in words if w not in index))
        if new:
            plain = [b"" if w in self.special else w.encode() for w in new]
            ids, sizes = self.merge(plain)
            marks = [i for i, w in enumerate(new) if w in self.special]
            ids = np.insert(ids, np.cumsum(sizes)[marks], [self.special[new[i]] for i in marks])
            sizes[marks] = 1
            index.update(zip(new, range(len(index), len(index) + len(new))))
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
            self.sizes = np.concatenate([self.sizes, sizes])
        words = np.fromiter((index[w] for words in cut for w in words), np.int64,
                            sum(map(len, cut)))
        starts, sizes = np.cumsum(self.sizes) - self.sizes, self.sizes[words]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ends = total[np.cumsum([len(words) for words in cut])]
        return self.ids[gather(starts[words], sizes)], np.diff(ends, prepend=0)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of `ids`, of which each text has as many as `counts` says."""
        sizes = self.token_sizes[ids]
        data = self.token_bytes[gather(self.token_starts[ids], sizes)].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)].tolist()
        return [data[i:j].decode("utf-8", "replace") for i, j in zip([0, *ends], ends)]


@cache
def codec(content: bytes) -> Codec:
    """The codec of a worker process for one vocabulary."""
    return Codec(content)


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id and token_ids (32-bit little-endian) of every row of `docs` (doc_id, text).

    Ids are those of the `tokenizers` library for the file `vocabulary`; a null text is empty.
    """
    content = vocabulary_file(vocabulary)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for i, j in slices(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), SLICE):
                ids, counts = codec(content).encode([t or "" for t in texts[i:j].to_pylist()])
                offsets = np.concatenate([[0], np.cumsum(counts) * 4]).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), j - i, [
                    None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[i:j], packed],
                                                 ["doc_id", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(tokens, "doc_id long, token_ids binary")


def decode(tokens: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """`tokens` (doc_id, token_ids) with the text that the ids stand for; null ids give an empty one."""
    content = vocabulary_file(vocabulary)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column("token_ids")
            for i, j in slices(pc.fill_null(pc.binary_length(packed), 0).to_pylist(), SLICE):
                parts = [b or b"" for b in packed[i:j].to_pylist()]
                found = codec(content).decode(np.frombuffer(b"".join(parts), "<u4"),
                                              np.array([len(b) // 4 for b in parts], np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[i:j], packed[i:j], pa.array(found, pa.string())],
                    ["doc_id", "token_ids", "text"])

    return tokens.select("doc_id", "token_ids").mapInArrow(
        texts, "doc_id long, token_ids binary, text string")
