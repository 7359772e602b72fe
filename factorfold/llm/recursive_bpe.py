"""Byte-level BPE as recursive SQL, run by an embedded DuckDB in every task.

A word is a row with its list of tokens.  Each step of the recursion joins neighbouring
tokens with the table of merges and contracts the leftmost pair of lowest rank in every word,
until no word has such a pair.  Decoding selects the bytes of a text's ids and puts them together
in order.  Each worker process encodes a word once and looks it up afterwards.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame

from factorfold.llm.common import blocks, gather, slices
from factorfold.llm.vocabulary import WORDS

KNOWN_WORDS = 500_000
#: Bytes of text, and tokens, that are worked on at once.
SLICE = 1_000_000
#: Bytes that the words of one recursive query have together.
QUERY = 200_000
#: WORDS for texts in ASCII only, which `re` cuts faster.
ASCII_WORDS = re.compile(r""" ?[A-Za-z]+| ?[0-9]+|'(?:s|t|re|ve|m|ll|d)| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+""", re.ASCII)
#: The recursion takes a step for every merge and passes over the whole word each time, so the
#: tokenizer library merges words of more bytes.
LONG_WORD = 1000

#: A word's best pair is the leftmost of those with the lowest rank.
CONTRACT = """
WITH RECURSIVE steps(word, step, tokens) AS (
    SELECT word, 0, tokens FROM words
    UNION ALL (
        WITH pairs AS (
            SELECT word, unnest(range(1, len(tokens) + 1)) AS place, unnest(tokens) AS first,
                   unnest(tokens[2:]) AS second
            FROM steps),
        best AS (
            SELECT word, min(merged * 4294967296 + place) AS here
            FROM pairs JOIN merges USING (first, second) GROUP BY word)
        SELECT word, step + 1, tokens[:place - 1] || [merged] || tokens[place + 2:]
        FROM steps JOIN (SELECT word, here >> 32 AS merged, here & 4294967295 AS place FROM best) USING (word)))
SELECT arg_max(tokens, step) AS tokens FROM steps GROUP BY word ORDER BY word
"""

#: The vocabulary is one row, a list with each token's bytes at the place of its id.
DECODE = """
SELECT from_hex(array_to_string(list_select((SELECT hex FROM vocabulary), places), '')) AS bytes
FROM ids ORDER BY row
"""


def rank_file(path: str | None = None) -> bytes:
    """Content of the ranks at `path`; by default byte_bpe_multi_50k.tiktoken in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        return f.read()


def lists(values: np.ndarray, sizes: list[int]) -> pa.ListArray:
    """`values` cut into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]).astype(np.int32)), pa.array(values))


class Tables:
    """The vocabulary and its merges as tables of a database in memory, with the words met so far.

    Any two tokens whose bytes together are a token can merge, and the token's rank is its id.
    """

    def __init__(self, content: bytes) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        self.words = regex.compile(WORDS)
        self.library = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=self.ranks, special_tokens={})
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        merges = [(self.ranks[token[:k]], self.ranks[token[k:]], rank) for token, rank in self.ranks.items()
                  for k in range(1, len(token)) if token[:k] in self.ranks and token[k:] in self.ranks]
        self.db = duckdb.connect(config={"threads": 1})
        self._load("merges", dict(zip(("first", "second", "merged"), np.array(merges, np.int64).T)))
        spelled = {rank: token.hex() for token, rank in self.ranks.items()}
        self._load("vocabulary", {"hex": [[*map(spelled.get, range(max(spelled) + 1))]]})
        self.forget()

    def _load(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.sizes = np.empty(0, np.int64)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of `words`, one after another, and how many each word has."""
        symbols = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        self._load("words", {"word": np.arange(len(words)), "tokens": lists(symbols, [*map(len, words)])})
        found = self.db.sql(CONTRACT).to_arrow_table().column("tokens").combine_chunks()
        return found.flatten().to_numpy(), found.value_lengths().to_numpy()

    def _add(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words))))
        self.ids = np.append(self.ids, ids.astype(np.int32))
        self.sizes = np.append(self.sizes, sizes)

    def learn(self, new: list[str]) -> None:
        """Encode words; one that is a token as it stands is that token."""
        data = {w: w.encode() for w in new}
        whole = [w for w, d in data.items() if d in self.ranks]
        self._add(whole, np.array([self.ranks[data.pop(w)] for w in whole]), np.ones(len(whole), np.int64))
        for w in [w for w, d in data.items() if len(d) > LONG_WORD]:
            ids = np.array(self.library.encode_ordinary(w))
            self._add([w], ids, np.array([len(ids)]))
            del data[w]
        words, data = [*data], [*data.values()]
        for start, end in slices([*map(len, data)], QUERY):
            self._add(words[start:end], *self.merge(data[start:end]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.index) > KNOWN_WORDS:
            self.forget()
        cut = [(ASCII_WORDS if t.isascii() else self.words).findall(t) for t in texts]
        words = [*chain.from_iterable(cut)]
        new = [w for w in dict.fromkeys(words) if w not in self.index]
        if new:
            self.learn(new)
        words = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        sizes = self.sizes[words]
        ids = self.ids[gather((np.cumsum(self.sizes) - self.sizes)[words], sizes)]
        total = np.append(0, np.cumsum(sizes))
        return np.split(ids, total[np.cumsum([*map(len, cut)])[:-1]])

    def decode(self, ids: list[np.ndarray]) -> pa.Array:
        """Bytes that each list of ids stands for."""
        places = np.concatenate(ids).astype(np.int64) + 1
        self._load("ids", {"row": np.arange(len(ids)), "places": lists(places, [*map(len, ids)])})
        return self.db.sql(DECODE).to_arrow_table().column("bytes").combine_chunks().cast(pa.binary())


@cache
def tables(content: bytes) -> Tables:
    """The tables of a worker process for one file of ranks."""
    return Tables(content)


def encode(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """doc_id and token_ids of every row of `docs` (doc_id, text); a null text is empty.

    Ids are those of the `tiktoken` library for the file `ranks`, without special tokens.
    """
    content = rank_file(ranks)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for i, j in slices(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), SLICE):
                part = [t or "" for t in texts[i:j].to_pylist()]
                found = tables(content).encode(part) if j - i > 1 else [np.concatenate(
                    [tables(content).encode([block])[0] for block in blocks(part[0], SLICE)])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[i:j], lists(np.concatenate(found).astype(np.int32), [*map(len, found)])],
                    ["doc_id", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(tokens, "doc_id long, token_ids array<int>")


def decode(tokens: DataFrame, ranks: str | None = None) -> DataFrame:
    """`tokens` (doc_id, token_ids) with the bytes that the ids stand for; null ids give none."""
    content = rank_file(ranks)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column("token_ids")
            for i, j in slices(pc.fill_null(pc.list_value_length(packed), 0).to_pylist(), SLICE):
                part = packed[i:j]
                ids = [np.empty(0, np.int32) if x.values is None else x.values.to_numpy() for x in part]
                if j - i > 1:
                    found = tables(content).decode(ids)
                else:
                    cut = np.split(ids[0], range(SLICE, len(ids[0]), SLICE))
                    found = pa.array([b"".join(tables(content).decode([c])[0].as_py() for c in cut)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[i:j], part, found],
                                                 ["doc_id", "token_ids", "bytes"])

    return tokens.select("doc_id", "token_ids").mapInArrow(
        texts, "doc_id long, token_ids array<int>, bytes binary")
