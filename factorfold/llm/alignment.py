"""Which tokens of two tokenizers stand for the same bytes of a text, and how often they meet.

Tokenizer A (byte-level BPE) and B (SentencePiece) cut the same bytes differently.  Wherever
a token of each ends at the same byte, the tokens since the last such place form a group, and
the two that end there are linked.  Both sequences of ends are sorted, so groups come from merging
them.  The merge is cut into pieces of equal work by a binary search on each diagonal of its
path (Green et al., 2012); all pieces advance together in numpy, and a group that crosses a
piece's border is stitched from both sides.

Neither tokenizer joins a space to what stands before it, so texts are cut there and each
different stretch is aligned once in a worker process.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from factorfold.llm.common import blocks, gather, slices
from factorfold.llm.vocabulary import WORDS, parse, vocabulary_file
from factorfold.session import materialize

#: Steps of one piece of a merge.
PIECE = 256
KNOWN_STRETCHES = 500_000
#: Bytes (characters within one text) that are worked on at once.
SLICE = 1_000_000
#: Where a space follows something else and the text goes on after it.
BREAK = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
LAST = np.iinfo(np.int64).max
ALIGNED = "doc_id long, n_a long, n_b long, groups string, links binary"
SCORED = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


class Aligned(NamedTuple):
    """Tokens of A and B in a text, its groups as text and its links."""

    n_a: int
    n_b: int
    groups: str
    links: bytes


NOTHING = Aligned(0, 0, "", b"")


def piece_file(path: str | None = None) -> bytes:
    """Content of the SentencePiece model at `path`; by default piece_bpe_32k.model in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def merge_path(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, ...]:
    """Overlapping tokens of two cuts of the same bytes, given by their ascending ends.

    Returns a token of each cut for every overlap, in order, and whether both end there.
    """
    total = len(a) + len(b)
    diagonal = np.arange(0, total, piece)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        first = searching & (a[np.minimum(middle, len(a) - 1)] <= b[diagonal - middle - 1])
        low, high = np.where(first, middle + 1, low), np.where(searching & ~first, middle, high)
    i, j = low, diagonal - low
    a, b = np.append(a, LAST), np.append(b, LAST)
    path = np.empty((3, len(diagonal), piece), np.int64)
    for step in range(piece):
        end_a, end_b = a[i], b[j]
        path[:, :, step] = i, j, end_a == end_b
        i = np.minimum(i + (end_a <= end_b), len(a) - 1)
        j = np.minimum(j + (end_a > end_b), len(b) - 1)
    i, j, together = path.reshape(3, -1)[:, :total]
    # after a shared end, its second token still has to be passed, maybe by the next piece
    overlap = np.append(False, together[:-1] == 1) == 0
    return i[overlap], j[overlap], together[overlap] == 1


def linkable(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Every pair of tokens that can end together, as sorted keys ``b * len(a) + a``.

    Of two tokens that end at one byte, the shorter is the end of the longer.  So there are no
    more pairs than bytes in both vocabularies (times the tokens that share one spelling),
    however large the corpus.
    """
    spelled = ({}, {})
    for ids, tokens in zip(spelled, (a, b)):
        for i, token in enumerate(tokens):
            ids.setdefault(token, []).append(i)
    found = {y * len(a) + x for x, token in enumerate(a) for k in range(len(token))
             for y in spelled[1].get(token[k:], ())}
    found.update(y * len(a) + x for y, token in enumerate(b) for k in range(len(token))
                 for x in spelled[0].get(token[k:], ()))
    return np.array(sorted(found), np.int64)


class Aligner:
    """Both tokenizers, with the stretches of text it has met."""

    def __init__(self, content: bytes, model: bytes) -> None:
        known = parse(content)
        self.a = tiktoken.Encoding("plain", pat_str=WORDS, mergeable_ranks=known.ids, special_tokens={})
        self.thorough = Tokenizer.from_buffer(content)
        self.thorough.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = [b""] * (1 + max([*known.ids.values(), *known.special.values()]))
        for token, i in known.ids.items():
            self.a_bytes[i] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i)
                        else b"" if self.b.is_control(i) or self.b.is_unknown(i)
                        else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes)]
        self.pairs = linkable(self.a_bytes, self.b_bytes)
        self.words = [f"{i}{mark}" for mark in ",|;" for i in range(max(map(len, self.sizes)))]
        self.word_sizes = np.array([*map(len, self.words)])
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.counts = np.empty((3, 0), np.int64)
        self.links = np.empty(0, np.int32)

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self.a.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        except ValueError:  # the faster library gives up on very long white space
            return np.array(self.thorough.encode(text, add_special_tokens=False).ids, np.int64)

    def _add(self, new: list[str], groups: list[str | None], counts: np.ndarray, links: np.ndarray) -> None:
        self.index.update(zip(new, range(len(self.groups), len(self.groups) + len(new))))
        self.groups += groups
        self.counts = np.append(self.counts, counts, axis=1)
        self.links = np.append(self.links, links)

    def learn(self, new: list[str]) -> None:
        """Align stretches of text, each with a space before it; of one that a tokenizer changes, groups are None."""
        text = " " + " ".join(new)
        a, b = self._encode(text), np.array(self.b.encode(text[1:]), np.int64)
        if not (b"".join(map(self.a_bytes.__getitem__, a.tolist())) == text.encode()
                == b"".join(map(self.b_bytes.__getitem__, b.tolist()))):
            if len(new) == 1:
                self._add(new, [None], np.zeros((3, 1), np.int64), self.links[:0])
            else:
                self.learn(new[:len(new) // 2])
                self.learn(new[len(new) // 2:])
            return
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        i, j, together = merge_path(end_a, end_b)
        last_a, last_b = i[together], j[together]
        links = np.searchsorted(self.pairs, b[last_b] * len(self.a_bytes) + a[last_a]).astype(np.int32)
        spelled, stops = self._spell(a, b, last_a, last_b)
        ends = np.cumsum([1 + len(t.encode()) for t in new])
        totals = [np.searchsorted(e, ends, "right") for e in (end_a, end_b, end_a[last_a])]
        stops = stops[totals[2] - 1].tolist()
        self._add(new, [spelled[p:q - 1] for p, q in zip([0, *stops], stops)],
                  np.diff(totals, prepend=0), links)

    def _spell(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray,
               last_b: np.ndarray) -> tuple[str, np.ndarray]:
        """Groups as text, a semicolon after each, and where each one ends."""
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        place_a = np.arange(len(a)) + np.repeat(last_b + 1 - size_b, size_a)
        place_b = np.arange(len(b)) + np.repeat(last_a + 1, size_b)
        word = np.empty(len(a) + len(b), np.int64)
        word[place_a], word[place_b] = a, b
        word[place_a[last_a]] += len(self.words) // 3
        word[place_b[last_b]] += len(self.words) // 3 * 2
        stops = np.cumsum(self.word_sizes[word])[place_b[last_b]]
        return "".join(map(self.words.__getitem__, word.tolist())), stops

    def align(self, texts: list[str]) -> list[Aligned]:
        """What `aligned` returns of each text; nothing where a tokenizer changes its bytes."""
        if len(self.index) > KNOWN_STRETCHES:
            self.forget()
        cut, index = [BREAK.split(t) for t in texts], self.index
        new = dict.fromkeys(t for stretches in cut for t in stretches if t not in index)
        # spaces at the end of a text must not meet the next stretch
        alone = [[t] for t in new if t[-1:] in ("", " ")]
        for part in [[t for t in new if t[-1:] not in ("", " ")], *alone]:
            if part:
                self.learn(part)
        at = [[index[t] for t in stretches] for stretches in cut]
        flat = np.concatenate(at)
        counts = self.counts[:, flat]
        totals = np.add.reduceat(counts, np.cumsum([0, *map(len, at[:-1])]), axis=1).T.tolist()
        starts = np.cumsum(self.counts[2]) - self.counts[2]
        links, end, out = self.links[gather(starts[flat], counts[2])], 0, []
        for stretches, (n_a, n_b, n_links) in zip(at, totals):
            start, end = end, end + n_links
            groups = [self.groups[i] for i in stretches]
            out.append(NOTHING if None in groups else
                       Aligned(n_a, n_b, ";".join(groups), links[start:end].tobytes()))
        return out

    def align_long(self, text: str) -> Aligned:
        """The same of one text of any length, of which only a part is worked on at once."""
        # later blocks begin with the space that every stretch has before it
        parts = [self.align([block[i > 0:]])[0] for i, block in enumerate(blocks(text, SLICE))]
        if NOTHING in parts:
            return NOTHING
        return Aligned(sum(p.n_a for p in parts), sum(p.n_b for p in parts),
                       ";".join(p.groups for p in parts), b"".join(p.links for p in parts))


@cache
def aligner(content: bytes, model: bytes) -> Aligner:
    """The aligner of a worker process for one pair of vocabularies."""
    return Aligner(content, model)


def aligned(docs: DataFrame, vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """Both tokenizers' view of a space and the text of every row of `docs` (doc_id, text).

    Returns doc_id, n_a, n_b (tokens), groups (``a1,a2|b1;a3|b2,b3``: ids of A and B, group by
    group) and links (32-bit places in `linkable`, one for each group).  Special tokens are plain
    text.  A text that is null, empty or that a tokenizer changes has no tokens.
    `vocabulary` is A's JSON file and `model` B's SentencePiece file.
    """
    content, pieces = vocabulary_file(vocabulary), piece_file(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, known = batch.column("doc_id"), batch.column("text"), aligner(content, pieces)
            for i, j in slices(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), SLICE):
                part = [t or "" for t in texts[i:j].to_pylist()]
                found = known.align(part) if j - i > 1 else [known.align_long(part[0])]
                yield pa.RecordBatch.from_arrays(
                    [ids[i:j], *map(pa.array, zip(*found))], ["doc_id", *Aligned._fields])

    return docs.select("doc_id", "text").mapInArrow(rows, ALIGNED)


def link_counts(rows: DataFrame, pairs: int) -> np.ndarray:
    """How often each of `pairs` linkable pairs is linked in all of `rows` (links).

    Every task adds up its own links first; the result is as long as the vocabularies make it.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(pairs, np.int64)
        for batch in batches:
            for links in batch.column("links"):
                total += np.bincount(np.frombuffer(links.as_buffer(), np.int32), minlength=pairs)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["pair", "n"])

    found = (rows.select("links").mapInArrow(counted, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(pairs, np.int64)
    counts[found["pair"]] = found["n"]
    return counts


def alignment_strength(docs: DataFrame, vocabulary: str | None = None,
                       model: str | None = None) -> DataFrame:
    """How well the tokenizers agree on each document, by the links of the whole corpus.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links to the token of A that the token
    of B is linked to most often, ties included), count_sum (how often each link's pair occurs,
    summed) and groups_sha256 (checksum of the groups, empty without tokens).
    """
    found = materialize(aligned(docs, vocabulary, model).select(
        "doc_id", "n_a", "n_b", "links",
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")))
    known = aligner(vocabulary_file(vocabulary), piece_file(model))
    counts = link_counts(found, len(known.pairs))
    owner = known.pairs // len(known.a_bytes)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    most = np.repeat(np.maximum.reduceat(counts, first), np.diff(first, append=len(owner)))
    best = counts == most

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.frombuffer(b.as_buffer(), np.int32) for b in batch.column("links")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_a"), batch.column("n_b"),
                 *(pa.array([*map(f, links)], pa.int64()) for f in
                   (len, len, lambda x: int(best[x].sum()), lambda x: int(counts[x].sum()))),
                 batch.column("groups_sha256")], SCORED)

    return found.mapInArrow(scored, ", ".join(
        f"{c} {'string' if c == 'groups_sha256' else 'long'}" for c in SCORED))
