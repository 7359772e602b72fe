"""Training sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are powers of two that
add up to n (Pouransari et al., 2024).  Each piece is a sequence of its own:
none holds tokens of two documents, and none needs padding, because a batch takes
its sequences from the bucket of one length.  Written with
``partitionBy("length")``, every bucket is a folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from factorfold.llm.common import slices
from factorfold.llm.vocabulary import WORDS, parse, vocabulary_file

LONGEST = 2048
END_OF_DOCUMENT = 1
SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, token_ids binary")


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Powers of two, largest first and none over `longest`, that add up to `tokens`."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [
        1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


@cache
def _encoder(content: bytes) -> tuple[tiktoken.Encoding, Tokenizer]:
    known = parse(content)
    fast = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=known.ids,
                             special_tokens=known.special)
    return fast, Tokenizer.from_buffer(content)


def encode(text: str, content: bytes) -> np.ndarray:
    """Token ids of a whole text, as the `tokenizers` library gives them.

    The faster library of the two gives up on white space over a million
    characters long; such texts go to the other.
    """
    fast, thorough = _encoder(content)
    try:
        return fast.encode_to_numpy(text, allowed_special="all").astype(np.uint32)
    except ValueError:
        return np.array(thorough.encode(text, add_special_tokens=False).ids, np.uint32)


def pack(docs: DataFrame, vocabulary: str | None = None, longest: int = LONGEST) -> DataFrame:
    """Sequences of at most `longest` tokens from every row of `docs` (doc_id, text).

    A document is its tokens and an end mark, so an empty or null text has one
    token.  Returns one row per piece: doc_id, start (tokens of the document
    before it), length, doc_tokens, sequence_id, offset (0, as a piece fills its sequence)
    and token_ids (32-bit little-endian).  Rows repeat if documents do.
    """
    content = vocabulary_file(vocabulary)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for i, j in slices(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
                encoded = [np.append(encode(t or "", content), np.uint32(END_OF_DOCUMENT))
                           for t in texts[i:j].to_pylist()]
                cut = [piece_lengths(len(e), longest) for e in encoded]
                each = np.array([len(c) for c in cut])
                total = np.repeat([len(e) for e in encoded], each)
                length = np.concatenate(cut).astype(np.int64)
                ends = np.cumsum(length)
                before = np.repeat(np.cumsum([0, *map(len, encoded)])[:-1], each)
                flat = np.concatenate(encoded)
                offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
                token_ids = pa.Array.from_buffers(
                    pa.binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])
                yield pa.RecordBatch.from_arrays(
                    [ids[i:j].take(pa.array(np.repeat(np.arange(j - i), each))),
                     pa.array(ends - length - before), pa.array(length), pa.array(total),
                     pa.array(sequence + np.arange(len(length))),
                     pa.array(np.zeros(len(length), np.int64)), token_ids],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset",
                     "token_ids"])
                sequence += len(length)

    return docs.select("doc_id", "text").mapInArrow(pieces, SCHEMA)
