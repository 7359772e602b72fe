"""A byte-level BPE vocabulary file, read once and shipped to the executors with the work."""

from __future__ import annotations

import json
import os
from functools import cache
from typing import NamedTuple

#: How texts are cut into words before any merge.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary(NamedTuple):
    """`ids` of byte strings, `merges` in order of rank as pairs of ids, and special tokens."""

    ids: dict[bytes, int]
    merges: list[tuple[int, int]]
    special: dict[str, int]


def vocabulary_file(path: str | None = None) -> bytes:
    """Content of the vocabulary at `path`; by default byte_bpe_50k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        return f.read()


@cache
def parse(content: bytes) -> Vocabulary:
    """Read a vocabulary in the JSON format of the `tokenizers` library.

    That format writes each byte as a printable character: bytes that print
    stand for themselves, the others for the characters from 256 on.
    """
    printed = [b for b in range(256) if 33 <= b < 127 or 161 <= b and b != 173]
    hidden = [b for b in range(256) if b not in printed]
    byte = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(hidden)}
    data = json.loads(content)
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    known = data["model"]["vocab"]
    ids = {bytes(byte[c] for c in word): i for word, i in known.items() if word not in special}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
    return Vocabulary(ids, [(known[a], known[b]) for a, b in pairs], special)
