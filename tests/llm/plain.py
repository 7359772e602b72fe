"""Plain one-machine versions of the text operators, to compare results with."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import xxhash
from tokenizers import Tokenizer

SECRETS = {
    "assign": (re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                          r"""([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def certain_secrets(text: str | None) -> list[tuple[int, int, str, int]]:
    """(start, order of kind, kind, end) of every match of the three certain kinds."""
    return sorted((m.start(), i, kind, m.end())
                  for i, (kind, (pattern, group, least)) in enumerate(SECRETS.items())
                  for m in pattern.finditer(text or "") if len(m[group]) >= least)


def secrets_row(text: str | None) -> tuple:
    """n_assign, n_access, n_hex and base_sha256."""
    spans = certain_secrets(text)
    counts = [sum(s[2] == kind for s in spans) for kind in SECRETS]
    return *counts, sha256(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans))


def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def tokens_row(known: Tokenizer, text: str | None) -> tuple[int, str, str]:
    """Token count, digest of the ids and digest of the text decoded from them."""
    ids = known.encode(text or "", add_special_tokens=False).ids
    return (len(ids), sha256(np.array(ids, "<u4").tobytes()),
            sha256(known.decode(ids, skip_special_tokens=False)))


def piece_checksum(known: Tokenizer, text: str | None, start: int, length: int) -> int:
    ids = [*known.encode(text or "", add_special_tokens=False).ids, 1]
    return zlib.crc32(np.array(ids[start:start + length], "<u4").tobytes())


def simhash(text: str | None, words: int) -> int:
    """Majority of each bit over the hashes of a text's word shingles."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not found:
        return 0
    shingles = [" ".join(found[i:i + words]) for i in range(max(1, len(found) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_within(prints: dict[int, int], radius: int) -> dict[int, int]:
    """Smallest id reachable from each id over fingerprints that differ in `radius` bits at most."""
    ids = np.array(sorted(prints))
    values = np.array([prints[i] for i in ids], np.uint64)
    label = np.arange(len(ids))
    changed = True
    while changed:
        changed = False
        for i in range(len(ids)):
            near = np.bitwise_count(values ^ values[i]) <= radius
            low = label[near].min()
            if (label[near] != low).any():
                label[near] = low
                changed = True
    return dict(zip(ids.tolist(), ids[label].tolist()))


def nearest_rows(vectors: dict[int, np.ndarray], queries: list[int], k: int) -> dict[int, list]:
    """For each query, the k other ids with the largest inner product, and those products."""
    ids = np.array(sorted(vectors))
    table = np.array([vectors[i] for i in ids], np.float64)
    out = {}
    for q in queries:
        score = (table * vectors[q].astype(np.float64)).sum(axis=1)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(score[i])) for i in order]
    return out
