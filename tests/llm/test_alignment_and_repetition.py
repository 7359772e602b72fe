"""Aligned tokenizers, repetition and the recursive tokenizer against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
import regex
import sentencepiece
import tiktoken

from factorfold.llm import alignment, recursive_bpe
from factorfold.llm.alignment import Aligner, merge_path
from factorfold.llm.repetition import find_runs, repetition_report
from factorfold.llm.vocabulary import WORDS, parse, vocabulary_file


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


# -- aligned tokenizers -------------------------------------------------------------------

@pytest.fixture(scope="module")
def tokenizers():
    """Ids and bytes of a text's tokens, for both tokenizers, straight from their libraries."""
    ids = parse(vocabulary_file()).ids
    a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
    spelled = {i: b for b, i in ids.items()}
    b = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def piece(i: int) -> bytes:
        name = b.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if b.is_byte(i) else name.replace("▁", " ").encode()

    return (lambda t: [(i, spelled[i]) for i in a.encode_ordinary(" " + t)],
            lambda t: [(i, piece(i)) for i in b.encode(t)])


def plain_groups(tokenizers, text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups by walking both token lists; none where a tokenizer changes the text."""
    a, b = (f(text or "") for f in tokenizers)
    if not text or not b"".join(x for _, x in a) == b"".join(x for _, x in b) == f" {text}".encode():
        return []
    groups, at_a, at_b = [([], [])], 0, 0
    while a or b:
        if at_a <= at_b:
            i, data = a.pop(0)
            at_a += len(data)
            groups[-1][0].append(i)
        else:
            i, data = b.pop(0)
            at_b += len(data)
            groups[-1][1].append(i)
        if at_a == at_b:
            groups.append(([], []))
    return groups[:-1]


def spell(groups) -> str:
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def test_odd_texts_align_whether_cut_into_blocks_or_not(tokenizers, monkeypatch):
    texts = ["a", " ", "  ", "a ", "a  b", "x\n y \t z  ", "     b", "▁ no", "fine then", "a\x1c b",
             "<s> <|endoftext|> </s>", "é中文 \U0001f600 " * 9, "word " * 500]
    known = Aligner(vocabulary_file(), alignment.piece_file())
    want = [spell(plain_groups(tokenizers, t)) for t in texts]
    assert [r.groups for r in known.align(texts)] == want
    monkeypatch.setattr(alignment, "SLICE", 7)
    assert [known.align_long(t).groups for t in texts] == want


@pytest.mark.parametrize("piece", [1, 3, 256])
def test_pieces_of_a_merge_give_every_overlap_once(piece):
    draw = np.random.default_rng(piece)
    for total in (1, 2, 40, 300):
        a, b = (np.append(np.flatnonzero(draw.random(total - 1) < p) + 1, total) for p in (0.4, 0.6))
        i, j, together = merge_path(a, b, piece)
        start_a, start_b = np.append(0, a[:-1]), np.append(0, b[:-1])
        want = [(x, y, a[x] == b[y]) for x in range(len(a)) for y in range(len(b))
                if start_a[x] < b[y] and start_b[y] < a[x]]
        assert [*zip(i, j, together)] == want


# -- repetition ---------------------------------------------------------------------------

def plain_runs(words: list, shortest: int = 24, times: int = 3) -> list[tuple[int, int, int]]:
    """Every stretch that keeps a period, period by period; the smallest period of each counts."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length, first, start = i - start + period, start, None
                if length >= max(shortest, times * period):
                    found.setdefault((first, length), period)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_in_random_sequences_equal_brute_force():
    draw = random.Random(3)
    for _ in range(600):
        limits = draw.choice([(24, 3), (6, 3), (5, 2), (2, 2)])
        words: list[int] = []
        while len(words) < draw.choice([0, 5, 40, 150]):
            phrase = [draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(draw.randint(1, 9))]
            words += phrase * draw.choice([1, 1, 2, 5, 12]) + phrase[:draw.randint(0, len(phrase))]
        numbers = np.array([0, *(w + 1 for w in words), 1000])
        assert [(s - 1, n, p) for s, n, p in find_runs(numbers, *limits)] == plain_runs(words, *limits)


@pytest.fixture(scope="module")
def repeated(spark):
    """Invented texts with phrases written over and over, next to plain ones."""
    phrase = "so it goes on and on "
    texts = [None, "", " \n", "one two three", "na " * 23, "na " * 24, "x " + phrase * 5 + "end",
             phrase * 4 + "then " + "la la di " * 9, "a b " * 40 + "a c " * 40, "é é " * 30]
    rows = [*enumerate(texts), (6, texts[6]), (None, phrase * 9)]
    return rows, spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, runs int")


def test_report_equals_a_plain_one(repeated):
    rows, docs = repeated
    want = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        most = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        want.append((doc_id, len(runs), *most, most[0] is not None and 1000 * most[1] // most[2] or None,
                     sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)),
                     sha(" ".join(w for i, w in enumerate(words) if i not in dropped))))
    assert Counter(map(tuple, repetition_report(docs).collect())) == Counter(want)


# -- recursive tokenizer ------------------------------------------------------------------

@pytest.fixture(scope="module")
def library():
    return recursive_bpe.tables(recursive_bpe.rank_file()).library


def test_random_words_merge_as_the_library_merges_them(library, monkeypatch):
    draw = np.random.default_rng(8)
    texts = ["".join(map(chr, draw.integers(32, 1200, n))) for n in draw.integers(0, 60, 200)]
    texts += [c * n for c in "ae =-\n" for n in range(1, 40)]
    known = recursive_bpe.tables(recursive_bpe.rank_file())
    known.forget()
    monkeypatch.setattr(recursive_bpe, "QUERY", 500)
    assert [ids.tolist() for ids in known.encode(texts)] == [library.encode_ordinary(t) for t in texts]


def test_the_recursion_keeps_one_row_for_a_word_and_each_of_its_merges():
    known = recursive_bpe.tables(recursive_bpe.rank_file())
    words = [b"internationalisation", b" understandable", b"zqxj"]
    _, sizes = known.merge(words)
    steps = recursive_bpe.CONTRACT[:recursive_bpe.CONTRACT.rindex("SELECT")] + "SELECT count(*) FROM steps"
    assert known.db.execute(steps).fetchone()[0] == len(words) + sum(map(len, words)) - sum(sizes)


def test_ascii_texts_are_cut_into_the_same_words():
    draw = random.Random(3)
    letters = [*map(chr, range(128)), *"'' \n\t  strvemld"]
    for _ in range(5000):
        text = "".join(draw.choices(letters, k=12))
        assert recursive_bpe.ASCII_WORDS.findall(text) == regex.findall(WORDS, text)
