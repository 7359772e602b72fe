"""What the text operators share: table readers and the folding of text slices."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorfold.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Text table `name` under the folder `tables`, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables, name))


def id_share(doc_id: str, parts: int) -> Column:
    """Which of `parts` shares a document falls in, by the CRC-32 of its id written as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def drawn(share: float, *columns: str) -> Column:
    """Whether a row is among a `share` (0 to 1) of all rows, by a hash of `columns`."""
    return F.pmod(F.xxhash64(*columns, F.lit("drawn")), F.lit(1 << 52)) < int(min(share, 1) * (1 << 52))


def slices(sizes: list[int], most: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of rows of about `most` bytes, so that work arrays stay small.

    A row larger than `most` is a run of its own.
    """
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


#: Before a space that follows a word and does not end the text: no tokenizer here joins the two.
WORD_END = re.compile(r"(?<=\S)(?= .)", re.DOTALL)


def blocks(text: str, most: int) -> Iterator[str]:
    """Cut a text at word ends into blocks of about `most` characters, or one if it is shorter."""
    start = 0
    while (cut := WORD_END.search(text, start + most)) is not None:
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places of all items of the runs that begin at `starts`, run after run."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
