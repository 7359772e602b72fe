"""Arithmetic helpers that stay safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def simple_return(later: Column, earlier: Column) -> Column:
    """``later / earlier - 1``; null when either side is null or earlier is 0."""
    return F.try_divide(later, earlier) - F.lit(1.0)
