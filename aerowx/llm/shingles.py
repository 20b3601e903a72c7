"""Hashes of word shingles as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def shingle_hashes(hashes: Column, words: int) -> Column:
    """One hash for each run of ``words`` elements; a shorter array is one run, an empty one none."""

    def runs(each: Column) -> Column:
        joined = F.transform(each, lambda h, i: F.xxhash64(h, *(F.get(each, i + k) for k in range(1, words))))
        return F.slice(joined, F.lit(1), F.greatest(F.lit(1), F.size(each) - (words - 1)))

    return bind(hashes, runs)
