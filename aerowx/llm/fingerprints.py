"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch holds the smallest hashes of a text's shingles.  Two sketches tell
how alike their texts are, how much of one the other holds, and how many
distinct shingles there are; the sketch of a whole is made from the sketches
of its parts.  Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.llm.shingles import bind, shingle_hashes

#: Hashes in a sketch: likeness is then exact to about 0.04.
SIZE = 128


def sketch(text: Column, shingle_words: int = 5, size: int = SIZE) -> Column:
    """The ``size`` smallest distinct shingle hashes of a text, in order.

    Words are what white space separates, case ignored.  A text shorter than a
    shingle is one shingle; a null text or one without words has an empty
    sketch.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    hashes = shingle_hashes(F.transform(words, lambda w: F.xxhash64(w)), shingle_words)
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merged(one: Column, other: Column, size: int = SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(one, other)), 1, size)


def resemblance(one: Column, other: Column, size: int = SIZE) -> Column:
    """Shared share of all distinct shingles of both, 0 to 1; two empty texts are alike."""
    both = merged(one, other, size)
    shared = F.size(F.array_intersect(F.array_intersect(one, other), both))
    return F.when(F.size(one) + F.size(other) == 0, 1.0).otherwise(shared / F.greatest(F.lit(1), F.size(both)))


def distinct_shingles(sketched: Column, size: int = SIZE) -> Column:
    """Number of distinct shingles, exact where the sketch holds all of them."""
    last = F.element_at(sketched, size).cast("double") / 2.0**64 + 0.5
    return F.when(F.size(sketched) < size, F.size(sketched).cast("double")).otherwise((size - 1) / last)


def containment(one: Column, other: Column, size: int = SIZE) -> Column:
    """Share of the first text's shingles that the second has as well, 0 to 1."""
    own, rest = distinct_shingles(one, size), distinct_shingles(other, size)
    share = bind(resemblance(one, other, size), lambda r: r / (1 + r) * (own + rest) / own)
    return F.when(F.size(one) == 0, 1.0).otherwise(F.least(F.lit(1.0), share))


def as_text(sketched: Column) -> Column:
    """A sketch as one string, 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketched, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def merge_parts(parts: DataFrame, keys: list[str], column: str = "sketch", size: int = SIZE) -> DataFrame:
    """One sketch for each key from the sketches of its parts.

    Every task keeps only the smallest hashes of each key before the shuffle,
    so a key with very many parts stays small.  Keys whose parts are all empty
    have an empty sketch.
    """
    hashes = parts.select(*keys, F.explode_outer(column).alias("hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("hash").asc_nulls_last()))
    return (
        hashes.withColumn("rank", rank)
        .where(F.col("rank") <= size)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("hash")).alias(column))
    )
