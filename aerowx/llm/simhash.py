"""Near-duplicate documents by SimHash, found with a vantage-point tree.

A document's 64-bit fingerprint takes, bit by bit, the majority of its
shingles' hashes.  Fingerprints that differ in few bits are linked.

Fingerprints are first dealt by blocks of their bits: cut into more blocks than
bits may differ, two close ones agree in some block, so they meet in its bucket.
Each fingerprint is dealt to a fixed number of buckets, which unlike fingerprints
fill evenly.  Buckets that are large all the same hold many similar fingerprints.
These are divided by a vantage-point tree, by their Hamming distance to chosen
vantage fingerprints: by the triangle inequality, a pair that a boundary
separates lies close to it on both sides, so only fingerprints near a boundary
are copied across.  Each leaf of the tree is a shard that one task searches
exactly.

The tree's shape comes from a bounded sample; every fingerprint of these buckets
is routed through it, and no pair is lost whatever its shape.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.llm.components import connected_components
from aerowx.session import ensure_checkpoint_dir

SEED = 42
#: Fingerprints that shape the tree.
SAMPLE_ROWS = 16_384
#: Fingerprints for which a shard is the home.
SHARD_ROWS = 4_096
#: Unlike fingerprints in a bucket, on average.
BUCKET_ROWS = 512
#: A boundary that most fingerprints lie close to would only copy them.
MOST_NEAR = 0.8
#: Pairs compared in one step.
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words are separated by ASCII white space and A-Z is lower-cased.  A text
    shorter than a shingle is one shingle; a text without words (or null) has
    fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, count = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:count].tolist()
    ends = ends[-count:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        some = [digest(joined[a:b], SEED) for a, b in zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])]
        bits = np.unpackbits(np.array(some, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


@dataclass(frozen=True)
class Leaf:
    """A shard; one whose fingerprints no boundary separates is dealt to several chunks."""

    number: int
    chunks: int


@dataclass(frozen=True)
class Branch:
    """``inside`` holds what is at most ``radius`` bits from the vantage fingerprint."""

    vantage: int
    radius: int
    inside: Branch | Leaf
    outside: Branch | Leaf


def _distance(prints: np.ndarray, vantage: int) -> np.ndarray:
    return np.bitwise_count(prints ^ np.uint64(vantage)).astype(np.int16)


def build_tree(sample: np.ndarray, rows: int, reach: int, shard_rows: int = SHARD_ROWS) -> Branch | Leaf:
    """Divide ``rows`` fingerprints, of which ``sample`` is typical, into shards."""
    leaves = 0
    weight = rows / max(1, len(sample))

    def leaf(expected: float) -> Leaf:
        nonlocal leaves
        leaves += 1
        return Leaf(leaves - 1, max(1, round(expected / shard_rows)))

    def grow(part: np.ndarray) -> Branch | Leaf:
        expected = len(part) * weight
        if expected <= shard_rows or len(part) < 8:
            return leaf(expected)
        choices = []
        for vantage in part[:: max(1, len(part) // 8)][:8].tolist():
            away = _distance(part, vantage)
            radius = int(np.median(away))
            near = float(np.mean((away > radius - reach) & (away <= radius + reach)))
            choices.append((near, vantage, radius, away <= radius))
        near, vantage, radius, inside = min(choices, key=lambda x: x[:3])
        if near > MOST_NEAR or inside.all():
            return leaf(expected)
        return Branch(vantage, radius, grow(part[inside]), grow(part[~inside]))

    return grow(sample)


def route(tree: Branch | Leaf, prints: np.ndarray, ids: np.ndarray, reach: int) -> pd.DataFrame:
    """The shards each fingerprint belongs to: one as home, others as guest.

    A fingerprint just inside a boundary also visits the outside, as a guest
    of every shard there that may hold a neighbour; the outside need not visit
    back, so each close pair meets in exactly one place.
    """
    out = []

    def emit(leaf: Leaf, chunk: np.ndarray | int, rows: np.ndarray, home: bool) -> None:
        out.append(pd.DataFrame({"shard": leaf.number, "chunk": chunk, "home": home, "print": prints[rows].view(np.int64), "id": ids[rows]}))

    def visit(node: Branch | Leaf, homes: np.ndarray, guests: np.ndarray) -> None:
        if not len(homes) and not len(guests):
            return
        if isinstance(node, Leaf):
            own = (prints[homes] % np.uint64(node.chunks)).astype(np.int64)
            emit(node, own, homes, True)
            for chunk in range(node.chunks):
                emit(node, chunk, np.concatenate((guests, homes[own < chunk])), False)
            return
        home_away, guest_away = _distance(prints[homes], node.vantage), _distance(prints[guests], node.vantage)
        inner = home_away <= node.radius
        crossing = homes[inner & (home_away + reach > node.radius)]
        visit(node.inside, homes[inner], guests[guest_away - reach <= node.radius])
        visit(node.outside, homes[~inner], np.concatenate((guests[guest_away + reach > node.radius], crossing)))

    visit(tree, np.arange(len(prints)), np.arange(0))
    return pd.concat(out, ignore_index=True)


def link(prints: np.ndarray, ids: np.ndarray, homes: np.ndarray, reach: int) -> np.ndarray:
    """For each fingerprint of a shard, the smallest id that links inside the shard lead to.

    Homes are compared with everything in the shard; guests meet each other at home.
    """
    order = np.lexsort((ids, ~homes))  # homes first
    prints, ids, count = prints[order], ids[order], int(homes.sum())
    parent = np.arange(len(ids))

    def roots(of: np.ndarray) -> np.ndarray:
        while True:
            above = parent[of]
            if (above == of).all():
                return of
            of = above

    step = max(1, PAIRS_AT_ONCE // max(1, len(ids)))
    for at in range(0, count, step):
        close = np.bitwise_count(prints[at : min(count, at + step), None] ^ prints[None, at:]) <= reach
        for row in np.flatnonzero(close.sum(axis=1) > 1).tolist():
            near = np.flatnonzero(close[row]) + at
            joined = np.unique(roots(near))
            parent[joined] = parent[near] = joined[0]
    top = roots(np.arange(len(ids)))
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, top, ids)
    found = np.empty(len(ids), np.int64)
    found[order] = least[top]
    return found


def block_masks(rows: int, reach: int) -> list[int]:
    """Bits to deal fingerprints by, such that any two at most ``reach`` bits apart agree in one of these masks.

    The 64 bits are cut into ``reach`` blocks and some more, so that as many as
    those more are left untouched.  More of them are taken together the more
    rows there are, to keep buckets small.
    """
    needed = max(1, int(rows / BUCKET_ROWS).bit_length())
    together = next(n for n in range(1, 64 - reach) if n * (64 // (reach + n)) >= min(needed, 40))
    size = 64 // (reach + together)
    blocks = [((1 << size) - 1) << (size * i) for i in range(reach + together)]
    masks = [sum(some) for some in combinations(blocks, together)]
    # Of each mask only the lowest bits that are needed.
    places = [[bit for bit in range(64) if mask >> bit & 1][:needed] for mask in masks]
    return [sum(1 << bit for bit in some) for some in places]


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def close_pairs(prints: DataFrame, reach: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links (id, other) that connect all fingerprints at most ``reach`` bits apart.

    ``prints`` has distinct fingerprints ``print`` with one ``id`` each.  The
    links of a shard form a star for each connected group in it, never all
    pairs.
    """
    masks = F.array(*(F.lit(_signed(mask)) for mask in block_masks(prints.count(), reach)))
    bucket = F.posexplode(F.transform(masks, lambda mask: mask.bitwiseAND(F.col("print"))))
    dealt = prints.select("print", "id", bucket.alias("block", "bits"))
    large = dealt.groupBy("block", "bits").count().where(F.col("count") > shard_rows).select("block", "bits").checkpoint()

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        ids = shard["id"].to_numpy(np.int64)
        least = link(shard["print"].to_numpy(np.int64).view(np.uint64), ids, shard["home"].to_numpy(bool), reach)
        return pd.DataFrame({"id": ids, "other": least})[ids != least]

    links = "id long, other long"
    even = dealt if large.isEmpty() else dealt.join(large, ["block", "bits"], "left_anti")
    found = even.withColumn("home", F.lit(True)).groupBy("block", "bits").applyInPandas(search, links)
    if large.isEmpty():
        return found

    crowded = dealt.join(large, ["block", "bits"], "left_semi").checkpoint()
    sample = crowded.orderBy(F.xxhash64("print", "block"), "print", "block").limit(SAMPLE_ROWS).toPandas()["print"]
    tree = build_tree(sample.to_numpy(np.int64).view(np.uint64), crowded.count(), reach, shard_rows)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (block, bits), part in batch.groupby(["block", "bits"]):
                routed = route(tree, part["print"].to_numpy(np.int64).view(np.uint64), part["id"].to_numpy(np.int64), reach)
                yield routed.assign(block=block, bits=bits)

    shards = crowded.mapInPandas(deal, "block int, bits long, shard long, chunk long, home boolean, print long, id long")
    return found.unionByName(shards.groupBy("block", "bits", "shard", "chunk").applyInPandas(search, links))


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    reach: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Each document's id, ``fingerprint`` and ``component_id``.

    ``fingerprint`` is 16 hexadecimal digits.  ``component_id`` is the smallest
    id reachable over links of at most ``reach`` differing bits, the document's
    own included.  Null and empty texts have fingerprint 0 and link like any
    other; repeated rows stay repeated.  A document without an id belongs to
    its copies' component but never names one.  Other columns are ignored, and
    an empty table gives an empty result.
    """
    ensure_checkpoint_dir(documents.sparkSession)

    @F.pandas_udf("long")
    def sketch(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    prints = documents.select(F.col(id_column).alias("id"), sketch(F.col(text_column)).alias("print")).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("id").alias("id"))
    groups = connected_components(close_pairs(distinct.where("id is not null"), reach, shard_rows))
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "print", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "print", "left").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
