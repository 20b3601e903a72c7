"""Prefix trie of conversations: what they share, turn by turn.

Each distinct sequence of first turns is a node, named by the smallest id of the
conversations that start with it and by its depth.  Sums over subtrees are
rolled up in bands of ``BAND`` depths: each node adds itself to its ancestors
within its band only, then the finished sums of the nodes that begin a band are
added to their ancestors in the band above.  The nodes that begin bands form a
trie themselves, which is summed in the same way.  So a conversation of any
length takes a few steps, and no node is copied more than ``2 * BAND`` times.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import md5
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.session import work_dir

BAND = 16
SUMS = ("n_leaves", "saved_bytes")


class Trie(NamedTuple):
    """The nodes, and where each conversation ends: (member, conv_id, depth)."""

    nodes: DataFrame
    ends: DataFrame


def gather_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) with the turns in order, each as a digest of its role and text and the text's bytes.

    Turns are ordered by ``turn``, null first, and equal ones by role and text;
    repeated rows stay repeated.  A null role or text is empty.  Rows without
    ``conv_id`` belong to no conversation and are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    digest = lambda t: F.unhex(F.md5(F.concat_ws(":", F.length(t["role"]), t["role"], t["text"])))
    return (
        turns.where("conv_id is not null")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            F.transform(
                "turns", lambda t: F.struct(digest(t).alias("digest"), F.octet_length(t["text"]).cast("long").alias("n_bytes"))
            ).alias("turns"),
        )
    )


def _prefix_keys(digests: pd.Series) -> pd.Series:
    """A key for each prefix of a sequence, the empty one included, from its elements' digests."""

    def keys(elements) -> list[bytes]:
        found = [b""]
        for element in elements:
            found.append(md5(found[-1] + element).digest())
        return found

    return digests.map(keys)


def _written(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _own_depths(step: int) -> Column:
    """Depths of a path that ``step`` divides and at which the conversation names the node."""
    return F.filter(F.sequence(F.lit(0), F.size("path") - 1, F.lit(step)), lambda d: F.get("path", d) == F.col("conv_id"))


def _lift(sums: DataFrame, paths: DataFrame, every: int, first: Callable, last: Callable, step: int) -> DataFrame:
    """Add each node's sums to its ancestors from depth ``first`` to ``last``, every ``step``."""
    above = lambda d: F.transform(
        F.sequence(first(d), last(d), F.lit(step)), lambda a: F.struct(F.get("path", a).alias("conv_id"), a.alias("depth"))
    )
    lines = F.transform(_own_depths(every), lambda d: F.struct(d.alias("depth"), above(d).alias("above")))
    return (
        sums.join(paths.select("conv_id", F.inline(lines)), ["conv_id", "depth"])
        .select(F.inline("above"), *SUMS)
        .groupBy("conv_id", "depth")
        .agg(*(F.sum(c).alias(c) for c in SUMS))
    )


def _subtree_sums(own: DataFrame, paths: DataFrame, deepest: int, step: int = 1) -> DataFrame:
    """Sums over each node's subtree, of nodes at depths that ``step`` divides."""
    band = step * BAND
    inside = _lift(own, paths, step, lambda d: d - d % band, lambda d: d, step)
    if deepest < band:
        return inside
    inside = _written(inside, "band_sums")
    finished = _subtree_sums(inside.where(F.col("depth") % band == 0), paths, deepest, band)
    below = _lift(finished.where("depth > 0"), paths, band, lambda d: d - band, lambda d: d - step, step)
    return inside.unionByName(below).groupBy("conv_id", "depth").agg(*(F.sum(c).alias(c) for c in SUMS))


def prefix_trie(conversations: DataFrame) -> Trie:
    """The trie of (conv_id, turns) rows, one for each conversation, as ``gather_turns`` makes them.

    ``conv_id`` is an integer that no two rows share.  A conversation may have no
    turns; it ends at the root.  Nodes have the columns ``conv_id``, ``depth``,
    ``parent_conv_id`` (null at the root), ``n_convs`` that start with the node's
    turns, ``n_children``, ``n_leaves`` in the subtree, and ``saved_bytes``: what
    the subtree's turns would take again if every conversation were stored by
    itself.  No conversations give no nodes.
    """
    keys = F.pandas_udf(_prefix_keys, "array<binary>")(F.transform("turns", lambda t: t["digest"]))
    steps = F.transform("keys", lambda k, d: F.struct(k.alias("key"), F.when(d > 0, F.get("turns", d - 1)["n_bytes"]).otherwise(0).alias("n_bytes")))
    steps = _written(
        conversations.withColumn("keys", keys).select(
            "conv_id", F.size("turns").alias("n_turns"), F.posexplode(steps).alias("depth", "step")
        ).select("conv_id", "n_turns", "depth", "step.*"),
        "conversation_steps",
    )
    shared = _written(
        steps.groupBy("key").agg(
            F.min("conv_id").alias("name"), F.max("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
            F.max("n_bytes").alias("n_bytes"), F.count_if(F.col("depth") == F.col("n_turns")).alias("n_ends"),
        ),
        "shared_steps",
    )
    # Both sides are read from storage, so that Spark can split the steps that very many conversations share.
    named = steps.select("key", "conv_id", "depth").join(shared.select("key", "name"), "key")
    paths = _written(
        named.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("depth", "name"))).alias("path"))
        .select("conv_id", F.transform("path", lambda p: p["name"]).alias("path")),
        "conversation_paths",
    )

    own = shared.select(
        F.col("name").alias("conv_id"), "depth", "n_convs",
        (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_bytes"),
    )
    deepest = paths.agg(F.max(F.size("path")) - 1).first()[0] or 0
    sums = _subtree_sums(own.drop("n_convs"), paths, deepest)
    parent = F.transform(_own_depths(1), lambda d: F.struct(d.alias("depth"), F.get("path", d - 1).alias("parent_conv_id")))
    parents = paths.select("conv_id", F.inline(parent))
    children = (
        parents.where("depth > 0")
        .groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
        .agg(F.count(F.lit(1)).alias("n_children"))
    )
    at = ["conv_id", "depth"]
    nodes = own.select(*at, "n_convs").join(parents, at).join(sums, at).join(children, at, "left").select(
        *at, "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), *SUMS
    )
    ends = paths.select(F.col("conv_id").alias("member"), F.element_at("path", -1).alias("conv_id"), (F.size("path") - 1).alias("depth"))
    return Trie(nodes, ends)
