"""Connected components of a link table, by alternating star contractions.

Every round rewires links towards the smallest id within reach: first each
node hands its larger neighbours to its smallest one, then each node joins its
smallest neighbours together, and last every partition settles the links it
happens to hold.  The table never grows beyond the number of links, and a
handful of rounds settles graphs of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.session import ensure_checkpoint_dir

#: A node with very many links is dealt to this many join keys.
HUB_PARTS = 8


def _large_star(links: DataFrame) -> DataFrame:
    """Give every larger neighbour of a node the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = both.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(HUB_PARTS - 1)))
    return (
        both.where("low > node")
        .withColumn("part", F.pmod("low", F.lit(HUB_PARTS)).cast("int"))
        .join(smallest.withColumn("part", parts), ["node", "part"])
        .select(F.col("low").alias("node"), F.col("least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Join a node's smaller neighbours, and the node, to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = (
        links.join(smallest, "node")
        .where("low != least")
        .select(F.col("low").alias("node"), F.col("least").alias("low"))
    )
    return moved.unionByName(smallest.select("node", F.col("least").alias("low"))).distinct()


def smallest_reachable(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some links, and the smallest node that each one reaches over them."""
    nodes, places = np.unique(np.concatenate((one, other)), return_inverse=True)
    one, other = places[: len(one)], places[len(one) :]
    least = np.arange(len(nodes))
    while (least[one] != least[other]).any():
        a, b = least[one], least[other]
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (least != least[least]).any():
            least = least[least]
    return nodes, nodes[least]


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    links = pd.concat([pd.DataFrame({"node": [], "low": []}, dtype=np.int64), *batches])
    nodes, least = smallest_reachable(links["node"].to_numpy(), links["low"].to_numpy())
    yield pd.DataFrame({"node": nodes, "low": least})[nodes != least]


def _is_settled(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none."""
    ends = links.select(F.col("node").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("low").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    counted = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return counted.where("up > 1 or up > 0 and down > 0").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node that is not its component's smallest.

    ``links`` has two integer columns, in any direction and with repeats; links
    of a node to itself or to null are ignored.  ``component`` is the smallest
    node reachable.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    one, other = (F.col(c).cast("long") for c in links.columns)
    schema = "node long, low long"
    links = links.where(one != other).select(F.greatest(one, other).alias("node"), F.least(one, other).alias("low")).distinct()
    links = links.mapInPandas(_settle, schema).checkpoint()
    while not _is_settled(links):
        links = _small_star(_large_star(links)).mapInPandas(_settle, schema).checkpoint()
    return links.withColumnRenamed("low", "component")
