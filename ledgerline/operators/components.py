"""Connected components of large graphs as iterated DataFrame joins and aggregates.

Every node starts labelled with its own id. Each round looks at the labels at
both ends of every edge: the smaller one is offered to the node with the
larger one, and to the node that this larger label names, so that everything
already gathered below it follows. Then pointers jump: a node takes its
label's label. Long chains therefore collapse in a number of rounds that grows
with the logarithm of their length. Offers are combined in each task before
the shuffle, so a node with very many edges stays a few rows. Labels are
checkpointed each round to the shared checkpoint folder: the lineage stays
short and a lost executor recomputes one round at most. It stops when no label
changes; every node then holds the smallest id of its component.

Grouping through a shared key (a card, a phone) uses star edges: each member
links to the key's smallest member, one edge per membership, never all pairs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import settled

log = logging.getLogger(__name__)


def star_edges(memberships: DataFrame, node: str, key: str) -> DataFrame:
    """Edges (A, B) linking each member of a key to the key's smallest member."""
    m = memberships.where(F.col(node).isNotNull() & F.col(key).isNotNull()).select(
        F.col(node).alias("A"), F.col(key).alias("K")).distinct()
    hub = m.groupBy("K").agg(F.min("A").alias("B"))
    return m.join(hub, "K").where(F.col("A") != F.col("B")).select("A", "B")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node id of its component.

    ``nodes`` has a column NODE; ``edges`` has columns A and B (undirected),
    both of them nodes. Returns NODE, COMPONENT.
    """
    edges = settled(edges.select("A", "B").where(F.col("A") != F.col("B")).distinct())
    labels = settled(nodes.select("NODE").distinct().withColumn("LABEL", F.col("NODE")))
    round_no = 0
    while True:
        round_no += 1
        ends = (edges.join(labels.select(F.col("NODE").alias("A"), F.col("LABEL").alias("LA")), "A")
                .join(labels.select(F.col("NODE").alias("B"), F.col("LABEL").alias("LB")), "B")
                .where(F.col("LA") != F.col("LB")))
        above = F.col("LA") > F.col("LB")
        offers = ends.select(
            F.explode(F.array(F.when(above, F.col("A")).otherwise(F.col("B")), F.greatest("LA", "LB"))).alias("NODE"),
            F.least("LA", "LB").alias("LABEL"), F.lit(None).cast(labels.schema["LABEL"].dataType).alias("OLD"))
        spread = (labels.select("NODE", "LABEL", F.col("LABEL").alias("OLD")).unionByName(offers)
                  .groupBy("NODE").agg(F.min("LABEL").alias("LABEL"), F.min("OLD").alias("OLD")))
        parent = spread.select(F.col("NODE").alias("P"), F.col("LABEL").alias("PL"))
        labels = settled(spread.join(parent, spread.LABEL == parent.P, "left")
                         .select("NODE", F.least("LABEL", "PL").alias("LABEL"), "OLD"))
        if labels.where(F.col("LABEL") != F.col("OLD")).isEmpty():
            log.info("components converged after %d rounds", round_no)
            return labels.select("NODE", F.col("LABEL").alias("COMPONENT"))
