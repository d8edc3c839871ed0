"""Connected components of a membership graph.

Members (users) are linked when they share a group (a page).  Instead of
emitting every pair inside a group, each member is linked to the group's
smallest member (a star), which keeps the same components with one edge per
membership.  Components are found by alternating large-star and small-star
steps until the edges no longer change; the number of steps grows with the
logarithm of the graph, not with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.session import Workspace


def star_edges(memberships: DataFrame, member: str, group_cols: list[str]) -> DataFrame:
    """Edges (src, dst) linking each member of a group to the group's minimum."""
    pairs = memberships.select(F.col(member).alias("src"), *group_cols).distinct()
    mins = pairs.groupBy(*group_cols).agg(F.min("src").alias("dst"))
    return pairs.join(mins, group_cols).select("src", "dst").where(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.min("dst").alias("low"))
    return (both.join(low, "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them.

    Every edge points from the larger to the smaller node."""
    low = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(low, "src").where(F.col("dst") != F.col("low")).select(F.col("dst").alias("src"),
                                                                              F.col("low").alias("dst"))
    return moved.unionByName(low.select("src", F.col("low").alias("dst"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and hash of an edge set, to tell whether a step changed it."""
    h = F.xxhash64("src", "dst")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(F.shiftright(h, 24))).first())


def component_links(edges: DataFrame) -> DataFrame:
    """Map every node that has an edge, except each component's smallest node,
    to that smallest node (``node``, ``label``).

    ``edges`` has ``src`` and ``dst`` of one comparable type; rows with a NULL
    end and loops are ignored."""
    space = Workspace(edges.sparkSession, "components")
    now = space.keep(edges.where(F.col("src") != F.col("dst"))
                     .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                     .distinct(), "edges-0")
    mark, step = _fingerprint(now), 0
    while mark[0]:
        step += 1
        now = space.keep(_small_star(_large_star(now)), f"edges-{step}")
        new_mark = _fingerprint(now)
        space.drop(f"edges-{step - 1}")
        if new_mark == mark:
            break
        mark = new_mark
    return now.select(F.col("src").alias("node"), F.col("dst").alias("label"))


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has column ``node``; ``edges`` has ``src``, ``dst``.  Returns
    ``node, label``."""
    links = component_links(edges)
    return (nodes.select("node").distinct().join(links, "node", "left")
            .select("node", F.coalesce("label", "node").alias("label")))
