"""Connected components of a graph too large for one machine.

`link_components` contracts the graph by alternating large-star and
small-star steps: every node hands its larger (then its smaller) neighbours
to the least node it knows, so paths shorten by a constant factor and a chain
of n nodes needs about log(n) rounds instead of n.  No round creates more
links than it was given.  Each round is two map-side-combined aggregations
and two joins; its links are written to the shared folder and those of the
round before are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidcat.sources.scratch import ScratchTable


def _least_neighbour(links: DataFrame) -> DataFrame:
    """(a, m): the least of a node and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(_least_neighbour(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = _least_neighbour(down)
    return down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        least.select("a", F.col("m").alias("b"))
    )


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link to another one.

    `component` is the least node reachable.  Links are undirected; repeated
    links, links of a node to itself and links with a null end change nothing.
    """
    current = ScratchTable(
        links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b").distinct(), "links"
    )
    state = None
    while True:
        stars = _small_star(_large_star(current.df)).filter("a <> b").distinct()
        following = ScratchTable(stars, "links")
        seen = following.df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        current.drop()
        current = following
        if seen == state:
            return current.df.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.df.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = seen


def connected_components(spark: SparkSession, edges: DataFrame, row_col: str = "row_id", node_col: str = "video_id") -> DataFrame:
    """(node, component, component_size) of ids that share rows, such as id blocks.

    Rows are linked, not ids: each id links its rows to the least of them, and
    takes its component from that one.  The search works on one node a row,
    and no join gathers the ids of a component, however many it has.
    `component` is the least id reachable; an id alone is its own.
    """
    members = edges.select(F.col(row_col).alias("r"), F.col(node_col).alias("v")).filter("v IS NOT NULL")
    nodes = ScratchTable(members.groupBy("v").agg(F.min("r").alias("head"), F.max("r").alias("last")), "nodes").df
    shared = nodes.filter("head < last").select("v", "head")
    found = link_components(members.join(shared, "v"), "r", "head").select(F.col("node").alias("head"), "component")
    heads = nodes.filter("head IS NOT NULL").groupBy("head").agg(F.min("v").alias("least"), F.count(F.lit(1)).alias("n"))
    heads = ScratchTable(
        heads.join(found, "head", "left").select("head", F.coalesce("component", "head").alias("rows"), "least", "n"), "heads"
    ).df
    labels = heads.groupBy("rows").agg(F.min("least").alias("component"), F.sum("n").alias("component_size"))
    return nodes.join(heads.select("head", "rows").join(labels, "rows"), "head", "left").select(
        F.col("v").alias(node_col), F.coalesce("component", "v").alias("component"),
        F.coalesce("component_size", F.lit(1)).cast("long").alias("component_size"),
    )
