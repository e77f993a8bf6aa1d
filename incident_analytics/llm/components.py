"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import stored


def _to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Large star: connect each node's larger neighbours to its smallest one."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    return (
        both.filter("other > node")
        .join(smallest, "node")
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _to_smallest_below(edges: DataFrame) -> DataFrame:
    """Small star: connect a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(smallest, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.filter("high > low").union(smallest.select("high", "least")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that a link joins to another one.

    ``links`` has two columns of comparable node values; ``component`` is the
    smallest node reachable.  Links of a node to itself or to NULL count for
    nothing.  Alternates two star operations until the edges stay as they are,
    about log(n) times; each pass aggregates map-side, so a node with very many
    links is no bottleneck, and is written to the shared folder.
    """
    a, b = links.columns
    edges = (
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), F.col(a).alias("a"), F.col(b).alias("b"))
        .filter("a is not null and b is not null and high > low")
        .select("high", "low")
        .distinct()
    )
    before = None
    while True:
        edges = stored(_to_smallest_below(_to_smallest_neighbour(edges)), "components")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if now == before or not now[0]:
            break
        before = now
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
