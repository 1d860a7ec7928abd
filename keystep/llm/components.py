"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystep.llm.tables import written


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, parent))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches.

    ``links`` has two bigint columns, in either order within a pair; repeated pairs, pairs of
    an id with itself and pairs with a null are harmless. Returns ``node, component`` for every
    id that is linked with another one and isn't itself the smallest of its component.

    Each round points the larger neighbours of every id, then its smaller ones, at the least id
    among them. Only pairs of ids are shuffled, and each round's table is written to the shared
    folder, so the plan doesn't grow with the number of rounds (about the logarithm of the
    longest chain).
    """
    a, b = links.columns
    links = written(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).where(F.col(a) != F.col(b)).distinct(),
        "links",
    )
    before, now = None, _state(links)
    while now != before:
        both = links.union(links.select("parent", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("parent")).alias("low"))
        large = both.where("parent > node").join(least, "node").select(F.col("parent").alias("node"), F.col("low").alias("parent")).distinct()
        lowest = large.groupBy("node").agg(F.min("parent").alias("low"))
        small = large.join(lowest, "node").where("parent != low").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
        links = written(small.union(lowest).distinct(), "links")
        before, now = now, _state(links)
    return links.select("node", F.col("parent").alias("component"))
