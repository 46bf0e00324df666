"""Connected components of a large graph, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcraft.session import new_work_dir


def _written(links: DataFrame) -> DataFrame:
    """The links stored in the shared folder.  A checkpoint would compute them twice."""
    path = new_work_dir(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the undirected ``links (a, b)``; ``root`` is
    the smallest node that can be reached.  Nodes without a link to another node are
    left out.

    Alternates two steps until nothing changes: every node points its larger neighbours
    at its smallest one, then its smaller neighbours.  The number of links never grows,
    and the number of rounds grows with the logarithm of the longest path.  Each round
    is written to the shared folder, so a lost executor costs one round.
    """
    links = _written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = (both.join(low, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        links = _written(links.join(low, "a")
                         .select(F.inline(F.array(F.struct("a", F.col("low").alias("b")),
                                                  F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
                         .where("a <> b").distinct())
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
