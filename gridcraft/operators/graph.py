"""Walking parent links to the top of a chain, distributed.

Pointer doubling: every round each node jumps to its pointer's pointer, so a chain
of length L is resolved in about log2(L) rounds of one equi-join each.  Lineage is
cut every round with a reliable checkpoint (the shared checkpoint folder), so a
lost executor recomputes one round, not the whole walk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcraft.session import ensure_checkpoint_dir


def chain_roots(edges: DataFrame, id_col: str = "ID", parent_col: str = "Parent") -> DataFrame:
    """Top of each node's parent chain.

    ``edges`` holds one row per node with its parent (null for none).  A parent
    that is not itself a node ends the chain, so the last node present is the
    root; a node without parent is its own root at depth 0.  Nodes on a cycle, or
    leading into one, get null root and depth.

    Returns ``id_col, RootID, Depth``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    nodes = edges.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    known = nodes.select(F.col("id").alias("pid"))
    # A pointer that leaves the table is treated as "no parent".
    state = (nodes.join(known, nodes["parent"] == known["pid"], "left")
             .select("id", F.when(F.col("pid").isNotNull(), F.col("parent")).alias("ptr"),
                     F.when(F.col("pid").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("depth"))
             .checkpoint())

    def open_count(s: DataFrame) -> int:
        return s.where(F.col("ptr").isNotNull()).count()

    # ptr == null means "I am resolved": my root is ``root`` at ``depth``.
    state = state.withColumn("root", F.when(F.col("ptr").isNull(), F.col("id")))
    open_now = open_count(state)
    while open_now:
        nxt = state.select(F.col("id").alias("nid"), F.col("ptr").alias("nptr"),
                           F.col("depth").alias("ndepth"), F.col("root").alias("nroot"))
        joined = state.join(nxt, state["ptr"] == nxt["nid"], "left")
        # If my pointer is resolved, I take its root; otherwise I jump over it.
        state = joined.select(
            "id",
            F.when(F.col("ptr").isNull(), F.lit(None))
             .when(F.col("nptr").isNull(), F.lit(None))
             .otherwise(F.col("nptr")).alias("ptr"),
            F.when(F.col("ptr").isNull(), F.col("depth"))
             .otherwise(F.col("depth") + F.col("ndepth")).alias("depth"),
            F.when(F.col("ptr").isNull(), F.col("root"))
             .when(F.col("nptr").isNull(), F.col("nroot")).alias("root"),
        ).checkpoint()
        before, open_now = open_now, open_count(state)
        # Chains to a root resolve at ranks 1, 2, 4, ...: a round that resolves
        # nobody means every open node is caught in a cycle.
        if open_now == before:
            break
    return state.select(
        F.col("id").alias(id_col),
        F.when(F.col("ptr").isNull(), F.col("root")).alias("RootID"),
        F.when(F.col("ptr").isNull(), F.col("depth")).cast("int").alias("Depth"))
