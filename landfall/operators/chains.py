"""Resolution of successor chains to their terminal nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall import scratch


def resolve_successor_chains(edges: DataFrame) -> DataFrame:
    """Follow `successor` edges from each `node` to a terminal node with no outgoing edge.

    Returns `node`, its terminal node `last` and the number of `hops`; the latter two are null if
    the chain enters a cycle. Each iteration self-joins the paths to double their length (pointer
    jumping), so a chain of n edges takes about log2(n) iterations.
    """
    paths = edges.selectExpr(
        "node", "successor AS last", "1L AS hops", "false AS ended"
    )
    unresolved_count = None
    while True:
        next_paths = paths.selectExpr(
            "node AS last",
            "last AS next_last",
            "hops AS next_hops",
            "ended AS next_ended",
        )
        paths = scratch.checkpoint(
            paths.join(next_paths, "last", "left").selectExpr(
                "node",
                "coalesce(next_last, last) AS last",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_ended, true) AS ended",
            )
        )
        # Each iteration resolves at least one acyclic chain, so no progress means only cycles remain.
        previous_count = unresolved_count
        unresolved_count = paths.filter("NOT ended").count()
        if unresolved_count in (0, previous_count):
            break
    is_resolved = F.col("ended")
    return paths.select(
        "node",
        F.when(is_resolved, F.col("last")).alias("last"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
    )
