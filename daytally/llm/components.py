"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from daytally.llm.joins import with_group_aggregates
from daytally.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node with its component's minimum node as ``root``, given ``(node, root)`` edges with ``root < node``.

    The minimum node has no row of its own. The number of iterations is logarithmic in the longest path. Each iteration
    is materialized to shared storage, and no task has to hold all neighbours of a node.
    """
    edges_df = materialize(edges_df.select("node", "root").distinct(), "components")
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "components")
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    bidirectional_df = edges_df.union(edges_df.select("root", "node"))
    with_min_df = with_group_aggregates(
        bidirectional_df, "root", "node", F.min("node").alias("least")
    )
    return with_min_df.filter("node > root").select(
        "node", least("least", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    with_min_df = with_group_aggregates(
        edges_df, "node", "root", F.min("root").alias("least")
    )
    return with_min_df.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr("node", "true AS hangs").union(
        edges_df.selectExpr("root", "false")
    )
    return (
        endpoints_df.groupBy("node")
        .agg(expr("bool_or(hangs) AND count(*) > 1").alias("bad"))
        .filter("bad")
        .isEmpty()
    )
