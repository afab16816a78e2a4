"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows logarithmically with path length, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from pricetrail.session import materialize


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Root nodes have no row."""
    links_df = edges_df.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    while True:
        # Materialize to truncate lineage and give the next iteration accurate sizes for join planning.
        links_df = materialize(links_df.where("node != root").distinct(), "links")
        if _is_star_forest(links_df):
            return links_df
        links_df = _small_star(_large_star(links_df))


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    # Aggregate and join instead of using a window, so high-degree nodes are spread across tasks.
    return edges_df.groupBy(col("node").alias("centre")).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined_df = edges_df.join(
        _min_neighbours(edges_df), col("root") == col("centre"), "left"
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = edges_df.join(_min_neighbours(edges_df), col("node") == col("centre"))
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (end, points_down)"
    )
    nodes_df = endpoints_df.groupBy("end").agg(
        (F.max("points_down") & (count("*") > 1)).alias("unsettled")
    )
    return nodes_df.where("unsettled").isEmpty()
