"""Connected components of a graph given as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import with_group_min
from tidemark.workspace import write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each non-root ``node`` to ``root``, its component's minimum node.

    Alternates large-star and small-star steps (Kiveris et al. 2014), which converge in a logarithmic
    number of iterations even on a long chain. A node's edges are never collected in one place, so
    components can be of any size. Each iteration is materialized to shared storage.
    """
    node = F.col("node")
    root = F.col("root")
    min_neighbour = F.col("least")
    links_df = edges.filter(F.col("a") != F.col("b"))
    links_df = links_df.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    links_df = write_table(links_df.distinct())
    while not _is_star_forest(links_df):
        # Large-star: link a node's larger neighbours to the minimum of the node and its neighbours.
        larger_df = links_df.select(root.alias("centre"), node, node.alias("neighbour"))
        smaller_df = links_df.select(node.alias("centre"), root.alias("neighbour"))
        neighbours_df = larger_df.unionByName(smaller_df, allowMissingColumns=True)
        neighbours_df = with_group_min(
            neighbours_df, "centre", "neighbour", "least"
        ).filter(node.isNotNull())
        large_star_df = neighbours_df.select(
            node, F.least("centre", min_neighbour).alias("root")
        ).distinct()
        # Small-star: link a node and its smaller neighbours to the minimum among them.
        with_min_df = with_group_min(large_star_df, "node", "root", "least")
        small_star_df = with_min_df.select(
            F.when(root == min_neighbour, node).otherwise(root), min_neighbour
        )
        links_df = write_table(small_star_df.toDF("node", "root").distinct())
    return links_df


def _is_star_forest(links_df: DataFrame) -> bool:
    """Return whether every node linked to a smaller node has degree 1."""
    endpoints_df = links_df.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.count("*").alias("n"), F.max("is_larger").alias("linked")
    )
    return degrees_df.filter("linked = 1 AND n > 1").count() == 0
