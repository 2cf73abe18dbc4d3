"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step uses an aggregation with a map-side combine and a join that Spark can split across tasks,
so no component has to fit in a single task, regardless of its size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.operators.joins import look_up
from secondcart.workspace import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``pairs_df`` must have two non-null columns of the same type. Edge direction and duplicate edges
    are ignored.
    """
    src, dst = pairs_df.columns
    directed_df = pairs_df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges_df = materialize(directed_df.filter("node != root").distinct(), "edges")
    has_changes = not edges_df.isEmpty()
    while has_changes:
        edges_df = materialize(_small_star(_large_star(edges_df)), "edges")
        has_changes = not edges_df.filter("moved").isEmpty()
    return edges_df.select("node", "root")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest out-neighbour, if there is one."""
    min_neighbours_df = (
        edges_df.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    )
    return look_up(edges_df, min_neighbours_df, "root").select(
        "node",
        F.coalesce("smallest", "root").alias("root"),
        F.col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other out-neighbours to its smallest out-neighbour."""
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
    needs_redirect = F.col("root") != F.col("smallest")
    return (
        look_up(edges_df, min_neighbours_df, "node", "inner")
        .select(
            F.when(needs_redirect, F.col("root"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.col("smallest").alias("root"),
            (needs_redirect | F.col("moved")).alias("moved"),
        )
        .groupBy("node", "root")
        .agg(F.max("moved").alias("moved"))
    )
