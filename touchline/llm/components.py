"""Connected components over an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least

from touchline.operators.groups import join_group_summary
from touchline.session import materialize_step


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component_id``, the smallest node id in its component.

    ``edge_list`` has two integer columns. Self-loops and edges with a null endpoint are ignored.
    Large-star and small-star steps (Kiveris et al., 2014) alternate until the graph is a star forest.
    Each step is an aggregation and a splittable join, so nodes of any degree are supported.
    """
    endpoints = edge_list.toDF("one", "other")
    edges = materialize_step(_orient_edges(endpoints, "one", "other"))
    while not _is_star_forest(edges):
        edges = materialize_step(_small_star(_large_star(edges)))
    return edges.select("node", col("parent").alias("component_id"))


def with_component_id(df: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id in each row's connected component. Isolated rows use their own id."""
    components = connected_components(edges).withColumnRenamed("node", id_column)
    return join_group_summary(df, components, [id_column], "left").withColumn(
        "component_id", coalesce("component_id", id_column)
    )


def _orient_edges(edges: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    valid_edges = edges.filter(col(src_column) != col(dst_column))
    return valid_edges.select(
        greatest(src_column, dst_column).alias("node"),
        least(src_column, dst_column).alias("parent"),
    ).distinct()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return join_group_summary(edges, grandparents, ["parent"], "left").select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    with_min_parent = join_group_summary(edges, _min_parents(edges), ["node"])
    return _orient_edges(
        with_min_parent.selectExpr(
            "if(parent = lowest, node, parent) AS moved", "lowest"
        ),
        "moved",
        "lowest",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    degrees = endpoints.groupBy("id").agg(
        bool_or("is_child").alias("is_child"), count("*").alias("links")
    )
    return degrees.filter("is_child AND links > 1").count() == 0
