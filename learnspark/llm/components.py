"""Connected components of an edge list, using DataFrame operations that never collect a node's adjacency list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from learnspark.llm.frames import salted_join
from learnspark.session import materialize_and_free_shuffle


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient each edge from the larger id (`node`) to the smaller (`parent`), dropping self-loops and duplicates."""
    oriented = edges.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    return oriented.filter("node > parent").distinct()


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, grandparents, ["parent"], "node", "left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    joined = salted_join(edges, _min_parent_per_node(edges), ["node"], "parent")
    return _orient_edges(
        joined.withColumn("child", expr("if(parent = lowest, node, parent)")),
        "child",
        "lowest",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) as (id, parents, children)"
    )
    role_counts = roles.groupBy("id").agg(
        (F.sum("parents") + F.max("children")).alias("roles")
    )
    return role_counts.filter("roles > 1").count() == 0


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each `node` with its `component`, the smallest reachable id. Component roots are omitted.

    Alternates large-star and small-star steps until the graph is a star forest (Kiveris et al., 2014). The number
    of iterations is logarithmic in the longest path. The edge count never grows, and each step is materialized to
    shared storage.
    """
    edges = materialize_and_free_shuffle(_orient_edges(input_edges, src_col, dst_col))
    while not _is_star_forest(edges):
        edges = materialize_and_free_shuffle(
            _small_star(materialize_and_free_shuffle(_large_star(edges)))
        )
    return edges.withColumnRenamed("parent", "component")


def label_duplicate_groups(
    docs: DataFrame, key: str, canonical_docs: DataFrame, components: DataFrame
) -> DataFrame:
    """Label each document with the `component_id` of its exact-duplicate group.

    `canonical_docs` has one row per `key`, with the group's smallest id as `node` and its size as `count`.
    """
    labelled = canonical_docs.join(components, "node", "left")
    component_by_key = labelled.select(
        key, coalesce("component", "node").alias("component_id")
    )
    joined = salted_join(
        docs, component_by_key, [key], "doc_id", "left", counts=canonical_docs
    )
    return joined.withColumn(
        "component_id", when(col("doc_id").isNotNull(), col("component_id"))
    )
