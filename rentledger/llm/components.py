"""Distributed connected components."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rentledger.operators.joins import salted_join
from rentledger.sources.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given edges as two ID columns.

    Roots have no row of their own, so the result is also a minimal edge list with the same components.

    Each iteration hooks every node to its smallest neighbour, shortcuts it to that neighbour's parent, and rewires
    all other edges to the parents of their endpoints (based on Liu and Tarjan, 2019). Path lengths halve with each
    iteration. To handle skew, the edges of high-degree nodes only go through aggregations and salted joins, and
    are never collected in one place.
    """
    id_cols = edge_list.columns
    edges = materialize(
        _deduplicate_edges(
            edge_list.select(
                F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
            )
        )
    )
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        joined = salted_join(edges, parents, ["node"], ["root"])
        joined = salted_join(
            joined, parents.toDF("root", "above"), ["root"], ["node"], "left"
        )
        is_parent_edge = F.col("root") == F.col("parent")
        endpoints = (
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
            F.coalesce("above", "root"),
        )
        observation = Observation()
        observed = joined.observe(
            observation,
            F.count_if(~is_parent_edge | F.col("above").isNotNull()).alias("moves"),
        )
        edges = materialize(
            _deduplicate_edges(
                observed.select(
                    F.greatest(*endpoints).alias("node"),
                    F.least(*endpoints).alias("root"),
                )
            )
        )
        if edges.isEmpty() or not observation.get["moves"]:
            return edges


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("node") != F.col("root")).distinct()
