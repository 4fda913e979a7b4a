"""Compute the connected components of a graph from an edge list."""

from pyspark.sql import DataFrame

from farelens.frames import aggregate, project
from farelens.operators.joins import salted_join
from farelens.sources.scratch import materialize


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Return each node's ``id`` and ``class_id``, the smallest id in its component, omitting that smallest node itself.

    ``raw_edges_df`` has columns ``id`` and ``other``; nulls, self-loops and duplicates are ignored. Each iteration connects
    a node's smaller neighbours to the smallest one, then applies pointer jumping, which halves long paths. The edge
    count never grows, and no node's adjacency list is collected in a single task.
    """
    edges_df = project(
        raw_edges_df.filter("id != other"),
        id="greatest(id, other)",
        parent="least(id, other)",
    )
    while True:
        edges_df = materialize(edges_df.distinct())
        endpoints_df = edges_df.selectExpr(
            "stack(2, id, parent, parent, NULL) AS (id, parent)"
        )
        nodes_df = materialize(
            aggregate(endpoints_df, "id", smallest="min(parent)", degree="count(*)")
        )
        if not nodes_df.filter("smallest IS NOT NULL AND degree > 1").count():
            return project(edges_df, "id", class_id="parent")
        reparented_df = project(
            salted_join(edges_df, nodes_df, "id", "degree", spread_by="parent"),
            id="if(parent = smallest, id, parent)",
            parent="smallest",
        )
        ancestors_df = salted_join(
            reparented_df,
            nodes_df.withColumnRenamed("id", "parent"),
            "parent",
            "degree",
            spread_by="id",
        )
        edges_df = project(ancestors_df, "id", parent="coalesce(smallest, parent)")
