"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.operators.joins import lookup_join
from shelfledger.sources.workspace import drop_materialized, materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each undirected (``low``, ``high``) edge both ways as (``node``, ``neighbour``)."""
    return edges.selectExpr("stack(2, low, high, high, low) AS (node, neighbour)")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the (``low``, ``high``) edges with its ``component`` representative.

    Each iteration merges a node into the lowest-hashing node among itself and its neighbours.
    The graph shrinks by a constant fraction each time, so even a long chain converges in a
    logarithmic number of iterations. The hash seed changes only every other iteration, which lets
    any star collapse in two. Each iteration is written to the shared folder to truncate lineage.
    """
    node_mappings = []
    while not edges.isEmpty():
        candidates = symmetrize_edges(edges).withColumn(
            "host", F.explode(F.array("node", "neighbour"))
        )
        priority = F.xxhash64(F.lit(len(node_mappings) // 2), "host")
        node_mapping = candidates.groupBy("node").agg(
            F.min_by("host", priority).alias("host")
        )
        node_mappings.append(materialize(node_mapping, "merged-nodes"))
        contracted = materialize(
            _contract_edges(edges, node_mappings[-1]), "contracted-edges"
        )
        if len(node_mappings) > 1:
            drop_materialized(edges)
        edges = contracted

    labels = edges.selectExpr("low AS node", "low AS component")
    for node_mapping in reversed(node_mappings):
        labels = lookup_join(
            node_mapping, labels.toDF("host", "component"), ["host"]
        ).selectExpr("node", "coalesce(component, host) AS component")
    return labels


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    for endpoint in ("low", "high"):
        edges = lookup_join(
            edges, node_mapping.toDF(endpoint, f"{endpoint}_host"), [endpoint], "inner"
        )
    return (
        edges.filter("low_host <> high_host")
        .selectExpr(
            "least(low_host, high_host) AS low", "greatest(low_host, high_host) AS high"
        )
        .distinct()
    )
