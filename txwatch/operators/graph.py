"""Connected components of an undirected graph of ``(a, b)`` edges.

Neighbours are aggregated only with ``min``, which is partially aggregated before the shuffle, so a
high-degree node's neighbours are never collected in one task. Each iteration is materialized, which
truncates the lineage and lets intermediate results survive executor loss.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.workspace import broadcast_if_small, materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b"), *edges.columns[2:])
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` label of each ``node`` that has an edge to another node.

    Each iteration contracts every node into the minimum of itself and its neighbours, alternating between
    ordering by value and by hash. By value, a star centred on its minimum node collapses in one iteration.
    By hash, a constant fraction of nodes is eliminated on average, so even a long chain converges in a
    logarithmic number of iterations (the randomised contraction of Bögeholz, Brand and Todor).
    """
    edges = materialize(_normalize_edges(edges))
    label_mappings = []
    for iteration in count():
        priority = (
            F.struct(F.xxhash64(F.lit(iteration), "b"), "b")
            if iteration % 2
            else F.struct("b")
        )
        candidates = symmetrize_edges(edges).select(
            "a", F.explode(F.array("a", "b")).alias("b")
        )
        labels = candidates.groupBy(F.col("a").alias("node")).agg(
            F.min(priority)["b"].alias("component")
        )
        mapping = broadcast_if_small(labels)
        label_mappings.append(mapping)
        edges = materialize(
            _normalize_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))
        )
        if edges.isEmpty():
            break
    # Compose the mappings in reverse order so that the largest table is joined only once.
    return reduce(
        lambda later, earlier: _relabel(earlier, "component", later),
        reversed(label_mappings),
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.where(F.col("a") != F.col("b")).distinct()


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.select(
        F.col("node").alias("_old"), F.col("component").alias("_new")
    )
    return (
        df.join(mapping, F.col(column) == F.col("_old"), "left")
        .withColumn(column, F.coalesce("_new", column))
        .select(*df.columns)
    )
