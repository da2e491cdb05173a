"""Graph algorithms using iterative joins. For both, the iteration count is logarithmic in the longest path."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ratebook.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and an arbitrary `component` label for each node with an edge (source, target) to another.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020): each iteration merges every node
    into the member of its neighbourhood with the lowest hash. This shrinks every component by a
    constant factor in expectation and never adds edges, regardless of node degree.
    """
    representatives_by_iteration = []
    edges = materialize(_simplify_edges(edges))
    while not edges.isEmpty():
        representatives = materialize(
            _select_representatives(edges, seed=len(representatives_by_iteration))
        )
        representatives_by_iteration.append(representatives)
        edges = materialize(
            _simplify_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "source", representatives),
                    "target",
                    representatives,
                )
            )
        )

    labels = edges.toDF("node", "leader")
    for representatives in reversed(representatives_by_iteration):
        labels = _relabel_nodes(representatives, "leader", labels)
    return labels.withColumnRenamed("leader", "component")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return each (source, target) connected by one or more directed edges, with the minimum hop count as `depth`.

    At each iteration, all pairs up to `max_depth` hops apart are known. The frontier (pairs at exactly
    that depth) is extended by known paths of up to `stride` hops. The stride starts at one, which
    minimizes redundant work on typical shallow graphs, and grows with `max_depth`.
    """
    max_depth = 1
    paths = materialize(
        edges.select("source", "target").distinct().withColumn("depth", lit(1))
    )
    while not (frontier := paths.filter(col("depth") == max_depth)).isEmpty():
        stride = (max_depth + 1) // 2
        prefixes = frontier.select("source", col("target").alias("via"))
        suffixes = paths.filter(col("depth") <= stride).withColumnRenamed(
            "source", "via"
        )
        extended_paths = prefixes.join(suffixes, "via").select(
            "source", "target", (col("depth") + max_depth).alias("depth")
        )
        paths = materialize(
            paths.unionByName(extended_paths)
            .groupBy("source", "target")
            .agg(F.min("depth").alias("depth"))
        )
        max_depth += stride
    return paths


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    return edges.filter(col("source") != col("target")).select(*endpoints).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def build_candidate(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("leader")
        )

    min_candidate = least(build_candidate("source"), build_candidate("target"))
    candidates = edges.select(
        explode(array("source", "target")).alias("node"), min_candidate.alias("ticket")
    )
    return candidates.groupBy("node").agg(F.min("ticket")["leader"].alias("leader"))


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in `column` with its representative, if it has one."""
    mapping = representatives.select(
        col("node").alias(column), col("leader").alias("next")
    )
    return (
        df.join(mapping, column, "left")
        .withColumn(column, coalesce("next", column))
        .select(df.columns)
    )
