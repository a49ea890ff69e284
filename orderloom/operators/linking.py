"""Clustering of near-duplicate strings without pairwise comparison."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup
from orderloom.session import materialize, get_shuffle_partitions, temporary_tables


def build_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` that connect all ``text`` values at edit distance one.

    Input values must be distinct. Each string generates every pattern with one wildcard replacing
    a code point or inserted at any position. Strings that share a pattern are all within one edit,
    so linking each to the group's minimum gives the same connectivity as linking all pairs. A
    pattern matches at most one string per code point.
    """
    # Repartition explicitly: the input looks small to Spark, but each row explodes into dozens.
    patterns = (
        texts.repartition(get_shuffle_partitions(texts.sparkSession))
        .select("text", F.explode(F.sequence(F.lit(0), F.length("text"))).alias("at"))
        .select("text", "at", F.explode(F.lit([0, 1])).alias("replaced"))
        .filter("at + replaced <= length(text)")
    )
    prefix = F.expr("left(text, at)")
    suffix = F.expr("substr(text, at + replaced + 1)")
    # Most patterns match only one string. Hashing finds the rest with a smaller shuffle and sort.
    candidates = (
        patterns.withColumn("bucket", F.xxhash64(prefix, suffix))
        .withColumn("members", F.count("*").over(Window.partitionBy("bucket")))
        .filter("members > 1")
    )
    min_text = F.min("text").over(Window.partitionBy("bucket", prefix, suffix))
    return candidates.select(min_text.alias("a"), F.col("text").alias("b")).filter(
        "a <> b"
    )


def connected_components(
    edges: DataFrame,
    edge_threshold: int = 0,
    solve_small_graph: Callable[[DataFrame], DataFrame] = lambda df: df.toDF(
        "node", "component"
    ),
) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a representative node as its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the smallest hash. Each iteration shrinks every component by a constant factor
    on average, so even a long chain takes a logarithmic number of iterations. To skip the last
    ones, pass a ``solve_small_graph`` function that handles at most ``edge_threshold`` edges.
    """
    with temporary_tables() as materialize_temp:
        mappings = []
        while (
            edges := materialize_temp(_normalize_edges(edges))
        ).count() > edge_threshold:
            mapping = _find_min_neighbours(edges, seed=len(mappings))
            mappings.append(mapping)
            for side, other_side in (("a", "b"), ("b", "a")):
                edges = lookup(
                    edges, mapping.withColumnRenamed("node", side), [side]
                ).select(F.col("component").alias(side), other_side)
        components = solve_small_graph(edges)
        for mapping in reversed(mappings):
            resolved = components.selectExpr(
                "node AS component", "component AS merged_into"
            )
            components = lookup(mapping, resolved, ["component"], "left").selectExpr(
                "node", "coalesce(merged_into, component) AS component"
            )
        return materialize(components)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(side: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), side).alias("draw"), F.col(side).alias("node")
        )

    min_node = F.least(hash_node("a"), hash_node("b"))
    return (
        edges.select(F.explode(F.array("a", "b")).alias("node"), min_node.alias("best"))
        .groupBy("node")
        .agg(F.min("best")["node"].alias("component"))
    )
