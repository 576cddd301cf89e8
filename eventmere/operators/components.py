"""Connected components by iterative contraction (based on Bögeholz, Brand and Todor, 2020).

In each step, every node merges into its lowest-ranked neighbor. With a random ranking the graph
shrinks by a constant factor per step, so even a long chain takes a logarithmic number of steps,
each cheaper than the last. No step collects a node's full adjacency list in one partition.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmere.operators.joins import lookup
from eventmere.results import observe_metrics
from eventmere.sources.scratch import Scratch

_BYTES_PER_LABEL = 32


class _ComponentLabels(NamedTuple):
    """A mapping from ``node`` to ``component``, with an upper bound on its row count."""

    rows: DataFrame
    most_rows: int

    def apply(self, df: DataFrame, column: str, spread_by: str) -> DataFrame:
        """Replace the nodes in ``column`` with their labels, leaving unlabeled nodes unchanged."""
        mapping = self.rows.toDF(column, "label")
        size_bytes = self.most_rows * _BYTES_PER_LABEL
        joined = lookup(
            df, mapping, [column], spread_by, how="left", table_bytes=size_bytes
        )
        return joined.withColumn(column, F.coalesce("label", column)).select(df.columns)


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one ``(node, component)`` row for each node in the integer edge list ``(a, b)``.

    Each component is labeled with one of its nodes. Nodes with only self-loops are omitted. Every
    step is materialized in ``scratch``, which must stay open until the result has been consumed.
    """
    contractions: list[_ComponentLabels] = []
    for step in count():
        edges, metrics = observe_metrics(_normalize_edges(edges), edges=F.count("*"))
        edges = scratch.keep(edges)
        if not metrics.get["edges"]:
            break
        mapping = _ComponentLabels(
            scratch.keep(_choose_targets(edges, step)), 2 * metrics.get["edges"]
        )
        edges = mapping.apply(
            mapping.apply(edges, "a", spread_by="b"), "b", spread_by="a"
        )
        contractions.append(mapping)
    if not contractions:
        return edges.toDF("node", "component")

    labels = contractions.pop()
    for previous in reversed(contractions):
        labels = _ComponentLabels(
            labels.apply(previous.rows, "component", spread_by="node"),
            previous.most_rows,
        )
    return labels.rows


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _choose_targets(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbors."""

    def sort_key(node: str) -> Column:
        # The first step ranks by ID, which immediately contracts a star centered on its minimum
        # node. Later rankings are each used twice, so that a star whose hub merged into a leaf is
        # contracted in the second of the two steps.
        return F.xxhash64(node, F.lit((step + 1) // 2)) if step else F.col(node)

    target = F.when(sort_key("a") <= sort_key("b"), F.col("a")).otherwise(F.col("b"))
    return (
        edges.select(F.explode(F.array("a", "b")).alias("node"), target.alias("target"))
        .groupBy("node")
        .agg(F.min_by("target", sort_key("target")).alias("component"))
    )
