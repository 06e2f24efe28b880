"""Connected components of a graph of IDs."""

import sys
from collections.abc import Iterator
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.operators.skew import with_group_totals
from lakestage.sources.scratch import ScratchTable, materialize

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# About two million edges at Spark's default Arrow batch size.
_MAX_BUFFERED_BATCHES = 200


def build_edges_to_min_node(df: DataFrame) -> DataFrame:
    """Build a (``high``, ``low``) edge from each ``node`` to the minimum node sharing its ``key``.

    This gives the same connectivity as all pairwise edges, with only one edge per node and key.
    """
    aggregations = {"low": (F.min, F.col("node"))}
    with_min_df = with_group_totals(
        materialize(df.distinct()), ["key"], "node", aggregations
    )
    return _drop_loops_and_duplicates(
        with_min_df.select(F.col("node").alias("high"), "low")
    )


def find_connected_components(
    nodes: DataFrame, links: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Label each distinct ``node`` with its component's ``group_id`` and ``group_size``.

    ``group_id`` is the component's minimum node. ``links`` is an edge list with the larger node in
    ``high`` and the smaller in ``low``. Callers that know the edge count can set ``tasks`` to cap
    the number of partitions; fewer partitions converge in fewer iterations.
    """
    aggregations = {"leaves": (F.sum, F.lit(1)), "first_leaf": (F.min, F.col("high"))}
    # A star's root has no outgoing edge, so its first leaf emits a row for both nodes.
    leaf_and_root = F.when(F.col("high") == F.col("first_leaf"), F.array("high", "low"))
    components_df = with_group_totals(
        _contract_to_stars(links, tasks), ["low"], "high", aggregations
    ).select(
        F.explode(leaf_and_root.otherwise(F.array("high"))).alias("node"),
        "low",
        "leaves",
    )
    return nodes.join(components_df, "node", "left").select(
        *nodes.columns,
        F.coalesce("low", "node").alias("group_id"),
        (F.zeroifnull("leaves") + 1).alias("group_size"),
    )


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorized union-find over the (``left``, ``right``) edges and return the new roots.

    ``roots`` maps each node index to the minimum index in its component.
    """
    roots = roots.copy()
    while (roots_differ := roots[left] != roots[right]).any():
        left = left[roots_differ]
        right = right[roots_differ]
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_to_stars(links: DataFrame, tasks: int | None) -> DataFrame:
    """Rewrite edges until each node points directly to the minimum node of its component.

    Alternates the small-star and large-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a path graph converges in a
    logarithmic number of iterations.
    """
    current = ScratchTable(
        _contract_within_partitions(
            _drop_loops_and_duplicates(links.select("high", "low")), tasks
        )
    )
    steps = cycle([_small_star, _large_star])
    while not _has_converged(current.rows):
        previous = current
        current = ScratchTable(
            _contract_within_partitions(next(steps)(previous.rows), tasks)
        )
        previous.release()
    return current.rows


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours_df = links.union(links.select("low", "high")).toDF("node", "neighbour")
    aggregations = {"low": (F.min, F.least("node", "neighbour"))}
    return (
        with_group_totals(neighbours_df, ["node"], "neighbour", aggregations)
        .filter(F.col("neighbour") > F.col("node"))
        .select(F.col("neighbour").alias("high"), "low")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    with_min_df = with_group_totals(
        links, ["high"], "low", {"smallest": (F.min, F.col("low"))}
    )
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _drop_loops_and_duplicates(
        with_min_df.select(new_high.alias("high"), F.col("smallest").alias("low"))
    )


def _contract_within_partitions(links: DataFrame, tasks: int | None) -> DataFrame:
    """Contract each partition's edges into stars, which saves iterations without a shuffle."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            table = pa.Table.from_batches(chunk)
            endpoints = np.concatenate([col.to_numpy() for col in table.columns])
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            roots = union_components(np.arange(len(nodes)), *np.split(node_indices, 2))
            is_leaf = nodes != nodes[roots]
            yield pa.record_batch(
                [nodes[is_leaf], nodes[roots[is_leaf]]], schema=table.schema
            )

    return (links.coalesce(tasks) if tasks else links).mapInArrow(
        contract_batches, links.schema
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = links.unpivot([], ["high", "low"], "end", "node")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("links"), F.bool_or(F.col("end") == "high").alias("points")
    )
    return degrees_df.filter(F.col("points") & (F.col("links") > 1)).isEmpty()


def _drop_loops_and_duplicates(links: DataFrame) -> DataFrame:
    return links.filter(F.col("high") != F.col("low")).distinct()
