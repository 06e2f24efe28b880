"""Pairwise similarity search within cells, producing link counts and connected components.

A similarity join first deduplicates identical rows into *nodes*, then assigns each node to *cells*
(blocking keys) so that similar nodes share a cell. This module finds the links in each cell. Skewed
cells are split into *tiles*, and the tile pairs are distributed across tasks. Instead of emitting
every link, a task emits each node's link count and one edge to the smallest reachable node ID.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.llm.arrays import lengths_to_parent_indices, build_overlap_bitmaps
from lakestage.llm.batches import iter_sorted_groups
from lakestage.llm.frames import materialize
from lakestage.operators.components import find_connected_components, union_components
from lakestage.operators.skew import LookupTable

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]

_TASK_KEY = ("cell", "low_tile", "high_tile")
_EDGES_PER_TASK = 2_000_000


@dataclass(frozen=True)
class CellJoin:
    """Blocked self-join on rows with ``node``, ``copies``, ``cells``, ``weight`` and ``payload``.

    ``find_pairs`` receives either one tile's payloads and ``None``, or two tiles' payloads and the
    start index of the second. It yields the indices of each matching pair exactly once, within the
    single tile or across the two. ``tile_weight`` is the approximate total weight per tile.
    """

    find_pairs: Callable[[pa.Array, int | None], PairBatches]
    tile_weight: int

    def count_links(self, members: DataFrame) -> DataFrame:
        """Return each linked ``node`` with its ``component_id`` and ``links`` count.

        ``links`` sums the neighbors' ``copies``, which requires searching every tile pair in a
        skewed cell.
        """
        tiled = _assign_tiles(self._crowded(members), members)
        edges = materialize(
            self._search(tiled, F.sequence(F.lit(0), F.col("tiles") - 1))
        ).rows
        return _find_connected_components(
            edges.groupBy("node").agg(F.sum("links").alias("links")), edges
        )

    def connect(self, members: DataFrame) -> DataFrame:
        """Return each linked ``node`` with its ``component_id``.

        To avoid an all-pairs comparison of large clusters, the first pass compares each tile with
        itself and its parent in a binary tree. This connects most of a near-duplicate cluster,
        whose members then only need to be compared with the rest of the cell.
        """
        skewed_cells = self._crowded(members)
        tile = F.col("tile")
        partner_tiles = F.array_distinct(
            F.array(tile, F.shiftright(tile, 1), 2 * tile, 2 * tile + 1)
        )
        partner_tiles = F.filter(
            partner_tiles, lambda partner: partner < F.col("tiles")
        )
        edges = materialize(
            self._search(_assign_tiles(skewed_cells, members), partner_tiles)
        ).rows
        components = _find_connected_components(edges.select("node").distinct(), edges)
        if skewed_cells.table.isEmpty():
            return components
        edges = edges.union(
            materialize(self._search_strays(members, skewed_cells, components)).rows
        )
        return _find_connected_components(edges.select("node").distinct(), edges)

    def _tiles(self, weight: Column) -> Column:
        return F.ceil(weight / self.tile_weight).cast("int")

    def _crowded(self, members: DataFrame) -> LookupTable:
        """Return the skewed cells (those needing more than one tile) with their tile counts."""
        cell_members = members.select(F.explode("cells").alias("cell"), "weight")
        tile_counts = cell_members.groupBy("cell").agg(
            self._tiles(F.sum("weight")).alias("tiles")
        )
        return LookupTable(tile_counts.filter(F.col("tiles") > 1), ["cell"])

    def _search_strays(
        self, members: DataFrame, skewed_cells: LookupTable, components: DataFrame
    ) -> DataFrame:
        """Compare members outside a skewed cell's highest-weight component with the whole cell."""
        cell_members = skewed_cells.join(
            members.withColumn("cell", F.explode("cells")), "left_semi"
        )
        cell_members = cell_members.join(components, "node", "left")
        cell_members = materialize(
            cell_members.withColumn("component_id", F.coalesce("component_id", "node"))
        ).rows
        weights = cell_members.groupBy("cell", "component_id").agg(
            F.sum("weight").alias("weight")
        )
        layouts = weights.groupBy("cell").agg(
            F.max_by("component_id", "weight").alias("bulk"),
            self._tiles(F.max("weight")).alias("bulk_tiles"),
            self._tiles(F.sum("weight") - F.max("weight")).alias("stray_tiles"),
        )
        main_tiles = F.col("bulk_tiles")
        other_tiles = F.col("stray_tiles")
        in_main_component = F.col("component_id") == F.col("bulk")
        tile = F.when(
            in_main_component, other_tiles + _tile_for_node(main_tiles)
        ).otherwise(_tile_for_node(other_tiles))
        num_partners = other_tiles + F.when(in_main_component, 0).otherwise(main_tiles)
        candidates = LookupTable(layouts.filter(other_tiles > 0), ["cell"]).join(
            cell_members, "inner"
        )
        return self._search(
            candidates.withColumn("tile", tile), F.sequence(F.lit(0), num_partners - 1)
        )

    def _search(self, tiled: DataFrame, partner_tiles: Column) -> DataFrame:
        """Compare each ``tile`` with its ``partner_tiles`` in the same ``cell``."""
        tasks = tiled.withColumn("partner", F.explode(partner_tiles)).select(
            "cell",
            F.least("tile", "partner").alias("low_tile"),
            F.greatest("tile", "partner").alias("high_tile"),
            "tile",
            "node",
            "copies",
            F.filter("cells", lambda cell: cell < F.col("cell")).alias("earlier_cells"),
            "payload",
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group in iter_sorted_groups(batches, _TASK_KEY):
                if len(group) > 1 and len(edges := self._search_tiles(group)):
                    yield edges

        sorted_tasks = tasks.repartition(*_TASK_KEY).sortWithinPartitions(
            *_TASK_KEY, "tile"
        )
        return sorted_tasks.mapInArrow(
            search_partition, "node long, links long, root long"
        )

    def _search_tiles(self, group: pa.RecordBatch) -> pa.RecordBatch:
        tiles, nodes, copies = (
            group[name].to_numpy() for name in ("tile", "node", "copies")
        )
        low_tile = group["low_tile"][0].as_py()
        high_tile = group["high_tile"][0].as_py()
        boundary = None if low_tile == high_tile else int((tiles == low_tile).sum())
        link_counts = np.zeros(len(group), np.int64)
        roots = np.arange(len(group))
        overlap_bitmaps = None
        pairs = (
            []
            if boundary in (0, len(group))
            else self.find_pairs(group["payload"], boundary)
        )
        for left, right in pairs:
            if overlap_bitmaps is None:
                cells = group["earlier_cells"]
                parent_indices = lengths_to_parent_indices(
                    cells.value_lengths().to_numpy()
                )
                overlap_bitmaps = build_overlap_bitmaps(
                    cells.flatten().to_numpy(), parent_indices, len(group)
                )
            # Deduplicate pairs that share several cells by counting them only in the first.
            for word in overlap_bitmaps.T:
                is_new = word[left] & word[right] == 0
                left, right = left[is_new], right[is_new]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = union_components(roots, left, right)
        min_node_ids = nodes.copy()
        np.minimum.at(min_node_ids, roots, nodes)
        edges = pa.record_batch(
            {"node": nodes, "links": link_counts, "root": min_node_ids[roots]}
        )
        return edges.filter(link_counts > 0)


def propagate_labels_to_duplicates(
    df: DataFrame, id_column: str, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Propagate each node's results to all rows of ``df`` with the same ``digest``.

    Adds ``component_id``, and ``n_links`` if links were counted. Exact duplicates link to each
    other, and rows with a null digest have no links.
    """
    output_columns = {"component_id": F.coalesce("component_id", "node", id_column)}
    if "links" in components.columns:
        output_columns["n_links"] = F.zeroifnull("links") + F.zeroifnull(
            F.col("copies") - 1
        )
    matched_nodes = nodes.select("digest", "node", "copies").join(
        components, "node", "left"
    )
    matched_nodes = matched_nodes.filter(
        (F.col("copies") > 1) | F.col("component_id").isNotNull()
    )
    return LookupTable(matched_nodes, ["digest"]).join(df).withColumns(output_columns)


def _tile_for_node(num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_tiles).cast("int")


def _assign_tiles(skewed_cells: LookupTable, members: DataFrame) -> DataFrame:
    cell_members = skewed_cells.join(
        members.withColumn("cell", F.explode("cells"))
    ).fillna({"tiles": 1})
    return cell_members.withColumn("tile", _tile_for_node(F.col("tiles")))


def _find_connected_components(
    nodes: DataFrame, search_results: DataFrame
) -> DataFrame:
    edges = search_results.select(
        F.col("node").alias("high"), F.col("root").alias("low")
    )
    components = find_connected_components(
        nodes, edges, tasks=search_results.count() // _EDGES_PER_TASK + 1
    )
    return components.select(*nodes.columns, F.col("group_id").alias("component_id"))
