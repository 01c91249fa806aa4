"""Exact, tiled comparison of shingle sets across components, without materialising a row per pair."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.arrays import flatten_lists, is_run_start, offsets_to_segment_ids
from ordersieve.llm.circulant import SimilarityConfig
from ordersieve.operators.lookup import join_dimension
from ordersieve.sources.workspace import stage

SHINGLES_PER_TILE = 1 << 18
# Each set is weighted as at least this many shingles, which bounds the number of sets per tile.
MIN_SET_WEIGHT = 256
COLUMNS_PER_BATCH = 2048


def links_between_components(
    rivals: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Return enough edges to connect any two components in a cluster that contain similar documents.

    ``rivals`` has ``doc_id``, ``component``, ``size`` and ``cluster``. A cluster's largest component gets
    dedicated tiles, which are not compared with each other, so a large group of duplicates with a few
    outliers needs only one pass over the group.
    """
    weight = F.col("weight")
    tile_counts = (
        rivals.groupBy("cluster", "component")
        .agg(F.sum(F.greatest("size", F.lit(MIN_SET_WEIGHT))).alias("weight"))
        .groupBy("cluster")
        .agg(
            F.max(F.struct(weight, "component"))["component"].alias("main"),
            F.ceil(F.max(weight) / tile_shingles).alias("main_tiles"),
            F.ceil((F.sum(weight) - F.max(weight)) / tile_shingles).alias(
                "stray_tiles"
            ),
        )
    )
    is_main = F.col("component") == F.col("main")
    doc_hash = F.xxhash64("doc_id")
    n_other_tiles = F.col("stray_tiles")
    n_main_tiles = F.col("main_tiles")
    tile = (
        F.when(is_main, n_other_tiles + F.pmod(doc_hash, n_main_tiles))
        .otherwise(F.pmod(doc_hash, n_other_tiles))
        .alias("tile")
    )
    partner_tiles = F.sequence(
        F.lit(0), n_other_tiles + F.when(is_main, 0).otherwise(n_main_tiles) - 1
    )
    tiled_sets = (
        join_dimension(
            rivals,
            stage(tile_counts, "tile-counts"),
            "cluster",
            "inner",
            spread_by="doc_id",
        )
        .join(sets, "doc_id")
        .select(
            "cluster",
            F.col("component").cast("long"),
            "shingles",
            tile,
            F.explode(partner_tiles).alias("partner"),
        )
        .withColumns(
            {
                "first_tile": F.least("tile", "partner"),
                "second_tile": F.greatest("tile", "partner"),
            }
        )
    )

    def compare_tiles(table: pa.Table) -> pa.Table:
        tiles = table["tile"].to_numpy()
        components = table["component"].to_numpy()
        left, right = (
            np.flatnonzero(tiles == table[side][0].as_py())
            for side in ("first_tile", "second_tile")
        )
        shingles, offsets = flatten_lists(table["shingles"].combine_chunks())
        sizes = np.diff(offsets)
        is_similar = similarity.holds(
            _count_intersections(shingles, offsets, left, right),
            sizes[left, None],
            sizes[right],
        )
        rows, columns = np.nonzero(is_similar)
        return _build_spanning_edges(components, left[rows], right[columns])

    return tiled_sets.groupBy("cluster", "first_tile", "second_tile").applyInArrow(
        compare_tiles, "high long, low long"
    )


def _count_intersections(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of ``left`` and ``right`` sets by multiplying incidence matrices."""
    order = np.argsort(shingles)
    is_first = is_run_start(shingles[order])
    is_repeated = ~(is_first & np.append(is_first[1:], True))
    rows = offsets_to_segment_ids(offsets)[order][is_repeated]
    columns = np.cumsum(is_first[is_repeated]) - 1
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for first_column in range(0, columns.max(initial=-1) + 1, COLUMNS_PER_BATCH):
        batch = slice(
            *np.searchsorted(columns, [first_column, first_column + COLUMNS_PER_BATCH])
        )
        incidence = np.zeros(
            (len(offsets) - 1, columns[batch][-1] - first_column + 1), np.float32
        )
        incidence[rows[batch], columns[batch] - first_column] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection_sizes


def _build_spanning_edges(
    components: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Reduce matched row pairs to one edge from each component to the smallest component id connected to it."""
    component_ids, component_indices = np.unique(components, return_inverse=True)
    roots = np.arange(len(component_ids))
    edges = component_indices[np.stack([left, right])]
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while np.any(roots[roots] != roots):
            roots = roots[roots]
        edges = roots[edges]
    is_non_root = roots != np.arange(len(component_ids))
    return pa.table(
        {"high": component_ids[is_non_root], "low": component_ids[roots[is_non_root]]}
    )
