"""Compute exact item co-occurrence counts for baskets of any size.

Small baskets have a bounded number of pairs, which Spark counts directly. Large baskets are never
exploded into pairs: they form the rows of a binary incidence matrix X, and the counts are the entries
of X'X. Items are hashed into blocks, and each tile of X'X is computed independently, one batch of
baskets at a time.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_BASKET_ITEMS = 32
ITEMS_PER_BLOCK = 512
BASKETS_PER_SHARD = 5_000
PAIR_SCHEMA = "item_a long, item_b long, baskets long"


def count_pairs(baskets: DataFrame) -> DataFrame:
    """Return each pair ``item_a`` < ``item_b`` with the number of ``baskets`` containing both.

    The input should be materialised, and ``items`` must be a sorted array of distinct ids.
    """
    is_large = F.size("items") > SMALL_BASKET_ITEMS
    pair_counts = _count_in_small_baskets(
        baskets.filter(~is_large & (F.size("items") > 1))
    )
    large_baskets = baskets.filter(is_large)
    basket_items = large_baskets.select(F.posexplode("items").alias("index", "item"))
    basket_count, item_count = basket_items.agg(
        F.count_if(F.col("index") == 0), F.count_distinct("item")
    ).first()
    if basket_count:
        num_blocks = math.ceil(item_count / ITEMS_PER_BLOCK)
        num_shards = math.ceil(basket_count / BASKETS_PER_SHARD)
        pair_counts = pair_counts.unionByName(
            _count_in_tiles(_build_tiles(large_baskets, num_blocks, num_shards))
        )
    return pair_counts.groupBy("item_a", "item_b").agg(
        F.sum("baskets").alias("baskets")
    )


def _count_in_small_baskets(baskets: DataFrame) -> DataFrame:
    remaining_items = F.slice("items", F.col("index") + 2, SMALL_BASKET_ITEMS)
    return baskets.select(
        "items", F.posexplode("items").alias("index", "item_a")
    ).select(
        "item_a",
        F.explode(remaining_items).alias("item_b"),
        F.lit(1).cast("long").alias("baskets"),
    )


def _build_tiles(baskets: DataFrame, num_blocks: int, num_shards: int) -> DataFrame:
    """Return each basket's ``left`` and ``right`` items for every tile it touches on or above the diagonal."""

    def block_index(item):
        return F.pmod(F.xxhash64(item), num_blocks)

    segments = F.transform(
        F.sort_array(F.array_distinct(F.transform("items", block_index))),
        lambda block: F.struct(
            block.alias("block"),
            F.filter("items", lambda item: block_index(item) == block).alias("items"),
        ),
    )
    return (
        baskets.select(
            F.pmod(F.xxhash64(*baskets.columns), num_shards).alias("shard"),
            segments.alias("segments"),
        )
        .select("*", F.posexplode_outer("segments").alias("index", "first"))
        .select(
            "shard",
            "first",
            F.explode(F.slice("segments", F.col("index") + 1, num_blocks)).alias(
                "second"
            ),
        )
        .select("shard", "first.block", "second.block", "first.items", "second.items")
        .toDF("shard", "left_block", "right_block", "left", "right")
    )


def _count_in_tiles(tiles: DataFrame) -> DataFrame:
    def build_incidence_matrix(segments: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        items, column_indices = np.unique(
            segments.flatten().to_numpy(), return_inverse=True
        )
        matrix = np.zeros((len(segments), len(items)))
        matrix[segments.value_parent_indices().to_numpy(), column_indices] = 1
        return items, matrix

    def count_tile_pairs(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        left_block, right_block, _ = key
        for batch in batches:
            (left_items, left), (right_items, right) = build_incidence_matrix(
                batch["left"]
            ), build_incidence_matrix(batch["right"])
            cooccurrences = (
                np.triu(left.T @ right, 1)
                if left_block == right_block
                else left.T @ right
            )
            row_indices, column_indices = np.nonzero(cooccurrences)
            item_a, item_b = np.sort(
                [left_items[row_indices], right_items[column_indices]], axis=0
            )
            basket_counts = cooccurrences[row_indices, column_indices].astype("int64")
            yield pa.record_batch(
                {"item_a": item_a, "item_b": item_b, "baskets": basket_counts}
            )

    return tiles.groupBy("left_block", "right_block", "shard").applyInArrow(
        count_tile_pairs, PAIR_SCHEMA
    )
