"""Separate rows with unique ids from potential duplicates, shuffling only id bitmaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.bitmaps import null_safe_block_and_mask
from ordersieve.plans.sizing import is_broadcast_enabled
from ordersieve.sources.workspace import stage

# Duplicate ids are bucketed into this many bitmaps so that they always fit in a broadcast.
# A prime modulus distributes ids evenly regardless of their stride.
MAX_BITMAPS = 1_000_003


def split_off_duplicates(table: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into rows with a unique id and potential duplicates. Null counts as one id.

    The second DataFrame has every row of each duplicated id, plus false positives from bitmap collisions.
    ``table`` should be materialized: it is scanned once to find duplicate ids and once for each output.
    """
    if not is_broadcast_enabled(table.sparkSession):
        return table.limit(0), table
    block, mask = null_safe_block_and_mask(key)
    present_bits = F.bit_or(mask)
    even_count_bits = present_bits.bitwiseXOR(F.bit_xor(mask))
    # The counts match only if no id in the block occurs more than twice. Otherwise any of its ids may be duplicated.
    duplicate_bits = F.when(
        F.count("*") == F.bit_count(present_bits) + F.bit_count(even_count_bits),
        even_count_bits,
    ).otherwise(present_bits)
    blocks = (
        table.groupBy(block.alias("block"))
        .agg(duplicate_bits.alias("repeated"))
        .filter(F.col("repeated") != 0)
    )
    buckets = blocks.groupBy(F.pmod("block", MAX_BITMAPS).alias("_slot")).agg(
        F.bit_or("repeated").alias("_bitmap")
    )
    bitmaps = F.broadcast(stage(buckets, f"repeated-{key}"))
    join_condition = (F.pmod(block, MAX_BITMAPS) == F.col("_slot")) & (
        mask.bitwiseAND(F.col("_bitmap")) != 0
    )
    return table.join(bitmaps, join_condition, "left_anti"), table.join(
        bitmaps, join_condition, "left_semi"
    )
