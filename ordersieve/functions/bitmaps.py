"""Bitmap encoding of id sets, using one 64-bit integer per block of 64 consecutive ids.

Sequential ids compress by up to 64x before a shuffle or broadcast.
Sparse ids do not compress, but the sets are exact in both cases.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BITS = 6
IDS_PER_BLOCK = 2**BLOCK_BITS
# Sentinel for null ids: the first block index above the range used by 64-bit ids.
NULL_BLOCK = 2 ** (63 - BLOCK_BITS)


def block_index(key_col: str) -> Column:
    """Return the block index for the id in ``key_col``."""
    return F.expr(f"`{key_col}` >> {BLOCK_BITS}")


def bit_mask(key_col: str) -> Column:
    """Return the single-bit mask for the id in ``key_col``."""
    return F.expr(f"1L << {_bit_position_sql(key_col)}")


def null_safe_block_and_mask(key_col: str) -> tuple[Column, Column]:
    """Return ``block_index`` and ``bit_mask``, treating null as a regular id."""
    return F.coalesce(block_index(key_col), F.lit(NULL_BLOCK)), F.coalesce(
        bit_mask(key_col), F.lit(1)
    )


def bitmap_agg(key_col: str) -> Column:
    """Aggregate the ids in one block into a bitmap."""
    return F.bit_or(bit_mask(key_col))


def holds(bitmap_col: str, key_col: str) -> Column:
    """Check whether a block's bitmap contains the id. False if either is null."""
    return F.expr(f"getbit(`{bitmap_col}`, {_bit_position_sql(key_col)}) <=> 1")


def _bit_position_sql(key_col: str) -> str:
    return f"CAST(`{key_col}` & {IDS_PER_BLOCK - 1} AS INT)"
