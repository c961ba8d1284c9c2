"""Sets of row numbers stored as 64-bit bitmasks, in the columns ``block`` and ``bits``.

Log rows arrive late and out of order, so a high-water mark cannot track which have been processed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, zeroifnull


def to_bitmasks(df: DataFrame, number_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Encode each row's ``number_col`` as a single-bit mask, keeping the ``keys`` columns."""
    return df.selectExpr(
        *keys, f"{number_col} >> 6 AS block", f"1L << int({number_col} & 63) AS bits"
    )


def merge_masks(masks: DataFrame) -> DataFrame:
    """Combine masks with bitwise OR, grouping by every column except ``bits``."""
    return masks.groupBy(masks.drop("bits").columns).agg(bit_or("bits").alias("bits"))


def subtract_masks(masks: DataFrame, seen: DataFrame) -> DataFrame:
    """Merge ``masks`` and clear the bits set in ``seen``, dropping empty masks."""
    combined = masks.unionByName(
        seen.withColumnRenamed("bits", "seen"), allowMissingColumns=True
    )
    unseen_bits = bit_or("bits").bitwiseAND(bitwise_not(zeroifnull(bit_or("seen"))))
    return (
        combined.groupBy(masks.drop("bits").columns)
        .agg(unseen_bits.alias("bits"))
        .where("bits != 0")
    )


def explode_masks(masks: DataFrame, number_col: str) -> DataFrame:
    """Explode masks into one row per set bit, with the row number in ``number_col``."""
    bit_positions = masks.selectExpr(
        "block", "bits", "explode(sequence(0, 63)) AS place"
    )
    return bit_positions.where("getbit(bits, place) = 1").selectExpr(
        f"(block << 6) | place AS {number_col}"
    )
