"""A blocked Bloom filter in pure Spark SQL (Putze, Sanders and Singler, 2007).

The filter is a table of 64-bit blocks. A key sets a few bits in one block, so building it is an
aggregation and probing it is one lookup. It has at most `blocks` rows, regardless of key count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Gives a false positive rate of about 1 in 30 with four million keys.
BLOCKS = 500_000
BITS_PER_KEY = 4


def possibly_in(
    rows: DataFrame, wanted: DataFrame, key: str, blocks: int = BLOCKS
) -> DataFrame:
    """Return the `rows` whose `key` is in `wanted`, plus false positives, without shuffling `rows`.

    Use this to prefilter the large side of an exact join. The false positive rate grows with the
    number of keys, and an empty `wanted` matches nothing. Null is treated as a regular key.
    """
    block_index = F.pmod(F.xxhash64(key), F.lit(blocks))
    bit_positions = (
        f"shiftright(hash(`{key}`), {6 * i}) & 63" for i in range(BITS_PER_KEY)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = wanted.groupBy(block_index.alias("block")).agg(
        F.bit_or(bitmask).alias("bits")
    )
    might_contain = (block_index == bloom_filter["block"]) & (
        bitmask.bitwiseAND(bloom_filter["bits"]) == bitmask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")
