"""SimHash fingerprints of word windows, and block keys for finding all fingerprints within a Hamming radius.

Everything here uses native column expressions, which Spark compiles into the loop over the windows.
"""

from functools import reduce
from itertools import combinations, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    get,
    inline,
    lit,
    struct,
)

FINGERPRINT_BITS = 64
# One less than a power of two, so the most significant bit of each count gives the majority value.
MAX_FEATURES = 31


def with_fingerprint(windows_df: DataFrame, hashes_col: str) -> DataFrame:
    """Replace ``hashes_col``, an odd-length array of feature hashes, with their bitwise majority ``fingerprint``.

    All 64 bit positions are counted in parallel by full adders, which reduce three inputs of equal weight to a sum
    and a carry of twice the weight. Short windows are padded with equally many all-zero and all-one hashes.
    """
    other_cols = [name for name in windows_df.columns if name != hashes_col]
    bits_by_weight = [
        [coalesce(get(hashes_col, i), lit(-(i % 2))) for i in range(MAX_FEATURES)]
    ]
    bits_by_weight += [[] for _ in range(MAX_FEATURES.bit_length() - 1)]
    while not bits_by_weight[-1]:
        # Alias each layer's results to keep Spark from inlining the whole circuit into one expression.
        named_bits = [
            {f"bits_{weight}_{n}": bits for n, bits in enumerate(exprs)}
            for weight, exprs in enumerate(bits_by_weight)
        ]
        windows_df = windows_df.select(
            *other_cols,
            *(bits.alias(name) for exprs in named_bits for name, bits in exprs.items()),
        )
        bits_by_weight = [[] for _ in named_bits]
        for weight, exprs in enumerate(named_bits):
            operands = [col(name) for name in exprs]
            while len(operands) >= 3:
                a, b, c, *operands = operands
                bits_by_weight[weight].append(a.bitwiseXOR(b).bitwiseXOR(c))
                bits_by_weight[weight + 1].append(
                    a.bitwiseAND(b).bitwiseOR(a.bitwiseOR(b).bitwiseAND(c))
                )
            bits_by_weight[weight] += operands
    return windows_df.select(*other_cols, bits_by_weight[-1][0].alias("fingerprint"))


def block_key(fingerprint: Column, block: Column, num_blocks: int) -> Column:
    """Build a join key from the bits in one of a fingerprint's ``num_blocks`` blocks and that block's index."""
    block_width = -(-FINGERPRINT_BITS // num_blocks)
    bits = call_function(
        "shiftrightunsigned", fingerprint, block * block_width
    ).bitwiseAND((1 << block_width) - 1)
    return bits * num_blocks + block


def explode_probe_keys(
    df: DataFrame, fingerprint_col: str, radius: int, num_blocks: int
) -> DataFrame:
    """Explode each row into one row per probe ``key``. Any fingerprint within ``radius`` matches at least one key.

    If two fingerprints differ in ``radius`` bits or fewer, some block contains at most ``radius // num_blocks`` of
    those bits (Norouzi et al., "Fast search in Hamming space with multi-index hashing", 2012).
    """
    block_width = -(-FINGERPRINT_BITS // num_blocks)
    flip_masks = [
        struct(
            lit(block).alias("block"),
            lit(_to_signed_int64(reduce(or_, flipped_bits, 0)))
            .cast("long")
            .alias("flip"),
        )
        for block, (low, high) in enumerate(
            pairwise([*range(0, FINGERPRINT_BITS, block_width), FINGERPRINT_BITS])
        )
        for num_flips in range(radius // num_blocks + 1)
        for flipped_bits in combinations(
            [1 << bit for bit in range(low, high)], num_flips
        )
    ]
    key = block_key(
        col(fingerprint_col).bitwiseXOR(col("flip")), col("block"), num_blocks
    )
    return df.select("*", inline(array(*flip_masks))).select(
        *df.columns, key.alias("key")
    )


def _to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)
