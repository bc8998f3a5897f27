"""Audience sketches: mergeable estimates of distinct users in bounded space."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

# 2^12 HyperLogLog registers: at most 4 KB, about 1.6% standard error, and exact at low cardinality.
LOG_REGISTERS = 12


def audience_sketch(userid: str = "userid") -> Column:
    """Aggregate user ids into an HLL sketch. Ids are hashed first because the sketch ignores empty strings."""
    return hll_sketch_agg(
        when(col(userid).isNotNull(), xxhash64(userid)), LOG_REGISTERS
    )


def estimate_merged_audience(sketch: str) -> Column:
    """Merge HLL sketches and return the approximate distinct user count."""
    return hll_sketch_estimate(hll_union_agg(sketch))
