"""Joins between a large DataFrame with skewed keys and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length

from viewrank.operators.hot_keys import HotKeys
from viewrank.session import broadcast_threshold, estimated_bytes

# The session's broadcast threshold assumes compressed files; measured rows may be this many times larger.
COMPRESSION_RATIO = 8
MAX_BROADCAST_BYTES = 256 << 20
# Above this estimated size, a table is shuffled without an extra pass to measure it.
MAX_MEASURED_BYTES = 1 << 30
FIELD_OVERHEAD_BYTES = 16
# Each task of a shuffle join sorts all its rows, so above this many the join uses more partitions.
JOIN_TASK_ROWS = 1_000_000


class LookupTable:
    """A table with few rows per key, prepared for joins with batch or streaming DataFrames.

    The table is broadcast if it is small enough. Otherwise both sides are shuffled, and the hot keys
    found in ``traffic``, a representative batch of rows, are salted. Adaptive query execution cannot be
    relied on for this: it is disabled in stateful streams, and does not optimize a skewed join when an
    aggregate on the same key precedes or follows it. It also never adds partitions to an unskewed join, so
    the partition count scales with ``traffic`` once the rows per task would exceed :data:`JOIN_TASK_ROWS`.

    The size of an aggregate is estimated from its input, so materialize a small summary of large data first.
    """

    def __init__(
        self, table: DataFrame, join_keys: Sequence[str], traffic: DataFrame
    ) -> None:
        self._table = table
        self._keys = list(join_keys)
        self._hot = (
            None
            if fits_broadcast(table)
            else HotKeys(traffic, join_keys, JOIN_TASK_ROWS)
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        if self._hot is None:
            return df.join(broadcast(self._table), self._keys, how)
        return self._hot.join(df, self._table, how)


def lookup_join(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a batch DataFrame to a table with few rows per key; see :class:`LookupTable`."""
    return LookupTable(table, join_keys, traffic=df).join(df, how)


def is_small_by_file_size(table: DataFrame) -> bool:
    """Return whether a table can be broadcast, based on its file size alone."""
    return estimated_bytes(table) <= broadcast_threshold(table.sparkSession)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table can be broadcast, based on its file size or, for a flat schema, its measured size."""
    threshold = broadcast_threshold(table.sparkSession)
    estimate = estimated_bytes(table)
    if threshold < 0 or estimate > MAX_MEASURED_BYTES:
        return False
    if estimate <= threshold:
        return True
    if any(dtype.startswith(("array", "map", "struct")) for _, dtype in table.dtypes):
        return False
    variable_length_cols = [
        name for name, dtype in table.dtypes if dtype in ("string", "binary")
    ]
    fixed_bytes = lit(FIELD_OVERHEAD_BYTES * len(table.columns))
    row_bytes = sum(
        (coalesce(octet_length(name), lit(0)) for name in variable_length_cols),
        fixed_bytes,
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= min(
        COMPRESSION_RATIO * threshold, MAX_BROADCAST_BYTES
    )
