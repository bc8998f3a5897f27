"""A sample shared between operators, so that each avoids scanning the input to draw its own."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from viewrank.session import scanned_bytes


class Sample(NamedTuple):
    """A uniform sample and its sampling ``fraction``. It affects partitioning only, never results."""

    rows: DataFrame
    fraction: float

    def through(self, transform: Callable[[DataFrame], DataFrame]) -> "Sample":
        """Apply ``transform`` to the sample. The result represents the full output only if the transform is row-wise."""
        return Sample(transform(self.rows), self.fraction)

    def whole_bytes(self) -> float:
        """Estimate the full dataset's size from a materialized sample. Overestimates, as samples compress less well."""
        return scanned_bytes(self.rows) / self.fraction
