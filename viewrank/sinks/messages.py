"""Build messages for the ranking topic, keyed by gender so that each ranking stays in one partition."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from viewrank.functions.avro import write_frame
from viewrank.schemas import TOP_PAGE_RECORD


def with_record(rankings: DataFrame) -> DataFrame:
    """Add ``key`` and ``value`` columns, where ``value`` is the output record as a struct."""
    return rankings.withColumns(
        {"key": col("gender"), "value": struct(*TOP_PAGE_RECORD.names)}
    )


def with_frame(
    rankings: DataFrame, schema_id: int | None, schema: StructType = TOP_PAGE_RECORD
) -> DataFrame:
    """Add ``key`` and an Avro-framed ``value`` with the fields in ``schema``. The value is null without a schema ID."""
    return rankings.withColumns(
        {"key": col("gender"), "value": write_frame(schema, schema_id)}
    )
