"""Explicit topic schemas. Jobs never rely on schema inference."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Log metadata common to all records. Timestamps are UTC, stored without a time zone.
ENVELOPE_FIELDS = [
    StructField("log_offset", LongType()),
    StructField("log_partition", LongType()),
    StructField("arrived_at", TimestampNTZType()),
    StructField("ts", TimestampNTZType()),
    StructField("msg_key", StringType()),
]

# Message value schemas, with fields in wire order.
VIEW_RECORD = StructType(
    [
        StructField("viewtime", LongType()),
        StructField("userid", StringType()),
        StructField("pageid", StringType()),
    ]
)
USER_RECORD = StructType(
    [
        StructField("registertime", LongType()),
        StructField("userid", StringType()),
        StructField("regionid", StringType()),
        StructField("gender", StringType()),
    ]
)
TOP_PAGE_RECORD = StructType(
    [
        StructField("gender", StringType()),
        StructField("pageid", StringType()),
        StructField("distinctusers", LongType()),
        StructField("viewtime", LongType()),
    ]
)

PAGE_VIEWS = StructType([*ENVELOPE_FIELDS, *VIEW_RECORD])
USER_CHANGES = StructType([*ENVELOPE_FIELDS, StructField("profile", USER_RECORD)])
FRAMES = StructType([*ENVELOPE_FIELDS, StructField("payload", BinaryType())])
REGISTRY = StructType(
    [
        StructField("schema_id", LongType()),
        StructField("subject", StringType()),
        StructField("schema_version", IntegerType()),
        StructField("schema_text", StringType()),
    ]
)

TOPIC_SCHEMAS = {
    "pageviews": PAGE_VIEWS,
    "user_changes": USER_CHANGES,
    "pageview_frames": FRAMES,
    "user_frames": FRAMES,
    "registry_schemas": REGISTRY,
}


def ddl(schema: StructType) -> str:
    """Format a schema as a DDL string. Unlike ``toDDL``, this does not require a SparkSession."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


class SchemaMismatchError(ValueError):
    """Raised when an input does not match its expected schema."""


def validate_schema(actual: StructType, expected: StructType) -> None:
    """Raise if an expected column is missing or has the wrong type. Allow extra columns and int-to-long widening."""
    mismatches = _find_schema_mismatches(actual, expected, prefix="")
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))


def _find_schema_mismatches(
    actual: StructType, expected: StructType, prefix: str
) -> list[str]:
    actual_types = {field.name: field.dataType for field in actual}
    mismatches = []
    for field in expected:
        name = prefix + field.name
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            mismatches.append(f"{name} is missing")
        elif isinstance(actual_type, StructType) and isinstance(
            field.dataType, StructType
        ):
            mismatches += _find_schema_mismatches(
                actual_type, field.dataType, f"{name}."
            )
        elif actual_type != field.dataType and (actual_type, field.dataType) != (
            IntegerType(),
            LongType(),
        ):
            mismatches.append(
                f"{name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    return mismatches
