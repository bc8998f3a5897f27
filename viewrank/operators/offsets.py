"""Log offset coverage: which offsets are present, missing or duplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, lag, shiftright

from viewrank.operators.totals import sum_columns

# Spans of 2^6 offsets merge into spans of 2^22, then 2^42, then the whole log. However long a log
# partition is, no step sorts more than 2^22 rows in one group.
SPAN_BITS = (22, 42)


def compute_offset_coverage(records: DataFrame, log_keys: Sequence[str]) -> DataFrame:
    """Compute the offset range, distinct and redelivered record counts, and offset gaps per ``log_keys`` group."""
    spans = _build_bitmap_spans(records, log_keys)
    for bits in SPAN_BITS:
        spans = _merge_spans(
            spans.withColumn("span", shiftright("first_offset", bits)),
            [*log_keys, "span"],
        )
    return _merge_spans(spans, log_keys).selectExpr(
        *log_keys,
        "first_offset",
        "last_offset",
        "records",
        "deliveries - records AS redelivered",
        "gaps",
        "last_offset - first_offset - (records - 1) AS missing",
        "longest_gap",
    )


def _build_bitmap_spans(records: DataFrame, log_keys: Sequence[str]) -> DataFrame:
    """Pack each block of 64 offsets into a 64-bit bitmap before the shuffle, and derive its gaps from the bitmap."""
    bitmaps = records.groupBy(*log_keys, expr("log_offset & ~63L AS base")).agg(
        expr("bit_or(shiftleft(1L, int(log_offset & 63))) AS present"),
        count("*").alias("deliveries"),
    )
    gap_lengths = (
        "transform(regexp_extract_all(bin(present), '(0+)1'), hole -> length(hole))"
    )
    return bitmaps.withColumn("holes", expr(gap_lengths)).selectExpr(
        *log_keys,
        "base + (instr(reverse(bin(present)), '1') - 1) AS first_offset",
        "base + (length(bin(present)) - 1) AS last_offset",
        "bit_count(present) AS records",
        "deliveries",
        "size(holes) AS gaps",
        "coalesce(array_max(holes), 0) AS longest_gap",
    )


def _merge_spans(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    prev_last_offset = lag("last_offset").over(
        Window.partitionBy(*by).orderBy("first_offset")
    )
    return (
        spans.withColumn("seam", col("first_offset") - prev_last_offset - 1)
        .groupBy(*by)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            *sum_columns("records", "deliveries"),
            (F.sum("gaps") + count_if(col("seam") > 0)).alias("gaps"),
            F.max(greatest("longest_gap", "seam")).alias("longest_gap"),
        )
    )
