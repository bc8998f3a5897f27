"""Document normalization, deduplication by ID and ID-based filtering."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    desc,
    make_valid_utf8,
    row_number,
    struct,
)

from viewrank.operators.lookup import fits_broadcast
from viewrank.storage import materialize


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the row whose text sorts last for each ID.

    Duplicates are detected on the ID column alone, so no text is shuffled when IDs are already unique.
    """
    docs = docs.where(col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if duplicate_ids.count() == 0:
        return docs
    duplicate_ids = materialize(duplicate_ids)
    duplicates = filter_by_ids(docs, duplicate_ids, "left_semi").select(
        "doc_id", struct("*").alias("row")
    )
    window = Window.partitionBy("doc_id").orderBy(
        desc("row.text"), col("row").cast("string")
    )
    deduplicated = (
        duplicates.withColumn("place", row_number().over(window))
        .where("place = 1")
        .select("row.*")
    )
    return filter_by_ids(docs, duplicate_ids, "left_anti").union(deduplicated)


def select_document_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, deduplicated by ID. Invalid UTF-8 is replaced with U+FFFD."""
    text = make_valid_utf8(col("text").cast("string")).alias("text")
    return deduplicate_by_id(docs).select(col("doc_id").cast("long"), text, *extra_cols)


def filter_by_ids(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``left_semi`` or ``left_anti`` join on materialized IDs, broadcast if small enough."""
    ids = ids_df.select(col("doc_id").alias("listed_id"))
    return docs.join(
        broadcast(ids) if fits_broadcast(ids) else ids,
        docs["doc_id"] == ids["listed_id"],
        how,
    )


def assign_fold(num_folds: int) -> Column:
    """Assign a fold for held-out evaluation: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string")) % num_folds
