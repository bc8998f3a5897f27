"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.

Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``. Null and empty texts pass every
filter and are packed as a single end-of-text token. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from viewrank.llm.decontamination import remove_contaminated_documents
from viewrank.llm.near_duplicates import remove_near_duplicates
from viewrank.llm.packing import pack_documents
from viewrank.llm.queries import PACKING_VOCABULARY, read_table
from viewrank.llm.repeats import remove_repeats
from viewrank.llm.toxicity import fit_toxicity, remove_toxic_documents
from viewrank.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train toxicity models on the labelled documents in ``sf_dir`` and drop documents classified as toxic."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return remove_toxic_documents(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return remove_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and passages (keeping the first), update ``n_chars`` and drop documents that lose all words."""
    passthrough_columns = docs.drop("text").columns
    deduplicated_df = remove_repeats(
        docs, carry=[docs[docs.columns.index(name)] for name in passthrough_columns]
    )
    is_modified = col("removed_chars") > 0
    columns = {name: col("carried")[name] for name in passthrough_columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(is_modified, length).otherwise(columns["n_chars"])
    filtered_df = deduplicated_df.where(~is_modified | col("text").rlike(r"\S"))
    return filtered_df.select(*(columns[name].alias(name) for name in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item."""
    return remove_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning one row per chunk with its token IDs and their checksum."""
    return pack_documents(docs, PACKING_VOCABULARY).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
