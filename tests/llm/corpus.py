"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "é", "zu", "po", "vin", "dar"]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "count digest group key kept kind lane rank repeats row score shard size start tokens words".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


EDGE_CASE_TEXTS = {
    -(2**63): None,
    -5: None,
    -4: "",
    -3: " \t\n\r\n ",
    -2: "One",
    -1: "one\n",
    2
    ** 40: "Ünï çødé 語 \U0001f3ac\x00 <|endoftext|>  end.\n\n\nNext\r\nline's    x\n\n<|endoftext|>",
    2**40 + 1: "x" * 20_000,
    2**63 - 1: generate_text(-1, 90_000),
}


def create_documents_df(
    spark: SparkSession, texts: dict | list[tuple], partitions: int = 3
) -> DataFrame:
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def create_dirty_documents_df(spark: SparkSession, texts: dict) -> DataFrame:
    """Create a documents DataFrame with duplicate rows, an ID with two texts, a null ID and conflicting column names."""
    rows = list(texts.items())
    nonblank_doc_id = next(doc_id for doc_id, text in rows if text and text > " ")
    docs = create_documents_df(
        spark,
        [
            *rows,
            *rows[:2],
            *rows[-3:-1],
            (nonblank_doc_id, " "),
            (None, "a text without an id"),
        ],
    )
    return docs.withColumns(
        {name: lit(None).cast("string") for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in sorted(rows, key=lambda row: row["doc_id"])}
