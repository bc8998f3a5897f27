"""Batch and streaming readers for Parquet topics, always using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewrank.schemas import validate_schema
from viewrank.storage import Folder

# By default Spark ignores files over a week older than the newest one, which often skips restored or moved files.
MAX_FILE_AGE = "10000000d"


def topic_path(base_dir: str, topic: str) -> str:
    """Return a topic's path under ``base_dir``, which may be a single file or a directory."""
    return f"{str(base_dir).rstrip('/')}/{topic}.parquet"


def read_topic(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a topic's existing records as a batch DataFrame."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def stream_topic(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_files: int | None = None,
) -> DataFrame:
    """Stream a topic's existing files and any added later, regardless of modification time.

    :param batch_files: maximum number of files per micro-batch.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
    )
    if batch_files:
        reader = reader.option("maxFilesPerTrigger", batch_files)
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return reader.parquet(path)


def validate_topic_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Validate the stored files against ``schema``; a missing column would otherwise be read as null."""
    stored_df = spark.read.options(recursiveFileLookup=True, mergeSchema=True).parquet(
        path
    )
    validate_schema(stored_df.schema, schema)
