"""Kafka source and sink.

Both require Spark's Kafka connector (``spark-sql-kafka-0-10``) on the classpath.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, unix_micros, when

from viewrank.functions.times import from_instant
from viewrank.settings import KafkaSettings


def connection_options(kafka: KafkaSettings) -> dict[str, str]:
    """Build the connector options shared by the source and the sink."""
    options = {
        "kafka.bootstrap.servers": kafka.bootstrap_servers,
        "kafka.security.protocol": kafka.security_protocol,
    }
    if kafka.uses_sasl:
        options["kafka.sasl.mechanism"] = kafka.sasl_mechanism
        options["kafka.sasl.jaas.config"] = os.environ[kafka.jaas_config_variable]
    return options | {
        f"kafka.{name}": value for name, value in kafka.client_properties.items()
    }


def source_options(kafka: KafkaSettings, topic: str) -> dict[str, str]:
    """Build the options for reading a topic, starting from the earliest offsets on a job's first run."""
    limits = {
        "maxOffsetsPerTrigger": kafka.batch_offsets,
        "minPartitions": kafka.min_partitions,
    }
    configured_limits = {name: str(value) for name, value in limits.items() if value}
    return (
        connection_options(kafka)
        | {"subscribe": topic, "startingOffsets": "earliest"}
        | configured_limits
    )


def sink_options(kafka: KafkaSettings) -> dict[str, str]:
    """Build the options for writing to the ranking topic."""
    producer_options = {"kafka.client.id": kafka.client_id, "kafka.acks": kafka.acks}
    return (
        producer_options | connection_options(kafka) | {"topic": kafka.top_pages_topic}
    )


def to_frames(records: DataFrame) -> DataFrame:
    """Map Kafka records to the frame schema used by file-backed raw topics.

    The record timestamp is the event time, and is negative if the producer did not set it. Kafka stores no
    separate ingestion time, so ``arrived_at`` is the start time of the micro-batch that reads the record.
    """
    return records.select(
        col("offset").alias("log_offset"),
        col("partition").cast("long").alias("log_partition"),
        from_instant(current_timestamp()).alias("arrived_at"),
        when(unix_micros("timestamp") >= 0, from_instant("timestamp")).alias("ts"),
        col("key").cast("string").alias("msg_key"),
        col("value").alias("payload"),
    )


def stream_frames(spark: SparkSession, kafka: KafkaSettings, topic: str) -> DataFrame:
    """Read a Kafka topic as a stream of frames."""
    return to_frames(
        spark.readStream.format("kafka").options(**source_options(kafka, topic)).load()
    )


def send_messages(messages: DataFrame, kafka: KafkaSettings) -> None:
    """Write ``key`` and ``value`` to the ranking topic with at-least-once delivery."""
    writer = (
        messages.select("key", "value")
        .write.format("kafka")
        .options(**sink_options(kafka))
    )
    writer.mode("append").save()
