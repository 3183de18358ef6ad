"""The message topic: reading it whole, reading it as a stream, and publishing to it.

A topic is reached either through Kafka (``bootstrap_servers`` given; needs the
Spark Kafka connector on the classpath) or through its file transport: a folder
of Parquet files with the Kafka source's columns (key, value, topic, partition,
offset, timestamp, timestampType).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import MESSAGE_SCHEMA, TOPIC


def kafka_options(
    topic: str, bootstrap_servers: str, partitions: int | None = None, max_per_trigger: int | None = None, stream: bool = False
) -> dict[str, str]:
    """The Kafka source's options for reading ``topic`` from the earliest offset.

    Spark reads each topic partition in one task, unless ``partitions`` asks for more tasks: then those with
    the most messages are split by offsets.
    """
    options = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "startingOffsets": "earliest"}
    if not stream:
        options["endingOffsets"] = "latest"
    if partitions:
        options["minPartitions"] = str(partitions)
    if max_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_per_trigger)
    return options


def read_topic(
    spark: SparkSession, source: str, topic: str = TOPIC, bootstrap_servers: str | None = None, partitions: int | None = None
) -> DataFrame:
    """Every message of ``topic`` from the earliest offset, as a batch frame.

    ``partitions`` deals the messages over so many tasks, where busy topic partitions or large unsplittable
    files would keep a few tasks busy and leave the others idle.
    """
    if bootstrap_servers:
        return spark.read.format("kafka").options(**kafka_options(topic, bootstrap_servers, partitions)).load()
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(source).where(F.col("topic") == F.lit(topic))
    return messages.repartition(partitions) if partitions else messages


def stream_topic(
    spark: SparkSession,
    source: str,
    topic: str = TOPIC,
    bootstrap_servers: str | None = None,
    max_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """The topic as a stream from the earliest offset.

    ``max_per_trigger`` limits a micro-batch: to so many files on the file
    transport, to so many offsets on Kafka. Without it a micro-batch takes all
    that has arrived. ``partitions`` deals each micro-batch over so many tasks, as in ``read_topic``.
    """
    if bootstrap_servers:
        options = kafka_options(topic, bootstrap_servers, partitions, max_per_trigger, stream=True)
        return spark.readStream.format("kafka").options(**options).load()
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    messages = reader.parquet(source).where(F.col("topic") == F.lit(topic))
    return messages.repartition(partitions) if partitions else messages


def raw_messages(messages: DataFrame) -> DataFrame:
    """partition, offset, timestamp and value as UTF-8 text (null when absent or not valid UTF-8)."""
    text = F.col("value").cast("string")
    return messages.select(
        "partition", "offset", "timestamp", F.when(F.is_valid_utf8(text), text).alias("value")
    )


def publish_messages(
    messages: DataFrame,
    target: str,
    topic: str = TOPIC,
    bootstrap_servers: str | None = None,
) -> None:
    """Publish ``messages`` (key and value as text) to ``topic``.

    With Kafka delivery is at least once: a retried task sends its rows again. On
    the file transport the write is one committed job, so a retry leaves no duplicate.
    There, a message's partition, offset and timestamp, which a broker would assign, are
    taken from the columns of these names, if there are any.
    """
    place = [] if bootstrap_servers else [name for name in ("partition", "offset", "timestamp") if name in messages.columns]
    out = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), *place)
    if bootstrap_servers:
        (
            out.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("kafka.enable.idempotence", "true")
            .option("topic", topic)
            .save()
        )
        return
    out.withColumn("topic", F.lit(topic)).write.mode("append").parquet(target)


def read_published(spark: SparkSession, target: str, topic: str = TOPIC) -> DataFrame:
    """Messages on the file transport as key and value text."""
    return (
        spark.read.parquet(target)
        .where(F.col("topic") == F.lit(topic))
        .select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    )
