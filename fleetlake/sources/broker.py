"""Broker topics: message streams in and keyed messages out.

On a cluster the messages come from a Kafka topic. Where no broker is
reachable, a table of the same columns (key, value, topic, partition,
offset, timestamp, timestampType) stands in: it is read as a file stream, so
the jobs run the same incremental plan over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.tables import MESSAGE_SCHEMA, stream_glob


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def read_message_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream broker messages stored as parquet under ``path`` (a file or a
    folder), with the message schema declared, not inferred."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_glob(path))


def publish(messages: DataFrame, servers: str | None, topic: str, path: str | None = None) -> None:
    """Send ``key``/``value`` rows to a Kafka topic, or to a message folder
    when ``path`` is given instead of servers."""
    if servers:
        (messages.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value")
         .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())
    else:
        (messages.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value")
         .withColumn("topic", F.lit(topic)).write.mode("append").parquet(path))
