"""Kafka source and sink for the record streams.

The jobs consume landed topic records with columns ``topic, partition,
offset, broker_time, value``; ``topic_records_from_kafka`` yields exactly
those from live topics, so the same transformations run on Kafka input.
``publish_json`` appends one JSON object per row to a topic (or to the topic
named by a ``topic`` column, routing every channel to its own topic in one
query). Both need the Spark Kafka connector on the classpath; connection
options always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_records_from_kafka(spark: SparkSession, bootstrap_servers: str, subscribe_pattern: str,
                             starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                             options: dict[str, str] | None = None) -> DataFrame:
    """Records of every topic matching ``subscribe_pattern`` as a stream of landed-record rows.

    Reads from ``starting_offsets``, tolerates topics whose old offsets were
    removed (``failOnDataLoss=false``) and bounds each micro-batch with
    ``max_offsets_per_trigger`` for back-pressure.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribePattern", subscribe_pattern)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false")
              .option("includeHeaders", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select("topic", "partition", "offset", F.col("timestamp").alias("broker_time"), "value")


def publish_json(df: DataFrame, bootstrap_servers: str, checkpoint: str, topic: str | None = None,
                 options: dict[str, str] | None = None):
    """Start a query appending each row of ``df`` as a JSON object to Kafka.

    With ``topic`` unset, every row goes to the topic named in its ``topic``
    column. Null fields are left out of the JSON. Returns the started query.
    """
    body = [c for c in df.columns if c != "topic" or topic is not None]
    out = df.select(*(["topic"] if topic is None else []), F.to_json(F.struct(*body)).alias("value"))
    writer = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if topic is not None:
        writer = writer.option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.start()
