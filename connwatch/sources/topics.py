"""Message topics, read and written in batch or as a stream.

A topic is either a Kafka topic (``servers`` set) or a folder of Parquet files
in the Kafka source layout (key, value, topic, partition, offset, timestamp,
timestampType), as produced by dumping or archiving a topic.  Both give the
same columns, so every parser and job downstream is transport-independent.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connwatch import session, spec


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    name     the Kafka topic name.
    servers  Kafka bootstrap servers; when empty the topic is read from ``path``.
    path     a folder of Parquet files in the Kafka layout.
    files    a glob selecting the topic's files inside ``path``.
    options  extra reader options (for Kafka: ``kafka.*`` settings, ``maxOffsetsPerTrigger``).
    """

    name: str
    servers: str = ""
    path: str = ""
    files: str = "*.parquet"
    options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return bool(self.servers)


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """All messages of a topic as a bounded table, from the earliest offsets."""
    if topic.is_kafka:
        reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", topic.servers)
                  .option("subscribe", topic.name).option("startingOffsets", "earliest")
                  .option("endingOffsets", "latest"))
        for k, v in topic.options.items():
            reader = reader.option(k, v)
        return reader.load()
    return (spark.read.schema(spec.TOPIC_SCHEMA).option("pathGlobFilter", topic.files)
            .parquet(topic.path))


def _dump_start_offsets(spark: SparkSession, topic: Topic, marker: str) -> dict[int, int]:
    """Per-partition offsets after which a first start on a dumped topic begins.

    Kafka's ``latest`` start skips the messages already in the topic.  For a
    dumped topic the same start is recorded beside the checkpoint on the first
    start (one row per topic partition) and reused on every restart.
    """
    if session.path_exists(spark, marker):
        return {int(k): int(v) for k, v in json.loads(session.read_text(spark, marker)).items()}
    ends = read_topic(spark, topic).groupBy("partition").agg(F.max("offset").alias("last"))
    start = {int(r["partition"]): int(r["last"]) for r in ends.collect() if r["partition"] is not None}
    session.write_text(spark, marker, json.dumps(start))
    return start


def read_topic_stream(spark: SparkSession, topic: Topic, checkpoint: str,
                      starting_offsets: str = "latest", max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic as an unbounded stream.

    On a first start the stream begins at ``starting_offsets`` (``latest`` by
    default, as a detection service joining a live topic; ``earliest`` to
    replay what is there); after a restart the checkpoint decides.
    """
    if topic.is_kafka:
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", topic.servers)
                  .option("subscribe", topic.name).option("startingOffsets", starting_offsets)
                  .option("failOnDataLoss", "true"))
        for k, v in topic.options.items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.readStream.schema(spec.TOPIC_SCHEMA).option("pathGlobFilter", topic.files)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(topic.path)
    if starting_offsets == "latest":
        start = _dump_start_offsets(spark, topic, f"{checkpoint}.start-offsets.json")
        if start:
            bound = F.create_map(*[x for p, o in start.items() for x in (F.lit(p), F.lit(o))])
            stream = stream.where(F.coalesce(F.try_element_at(bound, F.col("partition")), F.lit(-1))
                                  < F.col("offset"))
    return stream


def write_topic(df: DataFrame, topic: Topic) -> None:
    """Publish rows with a ``value`` column (and optional ``key``) to a topic, in batch.

    To Kafka, sends are retried 5 times 1 second apart and a failed send fails
    the write.  To a folder, the rows are appended as Parquet in the topic layout.
    """
    if topic.is_kafka:
        writer = (df.select(*[c for c in ("key", "value") if c in df.columns]).write.format("kafka")
                  .option("kafka.bootstrap.servers", topic.servers).option("topic", topic.name)
                  .option("kafka.retries", "5").option("kafka.retry.backoff.ms", "1000")
                  .option("kafka.acks", "all"))
        for k, v in topic.options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    df.write.mode("append").parquet(topic.path)
