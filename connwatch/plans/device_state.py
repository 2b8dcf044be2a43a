"""A persistent device-state table, merged batch by batch, idempotent per batch id.

Applying batch N writes ``<path>/batch_id=<N>``: one row for each device the
batch touches, with its last-arriving event and its number of events.  Readers
merge these rows per device; the order of batches does not matter.  Now and
then the merged table is written as a snapshot, so readers need only that and
the batches after it.  Spark's commit marker makes a folder count only once
complete, and a batch whose folder counts is skipped, so replaying it after a
crash changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from connwatch import session
from connwatch.operators import parse
from connwatch.sources.tables import Tables
from connwatch.sources.topics import read_topic_stream
from connwatch.streaming import runner

STATE_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()), T.StructField("timestamp", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("original_label", T.StringType()),
    T.StructField("last_arrival", T.TimestampType()), T.StructField("_partition", T.IntegerType()),
    T.StructField("_offset", T.LongType()), T.StructField("updates", T.LongType()),
])

OUTPUT_COLUMNS = ["device_id", "timestamp", "status", "original_label", "last_arrival", "updates"]

# Batches between snapshots of the merged table.
SNAPSHOT_EVERY = 50


def merged(rows: DataFrame) -> DataFrame:
    """One row per device: its last-arriving event and the sum of ``updates``."""
    event = [c for c in STATE_SCHEMA.names if c not in ("device_id", "updates")]
    last = F.max_by(F.struct(*event), F.struct("last_arrival", "_partition", "_offset")).alias("last")
    return (rows.groupBy("device_id").agg(last, F.sum("updates").alias("updates"))
            .select("device_id", "last.*", "updates"))


class DeviceStateTable:
    def __init__(self, spark: SparkSession, path: str, snapshot_every: int = SNAPSHOT_EVERY):
        self.spark = spark
        self.path = path.rstrip("/")
        self.snapshot_path = f"{self.path}_snapshots"
        self.snapshot_every = snapshot_every

    def _complete(self, folder: str, name: str, after: int = -1) -> list[int]:
        """Numbers above ``after`` of the complete ``<name>=<number>`` folders, in order."""
        found = [int(n.split("=", 1)[1]) for n in session.list_children(self.spark, folder) if n.startswith(f"{name}=")]
        return sorted(i for i in found
                      if i > after and session.path_exists(self.spark, f"{folder}/{name}={i}/_SUCCESS"))

    def _last_snapshot(self) -> int:
        return max(self._complete(self.snapshot_path, "upto"), default=-1)

    def state(self) -> DataFrame:
        """The table after all applied batches (empty before the first)."""
        upto = self._last_snapshot()
        paths = [f"{self.path}/batch_id={i}" for i in self._complete(self.path, "batch_id", after=upto)]
        if upto >= 0:
            paths.append(f"{self.snapshot_path}/upto={upto}")
        if not paths:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return merged(self.spark.read.schema(STATE_SCHEMA).parquet(*paths))

    def current(self) -> DataFrame:
        return self.state().select(*OUTPUT_COLUMNS)

    def apply(self, events: DataFrame, batch_id: int) -> bool:
        """Merge one batch of decoded status events; False when the batch was applied already."""
        folder = f"{self.path}/batch_id={int(batch_id)}"
        if session.path_exists(self.spark, f"{folder}/_SUCCESS"):
            return False
        if batch_id <= self._last_snapshot():
            raise ValueError(f"batch {batch_id} is older than the newest snapshot and was never applied")
        rows = events.where(F.col("device_id").isNotNull()).select(
            "device_id", "timestamp", "status", "original_label", F.col("arrival").alias("last_arrival"),
            F.col("partition").alias("_partition"), F.col("offset").alias("_offset"),
            F.lit(1).cast("bigint").alias("updates"))
        merged(rows).write.mode("overwrite").parquet(folder)
        if batch_id and batch_id % self.snapshot_every == 0:
            self.state().write.mode("overwrite").parquet(f"{self.snapshot_path}/upto={int(batch_id)}")
        return True


def start_device_state_stream(spark: SparkSession, topic, table: DeviceStateTable, checkpoint: str,
                              starting_offsets: str = "latest", trigger: dict | None = None,
                              max_files_per_trigger: int | None = None):
    """Merge each micro-batch of the status topic into the device-state table."""
    s = parse.parse_status_messages(read_topic_stream(spark, topic, checkpoint, starting_offsets,
                                                      max_files_per_trigger))
    w = s.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda df, bid: table.apply(df, bid))
    return runner.start(w, trigger)


def upsert_device_status_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device-state table after merging the whole stored status topic."""
    t = Tables(spark, tables_dir)
    folder = session.run_folder(spark, "upsert_device_status")
    table = DeviceStateTable(spark, f"{folder}/state")
    q = start_device_state_stream(spark, t.status_topic, table, f"{folder}/checkpoint", starting_offsets="earliest",
                                  trigger=runner.trigger_options(available_now=True))
    runner.run_until_done(q)
    return table.current()
