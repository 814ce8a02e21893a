"""Channel transport: Parquet channel folders and, where present, Kafka.

A channel folder is an append-only set of Parquet files with the Kafka
record columns (see ``tables.RECORD_SCHEMA``). Each publish writes its own
sub-folder ``batch=<id>`` in overwrite mode, so re-running the same batch id
replaces its messages instead of adding them twice. Any number of streams and
batch jobs can publish to one folder.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samebytes.sources.tables import RECORD_SCHEMA


def _folder_exists(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_channel(spark: SparkSession, folder: str) -> DataFrame:
    """All messages published to a channel folder (empty when it does not exist)."""
    if not _folder_exists(spark, folder):
        return spark.createDataFrame([], RECORD_SCHEMA)
    return (spark.read.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true")
            .parquet(folder).select(*RECORD_SCHEMA.fieldNames()))


# Offsets are (sequence << 33) + row number inside the writing task, and the
# task's index is the partition: unique per message and increasing with the
# publish sequence, without reading the channel back.
_ROW_BITS = 33
_EPOCH = 1_577_836_800  # 2020-01-01T00:00:00Z, origin of time-based sequences


def _next_sequence(spark: SparkSession, folder: str) -> int:
    """The publish time in seconds, or the next number that no publish has claimed.

    A claim is an empty file (hidden from Parquet readers) that is never overwritten, so
    publishers in the same second get distinct offsets. The file system must create files
    exclusively, as HDFS does, for this to hold between sessions.
    """
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for seq in count(int(time.time()) - _EPOCH):
        claim = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_sequence-{seq}")
        try:
            fs.create(claim, False).close()
            return seq
        except Py4JJavaError:
            if not fs.exists(claim):
                raise


def batch_name(spark: SparkSession, batch_id: int | str | None) -> str:
    """A name for what one publish writes: the same when a micro-batch runs again, and never
    that of another stream, whose batch numbers are the same."""
    if batch_id is None:
        return uuid.uuid4().hex
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query}-{batch_id}" if query and isinstance(batch_id, int) else str(batch_id)


def _sequence_of(spark: SparkSession, folder: str, batch: str) -> int:
    """The sequence that this batch claimed when it ran before, or a new one."""
    jvm = spark.sparkContext._jvm
    note = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_batch-{batch}")
    fs = note.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(note) and fs.getFileStatus(note).getLen() == 8:
        stream = fs.open(note)
        try:
            return stream.readLong()
        finally:
            stream.close()
    seq = _next_sequence(spark, folder)
    stream = fs.create(note, True)
    stream.writeLong(seq)
    stream.close()
    return seq


def publish(messages: DataFrame, folder: str, topic: str, batch_id: int | str | None = None) -> str:
    """Append messages (``record_key``, ``record_value`` binary) to a channel folder.

    ``batch_id`` names the sub-folder, together with the stream's id inside a
    streaming micro-batch. A batch that is published again keeps its offsets.
    Returns the sub-folder written.
    """
    spark = messages.sparkSession
    batch = batch_name(spark, batch_id)
    target = f"{folder.rstrip('/')}/batch={batch}"
    seq = _next_sequence(spark, folder) if batch_id is None else _sequence_of(spark, folder, batch)
    part = F.spark_partition_id()
    row = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), _ROW_BITS)
    out = messages.select(
        F.col("record_key").cast("binary").alias("record_key"),
        F.col("record_value").cast("binary").alias("record_value"),
        F.lit(topic).alias("topic"),
        part.alias("partition_id"),
        (F.lit(seq).cast("bigint") * F.lit(1 << _ROW_BITS) + row).alias("record_offset"),
        F.current_timestamp().alias("publish_time"),
    )
    out.write.mode("overwrite").parquet(target)
    return target


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic as a publish target (needs the Spark Kafka connector)."""
    servers: str
    topic: str


def publish_to(messages: DataFrame, target: str | KafkaTopic, topic: str,
               batch_id: int | str | None = None) -> str:
    """Publish to a channel folder, or to Kafka when ``target`` is a KafkaTopic.

    Kafka delivery is at-least-once; every consumer here tolerates
    redelivered messages.
    """
    if isinstance(target, KafkaTopic):
        write_kafka(messages, target.servers, target.topic)
        return target.topic
    return publish(messages, target, topic, batch_id)


def read_from(spark: SparkSession, source: str | KafkaTopic) -> DataFrame:
    """All messages of a channel folder or of a Kafka topic."""
    return read_kafka(spark, source.servers, source.topic) if isinstance(source, KafkaTopic) else read_channel(spark, source)


def read_kafka(spark: SparkSession, servers: str, topic: str, stream: bool = False) -> DataFrame:
    """Read a Kafka topic into the record columns (needs the Kafka connector)."""
    reader = spark.readStream if stream else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select(
        F.col("key").alias("record_key"), F.col("value").alias("record_value"),
        F.col("topic"), F.col("partition").alias("partition_id"),
        F.col("offset").alias("record_offset"), F.col("timestamp").alias("publish_time"))


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Write ``record_key``/``record_value`` to a Kafka topic (needs the connector)."""
    (messages.select(F.col("record_key").alias("key"), F.col("record_value").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
