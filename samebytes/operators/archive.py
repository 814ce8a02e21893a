"""Keeping channel messages before the broker drops them.

The archive is a Parquet folder in the record columns that holds each message once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samebytes.session import materialize
from samebytes.sources.channels import read_channel
from samebytes.sources.tables import MESSAGE_ID, distinct_messages

PARTITION = ["topic", "partition_id"]


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equality of the columns, with null equal to null."""
    same = F.lit(True)
    for c in columns:
        same &= left[c].eqNullSafe(right[c])
    return same


def archive_messages(records: DataFrame, folder: str) -> None:
    """Add the messages of ``records`` that the archive in ``folder`` lacks, all fields unchanged.

    Each file covers a range of offsets. A run that stops halfway is completed by the next one.
    """
    stored = read_channel(records.sparkSession, folder).select(*MESSAGE_ID)
    new = distinct_messages(records.join(stored, _same(records, stored, MESSAGE_ID), "left_anti"))
    new.repartitionByRange(*MESSAGE_ID).sortWithinPartitions(*MESSAGE_ID).write.mode("append").parquet(folder)


def delivery_report(records: DataFrame) -> DataFrame:
    """Per channel partition: its messages, redeliveries, offset range and late messages.

    A message is late when one at a lower offset was published after it. A channel partition
    can hold any number of messages, so it is cut into blocks of offsets: the latest time
    of all earlier blocks is added to a running maximum inside each block.
    """
    messages = records.groupBy(*MESSAGE_ID).agg(F.count(F.lit(1)).alias("copies"), F.min("publish_time").alias("publish_time"))
    messages = materialize(messages.repartitionByRange(*MESSAGE_ID).withColumn("block", F.spark_partition_id()))
    before = Window.partitionBy(*PARTITION).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (messages.groupBy(*PARTITION, "block").agg(F.max("publish_time").alias("latest"))
              .withColumn("earlier_blocks", F.max("latest").over(before)).drop("latest"))
    inside = Window.partitionBy(*PARTITION, "block").orderBy("record_offset").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task's range and channel partition, however many messages there are.
    timed = (messages.withColumn("in_block", F.max("publish_time").over(inside)).alias("m")
             .join(F.broadcast(blocks).alias("b"), F.expr("m.topic <=> b.topic and m.partition_id <=> b.partition_id and m.block = b.block"))
             .select("m.*", F.greatest("in_block", "earlier_blocks").alias("latest")))
    late_by = F.when(F.col("latest") > F.col("publish_time"), F.unix_micros("latest") - F.unix_micros("publish_time"))
    return timed.groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(F.col("copies") - 1).alias("n_redelivered"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        F.count(late_by).alias("n_late"),
        F.coalesce(F.floor(F.max(late_by) / 1_000_000), F.lit(0)).cast("bigint").alias("max_late_seconds"))
