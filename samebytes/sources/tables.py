"""Tables of a data folder: the file store and dumps of the channels.

A data folder holds one Parquet table per name, ``<folder>/<name>.parquet``:
``dataset_files`` (the file store) and ``manifest_records``,
``group_records`` and ``summary_records`` (one row per delivered channel
message, in the shape of a Kafka record).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STORE = "dataset_files"
MANIFEST = "manifest_records"
GROUPS = "group_records"
SUMMARIES = "summary_records"

STORE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

RECORD_SCHEMA = T.StructType([
    T.StructField("record_key", T.BinaryType()),
    T.StructField("record_value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
])

# Columns that identify one message; rows equal in them are redeliveries.
MESSAGE_ID = ["topic", "partition_id", "record_offset"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file store: path, modification_time, length, content."""
    return read_table(spark, data_dir, STORE).select(*STORE_SCHEMA.fieldNames())


def read_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A channel dump with the Kafka record columns."""
    return read_table(spark, data_dir, name).select(*RECORD_SCHEMA.fieldNames())


def distinct_messages(records: DataFrame) -> DataFrame:
    """One row per message: redeliveries (same topic, partition, offset) collapse.

    Implemented as an aggregate, so duplicates are removed map-side before
    the shuffle on the message id.
    """
    return records.dropDuplicates(MESSAGE_ID)
