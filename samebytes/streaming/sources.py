"""Streaming readers for the file store and the channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from samebytes.sources.tables import RECORD_SCHEMA, STORE_SCHEMA
from samebytes.streaming.state import CHANGE

REVISION_SCHEMA = T.StructType([
    T.StructField("size", T.LongType()),
    T.StructField("content_hash", T.StringType()),
    T.StructField("paths", T.ArrayType(T.StringType())),
    T.StructField("n_files", T.LongType()),
])

ANNOUNCED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("readable", T.BooleanType()),
    T.StructField("content_hash", T.StringType()),
])


def _stream(spark: SparkSession, folder: str, schema: T.StructType | str,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def store_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """New store files (rows of ``dataset_files``) arriving as Parquet files."""
    return _stream(spark, folder, STORE_SCHEMA, max_files_per_trigger)


def records_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Channel messages (Kafka record columns) arriving as Parquet files."""
    return _stream(spark, folder, RECORD_SCHEMA, max_files_per_trigger)


def revisions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Group revisions written by a detection query (array form)."""
    return _stream(spark, folder, REVISION_SCHEMA, None)


def changes_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of duplicate groups written by a detection query."""
    return _stream(spark, folder, f"size bigint, content_hash string, {CHANGE}", None)


def announced_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Announced files with their store lookups, written by the ingest stage."""
    return _stream(spark, folder, ANNOUNCED_SCHEMA, None)
