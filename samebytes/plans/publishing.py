"""Writing job outputs: tables in the shared folder and channel messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samebytes.config import INT32_MAX, MANIFEST_TOPIC, SUMMARY_KEY
from samebytes.functions.codecs import encode_int32_be
from samebytes.sources.channels import KafkaTopic, publish_to


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def summary_message(spark: SparkSession, n_remove: int) -> DataFrame:
    """The one summary message: key 0 and the total, 4-byte big-endian each."""
    n_remove = int(n_remove)
    if n_remove > INT32_MAX:
        raise OverflowError(f"removal total {n_remove} does not fit the 32-bit summary format")
    return spark.range(1).select(encode_int32_be(F.lit(SUMMARY_KEY)).alias("record_key"),
                                 encode_int32_be(F.lit(n_remove)).alias("record_value"))


def publish_summary(spark: SparkSession, n_remove: int, target: str | KafkaTopic, topic: str,
                    batch_id: int | str | None = None) -> str:
    """Publish one removal summary message to a channel folder or Kafka topic."""
    return publish_to(summary_message(spark, n_remove).coalesce(1), target, topic, batch_id)


def manifest_messages(files: DataFrame, key: str | None = None) -> DataFrame:
    """Manifest messages for (label, path) rows: a fresh random UUID key per row
    unless ``key`` names a column, and the JSON ``{"mainClass", "fileName"}``."""
    record_key = F.col(key) if key else F.expr("uuid()")
    value = F.to_json(F.struct(F.col("label").alias("mainClass"), F.col("path").alias("fileName")),
                      {"ignoreNullFields": "false"})
    return files.select(F.encode(record_key, "UTF-8").alias("record_key"),
                        F.encode(value, "UTF-8").alias("record_value"))


def publish_manifest(files: DataFrame, target: str | KafkaTopic, topic: str = MANIFEST_TOPIC) -> str:
    """Announce (label, path) rows on a manifest channel folder or Kafka topic."""
    return publish_to(manifest_messages(files), target, topic)
