"""Cheap estimates to run before an exact deduplication.

None of these computes a cryptographic digest or gathers paths: they use
HyperLogLog++ over the raw bytes, 64-bit fingerprints with map-side partial
aggregation, the Greenwald-Khanna quantile sketch and a frequent-items
sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def distinct_contents(files: DataFrame, rsd: float = 0.01) -> DataFrame:
    """n_contents_est (HLL++ over content bytes) and exact n_files, readable files only."""
    readable = files.where(F.col("content").isNotNull())
    return readable.agg(F.approx_count_distinct("content", rsd).alias("est"),
                        F.count(F.lit(1)).alias("n_files")).select(
        F.least(F.col("est"), F.col("n_files")).cast("double").alias("n_contents_est"), "n_files")


def distinct_contents_per_class(files: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per label: exact readable files and an HLL++ estimate of distinct contents."""
    readable = files.where(F.col("content").isNotNull())
    return (readable.groupBy("label")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.approx_count_distinct("content", rsd).alias("est"))
            .select("label", "n_files", F.least("est", "n_files").cast("double").alias("n_contents_est")))


def duplicate_file_share(files: DataFrame) -> DataFrame:
    """Share of readable files whose content another file has, from 64-bit
    fingerprints (size, xxhash64 of the bytes). Each task pre-counts its
    fingerprints, so only one small row per fingerprint and task is shuffled."""
    readable = files.where(F.col("content").isNotNull())
    counts = (readable.groupBy("size", F.xxhash64("content").alias("fp"))
              .agg(F.count(F.lit(1)).alias("n")))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_all"),
                        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("n_dup"))
    return totals.select(F.when(F.col("n_all") > 0, F.col("n_dup") / F.col("n_all"))
                         .otherwise(F.lit(0.0)).alias("share_est"))


def size_quantiles(files: DataFrame, qs: Sequence[float] = QUANTILES,
                   accuracy: int = 10_000) -> DataFrame:
    """One row per probability: a size whose rank error is at most 1/accuracy."""
    est = files.agg(F.percentile_approx("size", list(qs), accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "size_est")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("size_est").cast("bigint").alias("size_est"))


def top_sizes(files: DataFrame, support: float = 0.01, share: float = 0.015) -> DataFrame:
    """Sizes holding more than ``share`` of the files, with their counts.

    A frequent-items sketch (``DataFrame.stat.freqItems``, one pass, at most
    about 1/support counters per task) returns every size above ``support``
    plus possibly a few false positives; only those candidates are counted
    exactly, so no count per size is ever formed.
    """
    candidates = files.stat.freqItems(["size"], support).first()[0] or []
    if not candidates:
        return files.sparkSession.createDataFrame([], "size bigint, n_files_est bigint")
    n_total = files.count()
    counts = (files.where(F.col("size").isin([int(c) for c in candidates]))
              .groupBy("size").agg(F.count(F.lit(1)).alias("n_files_est")))
    return counts.where(F.col("n_files_est") > F.lit(share * n_total))
