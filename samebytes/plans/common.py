"""Inputs shared by the jobs: the listed training files and their digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from samebytes.config import DEFAULT_ROOT, DEFAULT_SUFFIXES
from samebytes.operators.groups import fingerprint
from samebytes.operators.listing import listed_files
from samebytes.session import materialize
from samebytes.sources.tables import read_store


def listed(spark: SparkSession, data_dir: str, root: str = DEFAULT_ROOT,
           suffixes: Sequence[str] = DEFAULT_SUFFIXES) -> DataFrame:
    """Listed training files with store columns plus label and size."""
    return listed_files(read_store(spark, data_dir), root, suffixes)


def hashed(spark: SparkSession, data_dir: str, root: str = DEFAULT_ROOT,
           suffixes: Sequence[str] = DEFAULT_SUFFIXES, keep: bool = True) -> DataFrame:
    """Listed files reduced to (path, label, size, readable, content_hash).

    This is the only stage that reads file bytes. With ``keep`` the result is
    checkpointed to the shared folder, so jobs that use it several times scan
    and hash the store once.
    """
    df = fingerprint(listed(spark, data_dir, root, suffixes))
    return materialize(df) if keep else df
