"""Keyed Parquet tables that take upserts.

Without a table format that supports MERGE, a keyed table is stored as
Parquet partitioned into hash buckets of its key. A merge reads only the
buckets the incoming rows fall into (partition pruning), combines them with
the incoming rows, checkpoints the result so the write no longer depends on
the files it replaces, and overwrites just those buckets (dynamic partition
overwrite). Untouched buckets are never read or rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samebytes.session import materialize

BUCKET = "key_bucket"


class KeyedTable:
    """A keyed Parquet table in ``folder``, bucketed by ``bucket_keys``.

    The bucket count is fixed when the table is first written -- by default
    the session's shuffle partitions, capped at twice the cluster's cores and
    at least 16 -- and kept in a ``_buckets`` file beside the data, so every
    later merge buckets rows the same way.
    """

    def __init__(self, folder: str, keys: Sequence[str], n_buckets: int | None = None,
                 bucket_keys: Sequence[str] | None = None):
        self.folder = folder
        self.keys = list(keys)
        self.bucket_keys = list(bucket_keys or keys)
        self._requested = n_buckets
        self._n_buckets: int | None = None

    def _fs(self, path: str):
        spark = SparkSession.getActiveSession()
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    @property
    def n_buckets(self) -> int:
        if self._n_buckets is None:
            hpath, fs = self._fs(f"{self.folder}/_buckets")
            if fs.exists(hpath):
                stream = fs.open(hpath)
                try:
                    self._n_buckets = int(stream.readUTF())
                finally:
                    stream.close()
            else:
                spark = SparkSession.getActiveSession()
                shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
                cores = spark.sparkContext.defaultParallelism
                self._n_buckets = int(self._requested or max(16, min(shuffle, 2 * cores)))
        return self._n_buckets

    def _record_buckets(self) -> None:
        hpath, fs = self._fs(f"{self.folder}/_buckets")
        stream = fs.create(hpath, True)
        try:
            stream.writeUTF(str(self.n_buckets))
        finally:
            stream.close()

    def bucketed(self, df: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64(*self.bucket_keys), F.lit(self.n_buckets)).cast("int")
        return df.withColumn(BUCKET, bucket)

    def _write(self, df: DataFrame, mode: str) -> None:
        (df.repartition(BUCKET).write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(self.folder))

    def create(self, df: DataFrame) -> None:
        """Write the initial content, replacing any earlier table in the folder."""
        n = self.n_buckets
        out = self.bucketed(df).repartition(BUCKET)
        (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(BUCKET).parquet(self.folder))
        self._n_buckets = n
        self._record_buckets()

    def exists(self) -> bool:
        """True once the table holds at least one bucket of rows."""
        hpath, fs = self._fs(self.folder)
        if not fs.exists(hpath):
            return False
        return any(st.getPath().getName().startswith(BUCKET + "=") for st in fs.listStatus(hpath))

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        spark = SparkSession.getActiveSession()
        df = spark.read.parquet(self.folder)
        if buckets is not None:
            df = df.where(F.col(BUCKET).isin(list(buckets)))
        return df.drop(BUCKET)

    def merge(self, incoming: DataFrame,
              combine: Callable[[DataFrame, DataFrame], DataFrame],
              cut_incoming: bool = True) -> None:
        """Upsert ``incoming``: ``combine(current, incoming)`` gives the new rows
        of the touched buckets. ``combine`` must be idempotent for a repeated
        merge of the same rows to change nothing. ``cut_incoming=False`` skips
        checkpointing the incoming rows when they are already cheap to
        recompute (a persisted micro-batch)."""
        if not self.exists():
            self.create(combine(incoming.limit(0), incoming))
            return
        incoming = self.bucketed(incoming)
        if cut_incoming:
            incoming = materialize(incoming)
        touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
        if not touched:
            return
        current = self.read(touched)
        merged = materialize(self.bucketed(combine(current, incoming.drop(BUCKET))))
        self._write(merged, "overwrite")


def replace_by_key(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge rule: incoming rows replace stored rows with the same key."""
    keys = list(keys)

    def combine(current: DataFrame, incoming: DataFrame) -> DataFrame:
        incoming = incoming.dropDuplicates(keys)
        return current.join(incoming.select(*keys), keys, "left_anti").unionByName(incoming)
    return combine
