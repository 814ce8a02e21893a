"""The content catalog and incremental maintenance of catalog and plan.

The catalog has one row per distinct readable content. It is kept current
from a *file index* (one row per file: path, label, size, content_hash,
modification_time), a keyed table bucketed by path. Merging files recomputes the
catalog rows of the contents that they have now and of those that they had
before, so a rewritten file counts under its new content only, and merging the
same files twice changes nothing. Rows that no longer hold stay in the stored
tables as markers without a content or without files; readers leave them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samebytes.operators.groups import GROUP_KEY, group_stats
from samebytes.operators.policy import removal_plan
from samebytes.operators.tables import KeyedTable, replace_by_key
from samebytes.session import materialize


def content_catalog(files: DataFrame) -> DataFrame:
    """One row per distinct readable content among hashed files."""
    return (files.where(F.col("content_hash").isNotNull())
            .groupBy(*GROUP_KEY)
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.min("path").alias("first_path"),
                 F.array_sort(F.collect_set("label")).alias("labels"),
                 F.min("modification_time").alias("first_modified")))


class ContentCatalog:
    """A file index and the content catalog derived from it, in one folder."""

    INDEX_COLUMNS = ["path", "label", "size", "content_hash", "modification_time"]

    def __init__(self, folder: str, n_buckets: int | None = None):
        self.index = KeyedTable(f"{folder}/file_index", ["path"], n_buckets)
        self.catalog = KeyedTable(f"{folder}/catalog", GROUP_KEY, n_buckets, ["content_hash"])

    def create(self, files: DataFrame) -> None:
        self.index.create(files.select(*self.INDEX_COLUMNS))
        self.catalog.create(content_catalog(self.index.read()))

    def merge(self, files: DataFrame, deleted: DataFrame | None = None) -> None:
        """Take in new and rewritten ``files``, and drop the ``deleted`` ones (path).

        The index is written last: a merge that stops halfway finds the former contents
        there again when it is repeated.
        """
        incoming = files.select(*self.INDEX_COLUMNS).dropDuplicates(["path"])
        if deleted is not None:
            gone = deleted.select("path").distinct().join(incoming.select("path"), "path", "left_anti")
            incoming = incoming.unionByName(gone, allowMissingColumns=True)
        incoming = materialize(incoming)
        stored = self.index.read() if self.index.exists() else incoming.limit(0)
        before = stored.join(incoming.select("path"), "path", "left_semi")
        touched = before.unionByName(incoming).where(F.col("content_hash").isNotNull()).select(*GROUP_KEY).distinct()
        # Contents are counted before they meet the touched ones, so a common one is a single row there.
        counted = content_catalog(replace_by_key(["path"])(stored, incoming))
        fresh = touched.join(counted, GROUP_KEY, "left").withColumn("n_files", F.coalesce("n_files", F.lit(0)))
        self.catalog.merge(fresh, replace_by_key(GROUP_KEY))
        self.index.merge(incoming, replace_by_key(["path"]), cut_incoming=False)

    def files(self) -> DataFrame:
        """The readable files that the catalog counts."""
        return self.index.read().where(F.col("content_hash").isNotNull())

    def read(self) -> DataFrame:
        return self.catalog.read().where(F.col("n_files") > 0)


def touched_groups(hashed: DataFrame, new_files: DataFrame) -> DataFrame:
    """Rows of ``hashed`` whose content some new file also has: the only groups
    whose plan can change when the new files join."""
    from samebytes.operators.skew import join_group_stats
    sizes = hashed.where(F.col("readable")).groupBy(*GROUP_KEY).agg(F.count(F.lit(1)).alias("n_files"))
    keys = new_files.where(F.col("readable")).select(*GROUP_KEY).distinct()
    counted = sizes.join(keys, GROUP_KEY, "left_semi")
    return join_group_stats(hashed, counted, GROUP_KEY, how="left_semi")


def plan_changes(hashed: DataFrame, is_new) -> DataFrame:
    """path, label, old_action, new_action where adding the new files changes a decision.

    Only groups that gain a new file are planned twice (old files alone,
    then all files); every other group keeps its decisions.
    """
    hashed = hashed.withColumn("_new", is_new)
    scope = touched_groups(hashed, hashed.where(F.col("_new")))
    old_files = scope.where(~F.col("_new"))
    old = removal_plan(old_files, group_stats(old_files)).select("path", F.col("action").alias("old_action"))
    new = removal_plan(scope, group_stats(scope)).select("path", "label", F.col("action").alias("new_action"))
    return (new.join(old, "path", "left")
            .where(~F.col("old_action").eqNullSafe(F.col("new_action")))
            .select("path", "label", "old_action", "new_action"))
