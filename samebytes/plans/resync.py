"""The stored catalog and removal plan of a dataset whose files change.

``StoredDataset`` keeps both as tables in one folder. ``sync`` compares the stored
files with a new listing, brings both tables in line, and reports each decision that
is no longer the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samebytes.operators.catalog import ContentCatalog
from samebytes.operators.policy import removal_plan
from samebytes.operators.tables import KeyedTable, replace_by_key
from samebytes.session import materialize

PLAN_COLUMNS = ["size", "label", "verdict", "action"]


class StoredDataset:
    """Catalog and removal plan of one dataset, from hashed files with their modification_time."""

    def __init__(self, folder: str):
        self.catalog = ContentCatalog(folder)
        self.decisions = KeyedTable(f"{folder}/plan", ["path"])

    def create(self, files: DataFrame) -> None:
        self.catalog.create(files)
        self.decisions.create(removal_plan(files).select("path", *PLAN_COLUMNS))

    def plan(self) -> DataFrame:
        """path, size, label, verdict, action of every member of a duplicate group."""
        return self.decisions.read().where(F.col("action").isNotNull())

    def sync(self, files: DataFrame) -> DataFrame:
        """Match both tables to ``files``, the whole dataset as it is now.

        Returns path, change (added, deleted, rewritten or unchanged), old_action and
        new_action where the action differs. Only rows that changed are written, so a
        second sync with the same files writes and returns nothing.
        """
        details = F.struct(*[c for c in ContentCatalog.INDEX_COLUMNS if c != "path"])
        readable = files.where(F.col("readable"))
        both = materialize(self.catalog.files().select("path", details.alias("old"))
                           .join(readable.select("path", details.alias("new")), "path", "full"))
        decision = F.struct(*PLAN_COLUMNS)
        moved = materialize(self.plan().select("path", decision.alias("before"))
                            .join(removal_plan(files).select("path", decision.alias("after")), "path", "full")
                            .where(~F.col("before").eqNullSafe(F.col("after"))))
        same_content = (F.col("old.size") == F.col("new.size")) & (F.col("old.content_hash") == F.col("new.content_hash"))
        change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "deleted")
                  .when(same_content, "unchanged").otherwise("rewritten"))
        report = materialize(
            moved.where(~F.col("before.action").eqNullSafe(F.col("after.action"))).join(both, "path")
            .select("path", change.alias("change"), F.col("before.action").alias("old_action"),
                    F.col("after.action").alias("new_action")))

        changed = both.where(~F.col("old").eqNullSafe(F.col("new")))
        self.catalog.merge(changed.where(F.col("new").isNotNull()).select("path", "new.*"),
                           changed.where(F.col("new").isNull()))
        self.decisions.merge(moved.select("path", "after.*"), replace_by_key(["path"]))
        return report
