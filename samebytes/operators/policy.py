"""The removal policy.

A group whose members share one folder label keeps its smallest path (UTF-8
byte order) and marks the others ``remove``; a group spanning several labels
marks every copy -- there is no majority vote. Labels come from the path,
never from a declared class. No file is ever deleted: the plan is a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from samebytes.functions.codecs import content_digest
from samebytes.functions.paths import folder_label
from samebytes.operators.groups import GROUP_KEY, fingerprint, group_stats, verification_candidates
from samebytes.operators.skew import join_group_stats
from samebytes.session import materialize

SAME = "same_class"
CROSS = "cross_class"
EMPTY = "empty"
KEEP = "keep"
REMOVE = "remove"


def verdict_of(n_labels: Column) -> Column:
    return (F.when(n_labels == 1, F.lit(SAME)).when(n_labels > 1, F.lit(CROSS))
            .otherwise(F.lit(EMPTY)))


def marked_count(n_files: Column, n_labels: Column) -> Column:
    """Files a group marks: n - 1 for one label, n for several, 0 for none."""
    return (F.when(n_labels == 1, n_files - 1).when(n_labels > 1, n_files)
            .otherwise(F.lit(0))).cast("bigint")


def path_labels(paths: Column) -> Column:
    """Distinct folder labels of an array of paths (a null label counts once)."""
    return F.array_distinct(F.transform(paths, folder_label))


def classify_groups(groups: DataFrame) -> DataFrame:
    """Add n_labels and verdict to groups that carry a ``paths`` array."""
    n_labels = F.size(path_labels(F.col("paths"))).cast("bigint")
    return (groups.withColumn("n_labels", n_labels)
            .withColumn("verdict", verdict_of(F.col("n_labels"))))


def removal_counts(groups: DataFrame) -> DataFrame:
    """Add n_remove to groups with ``paths``."""
    classified = classify_groups(groups)
    return classified.withColumn("n_remove", marked_count(F.size("paths"), F.col("n_labels")))


def removal_total_from_stats(stats: DataFrame) -> DataFrame:
    """One row: the number of files all groups mark (0 with no groups)."""
    return stats.agg(F.coalesce(F.sum(marked_count(F.col("n_files"), F.col("n_labels"))),
                                F.lit(0)).cast("bigint").alias("n_remove"))


def removal_plan(hashed: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """One row per group member: size, path, label, verdict, action, content_hash.

    Built without member arrays: per-group counts and the keeper path are
    joined back to the member rows (hot groups by broadcast, see
    ``operators.skew``). ``hashed`` should be materialized by the caller,
    since the hot-group check runs a job on ``stats``.
    """
    if stats is None:
        stats = group_stats(hashed)
    members = hashed.where(F.col("readable")).select("path", "label", *GROUP_KEY)
    joined = join_group_stats(members, stats, GROUP_KEY)
    action = F.when((F.col("n_labels") == 1) & (F.col("path") == F.col("keeper")),
                    F.lit(KEEP)).otherwise(F.lit(REMOVE))
    return joined.select("size", "path", "label", verdict_of(F.col("n_labels")).alias("verdict"),
                         action.alias("action"), "content_hash")


def observe_progress(plan: DataFrame, name: str = "removal_progress") -> tuple[DataFrame, Observation]:
    """Attach removal metrics to the plan; rows pass through unchanged.

    The metrics (n_remove, n_same_class, n_cross_class) are computed by the
    job that consumes the returned DataFrame and are read from the
    Observation afterwards, so no second pass over the plan is needed.
    """
    obs = Observation(name)
    removed = F.col("action") == F.lit(REMOVE)
    observed = plan.observe(
        obs,
        F.count_if(removed).alias("n_remove"),
        F.count_if(removed & (F.col("verdict") == F.lit(SAME))).alias("n_same_class"),
        F.count_if(removed & (F.col("verdict") == F.lit(CROSS))).alias("n_cross_class"))
    return observed, obs


def verified_removal_plan(files: DataFrame, digest=None) -> DataFrame:
    """The removal plan with group membership confirmed on the full bytes.

    The plan is built from digests as usual. Separately, the candidate files
    are grouped on their bytes to count the distinct contents behind each
    digest key; a key holding more than one (a digest collision) is planned
    again with the bytes themselves as the group key. No member arrays are
    formed, and only candidate bytes reach a shuffle.
    """
    digest = digest or content_digest
    hashed = materialize(fingerprint(files, digest=digest))
    candidates = verification_candidates(files, digest=digest)
    per_key = (candidates.groupBy(*GROUP_KEY, "content").agg(F.count(F.lit(1)).alias("n"))
               .groupBy(*GROUP_KEY).agg(F.count(F.lit(1)).alias("n_contents")))
    collided = materialize(per_key.where(F.col("n_contents") > 1).select(*GROUP_KEY))
    clean = removal_plan(hashed.join(collided, GROUP_KEY, "left_anti"))
    exact_key = F.concat_ws(":", F.col("content_hash"), F.hex("content"))
    split = (candidates.join(collided, GROUP_KEY, "left_semi")
             .select("path", "label", "size", F.lit(True).alias("readable"),
                     exact_key.alias("content_hash")))
    resolved = (removal_plan(split)
                .withColumn("content_hash", F.substring_index("content_hash", ":", 1)))
    return clean.unionByName(resolved)
