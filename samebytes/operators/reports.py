"""Reports over the listed files, their groups and the removal plan.

All reports aggregate the array-free group statistics or the plan rows; none
gathers the members of a group into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samebytes.operators.groups import GROUP_KEY
from samebytes.operators.policy import CROSS, KEEP, REMOVE, SAME
from samebytes.operators.skew import join_group_stats
from samebytes.session import materialize


def class_removal_report(files: DataFrame, plan: DataFrame) -> DataFrame:
    """Per label: listed files, files in groups, removed, kept, survivors."""
    per_label = files.groupBy("label").agg(F.count(F.lit(1)).alias("n_files"))
    in_plan = (plan.groupBy("label")
               .agg(F.count(F.lit(1)).alias("n_in_groups"),
                    F.count_if(F.col("action") == REMOVE).alias("n_remove"),
                    F.count_if(F.col("action") == KEEP).alias("n_keep")))
    out = per_label.join(in_plan, "label", "left").na.fill(0, ["n_in_groups", "n_remove", "n_keep"])
    return out.withColumn("n_survivors", F.col("n_files") - F.col("n_remove")).select(
        "label", "n_files", "n_in_groups", "n_remove", "n_keep", "n_survivors")


def label_conflict_pairs(hashed: DataFrame, stats: DataFrame) -> DataFrame:
    """Pairs of labels sharing a duplicate group, with group and file counts.

    Groups are first reduced to their label sets, and pairs are formed once
    per distinct label set, never per pair of member files: the expansion is
    bounded by the number of classes, whatever the size of a group.
    """
    multi = stats.where(F.col("n_labels") >= 2).select(*GROUP_KEY)
    per_label = (hashed.where(F.col("readable")).join(multi, GROUP_KEY, "left_semi")
                 .groupBy(*GROUP_KEY, "label").agg(F.count(F.lit(1)).alias("n")))
    with_set = (per_label.groupBy(*GROUP_KEY)
                .agg(F.array_sort(F.collect_list(F.struct("label", "n"))).alias("members"))
                .select(F.transform("members", lambda m: m["label"]).alias("label_set"),
                        F.explode("members").alias("m")))
    per_set = (with_set.groupBy("label_set", F.col("m.label").alias("label"))
               .agg(F.count(F.lit(1)).alias("n_groups"), F.sum(F.col("m.n")).alias("n")))
    a, b = per_set.alias("a"), per_set.alias("b")
    pairs = a.join(b, (F.col("a.label_set") == F.col("b.label_set")) & (F.col("a.label") < F.col("b.label")))
    return (pairs.groupBy(F.col("a.label").alias("label_a"), F.col("b.label").alias("label_b"))
            .agg(F.sum(F.col("a.n_groups")).cast("bigint").alias("n_groups"),
                 F.sum(F.col("a.n") + F.col("b.n")).cast("bigint").alias("n_files")))


def class_balance(files: DataFrame, plan: DataFrame) -> DataFrame:
    """Per label: files and shares before and after the plan is applied."""
    removed = plan.where(F.col("action") == REMOVE).groupBy("label").agg(F.count(F.lit(1)).alias("n_rm"))
    per_label = (files.groupBy("label").agg(F.count(F.lit(1)).alias("n_before"))
                 .join(removed, "label", "left")
                 .select("label", "n_before", (F.col("n_before") - F.coalesce("n_rm", F.lit(0))).alias("n_after")))
    everything = Window.partitionBy()
    total_before = F.sum("n_before").over(everything)
    total_after = F.sum("n_after").over(everything)
    return per_label.select(
        "label", "n_before", "n_after",
        (F.col("n_before") / total_before).alias("share_before"),
        F.when(total_after > 0, F.col("n_after") / total_after).otherwise(F.lit(0.0)).alias("share_after"))


def group_size_distribution(stats: DataFrame) -> DataFrame:
    """Groups per member count, split by verdict."""
    return (stats.groupBy("n_files")
            .agg(F.count(F.lit(1)).alias("n_groups"),
                 F.count_if(F.col("n_labels") == 1).alias("n_same_class"),
                 F.count_if(F.col("n_labels") > 1).alias("n_cross_class")))


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with a gap-free 1-based rank.

    The limit is a top-k (each task keeps its best ``n``), so only ``n`` rows
    per task reach the final ranking.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def largest_groups(stats: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` groups with the most copies, ties by content hash."""
    order = [F.col("n_files").desc(), F.col("content_hash").asc()]
    return _ranked(stats, order, n).select("rank", "size", "content_hash", "n_files", "n_labels")


def size_content_counts(hashed: DataFrame) -> DataFrame:
    """Per size: files, readable files, distinct contents, contents held twice
    or more, and readable files in such contents (a two-level aggregate)."""
    per_content = (hashed.groupBy("size", "content_hash")
                   .agg(F.count(F.lit(1)).alias("n"), F.count_if("readable").alias("n_read")))
    is_content = F.col("content_hash").isNotNull()
    return (per_content.groupBy("size")
            .agg(F.sum("n").cast("bigint").alias("n_files"),
                 F.sum("n_read").cast("bigint").alias("n_readable"),
                 F.count_if(is_content).alias("n_contents"),
                 F.count_if(is_content & (F.col("n") > 1)).alias("n_groups"),
                 F.coalesce(F.sum(F.when(is_content & (F.col("n") > 1), F.col("n"))), F.lit(0))
                 .cast("bigint").alias("n_in_groups")))


def top_shared_sizes(hashed: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` sizes with the most listed files, ties by size."""
    order = [F.col("n_files").desc(), F.col("size").asc()]
    return _ranked(size_content_counts(hashed), order, n).select(
        "rank", "size", "n_files", "n_contents", "n_groups")


def bucket_selectivity(hashed: DataFrame) -> DataFrame:
    """Per shared size: how many of its files are true duplicates."""
    return (size_content_counts(hashed).where(F.col("n_files") > 1)
            .select("size", "n_files", "n_readable", "n_contents", "n_in_groups"))


def reclaimable_bytes(files: DataFrame, plan: DataFrame) -> DataFrame:
    """Bytes of all listed files and of removed files, overall and by verdict.

    One aggregate over the listed files left-joined to the plan by path.
    """
    marks = plan.where(F.col("action") == REMOVE).select("path", "verdict", F.lit(True).alias("rm"))
    rows = files.select("path", "size").join(marks, "path", "left")
    removed = F.coalesce(F.col("rm"), F.lit(False))

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("size"))), F.lit(0)).cast("bigint")

    return rows.agg(total(F.lit(True)).alias("bytes_total"),
                    total(removed).alias("bytes_remove"),
                    total(removed & (F.col("verdict") == SAME)).alias("bytes_remove_same_class"),
                    total(removed & (F.col("verdict") == CROSS)).alias("bytes_remove_cross_class"),
                    F.count_if(removed).alias("n_remove"))


def reclaimable_bytes_by_class(plan: DataFrame) -> DataFrame:
    """Per label with a removed file: removed files and bytes."""
    return (plan.where(F.col("action") == REMOVE).groupBy("label")
            .agg(F.count(F.lit(1)).alias("n_remove"),
                 F.sum("size").cast("bigint").alias("bytes_remove")))


def files_in_holdout(training: DataFrame, holdout: DataFrame) -> DataFrame:
    """path, label, size of each training file with the bytes of a holdout file, the number of
    those (n_holdout), their labels, and whether the file's own label is one of them.

    Both sides are hashed files. They are counted together per content, so no content's
    training files meet its holdout files one by one.
    """
    both = (training.withColumn("held_out", F.lit(False)).unionByName(holdout.withColumn("held_out", F.lit(True)))
            .where(F.col("readable")))
    shared = (both.groupBy(*GROUP_KEY)
              .agg(F.count(F.lit(1)).alias("n_files"), F.count_if("held_out").alias("n_holdout"),
                   F.array_sort(F.collect_set(F.when(F.col("held_out"), F.col("label")))).alias("holdout_labels"))
              .where((F.col("n_holdout") > 0) & (F.col("n_holdout") < F.col("n_files"))))
    return join_group_stats(training.where(F.col("readable")), materialize(shared), GROUP_KEY).select(
        "path", "label", "size", "n_holdout", "holdout_labels", F.array_contains("holdout_labels", F.col("label")).alias("same_label"))
