"""The duplicate-group channel and the summary channel.

A group record carries its byte size as an 8-byte big-endian key and its
members as '|'-joined paths. The channel is a changelog: a group is re-sent
every time it grows, so earlier records are subsets of later ones, members
may repeat or come in another order, and redeliveries repeat verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samebytes.functions.codecs import decode_int32_be, decode_int64_be, split_members
from samebytes.functions.paths import folder_label
from samebytes.operators.policy import KEEP, REMOVE, path_labels
from samebytes.config import HOT_GROUP_ROWS
from samebytes.operators.skew import hot_keys, lookup_with_hot_keys
from samebytes.session import materialize
from samebytes.sources.tables import MESSAGE_ID, distinct_messages

GROUP_KINDS = ["redelivered", "bad_key", "null_value", "no_members", "single_member",
               "repeated_member", "empty_member", "ok"]


def accepted_groups(records: DataFrame) -> DataFrame:
    """partition_id, record_offset, size, paths, n_files, publish_time per accepted record."""
    return decoded_groups(distinct_messages(records)).drop("topic")


def decoded_groups(records: DataFrame) -> DataFrame:
    """Every delivery of an accepted record, with its topic."""
    ok = records.where((F.octet_length("record_key") == 8) & F.col("record_value").isNotNull())
    return ok.select(
        *MESSAGE_ID,
        decode_int64_be("record_key").alias("size"),
        split_members("record_value").alias("paths"),
        "publish_time").withColumn("n_files", F.size("paths").cast("bigint"))


def feed_quality(records: DataFrame) -> DataFrame:
    """Messages per defect kind, all kinds present, in one pass over the channel."""
    parts = F.split(F.col("record_value").cast("string"), r"\|")
    members = F.array_remove(parts, "")
    kind = (F.when(F.col("record_key").isNull() | (F.octet_length("record_key") != 8), "bad_key")
            .when(F.col("record_value").isNull(), "null_value")
            .when(F.size(members) == 0, "no_members")
            .when(F.size(F.array_distinct(members)) == 1, "single_member")
            .when(F.size(members) > F.size(F.array_distinct(members)), "repeated_member")
            .when(F.array_contains(parts, ""), "empty_member")
            .otherwise("ok"))
    # Redeliveries repeat verbatim, so the kind is computed per row before the
    # shuffle and only (message id, kind) is moved, never the value bytes.
    per_message = (records.select("topic", "partition_id", "record_offset", kind.alias("kind"))
                   .groupBy("topic", "partition_id", "record_offset")
                   .agg(F.count(F.lit(1)).alias("copies"), F.first("kind").alias("kind")))
    totals = per_message.agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("redelivered"),
        *[F.count_if(F.col("kind") == k).alias(k) for k in GROUP_KINDS[1:]])
    stack = ", ".join(f"'{k}', `{k}`" for k in GROUP_KINDS)
    return totals.selectExpr(f"stack({len(GROUP_KINDS)}, {stack}) AS (kind, n_records)")


def member_sets(groups: DataFrame) -> DataFrame:
    """Distinct non-empty member sets per size with their record counts."""
    return (groups.where(F.col("n_files") > 0)
            .groupBy("size", "paths")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.max("publish_time").alias("last_publish_time")))


def with_set_id(sets: DataFrame) -> DataFrame:
    set_id = F.sha2(F.concat_ws("\u0000", F.col("size").cast("string"), F.array_join("paths", "\u0000")), 256)
    return sets.withColumn("set_id", set_id).withColumn("n_files", F.size("paths").cast("bigint"))


def final_groups(groups: DataFrame) -> DataFrame:
    """Final groups of a set of accepted group records (see ``final_sets``)."""
    return final_sets(member_sets(groups))


def final_sets(sets: DataFrame) -> DataFrame:
    """Member sets that no record of the same size strictly contains.

    Exact, without comparing every pair of records of a size:

    1. For each member path, the largest set holding it (``top``) and its size.
    2. A set is final if some member is in no larger set.
    3. Otherwise it is tested against the ``top`` sets of its members; one
       that contains it proves it is not final. For a growing group re-sent
       as a chain of revisions, this decides every revision in linear work.
    4. Only sets still undecided (possible when groups overlap) are tested
       against all larger sets sharing a member.

    Members are many more rows than sets, which Spark's size estimates miss. So the
    joins ask for a shuffle; else they would be collected on the driver for a broadcast.
    """
    sets = materialize(with_set_id(sets))
    members = sets.select("size", "set_id", "n_files", F.explode("paths").alias("path"))
    top = (members.groupBy("size", "path")
           .agg(F.max_by(F.struct("n_files", "set_id"), F.struct("n_files", "set_id")).alias("t"))
           .select("size", "path", F.col("t.n_files").alias("top_n"), F.col("t.set_id").alias("top_id")))
    busy, n_busy = hot_keys(members, ["size", "path"])
    per_set = (lookup_with_hot_keys(members, ["size", "path"], top.hint("merge"), busy, n_busy)
               .groupBy("set_id", "n_files")
               .agg(F.min("top_n").alias("min_top"),
                    F.collect_set(F.when(F.col("top_n") > F.col("n_files"), F.col("top_id"))).alias("cands")))
    decided_final = per_set.where(F.col("min_top") == F.col("n_files")).select("set_id")
    rest = per_set.where(F.col("min_top") > F.col("n_files"))
    cand = rest.select("set_id", "n_files", F.explode("cands").alias("other_id"))
    inside = _contained(cand, members)
    undecided = rest.select("set_id", "n_files").join(inside.hint("merge"), "set_id", "left_anti")
    pairs = (members.join(undecided.hint("merge"), ["set_id", "n_files"], "left_semi").alias("s")
             .join(members.alias("t").hint("merge"), (F.col("s.size") == F.col("t.size"))
                   & (F.col("s.path") == F.col("t.path")) & (F.col("t.n_files") > F.col("s.n_files")))
             .select(F.col("s.set_id").alias("set_id"), F.col("s.n_files").alias("n_files"),
                     F.col("t.set_id").alias("other_id"))
             .distinct())
    inside_late = _contained(pairs, members)
    final_ids = (decided_final
                 .unionByName(undecided.select("set_id").join(inside_late.hint("merge"), "set_id", "left_anti")))
    return (sets.join(final_ids.hint("merge"), "set_id", "left_semi")
            .select("size", "paths", "n_files", "n_records", "last_publish_time"))


def _contained(cand: DataFrame, members: DataFrame) -> DataFrame:
    """set_id of candidate pairs (set_id, n_files, other_id) where the set lies inside other."""
    s_members = members.select("set_id", "path")
    t_members = members.select(F.col("set_id").alias("other_id"), "path")
    hits = (cand.join(s_members.hint("merge"), "set_id").join(t_members.hint("merge"), ["other_id", "path"])
            .groupBy("set_id", "n_files", "other_id").agg(F.count(F.lit(1)).alias("hits")))
    return hits.where(F.col("hits") == F.col("n_files")).select("set_id").distinct()


def connected_groups(groups: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Clusters of paths linked by sharing a record, by iterative label propagation.

    Each record links its members to its smallest member (a star, not all
    pairs). Every round gives each path the smallest label among itself and
    its neighbours, then jumps each label to its own label; the label table
    is checkpointed every round. Stops when no label changes.

    Two joins meet hot keys: the hub of a large record has one edge per
    member, and a large cluster ends up sharing one label. Both go through
    ``lookup_with_hot_keys``, so no task receives a whole hub or cluster.
    """
    recs = groups.where(F.col("n_files") >= 2).select("size", "paths")
    hub = F.array_min("paths")
    star = recs.select(hub.alias("a"), F.explode("paths").alias("b")).where(F.col("a") != F.col("b"))
    edges = materialize(star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
                        .distinct())
    hubs, n_hubs = hot_keys(edges, "b", hot_rows)
    labels = materialize(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label"))
                         .withColumnRenamed("a", "node"))
    changed = 1
    while changed:
        spread = (lookup_with_hot_keys(edges, "b", labels.withColumnRenamed("node", "b"), hubs, n_hubs)
                  .groupBy("a").agg(F.min("label").alias("nbr")).withColumnRenamed("a", "node"))
        step = materialize(labels.join(spread, "node", "left")
                           .select("node", F.least("label", F.coalesce("nbr", "label")).alias("label")))
        big, n_big = hot_keys(step, "label", hot_rows)
        targets = step.select(F.col("node").alias("label"), F.col("label").alias("label2"))
        jump = materialize(lookup_with_hot_keys(step, "label", targets, big, n_big)
                           .select("node", F.least("label", "label2").alias("label")))
        changed = (jump.join(labels.withColumnRenamed("label", "previous"), "node")
                   .where(F.col("label") != F.col("previous")).limit(1).count())
        labels = jump
    touching = groups.where(F.col("n_files") >= 1)
    sizes = (touching.select("size", F.array_min("paths").alias("node")).distinct()
             .join(labels, "node").groupBy("label").agg(F.countDistinct("size").alias("n_sizes")))
    clusters = (labels.groupBy("label")
                .agg(F.count(F.lit(1)).alias("n_files"), F.array_sort(F.collect_list("node")).alias("paths")))
    return (clusters.join(sizes, "label")
            .select(F.col("label").alias("cluster_id"), "n_files", "n_sizes", "paths"))


def marked_members(paths: Column, n_labels: Column) -> Column:
    """The members that the removal policy marks: all but the smallest where there is one label, else all."""
    return F.when(n_labels == 1, F.array_remove(paths, F.array_min(paths))).otherwise(paths)


def marked_paths(groups: DataFrame) -> DataFrame:
    """Distinct paths some record marks: all but the smallest member of a
    one-label record, every member of a multi-label record."""
    marked = marked_members(F.col("paths"), F.size(path_labels(F.col("paths"))))
    return (groups.where(F.col("n_files") > 0)
            .select(F.explode(marked).alias("path")).distinct())


def feed_removal_plan(groups: DataFrame) -> DataFrame:
    """path, label, action for every distinct member path on the channel."""
    every = groups.select(F.explode("paths").alias("path")).distinct()
    marked = marked_paths(groups).withColumn("m", F.lit(True))
    return (every.join(marked, "path", "left")
            .select("path", folder_label("path").alias("label"),
                    F.when(F.col("m"), F.lit(REMOVE)).otherwise(F.lit(KEEP)).alias("action")))


def feed_removal_by_class(plan: DataFrame) -> DataFrame:
    """Per label: distinct member paths, how many are marked, how many kept."""
    return (plan.groupBy("label")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.count_if(F.col("action") == REMOVE).alias("n_remove"))
            .withColumn("n_keep", F.col("n_files") - F.col("n_remove")))


def removal_summaries(records: DataFrame) -> DataFrame:
    """Decoded summary messages with 4-byte key and value."""
    ok = distinct_messages(records).where(
        (F.octet_length("record_key") == 4) & (F.octet_length("record_value") == 4))
    return ok.select("partition_id", "record_offset",
                     decode_int32_be("record_key").cast("int").alias("summary_key"),
                     decode_int32_be("record_value").alias("n_remove"), "publish_time")


def latest_summary(summaries: DataFrame, run_gap: str = "10 seconds") -> DataFrame:
    """The most recent run's total: messages of one run (published within the
    gap of each other) are combined, and the run's total is its largest value,
    since tasks that do not hold the total publish 0."""
    runs = (summaries.where(F.col("summary_key") == 0)
            .groupBy(F.session_window("publish_time", run_gap).alias("run"))
            .agg(F.max("n_remove").alias("n_remove"), F.count(F.lit(1)).alias("n_messages"),
                 F.min("publish_time").alias("run_start"), F.max("publish_time").alias("published_at")))
    return (runs.orderBy(F.col("published_at").desc()).limit(1)
            .select("published_at", "run_start", "n_messages", "n_remove"))
