"""Streaming jobs: duplicate groups, removal plan and totals, manifest ingest.

Every job is a set of *stages*; each stage is one streaming query. A stage
that feeds another writes its output to a folder the next stage reads as a
file stream, the way the channels connect the detection and removal steps:

* detection: listed files -> counts per (size, digest) in stream state -> a log
  of changes, one row for each group that a micro-batch changes
  (``streaming.state``). Groups, the removal plan and totals are read from the log;
* removal: new marks of each change -> running count. A group only grows and keeps
  its smallest path, so a path once marked stays marked and the count never
  decreases. Groups of the group channel can overlap; there marked paths
  are told apart by ``dropDuplicates(path)``.

Sinks are ``foreachBatch`` functions that overwrite a ``batch=<id>`` folder or
replace rows by key, so re-running a micro-batch after a failure gives the
same tables.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from samebytes.config import DEFAULT_ROOT, DEFAULT_SUFFIXES, SUMMARY_TOPIC
from samebytes.functions.announcements import parse_announcements
from samebytes.functions.codecs import content_digest, utf8_text
from samebytes.functions.paths import folder_label
from samebytes.operators import feeds as FD
from samebytes.operators.listing import listed_files
from samebytes.operators.manifest import store_index
from samebytes.operators.policy import KEEP, REMOVE, verdict_of
from samebytes.operators.skew import join_group_stats
from samebytes.operators.tables import BUCKET, KeyedTable, replace_by_key
from samebytes.plans.publishing import publish_summary
from samebytes.session import materialize, rocksdb_state
from samebytes.sources.tables import MESSAGE_ID
from samebytes.streaming.sources import announced_stream, changes_stream, records_stream, revisions_stream
from samebytes.streaming.state import CHANGE, group_changes

Stage = Callable[[], StreamingQuery]
AVAILABLE_NOW = {"availableNow": True}


def ensure_folder(spark: SparkSession, folder: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def start_query(df: DataFrame, checkpoint: str, sink, mode: str = "update",
           trigger: dict | None = None) -> StreamingQuery:
    with rocksdb_state(df.sparkSession):
        return (df.writeStream.outputMode(mode).foreachBatch(sink)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or AVAILABLE_NOW)).start())


def run_stages(stages: Sequence[Stage], trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the stages in order. With an available-now trigger each stage
    drains its input before the next starts; otherwise all keep running."""
    queries = []
    drain = (trigger or AVAILABLE_NOW).get("availableNow", False)
    for stage in stages:
        q = stage()
        queries.append(q)
        if drain:
            q.awaitTermination()
            if q.exception():
                raise q.exception()
    return queries


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def _with_persisted(fn):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()
    return sink


# ---------------------------------------------------------------- detection

GROUP = ["size", "content_hash"]


def change_sink(folder: str, also: Callable[[DataFrame, int], None] | None = None):
    """Append the changes of a micro-batch; a micro-batch that is run again replaces its own."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():  # a watched folder without new files
            return
        _write_batch(batch, folder, batch_id)
        if also is not None:
            also(batch, batch_id)
    return _with_persisted(sink)


def _hashed_files(files: DataFrame, root: str, suffixes: Sequence[str]) -> DataFrame:
    digest = F.col("content_hash") if "content_hash" in files.columns else content_digest("content")
    hashed = listed_files(files, root, suffixes).select("path", "label", "size", digest.alias("content_hash"))
    return hashed.where(F.col("content_hash").isNotNull())


def stream_duplicate_groups(files: DataFrame, out_dir: str, trigger: dict | None = None,
                            root: str = DEFAULT_ROOT,
                            suffixes: Sequence[str] = DEFAULT_SUFFIXES) -> list[Stage]:
    """Duplicate groups over all history, as a log of changes: a micro-batch writes a row for
    each group that it changes and touches nothing that was written before.

    ``files`` may be store rows arriving as Parquet or files landing in a
    watched dataset folder (``sources.directory.watch_directory``)."""
    ensure_folder(files.sparkSession, f"{out_dir}/changes")
    return [lambda: start_query(group_changes(_hashed_files(files, root, suffixes), GROUP), f"{out_dir}/checkpoints/detect",
                           change_sink(f"{out_dir}/changes"), mode="append", trigger=trigger)]


def _changes(spark: SparkSession, folder: str, keys: str) -> DataFrame:
    return spark.read.schema(f"{keys}, {CHANGE}").option("recursiveFileLookup", "true").parquet(folder)


def _collected(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each group with all files that ever joined it."""
    return (changes.select(*keys, F.explode("added").alias("path")).groupBy(*keys)
            .agg(F.array_sort(F.collect_list("path")).alias("paths"), F.count(F.lit(1)).alias("n_files")))


def read_groups(spark: SparkSession, out_dir: str) -> DataFrame:
    return _collected(_changes(spark, f"{out_dir}/changes", "size bigint, content_hash string"), GROUP)


# ------------------------------------------------------------- size buckets

def stream_size_buckets(files: DataFrame, out_dir: str, trigger: dict | None = None) -> list[Stage]:
    """Shared-size buckets, each reported in every micro-batch that changes it."""
    ensure_folder(files.sparkSession, f"{out_dir}/buckets")
    return [lambda: start_query(group_changes(listed_files(files), ["size"]), f"{out_dir}/checkpoints/buckets",
                           change_sink(f"{out_dir}/buckets"), mode="append", trigger=trigger)]


def read_size_buckets(spark: SparkSession, out_dir: str) -> DataFrame:
    return _collected(_changes(spark, f"{out_dir}/buckets", "size bigint"), ["size"])


# ------------------------------------------------------------ removal plan

stream_removal_plan = stream_duplicate_groups


def read_plan(spark: SparkSession, out_dir: str) -> DataFrame:
    """The plan as of the last micro-batch: every member of a group with its group's last status.
    A group only grows, so that is the one with most files."""
    changes = _changes(spark, f"{out_dir}/changes", "size bigint, content_hash string")
    last = materialize(changes.groupBy(*GROUP).agg(F.max(F.struct("n_files", "n_labels", "keeper")).alias("last")).select(*GROUP, "last.*"))
    members = changes.select(*GROUP, F.explode("added").alias("path"))
    action = F.when((F.col("n_labels") == 1) & (F.col("path") == F.col("keeper")), F.lit(KEEP)).otherwise(F.lit(REMOVE))
    return join_group_stats(members, last, GROUP).select(
        "size", "path", folder_label("path").alias("label"), verdict_of(F.col("n_labels")).alias("verdict"), action.alias("action"))


# ------------------------------------------------------------ running totals

def _total_stage(total: DataFrame, out_dir: str, trigger: dict | None) -> Stage:
    """Keep a one-row stream (n_remove) as one row per micro-batch."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "n_remove"),
                     f"{out_dir}/totals", batch_id)
    return lambda: start_query(total, f"{out_dir}/checkpoints/totals", sink, mode="complete", trigger=trigger)


def _new_marks(spark: SparkSession, out_dir: str) -> DataFrame:
    """label and n: how many more of its files the removal policy marks, from the log of changes."""
    return changes_stream(spark, f"{out_dir}/changes").select(F.explode("marks").alias("mark")).select("mark.*")


def last_batch(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows that the last micro-batch wrote (none before any)."""
    ensure_folder(spark, folder)
    rows = spark.read.schema(f"batch_id bigint, {schema}").option("recursiveFileLookup", "true").parquet(folder)
    return rows.where(F.col("batch_id") == F.lit(rows.agg(F.max("batch_id")).first()[0])).drop("batch_id")


def read_total(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest running total (0 before any micro-batch)."""
    return (last_batch(spark, f"{out_dir}/totals", "n_remove bigint")
            .agg(F.coalesce(F.max("n_remove"), F.lit(0)).cast("bigint").alias("n_remove")))


def read_class_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return last_batch(spark, f"{out_dir}/class_counts", "label string, n_remove bigint").where("n_remove > 0")


def stream_removal_total(files: DataFrame, out_dir: str, trigger: dict | None = None) -> list[Stage]:
    """Running count of marked files. Its state is one number: groups report how many more of
    their files are marked, and a marked file stays marked."""
    def total() -> StreamingQuery:
        marks = _new_marks(files.sparkSession, out_dir).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_remove"))
        return _total_stage(marks, out_dir, trigger)()
    return [*stream_duplicate_groups(files, out_dir, trigger), total]


def stream_class_removal_counts(files: DataFrame, out_dir: str, trigger: dict | None = None) -> list[Stage]:
    """Running count of marked files per folder label, written whole in each micro-batch."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "label", "n_remove"), f"{out_dir}/class_counts", batch_id)

    def counts() -> StreamingQuery:
        marks = _new_marks(files.sparkSession, out_dir).groupBy("label").agg(F.sum("n").alias("n_remove"))
        return start_query(marks, f"{out_dir}/checkpoints/class_counts", sink, mode="complete", trigger=trigger)
    return [*stream_duplicate_groups(files, out_dir, trigger), counts]


def publish_summary_after(spark: SparkSession, queries: Sequence[StreamingQuery], out_dir: str,
                          delay_s: float | None, run_id: str, started: float | None = None) -> None:
    """Publish exactly one summary for this run: ``delay_s`` seconds after its start, or
    as soon as the queries have drained their input, with the latest total.
    The queries keep running afterwards. ``started`` is the run's start by
    ``time.monotonic()``, by default this call."""
    deadline = None if delay_s is None else (time.monotonic() if started is None else started) + delay_s
    for q in queries:
        if deadline is None:
            q.awaitTermination()
            continue
        left = deadline - time.monotonic()
        if left <= 0:
            break
        q.awaitTermination(left)
    n = read_total(spark, out_dir).first()["n_remove"]
    publish_summary(spark, n, f"{out_dir}/summary_channel", SUMMARY_TOPIC, batch_id=run_id)


# ------------------------------------------------------------ group channel

def removal_stage_from_channel(records: DataFrame, out_dir: str, trigger: dict | None = None,
                               extra: DataFrame | None = None) -> Stage:
    """Running total from group-channel messages (plus optional array-form groups)."""
    groups = FD.accepted_groups(records).select("paths", "n_files")
    if extra is not None:
        groups = groups.unionByName(extra.select("paths", "n_files"))
    return _total_stage(FD.marked_paths(groups).agg(F.count(F.lit(1)).alias("n_remove")), out_dir, trigger)


def stream_feed_final_groups(records: DataFrame, out_dir: str, trigger: dict | None = None) -> list[Stage]:
    """Final groups of the group channel, rewritten per touched size every micro-batch."""
    sets_table = KeyedTable(f"{out_dir}/sets", ["size", "set_id"], bucket_keys=["size"])
    final_table = KeyedTable(f"{out_dir}/final", ["size", "set_id"], bucket_keys=["size"])
    updates = (FD.accepted_groups(records).where(F.col("n_files") > 0)
               .groupBy("size", "paths")
               .agg(F.count(F.lit(1)).alias("n_records"), F.max("publish_time").alias("last_publish_time")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = FD.with_set_id(batch)
        sets_table.merge(rows, replace_by_key(["size", "set_id"]), cut_incoming=False)
        touched = rows.select("size").distinct()
        scope = sets_table.read().join(touched, "size", "left_semi")
        final = FD.with_set_id(FD.final_sets(scope.select("size", "paths", "n_records", "last_publish_time")))

        def replace_sizes(current: DataFrame, incoming: DataFrame) -> DataFrame:
            return current.join(incoming.select("size").distinct(), "size", "left_anti").unionByName(incoming)
        final_table.merge(final, replace_sizes)
    return [lambda: start_query(updates, f"{out_dir}/checkpoints/final", _with_persisted(sink), trigger=trigger)]


def read_feed_final_groups(spark: SparkSession, out_dir: str) -> DataFrame:
    table = KeyedTable(f"{out_dir}/final", ["size", "set_id"], bucket_keys=["size"])
    if not table.exists():
        return spark.createDataFrame([], "size bigint, paths array<string>, n_files bigint")
    return table.read().select("size", "paths", "n_files")


# ----------------------------------------------------------- manifest ingest

def quarantine_stage(records: DataFrame, out_dir: str, trigger: dict | None) -> Stage:
    rejected = (parse_announcements(records.dropDuplicates(MESSAGE_ID)).where(F.col("reason").isNotNull())
                .select("partition_id", "record_offset", "reason", utf8_text("record_value").alias("raw_value")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out_dir}/quarantine", batch_id)
    return lambda: start_query(rejected, f"{out_dir}/checkpoints/quarantine", sink, mode="append", trigger=trigger)


def stream_manifest_ingest(records: DataFrame, out_dir: str, trigger: dict | None = None) -> list[Stage]:
    """Announcements table keyed by path, plus a quarantine of rejected messages."""
    table = KeyedTable(f"{out_dir}/announcements", ["path"])
    accepted = parse_announcements(records.dropDuplicates(MESSAGE_ID)).where(F.col("reason").isNull())
    order = F.struct("publish_time", "partition_id", "record_offset")
    per_path = accepted.groupBy("path").agg(
        F.max_by("label", order).alias("label"),
        F.min("publish_time").alias("first_publish_time"),
        F.max("publish_time").alias("last_publish_time"),
        F.count(F.lit(1)).alias("n_messages"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, replace_by_key(["path"]), cut_incoming=False)
    return [quarantine_stage(records, out_dir, trigger),
            lambda: start_query(per_path, f"{out_dir}/checkpoints/announcements", _with_persisted(sink),
                           trigger=trigger)]


def read_announcements(spark: SparkSession, out_dir: str) -> DataFrame:
    table = KeyedTable(f"{out_dir}/announcements", ["path"])
    if not table.exists():
        return spark.createDataFrame(
            [], "path string, label string, first_publish_time timestamp, last_publish_time timestamp, "
                "n_messages bigint")
    return table.read().select("path", "label", "first_publish_time", "last_publish_time", "n_messages")


# -------------------------------------------------- detection from manifests

def build_store_index(store: DataFrame, folder: str, n_buckets: int | None = None) -> KeyedTable:
    """Digest every stored file once into a path-bucketed lookup table."""
    index = KeyedTable(folder, ["path"], n_buckets)
    index.create(store_index(store))
    return index


def _lookup_stage(records: DataFrame, index: KeyedTable, out_dir: str, trigger: dict | None) -> Stage:
    """Accepted announcements of each micro-batch, looked up in the store index.

    Only the index buckets the batch's paths fall into are read.
    """
    accepted = parse_announcements(records.dropDuplicates(MESSAGE_ID)).where(F.col("reason").isNull())
    paths = accepted.select("path")

    def sink(batch: DataFrame, batch_id: int) -> None:
        distinct = batch.distinct()
        bucketed = index.bucketed(distinct)
        touched = [r[0] for r in bucketed.select(BUCKET).distinct().collect()]
        found = index.read(touched) if touched else None
        if found is None:
            return
        rows = (distinct.join(found, "path", "left")
                .select("path", folder_label("path").alias("label"),
                        F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
                        F.coalesce("readable", F.lit(False)).alias("readable"), "content_hash"))
        _write_batch(rows, f"{out_dir}/announced", batch_id)
    ensure_folder(records.sparkSession, f"{out_dir}/announced")
    return lambda: start_query(paths, f"{out_dir}/checkpoints/lookup", _with_persisted(sink),
                          mode="append", trigger=trigger)


def _announced_group_stage(spark: SparkSession, out_dir: str, trigger: dict | None,
                           also: Callable[[DataFrame, int], None]) -> Stage:
    """Groups of announced files; ``also`` gets every changed group with all its members."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        also(batch.where(F.col("paths").isNotNull()), batch_id)

    def start() -> StreamingQuery:
        announced = announced_stream(spark, f"{out_dir}/announced").where(F.col("readable"))
        return start_query(group_changes(announced, GROUP, whole=True), f"{out_dir}/checkpoints/detect",
                      change_sink(f"{out_dir}/changes", publish), mode="append", trigger=trigger)
    ensure_folder(spark, f"{out_dir}/changes")
    return start


def detect_duplicates_stream(records: DataFrame, index: KeyedTable, out_dir: str,
                             trigger: dict | None = None, group_channel=None) -> list[Stage]:
    """Groups of announced files, published to the group channel on every change.

    ``group_channel`` is a folder or a ``KafkaTopic``; by default the folder
    ``<out_dir>/group_channel``."""
    from samebytes.plans.channels import publish_groups
    spark = records.sparkSession
    channel = group_channel or f"{out_dir}/group_channel"

    def publish(rows: DataFrame, batch_id: int) -> None:
        publish_groups(rows.select("size", "content_hash", "paths", "n_files"), channel, f"{out_dir}/unpublishable", batch_id)
    ensure_folder(spark, f"{out_dir}/group_channel")
    ensure_folder(spark, f"{out_dir}/unpublishable")
    return [quarantine_stage(records, out_dir, trigger),
            _lookup_stage(records, index, out_dir, trigger),
            _announced_group_stage(spark, out_dir, trigger, publish)]


def dedup_stream_end_to_end(records: DataFrame, index: KeyedTable, out_dir: str,
                            trigger: dict | None = None) -> list[Stage]:
    """Detection stages, then the removal stage reading the group channel."""
    spark = records.sparkSession
    stages = detect_duplicates_stream(records, index, out_dir, trigger)

    def removal() -> StreamingQuery:
        channel = records_stream(spark, f"{out_dir}/group_channel", None)
        unpublishable = revisions_stream(spark, f"{out_dir}/unpublishable")
        return removal_stage_from_channel(channel, out_dir, trigger, extra=unpublishable)()
    return stages + [removal]


def remove_duplicates_stream(records: DataFrame, out_dir: str, trigger: dict | None = None) -> list[Stage]:
    """Running removal total from the group channel."""
    return [removal_stage_from_channel(records, out_dir, trigger)]
