"""The whole application as a running service over a real dataset folder.

Files are announced on the manifest channel, a detection stream reads the named files and
publishes duplicate groups, a removal stream counts what the policy marks, and a summary
goes out once, a set time after the start. The streams are joined only by their channels,
each a folder or a Kafka topic, and resume from their checkpoints.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from samebytes.config import DEFAULT_SUFFIXES, SUMMARY_TOPIC
from samebytes.functions.announcements import parse_announcements
from samebytes.functions.paths import folder_label
from samebytes.operators.listing import listed_files
from samebytes.plans.channels import publish_groups
from samebytes.plans.publishing import publish_manifest, publish_summary
from samebytes.sources.channels import KafkaTopic, read_kafka
from samebytes.sources.directory import file_sizes, hash_files, list_directory, local_root
from samebytes.sources.tables import MESSAGE_ID
from samebytes.streaming import jobs
from samebytes.streaming.sources import records_stream, revisions_stream
from samebytes.streaming.state import REVISION, changing_groups, due_summaries, files_of_shared_size, group_changes

Channel = str | KafkaTopic
EVERY_SECOND = {"processingTime": "1 second"}


def channel_stream(spark: SparkSession, channel: Channel) -> DataFrame:
    """The messages of a channel folder or Kafka topic as a stream."""
    if isinstance(channel, KafkaTopic):
        return read_kafka(spark, channel.servers, channel.topic, stream=True)
    jobs.ensure_folder(spark, channel)
    return records_stream(spark, channel, None)


def announced_paths(records: DataFrame) -> DataFrame:
    """path of each accepted announcement of a stream; redelivered messages come once."""
    return parse_announcements(records.dropDuplicates(MESSAGE_ID)).where(F.col("reason").isNull()).select("path").where(~F.contains("path", F.lit("\0")))


def _publish_groups_to(channel: Channel, out_dir: str):
    def publish(groups: DataFrame, batch_id: int) -> None:
        publish_groups(groups.select("size", "content_hash", "paths", "n_files"), channel, f"{out_dir}/unpublishable", batch_id)
    return publish


def detection_on_mount(records: DataFrame, out_dir: str, channel: Channel, mount: str = "/",
                       trigger: dict | None = None) -> list[jobs.Stage]:
    """Groups of announced files, read below ``mount``; files are taken to be complete when announced.

    A file is opened only once another one of its size is announced. Every group goes
    to the channel whenever it gains members; rejected messages are kept with a reason.
    """
    spark = records.sparkSession
    for folder in ("changes", "unpublishable"):
        jobs.ensure_folder(spark, f"{out_dir}/{folder}")
    publish = _publish_groups_to(channel, out_dir)

    def start() -> StreamingQuery:
        sized = file_sizes(announced_paths(records).dropDuplicates(["path"]), mount).where("readable")
        hashed = hash_files(files_of_shared_size(sized), mount).where(F.col("content_hash").isNotNull())
        changes = group_changes(hashed.withColumn("label", folder_label("path")), jobs.GROUP, whole=True)
        sink = jobs.change_sink(f"{out_dir}/changes", lambda rows, batch: publish(rows.where(F.col("paths").isNotNull()), batch))
        return jobs.start_query(changes, f"{out_dir}/checkpoints/detect", sink, mode="append", trigger=trigger)
    return [jobs.quarantine_stage(records, out_dir, trigger), start]


def detection_on_live_files(records: DataFrame, out_dir: str, channel: Channel, mount: str = "/",
                            trigger: dict | None = None) -> list[jobs.Stage]:
    """Groups of announced files that may still be written when they are announced first.

    Each announcement reads the file anew, and a file that has changed moves from its former
    group to another one. Every group goes to the channel whenever it gains members.
    """
    spark = records.sparkSession
    for folder in ("revisions", "unpublishable"):
        jobs.ensure_folder(spark, f"{out_dir}/{folder}")
    publish = _publish_groups_to(channel, out_dir)

    def start() -> StreamingQuery:
        hashed = hash_files(file_sizes(announced_paths(records), mount), mount)
        sink = jobs.change_sink(f"{out_dir}/revisions", lambda rows, batch: publish(rows.where("grown and n_files > 1"), batch))
        return jobs.start_query(changing_groups(hashed), f"{out_dir}/checkpoints/detect", sink, mode="append", trigger=trigger)
    return [jobs.quarantine_stage(records, out_dir, trigger), start]


def read_live_groups(spark: SparkSession, out_dir: str) -> DataFrame:
    """The groups of ``detection_on_live_files`` as they are now."""
    revisions = spark.read.schema(REVISION).option("recursiveFileLookup", "true").parquet(f"{out_dir}/revisions")
    return (revisions.groupBy(*jobs.GROUP).agg(F.max_by("paths", "revision").alias("paths"), F.max_by("n_files", "revision").alias("n_files"))
            .where("n_files > 1").select("size", "content_hash", "paths", "n_files"))


RUNS = "run_id string, at_ms bigint"


def summary_stage(spark: SparkSession, out_dir: str, channel: Channel, trigger: dict | None = None) -> jobs.Stage:
    """Publishes the latest total of ``out_dir`` once for each run, when its time has come.

    The timers are part of the stream's state: a stop before the time only delays the message.
    """
    for folder in ("totals", "runs"):
        jobs.ensure_folder(spark, f"{out_dir}/{folder}")

    def sink(batch: DataFrame, batch_id: int) -> None:
        for due in batch.collect():
            publish_summary(spark, due.n_remove, channel, SUMMARY_TOPIC, batch_id=due.run_id)

    def start() -> StreamingQuery:
        read = spark.readStream.option("recursiveFileLookup", "true")
        totals = read.schema("n_remove bigint").parquet(f"{out_dir}/totals")
        runs = read.schema(RUNS).parquet(f"{out_dir}/runs")
        return jobs.start_query(due_summaries(totals.unionByName(runs, allowMissingColumns=True)), f"{out_dir}/checkpoints/summary",
                          sink, mode="append", trigger=trigger or EVERY_SECOND)
    return start


def schedule_summary(spark: SparkSession, out_dir: str, run_id: str, delay_s: float) -> None:
    """Ask the summary stage for one message, ``delay_s`` seconds from now."""
    at = int((time.time() + delay_s) * 1000)
    spark.createDataFrame([(run_id, at)], RUNS).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/runs/run={run_id}")


@dataclass(frozen=True)
class ServiceConfig:
    """``root`` is the dataset folder on a mount that all executors share, ``out_dir`` the service's own
    folder for state and tables. Channels default to folders below ``out_dir``."""
    root: str
    out_dir: str
    delay_s: float
    suffixes: Sequence[str] = DEFAULT_SUFFIXES
    manifest: Channel | None = None
    groups: Channel | None = None
    summary: Channel | None = None
    trigger: dict = field(default_factory=lambda: EVERY_SECOND)

    def channel(self, name: str) -> Channel:
        return getattr(self, name) or f"{self.out_dir}/{name}_channel"


def announce_files(spark: SparkSession, config: ServiceConfig) -> None:
    """Announce the files of the dataset folder; fails if it is missing or no folder."""
    root = local_root(config.root)
    publish_manifest(listed_files(list_directory(spark, root), root, config.suffixes).select("label", "path"), config.channel("manifest"))


def start_service(spark: SparkSession, config: ServiceConfig, run_id: str) -> list[StreamingQuery]:
    """Announce the files and start detection, removal and the summary of this run. The queries keep running."""
    announce_files(spark, config)
    out_dir, groups = config.out_dir, config.channel("groups")
    detection = detection_on_mount(channel_stream(spark, config.channel("manifest")), out_dir, groups, trigger=config.trigger)
    removal = jobs.removal_stage_from_channel(channel_stream(spark, groups), out_dir, config.trigger,
                                              extra=revisions_stream(spark, f"{out_dir}/unpublishable"))
    schedule_summary(spark, out_dir, run_id, config.delay_s)
    return jobs.run_stages([*detection, removal, summary_stage(spark, out_dir, config.channel("summary"), config.trigger)], config.trigger)


def run_dedup_service(spark: SparkSession, config: ServiceConfig, run_id: str | None = None) -> DataFrame:
    """Run the service until everything announced has been judged and the summary is sent, then stop it.

    Returns one row: n_announced, n_groups, n_remove, n_summaries and published_total. A later
    run with the same ``out_dir`` goes on from there. Needs a summary channel that is a folder.
    """
    from samebytes.operators.feeds import removal_summaries
    from samebytes.sources.channels import read_channel
    run_id = run_id or uuid.uuid4().hex
    queries = start_service(spark, config, run_id)
    try:
        for query in queries[:-1]:
            query.processAllAvailable()
        sent = f"{config.channel('summary')}/batch={run_id}"
        while not (summaries := removal_summaries(read_channel(spark, sent)).collect()):
            if queries[-1].exception():
                raise queries[-1].exception()
            time.sleep(0.5)
    finally:
        for query in queries:
            query.stop()
    manifest = config.channel("manifest")
    records = read_kafka(spark, manifest.servers, manifest.topic) if isinstance(manifest, KafkaTopic) else read_channel(spark, manifest)
    announced = parse_announcements(records).where(F.col("reason").isNull()).agg(F.count_distinct("path").alias("n_announced"))
    groups = jobs.read_groups(spark, config.out_dir).agg(F.count(F.lit(1)).alias("n_groups"))
    return (announced.crossJoin(groups).crossJoin(jobs.read_total(spark, config.out_dir))
            .withColumn("n_summaries", F.lit(len(summaries)).cast("bigint"))
            .withColumn("published_total", F.lit(summaries[0].n_remove).cast("bigint")))
