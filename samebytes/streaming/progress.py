"""Progress of a running removal stream.

One query over the group channel counts the messages that it judged, by verdict, and the
files that they mark. Each micro-batch reports these numbers twice: to listeners, as observed
metrics, and as a row in the job's folder.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import (QueryIdleEvent, QueryProgressEvent, QueryStartedEvent, QueryTerminatedEvent,
                                            StreamingQueryListener)

from samebytes.operators import feeds as FD
from samebytes.operators.policy import CROSS, EMPTY, SAME, classify_groups
from samebytes.plans.channels import GROUP_RECORDS_SQL
from samebytes.sources.tables import MESSAGE_ID
from samebytes.streaming.jobs import Stage, ensure_folder, last_batch, start_query

METRICS = "removal_progress"
COUNTS = ["n_same_class", "n_cross_class", "n_empty", "n_remove"]


def judged(records: DataFrame) -> DataFrame:
    """One row per message with its verdict, and one per marked path; each once, however often it arrives."""
    groups = classify_groups(FD.decoded_groups(records))
    message = F.struct(*MESSAGE_ID, "verdict", F.lit(None).cast("string").alias("path"))
    marks = F.transform(FD.marked_members(F.col("paths"), F.col("n_labels")), lambda path: F.struct(
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition_id"),
        F.lit(None).cast("bigint").alias("record_offset"), F.lit(None).cast("string").alias("verdict"), path.alias("path")))
    events = groups.select(F.explode(F.concat(F.array(message), marks)).alias("event")).select("event.*")
    return events.dropDuplicates([*MESSAGE_ID, "path"])


def stream_removal_progress(records: DataFrame, out_dir: str, trigger: dict | None = None) -> list[Stage]:
    """Counts over all messages so far, reported after every micro-batch with input.

    The counts are stream state, so they go on after a restart and never fall."""
    verdicts = {"n_same_class": SAME, "n_cross_class": CROSS, "n_empty": EMPTY}
    counts = judged(records).agg(*[F.count_if(F.col("verdict") == v).alias(c) for c, v in verdicts.items()],
                                 F.count("path").alias("n_remove"))
    counts = counts.observe(METRICS, *[F.max(c).alias(c) for c in COUNTS])

    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.lit(batch_id).cast("bigint").alias("batch_id"), *COUNTS)
         .write.mode("overwrite").parquet(f"{out_dir}/progress/batch={batch_id}"))
    ensure_folder(records.sparkSession, f"{out_dir}/progress")
    return [lambda: start_query(counts, f"{out_dir}/checkpoints/progress", sink, mode="complete", trigger=trigger)]


def read_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last report; all counts are 0 before the first."""
    last = last_batch(spark, f"{out_dir}/progress", ", ".join(f"{c} bigint" for c in COUNTS))
    return last.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS])


class ProgressListener(StreamingQueryListener):
    """Passes each report of the session's removal streams to ``report``, by default to the log.

    Register it with ``spark.streams.addListener``."""

    def __init__(self, report: Callable[[dict[str, int]], None] | None = None) -> None:
        self.report = report or (lambda counts: logging.getLogger(__name__).info("removal progress: %s", counts))

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        metrics = event.progress.observedMetrics.get(METRICS)
        if metrics is not None and metrics["n_remove"] is not None:
            self.report({c: metrics[c] for c in COUNTS})

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        pass

    def onQueryIdle(self, event: QueryIdleEvent) -> None:
        pass

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        pass


STREAM_REMOVAL_PROGRESS_SQL = "WITH " + GROUP_RECORDS_SQL.strip() + """
SELECT count(*) FILTER (n_labels = 1) AS n_same_class, count(*) FILTER (n_labels > 1) AS n_cross_class,
       (SELECT count(*) FROM grec WHERE len(paths) = 0) AS n_empty, (SELECT count(*) FROM marked) AS n_remove
FROM gmark
"""
