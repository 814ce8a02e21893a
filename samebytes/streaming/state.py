"""Keyed stream state: what each group of files knows of itself between micro-batches.

A group keeps a few counts, not its members, and reports each change as one row. Rows of
changes are only ever appended; adding them up or taking the largest count gives the present state.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

MARKS = "array<struct<label: string, n: bigint>>"
STATUS = "n_files bigint, n_labels bigint, keeper string"
CHANGE = f"{STATUS}, added array<string>, marks {MARKS}, paths array<string>"
ROWS_PER_CHANGE = 10_000

# The Python process that prepares keyed state beside Spark's driver does not get the files of
# ``addPyFile`` or ``--py-files``. The processors below travel whole, so it need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def marked_by_label(files_by_label: dict[str | None, int]) -> dict[str | None, int]:
    """Files that the removal policy marks: all but one where there is one label, else all."""
    spared = 1 if len(files_by_label) == 1 else 0
    return {label: n - spared for label, n in files_by_label.items()}


class GroupChanges(StatefulProcessor):
    """Counts, smallest path and labels of a group, and a row whenever files join it.

    A group is reported from its second file on. ``added`` names the files that are new since
    the last report, ``marks`` how many more of each label the removal policy marks.
    With ``whole`` the last row of a micro-batch also lists all members in ``paths``, and the
    state holds them.
    """

    def __init__(self, keys: Sequence[str], whole: bool = False) -> None:
        self.keys = list(keys)
        self.whole = whole

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.group = handle.getValueState("group", f"keeper string, labels {MARKS}")
        if self.whole:
            self.members = handle.getListState("members", "path string")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        keeper, labels = self.group.get() if self.group.exists() else (None, [])
        counts = {label: n for label, n in labels}
        change = None
        for part in batched(rows, ROWS_PER_CHANGE):
            if change:
                yield Row(**change, paths=None)
            before, paths = dict(counts), [r.path for r in part]
            for r in part:
                counts[r.label] = counts.get(r.label, 0) + 1
            if self.whole:
                self.members.appendList([(p,) for p in paths])
            added = paths + [keeper] if sum(before.values()) == 1 else paths
            keeper = min(paths if keeper is None else [keeper, *paths], key=str.encode)
            marked, earlier = marked_by_label(counts), marked_by_label(before)
            change = {**dict(zip(self.keys, key, strict=True)), "n_files": sum(counts.values()), "n_labels": len(counts), "keeper": keeper,
                      "added": added, "marks": [(label, n - earlier.get(label, 0)) for label, n in marked.items() if n != earlier.get(label, 0)]}
        self.group.update((keeper, list(counts.items())))
        if change and change["n_files"] > 1:
            yield Row(**change, paths=sorted((r[0] for r in self.members.get()), key=str.encode) if self.whole else None)

    def close(self) -> None:
        pass


def group_changes(files: DataFrame, keys: Sequence[str], whole: bool = False) -> DataFrame:
    """The changes (``keys`` and ``CHANGE``) of groups of two or more ``files`` (path, label, keys), a stream.

    A file that arrives again with the same keys counts once, however late it comes.
    """
    new = files.select("path", "label", *keys).dropDuplicates(["path", *keys])
    schema = ", ".join(f"{k} {new.schema[k].dataType.simpleString()}" for k in keys)
    return new.groupBy(*keys).transformWithState(GroupChanges(keys, whole), f"{schema}, {CHANGE}", "append", "none")


class SharedSizes(StatefulProcessor):
    """Holds back the first file of a size until a second one arrives."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first", "path string, waiting boolean")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        path, waiting = self.first.get() if self.first.exists() else (None, False)
        known = path is not None
        for row in rows:
            if not known:
                known, path, waiting = True, row.path, True
                continue
            if waiting:
                waiting = False
                yield Row(path=path, size=key[0])
            yield Row(path=row.path, size=key[0])
        self.first.update((path, waiting))

    def close(self) -> None:
        pass


def files_of_shared_size(files: DataFrame) -> DataFrame:
    """path and size of the ``files`` (a stream of distinct paths) that are not the only one of their size:
    each as soon as that is known, once."""
    return files.select("path", "size").groupBy("size").transformWithState(SharedSizes(), "path string, size bigint", "append", "none")


class FileVersions(StatefulProcessor):
    """The bytes that a file held when it was last announced; reports which group it leaves and joins."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.version = handle.getValueState("version", "size bigint, content_hash string")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        before = tuple(self.version.get()) if self.version.exists() else (None, None)
        for row in rows:
            now = (row.size, row.content_hash) if row.content_hash is not None else (None, None)
        if now != before:
            self.version.update(now)
            for (size, content_hash), joins in ((before, False), (now, True)):
                if content_hash is not None:
                    yield Row(path=key[0], size=size, content_hash=content_hash, joins=joins)

    def close(self) -> None:
        pass


class ChangingGroups(StatefulProcessor):
    """Members of a group that files can leave again; reports all members whenever they change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.members = handle.getMapState("members", "path string", "here boolean")
        self.revision = handle.getValueState("revision", "number bigint")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        grown = False
        for row in rows:
            if row.joins:
                self.members.updateValue((row.path,), (True,))
                grown = True
            else:
                self.members.removeKey((row.path,))
        paths = sorted((k[0] for k in self.members.keys()), key=str.encode)
        reported = self.revision.exists()
        if reported or len(paths) > 1:
            number = self.revision.get()[0] + 1 if reported else 1
            self.revision.update((number,))
            yield Row(size=key[0], content_hash=key[1], revision=number, grown=grown, paths=paths, n_files=len(paths))

    def close(self) -> None:
        pass


REVISION = "size bigint, content_hash string, revision bigint, grown boolean, paths array<string>, n_files bigint"


def changing_groups(files: DataFrame) -> DataFrame:
    """``REVISION`` rows of the groups that ``files`` (path, size, content_hash; a stream) join and leave.
    A file counts as it came last; without a content_hash it is in no group."""
    moves = files.groupBy("path").transformWithState(
        FileVersions(), "path string, size bigint, content_hash string, joins boolean", "append", "none")
    return moves.groupBy("size", "content_hash").transformWithState(ChangingGroups(), REVISION, "append", "none")


class DueSummaries(StatefulProcessor):
    """The running total, and a timer for each run that reports it once."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.total = handle.getValueState("total", "n_remove bigint")
        self.due = handle.getMapState("due", "run_id string", "at_ms bigint")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        total = self.total.get()[0] if self.total.exists() else 0
        for row in rows:
            total = max(total, row.n_remove or 0)
            if row.run_id is not None:
                at = max(row.at_ms, timerValues.getCurrentProcessingTimeInMs() + 1)
                self.due.updateValue((row.run_id,), (at,))
                self.handle.registerTimer(at)
        self.total.update((total,))
        return iter([])

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        now = expiredTimerInfo.getExpiryTimeInMs()
        for (run_id,) in [run for run, (at,) in self.due.iterator() if at <= now]:
            self.due.removeKey((run_id,))
            yield Row(run_id=run_id, n_remove=self.total.get()[0])

    def close(self) -> None:
        pass


def due_summaries(events: DataFrame) -> DataFrame:
    """run_id and n_remove, once for each run when its time has come.

    ``events`` (a stream) holds new totals (n_remove) and new runs (run_id, at_ms)."""
    return events.withColumn("one", F.lit(0)).groupBy("one").transformWithState(
        DueSummaries(), "run_id string, n_remove bigint", "append", "processingTime")
