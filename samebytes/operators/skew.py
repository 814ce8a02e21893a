"""Joining member rows to per-group statistics without a hot reducer.

A single content (a blank thumbnail, the empty file) can hold a large share
of all files. A plain shuffle join on the group key would send every member
of such a group to one task. Here groups with at least ``hot_rows`` members
are split off: their statistics rows -- at most N / hot_rows of them for N
members, and checked against ``max_broadcast_rows`` -- are broadcast and
joined map-side, and only the remaining members, each group below
``hot_rows``, go through the shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samebytes.config import HOT_GROUP_ROWS, MAX_BROADCAST_ROWS


def join_group_stats(members: DataFrame, stats: DataFrame, keys: Sequence[str],
                     count_col: str = "n_files", hot_rows: int = HOT_GROUP_ROWS,
                     max_broadcast_rows: int = MAX_BROADCAST_ROWS, how: str = "inner") -> DataFrame:
    """Join (``inner`` or ``left_semi``) of ``members`` to ``stats`` on ``keys``,
    hot groups by broadcast.

    ``stats`` holds one row per key with the member count in ``count_col``.
    If more hot groups exist than may be broadcast, the threshold is raised
    until they fit; the shuffle join then relies on adaptive skew splitting.
    """
    keys = list(keys)
    threshold = max(int(hot_rows), 1)
    hot = stats.where(F.col(count_col) >= threshold)
    n_hot = hot.count()
    while n_hot > max_broadcast_rows:
        threshold *= 4
        hot = stats.where(F.col(count_col) >= threshold)
        n_hot = hot.count()
    cold_stats = stats.where(F.col(count_col) < threshold)
    if n_hot == 0:
        return members.join(cold_stats, keys, how)
    hot_keys = hot.select(*keys)
    hot_part = members.join(F.broadcast(hot), keys, how)
    cold_members = members.join(F.broadcast(hot_keys), keys, "left_anti")
    return hot_part.unionByName(cold_members.join(cold_stats, keys, how))


def hot_keys(rows: DataFrame, key: str | Sequence[str], hot_rows: int = HOT_GROUP_ROWS,
             max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """Key values held by at least ``hot_rows`` rows (found by a partial-aggregate
    count), with their number; the threshold is raised until they fit a
    broadcast. ``rows`` should be materialized: the count runs once here and
    once more inside the join that uses the keys."""
    keys = [key] if isinstance(key, str) else list(key)
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    threshold = max(int(hot_rows), 1)
    counts = counted.where(F.col("_n") >= threshold)
    n = counts.count()
    while n > max_broadcast_rows:
        threshold *= 4
        counts = counted.where(F.col("_n") >= threshold)
        n = counts.count()
    return counts.select(*keys), n


def lookup_with_hot_keys(rows: DataFrame, key: str | Sequence[str], table: DataFrame,
                         hot: DataFrame, n_hot: int) -> DataFrame:
    """Inner join of ``rows`` to ``table`` (one row per key) on ``key``.

    Rows with a hot key take their table row from a broadcast of the table
    rows of the hot keys (at most ``n_hot``, already checked); the other rows
    use a shuffle join, in which no key holds more than the hot threshold.
    """
    key = [key] if isinstance(key, str) else list(key)
    if n_hot == 0:
        return rows.join(table, key)
    hot_b = F.broadcast(hot)
    hot_table = table.join(hot_b, key)
    hot_part = rows.join(hot_b, key).join(F.broadcast(hot_table), key)
    cold_part = rows.join(hot_b, key, "left_anti").join(table, key)
    return hot_part.unionByName(cold_part)
