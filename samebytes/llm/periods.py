"""Runs: stretches of a text in which the same words come round again and again.

Words are numbered and compressed by Re-Pair: the most frequent pair of neighbours becomes
a new symbol everywhere, until no pair occurs twice; what is left is joined two by
two. Each run lies across the middle of some symbol, so runs are looked for once for each
different symbol, around its middle only, and then hold wherever the symbol stands. Runs found in
part because the symbol ends there are dropped for the longer ones that hold them.

A pair of words inside a run of four periods occurs three times. Texts are first cut where
a pair occurs less often, which leaves nothing of most of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samebytes.llm.shingles import MIX, mixed

WORDS_AT_A_TIME = 1 << 20
SAMPLE = np.arange(16)


class WordNumbers(dict):
    """word -> a number of its own."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def repetitive_parts(words: np.ndarray, owner: np.ndarray, least: int, periods: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, part) of the words that can lie in a run: in stretches of ``least`` words or more, each of
    whose pairs of neighbours occurs ``periods`` - 1 times in the stretch."""
    at, part = np.arange(len(words)), owner.astype(np.uint64)
    while len(at):
        same = part[1:] == part[:-1]
        word = words[at].astype(np.uint64)
        # A clash of these hashes can only keep more words.
        _, pair, count = np.unique(mixed((part[1:] * MIX + word[1:]) * MIX + word[:-1]), return_inverse=True, return_counts=True)
        joined = same & (count[pair] >= periods - 1)
        parts = np.cumsum(np.append(True, ~joined)) - 1
        keep = np.bincount(parts)[parts] >= least
        if keep.all() and (joined == same).all():
            break
        at, part = at[keep], parts[keep].astype(np.uint64)
    return at, part.astype(np.int64)


def most_frequent_pairs(pair: np.ndarray, count: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Where a pair is replaced: where no neighbouring pair is more frequent. Of a pair that
    overlaps itself every second place counts, from the left."""
    rank = np.empty(len(count), np.int64)
    rank[np.lexsort((mixed(np.arange(len(count), dtype=np.uint64)), count))] = np.arange(1, len(count) + 1)
    place = np.arange(len(pair))
    first = np.maximum.accumulate(np.where(np.append(True, pair[1:] != pair[:-1]), place, 0))
    order = np.where(allowed & ((place - first) % 2 == 0), rank[pair], 0)
    return (order > 0) & (order > np.append(0, order[:-1])) & (order > np.append(order[1:], 0))


def compressed(symbols: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols that Re-Pair makes of each part, until one symbol is left of it.

    Returns (start, middle, stop) of one place of each new symbol, and (symbol, start) of
    all places. No symbol occurs in two parts.
    """
    bounds = np.arange(len(symbols) + 1)
    made, places, total = [np.zeros((0, 3), np.int64)], [np.zeros((0, 2), np.int64)], 0
    used = int(symbols.max(initial=0)) + 1
    while (inside := part[1:] == part[:-1]).any():
        _, pair, count = np.unique(symbols[:-1] * used + symbols[1:], return_inverse=True, return_counts=True)
        again = inside & (count[pair] > 1)
        if again.any():
            at = np.flatnonzero(most_frequent_pairs(pair, count, again))
            _, first, number = np.unique(pair[at], return_index=True, return_inverse=True)
        else:
            place = np.arange(len(inside))
            begin = np.maximum.accumulate(np.where(np.append(True, ~inside[:-1]), place, 0))
            at = np.flatnonzero(inside & ((place - begin) % 2 == 0))
            first = number = np.arange(len(at))
        made.append(np.stack([bounds[at[first] + n] for n in range(3)], 1))
        places.append(np.stack([number + total, bounds[at]], 1))
        total += len(first)
        symbols[at] = number + used
        used += len(first)
        symbols, part, bounds = np.delete(symbols, at + 1), np.delete(part, at + 1), np.delete(bounds, at + 1)
    return np.concatenate(made), np.concatenate(places)


def runs_across(own: np.ndarray, middle: int, least: int, periods: int) -> list[tuple[int, int, int]]:
    """(start, stop, period) of the runs in ``own`` that hold the words on both sides of ``middle``.

    A run of period q is a stretch of ``periods`` - 1 times q places or more at which the word
    q places later is the same. Such a stretch holds both sides of the middle or the place q before it.
    """
    n = len(own)
    q = np.arange(1, n // periods + 1)
    later, before = np.minimum(middle + q, n - 1), np.maximum(middle - q, 0)
    both = (middle + q < n) & (own[later] == own[middle]) & (own[later - 1] == own[middle - 1])
    left = (middle >= 2 * q) & (own[before] == own[middle]) & (own[np.maximum(middle - 2 * q, 0)] == own[middle])
    anchor, q = np.append(np.full(both.sum(), middle), middle - q[left]), np.append(q[both], q[left])
    order = np.argsort(q, kind="stable")
    anchor, q = anchor[order], q[order]
    if len(q) * n > 1 << 16:  # look at a few words around each place before comparing all
        steps = anchor[:, None] + np.append(SAMPLE, -1 - SAMPLE)
        same = (steps >= 0) & (steps + q[:, None] < n) & (own[steps.clip(0, n - 1)] == own[(steps + q[:, None]).clip(0, n - 1)])
        after, ahead = (np.logical_and.accumulate(s, 1).sum(1) for s in (same[:, :len(SAMPLE)], same[:, len(SAMPLE):]))
        hopeful = (after == len(SAMPLE)) | (ahead == len(SAMPLE)) | (after + ahead >= (periods - 1) * q)
        anchor, q = anchor[hopeful], q[hopeful]
    found = []
    while len(q):
        period, place = int(q[0]), int(anchor[0])
        breaks = np.flatnonzero(own[:n - period] != own[period:])
        right = np.searchsorted(breaks, place)
        start = int(breaks[right - 1]) + 1 if right else 0
        stop = (int(breaks[right]) if right < len(breaks) else n - period) + period
        left_over = np.arange(len(q)) > 0
        if stop - start >= max(least, periods * period):
            found.append((start, stop, period))
            left_over &= (q % period > 0) | (anchor < start) | (anchor >= stop - q)  # the others lie in the same run
        anchor, q = anchor[left_over], q[left_over]
    return found


def all_runs(words: np.ndarray, owner: np.ndarray, least: int, periods: int) -> np.ndarray:
    """(start, stop, period) of all runs in texts laid end to end, by start and period; ``owner``
    tells the texts apart."""
    at, part = repetitive_parts(words, owner, least, periods)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    kept = words[at]
    _, symbols = np.unique(part * (int(kept.max()) + 1) + kept, return_inverse=True)
    made, places = compressed(symbols, part)
    places = places[np.argsort(places[:, 0], kind="stable")]
    ends = np.searchsorted(places[:, 0], np.arange(len(made) + 1))
    found = [np.zeros((0, 3), np.int64)]
    for symbol in np.flatnonzero(made[:, 2] - made[:, 0] >= least):
        start, middle, stop = made[symbol]
        for run in runs_across(kept[start:stop], middle - start, least, periods):
            starts = places[ends[symbol]:ends[symbol + 1], 1]
            found.append(np.stack([starts + run[0], starts + run[1], np.full(len(starts), run[2])], 1))
    runs = np.concatenate(found)
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = np.maximum.accumulate(runs[:, 2] * (len(kept) + 1) + runs[:, 1])
    longest = np.append(True, reach[1:] > reach[:-1])[:len(runs)]
    runs = runs[longest]
    runs = np.stack([at[runs[:, 0]], at[runs[:, 1] - 1] + 1, runs[:, 2]], 1)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame, least_words: int = 6, periods: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every document.

    ``runs`` lists (start, length, period), in words counted from 0, of each stretch that repeats with
    a smallest period, is at least ``least_words`` and ``periods`` (3 or more) periods long and can't be
    extended on either side; by start, then period. ``collapsed`` is the text with only the first
    period of each run, its words joined by single spaces. Words end at the characters 9 to 13
    and 32 and are compared exactly. Null and empty texts have no words and no runs; rows that
    share an id are texts of their own.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size, first = [], 0, 0
            for i, value in enumerate(batch.column(1)):
                held.append((value.as_py() or b"").split())
                size += len(held[-1])
                if size >= WORDS_AT_A_TIME or i == batch.num_rows - 1:
                    yield described(batch.column(0).slice(first, len(held)), held)
                    held, size, first = [], 0, i + 1

    def described(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        table, sizes = WordNumbers(), [len(t) for t in texts]
        ends = np.cumsum([0, *sizes])
        words = np.fromiter((table[w] for t in texts for w in t), np.int64, ends[-1])
        runs = all_runs(words, np.repeat(np.arange(len(texts)), sizes), least_words, periods)
        of_text = np.searchsorted(runs[:, 0], ends)
        listed, collapsed = [], []
        for i, own in enumerate(texts):
            mine = runs[of_text[i]:of_text[i + 1]] - [ends[i], ends[i], 0]
            if len(mine):
                gone = np.zeros(len(own) + 1, np.int64)
                np.add.at(gone, mine[:, 0] + mine[:, 2], 1)
                np.add.at(gone, mine[:, 1], -1)
                own = [w for w, g in zip(own, np.cumsum(gone).tolist(), strict=False) if not g]
            listed.append([{"start": a, "length": b - a, "period": q} for a, b, q in mine.tolist()])
            collapsed.append(b" ".join(own))
        return pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), pa.array(listed, kind_of_runs), pa.array(collapsed, pa.binary())],
                                          names=["doc_id", "n_words", "runs", "collapsed"])

    kind_of_runs = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    kind = docs.schema[doc_id].dataType.simpleString()
    found = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text")).mapInArrow(
        read, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
