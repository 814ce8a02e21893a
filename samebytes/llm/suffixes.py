"""Removal of long byte strings that occur more than once in a corpus.

Sorting every suffix of a large corpus costs too much when most of it occurs
once, so three steps share the work:

1. Every start of a ``length``-byte string belongs to an anchor, the smallest
   k-gram hash inside the string. Equal strings have equal anchors, so runs of
   starts with one anchor meet by its hash. Runs that equal an earlier run as a whole are
   repeats; anchors that occur once are done.
2. The remaining runs, where texts agree only in part, are sorted in shards: suffix
   arrays by Larsson-Sadakane refinement, common prefixes by Kasai's rule. The sorted
   strings of the shards of one bucket are merged by binary search.
3. Every document gets its repeated ranges and loses those bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samebytes.llm.rows import by_bucket, pack, packed_schema, partitions_of, parts_of, unpack
from samebytes.llm.shingles import mixed
from samebytes.session import materialize

GRAM = 32
# Bytes hashed at a time and bytes of one suffix array. Both take some 80 bytes of memory for each.
PIECE = SHARD = 1 << 20
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                              0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3)]
RUNS = {"key": "<u8", "content": "<u8", "row": "<i8", "start": "<u4", "starts": "<u1"}
TEXTS = {"row": "<i8", "start": "<u4", "size": "<u2", "text": "u1"}


def _join(left: np.ndarray, offset: int, level: int) -> np.ndarray:
    """Hashes of strings made of two overlapping or adjacent hashed strings."""
    right = left[offset:]
    return left[:len(right)] * ODD[level] + (right ^ (right >> np.uint64(29)))


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes from every position on."""
    hashes, width, level = (data.astype(np.uint64) + np.uint64(1)) * ODD[0], 1, 0
    while width < size:
        step = min(width, size - width)
        hashes = _join(hashes, step, level % len(ODD))
        width, level = width + step, level + 1
    return hashes


def runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(key, content, start, starts) of the runs of starts that share an anchor.

    ``ends`` has for every byte the end of its document in ``data``.
    """
    none = np.zeros(0, np.uint64)
    if len(data) < length:
        return none, none, np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = gram_hashes(data, GRAM)
    mask = np.uint64((1 << 24) - 1)
    least = (mixed(grams) & ~mask) | np.arange(len(grams), dtype=np.uint64)
    window, width = length - GRAM + 1, 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & mask).astype(np.int64)
    starts = np.flatnonzero(np.arange(length, length + len(anchor)) <= ends[:len(anchor)])
    if not len(starts):
        return none, none, starts, starts
    anchor = anchor[starts]
    fresh = np.append(True, (np.diff(anchor) != 0) | (np.diff(starts) != 1))
    first = np.flatnonzero(fresh)
    count = np.diff(np.append(first, len(starts)))
    start, anchor = starts[first], anchor[first]
    content = mixed(count.astype(np.uint64) * np.uint64(256) + (anchor - start).astype(np.uint64))
    for offset in range(0, length + window, GRAM):
        content = mixed(content * ODD[1] + grams[np.minimum(start + offset, start + count - 1 + length - GRAM)])
    return grams[anchor], content, start, count


def _corpus_runs(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Runs of all documents by anchor. Of equal runs in a batch only the first
    goes on; the others come back as a packed row of bucket -1."""
    for batch in batches:
        found: list[tuple[np.ndarray, ...]] = []
        held: list[tuple[int, int, bytes]] = []

        def flush() -> None:
            if held:
                data = np.frombuffer(b"".join(t for _, _, t in held), np.uint8)
                sizes = np.array([len(t) for _, _, t in held])
                ends = np.cumsum(sizes)
                key, content, start, count = runs(data, np.repeat(ends, sizes), length)
                doc = np.searchsorted(ends, start, "right")
                own = np.array([r for r, _, _ in held])[doc]
                offset = np.array([o for _, o, _ in held])[doc] - (ends - sizes)[doc]
                found.append((key, content, own, start + offset, count))
                held.clear()

        size = 0
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            for at in range(0, max(1, len(data) - length + 1), PIECE // 2):
                part = data[at:at + PIECE // 2 + length - 1]
                if size + len(part) > PIECE:
                    flush()
                    size = 0
                held.append((row, at, part))
                size += len(part)
        flush()
        if not found:
            continue
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        order = np.lexsort((columns[3], columns[2], columns[1]))
        arrays = {name: c[order].astype(kind) for (name, kind), c in zip(RUNS.items(), columns, strict=True)}
        again = np.append(False, arrays["content"][1:] == arrays["content"][:-1]) if len(order) else np.zeros(0, bool)
        yield pack({n: a[~again] for n, a in arrays.items()}, arrays["key"][~again], buckets)
        if again.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1], pa.int32()), *(pa.array([a[again].tobytes()]) for a in arrays.values())], names=["bucket", *RUNS])


RANGES = "row long, start long, stop long, key long"


def _ranges(row: np.ndarray, start: np.ndarray, stop: np.ndarray, key: np.ndarray | None = None) -> pa.RecordBatch:
    keys = pa.nulls(len(row), pa.int64()) if key is None else pa.array(key.view(np.int64), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(row, pa.int64()), pa.array(start, pa.int64()), pa.array(stop, pa.int64()), keys],
                                      names=["row", "start", "stop", "key"])


def _sort_out(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Ranges of runs that repeat an earlier run (without key), and of those that
    share an anchor with a different run (with its key). Buckets below 0 only hold repeats."""
    for bucket, a in unpack(batches, RUNS):
        if bucket < 0:
            yield _ranges(a["row"], a["start"], a["start"].astype(np.int64) + a["starts"] + length - 1)
            continue
        order = np.lexsort((a["start"], a["row"], a["content"], a["key"]))
        a = {n: v[order] for n, v in a.items()}
        stop = a["start"].astype(np.int64) + a["starts"] + length - 1
        same_key = np.append(False, a["key"][1:] == a["key"][:-1])
        again = same_key & np.append(False, a["content"][1:] == a["content"][:-1])
        yield _ranges(a["row"][again], a["start"][again], stop[again])
        lead = np.flatnonzero(~again)
        key = a["key"][lead]
        twin = np.append(False, key[1:] == key[:-1])
        lead = lead[twin | np.append(twin[1:], False)]
        yield _ranges(a["row"][lead], a["start"][lead], stop[lead], a["key"][lead])


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Larsson-Sadakane refinement: ranks by the first h symbols give those by 2h,
    and suffixes that are alone with their rank are not sorted again."""
    size = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.zeros(size + 1, np.int64)

    def number(places: np.ndarray, keys: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank by the last place of each group; the suffixes that still share one."""
        last = np.append(keys[1:] != keys[:-1], True)
        group = np.cumsum(np.append(0, last[:-1]))
        rank[places] = at[np.flatnonzero(last)][group] + 1
        return np.bincount(group)[group] > 1

    at = np.arange(size)
    open_ = number(order, symbols[order], at)
    h = 1
    while open_.any():
        at = at[open_]
        places = order[at]
        keys = (rank[places] << 32) | rank[np.minimum(places + h, size)]
        inner = np.argsort(keys, kind="stable")
        places, keys = places[inner], keys[inner]
        order[at] = places
        open_ = number(places, keys, at)
        h *= 2
    return order


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many symbols each suffix shares with the one before it in ``order``.

    By Kasai's rule a suffix shares one symbol less than the suffix that starts one
    symbol earlier if their predecessors are neighbours too; only the others are compared.
    """
    size = len(symbols)
    before = np.full(size, -1, np.int64)
    before[order[1:]] = order[:-1]
    apart = np.append(True, (before[1:] != before[:-1] + 1) | (before[:-1] < 0) | (symbols[:-1] != symbols[before[:-1]]))
    compared = np.flatnonzero(apart)
    shared = np.zeros(size, np.int64)
    padded = np.append(symbols, [-1])
    left = compared[before[compared] >= 0]
    while len(left):
        equal = padded[np.minimum(left + shared[left], size)] == padded[np.minimum(before[left] + shared[left], size)]
        left = left[equal]
        shared[left] += 1
    source = compared[np.cumsum(apart) - 1]
    shared = np.maximum(shared[source] - (np.arange(size) - source), 0)
    return shared[order]


def repeats_of_shard(data: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, group) of all string starts of a shard, sorted; equal strings share a group.

    ``data`` holds texts of the given sizes one after another. Each ends with a
    symbol of its own, so no common prefix crosses an end.
    """
    ends = np.cumsum(sizes)
    symbols = np.insert(data.astype(np.int64) + len(sizes), ends, np.arange(len(sizes)))
    # Positions in data, and -1 for the ends.
    origin = np.insert(np.arange(len(data)), ends, -1)
    order = suffix_array(symbols)
    shared = common_prefixes(symbols, order)
    group = np.cumsum(shared < length)
    left = np.repeat(ends, sizes) - np.arange(len(data))
    starts = (origin[order] >= 0) & (left[origin[order]] >= length)
    return origin[order][starts], group[starts]


def _sort_shards(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Ranges of the strings that also start earlier, from the texts of each bucket."""
    for _, a in unpack(batches, TEXTS):
        sizes = a["size"].astype(np.int64)
        ends = np.cumsum(sizes)
        cuts = np.searchsorted(ends, np.arange(SHARD, ends[-1] + SHARD, SHARD)).clip(max=len(sizes) - 1) + 1
        prints, rows, starts = [], [], []
        first = 0
        for cut in np.unique(cuts):
            begin, end = ends[first] - sizes[first], ends[cut - 1]
            data, own = a["text"][begin:end], sizes[first:cut]
            place, group = repeats_of_shard(data, own, length)
            text = np.searchsorted(np.cumsum(own), place, "right")
            row, start = a["row"][first:cut][text], a["start"][first:cut][text] + place - (np.cumsum(own) - own)[text]
            order = np.lexsort((start, row, group))
            row, start, place, group = row[order], start[order], place[order], group[order]
            again = np.append(False, group[1:] == group[:-1]) if len(group) else np.zeros(0, bool)
            yield _merged(row[again], start[again], length)
            prints.append(gram_hashes(data, length)[place[~again]] if len(place) else np.zeros(0, np.uint64))
            rows.append(row[~again])
            starts.append(start[~again])
            first = cut
        yield from _merge_shards(prints, rows, starts, length)


def _merge_shards(prints, rows, starts, length: int) -> Iterator[pa.RecordBatch]:
    """Merge the distinct strings of several shards: each shard's are looked up by
    binary search among those so far, and of two equal ones the later start goes."""
    seen: tuple[np.ndarray, ...] | None = None
    for own in zip(prints, rows, starts, strict=True):
        order = np.argsort(own[0], kind="stable")
        own = tuple(c[order] for c in own)
        if seen is None:
            seen = own
            continue
        at = np.searchsorted(seen[0], own[0]).clip(max=max(0, len(seen[0]) - 1))
        met = np.flatnonzero(seen[0][at] == own[0]) if len(seen[0]) else np.zeros(0, np.int64)
        old = at[met]
        later = (own[1][met] > seen[1][old]) | ((own[1][met] == seen[1][old]) & (own[2][met] > seen[2][old]))
        yield _merged(np.where(later, own[1][met], seen[1][old]), np.where(later, own[2][met], seen[2][old]), length)
        seen[1][old], seen[2][old] = (np.where(later, seen[c][old], own[c][met]) for c in (1, 2))
        new = np.ones(len(own[0]), bool)
        new[met] = False
        spot = np.searchsorted(seen[0], own[0][new])
        seen = tuple(np.insert(s, spot, o[new]) for s, o in zip(seen, own, strict=True))


def _merged(row: np.ndarray, start: np.ndarray, length: int) -> pa.RecordBatch:
    """Ranges of repeated strings; strings that start next to each other become one range."""
    if not len(row):
        return _ranges(row, start, start)
    order = np.lexsort((start, row))
    row, start = row[order].astype(np.int64), start[order].astype(np.int64)
    first = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(start) > 1)))
    last = np.append(first[1:], len(row)) - 1
    return _ranges(row[first], start[first], start[last] + length)


def repeated_ranges(docs: DataFrame, length: int = 100) -> DataFrame:
    """(row, ranges) of the documents that hold repeated strings: start and stop in bytes.

    ``docs`` has row, the order of the documents, and text. A byte is in a range
    when a string of ``length`` bytes that covers it also starts earlier in the corpus.
    Ranges of a row may touch or overlap.
    """
    buckets = 2 * partitions_of(docs)
    data = docs.select("row", F.col("text").cast("binary").alias("text"))
    packed = data.mapInArrow(lambda b: _corpus_runs(b, length, buckets), packed_schema(RUNS))
    spread = F.when(F.col("bucket") < 0, -1 - F.pmod(F.crc32("start"), F.lit(buckets))).otherwise(F.col("bucket"))
    ranges = materialize(by_bucket(packed.withColumn("bucket", spread.cast("int")), buckets)
                         .mapInArrow(lambda b: _sort_out(b, length), RANGES))
    asked = (ranges.where("key is not null").groupBy("row")
             .agg(F.collect_list(F.struct("start", "stop", "key")).alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows, starts, sizes, texts = [], [], [], [], []
            for row, text, wanted in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for run in wanted:
                    keys.append(run["key"])
                    rows.append(row)
                    starts.append(run["start"])
                    texts.append(text[run["start"]:run["stop"]])
                    sizes.append(len(texts[-1]))
            if not keys:
                continue
            bucket = (np.array(keys, np.int64).view(np.uint64) >> np.uint64(7)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(bucket[part[0]])], pa.int32()), pa.array([np.array(rows, "<i8")[part].tobytes()]),
                     pa.array([np.array(starts, "<u4")[part].tobytes()]), pa.array([np.array(sizes, "<u2")[part].tobytes()]),
                     pa.array([b"".join(texts[i] for i in part)])], names=["bucket", *TEXTS])

    texts = data.join(asked, "row").mapInArrow(cut, packed_schema(TEXTS))
    partial = by_bucket(texts, buckets).mapInArrow(lambda b: _sort_shards(b, length), RANGES)
    return (ranges.where("key is null").unionByName(partial).groupBy("row")
            .agg(F.collect_list(F.struct("start", "stop")).alias("ranges")))


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Every document without the bytes of strings that start earlier in the corpus.

    ``docs`` has row (the order of the documents), doc_id and text. Returns row, doc_id,
    n_bytes, n_removed, n_spans (removed runs), kept_sha256 (of the bytes that stay) and text:
    what stays, without characters that lost some of their bytes. Null texts count as
    empty; a repeated document loses what the first one has. Further columns of ``docs``
    follow as they are; they may not have the names of the results.
    """
    others = [c for c in docs.columns if c not in ("row", "doc_id", "text")]
    names = ["row", "doc_id", *others, "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts_of(batches, 1024):
            out = []
            for data, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
                data, kept, at, spans, reach = data or b"", [], 0, 0, -1
                for start, stop in sorted((r["start"], r["stop"]) for r in ranges or []):
                    spans += start > reach
                    kept.append(data[at:max(at, start)])
                    at, reach = max(at, stop), max(reach, stop)
                rest = b"".join([*kept, data[at:]])
                out.append((len(data), len(data) - len(rest), spans, hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "ignore")))
            columns = list(zip(*out, strict=True)) or [()] * 5
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2 + len(others)], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=names)

    joined = docs.join(repeated_ranges(docs, length), "row", "left")
    schema = docs.select("row", "doc_id", *others).schema
    for name, kind in zip(names[-5:], ("long", "long", "long", "string", "string"), strict=True):
        schema = schema.add(name, kind)
    return joined.select("row", "doc_id", *others, F.col("text").cast("binary"), "ranges").mapInArrow(remove, schema)
