"""Near copies by MinHash: sets of word shingles that agree in their smallest hashes.

Many hash functions each pick the smallest hash of a set. Two sets agree in one of them with the
probability of their similarity, so the hashes are compared in bands of several: similar sets agree in
some whole band, and sets that only share common shingles hardly ever do. Sets of few shingles
are found without chance instead, by inverted lists of which each stands in its shortest ones.
Sets that meet either way are confirmed on all their shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samebytes.llm.groups import ENTRIES, describe, distinct_sets, linked_documents, meeting
from samebytes.llm.rows import by_bucket, pack, packed_schema, partitions_of, unpack
from samebytes.llm.shingles import mixed
from samebytes.session import materialize

# One shingle of a small set: its list, and the set with its size.
LISTED = {"key": "<u8", "sig": "<i8", "size": "<u4"}
SHARED = LISTED | {"length": "<u4"}
BANDS, ROWS = 50, 8  # at most so many, and so many hashes in each
AT_ONCE = 256


def banding(percent: int, missed: float = 1e-6) -> tuple[int, int]:
    """How many bands of how many hashes: the widest that a share of ``missed`` of the similar pairs,
    at most, agree in none of."""
    share = min(percent, 99) / 100
    plans = [(ceil(log(missed) / log1p(-share**rows)), rows) for rows in range(1, ROWS + 1)]
    return max((p for p in plans if p[0] <= BANDS), key=lambda p: p[1], default=plans[0])


def band_keys(bands: int, rows: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives a key for each band of a set's smallest hashes."""
    factors = mixed(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    hashes, weights = factors[:bands * rows, None], factors[bands * rows:]

    def keys(shingles: np.ndarray) -> np.ndarray:
        least = np.full(bands * rows, np.iinfo(np.uint64).max)
        for at in range(0, len(shingles), AT_ONCE):
            np.minimum(least, (hashes * shingles[at:at + AT_ONCE]).min(1), out=least)
        return (least * weights).reshape(bands, rows).sum(1, dtype=np.uint64)

    return keys


def in_bands(classes: DataFrame, buckets: int) -> DataFrame:
    """``ENTRIES`` of the sets with band keys, one for each band."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, each = batch.column(2).flatten().to_numpy().view(np.uint64), batch.column(2).value_lengths().to_numpy()
            yield pack({"key": keys, "sig": np.repeat(batch.column(0).to_numpy(), each), "size": np.repeat(batch.column(1).to_numpy().astype("<u4"), each),
                        "common": np.zeros(len(keys), "<u1")}, mixed(keys), buckets)

    return classes.where(F.size("bands") > 0).select("sig", "n_shingles", "bands").mapInArrow(index, packed_schema(ENTRIES))


def shortest_lists(entries: dict[str, np.ndarray], percent: int) -> np.ndarray:
    """Which entries name a list that a set has to stand in, to meet every similar one.

    ``entries`` (``SHARED``) are sorted by sig, then by the length of the list. Lists of one
    set aren't among them, but count as its shortest ones.
    """
    sig, size = entries["sig"], entries["size"].astype(np.int64)
    place = np.arange(len(sig))
    first = np.maximum.accumulate(np.where(np.append(True, sig[1:] != sig[:-1])[:len(sig)], place, 0))
    alone = size - np.bincount(first, minlength=len(sig))[first]
    return place - first < size + (-size * percent // 100) + 1 - alone


def in_lists(classes: DataFrame, percent: int, buckets: int) -> DataFrame:
    """``ENTRIES`` of the small sets, one for each list that they stand in.

    All their shingles are listed once to learn the lengths of the lists. Each
    set then stands in its shortest lists only.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, each = batch.column(2).flatten().to_numpy().view(np.uint64), batch.column(2).value_lengths().to_numpy()
            yield pack({"key": keys, "sig": np.repeat(batch.column(0).to_numpy(), each),
                        "size": np.repeat(batch.column(1).to_numpy().astype("<u4"), each)}, mixed(keys), buckets)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, a in unpack(batches, LISTED):
            _, of, length = np.unique(a["key"], return_inverse=True, return_counts=True)
            shared = length[of] > 1
            a = {name: values[shared] for name, values in a.items()} | {"length": length[of][shared].astype("<u4")}
            yield pack({name: a[name] for name in SHARED}, mixed(a["sig"].view(np.uint64)), buckets)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, a in unpack(batches, SHARED):
            order = np.lexsort((a["key"], a["length"], a["sig"]))
            a = {name: values[order] for name, values in a.items()}
            chosen = shortest_lists(a, percent)
            a["common"] = np.zeros(len(order), "<u1")
            yield pack({name: a[name][chosen] for name in ENTRIES}, mixed(a["key"][chosen]), buckets)

    listed = classes.where(F.size("few") > 0).select("sig", "n_shingles", "few").mapInArrow(index, packed_schema(LISTED))
    shared = by_bucket(listed, buckets).mapInArrow(measure, packed_schema(SHARED))
    return by_bucket(shared, buckets).mapInArrow(choose, packed_schema(ENTRIES))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 75, small: int = 64) -> DataFrame:
    """(row, doc_id, n_shingles, component, component_id, n_copies) for every document.

    ``docs`` has row (distinct numbers), doc_id and text. Documents link when their sets of
    shingles of ``words`` words share ``percent`` (50 or more) of a hundred of their union. component_id is the smallest
    doc_id that links reach, component a number of the group itself, and n_copies counts the
    documents with the same set, the document included. Of the linked pairs, one in a million
    may be overlooked; sets of up to ``small`` shingles are never.

    Null texts and texts without words have 0 shingles, link with nothing and have no
    component. Rows that share an id count as documents of their own.
    """
    keys = band_keys(*banding(percent))
    none, buckets = np.zeros(0, np.uint64), 2 * partitions_of(docs)

    def large(shingles: np.ndarray) -> np.ndarray:  # may be similar to a set that isn't small
        return keys(shingles) if 100 * len(shingles) >= percent * (small + 1) else none

    described = materialize(describe(docs, words, {"few": lambda shingles: shingles if len(shingles) <= small else none, "bands": large}))
    classes = materialize(distinct_sets(described))
    groups = meeting(in_bands(classes, buckets).unionByName(in_lists(classes, percent, buckets)), buckets)
    # Of near copies, the one that the others were made from meets others most often.
    groups = materialize(groups.withColumn("common", F.count(F.lit(1)).over(Window.partitionBy("sig")).cast("int")))
    return linked_documents(described, classes, groups, docs, words, percent)
