"""Documents that share most of their word shingles, by a prefix-filtered join.

Two sets can only be similar enough if their prefixes meet: the first quarter
of each in an order that all sets share. The order puts frequent shingles last, so few
unrelated documents meet. Shingles that are frequent all the same are indexed in
pairs, for which prefixes are one shingle longer; rare ones are indexed singly.
Documents that meet are candidates. Small sketches rule most of them out for
certain, and the others are verified by their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samebytes.llm.groups import ENTRIES, describe, distinct_sets, frequent_shingles, linked_documents, meeting, signature
from samebytes.llm.rows import pack, packed_schema, partitions_of, parts_of
from samebytes.llm.shingles import WordHashes, mixed, shingle_hashes
from samebytes.session import materialize

# Sets up to this size index pairs of frequent shingles, larger ones single frequent
# shingles, and those up to a third larger both, so that similar sets always meet.
PAIRED = 120
TOP = np.uint64(1 << 63)


def index_keys(shingles: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int]:
    """The keys under which a set of shingles is indexed for a similarity of 3/4, and
    how many of its shingles are frequent, from 0 to 255: of near copies the one that
    the others were made from has most."""
    size, often = len(shingles), np.zeros(0, bool)
    if size < 2:
        return np.zeros(0, np.uint64), 0
    place = shingles >> np.uint64(1)
    if len(frequent):
        at = np.searchsorted(frequent, shingles).clip(max=len(frequent) - 1)
        often = frequent[at] == shingles
        place[often] = TOP | (np.minimum(counts[at[often]], 2**31 - 1).astype(np.uint64) << np.uint64(32)) | (
            shingles[often] & np.uint64(2**32 - 1))
    share = 255 * int(often.sum()) // size
    prefix = np.sort(place)[:size - (3 * size + 3) // 4 + 2]
    rare, often = prefix[prefix < TOP], prefix[prefix >= TOP]
    keys = [rare]
    if size > PAIRED:
        keys.append(often)
    if size <= PAIRED * 4 // 3 + 1:
        left, right = np.triu_indices(len(often), 1)
        keys.append(mixed(often[left] * np.uint64(0x9E3779B97F4A7C15) + mixed(often[right])))
    return np.concatenate(keys), share


def meeting_groups(docs: DataFrame, words: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(gid, sig, size, common): the sets that meet under some key, as groups of two or more."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    buckets = 2 * partitions_of(docs)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordHashes()
        for batch in parts_of(batches):
            seen: set[int] = set()
            keys, shares, sigs, sizes = [], [], [], []
            for text in batch.column(0):
                own = np.unique(shingle_hashes(table, text.as_py(), words))
                sig = signature(own)
                if sig not in seen:
                    seen.add(sig)
                    found, share = index_keys(own, *shared.value)
                    keys.append(found)
                    shares.append(share)
                    sigs.append(sig)
                    sizes.append(len(own))
            if keys:
                each = [len(k) for k in keys]
                flat = np.concatenate(keys)
                yield pack({"key": flat, "sig": np.repeat(np.array(sigs, "<i8"), each),
                            "size": np.repeat(np.array(sizes, "<u4"), each),
                            "common": np.repeat(np.array(shares, "<u1"), each)}, mixed(flat), buckets)

    return meeting(docs.select(F.col("text").cast("binary")).mapInArrow(index, packed_schema(ENTRIES)), buckets)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """(row, doc_id, n_shingles, component, component_id, n_copies) for every document.

    ``docs`` has row (distinct numbers), doc_id and text. Documents link when their sets of
    shingles share ``percent`` (75 or more) of a hundred of their union; component_id is the smallest doc_id that links reach, and component a
    number of the group itself. n_copies counts the documents with the same set, the document
    included. Documents without words have 0 shingles, link with nothing and have no
    component. Rows that share an id count as documents of their own.
    """
    described = materialize(describe(docs, words))
    classes = materialize(distinct_sets(described))
    frequent = frequent_shingles(described, classes.count())
    groups = materialize(meeting_groups(docs, words, frequent))
    return linked_documents(described, classes, groups, docs, words, percent)
