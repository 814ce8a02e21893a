"""Packing tokenized documents into training sequences of a fixed length.

Which documents share a sequence depends on their lengths only, so the plan is
made for the histogram of lengths, which has as many rows as a sequence has
tokens however many documents there are. Documents of one length are then
numbered across the cluster and take the places that the plan holds for them.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samebytes.llm.rows import parts_of
from samebytes.llm.tokens import encoder
from samebytes.session import materialize


class Places(NamedTuple):
    """Room for ``items`` documents of one length, numbered from ``first``:
    ``each`` of them in every sequence from ``sequence`` on, from ``start`` there."""

    length: int
    first: int
    items: int
    each: int
    sequence: int
    start: int


def plan_places(histogram: Mapping[int, int], capacity: int) -> list[Places]:
    """Places for all documents of a histogram {length: documents}, in few sequences.

    Longest first, each document goes where the least room stays free. Of those
    above a third of the capacity at most two fit in one sequence, so this
    matches them greedily in pairs; shorter ones then fill the remaining gaps.
    Equal sequences are handled as one range, so the work depends on the
    number of different lengths.
    """
    places: list[Places] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: ranges (first sequence, how many)
    used = 0

    def fill(length: int, first: int, items: int, room: int, start: int, bins: int) -> int:
        """Put up to ``items`` documents in a range of equal sequences; how many went in."""
        each = min(room // length, items)
        whole = min(bins, items // each)
        placed = whole * each
        places.append(Places(length, first, placed, each, start, capacity - room))
        gaps[room - each * length].append((start, whole))
        rest = min(items - placed, each) if whole < bins else 0
        if rest:
            places.append(Places(length, first + placed, rest, rest, start + whole, capacity - room))
            gaps[room - rest * length].append((start + whole, 1))
            placed, whole = placed + rest, whole + 1
        if whole < bins:
            gaps[room].append((start + whole, bins - whole))
        return placed

    for length in sorted(histogram, reverse=True):
        first, items = 0, histogram[length]
        room = length
        while items and room < capacity:
            if gaps.get(room):
                start, bins = gaps[room].pop()
                placed = fill(length, first, items, room, start, bins)
                first, items = first + placed, items - placed
            else:
                room += 1
        if items:
            bins = -(-items // (capacity // length))
            fill(length, first, items, capacity, used, bins)
            used += bins
    return places


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int = 0,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of each document and ``end_id``, cut into pieces of ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids_crc32 (of the ids as little-endian
    32-bit integers), and part and nth: the task that made the piece, and its
    number there among the pieces of its length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        closing = np.array([end_id], np.int32)
        for batch in parts_of(batches, 1024):
            rows: list[tuple[int, int, int, int, int, int]] = []
            for i, ids in enumerate(encoder(shared.value).encode(batch.column(1).to_pylist())):
                ids = np.concatenate([ids, closing]).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start:start + capacity]
                    rows.append((i, piece, start, len(own), zlib.crc32(own.tobytes()), seen[len(own)]))
                    seen[len(own)] += 1
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(columns[0]), columns[1].cast(pa.int32()), *columns[2:5],
                 pa.array([part] * len(rows), pa.int32()), columns[5]],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, nth long")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document with the sequence and the place it is packed in.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset. Null and
    empty texts still take one token, ``end_id``; repeated rows are packed as
    often as they come; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = materialize(token_pieces(docs, vocabulary, capacity, end_id, doc_id, text))
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).cache()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(
        plan_places(histogram, capacity),
        "length long, first long, items long, each long, sequence long, begin long")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    at = F.col("number") - F.col("first")
    return (pieces.join(earlier, ["length", "part"]).withColumn("number", F.col("earlier") + F.col("nth"))
            .join(F.broadcast(places), "length")
            .where((at >= 0) & (at < F.col("items")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.floor(at / F.col("each"))).alias("sequence_id"),
                    (F.col("begin") + at % F.col("each") * F.col("length")).alias("offset")))
