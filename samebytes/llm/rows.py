"""Helpers that the corpus operators share: row order and packed arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samebytes.session import materialize


def documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The two columns that the operators read, and the row order."""
    return with_row(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))


def with_row(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and others) with ``row``: a distinct long that orders them.

    That is the id itself where ids are distinct. Where some repeat or are missing, rows
    are numbered by id and then text, missing ids first.
    """
    total, known, distinct = docs.agg(F.count(F.lit(1)), F.count("doc_id"), F.count_distinct("doc_id")).first()
    if total == known == distinct:
        return docs.withColumn("row", F.col("doc_id").cast("long"))
    return materialize(docs.orderBy("doc_id", "text").withColumn("row", F.monotonically_increasing_id()))


def partitions_of(docs: DataFrame) -> int:
    """How many tasks read ``docs``: a measure of its size that needs no job."""
    return max(1, docs.rdd.getNumPartitions())


def parts_of(batches: Iterator[pa.RecordBatch], rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """The batches in parts of up to ``rows`` rows, for work that holds a multiple of its input."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def packed_schema(fields: dict[str, str]) -> str:
    return "bucket int, " + ", ".join(f"{name} binary" for name in fields)


def pack(arrays: dict[str, np.ndarray], keys: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row for each bucket of ``keys``, with the bytes of its part of every array."""
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    present, first = np.unique(bucket[order], return_index=True)
    columns = [pa.array(present, pa.int32())]
    for values in arrays.values():
        parts = np.split(values[order], first[1:]) if len(present) else []
        columns.append(pa.array([p.tobytes() for p in parts], pa.binary()))
    return pa.RecordBatch.from_arrays(columns, names=["bucket", *arrays])


def unpack(batches: Iterator[pa.RecordBatch], fields: dict[str, str]) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """Each bucket with its arrays, from rows sorted by bucket."""
    held: list[list[bytes]] = []
    current = None

    def joined() -> tuple[int, dict[str, np.ndarray]]:
        return current, {name: np.frombuffer(b"".join(column), kind)
                for (name, kind), column in zip(fields.items(), zip(*held, strict=True), strict=True)}

    for batch in batches:
        for bucket, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and bucket != current:
                yield joined()
                held = []
            current = bucket
            held.append(row)
    if held:
        yield joined()


def by_bucket(packed: DataFrame, buckets: int) -> DataFrame:
    """Packed rows with those of one bucket next to each other in one task."""
    return packed.repartition(buckets, "bucket").sortWithinPartitions("bucket")
