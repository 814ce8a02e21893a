"""Exact nearest neighbours by inner product, in tiles of a matrix product."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samebytes.session import materialize

# Up to here a double holds every integer, so sums of products stay exact.
EXACT = 2.0**53


def quantized(vectors: DataFrame, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, values): each component x as floor(scale * x).

    Null vectors, vectors with a null or non-finite component and rows without
    an id are left out. Of rows that share an id the smallest vector counts.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & ~bad)
            .select(F.col(vec_id).cast("long").alias("vec_id"),
                    F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double")).alias("values"))
            .groupBy("vec_id").agg(F.min("values").alias("values")))


def _blocks(vectors: DataFrame, rows: int, prefix: str) -> DataFrame:
    """The vectors as matrices of up to ``rows`` rows, one matrix a row, all of one width."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}

        def block(width: int) -> pa.RecordBatch:
            own = sorted(held.pop(width), key=lambda x: x[0])
            ids, matrix = np.array([i for i, _ in own], "<i8"), np.array([v for _, v in own], "<f8").reshape(len(own), width)
            return pa.RecordBatch.from_arrays(
                [pa.array([width], pa.int32()), pa.array([ids.tobytes()]), pa.array([matrix.tobytes()])],
                names=["width", f"{prefix}_ids", f"{prefix}_matrix"])

        for batch in batches:
            values = batch.column(1)
            flat, ends = values.flatten().to_numpy(zero_copy_only=False), np.cumsum(values.value_lengths().to_numpy())
            start = 0
            for vec_id, end in zip(batch.column(0).to_pylist(), ends, strict=True):
                own = held.setdefault(int(end - start), [])
                own.append((vec_id, flat[start:end]))
                if len(own) == rows:
                    yield block(int(end - start))
                start = end
        for width in list(held):
            yield block(width)

    return vectors.select("vec_id", "values").mapInArrow(gather, f"width int, {prefix}_ids binary, {prefix}_matrix binary")


def _matrix(ids: bytes, values: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, "<i8"), np.frombuffer(values, "<f8").reshape(len(ids) // 8, width)


def best_of_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, shard: np.ndarray,
                 k: int) -> Iterator[tuple[int, int, int]]:
    """(query, vec_id, score) of each query's ``k`` best rows in one shard, whose ids ascend."""
    if not queries.shape[1]:
        scores = np.zeros((len(queries), len(shard)))
    elif np.abs(queries).max() * np.abs(shard).max() * queries.shape[1] * len(shard) < EXACT:
        scores = queries @ shard.T
    else:  # too large for doubles: whole numbers of any size
        scores = queries.astype(object).dot(shard.astype(object).T)
        scores = np.array([[int(x) for x in row] for row in scores], object)
    # One number holds both parts of the order: the score, then the smaller id.
    rank = scores * len(shard) + np.arange(len(shard))[::-1]
    own = np.searchsorted(ids, query_ids).clip(max=len(ids) - 1)
    shared = ids[own] == query_ids
    count = min(k + 1, len(shard))
    if rank.dtype == object:
        top = np.array([sorted(range(len(shard)), key=lambda j: -row[j])[:count] for row in rank])
    else:
        top = np.argpartition(rank, len(shard) - count, axis=1)[:, len(shard) - count:]
    order = np.argsort(-np.take_along_axis(rank, top, 1), axis=1)
    top = np.take_along_axis(top, order, 1)
    for q, row in enumerate(top):
        chosen = [j for j in row if not (shared[q] and j == own[q])][:k]
        for j in chosen:
            yield int(query_ids[q]), int(ids[j]), min(max(int(scores[q, j]), -2**63), 2**63 - 1)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, query_rows: int = 1024, shard_rows: int = 4096,
          fan_in: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` other rows with the
    highest inner product, ties to the smaller id.

    ``vectors`` has vec_id and values, each id once; ``is_query`` picks the
    queries. Rows are compared with rows of the same width. Queries and rows
    meet in blocks; each tile keeps a query's best ``k`` rows, and
    the lists of up to ``fan_in`` tasks are merged at a time. A score outside
    the range of a long is returned as the nearest long.
    """
    vectors = materialize(vectors)
    queries = vectors.where(is_query)
    queries = materialize(_blocks(queries.repartition(-(-max(1, queries.count()) // query_rows)), query_rows, "query"))
    shards = materialize(_blocks(vectors, shard_rows, "row").withColumn("shard", F.spark_partition_id()))
    lists = (shards.agg(F.max("shard")).first()[0] or 0) + 1
    # Every task's shards meet their own copy of the queries, so tiles spread over as many tasks.
    tiles = shards.join(queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(lists - 1)))), ["shard", "width"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in range(batch.num_rows):
                shard, width, ids, rows, query_ids, of_queries = (c[tile].as_py() for c in batch.columns)
                found = list(best_of_tile(*_matrix(query_ids, of_queries, width), *_matrix(ids, rows, width), k))
                columns = [pa.array(c, pa.int64()) for c in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 3
                yield pa.RecordBatch.from_arrays([*columns, pa.array([shard] * len(found), pa.int32())],
                                                 names=["query_id", "vec_id", "score", "shard"])

    best = tiles.select("shard", "width", "row_ids", "row_matrix", "query_ids", "query_matrix").mapInArrow(
        search, "query_id long, vec_id long, score long, shard int")
    order = [F.desc("score"), F.asc("vec_id")]
    while lists > fan_in:
        best = best.withColumn("shard", F.floor(F.col("shard") / fan_in))
        best = (best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "shard").orderBy(*order)))
                .where(F.col("rank") <= k).drop("rank"))
        lists = -(-lists // fan_in)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
