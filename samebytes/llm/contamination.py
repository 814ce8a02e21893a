"""Benchmark items that leaked into documents, by MinHash containment search.

A short item inside a long document shares few of the document's shingles, so
whole documents can't be compared by MinHash. Items are therefore partitioned by
size, and for each partition documents are seen as windows of twice that size, one
beginning at every multiple of it: an item's passage lies whole in some window, with at
least about a quarter of that window's shingles. Candidates share a bin's smallest
hash with an item; each is then verified by the exact share of the item's shingles.
An item of one shingle is looked up as it is.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from samebytes.llm.shingles import WordHashes, shingle_hashes
from samebytes.session import materialize

BINS = 64


class Item(NamedTuple):
    """A benchmark item: the width of its shingles in words, their distinct hashes in order, and
    the smallest one of each bin."""

    item_id: Any
    width: int
    shingles: np.ndarray
    smallest: np.ndarray


def smallest_of_bins(shingles: np.ndarray) -> np.ndarray:
    """Of hashes in ascending order, the first one in each bin."""
    _, first = np.unique(shingles % np.uint64(BINS), return_index=True)
    return shingles[first]


class SizePartition:
    """Looks up items whose numbers of shingles round up to the same power of two."""

    def __init__(self, size: int, members: list[tuple[int, np.ndarray]]) -> None:
        self.size = size
        keys = np.concatenate([smallest for _, smallest in members])
        owners = np.repeat([i for i, _ in members], [len(smallest) for _, smallest in members])
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], owners[order]

    def candidates(self, shingles: np.ndarray) -> set[int]:
        """Items that share a bin's smallest hash with one of the document's windows."""
        at = np.minimum(np.searchsorted(self.keys, shingles), len(self.keys) - 1)
        hits = np.flatnonzero(self.keys[at] == shingles)
        if self.size == 1:
            return self._with_keys(np.unique(shingles[hits]))
        found: set[int] = set()
        # Only windows with a hit can match; each position lies in two of them.
        for start in np.unique(np.concatenate([hits // self.size, hits // self.size - 1])) * self.size:
            window = shingles[max(0, start):start + 2 * self.size]
            own = hits[(hits >= start) & (hits < start + 2 * self.size)]
            smallest = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
            np.minimum.at(smallest, (window % np.uint64(BINS)).astype(np.int64), window)
            keys = np.unique(shingles[own])
            found |= self._with_keys(keys[smallest[(keys % np.uint64(BINS)).astype(np.int64)] == keys])
        return found

    def _with_keys(self, keys: np.ndarray) -> set[int]:
        first, last = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        return {int(i) for a, b in zip(first, last, strict=True) for i in self.owners[a:b]}


class ItemIndex:
    """A block of items by the width of their shingles and by size."""

    def __init__(self, items: list[Item]) -> None:
        self.items = items
        groups: dict[tuple[int, int], list[tuple[int, np.ndarray]]] = defaultdict(list)
        for i, item in enumerate(items):
            groups[item.width, 1 << (len(item.shingles) - 1).bit_length()].append((i, item.smallest))
        self.partitions: dict[int, list[SizePartition]] = defaultdict(list)
        for (width, size), members in sorted(groups.items()):
            self.partitions[width].append(SizePartition(size, members))

    def matches(self, table: WordHashes, text: bytes | None, least: float) -> Iterator[tuple[int, float]]:
        """(position in the block, containment) of the items of which the text holds enough."""
        for width, partitions in self.partitions.items():
            shingles = shingle_hashes(table, text, width)
            if not len(shingles):
                return
            own = np.unique(shingles)
            for i in sorted(set().union(*(p.candidates(shingles) for p in partitions))):
                wanted = self.items[i].shingles
                share = np.isin(wanted, own).sum() / len(wanted)
                if share >= least:
                    yield i, float(share)


def hashed_items(benchmark: DataFrame, words: int = 5) -> DataFrame:
    """item_id, width, shingles and smallest (hashes as bytes) of each different item that has words."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordHashes()
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column(1).to_pylist()):
                shingles = np.unique(shingle_hashes(table, text, words))
                if len(shingles):
                    rows.append((i, min(words, len(text.split())), shingles.tobytes(), smallest_of_bins(shingles).tobytes()))
            at, widths, shingles, smallest = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(widths, pa.int32()),
                 pa.array(shingles, pa.binary()), pa.array(smallest, pa.binary())], names=["item_id", "width", "shingles", "smallest"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", F.col("text").cast("binary")).distinct().mapInArrow(
        hashed, f"item_id {kind}, width int, shingles binary, smallest binary")


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.75, words: int = 5,
                 block: int = 20_000) -> DataFrame:
    """(doc_id, item_id, containment) for each benchmark item and document that holds it.

    A document holds an item when it has at least ``least`` of the item's different
    shingles of ``words`` words, in any case. An item with fewer words is one shingle of
    its own length, which a document holds anywhere in its text. Null and empty texts match
    nothing; repeated items and documents match as one. Tasks hash the items; the hashes go
    to the executors in blocks of ``block`` items, so any number of items can be searched.
    """
    spark = docs.sparkSession
    items = materialize(hashed_items(benchmark, words))
    blocks = items.withColumn("block", F.pmod(F.xxhash64("item_id", "shingles"), F.lit(-(-max(1, items.count()) // block))))
    kind = benchmark.schema["item_id"].dataType
    found = None
    for number in sorted(r["block"] for r in blocks.select("block").distinct().collect()):
        rows = [Item(r["item_id"], r["width"], np.frombuffer(r["shingles"], np.uint64), np.frombuffer(r["smallest"], np.uint64))
                for r in blocks.where(F.col("block") == number).toLocalIterator()]
        part = _search(docs, spark.sparkContext.broadcast(ItemIndex(rows)), least, kind)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.where("false").select("doc_id", F.lit(None).cast(kind).alias("item_id"), F.lit(None).cast("double").alias("containment"))
    return found.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def _search(docs: DataFrame, index: Any, least: float, item_kind: Any) -> DataFrame:
    item_type = to_arrow_type(item_kind)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordHashes()
        for batch in batches:
            rows = [(i, index.value.items[item].item_id, share) for i, text in enumerate(batch.column(1).to_pylist())
                    for item, share in index.value.matches(table, text, least)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([r[0] for r in rows], pa.int64())), pa.array([r[1] for r in rows], item_type),
                 pa.array([r[2] for r in rows], pa.float64())], names=["doc_id", "item_id", "containment"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        search, f"doc_id {kind}, item_id {item_kind.simpleString()}, containment double")
