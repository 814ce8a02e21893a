"""Sets of word shingles in groups that may hold similar ones: which of them are linked.

Large groups of near copies would give a candidate for every pair of their members.
As only connections matter here, members are first compared with one leader of
their group, the one with most frequent shingles, then with a second one; only pairs that
are still not connected are compared in full. Small sketches rule most candidates out for
certain, and the others are verified by their whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samebytes.config import MAX_BROADCAST_ROWS
from samebytes.llm.components import components, gathered
from samebytes.llm.rows import by_bucket, parts_of, unpack
from samebytes.llm.shingles import WordHashes, mixed, shingle_hashes
from samebytes.session import materialize

# A shingle is frequent when more than one set in so many has it.
FREQUENT = 500
ENTRIES = {"key": "<u8", "sig": "<i8", "size": "<u4", "common": "<u1"}
SKETCH = 1024  # bits of the smallest sketch
FIRST_GROUPS = 8  # groups of a document that tell whether two members met before


def signature(shingles: np.ndarray) -> int:
    """A number that stands for a set of shingles (sorted)."""
    total = mixed(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(np.int64(mixed(np.array([total]))[0].view(np.int64)))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of many classes of shingles whether the set has an odd number of them.

    The sketches of two sets differ in no more bits than the sets in shingles. There is
    a power of two of classes, at least as many as shingles; the two halves of a sketch
    combine by exclusive or into the sketch of half the classes.
    """
    bits = max(SKETCH, 1 << int(len(shingles)).bit_length())
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) % 2
    return np.packbits(odd.astype(bool)).view("<i8")


def describe(docs: DataFrame, words: int, keys: dict[str, Callable[[np.ndarray], np.ndarray]] | None = None) -> DataFrame:
    """(row, doc_id, n_shingles, sig, sketch) of each document, and rows without sig that
    hold the shingles that are frequent in one batch, with their counts.

    Each of ``keys`` adds an array column: what its function makes of a set of shingles."""
    keys = keys or {}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordHashes()
        names = ["row", "doc_id", "n_shingles", "sig", "sketch", *keys, "shingles", "counts"]
        for batch in parts_of(batches):
            sets: dict[int, np.ndarray] = {}
            sizes, sigs, sketches, made = [], [], [], {name: [] for name in keys}
            for text in batch.column(2):
                own = np.unique(shingle_hashes(table, text.as_py(), words))
                for name, make in keys.items():
                    made[name].append(make(own).view(np.int64))
                sketches.append(sketch(own))
                sizes.append(len(own))
                sigs.append(signature(own))
                sets.setdefault(sigs[-1], own)
            shingles, counts = np.unique(np.concatenate(list(sets.values()) or [np.zeros(0, np.uint64)]), return_counts=True)
            often = counts >= max(3, len(sets) // FREQUENT)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(sigs, pa.int64()), pa.array(sketches, longs),
                 *(pa.array(m, longs) for m in made.values()), pa.nulls(len(sizes), pa.binary()), pa.nulls(len(sizes), pa.binary())], names=names)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, batch.schema.field(0).type), pa.nulls(1, batch.schema.field(1).type), pa.nulls(1, pa.int64()),
                 pa.nulls(1, pa.int64()), pa.nulls(1, longs), *(pa.nulls(1, longs) for _ in keys), pa.array([shingles[often].tobytes()]), pa.array([counts[often].astype("<i8").tobytes()])],
                names=names)

    longs, kind = pa.list_(pa.int64()), docs.schema["doc_id"].dataType.simpleString()
    return docs.select("row", "doc_id", F.col("text").cast("binary")).mapInArrow(
        read, f"row long, doc_id {kind}, n_shingles long, sig long, sketch array<long>, {''.join(f'{name} array<long>, ' for name in keys)}shingles binary, counts binary")


def distinct_sets(described: DataFrame) -> DataFrame:
    """(sig, row, first_id, n_copies, n_shingles, sketch) of each different set, and its keys."""
    same = [c for c in described.columns if c not in ("row", "doc_id", "sig", "shingles", "counts")]
    return described.where("n_shingles > 0").groupBy("sig").agg(
        F.min("row").alias("row"), F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n_copies"),
        *(F.any_value(c).alias(c) for c in same))


def frequent_shingles(described: DataFrame, sets: int) -> tuple[np.ndarray, np.ndarray]:
    """(shingle, count) of the shingles that more than one set in ``FREQUENT`` has, sorted.

    There are at most ``FREQUENT`` times as many as a set has shingles on average,
    whatever the number of documents. They only decide the order of prefixes: a wrong
    count costs time, never a link.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shingles, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(shingles, "<i8")), pa.array(np.frombuffer(counts, "<i8"))], names=["shingle", "n"])

    found = (described.where("shingles is not null").select("shingles", "counts").mapInArrow(spread, "shingle long, n long")
             .groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") > max(3, sets // FREQUENT)).toArrow())
    shingles, counts = found["shingle"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], counts[order]


def meeting(packed: DataFrame, buckets: int) -> DataFrame:
    """(gid, sig, size, common): the sets that meet under some key, as groups of two or more.
    ``packed`` holds ``ENTRIES`` by bucket of their key."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, a in unpack(batches, ENTRIES):
            order = np.lexsort((a["sig"], a["key"]))
            key, sig, size, common = (a[n][order] for n in ENTRIES)
            new_key = np.append(True, key[1:] != key[:-1]) if len(key) else np.zeros(0, bool)
            once = new_key | np.append(True, sig[1:] != sig[:-1]) if len(key) else new_key
            key, sig, size, common = key[once], sig[once], size[once], common[once]
            start = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
            count = np.diff(np.append(start, len(key)))
            # Near copies meet under many keys: one group for each set of members is enough.
            gid = np.add.reduceat(mixed(sig.view(np.uint64)), start) if len(start) else np.zeros(0, np.uint64)
            _, first = np.unique(gid, return_index=True)
            keep = np.zeros(len(start), bool)
            keep[first] = count[first] > 1
            member = np.repeat(keep, count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(gid, count)[member].view(np.int64)), pa.array(sig[member]), pa.array(size[member].astype(np.int64)),
                 pa.array(common[member].astype(np.int32))], names=["gid", "sig", "size", "common"])

    return by_bucket(packed, buckets).mapInArrow(meet, "gid long, sig long, size long, common int").distinct()


def near_in_groups(members: DataFrame, classes: DataFrame, percent: int, block: int = 2048) -> DataFrame:
    """The pairs (a, b) of members of one group that are not connected yet and that their
    sketches don't rule out.

    Sketches are compared inside the tasks, so only the pairs that pass become rows. Near copies
    meet in many groups; a pair is left to the first of them as far as the first groups of its
    members tell. Groups of more than ``block`` members are split, and each pair of parts is a task's work.
    """
    split = members.groupBy("gid").agg(F.ceil(F.count(F.lit(1)) / block).alias("parts"), F.min("component").alias("low"),
                                       F.max("component").alias("high")).where("low <> high").select("gid", "parts")
    own = F.pmod(F.xxhash64("sig"), "parts")
    members = members.select("gid", "sig", "component").join(split, "gid")
    first = members.groupBy("sig").agg(F.slice(F.sort_array(F.collect_list("gid")), 1, FIRST_GROUPS).alias("first"))
    placed = (members
              .select("gid", "sig", "component", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
              .select("gid", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "sig", "component")
              .join(classes.select("sig", "n_shingles", "sketch").join(first, "sig"), "sig"))

    def pairs_of(gid: int, rows: list[tuple]) -> Iterator[tuple[int, int]]:
        by_width: dict[int, list[tuple]] = {}
        for row in rows:
            by_width.setdefault(len(row[3]), []).append(row)
        for width, left in by_width.items():
            right = left + by_width.get(2 * width, [])
            earlier = [{g for g in r[4] if g < gid} for r in right]
            bits = np.array([r[3] if len(r[3]) == width else r[3][:width] ^ r[3][width:] for r in right]).view(np.uint64)
            sig, component, size = (np.array([r[c] for r in right]) for c in range(3))
            for n in range(len(left)):
                most = (size[n + 1:] + size[n]) * (100 - percent)
                differ = np.bitwise_count(bits[n + 1:] ^ bits[n]).sum(1, dtype=np.int64) * (100 + percent)
                for m in (n + 1 + np.flatnonzero((differ <= most) & (component[n + 1:] != component[n]))).tolist():
                    if earlier[n].isdisjoint(earlier[m]):
                        yield min(int(sig[n]), int(sig[m])), max(int(sig[n]), int(sig[m]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        current, found = (None,), set()

        def out() -> pa.RecordBatch:
            columns = list(zip(*found, strict=True)) or [(), ()]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b"])

        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True)
            sketches = batch.column(6)
            flat, ends = sketches.flatten().to_numpy(), np.cumsum(sketches.value_lengths().to_numpy())
            values = zip(*(batch.column(c).to_pylist() for c in (3, 4, 5)), np.split(flat, ends[:-1]),
                         batch.column(7).to_pylist(), strict=True)
            for key, value in zip(keys, values, strict=True):
                if key != current:
                    found.update(pairs_of(current[0], held))
                    held, current = [], key
                    if len(found) > 100_000:
                        yield out()
                        found = set()
                held.append(value)
        found.update(pairs_of(current[0], held))
        yield out()

    return (placed.repartition("gid", "i", "j").sortWithinPartitions("gid", "i", "j")
            .select("gid", "i", "j", "sig", "component", "n_shingles", "sketch", "first").mapInArrow(compare, "a long, b long").distinct())


def shingle_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(sig, shingles) of the documents ``wanted`` (row, sig)."""
    if wanted.count() <= MAX_BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordHashes()
        for batch in batches:
            sets = [np.unique(shingle_hashes(table, text, words)).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["sig", "shingles"])

    return docs.join(wanted, "row").select("sig", F.col("text").cast("binary")).mapInArrow(read, "sig long, shingles binary")


def verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share ``percent`` of a hundred of their union."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                left, right = np.frombuffer(left.as_buffer(), "<u8"), np.frombuffer(right.as_buffer(), "<u8")
                at = np.searchsorted(right, left).clip(max=len(right) - 1)
                common = int((right[at] == left).sum())
                linked.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    ends = pairs.select(F.explode(F.array("a", "b")).alias("sig")).distinct()
    sets = materialize(shingle_sets(docs, classes.join(ends, "sig").select("row", "sig"), words))
    both = (pairs.join(sets.select(F.col("sig").alias("b"), F.col("shingles").alias("right")), "b")
            .join(sets.select(F.col("sig").alias("a"), F.col("shingles").alias("left")), "a"))
    return both.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def near_enough(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that their sketches don't rule out."""
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("sig").alias(side), F.col("sketch").alias(f"{side}_sketch"),
                                          F.col("n_shingles").alias(f"{side}_size")), side)
    half = F.least(F.size("a_sketch"), F.size("b_sketch"))

    def same_classes(column: str) -> Column:  # sizes within a factor of 2: at most twice as many
        folded = F.zip_with(F.slice(column, 1, half), F.slice(column, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(column) > half, folded).otherwise(F.col(column))

    different = F.zip_with(same_classes("a_sketch"), same_classes("b_sketch"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(different, F.lit(0), lambda total, bits: total + bits)
    return pairs.where(differ * (100 + percent) <= (F.col("a_size") + F.col("b_size")) * (100 - percent)).select("a", "b")


def linked_documents(described: DataFrame, classes: DataFrame, groups: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(row, doc_id, n_shingles, component, component_id, n_copies) of the documents ``described``, linked where
    sets that meet in ``groups`` share ``percent`` of a hundred of their union.
    """
    fits = F.least("size", "other") * 100 >= F.greatest("size", "other") * percent
    links = reached = None
    members = groups.withColumn("component", F.col("sig"))
    for attempt in range(3):
        if attempt < 2:  # one leader for each group, the same one for groups with the same members
            order = F.struct(F.lit(0) if attempt else -F.col("common"), F.xxhash64("sig", F.lit(attempt)))
            leaders = members.groupBy("gid").agg(F.min_by(
                F.struct(F.col("sig").alias("a"), F.col("size").alias("other"), F.col("component").alias("joined")), order).alias("x"))
            pairs = (members.join(leaders.select("gid", "x.*"), "gid").where((F.col("component") != F.col("joined")) & fits)
                     .select(F.least("a", "sig").alias("a"), F.greatest("a", "sig").alias("b")).distinct())
            pairs = gathered(near_enough(pairs, classes, percent))
        else:
            pairs = gathered(near_in_groups(members, classes, percent))
        if links is not None and pairs.isEmpty():
            continue  # members that no leader links can still be linked to each other
        new = verified(pairs, docs, classes, words, percent)
        links = gathered(new if links is None else links.unionByName(new))
        reached = components(links)
        members = groups.join(reached.withColumnRenamed("node", "sig"), "sig", "left").withColumn(
            "component", F.coalesce("component", "sig"))
    joined = classes.join(reached.withColumnRenamed("node", "sig"), "sig", "left").withColumn(
        "component", F.coalesce("component", "sig"))
    first = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(first, "component").select("sig", "component", "component_id", "n_copies")
    return (described.where("sig is not null").join(named, "sig", "left")
            .select("row", "doc_id", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("n_copies", F.lit(1)).alias("n_copies")))
