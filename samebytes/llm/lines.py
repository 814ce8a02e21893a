"""Removal of passages, lines or paragraphs that stand elsewhere in the corpus.

Lines and paragraphs are compared whole, whatever their length. Shared passages also begin
and end inside lines, so runs of sentences are compared too. A sentence of a few words, such
as "Dr." or "Yes.", says nothing by itself: it is compared together with its neighbours.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samebytes.llm.rows import by_bucket, pack, packed_schema, partitions_of, unpack

# A sentence ends at a full stop, question or exclamation mark before white space, or with its line.
# Chinese and Japanese marks need no white space, and Thai and Lao have white space only.
SENTENCE = re.compile(r"\S(?:[^\n.!?\u0E00-\u0EFF。！？]+|[.!?\u0E00-\u0EFF](?!\s|\Z))*(?:[.!?\u0E00-\u0EFF]|[。！？]+[」』”’）]*)?")
# Letters of scripts that put no spaces between words.
UNSPACED = re.compile(r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF]")
UNITS = {
    "line": re.compile(r"\S[^\n]*"),
    "paragraph": re.compile(r"\S[^\n]*(?:\n[^\S\n]*\S[^\n]*)*"),
}
PLACES = {"key": "<u8", "check": "<u8", "row": "<i8", "start": "<u4", "stop": "<u4"}


def word_count(text: str) -> int:
    """Words of a text; two letters count as one where no spaces part them."""
    return len(text.split()) + (0 if text.isascii() else len(UNSPACED.findall(text)) // 2)


def passages(text: str, least_words: int) -> set[tuple[int, int]]:
    """(start, stop) of the shortest runs of sentences that have ``least_words`` words, from
    each sentence on and up to each sentence.

    Whatever run of so many words two texts share, each of its sentences is in one of these.
    """
    ends = [(m.start(), m.start() + len(m.group().rstrip()), word_count(m.group())) for m in SENTENCE.finditer(text)]
    found, first, words = set(), 0, 0
    for last, (_, stop, own) in enumerate(ends):
        words += own
        before = first
        while words >= least_words and first <= last:
            found.add((ends[first][0], stop))
            words -= ends[first][2]
            first += 1
        if before == first > 0:  # from ``first`` on there are too few words
            found.add((ends[first - 1][0], stop))
    return found


def units_of(text: str, unit: str, least_words: int) -> list[tuple[int, int]]:
    """(start, stop) of what is compared of a text, without white space around it."""
    found = {(m.start(), m.start() + len(m.group().rstrip())) for m in UNITS["line" if unit == "sentence" else unit].finditer(text)}
    return sorted(found | passages(text, least_words) if unit == "sentence" else found)


def repeated_units(docs: DataFrame, unit: str = "sentence", least_words: int = 5) -> DataFrame:
    """(row, start, stop) of each unit that also stands earlier, in characters of its text.

    ``docs`` has row, the rank of the documents, and text. The unit is line, paragraph, or
    sentence for lines and also runs of sentences of ``least_words`` words or more; these can
    overlap. Units are compared in lower case with single spaces. Each batch
    sends only the first occurrence of a unit on, so a line that a third of all
    documents hold is as little work as any other.
    """
    buckets = 2 * partitions_of(docs)

    def ranges(a: dict[str, np.ndarray], chosen: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a[n][chosen].astype(np.int64)) for n in ("row", "start", "stop")],
                                          names=["row", "start", "stop"])

    def ordered(a: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """The units by digest and rank, and which of them repeat the one before."""
        order = np.lexsort((a["start"], a["row"], a["check"], a["key"]))
        a = {n: v[order] for n, v in a.items()}
        same = (a["key"][1:] == a["key"][:-1]) & (a["check"][1:] == a["check"][:-1])
        return a, np.append(False, same)[:len(order)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, rows, starts, stops = [], [], [], []
            for row, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for start, stop in units_of(text or "", unit, least_words):
                    words = text[start:stop].lower().split()
                    digests.append(hashlib.blake2b(" ".join(words).encode(), digest_size=16).digest())
                    rows.append(row)
                    starts.append(start)
                    stops.append(stop)
            halves = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
            a, again = ordered({"key": halves[:, 0], "check": halves[:, 1], "row": np.array(rows, "<i8"),
                                "start": np.array(starts, "<u4"), "stop": np.array(stops, "<u4")})
            yield pack({n: v[~again] for n, v in a.items()}, a["key"][~again], buckets)
            if again.any():  # settled already; bucket -1 and below spreads them
                at = -1 - int(a["key"][again][0] % np.uint64(buckets))
                yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), *(pa.array([v[again].tobytes()]) for v in a.values())],
                                                 names=["bucket", *PLACES])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, a in unpack(batches, PLACES):
            if bucket < 0:
                yield ranges(a, np.ones(len(a["row"]), bool))
            else:
                yield ranges(*ordered(a))

    packed = docs.select("row", "text").mapInArrow(find, packed_schema(PLACES))
    return by_bucket(packed, buckets).mapInArrow(settle, "row long, start long, stop long")


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with those that overlap or touch made one."""
    whole: list[tuple[int, int]] = []
    for start, stop in spans:
        if whole and start <= whole[-1][1]:
            whole[-1] = (whole[-1][0], max(stop, whole[-1][1]))
        else:
            whole.append((start, stop))
    return whole


def without_repeated_units(docs: DataFrame, unit: str = "sentence", least_words: int = 5) -> DataFrame:
    """Every document without the units that stand earlier in the corpus.

    Returns row, doc_id, n_chars, n_removed, removed (start and stop of each removed stretch in
    the original text) and text (what stays). The earliest document in row order keeps a
    unit, and the earliest place in it. Null and empty texts stay empty and a repeated document
    loses all but white space.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, gone, texts, removed = [], [], [], []
            for text, spans in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                text, kept, at = text or "", [], 0
                spans = joined(sorted((s["start"], s["stop"]) for s in spans or []))
                for start, stop in spans:
                    kept.append(text[at:start])
                    at = stop
                texts.append("".join([*kept, text[at:]]))
                sizes.append(len(text))
                gone.append(len(text) - len(texts[-1]))
                removed.append([{"start": a, "stop": b} for a, b in spans])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(removed, kind),
                 pa.array(texts, pa.string())], names=["row", "doc_id", "n_chars", "n_removed", "removed", "text"])

    spans = repeated_units(docs, unit, least_words).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.join(spans, "row", "left").select("row", "doc_id", "text", "spans").mapInArrow(
        cut, f"row long, doc_id {kind}, n_chars long, n_removed long, removed array<struct<start:long,stop:long>>, text string"))
