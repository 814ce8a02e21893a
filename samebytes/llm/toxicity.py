"""Severity of abusive language, by ordinal regression on word features."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W\d_]+")
FEATURES = 1 << 18
PREFIXES = (3, 4, 5)
# One marked word in fifty is typical of an abusive text; its feature then has a
# value near 1. Short texts count as if they had PRIOR_WORDS unmarked words more.
DENSITY = 50.0
PRIOR_WORDS = 20
KEPT_WORDS = 1 << 16


class SeverityModel(NamedTuple):
    """log-odds of "grade above j" = features . weights - thresholds[j]."""

    weights: np.ndarray
    thresholds: np.ndarray


def word_features(word: str) -> list[int]:
    """The hashed features of a word: itself and its first letters, which
    compounds and inflected forms of a word share."""
    forms = {f"{word}$", *(word[:n] for n in PREFIXES if len(word) >= n)}
    return [crc32(f.encode("utf-8", "surrogatepass")) % FEATURES for f in sorted(forms)]


class WordTable:
    """Numbers the words seen so far and keeps the features of each."""

    def __init__(self) -> None:
        self.index: dict[str, int] = {}
        self.features: list[list[int]] = []

    def numbers(self, text: str | None) -> np.ndarray:
        """The numbers of the different words of a text."""
        if len(self.index) > KEPT_WORDS:
            self.__init__()
        index, words = self.index, set(WORDS.findall((text or "").lower()))
        for word in words.difference(index):
            index[word] = len(index)
            self.features.append(word_features(word))
        return np.fromiter(map(index.__getitem__, words), np.int64, len(words))


def text_features(table: WordTable, text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text and their values: the share of its different words that have them."""
    words = table.numbers(text)
    flat = np.fromiter((f for w in words for f in table.features[w]), np.int64)
    ids, counts = np.unique(flat, return_counts=True)
    return ids.astype(np.int32), (counts * DENSITY / (len(words) + PRIOR_WORDS)).astype(np.float32)


def fit_severity(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, weights: np.ndarray | None = None,
                 rounds: int = 120, rate: float = 0.1, penalty: float = 1e-4,
                 least_texts: int = 3, most_share: float = 0.1) -> SeverityModel:
    """Fit one weight vector for all thresholds between the grades 0, 1, ..., max.

    Minimises the logistic loss of "grade above j" over all j with Adam, in full
    batches; the loss is convex and orders the thresholds by itself. Features can
    only raise the grade, so a text without marked words is clean. ``weights``
    are the rows' weights. Features of fewer than ``least_texts`` rows are left out,
    and those of more than ``most_share`` of the rows of grade 0: words of every kind of text.
    """
    levels = int(grades.max(initial=0)) or 1
    if not len(rows):
        return SeverityModel(np.zeros(FEATURES, np.float32), np.full(levels, 10.0))
    owner = np.repeat(np.arange(len(rows)), [len(i) for i, _ in rows])
    flat, values = np.concatenate([i for i, _ in rows]), np.concatenate([v for _, v in rows])
    share = np.ones(len(rows)) if weights is None else weights
    share = share / share.sum()
    clean = share * (grades == 0)
    useful = ((np.bincount(flat, minlength=FEATURES) >= least_texts)
              & (np.bincount(flat, clean[owner], FEATURES) <= most_share * clean.sum()))[flat]
    owner, flat, values = owner[useful], flat[useful], values[useful]
    used, column = np.unique(flat, return_inverse=True)
    above, share = (grades[:, None] > np.arange(levels)).astype(float), share[:, None]
    state = np.concatenate([np.zeros(len(used)), np.linspace(1, 2, levels)])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, rounds + 1):
        score = np.bincount(owner, values * state[column], len(rows))[:, None] - state[len(used):]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - above) * share
        slope = np.bincount(column, values * error.sum(1)[owner], len(used)) + penalty * state[:len(used)]
        slope = np.concatenate([slope, -error.sum(0)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        state -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        state[:len(used)] = np.maximum(state[:len(used)], 0)
    model = np.zeros(FEATURES, np.float32)
    model[used] = state[:len(used)]
    return SeverityModel(model, np.sort(state[len(used):]))


def graded(rows: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, model: SeverityModel, grades: int) -> np.ndarray:
    """Grades 0 to ``grades`` where the labels only say toxic or not: toxic texts are
    ranked by how strongly a first, two-grade model marks them and split evenly."""
    marks = np.array([v @ model.weights[i] for i, v in rows])
    out = np.zeros(len(rows), int)
    if toxic.any():
        edges = np.quantile(marks[toxic], np.arange(1, grades) / grades)
        out[toxic] = 1 + np.searchsorted(edges, marks[toxic], side="right")
    return out


def train_severity(docs: DataFrame, labels: DataFrame, grades: int = 3, sample_rows: int = 6000) -> SeverityModel:
    """Fit a model to labelled documents (labels: doc_id, toxic 0 or 1).

    At most ``sample_rows`` labelled rows are used, half of them toxic, chosen by
    a hash of their id; row weights restore the shares that the labels have. Rows
    without an id or a label are left out, and a document labelled both ways counts
    as toxic. Without any toxic row the model calls everything clean.
    """
    labels = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")))
    totals = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = None
    for kind in (0, 1):
        part = labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows // 2)
        chosen = part if chosen is None else chosen.unionByName(part)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable()
        for batch in batches:
            found = [text_features(table, t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([i.tobytes() for i, _ in found], pa.binary()),
                 pa.array([v.tobytes() for _, v in found], pa.binary())], names=["toxic", "ids", "counts"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int"), "text")
    sample = texts.mapInArrow(read, "toxic int, ids binary, counts binary").toArrow()
    rows = [(np.frombuffer(i.as_py(), np.int32), np.frombuffer(v.as_py(), np.float32))
            for i, v in zip(sample["ids"], sample["counts"], strict=True)]
    toxic = sample["toxic"].to_numpy() == 1
    if not toxic.any():
        return SeverityModel(np.zeros(FEATURES, np.float32), np.full(grades, 10.0))
    shares = np.where(toxic, totals.get(1, 0) / toxic.sum(), totals.get(0, 0) / max(1, (~toxic).sum()))
    first = fit_severity(rows, toxic.astype(int), shares)
    return fit_severity(rows, graded(rows, toxic, first, grades), shares)


class WordMarks(dict):
    """The summed weight of each word's features, kept for the words seen lately."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights

    def __missing__(self, word: str) -> float:
        self[word] = mark = float(self.weights[word_features(word)].sum())
        return mark

    def of(self, text: str | None) -> float:
        """How strongly the different words of a text mark it, -inf without any word."""
        if len(self) > KEPT_WORDS:
            self.clear()
        words = set(WORDS.findall((text or "").lower()))
        return sum(map(self.__getitem__, words)) * DENSITY / (len(words) + PRIOR_WORDS) if words else -np.inf


def score_severity(docs: DataFrame, model: SeverityModel, cutoff: float = 0.2, text: str = "text",
                   keep_text: bool = False) -> DataFrame:
    """``docs``, without its text unless ``keep_text``, plus expected_severity (between 0 and the highest
    grade), p_toxic (probability of a grade above 0) and is_toxic (p_toxic of ``cutoff`` or more).

    Every text is read whole. Null texts and texts without words count as clean.
    Columns of ``docs`` that have a result's name are replaced.
    """
    made = ("expected_severity", "p_toxic", "is_toxic")
    kept = [c for c in docs.columns if (keep_text or c != text) and c not in made]
    scored = docs.select(*kept) if keep_text else docs.select(*kept, text)
    at = kept.index(text) if keep_text else len(kept)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = shared.value
        table = WordMarks(weights)
        for batch in batches:
            marks = [table.of(t.as_py()) for t in batch.column(at)]
            above = 1 / (1 + np.exp(-np.clip(np.array(marks)[:, None] - thresholds, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array(above.sum(1)), pa.array(above[:, 0]), pa.array(above[:, 0] >= cutoff)],
                names=[*kept, *made])

    schema = docs.select(*kept, F.lit(0.0).alias(made[0]), F.lit(0.0).alias(made[1]), F.lit(True).alias(made[2])).schema
    return scored.mapInArrow(score, schema)
