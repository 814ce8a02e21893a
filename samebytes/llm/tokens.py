"""Token counts of documents under a byte-pair vocabulary."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samebytes.llm.bpe import Encoder


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """The encoder of a vocabulary file's text, kept by a worker from task to task."""
    return Encoder(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus n_bytes (UTF-8), n_tokens and over_limit.

    ``vocabulary`` is the JSON text of a tokenizer file. Each row is counted on
    its own: repeated rows get the same figures, and a null or empty text has 0
    bytes and tokens. Columns of ``docs`` that have a result's name are replaced.
    """
    made = ("n_bytes", "n_tokens", "over_limit")
    kept = [c for c in docs.columns if c != text and c not in made]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(kept))
            tokens = pa.array(encoder(shared.value).count(texts.to_pylist()), pa.int64())
            size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], size, tokens, pc.greater(tokens, limit)], names=[*kept, *made])

    schema = docs.select(*kept, F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_tokens"),
                         F.lit(True).alias("over_limit")).schema
    return docs.select(*kept, text).mapInArrow(count, schema)
