"""From raw documents to packed training sequences.

Abusive documents go, one document of each group of near copies stays, strings that
repeat an earlier place are cut, documents that hold benchmark items go, and the rest is packed
into sequences. Every stage is written to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samebytes.llm.contamination import contaminated
from samebytes.llm.jaccard import similar_documents
from samebytes.llm.packing import pack_documents
from samebytes.llm.queries import table, vocabulary
from samebytes.llm.rows import with_row
from samebytes.llm.suffixes import without_repeats
from samebytes.llm.toxicity import score_severity, train_severity
from samebytes.session import fresh_dir


def numbered(docs: DataFrame) -> DataFrame:
    """row, doc_id and text for the operators, and the whole document as ``doc``."""
    return with_row(docs.select("doc_id", "text", F.struct("*").alias("doc")))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without abusive language, by a model of the labelled ones."""
    model = train_severity(docs, table(spark, data_dir, "labels"))
    plain = [f"column{i}" for i in range(len(docs.columns))]  # names that no result has
    scored = score_severity(docs.toDF(*plain), model, text=plain[docs.columns.index("text")], keep_text=True)
    return scored.where("not is_toxic").select(*plain).toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies, and all documents without words."""
    docs = numbered(docs)
    found = similar_documents(docs.select("row", "doc_id", "text"))
    first = found.groupBy(F.coalesce("component", "row"), F.col("component").isNull()).agg(F.min("row").alias("row"))
    return docs.join(first.select("row"), "row", "left_semi").select("doc.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the strings of 100 bytes that also start earlier."""
    # The text travels once, beside its document; there an empty one tells it from a missing one.
    bare = F.struct("*").withField("text", F.when(F.col("text").isNotNull(), F.lit("")))
    kept = without_repeats(with_row(docs.select("doc_id", "text", bare.alias("doc"))))
    cut = F.col("doc").withField("text", F.when(F.col("doc.text").isNotNull(), F.col("text")))
    if "n_chars" in docs.columns:
        cut = cut.withField("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("doc.n_chars")))
    return kept.select(cut.alias("doc")).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    docs = numbered(docs)
    leaks = contaminated(docs.select(F.col("row").alias("doc_id"), "text"), table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their sequences of 2048 tokens."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated strings", cut_repeats),
    ("benchmark leaks", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, data_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
