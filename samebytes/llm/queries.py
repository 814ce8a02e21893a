"""The corpus operators over the tables of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samebytes.llm.chat import conversation_digests, format_turns, text_part
from samebytes.llm.clusters import clustered
from samebytes.llm.contamination import contaminated
from samebytes.llm.html import extract_text
from samebytes.llm.jaccard import similar_documents
from samebytes.llm.lines import without_repeated_units
from samebytes.llm.minhash import near_copies
from samebytes.llm.packing import pack_documents
from samebytes.llm.periods import periodic_runs
from samebytes.llm.rows import documents
from samebytes.llm.suffixes import without_repeats
from samebytes.llm.tokens import count_tokens
from samebytes.llm.topk import quantized, top_k
from samebytes.llm.toxicity import score_severity, train_severity


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of documents that share three quarters of their word 5-grams."""
    found = similar_documents(documents(table(spark, data_dir, "documents")))
    return found.select("doc_id", "n_shingles", "component_id", "n_copies")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses and keeps when strings of 100 bytes may occur only once."""
    found = without_repeats(documents(table(spark, data_dir, "documents")))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected severity of abusive language in every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return score_severity(docs, train_severity(docs, table(spark, data_dir, "labels")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = quantized(table(spark, data_dir, "embeddings"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of conversations (conv_id, turn, role, text), read back from their training text."""
    return conversation_digests(format_turns(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))))


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the sentences that an earlier document or place has."""
    return without_repeated_units(documents(table(spark, data_dir, "documents"))).drop("row")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The length of every document in bytes and tokens."""
    return count_tokens(table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors of 64 components in 16 clusters, with how tight each cluster is."""
    return clustered(table(spark, data_dir, "embeddings"))


def run_digests(docs: DataFrame) -> DataFrame:
    """How many repetitive runs each document (doc_id, text) has, the longest of them, and digests of
    all runs and of the text that is left when each run keeps its first period."""
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    found = periodic_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def first_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and which document of each is kept."""
    found = near_copies(documents(table(spark, data_dir, "documents")), words=2, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "n_copies")
