"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samebytes.session import materialize


ROWS_A_TASK = 100_000


def gathered(rows: DataFrame) -> DataFrame:
    """``rows``, materialized, in no more partitions than their number is worth: later shuffles
    of a few links then don't write a block for every pair of tasks."""
    rows = materialize(rows)
    return rows.coalesce(1 + rows.count() // ROWS_A_TASK)


def _point(links: DataFrame, to_larger: bool) -> DataFrame:
    """One star step: link the neighbours of each node to the smallest node among them.

    With ``to_larger`` only neighbours above the node move, else only those below
    it and the node itself.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not to_larger:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = both.join(least, "a")
    if to_larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def _only_stars(links: DataFrame) -> bool:
    """Whether each node has one link to a smaller node, which has none itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    return not ends.groupBy("node").agg((F.sum("down") + F.max("up")).alias("n")).where("n > 1").count()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it is connected with.

    Alternates two star steps until every component is a star around its smallest node;
    the number of rounds grows with the logarithm of the number of nodes. Links of a node
    to itself are ignored.
    """
    links = gathered(_point(_point(links.select("a", "b").where("a <> b"), True), False))
    while not _only_stars(links):
        links = gathered(_point(_point(links, True), False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
