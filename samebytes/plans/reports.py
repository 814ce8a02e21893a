"""Report, estimate and incremental jobs over the file store."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samebytes.config import HOLDOUT_ROOT
from samebytes.operators import approx as A
from samebytes.operators import reports as R
from samebytes.operators.catalog import ContentCatalog, plan_changes
from samebytes.operators.groups import group_stats
from samebytes.operators.policy import REMOVE, removal_plan
from samebytes.operators.tables import KeyedTable
from samebytes.plans.common import hashed, listed
from samebytes.plans.dataset import GROUPS_SQL, LISTED_FILES_SQL
from samebytes.session import fresh_dir, materialize

# Files written before this instant (UTC) form the base of the incremental jobs.
INCREMENT_CUTOFF = "2026-04-01T00:00:00Z"


def _with(sql: str, body: str) -> str:
    return "WITH " + sql.strip() + "\n" + body


def _hashed_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    from samebytes.operators.groups import fingerprint
    return materialize(fingerprint(listed(spark, data_dir), keep=["modification_time"]))


def _plan(h: DataFrame) -> DataFrame:
    return removal_plan(h, group_stats(h))


def class_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: listed, grouped, removed, kept and surviving files."""
    h = hashed(spark, data_dir)
    return R.class_removal_report(h, _plan(h))


CLASS_REMOVAL_REPORT_SQL = _with(GROUPS_SQL, """
SELECT l.label, count(*) AS n_files, count(p.path) AS n_in_groups,
       count(*) FILTER (WHERE p.action = 'remove') AS n_remove,
       count(*) FILTER (WHERE p.action = 'keep') AS n_keep,
       count(*) - count(*) FILTER (WHERE p.action = 'remove') AS n_survivors
FROM listed l LEFT JOIN plan p ON l.path = p.path GROUP BY l.label""")


def label_conflict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of classes sharing byte-identical files."""
    h = hashed(spark, data_dir)
    return R.label_conflict_pairs(h, group_stats(h))


LABEL_CONFLICT_PAIRS_SQL = _with(GROUPS_SQL, """,
gl AS (
  SELECT g.content_hash, l.label, count(*) AS n
  FROM listed l JOIN grp g ON l.size = g.size AND l.content = g.content
  WHERE g.n_labels >= 2 GROUP BY g.content_hash, l.label
)
SELECT a.label AS label_a, b.label AS label_b, count(*) AS n_groups, CAST(sum(a.n + b.n) AS BIGINT) AS n_files
FROM gl a JOIN gl b ON a.content_hash = b.content_hash AND a.label < b.label
GROUP BY a.label, b.label""")


def class_balance_after_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class sizes and shares before and after the plan."""
    h = hashed(spark, data_dir)
    return R.class_balance(h, _plan(h))


CLASS_BALANCE_AFTER_DEDUP_SQL = _with(GROUPS_SQL, """,
c AS (
  SELECT l.label, count(*) AS n_before, count(*) FILTER (WHERE p.action IS DISTINCT FROM 'remove') AS n_after
  FROM listed l LEFT JOIN plan p ON l.path = p.path GROUP BY l.label
)
SELECT label, n_before, n_after, n_before / (SELECT sum(n_before) FROM c) AS share_before,
       CASE WHEN (SELECT sum(n_after) FROM c) > 0 THEN n_after / (SELECT sum(n_after) FROM c) ELSE 0.0 END
       AS share_after
FROM c""")


def group_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate groups per member count, by verdict."""
    return R.group_size_distribution(group_stats(hashed(spark, data_dir, keep=False)))


GROUP_SIZE_DISTRIBUTION_SQL = _with(GROUPS_SQL, """
SELECT n_files, count(*) AS n_groups, count(*) FILTER (WHERE n_labels = 1) AS n_same_class,
       count(*) FILTER (WHERE n_labels > 1) AS n_cross_class FROM grp GROUP BY n_files""")


def largest_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty duplicate groups with the most copies."""
    return R.largest_groups(group_stats(hashed(spark, data_dir, keep=False)))


LARGEST_DUPLICATE_GROUPS_SQL = _with(GROUPS_SQL, """
SELECT CAST(row_number() OVER (ORDER BY n_files DESC, content_hash) AS INTEGER) AS rank,
       size, content_hash, n_files, n_labels FROM grp ORDER BY n_files DESC, content_hash LIMIT 20""")


def top_shared_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty sizes with the most listed files."""
    return R.top_shared_sizes(hashed(spark, data_dir, keep=False))


TOP_SHARED_SIZES_SQL = _with(LISTED_FILES_SQL, """,
per AS (SELECT size, content, count(*) AS n FROM listed GROUP BY size, content),
s AS (
  SELECT size, sum(n) AS n_files, count(*) FILTER (WHERE content IS NOT NULL) AS n_contents,
         count(*) FILTER (WHERE content IS NOT NULL AND n > 1) AS n_groups FROM per GROUP BY size
)
SELECT CAST(row_number() OVER (ORDER BY n_files DESC, size) AS INTEGER) AS rank,
       size, CAST(n_files AS BIGINT) AS n_files, n_contents, n_groups
FROM s ORDER BY n_files DESC, size LIMIT 20""")


def bucket_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shared size, how many files are true duplicates."""
    return R.bucket_selectivity(hashed(spark, data_dir, keep=False))


BUCKET_SELECTIVITY_SQL = _with(LISTED_FILES_SQL, """,
per AS (SELECT size, content, count(*) AS n FROM listed GROUP BY size, content)
SELECT size, CAST(sum(n) AS BIGINT) AS n_files,
       CAST(coalesce(sum(n) FILTER (WHERE content IS NOT NULL), 0) AS BIGINT) AS n_readable,
       count(*) FILTER (WHERE content IS NOT NULL) AS n_contents,
       CAST(coalesce(sum(n) FILTER (WHERE content IS NOT NULL AND n > 1), 0) AS BIGINT) AS n_in_groups
FROM per GROUP BY size HAVING sum(n) > 1""")


def reclaimable_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes the plan would free, overall and by verdict."""
    h = hashed(spark, data_dir)
    return R.reclaimable_bytes(h, _plan(h))


RECLAIMABLE_BYTES_SQL = _with(GROUPS_SQL, """
SELECT CAST(coalesce((SELECT sum(size) FROM listed), 0) AS BIGINT) AS bytes_total,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes_remove,
       CAST(coalesce(sum(size) FILTER (WHERE verdict = 'same_class'), 0) AS BIGINT) AS bytes_remove_same_class,
       CAST(coalesce(sum(size) FILTER (WHERE verdict = 'cross_class'), 0) AS BIGINT) AS bytes_remove_cross_class,
       count(*) AS n_remove
FROM plan WHERE action = 'remove'""")


def reclaimable_bytes_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, files and bytes the plan would free."""
    return R.reclaimable_bytes_by_class(_plan(hashed(spark, data_dir)))


RECLAIMABLE_BYTES_BY_CLASS_SQL = _with(GROUPS_SQL, """
SELECT label, count(*) AS n_remove, CAST(sum(size) AS BIGINT) AS bytes_remove
FROM plan WHERE action = 'remove' GROUP BY label""")


def approx_distinct_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct contents among readable listed files."""
    return A.distinct_contents(listed(spark, data_dir))


def approx_distinct_contents_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct contents per class."""
    return A.distinct_contents_per_class(listed(spark, data_dir))


def approx_duplicate_file_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated share of readable files that have a copy."""
    return A.duplicate_file_share(listed(spark, data_dir))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate size quantiles of listed files."""
    return A.size_quantiles(listed(spark, data_dir).select("size"))


def approx_top_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes holding a large share of listed files."""
    return A.top_sizes(listed(spark, data_dir).select("size"))


def content_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per distinct readable content, written as a table."""
    out_dir = out_dir or fresh_dir(spark, "content_catalog")
    cat = ContentCatalog(out_dir)
    cat.create(_hashed_with_time(spark, data_dir))
    return cat.read().select("size", "content_hash", "n_files", "first_path", "labels", "first_modified")


CONTENT_CATALOG_SQL = _with(LISTED_FILES_SQL, """
SELECT size, lower(sha256(content)) AS content_hash, count(*) AS n_files, min(path) AS first_path,
       list_sort(list(DISTINCT label)) AS labels, min(modification_time) AS first_modified
FROM listed WHERE content IS NOT NULL GROUP BY size, content""")


def _is_new(cutoff: str = INCREMENT_CUTOFF):
    return ~(F.col("modification_time") < F.lit(cutoff).cast("timestamp"))


def catalog_incremental_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Catalog of the older files, then the newer files merged in (twice, to
    show the merge is idempotent)."""
    out_dir = out_dir or fresh_dir(spark, "catalog_incremental_merge")
    files = _hashed_with_time(spark, data_dir)
    cat = ContentCatalog(out_dir)
    cat.create(files.where(~_is_new()))
    increment = files.where(_is_new())
    cat.merge(increment)
    cat.merge(increment)
    return cat.read().select("size", "content_hash", "n_files", "first_path", "labels", "first_modified")


CATALOG_INCREMENTAL_MERGE_SQL = CONTENT_CATALOG_SQL


def incremental_removal_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions that change when the newer files join the older ones."""
    return plan_changes(_hashed_with_time(spark, data_dir), _is_new())


INCREMENTAL_REMOVAL_PLAN_SQL = _with(GROUPS_SQL, """,
old_listed AS (SELECT * FROM listed WHERE modification_time < TIMESTAMPTZ '2026-04-01 00:00:00+00'),
old_grp AS (
  SELECT size, content, count(DISTINCT label) AS n_labels, min(path) AS keeper
  FROM old_listed WHERE content IS NOT NULL GROUP BY size, content HAVING count(*) > 1
),
old_plan AS (
  SELECT l.path, CASE WHEN g.n_labels = 1 AND l.path = g.keeper THEN 'keep' ELSE 'remove' END AS action
  FROM old_listed l JOIN old_grp g ON l.size = g.size AND l.content = g.content
)
SELECT p.path, p.label, o.action AS old_action, p.action AS new_action
FROM plan p LEFT JOIN old_plan o ON p.path = o.path
WHERE o.action IS DISTINCT FROM p.action""")


def removal_plan_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A stored plan of the older files, then the plan of the groups that the
    newer files touch upserted into it by path."""
    from samebytes.operators.catalog import touched_groups
    out_dir = out_dir or fresh_dir(spark, "removal_plan_upsert")
    files = _hashed_with_time(spark, data_dir)
    old = files.where(~_is_new())
    table = KeyedTable(f"{out_dir}/plan", ["path"])
    table.create(_plan(old).drop("content_hash"))
    scope = touched_groups(files, files.where(_is_new()))
    update = _plan(scope).drop("content_hash")
    table.merge(update, lambda cur, inc: cur.join(inc.select("path"), "path", "left_anti").unionByName(inc))
    return table.read().select("size", "path", "label", "verdict", "action")


REMOVAL_PLAN_UPSERT_SQL = _with(GROUPS_SQL, "SELECT size, path, label, verdict, action FROM plan")


def dedup_to_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds of the policy on the survivors until a round removes nothing.

    Each round's counts come from the group statistics alone; the plan is
    only built (to find the survivors) when the round removes something.
    """
    from samebytes.operators.policy import marked_count
    files = hashed(spark, data_dir)
    rows = []
    for round_no in count(1):
        stats = materialize(group_stats(files))
        totals = stats.agg(F.count(F.lit(1)).alias("g"),
                           F.coalesce(F.sum(marked_count(F.col("n_files"), F.col("n_labels"))), F.lit(0))
                           .alias("r")).first()
        n_in = files.count()
        rows.append((round_no, n_in, totals["g"], int(totals["r"])))
        if totals["r"] == 0:
            break
        removed = removal_plan(files, stats).where(F.col("action") == REMOVE).select("path")
        files = materialize(files.join(removed, "path", "left_anti"))
    return spark.createDataFrame(rows, "round int, n_files_in bigint, n_groups bigint, n_remove bigint")


DEDUP_TO_FIXPOINT_SQL = _with(GROUPS_SQL, """,
r1 AS (
  SELECT 1 AS round, (SELECT count(*) FROM listed) AS n_files_in, (SELECT count(*) FROM grp) AS n_groups,
         (SELECT count(*) FROM plan WHERE action = 'remove') AS n_remove
)
SELECT CAST(round AS INTEGER) AS round, n_files_in, n_groups, n_remove FROM r1
UNION ALL
SELECT 2, n_files_in - n_remove, 0, 0 FROM r1 WHERE n_remove > 0""")


def training_files_in_holdout(spark: SparkSession, data_dir: str, holdout_root: str = HOLDOUT_ROOT) -> DataFrame:
    """Training files that the holdout set also contains: a model would be tested on what it was trained on."""
    return R.files_in_holdout(hashed(spark, data_dir), hashed(spark, data_dir, root=holdout_root))


TRAINING_FILES_IN_HOLDOUT_SQL = _with(LISTED_FILES_SQL, """,
held AS (
  SELECT content, count(*) AS n_holdout, list_sort(list(DISTINCT split_part(substr(path, 15), '/', 1))) AS holdout_labels
  FROM dataset_files
  WHERE starts_with(path, '/data/holdout/') AND regexp_full_match(substr(path, 15), '[^/]+/[^/]+')
    AND (suffix(path, 'jpg') OR suffix(path, 'png')) AND content IS NOT NULL
  GROUP BY content
)
SELECT path, label, size, n_holdout, holdout_labels, list_contains(holdout_labels, label) AS same_label
FROM listed JOIN held USING (content)""")
