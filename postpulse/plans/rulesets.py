"""Rule-set queries: desired rule files against the rules active on the service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import rulesets as R
from ..session import scratch_dir
from ..sources.tables import read_table


def _files(spark, base_dir):
    return read_table(spark, base_dir, "rule_files").select("ruleset_id", "content")


def _committed(spark, base_dir):
    return read_table(spark, base_dir, "committed_rules")


def rule_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per line of each rule file, stripped and tagged by position."""
    return R.rule_table(_files(spark, base_dir))


def rule_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of every desired rule set against the service limits."""
    files = _files(spark, base_dir)
    return R.validate(R.rule_table(files), files)


def rule_set_changed(spark: SparkSession, base_dir: str) -> DataFrame:
    """desired and committed rule counts and whether the sets are the same."""
    files = _files(spark, base_dir)
    committed = _committed(spark, base_dir).select("ruleset_id", "value")
    return R.compare(R.rule_table(files), committed, files)


def _plan(spark, base_dir) -> DataFrame:
    files = _files(spark, base_dir)
    desired = R.rule_table(files)
    committed = _committed(spark, base_dir).select("ruleset_id", "id", "value", "tag")
    changes = R.compare(desired, committed, files)
    return R.replacement_plan(desired, committed, changes)


def rule_replace_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deletions and additions for every changed rule set."""
    return _plan(spark, base_dir).drop("step")


def rule_sync_with_status(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The sync's two outputs: the ordered plan and the status of every set.

    Invalid sets are still planned (their status is reported beside the plan).
    Within a set, deletions come before additions, additions by position.
    """
    files = _files(spark, base_dir)
    desired = R.rule_table(files)
    status = R.validate(desired, files)
    committed = _committed(spark, base_dir).select("ruleset_id", "id", "value", "tag")
    plan = R.replacement_plan(desired, committed, R.compare(desired, committed, files))
    ordered = plan.orderBy("ruleset_id", "step", "id").drop("step")
    return ordered, status


def rule_sync(spark: SparkSession, base_dir: str, status_path: str | None = None) -> DataFrame:
    """The sync plan, deletions listed before additions within each set.

    The status of every rule set is written to the Parquet table ``status_path``.
    """
    plan, status = rule_sync_with_status(spark, base_dir)
    status.write.mode("overwrite").parquet(status_path or scratch_dir(spark, "rule_status"))
    return plan


def orphan_rule_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule sets active on the service with no desired file."""
    return R.orphans(_committed(spark, base_dir), _files(spark, base_dir))


# DuckDB statements of the rule-table queries, over tables registered as views
# under their own names.  Used as independent checks of the Spark plans.
RULE_LINES_SQL = """
WITH files AS (
  SELECT ruleset_id,
         CASE WHEN content = '' THEN []
              WHEN content LIKE '%' || chr(10) THEN string_split(content[1:length(content) - 1], chr(10))
              ELSE string_split(content, chr(10)) END AS lines
  FROM rule_files)
SELECT ruleset_id, CAST(i - 1 AS INTEGER) AS position,
       regexp_replace(lines[i], '^\\s+|\\s+$', '', 'g') AS value,
       'Rule ' || CAST(i - 1 AS VARCHAR) AS tag
FROM files, range(1, len(lines) + 1) AS r(i)
"""

RULE_VALIDATION_SQL = f"""
WITH t AS ({RULE_LINES_SQL}),
s AS (SELECT ruleset_id, count(*) AS n, bool_or(value = '') AS has_empty, max(length(value)) AS longest
      FROM t GROUP BY ruleset_id)
SELECT f.ruleset_id, CAST(coalesce(n, 0) AS INTEGER) AS rules,
       CASE WHEN coalesce(n, 0) = 0 THEN 'empty_set' WHEN has_empty THEN 'empty_rule'
            WHEN n > 5 THEN 'too_many' WHEN longest > 512 THEN 'too_long' ELSE 'ok' END AS status
FROM rule_files f LEFT JOIN s USING (ruleset_id)
"""

RULE_SET_CHANGED_SQL = f"""
WITH t AS ({RULE_LINES_SQL}),
d AS (SELECT ruleset_id, count(*) AS n FROM t GROUP BY ruleset_id),
c AS (SELECT ruleset_id, count(*) AS n FROM committed_rules GROUP BY ruleset_id),
m AS (SELECT ruleset_id, count(*) AS n FROM t
      WHERE NOT EXISTS (SELECT 1 FROM committed_rules k WHERE k.ruleset_id = t.ruleset_id AND k.value = t.value)
      GROUP BY ruleset_id)
SELECT f.ruleset_id, CAST(coalesce(d.n, 0) AS INTEGER) AS desired, CAST(coalesce(c.n, 0) AS INTEGER) AS committed,
       coalesce(d.n, 0) = coalesce(c.n, 0) AND coalesce(m.n, 0) = 0 AS same
FROM rule_files f LEFT JOIN d USING (ruleset_id) LEFT JOIN c USING (ruleset_id) LEFT JOIN m USING (ruleset_id)
"""

RULE_REPLACE_PLAN_SQL = f"""
WITH t AS ({RULE_LINES_SQL}),
ch AS (SELECT ruleset_id FROM ({RULE_SET_CHANGED_SQL}) WHERE NOT same)
SELECT ruleset_id, 'delete' AS action, id, value, tag FROM committed_rules WHERE ruleset_id IN (SELECT ruleset_id FROM ch)
UNION ALL
SELECT ruleset_id, 'add' AS action, CAST(NULL AS VARCHAR) AS id, value, tag FROM t WHERE ruleset_id IN (SELECT ruleset_id FROM ch)
"""

ORPHAN_RULE_SETS_SQL = """
SELECT ruleset_id, count(*) AS rules, min(created_at) AS first_created, max(created_at) AS last_created,
       list_sort(list(id)) AS ids
FROM committed_rules WHERE ruleset_id NOT IN (SELECT ruleset_id FROM rule_files)
GROUP BY ruleset_id
"""
