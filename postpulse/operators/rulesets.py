"""Rule-set tables: load rule files, validate, compare with the active rules
and plan replacements.  One rule set is keyed by ``ruleset_id``; many sets are
handled at once with joins and grouped aggregates, never per set on the
driver.

Desired rules: ``(ruleset_id, position, value, tag)``.
Committed rules: ``(ruleset_id, id, value, tag)`` as active on the service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payload import strip_ws

# Service limits on a rule set.
MAX_RULES = 5
MAX_RULE_LENGTH = 512

EMPTY_SET = "empty_set"
EMPTY_RULE = "empty_rule"
TOO_MANY = "too_many"
TOO_LONG = "too_long"
OK = "ok"


def rule_table(files: DataFrame) -> DataFrame:
    """One row per line of each file's ``content``.

    Lines end at '\\n'; a final line feed does not start another line and
    empty content has no lines.  Each line is stripped of surrounding white
    space ('\\r' and tabs included); blank lines are kept as ''.  Tags are
    'Rule <position>'.
    """
    content = F.col("content")
    body = F.when(content.endswith("\n"), F.expr("substring(content, 1, length(content) - 1)")).otherwise(content)
    lines = F.when(content == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n"))
    exploded = files.select("ruleset_id", F.posexplode(lines).alias("position", "line"))
    return exploded.select(
        "ruleset_id",
        F.col("position").cast("int").alias("position"),
        strip_ws(F.col("line")).alias("value"),
        F.concat(F.lit("Rule "), F.col("position").cast("string")).alias("tag"),
    )


def validate(desired: DataFrame, sets: DataFrame) -> DataFrame:
    """Status per rule set: the first failing check, else 'ok'.

    Order: empty set, an empty rule (checked before the count), more than
    ``MAX_RULES`` rules, a rule longer than ``MAX_RULE_LENGTH`` code points.
    ``sets`` lists every set id, so sets without rules are reported too.
    """
    # One grouped pass over the set ids and their rules (no join): a marker
    # row per set keeps sets without rules, and partial aggregation keeps a
    # set with many rules from landing unreduced in one task.
    rows = sets.select("ruleset_id", F.lit(None).cast("string").alias("value"), F.lit(True).alias("is_set")).unionByName(
        desired.select("ruleset_id", "value", F.lit(False).alias("is_set"))
    )
    rule = ~F.col("is_set")
    joined = rows.groupBy("ruleset_id").agg(
        F.count_if(rule).alias("n"),
        F.bool_or(rule & (F.col("value").isNull() | (F.col("value") == ""))).alias("has_empty"),
        F.max(F.when(rule, F.length("value"))).alias("longest"),
        F.bool_or("is_set").alias("in_sets"),
    ).where(F.col("in_sets"))
    n = F.coalesce(F.col("n"), F.lit(0))
    status = (
        F.when(n == 0, F.lit(EMPTY_SET))
        .when(F.col("has_empty"), F.lit(EMPTY_RULE))
        .when(n > MAX_RULES, F.lit(TOO_MANY))
        .when(F.col("longest") > MAX_RULE_LENGTH, F.lit(TOO_LONG))
        .otherwise(F.lit(OK))
    )
    return joined.select("ruleset_id", n.cast("int").alias("rules"), status.alias("status"))


def compare(desired: DataFrame, committed: DataFrame, sets: DataFrame) -> DataFrame:
    """Whether each set's committed rules equal its desired rules.

    Same when the counts are equal and every desired value is committed
    (exact strings).  Order, ids and tags are ignored, and the test is
    one-sided when values repeat: desired [A, A] equals committed [A, B].
    """
    # Both sides and a marker per set in one union, then two combinable
    # aggregations: per (set, value) the desired and committed counts, then
    # per set the totals and the desired rules whose value is not committed.
    def side(df, d, c, is_set=False, value="value"):
        return df.select(
            "ruleset_id",
            (F.col(value) if value else F.lit(None).cast("string")).alias("value"),
            F.lit(d).alias("d"),
            F.lit(c).alias("c"),
            F.lit(is_set).alias("is_set"),
        )

    rows = side(desired, 1, 0).unionByName(side(committed, 0, 1)).unionByName(side(sets, 0, 0, True, None))
    per_value = rows.groupBy("ruleset_id", "value").agg(
        F.sum("d").alias("d"), F.sum("c").alias("c"), F.bool_or("is_set").alias("is_set")
    )
    per_set = per_value.groupBy("ruleset_id").agg(
        F.sum("d").alias("desired"),
        F.sum("c").alias("committed"),
        F.sum(F.when((F.col("d") > 0) & (F.col("c") == 0), F.col("d")).otherwise(0)).alias("missing"),
        F.bool_or("is_set").alias("in_sets"),
    )
    d, c = F.col("desired"), F.col("committed")
    same = (d == c) & (F.col("missing") == 0)
    return per_set.where(F.col("in_sets")).select(
        "ruleset_id", d.cast("int").alias("desired"), c.cast("int").alias("committed"), same.alias("same")
    )


def replacement_plan(desired: DataFrame, committed: DataFrame, changes: DataFrame) -> DataFrame:
    """For each changed set: 'delete' every committed rule, then 'add' every
    desired rule tagged by position.  Unchanged sets give no rows.

    Columns: ruleset_id, action, id, value, tag, step (deletions first, then
    additions by position; for ordering a plan before it is sent).
    """
    changed = changes.where(~F.col("same")).select("ruleset_id")
    deletes = committed.join(changed, "ruleset_id", "left_semi").select(
        "ruleset_id",
        F.lit("delete").alias("action"),
        "id",
        "value",
        "tag",
        F.lit(-1).alias("step"),
    )
    adds = desired.join(changed, "ruleset_id", "left_semi").select(
        "ruleset_id",
        F.lit("add").alias("action"),
        F.lit(None).cast("string").alias("id"),
        "value",
        "tag",
        F.col("position").alias("step"),
    )
    return deletes.unionByName(adds)


def orphans(committed: DataFrame, sets: DataFrame) -> DataFrame:
    """Active rule sets without a desired file: counts, creation span, ids."""
    return (
        committed.join(sets.select("ruleset_id"), "ruleset_id", "left_anti")
        .groupBy("ruleset_id")
        .agg(
            F.count(F.lit(1)).alias("rules"),
            F.min("created_at").alias("first_created"),
            F.max("created_at").alias("last_created"),
            F.array_sort(F.collect_list("id")).alias("ids"),
        )
    )
