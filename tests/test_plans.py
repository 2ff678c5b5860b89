"""Physical plans: no Python row evaluation, no cross joins, pruned scans."""

import inspect

import pytest

from postpulse.plans import activity, archive, feed, rulesets

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
# Queries that write tables or run iterative jobs are checked elsewhere.
EAGER = {"near_duplicate_posts", "author_template_reuse", "author_bursts", "feed_outages"}


def _queries():
    for module in (feed, activity, archive, rulesets):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and params[:2] == ["spark", "base_dir"] and name not in EAGER
                    and not name.startswith("_")):
                yield f"{module.__name__}.{name}", fn


@pytest.mark.parametrize("name,fn", list(_queries()), ids=lambda x: x if isinstance(x, str) else "")
def test_plan_has_no_slow_operators(spark, sf0001, name, fn):
    out = fn(spark, sf0001)
    for df in out if isinstance(out, tuple) else (out,):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not [op for op in FORBIDDEN if op in plan], name


def test_feed_scans_read_only_the_needed_columns(spark, sf0001):
    for fn in (feed.enriched_posts, feed.minute_keyword_counts, activity.hashtag_counts):
        plan = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "ReadSchema: struct<value:binary>" in plan, fn.__name__
    plan = archive.rule_match(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string,text:string,lang:string,is_retweet:boolean>" in plan


def test_rule_set_comparison_shuffles_twice(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = rulesets.rule_set_changed(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 2
