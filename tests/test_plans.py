"""Plan shape: filters and columns reach the Parquet scan; ranking uses no single-task window."""

from __future__ import annotations

from keystep.operators.filters import filter_all, filter_time
from keystep.operators.joins import extend_keys
from keystep.plans.jobs import table
from keystep.plans.walk import index_walk


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_is_pushed_into_the_scan(spark, sf001):
    df = filter_time(table(spark, sf001, "view_log"), "seen_at", "<", "2016-03-01")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(seen_at), LessThan(seen_at," in plan


def test_walk_reads_only_its_columns_with_filters_pushed(spark, sf001):
    walk = index_walk(
        table(spark, sf001, "view_log"), ["account_id", "seen_at", "item_id"], [("seen_at", ">", "2016-06-01")]
    )
    plan = _plan(walk)
    assert "ReadSchema: struct<account_id:bigint,seen_at:timestamp_ntz,item_id:bigint>" in plan
    assert "GreaterThan(seen_at," in plan and "IsNotNull(account_id)" in plan


def test_filter_all_pushes_every_comparison(spark, sf001):
    df = filter_all(table(spark, sf001, "view_log"), [("item_id", "<=", 500040), ("seen_at", ">", "2016-10-01 12:00:00")])
    plan = _plan(df)
    assert "LessThanOrEqual(item_id,500040)" in plan and "GreaterThan(seen_at," in plan


def test_extended_rows_are_combined_before_a_shuffle_of_their_own(spark, sf001):
    view = table(spark, sf001, "view_log")
    for hint in ("broadcast", "merge"):
        plan = _plan(extend_keys(view.select("account_id").hint(hint), view, "seen_at"))
        join = plan.index("Join")
        above = plan[:join]
        assert above.count("HashAggregate") == 2 and above.count("Exchange hashpartitioning(_row") == 1
