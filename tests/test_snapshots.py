"""What two snapshots of a live table differ in, and the exact times behind cut ones."""

from __future__ import annotations

import datetime as dt

from keystep.operators.joins import restore_times
from keystep.operators.snapshots import snapshot_delta, snapshot_tuples

DAY = dt.datetime(2020, 1, 1)


def at(**after) -> dt.datetime:
    return DAY + dt.timedelta(**after)


def test_snapshot_delta_follows_commits(spark):
    transactions = spark.createDataFrame(
        [(1, at(days=-1)), (2, at(hours=1)), (3, None), (4, at(days=2)), (5, at(days=1))],
        "tx_id bigint, committed_at timestamp_ntz",
    )
    versions = spark.createDataFrame(
        [
            (1, 10, 1, None),  # in both
            (1, 11, 1, 2),  # deleted in between
            (1, 12, 2, None),  # written in between
            (1, 13, 5, None),  # committed at the very instant
            (1, 14, 3, None),  # rolled back
            (1, 15, 1, 3),  # its deletion was rolled back
            (1, 16, 4, None),  # committed too late
            (1, 17, 2, 5),  # came and went
            (1, 18, 1, 2), (1, 18, 2, None),  # replaced by an equal version
            (2, None, 2, None), (2, None, 2, 5),  # NULL is one value
            (None, 19, 2, None),  # no key
        ],
        "a bigint, b bigint, created_tx bigint, deleted_tx bigint",
    )
    found = snapshot_delta(versions, transactions, ["a", "b"], DAY, at(days=1)).collect()
    assert set(map(tuple, found)) == {(1, 11, "removed"), (1, 12, "added"), (1, 13, "added"), (2, None, "added")}
    assert len(found) == 4
    # The law that joins them: the earlier snapshot with the changes made is the later one.
    earlier, later = ([tuple(r) for r in snapshot_tuples(versions, transactions, ["a", "b"], day).collect()] for day in (DAY, at(days=1)))
    assert sorted(earlier, key=str) == [(1, 10), (1, 11), (1, 15), (1, 18)]
    changed = {kind: {tuple(r)[:2] for r in found if r.change == kind} for kind in ("added", "removed")}
    assert set(later) == set(earlier) - changed["removed"] | changed["added"] and len(later) == len(set(later))
    assert snapshot_delta(versions.limit(0), transactions, ["a", "b"], DAY, at(days=1)).isEmpty()


def test_restore_times(spark):
    keys = [(1, at()), (1, at()), (2, at(microseconds=5)), (None, at(seconds=1)), (3, None), (4, at(seconds=-1))]
    rows = [
        (1, at()), (1, at(microseconds=999_999)), (1, at(microseconds=999_999)), (1, at(seconds=1)), (1, None),
        (2, at()), (2, at(microseconds=5)), (2, at(microseconds=6)),
        (None, at(seconds=1, microseconds=1)), (None, None), (3, None), (3, at()),
        (4, at(microseconds=-1)),
    ]
    schema = "account bigint, seen timestamp_ntz"
    found = restore_times(spark.createDataFrame(keys, schema), spark.createDataFrame(rows, schema), "seen").collect()
    want = {rows[i] for i in (0, 1, 6, 8, 10, 12)}
    assert set(map(tuple, found)) == want and len(found) == len(want)
    before_epoch = spark.createDataFrame([(1, dt.datetime(1969, 12, 31, 23, 59, 58))], schema)
    exact = spark.createDataFrame([(1, dt.datetime(1969, 12, 31, 23, 59, 58, 250_000))], schema)
    assert restore_times(before_epoch, exact, "seen").count() == 1


def test_lasting_versions_are_not_joined_by_the_missing_end(spark):
    versions = spark.createDataFrame([(1, 1, None), (2, 1, 2)], "a bigint, created_tx bigint, deleted_tx bigint")
    transactions = spark.createDataFrame([(1, dt.datetime(2020, 1, 1)), (2, dt.datetime(2020, 1, 3))], "tx_id bigint, committed_at timestamp_ntz")
    early, late = dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 4)
    assert snapshot_delta(versions, transactions, ["a"], early, late).collect() == [(2, "removed")]
    assert snapshot_tuples(versions, transactions, ["a"], late).collect() == [(1,)]
    for result in (snapshot_delta(versions, transactions, ["a"], early, late), snapshot_tuples(versions, transactions, ["a"], late)):
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        assert "isnull(deleted_tx" in plan and "isnotnull(deleted_tx" in plan


def test_versions_are_joined_with_their_transactions_without_sorting_them(spark):
    versions = spark.createDataFrame([(1, 1, None), (2, 1, 2)], "a bigint, created_tx bigint, deleted_tx bigint")
    transactions = spark.createDataFrame([(1, dt.datetime(2020, 1, 1)), (2, dt.datetime(2020, 1, 3))], "tx_id bigint, committed_at timestamp_ntz")
    early, late = dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 4)
    for result in (snapshot_delta(versions, transactions, ["a"], early, late), snapshot_tuples(versions, transactions, ["a"], late)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
