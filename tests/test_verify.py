"""Dump checks, lost key records, key estimates and live tuples on small made-up tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import duckdb_rows
from keystep.operators.estimates import daily_summaries, estimates_since
from keystep.operators.verify import missing_tuples, range_digests, unmatched_keys
from keystep.plans import jobs
from keystep.streaming.live_tuples import follow_live_tuples, read_live_tuples


def test_missing_tuples_are_read_from_differing_ranges_only(spark):
    source = spark.createDataFrame([(1, None), (1, None), (1, "a"), (25, "b"), (25, None), (39, "c"), (-3, "d")], "id long, item string")
    dump = spark.createDataFrame([(1, None), (1, "a"), (1, "a"), (25, "b"), (60, "only in the dump")], source.schema)
    ranges = {"tens": F.floor(F.col("id") / 10)}
    assert sorted(map(tuple, missing_tuples(source, dump, ranges).collect()), key=str) == [(-3, "d"), (25, None), (39, "c")]
    assert missing_tuples(source, source.union(dump), ranges).count() == 0
    assert missing_tuples(source, source.limit(0), ranges).count() == 6 and missing_tuples(source.limit(0), dump, ranges).count() == 0
    one, other = ({r.tens: (r.tuples, r.digest) for r in range_digests(df, ranges).collect()} for df in (source, dump))
    assert one[0] == other[0] and one[2] != other[2]


def test_unmatched_keys_name_the_cause(spark):
    at = lambda second, micro=0: dt.datetime(2016, 5, 1, 10, 0, second, micro)
    schema = "account long, seen timestamp_ntz"
    rows = spark.createDataFrame([(1, at(5, 250)), (1, at(6)), (2, None), (None, at(9, 1)), (1, at(6))], schema)
    records = [(1, at(5)), (1, at(5)), (1, at(6)), (1, at(7)), (1, at(5, 1)), (2, None), (1, None), (3, at(5)), (None, at(9)), (None, None), (4, None)]
    got = unmatched_keys(spark.createDataFrame(records, schema), rows, "account", "seen").collect()
    assert Counter(map(tuple, got)) == Counter(
        [
            (1, at(5), 2, "time_cut"),
            (1, at(7), 1, "no_such_time"),
            (1, at(5, 1), 1, "no_such_time"),
            (1, None, 1, "no_such_time"),
            (3, at(5), 1, "unknown_key"),
            (None, at(9), 1, "time_cut"),
            (None, None, 1, "no_such_time"),
            (4, None, 1, "unknown_key"),
        ]
    )


def test_lost_records_and_extended_records_are_all_records(spark, sf001):
    records = jobs.account_seen_keys(spark, sf001)
    lost = jobs.unmatched_keys(spark, sf001)
    kept = jobs.extend_keys(spark, sf001).select(*records.columns).distinct()
    assert lost.count() > 0 and kept.count() > 0
    assert kept.intersect(lost.select(*records.columns)).count() == 0
    assert kept.union(lost.select(*records.columns)).count() == records.distinct().count()


def test_estimates_are_close_on_every_day(spark, sf001):
    got = {r.cutoff_day: tuple(r)[1:] for r in jobs.cutoff_key_estimates(spark, sf001).collect()}
    want = duckdb_rows(
        sf001,
        """WITH days AS (SELECT DISTINCT CAST(seen_at AS DATE) AS day FROM view_log WHERE seen_at IS NOT NULL)
        SELECT day, count(DISTINCT account_id), count(DISTINCT item_id),
               count(DISTINCT (item_id, account_id)) FILTER (item_id IS NOT NULL AND account_id IS NOT NULL)
        FROM days JOIN view_log ON seen_at >= day GROUP BY day""",
    )
    assert len(got) == len(want)
    assert all(abs(a - b) <= 0.05 * b for day, *exact in want for a, b in zip(got[day], exact))


def test_estimates_of_columns_without_values(spark):
    rows = spark.createDataFrame([(dt.datetime(2016, 1, 1), None, 5), (dt.datetime(2016, 1, 2), None, 5), (None, 1, 6)], "at timestamp_ntz, a long, b long")
    found = estimates_since(daily_summaries(rows, "at", {"a": ["a"], "b": ["b"], "both": ["a", "b"]})).orderBy("day").collect()
    assert [(r.day.day, r.a, round(r.b), r.both) for r in found] == [(1, 0.0, 1, 0.0), (2, 0.0, 1, 0.0)]


def test_live_tuples_follow_late_commits_across_restarts(spark, scratch):
    versions = T.StructType().add("account", T.LongType()).add("item", T.LongType()).add("created_tx", T.LongType()).add("deleted_tx", T.LongType())
    transactions = T.StructType().add("tx_id", T.LongType()).add("committed_at", T.TimestampNTZType())
    now = dt.datetime(2017, 1, 1)
    steps = [
        # Versions whose transactions aren't known yet.
        ([(1, None, 10, None), (1, 5, 10, 11), (2, 5, 12, None), (None, 5, 10, None)], [], {}),
        ([(1, None, 13, None)], [(10, now), (12, None)], {(1, None): 1, (1, 5): 1}),
        ([], [(11, now), (13, now)], {(1, None): 2}),
        # The tuple returns, and a deletion that never commits leaves its version alone.
        ([(1, 5, 13, 12), (3, 3, 13, 13)], [], {(1, None): 2, (1, 5): 1}),
    ]
    for new_versions, new_transactions, want in steps:
        spark.createDataFrame(new_versions, versions).coalesce(1).write.mode("append").parquet(f"{scratch}/v")
        spark.createDataFrame(new_transactions, transactions).coalesce(1).write.mode("append").parquet(f"{scratch}/t")
        streams = spark.readStream.schema(versions).parquet(f"{scratch}/v"), spark.readStream.schema(transactions).parquet(f"{scratch}/t")
        for _ in range(2):  # the second start finds nothing new
            follow_live_tuples(*streams, ["account", "item"], f"{scratch}/log", f"{scratch}/checkpoint").awaitTermination()
        live = read_live_tuples(spark, f"{scratch}/log", T.StructType(versions.fields[:2]))
        assert {(r.account, r.item): r.live_versions for r in live.collect()} == want
