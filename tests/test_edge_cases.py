"""Small hand-built tables for the corner cases: NULLs, duplicates, range bounds, extremes."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keystep.functions.records import from_json_records, key_set_from_lines, quarantine_key_lines, to_json_records
from keystep.functions.timestamps import format_timestamps, parse_iso_timestamp, parse_timestamps
from keystep.operators.catalog import walk_step_sizes
from keystep.operators.filters import filter_all, filter_number, filter_range, filter_time
from keystep.operators.joins import extend_keys, restrict_keys
from keystep.operators.keys import bucket_keys, distinct_keys, key_bounds, key_quantile_ranges, range_key_counts
from keystep.plans.walk import add_column, first_column, index_walk, snapshot_walk

VISITS_SCHEMA = "account bigint, seen timestamp_ntz, item bigint"
VISITS = [
    (0, dt.datetime(2016, 5, 1, 10), 100),
    (0, dt.datetime(2016, 5, 1, 10), 100),
    (0, dt.datetime(2016, 5, 1, 10), 101),
    (2, dt.datetime(2016, 5, 2), None),
    (2, None, 102),
    (7, dt.datetime(2016, 5, 3, 12, 30, 45, 500000), 103),
    (10, dt.datetime(2016, 5, 4), 104),
    (None, dt.datetime(2016, 5, 5), 105),
]


@pytest.fixture()
def visits(spark):
    return spark.createDataFrame(VISITS, VISITS_SCHEMA)


def test_bounds_and_distinct(visits):
    assert tuple(key_bounds(visits, "account").first()) == (0, 10)
    assert sorted(r[0] for r in distinct_keys(visits, "account").collect()) == [0, 2, 7, 10]


def test_equal_width_ranges_can_exceed_partitions(visits):
    keys = distinct_keys(visits, "account")
    tagged = {r.account: (r.range_id, r.range_start, r.range_end) for r in bucket_keys(keys, "account", 5).collect()}
    assert tagged == {0: (0, 0, 2), 2: (1, 2, 4), 7: (3, 6, 8), 10: (5, 10, 12)}
    counts = sorted(tuple(r) for r in range_key_counts(visits, "account", 5).collect())
    assert [c[0] for c in counts] == [0, 1, 2, 3, 4, 5]
    assert sum(c[3] for c in counts) == 4 and sum(c[4] for c in counts) == 7


def test_single_key_and_empty_table(spark):
    one = spark.createDataFrame([(5,), (5,)], "k bigint")
    assert [tuple(r) for r in bucket_keys(one, "k", 4).collect()] == [(5, 0, 5, 6)] * 2
    empty = spark.createDataFrame([], "k bigint")
    assert bucket_keys(empty, "k", 4).count() == 0
    assert range_key_counts(empty, "k", 4).count() == 0


def test_64_bit_extremes_do_not_overflow(spark):
    lo, hi = -(2**63), 2**63 - 1
    df = spark.createDataFrame([(lo,), (hi,), (0,)], "k bigint")
    rows = {r.k: r for r in bucket_keys(df, "k", 16).collect()}
    assert rows[lo].range_id == 0 and rows[lo].range_start == lo
    assert rows[hi].range_id == 15
    assert rows[0].range_start <= 0 < rows[0].range_end


def test_filter_range_is_half_open(visits):
    keys = distinct_keys(visits, "account")
    assert [r[0] for r in filter_range(keys, "account", 2, 7).collect()] == [2]


def test_filters_keep_integer_precision(spark):
    big = 2**53 + 1
    df = spark.createDataFrame([(big,), (big - 1,)], "k bigint")
    assert [r[0] for r in filter_number(df, "k", "==", big).collect()] == [big]
    assert [r[0] for r in filter_number(df, "k", ">", big - 1).collect()] == [big]


@pytest.mark.parametrize("op,expected", [(">=", 2), ("<=", 2), ("==", 1), (">", 1), ("<", 1)])
def test_all_five_comparisons(spark, op, expected):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "k bigint")
    assert filter_number(df, "k", op, 2).count() == expected


def test_unknown_comparison_is_rejected(visits):
    with pytest.raises(ValueError):
        filter_number(visits, "account", "!=", 1)


def test_time_filter_bare_date_is_midnight_and_null_fails(visits):
    after = filter_time(visits, "seen", ">", "2016-05-02")
    assert sorted(r.item for r in after.collect()) == [103, 104, 105]
    assert filter_time(visits, "seen", ">=", dt.date(2016, 5, 2)).count() == 4
    assert filter_all(visits, []).count() == len(VISITS)


def test_extend_keys_keeps_repeats_and_nulls(spark, visits):
    keys = spark.createDataFrame([(0,), (0,), (99,)], "account bigint")
    got = sorted(tuple(r) for r in extend_keys(keys, visits.select("account", "item"), "item").collect())
    assert got == [(0, 100), (0, 100), (0, 101), (0, 101)]
    seen = extend_keys(distinct_keys(visits, "account"), visits, "seen")
    assert seen.count() == 5
    nulls = spark.createDataFrame([(2, None)], "account bigint, seen timestamp_ntz")
    assert [r.item for r in extend_keys(nulls, visits, "item").collect()] == [102]
    with pytest.raises(ValueError):
        extend_keys(keys, visits, "account")


@pytest.fixture()
def small_partitions(spark):
    """Broadcasts are off, and a join partition of a few KB counts as skewed."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _final_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_restrict_keys_null_matches_null(spark, visits):
    values = spark.createDataFrame([(None,), (7,), (7,)], "v bigint")
    assert sorted(r.item for r in restrict_keys(visits, values, "account").collect()) == [103, 105]


def test_index_walk_one_scan(visits):
    walk = index_walk(visits, ["account", "seen", "item"])
    assert walk.count() == 6
    assert (2, None, 102) in {tuple(r) for r in walk.collect()}
    after = index_walk(visits, ["account", "seen", "item"], [("seen", ">", "2016-05-02")])
    assert sorted(r.item for r in after.collect()) == [103, 104]


def test_records_are_compact_sorted_and_keep_nulls(visits):
    rows = {json.loads(r.value).get("item"): r.value for r in to_json_records(visits).collect()}
    assert rows[103] == '{"account":7,"item":103,"seen":"2016-05-03T12:30:45"}'
    assert rows[None] == '{"account":2,"item":null,"seen":"2016-05-02T00:00:00"}'


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2016-05-01", dt.datetime(2016, 5, 1)),
        ("2016-05-01T10:00:00", dt.datetime(2016, 5, 1, 10)),
        ("2016-05-01 10:00:00.25", dt.datetime(2016, 5, 1, 10, 0, 0, 250000)),
        ("2016-05-01T10:00:00+02:00", dt.datetime(2016, 5, 1, 8)),
    ],
)
def test_parse_timestamps_promotes_full_iso_text(spark, text, expected):
    df = parse_timestamps(spark.createDataFrame([(text,)], "t string"))
    assert df.schema["t"].dataType == T.TimestampNTZType()
    assert df.first().t == expected


@pytest.mark.parametrize("text", ["2016", "2016-05", "20160501", "2016-W05-1", "2016-123", "2016-02-30", "10:00:00"])
def test_parse_timestamps_leaves_other_text(spark, text):
    df = parse_timestamps(spark.createDataFrame([(text,)], "t string"))
    assert df.schema["t"].dataType == T.StringType() and df.first().t == text


def test_format_timestamps_truncates(visits):
    rows = {r.item: r.seen for r in format_timestamps(visits).collect()}
    assert rows[103] == "2016-05-03T12:30:45" and rows[102] is None


def test_key_line_validation_reasons(spark):
    # made-up key-set lines for the test, one per kind of defect
    lines = [
        '{"a":1}',
        ' {"a": null} ',
        "",
        "  \t",
        '{"a":"1"}',
        '{"a":1.0}',
        '{"b":1}',
        '{"a":1} {"a":2}',
        "[1]",
        "﻿{\"a\":1}",
        '{"a":1',
        '{"a":1,"extra":"x"}',
        '{"a":9223372036854775808}',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no bigint, value string")
    schema = T.StructType([T.StructField("a", T.LongType())])
    assert sorted(r.a for r in key_set_from_lines(df, schema).collect() if r.a is not None) == [1, 1]
    assert key_set_from_lines(df, schema).count() == 3
    reasons = {r.line_no: r.reason for r in quarantine_key_lines(df, schema).collect()}
    assert reasons == {
        4: "bad_value",
        5: "bad_value",
        6: "missing_field",
        7: "not_object",
        8: "not_object",
        9: "not_object",
        10: "not_object",
        12: "bad_value",
    }


def test_snapshot_walk_leaves_out_rows_inserted_later(spark):
    rows = spark.createDataFrame(
        [(1, 10, dt.datetime(2016, 1, 1)), (2, 20, dt.datetime(2016, 1, 2)), (3, 30, dt.datetime(2016, 1, 3))],
        "a bigint, b bigint, logged timestamp_ntz",
    )
    walk, mark = snapshot_walk(rows, ["a", "b"], "logged", as_of=dt.datetime(2016, 1, 2))
    assert sorted(map(tuple, walk.collect())) == [(1, 10), (2, 20)] and mark == dt.datetime(2016, 1, 2)
    latest, mark = snapshot_walk(rows, ["a", "b"], "logged")
    assert latest.count() == 3 and mark == dt.datetime(2016, 1, 3)


def test_times_with_offsets_are_compared_in_utc(spark):
    for kind in ("timestamp", "timestamp_ntz"):
        df = spark.sql(f"SELECT {kind} '2016-05-01 08:30:00' AS t")
        for text, after in (("2016-05-01T10:00:00+02:00", True), ("2016-05-01 04:00:00-05:00", False), ("2016-05-01T08:29:59Z", True)):
            assert filter_time(df, "t", ">", text).count() == after


def test_times_that_end_in_a_line_break_are_refused(spark):
    df = spark.createDataFrame([("2016-05-01\n",), ("2016-05-01T10:00:00\n",), ("2016-05-01",)], "t string")
    assert [r[0] is None for r in df.select(parse_iso_timestamp(F.col("t"))).collect()] == [True, True, False]


def test_quantile_cuts_of_very_large_keys_are_keys(spark):
    df = spark.range(0, 4000).select((F.lit(2**60) + F.col("id") * 77).alias("k"))
    rows = sorted(key_quantile_ranges(df, "k", 16).collect())
    assert {r.range_start for r in rows} <= {2**60 + i * 77 for i in range(4000)} and sum(r.row_count for r in rows) == 4000


def test_invalid_records_fail_the_job(spark):
    df = spark.createDataFrame([('{"a":1}',), ('{"a":',)], "value string")
    schema = T.StructType([T.StructField("a", T.LongType())])
    assert from_json_records(df.limit(1), "value", schema).first().a == 1
    with pytest.raises(Exception, match="invalid record"):
        from_json_records(df, "value", schema).collect()


CATALOG = [("visits", "walk", i, c, 1) for i, c in enumerate(["account", "seen", "item"], 1)]


def test_dumps_are_refused_before_anything_is_written(spark, visits, scratch):
    catalog = spark.createDataFrame(CATALOG, "table_name string, key_name string, seq_in_index int, column_name string, non_unique int")
    index = {"catalog": catalog, "table_name": "visits"}
    keys, out = distinct_keys(visits, "account"), f"{scratch}/out"
    for refused in (
        lambda: first_column(visits, "seen", out, **index),
        lambda: add_column(keys, visits, "item", out, **index),
        lambda: index_walk(visits, ["account", "item"], **index),
        lambda: index_walk(visits, ["account"], catalog=catalog, table_name="unknown"),
    ):
        with pytest.raises(ValueError):
            refused()
    assert not os.path.exists(out)
    os.mkdir(out)
    for refused in (lambda: first_column(visits, "account", out, **index), lambda: add_column(keys, visits, "seen", out, **index)):
        with pytest.raises(FileExistsError):
            refused()
    assert os.listdir(out) == []


def test_batches_before_a_failure_stay_committed(spark, visits, scratch):
    def look_up(keys, column):
        if keys.where("account = 7").count():
            raise ConnectionError("the source went away")
        return extend_keys(keys, visits, column)

    out = f"{scratch}/out"
    with pytest.raises(ConnectionError):
        add_column(distinct_keys(visits, "account"), visits, "item", out, every=1, extend=look_up)
    assert sorted(os.listdir(out)) == ["0", "1"] and all(os.path.exists(f"{out}/{b}/_SUCCESS") for b in "01")


def test_walk_step_sizes(spark, visits):
    catalog = spark.createDataFrame([*CATALOG, ("other", "x", 1, "y", 1)], "table_name string, key_name string, seq_in_index int, column_name string, non_unique int")
    got = sorted(tuple(r)[2:] for r in walk_step_sizes(catalog, {"visits": visits}).collect())
    assert got == [(1, "account", 4, 4), (2, "seen", 5, 2), (3, "item", 6, 2)]
    assert [tuple(r)[4:] for r in walk_step_sizes(catalog, {"visits": visits.limit(0)}).collect()] == [(0, 0)] * 3
    assert walk_step_sizes(catalog, {"absent": visits}).count() == 0
