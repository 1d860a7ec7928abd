"""Comparing a dump with its source, and key sets with the table that they will be joined with.

A dump is compared range by range: each range of keys has a digest of its distinct tuples, and tuples are
fetched only from ranges whose digests differ.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystep.functions.records import quoted
from keystep.functions.timestamps import to_epoch_micros
from keystep.operators.joins import null_safe_condition

TIME_CUT, NO_SUCH_TIME = "time_cut", "no_such_time"


def range_digests(tuples: DataFrame, ranges: Mapping[str, Column]) -> DataFrame:
    """For each range, the number of distinct tuples in it and the exclusive or of their hashes."""
    columns = [quoted(c) for c in tuples.columns]
    rows = tuples.distinct().select(*[c.alias(name) for name, c in ranges.items()], F.xxhash64(*columns).alias("_hash"))
    return rows.groupBy(*ranges).agg(F.count(F.lit(1)).alias("tuples"), F.bit_xor("_hash").alias("digest"))


def missing_tuples(source: DataFrame, dump: DataFrame, ranges: Mapping[str, Column]) -> DataFrame:
    """The distinct tuples of ``source`` that ``dump`` lacks; NULL is one value.

    Both have the same columns. ``ranges`` names expressions over them that say which range a tuple belongs
    to; they must not be NULL. Only ranges whose digests differ are read again.
    """
    dumped = range_digests(dump, ranges).withColumnsRenamed({"tuples": "_tuples", "digest": "_digest"})
    same = F.col("tuples").eqNullSafe(F.col("_tuples")) & F.col("digest").eqNullSafe(F.col("_digest"))
    # Read by two joins and far smaller than either side: the checkpoint lets Spark see its size.
    differing = range_digests(source, ranges).join(dumped, list(ranges), "left").where(~same).select(*ranges).checkpoint()

    def within(tuples: DataFrame) -> DataFrame:
        keyed = tuples.select("*", *[c.alias(f"_in_{name}") for name, c in ranges.items()])
        match = [keyed[f"_in_{name}"] == differing[name] for name in ranges]
        return keyed.join(differing, match, "left_semi").select(*[quoted(c) for c in tuples.columns])

    return within(source).subtract(within(dump))


def unmatched_keys(keys: DataFrame, table: DataFrame, key: str, time: str, unknown: str = "unknown_key") -> DataFrame:
    """The distinct ``(key, time)`` of ``keys`` that match no row of ``table``, with ``records`` and ``reason``.

    These are the records that an add-column step would drop. NULL matches NULL. The reason is ``unknown`` if no row
    has the key at all, ``time_cut`` if the time is a whole second and a row of the key lies within that second,
    after it, and else ``no_such_time``.
    """
    rows = table.select(quoted(key).alias("_key"), quoted(time).alias("_time"))
    records = keys.groupBy(quoted(key), quoted(time)).agg(F.count(F.lit(1)).alias("records"))
    lost = records.join(rows, null_safe_condition(records, rows, [(key, "_key"), (time, "_time")]), "left_anti")
    known = rows.select(F.col("_key").alias("_known"), F.lit(True).alias("_is_known")).distinct()
    micros = to_epoch_micros(F.col("_time"))
    fraction = F.pmod(micros, F.lit(1_000_000))
    cut = rows.where(fraction > 0).select(F.col("_key").alias("_cut"), (micros - fraction).alias("_second"), F.lit(True).alias("_is_cut")).distinct()
    reason = F.when(F.col("_is_known").isNull(), unknown).when(F.col("_is_cut"), TIME_CUT).otherwise(NO_SUCH_TIME)
    return (
        lost.join(known, quoted(key).eqNullSafe(F.col("_known")), "left")
        .join(cut, quoted(key).eqNullSafe(F.col("_cut")) & (to_epoch_micros(quoted(time)) == F.col("_second")), "left")
        .select(quoted(key), quoted(time), "records", reason.alias("reason"))
    )
