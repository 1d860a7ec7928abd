"""Key bounds, equal-width scan ranges, quantile ranges and distinct keys.

A range scan splits a key column into half-open ranges ``[start, start + step)``
from the least key, with ``step = max(1, ceil((max - min) / partitions))`` in
exact integer arithmetic, so the last range ends above the greatest key and
there can be ``partitions + 1`` ranges. Timestamps are ranged over whole
microseconds since 1970-01-01. Only the two bounds (or, for quantile ranges,
the cut points) ever reach the driver; they become literals in the plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keystep.functions.records import quoted
from keystep.functions.timestamps import from_epoch_micros, to_epoch_micros

_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_WIDE = "decimal(38,0)"


def field_type(df: DataFrame, column: str) -> T.DataType:
    """The data type of ``column``; a clear error if it is missing."""
    for f in df.schema.fields:
        if f.name == column:
            return f.dataType
    raise ValueError(f"no column {column!r} in {df.columns}")


def is_rangeable(data_type: T.DataType) -> bool:
    """Whether a key of this type can be split into numeric ranges."""
    return isinstance(data_type, _INTEGER_TYPES + (T.TimestampNTZType, T.DecimalType)) and (
        not isinstance(data_type, T.DecimalType) or data_type.scale == 0
    )


def key_ordinal(col: Column, data_type: T.DataType) -> Column:
    """The key as an exact integer: itself, or microseconds since the epoch for times."""
    if isinstance(data_type, T.TimestampNTZType):
        return to_epoch_micros(col).cast(_WIDE)
    if is_rangeable(data_type):
        return col.cast(_WIDE)
    raise TypeError(f"keys of type {data_type.simpleString()} have no numeric ranges")


def from_ordinal(col: Column, data_type: T.DataType) -> Column:
    """The inverse of :func:`key_ordinal`; NULL where the value does not fit the key type."""
    if isinstance(data_type, T.TimestampNTZType):
        return from_epoch_micros(col.try_cast("bigint"))
    return col.try_cast(data_type)


def default_partitions(spark: SparkSession) -> int:
    """The cluster's parallelism, the default number of scan ranges."""
    return max(1, spark.sparkContext.defaultParallelism)


def key_bounds(df: DataFrame, *keys: str) -> DataFrame:
    """One row with ``min_<key>`` and ``max_<key>`` for each key; NULLs are ignored."""
    aggs = []
    for k in keys:
        aggs += [F.min(quoted(k)).alias(f"min_{k}"), F.max(quoted(k)).alias(f"max_{k}")]
    return df.agg(*aggs)


@dataclass(frozen=True)
class KeyRanges:
    """Equal-width half-open ranges over a key: ``count`` ranges of ``step`` from ``low``.

    ``low`` and ``step`` are exact integers (microseconds for times). ``count`` is
    0 when the key has no non-NULL value.
    """

    key: str
    data_type: T.DataType
    low: int | None
    step: int
    count: int

    def range_id(self, col: Column) -> Column:
        """The range holding each key value; NULL for a NULL key."""
        if self.count == 0:
            return F.lit(None).cast("bigint")
        offset = key_ordinal(col, self.data_type) - F.lit(self.low).cast(_WIDE)
        step = F.lit(self.step).cast(_WIDE)
        # Exact floor division: the remainder is taken off first, so the quotient is whole.
        return ((offset - F.pmod(offset, step)) / step).cast("bigint")

    def start(self, range_id: Column) -> Column:
        if self.count == 0:
            return F.lit(None).cast(self.data_type)
        wide = F.lit(self.low).cast(_WIDE) + range_id.cast(_WIDE) * F.lit(self.step).cast(_WIDE)
        return from_ordinal(wide, self.data_type)

    def end(self, range_id: Column) -> Column:
        if self.count == 0:
            return F.lit(None).cast(self.data_type)
        wide = F.lit(self.low).cast(_WIDE) + (range_id.cast(_WIDE) + 1) * F.lit(self.step).cast(_WIDE)
        return from_ordinal(wide, self.data_type)

    def bounds(self) -> list[tuple[int, int]]:
        """Each range as exact ``(start, end)`` ordinals, in order."""
        return [(self.low + i * self.step, self.low + (i + 1) * self.step) for i in range(self.count)]


def key_ranges(df: DataFrame, key: str, partitions: int) -> KeyRanges:
    """Cut ``key`` into equal-width ranges from its bounds (one aggregation job)."""
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    data_type = field_type(df, key)
    ordinal = key_ordinal(quoted(key), data_type)
    row = df.agg(F.min(ordinal).alias("lo"), F.max(ordinal).alias("hi")).first()
    return ranges_from_bounds(key, data_type, row["lo"], row["hi"], partitions)


def ranges_from_bounds(key: str, data_type: T.DataType, lo: object, hi: object, partitions: int) -> KeyRanges:
    """Equal-width ranges for known exact bounds ``lo`` and ``hi`` (None when empty)."""
    if lo is None or hi is None:
        return KeyRanges(key, data_type, None, 1, 0)
    lo, hi = int(lo), int(hi)
    step = max(1, -(-(hi - lo) // partitions))
    return KeyRanges(key, data_type, lo, step, (hi - lo) // step + 1)


def bucket_keys(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Tag each row with ``range_id``, ``range_start`` and ``range_end`` of its key's range."""
    ranges = key_ranges(df, key, partitions)
    rid = ranges.range_id(quoted(key))
    return df.select("*", rid.alias("range_id")).select(
        "*",
        ranges.start(F.col("range_id")).alias("range_start"),
        ranges.end(F.col("range_id")).alias("range_end"),
    )


def range_key_counts(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Distinct keys and rows in every range, including ranges that hold no key.

    Counting is a grouped aggregation with map-side partial aggregation, so a hot
    key costs one partial row per task, not a hot shuffle partition.
    """
    spark = df.sparkSession
    ranges = key_ranges(df, key, partitions)
    c = quoted(key)
    counted = (
        df.where(c.isNotNull())
        .select(ranges.range_id(c).alias("range_id"), c.alias("_k"))
        .groupBy("range_id")
        .agg(F.countDistinct("_k").alias("distinct_keys"), F.count(F.lit(1)).alias("row_count"))
    )
    every = spark.range(0, ranges.count, 1, numPartitions=1).select(F.col("id").alias("range_id"))
    return (
        every.join(counted, "range_id", "left")
        .select(
            "range_id",
            ranges.start(F.col("range_id")).alias("range_start"),
            ranges.end(F.col("range_id")).alias("range_end"),
            F.coalesce("distinct_keys", F.lit(0)).alias("distinct_keys"),
            F.coalesce("row_count", F.lit(0)).alias("row_count"),
        )
    )


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct non-NULL values of one column: the first step of an index walk."""
    c = quoted(key)
    return df.select(c).where(c.isNotNull()).distinct()


def threshold_index(col: Column, cuts: list[object]) -> Column:
    """The number of ``cuts`` (sorted ascending) that are ``<= col``, as a binary decision tree.

    The tree has depth log2(len(cuts)) and stays inside whole-stage codegen.
    """

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(col < F.lit(cuts[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(cuts))


def key_quantile_ranges(df: DataFrame, key: str, ranges: int = 16, accuracy: int = 10000) -> DataFrame:
    """Cut a key into contiguous ranges of about equal row count.

    Inner cuts are approximate quantiles of the non-NULL keys (rows counted with
    repeats), so each is a key of the table; ``row_count`` is exact. A key with
    more rows than one range holds cannot be split, so some ranges may be empty.
    """
    c = quoted(key)
    data_type = field_type(df, key)
    keys = df.where(c.isNotNull())
    fractions = [i / ranges for i in range(1, ranges)]
    row = keys.agg(
        F.min(c).alias("lo"), F.max(c).alias("hi"), F.percentile_approx(c, fractions, accuracy).alias("cuts")
    ).first()
    spark = df.sparkSession
    schema = "range_id int, range_start {t}, range_end {t}, row_count bigint".format(t=data_type.simpleString())
    if row["lo"] is None:
        return spark.createDataFrame([], schema)
    # The quantiles are computed as doubles; the least key from each on is a key again.
    exact = keys.agg(*[F.min(F.when(c >= F.lit(cut), c)).alias(f"c{i}") for i, cut in enumerate(row["cuts"])]).first()
    cuts = [row["hi"] if cut is None else cut for cut in exact]
    end = key_ordinal(F.lit(row["hi"]).cast(data_type), data_type) + 1
    counted = keys.groupBy(threshold_index(c, cuts).alias("range_id")).agg(F.count(F.lit(1)).alias("row_count"))
    starts = [row["lo"]] + cuts
    bounds = spark.createDataFrame(
        [(i, starts[i], starts[i + 1] if i + 1 < ranges else None) for i in range(ranges)],
        f"range_id int, range_start {data_type.simpleString()}, range_end {data_type.simpleString()}",
    )
    return bounds.join(counted, "range_id", "left").select(
        "range_id",
        "range_start",
        F.coalesce(F.col("range_end"), from_ordinal(end, data_type)).alias("range_end"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
    )
