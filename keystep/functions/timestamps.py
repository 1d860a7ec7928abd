"""Timestamp text in key sets: rendering, recognising and parsing.

Key sets store times as zone-less ISO 8601 text in UTC wall-clock time. Every
expression here is a native Spark expression and gives the same answer in any
session time zone: zone-less values are handled as ``timestamp_ntz`` and are
never converted through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Full ISO 8601 date with optional time, fraction of 1 to 6 digits and offset.
# Groups: 1 date, 2 time, 3 fraction, 4 offset ("Z" or +HH:MM / -HH:MM).
ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?\z"
)

PRECISIONS = ("seconds", "micros")

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_ntz() -> Column:
    """The zone-less epoch, 1970-01-01 00:00:00."""
    return F.expr(_EPOCH_NTZ)


def to_epoch_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` column, as bigint."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), col)


def from_epoch_micros(col: Column) -> Column:
    """The ``timestamp_ntz`` that lies ``col`` microseconds after the epoch."""
    return F.timestamp_add("MICROSECOND", col, epoch_ntz())


def utc_wall_clock(col: Column) -> Column:
    """An instant (``timestamp``) as its UTC wall-clock time (``timestamp_ntz``)."""
    return from_epoch_micros(F.unix_micros(col))


def is_iso_timestamp_text(col: Column) -> Column:
    """True where the text has the full form ``yyyy-MM-dd[( |T)HH:mm:ss[.f{1,6}][Z|±HH:MM]]``.

    Only the form is checked; :func:`parse_iso_timestamp` also rejects impossible dates.
    """
    return col.rlike(ISO_TIMESTAMP_PATTERN)


def parse_iso_timestamp(col: Column) -> Column:
    """Parse ISO text to ``timestamp_ntz`` in UTC; NULL where it is not a valid time.

    A bare date means midnight, an offset is converted to UTC, and impossible
    dates or times (February 30th, hour 24, second 60) give NULL.
    """
    date = F.regexp_extract(col, ISO_TIMESTAMP_PATTERN, 1)
    clock = F.regexp_extract(col, ISO_TIMESTAMP_PATTERN, 2)
    fraction = F.regexp_extract(col, ISO_TIMESTAMP_PATTERN, 3)
    offset = F.regexp_extract(col, ISO_TIMESTAMP_PATTERN, 4)
    text = F.concat(
        date,
        F.lit(" "),
        F.when(clock == "", F.lit("00:00:00")).otherwise(clock),
        F.lit("."),
        F.rpad(fraction, 6, "0"),
        F.when(offset == "", F.lit("Z")).otherwise(offset),
    )
    instant = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    return F.when(is_iso_timestamp_text(col), utc_wall_clock(instant))


def timestamp_text(col: Column, data_type: T.DataType, precision: str = "seconds") -> Column:
    """Render a timestamp as ``yyyy-MM-ddTHH:mm:ss`` (truncated) or with six fraction digits.

    ``timestamp`` values are first taken to UTC wall-clock time; NULL stays NULL.
    """
    if precision not in PRECISIONS:
        raise ValueError(f"precision must be one of {PRECISIONS}, not {precision!r}")
    if isinstance(data_type, T.TimestampType):
        col = utc_wall_clock(col)
    elif not isinstance(data_type, T.TimestampNTZType):
        raise TypeError(f"not a timestamp type: {data_type.simpleString()}")
    text = col.cast("string")  # yyyy-MM-dd HH:mm:ss[.f], independent of the session zone
    seconds = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8))
    if precision == "seconds":
        return seconds
    micros = F.rpad(F.regexp_extract(text, r"\.(\d{1,6})$", 1), 6, "0")
    return F.concat(seconds, F.lit("."), micros)


def _is_timestamp(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.TimestampType, T.TimestampNTZType))


def format_timestamps(df: DataFrame, precision: str = "seconds") -> DataFrame:
    """Render every timestamp column as zone-less ISO text; other columns pass through."""
    return df.select(
        *[
            timestamp_text(F.col(f"`{f.name}`"), f.dataType, precision).alias(f.name)
            if _is_timestamp(f.dataType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def parse_timestamps(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Promote text columns holding ISO timestamps to ``timestamp_ntz``.

    With ``columns`` given, those columns are parsed (invalid text becomes NULL).
    Otherwise a column is promoted only if it has non-NULL values and every one
    is a valid full ISO date or time; this is decided in one aggregation pass.
    """
    text_columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if columns is None:
        columns = qualifying_timestamp_columns(df, text_columns)
    chosen = set(columns)
    return df.select(
        *[
            parse_iso_timestamp(F.col(f"`{name}`")).alias(name) if name in chosen else F.col(f"`{name}`")
            for name in df.columns
        ]
    )


def qualifying_timestamp_columns(df: DataFrame, text_columns: list[str]) -> list[str]:
    """The text columns whose non-NULL values exist and all parse as ISO timestamps."""
    if not text_columns:
        return []
    aggs = []
    for i, name in enumerate(text_columns):
        c = F.col(f"`{name}`")
        aggs.append(F.count(c).alias(f"n{i}"))
        aggs.append(F.count(F.when(c.isNotNull() & parse_iso_timestamp(c).isNull(), 1)).alias(f"bad{i}"))
    row = df.agg(*aggs).first()
    return [name for i, name in enumerate(text_columns) if row[f"n{i}"] > 0 and row[f"bad{i}"] == 0]
