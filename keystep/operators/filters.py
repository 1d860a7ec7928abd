"""Comparison filters on key sets and tables.

Each filter compares one column with a typed literal using one of five
operators. Filters are plain ``where`` clauses, so Catalyst pushes them into
Parquet and JDBC scans. NULL fails every comparison (SQL semantics).
"""

from __future__ import annotations

import datetime as dt
import decimal
import operator
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keystep.functions.records import quoted

# The comparisons a filter may use.
COMPARISONS = {
    ">=": operator.ge,
    "<=": operator.le,
    "==": operator.eq,
    ">": operator.gt,
    "<": operator.lt,
}

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_ISO_DATE_ONLY = 10


def _field_type(df: DataFrame, column: str) -> T.DataType:
    for f in df.schema.fields:
        if f.name == column:
            return f.dataType
    raise ValueError(f"no column {column!r} in {df.columns}")


def _compare(op: str) -> object:
    try:
        return COMPARISONS[op]
    except KeyError:
        raise ValueError(f"unknown comparison {op!r}; use one of {sorted(COMPARISONS)}") from None


def number_literal(value: int | float | decimal.Decimal) -> Column:
    """A literal that keeps integers exact: Python ints become bigint or decimal(38,0)."""
    if isinstance(value, bool) or not isinstance(value, (int, float, decimal.Decimal)):
        raise TypeError(f"not a number: {value!r}")
    if isinstance(value, int):
        if -(2**63) <= value < 2**63:
            return F.lit(value).cast("bigint")
        return F.lit(decimal.Decimal(value)).cast("decimal(38,0)")
    return F.lit(value)


def _iso(value: dt.date | dt.datetime | str) -> str:
    """``value`` as zone-less text in UTC; a bare date is midnight, an offset is taken off."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip())
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat() + " 00:00:00"
    raise TypeError(f"not a date or time: {value!r}")


def time_literal(value: dt.date | dt.datetime | str, data_type: T.DataType) -> Column:
    """A literal of the column's time type; a bare date means midnight, UTC."""
    if isinstance(data_type, T.DateType) and not isinstance(value, dt.datetime):
        if isinstance(value, str) and len(value.strip()) == _ISO_DATE_ONLY:
            return F.lit(value.strip()).cast("date")
        if isinstance(value, dt.date):
            return F.lit(value.isoformat()).cast("date")
    text = _iso(value)
    if isinstance(data_type, T.TimestampType):
        return F.lit(f"{text}Z").cast("timestamp")
    return F.lit(text).cast("timestamp_ntz")


def _is_bare_date(value: object) -> bool:
    if isinstance(value, dt.datetime):
        return False
    if isinstance(value, dt.date):
        return True
    return isinstance(value, str) and len(value.strip()) == _ISO_DATE_ONLY


def number_condition(df: DataFrame, column: str, op: str, value: int | float | decimal.Decimal) -> Column:
    """The condition ``column op value`` for a numeric column."""
    data_type = _field_type(df, column)
    if not isinstance(data_type, _NUMERIC):
        raise TypeError(f"{column} is {data_type.simpleString()}, not a number")
    return _compare(op)(quoted(column), number_literal(value))


def time_condition(df: DataFrame, column: str, op: str, value: dt.date | dt.datetime | str) -> Column:
    """The condition ``column op value`` for a date or timestamp column."""
    data_type = _field_type(df, column)
    if not isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        raise TypeError(f"{column} is {data_type.simpleString()}, not a date or time")
    c = quoted(column)
    if isinstance(data_type, T.DateType) and not _is_bare_date(value):
        return _compare(op)(c.cast("timestamp_ntz"), time_literal(value, T.TimestampNTZType()))
    return _compare(op)(c, time_literal(value, data_type))


def filter_number(df: DataFrame, column: str, op: str, value: int | float | decimal.Decimal) -> DataFrame:
    """Keep rows where the numeric ``column`` compares true with ``value``."""
    return df.where(number_condition(df, column, op, value))


def filter_time(df: DataFrame, column: str, op: str, value: dt.date | dt.datetime | str) -> DataFrame:
    """Keep rows where the date or time ``column`` compares true with ``value``.

    ``value`` may be a ``date``, a ``datetime`` or ISO text; a bare date is midnight.
    """
    return df.where(time_condition(df, column, op, value))


def condition(df: DataFrame, column: str, op: str, value: object) -> Column:
    """A number or time comparison, chosen by the type of ``value``."""
    if isinstance(value, (dt.date, str)):
        return time_condition(df, column, op, value)
    return number_condition(df, column, op, value)


def filter_range(df: DataFrame, key: str, start: object, end: object) -> DataFrame:
    """Keep rows with ``start <= key < end``: a half-open range, as range scans read it."""
    return df.where(condition(df, key, ">=", start) & condition(df, key, "<", end))


def filter_all(df: DataFrame, filters: Iterable[tuple[str, str, object]]) -> DataFrame:
    """AND any number of ``(column, op, value)`` comparisons; none keeps every row."""
    result = df
    for column, op, value in filters:
        result = result.where(condition(df, column, op, value))
    return result
