"""Null-safe key joins: extending key tuples by one column, and semi-joins.

``extend_keys`` is the add-column step as a join: every key record gets one row
per distinct value of the new column among table rows equal on all key
columns, NULL matching NULL. Identical key records are first counted, so the
table side is joined against one row per distinct key tuple and the copies are
re-emitted at the end; nothing is de-duplicated across records.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystep.functions.records import quoted
from keystep.functions.timestamps import to_epoch_micros

#: The column that says how often a record comes, where equal records are held once.
COPIES = "_copies"


def null_safe_condition(left: DataFrame, right: DataFrame, pairs: Iterable[tuple[str, str]]) -> Column:
    """AND of ``left_name <=> right_name`` over pairs of distinctly named columns."""
    cond = None
    for a, b in pairs:
        term = quoted(a).eqNullSafe(quoted(b))
        cond = term if cond is None else cond & term
    if cond is None:
        raise ValueError("a join needs at least one key column")
    return cond


def extend_keys(
    keys: DataFrame,
    table: DataFrame,
    column: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add ``column`` to every key record: one row per record and distinct matching value.

    All columns of ``keys`` except ``carry`` are join keys, matched null-safely.
    ``carry`` columns (such as a batch number that depends on the keys) pass
    through. A NULL in ``column`` is one value; a key without a match gives no
    row; a record repeated k times gives its rows k times.

    Spark chooses the join from the sides' sizes. The table's rows are de-duplicated
    after the join, first within each task and then by a shuffle on all columns, so the join may split a hot key.
    """
    return repeat_records(extend_tallied(keys, table, column, carry))


def repeat_records(tallied: DataFrame) -> DataFrame:
    """Every record of ``tallied`` as often as its ``_copies`` says, without that column; NULL is once."""
    copies = F.coalesce(F.col(COPIES), F.lit(1)).cast("int")
    kept = [quoted(c) for c in tallied.columns if c != COPIES]
    return tallied.select(*kept, F.explode(F.array_repeat(F.lit(0), copies)).alias("_copy")).drop("_copy")


def extend_tallied(keys: DataFrame, table: DataFrame, column: str, carry: Sequence[str] = ()) -> DataFrame:
    """The rows of :func:`extend_keys`, equal ones once, with ``_copies``, their number.

    ``keys`` may be tallied likewise. A key that is repeated as its values grow in number makes rows by the product
    of both; held this way, they can be written, read and extended again in proportion to the table.
    """
    key_cols = [c for c in keys.columns if c not in (*carry, COPIES)]
    if column in keys.columns:
        raise ValueError(f"the key set already holds {column!r}")
    missing = [c for c in key_cols + [column] if c not in table.columns]
    if missing:
        raise ValueError(f"the table has no column {missing}")
    copies = F.sum(COPIES) if COPIES in keys.columns else F.count(F.lit(1))
    tally = keys.groupBy(*[quoted(c) for c in key_cols + list(carry)]).agg(copies.alias(COPIES))
    renamed = [f"_t{i}" for i in range(len(key_cols))]
    pairs = table.select(*[quoted(k).alias(r) for k, r in zip(key_cols, renamed)], quoted(column).alias("_new"))
    cond = null_safe_condition(tally, pairs, zip(key_cols, renamed))
    out_cols = [quoted(c) for c in key_cols + list(carry)] + [COPIES, "_new"]
    # As one value, the row is grouped by a shuffle of its own, with repeats combined before it. By columns, Spark
    # would reuse the join's partitions and keep each key's rows in one task.
    row = F.struct(*[F.col(c) if isinstance(c, str) else c for c in out_cols]).alias("_row")
    matched = pairs.join(tally, cond, "inner").select(row).distinct().select("_row.*")
    return matched.select(*[quoted(c) for c in keys.columns if c != COPIES], F.col("_new").alias(column), COPIES)


def restrict_keys(df: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Semi-join: the rows of ``df`` whose ``column`` equals (null-safely) a value in ``values``.

    ``values`` has one column. A row appears once however often its value repeats.
    """
    if len(values.columns) != 1:
        raise ValueError("values must have exactly one column")
    wanted = values.select(quoted(values.columns[0]).alias("_want")).distinct()
    return df.join(wanted, quoted(column).eqNullSafe(F.col("_want")), "left_semi")


def restore_times(keys: DataFrame, table: DataFrame, time: str) -> DataFrame:
    """The distinct key tuples of ``table`` that the records of ``keys`` stand for, with exact times.

    Key sets written to the second have lost the fractions of column ``time``. A record with a whole
    second therefore stands for all rows within that second, and one with a fraction only for rows
    of exactly that time. All other columns of ``keys`` must be equal; NULL matches NULL and nothing else.
    """
    names = [f"_k{i}" for i in range(len(keys.columns))]
    micros = to_epoch_micros(quoted(time))
    second = micros - F.pmod(micros, F.lit(1_000_000))
    wanted = keys.distinct().select(
        *[quoted(c).alias(n) for c, n in zip(keys.columns, names)], micros.alias("_time"), second.alias("_second")
    )
    rows = table.select(*[quoted(c) for c in keys.columns])
    match = second.eqNullSafe(F.col("_second")) & (
        (F.col("_time") == F.col("_second")) | F.col("_time").eqNullSafe(micros)
    )
    others = [(c, n) for c, n in zip(keys.columns, names) if c != time]
    if others:
        match = null_safe_condition(rows, wanted, others) & match
    return rows.join(wanted, match, "left_semi").distinct()
