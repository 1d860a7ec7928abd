"""Index walks and the add-column step as whole Spark jobs.

For a table with an index on ``(c1, ..., cn)`` a walk computes

    K1     = distinct non-NULL c1
    K(i+1) = filter_i(Ki) joined with the distinct (c1, ..., c(i+1)) of the table

For a table Spark can scan (Parquet and the like) the whole walk is one scan
with every filter pushed into it and one distributed ``distinct``. For a live
database the walk runs step by step with index-friendly queries (see
:mod:`keystep.sources.database`), each intermediate key set checkpointed so a
lost executor never repeats earlier lookups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystep.functions.records import json_record, quoted
from keystep.operators.catalog import require_extension, require_index_order, require_leading_column
from keystep.operators.filters import condition, filter_all
from keystep.operators.joins import extend_tallied
from keystep.operators.keys import default_partitions, is_rangeable, key_ranges, field_type
from keystep.operators.ranking import assign_batches, batch_width
from keystep.sources.keysets import batch_dir, write_batches, write_key_set
from keystep.sources.paths import make_folder, refuse_existing

Filter = tuple[str, str, object]


def scan_key_ranges(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """The distinct non-NULL keys, each tagged with the equal-width scan range it falls in.

    Ranges are disjoint, so keys are distinct within and across ranges; the result
    does not depend on ``partitions``. Keys without numeric ranges (text) get
    ``range_id`` NULL.
    """
    c = quoted(key)
    present = df.select(c).where(c.isNotNull())
    if not is_rangeable(field_type(df, key)):
        return present.distinct().select(c, F.lit(None).cast("bigint").alias("range_id"))
    ranges = key_ranges(present, key, partitions or default_partitions(df.sparkSession))
    return present.select(c, ranges.range_id(c).alias("range_id")).distinct()


def dump_records(df: DataFrame, path: str, precision: str = "seconds") -> DataFrame:
    """Write ``df`` as JSON Lines records to the new folder ``path``.

    Returns ``df`` with its ``value`` record, materialised once by a reliable
    checkpoint, so the caller's result and the written file come from one run.
    """
    refuse_existing(df.sparkSession, path)
    records = df.select(*[quoted(c) for c in df.columns], json_record(df, precision).alias("value")).checkpoint()
    records.select("value").write.mode("errorifexists").text(path)
    return records


def first_column(
    df: DataFrame,
    key: str,
    path: str,
    catalog: DataFrame | None = None,
    table_name: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Enumerate the distinct non-NULL values of an index's leading column and write them.

    Checks the index (when a catalogue is given) and the output path before any
    scan. Returns the keys with their written ``value`` records.
    """
    if catalog is not None:
        require_leading_column(catalog, table_name, key)
    refuse_existing(df.sparkSession, path)
    keys = scan_key_ranges(df, key, partitions).select(quoted(key))
    return dump_records(keys, path)


def index_walk(
    table: DataFrame,
    columns: Sequence[str],
    filters: Iterable[Filter] = (),
    catalog: DataFrame | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """The distinct tuples of ``columns`` passing ``filters``, with the first column non-NULL.

    One scan: Catalyst pushes the filters and the column list into the source,
    and the distinct aggregates map-side before its shuffle.
    """
    if catalog is not None:
        require_index_order(catalog, table_name, columns)
    filters = list(filters)
    unknown = [f[0] for f in filters if f[0] not in columns]
    if unknown:
        raise ValueError(f"filters on columns outside the walk: {unknown}")
    rows = table.select(*[quoted(c) for c in columns]).where(quoted(columns[0]).isNotNull())
    return filter_all(rows, filters).distinct()


def snapshot_walk(
    table: DataFrame,
    columns: Sequence[str],
    inserted_at: str,
    as_of: object | None = None,
    filters: Iterable[Filter] = (),
    catalog: DataFrame | None = None,
    table_name: str | None = None,
) -> tuple[DataFrame, object]:
    """:func:`index_walk` over one consistent snapshot of a table that keeps receiving rows.

    Rows are taken only up to a high-water mark of the insert-time column
    ``inserted_at`` (given, or the greatest value when the walk starts), so rows
    inserted while the walk runs are left out of every step alike. Returns the
    walk and the mark used, which the next incremental run starts after.
    """
    if as_of is None:
        as_of = table.agg(F.max(quoted(inserted_at))).first()[0]
    if as_of is None:
        return index_walk(table.limit(0), columns, filters, catalog, table_name), None
    snapshot = table.where(condition(table, inserted_at, "<=", as_of))
    return index_walk(snapshot, columns, filters, catalog, table_name), as_of


def stepwise_walk(
    first_keys: DataFrame,
    columns: Sequence[str],
    extend: Callable[[DataFrame, str], DataFrame],
    filters: Iterable[Filter] = (),
) -> DataFrame:
    """Walk column by column from the first key set, applying each filter as soon as
    its column is present and checkpointing every intermediate key set."""
    pending = list(filters)
    keys = first_keys
    for position, column in enumerate(columns):
        if position > 0:
            keys = extend(keys, column).checkpoint()
        ready = [f for f in pending if f[0] in keys.columns]
        pending = [f for f in pending if f[0] not in keys.columns]
        keys = filter_all(keys, ready)
    if pending:
        raise ValueError(f"filters on columns outside the walk: {[f[0] for f in pending]}")
    return keys


@dataclass(frozen=True)
class BatchRun:
    """A batched add-column run: the folder, the batch count and the folders written."""

    path: str
    batches: int
    written: list[str]


def add_column(
    keys: DataFrame,
    table: DataFrame,
    column: str,
    path: str,
    sort_column: str | None = None,
    every: int = 100_000,
    filters: Iterable[Filter] = (),
    catalog: DataFrame | None = None,
    table_name: str | None = None,
    skip_batches: Iterable[int] = (),
    min_width: int = 1,
    extend: Callable[[DataFrame, str], DataFrame] | None = None,
) -> BatchRun:
    """Filter a key set, extend it by ``column`` and write it in separately committed batches.

    Batches hold ``every`` consecutive distinct values of the sort column, counted
    after filtering, NULL first. ``skip_batches`` leaves out batches (already
    committed by an earlier run) before any lookup, keeping the numbering. The
    extension is that of :func:`keystep.operators.joins.extend_keys` against ``table`` unless ``extend`` (for
    example a database lookup) is given. With ``extend``, the batches committed before a
    failure stay, and ``skip_batches`` of another run leaves them out.
    """
    if catalog is not None:
        require_extension(catalog, table_name, keys.columns, column)
    refuse_existing(keys.sparkSession, path)
    filtered = filter_all(keys, filters)
    batched = assign_batches(filtered, sort_column, every)
    skip = sorted(set(int(b) for b in skip_batches))
    rows = batched.rows
    if skip:
        rows = rows.where(~F.col("batch").isin(skip))
    remaining = [b for b in range(batched.count) if b not in set(skip)]
    if extend is not None:
        # Lookups are slow and can fail, so each batch is looked up, written and committed by itself.
        rows, width = rows.checkpoint(), batch_width(batched.count, min_width)
        names = [batch_dir(b, width) for b in remaining]
        make_folder(keys.sparkSession, path)  # there may be no batch left to write
        for b, name in zip(remaining, names):
            write_key_set(extend(rows.where(F.col("batch") == b).drop("batch"), column), f"{path}/{name}")
        return BatchRun(path, batched.count, names)
    extended = extend_tallied(rows, table, column, carry=["batch"])
    written = write_batches(extended, path, batched.count, batches=remaining, min_width=min_width)
    return BatchRun(path, batched.count, written)
