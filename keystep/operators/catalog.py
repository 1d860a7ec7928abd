"""Index catalogue: which columns lead an index and which add-column steps are valid.

The catalogue has one row per index column, as ``SHOW INDEX`` reports it
(``table_name``, ``key_name``, ``seq_in_index``, ``column_name``,
``non_unique``, ...), in any order and possibly with repeated rows. An index
walk may start only at a column that leads an index, and may add column C to a
key set holding columns S only when some index starts with S (in any order)
followed by C.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystep.functions.records import quoted


def index_columns(catalog: DataFrame) -> DataFrame:
    """One row per index: ``table_name``, ``key_name``, ``non_unique`` and ``columns`` in index order."""
    rows = catalog.select("table_name", "key_name", "seq_in_index", "column_name", "non_unique").distinct()
    return rows.groupBy("table_name", "key_name").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("seq_in_index", "column_name"))), lambda s: s["column_name"]
        ).alias("columns"),
        F.min("non_unique").alias("non_unique"),
    )


def walk_step_sizes(catalog: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """What each step of each index of ``tables`` costs: the choice of an index rests on it.

    One row per index and step ``k``: ``table_name``, ``key_name``, ``step``, ``column_name``;
    ``tuples``, the distinct tuples of the index's first ``k`` columns whose first one isn't NULL
    (the next step's lookups); ``widest``, the most of them that share their first ``k - 1`` columns.
    """
    sizes = []
    for index in index_columns(catalog).where(F.col("table_name").isin(*tables)).collect():
        names = [f"c{i}" for i in range(len(index.columns))]
        columns = [quoted(c).alias(n) for c, n in zip(index.columns, names)]
        # Each step's tuples are the groups of the next one's, so the table is read once.
        tuples = tables[index.table_name].select(*columns).where("c0 IS NOT NULL").distinct()
        for step in range(len(names), 0, -1):
            groups = tuples.groupBy(*names[: step - 1]).agg(F.count(F.lit(1)).alias("n"))
            sizes.append(
                groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tuples"), F.coalesce(F.max("n"), F.lit(0)).alias("widest")).select(
                    F.lit(index.table_name).alias("table_name"),
                    F.lit(index.key_name).alias("key_name"),
                    F.lit(step).alias("step"),
                    F.lit(index.columns[step - 1]).alias("column_name"),
                    "tuples",
                    "widest",
                )
            )
            tuples = groups.drop("n")
    if not sizes:
        schema = "table_name string, key_name string, step int, column_name string, tuples bigint, widest bigint"
        return catalog.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionAll, sizes)


def leading_index_columns(catalog: DataFrame) -> DataFrame:
    """Per table, each column that leads some index, the names of those indexes and uniqueness."""
    first = catalog.where(F.col("seq_in_index") == 1).select("table_name", "column_name", "key_name", "non_unique")
    return first.groupBy("table_name", "column_name").agg(
        F.array_sort(F.collect_set("key_name")).alias("key_names"),
        F.bool_or(F.col("non_unique") == 0).alias("is_unique"),
    )


def extension_index_steps(catalog: DataFrame) -> DataFrame:
    """Every valid add-column step: for each index of n columns and k in 1..n-1, the set of
    its first k columns (``prefix``, sorted) and the column at position k + 1."""
    indexes = index_columns(catalog).where(F.size("columns") >= 2)
    steps = indexes.select(
        "table_name", "key_name", "columns", F.explode(F.sequence(F.lit(1), F.size("columns") - 1)).alias("k")
    )
    return steps.select(
        "table_name",
        "key_name",
        (F.col("k") + 1).cast("int").alias("step"),
        F.array_sort(F.slice("columns", 1, F.col("k"))).alias("prefix"),
        F.element_at("columns", F.col("k") + 1).alias("next_column"),
    )


def _one_matches(df: DataFrame) -> bool:
    return len(df.limit(1).collect()) == 1


def require_leading_column(catalog: DataFrame, table: str, column: str) -> None:
    """Raise ``ValueError`` unless ``column`` leads an index of ``table``."""
    hits = catalog.where(
        (F.col("table_name") == table) & (F.col("seq_in_index") == 1) & (F.col("column_name") == column)
    )
    if not _one_matches(hits):
        raise ValueError(f"{column!r} leads no index of {table!r}")


def require_extension(catalog: DataFrame, table: str, key_columns: Sequence[str], column: str) -> None:
    """Raise ``ValueError`` unless an index of ``table`` starts with ``key_columns`` (any order), then ``column``."""
    prefix = sorted(key_columns, key=lambda c: c.encode("utf-8"))
    hits = extension_index_steps(catalog).where(
        (F.col("table_name") == table)
        & (F.col("prefix") == F.array(*[F.lit(c) for c in prefix]))
        & (F.col("next_column") == column)
    )
    if not _one_matches(hits):
        raise ValueError(f"no index of {table!r} lets {sorted(key_columns)} be extended by {column!r}")


def require_index_order(catalog: DataFrame, table: str, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` unless some index of ``table`` begins with ``columns`` in this order."""
    if not columns:
        raise ValueError("an index walk needs at least one column")
    want = F.array(*[F.lit(c) for c in columns])
    hits = index_columns(catalog).where(
        (F.col("table_name") == table) & (F.slice("columns", 1, len(columns)) == want)
    )
    if not _one_matches(hits):
        raise ValueError(f"the columns {list(columns)} do not follow an index of {table!r}")
