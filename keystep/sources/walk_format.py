"""Index walks of a live database as a format that ``spark.read`` knows.

After ``register_walks(spark, source)``, this reads the distinct tuples of an index, one range of the
leading column for each task::

    spark.read.format("index_walk").schema("account_id bigint, seen_at timestamp_ntz").load("view_log")

Filters on numbers and times are sent to the database, and those on the leading column also narrow the
ranges. Spark applies all filters again, as databases may compare texts otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from keystep.operators.keys import ranges_from_bounds
from keystep.sources.database import MAX_CONNECTIONS, DbApiSource, arrow_stream, dbapi_key_bounds
from keystep.workers import ship_package

_EPOCH = dt.datetime(1970, 1, 1)
_COMPARISONS = {EqualTo: "=", GreaterThan: ">", GreaterThanOrEqual: ">=", LessThan: "<", LessThanOrEqual: "<="}
#: Types that every database compares as Spark does.
_COMPARED = (T.LongType, T.IntegerType, T.ShortType, T.TimestampNTZType, T.DateType)


@dataclass
class KeyRange(InputPartition):
    """The least and greatest leading key of one task, as the database holds them."""

    least: object
    greatest: object


class WalkReader(DataSourceReader):
    def __init__(self, source: DbApiSource, table: str, schema: T.StructType, partitions: int):
        self.source, self.table, self.schema, self.ranges = source, table, schema, partitions
        self.conditions: list[tuple[str, str, list]] = []  # column, SQL, values

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        types = {f.name: f.dataType for f in self.schema}
        mark = self.source.placeholder
        for f in filters:
            name = ".".join(getattr(f, "attribute", ()))
            if isinstance(types.get(name), _COMPARED):
                if type(f) in _COMPARISONS:
                    self.conditions.append((name, f"{self.source.ident(name)} {_COMPARISONS[type(f)]} {mark}", [f.value]))
                elif isinstance(f, In) and f.value:
                    marks = ", ".join([mark] * len(f.value))
                    self.conditions.append((name, f"{self.source.ident(name)} IN ({marks})", list(f.value)))
            yield f

    def _where(self, conditions: list[tuple[str, str, list]]) -> tuple[str, list]:
        return " AND ".join(sql for _, sql, _ in conditions), [self.source.to_db(v) for _, _, values in conditions for v in values]

    def partitions(self) -> list[KeyRange]:
        """Equal ranges between the least and greatest leading key that the filters leave."""
        first = self.schema[0]
        is_time = isinstance(first.dataType, T.TimestampNTZType)
        where, values = self._where([c for c in self.conditions if c[0] == first.name])
        ends = [self.source.from_db(v, first.dataType) for v in dbapi_key_bounds(self.source, self.table, first.name, where, values)]
        if ends[0] is None:
            return [KeyRange(None, None)]
        low, high = [(e - _EPOCH) // dt.timedelta(microseconds=1) if is_time else int(e) for e in ends]
        bounds = ranges_from_bounds(first.name, first.dataType, low, high, self.ranges).bounds()
        value = lambda n: _EPOCH + dt.timedelta(microseconds=n) if is_time else n
        return [KeyRange(value(start), value(min(end - 1, high))) for start, end in bounds]

    def read(self, partition: KeyRange) -> Iterator[pa.RecordBatch]:
        if partition.least is None:
            return
        key, mark, names = self.source.ident(self.schema[0].name), self.source.placeholder, self.schema.names
        span = (names[0], f"{key} >= {mark} AND {key} <= {mark}", [partition.least, partition.greatest])
        with closing(self.source.connect()) as connection:
            cursor = connection.cursor()
            # The database might take texts for equal that aren't, and leave some out.
            distinct = "" if any(isinstance(f.dataType, T.StringType) for f in self.schema) else "DISTINCT "
            where, values = self._where([span, *self.conditions])
            cursor.execute(f"SELECT {distinct}{', '.join(map(self.source.ident, names))} FROM {self.source.ident(self.table)} WHERE {where}", values)
            yield from arrow_stream(cursor, names, [f.dataType for f in self.schema], self.source)


def register_walks(spark: SparkSession, source: DbApiSource, name: str = "index_walk", partitions: int = MAX_CONNECTIONS) -> None:
    """Make the tables of ``source`` readable as format ``name``, and let this session send filters to it.

    The schema given to the reader names the index columns in their order, a whole number or
    ``timestamp_ntz`` first. Rows without a leading key are left out, as in every walk. With text
    columns, tuples come as often as the table has them; add ``distinct()``. At most
    ``partitions`` tasks read, or fewer if option ``partitions`` says so; each has one connection.
    """

    class Walks(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def reader(self, schema: T.StructType) -> WalkReader:
            if not isinstance(schema[0].dataType, (T.LongType, T.IntegerType, T.ShortType, T.TimestampNTZType)):
                raise ValueError(f"{schema[0].name} must be a whole number or timestamp_ntz to be read by ranges")
            return WalkReader(source, self.options["path"], schema, min(partitions, int(self.options.get("partitions", partitions))))

    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(Walks)
