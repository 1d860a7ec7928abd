"""Folders of rows dealt into sorted buckets, which join each other without a shuffle.

Spark keeps the buckets of a table in its catalogue, not in its files. Here a folder is entered there
only while it is written or opened, so that any session can open it by its path.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keystep.functions.records import quoted


def write_bucketed(df: DataFrame, path: str, columns: Sequence[str], buckets: int) -> None:
    """Write ``df`` to the new folder ``path``, in ``buckets`` by the hash of ``columns`` and sorted by them.

    Rows that are dealt that way already, such as a join of two such folders, aren't shuffled again.
    """
    name = f"bucketed_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, *columns).sortBy(*columns).option("path", path).saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")  # the files stay, as their place was given


def read_bucketed(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str], buckets: int) -> DataFrame:
    """The rows that :func:`write_bucketed` wrote with the same ``columns`` and ``buckets``.

    Join such tables, but don't group a union of them: Spark 4.1 takes the union for dealt by the
    buckets and then leaves equal keys of different tables apart.
    """
    name = f"bucketed_{uuid.uuid4().hex}"
    tick = lambda column: "`" + column.replace("`", "``") + "`"
    fields = ", ".join(f"{tick(f.name)} {f.dataType.simpleString()}" for f in schema)
    by = ", ".join(map(tick, columns))
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({fields}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS LOCATION '{place}'")
    rows = spark.table(name).select(*[quoted(f.name) for f in schema])
    spark.sql(f"DROP TABLE {name}")
    return rows
