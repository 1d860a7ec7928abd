"""An index stored once, so that many key sets can be extended by it without a shuffle.

The distinct tuples of the index lie in buckets by the hash of their key columns, and key sets are
stored in the same buckets. A key with very many values is cut into parts that lie in different
buckets, and its key record is stored once for each part.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keystep.functions.records import quoted
from keystep.sources.bucketed import read_bucketed, write_bucketed
from keystep.sources.paths import delete_own, refuse_existing, scratch_path

_PLACE = T.StructField("_place", T.LongType())
_COPIES = T.StructField("_copies", T.LongType())


def _hash(fields: Sequence[T.StructField]) -> Column:
    # Cast first, as equal numbers of different types have different hashes.
    return F.xxhash64(*[quoted(f.name).cast(f.dataType) for f in fields])


@dataclass(frozen=True)
class StoredIndex:
    """The folder of a stored index, its tuples' fields (the last is the column it adds), and its buckets."""

    path: str
    fields: T.StructType
    buckets: int

    @property
    def keys(self) -> list[T.StructField]:
        return self.fields.fields[:-1]

    def store_keys(self, keys: DataFrame, path: str) -> None:
        """Store a key set in the new folder ``path``, ready for :meth:`extend`."""
        if sorted(keys.columns) != sorted(f.name for f in self.keys):
            raise ValueError(f"the index extends {[f.name for f in self.keys]}, not {keys.columns}")
        refuse_existing(keys.sparkSession, path)
        typed = keys.select(*[quoted(f.name).cast(f.dataType).alias(f.name) for f in self.keys])
        tally = typed.groupBy(*[quoted(f.name) for f in self.keys]).agg(F.count("*").alias("_copies"))
        parts = keys.sparkSession.read.schema("_key bigint, _parts bigint").parquet(f"{self.path}/parts")
        each = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("_parts", F.lit(1)) - 1)).alias("_part")
        placed = tally.withColumn("_key", _hash(self.keys)).join(parts, "_key", "left").select("*", each)
        placed = placed.select(*[quoted(f.name) for f in self.keys], "_copies", F.xxhash64("_key", "_part").alias("_place"))
        write_bucketed(placed.repartition(self.buckets, "_place"), path, ["_place"], self.buckets)

    def extend(self, spark: SparkSession, path: str) -> DataFrame:
        """The key set stored in ``path`` with the index's last column added.

        The rows are those of :func:`keystep.operators.joins.extend_keys`: one for each record and
        distinct value, with NULL keys equal to each other.
        """
        stored = T.StructType([*self.keys, _COPIES, _PLACE])
        keys = read_bucketed(spark, path, stored, ["_place"], self.buckets)
        tuples = read_bucketed(spark, f"{self.path}/tuples", T.StructType([*self.fields, _PLACE]), ["_place"], self.buckets)
        tuples = tuples.toDF(*[f"_t{i}" for i in range(len(self.fields))], "_there")
        # Written with <=>, these would join the place as keys of the join, and the buckets wouldn't fit it.
        equal = lambda a, b: F.coalesce(a == b, a.isNull() & b.isNull())
        same = reduce(Column.__and__, [equal(quoted(f.name), F.col(f"_t{i}")) for i, f in enumerate(self.keys)])
        copies = F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))).alias("_copy")
        names = [quoted(f.name) for f in self.keys]
        added = F.col(f"_t{len(self.keys)}").alias(self.fields[-1].name)
        return keys.join(tuples, (F.col("_place") == F.col("_there")) & same).select(*names, added, copies).drop("_copy")


def store_index(table: DataFrame, keys: Sequence[str], column: str, path: str, buckets: int, part_rows: int = 10_000) -> StoredIndex:
    """Store the distinct tuples of ``keys`` and ``column`` in the new folder ``path``.

    Choose ``buckets`` so that one fits into a task's memory. A key with more than ``part_rows``
    values is cut into parts of about that size, which different tasks extend. A part should be small, as a key
    record that comes thousands of times makes as many rows of each value.
    """
    spark = table.sparkSession
    refuse_existing(spark, path)
    fields = T.StructType([T.StructField(c, table.schema[c].dataType) for c in [*keys, column]])
    staged = scratch_path(spark, "index-tuples")
    table.select(*[quoted(f.name) for f in fields]).distinct().withColumn("_key", _hash(fields[:-1])).write.parquet(staged)
    tuples = spark.read.parquet(staged)
    sizes = tuples.groupBy("_key").agg(F.ceil(F.count("*") / part_rows).alias("_parts"))
    sizes.where("_parts > 1").write.parquet(f"{path}/parts")  # at most one row for each part_rows tuples
    parts = spark.read.schema("_key bigint, _parts bigint").parquet(f"{path}/parts")
    part = F.pmod(F.xxhash64(quoted(column)), F.coalesce("_parts", F.lit(1)))
    placed = tuples.join(parts, "_key", "left").withColumn("_place", F.xxhash64("_key", part)).drop("_key", "_parts")
    write_bucketed(placed.repartition(buckets, "_place"), f"{path}/tuples", ["_place"], buckets)
    delete_own(spark, staged)
    about = json.dumps({"fields": fields.jsonValue(), "buckets": buckets})
    spark.createDataFrame([(about,)], "value string").write.text(f"{path}/about")
    return StoredIndex(path, fields, buckets)


def open_index(spark: SparkSession, path: str) -> StoredIndex:
    """The index that an earlier session stored in ``path``."""
    about = json.loads(spark.read.text(f"{path}/about").first()[0])
    return StoredIndex(path, T.StructType.fromJson(about["fields"]), about["buckets"])
