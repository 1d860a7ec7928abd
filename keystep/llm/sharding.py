"""Sharding by a two-pass external shuffle.

The first pass scatters the records by seeded hashes into shards, and within a shard into buckets
small enough for one task's memory. The second pass shuffles each bucket in memory (Fisher-Yates)
and writes it. Neither pass sorts the data, and no task holds more than one bucket.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystep.llm.tables import free_name, written
from keystep.sources.paths import refuse_existing
from keystep.workers import ship_package


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key, by jump consistent hashing.

    With one more shard, a key stays where it is or moves to the new one.
    """
    keys = keys.astype(np.int64).view(np.uint64).copy()
    shard, ahead = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = ahead[moving]
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draws = ((keys[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        ahead[moving] = ((shard[moving] + 1) * (float(1 << 31) / draws)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def assign_shards(keys, shards: int):
    """The column of shards from 0 for a column of 64-bit hashes."""

    @F.pandas_udf("int")
    def assigned(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64), shards).astype(np.int32))

    return assigned(keys)


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 42, bucket_bytes: int = 32 << 20) -> None:
    """Write ``docs`` in random order as Parquet, in a folder ``shard=N`` for each shard, under the
    new folder ``path``.

    A document's ``doc_id`` and the number of shards alone decide its shard; a null ``doc_id`` is a
    key like any other. ``slot`` numbers a shard's rows from 0 without gaps, in shuffled order. Equal
    ``seed`` and rows give equal files. Buckets have about ``bucket_bytes`` of text on average.
    Columns of ``docs`` named ``shard`` or ``slot`` get an underscore at their end.
    """
    spark = docs.sparkSession
    refuse_existing(spark, path)
    ship_package(spark)
    for name in ("shard", "slot"):
        for old in [c for c in docs.columns if c.lower() == name]:
            docs = docs.withColumnRenamed(old, free_name(docs, f"{old}_"))
    bucket, place, first = (free_name(docs, x) for x in ("bucket", "place", "first_slot"))

    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = -(-total // (bucket_bytes * shards)) or 1
    scattered = docs.withColumn("shard", assign_shards(F.xxhash64("doc_id"), shards)).withColumn(
        # The text spreads rows that repeat a doc_id over the buckets.
        bucket, F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)).cast("int")
    )
    sizes = scattered.groupBy("shard", bucket).count()
    starts = written(sizes.selectExpr("shard", f"`{bucket}`", f"sum(count) OVER (PARTITION BY shard ORDER BY `{bucket}`) - count AS `{first}`"), "bucket-starts")
    columns = [c for c in scattered.columns if c != bucket]

    def shuffled(key: tuple, rows: pa.Table) -> pa.Table:
        shard, number, start = (k.as_py() for k in key)
        order = np.lexsort([rows.column(place).to_numpy()])  # the same, whatever order the rows came in
        order = order[np.random.default_rng([seed, shard, number]).permutation(len(order))]
        slots = pa.array(np.arange(start, start + len(order)))
        return rows.select(columns).take(order).append_column("slot", slots)

    schema = scattered.select(*columns, F.lit(0).cast("bigint").alias("slot")).schema
    (
        scattered.join(starts, ["shard", bucket])
        .withColumn(place, F.xxhash64(F.lit(seed + 1), "doc_id", "text"))
        .groupBy("shard", bucket, first)
        .applyInArrow(shuffled, schema)
        .write.partitionBy("shard")
        .parquet(path)
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The written rows with their ``shard`` and ``slot``."""
    return spark.read.parquet(path)
