"""The index tuples of a live table, kept current from the stream of its changes.

The source sends every row version with the transactions that wrote and ended it, and every transaction
with its commit, in any order. A version adds one to its tuple when the first transaction turns out to be
committed, and takes it away again when the second one does. These changes are appended to a log, exactly
once each, and a tuple is there while its changes add up to more than zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keystep.functions.records import quoted


def follow_live_tuples(
    versions: DataFrame, transactions: DataFrame, columns: Sequence[str], output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start logging the changes of the tuples of ``columns`` to the folder ``output``.

    ``versions`` streams ``created_tx`` and ``deleted_tx`` besides ``columns``; ``transactions`` streams each ``tx_id`` once,
    with ``committed_at`` (NULL if it never commits). Rows whose first column is NULL are left out. A version can wait
    for its transactions for any time, so the stream's state keeps both; on a cluster, let the RocksDB state store hold it.
    After a stop, the same ``output`` and ``checkpoint`` go on where the stream was.
    """
    committed = transactions.where(F.col("committed_at").isNotNull())
    created = committed.select(F.col("tx_id").alias("_created"))
    deleted = committed.select(F.col("tx_id").alias("_deleted"))
    tuples = [quoted(c) for c in columns]
    rows = versions.where(tuples[0].isNotNull()).select(*tuples, "created_tx", "deleted_tx")
    begun = rows.join(created, F.col("created_tx") == F.col("_created"))
    ended = begun.where(F.col("deleted_tx").isNotNull()).join(deleted, F.col("deleted_tx") == F.col("_deleted"))
    changes = begun.select(*tuples, F.lit(1).alias("change")).union(ended.select(*tuples, F.lit(-1).alias("change")))
    writer = changes.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_live_tuples(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """The tuples that live versions hold by now, with ``live_versions``, their number. NULL is one value."""
    log = spark.read.schema(T.StructType([*schema.fields, T.StructField("change", T.IntegerType())])).parquet(output)
    held = log.groupBy(*[quoted(c) for c in schema.fieldNames()]).agg(F.sum("change").alias("live_versions"))
    return held.where(F.col("live_versions") > 0)
