"""Small helpers that the operators of this package share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keystep.sources.paths import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the cluster's shared folder, and read back.

    The written table cuts the lineage, survives lost executors, and tells Spark the
    table's real size, so that joins with it are broadcast only when it is small.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
