"""Estimates of how many keys a dump would hold, from small summaries that can be merged.

Each day's summary is a set of HyperLogLog sketches. The keys since a day are estimated by merging the
summaries from that day on, so no cut-off needs another look at the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystep.functions.records import quoted

#: Sketches of 2 ** 14 registers have a standard error of 0.8 %.
SKETCH_BITS = 14


def daily_summaries(df: DataFrame, time: str, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row for each ``day`` of column ``time``, with a sketch for each of ``keys``: a name and its columns.

    Tuples with a NULL in one of their columns don't count, nor do rows without a time.
    """

    def sketch(columns: Sequence[str]):
        present = F.lit(True)
        for c in columns:
            present = present & quoted(c).isNotNull()
        return F.hll_sketch_agg(F.when(present, F.xxhash64(*[quoted(c) for c in columns])), SKETCH_BITS)

    rows = df.where(quoted(time).isNotNull())
    return rows.groupBy(quoted(time).cast("date").alias("day")).agg(*[sketch(columns).alias(name) for name, columns in keys.items()])


def estimates_since(summaries: DataFrame) -> DataFrame:
    """For each ``day`` of :func:`daily_summaries`, about how many distinct keys there are from it on."""
    names = [c for c in summaries.columns if c != "day"]
    # One small row for each day, so one task can merge them all.
    merged = [f"hll_sketch_estimate(hll_union_agg({c}) OVER (ORDER BY day DESC)) AS {c}" for c in names]
    return summaries.selectExpr("day", *merged).select("day", *[F.col(c).cast("double").alias(c) for c in names])
