"""Comparing the members of many groups, of which some can be very large."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystep.llm.tables import written


def sliced_groups(members: DataFrame, keys: list[str], by: str, slice_rows: int) -> DataFrame:
    """``members`` of groups with two rows or more, dealt out for comparison with each other.

    A group is cut into slices of about ``slice_rows`` rows by the hash of column ``by``, and each
    pair of slices meets in one block, so that a large group's work is spread over many tasks. Adds
    the block's slices ``low`` and ``high``, and the row's ``own`` slice, behind the keys. Rows of a
    block adjoin in one partition.
    """
    sizes = written(members.groupBy(*keys).count().where("count > 1"), "group-sizes")
    slices = sizes.select(*keys, F.ceil(F.col("count") / slice_rows).cast("int").alias("slices"))
    rest = [c for c in members.columns if c not in keys]
    return (
        members.join(slices, keys)
        .withColumn("own", F.pmod(F.xxhash64(by), F.col("slices")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select(*keys, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", *rest)
        .repartition(*keys, "low", "high")
        .sortWithinPartitions(*keys, "low", "high")
    )


def group_starts(columns: list[np.ndarray]) -> np.ndarray:
    """Where a row differs from the one before it in any of ``columns``; the first one counts."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return new


def whole_groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """Sorted batches cut anew, so that rows equal in the first ``n_keys`` columns stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = np.flatnonzero(group_starts([batch.column(i).to_numpy(zero_copy_only=False) for i in range(n_keys)]))
        if held and all(held[-1].column(i)[-1] == batch.column(i)[0] for i in range(n_keys)):
            starts = starts[1:]
        if held and len(starts) or len(starts) > 1:
            last = int(starts[-1])
            yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks()
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of positions ``a[i]`` and ``b[i]``; a group's label is its first position."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
