"""Snapshots of a table whose server keeps every row version, and what changed between two of them.

A version is visible at an instant if the transaction that wrote it had committed by then and the
one that ended it, if any, had not. Only commit times count: transactions overlap, so neither their
numbers nor their start times tell what a reader saw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystep.functions.records import quoted

ADDED, REMOVED = "added", "removed"


def snapshot_tuples(versions: DataFrame, transactions: DataFrame, columns: Sequence[str], at: object) -> DataFrame:
    """The distinct tuples of ``columns`` that a reader saw at the instant ``at``.

    The tables and the treatment of NULL are those of :func:`snapshot_delta`. What commits later
    changes nothing, however early its transaction began, so the snapshot can be read in many steps.
    """
    commits = transactions.where(F.col("committed_at") <= F.lit(at)).hint("shuffle_hash")  # a merge would sort all versions
    tuples = [quoted(c) for c in columns]
    rows = versions.where(tuples[0].isNotNull()).select(*tuples, "created_tx", "deleted_tx")
    lasting, ended = _by_end(rows.join(commits.select(F.col("tx_id").alias("_created")), F.col("created_tx") == F.col("_created"), "left_semi"))
    kept = ended.join(commits.select(F.col("tx_id").alias("_deleted")), F.col("deleted_tx") == F.col("_deleted"), "left_anti")
    return lasting.select(*tuples).union(kept.select(*tuples)).distinct()


def _by_end(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The versions that no transaction ended, and the others.

    Most versions have no ``deleted_tx``. Joined by it, they would all meet in one task.
    """
    return versions.where(F.col("deleted_tx").isNull()), versions.where(F.col("deleted_tx").isNotNull())


def snapshot_delta(
    versions: DataFrame, transactions: DataFrame, columns: Sequence[str], earlier: object, later: object
) -> DataFrame:
    """The distinct tuples of ``columns`` in exactly one of two snapshots, with their ``change``.

    ``versions`` holds ``created_tx`` and ``deleted_tx`` besides ``columns``; ``transactions`` holds
    ``tx_id`` and ``committed_at`` (NULL if rolled back or still open). As in a walk, rows whose first
    column is NULL belong to no snapshot; elsewhere NULL is one value. A tuple is ``added`` if only the
    ``later`` snapshot has it and ``removed`` if only the ``earlier`` one has it.
    """
    commits = transactions.where(F.col("committed_at") <= F.lit(later)).hint("shuffle_hash")  # as in snapshot_tuples
    by_earlier = F.col("committed_at") <= F.lit(earlier)
    created = commits.select(F.col("tx_id").alias("_created"), by_earlier.alias("_created_early"))
    deleted = commits.select(F.col("tx_id").alias("_deleted"), by_earlier.alias("_deleted_early"))
    tuples = [quoted(c) for c in columns]
    rows = versions.where(tuples[0].isNotNull()).select(*tuples, "created_tx", "deleted_tx")
    lasting, ended = _by_end(rows.join(created, F.col("created_tx") == F.col("_created")))
    ended = ended.join(deleted, F.col("deleted_tx") == F.col("_deleted"), "left").select(
        *tuples,
        (F.col("_created_early") & ~F.coalesce("_deleted_early", F.lit(False))).alias("_before"),
        F.col("_deleted").isNull().alias("_after"),
    )
    lasting = lasting.select(*tuples, F.col("_created_early").alias("_before"), F.lit(True).alias("_after"))
    seen = lasting.union(ended.where("_before OR _after"))
    held = seen.groupBy(*tuples).agg(F.bool_or("_before").alias("_before"), F.bool_or("_after").alias("_after"))
    change = F.when(F.col("_after"), ADDED).otherwise(REMOVED)
    return held.where("_before != _after").select(*tuples, change.alias("change"))
