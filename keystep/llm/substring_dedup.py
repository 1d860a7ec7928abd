"""Removing repeated runs of words, found by level-wise doubling.

Runs are first sought at a short length, and only what repeats there is looked at again at twice the
length, until the length wanted is reached or nothing is left. At a short length not every run needs
a look: each window of the wanted length is represented by its anchor, the run in it whose hash is
least. Equal windows have equal anchors, so a window whose anchor doesn't repeat doesn't repeat
either. At the wanted length every window left is its own anchor, and the result is exact up to
collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystep.llm.groups import whole_groups
from keystep.workers import ship_package

#: An odd multiplier and its inverse modulo 2**64, for hashes of runs from prefix sums.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Anchors that are looked at together before they are shuffled.
BATCH_RUNS = 2_000_000


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def run_hashes(words: list[bytes], length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` words, by the position of its first word."""
    n = len(words)
    if n < length:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(INVERSE, n))])
    runs = (sums[length:] - sums[:-length]) * _powers(BASE, n - length + 1)
    runs = (runs ^ (runs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return runs ^ (runs >> np.uint64(32))


def window_anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` runs, the position of its run with the least hash, the first of equals."""
    if width == 1 or not len(hashes):
        return np.arange(len(hashes))
    views = np.lib.stride_tricks.sliding_window_view(hashes, width)
    return views.argmin(axis=1) + np.arange(len(views))


def levels(window: int, shortest: int) -> list[int]:
    """The lengths looked at: ``window`` halved until ``shortest`` is reached, in ascending order."""
    lengths = [window]
    while lengths[0] > shortest:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _covered(ranges: pa.ListScalar, reach: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in ``ranges`` of first and last positions, with ``reach`` more at the end."""
    first, last = (ranges.values.field(i).to_numpy() for i in (0, 1))
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, first, 1)
    np.subtract.at(edges, last + reach + 1, 1)
    return np.cumsum(edges[:n]) > 0


def _batch_runs(keys: list[int], places: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
    """Anchors of some texts: ``hash, key, first, last, known``.

    What repeats among these texts needs no other evidence, so only one anchor of each such hash is
    handed on with it (``known`` 1), and the others as ranges of positions (``known`` 2). However many
    texts share a passage, few rows of its hashes meet in one task.
    """
    key, at, run = np.repeat(np.array(keys, np.int64), list(map(len, places))), np.concatenate(places), np.concatenate(hashes)
    _, first, inverse, counts = np.unique(run, return_index=True, return_inverse=True, return_counts=True)
    again = counts[inverse] > 1
    witness = np.zeros(len(run), bool)
    witness[first] = True
    sent = np.flatnonzero(~again | witness)
    rest = np.flatnonzero(again & ~witness)
    starts = np.flatnonzero(np.r_[True, (np.diff(key[rest]) != 0) | (np.diff(at[rest]) != 1)]) if len(rest) else rest
    ends = np.r_[starts[1:], len(rest)][: len(starts)] - 1
    columns = [
        np.r_[run[sent].view(np.int64), key[rest[starts]]],
        np.r_[key[sent], key[rest[starts]]],
        np.r_[at[sent], at[rest[starts]]].astype(np.int32),
        np.r_[at[sent], at[rest[ends]]].astype(np.int32),
        np.r_[again[sent], np.full(len(starts), 2)].astype(np.int8),
    ]
    return pa.record_batch([pa.array(c) for c in columns], ["hash", "key", "first", "last", "known"])


def _repeating(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by hash, the positions that repeat."""
    for part in whole_groups(batches, 1):
        run, known = part.column("hash").to_numpy(), part.column("known").to_numpy()
        keep, single = known > 0, np.flatnonzero(known < 2)
        same = run[single][1:] == run[single][:-1]
        keep[single[1:][same]] = True
        keep[single[:-1][same]] = True
        yield from part.select(["key", "first", "last"]).filter(pa.array(keep)).rename_columns(["found_key", "first", "last"]).to_batches()


def _repeated(texts: DataFrame, found: DataFrame | None, window: int, before: int, length: int) -> DataFrame:
    """``found_key, ranges``: for each text, where anchors of ``length`` words repeat, among the
    windows whose anchors at length ``before`` do."""
    first_level = found is None

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places, hashes, size = [], [], [], 0
            earlier = [None] * batch.num_rows if first_level else batch.column(2)
            for key, text, ranges in zip(batch.column(0).to_pylist(), batch.column(1), earlier):
                words = (text.as_py() or "").encode().split()
                if len(words) < window:
                    continue
                runs = run_hashes(words, length)
                anchors = window_anchors(runs, window - length + 1)
                if not first_level:
                    left = _covered(ranges, 0, len(words))
                    anchors = anchors[left[window_anchors(run_hashes(words, before), window - before + 1)]]
                anchors = np.unique(anchors)
                keys.append(key), places.append(anchors), hashes.append(runs[anchors])
                size += len(anchors)
                if size > BATCH_RUNS:
                    yield _batch_runs(keys, places, hashes)
                    keys, places, hashes, size = [], [], [], 0
            if keys:
                yield _batch_runs(keys, places, hashes)

    if first_level:
        texts = texts.select("key", "text")
    else:
        # Texts without candidates stay in the join, so that this level and the removal share one
        # shuffle of the texts (hence also doc_id); only their text isn't handed on.
        texts = texts.join(found, F.col("key") == F.col("found_key"), "left")
        texts = texts.select("key", F.when(F.col("ranges").isNotNull(), F.col("text")).alias("text"), "ranges", "doc_id")
    runs = texts.mapInArrow(anchored, "hash bigint, key bigint, first int, last int, known tinyint")
    repeated = runs.repartition("hash").sortWithinPartitions("hash").mapInArrow(_repeating, "found_key bigint, first int, last int")
    return repeated.groupBy("found_key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))


def drop_repeated_runs(docs: DataFrame, window: int = 50, shortest: int = 25) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: the texts without words in repeated windows.

    A window is ``window`` consecutive words of one text. A word is removed if it lies in a window
    whose words also start anywhere else, in the same text or another one. Words are separated by
    ASCII white space and otherwise compared unchanged; kept words are joined by one space. Each row
    is a text of its own, also if it repeats a ``doc_id`` or a whole row. A null text has no words.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    texts = texts.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    found, before = None, 0
    for length in levels(window, shortest):
        found, before = _repeated(texts, found, window, before, length), length

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                n = len(words)
                if ranges.is_valid:
                    words = [w for w, gone in zip(words, _covered(ranges, window - 1, n).tolist()) if not gone]
                kept.append(b" ".join(words).decode())
                counts.append((n, n - len(words)))
            totals = np.array(counts, np.int64).reshape(-1, 2)
            yield pa.record_batch([batch.column(0), pa.array(kept, pa.string()), pa.array(totals[:, 0]), pa.array(totals[:, 1])], ["doc_id", "text", "n_words", "n_removed"])

    return (
        texts.join(found, F.col("key") == F.col("found_key"), "left")
        .select(F.col("doc_id").cast("bigint"), "text", "ranges")
        .mapInArrow(removed, "doc_id bigint, text string, n_words bigint, n_removed bigint")
    )
