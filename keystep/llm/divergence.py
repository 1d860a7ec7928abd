"""How the sources of each language differ in the words they use.

Every source's term frequencies are smoothed into chances, in exact whole billionths. Two sources are as
far apart as the sum of the differences between their chances. The terms that mark a source are those
it uses more than its language does. They are found through a dominance skyband: a term can only be
among a source's first ``k`` if fewer than ``k`` others are at least as frequent in the source, at most as
frequent in the language and earlier in the alphabet, as each of those ranks before it. So every
partition passes on its own skyband alone, the skybands are merged, and what is left is ranked exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystep.llm.groups import group_starts, whole_groups
from keystep.llm.tables import written
from keystep.workers import ship_package

#: Lower-cases A-Z, keeps a-z and all bytes of other alphabets, and turns the rest into spaces.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Distinct terms that a task holds before it passes its counts on.
HELD_TERMS = 500_000
#: Terms, and sources, that are compared at once.
BLOCK = 512

_COUNTS = "lang string, source string, term string, n bigint, docs bigint"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in the rows ``lang, source, text`` (UTF-8 bytes)."""
    groups: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
    new = 0

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, docs) in groups.items():
            terms = pa.array(counts, pa.binary()).cast(pa.string())
            names = [pa.array([x] * len(terms), pa.string()) for x in (lang, source)]
            yield pa.record_batch([*names, terms, pa.array(counts.values(), pa.int64()), pa.array([docs[t] for t in counts], pa.int64())], ["lang", "source", "term", "n", "docs"])
        groups.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = text.translate(_LETTERS).split()
            counts, docs = groups[lang, source]
            before = len(counts)
            counts.update(terms)
            docs.update(set(terms))
            new += len(counts) - before
            if new > HELD_TERMS:
                yield from passed_on()
                new = 0
    yield from passed_on()


def _chance(n: Column, total: Column, terms: Column, smoothing: int) -> Column:
    """The smoothed chance of a term with ``n`` of ``total`` occurrences, in whole billionths from 1 on."""
    wide = lambda c: c.cast("decimal(20,0)")
    above = F.lit(1_000_000_000).cast("decimal(10,0)") * (wide(n) + smoothing)
    return F.call_function("div", above, wide(total) + wide(terms) * smoothing) + 1


def skyband(high: np.ndarray, low: np.ndarray, k: int) -> np.ndarray:
    """Positions with fewer than ``k`` earlier ones that are at least as large in ``high`` and as small in ``low``.

    What is left out needs no look at later on: all that dominates it also dominates what it dominates.
    """
    kept = np.empty(0, np.int64)
    for start in range(0, len(high), BLOCK):
        new = np.arange(start, min(start + BLOCK, len(high)))
        seen = np.r_[kept, new]
        over = (high[seen] >= high[new, None]) & (low[seen] <= low[new, None]) & (seen < new[:, None])
        kept = np.r_[kept, new[over.sum(axis=1) < k]]
    return kept


def _skybands(rows: DataFrame, k: int) -> DataFrame:
    """The skyband of every source's rows within each partition."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, 2):
            starts = np.flatnonzero(group_starts([part.column(i).to_numpy() for i in (0, 1)])).tolist()
            high, low = (part.column(c).to_numpy() for c in ("n", "lang_n"))
            for start, end in zip(starts, [*starts[1:], part.num_rows]):
                yield from part.take(start + skyband(high[start:end], low[start:end], k)).to_batches()

    return rows.sortWithinPartitions("lang", "source", "term").mapInArrow(kept, rows.schema)


def _distances(chances: DataFrame, bases: dict[str, np.ndarray]) -> DataFrame:
    """``lang, one, other, value``: the difference between any two sources' chances, over all terms.

    ``chances`` holds the chances ``p`` of the terms that a source (``place``) has, sorted by term
    within its partitions. ``bases`` has every source's chance of a term that it doesn't have.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, 1):
            starts = np.flatnonzero(group_starts([part.column("lang").to_numpy()])).tolist()
            for start, end in zip(starts, [*starts[1:], part.num_rows]):
                own = part.slice(start, end - start)
                lang, place, p = own.column("lang")[0].as_py(), own.column("place").to_numpy(), own.column("p").to_numpy()
                base, term = bases[lang], np.cumsum(group_starts([own.column("term").to_numpy()])) - 1
                for first in range(0, len(base), BLOCK):
                    sums = np.zeros((min(BLOCK, len(base) - first), len(base)), np.int64)
                    for at in range(0, int(term[-1]) + 1, BLOCK):
                        rows = slice(*np.searchsorted(term, [at, at + BLOCK]))
                        table = np.tile(base, (term[rows][-1] - at + 1, 1))
                        table[term[rows] - at, place[rows]] = p[rows]
                        for one in range(len(sums)):
                            sums[one] += np.abs(table - table[:, first + one, None]).sum(axis=0)
                    one, other = np.indices(sums.shape).reshape(2, -1)
                    yield pa.record_batch([pa.array([lang] * sums.size), pa.array(one + first), pa.array(other), pa.array(sums.ravel())], ["lang", "one", "other", "value"])

    sums = chances.select("lang", "term", "place", "p").mapInArrow(summed, "lang string, one bigint, other bigint, value bigint")
    return sums.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 30, smoothing: int = 5, top: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far each source is from others, and by which terms.

    ``docs`` has ``text``, ``lang`` and ``source``; a null is an empty string. Terms are runs of letters,
    including all characters beyond ASCII, with A-Z lower-cased; those in fewer than ``min_docs`` documents of
    their language don't count. A term's chance is ``1 + floor(10^9 (n + s) / (N + s V))`` for ``n`` of ``N``
    occurrences, ``V`` terms and the ``smoothing`` ``s``.

    Part ``pair`` ranks a language's other sources by the sum of the differences between the chances of
    all its terms, largest first. Part ``term`` ranks the first ``top`` terms that the source has and uses more than
    its language, by that difference. Ties go by the item in UTF-8 order. A source without terms has
    pairs only; an empty table gives an empty result. The table of sources is held in memory, as the
    result has a row for each pair of them.
    """
    ship_package(docs.sparkSession)
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    docs = docs.select(text("lang").alias("lang"), text("source").alias("source"), text("text").cast("binary").alias("text"))
    # Partitions hold whole terms, so neither of the two groupings shuffles again.
    counts = docs.mapInArrow(_count_terms, _COUNTS).repartition("lang", "term")
    counts = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
    terms = written(terms.where(F.col("docs") >= min_docs).drop("docs"), "frequent-terms")

    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = terms.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    places = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    zero = F.lit(0).cast("bigint")
    places = written(
        places.fillna(0, ["total", "terms", "lang_total"])
        .withColumn("base", F.when(F.col("terms") > 0, _chance(zero, F.col("total"), F.col("terms"), smoothing)).otherwise(zero))
        .selectExpr("*", "row_number() OVER (PARTITION BY lang ORDER BY source) - 1 AS place"),
        "sources",
    )
    chances = (
        terms.select("lang", "term", "lang_n", F.inline("sources"))
        .join(places, ["lang", "source"])
        .withColumn("p", _chance(F.col("n"), F.col("total"), F.col("terms"), smoothing))
        .withColumn("value", F.col("p") - _chance(F.col("lang_n"), F.col("lang_total"), F.col("terms"), smoothing))
        .select("lang", "source", "term", "n", "lang_n", "place", "p", "value")
    )
    chances = chances.repartition("lang", "term")

    bases: dict[str, list[int]] = defaultdict(list)
    for row in places.select("lang", "base").orderBy("lang", "place").toLocalIterator():
        bases[row.lang].append(row.base)
    distances = _distances(chances.sortWithinPartitions("lang", "term"), {lang: np.array(base, np.int64) for lang, base in bases.items()})
    side = lambda place, name: places.select("lang", F.col("place").cast("bigint").alias(place), F.col("source").alias(name))
    pairs = (
        side("one", "source").join(side("other", "item"), "lang").where("one != other")
        .join(distances, ["lang", "one", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", zero).alias("value"))
    )
    marks = _skybands(chances.where("value > 0").drop("place", "p"), top)
    marks = _skybands(marks.repartition("lang", "source"), top)
    marks = marks.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    order = "int(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)) AS rank"
    return pairs.selectExpr("*", order).union(marks.selectExpr("*", order).where(F.col("rank") <= top))
