"""Mixing sources to target weights by Poisson replication.

Every document gets a number of copies drawn from a Poisson distribution whose mean is its
source's target repetition rate. The draw inverts the distribution at a number hashed from the
seed and the document's key and text, so a retried task draws the same. Each document is then exploded by
its count, and the copies are shuffled globally by another seeded hash.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystep.llm.tables import free_name, written

#: A Poisson draw of a larger mean is the sum of several draws of at most this mean.
LARGEST_MEAN = 256


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) hashed from ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def _cumulative(mean: Column) -> Column:
    """The chances of at most 0, 1, 2, ... events at ``mean``, until less than 1e-16 is left."""
    step = lambda s, k: F.struct(
        (s["log_p"] + F.log(mean) - F.log(k)).alias("log_p"),
        (s["total"] + F.exp(s["log_p"] + F.log(mean) - F.log(k))).alias("total"),
        F.concat(s["chances"], F.array(s["total"])).alias("chances"),
    )
    start = F.struct((-mean).alias("log_p"), F.exp(-mean).alias("total"), F.array().cast("array<double>").alias("chances"))
    most = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")
    return F.aggregate(F.sequence(F.lit(1), most), start, step)["chances"]


def repetition_rates(
    docs: DataFrame, weights: Mapping[str, float] | None = None, smoothing: float = 0.5, size: float = 1.0, source: str = "source"
) -> DataFrame:
    """``source, n_docs, target_share, rate``: how often each source's documents repeat on average.

    ``weights`` gives the sources' shares of the mix in documents, in any unit; sources without a
    weight get none. Without ``weights``, a source's share is that of its number of documents to
    the power ``smoothing``, which lifts small sources. The mix has ``size`` times as many
    documents as ``docs``, on average. A null source is a source like any other.
    """
    counts = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("n_docs"))
    if weights is None:
        weight = F.pow("n_docs", F.lit(float(smoothing)))
    else:
        given = F.create_map(*[F.lit(x) for k, w in weights.items() if k is not None for x in (k, float(w))])
        weight = F.coalesce(given[F.col("source")], F.lit(0.0)) if any(k is not None for k in weights) else F.lit(0.0)
        weight = F.when(F.col("source").isNull(), F.lit(float(weights.get(None, 0.0)))).otherwise(weight)
    counts = written(counts.withColumn("weight", weight), "source-counts")
    total = counts.agg(F.sum("weight"), F.sum("n_docs")).first()
    if not total[0]:
        if total[1]:
            raise ValueError("no source of the documents has a weight over 0")
        total = (1.0, 0)
    share = F.col("weight") / F.lit(float(total[0]))
    return counts.select("source", "n_docs", share.alias("target_share"), (share * F.lit(size * total[1]) / F.col("n_docs")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    smoothing: float = 0.5,
    size: float = 1.0,
    seed: int = 42,
    source: str = "source",
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The mix: rows of ``docs`` repeated at their source's rate, in globally shuffled order.

    The columns are those of ``docs``; ``weights``, ``smoothing`` and ``size`` are as in
    :func:`repetition_rates`. Only rows that are equal in both ``key`` and ``text`` share a draw.
    An empty table gives an empty mix.
    """
    mean, parts, chances, name, copy = (free_name(docs, x) for x in ("mean", "parts", "chances", "mixed_source", "copy"))
    rates = repetition_rates(docs, weights, smoothing, size, source).where("rate > 0")
    rates = rates.withColumn(parts, F.ceil(F.col("rate") / LARGEST_MEAN).cast("int")).withColumn(mean, F.col("rate") / F.col(parts))
    rates = written(rates.select(F.col("source").alias(name), parts, _cumulative(F.col(mean)).alias(chances)), "repetition-chances")

    def draw(part: Column) -> Column:
        at = _uniform(F.lit(seed), F.col(key), F.col(text), part)
        return F.size(F.filter(chances, lambda c: c <= at))

    count = F.aggregate(F.sequence(F.lit(1), F.col(parts)), F.lit(0), lambda n, part: n + draw(part))
    place = F.xxhash64(F.lit(seed + 1), F.col(key), F.col(text), F.col(copy))
    return (
        docs.join(rates, F.col(source).eqNullSafe(F.col(name)))
        .withColumn(copy, count)
        .where(F.col(copy) > 0)
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copy))))
        .select(*[F.col(f"`{c}`") for c in docs.columns], copy)
        .repartition(place)
        .sortWithinPartitions(place)
        .drop(copy)
    )
