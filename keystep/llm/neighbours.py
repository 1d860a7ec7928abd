"""Approximate nearest neighbours through a forest of random-projection trees.

Each tree halves the vectors again and again at the median of their projections on random directions, one
for each level. A query descends into its own leaf of every tree, and one priority queue, shared by all
trees, holds the branches that it passed by, by how far the query is from them at least. The leaves are
visited in the queue's order, and the vectors in them are ranked by their exact cosines. How many leaves a
query visits is measured on queries whose true neighbours are known.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystep.llm.groups import group_starts, whole_groups
from keystep.llm.tables import written
from keystep.workers import ship_package

#: Vectors of adjoining leaves that are searched together.
SLICE_ROWS = 32_768
#: Vectors that are placed in the forest, and queries that are compared, at once.
BLOCK = 1024


@dataclass(frozen=True)
class Forest:
    """``directions`` of every tree and level, and the ``cuts`` of every tree's branches, level by level."""

    directions: np.ndarray
    cuts: np.ndarray

    def projected(self, units: np.ndarray) -> np.ndarray:
        """The projections of each vector, by tree and level."""
        return np.einsum("nd,tld->ntl", units, self.directions, optimize=True)

    def leaves(self, units: np.ndarray) -> np.ndarray:
        """The leaf of each vector in every tree."""
        projected = self.projected(units)
        nodes, trees = np.zeros(projected.shape[:2], np.int64), np.arange(len(self.cuts))
        for level in range(projected.shape[2]):
            nodes = 2 * nodes + (projected[:, :, level] > self.cuts[trees, 2**level - 1 + nodes])
        return nodes

    def visits(self, unit: np.ndarray) -> Iterator[tuple[int, int]]:
        """All leaves as ``(tree, leaf)``, the most promising ones first."""
        projected, cuts = self.projected(unit[None])[0].tolist(), self.cuts
        depth = len(projected[0])
        queue = [(0.0, tree, 0, 0) for tree in range(len(cuts))]
        while queue:
            away, tree, level, node = heappop(queue)
            while level < depth:
                beyond = projected[tree][level] - float(cuts[tree, 2**level - 1 + node])
                node = 2 * node + (beyond > 0)
                level += 1
                heappush(queue, (away + beyond * beyond, tree, level, node ^ 1))
            yield tree, node


def plant_forest(sample: np.ndarray, trees: int, depth: int, seed: int = 42) -> Forest:
    """A forest with ``2 ** depth`` leaves a tree, its cuts fitted on the unit vectors of ``sample``."""
    rng = np.random.default_rng(seed)
    dims = sample.shape[1]
    directions, cuts = np.zeros((trees, depth, dims)), np.zeros((trees, 2**depth - 1))
    for tree in range(trees):
        for level in range(0, depth, dims):
            # At right angles, the distances to several cuts add up to the distance from what is behind them.
            basis = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
            directions[tree, level : level + dims] = basis[: depth - level]
        projected, nodes = sample @ directions[tree].T, np.zeros(len(sample), np.int64)
        for level in range(depth):
            order = np.lexsort((projected[:, level], nodes))
            ends = np.searchsorted(nodes[order], np.arange(2**level + 1))
            middles = order[np.minimum((ends[:-1] + ends[1:]) // 2, len(order) - 1)]
            cuts[tree, 2**level - 1 : 2 ** (level + 1) - 1] = projected[middles, level]
            nodes = 2 * nodes + (projected[:, level] > cuts[tree, 2**level - 1 + nodes])
    return Forest(directions, cuts)


def _scaled(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors in double precision, each scaled by a power of two so that no square overflows, and their lengths."""
    vectors = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _units(column: pa.Array) -> np.ndarray:
    vectors, norms = _scaled(column)
    return vectors / norms[:, None]


def _usable(vector: str) -> Column:
    """Whether a vector has a direction: all components are finite, and one isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _nearest(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and one of its ``k`` nearest vectors; ties with the last one are all kept."""
    cosines = queries @ vectors.T
    least = np.partition(cosines, -k, axis=1)[:, -k] if k < len(vectors) else np.full(len(queries), -np.inf)
    return np.nonzero(cosines >= least[:, None] - 1e-9)


def _measured_visits(base: DataFrame, sample: np.ndarray, forest: Forest, k: int, target: float) -> int:
    """Leaves to visit so that ``target`` of the sample's true neighbours are in them."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = _units(batch.column(0))
                query, met = _nearest(sample, units, k)
                cosines = (sample[query] * units[met]).sum(axis=1)
                yield pa.record_batch([pa.array(query), pa.array(cosines), batch.column(1).take(pa.array(met))], ["query", "cosine", "leaves"])

    pairs = base.select("embedding", "leaves").mapInArrow(found, "query bigint, cosine double, leaves array<bigint>")
    true = pairs.selectExpr("*", "row_number() OVER (PARTITION BY query ORDER BY cosine DESC) AS rank").where(F.col("rank").between(2, k))  # the first is the vector itself
    wanted: dict[int, list[list[int]]] = {}
    for row in true.select("query", "leaves").collect():
        wanted.setdefault(row.query, []).append(row.leaves)
    ranks = []
    for query, left in wanted.items():
        for rank, (tree, leaf) in enumerate(forest.visits(sample[query]), 1):
            still = [leaves for leaves in left if leaves[tree] != leaf]
            ranks += [rank] * (len(left) - len(still))
            left = still
            if not left:
                break
    return int(np.quantile(ranks, target, method="higher")) if ranks else 1


def _search(base: DataFrame, asked: DataFrame, length: int, k: int, trees: int, leaf_rows: int, target_recall: float, sample_rows: int, sample_queries: int) -> DataFrame:
    """``query, vec_id, score`` for vectors of one length; more than the ``k`` nearest, and some repeatedly."""
    base, asked = (df.where(F.size("embedding") == length) for df in (base, asked))
    sample = base.select("embedding", "id").orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow().combine_chunks()
    units = _units(sample.column("embedding").chunk(0))
    leaves = min(base.count() // leaf_rows, len(units) // 8)
    forest = plant_forest(units, trees, max(0, leaves.bit_length() - 1))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                some = batch.slice(at, BLOCK)
                own = forest.leaves(_units(some.column("embedding")))
                listed = pa.ListArray.from_arrays(np.arange(0, own.size + 1, trees, dtype=np.int32), own.ravel())
                yield pa.record_batch([*some.columns, listed], [*some.schema.names, "leaves"])

    kind = base.schema["embedding"].dataType.simpleString()
    base = written(base.mapInArrow(placed, f"id bigint, ids array<bigint>, embedding {kind}, leaves array<bigint>"), "placed-vectors")
    visits = _measured_visits(base, units[:sample_queries], forest, k, target_recall)
    depth = forest.directions.shape[1]
    # Adjoining leaves lie on one branch, which a query visits once for all of them.
    lower = min(depth, max(0, int(np.log2(SLICE_ROWS * 2**depth / base.count())))) if depth else 0
    members = base.select(F.posexplode("leaves").alias("tree", "leaf"), "id", "ids", "embedding").withColumn("branch", F.shiftright("leaf", lower))
    held = np.zeros((trees, 2**depth), np.int64)
    for row in members.groupBy("tree", "leaf").count().toLocalIterator():  # no more rows than the forest has leaves
        held[row.tree, row.leaf] = row["count"]
    slices = -(-held.reshape(trees, -1, 2**lower).sum(axis=2) // SLICE_ROWS)

    def visiting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, visited = [], []
            for row, unit in enumerate(_units(batch.column(1)) if batch.num_rows else ()):
                met, branches = [0] * trees, defaultdict(list)
                for rank, (tree, leaf) in enumerate(forest.visits(unit), 1):
                    branches[tree, leaf >> lower].append(leaf)
                    met[tree] += held[tree, leaf]
                    if rank >= visits and max(met) >= k:
                        break
                for (tree, branch), leaves in branches.items():
                    for part in range(slices[tree, branch]):
                        rows.append(row)
                        visited.append((tree, branch, part, leaves))
            some = batch.take(pa.array(rows, pa.int64()))
            tree, branch, part, leaves = zip(*visited) if visited else ((), (), (), ())
            places = [pa.array(tree, pa.int32()), pa.array(branch, pa.int64()), pa.array(part, pa.int32()), pa.array(leaves, pa.list_(pa.int64()))]
            yield pa.record_batch([*places, *some.columns], [*keys, "leaves", "id", "embedding"])

    keys = ["tree", "branch", "slice"]
    visitors = asked.select("id", "embedding").mapInArrow(visiting, f"tree int, branch bigint, slice int, leaves array<bigint>, id bigint, embedding {kind}")
    counts = base.sparkSession.createDataFrame(
        [(tree, branch, int(n)) for tree, row in enumerate(slices) for branch, n in enumerate(row) if n > 1], "tree int, branch bigint, slices int"
    )
    members = members.join(F.broadcast(counts), ["tree", "branch"], "left")
    part = F.expr("int(pmod(xxhash64(id), coalesce(slices, 1)))")
    members = members.select("tree", "branch", part.alias("slice"), F.array("leaf").alias("leaves"), "id", "ids", "embedding")

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, 3):
            starts = np.flatnonzero(group_starts([part.column(i).to_numpy() for i in range(3)])).tolist()
            for start, end in zip(starts, [*starts[1:], part.num_rows]):
                yield from _compare(part.slice(start, end - start).combine_chunks(), k)

    visitors = visitors.withColumn("ids", F.lit(None).cast("array<bigint>"))
    blocks = members.unionByName(visitors).repartition(*keys).sortWithinPartitions(*keys)
    return blocks.mapInArrow(ranked, "query bigint, vec_id bigint, score double")


def _compare(part: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` nearest vectors of each query on one branch, among those in the leaves that it visits."""
    ids, same, leaves = part.column("id").to_numpy(), part.column("ids"), part.column("leaves")
    asks = same.is_null().to_numpy()
    if asks.all() or not asks.any():
        return
    vectors, norms = _scaled(part.column("embedding").chunk(0))
    units = vectors / norms[:, None]
    holding = np.flatnonzero(~asks)
    homes = leaves.chunk(0).take(pa.array(holding)).flatten().to_numpy()
    order = homes.argsort(kind="stable")
    holding, homes = holding[order], homes[order]
    for asking in np.array_split(np.flatnonzero(asks), -(-int(asks.sum()) // BLOCK)):
        lists = leaves.chunk(0).take(pa.array(asking))
        query, leaf = np.repeat(asking, np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
        order = leaf.argsort(kind="stable")
        query, leaf = query[order], leaf[order]
        pairs = []
        for own in np.unique(leaf):
            visitors, met = (rows[slice(*np.searchsorted(at, [own, own + 1]))] for rows, at in ((query, leaf), (holding, homes)))
            if len(met):
                one, other = _nearest(units[visitors], units[met], k)
                pairs.append((visitors[one], met[other]))
        if not pairs:
            continue
        query, met = map(np.concatenate, zip(*pairs))
        score = (vectors[query] * vectors[met]).sum(axis=1) / (norms[query] * norms[met])
        order = np.lexsort((-score, query))
        query, met, score = query[order], met[order], score[order]
        last = np.minimum(np.searchsorted(query, query) + k, np.searchsorted(query, query, "right")) - 1
        kept = score >= score[last]  # ties with the last one stay, too
        query, score, equal = query[kept], score[kept], same.chunk(0).take(pa.array(met[kept]))
        times = np.diff(equal.offsets.to_numpy())
        yield pa.record_batch([pa.array(np.repeat(ids[query], times)), equal.flatten(), pa.array(np.repeat(score, times))], ["query", "vec_id", "score"])


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    trees: int = 4,
    leaf_rows: int = 128,
    target_recall: float = 0.97,
    sample_rows: int = 50_000,
    sample_queries: int = 400,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest of ``vectors`` for each row of ``queries``.

    Both tables have ``vec_id`` and ``embedding``. Nearness is the cosine in double precision, largest
    first, ties to the smaller ``vec_id``; a query's own ``vec_id`` is left out. There are fewer rows only if there
    are fewer vectors. About ``target_recall`` of the rows are the true ones, as measured on ``sample_queries``
    vectors against all others. The trees' cuts are fitted on at most ``sample_rows`` vectors, which also bounds the
    number of leaves: below that bound a leaf has about ``leaf_rows`` vectors.

    Vectors that are null, empty or zero, or hold a null, NaN or infinity, take no part, nor do rows without a
    ``vec_id``. Only vectors with equally many components are compared. Equal vectors are searched for once, and of
    those only the first ``k + 1`` are held, as no others can be among the nearest.
    """
    ship_package(vectors.sparkSession)
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast(kind).alias("embedding"))
        key = F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
        return rows.where(F.col("vec_id").isNotNull() & _usable("embedding")).withColumn("key", key)

    first = usable(vectors).dropDuplicates(["vec_id", "key"]).selectExpr("*", "row_number() OVER (PARTITION BY key ORDER BY vec_id) AS place").where(F.col("place") <= k + 1)
    base = first.groupBy("key").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"), F.first("embedding").alias("embedding"))
    base = written(base.select(F.col("ids")[0].alias("id"), "ids", "embedding"), "distinct-vectors")
    asking = written(usable(queries), "queries")
    asked = asking.groupBy("key").agg(F.first("embedding").alias("embedding")).withColumn("id", F.monotonically_increasing_id())
    asked = written(asked, "distinct-queries")  # which settles the numbers
    lengths = [r.length for r in base.select(F.size("embedding").alias("length")).distinct().collect()]
    searched = [_search(base, asked, length, k + 1, trees, leaf_rows, target_recall, sample_rows, sample_queries) for length in lengths]
    if not searched:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    found = reduce(DataFrame.union, searched).groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    found = found.selectExpr("*", "row_number() OVER (PARTITION BY query ORDER BY score DESC, vec_id) AS place").where(F.col("place") <= k + 1)
    lists = found.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    return (
        asking.select("key", F.col("vec_id").alias("query_id")).distinct()
        .join(asked.select("key", F.col("id").alias("query")), "key")
        .join(lists, "query")
        .select("query_id", F.posexplode(F.filter("near", lambda n: n["vec_id"] != F.col("query_id"))).alias("at", "near"))
        .where(F.col("at") < k)
        .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "near.vec_id", "near.score")
    )
