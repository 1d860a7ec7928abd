"""Near-duplicate embeddings through an inverted multi-index.

Vectors are cut in half, and each half has its own codebook. A pair of centroids, one from each
codebook, is a cell of a product grid, and each vector lies in the cell of its nearest centroids. A
query visits the cells nearest to it, in the order of a multi-sequence traversal, and what it meets
there is verified by its exact cosine. How many cells it visits is measured on two kinds of links: those
of a sample of queries, found by brute force over all vectors, and trial links, which join sampled
vectors with points moved away from them as far as a link can reach. The trial links keep the recall up
where near-duplicates are too rare for the sample to hold any. The codebooks grow with the table, so that
cells stay small: four times the vectors get four times the cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystep.llm.components import connected_components
from keystep.llm.groups import group_starts, merge_labels, whole_groups
from keystep.llm.tables import written
from keystep.workers import ship_package

#: Queries, and vectors of one cell, that are compared with each other at once.
SLICE_ROWS = 4096
#: Trial links on which the number of cells to visit is measured.
TRIAL_LINKS = 4000
#: Queries whose cosines are held at once.
BLOCK = 256


def train_codebook(halves: np.ndarray, size: int, seed: int = 42, rounds: int = 15) -> np.ndarray:
    """``size`` centroids of ``halves`` by k-means; fewer if there are fewer distinct rows."""
    rows = np.unique(halves, axis=0)
    centroids = np.random.default_rng(seed).permutation(rows)[:size]
    for _ in range(rounds):
        nearest = _square_distances(halves, centroids).argmin(axis=1)
        sums, counts = np.zeros_like(centroids), np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, halves)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def _square_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)


def traversal(vectors: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray], cells: int) -> np.ndarray:
    """The ``cells`` nearest grid cells of each vector, nearest first.

    The cell of the a-th and b-th nearest centroids of the halves comes after all cells that are
    nearer in both, so it is among the first ``cells`` only if ``(a + 1) * (b + 1) <= cells``.
    """
    left, right = codebooks
    half = vectors.shape[1] // 2
    d1, d2 = _square_distances(vectors[:, :half], left), _square_distances(vectors[:, half:], right)
    o1, o2 = d1.argsort(axis=1, kind="stable"), d2.argsort(axis=1, kind="stable")
    d1, d2 = np.take_along_axis(d1, o1, 1), np.take_along_axis(d2, o2, 1)
    a, b = np.array([(a, b) for a in range(min(len(left), cells)) for b in range(min(len(right), cells // (a + 1)))]).T
    order = (d1[:, a] + d2[:, b]).argsort(axis=1, kind="stable")[:, :cells]
    return np.take_along_axis(o1[:, a] * len(right) + o2[:, b], order, 1)


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of length 1 in double precision."""
    flat = column.flatten().to_numpy().astype(np.float64)
    vectors = flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _homes(vectors: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The cell that each vector lies in."""
    return traversal(vectors, codebooks, 1)[:, 0]


def visits_before(vectors: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray], cells: np.ndarray) -> np.ndarray:
    """For each vector and its one of ``cells``, how many cells the vector visits before that."""
    left, right = codebooks
    half = vectors.shape[1] // 2
    d1, d2 = _square_distances(vectors[:, :half], left), _square_distances(vectors[:, half:], right)
    a, b = np.divmod(cells, len(right))
    each = np.arange(len(vectors))
    reach = d1[each, a] + d2[each, b] - 1e-12  # rounding mustn't count the cell itself
    d2.sort(axis=1)
    return np.array([np.searchsorted(second, end - first).sum() for first, second, end in zip(d1, d2, reach)], np.int64)


def _trial_visits(units: np.ndarray, codebooks: tuple, threshold: float, target: float) -> int:
    """Cells to visit to meet ``target`` of the links between ``units`` and points at the threshold.

    The points lie in random directions, spread as the vectors themselves are.
    """
    rng = np.random.default_rng(42)
    away = rng.normal(size=(len(units), len(units))) @ (units - units.mean(axis=0)) + 1e-6 * rng.normal(size=units.shape)
    away -= (away * units).sum(axis=1, keepdims=True) * units
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    points = threshold * units + max(0.0, 1 - threshold**2) ** 0.5 * away
    # A link is found if either end visits the other's cell.
    ranks = np.minimum(visits_before(units, codebooks, _homes(points, codebooks)), visits_before(points, codebooks, _homes(units, codebooks)))
    return int(np.quantile(ranks, target, method="higher")) + 1


def _sample_visits(valid: DataFrame, codebooks: tuple, sample: tuple, threshold: float, target: float) -> int:
    """Cells to visit to meet ``target`` of the sample's links, however large their groups are."""
    queries, labels, ids = sample
    homes, cells = _homes(queries, codebooks), len(codebooks[0]) * len(codebooks[1])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, int] = {}  # how far queries are from cells, as many links lie in one cell
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                vectors = unit_vectors(part.column(2))
                linked = (queries @ vectors.T >= threshold) & (labels[:, None] == part.column(1).to_numpy())
                query, other = np.nonzero(linked & (ids[:, None] != part.column(0).to_numpy()))
                if not len(query):
                    continue
                there, pair = np.unique(query * cells + _homes(vectors, codebooks)[other], return_inverse=True)
                new = np.array([p for p in there.tolist() if p not in known], np.int64)
                known.update(zip(new.tolist(), visits_before(queries[new // cells], codebooks, new % cells).tolist()))
                back, reverse = np.unique(other * cells + homes[query], return_inverse=True)
                rank = np.minimum(np.array([known[p] for p in there.tolist()])[pair], visits_before(vectors[back // cells], codebooks, back % cells)[reverse])
                found_at, links = np.unique(query * cells + rank, return_counts=True)
                yield pa.record_batch([pa.array(found_at // cells), pa.array(found_at % cells), pa.array(links)], ["query", "rank", "links"])

    rows = valid.mapInArrow(found, "query bigint, rank bigint, links bigint").groupBy("query", "rank").agg(F.sum("links").alias("links")).toArrow()
    query, rank, links = (rows.column(c).to_numpy() for c in ("query", "rank", "links"))
    own = np.bincount(query, links, minlength=len(queries))[query]
    visits = 1
    # Every link, every query and every group counts the same in turn: a group of n has about n queries with n links each.
    for power in (0, 1, 2) if len(links) else ():
        met = np.cumsum(np.bincount(rank, links / own**power))
        visits = max(visits, int(np.searchsorted(met, target * met[-1])) + 1)
    return visits


def _dealt(members: DataFrame) -> DataFrame:
    """``members`` of cells in blocks, in which queries (``asks``) meet vectors that lie in the cell.

    Both are cut into slices by the hash of their id, and each slice of queries meets each slice of
    the cell's own vectors in one block, so that a large cell's work is spread over many tasks.
    """
    slices = lambda n: F.ceil(n / SLICE_ROWS).cast("int")
    own = F.count_if(F.col("home") == F.col("cell"))
    cells = written(members.groupBy("label", "cell").agg(slices(F.count("*")).alias("askers"), slices(own).alias("holders"), F.count("*").alias("n")).where("n > 1 AND holders > 0").drop("n"), "cell-slices")
    asking = "transform(sequence(0, holders - 1), h -> struct(pmod(xxhash64(id), askers) AS asker, bigint(h) AS holder, true AS asks))"
    holding = "transform(sequence(0, askers - 1), a -> struct(bigint(a) AS asker, pmod(xxhash64(id), holders) AS holder, false AS asks))"
    blocks = F.expr(f"explode(if(home = cell, concat({asking}, {holding}), {asking}))")
    keys = ["label", "cell", "asker", "holder"]
    return (
        members.join(cells, ["label", "cell"])
        .withColumn("block", blocks)
        .select("label", "cell", "block.*", "id", "embedding", "copies", "home", "visits")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
    )


def _compare(part: pa.Table, threshold: float) -> pa.RecordBatch:
    """For each vector of one block: links met, and links that connect all that are met."""
    ids, copies, home = (part.column(c).to_numpy() for c in ("id", "copies", "home"))
    vectors, asks = unit_vectors(part.column("embedding").chunk(0)), part.column("asks").to_numpy()
    asking, holding = np.flatnonzero(asks), np.flatnonzero(~asks)
    visits = part.column("visits").chunk(0).flatten().to_numpy().reshape(len(ids), -1)
    homes, home = np.unique(home, return_inverse=True)
    place = np.minimum(np.searchsorted(homes, visits), len(homes) - 1)
    visited = np.zeros((len(ids), len(homes)), bool)  # of the cells that vectors of this block lie in
    row, visit = np.nonzero(homes[place] == visits)
    visited[row, place[row, visit]] = True
    links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for at in range(0, len(asking), BLOCK):
        rows = asking[at : at + BLOCK]
        query, met = np.nonzero((vectors[rows] @ vectors[holding].T >= threshold) & (ids[rows, None] != ids[holding]))
        query, met = rows[query], holding[met]
        np.add.at(links, query, copies[met])
        # The vector met counts the query here too, unless it visits the query's own cell and counts it there.
        unseen = ~visited[met, home[query]]
        np.add.at(links, met[unseen], copies[query[unseen]])
        merge_labels(labels, query, met)
    linked = np.flatnonzero((links > 0) | (labels != np.arange(len(ids))))
    return pa.record_batch([pa.array(ids[linked]), pa.array(ids[labels[linked]]), pa.array(links[linked])], ["id", "first", "links"])


def _finite(vector: str) -> Column:
    squares = F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    return (squares > 0) & (squares < float("inf"))  # false or null for nulls and NaN, too


def near_duplicate_groups(
    vectors: DataFrame,
    threshold: float = 0.93,
    codes: int = 16,
    cell_rows: int = 200,
    target_recall: float = 0.995,
    sample_rows: int = 20_000,
    sample_queries: int = 4000,
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vectors`` (``vec_id, embedding, label``).

    Two vectors are linked if their labels are equal and not null and the cosine, in double
    precision, is at least ``threshold``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest ``vec_id`` reachable, and ``kept`` marks the row it names. No
    link below the threshold is reported; about ``target_recall`` of the others are found. Vectors that
    are null or zero, or hold a null, NaN or infinity, have no links, and none have links with vectors
    of other lengths. For each length, the centroids of each half are fitted on at most ``sample_rows`` vectors, and
    the number of cells to visit on trial links and on the links of ``sample_queries`` vectors. There
    are as many centroids as give cells of ``cell_rows`` vectors on average, at least ``codes``. Equal
    vectors are compared once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", F.col("embedding").cast(kind).alias("embedding"))
    rows = rows.withColumn("hash", F.when(F.col("label").isNotNull() & _finite("embedding"), F.struct(F.xxhash64("label", "embedding"), F.xxhash64(F.lit(1), "label", "embedding"))))
    distinct = rows.where("hash IS NOT NULL AND vec_id IS NOT NULL").groupBy("hash")
    distinct = distinct.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
    # Only vectors of one length are compared. Those of length 1 get a zero, so that they have two halves.
    label, padded = F.xxhash64("label", F.size("embedding")), F.when(F.size("embedding") == 1, F.concat("embedding", F.array(F.lit(0.0)).cast(kind))).otherwise(F.col("embedding"))
    distinct = written(distinct.select("hash", "id", "copies", label.alias("label"), padded.alias("embedding")), "distinct-vectors")
    lengths = dict(map(tuple, distinct.groupBy(F.size("embedding")).count().collect()))
    if not lengths:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    valid = distinct.select("id", "label", "embedding", "copies")

    def fitted(length: int) -> tuple[tuple[np.ndarray, np.ndarray], int]:
        """The codebooks for vectors of one length, and the number of cells to visit."""
        own = valid.where(F.size("embedding") == length)
        sample = own.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow().combine_chunks()
        units = unit_vectors(sample.column("embedding").chunk(0))
        half, size = length // 2, max(codes, round((lengths[length] / cell_rows) ** 0.5))
        codebooks = train_codebook(units[:, :half], size), train_codebook(units[:, half:], size)
        queries = units[:sample_queries], *(sample.column(c).to_numpy()[:sample_queries] for c in ("label", "id"))
        trial = _trial_visits(units[:TRIAL_LINKS], codebooks, threshold, target_recall)
        return codebooks, max(trial, _sample_visits(own, codebooks, queries, threshold, target_recall))

    indexes = {length: fitted(length) for length in lengths}

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(2).offsets.to_numpy())
            for length in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == length))
                cells = traversal(unit_vectors(part.column(2)), *indexes[length])
                listed = pa.ListArray.from_arrays(np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32), cells.ravel())
                yield pa.record_batch([*part.columns, pa.array(cells[:, 0]), listed], [*part.schema.names, "home", "visits"])

    schema = f"id bigint, label bigint, embedding {kind}, copies bigint, home bigint, visits array<bigint>"
    dealt = _dealt(valid.mapInArrow(placed, schema).withColumn("cell", F.explode("visits")))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, 4):
            starts = np.flatnonzero(group_starts([part.column(i).to_numpy() for i in range(4)])).tolist()
            for start, end in zip(starts, [*starts[1:], part.num_rows]):
                yield _compare(part.slice(start, end - start), threshold)

    found = written(dealt.mapInArrow(compared, "id bigint, first bigint, links bigint"), "vector-links")
    reached = connected_components(found.select("id", "first"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = written(
        distinct.select("hash", "id", "copies")
        .join(links, "id", "left")
        .join(reached, F.col("id") == F.col("node"), "left")
        .select("hash", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")),
        "vector-groups",
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "hash").join(groups, "hash", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )
