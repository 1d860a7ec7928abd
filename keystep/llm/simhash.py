"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked through BK-trees.

Fingerprints within ``radius`` bits of each other are linked. Cutting the 64 bits into
``radius + 2`` blocks leaves at least two blocks unchanged in any such pair, so the fingerprints
are sharded by every pair of blocks, and each shard is searched through its own BK-tree: children
are keyed by their Hamming distance to the parent, and only edges within the radius are followed.
The trees reach the tasks that hold their queries through the shuffle. They are not sent through
the driver, as together they grow with the corpus. A shard with very many fingerprints is dealt
out in slices, and each slice's tree is searched by every other slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystep.llm.components import connected_components
from keystep.llm.groups import group_starts, merge_labels, sliced_groups, whole_groups
from keystep.llm.tables import free_name, written
from keystep.workers import ship_package

#: Fingerprints of one shard that one task compares with each other.
SLICE_ROWS = 8192
#: Pairs of query and tree node that are looked at together.
FRONTIER = 2_000_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of one text: each bit is that of more than half of the shingles' hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle_words + 1)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    stops = ends[len(words) - n :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], 42) for i, j in zip(starts, stops)), "<u8", n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        bits = np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def _text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def fingerprints(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed bigint) and ``text_hash`` of every text.

    Words are separated by ASCII white space, with A-Z lower-cased; a text of fewer words than
    a shingle is one shingle, and a null or empty text has fingerprint 0.
    """
    ship_package(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64)), batch.column(2)], ["doc_id", "fingerprint", "text_hash"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), _text_hash())
    return rows.mapInArrow(hashed, "doc_id bigint, fingerprint bigint, text_hash bigint")


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class BKForest:
    """A BK-tree for each run of equal ``groups``, all grown together one level at a time."""

    def __init__(self, groups: np.ndarray, prints: np.ndarray):
        self.prints = prints
        self.root: dict[int, int] = {}
        n = len(prints)
        self.first_child, self.children, self.edge = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
        order: list[np.ndarray] = []  # positions in ``prints`` as they become nodes; siblings adjoin
        rest = np.argsort(groups, kind="stable")
        cell = groups[rest]
        parent, added = None, 0
        while len(rest):
            head = np.r_[True, cell[1:] != cell[:-1]]
            nodes = rest[head]
            if parent is None:
                self.root = dict(zip(groups[nodes].tolist(), nodes.tolist()))
            else:
                above = parent[head]
                starts = np.flatnonzero(np.r_[True, above[1:] != above[:-1]])
                self.first_child[above[starts]] = added + starts
                self.children[above[starts]] = np.diff(np.r_[starts, len(above)])
                self.edge[nodes] = _distance(prints[nodes], prints[above])
            order.append(nodes)
            added += len(nodes)
            parent = nodes[np.cumsum(head) - 1][~head]
            rest = rest[~head]
            # At most 65 distances to a parent, so parent and distance make one number.
            cell = parent * 65 + _distance(prints[rest], prints[parent])
            sort = np.argsort(cell, kind="stable")
            rest, cell, parent = rest[sort], cell[sort], parent[sort]
        self.order = np.concatenate(order) if order else np.zeros(0, np.int64)

    def search(self, groups: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of query and tree position within ``radius`` bits, tree level by tree level."""
        node = np.array([self.root.get(g, -1) for g in groups.tolist()], np.int64)
        query = np.flatnonzero(node >= 0)
        node = node[query]
        while len(query):
            far = _distance(prints[query], self.prints[node])
            near = far <= radius
            yield query[near], node[near]
            count = self.children[node]
            at = np.repeat(self.first_child[node] - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
            below, query, far = self.order[at], np.repeat(query, count), np.repeat(far, count)
            follow = np.abs(self.edge[below] - far) <= radius
            query, node = query[follow], below[follow]


def _shard_links(shard: np.ndarray, in_tree: np.ndarray, asking: np.ndarray, prints: np.ndarray, ids: np.ndarray, radius: int) -> pa.RecordBatch:
    """Links that connect all fingerprints which whole shards connect, one for each member at most."""
    labels = np.arange(len(ids))
    tree, asks = np.flatnonzero(in_tree), np.flatnonzero(asking)
    forest = BKForest(shard[tree], prints[tree])
    sizes = dict(zip(*(x.tolist() for x in np.unique(shard[tree], return_counts=True))))
    load = np.cumsum([sizes.get(g, 0) for g in shard[asks].tolist()]) // FRONTIER
    for part in np.split(asks, np.flatnonzero(np.diff(load)) + 1):
        for query, node in forest.search(shard[part], prints[part], radius):
            merge_labels(labels, part[query], tree[node])
    linked = labels != np.arange(len(ids))
    return pa.record_batch([pa.array(ids[linked]), pa.array(ids[labels[linked]])], ["a", "b"])


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` between ids of ``prints`` (``fingerprint, id``, both distinct) that connect
    all fingerprints within ``radius`` bits of each other, directly or through others."""
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [F.shiftrightunsigned("fingerprint", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) for lo, hi in zip(cuts, cuts[1:])]
    keys = [
        F.shiftleft(blocks[i], 40).bitwiseOR(blocks[j]).bitwiseOR(F.lit(n << 33))
        for n, (i, j) in enumerate(combinations(range(radius + 2), 2))
    ]
    members = prints.select("fingerprint", "id", F.explode(F.array(*keys)).alias("shard"))
    dealt = sliced_groups(members, ["shard"], "id", SLICE_ROWS)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, 3):
            shard, low, high, own, prints, ids = (c.to_numpy() for c in part.columns)
            block = np.cumsum(group_starts([shard, low, high]))
            # The tree of the low slice is searched by the high one, or by itself.
            yield _shard_links(block, own == low, own == high, prints.view(np.uint64), ids, radius)

    return dealt.mapInArrow(linked, "a bigint, b bigint")


def _fingerprint_groups(prints: DataFrame, radius: int) -> DataFrame:
    """``fingerprint, first`` of every fingerprint of ``prints``: the smallest ``doc_id, text_hash``
    of its group, or null if no document of the group has a ``doc_id``."""
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))
    distinct = written(prints.groupBy("fingerprint").agg(F.min(named).alias("own")), "distinct-fingerprints")
    # Fingerprints are linked themselves, as different ones can have the same doc_id.
    reached = connected_components(near_links(distinct.select("fingerprint", F.col("fingerprint").alias("id")), radius))
    groups = written(
        distinct.join(reached, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "own", "component"),
        "fingerprint-components",
    )
    # A component is named by its smallest fingerprint, which has none itself.
    linked = groups.select("own", F.coalesce("component", "fingerprint").alias("group")).join(reached.select(F.col("component").alias("group")).distinct(), "group", "left_semi")
    least = written(linked.groupBy("group").agg(F.min("own").alias("least")), "group-firsts")
    return written(
        groups.join(least, F.coalesce("component", "fingerprint") == F.col("group"), "left").select("fingerprint", F.coalesce("least", "own").alias("first")),
        "fingerprint-groups",
    )


def simhash_groups(docs: DataFrame, shingle_words: int = 5, radius: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` reachable by links. Equal fingerprints are first
    counted as one, so exact copies cost nothing further. Rows that repeat a ``doc_id`` each get
    a row; a null ``doc_id`` never names a group unless all of its members are null.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    return prints.join(_fingerprint_groups(prints, radius), "fingerprint").select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each group of :func:`simhash_groups`: that with the smallest
    ``doc_id``, and of several with this ``doc_id`` that with the smallest hash of its text. Rows
    without a ``doc_id`` stay."""
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    groups = prints.join(_fingerprint_groups(prints, radius), "fingerprint")
    key, text = free_name(docs, "other_id"), free_name(docs, "other_text")
    names = [F.col("doc_id").alias(key), F.col("text_hash").alias(text)]
    same = (F.col("doc_id") == F.col(key)) & (_text_hash() == F.col(text))
    later = written(groups.where("doc_id != first.doc_id OR doc_id IS NOT NULL AND text_hash != first.text_hash").select(*names).distinct(), "near-duplicates")
    kept = docs.join(later, same, "left_anti")
    repeated = written(prints.groupBy("doc_id", "text_hash").count().where("count > 1 AND doc_id IS NOT NULL").select(*names), "repeated-documents")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, same, "left_anti").union(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
