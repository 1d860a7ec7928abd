"""Benchmark decontamination by a generalised suffix automaton over words.

The automaton of all test items recognises every run of words that occurs in some item. A document's
words are streamed through it once, tracking the longest run that ends at each word; runs as long as
a window, or as a whole shorter item, are hits. Hit spans can be removed, and documents that consist
mostly of them dropped.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystep.llm.tables import free_name, written
from keystep.workers import ship_package

#: Words are runs of digits, ASCII letters and all other non-ASCII characters, in UTF-8.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _words(text: str | None) -> list[bytes]:
    return _WORD.findall((text or "").encode().lower())


class _GrowingAutomaton:
    """Suffix automaton to which runs of word numbers are added; state 0 is the empty run.

    Most states are followed by one word only, which arrays hold; dictionaries hold any others.
    """

    def __init__(self):
        self.links, self.lengths, self.words, self.targets = (array("i", [x]) for x in (-1, 0, -1, 0))
        self.others: dict[int, dict[int, int]] = {}

    def after(self, state: int, word: int) -> int:
        if self.words[state] == word:
            return self.targets[state]
        others = self.others.get(state)
        return others.get(word, 0) if others else 0

    def _lead(self, state: int, word: int, target: int) -> None:
        if self.words[state] in (-1, word):
            self.words[state], self.targets[state] = word, target
        else:
            self.others.setdefault(state, {})[word] = target

    def _state(self, length: int, link: int, like: int | None = None) -> int:
        new = len(self.lengths)
        self.lengths.append(length), self.links.append(link)
        self.words.append(-1 if like is None else self.words[like])
        self.targets.append(0 if like is None else self.targets[like])
        if like in self.others:
            self.others[new] = dict(self.others[like])
        return new

    def _split(self, state: int, word: int) -> int:
        """The state of the run ``state`` + ``word`` alone, apart from longer runs."""
        after = self.after(state, word)
        if self.lengths[after] == self.lengths[state] + 1:
            return after
        own = self._state(self.lengths[state] + 1, self.links[after], after)
        self.links[after] = own
        while state >= 0 and self.after(state, word) == after:
            self._lead(state, word, own)
            state = self.links[state]
        return own

    def extend(self, last: int, word: int) -> int:
        """The state of the run ``last`` + ``word``, where ``last`` is a whole item so far."""
        if self.after(last, word):
            return self._split(last, word)
        new = self._state(self.lengths[last] + 1, 0)
        while last >= 0 and not self.after(last, word):
            self._lead(last, word, new)
            last = self.links[last]
        if last >= 0:
            self.links[new] = self._split(last, word)
        return new

    def edges(self) -> np.ndarray:
        """Rows of state, word and state after it, in order."""
        words = np.array(self.words)
        single = np.flatnonzero(words >= 0)
        others = np.fromiter((x for s, m in self.others.items() for edge in m.items() for x in (s, *edge)), np.int32)
        rows = np.r_[np.c_[single, words[single], np.array(self.targets)[single]].astype(np.int32), others.reshape(-1, 3)]
        return rows[np.lexsort((rows[:, 1], rows[:, 0]))]


def _flat(numbers: np.ndarray) -> array:
    """``numbers`` as an array whose single values Python reads fast."""
    return array("i", numbers.astype(np.int32).tobytes())


class SuffixAutomaton:
    """All runs of words of the added items, and the items that hold each run of ``window`` words.

    Words, states and items are numbers in flat arrays, about 50 bytes for each word of the items.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        growing, sizes, ends = _GrowingAutomaton(), [], array("i")
        for _, text in items:
            last, found = 0, _words(text)
            for word in found:
                last = growing.extend(last, self.vocabulary.setdefault(word, len(self.vocabulary)))
                ends.append(last)
            sizes.append(len(found))
        self.least = min([window, *filter(None, sizes)])
        self.links, self.lengths = growing.links, growing.lengths
        edges = growing.edges()
        self.first_edge = _flat(np.searchsorted(edges[:, 0], np.arange(len(self.links) + 1)))
        self.words, self.targets = _flat(edges[:, 1]), _flat(edges[:, 2])
        self._note_items(np.array(sizes, np.int64), np.array(ends, np.int64))

    def _note_items(self, sizes: np.ndarray, ends: np.ndarray) -> None:
        """Note where windows end, given the words of each item and the state behind each word."""
        links, lengths = np.array(self.links), np.array(self.lengths)
        item = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(1, len(item) + 1) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        whole = (place == sizes[item]) & (place < self.window)
        noted = (lengths >= self.window) & (lengths[links] < self.window)
        noted[ends[whole]] = True
        nearest = np.where(noted, np.arange(len(links)), np.maximum(links, 0))
        while (further := nearest[nearest]).tobytes() != nearest.tobytes():
            nearest = further
        #: The nearest state by links, itself included, that ends a window or a whole shorter item; else 0.
        self.nearest = _flat(nearest)
        ending = whole | (place >= self.window)
        pairs = np.unique(nearest[ends[ending]] * np.int64(len(sizes) + 1) + item[ending])
        states, holders = np.divmod(pairs, len(sizes) + 1)
        #: Items of each such state.
        self.first_holder, self.holders = _flat(np.searchsorted(states, np.arange(len(links) + 1))), _flat(holders)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans ``(first, past the last)`` of hit words, and the items with occurring windows."""
        spans: list[tuple[int, int]] = []
        ended: set[int] = set()
        window, least, links, lengths, nearest = self.window, self.least, self.links, self.lengths, self.nearest
        first_edge, edge_words, targets = self.first_edge, self.words, self.targets
        known = bytes(map(self.vocabulary.__contains__, words))
        # Shorter runs of known words can't hold a window.
        for run in re.finditer(b"\x01{%d,}" % least, known):
            state = length = 0
            for i in range(*run.span()):
                word = self.vocabulary[words[i]]
                while state:
                    edge, end = first_edge[state], first_edge[state + 1]
                    if end - edge > 1:
                        edge = bisect_left(edge_words, word, edge, end)
                    if edge < end and edge_words[edge] == word:
                        state = targets[edge]
                        break
                    state = links[state]
                    length = lengths[state]
                else:
                    state = targets[word]  # each word follows the empty run, in order of their numbers
                length += 1
                if length < least:
                    continue
                holder = nearest[state if length >= window or length == lengths[state] else links[state]]
                while holder:
                    ended.add(holder)
                    start = i + 1 - min(window, lengths[holder])
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, i + 1))
                    holder = nearest[links[holder]]
        return spans, {self.names[n] for s in ended for n in self.holders[self.first_holder[s] : self.first_holder[s + 1]]}


def build_automaton(benchmark: DataFrame, window: int = 10) -> SuffixAutomaton:
    """The automaton of ``benchmark`` (``item_id, text``), which every worker gets whole.

    Items without words, or with a null id or text, have no windows. Rows that repeat an id count
    as one item with the windows of each row.
    """
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).dropna().distinct().collect()
    return SuffixAutomaton(list(map(tuple, rows)), window)


def _pieces(text: str, window: int, size: int) -> Iterator[str]:
    """``text`` in runs of at most ``size`` words that together hold the same windows."""
    words = _words(text)
    if len(words) <= size:
        yield text
        return
    for at in range(0, len(words) - window + 1, size - window + 1):
        yield b" ".join(words[at : at + size]).decode()


def benchmark_parts(benchmark: DataFrame, window: int, max_chars: int) -> list[DataFrame]:
    """``benchmark`` in parts of about ``max_chars`` characters, with long items cut into pieces."""
    chars = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = -(-chars // max_chars)
    if parts <= 1:
        return [benchmark]
    ship_package(benchmark.sparkSession)
    size = max(2 * window, max_chars // 100)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0), batch.column(1)):
                pieces = list(_pieces(text.as_py(), window, size))
                yield pa.record_batch([pa.array([item.as_py()] * len(pieces), pa.string()), pa.array(pieces, pa.string())], ["item_id", "text"])

    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).dropna()
    pieces = written(rows.mapInArrow(cut, "item_id string, text string"), "benchmark-pieces")
    return [pieces.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) for part in range(parts)]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` in order, with those joined that overlap or adjoin."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and merged[-1][1] >= start:
            start, end = merged[-1][0], max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


def _with_earlier(automaton: SuffixAutomaton, words: list[bytes], earlier: list[str] | None) -> tuple[list[tuple[int, int]], set[str]]:
    """Spans and item ids of ``words``, together with those that other parts gave, as JSON."""
    spans, items = automaton.scan(words)
    for more, others in map(json.loads, () if earlier is None else earlier):
        spans, items = _merged([*spans, *map(tuple, more)]), items | set(others)
    return spans, items


def _all_but_last(docs: DataFrame, benchmark: DataFrame, window: int, max_chars: int, hits: str) -> tuple[DataFrame, Broadcast]:
    """``docs`` with what all parts of the benchmark but one hit, in column ``hits``, and the
    automaton of that one. The parts take turns, so a worker holds one automaton at a time. What they
    hit is kept by the texts' hashes, apart from the texts, and joined to them once."""
    context = docs.sparkSession.sparkContext
    *parts, last = benchmark_parts(benchmark, window, max_chars)
    found = []
    for part in parts:
        shared = context.broadcast(build_automaton(part, window))

        @F.pandas_udf("string")
        def scanned(texts: pd.Series) -> pd.Series:
            results = (shared.value.scan(_words(t)) for t in texts)
            return pd.Series([json.dumps([spans, sorted(items)]) if spans else None for spans, items in results], dtype=object)

        text = F.col("text").cast("string")
        hit = docs.select(F.sha2(text, 256).alias("hit_text"), scanned.asNondeterministic()(text).alias("hit")).where("hit IS NOT NULL")
        found.append(written(hit.groupBy("hit_text").agg(F.first("hit").alias("hit")), "benchmark-hits"))
        shared.destroy()
    shared = context.broadcast(build_automaton(last, window))
    if not found:
        return docs.withColumn(hits, F.lit(None).cast("array<string>")), shared
    # Each part gives a text once, so a list has at most one entry for each part.
    key = free_name(docs, "hit_text")
    by_text = reduce(DataFrame.union, found).groupBy(F.col("hit_text").alias(key)).agg(F.collect_list("hit").alias(hits))
    keyed = docs.withColumn(key, F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256))
    return keyed.join(by_text, key, "left").drop(key), shared


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_chars: int = 4_000_000) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, item_ids`` of every document.

    A word is hit if it lies in a run of ``window`` words that some item has too, or in a whole item
    of fewer words. ``item_ids`` are the items with such runs, sorted as strings; ``items_sha256`` is
    the hash of their comma-joined list. Case of A-Z and ASCII punctuation don't matter. A benchmark
    of more than ``max_chars`` characters is searched in parts, each in a pass of its own.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    rows, shared = _all_but_last(rows, benchmark, window, max_chars, "hits")
    schema = "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean, item_ids array<string>"
    arrow = [pa.int64()] * 4 + [pa.string(), pa.bool_(), pa.list_(pa.string())]

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            rows = []
            for doc_id, text, earlier in zip(*batch.columns):
                words = _words(text.as_py())
                spans, found = _with_earlier(automaton, words, earlier.as_py())
                items = sorted(found)
                hit = sum(end - start for start, end in spans)
                rows.append((doc_id.as_py(), len(words), hit, len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), hit > 0, items))
            columns = zip(*rows) if rows else [[]] * len(arrow)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, arrow)], [c.split()[0] for c in schema.split(", ")])

    return rows.mapInArrow(matched, schema)


def remove_benchmark_spans(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5, max_chars: int = 4_000_000) -> DataFrame:
    """``docs`` without their hit spans, and without the documents of which more than
    ``max_coverage`` of the words are hit. Texts without hits stay as they are, null ones too.
    ``max_chars`` is that of :func:`benchmark_overlap`."""
    ship_package(docs.sparkSession)
    result, hits = free_name(docs, "cleaned"), free_name(docs, "hits")
    docs, shared = _all_but_last(docs, benchmark, window, max_chars, hits)

    def clean(text: str | None, earlier: list[str] | None) -> tuple[str | None, bool]:
        words = _words(text)
        spans, _ = _with_earlier(shared.value, words, earlier)
        if not spans:
            return text, True
        if sum(end - start for start, end in spans) > max_coverage * len(words):
            return None, False
        raw = text.encode()
        at = [m.span() for m in _WORD.finditer(raw.lower())]
        kept, done = [], 0
        for start, end in spans:
            kept.append(raw[done : at[start][0]])
            done = at[end - 1][1]
        return b"".join([*kept, raw[done:]]).decode(), True

    @F.pandas_udf("text string, stays boolean")
    def cleaned(rows: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, earlier in rows:
            yield pd.DataFrame([clean(t, e) for t, e in zip(texts, earlier)], columns=["text", "stays"])

    # Taken as nondeterministic, it runs once for the filter and the new text together.
    return (
        docs.withColumn(result, cleaned.asNondeterministic()(F.col("text").cast("string"), F.col(hits)))
        .where(F.col(result)["stays"])
        .withColumn("text", F.col(result)["text"])
        .drop(result, hits)
    )
