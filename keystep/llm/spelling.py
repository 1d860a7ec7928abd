"""Spelling variants of words, one letter apart, found through PartEnum signatures.

A word is taken as a set of letters with their repeats numbered, which is a binary vector. One letter
added, dropped or replaced changes at most two of its places. The alphabet is partitioned into parts,
and every choice of all parts but two is enumerated: words one letter apart agree on at least one choice, so
each choice's content is an exact signature. Words that share one are compared letter by letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystep.llm.tables import written
from keystep.workers import ship_package

_RUNS = re.compile("[a-zÀ-ÿ]+")
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 1_000_000
#: Parts of the alphabet.
PARTS = 8
#: Words with one signature that are compared with each other in one task.
SLICE_ROWS = 2000


def count_words(docs: DataFrame, slip_rate: int = 97) -> DataFrame:
    """``word, n``: occurrences of all words in ``doc_id, text``, with A-Z lower-cased.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF. One in ``slip_rate`` loses a letter, as a
    typist would lose it: where ``slip_rate`` divides the CRC-32 of ``<doc_id>:<word>``, the letter at
    that number modulo the word's length is left out. A null text has no words.
    """
    ship_package(docs.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                start = zlib.crc32(doc_id + b":")
                runs = Counter(_RUNS.findall(text.lower().decode()))  # bytes lower-case A-Z alone
                slips = []
                for run in runs:
                    number = zlib.crc32(run.encode(), start)
                    if number % slip_rate == 0:
                        slips.append((run, number % len(run)))
                for run, at in slips:
                    counts[run[:at] + run[at + 1 :]] += runs.pop(run)
                counts.update(runs)
                if len(counts) > HELD_WORDS:
                    yield passed_on()
                    counts.clear()
        yield passed_on()

    texts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.where("text IS NOT NULL").mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def letter_signatures(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each word, 64-bit signatures of its letters in every choice of all parts but two, and 64 bits
    that say whether it has an even or odd number of each letter (some letters share a bit)."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    mixed = (letters + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    parts, odd = np.zeros((len(words), PARTS), np.uint64), np.zeros(len(words), np.uint64)
    # A sum doesn't depend on the letters' order and counts repeats.
    np.add.at(parts, (word, (letters % np.uint64(PARTS)).astype(np.int64)), mixed ^ (mixed >> np.uint64(32)))
    np.bitwise_xor.at(odd, word, np.uint64(1) << letters % np.uint64(64))
    whole = parts.sum(axis=1, dtype=np.uint64)
    left_out = [whole - parts[:, a] - parts[:, b] for a, b in combinations(range(PARTS), 2)]
    return np.stack([(s ^ np.uint64(i)) * np.uint64(0x94D049BB133111EB) for i, s in enumerate(left_out)], axis=1), odd


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for every two of ``words`` (``word, n``) one letter apart, once.

    A signature that many words share is dealt out: each of its slices meets all words in a task of
    its own. Most words that share one are told apart by the bits of their letters.
    """
    ship_package(words.sparkSession)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures, odd = letter_signatures(batch.column(0).to_pylist())
            offsets = np.arange(0, signatures.size + 1, signatures.shape[1], dtype=np.int32)
            listed = pa.ListArray.from_arrays(offsets, signatures.view(np.int64).ravel())
            yield pa.record_batch([*batch.columns, pa.array(odd.view(np.int64)), listed], ["word", "n", "odd", "signatures"])

    rows = words.select("word", "n").mapInArrow(signed, "word string, n bigint, odd bigint, signatures array<bigint>")
    rows = written(rows.select("word", "n", "odd", F.explode("signatures").alias("signature")), "word-signatures")
    # Signatures of many words are few, so Spark can join their list without a shuffle of all rows.
    frequent = rows.groupBy("signature").count().where(F.col("count") > SLICE_ROWS)
    slices = written(frequent.select("signature", F.ceil(F.col("count") / SLICE_ROWS).cast("int").alias("slices")), "frequent-signatures")
    rows = rows.join(slices, "signature", "left").fillna(1, ["slices"])
    own = rows.select("signature", F.expr("int(pmod(xxhash64(word), slices))").alias("slice"), "word", "n", "odd")
    met = rows.select("signature", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("odd").alias("near_odd"))
    apart = F.expr("bit_count(odd ^ near_odd) <= 2 AND word < near AND levenshtein(word, near, 1) = 1")
    return own.join(met, ["signature", "slice"]).where(apart).select("word", "n", "near", "near_n").distinct()


def spelling_forms(docs: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2, slip_rate: int = 97) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: the more usual form of every word of ``docs``, if it has one.

    Words are those of :func:`count_words` with at least ``min_letters`` letters and ``min_count`` occurrences
    (``n``). ``n_near`` counts the words one letter apart. The most frequent of them, the first in code-point
    order among equals, is the word's ``form`` if it is at least ``ratio`` times as frequent, which must be
    over 1. ``root`` is where the forms lead in the end: the word itself if it has none. An empty table gives an
    empty result.
    """
    words = count_words(docs, slip_rate).where((F.length("word") >= min_letters) & (F.col("n") >= min_count))
    words = written(words, "words")
    both_ways = "inline(array(struct(word, n, near, near_n), struct(near AS word, near_n AS n, word AS near, n AS near_n)))"
    near = near_words(words).selectExpr(both_ways).groupBy("word", "n")
    near = near.agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    near = near.select("word", "n_near", F.when(F.col("best.less") <= -ratio * F.col("n"), F.col("best")).alias("best"))
    near = written(near.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n")), "near-words")

    # Each round doubles the steps taken; counts grow with every step, so there are few.
    roots = near.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = written(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            break
    return (
        words.join(near, "word", "left").join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), "form_n")
    )
