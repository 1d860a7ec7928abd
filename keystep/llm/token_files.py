"""Token ids in ORC files that can be read stripe by stripe and pruned by document id.

Unless they are to keep their order, documents are range partitioned and sorted by ``doc_id``, so each
file, stripe and row group covers a narrow range of ids. ORC stores the ids with its integer run-length encoding, keeps a row
index for every ``row_group`` documents, and a Bloom filter on ``doc_id``; a reader that filters on
``doc_id`` skips whole stripes by this metadata, and tasks read different stripes in parallel.
"""

from __future__ import annotations

import json
import os
import sys
import zlib
from array import array
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystep.llm.tables import written
from keystep.sources.paths import refuse_existing
from keystep.workers import ship_package

#: What the files hold: each document's place among all, and its ids.
TOKEN_COLUMNS = "doc_id bigint, part int, place bigint, tokens array<int>"
#: Distinct words whose ids one worker remembers.
REMEMBERED_WORDS = 1_000_000
#: Distinct endings, and distinct words at the start of a line, that it remembers besides.
REMEMBERED_PARTS = 50_000
#: Letters of the longest word that it remembers with several line breaks or marks.
LONGEST_REMEMBERED = 200
_encoders: dict[str, WordEncoder] = {}


class RunOfSpace(Exception):
    """A space before other white space or the text's end, which makes a word of its own."""


def _word_ends(line: str) -> bool:
    return bool(line) and not line[-1].isspace()


def _word_starts(line: str) -> bool:
    return bool(line) and not line[0].isspace()


def _packed(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself for
    visible Latin-1 characters, and the next free one from U+0100 on for the others."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(others)}


def _splits_at_spaces(tokenizer_json: str) -> bool:
    """Whether a tokenizer splits texts as GPT-2's does, and leaves them as they are before."""
    settings = json.loads(tokenizer_json)
    splitter = settings.get("pre_tokenizer") or {}
    plain = settings.get("normalizer") is None and splitter.get("type") == "ByteLevel"
    plain = plain and not splitter.get("add_prefix_space", True) and splitter.get("use_regex", True)

    def apart(token: dict) -> bool:
        """Words that hold this added token are never put together from parts."""
        stem = token["content"].rstrip(punctuation)
        return bool(stem) and not stem.isalpha() and not any(map(str.isspace, stem)) and not token["lstrip"] and not token["rstrip"]

    return plain and all(map(apart, settings.get("added_tokens") or []))


class WordEncoder(dict):
    """Encodes with a byte-level tokenizer, each frequent word once.

    A tokenizer that splits words as GPT-2's does never joins a word with the space and word that follow, so a text's ids are
    those of its words, each taken with the space before it. As a dictionary, it holds the ids of
    the words met so far, as little-endian unsigned 32-bit integers. Words with punctuation or a
    line break are put together from their parts, and remembered only if their word was known
    before, so that rare combinations don't fill the memory. With any other splitting or a
    normalizer, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_words = _splits_at_spaces(tokenizer_json)
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.space = self.letters[ord(" ")]
        #: Punctuation behind a word, and words behind a line break together with the break.
        self.endings: dict[str, bytes] = {}
        self.line_starts: dict[str, bytes] = {}

    def _direct(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _tokenize(self, word: str, before: str = "") -> bytes:
        """The ids of a word that the tokenizer doesn't split, behind ``before`` as it is spelled."""
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        return _packed([t.id for t in self.model.tokenize(before + spelled)])

    def _ending(self, marks: str) -> bytes:
        ids = self.endings.get(marks)
        if ids is None:
            ids = self._tokenize(marks)
            if len(self.endings) < REMEMBERED_PARTS:
                self.endings[marks] = ids
        return ids

    def _line_start(self, word: str) -> bytes:
        ids = self.line_starts.get(word)
        if ids is None:
            ids = self._direct(f"\n{word}")
            if len(self.line_starts) < REMEMBERED_PARTS:
                self.line_starts[word] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise RunOfSpace
        if word.isalpha():
            known, ids = True, self._tokenize(word, self.space)
        elif (stem := word.rstrip(punctuation)).isalpha():
            known = stem in self
            ids = self[stem] + self._ending(word[len(stem) :])
        else:
            lines = word.split("\n")
            first = len(lines)
            # A single line break is a word of its own, and the next one has no space.
            while first > 1 and _word_ends(lines[first - 2]) and _word_starts(lines[first - 1]):
                first -= 1
            if first < len(lines):
                head, rest = "\n".join(lines[:first]), lines[first:]
                known = len(rest) == 1 and head in self
                ids = self[head] + b"".join(map(self._line_start, rest))
            else:
                known, ids = len(word) < LONGEST_REMEMBERED, self._direct(f" {word}")
        if known and len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if not self.by_words:
            return self._direct(text)
        first, *words = text.split(" ")
        try:
            return self._direct(first) + b"".join(map(self.__getitem__, words))
        except RunOfSpace:
            return self._direct(text)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    stripe_bytes: int = 64 << 20,
    row_group: int = 1000,
    false_positives: float = 0.01,
    keep_order: bool = False,
) -> None:
    """Encode every text and write ``doc_id, part, place, tokens`` as ORC files under the new folder ``path``.

    ``end_id`` closes each document; a null text is an empty one. ``tokenizer_file`` is a
    byte-level BPE in the tokenizers library's JSON format, read on the driver. ``part`` numbers
    the files' ranges of ``doc_id`` in ascending order, nulls first, and ``place`` the documents of a part, in
    ascending order too. Documents that repeat a ``doc_id`` are ordered by their text's hash. With
    ``keep_order``, parts and places are those that the documents are read in, as training on a shuffled mix needs it.
    """
    spark = docs.sparkSession
    refuse_existing(spark, path)
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _encoders:
            _encoders[tokenizer_file] = WordEncoder(tokenizer.value)
        encode = _encoders[tokenizer_file].encode
        before = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                ids = [encode(t.as_py() or "") + end for t in some.column(1)]
                offsets = np.r_[0, np.cumsum([len(x) // 4 for x in ids])].astype(np.int32)
                tokens = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), np.int32))
                places = pa.array(range(before, before + some.num_rows), pa.int64())
                before += some.num_rows
                yield pa.record_batch([some.column(0), some.column(2), places, tokens], ["doc_id", "part", "place", "tokens"])

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if not keep_order:
        docs = docs.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    (
        docs.select("doc_id", "text", F.spark_partition_id().alias("part"))
        .mapInArrow(encoded, TOKEN_COLUMNS)
        .write.option("orc.stripe.size", stripe_bytes)
        .option("orc.row.index.stride", row_group)
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", false_positives)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, part, place, tokens`` as written; filters on ``doc_id`` are pushed to the stripes' metadata."""
    return spark.read.schema(TOKEN_COLUMNS).orc(path)


def token_offsets(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document of :func:`read_token_files`.

    ``start`` counts the ids of all documents before it in the files, and ``ids_crc32`` is the CRC-32 of its ids
    as little-endian unsigned 32-bit integers.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            offsets = ids.offsets.to_numpy()
            flat = memoryview(np.ascontiguousarray(ids.values.to_numpy(), "<i4")).cast("B")
            sums = [zlib.crc32(flat[4 * i : 4 * j]) for i, j in zip(offsets.tolist(), offsets[1:].tolist())]
            yield pa.record_batch([*batch.columns[:3], pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())], ["doc_id", "part", "place", "n_tokens", "ids_crc32"])

    docs = written(tokens.mapInArrow(summed, "doc_id bigint, part int, place bigint, n_tokens bigint, ids_crc32 bigint"), "token-counts")
    parts = docs.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = "sum(part_tokens) OVER (ORDER BY part) - part_tokens AS part_start"  # one row for each part
    within = "sum(n_tokens) OVER (PARTITION BY part ORDER BY place ROWS UNBOUNDED PRECEDING) - n_tokens"
    return (
        docs.join(written(parts.selectExpr("part", before), "part-starts"), "part")
        .selectExpr("doc_id", f"part_start + {within} AS start", "n_tokens", "ids_crc32")
    )


def default_tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """``name`` in the folder that the environment variable ``TOKENIZER_DIR`` gives."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
