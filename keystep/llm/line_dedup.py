"""Removing lines that many documents share, with levelled sorted runs of line hashes.

Documents arrive in batches. A batch's lines are first merge-anti-joined with the run of lines
already known to be common, which need no more counting; the rest becomes a new run with the number of
documents that hold each line. Two runs of one level are merged into one of the next. Lines that reach
the limit in any run go to the common run. In the end every document drops the lines found there. All of
it is DataFrame operations. Runs lie in buckets by hash and are sorted there, so that old ones are merged
and joined bucket by bucket, without a shuffle.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keystep.llm.tables import written
from keystep.sources.bucketed import read_bucketed, write_bucketed
from keystep.sources.paths import delete_own, path_exists, scratch_path

HASH = ["hash", "hash2"]
RUN = T.StructType([T.StructField(name, T.LongType()) for name in (*HASH, "n_docs")])
#: Groups that a document's common lines are searched by.
HASH_GROUPS = 256
WHITE_SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    line = F.trim(line, F.lit(WHITE_SPACE))
    # lower() would change other letters too; on ASCII text it does the same, and faster.
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def key_hash(key: Column) -> Column:
    """128 bits of a line's key; null for a blank line."""
    return F.when(key != "", F.struct(F.xxhash64(key).alias("hash"), F.xxhash64(F.lit(1), key).alias("hash2")))


def _lines(text: str = "text") -> Column:
    return F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), "\n", -1)


def _document_hashes(docs: DataFrame, *columns: Column) -> DataFrame:
    """``columns, hash, hash2`` for each distinct line of each document that isn't blank."""
    # Strings are told apart by a hash table, unlike the structures of their hashes.
    hashes = F.array_compact(F.transform(F.array_distinct(F.transform(_lines(), line_key)), key_hash))
    return docs.select(*columns, F.explode(hashes).alias("line")).select(*docs.select(*columns).columns, "line.*")


class LineRuns:
    """The levelled runs of one corpus in the folder ``path``; later sessions can open it and add to it.

    A new folder gets ``buckets`` buckets, or as many as the session's shuffles have partitions, and
    keeps the limit ``min_docs``. Runs that are merged into others are deleted by the session that
    made them; those of earlier sessions stay on disk. One session at a time may add batches.
    """

    def __init__(self, spark: SparkSession, path: str, min_docs: int, buckets: int | None = None):
        self.spark, self.path = spark, path
        self.made: set[str] = set()
        self.state = {"version": 0, "min_docs": min_docs, "buckets": buckets or int(spark.conf.get("spark.sql.shuffle.partitions")), "levels": [], "common": None}
        if path_exists(spark, f"{path}/states"):
            states = [json.loads(row.value) for row in spark.read.text(f"{path}/states").collect()]  # one small row for each batch
            self.state = max(states, key=lambda state: state["version"])
            if self.state["min_docs"] != min_docs:
                raise ValueError(f"the runs in {path} were made for lines in {self.state['min_docs']} documents")

    def _save(self, run: DataFrame) -> str:
        name = f"run-{uuid.uuid4().hex}"
        write_bucketed(run.select(*HASH, "n_docs"), f"{self.path}/{name}", HASH, self.state["buckets"])
        self.made.add(name)
        return name

    def read(self, name: str) -> DataFrame:
        return read_bucketed(self.spark, f"{self.path}/{name}", RUN, HASH, self.state["buckets"])

    def _remember(self) -> None:
        """Note the runs in use; until then, a failed batch has changed nothing."""
        self.state["version"] += 1
        self.spark.createDataFrame([(json.dumps(self.state),)], "value string").coalesce(1).write.mode("append").text(f"{self.path}/states")
        in_use = {self.state["common"], *(name for level in self.state["levels"] for name in level)}
        for name in self.made - in_use:
            delete_own(self.spark, f"{self.path}/{name}")
        self.made &= in_use

    def fresh(self, counts: DataFrame) -> DataFrame:
        """The lines of ``counts`` that aren't known to be common, dealt like the runs."""
        counts = counts.repartition(self.state["buckets"], *HASH)
        return counts.join(self.read(self.state["common"]).hint("merge"), HASH, "left_anti") if self.state["common"] else counts

    def add(self, counts: DataFrame) -> None:
        """Add a batch's lines: ``hash, hash2, n_docs``, one row for each line."""
        self._add_run(0, self._save(self.fresh(counts)))
        self._remember()

    def _note_common(self, name: str) -> None:
        common = self.read(name).where(F.col("n_docs") >= self.state["min_docs"])
        self.state["common"] = self._save(merged_runs(self.read(self.state["common"]), common) if self.state["common"] else common)

    def _add_run(self, level: int, name: str) -> None:
        self._note_common(name)
        levels = self.state["levels"]
        levels.extend([] for _ in range(level + 1 - len(levels)))
        levels[level].append(name)
        if len(levels[level]) == 2:
            runs, levels[level] = levels[level], []
            self._add_run(level + 1, self._compact(*runs))

    def _compact(self, first: str, second: str) -> str:
        """One run of those lines of two that neither has in enough documents by itself."""
        rest = [self.read(name).where(F.col("n_docs") < self.state["min_docs"]) for name in (first, second)]
        return self._save(merged_runs(*rest))

    def common_lines(self) -> DataFrame:
        """``hash, hash2`` of all lines that at least ``min_docs`` of the documents so far hold.

        Read them before the next batch is added.
        """
        runs = [name for level in self.state["levels"] for name in level]
        if len(runs) > 1:
            while len(runs) > 1:  # the smallest first
                runs[:2] = [self._compact(*runs[:2])]
                self._note_common(runs[0])
            self.state["levels"] = [*([] for _ in self.state["levels"]), runs]
            self._remember()
        return self.read(self.state["common"]).select(*HASH) if self.state["common"] else self.spark.createDataFrame([], T.StructType(RUN[:2]))


def merged_runs(first: DataFrame, second: DataFrame) -> DataFrame:
    """The lines of two runs, with their documents added up."""
    a, b = first.alias("a"), second.alias("b")
    total = F.coalesce("a.n_docs", F.lit(0)) + F.coalesce("b.n_docs", F.lit(0))
    return a.join(b, HASH, "full_outer").select(*HASH, total.alias("n_docs"))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4, runs_path: str | None = None) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped``: the texts without lines that ``min_docs`` documents hold.

    Lines end at ``\\n`` and are compared without ASCII white space at their ends and case of A-Z;
    blank lines always stay. ``n_lines`` counts the lines before. A null text is one empty line.
    Rows are documents, also those that repeat a ``doc_id`` or have none. The documents are taken in
    ``batches`` of similar size. With ``runs_path``, the documents that earlier calls took with the same
    folder count too, so that a growing corpus is counted only once; else the runs are kept in a new folder.
    """
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int").alias("batch")
    staged = scratch_path(docs.sparkSession, "line-batches")
    # The texts are split and hashed once, for the runs and for finding the common lines again.
    _document_hashes(docs, F.col("doc_id").alias("held_by"), batch).write.partitionBy("batch").parquet(staged)
    arrived = docs.sparkSession.read.schema(f"held_by {docs.schema['doc_id'].dataType.simpleString()}, hash bigint, hash2 bigint, batch int").parquet(staged)
    runs = LineRuns(docs.sparkSession, runs_path or scratch_path(docs.sparkSession, "line-runs"), min_docs)
    for n in range(batches):
        runs.add(arrived.where(F.col("batch") == n).groupBy(*HASH).agg(F.count("*").alias("n_docs")))
    common = written(runs.common_lines(), "all-common-lines")

    # Each document's common lines are kept by groups of their hashes, so that a long list needn't be searched through.
    group = F.pmod("hash", F.lit(HASH_GROUPS)).cast("int")
    found = arrived.join(common, HASH).repartition("held_by").groupBy("held_by", group.alias("group")).agg(F.collect_set(F.struct(*HASH)).alias("own"))
    found = found.groupBy("held_by").agg(F.map_from_entries(F.collect_list(F.struct("group", "own"))).alias("common"))
    found = written(found, "documents-with-common-lines")
    delete_own(docs.sparkSession, staged)
    in_group = lambda h: F.array_contains(F.try_element_at("common", F.pmod(h["hash"], F.lit(HASH_GROUPS)).cast("int")), h)
    stays = lambda line: ~F.exists(F.array(key_hash(line_key(line))), lambda h: F.coalesce(in_group(h), F.lit(False)))
    return (
        docs.select("doc_id", _lines().alias("lines"))
        .join(found.hint("merge"), F.col("doc_id").eqNullSafe(F.col("held_by")), "left")
        .select("doc_id", "lines", F.when(F.col("common").isNull(), F.col("lines")).otherwise(F.filter("lines", stays)).alias("kept"))
        .select(
            "doc_id",
            F.array_join("kept", "\n").alias("text"),
            F.size("lines").cast("bigint").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("bigint").alias("n_dropped"),
        )
    )
