"""Each operator applied to a folder of tables, with parameters for production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystep.llm.decontamination import benchmark_overlap
from keystep.llm.divergence import source_divergence
from keystep.llm.embedding_dedup import near_duplicate_groups
from keystep.llm.line_dedup import drop_common_lines
from keystep.llm.mixing import mix_sources
from keystep.llm.neighbours import nearest_neighbours
from keystep.llm.sharding import assign_shards, read_shards, write_shards
from keystep.llm.simhash import simhash_groups
from keystep.llm.spelling import spelling_forms
from keystep.llm.substring_dedup import drop_repeated_runs
from keystep.llm.token_files import default_tokenizer_file, read_token_files, token_offsets, write_token_files
from keystep.llm.toxicity import score_toxicity, train_toxicity
from keystep.llm.warc import read_warc, write_warc
from keystep.sources.paths import scratch_path

SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """The fifth of all documents whose labels no model sees."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    model = train_toxicity(docs, _table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed so that small sources weigh more: shares go with the root of their sizes."""
    return mix_sources(_table(spark, folder, "documents"), smoothing=0.5)


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps after lines found in ten documents or more are gone."""
    lines = drop_common_lines(_table(spark, folder, "documents"), min_docs=10)
    return lines.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return near_duplicate_groups(_table(spark, folder, "embeddings"), threshold=0.93)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies after a shuffle into 40 shards, and where it would with one more."""
    path = scratch_path(spark, "shards")
    write_shards(_table(spark, folder, "documents"), path, SHARDS)
    text = F.coalesce("text", F.lit(""))
    return read_shards(spark, path).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        assign_shards(F.xxhash64("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def document_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document also stands in the benchmark's items, by runs of ten words."""
    found = benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    return found.drop("item_ids")


def documents_without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps after runs of 35 words that also stand elsewhere are gone."""
    kept = drop_repeated_runs(_table(spark, folder, "documents"), window=35, shortest=18)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash group of every document: four-word shingles, at most four bits apart."""
    groups = simhash_groups(_table(spark, folder, "documents"), shingle_words=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the token files, and their checksum."""
    path = scratch_path(spark, "tokens")
    write_token_files(_table(spark, folder, "documents"), path, default_tokenizer_file())
    return token_offsets(read_token_files(spark, path))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all pages, read back from WARC archives."""
    records = read_warc(write_warc(_table(spark, folder, "pages"), scratch_path(spark, "warc")))
    return records.select(F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("bigint").alias("refers_to"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words are from those of the others in its language, and which words mark it."""
    return source_divergence(_table(spark, folder, "documents"), min_docs=30, smoothing=5, top=50)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def word_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The more usual spelling of every word of the documents."""
    return spelling_forms(_table(spark, folder, "documents"), min_letters=5, min_count=3, ratio=2)
