"""Documents made ready for training, one stage after another.

Each stage takes the session, the documents that the stage before it kept, and the folder with the
other tables. All stages but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keystep.llm.decontamination import remove_benchmark_spans
from keystep.llm.mixing import mix_sources
from keystep.llm.queries import held_out
from keystep.llm.simhash import drop_near_duplicates
from keystep.llm.tables import written
from keystep.llm.token_files import default_tokenizer_file, read_token_files, token_offsets, write_token_files
from keystep.llm.toxicity import drop_toxic, train_toxicity
from keystep.sources.paths import scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't predicted toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_toxic(docs, train_toxicity(docs, labels.where(~held_out())))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each SimHash group."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return remove_benchmark_spans(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources weigh more, in random order."""
    return mix_sources(docs, smoothing=0.5)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's place in the token files that the model trains on, in the order of the mix."""
    path = scratch_path(spark, "training-tokens")
    write_token_files(docs, path, default_tokenizer_file(), keep_order=True)
    return token_offsets(read_token_files(spark, path))


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("mixing", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
