"""Text keys that a case-insensitive server collation could confuse.

A database whose collation ignores case, trailing spaces or Unicode form may
match spellings that exact comparison keeps apart, so a lookup by text key can
return rows of another key. This report groups the distinct spellings by a
folded form (Unicode NFC, then leading and trailing spaces removed, then lower
case) and lists every folded form shared by two or more spellings.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keystep.functions.records import quoted
from keystep.workers import ship_package


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC normal form (Spark has no built-in normaliser)."""
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def fold_text(col):
    """The folded form: NFC, trimmed of leading and trailing spaces, lower case."""
    return F.lower(F.trim(nfc(col)))


def collation_key_collisions(df: DataFrame, column: str) -> DataFrame:
    """Folded forms with at least two exact spellings: ``folded``, ``variants``, ``row_count``.

    Rows are first counted per exact spelling (map-side partial aggregation), so
    the Python normaliser sees each distinct spelling once, not each row.
    """
    ship_package(df.sparkSession)
    spellings = df.groupBy(quoted(column).alias("_s")).agg(F.count(F.lit(1)).alias("_rows")).where(
        F.col("_s").isNotNull()
    )
    folded = spellings.select("_s", "_rows", fold_text(F.col("_s")).alias("folded"))
    return (
        folded.groupBy("folded")
        .agg(
            F.array_sort(F.collect_list("_s")).alias("variants"),
            F.sum("_rows").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") >= 2)
        .drop("_n")
    )
