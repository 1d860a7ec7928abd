"""Index walks read with ``spark.read.format`` from a SQLite file."""

from __future__ import annotations

import datetime as dt
import random
import sqlite3
from collections import Counter

import pytest
from pyspark.sql.types import StructType
from keystep.sources.walk_format import WalkReader

SCHEMA = "account bigint, seen timestamp_ntz, sku string"


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_ranges_come_from_seeks(spark, monkeypatch):
    from keystep.sources import walk_format

    asked = []
    monkeypatch.setattr(walk_format, "dbapi_key_bounds", lambda *given: asked.append(given[1:]) or (3, 9))
    reader = walk_format.WalkReader(walk_format.DbApiSource(), "visits", StructType.fromDDL("account bigint"), 3)
    assert [(r.least, r.greatest) for r in reader.partitions()] == [(3, 4), (5, 6), (7, 8), (9, 9)]
    assert asked == [("visits", "account", "", [])]
