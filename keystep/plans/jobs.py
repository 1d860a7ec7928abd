"""Ready-made extraction jobs over a folder of source tables.

Each job takes a ``SparkSession`` and the folder holding the tables as
``NAME.parquet`` (``view_log``, ``stock_counts``, ``key_lines``, ``run_files``,
``index_catalog``, ``view_log_versions``, ``source_transactions``) and returns a DataFrame. Jobs that write (dumps, key sets,
batches) write to a new folder under the session's checkpoint folder and
return what they wrote.

The tables: ``view_log`` is activity indexed by ``idx_account_seen_item``
(account_id, seen_at, item_id) and others; ``stock_counts`` is indexed by
``idx_sku_store_day`` (sku, store_code, counted_on); ``key_lines`` holds the
lines of key-set files, one row per line with the file ``path``;
``run_files`` lists the files of earlier dump runs; ``index_catalog`` is the
server's index listing; ``view_log_versions`` and ``source_transactions`` are
the row versions of a live ``view_log`` and the transactions that wrote them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keystep.functions.records import from_json_records, infer_key_set, json_record, key_set_from_lines, quarantine_key_lines
from keystep.functions.timestamps import format_timestamps as render_timestamps
from keystep.operators.catalog import (
    extension_index_steps as index_steps,
    leading_index_columns as leading_columns,
    require_extension,
    require_index_order,
    walk_step_sizes as step_sizes,
)
from keystep.operators.collation import collation_key_collisions as collisions
from keystep.operators.estimates import daily_summaries, estimates_since
from keystep.operators.filters import filter_all as keep_all
from keystep.operators.filters import filter_number as keep_number
from keystep.operators.filters import filter_range as keep_range
from keystep.operators.filters import filter_time as keep_time
from keystep.operators.joins import extend_keys as extend
from keystep.operators.joins import COPIES, extend_tallied, restore_times, restrict_keys
from keystep.operators.keys import bucket_keys as tag_ranges
from keystep.operators.keys import distinct_keys as distinct_values
from keystep.operators.keys import key_bounds as bounds
from keystep.operators.keys import key_quantile_ranges as quantile_ranges
from keystep.operators.keys import key_ranges
from keystep.operators.keys import range_key_counts as range_counts
from keystep.operators.ranking import assign_batches as tag_batches
from keystep.operators.ranking import rank_keys as rank
from keystep.operators.snapshots import snapshot_delta, snapshot_tuples
from keystep.operators.verify import missing_tuples
from keystep.operators.verify import unmatched_keys as unmatched
from keystep.plans.walk import add_column, dump_records, first_column, index_walk
from keystep.plans.stored_index import open_index, store_index
from keystep.sources.keysets import read_batches, read_key_set as read_key_folder, write_batches as write_batch_folders
from keystep.sources.keysets import write_key_set
from keystep.sources.paths import scratch_path
from keystep.sources.runs import committed_batches, run_batch_status as batch_status

ACCOUNTS = "keysets/accounts/"
ACCOUNT_SEEN = "keysets/account_seen/"
ACCOUNT_SCHEMA = T.StructType([T.StructField("account_id", T.LongType())])
ACCOUNT_SEEN_SCHEMA = T.StructType(
    [T.StructField("account_id", T.LongType()), T.StructField("seen_at", T.TimestampNTZType())]
)
SCAN_RANGES = 16


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The source table ``name`` of the folder ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def key_lines_under(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """The lines of every key-set file under ``folder``, at any depth."""
    return table(spark, sf_dir, "key_lines").where(F.col("path").startswith(folder)).select("path", "line_no", "value")


def account_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The account key set: valid ``{"account_id": N}`` records, repeats kept."""
    return key_set_from_lines(key_lines_under(spark, sf_dir, ACCOUNTS), ACCOUNT_SCHEMA)


def account_seen_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The (account_id, seen_at) key set from its nested batch folders, repeats kept."""
    return key_set_from_lines(key_lines_under(spark, sf_dir, ACCOUNT_SEEN), ACCOUNT_SEEN_SCHEMA)


# Index catalogue


def leading_index_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Columns that lead an index, per table: the valid first columns of a walk."""
    return leading_columns(table(spark, sf_dir, "index_catalog"))


def extension_index_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every add-column step an index allows."""
    return index_steps(table(spark, sf_dir, "index_catalog"))


# Keys, ranges and batches


def key_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Least and greatest account_id and seen_at of view_log."""
    b = bounds(table(spark, sf_dir, "view_log"), "account_id", "seen_at")
    return b.select(
        F.col("min_account_id").alias("min_key"),
        F.col("max_account_id").alias("max_key"),
        "min_seen_at",
        "max_seen_at",
    )


def bucket_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each view_log row's equal-width account_id scan range, out of 16."""
    return tag_ranges(table(spark, sf_dir, "view_log").select("account_id"), "account_id", SCAN_RANGES)


def bucket_keys_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each view_log row's equal-width seen_at scan range, out of 16, over microseconds."""
    return tag_ranges(table(spark, sf_dir, "view_log").select("seen_at"), "seen_at", SCAN_RANGES)


def range_key_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct keys and rows per equal-width account_id range: the skew of a range scan."""
    return range_counts(table(spark, sf_dir, "view_log"), "account_id", SCAN_RANGES)


def key_quantile_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """16 contiguous account_id ranges of about equal row count."""
    return quantile_ranges(table(spark, sf_dir, "view_log"), "account_id", SCAN_RANGES)


def distinct_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct non-NULL item_id: the first step of a walk over idx_item_account."""
    return distinct_values(table(spark, sf_dir, "view_log"), "item_id")


def rank_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct account_id (NULL first) with its 0-based position."""
    return rank(table(spark, sf_dir, "view_log").select("account_id"), "account_id")


def assign_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every view_log row with its batch of 1,000 consecutive distinct item_id values."""
    return tag_batches(table(spark, sf_dir, "view_log").select("item_id"), "item_id", 1000).rows


def write_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct item_id of stock_counts written in committed batch folders of 1,000 values."""
    stock = table(spark, sf_dir, "stock_counts")
    items = distinct_values(stock, "item_id")
    batched = tag_batches(items, "item_id", 1000)
    path = scratch_path(spark, "write_batches")
    write_batch_folders(batched.rows, path, batched.count)
    back = read_batches(spark, path)
    item = T.StructType([T.StructField("item_id", T.LongType())])
    return from_json_records(back.withColumn("_record", F.col("value")), "_record", item).select(
        "item_id", "batch_dir", "value"
    )


# Filters


def filter_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """view_log rows with 10,000,000 <= account_id < 10,001,000."""
    return keep_range(table(spark, sf_dir, "view_log"), "account_id", 10_000_000, 10_001_000)


def filter_number(spark: SparkSession, sf_dir: str) -> DataFrame:
    """view_log rows with amount >= 250.5."""
    return keep_number(table(spark, sf_dir, "view_log"), "amount", ">=", 250.5)


def filter_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """view_log rows seen before 2016-03-01 (midnight)."""
    return keep_time(table(spark, sf_dir, "view_log"), "seen_at", "<", "2016-03-01")


def filter_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """view_log rows with item_id <= 500,040 and seen_at after 2016-10-01 noon."""
    return keep_all(
        table(spark, sf_dir, "view_log"), [("item_id", "<=", 500_040), ("seen_at", ">", "2016-10-01 12:00:00")]
    )


def format_timestamps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """view_log with its timestamps as second-precision text, as dumps write them."""
    return render_timestamps(table(spark, sf_dir, "view_log"))


def filtered_row_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every column of view_log rows seen after 2016-11-30, written as JSON Lines records."""
    rows = keep_time(table(spark, sf_dir, "view_log"), "seen_at", ">", "2016-11-30")
    path = scratch_path(spark, "filtered_row_export")
    write_key_set(rows, path)
    return spark.read.text(path)


# First columns


def first_column_dump(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct non-NULL account_id of view_log by disjoint key ranges, written as a key set."""
    return first_column(
        table(spark, sf_dir, "view_log"),
        "account_id",
        scratch_path(spark, "first_column_dump"),
        catalog=table(spark, sf_dir, "index_catalog"),
        table_name="view_log",
    )


def first_column_dump_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct non-NULL seen_at of view_log by disjoint time ranges, written as a key set."""
    return first_column(
        table(spark, sf_dir, "view_log"),
        "seen_at",
        scratch_path(spark, "first_column_dump_time"),
        catalog=table(spark, sf_dir, "index_catalog"),
        table_name="view_log",
    )


def first_column_dump_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct sku of stock_counts, compared as exact text, written as a key set."""
    return first_column(
        table(spark, sf_dir, "stock_counts"),
        "sku",
        scratch_path(spark, "first_column_dump_text"),
        catalog=table(spark, sf_dir, "index_catalog"),
        table_name="stock_counts",
    )


def write_key_set_micros(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct (account_id, seen_at) of view_log as a key set at microsecond precision."""
    view = table(spark, sf_dir, "view_log")
    pairs = view.select("account_id", "seen_at").where(F.col("account_id").isNotNull()).distinct()
    path = scratch_path(spark, "write_key_set_micros")
    write_key_set(pairs, path, precision="micros")
    lines = spark.read.text(path).withColumn("_record", F.col("value"))
    return from_json_records(lines, "_record", ACCOUNT_SEEN_SCHEMA).select("account_id", "seen_at", "value")


# Index walks


def index_walk_dump(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct (account_id, seen_at, item_id) of view_log seen after 2016-06-01, dumped."""
    walk = index_walk(
        table(spark, sf_dir, "view_log"),
        ["account_id", "seen_at", "item_id"],
        [("seen_at", ">", "2016-06-01")],
        catalog=table(spark, sf_dir, "index_catalog"),
        table_name="view_log",
    )
    return dump_records(walk, scratch_path(spark, "index_walk_dump")).drop("value")


def live_table_snapshot_dump(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The distinct (account_id, seen_at, item_id) of the live view_log as a reader saw them at the
    start of 2017-01-06, dumped; what was committed later is left out, however early it was begun."""
    columns = ["account_id", "seen_at", "item_id"]
    require_index_order(table(spark, sf_dir, "index_catalog"), "view_log", columns)
    versions, transactions = table(spark, sf_dir, "view_log_versions"), table(spark, sf_dir, "source_transactions")
    seen = snapshot_tuples(versions, transactions, columns, dt.datetime(2017, 1, 6))
    return dump_records(seen, scratch_path(spark, "live_table_snapshot_dump")).drop("value")


def snapshot_delta_dump(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The (account_id, seen_at, item_id) tuples that the live view_log gained and lost from
    2016-12-30 to 2017-01-06, so that a dump of the first day can be brought up to the second."""
    return snapshot_delta(
        table(spark, sf_dir, "view_log_versions"),
        table(spark, sf_dir, "source_transactions"),
        ["account_id", "seen_at", "item_id"],
        dt.datetime(2016, 12, 30),
        dt.datetime(2017, 1, 6),
    )


def incremental_walk_since(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct (account_id, seen_at, item_id) seen in December 2016: a recurring increment."""
    return index_walk(
        table(spark, sf_dir, "view_log"),
        ["account_id", "seen_at", "item_id"],
        [("seen_at", ">=", "2016-12-01"), ("seen_at", "<", "2017-01-01")],
    )


def index_walk_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct (item_id, account_id) of view_log by idx_item_account, dumped."""
    walk = index_walk(
        table(spark, sf_dir, "view_log"),
        ["item_id", "account_id"],
        catalog=table(spark, sf_dir, "index_catalog"),
        table_name="view_log",
    )
    return dump_records(walk, scratch_path(spark, "index_walk_items")).drop("value")


def index_walk_stock(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct (sku, store_code, counted_on) of stock_counts by idx_sku_store_day, dumped."""
    walk = index_walk(
        table(spark, sf_dir, "stock_counts"),
        ["sku", "store_code", "counted_on"],
        catalog=table(spark, sf_dir, "index_catalog"),
        table_name="stock_counts",
    )
    return dump_records(walk, scratch_path(spark, "index_walk_stock")).drop("value")


def index_walk_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct (seen_at, account_id, status) of server errors by idx_seen_account_status, dumped."""
    walk = index_walk(
        table(spark, sf_dir, "view_log"),
        ["seen_at", "account_id", "status"],
        [("status", ">=", 500)],
        catalog=table(spark, sf_dir, "index_catalog"),
        table_name="view_log",
    )
    return dump_records(walk, scratch_path(spark, "index_walk_errors")).drop("value")


def walk_step_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many key tuples each step of each index of view_log and stock_counts yields."""
    tables = {name: table(spark, sf_dir, name) for name in ("view_log", "stock_counts")}
    return step_sizes(table(spark, sf_dir, "index_catalog"), tables)


# Key sets


def read_key_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nested (account_id, seen_at) key set read with its schema."""
    return account_seen_keys(spark, sf_dir)


def read_key_set_inferred(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nested key set read without a schema: columns and types found from the records."""
    return infer_key_set(key_lines_under(spark, sf_dir, ACCOUNT_SEEN))


def key_set_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every non-blank key-set line that is not a valid record, with the reason."""
    accounts = quarantine_key_lines(key_lines_under(spark, sf_dir, ACCOUNTS), ACCOUNT_SCHEMA)
    seen = quarantine_key_lines(key_lines_under(spark, sf_dir, ACCOUNT_SEEN), ACCOUNT_SEEN_SCHEMA)
    return accounts.unionByName(seen).select("path", "line_no", "value", "reason")


def extend_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each (account_id, seen_at) key record extended with the distinct matching item_id."""
    return extend(account_seen_keys(spark, sf_dir), table(spark, sf_dir, "view_log"), "item_id")


def rows_for_key_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every view_log row whose account_id is in the account key set."""
    return restrict_keys(table(spark, sf_dir, "view_log"), account_keys(spark, sf_dir), "account_id")


def key_set_walk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accounts, plus seen_at, kept to June 2016, plus item_id; the intermediate key set is
    written at microsecond precision, equal records once with their number, and read back between the steps."""
    view = table(spark, sf_dir, "view_log")
    step1 = extend_tallied(account_keys(spark, sf_dir), view, "seen_at")
    path = scratch_path(spark, "key_set_walk_step1")
    write_key_set(step1.withColumnRenamed(COPIES, "copies"), path, precision="micros")  # a field of the records, not lines to repeat
    between = read_key_folder(spark, path, T.StructType([*ACCOUNT_SEEN_SCHEMA, T.StructField("copies", T.LongType())])).withColumnRenamed("copies", COPIES)
    june = keep_all(between, [("seen_at", ">=", "2016-06-01"), ("seen_at", "<", "2016-07-01")])
    return extend(june, view, "item_id")


def restore_key_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The exact (account_id, seen_at) pairs behind a key set whose times were cut to the second,
    written as a key set at microsecond precision, so that the next step loses no rows."""
    pairs = restore_times(account_seen_keys(spark, sf_dir), table(spark, sf_dir, "view_log"), "seen_at")
    return dump_records(pairs, scratch_path(spark, "restore_key_times"), precision="micros").drop("value")


def collation_key_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """sku spellings a case-insensitive collation could match together."""
    return collisions(table(spark, sf_dir, "stock_counts"), "sku")


# Batched add-column runs


def add_column_dump(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The account key set extended with seen_at, written in batches of 100,000 accounts."""
    run = add_column(
        account_keys(spark, sf_dir),
        table(spark, sf_dir, "view_log"),
        "seen_at",
        scratch_path(spark, "add_column_dump"),
        sort_column="account_id",
        every=100_000,
        catalog=table(spark, sf_dir, "index_catalog"),
        table_name="view_log",
    )
    return read_batches(spark, run.path)


def add_column_filtered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The (account_id, seen_at) key set, filtered, extended with item_id, batched by account."""
    run = add_column(
        account_seen_keys(spark, sf_dir),
        table(spark, sf_dir, "view_log"),
        "item_id",
        scratch_path(spark, "add_column_filtered"),
        sort_column="account_id",
        every=100_000,
        filters=[("seen_at", ">=", "2016-07-01"), ("account_id", ">", 7)],
        catalog=table(spark, sf_dir, "index_catalog"),
        table_name="view_log",
    )
    return read_batches(spark, run.path)


def run_batch_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per earlier run and batch folder: committed, data files and bytes, attempts, last change."""
    return batch_status(table(spark, sf_dir, "run_files"))


def add_column_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Redo only the uncommitted batches of the stopped seen_by_account run (50 accounts each)."""
    done = [r["batch"] for r in committed_batches(table(spark, sf_dir, "run_files"), "seen_by_account").collect()]
    run = add_column(
        account_keys(spark, sf_dir),
        table(spark, sf_dir, "view_log"),
        "seen_at",
        scratch_path(spark, "add_column_resume"),
        sort_column="account_id",
        every=50,
        skip_batches=done,
        min_width=3,
    )
    return read_batches(spark, run.path).select(F.col("batch_dir").cast("bigint").alias("batch"), "value")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return, for tests of the jobs.

LEADING_INDEX_COLUMNS_SQL = """
SELECT table_name, column_name, list_sort(list(DISTINCT key_name)) AS key_names,
       bool_or(non_unique = 0) AS is_unique
FROM index_catalog WHERE seq_in_index = 1
GROUP BY table_name, column_name
"""

INDEX_EXTENSION_STEPS_SQL = """
WITH idx AS (
  SELECT table_name, key_name, list(column_name ORDER BY seq_in_index) AS cols
  FROM (SELECT DISTINCT table_name, key_name, seq_in_index, column_name FROM index_catalog)
  GROUP BY table_name, key_name
), steps AS (
  SELECT table_name, key_name, cols, unnest(range(1, len(cols))) AS k FROM idx
)
SELECT table_name, key_name, CAST(k + 1 AS INTEGER) AS step, list_sort(cols[1:k]) AS prefix,
       cols[k + 1] AS next_column
FROM steps
"""

ACCOUNT_AND_TIME_BOUNDS_SQL = """
SELECT min(account_id) AS min_key, max(account_id) AS max_key,
       min(seen_at) AS min_seen_at, max(seen_at) AS max_seen_at
FROM view_log
"""

ACCOUNT_RANGE_OF_ROWS_SQL = """
WITH b AS (
  SELECT CAST(min(account_id) AS HUGEINT) AS lo,
         greatest(1, (CAST(max(account_id) AS HUGEINT) - min(account_id) + 15) // 16) AS step
  FROM view_log
)
SELECT account_id,
       CAST((account_id - lo) // step AS BIGINT) AS range_id,
       CAST(lo + ((account_id - lo) // step) * step AS BIGINT) AS range_start,
       CAST(lo + ((account_id - lo) // step + 1) * step AS BIGINT) AS range_end
FROM view_log, b
"""

SEEN_AT_RANGE_OF_ROWS_SQL = """
WITH b AS (
  SELECT CAST(min(epoch_us(seen_at)) AS HUGEINT) AS lo,
         greatest(1, (CAST(max(epoch_us(seen_at)) AS HUGEINT) - min(epoch_us(seen_at)) + 15) // 16) AS step
  FROM view_log
)
SELECT seen_at,
       CAST((epoch_us(seen_at) - lo) // step AS BIGINT) AS range_id,
       make_timestamp(CAST(lo + ((epoch_us(seen_at) - lo) // step) * step AS BIGINT)) AS range_start,
       make_timestamp(CAST(lo + ((epoch_us(seen_at) - lo) // step + 1) * step AS BIGINT)) AS range_end
FROM view_log, b
"""

ACCOUNT_RANGE_COUNTS_SQL = """
WITH b AS (
  SELECT CAST(min(account_id) AS HUGEINT) AS lo, CAST(max(account_id) AS HUGEINT) AS hi,
         greatest(1, (CAST(max(account_id) AS HUGEINT) - min(account_id) + 15) // 16) AS step
  FROM view_log
), r AS (
  SELECT unnest(range(0, CAST((hi - lo) // step + 1 AS BIGINT))) AS range_id FROM b WHERE lo IS NOT NULL
), t AS (
  SELECT CAST((account_id - lo) // step AS BIGINT) AS range_id,
         count(DISTINCT account_id) AS distinct_keys, count(*) AS row_count
  FROM view_log, b WHERE account_id IS NOT NULL GROUP BY 1
)
SELECT r.range_id, CAST(lo + r.range_id * step AS BIGINT) AS range_start,
       CAST(lo + (r.range_id + 1) * step AS BIGINT) AS range_end,
       coalesce(t.distinct_keys, 0) AS distinct_keys, coalesce(t.row_count, 0) AS row_count
FROM r CROSS JOIN b LEFT JOIN t ON t.range_id = r.range_id
"""

DISTINCT_ITEM_IDS_SQL = "SELECT DISTINCT item_id FROM view_log WHERE item_id IS NOT NULL"

ACCOUNT_POSITIONS_SQL = """
SELECT account_id, row_number() OVER (ORDER BY account_id NULLS FIRST) - 1 AS position
FROM (SELECT DISTINCT account_id FROM view_log)
"""

ITEM_BATCH_OF_ROWS_SQL = """
SELECT item_id, (dense_rank() OVER (ORDER BY item_id NULLS FIRST) - 1) // 1000 AS batch FROM view_log
"""

STOCK_ITEM_BATCH_RECORDS_SQL = """
WITH r AS (
  SELECT item_id, (row_number() OVER (ORDER BY item_id) - 1) // 1000 AS b
  FROM (SELECT DISTINCT item_id FROM stock_counts WHERE item_id IS NOT NULL)
), w AS (SELECT length(CAST(max(b) AS VARCHAR)) AS width FROM r)
SELECT item_id, lpad(CAST(b AS VARCHAR), CAST(width AS INTEGER), '0') AS batch_dir, '{"item_id":' || item_id || '}' AS value
FROM r, w
"""

ACCOUNT_KEY_RECORDS_SQL = """
SELECT DISTINCT account_id, '{"account_id":' || account_id || '}' AS value
FROM view_log WHERE account_id IS NOT NULL
"""

SEEN_AT_KEY_RECORDS_SQL = """
SELECT DISTINCT seen_at, '{"seen_at":"' || strftime(seen_at, '%Y-%m-%dT%H:%M:%S') || '"}' AS value
FROM view_log WHERE seen_at IS NOT NULL
"""

SKU_KEY_RECORDS_SQL = """
SELECT DISTINCT sku, CAST(json_object('sku', sku) AS VARCHAR) AS value FROM stock_counts WHERE sku IS NOT NULL
"""

ACCOUNT_RANGE_ROWS_SQL = "SELECT * FROM view_log WHERE account_id >= 10000000 AND account_id < 10001000"

LARGE_AMOUNT_ROWS_SQL = "SELECT * FROM view_log WHERE amount >= 250.5"

SEEN_BEFORE_MARCH_ROWS_SQL = "SELECT * FROM view_log WHERE seen_at < TIMESTAMP '2016-03-01 00:00:00'"

LOW_ITEM_LATE_ROWS_SQL = """
SELECT * FROM view_log WHERE item_id <= 500040 AND seen_at > TIMESTAMP '2016-10-01 12:00:00'
"""

VIEW_LOG_WITH_TEXT_TIMES_SQL = """
SELECT account_id, strftime(seen_at, '%Y-%m-%dT%H:%M:%S') AS seen_at, item_id, session_key, action, amount,
       status, referrer, strftime(logged_at, '%Y-%m-%dT%H:%M:%S') AS logged_at
FROM view_log
"""

DECEMBER_TUPLES_SQL = """
SELECT DISTINCT account_id, seen_at, item_id FROM view_log
WHERE account_id IS NOT NULL AND seen_at >= TIMESTAMP '2016-12-01' AND seen_at < TIMESTAMP '2017-01-01'
"""

SNAPSHOT_TUPLES_SQL = """
SELECT DISTINCT account_id, seen_at, item_id FROM view_log_versions AS v
WHERE account_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM source_transactions AS t WHERE t.tx_id = v.created_tx AND t.committed_at <= TIMESTAMP '2017-01-06')
  AND NOT EXISTS (SELECT 1 FROM source_transactions AS t WHERE t.tx_id = v.deleted_tx AND t.committed_at <= TIMESTAMP '2017-01-06')
"""

SNAPSHOT_DELTA_SQL = """
WITH snapshots AS (
  SELECT DISTINCT day, account_id, seen_at, item_id
  FROM (VALUES (TIMESTAMP '2016-12-30'), (TIMESTAMP '2017-01-06')) AS days(day), view_log_versions AS v
  WHERE account_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM source_transactions AS t WHERE t.tx_id = v.created_tx AND t.committed_at <= day)
    AND NOT EXISTS (SELECT 1 FROM source_transactions AS t WHERE t.tx_id = v.deleted_tx AND t.committed_at <= day)
)
SELECT account_id, seen_at, item_id,
       CASE WHEN min(day) = TIMESTAMP '2016-12-30' THEN 'removed' ELSE 'added' END AS change
FROM snapshots GROUP BY account_id, seen_at, item_id HAVING count(*) = 1
"""

TUPLES_AFTER_JUNE_SQL = """
SELECT DISTINCT account_id, seen_at, item_id FROM view_log
WHERE account_id IS NOT NULL AND seen_at > TIMESTAMP '2016-06-01 00:00:00'
"""

ITEM_ACCOUNT_PAIRS_SQL = "SELECT DISTINCT item_id, account_id FROM view_log WHERE item_id IS NOT NULL"

SKU_STORE_DAY_TUPLES_SQL = """
SELECT DISTINCT sku, store_code, counted_on FROM stock_counts WHERE sku IS NOT NULL
"""

SERVER_ERROR_TUPLES_SQL = """
SELECT DISTINCT seen_at, account_id, status FROM view_log WHERE seen_at IS NOT NULL AND status >= 500
"""

ACCOUNT_TIME_MICROS_RECORDS_SQL = """
SELECT DISTINCT account_id, seen_at,
       '{"account_id":' || account_id || ',"seen_at":'
       || coalesce('"' || strftime(seen_at, '%Y-%m-%dT%H:%M:%S.%f') || '"', 'null') || '}' AS value
FROM view_log WHERE account_id IS NOT NULL
"""

SKU_SPELLING_COLLISIONS_SQL = """
SELECT lower(trim(nfc_normalize(sku), ' ')) AS folded, list_sort(list(DISTINCT sku)) AS variants,
       count(*) AS row_count
FROM stock_counts GROUP BY 1 HAVING count(DISTINCT sku) >= 2
"""

RUN_FOLDER_STATUS_SQL = """
WITH p AS (
  SELECT string_split(path, '/') AS parts, size_bytes, modified_at FROM run_files WHERE starts_with(path, 'runs/')
), f AS (
  SELECT parts[2] AS run_name,
         CASE WHEN len(parts) > 3 AND regexp_full_match(parts[3], '[0-9]{3,}') THEN CAST(parts[3] AS INTEGER) END AS batch,
         CASE WHEN len(parts) > 3 AND regexp_full_match(parts[3], '[0-9]{3,}') THEN array_to_string(parts[4:], '/')
              ELSE array_to_string(parts[3:], '/') END AS inner_path,
         size_bytes, modified_at
  FROM p
), g AS (
  SELECT run_name, batch,
         coalesce(bool_or(inner_path = '_SUCCESS'), false) AS committed,
         count(*) FILTER (WHERE NOT contains(inner_path, '/') AND starts_with(inner_path, 'part-')) AS data_files,
         coalesce(sum(size_bytes) FILTER (WHERE NOT contains(inner_path, '/') AND starts_with(inner_path, 'part-')), 0)
           AS data_bytes,
         count(*) FILTER (WHERE starts_with(inner_path, '_temporary/')) AS attempt_files,
         max(modified_at) AS folder_last, bool_or(NOT contains(inner_path, '/')) AS has_direct
  FROM f GROUP BY run_name, batch
), r AS (SELECT run_name, max(modified_at) AS run_last FROM f GROUP BY run_name)
SELECT g.run_name, batch, committed, data_files, CAST(data_bytes AS BIGINT) AS data_bytes, attempt_files,
       CASE WHEN batch IS NULL THEN run_last ELSE folder_last END AS last_modified
FROM g JOIN r USING (run_name) WHERE batch IS NOT NULL OR has_direct
"""


# Checks before and after a dump


def nightly_dump_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The index tuples that a year of nightly dumps missed, as their rows were logged after midnight.

    The dumps are written first, one folder for each day, and read back for the comparison.
    """
    view = table(spark, sf_dir, "view_log").where("account_id IS NOT NULL AND seen_at IS NOT NULL")
    columns = ["account_id", "seen_at", "item_id"]
    day = F.to_date("seen_at")
    timely = view.where(F.col("logged_at") < F.date_add(day, 1).cast("timestamp_ntz")).select(*columns).distinct()
    dumps = scratch_path(spark, "nightly-dumps")
    records = timely.select(day.alias("dump_day"), json_record(timely, "micros").alias("value"))
    records.hint("rebalance", "dump_day").write.partitionBy("dump_day").text(dumps)

    source = view.select(*columns)
    # Parsed once: the comparison reads the dumps twice, and its filters would repeat the parsing for each column they use.
    dumped = from_json_records(spark.read.schema("value string, dump_day date").text(dumps).select("value"), "value", source.schema).checkpoint()
    accounts = key_ranges(source, "account_id", SCAN_RANGES).range_id(F.col("account_id"))
    missing = missing_tuples(source, dumped, {"dump_day": day, "accounts": accounts}).select(day.alias("dump_day"), *columns)
    return dump_records(missing, scratch_path(spark, "missed-tuples"), "micros").drop("value")


LATE_TUPLES_SQL = """
SELECT CAST(seen_at AS DATE) AS dump_day, account_id, seen_at, item_id
FROM view_log WHERE account_id IS NOT NULL AND seen_at IS NOT NULL
GROUP BY ALL
HAVING min(logged_at) >= CAST(seen_at AS DATE) + INTERVAL 1 DAY
"""


def unmatched_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The (account_id, seen_at) key records that match no row of view_log, and why."""
    return unmatched(account_seen_keys(spark, sf_dir), table(spark, sf_dir, "view_log"), "account_id", "seen_at", "unknown_account")


def cutoff_key_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """About how many accounts, items and pairs a dump since each day would hold, from stored daily summaries."""
    path = scratch_path(spark, "daily-summaries")
    keys = {"accounts": ["account_id"], "items": ["item_id"], "pairs": ["item_id", "account_id"]}
    daily_summaries(table(spark, sf_dir, "view_log"), "seen_at", keys).write.parquet(path)
    return estimates_since(spark.read.parquet(path)).withColumnRenamed("day", "cutoff_day")


def add_column_stored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The account and the (account_id, seen_at) key sets, each extended by its next index column.

    Both steps of the index are stored first. Later key sets can then be extended without reading or
    shuffling view_log again. ``item_id`` is NULL for the accounts' rows, and ``step`` names the column added.
    """
    view, folder = table(spark, sf_dir, "view_log"), scratch_path(spark, "stored-index")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    extended = []
    for keys, column in ((account_keys(spark, sf_dir), "seen_at"), (account_seen_keys(spark, sf_dir), "item_id")):
        store_index(view, keys.columns, column, f"{folder}/{column}", buckets)
        index = open_index(spark, f"{folder}/{column}")
        index.store_keys(keys, f"{folder}/keys-for-{column}")
        extended.append(index.extend(spark, f"{folder}/keys-for-{column}").withColumn("step", F.lit(column)))
    return extended[0].unionByName(extended[1], allowMissingColumns=True).select("step", "account_id", "seen_at", "item_id")
