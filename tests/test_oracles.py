"""Each job against DuckDB SQL stating the same result, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from keystep.plans import jobs

CASES = [
    (jobs.leading_index_columns, jobs.LEADING_INDEX_COLUMNS_SQL),
    (jobs.extension_index_steps, jobs.INDEX_EXTENSION_STEPS_SQL),
    (jobs.key_bounds, jobs.ACCOUNT_AND_TIME_BOUNDS_SQL),
    (jobs.bucket_keys, jobs.ACCOUNT_RANGE_OF_ROWS_SQL),
    (jobs.bucket_keys_time, jobs.SEEN_AT_RANGE_OF_ROWS_SQL),
    (jobs.range_key_counts, jobs.ACCOUNT_RANGE_COUNTS_SQL),
    (jobs.distinct_keys, jobs.DISTINCT_ITEM_IDS_SQL),
    (jobs.rank_keys, jobs.ACCOUNT_POSITIONS_SQL),
    (jobs.assign_batches, jobs.ITEM_BATCH_OF_ROWS_SQL),
    (jobs.write_batches, jobs.STOCK_ITEM_BATCH_RECORDS_SQL),
    (jobs.first_column_dump, jobs.ACCOUNT_KEY_RECORDS_SQL),
    (jobs.first_column_dump_time, jobs.SEEN_AT_KEY_RECORDS_SQL),
    (jobs.first_column_dump_text, jobs.SKU_KEY_RECORDS_SQL),
    (jobs.filter_range, jobs.ACCOUNT_RANGE_ROWS_SQL),
    (jobs.filter_number, jobs.LARGE_AMOUNT_ROWS_SQL),
    (jobs.filter_time, jobs.SEEN_BEFORE_MARCH_ROWS_SQL),
    (jobs.filter_all, jobs.LOW_ITEM_LATE_ROWS_SQL),
    (jobs.format_timestamps, jobs.VIEW_LOG_WITH_TEXT_TIMES_SQL),
    (jobs.incremental_walk_since, jobs.DECEMBER_TUPLES_SQL),
    (jobs.index_walk_dump, jobs.TUPLES_AFTER_JUNE_SQL),
    (jobs.index_walk_items, jobs.ITEM_ACCOUNT_PAIRS_SQL),
    (jobs.index_walk_stock, jobs.SKU_STORE_DAY_TUPLES_SQL),
    (jobs.index_walk_errors, jobs.SERVER_ERROR_TUPLES_SQL),
    (jobs.write_key_set_micros, jobs.ACCOUNT_TIME_MICROS_RECORDS_SQL),
    (jobs.collation_key_collisions, jobs.SKU_SPELLING_COLLISIONS_SQL),
    (jobs.run_batch_status, jobs.RUN_FOLDER_STATUS_SQL),
    (jobs.live_table_snapshot_dump, jobs.SNAPSHOT_TUPLES_SQL),
    (jobs.snapshot_delta_dump, jobs.SNAPSHOT_DELTA_SQL),
    (jobs.nightly_dump_check, jobs.LATE_TUPLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
