"""Key-set jobs against plain-Python statements of the same rules, on sf0.01 and odd tables."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

import brute
from keystep.plans import jobs

ACCOUNT = {"account_id": "bigint"}
ACCOUNT_SEEN = {"account_id": "bigint", "seen_at": "timestamp"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    sf = os.path.join(data_root, request.param)
    return sf, pq.read_table(f"{sf}/key_lines.parquet").to_pylist(), pq.read_table(f"{sf}/view_log.parquet").to_pylist()


def _lines(rows, prefix):
    return [r["value"] for r in rows if r["path"].startswith(prefix)]


def _extend(keys, view, key_names, column):
    found = collections.defaultdict(set)
    for r in view:
        found[tuple(r[k] for k in key_names)].add(r[column])
    out = collections.Counter()
    for k in keys:
        for v in found.get(k, ()):
            out[k + (v,)] += 1
    return out


def _record(d, micros=False):
    def conv(v):
        if isinstance(v, dt.datetime):
            return v.strftime("%Y-%m-%dT%H:%M:%S.%f" if micros else "%Y-%m-%dT%H:%M:%S")
        return v

    return json.dumps({k: conv(v) for k, v in d.items()}, sort_keys=True, separators=(",", ":"))


def _batches(keys, every, width_min=1):
    ids = sorted(set(keys), key=lambda x: (x is not None, x or 0))
    count = -(-len(ids) // every)
    width = max(width_min, len(str(max(count - 1, 0))))
    return {v: i // every for i, v in enumerate(ids)}, width


def test_read_key_set(spark, tables):
    sf, kl, _ = tables
    want = collections.Counter(brute.key_set(_lines(kl, jobs.ACCOUNT_SEEN), ACCOUNT_SEEN))
    assert collections.Counter(tuple(r) for r in jobs.read_key_set(spark, sf).collect()) == want


def test_key_set_quarantine(spark, tables):
    sf, kl, _ = tables
    want = set()
    for r in kl:
        schema = ACCOUNT if r["path"].startswith(jobs.ACCOUNTS) else ACCOUNT_SEEN
        reason, _ = brute.check_line(r["value"], schema)
        if reason not in (None, "blank"):
            want.add((r["path"], r["line_no"], r["value"], reason))
    got = set(tuple(r) for r in jobs.key_set_quarantine(spark, sf).collect())
    assert got == want


def test_read_key_set_inferred(spark, tables):
    sf, kl, _ = tables
    rows = jobs.read_key_set_inferred(spark, sf)
    assert rows.schema.simpleString() == "struct<account_id:bigint,seen_at:string>"
    want = collections.Counter()
    for line in _lines(kl, jobs.ACCOUNT_SEEN):
        text = line.strip(" \t\r")
        try:
            obj = json.loads(text)
        except ValueError:
            continue
        if isinstance(obj, dict) and not text.startswith("﻿"):
            want[(obj.get("account_id"), obj.get("seen_at"))] += 1
    assert collections.Counter(tuple(r) for r in rows.collect()) == want


def test_extend_keys(spark, tables):
    sf, kl, view = tables
    keys = brute.key_set(_lines(kl, jobs.ACCOUNT_SEEN), ACCOUNT_SEEN)
    want = _extend(keys, view, ["account_id", "seen_at"], "item_id")
    assert collections.Counter(tuple(r) for r in jobs.extend_keys(spark, sf).collect()) == want


def test_rows_for_key_set(spark, tables):
    sf, kl, view = tables
    wanted = {k[0] for k in brute.key_set(_lines(kl, jobs.ACCOUNTS), ACCOUNT)}
    got = collections.Counter(repr(sorted(r.asDict().items())) for r in jobs.rows_for_key_set(spark, sf).collect())
    assert got == collections.Counter(repr(sorted(r.items())) for r in view if r["account_id"] in wanted)


def test_key_set_walk(spark, tables):
    sf, kl, view = tables
    keys = brute.key_set(_lines(kl, jobs.ACCOUNTS), ACCOUNT)
    step1 = _extend(keys, view, ["account_id"], "seen_at")
    june = [k for k, n in step1.items() for _ in range(n) if k[1] is not None and dt.datetime(2016, 6, 1) <= k[1] < dt.datetime(2016, 7, 1)]
    want = _extend(june, view, ["account_id", "seen_at"], "item_id")
    assert collections.Counter(tuple(r) for r in jobs.key_set_walk(spark, sf).collect()) == want


def test_add_column_dump(spark, tables):
    sf, kl, view = tables
    keys = brute.key_set(_lines(kl, jobs.ACCOUNTS), ACCOUNT)
    batch, width = _batches([k[0] for k in keys], 100_000)
    want = collections.Counter()
    for (a, s), n in _extend(keys, view, ["account_id"], "seen_at").items():
        want[(str(batch[a]).zfill(width), _record({"account_id": a, "seen_at": s}))] += n
    assert collections.Counter(tuple(r) for r in jobs.add_column_dump(spark, sf).collect()) == want


def test_add_column_filtered(spark, tables):
    sf, kl, view = tables
    keys = [
        k
        for k in brute.key_set(_lines(kl, jobs.ACCOUNT_SEEN), ACCOUNT_SEEN)
        if k[1] is not None and k[1] >= dt.datetime(2016, 7, 1) and k[0] is not None and k[0] > 7
    ]
    batch, width = _batches([k[0] for k in keys], 100_000)
    want = collections.Counter()
    for (a, s, i), n in _extend(keys, view, ["account_id", "seen_at"], "item_id").items():
        want[(str(batch[a]).zfill(width), _record({"account_id": a, "item_id": i, "seen_at": s}))] += n
    assert collections.Counter(tuple(r) for r in jobs.add_column_filtered(spark, sf).collect()) == want


def test_add_column_resume(spark, tables):
    sf, kl, view = tables
    files = pq.read_table(f"{sf}/run_files.parquet").to_pylist()
    done = {int(r["path"].split("/")[2]) for r in files if r["path"].startswith("runs/seen_by_account/") and r["path"].endswith("/_SUCCESS")}
    keys = brute.key_set(_lines(kl, jobs.ACCOUNTS), ACCOUNT)
    batch, _ = _batches([k[0] for k in keys], 50)
    want = collections.Counter()
    for (a, s), n in _extend(keys, view, ["account_id"], "seen_at").items():
        if batch[a] not in done:
            want[(batch[a], _record({"account_id": a, "seen_at": s}))] += n
    got = collections.Counter(tuple(r) for r in jobs.add_column_resume(spark, sf).collect())
    assert got == want
    assert 7 in {b for b, _ in got} and not ({b for b, _ in got} & done)


def test_filtered_row_export_parses_back(spark, tables):
    sf, _, view = tables
    want = collections.Counter(
        _record(r) for r in view if r["seen_at"] is not None and r["seen_at"] > dt.datetime(2016, 11, 30)
    )
    got = collections.Counter(
        json.dumps(json.loads(r.value), sort_keys=True, separators=(",", ":")) for r in jobs.filtered_row_export(spark, sf).collect()
    )
    assert got == want


def test_key_quantile_ranges(spark, tables):
    sf, _, view = tables
    keys = sorted(r["account_id"] for r in view if r["account_id"] is not None)
    n = len(keys)
    rows = sorted(jobs.key_quantile_ranges(spark, sf).collect())
    assert [r.range_id for r in rows] == list(range(16))
    assert rows[0].range_start == keys[0] and rows[-1].range_end == keys[-1] + 1
    assert sum(r.row_count for r in rows) == n
    for a, b in zip(rows, rows[1:]):
        assert a.range_end == b.range_start and a.range_start <= b.range_start
    for r in rows:
        assert r.row_count == sum(1 for k in keys if r.range_start <= k < r.range_end)
    keyset = set(keys)
    for i, r in enumerate(rows[1:], start=1):
        below = sum(1 for k in keys if k < r.range_start)
        at_or_below = sum(1 for k in keys if k <= r.range_start)
        assert r.range_start in keyset
        assert below - 0.01 * n <= i * n / 16 <= at_or_below + 0.01 * n
