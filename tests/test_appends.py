"""Checked appends over the landing tables against plain file-by-file loads, and staged export round trips."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from remitflow.plans import runs, staged_jobs
from remitflow.sources.staged import read_staged
from remitflow.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def _folder(name):
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def _messages(spark, folder):
    return runs.prepare_messages(read_table(spark, folder, "landing_files"))


@pytest.mark.parametrize("name", FOLDERS)
def test_notice_append_equals_file_by_file_load(spark, name, scratch_dir):
    folder = _folder(name)
    msgs = _messages(spark, folder).where(F.col("kind") == "notice")
    checked, _items = runs.check_notice_messages(
        msgs, read_table(spark, folder, "notice_ledger"), read_table(spark, folder, "web_orders")
    )
    parsed = sorted((r.path, r.notice_id, r.order_id, r.error) for r in checked.collect())
    seen = {r.notice_id for r in read_table(spark, folder, "notice_ledger").collect()}
    web = Counter(r.order_id for r in read_table(spark, folder, "web_orders").collect() if r.order_id is not None)
    want = {}
    for path, notice_id, order_id, error in parsed:
        if error:
            want[path] = error
        elif notice_id in seen:
            want[path] = "duplicate_key"
        elif order_id is not None and web[order_id] >= 2:
            want[path] = "ambiguous_order"
        else:
            want[path] = "accepted"
            seen.add(notice_id)
    result = runs.append_notices_checked(spark, folder, scratch_dir).collect()
    assert {r.path: r.outcome for r in result} == want
    items = spark.read.parquet(f"{scratch_dir}/appended/receipt_items")
    assert sum(r.items for r in result) == items.count()
    start = read_table(spark, folder, "receipt_items").agg(F.max("item_id")).first()[0] or 0
    ids = sorted(r.item_id for r in items.collect())
    assert ids == list(range(start + 1, start + 1 + len(ids)))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_staged_export_reads_back_every_ledger(spark, name, scratch_dir):
    folder = _folder(name)
    counts = {r.table_name: r.rows for r in staged_jobs.write_staged_files(spark, folder, scratch_dir).collect()}
    for table in staged_jobs.STAGED_TABLES:
        rows, corrupt = read_staged(spark, scratch_dir, table, os.path.join(scratch_dir, "parsed"))
        want = read_table(spark, folder, table)
        assert corrupt.count() == 0
        assert counts[table] == want.count()
        assert sorted(map(tuple, rows.collect()), key=str) == sorted(map(tuple, want.collect()), key=str), table


def test_notice_run_emits_one_event_per_loaded_notice(spark, sf_mid, scratch_dir):
    loaded = {}
    for r in runs.append_notices_checked(spark, sf_mid, os.path.join(scratch_dir, "append")).collect():
        if r.outcome == "accepted":
            loaded[r.path] = r.notice_id
    appended = spark.read.parquet(os.path.join(scratch_dir, "append", "appended", "notice_ledger"))
    want = sorted((r.notice_id, r.order_id, 2) for r in appended.collect())
    events = runs.notice_status_run(spark, sf_mid, os.path.join(scratch_dir, "run"))
    assert sorted(map(tuple, events.collect())) == want
    assert len(want) == len(loaded)
    bills = spark.read.parquet(os.path.join(scratch_dir, "run", "shop_bills"))
    assert bills.count() == read_table(spark, sf_mid, "shop_bills").count()
