"""Erasing devices from all tables against a plain reading of them."""

from __future__ import annotations

from collections import defaultdict

from tagloom.plans import erasure
from tagloom.session import new_work_dir
from conftest import duck_for


def fold(mac: str | None) -> str | None:
    return None if mac is None else mac.strip(" ").lower()


def test_all_rows_of_requested_devices_go(spark, odd_dir):
    con = duck_for(odd_dir)
    dids = {d for (d,) in con.execute("select distinct did from pay_orders where status = 'refunded' and did <> '' limit 25").fetchall()}
    linked = defaultdict(set)
    for mac, did in con.execute("select mac, did from device_ids where mac is not null").fetchall():
        linked[fold(mac)].add(did)
    macs = {m for m, found in linked.items() if m and found & dids and len(found - {None}) <= 50}
    keys = {
        "device_ids": "[mac], did", "device_events": "[mac], did", "device_tags": "[], did", "profile_cells": "[row_key], null",
        "device_reports": "[device.mac], device.did", "rec_history": "[mac], null", "rec_candidates": "[mac], null", "content_plays": "[mac], null",
        "kv_records": "[fields['mac'], case when key like 'device:%' then key[8:] end], fields['did']",
    }
    want = {}
    for table, columns in keys.items():
        rows = con.execute(f"select {columns} from {table}").fetchall()
        want[table] = (len(rows), sum(did in dids or any(fold(m) in macs for m in found) for found, did in rows))
    assert sum(n > 0 for _, n in want.values()) >= 7
    requests = spark.createDataFrame([(d,) for d in [*dids, None, ""]], "did string")
    store = new_work_dir(spark, "erasure-test")
    report = {r.table_name: (r.rows_before, r.rows_erased) for r in erasure.erase_devices(spark, odd_dir, requests, store).collect()}
    assert report == want
    again = {r.table_name: (r.rows_before, r.rows_erased) for r in erasure.erase_devices(spark, odd_dir, requests, store).collect()}
    assert again == {table: (rows - erased, 0) for table, (rows, erased) in want.items()}
