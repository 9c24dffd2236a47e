"""Refining landed files to partitioned Parquet, checked against a
brute-force reading of the same files with Python's csv module."""

import csv
import io
import os
import re
from collections import defaultdict
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from sluice.plans import landing
from sluice.plans.daily import daily_sync
from sluice.plans.sinks import sink_parquet_daily
from sluice.sources.tables import read_table

ZONE_FILE = re.compile(r"^lake/landing/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$")


def brute_force_groups(spark, tables_dir):
    """(extract, y, m, d) -> (data records, bad records) over zone files."""
    groups = defaultdict(lambda: [0, 0])
    for row in read_table(spark, tables_dir, "landing_files").select("path", "content").collect():
        m = ZONE_FILE.match(row["path"])
        if not m:
            continue
        key = m.groups()
        groups[key]
        text = bytes(row["content"]).decode("utf-8")
        recs = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter="\t") if r and any(c.strip(" \t\r") for c in r)]
        for rec in recs[1:]:
            groups[key][0] += 1
            groups[key][1] += len(rec) != len(recs[0])
    return groups


def test_quarantine_matches_brute_force(spark, data_root):
    tables = f"{data_root}/sf0.1"
    got = landing.tsv_quarantine(spark, tables).count()
    want = 0
    for row in read_table(spark, tables, "landing_files").where("length > 0").select("content").collect():
        text = bytes(row["content"]).decode("utf-8")
        recs = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter="\t") if r and any(c.strip(" \t\r") for c in r)]
        want += sum(len(r) != len(recs[0]) for r in recs[1:])
    assert got == want


def _land(root, extract, day, name, text):
    folder = f"{root}/{extract}/{day:%Y/%m/%d}"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        f.write(text)


def test_parquet_rerun_replaces_only_its_partition(spark, tables, scratch):
    counts = {(r["year"], r["month"], r["day"]): r["row_count"] for r in sink_parquet_daily(spark, tables, refined_root=scratch).collect()}
    tasks = read_table(spark, tables, "crm_tasks")

    def between(a, b):
        lo, hi = datetime(2024, 6, a, tzinfo=timezone.utc), datetime(2024, 6, b, tzinfo=timezone.utc)
        return tasks.where((F.col("LastModifiedDate") >= F.lit(lo)) & (F.col("LastModifiedDate") < F.lit(hi))).count()

    assert counts == {("2024", "06", "18"): between(17, 18), ("2024", "06", "19"): between(18, 19)}


def test_daily_sync_reads_back_yesterdays_tasks(spark, tables, scratch):
    out = daily_sync(spark, tables, lake_root=scratch)
    tasks = read_table(spark, tables, "crm_tasks")
    lo, hi = datetime(2024, 6, 18, tzinfo=timezone.utc), datetime(2024, 6, 19, tzinfo=timezone.utc)
    want = tasks.where((F.col("LastModifiedDate") >= F.lit(lo)) & (F.col("LastModifiedDate") < F.lit(hi)))
    assert out.select("year", "month", "day").distinct().collect()[0].asDict() == {"year": "2024", "month": "06", "day": "19"}
    got = out.select("Id", "IsDeleted", "LastModifiedDate")
    expected = want.select("Id", "IsDeleted", "LastModifiedDate")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_header_mismatch_and_type_inference(spark, data_root):
    tables = f"{data_root}/sf0.1"
    flagged = landing.header_mismatch_check(spark, tables).collect()
    assert all(r["status"] in ("reordered", "different") for r in flagged)
    types = {(r["extract"], r["column"]): r["type"] for r in landing.type_inference_report(spark, tables).collect()}
    assert types[("query_contact_YESTERDAY", "MailingPostalCode")] == "STRING"
    assert types[("query_contact_YESTERDAY", "IsDeleted")] == "BOOLEAN"
    assert types[("query_contact_YESTERDAY", "LastModifiedDate")] == "TIMESTAMP"


ANY_DEPTH = re.compile(r"(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$")
WHOLE = re.compile(r"^-?(0|[1-9][0-9]*)(\.0)?$")
DECIMAL = re.compile(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?$")
DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
API_TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?[+-][0-9]{4}$")


def _landed(spark, tables_dir):
    for row in read_table(spark, tables_dir, "landing_files").where("length > 0").select("path", "content").collect():
        text = bytes(row["content"]).decode("utf-8")
        recs = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter="\t") if r and any(c.strip(" \t\r") for c in r)]
        m = ANY_DEPTH.search(row["path"])
        yield row["path"], (m.group(1) if m else None), text, recs


def _kind(values):
    values = [v for v in values if v != ""]
    if not values:
        return "STRING"
    for name, test in (
        ("BOOLEAN", lambda v: v.lower() in ("true", "false")),
        ("BIGINT", WHOLE.match),
        ("DOUBLE", DECIMAL.match),
        ("DATE", DAY.match),
        ("TIMESTAMP", API_TIME.match),
    ):
        if all(test(v) for v in values):
            return name
    return "STRING"


def test_type_inference_matches_brute_force(spark, data_root):
    tables = f"{data_root}/sf0.1"
    cells = defaultdict(list)
    for _path, extract, _text, recs in _landed(spark, tables):
        if not recs:
            continue
        for rec in recs[1:]:
            if len(rec) == len(recs[0]):
                for name, value in zip(recs[0], rec):
                    cells[(extract, name)].append(value)
        for name in recs[0]:
            cells[(extract, name)]
    want = {k: _kind(v) for k, v in cells.items()}
    got = {(r["extract"], r["column"]): r["type"] for r in landing.type_inference_report(spark, tables).collect()}
    assert got == want


def test_header_mismatch_matches_brute_force(spark, data_root):
    tables = f"{data_root}/sf0.1"
    heads = {}
    for path, extract, text, _recs in _landed(spark, tables):
        heads[path] = (extract, re.match(r"^([^\r\n]*)", text).group(1))
    counts = defaultdict(lambda: defaultdict(int))
    for extract, head in heads.values():
        counts[extract][head] += 1
    usual = {e: sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[0][0] for e, c in counts.items()}
    want = {}
    for path, (extract, head) in heads.items():
        if head != usual[extract]:
            same = sorted(head.split("\t")) == sorted(usual[extract].split("\t"))
            want[path] = (extract, head, "reordered" if same else "different")
    got = {r["path"]: (r["extract"], r["header"], r["status"]) for r in landing.header_mismatch_check(spark, tables).collect()}
    assert got == want


def test_union_files_matches_brute_force(spark, data_root):
    tables = f"{data_root}/sf0.1"
    want = []
    for path, extract, _text, recs in _landed(spark, tables):
        if not ZONE_FILE.match(path) or not recs:
            continue
        header = recs[0]
        for rec in recs[1:]:
            if len(rec) == len(header):
                want.append((extract, rec[header.index("Id")] if "Id" in header else None))
    got = [(r["extract"], r["Id"]) for r in landing.union_files(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
