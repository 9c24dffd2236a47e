"""Streaming jobs: exactly-once across restarts, late files, quarantine and
order independence."""

import json
import os
import threading
from datetime import datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.plans.results import snapshot_merge
from sluice.sources.tables import read_table
from sluice.streaming import refine
from sluice.streaming.pages import read_streamed_records, start_document_streams
from sluice.streaming.refine import refined_counts, start_refine_stream
from sluice.streaming.snapshot import current_snapshot, start_snapshot_stream


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def _run_refine(spark, root):
    start_refine_stream(spark, f"{root}/landing", f"{root}/refined", f"{root}/ckpt", f"{root}/quarantine").awaitTermination()
    return {(r["extract"], r["day"]): r["row_count"] for r in refined_counts(spark, f"{root}/refined").collect()}


def test_refine_stream_converts_each_file_once(spark, scratch):
    _write(f"{scratch}/landing/query_a/2024/06/18/1.csv", "Id\tN\n1\t1\n2\t2\n")
    _write(f"{scratch}/landing/archive/query_a/2024/06/18/1.csv", "Id\tN\n9\t9\n")
    assert _run_refine(spark, scratch) == {("query_a", "18"): 2}
    # a late file in yesterday's folder, a new day, and a record with too many fields
    _write(f"{scratch}/landing/query_a/2024/06/18/2.csv", "N\tId\n3\t3\n")
    _write(f"{scratch}/landing/query_a/2024/06/19/1.csv", "Id\tN\n4\t4\n5\t5\t5\n")
    assert _run_refine(spark, scratch) == {("query_a", "18"): 3, ("query_a", "19"): 1}
    assert _run_refine(spark, scratch) == {("query_a", "18"): 3, ("query_a", "19"): 1}
    bad = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert [(r["path"], r["record_number"], r["raw_record"]) for r in bad] == [("query_a/2024/06/19/1.csv", 2, "5\t5\t5")]


def test_refine_stream_reads_only_new_files(spark, scratch):
    folder = f"{scratch}/landing/query_a/2024/06/18"
    _write(f"{folder}/1.csv", "Id\n1\n")
    assert _run_refine(spark, scratch) == {("query_a", "18"): 1}
    # made up for the test: a wrong checksum, with which the first file cannot be read again
    with open(f"{folder}/.1.csv.crc", "wb") as f:
        f.write(b"crc\0" + (512).to_bytes(4) + bytes(4))
    for name, text in {"2[b].csv": "Id\n2\n2\n", "3 +50%.csv": "Id\n\n3\n", "é?.csv": "Id\tN\n4\n", "blank.csv": "\n"}.items():
        _write(f"{folder}/{name}", text)
    assert _run_refine(spark, scratch) == {("query_a", "18"): 4}
    assert [r["path"] for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == ["query_a/2024/06/18/é?.csv"]


def test_refine_stream_lists_old_files_by_folder(spark, scratch):
    folder, names = f"{scratch}/landing/query_a/2024/06/18", ("landing", "refined", "ckpt", "quarantine")
    for n in range(40):
        _write(f"{folder}/{n}.csv", "Id\n1\n1\n\t\n")
    _write(f"{folder}/deeper/1.csv", "Id\n1\n")
    _write(f"{scratch}/landing/query_a/2024/06/1.csv", "Id\n1\n")
    assert _run_refine(spark, scratch) == {("query_a", "18"): 80}
    _write(f"{folder}/new.csv", "Id\n1\n")
    assert _run_refine(spark, scratch) == {("query_a", "18"): 81}
    _write(f"{folder}/newer.csv", "Id\n1\n")  # a restart looks up the files of the last batch again, here one
    query = start_refine_stream(spark, *(f"{scratch}/{name}" for name in names))
    query.awaitTermination()
    jobs = spark.sparkContext.statusTracker()
    stages = [jobs.getStageInfo(s) for j in jobs.getJobIdsForGroup(str(query.runId)) for s in jobs.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages if s) < 40
    assert refined_counts(spark, f"{scratch}/refined").first()["row_count"] == 82


def test_refined_rows_are_counted_whatever_their_columns(spark, scratch):
    for day, types in (("17", {"N": T.LongType()}), ("18", {"N": T.BooleanType()}), ("18", {})):
        _write(f"{scratch}/landing/query_a/2024/06/{day}/{len(types)}.csv", "Id\tN\n1\t1\n1\t1\n\t\n")
        args = [f"{scratch}/{name}" for name in ("landing", "refined", "ckpt", "quarantine")]
        start_refine_stream(spark, *args, {"a": types}).awaitTermination()
    counts = refined_counts(spark, f"{scratch}/refined")
    assert sorted(map(tuple, counts.collect())) == [("query_a", "2024", "06", "17", 3), ("query_a", "2024", "06", "18", 6)]


def _doc(locator, records):
    return json.dumps({"locator": locator, "extract": "query_contact_YESTERDAY", "run_at": "2024-06-19T06:00:00.000Z",
                       "totalSize": len(records), "done": True, "records": records})


def test_refine_stream_writes_extracts_side_by_side(spark, scratch, monkeypatch):
    for name in "ab":
        _write(f"{scratch}/landing/query_{name}/2024/06/18/1.csv", "Id\tN\n1\t1\n2\t2\n")
    both, object_of_extract = threading.Barrier(2, timeout=30), refine.object_of_extract

    def met(extract):
        both.wait()  # fails if the other write does not begin meanwhile
        return object_of_extract(extract)

    monkeypatch.setattr(refine, "object_of_extract", met)
    assert _run_refine(spark, scratch) == {("query_a", "18"): 2, ("query_b", "18"): 2}


def test_document_stream_quarantines_malformed_documents(spark, scratch):
    rec = {"Id": "0C3000000000000001", "IsDeleted": False, "LastModifiedDate": "2024-06-18T07:22:51.364+0000"}
    _write(f"{scratch}/docs/a/1.json", _doc("/data/query/A", [rec, rec]))
    # made up for the test: a truncated document
    _write(f"{scratch}/docs/a/2.json", '{"locator": "/data/query/B", "records": [')
    args = (f"{scratch}/docs/*", f"{scratch}/records", f"{scratch}/quarantine", f"{scratch}/ckpt")
    for q in start_document_streams(spark, *args):
        q.awaitTermination()
    _write(f"{scratch}/docs/b/3.json", _doc("/data/query/C", [rec]))
    for q in start_document_streams(spark, *args):
        q.awaitTermination()
    for q in start_document_streams(spark, *args):
        q.awaitTermination()
    got = read_streamed_records(spark, f"{scratch}/records")
    assert sorted(r["locator"] for r in got.collect()) == ["/data/query/A", "/data/query/A", "/data/query/C"]
    bad = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert len(bad) == 1 and bad[0]["file"].endswith("2.json")


def test_snapshot_stream_does_not_depend_on_arrival_order(spark, tables, scratch):
    pages = read_table(spark, tables, "result_pages")
    expected = sorted(tuple(r) for r in snapshot_merge(spark, tables, f"{scratch}/batch").collect())
    for order in ("asc", "desc"):
        root = f"{scratch}/{order}"
        ordered = pages.orderBy(F.col("run_at").asc() if order == "asc" else F.col("run_at").desc(), "locator")
        rows = ordered.collect()
        half = len(rows) // 2
        for n, part in enumerate((rows[:half], rows[half:]), 1):
            spark.createDataFrame(part, pages.schema).write.parquet(f"{root}/pages/wave={n}")
            start_snapshot_stream(spark, f"{root}/pages/*", pages.schema, f"{root}/snap", f"{root}/ckpt").awaitTermination()
        got = sorted(tuple(r) for r in current_snapshot(spark, f"{root}/snap").collect())
        assert got == expected
