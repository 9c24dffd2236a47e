"""Merging of landed part files: nothing is lost, changed or doubled."""

import csv
import io
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from sluice.plans import compaction
from sluice.plans.compaction import Part, bins, land_compacted, landing_compaction
from sluice.sources.landing import list_landing
from sluice.sources.tables import read_table

FOLDER = re.compile(r"([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$")
LISTING = "path string, modificationTime timestamp, length bigint, content binary"


def listing(spark, files):
    """Landed files as a listing; their text is made up for the test."""
    now = datetime(2024, 6, 19, tzinfo=timezone.utc)
    return spark.createDataFrame([(p, now, len(t.encode()), t.encode()) for p, t in files.items()], LISTING)


def parsed(text):
    recs = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter="\t") if r and not re.fullmatch(r"[ \r]*", "\t".join(r))]
    damaged = text.count('"') % 2 == 1 or any(len(r) != len(recs[0]) for r in recs[1:])
    return damaged, [dict(zip(recs[0], r)) for r in recs[1:]] if recs and not damaged else []


def contents(rows):
    """Records by extract and day, without empty fields, and the damaged files."""
    records, damaged, files = defaultdict(Counter), {}, Counter()
    for row in rows:
        key = FOLDER.search(row["path"]).groups()
        text = bytes(row["content"]).decode()
        broken, found = parsed(text)
        files[key] += 1
        if broken:
            damaged[row["path"]] = text
        records[key].update(frozenset((k, v) for k, v in r.items() if v) for r in found)
    return records, damaged, files


@pytest.mark.parametrize("target", [128 << 20, 20_000])
def test_merged_parts_hold_the_same_records(spark, tables, target):
    parts = read_table(spark, tables, "landing_parts")
    root, report, damaged_files = land_compacted(parts, target)
    before, damaged, n_before = contents(parts.collect())
    after, still_damaged, n_after = contents(list_landing(spark, root, with_empty=True).collect())
    assert after == before and still_damaged == damaged and len(damaged_files) == len(damaged) > 0
    for r in report.collect():
        key = (r["extract"], *f"{r['day']:%Y %m %d}".split())
        assert r["error"] is None and (r["files_before"], r["files_after"]) == (n_before[key], n_after[key])
        sound = r["files_before"] - r["damaged"]
        assert sound < 2 or r["files_after"] < r["files_before"]
    again = land_compacted(list_landing(spark, root, with_empty=True), target)
    assert contents(list_landing(spark, again.root, with_empty=True).collect())[:2] == (before, damaged)


def test_report_counts_records_and_ids(spark, tables):
    want, ids = Counter(), defaultdict(set)
    folders = set()
    for row in read_table(spark, tables, "landing_parts").collect():
        extract, y, m, d = FOLDER.search(row["path"]).groups()
        folders.add(key := (extract, date(int(y), int(m), int(d))))
        for record in parsed(bytes(row["content"]).decode())[1]:
            want[key] += 1
            ids[key] |= {record["Id"]} - {""}
    got = {(r["extract"], r["day"]): (r["row_count"], r["distinct_ids"]) for r in landing_compaction(spark, tables).collect()}
    assert got == {k: (want[k], len(ids[k])) for k in folders}


def test_report_is_counted_by_the_read_that_finds_the_records(spark, scratch):
    files = {f"query_a/2024/06/19/{i}.csv": "Id\tN\nx\t1\nx\t1\nX\t\n\t\n\n" for i in range(2)}
    files |= {"query_a/2024/06/19/bad.csv": "Id\tN\n1\n", "query_b/2024/06/19/1.csv": "", "query_b/2024/06/19/2.csv": "Id\n"}
    listing(spark, files).write.parquet(f"{scratch}/landing_parts.parquet")
    report = landing_compaction(spark, scratch)
    got = {r["extract"]: tuple(r)[2:] for r in report.collect()}
    assert got == {"query_a": (3, 1, 2, 8, 2), "query_b": (2, 0, 1, 0, 0)}
    assert not report.inputFiles()  # else the merged files would be read once more


def test_a_failing_folder_keeps_its_parts(spark, monkeypatch):
    files = {f"zone/query_{e}/2024/06/19/{i}.csv": f"Id\tN\n{e}{i}\t\"a\r\nb\"\n\t\n" for e in "abc" for i in range(3)}
    files |= {"zone/query_d/2024/06/19/1.csv": "", "zone/query_d/2024/06/19/2.csv": "Id\tN\n", "zone/query_e/2024/06/19/1.csv": "Id\nx\n"}
    real = compaction._replace

    def fail_once(spark, folder, merged):
        if folder.extract == "query_b":
            raise OSError("no space")
        real(spark, folder, merged)

    monkeypatch.setattr(compaction, "_replace", fail_once)
    source = listing(spark, files)
    root, report, _ = land_compacted(source)
    got = {r["extract"]: (r["files_before"], r["files_after"], r["error"]) for r in report.collect()}
    assert got == {
        "query_a": (3, 1, None), "query_b": (3, 3, "OSError: no space"), "query_c": (3, 1, None), "query_d": (2, 1, None), "query_e": (1, 1, None)
    }
    assert contents(list_landing(spark, root, with_empty=True).collect())[0] == contents(source.collect())[0]


def test_folders_with_the_same_columns_are_merged_together(spark, monkeypatch):
    headers = ("Id\tN\tM", "N\tId\tM", "M\tN\tId")
    files = {
        f"query_{e}/2024/06/{day}/{i}.csv": f"{headers[(day + i) % 3]}\n{e}{i}\t\t{day}\n{e}{i}\t\t{day}\n"
        for e in "ab" for day in (17, 18, 19) for i in range(2)
    }
    files |= {f"query_c/2024/06/19/{i}.csv": f"Id\tOther\n{i}\t\n\t\n" for i in range(2)}
    merges, tasks = [], []
    real, read = compaction._merge, compaction.read_records
    monkeypatch.setattr(compaction, "_merge", lambda *a: (merges.append(len(a[2])), real(*a)))
    monkeypatch.setattr(compaction, "read_records", lambda spark, uris: (tasks.append(sorted(re.findall("part-([0-9]+)", " ".join(uris)))), read(spark, uris))[1])
    source = listing(spark, files)
    root, report, _ = land_compacted(source)
    assert sorted(merges) == [1, 6]
    assert ["00000", "00001", "00002", "00003", "00004", "00005"] in tasks  # each merged file has a task of its own
    assert {(r["files_after"], r["error"]) for r in report.collect()} == {(1, None)}
    assert contents(list_landing(spark, root).collect())[0] == contents(source.collect())[0]


def test_a_merge_that_loses_records_is_not_used(spark, monkeypatch):
    files = {f"query_a/2024/06/19/{i}.csv": f"Id\tN\n{i}\t1\n" for i in range(4)}
    real = compaction.LandedRecords.columns
    monkeypatch.setattr(compaction.LandedRecords, "columns", lambda *a, **k: real(*a, **k).where(F.col("v0") != "2"))
    root, report, _ = land_compacted(listing(spark, files))
    row = report.first()
    assert row["files_after"] == 4 and "4 records became 3" in row["error"]
    assert list_landing(spark, root).count() == 4


def test_bins_hold_at_most_their_size():
    parts = [Part(f"p{i:03d}", (i * 37) % 50, 1, ("Id",)) for i in range(200)] + [Part("z", 500, 1, ("Id",))]
    groups = bins(parts, 120)
    assert sorted(p for g in groups for p in g) == sorted(parts)
    assert all(sum(p.length for p in g) <= 120 or len(g) == 1 for g in groups)
