"""Landed files on disk against Python's csv module."""

import csv
import io
import os
import re
from collections import Counter

import pytest

from sluice.plans import landing
from sluice.sources.tables import read_table
from sluice.sources.tsv_files import read_records

ZONE_FILE = re.compile(r"^lake/landing/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$")

# Made-up landed text: reordered and repeated names, blank lines, line breaks in
# fields, wrong field counts, and files that end early or hold nothing.
ODD = {
    "plain.csv": 'Id\tN\n1\t2\n\n   \n\t\n"a\tb\r\nc"\t"say ""hi"""\n',
    "other order+50%.csv": "N\tId\n5\t4\n 6 \t\\N\n",
    "late header.csv": "\n  \nId\tN\n7\t8\nx\n",
    "twice[1].csv": 'Id\tId\tN\n1\t2\t3\n"lone\rbreak"\t\t\n',
    "short and long.csv": "Id\tN\n1\n1\t2\t3\n1\t2\n",
    "one column.csv": "Id\nx\n\n \ny\n",
    "header only.csv": "Id\tN\n",
    "blank.csv": "\n \n",
    "no break at the end.csv": "Id\tN\n1\t2",
}


def records_of(text):
    recs = csv.reader(io.StringIO(text, newline=""), delimiter="\t")
    return [r for r in recs if r and not re.fullmatch(r"[ \r]*", "\t".join(r))]


def write(root, files):
    for path, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "wb") as f:
            f.write(text if isinstance(text, bytes) else text.encode())
    return root


def test_records_match_the_csv_module(spark, scratch):
    write(scratch, ODD)
    found = read_records(spark, [f"file:{scratch}/{name}" for name in ODD])
    rows = found.columns(["Id", "N"], {"file": landing.F.col("file")}).collect()
    got = Counter((os.path.basename(r["file"]), r["v0"], r["v1"]) for r in rows)
    want, bad = Counter(), set()
    for name, text in ODD.items():
        header, *records = records_of(text) or [[]]
        for number, record in enumerate(records, 1):
            if len(record) != len(header):
                bad.add((name, number, len(record), len(header)))
                continue
            value = lambda column: (record[header.index(column)] or None) if column in header else None
            want[name, value("Id"), value("N")] += 1
    assert got == want
    names = {f"{scratch}/{name}": name for name in ODD}
    assert {tuple(r)[:4] for r in found.malformed(spark, names).collect()} == bad


def test_files_that_end_inside_a_field_are_told(spark, scratch):
    write(scratch, {"whole.csv": 'A\n"x ""y"""\n', "broken.csv": 'A\tB\n1\t"two\nthree'})
    heads = read_records(spark, [f"{scratch}/whole.csv", f"{scratch}/broken.csv"]).heads
    assert {os.path.basename(f): h.open_quote for f, h in heads.items()} == {"whole.csv": False, "broken.csv": True}
    assert read_records(spark, []).all() is None


def test_large_files_are_read_in_blocks(spark, scratch):
    # Made-up records, some over many lines and some with a wrong field count.
    rows = [f'{i}\t"a ""{i}""\n' + f"\tline {i}\n" * (i % 7 * 9) + '"' + "\tmore" * (i % 11 == 0) for i in range(300)]
    text = "Id\tN\n" + "".join(f"{r}\n{i}x\t\n" for i, r in enumerate(rows))
    write(scratch, {"large.csv": text, "small.csv": "N\tId\n2\t1\n"})
    options = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in options}
    try:
        for k, v in options.items():
            spark.conf.set(k, v)
        found = read_records(spark, [f"{scratch}/large.csv", f"{scratch}/small.csv"])
        assert len(found.blocks) > 20
        got = Counter(tuple(r) for r in found.columns(["Id", "N"], {}).collect())
        records = records_of(text)[1:]
        assert got == Counter((r[0], r[1] or None) for r in records if len(r) == 2) + Counter([("1", "2")])
        bad = {tuple(r)[1:4] for r in found.malformed(spark, {f"{scratch}/large.csv": "large"}).collect()}
        assert bad == {(n, len(r), 2) for n, r in enumerate(records, 1) if len(r) != 2}
        assert not any(h.open_quote for h in found.heads.values())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_files_of_many_headers_are_one_scan(spark, scratch):
    names = [f"{i}.csv" for i in range(12)]
    write(scratch, {name: f"Id\tC{i}\n{i}\tx\n" for i, name in enumerate(names)})
    rows = read_records(spark, [f"{scratch}/{name}" for name in names]).columns(["Id"], {})
    assert sorted(int(r["v0"]) for r in rows.collect()) == list(range(12))
    assert "Union" not in rows._jdf.queryExecution().toString()


@pytest.fixture(scope="module")
def zone(spark, data_root, tmp_path_factory):
    """The stored landing files at their paths below a folder."""
    rows = read_table(spark, f"{data_root}/sf0.1", "landing_files").select("path", "content").collect()
    files = {r["path"]: bytes(r["content"]) for r in rows}
    return write(str(tmp_path_factory.mktemp("zone")), files), {p: c.decode() for p, c in files.items()}


def test_refined_days_read_back_in_range(spark, data_root, zone):
    tables = f"{data_root}/sf0.1"
    backfill = landing.refine_backfill(spark, tables, landing_root=zone[0]).collect()
    want = {
        (r["extract"], r["year"], r["month"], r["day"], r["row_count"])
        for r in backfill
        if r["extract"].startswith("query_survey_task") and r["status"] == "written" and "20240610" <= r["year"] + r["month"] + r["day"] <= "20240616"
    }
    assert {tuple(r) for r in landing.read_refined_range(spark, tables, landing_root=zone[0]).collect()} == want != set()


def test_extracts_without_a_file_today_are_empty(spark, data_root, zone):
    known, today = set(), set()
    for path, text in zone[1].items():
        if text and (m := re.search(r"([^/]+)/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]+$", path)):
            known.add(m[1])
            today |= {m[1]} if m[2] == "2024/06/19" and ZONE_FILE.match(path) else set()
    got = {tuple(r) for r in landing.refine_skips_empty(spark, f"{data_root}/sf0.1").collect()}
    assert got == {(e, "empty") for e in known - today}


@pytest.mark.parametrize("job", [landing.tsv_quarantine, landing.union_files, landing.refine_day])
def test_files_and_stored_bytes_give_the_same_rows(spark, data_root, zone, job):
    tables = f"{data_root}/sf0.1"
    rows = lambda df: sorted((tuple(r) for r in df.drop("seconds", "finished_at").collect()), key=repr)
    assert rows(job(spark, tables, landing_root=zone[0])) == rows(job(spark, tables))


def test_many_small_files_need_few_tasks(spark, scratch):
    write(scratch, {f"{i}.csv": f"Id\n{i}\n" for i in range(300)})
    found = read_records(spark, [f"{scratch}/{i}.csv" for i in range(299)])
    assert found.chunks.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert sorted(int(r["v0"]) for r in found.columns(["Id"], {}).collect()) == list(range(299))  # not those beside them
