"""What happens from one day to the next: second runs, late files, columns that
come later, unreadable files, and tables that grow."""

import json
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from sluice.functions.periods import KEYWORDS
from sluice.plans import catchup, landing, periods, quality, results
from sluice.plans.daily import daily_sync
from sluice.plans.extract import extract_catalog
from sluice.sources.tables import CATALOG, read_table

NOON = datetime(2024, 6, 19, 12, tzinfo=timezone.utc)
LISTING = "path string, modificationTime timestamp, length bigint, content binary"
PAGES = "locator string, extract string, run_at timestamp, totalSize bigint, done boolean, nextRecordsUrl string, records string"


def listing(spark, files):
    """Landed files as a listing; their text is made up for the test."""
    return spark.createDataFrame([(p, NOON, len(t.encode()), t.encode()) for p, t in files.items()], LISTING)


def page(locator, following, *records, run_at=NOON, extract="query_contact_YESTERDAY"):
    return (locator, extract, run_at, len(records), following is None, following, json.dumps(records))


def contact(i, changed="2024-06-18T07:22:51.364+0000", **fields):
    return {"Id": f"c{i}", "IsDeleted": False, "LastModifiedDate": changed, "CreatedDate": changed, **fields}


def test_daily_sync_returns_its_own_day(spark, tables, scratch):
    days = [NOON - timedelta(days=1), NOON, NOON]
    first, second, again = (daily_sync(spark, tables, day, lake_root=scratch).collect() for day in days)
    alone = daily_sync(spark, tables, NOON, lake_root=f"{scratch}/other").collect()
    assert {r["day"] for r in first} == {"18"}
    assert sorted(second) == sorted(again) == sorted(alone)
    quiet = daily_sync(spark, tables, datetime(2031, 1, 1, tzinfo=timezone.utc), lake_root=scratch)
    assert quiet.collect() == [] and quiet.columns == ["Id", "IsDeleted", "LastModifiedDate", "year", "month", "day"]


@pytest.mark.parametrize("keyword", KEYWORDS)
def test_every_keyword_runs_for_every_object(spark, tables, scratch, keyword):
    report = extract_catalog(spark, tables, keyword, landing_root=scratch).collect()
    assert len(report) == len(CATALOG) and all(r["status"] in ("written", "empty", "skipped") and not r["error"] for r in report)
    included = periods.deleted_skips_object(spark, tables, keyword).collect()
    counts = {r["extract"]: r["row_count"] for r in report}
    assert {r["extract"]: r["row_count"] for r in included} == counts
    assert periods.period_by_created(spark, tables, keyword).columns == ["Id", "CreatedDate", "LastModifiedDate"]


def test_history_grows_with_new_runs(spark, scratch):
    def run(*records):
        folder = f"{scratch}/{len(os.listdir(scratch))}"
        spark.createDataFrame([page("/q/A", None, *records)], PAGES).write.parquet(f"{folder}/result_pages.parquet")
        rows = results.change_history(spark, folder, f"{scratch}/history").orderBy("Id", "valid_from").collect()
        return [(r["Id"], r["valid_from"].day, r["is_current"]) for r in rows]

    os.makedirs(f"{scratch}/history")
    assert run(contact(1)) == [("c1", 18, True)]
    later = contact(1, "2024-06-19T07:00:00.000+0000")
    assert run(later, contact(2)) == [("c1", 18, False), ("c1", 19, True), ("c2", 18, True)]


def test_validation_keeps_whole_rows_on_both_sides(spark, tables, scratch):
    quality.validate_records(spark, tables, quarantine_root=scratch)
    checked, tasks = spark.read.parquet(scratch), read_table(spark, tables, "crm_tasks")
    assert set(tasks.columns) < set(checked.columns) and checked.count() == tasks.count()
    assert {r["passed"] for r in checked.select("passed").distinct().collect()} == {"true", "false"}
    ids = spark.createDataFrame([("a" * 18,), ("a" * 18 + "\n",), ("a" * 17,)], "Id string")
    assert [r[0] for r in ids.select(F.col("Id").rlike(quality.ID_PATTERN)).collect()] == [True, False, False]


def test_inventory_and_types_of_unusual_text(spark, scratch):
    files = {
        "lake/landing/query_a/2024/06/18/1.csv": "Id\tOk\n" + "\n" * 20_000,
        "lake/landing/query_a/2024/06/18/2.csv": "\n\n \n",
        "lake/landing/query_b/2024/06/18/1.csv": "Flag\tWord\nTrue\ttrue\nFalse\tfalse\n",
    }
    listing(spark, files).write.parquet(f"{scratch}/landing_files.parquet")
    row = landing.landing_inventory(spark, scratch).where("extract = 'query_a'").first()
    assert (row["files"], row["blank"], row["header_only"]) == (2, 1, 1)
    types = {r["column"]: r["type"] for r in landing.type_inference_report(spark, scratch).collect()}
    assert types == {"Flag": "BOOLEAN", "Word": "STRING"}


def test_runs_land_every_field_even_with_commas(spark, scratch):
    rows = [
        page("/q/A", "/q/X-1", contact(1, **{"a,b": "x", "Empty": ""})),
        page("/q/X-1", None, contact(2, Owner={"Name": "N"})),
        page("/q/B", "/q/gone", contact(3)),
    ]
    spark.createDataFrame(rows, PAGES).write.parquet(f"{scratch}/cursor_pages.parquet")
    got = {(r["run"], r["field"]): (r["records"], r["filled"]) for r in catchup_fields(spark, scratch)}
    assert {run for run, _ in got} == {"/q/A"}
    assert {f: got["/q/A", f] for f in ("Id", "a,b", "Empty", "Owner")} == {"Id": (2, 2), "a,b": (2, 1), "Empty": (2, 0), "Owner": (2, 1)}


def catchup_fields(spark, folder):
    return results.paged_source_extract(spark, folder, f"{folder}/landing").collect()


def test_replayed_days_equal_the_changes_of_each_day(spark, tables, scratch):
    for _ in range(2):  # a rerun doubles nothing
        report = catchup.replay_daily_runs(spark, tables, NOON.date() - timedelta(days=2), NOON.date(), scratch).collect()
    assert len(report) == 3 * len(CATALOG)
    for obj, table in CATALOG:
        changed = [r[0].date() for r in read_table(spark, tables, table).select("LastModifiedDate").collect()]
        for r in report:
            if r["extract"] == f"query_{obj}_YESTERDAY":
                assert r["row_count"] == changed.count(r["day"] - timedelta(days=1))
                assert os.path.exists(f"{scratch}/landing/{r['landing_path']}")


def test_replay_reads_each_table_once(spark, scratch, monkeypatch):
    last, sources = NOON.date(), []
    moment = lambda back, *time: datetime(last.year, last.month, last.day, *time, tzinfo=timezone.utc) - timedelta(days=back)
    rows = [
        ("a", "x\ny", moment(2)), ("a", "x\ny", moment(2)), ("b", None, moment(2, 23, 59, 59, 999000)), (None, "", moment(1)),
        ("c", "z", moment(0)), ("d", "z", moment(4)), ("e", "z", None),
    ]
    for _, table in CATALOG:
        some = [] if table == "crm_users" else rows
        spark.createDataFrame(some, "Id string, Note string, LastModifiedDate timestamp").write.parquet(f"{scratch}/{table}.parquet")
    write = catchup.write_tsv
    monkeypatch.setattr(catchup, "write_tsv", lambda df, path: (sources.append(df.inputFiles()), write(df, path)))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        report = catchup.replay_daily_runs(spark, scratch, last - timedelta(days=2), last, f"{scratch}/lake").select(
            "extract", "day", "row_count", F.unix_micros("first_modified"), F.unix_micros("last_modified")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert len(sources) == 3 * len(CATALOG) and not any(sources)  # the days come from rows that are held
    micros = lambda t: round(t.timestamp() * 1000) * 1000
    want = {2: (0, None, None), 1: (3, micros(rows[0][2]), micros(rows[2][2])), 0: (1, micros(rows[3][2]), micros(rows[3][2]))}
    for r in report:
        assert tuple(r)[2:] == (want[2] if r["extract"] == "query_user_YESTERDAY" else want[(last - r["day"]).days])
    landed = f"{scratch}/lake/landing/{last:%Y/%m/%d}/query_user_YESTERDAY.csv"
    assert [r["value"] for r in spark.read.text(landed).collect()] == ["Id\tNote\tLastModifiedDate"]


def test_monthly_ranges_equal_the_source(spark, tables, scratch):
    months = catchup.extract_by_key_ranges(spark, tables, scratch).collect()
    assert all(r["selected"] == r["landed"] == r["matching"] for r in months)
    assert sum(r["landed"] for r in months) == read_table(spark, tables, "crm_tasks").count()
    assert spark.read.parquet(f"{scratch}/differences").count() == 0


def test_audit_names_each_difference(spark, scratch):
    moment = lambda day: datetime(2024, 6, day, tzinfo=timezone.utc)
    text = lambda day: f"2024-06-{day}T00:00:00.000+0000"
    held = [("c1", moment(10)), ("c2", moment(12)), ("c3", moment(10)), ("c4", moment(10))]
    spark.createDataFrame(held, "Id string, LastModifiedDate timestamp").write.parquet(f"{scratch}/crm_contacts.parquet")
    for table in ("crm_accounts", "crm_answers"):
        spark.createDataFrame([], "Id string, LastModifiedDate timestamp").write.parquet(f"{scratch}/{table}.parquet")
    records = [contact(1, text(10)), contact(2, text(10)), contact(2, text(11)), contact(3, text(11)), contact(5, text(10))]
    spark.createDataFrame([page("/q/A", None, *records)], PAGES).write.parquet(f"{scratch}/result_pages.parquet")
    got = {r["Id"]: r["status"] for r in results.lake_source_audit(spark, scratch).collect()}
    assert got == {"c2": "stale", "c3": "ahead", "c4": "missing", "c5": "gone"}


def test_long_runs_are_landed_by_several_tasks(spark, scratch, monkeypatch):
    # Made-up pages of one run.
    last = 20
    pages = [
        (f"/q/A-{i}" if i else "/q/A", "query_contact", NOON, last, i == last - 1, None if i == last - 1 else f"/q/A-{i + 1}", f'[{{"Id": "{i}", "LastName": "x"}}]')
        for i in range(last)
    ]
    spark.createDataFrame(pages, "locator string, extract string, run_at timestamp, totalSize long, done boolean, nextRecordsUrl string, records string").write.parquet(f"{scratch}/cursor_pages.parquet")
    monkeypatch.setattr(results, "TASK_BYTES", 100)
    assert {(r["field"], r["records"], r["filled"]) for r in catchup_fields(spark, scratch)} == {("Id", last, last), ("LastName", last, last)}
    files = [name for _, _, names in os.walk(f"{scratch}/landing") for name in names if name.startswith("part-")]
    assert len(files) > 2
