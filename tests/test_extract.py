"""Catalog extract runs: what lands, what is reported, reruns and errors."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from sluice.functions.periods import apply_period
from sluice.plans.extract import daily_created_extract, extract_catalog, extract_entries, run_totals
from sluice.sinks.tsv import drop_attributes, read_tsv, tsv_schema
from sluice.sources.tables import CATALOG, read_table

AS_OF = datetime(2024, 6, 19, 12, tzinfo=timezone.utc)


def test_yesterday_run_lands_exactly_the_selected_rows(spark, tables, scratch):
    report = {r["extract"]: r for r in extract_catalog(spark, tables, "YESTERDAY", landing_root=scratch).collect()}
    assert list(report) == [f"query_{obj}_YESTERDAY" for obj, _ in CATALOG]
    for obj, table in CATALOG:
        row = report[f"query_{obj}_YESTERDAY"]
        selected = drop_attributes(apply_period(read_table(spark, tables, table), "YESTERDAY", AS_OF))
        assert row["path"] == f"{scratch}/query_{obj}_YESTERDAY/2024/06/19/"
        assert row["row_count"] == selected.count()
        assert row["status"] == ("written" if row["row_count"] else "empty")
        assert row["error"] is None and row["seconds"] >= 0
        back = read_tsv(spark, row["path"], schema=tsv_schema(selected))
        assert sorted(r["Id"] for r in back.collect()) == sorted(r["Id"] for r in selected.collect())
        assert "attributes" not in read_tsv(spark, row["path"]).columns


def test_deleted_run_skips_the_user_object(spark, tables, scratch):
    report = {r["extract"]: r for r in extract_catalog(spark, tables, "DELETED", landing_root=scratch).collect()}
    user = report["query_user_DELETED"]
    assert (user["status"], user["row_count"], user["path"]) == ("skipped", None, None)
    assert not os.path.exists(f"{scratch}/query_user_DELETED")
    tasks = read_table(spark, tables, "crm_tasks")
    assert report["query_survey_task_DELETED"]["row_count"] == tasks.where("IsDeleted").count()


def test_full_dump_has_no_suffix_and_every_row(spark, tables, scratch):
    report = {r["extract"]: r for r in extract_catalog(spark, tables, "FULL", landing_root=scratch).collect()}
    assert report["query_order"]["row_count"] == read_table(spark, tables, "crm_orders").count()


def test_empty_selection_is_reported_empty_with_a_header_file(spark, tables, scratch):
    old = datetime(2000, 1, 1, 12, tzinfo=timezone.utc)
    tasks = read_table(spark, tables, "crm_tasks")
    row = extract_entries(spark, [("survey_task", tasks)], "YESTERDAY", old, scratch).first()
    assert (row["status"], row["row_count"]) == ("empty", 0)
    header = read_tsv(spark, row["path"])
    assert "Id" in header.columns and header.count() == 0


def test_rerun_replaces_only_its_day(spark, tables, scratch):
    tasks = read_table(spark, tables, "crm_tasks")
    day18 = datetime(2024, 6, 18, 12, tzinfo=timezone.utc)
    extract_entries(spark, [("survey_task", tasks)], "YESTERDAY", day18, scratch)
    extract_entries(spark, [("survey_task", tasks)], "YESTERDAY", AS_OF, scratch)
    extract_entries(spark, [("survey_task", tasks)], "YESTERDAY", AS_OF, scratch)
    base = f"{scratch}/query_survey_task_YESTERDAY/2024/06"
    assert read_tsv(spark, f"{base}/18/").count() == apply_period(tasks, "YESTERDAY", day18).count()
    assert read_tsv(spark, f"{base}/19/").count() == apply_period(tasks, "YESTERDAY", AS_OF).count()


def test_bad_keyword_or_n_is_rejected_before_anything_lands(spark, tables, scratch):
    with pytest.raises(ValueError):
        extract_catalog(spark, tables, "LAST_YEAR", landing_root=scratch)
    with pytest.raises(ValueError):
        extract_catalog(spark, tables, "LAST_N_DAYS", n=-1, landing_root=scratch)
    assert os.listdir(scratch) == []


def test_created_variant_lands_flat_files(spark, tables, scratch):
    report = daily_created_extract(spark, tables, landing_root=scratch).collect()
    assert [r["extract"] for r in report] == ["query_contact_YESTERDAY", "query_user_YESTERDAY", "query_account_YESTERDAY"]
    contacts = read_table(spark, tables, "crm_contacts")
    assert report[0]["path"] == f"{scratch}/query_contact_YESTERDAY.csv"
    assert report[0]["row_count"] == apply_period(contacts, "YESTERDAY", AS_OF, column="CreatedDate").count()


def test_week_of_reports_totals(spark, tables, scratch):
    totals = {r["extract"]: r for r in run_totals(spark, tables, landing_root=f"{scratch}/l", reports_root=f"{scratch}/r").collect()}
    tasks = read_table(spark, tables, "crm_tasks")
    lo, hi = datetime(2024, 6, 12, tzinfo=timezone.utc), datetime(2024, 6, 19, tzinfo=timezone.utc)
    want = tasks.where((F.col("LastModifiedDate") >= F.lit(lo)) & (F.col("LastModifiedDate") < F.lit(hi))).count()
    assert totals["query_survey_task_YESTERDAY"]["runs"] == 7
    assert totals["query_survey_task_YESTERDAY"]["total_rows"] == want
