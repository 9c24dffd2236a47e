"""Related objects in records keep their fields, types and values."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.plans.nested import refine_nested_records
from sluice.sources.tables import read_table


def leaves(value, path=()):
    if isinstance(value, dict):
        for name, inner in value.items():
            if path or name != "attributes":
                yield from leaves(inner, (*path, name))
    elif value is not None and value != "" and not isinstance(value, list):
        kind = "string" if isinstance(value, str) else "boolean" if isinstance(value, bool) else "number"
        yield ".".join(path), kind, value


def plain_report(rows):
    found = defaultdict(list)
    for extract, text in rows:
        for record in json.loads(text):
            for path, kind, value in leaves(record):
                found[extract, path, kind].append(value)
    return {(*key, len(values), len(set(values))) for key, values in found.items()}


def test_stored_runs_keep_every_field(spark, tables, scratch):
    rows = [r for t in ("result_pages", "cursor_pages") for r in read_table(spark, tables, t).select("extract", "records").collect()]
    got = refine_nested_records(spark, tables, scratch)
    assert {tuple(r) for r in got.collect()} == plain_report(rows)
    assert any("." in r["path"] for r in got.collect())


@pytest.fixture()
def odd_tables(spark, scratch):
    # made-up records: types that differ, fields that come late, text like numbers
    pages = {
        "query_task": [
            [{"Id": "1", "attributes": {"type": "T"}, "Who": {"attributes": {"type": "Contact"}, "Name": "Zoë\n\"x\"", "Age": 3}, "Zip": "00123"}],
            [{"Id": "2", "Who": None, "Mixed": "7", "Flag": True, "N": 1}, {"Id": "2", "Mixed": 7, "N": 2.5, "Flag": False, "Who": {"Late": " deep "}}],
        ],
        "query_order": [[], [{"Id": "", "Nothing": None, "Empty": {}}, {"Id": "a\tb"}]],
    }
    rows = [(extract, json.dumps(records, ensure_ascii=False)) for extract, lists in pages.items() for records in lists]
    for table, part in (("result_pages", rows[:2]), ("cursor_pages", rows[2:])):
        spark.createDataFrame(part, "extract string, records string").write.parquet(f"{scratch}/{table}.parquet")
    return scratch, rows
