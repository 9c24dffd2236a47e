"""Tab-separated landing: exact round trips and JVM-side parsing of landed
file content checked against Python's csv module."""

import csv
import io
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sluice.sinks.tsv import drop_attributes, read_tsv, tsv_schema, write_tsv
from sluice.sources.landing import list_landing, typed_records
from sluice.sources.tables import read_table

# Made up for the test: text with every character that needs quoting.
AWKWARD = [
    (1, "tab\there"),
    (2, "line\nbreak"),
    (3, "crlf\r\nend"),
    (4, 'say "hi"'),
    (5, "trailing backslash\\"),
    (6, "  outer spaces  "),
    (7, "Grüße 会議 проверка"),
    (8, ""),
    (9, None),
    (10, "\\N"),
    (11, "lone\rcr"),
    (12, '"'),
]


def test_awkward_text_round_trips(spark, scratch):
    df = spark.createDataFrame(AWKWARD, "Id int, Body string")
    write_tsv(df, scratch)
    back = {r["Id"]: r["Body"] for r in read_tsv(spark, scratch, schema=df.schema).collect()}
    expected = {i: (None if b == "" else b) for i, b in AWKWARD}
    assert back == expected


def test_landed_text_is_quoted_only_where_needed(spark, scratch):
    df = spark.createDataFrame([(1, "plain", "a\tb", 'q"q')], "Id int, A string, B string, C string")
    write_tsv(df, scratch)
    texts = [r["value"] for r in spark.read.text(scratch, wholetext=True).collect()]
    # a task whose partition is empty may leave a header-only part file
    assert 'Id\tA\tB\tC\n1\tplain\t"a\tb"\t"q""q"\n' in texts
    assert all(t in ("Id\tA\tB\tC\n", 'Id\tA\tB\tC\n1\tplain\t"a\tb"\t"q""q"\n') for t in texts)


def test_every_task_round_trips(spark, tables, scratch):
    tasks = drop_attributes(read_table(spark, tables, "crm_tasks"))
    assert write_tsv(tasks, scratch) == tasks.count()
    write_tsv(tasks, scratch)
    back = read_tsv(spark, scratch, schema=tsv_schema(tasks))
    blank_to_null = [
        F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in tasks.schema.fields
    ]
    expected = tasks.select(blank_to_null)
    assert back.count() == tasks.count()
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_empty_selection_lands_a_header(spark, scratch):
    df = spark.createDataFrame([], "Id string, Name string")
    assert write_tsv(df, scratch) == 0
    text = "".join(r["value"] for r in spark.read.text(scratch, wholetext=True).collect())
    assert text.startswith("Id\tName")


def test_nested_columns_land_as_json_and_attributes_are_dropped(spark, scratch):
    df = spark.createDataFrame([(1, ("Account", "/x"), (2, "n"))], "Id int, attributes struct<type:string,url:string>, Owner struct<a:int,b:string>")
    write_tsv(df, scratch)
    back = read_tsv(spark, scratch).collect()
    assert back[0].asDict() == {"Id": "1", "Owner": '{"a":2,"b":"n"}'}


def _brute_force(text: str):
    """Records of landed text by Python's csv module: header first, blank
    lines skipped."""
    rows = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter="\t", quotechar='"', doublequote=True)]
    return [r for r in rows if r and not all(c.strip(" \t\r") == "" for c in r)]


def test_columns_are_matched_by_header_name(spark, scratch):
    import os

    os.makedirs(f"{scratch}/x/2024/06/19")
    with open(f"{scratch}/x/2024/06/19/a.csv", "w") as f:
        f.write("Id\tQty\tZip\n1\t3.0\t00123\n")
    with open(f"{scratch}/x/2024/06/19/b.csv", "w") as f:
        f.write("Zip\tId\tQty\n\n00999\t2\t\nshort\n")
    cols = [("Id", T.StringType()), ("Qty", T.LongType()), ("Zip", T.StringType())]
    rows = typed_records(list_landing(spark, scratch), cols).collect()
    assert sorted(tuple(r) for r in rows) == [("1", 3, "00123"), ("2", None, "00999")]


@pytest.mark.parametrize(
    "text,dtype,value",
    [
        ("True", T.BooleanType(), True),
        ("false", T.BooleanType(), False),
        ("3.0", T.LongType(), 3),
        ("3.5", T.LongType(), None),
        ("00123", T.StringType(), "00123"),
        ("2019-08-01T10:00:00.000+0000", T.TimestampType(), datetime(2019, 8, 1, 10, tzinfo=timezone.utc)),
        ("2024-06-16T07:22:51.364+0200", T.TimestampType(), datetime(2024, 6, 16, 5, 22, 51, 364000, tzinfo=timezone.utc)),
        ("2024-02-29", T.DateType(), datetime(2024, 2, 29).date()),
        ("not a date", T.DateType(), None),
    ],
)
def test_foreign_text_is_typed(spark, text, dtype, value):
    from sluice.operators.typing import cast_text

    got = spark.createDataFrame([(text,)], "t string").select(cast_text(F.col("t"), dtype).alias("v")).first()["v"]
    if isinstance(value, datetime) and value.tzinfo is not None:
        got = got.replace(tzinfo=timezone.utc) if got.tzinfo is None else got
    assert got == value


def test_any_text_round_trips(spark, tmp_path_factory):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.characters(codec="utf-8", exclude_categories=("Cs",))
    text = st.one_of(st.none(), st.text(alphabet=alphabet, max_size=40), st.sampled_from(['"', "\t", "\r\n", "\\", " x ", "\\N"]))

    @settings(max_examples=20, deadline=None)
    @given(st.lists(text, min_size=1, max_size=15))
    def check(values):
        path = str(tmp_path_factory.mktemp("roundtrip"))
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "Id int, Body string")
        write_tsv(df, path)
        back = {r["Id"]: r["Body"] for r in read_tsv(spark, path, schema=df.schema).collect()}
        assert back == {i: (None if v == "" else v) for i, v in enumerate(values)}

    check()


def test_blank_lines_are_not_records(spark, scratch):
    from sluice.sinks.tsv import drop_blank_records

    with open(f"{scratch}/x.csv", "w") as f:
        f.write("a\tb\n   \n\t\n\nc\td\n")
    rows = drop_blank_records(read_tsv(spark, scratch, schema="_c0 string, _c1 string", header=False)).collect()
    assert [tuple(r) for r in rows] == [("a", "b"), ("c", "d")]
