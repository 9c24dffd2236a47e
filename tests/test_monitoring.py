"""Monitoring queries: sketches within their error bounds, and activity
counts against plain counts."""

from datetime import date

from pyspark.sql import functions as F

from sluice.functions.clock import utc_date
from sluice.operators.records import explode_records
from sluice.plans.quality import daily_change_volume
from sluice.plans.periods import period_counts_matrix
from sluice.plans.results import approx_distinct_ids, approx_lag_quantiles
from sluice.sources.tables import CATALOG, read_table


def test_distinct_ids_within_five_percent(spark, data_root):
    tables = f"{data_root}/sf0.1"
    recs = explode_records(read_table(spark, tables, "result_pages"), ["Id"], keep=("extract",))
    exact = {r["extract"]: r["n"] for r in recs.groupBy("extract").agg(F.countDistinct("Id").alias("n")).collect()}
    approx = {r["extract"]: r["approx_ids"] for r in approx_distinct_ids(spark, tables).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_lag_quantiles_are_actual_lags_near_the_exact_rank(spark, data_root):
    tables = f"{data_root}/sf0.1"
    recs = explode_records(read_table(spark, tables, "result_pages"), ["LastModifiedDate"], keep=("extract", "run_at"))
    lag = (F.unix_micros("run_at") - F.unix_micros("LastModifiedDate")) / F.lit(1_000_000.0)
    lags = {}
    for r in recs.where(F.col("LastModifiedDate").isNotNull()).select("extract", lag.alias("lag")).collect():
        lags.setdefault(r["extract"], []).append(r["lag"])
    for row in approx_lag_quantiles(spark, tables).collect():
        values = sorted(lags[row["extract"]])
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            got = row[name]
            assert any(abs(v - got) < 1e-6 for v in values)
            ranks = [i for i, v in enumerate(values) if abs(v - got) < 1e-6]
            target = q * n
            assert min(abs(i - target) for i in ranks + [ranks[-1] + 1]) <= 0.01 * n + 1


def test_period_matrix_agrees_with_plain_counts(spark, tables):
    matrix = {(r["object"], r["period"]): r["row_count"] for r in period_counts_matrix(spark, tables).collect()}
    assert ("user", "DELETED") not in matrix
    assert len(matrix) == 6 * 9 - 1
    for obj, table in CATALOG:
        df = read_table(spark, tables, table)
        assert matrix[(obj, "FULL")] == df.count()
        if obj != "order":
            assert matrix[(obj, "LAST_MONTH")] == 0


def test_daily_volume_fills_every_day(spark, tables):
    out = daily_change_volume(spark, tables)
    assert out.count() == 6 * 30
    tasks = read_table(spark, tables, "crm_tasks")
    created = tasks.where(utc_date(F.col("CreatedDate")) == F.lit(date(2024, 6, 18))).count()
    row = out.where((F.col("object") == "survey_task") & (F.col("day") == F.lit(date(2024, 6, 18)))).first()
    assert row["created"] == created
    assert out.where((F.col("object") == "user") & (F.col("deleted") > 0)).count() == 0
