"""The extract job: apply one period to every catalog entry and land each
selection as tab-separated text, returning a run report.

Each entry is one lazy plan -- scan, period filter (pushed to the Parquet
scan), projection without ``attributes``, CSV write -- with its row count
observed during the write. The driver only sees the report rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from sluice.functions.clock import local_day
from sluice.functions.periods import apply_period, extract_name, has_column, validate
from sluice.plans import REPORT_AS_OF
from sluice.plans.report import (
    REPORT_SCHEMA,
    Timer,
    read_reports,
    report_frame,
    report_row,
    run_totals as totals_of_reports,
    save_report,
)
from sluice.session import scratch_dir
from sluice.sinks.tsv import write_tsv
from sluice.sources.tables import CATALOG, CREATED_CATALOG, base_query, catalog_frames


def landing_path(root: str, extract: str, as_of: datetime, tz: str = "UTC", layout: str = "dated") -> str:
    """``<root>/<extract>/YYYY/MM/DD/`` for the run day,
    ``<root>/YYYY/MM/DD/<extract>.csv`` for the date-first layout, or
    ``<root>/<extract>.csv`` for the flat layout whose every run replaces the last."""
    root = root.rstrip("/")
    if layout == "flat":
        return f"{root}/{extract}.csv"
    d = local_day(as_of, tz)
    if layout == "date_first":
        return f"{root}/{d:%Y/%m/%d}/{extract}.csv"
    if layout != "dated":
        raise ValueError(f"layout must be 'dated', 'date_first' or 'flat', got {layout!r}")
    return f"{root}/{extract}/{d:%Y/%m/%d}/"


def extract_entries(
    spark: SparkSession,
    entries: list[tuple[str, DataFrame]],
    keyword: str,
    as_of: datetime,
    root: str,
    n: int | None = None,
    tz: str = "UTC",
    week_start: str = "MON",
    bounds: str = "coded",
    column: str = "LastModifiedDate",
    layout: str = "dated",
    parallel: int = 4,
) -> DataFrame:
    """Land ``keyword``'s selection of each ``(object, DataFrame)`` entry.

    An unknown keyword or a bad day count raises ``ValueError`` before
    anything lands. In a DELETED run, entries without an ``IsDeleted``
    column are reported ``skipped``. An empty selection lands a header-only
    file and is reported ``empty``; a failing write is reported ``failed``
    with its message and the other entries still land.
    """
    key = validate(keyword, n)

    def land_one(entry: tuple[str, DataFrame]) -> tuple:
        obj, df = entry
        timer = Timer()
        name = extract_name(obj, key)
        if key == "DELETED" and not has_column(df, "IsDeleted"):
            return report_row(name, "skipped", None, None, timer, tz=tz)
        path = landing_path(root, name, as_of, tz, layout)
        try:
            selected = apply_period(
                df, key, as_of, column=column, n=n, tz=tz, week_start=week_start, bounds=bounds
            )
            count = write_tsv(selected, path)
        except Exception as exc:  # reported, the other entries still run
            return report_row(name, "failed", None, path, timer, error=f"{type(exc).__name__}: {exc}", tz=tz)
        return report_row(name, "written" if count else "empty", count, path, timer, tz=tz)

    # Entries are independent plans; running them side by side lets the
    # scheduler fill the cluster with the small ones while a big one writes.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(entries) or 1))) as pool:
        rows = list(pool.map(land_one, entries))
    return report_frame(spark, rows)


# ---------------------------------------------------------------- catalog runs


def _catalog_entries(
    spark: SparkSession, tables_dir: str, catalog=CATALOG, queries: dict[str, str] | None = None
) -> list[tuple[str, DataFrame]]:
    """The catalog with its base queries; ``queries`` replaces them by object
    name and may name objects that the catalog lacks."""
    entries = {obj: df for obj, _table, df in catalog_frames(spark, tables_dir, catalog)}
    return list((entries | {obj: base_query(spark, tables_dir, sql) for obj, sql in (queries or {}).items()}).items())


def extract_catalog(
    spark: SparkSession,
    tables_dir: str,
    keyword: str = "YESTERDAY",
    n: int = 2,
    as_of: datetime = REPORT_AS_OF,
    tz: str = "UTC",
    week_start: str = "MON",
    landing_root: str | None = None,
    queries: dict[str, str] | None = None,
) -> DataFrame:
    """Apply one period keyword to every catalog object, land each selection
    under the run day's folder and return the run report. ``queries`` maps
    object names to base queries of the caller's own, in Spark SQL over the
    catalog's tables."""
    key = validate(keyword, n)
    root = landing_root or scratch_dir(spark, "landing")
    return extract_entries(
        spark, _catalog_entries(spark, tables_dir, queries=queries), key, as_of, root, n=n, tz=tz, week_start=week_start
    )


def daily_changed_extract(
    spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF, tz: str = "UTC", landing_root: str | None = None
) -> DataFrame:
    """The default scheduled run: every object's records changed yesterday."""
    return extract_catalog(spark, tables_dir, "YESTERDAY", as_of=as_of, tz=tz, landing_root=landing_root)


def full_dump_extract(
    spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF, tz: str = "UTC", landing_root: str | None = None
) -> DataFrame:
    """Every row of every object, soft-deleted ones included."""
    return extract_catalog(spark, tables_dir, "FULL", as_of=as_of, tz=tz, landing_root=landing_root)


def deleted_extract(
    spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF, tz: str = "UTC", landing_root: str | None = None
) -> DataFrame:
    """Soft-deleted records of every object with a deletion flag; the user
    object has none and is reported skipped."""
    return extract_catalog(spark, tables_dir, "DELETED", as_of=as_of, tz=tz, landing_root=landing_root)


def daily_created_extract(
    spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF, tz: str = "UTC", landing_root: str | None = None
) -> DataFrame:
    """The creation-time variant: contacts, users and accounts created
    yesterday, landed as flat files that each run replaces."""
    root = landing_root or scratch_dir(spark, "landing")
    return extract_entries(
        spark,
        _catalog_entries(spark, tables_dir, CREATED_CATALOG),
        "YESTERDAY",
        as_of,
        root,
        tz=tz,
        column="CreatedDate",
        layout="flat",
    )


def extract_row_count(spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Rows written per extract of a YESTERDAY run, counted during the write."""
    return daily_changed_extract(spark, tables_dir, as_of).select("extract", "row_count")


def run_report(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = REPORT_AS_OF,
    landing_root: str | None = None,
    reports_root: str | None = None,
) -> DataFrame:
    """A YESTERDAY catalog run's report, saved with the run for later totals
    and returned as saved."""
    report = daily_changed_extract(spark, tables_dir, as_of, landing_root=landing_root)
    root = reports_root or scratch_dir(spark, "reports")
    path = save_report(report, root, f"{as_of:%Y%m%dT%H%M%S}")
    return spark.read.schema(REPORT_SCHEMA).parquet(path)


def run_totals(
    spark: SparkSession,
    tables_dir: str,
    last_day: date = date(2024, 6, 19),
    days: int = 7,
    landing_root: str | None = None,
    reports_root: str | None = None,
) -> DataFrame:
    """Run the YESTERDAY catalog extract at 12:00 UTC on each of ``days``
    days ending ``last_day``, keep every report, and total them per extract."""
    landing = landing_root or scratch_dir(spark, "landing")
    reports = reports_root or scratch_dir(spark, "reports")
    for back in range(days - 1, -1, -1):
        day = last_day - timedelta(days=back)
        as_of = datetime(day.year, day.month, day.day, 12, tzinfo=timezone.utc)
        report = daily_changed_extract(spark, tables_dir, as_of, landing_root=landing)
        save_report(report, reports, f"{as_of:%Y%m%dT%H%M%S}")
    return totals_of_reports(read_reports(spark, reports))
