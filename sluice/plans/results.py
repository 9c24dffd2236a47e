"""Jobs over exported result pages (``result_pages``: one row per page of
an extract run, records as a JSON array).

They rebuild, from what the service exported, the current state of each
record, its version history and deletions, and audit the page chains.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.clock import stamp_now, utc_date
from sluice.operators.chains import chain_status, reached_pages, walk_chains
from sluice.operators.records import (
    RECORD_TYPES,
    explode_records,
    newest_versions,
    object_column,
    object_records,
    page_fields,
    record_count,
    run_cursor,
)
from sluice.plans.report import Timer, report_row
from sluice.session import scratch_dir
from sluice.sinks.tsv import ATTRIBUTES, read_tsv, write_tsv
from sluice.sinks.versions import read_version, write_version
from sluice.sources.tables import PAGED_OBJECTS, read_table

CORE_FIELDS = ("Id", "IsDeleted", "LastModifiedDate", "CreatedDate")
CONTACT_FIELDS = ("Id", "IsDeleted", "LastModifiedDate", "CreatedDate", "FirstName", "LastName", "Email", "MailingPostalCode")

#: Text of pages that one task lands, about.
TASK_BYTES = 32 << 20

#: Order in which exported fields break ties between copies of a version.
UPSERT_ORDER = ("LastName", "FirstName", "Email", "IsDeleted")

# Object tables holding the current state of the objects that arrive in pages.
OBJECT_TABLES = {"contact": "crm_contacts", "account": "crm_accounts", "survey_answer": "crm_answers"}


def result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "result_pages")


# ------------------------------------------------------------ records


def records_to_rows(spark: SparkSession, tables_dir: str, prefix: str = "query_contact") -> DataFrame:
    """Contact runs' JSON record arrays as rows, one column per field; every
    occurrence kept, absent fields null, text untouched."""
    pages = result_pages(spark, tables_dir).where(F.col("extract").startswith(prefix))
    return explode_records(pages, list(CONTACT_FIELDS[:2]) + ["LastModifiedDate", "CreatedDate", "FirstName", "LastName", "Email", "MailingPostalCode"], keep=("locator",))


def union_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages' records appended by field name; a field a record lacks is
    null; nested objects as JSON text; ``attributes`` dropped. One schema of
    all declared fields reads every page in one pass."""
    return explode_records(result_pages(spark, tables_dir), list(RECORD_TYPES), keep=("extract",))


def dedupe_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run and Id: records repeated within a run's pages collapse to
    one, keeping the greatest LastModifiedDate."""
    pages = result_pages(spark, tables_dir).select(run_cursor(F.col("locator")).alias("run"), "records")
    recs = explode_records(pages, ["Id", "LastModifiedDate"], keep=("run",))
    return recs.groupBy("run", "Id").agg(F.max("LastModifiedDate").alias("LastModifiedDate"))


def approx_distinct_ids(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct record Ids per extract (HyperLogLog++, about 1% error)."""
    recs = explode_records(result_pages(spark, tables_dir), ["Id"], keep=("extract",))
    return recs.groupBy("extract").agg(F.approx_count_distinct("Id", rsd).cast("bigint").alias("approx_ids"))


def approx_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Extraction lag quantiles per extract: seconds from a record's last change
    to the run that picked it up (p50, p90, p99)."""
    recs = explode_records(result_pages(spark, tables_dir), ["LastModifiedDate"], keep=("extract", "run_at"))
    lag = (F.unix_micros("run_at") - F.unix_micros("LastModifiedDate")) / F.lit(1_000_000.0)
    q = recs.where(F.col("LastModifiedDate").isNotNull()).groupBy("extract").agg(
        F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select("extract", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


# ------------------------------------------------------------ state


def snapshot_merge(spark: SparkSession, tables_dir: str, snapshot_root: str | None = None) -> DataFrame:
    """Current state of every record from all incremental runs: newest version
    wins (ties to the later run), deleted records removed. The snapshot is
    written partitioned by object; rerunning with the same runs rewrites the
    same rows."""
    recs = object_records(result_pages(spark, tables_dir)).where(F.col("object").isin(*PAGED_OBJECTS))
    current = newest_versions(recs).where(~F.col("IsDeleted").eqNullSafe(True))
    root = snapshot_root or scratch_dir(spark, "snapshot")
    return write_version(current, root, partition_by=("object",)).select("object", "Id", "LastModifiedDate", "run_at")


def upsert_contacts(spark: SparkSession, contacts: DataFrame, pages: DataFrame) -> DataFrame:
    """``contacts`` with the changes of exported contact runs, and ``source``:
    a strictly newer version replaces the fields that the export holds, new Ids
    are inserted, deleted rows stay flagged; columns that the export lacks keep
    their values. Both sides are reduced to one row per Id before the join, so
    the join has no repeated keys."""
    fields = [f for f in CONTACT_FIELDS if f != "Id" and f in contacts.columns]
    records = explode_records(pages.where(F.col("extract").startswith("query_contact")), ["Id", *fields], keep=("run_at",))
    version = F.struct("LastModifiedDate", "run_at", *[f for f in UPSERT_ORDER if f in fields], *[f for f in fields if f not in UPSERT_ORDER and f != "LastModifiedDate"])
    newest = records.groupBy("Id").agg(F.max(version).alias("new"))
    newer = F.col("new").isNotNull() & (
        F.col("LastModifiedDate").isNull() | (F.col("new.LastModifiedDate") > F.col("LastModifiedDate"))
    )
    return contacts.join(newest, ["Id"], "full_outer").select(
        *(F.when(newer, F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) if c in fields else c for c in contacts.columns),
        F.when(newer, F.lit("increment")).otherwise(F.lit("snapshot")).alias("source"),
    )


def upsert_increment(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Write the contact table with the changes of exported runs, all its
    columns kept, and return where each row's values come from."""
    merged = upsert_contacts(spark, read_table(spark, tables_dir, "crm_contacts"), result_pages(spark, tables_dir))
    root = table_root or scratch_dir(spark, "contacts")
    return write_version(merged, root).select("Id", *UPSERT_ORDER, "LastModifiedDate", "source")


def apply_deletions(spark: SparkSession, tables_dir: str, tables_root: str | None = None) -> DataFrame:
    """Remove from the current object tables every record that is soft-deleted
    there or reported deleted by a DELETED extract; the tables are rewritten
    and the remaining (object, Id) pairs returned."""
    pages = result_pages(spark, tables_dir).where(F.col("extract").rlike("^query_.*_DELETED$"))
    reported = (
        explode_records(pages, ["Id", "IsDeleted"], keep=("extract",))
        .where(F.col("IsDeleted").eqNullSafe(True))
        .select(object_column(F.col("extract")).alias("object"), "Id")
        .distinct()
    )
    root = tables_root or scratch_dir(spark, "tables")
    parts = []
    for obj, table in OBJECT_TABLES.items():
        rows = read_table(spark, tables_dir, table).where(~F.col("IsDeleted").eqNullSafe(True))
        kept = rows.join(reported.where(F.col("object") == obj).select("Id"), ["Id"], "left_anti")
        parts.append(write_version(kept, f"{root}/{table}").select(F.lit(obj).alias("object"), "Id"))
    return reduce(DataFrame.unionByName, parts)


def change_history(spark: SparkSession, tables_dir: str, history_root: str | None = None) -> DataFrame:
    """Version history of each record from all runs: one row per distinct
    (object, Id, LastModifiedDate) with its validity interval; copies of a
    version that disagree on IsDeleted count as deleted. Versions that the
    table holds from earlier runs stay, so a run on new pages only extends it.
    Versions are collapsed with a map-side combining aggregate before the window."""
    recs = object_records(result_pages(spark, tables_dir)).where(F.col("object").isin(*PAGED_OBJECTS))
    root = history_root or scratch_dir(spark, "history")
    recs = recs.select("object", "Id", "LastModifiedDate", "IsDeleted").where(F.col("LastModifiedDate").isNotNull())
    known = read_version(spark, root)
    if known is not None:
        recs = recs.unionByName(known.select("object", "Id", F.col("valid_from").alias("LastModifiedDate"), "IsDeleted"))
    versions = recs.groupBy("object", "Id", "LastModifiedDate").agg(
        F.bool_or(F.coalesce("IsDeleted", F.lit(False))).alias("IsDeleted")
    )
    w = Window.partitionBy("object", "Id").orderBy("LastModifiedDate")
    valid_to = F.lead("LastModifiedDate").over(w)
    history = versions.select(
        "object",
        "Id",
        F.col("LastModifiedDate").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        "IsDeleted",
    )
    return write_version(history, root, partition_by=("object",)).select(
        "object", "Id", "valid_from", "valid_to", "is_current", "IsDeleted"
    )


def lake_source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose newest version among all exported runs differs from the
    service's: ``missing`` in the lake, ``gone`` from the service, ``stale``
    (the service's is newer) or ``ahead``. Both sides have one row per record
    before the join."""
    lake = object_records(result_pages(spark, tables_dir), ("Id", "LastModifiedDate")).where(F.col("object").isin(*OBJECT_TABLES))
    lake = lake.groupBy("object", "Id").agg(F.max("LastModifiedDate").alias("lake_modified"), F.lit(True).alias("exported"))
    source = reduce(DataFrame.unionByName, (
        read_table(spark, tables_dir, table).select(
            F.lit(obj).alias("object"), "Id", F.col("LastModifiedDate").alias("source_modified"), F.lit(True).alias("held")
        )
        for obj, table in OBJECT_TABLES.items()
    ))
    status = (
        F.when(F.col("exported").isNull(), "missing")
        .when(F.col("held").isNull(), "gone")
        .when(F.col("source_modified") > F.col("lake_modified"), "stale")
        .when(F.col("source_modified") < F.col("lake_modified"), "ahead")
    )
    return (
        lake.join(source, ["object", "Id"], "full_outer")
        .select("object", "Id", status.alias("status"), "lake_modified", "source_modified")
        .where(F.col("status").isNotNull())
    )


# ------------------------------------------------------------ chains


def cursor_chain_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's pages in the order its cursor links reach them."""
    walk, _ = walk_chains(result_pages(spark, tables_dir))
    return walk.select("run", "locator", "position")


def page_chain_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: pages reached, extra exports of them, and whether the chain is
    complete, broken by a missing page or looping."""
    pages = result_pages(spark, tables_dir)
    walk, nodes = walk_chains(pages)
    first = pages.select(F.col("locator").alias("run"), "extract", "run_at").dropDuplicates(["run"])
    return chain_status(walk, nodes).join(first, ["run"]).select(
        "run", "extract", "run_at", "pages", "duplicate_exports", "status"
    )


def reconcile_total_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: the totalSize its first page reports against the records that
    actually arrived on its reachable pages (each page once)."""
    pages = result_pages(spark, tables_dir)
    walk, nodes = walk_chains(pages)
    reached = reached_pages(pages, walk, nodes)
    counts = explode_records(reached, ["Id"], keep=("run",)).groupBy("run").agg(
        F.count("*").alias("received"), F.countDistinct("Id").alias("distinct_ids")
    )
    first = pages.select(F.col("locator").alias("run"), "extract", F.col("totalSize").alias("reported")).dropDuplicates(["run"])
    out = walk.where("position = 0").select("run").join(first, ["run"]).join(counts, ["run"], "left")
    return out.select(
        "run",
        "extract",
        "reported",
        F.coalesce("received", F.lit(0)).cast("bigint").alias("received"),
        F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
        (F.coalesce("received", F.lit(0)) - F.col("reported")).cast("bigint").alias("difference"),
    )


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record fields that no record on a run's first page has but a later
    reached page does -- they break a schema taken from page one."""
    pages = result_pages(spark, tables_dir)
    walk, nodes = walk_chains(pages)
    reached = reached_pages(pages, walk, nodes)
    fields = reached.select("run", "extract", "position", F.explode(page_fields(F.col("records"))).alias("field"))
    first = fields.groupBy("run", "extract", "field").agg(F.min("position").alias("first_position"))
    return first.where(F.col("first_position") > 0).select("run", "extract", "field", F.col("first_position").cast("int"))


def scan_result_paged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every run, read by following its page cursors until done;
    equals the whole-result read restricted to the pages the chains reach."""
    pages = result_pages(spark, tables_dir)
    walk, nodes = walk_chains(pages)
    reached = reached_pages(pages, walk, nodes)
    return explode_records(reached, list(CORE_FIELDS), keep=("run", "position"))


def land_runs(spark: SparkSession, pages: DataFrame, root: str, by_run: bool = False, parallel_writes: int = 4) -> DataFrame:
    """Land every run of ``pages`` whose chain reaches a done page, and report
    all runs: one row each with ``extract``, ``day``, ``fields``, ``status``
    (``written``, ``empty`` or ``failed``), ``row_count``, ``path``,
    ``finished_at``, ``seconds`` and ``error``.

    Every top-level record field lands, whichever page it first appears on.
    Runs of one extract and day share their files, with all their fields in
    the header; with ``by_run`` each has a folder ``run=...`` of its own with
    its own fields. The pages are staged once, split by header, so that each
    write reads its own pages only; the driver sees one row per header.
    """
    walk, nodes = walk_chains(pages)
    first = pages.select(F.col("locator").alias("run"), "extract", utc_date(F.col("run_at")).alias("day")).dropDuplicates(["run"])
    runs = chain_status(walk, nodes).select("run", F.col("status").alias("chain")).join(first, ["run"])
    reached = reached_pages(pages.select("locator", "records"), walk, nodes).select("run", "records")
    landing = reached.join(runs.where("chain = 'complete'").drop("chain"), ["run"])

    keys = ["extract", "day", *(["run"] if by_run else [])]
    named = landing.select(*keys, F.explode(page_fields(F.col("records"))).alias("field")).where(F.col("field") != ATTRIBUTES)
    headers = named.groupBy(*keys).agg(F.array_sort(F.collect_set("field")).alias("fields")).withColumn(
        "header", F.hex(F.xxhash64("extract", "day", F.to_json("fields")))
    )
    staged = scratch_dir(spark, "pages")
    landing.join(headers.select(*keys, "header"), keys).write.mode("overwrite").partitionBy("header").parquet(staged)
    headers = headers.checkpoint()

    def land(group) -> tuple:
        timer = Timer()
        batch = spark.read.parquet(f"{staged}/header={group['header']}")
        # Stored pages are far smaller than their text, which a task sorts by run.
        size = batch.agg(F.sum(F.octet_length("records"))).first()[0] or 0
        if size > TASK_BYTES:
            batch = batch.repartitionByRange(size // TASK_BYTES + 1, "run", F.xxhash64("records"))
        records = explode_records(batch, group["fields"], keep=("run",) if by_run else ())
        folder = f"{root.rstrip('/')}/{group['extract']}/{group['day']:%Y/%m/%d}/"
        write_tsv(records, folder + f"header={group['header']}/" * by_run, partition_by=("run",) if by_run else ())
        return group["header"], *report_row(None, None, None, None, timer)[4:6]

    groups = headers.select("header", "extract", "day", "fields").distinct().collect()
    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        landed = spark.createDataFrame(list(pool.map(land, groups)), "header string, finished_at string, seconds double")

    counts = reached.groupBy("run").agg(F.sum(record_count(F.col("records"))).cast("bigint").alias("rows"))
    rows = F.coalesce("rows", F.lit(0).cast("bigint"))
    day = F.date_format("day", "yyyy/MM/dd")
    return (
        runs.join(counts, ["run"], "left")
        .join(headers, keys, "left")
        .join(landed, ["header"], "left")
        .select(
            "run",
            "extract",
            "day",
            "header",
            "fields",
            F.when(F.col("chain") != "complete", "failed").when(rows > 0, "written").otherwise("empty").alias("status"),
            rows.alias("row_count"),
            F.concat(F.lit(root.rstrip("/") + "/"), "extract", F.lit("/"), day, F.lit("/")).alias("path"),
            F.coalesce("finished_at", F.lit(stamp_now("UTC"))).alias("finished_at"),
            F.coalesce("seconds", F.lit(0.0)).alias("seconds"),
            F.when(F.col("chain") == "loop", "chain loops back to a visited page")
            .when(F.col("chain") == "missing_page", "next page is missing")
            .alias("error"),
        )
    )


def paged_extract(
    spark: SparkSession, tables_dir: str, landing_root: str | None = None, parallel_writes: int = 4
) -> DataFrame:
    """Land every exported run: follow its chain from the first page, union the
    pages' records by field name and land them under the run day's folder.
    A run whose chain ends without a done page is reported failed and lands
    nothing; runs of one extract and day land side by side in one write."""
    root = landing_root or scratch_dir(spark, "landing")
    report = land_runs(spark, result_pages(spark, tables_dir), root, parallel_writes=parallel_writes)
    return report.select("run", "extract", "status", "row_count", "path", "finished_at", "seconds", "error")


def paged_source_extract(spark: SparkSession, tables_dir: str, landing_root: str | None = None) -> DataFrame:
    """Land long runs read page by page, each with all its fields, and count
    from the landed text how many records of a run have a value in each field."""
    root = landing_root or scratch_dir(spark, "landing")
    report = land_runs(spark, read_table(spark, tables_dir, "cursor_pages"), root, by_run=True)
    parts = []
    for group in report.where("status = 'written'").select("path", "header", "extract", "fields").distinct().collect():
        landed = read_tsv(spark, f"{group['path']}header={group['header']}")
        filled = [F.struct(F.lit(f).alias("field"), F.count(f"`{f}`").alias("filled")) for f in group["fields"]]
        counts = landed.groupBy("run").agg(F.count("*").alias("records"), F.array(*filled).alias("fields"))
        parts.append(counts.select("run", F.lit(group["extract"]).alias("extract"), "records", F.inline("fields")))
    if not parts:
        return spark.createDataFrame([], "run string, extract string, field string, records bigint, filled bigint")
    return reduce(DataFrame.unionByName, parts).select("run", "extract", "field", "records", "filled")


# Reference SQL (DuckDB, tables as views under their own names) stating
# what the queries above return; tests compare the queries with it.

CONTACT_RECORDS_SQL = r"""
SELECT locator, r.Id, r.IsDeleted, try_strptime(r.LastModifiedDate, ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) AS LastModifiedDate, try_strptime(r.CreatedDate, ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) AS CreatedDate,
    r.FirstName, r.LastName, r.Email, r.MailingPostalCode FROM (
    SELECT locator, unnest(json_transform(records, '[{"Id":"VARCHAR","IsDeleted":"BOOLEAN","LastModifiedDate":"VARCHAR","CreatedDate":"VARCHAR","FirstName":"VARCHAR","LastName":"VARCHAR","Email":"VARCHAR","MailingPostalCode":"VARCHAR"}]')) AS r
    FROM result_pages WHERE starts_with(extract, 'query_contact'))
"""

RUN_RECORDS_DEDUPED_SQL = r"""
SELECT run, r.Id AS Id, max(try_strptime(r.LastModifiedDate, ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z'])) AS LastModifiedDate FROM (
    SELECT regexp_extract(locator, '/data/query/([^-/]*)', 1) AS run, unnest(json_transform(records, '[{"Id":"VARCHAR","IsDeleted":"BOOLEAN","LastModifiedDate":"VARCHAR","CreatedDate":"VARCHAR"}]')) AS r FROM result_pages) GROUP BY run, r.Id
"""

CURRENT_SNAPSHOT_SQL = r"""
WITH recs AS (SELECT regexp_replace(regexp_replace(extract, '^query_', ''), '_(FULL|DELETED|YESTERDAY|TODAY|LAST_N_DAYS|THIS_WEEK|LAST_WEEK|THIS_MONTH|LAST_MONTH)$', '') AS object,
      run_at, unnest(json_transform(records, '[{"Id":"VARCHAR","IsDeleted":"BOOLEAN","LastModifiedDate":"VARCHAR","CreatedDate":"VARCHAR"}]')) AS r FROM result_pages),
    v AS (SELECT object, r.Id AS Id, try_strptime(r.LastModifiedDate, ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) AS LastModifiedDate, run_at, r.IsDeleted AS IsDeleted FROM recs WHERE object IN ('contact', 'account', 'survey_answer')),
    best AS (SELECT object, Id, arg_max(struct_pack(LastModifiedDate := LastModifiedDate, run_at := run_at, IsDeleted := IsDeleted), struct_pack(a := LastModifiedDate, b := run_at, c := IsDeleted)) AS b FROM v GROUP BY object, Id)
    SELECT object, Id, b.LastModifiedDate AS LastModifiedDate, b.run_at AS run_at FROM best WHERE NOT coalesce(b.IsDeleted, false)
"""

VERSION_HISTORY_SQL = r"""
WITH recs AS (SELECT regexp_replace(regexp_replace(extract, '^query_', ''), '_(FULL|DELETED|YESTERDAY|TODAY|LAST_N_DAYS|THIS_WEEK|LAST_WEEK|THIS_MONTH|LAST_MONTH)$', '') AS object,
      unnest(json_transform(records, '[{"Id":"VARCHAR","IsDeleted":"BOOLEAN","LastModifiedDate":"VARCHAR","CreatedDate":"VARCHAR"}]')) AS r FROM result_pages),
    v AS (SELECT object, r.Id AS Id, try_strptime(r.LastModifiedDate, ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) AS lmd, bool_or(coalesce(r.IsDeleted, false)) AS IsDeleted FROM recs
          WHERE object IN ('contact', 'account', 'survey_answer') AND try_strptime(r.LastModifiedDate, ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) IS NOT NULL GROUP BY ALL)
    SELECT object, Id, lmd AS valid_from, lead(lmd) OVER w AS valid_to, lead(lmd) OVER w IS NULL AS is_current, IsDeleted
    FROM v WINDOW w AS (PARTITION BY object, Id ORDER BY lmd)
"""

CONTACTS_UPSERTED_SQL = r"""
WITH inc AS (SELECT unnest(json_transform(records, '[{"Id":"VARCHAR","IsDeleted":"BOOLEAN","LastModifiedDate":"VARCHAR","FirstName":"VARCHAR","LastName":"VARCHAR","Email":"VARCHAR"}]')) AS r, run_at
      FROM result_pages WHERE starts_with(extract, 'query_contact')),
    v AS (SELECT r.Id AS Id, arg_max(struct_pack(LastName := r.LastName, FirstName := r.FirstName, Email := r.Email, IsDeleted := r.IsDeleted, LastModifiedDate := try_strptime(r.LastModifiedDate, ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z'])),
          struct_pack(a := try_strptime(r.LastModifiedDate, ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']), b := run_at, c := r.LastName, d := r.FirstName, e := r.Email, f := r.IsDeleted)) AS n FROM inc GROUP BY r.Id)
    SELECT coalesce(s.Id, v.Id) AS Id,
      CASE WHEN t THEN v.n.LastName ELSE s.LastName END AS LastName, CASE WHEN t THEN v.n.FirstName ELSE s.FirstName END AS FirstName,
      CASE WHEN t THEN v.n.Email ELSE s.Email END AS Email, CASE WHEN t THEN v.n.IsDeleted ELSE s.IsDeleted END AS IsDeleted,
      CASE WHEN t THEN v.n.LastModifiedDate ELSE s.LastModifiedDate END AS LastModifiedDate, CASE WHEN t THEN 'increment' ELSE 'snapshot' END AS source
    FROM crm_contacts s FULL JOIN v ON s.Id = v.Id,
    LATERAL (SELECT v.Id IS NOT NULL AND (s.Id IS NULL OR v.n.LastModifiedDate > s.LastModifiedDate) AS t)
"""

RECORDS_AFTER_DELETIONS_SQL = r"""
WITH rep AS (SELECT DISTINCT regexp_replace(regexp_replace(extract, '^query_', ''), '_DELETED$', '') AS object, r.Id AS Id FROM (
      SELECT extract, unnest(json_transform(records, '[{"Id":"VARCHAR","IsDeleted":"BOOLEAN","LastModifiedDate":"VARCHAR","CreatedDate":"VARCHAR"}]')) AS r FROM result_pages WHERE regexp_matches(extract, '^query_.*_DELETED$')) WHERE r.IsDeleted)
    SELECT 'contact' AS object, Id FROM crm_contacts WHERE NOT coalesce(IsDeleted, false) AND Id NOT IN (SELECT Id FROM rep WHERE object = 'contact')
    UNION ALL SELECT 'account', Id FROM crm_accounts WHERE NOT coalesce(IsDeleted, false) AND Id NOT IN (SELECT Id FROM rep WHERE object = 'account')
    UNION ALL SELECT 'survey_answer', Id FROM crm_answers WHERE NOT coalesce(IsDeleted, false) AND Id NOT IN (SELECT Id FROM rep WHERE object = 'survey_answer')
"""

CHAIN_ORDER_SQL = r"""
WITH RECURSIVE nodes AS (
  SELECT locator, bool_or(done) AS done, min(nextRecordsUrl) AS nxt, count(*) AS copies,
         min(extract) AS extract, min(run_at) AS run_at, min(totalSize) AS totalSize
  FROM result_pages GROUP BY locator),
walk(run, locator, position, visited) AS (
  SELECT locator, locator, 0, [locator] FROM nodes WHERE regexp_extract(locator, '[^/]*$') NOT LIKE '%-%'
  UNION ALL
  SELECT w.run, n.locator, w.position + 1, list_append(w.visited, n.locator)
  FROM walk w JOIN nodes c ON c.locator = w.locator JOIN nodes n ON n.locator = c.nxt
  WHERE NOT c.done AND NOT list_contains(w.visited, n.locator))
SELECT run, locator, min(position)::INT AS position FROM walk GROUP BY run, locator
"""

CHAIN_AUDIT_SQL = r"""
WITH RECURSIVE nodes AS (
  SELECT locator, bool_or(done) AS done, min(nextRecordsUrl) AS nxt, count(*) AS copies,
         min(extract) AS extract, min(run_at) AS run_at, min(totalSize) AS totalSize
  FROM result_pages GROUP BY locator),
walk(run, locator, position, visited) AS (
  SELECT locator, locator, 0, [locator] FROM nodes WHERE regexp_extract(locator, '[^/]*$') NOT LIKE '%-%'
  UNION ALL
  SELECT w.run, n.locator, w.position + 1, list_append(w.visited, n.locator)
  FROM walk w JOIN nodes c ON c.locator = w.locator JOIN nodes n ON n.locator = c.nxt
  WHERE NOT c.done AND NOT list_contains(w.visited, n.locator))
, reached AS (SELECT run, locator, min(position) AS position FROM walk GROUP BY run, locator),
    per AS (SELECT r.run, count(*) AS pages, sum(n.copies - 1) AS duplicate_exports, arg_max(n.done, r.position) AS last_done,
            arg_max(n.nxt, r.position) AS last_next, arg_max(nn.locator, r.position) AS last_next_exists
            FROM reached r JOIN nodes n USING (locator) LEFT JOIN nodes nn ON nn.locator = n.nxt GROUP BY r.run)
    SELECT per.run, s.extract, s.run_at, pages, duplicate_exports,
      CASE WHEN last_done THEN 'complete' WHEN last_next_exists IS NOT NULL THEN 'loop' ELSE 'missing_page' END AS status
    FROM per JOIN nodes s ON s.locator = per.run
"""

TOTAL_SIZE_RECONCILED_SQL = r"""
WITH RECURSIVE nodes AS (
  SELECT locator, bool_or(done) AS done, min(nextRecordsUrl) AS nxt, count(*) AS copies,
         min(extract) AS extract, min(run_at) AS run_at, min(totalSize) AS totalSize
  FROM result_pages GROUP BY locator),
walk(run, locator, position, visited) AS (
  SELECT locator, locator, 0, [locator] FROM nodes WHERE regexp_extract(locator, '[^/]*$') NOT LIKE '%-%'
  UNION ALL
  SELECT w.run, n.locator, w.position + 1, list_append(w.visited, n.locator)
  FROM walk w JOIN nodes c ON c.locator = w.locator JOIN nodes n ON n.locator = c.nxt
  WHERE NOT c.done AND NOT list_contains(w.visited, n.locator))
, reached AS (SELECT DISTINCT run, locator FROM walk),
    pg AS (SELECT p.* FROM (SELECT *, row_number() OVER (PARTITION BY locator) AS k FROM result_pages) p WHERE k = 1),
    recs AS (SELECT r.run, unnest(json_transform(records, '[{"Id":"VARCHAR","IsDeleted":"BOOLEAN","LastModifiedDate":"VARCHAR","CreatedDate":"VARCHAR"}]')) AS rec FROM reached r JOIN pg USING (locator)),
    agg AS (SELECT run, count(*) AS received, count(DISTINCT rec.Id) AS distinct_ids FROM recs GROUP BY run)
    SELECT n.locator AS run, n.extract, n.totalSize AS reported, coalesce(received, 0) AS received, coalesce(distinct_ids, 0) AS distinct_ids,
      coalesce(received, 0) - n.totalSize AS difference
    FROM nodes n JOIN (SELECT DISTINCT run FROM walk) w ON w.run = n.locator LEFT JOIN agg ON agg.run = n.locator
"""

CHAINED_RECORDS_SQL = r"""
WITH RECURSIVE nodes AS (
  SELECT locator, bool_or(done) AS done, min(nextRecordsUrl) AS nxt, count(*) AS copies,
         min(extract) AS extract, min(run_at) AS run_at, min(totalSize) AS totalSize
  FROM result_pages GROUP BY locator),
walk(run, locator, position, visited) AS (
  SELECT locator, locator, 0, [locator] FROM nodes WHERE regexp_extract(locator, '[^/]*$') NOT LIKE '%-%'
  UNION ALL
  SELECT w.run, n.locator, w.position + 1, list_append(w.visited, n.locator)
  FROM walk w JOIN nodes c ON c.locator = w.locator JOIN nodes n ON n.locator = c.nxt
  WHERE NOT c.done AND NOT list_contains(w.visited, n.locator))
, reached AS (SELECT run, locator, min(position) AS position FROM walk GROUP BY run, locator),
    pg AS (SELECT p.* FROM (SELECT *, row_number() OVER (PARTITION BY locator) AS k FROM result_pages) p WHERE k = 1),
    recs AS (SELECT r.run, r.position, unnest(json_transform(records, '[{"Id":"VARCHAR","IsDeleted":"BOOLEAN","LastModifiedDate":"VARCHAR","CreatedDate":"VARCHAR"}]')) AS rec FROM reached r JOIN pg USING (locator))
    SELECT run, position::INT AS position, rec.Id AS Id, rec.IsDeleted AS IsDeleted, try_strptime(rec.LastModifiedDate, ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) AS LastModifiedDate, try_strptime(rec.CreatedDate, ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) AS CreatedDate FROM recs
"""

UNIONED_RECORDS_SQL = r"""
SELECT extract, r.Id AS Id, r.IsDeleted AS IsDeleted, try_strptime(r.LastModifiedDate, ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) AS LastModifiedDate, try_strptime(r.CreatedDate, ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) AS CreatedDate,
  r.LastName AS LastName, r.FirstName AS FirstName, r.Email AS Email, r.MailingPostalCode AS MailingPostalCode, r.Name AS Name,
  r.NumberOfEmployees AS NumberOfEmployees, r.Owner::VARCHAR AS Owner, r.TaskId AS TaskId, r.Score AS Score, r.AnswerText AS AnswerText
FROM (SELECT extract, unnest(json_transform(records, '[{"Id":"VARCHAR","IsDeleted":"BOOLEAN","LastModifiedDate":"VARCHAR","CreatedDate":"VARCHAR","LastName":"VARCHAR","FirstName":"VARCHAR","Email":"VARCHAR","MailingPostalCode":"VARCHAR","Name":"VARCHAR","NumberOfEmployees":"BIGINT","Owner":"JSON","TaskId":"VARCHAR","Score":"DOUBLE","AnswerText":"VARCHAR"}]')) AS r FROM result_pages)
"""

LATE_FIELDS_SQL = r"""
WITH RECURSIVE nodes AS (
  SELECT locator, bool_or(done) AS done, min(nextRecordsUrl) AS nxt, count(*) AS copies,
         min(extract) AS extract, min(run_at) AS run_at, min(totalSize) AS totalSize
  FROM result_pages GROUP BY locator),
walk(run, locator, position, visited) AS (
  SELECT locator, locator, 0, [locator] FROM nodes WHERE regexp_extract(locator, '[^/]*$') NOT LIKE '%-%'
  UNION ALL
  SELECT w.run, n.locator, w.position + 1, list_append(w.visited, n.locator)
  FROM walk w JOIN nodes c ON c.locator = w.locator JOIN nodes n ON n.locator = c.nxt
  WHERE NOT c.done AND NOT list_contains(w.visited, n.locator))
, reached AS (SELECT run, locator, min(position) AS position FROM walk GROUP BY run, locator),
pg AS (SELECT p.* FROM (SELECT *, row_number() OVER (PARTITION BY locator) AS k FROM result_pages) p WHERE k = 1),
fields AS (SELECT r.run, r.position, unnest(json_keys(rec)) AS field
  FROM (SELECT r.run, r.position, unnest(json_transform(pg.records, '["JSON"]')) AS rec FROM reached r JOIN pg USING (locator)) r),
firsts AS (SELECT run, field, min(position) AS first_position FROM fields GROUP BY run, field)
SELECT f.run, n.extract, f.field, f.first_position::INT AS first_position FROM firsts f JOIN nodes n ON n.locator = f.run WHERE f.first_position > 0
"""

LAKE_DIFFERENCES_SQL = r"""
WITH recs AS (SELECT regexp_replace(regexp_replace(extract, '^query_', ''), '_(FULL|DELETED|YESTERDAY|TODAY|LAST_N_DAYS|THIS_WEEK|LAST_WEEK|THIS_MONTH|LAST_MONTH)$', '') AS object,
      unnest(json_transform(records, '[{"Id":"VARCHAR","LastModifiedDate":"VARCHAR"}]')) AS r FROM result_pages),
    lake AS (SELECT object, r.Id AS Id, max(try_strptime(r.LastModifiedDate, ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z'])) AS changed
      FROM recs WHERE object IN ('contact', 'account', 'survey_answer') GROUP BY ALL),
    held AS (SELECT 'contact' AS object, Id, LastModifiedDate AS changed FROM crm_contacts
      UNION ALL SELECT 'account', Id, LastModifiedDate FROM crm_accounts UNION ALL SELECT 'survey_answer', Id, LastModifiedDate FROM crm_answers),
    compared AS (SELECT coalesce(l.object, h.object) AS object, coalesce(l.Id, h.Id) AS Id, CASE WHEN l.Id IS NULL THEN 'missing' WHEN h.Id IS NULL THEN 'gone'
        WHEN h.changed > l.changed THEN 'stale' WHEN h.changed < l.changed THEN 'ahead' END AS status, l.changed AS lake_modified, h.changed AS source_modified
      FROM lake l FULL JOIN held h ON l.object = h.object AND l.Id = h.Id)
SELECT * FROM compared WHERE status IS NOT NULL
"""
