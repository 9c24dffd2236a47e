"""Read long runs while their pages are still arriving.

Pages come in any order. What has been followed of each run is kept, so that a
new page only moves runs that wait for it: they go on from their last page, and
no chain is walked again from its start. A run's records are landed once it has
reached its last page.

All state is in tables below one folder, with a folder for each micro-batch
that a replay overwrites:

- ``pages``: the pages that arrived;
- ``steps``: the pages that each run followed, with their position;
- ``runs``: where each run that moved stands;
- ``landed``: tab-separated text of the runs that became complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.chains import follow_chains, is_start, page_nodes
from sluice.operators.records import explode_records, page_fields, record_count
from sluice.session import checkpoint_root
from sluice.sinks.files import make_folder
from sluice.sinks.tsv import ATTRIBUTES, write_tsv
from sluice.streaming import MAX_FILE_AGE

PAGES = "locator string, extract string, run_at timestamp, totalSize bigint, done boolean, nextRecordsUrl string, records string"
_STEPS = "run string, locator string, position int"
_RUNS = "run string, pages int, status string, resume_at string"


def _stored(spark: SparkSession, root: str, name: str, schema: str, before: int | None = None) -> DataFrame:
    """What earlier batches (all, or those before one) stored of a table."""
    make_folder(spark, f"{root}/{name}")
    rows = spark.read.schema(f"{schema}, batch bigint").parquet(f"{root}/{name}")
    return rows if before is None else rows.where(F.col("batch") < before)


def _distinct_pages(pages: DataFrame) -> DataFrame:
    """Pages exported several times count once."""
    return pages.drop("batch").distinct()


def _standing(runs: DataFrame) -> DataFrame:
    newest = runs.groupBy("run").agg(F.max(F.struct("batch", "pages", "status", "resume_at")).alias("r"))
    return newest.select("run", "r.pages", "r.status", "r.resume_at")


def _conflicting(pages: DataFrame) -> DataFrame:
    """Locators of pages that differ."""
    return _distinct_pages(pages).groupBy("locator").count().where("count > 1").select("locator")


def _move(starts: DataFrame, nodes: DataFrame, before: DataFrame, arrived: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow chains from ``starts``. Returns the new steps and where each run
    stands then: ``ready`` if its next page is there, but not among ``nodes``."""
    nodes = nodes.checkpoint()
    steps = follow_chains(starts.join(nodes.select("locator"), "locator").select("run", "locator", "position"), nodes)
    steps = steps.join(before.select("run", "locator"), ["run", "locator"], "left_anti").checkpoint()
    last = steps.groupBy("run").agg(F.max(F.struct("position", "locator")).alias("at")).select("run", "at.*")
    last = last.join(nodes.select("locator", "done", "next"), "locator")
    seen = before.select("run", "locator").unionByName(steps.select("run", "locator")).select("run", F.col("locator").alias("next"), F.lit(True).alias("seen"))
    known = arrived.select(F.col("locator").alias("next"), F.lit(True).alias("known")).distinct()
    status = (
        F.when(F.col("done"), "complete")
        .when(F.col("next").isNull(), "broken")
        .when(F.col("seen"), "loop")
        .when(F.col("known"), "ready")
        .otherwise("waiting")
    )
    stand = last.join(seen, ["run", "next"], "left").join(known, "next", "left").select(
        "run", (F.col("position") + 1).alias("pages"), status.alias("status"), F.when(status.isin("waiting", "ready"), F.col("next")).alias("resume_at")
    )
    return steps, stand.checkpoint()


def follow_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store a micro-batch of pages and move all runs that they let go on."""
    spark = batch.sparkSession
    checkpoint_root(spark)
    _distinct_pages(batch).write.mode("overwrite").parquet(f"{root}/pages/batch={batch_id}")
    pages = _stored(spark, root, "pages", PAGES, batch_id + 1)
    links = pages.select("locator", "done", "nextRecordsUrl")
    steps = _stored(spark, root, "steps", _STEPS, batch_id)
    runs = _standing(_stored(spark, root, "runs", _RUNS, batch_id))

    first = links.where(is_start(F.col("locator"))).select("locator").distinct()
    new = first.join(runs, F.col("locator") == F.col("run"), "left_anti").select(F.col("locator").alias("run"), "locator", F.lit(0).alias("position"))
    waiting = runs.where("status = 'waiting'").select("run", F.col("resume_at").alias("locator"), F.col("pages").alias("position"))
    # Pages that a run has followed are of no use to others, as a rule.
    fresh = links.join(steps.select("locator").distinct(), "locator", "left_anti")
    moved, stand = _move(new.unionByName(waiting), page_nodes(fresh), steps, links)
    ready = stand.where("status = 'ready'")
    if not ready.isEmpty():  # chains that join another run's
        onward = ready.select("run", F.col("resume_at").alias("locator"), F.col("pages").alias("position"))
        more, then = _move(onward, page_nodes(links), steps.drop("batch").unionByName(moved), links)
        moved = moved.unionByName(more)
        # A run whose next pages are all its own has gone round.
        round_ = ready.join(then, "run", "left_anti").select("run", "pages", F.lit("loop").alias("status"), F.lit(None).cast("string").alias("resume_at"))
        stand = stand.where("status <> 'ready'").unionByName(then).unionByName(round_)
    moved.write.mode("overwrite").parquet(f"{root}/steps/batch={batch_id}")
    stand.write.mode("overwrite").parquet(f"{root}/runs/batch={batch_id}")

    complete = stand.where("status = 'complete'").select("run")
    if not complete.isEmpty():
        followed = _stored(spark, root, "steps", _STEPS, batch_id + 1).join(complete, "run").select("run", "locator")
        _land(pages, followed, f"{root}/landed/batch={batch_id}")


def _land(pages: DataFrame, followed: DataFrame, root: str) -> None:
    """Land the records of whole runs, ``<root>/<extract>/run=.../``, with every
    field that one of the extract's runs has. Runs with a page in two versions
    are left out."""
    theirs = _distinct_pages(pages.join(followed.select("locator").distinct(), "locator")).checkpoint()
    unclear = followed.join(_conflicting(theirs), "locator").select("run").distinct()
    found = theirs.join(followed.join(unclear, "run", "left_anti"), "locator").select("run", "extract", "records").checkpoint()
    fields = found.select("extract", F.explode(page_fields(F.col("records"))).alias("field")).where(F.col("field") != ATTRIBUTES)
    for extract, names in fields.groupBy("extract").agg(F.array_sort(F.collect_set("field"))).collect():
        records = explode_records(found.where(F.col("extract") == extract), names, keep=("run",))
        write_tsv(records, f"{root}/{extract}", partition_by=("run",))


def start_runs_stream(
    spark: SparkSession, source_glob: str, root: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int = 1000
) -> StreamingQuery:
    """Follow runs through the pages that arrive as Parquet files. A restart
    with the same ``root`` and ``checkpoint`` goes on where each run stands."""
    pages = (
        spark.readStream.schema(T.StructType.fromDDL(PAGES))
        .options(maxFilesPerTrigger=max_files_per_trigger, maxFileAge=MAX_FILE_AGE)
        .parquet(source_glob)
    )
    writer = pages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda df, n: follow_batch(df, n, root.rstrip("/")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_progress(spark: SparkSession, root: str) -> DataFrame:
    """Where each run stands: ``run`` (its first locator), ``extract``, the
    ``pages`` followed, ``records`` on them, ``distinct_ids``, ``status`` and
    ``resume_at``, the locator that a waiting run needs.

    ``status`` is ``complete``, ``waiting``, ``loop`` (the next page was already
    followed), ``broken`` (an unfinished page names no next one) or ``conflict``:
    a page of the run arrived in two versions, so nothing else is said of it."""
    pages = _stored(spark, root, "pages", PAGES)
    steps = _stored(spark, root, "steps", _STEPS).drop("batch")
    conflicts = steps.join(_conflicting(pages), "locator").select("run", F.lit(True).alias("conflict")).distinct()
    found = steps.join(_distinct_pages(pages).select("locator", "extract", "records"), "locator")
    counts = found.groupBy("run").agg(
        F.sum(F.coalesce(record_count(F.col("records")), F.lit(0))).cast("long").alias("records"),
        F.max(F.when(F.col("position") == 0, F.col("extract"))).alias("extract"),
    )
    ids = explode_records(found, ["Id"], keep=("run",)).groupBy("run").agg(F.countDistinct("Id").alias("distinct_ids"))
    runs = _standing(_stored(spark, root, "runs", _RUNS)).join(counts, "run").join(ids, "run", "left").join(conflicts, "run", "left")
    clear = lambda c: F.when(F.col("conflict").isNull(), c)
    return runs.select(
        "run",
        clear(F.col("extract")).alias("extract"),
        clear(F.col("pages").cast("long")).alias("pages"),
        clear(F.col("records")).alias("records"),
        clear(F.coalesce("distinct_ids", F.lit(0))).cast("long").alias("distinct_ids"),
        F.coalesce(clear(F.col("status")), F.lit("conflict")).alias("status"),
        clear(F.col("resume_at")).alias("resume_at"),
    )
