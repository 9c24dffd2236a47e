"""Reading result runs by following their page cursors.

A live service hands out one page at a time: each page names the next
(``nextRecordsUrl``) until ``done``. This Python data source makes every run
one input partition: a task starts at the run's first locator and follows
its chain in order, so many runs are read in parallel and a retried task
simply starts its chain again. Page fetching is the caller's: any callable
``fetch(locator) -> dict | None`` that returns the page document
(``totalSize``, ``done``, ``nextRecordsUrl``, ``records``) or ``None`` when
there is no such page. It must be importable where tasks run.

A chain stops after a done page, at a locator the fetcher does not know, or
at a locator already visited in the run. Each page is handed to Spark as it
comes, its records as JSON text with every field the service sent;
:func:`read_paged` turns the fields asked for into columns, and
:func:`sluice.plans.results.land_runs` lands them all.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from sluice.operators.records import explode_records

PAGE_SCHEMA = (
    "run string, position int, locator string, totalSize bigint, done boolean, nextRecordsUrl string, records string"
)


_ARROW = pa.schema(
    [
        ("run", pa.string()),
        ("position", pa.int32()),
        ("locator", pa.string()),
        ("totalSize", pa.int64()),
        ("done", pa.bool_()),
        ("nextRecordsUrl", pa.string()),
        ("records", pa.string()),
    ]
)


class RunPartition(InputPartition):
    def __init__(self, start: str):
        super().__init__(start)
        self.start = start


def follow(fetch: Callable[[str], dict | None], start: str) -> Iterator[pa.RecordBatch]:
    """One run's pages in chain order, a batch each."""
    seen: set[str] = set()
    locator, position = start, 0
    while locator is not None and locator not in seen and (page := fetch(locator)) is not None:
        seen.add(locator)
        done, following = bool(page.get("done")), page.get("nextRecordsUrl")
        records = json.dumps(page.get("records") or [], ensure_ascii=False)
        row = (start, position, locator, page.get("totalSize"), done, following, records)
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _ARROW.types)], schema=_ARROW)
        if done:
            return
        locator, position = following, position + 1


def paged_source(fetch: Callable[[str], dict | None], name: str = "paged_results") -> type[DataSource]:
    """A data source class bound to ``fetch``; register it with
    ``spark.dataSource.register`` and read with option ``starts``, a JSON
    list of first-page locators."""

    class _Reader(DataSourceReader):
        def __init__(self, options):
            self.starts = json.loads(options.get("starts", "[]"))

        def partitions(self):
            return [RunPartition(s) for s in self.starts]

        def read(self, partition):
            yield from follow(fetch, partition.start)

    class PagedResults(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return PAGE_SCHEMA

        def reader(self, schema):
            return _Reader(self.options)

    return PagedResults


def read_pages(spark: SparkSession, fetch: Callable[[str], dict | None], starts: list[str], name: str = "paged_results") -> DataFrame:
    """The pages of every run in ``starts``, read through their cursors, one
    partition per run."""
    spark.dataSource.register(paged_source(fetch, name))
    return spark.read.format(name).option("starts", json.dumps(list(starts))).load()


def read_paged(
    spark: SparkSession,
    fetch: Callable[[str], dict | None],
    starts: list[str],
    fields: tuple[str, ...] = ("Id", "IsDeleted", "LastModifiedDate", "CreatedDate"),
) -> DataFrame:
    """Records of every run in ``starts`` with the named fields, record times
    as instants."""
    return explode_records(read_pages(spark, fetch, starts), list(fields), keep=("run", "position"))


class FolderFetcher:
    """Fetch pages saved as ``<root>/<quoted locator>.json``, one JSON document
    per file, from a store that every task can read."""

    def __init__(self, root: str):
        self.root = root.removeprefix("file://").removeprefix("file:").rstrip("/")

    @staticmethod
    def file_name(locator: str) -> str:
        return quote(locator, safe="") + ".json"

    def __call__(self, locator: str) -> dict | None:
        store, base = FileSystem.from_uri(self.root)
        try:
            with store.open_input_stream(f"{base}/{self.file_name(locator)}") as f:
                return json.loads(f.read())
        except FileNotFoundError:
            return None
