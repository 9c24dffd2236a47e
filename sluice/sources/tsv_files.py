"""Landed files on disk, as records.

Spark's text reader splits files of any size and deals them out to tasks, small
ones packed together, so a zone of many files and headers is one scan. Lines that
a quoted field spans are put together again; where such a field crosses two
blocks of a large file, the record belongs to the block in which it begins.
Records whose field count differs from their header's come back as such, with
their raw text. Files may lie in any store that Spark reads.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: The rest of a quoted field, up to the quote that ends it.
_TO_QUOTE = re.compile(r'[^"]*+(?:""[^"]*+)*+"')


def as_pattern(path: str) -> str:
    """``path`` for a reader that would expand wildcards."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def strip_scheme(path: str) -> str:
    """``path`` without scheme and host."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path)


def inside_after(line: str, inside: bool) -> bool:
    """Whether a line ends inside a quoted field, if it begins ``inside`` one or
    not. Only a quote at the start of a field opens one."""
    line, at = ("" if inside else "\t") + line, 0
    while inside or (at := line.find('\t"', at) + 2) > 1:
        if not (end := _TO_QUOTE.match(line, at)):
            return True
        at, inside = end.end(), False
    return False


def fields_of(record: str) -> list[str]:
    """A record's field values, unquoted."""
    if '"' not in record:
        return record.split("\t")
    fields, at = [], 0
    while True:
        quoted = record.startswith('"', at)
        end = _TO_QUOTE.match(record, at + 1) if quoted else None
        if quoted and not end:  # the file ends inside this field
            return [*fields, record[at + 1 :].replace('""', '"')]
        close = end.end() if end else at
        tab = record.find("\t", close)
        rest = record[close:] if tab < 0 else record[close:tab]
        fields.append(record[at + 1 : close - 1].replace('""', '"') + rest if end else rest)
        if tab < 0:
            return fields
        at = tab + 1


def _name_key(file: str) -> bytes:
    return hashlib.blake2b(file.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def _chunks(batches: Iterable[pa.RecordBatch], wanted: frozenset[bytes]) -> Iterator[pa.RecordBatch]:
    """Lines in a row of one block of a file, as one text. ``wanted`` has the keys
    of the files to read."""
    for batch in batches:
        lines, files, starts = batch.columns
        new = pc.or_(pc.not_equal(files[1:], files[:-1]), pc.not_equal(starts[1:], starts[:-1]))
        cuts = [0, *(i + 1 for i in pc.indices_nonzero(new).to_pylist()), len(lines)]
        spans = [(strip_scheme(unquote(files[a].as_py())), a, b) for a, b in zip(cuts, cuts[1:]) if a < b]
        spans = [span for span in spans if _name_key(span[0]) in wanted]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([file for file, _, _ in spans], pa.string()),
                pa.array([starts[a].as_py() for _, a, _ in spans], pa.int64()),
                pa.array([b"\n".join(lines[a:b].to_pylist()) for _, a, b in spans], pa.binary()),
            ],
            names=["file", "start", "text"],
        )


@dataclass
class Block:
    """What other blocks tell of a block of a large file."""

    header: list[str | None]
    inside: bool  #: whether it begins inside a quoted field
    before: int = 0  #: records that begin in earlier blocks
    rest: list[str] = field(default_factory=list)  #: lines after it that end its last record
    whole: bool = True  #: whether those do end it


class Found(NamedTuple):
    """Data records of a chunk, or the last one of a block."""

    row: pa.RecordBatch  #: the chunk's row
    header: list[str | None]
    number: int  #: of the first record, from 1
    records: list[str]
    whole: bool  #: false if the file ends inside the record


def _records(batches: Iterable[pa.RecordBatch], blocks: dict[tuple[str, int], Block]) -> Iterator[Found]:
    """Data records of chunks with ``file``, ``start`` and ``text`` first. Lines of
    spaces are none; the first record of a file is its header."""
    place = row = header = None
    held, inside, skipping, number = [], False, False, 1

    def last() -> Iterator[Found]:
        if held:
            block = blocks.get(place)
            record = "\n".join(held + block.rest if block else held).removesuffix("\r")
            whole = block is not None and block.whole and bool(block.rest)
            if header is None:
                yield Found(row, _names(record), 1, [], whole)
            else:
                yield Found(row, header, number, [record], whole)

    for batch in batches:
        for i, text in enumerate(batch.column(2)):
            here = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
            if here != place:
                yield from last()
                place, block = here, blocks.get(here)
                header = block.header if block and here[1] else None
                held, number = [], 1 + (block.before if block else 0)
                inside = skipping = bool(block and block.inside)
            row, found = batch.slice(i, 1), []
            for line in text.as_py().decode("utf-8", "replace").split("\n"):
                if not inside and '"' not in line:
                    if line.strip(" \r"):
                        found.append(line.removesuffix("\r"))
                    continue
                inside = inside_after(line, inside)
                if skipping:
                    skipping = inside
                    continue
                held.append(line)
                if not inside:
                    found.append("\n".join(held).removesuffix("\r"))
                    held = []
            if header is None and found:
                header = _names(found.pop(0))
            if header is not None:
                yield Found(row, header, number, found, True)
                number += len(found)
    yield from last()


def _names(header: str) -> list[str | None]:
    return [name or None for name in fields_of(header)]


def _ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each chunk ends inside a quoted field if it begins outside or inside one."""
    for batch in batches:
        ends = []
        for text in batch.column(2):
            outside, inside = False, True
            for line in text.as_py().decode("utf-8", "replace").split("\n"):
                if '"' in line:
                    outside, inside = inside_after(line, outside), inside_after(line, inside)
            ends.append((outside, inside))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array(c, pa.bool_()) for c in zip(*ends))], names=["file", "start", "outside", "inside"])


def _leads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines at the start of blocks that begin inside a quoted field, up to its end."""
    place, inside = None, True
    for batch in batches:
        for file, start, text in zip(*batch.columns):
            if (file, start) != place:
                place, inside = (file, start), True
            lines = []
            for line in text.as_py().decode("utf-8", "replace").split("\n") if inside else ():
                lines.append(line)
                if not (inside := inside_after(line, True)):
                    break
            if lines:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file.as_py()]), pa.array([start.as_py()]), pa.array(["\n".join(lines)]), pa.array([inside])],
                    names=["file", "start", "lead", "inside"],
                )


class Head(NamedTuple):
    """What a file's text shows."""

    header: tuple[str | None, ...]  #: names in the first line that is not blank
    open_quote: bool  #: whether the text ends inside a quoted field
    good: int  #: well-formed data records
    bad: int  #: records whose field count differs from the header's


class LandedRecords:
    """Data records of files. ``chunks`` has the files' lines; it is held until
    :meth:`unpersist`, so that files are read once and large ones stay cut into
    the same blocks."""

    def __init__(self, chunks: DataFrame | None) -> None:
        self.chunks, self.blocks = chunks, {}
        if chunks is not None:
            self.chunks = chunks.persist(StorageLevel.MEMORY_AND_DISK)
            if large := [r["file"] for r in self.chunks.where("start > 0").select("file").distinct().collect()]:
                self._join_blocks(self.chunks.where(F.col("file").isin(large)))

    def _join_blocks(self, chunks: DataFrame) -> None:
        """Find out how the blocks of large files hang together. Of each block,
        the driver gets a few flags and the lines that end a record before it."""
        ends: dict[tuple[str, int], list] = defaultdict(list)
        for r in chunks.mapInArrow(_ends, "file string, start long, outside boolean, inside boolean").collect():
            ends[r["file"], r["start"]].append(r)
        inside, file = False, None
        for place in sorted(ends):
            inside = inside and place[0] == file
            self.blocks[place], file = Block([], inside), place[0]
            for r in ends[place]:
                inside = r["inside"] if inside else r["outside"]
        if begun := [F.struct(F.lit(f).alias("file"), F.lit(s).cast("long").alias("start")) for (f, s), b in self.blocks.items() if b.inside]:
            leads = chunks.where(F.struct("file", "start").isin(begun)).mapInArrow(_leads, "file string, start long, lead string, inside boolean")
            found: dict[tuple[str, int], list] = defaultdict(list)
            for r in leads.collect():
                found[r["file"], r["start"]].append(r)
            owner = None
            for place in sorted(self.blocks):
                if not self.blocks[place].inside:
                    owner = self.blocks[place]
                    continue
                owner.rest += [r["lead"] for r in found[place]]
                owner.whole = not found[place][-1]["inside"]
                if owner.whole:
                    owner = self.blocks[place]
        counts = {(r["file"], r["start"]): r for r in self._counts(chunks).groupBy("file", "start").agg(F.sum(F.col("good") + F.col("bad")).alias("n"), F.max("header").alias("header")).collect()}
        before, file = 0, None
        for place in sorted(self.blocks):
            if place[0] != file:
                before, file, header = 0, place[0], counts[place]["header"] if place in counts else []
            self.blocks[place].header, self.blocks[place].before = header, before
            before += counts[place]["n"] if place in counts else 0

    def _counts(self, chunks: DataFrame) -> DataFrame:
        blocks = self.blocks

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for found in _records(batches, blocks):
                good = sum(len(fields_of(r)) == len(found.header) for r in found.records)
                counts = (good, len(found.records) - good)
                yield pa.RecordBatch.from_arrays(
                    [*found.row.columns[:2], pa.array([found.header], pa.list_(pa.string())), *(pa.array([n]) for n in counts), pa.array([not found.whole])],
                    names=["file", "start", "header", "good", "bad", "open"],
                )

        return chunks.mapInArrow(run, "file string, start long, header array<string>, good long, bad long, open boolean")

    def unpersist(self) -> None:
        if self.chunks is not None:
            self.chunks.unpersist()

    @cached_property
    def heads(self) -> dict[str, Head]:
        """Heads of the files, by path without scheme. Files of blank lines have none."""
        if self.chunks is None:
            return {}
        files = self._counts(self.chunks).groupBy("file").agg(
            F.max("header").alias("header"), F.max("open").alias("open"), F.sum("good").alias("good"), F.sum("bad").alias("bad")
        )
        headers: dict[tuple, tuple] = {}
        share = lambda names: headers.setdefault(names, names)
        return {r["file"]: Head(share(tuple(r["header"])), r["open"], r["good"], r["bad"]) for r in files.collect()}

    def _rows(self, schema: str | T.StructType, keep: dict[str, Column], where: Column | None, make) -> DataFrame:
        """Rows that ``make`` returns, as columns, for the records found, after the
        ``keep`` columns, which follow from ``file``."""
        blocks = self.blocks
        chunks = self.chunks if where is None else self.chunks.where(where)
        chunks = chunks.select("file", "start", "text", *(c.alias(f"_{k}") for k, c in keep.items()))
        kept = [T.StructField(k, f.dataType) for k, f in zip(keep, chunks.schema.fields[3:])]
        out = T.StructType([*kept, *(T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields])
        arrow = to_arrow_schema(out)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for found in _records(batches, blocks):
                columns = make(found)
                if columns and len(columns[0]):
                    kept = [pa.repeat(c[0], len(columns[0])) for c in found.row.columns[3:]]
                    arrays = [*kept, *(pa.array(c, f.type) for c, f in zip(columns, list(arrow)[len(kept) :]))]
                    yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, arrow)], schema=arrow)

        return chunks.mapInArrow(run, out)

    def all(self) -> DataFrame | None:
        """``file``, ``number`` (from 1) and ``raw`` (the text of a record whose
        field count is wrong, else null) of every record, with its ``fields`` and
        those ``expected``."""
        if self.chunks is None:
            return None

        def rows(found: Found) -> list:
            sizes = [len(fields_of(r)) for r in found.records]
            expected = len(found.header)
            raw = [None if n == expected else r for n, r in zip(sizes, found.records)]
            return [range(found.number, found.number + len(raw)), raw, sizes, [expected] * len(raw)]

        return self._rows("number long, raw string, fields int, expected int", {"file": F.col("file")}, None, rows)

    def malformed(self, spark: SparkSession, paths: dict[str, str]) -> DataFrame:
        """Records whose field count differs from their header's: ``path`` (as
        ``paths`` names the file), ``record_number`` (from 1), the ``fields``
        found and ``expected``, and ``raw_record``."""
        named = [(file, paths[file]) for file, head in self.heads.items() if head.bad]
        rows = self.all() if named else spark.createDataFrame([], "file string, number long, raw string, fields int, expected int")
        return rows.where("raw is not null").join(spark.createDataFrame(named, "file string, path string"), "file").select(
            "path", F.col("number").alias("record_number"), "fields", "expected", F.col("raw").alias("raw_record")
        )

    def columns(self, names: list[str], keep: dict[str, Column], where: Column | None = None) -> DataFrame | None:
        """The well-formed records' values of the columns ``names``, as text
        under ``v0``, ``v1``, ..., after the ``keep`` columns; empty text is null.
        Files without a column have null there; of two columns of one name the
        first counts. ``where`` chooses files. Both follow from ``file``."""
        if self.chunks is None:
            return None

        def rows(found: Found) -> list:
            size = len(found.header)
            good = [f for r in found.records if len(f := fields_of(r)) == size]
            values = list(zip(*good)) or [()] * size
            return [[v or None for v in values[found.header.index(n)]] if n in found.header else [None] * len(good) for n in names]

        return self._rows(T.StructType([T.StructField(f"v{i}", T.StringType()) for i in range(len(names))]), keep, where, rows)


#: Bytes below which a file is small, and small files that one task reads.
SMALL, TOGETHER = 128 << 10, 500


def read_records(spark: SparkSession, uris: list[str], whole_folders: bool = True) -> LandedRecords:
    """Data records of the files at ``uris``.

    Spark lists their folders, as it would start a task for each single file, and
    reads many small files in one task. Without ``whole_folders`` it is given the
    files themselves, for jobs that take a few files of folders that hold many
    more: else it would read those, too.
    """
    if not uris:
        return LandedRecords(None)
    places = sorted({u.rsplit("/", 1)[0] for u in uris}) if whole_folders else uris
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text([as_pattern(p) for p in places])
    lines = lines.select(F.col("value").cast("binary"), "_metadata.file_path", "_metadata.file_block_start", "_metadata.file_size")
    tasks = max(spark.sparkContext.defaultParallelism, len(uris) // TOGETHER)
    small, large = lines.where(F.col("file_size") < SMALL).coalesce(tasks), lines.where(F.col("file_size") >= SMALL)
    wanted = frozenset(_name_key(strip_scheme(u)) for u in uris)
    lines = (small if large.isEmpty() else small.union(large)).drop("file_size")
    chunks = lines.mapInArrow(lambda batches: _chunks(batches, wanted), "file string, start long, text binary")
    return LandedRecords(chunks)
