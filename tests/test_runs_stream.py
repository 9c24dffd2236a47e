"""Runs read while their pages arrive, against a walk over all pages at once."""

import json
import random
from datetime import datetime, timezone

import pytest

from sluice.sinks.tsv import read_tsv
from sluice.sources.tables import read_table
from sluice.streaming.runs import PAGES, run_progress, start_runs_stream

NOON = datetime(2024, 6, 19, 12, tzinfo=timezone.utc)


def page(locator, following, ids, done=None):
    done = following is None if done is None else done
    records = json.dumps([{"Id": i, "Name": f"n{i}"} for i in ids])
    return (locator, "query_contact_YESTERDAY", NOON, len(ids), done, following, records)


def plain_progress(rows):
    versions = {}
    for r in rows:
        versions.setdefault(r[0], set()).add(tuple(r))
    out = set()
    for start in versions:
        if "-" in start.rsplit("/", 1)[-1]:
            continue
        at, seen, records, conflict = start, [], [], False
        while True:
            if at in seen:
                status, wanted = "loop", None
                break
            if at not in versions:
                status, wanted = "waiting", at
                break
            conflict |= len(versions[at]) > 1
            _, extract, _, _, done, following, text = min(versions[at], key=repr)
            seen.append(at)
            records += [r.get("Id") for r in json.loads(text)]
            if done or following is None:
                status, wanted = ("complete" if done else "broken"), None
                break
            at = following
        first = min(versions[start], key=repr)[1]
        ids = len(set(records) - {None})
        out.add((start, None, None, None, None, "conflict", None) if conflict else (start, first, len(seen), len(records), ids, status, wanted))
    return out


def stream(spark, root, waves):
    for n, wave in enumerate(waves):
        spark.createDataFrame(wave, PAGES).coalesce(1).write.parquet(f"{root}/in/wave={n}")
        start_runs_stream(spark, f"{root}/in/*", f"{root}/state", f"{root}/checkpoint").awaitTermination()
    return {tuple(r) for r in run_progress(spark, f"{root}/state").collect()}


# Made-up pages: whole, waiting, looping and broken runs, one that joins
# another's chain, and pages that arrive in two versions.
ROWS = (
    [page(f"/q/A{'-' * (i > 0)}{i or ''}", f"/q/A-{i + 1}" if i < 9 else None, [f"a{i}", "same"]) for i in range(10)]
    + [page("/q/W", "/q/W-1", ["w", "w"]), page("/q/W-1", "/q/V-2", [])]
    + [page("/q/L", "/q/L-1", ["l"]), page("/q/L-1", "/q/L-2", ["m"]), page("/q/L-2", "/q/L-1", ["n"])]
    + [page("/q/B", None, ["b"], done=False), page("/q/J", "/q/A-7", ["j"])]
    + [page("/q/C", "/q/C-1", ["c"]), page("/q/C-1", None, ["d"]), page("/q/C-1", None, ["e"])]
)


@pytest.mark.parametrize("seed", [1, 2])
def test_waves_and_restarts_change_nothing(spark, scratch, seed):
    rows = ROWS + ROWS[:3]
    random.Random(seed).shuffle(rows)
    assert stream(spark, scratch, [rows[:6], rows[6:15], rows[15:]]) == plain_progress(ROWS)
    landed = read_tsv(spark, f"{scratch}/state/landed/*/*/run=%2Fq%2FA")
    assert sorted(r["Id"] for r in landed.collect()) == sorted([f"a{i}" for i in range(10)] + ["same"] * 10)


def test_stored_runs_are_followed_mid_chain(spark, tables, scratch):
    rows = [tuple(r) for r in read_table(spark, tables, "cursor_pages").select(*(c.split()[0] for c in PAGES.split(", "))).collect()]
    early = [r for r in rows if hash_of(r[0]) % 2]
    got = stream(spark, scratch, [early, [r for r in rows if not hash_of(r[0]) % 2]])
    assert got == plain_progress(rows)
    steps = spark.read.parquet(f"{scratch}/state/steps")
    assert steps.count() == steps.select("run", "locator").distinct().count()  # no page is followed twice


def hash_of(text):
    return sum(map(ord, text))
