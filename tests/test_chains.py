"""Page chains: pointer-doubling walk against a plain sequential walk."""

import json
import random
from datetime import datetime, timezone

from pyspark.sql import functions as F
from sluice.operators.records import RECORD_TYPES, explode_records

SCHEMA = "locator string, extract string, run_at timestamp, totalSize bigint, done boolean, nextRecordsUrl string, records string"
RUN_AT = datetime(2024, 6, 19, 6, tzinfo=timezone.utc)


def page(loc, nxt, done, records, extract="query_contact_YESTERDAY"):
    return (loc, extract, RUN_AT, 9, done, nxt, json.dumps(records))


# Records and locators below are made up for the test.
def rec(i, **extra):
    return {"Id": f"0C3{i:015d}", "IsDeleted": False, "LastModifiedDate": "2024-06-18T07:22:51.364+0000", **extra}


def sequential_walk(rows):
    by_loc = {}
    for r in rows:
        by_loc.setdefault(r[0], r)
    out = {}
    for loc in by_loc:
        if "-" in loc.rsplit("/", 1)[-1]:
            continue
        seen, cur = [], loc
        while cur in by_loc and cur not in seen:
            seen.append(cur)
            if by_loc[cur][4]:
                status = "complete"
                break
            cur = by_loc[cur][5]
        else:
            status = "loop" if cur in seen else "missing_page"
        out[loc] = (seen, status)
    return out


def hand_made():
    return [
        page("/data/query/A", "/data/query/A-2000", False, [rec(1), rec(2)]),
        page("/data/query/A-2000", None, True, [rec(3, MailingPostalCode="00123"), rec(3)]),
        page("/data/query/A-2000", None, True, [rec(3, MailingPostalCode="00123"), rec(3)]),
        page("/data/query/B", "/data/query/B-2000", False, [rec(4)]),
        page("/data/query/C", "/data/query/C-2000", False, [rec(5)]),
        page("/data/query/C-2000", "/data/query/C-4000", False, [rec(6)]),
        page("/data/query/C-4000", "/data/query/C-2000", False, [rec(7)]),
        page("/data/query/D", None, True, []),
        page("/data/query/E", "/data/query/E-2000", False, [rec(8, Owner={"Name": "x"})]),
        page("/data/query/E-2000", None, True, [rec(9, attributes={"type": "Contact"})]),
    ]


def random_chains(seed, runs=20):
    rnd = random.Random(seed)
    rows = []
    for r in range(runs):
        n = rnd.randint(1, 12)
        locs = [f"/data/query/R{r}"] + [f"/data/query/R{r}-{2000 * k}" for k in range(1, n)]
        kind = rnd.choice(["complete", "missing", "loop"])
        for k, loc in enumerate(locs):
            last = k == n - 1
            if last and kind == "complete":
                rows.append(page(loc, None, True, [rec(r * 100 + k)]))
            elif last and kind == "loop":
                rows.append(page(loc, locs[min(1, n - 1)] if n > 1 else loc, False, [rec(r * 100 + k)]))
            elif last:
                rows.append(page(loc, f"/data/query/R{r}-999999", False, [rec(r * 100 + k)]))
            else:
                rows.append(page(loc, locs[k + 1], False, [rec(r * 100 + k)]))
            if rnd.random() < 0.1:
                rows.append(rows[-1])
    rnd.shuffle(rows)
    return rows


def test_union_by_field_name_fills_missing_fields(spark):
    pages = spark.createDataFrame(hand_made(), SCHEMA)
    rows = explode_records(pages, list(RECORD_TYPES)).collect()
    assert "attributes" not in rows[0].asDict()
    zips = sorted((r["MailingPostalCode"] or "") for r in rows if r["Id"] == "0C3000000000000003")
    assert zips == ["", "", "00123", "00123"]
    owners = [r["Owner"] for r in rows if r["Owner"] is not None]
    assert owners == ['{"Name":"x"}']
    assert pages.where(F.col("locator") == "/data/query/D").count() == 1
