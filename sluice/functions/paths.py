"""Landing-zone path expressions.

Landed files sit at ``.../<extract>/YYYY/MM/DD/<file>``. The extract is the
segment directly before the three date segments, at any depth below the
landing root; refined data goes to ``<extract>/year=YYYY/month=MM/day=DD/``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.clock import format_instant, utc_date, zoned_date

# extract folder, then year, month and day folders, then the file name
_DAY_FOLDER = r"([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$"
_DAY_FOLDER_ANYWHERE = r"(?:^|/)" + _DAY_FOLDER


def without_scheme(path: Column) -> Column:
    """A full path without its scheme and host."""
    return F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


def extract_from_path(path: Column) -> Column:
    """The extract name: the segment directly before ``YYYY/MM/DD``."""
    return F.nullif(F.regexp_extract(path, _DAY_FOLDER_ANYWHERE, 1), F.lit(""))


def folder_parts(path: Column) -> tuple[Column, Column, Column]:
    """Padded year, month and day strings of the file's date folders."""
    return tuple(F.nullif(F.regexp_extract(path, _DAY_FOLDER_ANYWHERE, i), F.lit("")) for i in (2, 3, 4))


def folder_day(path: Column) -> Column:
    """The date the file's ``YYYY/MM/DD`` folders spell."""
    y, m, d = folder_parts(path)
    return F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd")


def in_zone(path: Column, zone: str = "") -> Column:
    """True for files directly at ``<zone>/<extract>/YYYY/MM/DD/<file>``, not
    in a deeper folder."""
    prefix = "^" + (re.escape(zone.strip("/")) + "/" if zone.strip("/") else "")
    return path.rlike(prefix + _DAY_FOLDER)


def day_path(ts: Column, tz: str = "UTC") -> Column:
    """``YYYY/MM/DD/`` of an instant's date in ``tz``."""
    return F.date_format(zoned_date(ts, tz), "yyyy/MM/dd/")


def zoned_day_parts(ts: Column, tz: str = "Europe/Amsterdam") -> tuple[Column, Column, Column]:
    """Padded year, month and day strings of an instant's local date in ``tz``."""
    d = zoned_date(ts, tz)
    return (F.date_format(d, "yyyy"), F.date_format(d, "MM"), F.date_format(d, "dd"))


def partition_path(extract: Column, year: Column, month: Column, day: Column) -> Column:
    """``<extract>/year=YYYY/month=MM/day=DD/``."""
    return F.format_string("%s/year=%s/month=%s/day=%s/", extract, year, month, day)


def partition_path_of(path: Column) -> Column:
    """The refined partition path a landed file belongs to."""
    y, m, d = folder_parts(path)
    return partition_path(extract_from_path(path), y, m, d)


def written_day(ts: Column) -> Column:
    """UTC date a file was written."""
    return utc_date(ts)


def stamp(ts: Column, tz: str = "UTC") -> Column:
    return format_instant(ts, "HH:mm:ss dd-MM-yyyy", tz)
