"""Snapshot identity: the prefix of a (dataset, group) and the staged snapshot file names."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A staged snapshot folder is named <prefix>_<four-digit year>.parquet; the lazy prefix makes the
# year the first four-digit run that ends the name, so "a_2009_2010.parquet" is ("a_2009", 2010).
SNAPSHOT_NAME_PATTERN = r"^(.+?)_([0-9]{4})\.parquet$"


def prefix_of(dataset: Column, group_code: Column) -> Column:
    """``dataset`` with every '/' replaced by '_', then '_', then the group code."""
    return F.concat(F.regexp_replace(dataset, "/", "_"), F.lit("_"), group_code)


def last_segment(path: Column) -> Column:
    """The last path segment without a trailing '/'."""
    return F.regexp_extract(path, r"([^/]+)/?$", 1)


def snapshot_prefix(name: Column) -> Column:
    """Prefix parsed from a snapshot name, null when the name is not a snapshot."""
    return F.when(name.rlike(SNAPSHOT_NAME_PATTERN), F.regexp_extract(name, SNAPSHOT_NAME_PATTERN, 1))


def snapshot_year(name: Column) -> Column:
    """Year parsed from a snapshot name, null when the name is not a snapshot."""
    return F.when(
        name.rlike(SNAPSHOT_NAME_PATTERN), F.regexp_extract(name, SNAPSHOT_NAME_PATTERN, 2).try_cast("int")
    )


_NUMBERED = re.compile(r"~[0-9]+\Z")


def stored_names(names: Iterable[str], reserved: Iterable[str] = ("year",)) -> dict[str, str]:
    """A column name for each of ``names`` that a stored table can hold beside the others.

    Stored tables compare names without regard to case, know no empty name and have a partition column of
    their own. A name that would clash gets ``~`` and a number appended, and so does one that already ends
    that way, so that ``original_name`` gives every name back.
    """
    taken = {r.casefold() for r in reserved}
    out = {}
    for name in names:
        stored, n = name, 0
        while not stored or stored.casefold() in taken or (stored == name and _NUMBERED.search(name)):
            n += 1
            stored = f"{name}~{n}"
        taken.add(stored.casefold())
        out[name] = stored
    return out


def original_name(stored: str) -> str:
    """The name that ``stored_names`` turned into ``stored``."""
    return _NUMBERED.sub("", stored)
