"""Timestamp parsing and formatting that never depends on the session time zone.

All values are ``TIMESTAMP_NTZ`` wall-clock times.  Parsing keeps the first 19
characters (``yyyy-MM-dd HH:mm:ss`` or with ``T``) and ignores any offset, so
``2024-01-01 09:00:00+09:00`` stays 09:00.  Formatting goes through the
timestamp's own text, not ``date_format``, which would shift times that fall
into a daylight-saving gap of a non-UTC session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WALL_CLOCK = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}"


def wall_clock(text: Column) -> Column:
    """Zone-free wall-clock time of a timestamp text; NULL when it cannot be read."""
    t = F.trim(text)
    head = F.translate(F.substring(t, 1, 19), "T", " ")
    return F.when(t.rlike(_WALL_CLOCK), head.try_cast("timestamp_ntz"))


def iso_z(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` with whole seconds of the wall-clock time."""
    return F.concat(F.translate(F.substring(ts.cast("string"), 1, 19), " ", "T"), F.lit("Z"))


def plain(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with whole seconds of the wall-clock time."""
    return F.substring(ts.cast("string"), 1, 19)


def record_json(fields: dict[str, Column]) -> Column:
    """JSON object of named fields, keeping NULL fields as JSON null."""
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]), {"ignoreNullFields": "false"})
