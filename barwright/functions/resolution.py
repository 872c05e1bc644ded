"""Resolution labels, seconds and time buckets.

All seven resolutions divide a day, so buckets counted from the 1970 origin
line up with midnight buckets.  Times are ``TIMESTAMP_NTZ`` wall-clock values;
nothing here depends on the session time zone.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Resolution labels and their length in seconds, as the service accepts them.
RESOLUTIONS: dict[str, int] = {
    "1Min": 60,
    "5Min": 300,
    "15Min": 900,
    "30Min": 1800,
    "1H": 3600,
    "4H": 14400,
    "1D": 86400,
}
LABELS = list(RESOLUTIONS)
_BY_SECONDS = {s: label for label, s in RESOLUTIONS.items()}

EPOCH_ORIGIN = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def seconds_of(label: str) -> int:
    """Seconds of a resolution label; unknown labels raise ``ValueError``."""
    try:
        return RESOLUTIONS[label]
    except KeyError:
        raise ValueError(f"unknown resolution {label!r}; expected one of {LABELS}") from None


def label_of(seconds: int) -> str:
    """Label of a resolution given in seconds; unknown lengths raise ``ValueError``."""
    try:
        return _BY_SECONDS[int(seconds)]
    except KeyError:
        raise ValueError(f"no resolution of {seconds} seconds") from None


def seconds_col(label: Column) -> Column:
    """Seconds for a column of labels, NULL for unknown labels (case matters)."""
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in RESOLUTIONS.items()))
    return F.try_element_at(mapping, label).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``TIMESTAMP_NTZ`` column."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_ORIGIN), ts)


def from_micros(us: Column) -> Column:
    """``TIMESTAMP_NTZ`` from microseconds since the 1970 origin."""
    return F.timestamp_add("MICROSECOND", us, F.expr(EPOCH_ORIGIN))


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the ``[start, start + seconds)`` bucket holding ``ts``."""
    return F.window(ts, f"{int(seconds)} seconds").start


def bucket_start_dyn(ts: Column, seconds: Column) -> Column:
    """Bucket start for a per-row bucket length given as a column of seconds."""
    step = seconds.cast("bigint") * F.lit(1_000_000)
    us = epoch_micros(ts)
    return from_micros(us - F.pmod(us, step))
