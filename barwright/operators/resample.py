"""Bar resampling, dense bar calendars and gap statistics.

Resampling is a hash aggregate on (series, bucket): the partial aggregate
runs before the shuffle, and a hot instrument is spread over its buckets.
Coarser resolutions are rolled up from the one-minute level, so every level
after it reads bars, not raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.resolution import (
    LABELS,
    RESOLUTIONS,
    bucket_start,
    bucket_start_dyn,
    epoch_micros,
    from_micros,
    seconds_col,
    seconds_of,
)
from barwright.session import ensure_checkpoint_dir

# Buckets per calendar chunk when densifying: one day of one-minute bars.
CALENDAR_CHUNK_BUCKETS = 1440


def _first_valid(value: str, order: str = "epoch") -> Column:
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def _last_valid(value: str, order: str = "epoch") -> Column:
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def bar_aggregates() -> list[Column]:
    """First valid open, max high, min low, last valid close, summed volume and trades."""
    return [
        _first_valid("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        _last_valid("close").alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
        F.coalesce(F.sum("trades"), F.lit(0)).cast("bigint").alias("trades"),
    ]


def resample(bars: DataFrame, resolution: str, keys: tuple[str, ...] = ("instrument",)) -> DataFrame:
    """Resample bars (any finer resolution) to ``resolution``.

    One row per series and bucket holding at least one bar; ``epoch`` is the
    bucket start and ``resolution`` the label.  Bars keep their own epochs as
    delivered, so an epoch off the minute boundary lands in the bucket that
    contains it.
    """
    d = seconds_of(resolution)
    return (
        bars.groupBy(*keys, bucket_start(F.col("epoch"), d).alias("epoch"))
        .agg(*bar_aggregates())
        .select(*keys, F.lit(resolution).alias("resolution"), "epoch",
                "open", "high", "low", "close", "volume", "trades")
    )


def multi_resolution(bars: DataFrame, resolutions: list[str] | None = None,
                     keys: tuple[str, ...] = ("instrument",)) -> DataFrame:
    """Bars at several resolutions in one plan.

    The finest level is resampled from ``bars``; every coarser level is
    rolled up from that level (all standard resolutions are multiples of
    each other), so only one aggregate reads the raw rows and the plan
    grows linearly with the number of levels.  The finest level is checkpointed,
    since all others read it.
    """
    labels = sorted(resolutions or LABELS, key=seconds_of)
    ensure_checkpoint_dir(bars.sparkSession)
    finest = resample(bars, labels[0], keys).checkpoint()
    base = seconds_of(labels[0])
    levels = [finest]
    for label in labels[1:]:
        if seconds_of(label) % base:
            raise ValueError(f"{label} is not a multiple of {labels[0]}")
        levels.append(resample(finest.drop("resolution"), label, keys))
    return reduce(DataFrame.unionByName, levels)


def calendar(spans: DataFrame, seconds: int | str, keys: tuple[str, ...]) -> DataFrame:
    """Every bucket start from ``first`` to ``last`` of each row of ``spans``.

    ``seconds`` is the bucket length, or the name of a column of ``spans``
    holding it per row.  Buckets are generated in two steps, chunks of
    CALENDAR_CHUNK_BUCKETS first and then the buckets of each chunk, so a
    long series never becomes one huge array in one row.
    """
    secs = F.col(seconds) if isinstance(seconds, str) else F.lit(int(seconds))
    step = F.make_dt_interval(secs=secs.cast("decimal(18,6)"))
    chunk_secs = secs * F.lit(CALENDAR_CHUNK_BUCKETS)
    chunk_step = F.make_dt_interval(secs=chunk_secs.cast("decimal(18,6)"))
    extra = [seconds] if isinstance(seconds, str) else []
    chunks = spans.select(
        *keys, *extra, "last",
        F.explode(F.sequence(F.col("first"), F.col("last"), chunk_step)).alias("chunk_start"),
    ).repartition(*keys, "chunk_start")
    secs = F.col(seconds) if isinstance(seconds, str) else F.lit(int(seconds))
    last_in_chunk = F.least(
        F.col("last"), F.timestamp_add("SECOND", secs * F.lit(CALENDAR_CHUNK_BUCKETS) - secs, F.col("chunk_start")))
    return chunks.select(*keys, *extra, F.explode(F.sequence(F.col("chunk_start"), last_in_chunk, step)).alias("epoch"))


def dense(bars_r: DataFrame, resolution: str | None, keys: tuple[str, ...] = ("instrument",)) -> DataFrame:
    """Resampled bars plus every empty bucket between each series' first and last bar.

    Empty buckets have NULL prices and zero volume and trades; observed rows
    are passed through unchanged.  With ``resolution`` None each series uses
    the label in its ``resolution`` column.
    """
    if resolution is None:
        spans = bars_r.groupBy(*keys, "resolution").agg(
            F.min("epoch").alias("first"), F.max("epoch").alias("last")).withColumn(
            "_secs", seconds_col(F.col("resolution")))
        cal = calendar(spans, "_secs", (*keys, "resolution")).drop("_secs")
        join_keys = [*keys, "resolution", "epoch"]
        observed = bars_r
        label = F.col("resolution")
    else:
        d = seconds_of(resolution)
        spans = bars_r.groupBy(*keys).agg(F.min("epoch").alias("first"), F.max("epoch").alias("last"))
        cal = calendar(spans, d, keys)
        join_keys = [*keys, "epoch"]
        observed = bars_r.drop("resolution")
        label = F.lit(resolution)
    return (
        cal.join(observed, join_keys, "left")
        .select(
            *keys, label.alias("resolution"), "epoch",
            "open", "high", "low", "close",
            F.coalesce("volume", F.lit(0.0)).alias("volume"),
            F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"),
        )
    )


def resample_by_label(bars: DataFrame, keys: tuple[str, ...] = ("instrument",)) -> DataFrame:
    """Resample each row to the resolution named in its ``resolution`` column."""
    bucket = bucket_start_dyn(F.col("epoch"), seconds_col(F.col("resolution")))
    return (
        bars.groupBy(*keys, "resolution", bucket.alias("epoch"))
        .agg(*bar_aggregates())
        .select(*keys, "resolution", "epoch", "open", "high", "low", "close", "volume", "trades")
    )


def gap_report(bars: DataFrame, keys: tuple[str, ...] = ("instrument",), chunk_buckets: int = 4096) -> DataFrame:
    """Observed and empty buckets and the longest empty run per series and resolution.

    ``bars`` holds observed buckets of any resolutions (column ``resolution``).
    Gaps inside a chunk of buckets come from a window over that chunk; gaps
    that straddle chunks from a window over the small per-chunk summary, so
    no task ever holds a whole long series.
    """
    series = [*keys, "resolution"]
    step_us = seconds_col(F.col("resolution")) * F.lit(1_000_000)
    b = bars.select(*series, "epoch").withColumn("_idx", (epoch_micros(F.col("epoch")) / step_us).cast("bigint"))
    b = b.withColumn("_chunk", F.floor(F.col("_idx") / F.lit(chunk_buckets)).cast("bigint"))
    w = Window.partitionBy(*series, "_chunk").orderBy("_idx")
    b = b.withColumn("_gap", F.col("_idx") - F.lag("_idx").over(w) - 1)
    per_chunk = b.groupBy(*series, "_chunk").agg(
        F.min("_idx").alias("_lo"), F.max("_idx").alias("_hi"), F.count("*").alias("_n"),
        F.coalesce(F.max("_gap"), F.lit(0)).alias("_gap_in"),
    )
    wc = Window.partitionBy(*series).orderBy("_chunk")
    per_chunk = per_chunk.withColumn("_gap_cross", F.col("_lo") - F.lag("_hi").over(wc) - 1)
    out = per_chunk.groupBy(*series).agg(
        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"), F.sum("_n").alias("observed"),
        F.greatest(F.max("_gap_in"), F.coalesce(F.max("_gap_cross"), F.lit(0))).alias("longest_gap"),
    )
    step_us = seconds_col(F.col("resolution")) * F.lit(1_000_000)
    return out.select(
        *series,
        from_micros(F.col("_lo") * step_us).alias("first_epoch"),
        from_micros(F.col("_hi") * step_us).alias("last_epoch"),
        (F.col("_hi") - F.col("_lo") + 1).cast("bigint").alias("buckets"),
        F.col("observed").cast("bigint").alias("observed"),
        (F.col("_hi") - F.col("_lo") + 1 - F.col("observed")).cast("bigint").alias("empty"),
        F.col("longest_gap").cast("bigint").alias("longest_gap"),
    )


def gap_runs(bars_r: DataFrame, resolution: str, keys: tuple[str, ...] = ("instrument",),
             chunk_buckets: int = 4096) -> DataFrame:
    """Every run of consecutive empty buckets between two observed buckets of a series.

    One row per run: ``gap_start`` and ``gap_end`` (first and last empty
    bucket) and ``buckets`` (its length).  The next observed bucket comes from
    a window inside a chunk of buckets, or, for a chunk's last bucket, from a
    window over the small per-chunk summary.
    """
    d = seconds_of(resolution)
    step = F.lit(d * 1_000_000)
    b = bars_r.select(*keys, "epoch").withColumn("_idx", (epoch_micros(F.col("epoch")) / step).cast("bigint"))
    b = b.withColumn("_chunk", F.floor(F.col("_idx") / F.lit(chunk_buckets)).cast("bigint"))
    w = Window.partitionBy(*keys, "_chunk").orderBy("_idx")
    b = b.withColumn("_next", F.lead("_idx").over(w))
    firsts = b.groupBy(*keys, "_chunk").agg(F.min("_idx").alias("_lo"))
    wc = Window.partitionBy(*keys).orderBy("_chunk")
    firsts = firsts.withColumn("_next_chunk_lo", F.lead("_lo").over(wc)).drop("_lo")
    b = b.join(firsts, [*keys, "_chunk"]).withColumn("_next", F.coalesce("_next", "_next_chunk_lo"))
    runs = b.where(F.col("_next") - F.col("_idx") > 1)
    return runs.select(
        *keys, F.lit(resolution).alias("resolution"),
        from_micros((F.col("_idx") + 1) * step).alias("gap_start"),
        from_micros((F.col("_next") - 1) * step).alias("gap_end"),
        (F.col("_next") - F.col("_idx") - 1).cast("bigint").alias("buckets"),
    )


__all__ = [
    "RESOLUTIONS", "bar_aggregates", "resample", "multi_resolution", "calendar", "dense", "gap_report", "gap_runs",
]
