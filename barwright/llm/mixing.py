"""Mixing sources to target weights, with a limit on how often a source is repeated.

Targets follow from water-filling: every source gets its share of all words by
weight; a source that would be repeated more than ``max_epochs`` times is
clamped there, and its excess goes to the others by weight until all fit.

A source's target is met exactly.  Each document is taken whole as often as the
target holds the source in full.  For what is left, documents join in a seeded
random order, each once more, until the remainder is used up; the last of them
is taken in part, so at most one document a source is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm.storage import stored
from barwright.llm.words import WORD

# Slices of the random order: a source's documents are ranked within a slice only.
SLICES = 4096
_RANK_BITS = 33  # positions within a partition, as monotonically_increasing_id numbers them


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Give the distinct sources, sorted by code point with null last, the weights of ``cycle`` in turn."""
    ordered = stored(sources.select("source").distinct().orderBy(F.asc_nulls_last("source"))
                     .withColumn("position", F.monotonically_increasing_id()), "sources")
    part = F.shiftright("position", _RANK_BITS)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("part", before.alias("before"))  # one row per partition of the sort
    place = (F.col("before") + F.col("position").bitwiseAND((1 << _RANK_BITS) - 1)) % len(cycle)
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return (ordered.withColumn("part", part).join(offsets, "part")
            .select("source", F.get(weights, place.cast("int")).alias("weight")))


def source_targets(sizes: DataFrame, weights: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Words to take from each source: columns source, source_size and target.

    ``sizes`` has source and size, ``weights`` has source and weight (above 0).
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).alias("s")
    joined = totals.join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
    table = stored(joined.select("s.source", "source_size", "weight"), "source-sizes")
    limit = F.col("source_size") * F.lit(float(max_epochs))
    total = table.agg(F.sum("source_size")).first()[0] or 0
    # Words per unit of weight.  It only rises, so a clamped source stays clamped.
    level = 0.0
    while True:
        clamped = F.col("weight") * level > limit
        fixed, free = table.agg(F.sum(F.when(clamped, limit)), F.sum(F.when(~clamped, F.col("weight")))).first()
        higher = (total - (fixed or 0.0)) / free if free else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return table.select("source", "source_size", F.least(F.col("weight") * F.lit(level), limit).alias("target"))


def mix(docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """Decide how many words of each document the mix takes.

    Returns doc_id, source, size (words; 0 for a missing text), source_size,
    target and taken for every row.  ``taken`` is a multiple of ``size`` except
    for the one document that a source is cut at.  The choice depends on the
    seed and the documents' ids and sizes alone, so reruns agree; rows equal in
    all of them may swap places.  Documents without a source form a source of
    their own.  Sources without words have the target 0.
    """
    chance = F.xxhash64(F.lit(seed), "doc_id", "size")
    sizes = stored(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("chance", chance).withColumn("slice", F.pmod("chance", F.lit(SLICES)).cast("int")),
        "document-sizes")
    slices = sizes.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")).alias("a")
    targets = source_targets(sizes, weights, max_epochs).alias("t")
    in_order = Window.partitionBy("a.source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slices.withColumn("before", F.coalesce(F.sum("slice_size").over(in_order), F.lit(0)))
              .join(targets, F.col("a.source").eqNullSafe(F.col("t.source")))
              .select("a.source", "slice", "before", "source_size", "target").alias("b"))
    rows = sizes.alias("d").join(
        starts, F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.slice") == F.col("b.slice")))
    within = (Window.partitionBy("d.source", "d.slice").orderBy("chance", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    words = F.round("target").cast("long")
    full = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    left = words - full * F.col("source_size") - F.col("before") - F.coalesce(F.sum("size").over(within), F.lit(0))
    extra = F.greatest(F.lit(0), F.least(F.col("size"), left))
    return rows.select("doc_id", "d.source", "size", "source_size", "target", (full * F.col("size") + extra).alias("taken"))


def mixed_documents(docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """The mix itself, with the columns of ``docs``: each document as often as it is taken.

    The one document that a source is cut at ends after its last word taken.
    A document without words weighs nothing and is passed on once.
    """
    shares = mix(docs, weights, max_epochs, seed).groupBy("doc_id", "size").agg(F.max("taken").alias("taken"))
    own = [F.col(f"d.`{c}`") for c in docs.columns]
    size = F.coalesce(F.regexp_count("d.text", F.lit(WORD)), F.lit(0)).cast("long")
    joined = docs.alias("d").join(
        shares.alias("m"), F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")) & (size == F.col("m.size")))
    size, taken = F.col("m.size"), F.col("m.taken")
    whole = F.when(size == 0, 1).otherwise(F.floor(taken / size)).cast("int")
    part = F.when(size > 0, taken % size).otherwise(0).cast("int")
    copies = F.concat(F.array_repeat(F.lit(0), whole), F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<int>")))
    # The documents' own columns stay within one, so that their names meet no others.
    rows = joined.select(F.struct(*own).alias("doc"), F.explode(copies).alias("part"))
    # Words and the white space before them, as many as were taken.
    cut = F.concat_ws("", F.slice(F.regexp_extract_all("doc.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), 1,
                                  F.greatest(F.col("part"), F.lit(1))))
    changed = {"text": cut, "n_chars": F.char_length(cut).cast("long")}
    return rows.select(*[F.when(F.col("part") > 0, changed[c]).otherwise(F.col(f"doc.`{c}`")).alias(c) if c in changed else F.col(f"doc.`{c}`")
                         for c in docs.columns])
