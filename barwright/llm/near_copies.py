"""Near copies of documents: circulant MinHash, banding and exact Jaccard checks.

Documents are compared by their sets of word shingles.  One permutation
scatters the shingles over 2^32 places; a second one, shifted by one place for
each further coordinate, ranks them.  The smallest rank is the coordinate, so
two permutations give signatures of any length.

Documents that agree in a band of coordinates meet in a bucket.  All buckets
with the same smallest member are compared as one group: every two members by
their full sets, split into blocks of bounded size.  Only links that join parts
of a group are passed on, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.components import connected_components
from barwright.llm.storage import stored
from barwright.llm.words import mix64, text_chunks, text_key, word_hashes
from barwright.session import ensure_checkpoint_dir

ROWS = 6  # coordinates in a band
MISSED = 1e-6  # chance that a pair just at the threshold shares no band
BLOCK = 1 << 21  # shingles of a group in one block


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each document's runs of ``words`` words.

    A document with fewer words has one shingle, its whole sequence of words; one
    without words has none.
    """
    hashes, firsts = word_hashes(data, offsets)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        runs = mix64(runs + hashes[i : i + len(runs)])
    sets = []
    for a, b in zip(firsts[:-1], firsts[1:]):
        if b - a >= words:
            sets.append(np.unique(runs[a : b - words + 1]))
        else:
            short = np.full(min(1, b - a), b - a, np.uint64)  # a short text never equals a shingle of a longer one
            for h in hashes[a:b]:
                short = mix64(short + h + np.uint64(1))
            sets.append(short)
    return sets


def _scatter(x: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the 32-bit numbers."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(first)
    x ^= x >> np.uint32(15)
    x *= np.uint32(second)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """Circulant MinHash signatures of non-empty sets, a row for each."""
    out = np.empty((length, len(sets)), np.uint32)
    row = 0
    while row < len(sets):  # few enough shingles at a time to stay in the processor's cache
        last, held = row + 1, len(sets[row])
        while last < len(sets) and held + len(sets[last]) <= 1 << 15:
            held += len(sets[last])
            last += 1
        starts = np.cumsum([0] + [len(s) for s in sets[row : last - 1]])
        places = _scatter((np.concatenate(sets[row:last]) >> np.uint64(32)).astype(np.uint32), 0x7FEB352D, 0x846CA68B)
        for k in range(length):
            out[k, row:last] = np.minimum.reduceat(_scatter(places + np.uint32(k), 0x21F0AAAD, 0xD35A2D97), starts)
        row = last
    return out.T


def bands_for(threshold: float, rows: int = ROWS, missed: float = MISSED) -> int:
    """Bands needed for a pair at the threshold to share one, but for a chance of ``missed``."""
    return math.ceil(math.log(missed) / math.log1p(-(threshold**rows)))


def sketches(docs: DataFrame, words: int, bands: int, rows: int = ROWS) -> DataFrame:
    """doc_id, text_key, n_shingles, a 128-bit digest of the shingle set, and a key for each band."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = np.random.default_rng(11).integers(1, 2**63, rows, dtype=np.uint64) | np.uint64(1)
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column("text")):
                sets = shingle_sets(data, offsets, words)
                sizes = np.array([len(s) for s in sets], np.int64)
                full = [s for s in sets if len(s)]
                keys = np.zeros((len(full), bands), np.uint64)
                digests = np.zeros((len(sets), 2), np.uint64)
                if full:
                    signature = signatures(full, bands * rows).astype(np.uint64).reshape(len(full), bands, rows)
                    keys = mix64((signature * codes).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
                    starts = np.cumsum([0] + [len(s) for s in full[:-1]])
                    every = np.concatenate(full)
                    digests[sizes > 0, 0] = np.add.reduceat(mix64(every), starts)
                    digests[sizes > 0, 1] = np.add.reduceat(mix64(every ^ np.uint64(0x5DEECE66D)), starts)
                ends = np.cumsum(np.append(0, np.where(sizes > 0, bands, 0))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(sets)).cast(pa.int64()), batch.column("text_key").slice(first, len(sets)), pa.array(sizes),
                     pa.array([d.tobytes() for d in digests], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64)))],
                    names=["doc_id", "text_key", "n_shingles", "digest", "bands"])

    texts = docs.select("doc_id", text_key().alias("text_key"), "text")
    return texts.mapInArrow(sketch, "doc_id long, text_key string, n_shingles long, digest binary, bands array<long>")


def links_between(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Pairs of sets with 100 * intersection >= percent * union, without those that earlier pairs imply.

    With ``right``, each pair has one set of either side, numbered on from the
    left ones; otherwise both are of the left side.
    """
    sets = left + (right or [])
    sizes = np.array([len(s) for s in sets])
    begin = len(left) if right else 0
    # For each shingle the sets that hold it.
    every = np.concatenate(sets[begin:])
    owners = np.repeat(np.arange(begin, len(sets)), sizes[begin:])
    order = np.argsort(every, kind="stable")
    every, owners = every[order], owners[order]
    parts = np.arange(len(sets))
    pairs = []
    for i, own in enumerate(left):
        low, high = np.searchsorted(every, own, "left"), np.searchsorted(every, own, "right")
        counts = high - low
        total = int(counts.sum())
        if not total:
            continue
        at = np.repeat(low - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(total)
        shared = np.bincount(owners[at], minlength=len(sets))
        near = np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared))
        for j in near[near > i]:
            if parts[i] != parts[j]:
                parts[parts == parts[j]] = parts[i]
                pairs.append((i, int(j)))
    return pairs


def _group_links(members: DataFrame, percent: int) -> DataFrame:
    """Links within groups: members has hub, x, y (the blocks to compare), block, node and shingles."""

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, x, y = key
        rows = rows.sort_values(["block", "node"])
        own = rows["block"].to_numpy() == x
        nodes = rows["node"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        count = int(own.sum())
        if x == y:
            pairs = links_between(sets, None, percent)
        else:
            pairs = links_between(sets[:count], sets[count:], percent) if 0 < count < len(sets) else []
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in pairs], columns=["a", "b"], dtype="int64")

    return members.groupBy("hub", "x", "y").applyInPandas(compare, "a long, b long")


def label_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are alike, directly or through others.

    Two documents are linked if 100 * intersection >= percent * union of their
    sets of ``words``-word shingles, with A-Z in lower case.  Returns doc_id,
    n_shingles (size of the set), component_id (the smallest doc_id reachable
    over links) and kept (whether that is the document itself), one row per row
    of ``docs``.

    A text with fewer words is one shingle.  Missing texts and texts without
    words are linked with nothing.  Rows without a doc_id are not linked
    either: they get no component and are kept.  Rows that repeat a doc_id are
    labelled each by its own text.  An empty table gives an empty result.
    """
    return _labelled(docs, words, percent).drop("text_key")


def _labelled(docs: DataFrame, words: int, percent: int) -> DataFrame:
    ensure_checkpoint_dir(docs.sparkSession)
    table = stored(sketches(docs, words, bands_for(percent / 100)), "sketches")
    known = table.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Documents with equal sets are one node from here on.
    first = F.struct("doc_id", "text_key")
    nodes = known.groupBy("digest").agg(F.min_by("bands", first).alias("bands"), F.min(first).alias("first"), F.first("n_shingles").alias("size"))
    found = stored(nodes.select("digest", "bands", "first.*", "size"), "shingle-sets")
    # A node has the number of its first document, or one of its own where that document's number comes with several texts.
    shared = stored(found.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id", F.lit(True).alias("shared")), "shared-ids")
    classes = found.join(shared, "doc_id", "left").withColumn("node", F.when(F.col("shared"), F.xxhash64("digest")).otherwise(F.col("doc_id")))
    keys = classes.select("node", "size", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = stored(keys.join(hubs, "key").select("hub", "node", "size").distinct(), "near-copy-groups")
    blocks = groups.groupBy("hub").agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"))
    placed = groups.join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column("text")):
                sets = [s.tobytes() for s in shingle_sets(data, offsets, words)]
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(first, len(sets)), pa.array(sets, pa.binary())],
                                                 names=["node", "shingles"])

    wanted = stored(classes.select("node", "doc_id", "text_key").join(groups.select("node").distinct(), "node", "left_semi"), "near-copy-nodes")
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
             .join(wanted.hint("merge"), ["doc_id", "text_key"]).select("node", "text"))
    sets = texts.mapInArrow(shingles, "node long, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = (placed.join(sets, "node").select("hub", "node", "block", "shingles", other.alias("other"))
               .withColumns({"x": F.least("block", "other"), "y": F.greatest("block", "other")})
               .select("hub", "x", "y", "block", "node", "shingles"))
    components = connected_components(_group_links(members, percent))
    parts = stored(classes.select("digest", "node", "doc_id", "shared").join(components, "node", "left")
                   .select("digest", "doc_id", "shared", F.coalesce("component", "node").alias("component")), "near-copy-components")
    # Where a node has a number of its own, the component's is not yet that of a document.
    named = stored(parts.groupBy("component").agg(F.min(F.struct("doc_id", "digest")).alias("top"), F.max("shared").alias("shared"))
                   .where("shared").select("component", F.col("top.doc_id").alias("top_id"), F.col("top.digest").alias("top_digest")), "near-copy-names")
    labels = parts.join(named, "component", "left").select(
        "digest", F.coalesce("top_id", "component").alias("component"), F.coalesce(F.col("top_digest") == F.col("digest"), F.lit(True)).alias("top"))
    labelled = table.join(labels, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    rows = labelled.select("doc_id", "text_key", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"), "top")
    own = F.col("doc_id").isNull() | (F.col("n_shingles") == 0) | F.col("top")
    return rows.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")) & own).drop("top")


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near copies, with the columns of ``docs``.

    Of a doc_id that repeats with different texts, only the near copies go.
    """
    dropped = stored(_labelled(docs, words, percent).where("NOT kept").select("doc_id", "text_key").distinct(), "near-copies").hint("merge").alias("n")
    same = (F.col("d.doc_id") == F.col("n.doc_id")) & (text_key("d.text") == F.col("n.text_key"))
    return docs.alias("d").join(dropped, same, "left_anti").select("d.*")
