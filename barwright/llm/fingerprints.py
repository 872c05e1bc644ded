"""Document fingerprints that react to edits: Order MinHash over characters.

A text is cut into overlapping runs of ``K`` characters.  Equal runs are told
apart by numbering them, so repetition counts.  Each coordinate takes the two
runs with the smallest hashes, puts them in the order of the text and hashes the
pair.  Two texts agree in a coordinate if they share both runs in the same
order, so moving text about lowers the likeness as well as replacing it.

One pass of hashing serves all coordinates: a run's leading bits say which
coordinate it competes for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.words import mix64, prefix_sums
from barwright.session import ensure_checkpoint_dir, task_slots

K = 12
COORDINATES = 128  # a power of two
_RANK_BITS = np.uint64(64 - (COORDINATES.bit_length() - 1))
_LOWEST = -(2**63)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _numbered(runs: np.ndarray) -> np.ndarray:
    """Ranks for the runs of a text, where each further occurrence of a run has its own."""
    ranks = mix64(runs)
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(again):
        suspects = np.zeros(1 << 16, bool)
        suspects[again >> np.uint64(48)] = True
        at = np.flatnonzero(suspects[runs >> np.uint64(48)])
        order = at[np.argsort(runs[at], kind="stable")]
        values = runs[order]
        first = np.append(True, values[1:] != values[:-1])
        begins = np.flatnonzero(first)
        number = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
        ranks[order] = mix64(values + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return ranks


def fingerprint(codes: np.ndarray) -> np.ndarray:
    """The signature of a text given by its code points: 16-bit coordinates, 0 where it has no run."""
    out = np.zeros(COORDINATES, np.uint16)
    n = len(codes)
    if not n:
        return out
    sums, down = prefix_sums(mix64(codes.astype(np.uint64)))
    k = min(K, n)
    runs = mix64((sums[k:] - sums[:-k]) * down[: n - k + 1] + np.uint64(k))
    ranks = _numbered(runs)
    at = np.arange(len(ranks))
    if len(ranks) > 64 * COORDINATES:  # only low ranks can win; on average 32 remain for each coordinate
        low = np.flatnonzero((ranks << np.uint64(64 - int(_RANK_BITS))) < np.uint64(2**64 * 32 * COORDINATES // len(ranks)))
        if np.bincount((ranks[low] >> _RANK_BITS).astype(np.int64), minlength=COORDINATES).min() >= 2:
            at = low
    at = at[np.argsort(ranks[at])]
    places = (ranks[at] >> _RANK_BITS).astype(np.int64)
    begins = np.searchsorted(places, np.arange(COORDINATES + 1))
    count = np.diff(begins)
    one = at[begins[:-1][count > 0]]
    two = at[np.where(count > 1, begins[:-1] + 1, begins[:-1])[count > 0]]
    early, late = runs[np.minimum(one, two)], runs[np.maximum(one, two)]
    out[count > 0] = mix64(early * np.uint64(3) + mix64(late)) % np.uint64(65535) + np.uint64(1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """About the share of character runs that two texts have in common and in order, from 0 to 1.

    Two runs must agree in each coordinate, hence the root.  Two empty texts are alike.
    """
    present = int(((a > 0) | (b > 0)).sum())
    return float(np.sqrt(((a == b) & (a > 0)).sum() / present)) if present else 1.0


def _hex(signature: np.ndarray) -> str:
    return signature.astype(">u2").tobytes().hex()


def _beside_next(docs: DataFrame) -> DataFrame:
    """Deal documents out so that each meets the next one, by descending doc_id, in the same task.

    Every range of ids is sorted in one task.  The first document of a range is
    also sent, as a guest, to the end of the range before it.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(_LOWEST)).cast("long").alias("place"))
    ranges = 4 * task_slots(docs.sparkSession)
    bounds = sorted(set(rows.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.2 / ranges)))
    at = F.size(F.filter(F.array(*[F.lit(int(b)) for b in bounds]).cast("array<long>"), lambda b: F.col("place") >= b))
    ranged = rows.withColumn("range", at)
    # One row for each range.
    tops = [tuple(r) for r in ranged.groupBy("range").agg(F.max("place")).orderBy(F.desc("range")).collect()]
    hosts = [r for r, _ in tops[-1:] + tops[:-1]]  # the last document of all is followed by the first
    firsts = F.array(*[F.lit(place) for _, place in tops]).cast("array<long>")
    host = F.get(F.array(*[F.lit(h) for h in hosts]).cast("array<int>"), F.array_position(firsts, F.col("place")).cast("int") - 1)
    seats = F.array(F.struct(F.col("range"), F.lit(False).alias("guest")), F.struct(host.alias("range"), F.lit(True).alias("guest")))
    return (ranged.select("doc_id", "place", "text", F.explode(seats).alias("seat")).where("seat.range IS NOT NULL")
            .select("doc_id", "place", "text", "seat.range", "seat.guest")
            .repartition("range").sortWithinPartitions("range", "guest", F.desc("place"), "text"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and show how far an edit and another document change it.

    The edited text has its last half (rounded down) replaced by the beginning
    of the next document, by descending doc_id; the last is followed by the
    first.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the edited text's
    fingerprint and to the next document's), one row per row of ``docs``.

    Missing texts count as empty.  Rows without a doc_id come last, and rows
    with the same doc_id follow each other by text.  A single document is its own next.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            out = []
            for doc_id, text, seat, guest in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["range"], batch["guest"]):
                if guest and (waiting is None or waiting[0] != seat):
                    continue  # a further row of the guest's doc_id
                codes = code_points(text)
                own = fingerprint(codes)
                if waiting is not None and waiting[0] == seat:
                    _, before_id, before, signature = waiting
                    half = len(before) // 2
                    edited = np.concatenate([before[: len(before) - half], codes[:half]])
                    changed = fingerprint(edited)
                    digest = hashlib.sha256(edited.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass"))
                    out.append((before_id, len(before), digest.hexdigest(), _hex(signature), _hex(changed),
                                likeness(signature, changed), likeness(signature, own)))
                waiting = None if guest else (seat, doc_id, codes, own)
            frame = pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                               "near_edited", "near_next"])
            frame["doc_id"] = frame["doc_id"].astype("Int64")
            yield frame

    return _beside_next(docs).select("doc_id", "text", "range", "guest").mapInPandas(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
