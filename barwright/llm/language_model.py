"""Quality of documents by their perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney n-gram model over characters.
Its counts come from every trusted document.  Discounts, context weights and
probabilities are joins and sums over the table of n-grams, spread by n-gram.

An n-gram of up to five characters is one 64-bit number of 12-bit symbols, the
last character lowest: dropping the first character or the last one is a mask or
a shift.  Characters beyond the first 2048 share symbols.  Symbol 0 stands
before the text.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.storage import stored
from barwright.llm.words import text_chunks, text_key
from barwright.session import ensure_checkpoint_dir

ORDER = 5
_BITS = 12
_MERGE_AT = 1 << 22
SHARD_ROWS = 2_000_000  # n-grams of the model that a task holds at a time, 12 bytes each


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram of order 5 that ends at each character, and where each text's begin."""
    starts = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.int64)
    symbols = np.where(points < 2048, np.maximum(points, 1), 2048 + points % 2047)
    grams = symbols.copy()
    for k in range(1, ORDER):
        grams[k:] |= symbols[:-k] << (_BITS * k)
    for k in range(ORDER - 1):  # nothing of the text before
        at = starts[:-1] + k
        at = at[at < starts[1:]]
        grams[at] &= (1 << (_BITS * (k + 1))) - 1
    return grams, starts


def count_ngrams(docs: DataFrame) -> DataFrame:
    """gram and n: how often each n-gram of order 5 occurs in the texts of ``docs``."""

    def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
        grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(place, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column("text")):
                parts.append(np.unique(ngrams(data, offsets)[0], return_counts=True))
                held += len(parts[-1][0])
                if held > _MERGE_AT:
                    parts = [merged(parts)]
                    held = len(parts[0][0])
                    if held > _MERGE_AT // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(a) for a in parts[0]], names=["gram", "n"])
                        parts, held = [], 0
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in merged(parts)], names=["gram", "n"])

    return docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """What an n-gram seen once, twice, or more often gives up, by Chen and Goodman's estimate."""
    once, twice, thrice, fourth = (float(x or 0) for x in counts.agg(
        *[F.sum(F.when(F.col("n") == k, 1)) for k in (1, 2, 3, 4)]).first())
    y = once / (once + 2 * twice) if once else 0.5
    pairs = ((1, once, twice), (2, twice, thrice), (3, thrice, fourth))
    return [min(max(k - (k + 1) * y * (b / a if a else 1.0), 0.1), k - 0.1) for k, a, b in pairs]


def train(docs: DataFrame) -> DataFrame:
    """The model of the texts of ``docs``: order, key and value.

    For an n-gram (key) of an order from 1 to 5, value is the logarithm of its last
    character's probability after the others.  For orders 11 to 15, key is a
    context of n-grams of order 1 to 5, and value the logarithm of the weight
    that lower orders have there.
    """
    levels = {ORDER: stored(count_ngrams(docs), "ngrams")}
    for k in range(ORDER - 1, 0, -1):
        # Below the highest order, in how many surroundings an n-gram occurs counts, not how often.
        shorter = F.col("gram").bitwiseAND((1 << (_BITS * k)) - 1)
        levels[k] = levels[k + 1].groupBy(shorter.alias("gram")).agg(F.count("*").alias("n"))
    lower, parts = None, []
    for k in range(1, ORDER + 1):
        counts = levels[k] if k == ORDER else stored(levels[k], "ngrams")
        discounts = F.array(*[F.lit(d) for d in _discounts(counts)])
        discount = F.get(discounts, F.least("n", F.lit(3)).cast("int") - 1)
        rows = counts.select("gram", "n", discount.alias("discount"), F.shiftright("gram", _BITS).alias("context"))
        contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("backoff"))
        joined = rows.join(contexts, "context")
        if lower is None:
            below = F.lit(1.0 / (1 << _BITS))
        else:
            joined = joined.withColumn("shorter", F.col("gram").bitwiseAND((1 << (_BITS * (k - 1))) - 1)).join(lower, "shorter")
            below = F.col("below")
        level = stored(joined.select("gram", ((F.col("n") - F.col("discount")) / F.col("total") + F.col("backoff") * below).alias("p")), "ngram-level")
        lower = level.select(F.col("gram").alias("shorter"), F.col("p").alias("below"))
        parts.append(level.select(F.lit(k).alias("order"), F.col("gram").alias("key"), F.log("p").cast("float").alias("value")))
        parts.append(contexts.select(F.lit(k + 10).alias("order"), F.col("context").alias("key"), F.log("backoff").cast("float").alias("value")))
    return stored(reduce(DataFrame.unionByName, parts), "language-model")


class Table:
    """Values by 64-bit key, found for many keys at once: keys are sorted by a hash whose leading bits index them."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(len(keys)).bit_length())
        spread = self._spread(keys)
        order = np.argsort(spread)
        self.spread = np.append(spread[order], np.uint64(2**64 - 1))
        self.values = np.append(values[order], np.float32(0)).astype(np.float32)
        self.begin = np.searchsorted(self.spread[:-1], np.arange(1 << self.bits, dtype=np.uint64) << np.uint64(64 - self.bits)).astype(np.int32)

    @staticmethod
    def _spread(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, 0 where there is none, and whether there is one."""
        wanted = self._spread(keys)
        at = self.begin[wanted >> np.uint64(64 - self.bits)]
        behind = np.flatnonzero(self.spread[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[self.spread[at[behind]] < wanted[behind]]
        found = self.spread[at] == wanted
        return np.where(found, self.values[at], np.float32(0)), found


def _log_chances(tables: dict[int, Table], grams: np.ndarray) -> np.ndarray:
    """The log probability of each n-gram's last character, by the longest part of it that is known."""
    out = np.zeros(len(grams), np.float32)
    rest = np.arange(len(grams))
    for k in range(ORDER, 0, -1):
        part = grams[rest] & ((1 << (_BITS * k)) - 1)
        value, known = tables[k].find(part)
        out[rest] += value
        rest, part = rest[~known], part[~known]
        out[rest] += tables[k + 10].find(part >> _BITS)[0]
    out[rest] -= np.float32(np.log(1 << _BITS))
    return out


def _shard_of(grams, shards: int):
    """Contexts are dealt out by the two characters before the last one."""
    return ((grams >> _BITS) & ((1 << 2 * _BITS) - 1)) * 40503 % 65521 % shards


def _packed(model: DataFrame, shards: int) -> DataFrame:
    """The model as one row of bytes per shard.  N-grams too short to name a shard are part of each."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        tables = {k: (own["key"].to_numpy(), own["value"].to_numpy()) for k, own in rows.groupby("order")}
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "model": [pickle.dumps(tables)]})

    def place(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            # A context lacks the last character.
            order, key = batch["order"].to_numpy(), batch["key"].to_numpy()
            shard = _shard_of(np.where(order > 10, key << _BITS, key), shards)
            short = order % 10 <= 2
            yield batch[~short].assign(shard=shard[~short])
            for k in range(shards):
                yield batch[short].assign(shard=k)

    columns = "order int, key long, value float, shard int"
    return model.mapInPandas(place, columns).groupBy("shard").applyInPandas(pack, "shard int, model binary")


def perplexities(docs: DataFrame, model: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """doc_id, text_key, characters and perplexity of every distinct pair of doc_id and text.

    The model is used in shards of about ``shard_rows`` n-grams.  A shard answers for
    the characters whose two predecessors fall to it, and the documents' sums over
    all shards are added up.  So tasks need the same memory for any model.
    """
    spark = docs.sparkSession
    shards = max(1, -(-model.count() // shard_rows))
    packed = stored(_packed(model, shards), "language-model-shards")
    parts = []
    for shard in range(shards):
        row = packed.where(F.col("shard") == shard).select("model").first()
        shared = spark.sparkContext.broadcast(bytes(row[0]) if row else pickle.dumps({}))

        def score(batches: Iterator[pa.RecordBatch], shard=shard, shared=shared) -> Iterator[pa.RecordBatch]:
            tables = defaultdict(lambda: Table(np.zeros(0, np.int64), np.zeros(0, np.float32)))
            tables |= {k: Table(*rows) for k, rows in pickle.loads(shared.value).items()}
            for batch in batches:
                for first, data, offsets in text_chunks(batch.column("text"), 1 << 20):
                    grams, starts = ngrams(data, offsets)
                    own = np.flatnonzero(_shard_of(grams, shards) == shard) if shards > 1 else slice(None)
                    chances = np.zeros(len(grams) + 1)
                    chances[1:][own] = _log_chances(tables, grams[own])
                    sums = np.cumsum(chances)[starts]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(first, len(offsets) - 1), batch.column("text_key").slice(first, len(offsets) - 1),
                         pa.array(np.diff(starts)), pa.array(np.diff(sums))],
                        names=["doc_id", "text_key", "characters", "log_chance"])

        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
        parts.append(texts.mapInArrow(score, "doc_id long, text_key string, characters long, log_chance double"))
    # A row that repeats both its doc_id and its text gives the same numbers again.
    sums = reduce(DataFrame.unionByName, parts).groupBy("doc_id", "text_key").agg(
        F.max("characters").alias("characters"), (F.sum("log_chance") * shards / F.count("*")).alias("log_chance"))
    return sums.select("doc_id", "text_key", "characters", F.exp(-F.col("log_chance") / F.greatest("characters", F.lit(1))).alias("perplexity"))


def score_quality(docs: DataFrame, labels: DataFrame, quantile: float = 0.99, slack: float = 40.0) -> DataFrame:
    """Say for every document whether it reads like trusted text of its language.

    Documents with quality 1 in ``labels`` are trusted.  Four fifths of them train
    the model.  The others give the thresholds: per language, the ``quantile`` of
    their perplexity.  A document is rejected if it is less likely than text at
    the threshold by a factor of more than e^``slack``, so that a short text is
    not judged by a few odd characters.

    Returns doc_id, lang, characters, perplexity, threshold and kept, one row per
    row of ``docs``.  A language without trusted text has the threshold of all
    languages together; without any trusted text everything is kept.  Missing
    and empty texts have the perplexity 1 and are kept.  Rows without a doc_id and
    rows that repeat one are judged each by its own text.
    """
    return _judged(docs, labels, quantile, slack).drop("text_key")


def _judged(docs: DataFrame, labels: DataFrame, quantile: float = 0.99, slack: float = 40.0) -> DataFrame:
    ensure_checkpoint_dir(docs.sparkSession)
    trusted = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    # Trusted documents grow with the corpus, so their ids are never broadcast.
    model = train(docs.select("doc_id", "text").join(trusted.where(~aside).hint("merge"), "doc_id", "left_semi"))
    scores = stored(perplexities(docs, model), "perplexities").alias("s")
    same = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d.text_key") == F.col("s.text_key"))
    rows = docs.select("doc_id", "lang", text_key().alias("text_key")).alias("d").join(scores, same).select(
        "d.doc_id", "d.text_key", "lang", "characters", "perplexity")
    known = rows.join(trusted.where(aside), "doc_id", "left_semi").where("characters > 0")
    limits = stored(known.groupBy("lang").agg(F.percentile_approx("perplexity", quantile, 10000).alias("own")), "thresholds").alias("l")
    overall = known.agg(F.percentile_approx("perplexity", quantile, 10000)).first()[0]
    judged = rows.alias("r").join(limits, F.col("r.lang").eqNullSafe(F.col("l.lang")), "left").select(
        "r.*", F.coalesce("own", F.lit(overall).cast("double")).alias("threshold"))
    excess = F.col("characters") * (F.log("perplexity") - F.log("threshold"))
    return judged.withColumn("kept", ~F.coalesce(excess > slack, F.lit(False)))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is not rejected, with their columns."""
    keys = ["doc_id", "lang", "text_key"]
    rejected = stored(_judged(docs, labels).where("NOT kept").select(*keys).distinct(), "rejected").hint("merge").alias("r")
    same = (F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & F.col("d.lang").eqNullSafe(F.col("r.lang"))
            & (text_key("d.text") == F.col("r.text_key")))
    return docs.alias("d").join(rejected, same, "left_anti").select("d.*")
