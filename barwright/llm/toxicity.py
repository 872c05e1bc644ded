"""Toxicity of documents: averaged subword vectors and a linear softmax.

A word is the bag of its character n-grams, with marks at both ends; a text is
the average of the vectors of all its n-grams.  Vectors and softmax are trained
together in NumPy.  A misspelt or inflected word never seen in training shares
most n-grams, and so vectors, with its known forms.

After training, an n-gram's share in the decision is one number, so that
scoring a text needs no vectors, only sums over its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.words import mix64, prefix_sums, text_chunks
from barwright.session import ensure_checkpoint_dir

BUCKETS = 1 << 18
SIZES = (3, 4, 5, 6)  # bytes in an n-gram
SCALE = 5.0  # averages over long texts are short vectors
_FOLD = np.full(256, 32, np.uint64)  # every byte that is no letter ends a word
for _code in (*range(97, 123), *range(128, 256)):
    _FOLD[_code] = _code
_FOLD[65:91] = np.arange(97, 123)


def subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all n-grams of the texts, and where each text's begin; one pair for each n-gram size.

    N-grams may begin or end with the mark that separates words, but not span it.
    """
    letters = np.insert(_FOLD[data], offsets, 32)  # marks at both ends of every text
    bounds = offsets + np.arange(len(offsets))
    mark = letters == 32
    sums, down = prefix_sums(mix64(letters))
    marks = np.append(0, np.cumsum(mark))
    for n in SIZES:
        at = np.arange(max(0, len(letters) - n + 1))
        inner = marks[n - 1 : n - 1 + len(at)] - marks[1 : 1 + len(at)]
        at = at[inner == 0]
        hashes = mix64((sums[at + n] - sums[at]) * down[at] + np.uint64(n))
        yield (hashes >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64), np.searchsorted(at, bounds)


@dataclass
class Model:
    """What each n-gram adds to the log-odds of a text, and the log-odds of a text without any."""

    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for buckets, firsts in subwords(data, offsets):
            sums = np.append(0, np.cumsum(self.weights[buckets], dtype=np.float64))
            total += sums[firsts[1:]] - sums[firsts[:-1]]
            count += np.diff(firsts)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -50, 50)))


def train(texts: list[str], toxic: np.ndarray, size: int = 8, epochs: int = 5, rate: float = 0.3, seed: int = 5) -> Model:
    """Train vectors of ``size`` numbers for all n-grams together with a softmax over both classes.

    Stochastic gradient steps on batches of 32 texts, scaled by past gradients (AdaGrad).
    """
    bags = []
    for text in texts:
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        found = [b for b, _ in subwords(data, np.array([0, len(data)]))]
        buckets, counts = np.unique(np.concatenate(found), return_counts=True)
        bags.append((buckets.astype(np.int32), (counts / max(1, counts.sum())).astype(np.float32)))
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    softmax = random.normal(0, 0.5, (size, 2)).astype(np.float32)
    prior = (toxic.sum() + 0.5) / (len(toxic) + 2)  # without any labels, texts pass as harmless
    bias = np.log([1 - prior, prior]).astype(np.float32)
    seen_v, seen_s, seen_b = np.full(BUCKETS, 1e-8, np.float32), np.full(softmax.shape, 1e-8, np.float32), np.full(2, 1e-8, np.float32)
    wanted = np.eye(2, dtype=np.float32)[toxic.astype(int)]
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for first in range(0, len(order), 32):
            batch = order[first : first + 32]
            index = np.concatenate([bags[i][0] for i in batch])
            share = np.concatenate([bags[i][1] for i in batch])
            owner = np.repeat(np.arange(len(batch)), [len(bags[i][0]) for i in batch])
            means = np.stack([np.bincount(owner, share * vectors[index, k], len(batch)) for k in range(size)], 1).astype(np.float32)
            scores = means @ softmax * SCALE + bias
            chance = np.exp(scores - scores.max(1, keepdims=True))
            miss = (chance / chance.sum(1, keepdims=True) - wanted[batch]) / len(batch)
            step_s, step_b = SCALE * means.T @ miss, miss.sum(0)
            step_v = (SCALE * miss @ softmax.T)[owner] * share[:, None]
            used, place = np.unique(index, return_inverse=True)
            grad = np.stack([np.bincount(place, step_v[:, k], len(used)) for k in range(size)], 1)
            seen_v[used] += (grad**2).mean(1)
            vectors[used] -= rate * grad / np.sqrt(seen_v[used])[:, None]
            seen_s += step_s**2
            softmax -= rate * step_s / np.sqrt(seen_s)
            seen_b += step_b**2
            bias -= rate * step_b / np.sqrt(seen_b)
    gap = softmax[:, 1] - softmax[:, 0]
    return Model((SCALE * vectors @ gap).astype(np.float32), float(bias[1] - bias[0]))



def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a fifth of all, by their ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 5000) -> DataFrame:
    """Train on labelled documents that are not held out, and score every whole text.

    ``labels`` has doc_id and toxic (0 or 1).  At most ``most_rows`` labelled
    documents are used, a random sample fixed by their ids; more add little and
    would have to fit on the driver.

    Returns doc_id, held_out, score (0 to 1, higher for likely toxic texts) and
    predicted (1 from a score of 0.5), one row per row of ``docs``.  Missing and
    empty texts score by the share of toxic labels alone, as do all texts if
    there are no labels.  A null label is ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~held_out(F.col("doc_id")))
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text", "toxic").limit(most_rows).toPandas()
    model = train(rows["text"].fillna("").tolist(), rows["toxic"].to_numpy(np.int64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column("text")):
                kept = [batch.column(c).slice(first, len(offsets) - 1) for c in ("doc_id", "held_out")]
                scores = model.scores(data, offsets)
                yield pa.RecordBatch.from_arrays([*kept, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                                 names=["doc_id", "held_out", "score", "predicted"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")
