"""Identifying the language of texts with character models.

Each language has an interpolated Kneser-Ney model of its letters.  A text has the
language whose model needs the fewest nats per letter.  How far the runner-up is
behind says how sure that is; held-back labelled texts turn this into the chance of
being right, and predictions below a wanted chance can be rejected.

A letter is told apart by 9 bits where it is predicted, by 7 bits as the letter
before, and by 4 bits two letters before.  So a language has at most 2^20 n-grams,
whatever its script and however much text it is learned from, and its model fits
in every task.  Everything between words counts as one letter.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.words import text_chunks
from barwright.session import ensure_checkpoint_dir

BITS = (9, 7, 4)  # from the predicted letter backwards
ORDER = len(BITS)
WIDTH = tuple(sum(BITS[:k]) for k in range(ORDER + 1))  # of n-grams of each order
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """For each code point its lower-case letter as a number from 1 to 511, or 0 if it is no letter."""
    codes = np.zeros(0x110000, np.int32)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            codes[point] = ord(letter.lower()[0]) % 511 + 1
    return codes


def letter_ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each letter or at the end of a word, and where each text's begin."""
    starts = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    codes = _letter_codes()[points]
    # Between words one gap is kept; a text begins as if after a gap.
    before = np.append(0, codes[:-1]) if len(codes) else codes
    before[starts[:-1][starts[:-1] < len(codes)]] = 0
    kept = (codes > 0) | (before > 0)
    firsts = np.append(0, np.cumsum(kept))[starts]
    codes = codes[kept]
    grams, shift = codes.copy(), BITS[0]
    for k in range(1, ORDER):
        earlier = np.zeros_like(codes)
        earlier[k:] = codes[:-k] & ((1 << BITS[k]) - 1)
        for j in range(k):  # nothing of the text before
            at = firsts[:-1] + j
            earlier[at[at < firsts[1:]]] = 0
        grams |= earlier << shift
        shift += BITS[k]
    return grams, firsts


def count_ngrams(labelled: DataFrame) -> DataFrame:
    """lang, gram and n: how often each n-gram occurs in the texts of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                own = counts.setdefault(lang, np.zeros(1 << WIDTH[-1], np.int64))
                for _, data, offsets in text_chunks(batch.column("text").filter(pa.array(langs == lang))):
                    own += np.bincount(letter_ngrams(data, offsets)[0], minlength=len(own))
        for lang, own in counts.items():
            grams = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(own[grams])],
                                             names=["lang", "gram", "n"])

    rows = labelled.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    return rows.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def kneser_ney(grams: np.ndarray, n: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The model of one language from its n-grams of the highest order and their counts.

    Orders 1 to 3 map n-grams, as sorted arrays, to the log probability of their last letter after the
    others.  Orders 11 to 13 map contexts to the log weight that the next lower order has there.
    """
    levels = {ORDER: (grams, n)}
    for k in range(ORDER - 1, 0, -1):
        # Below the highest order it counts in how many surroundings an n-gram occurs, not how often.
        levels[k] = np.unique(levels[k + 1][0] & ((1 << WIDTH[k]) - 1), return_counts=True)
    model = {}
    for k in range(1, ORDER + 1):
        grams, n = levels[k]
        once, twice = (n == 1).sum(), (n == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        contexts, place = np.unique(grams >> BITS[0], return_inverse=True)
        total = np.bincount(place, n)
        backoff = discount * np.bincount(place) / total
        if k == 1:
            lower = 1.0 / (1 << BITS[0])
        else:
            shorter, chances = model[k - 1]
            lower = np.exp(chances[np.searchsorted(shorter, grams & ((1 << WIDTH[k - 1]) - 1))])
        model[k] = grams, np.log((n - discount) / total[place] + backoff[place] * lower)
        model[k + 10] = contexts, np.log(backoff)
    return model


class Judge:
    """The models of all languages side by side: a row of log probabilities for each n-gram that any language has."""

    def __init__(self, models: dict[str, dict[int, tuple[np.ndarray, np.ndarray]]]):
        self.langs = sorted(models)
        self.keys: dict[int, np.ndarray] = {}
        self.values: dict[int, np.ndarray] = {}
        for k in [*range(11, 11 + ORDER), *range(1, 1 + ORDER)]:
            tables = [models[lang][k] for lang in self.langs]
            keys = np.unique(np.concatenate([keys for keys, _ in tables]))
            # A language that lacks the n-gram falls back to its lower orders, one without the context fully so.
            values = np.zeros((len(keys), len(tables))) if k > 10 else self._lower(keys, k)
            for column, (own, chances) in enumerate(tables):
                values[np.searchsorted(keys, own), column] = chances
            self.keys[k], self.values[k] = keys, values

    def _find(self, k: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = self.keys[k]
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return at, known[at] == keys

    def _lower(self, grams: np.ndarray, k: int) -> np.ndarray:
        """Log probabilities of n-grams of order ``k`` as far as lower orders know them."""
        at, known = self._find(k + 10, grams >> BITS[0])
        weight = np.where(known[:, None], self.values[k + 10][at], 0.0)
        if k == 1:
            return weight - np.log(1 << BITS[0])
        return weight + self.chances(grams & ((1 << WIDTH[k - 1]) - 1), k - 1)

    def chances(self, grams: np.ndarray, k: int = ORDER) -> np.ndarray:
        """The log probability of each n-gram's last letter in each language."""
        at, known = self._find(k, grams)
        out = self.values[k][at]
        if not known.all():
            out[~known] = self._lower(grams[~known], k)
        return out

    def judge(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the place of the best language, its lead in nats over the next one, and the number of letters."""
        grams, firsts = letter_ngrams(data, offsets)
        sums = np.zeros((len(grams) + 1, len(self.langs)))
        np.cumsum(self.chances(grams), axis=0, out=sums[1:])
        letters = np.diff(firsts)
        # Nats per letter; texts of the same length rank alike by their sums.
        entropy = -np.diff(sums[firsts], axis=0) / np.maximum(letters, 1)[:, None]
        best = entropy.argmin(axis=1)
        if len(self.langs) > 1:
            two = np.partition(entropy, 1, axis=1)
            lead = (two[:, 1] - two[:, 0]) * letters
        else:
            lead = np.full(len(letters), np.inf)
        return best, lead, letters


def train(labelled: DataFrame) -> dict[str, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """The models of all languages in ``labelled`` (lang and text), from all their texts."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("gram")
        return pd.DataFrame({"lang": rows["lang"].iloc[:1], "model": [pickle.dumps(kneser_ney(rows["gram"].to_numpy(), rows["n"].to_numpy()))]})

    # One row of at most 2^20 n-grams for each language.
    built = count_ngrams(labelled).groupBy("lang").applyInPandas(build, "lang string, model binary").collect()
    return {r["lang"]: pickle.loads(r["model"]) for r in built}


LEADS = 40  # classes of leads, in half powers of two


def _class_of(lead: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(2 * np.log2(np.maximum(lead, 1e-9))) + 10, 0, LEADS - 1).astype(np.int64)


def _judged(docs: DataFrame, models: dict, chances: list[float]) -> DataFrame:
    """``docs`` (its columns but text) with lang_pred, lead_class and score."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    others = [c for c in docs.columns if c != "text"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(shared.value)
        names, score_of = np.array([*judge.langs, UNKNOWN], object), np.array(chances)
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column("text"), 1 << 19):
                best, lead, letters = judge.judge(data, offsets)
                # A text without a letter has no n-gram.
                best[letters == 0] = len(judge.langs)
                group = _class_of(lead)
                score = np.where(letters > 0, score_of[group], 0.0)
                own = [batch.column(c).slice(first, len(best)) for c in others]
                yield pa.RecordBatch.from_arrays([*own, pa.array(names[best], pa.string()), pa.array(group), pa.array(score)],
                                                 names=[*others, "lang_pred", "lead_class", "score"])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)
    return docs.mapInArrow(judge, f"{fields}, lang_pred string, lead_class long, score double")


def _calibrated(labelled: DataFrame, models: dict) -> list[float]:
    """The chance of being right for each class of leads, from labelled texts that the models have not seen."""
    seen = (_judged(labelled.select("lang", "text"), models, [0.0] * LEADS).where(F.col("lang_pred") != UNKNOWN)
            .groupBy("lead_class").agg(F.count("*").alias("n"), F.count_if(F.col("lang") == F.col("lang_pred")).alias("right")).collect())
    n, right = np.zeros(LEADS), np.zeros(LEADS)
    for r in seen:
        n[r["lead_class"]], right[r["lead_class"]] = r["n"], r["right"]
    # A greater lead never means a smaller chance: neighbours that disagree are merged, and classes without a text join the one before.
    merged: list[list[float]] = []
    for k in range(LEADS):
        merged.append([right[k], n[k], 1])
        while len(merged) > 1 and (merged[-1][1] == 0 or merged[-2][0] * merged[-1][1] >= merged[-1][0] * merged[-2][1]):
            r, m, width = merged.pop()
            merged[-1] = [merged[-1][0] + r, merged[-1][1] + m, merged[-1][2] + width]
    return np.maximum.accumulate([(r + 0.5) / (m + 1) for r, m, width in merged for _ in range(width)]).tolist()


def identify_languages(docs: DataFrame, labelled: DataFrame, least_score: float = 0.0) -> DataFrame:
    """Predict the language of every text.

    ``docs`` has doc_id and text, ``labelled`` has lang and text; rows of it without a
    lang are left out.  A tenth of the labelled texts only calibrate the score, the others train
    the models.

    Returns doc_id, lang_pred and score, the chance that the prediction is right.
    Predictions with a score under ``least_score`` are rejected: their language is
    ``und``, and they keep their score.  Texts that are missing, empty or without a letter are ``und`` with the
    score 0, and so is every text if nothing is labelled.  Each row is judged by
    its own text only, of any length; an empty table gives an empty one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = labelled.where("lang IS NOT NULL").select(F.col("lang").cast("string").alias("lang"), "text")
    aside = F.pmod(F.xxhash64("text"), F.lit(10)) == 0
    models = train(known.where(~aside))
    texts = docs.select("doc_id", "text")
    if not models:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = _judged(texts, models, _calibrated(known.where(aside), models))
    lang = F.when(F.col("score") < least_score, UNKNOWN).otherwise(F.col("lang_pred"))
    return found.select("doc_id", lang.alias("lang_pred"), "score")
