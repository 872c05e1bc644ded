"""Aligning the tokens that two tokenizers make of the same text.

One tokenizer is byte-level, the other one works on pieces and falls back to
bytes.  Where tokens of both end at the same byte, the text is cut into groups;
tokens whose bytes overlap are linked.  A pair of ids counts as often as there
are documents in which it is linked, so frequent pairs show which token of
the one vocabulary stands for which of the other.

Both tokenizers cut before a lone space, so texts are aligned word by word, and a
worker remembers the words it has seen.  Pair counts never gather in one place:
documents are dealt with in blocks, and only the pairs of a block are joined with
their counts in all documents and come back to the block.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.storage import stored
from barwright.session import ensure_checkpoint_dir

_CUT = re.compile(r"(?<=\S) (?=\S)")


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones as they are, the others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Groups and links of words, remembered up to ``most_bytes``."""

    def __init__(self, byte_level: str, pieces: str, most_bytes: int = 1 << 28):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        letters = byte_letters()
        self.a_bytes = {i: bytes(map(letters.get, t)) if all(c in letters for c in t) else t.encode()
                        for t, i in self.a.get_vocab().items()}
        ids = range(self.b.GetPieceSize())
        self.b_is_byte = [self.b.IsByte(i) for i in ids]
        names = [self.b.IdToPiece(i) for i in ids]
        self.b_bytes = [bytes([int(t[3:5], 16)]) if byte else t.replace("\u2581", " ").encode() for t, byte in zip(names, self.b_is_byte)]
        self.names = [str(i) for i in range(max(len(ids), max(self.a_bytes) + 1))]
        self.most_bytes = most_bytes
        self.held = 0
        # By word: groups as text, links, and the numbers of tokens and groups; None if a tokenizer changes the word.
        self.known: dict[str, tuple[str, bytes, int, int, int] | None] = {}

    def _ends(self, word: str, a_ids: list[int], spans: list[tuple[int, int]], b_ids: list[int], stops: list[int]) -> tuple[list[int], list[int]]:
        """The byte at which each token ends.

        The tokenizers' own spans say where.  Tokens that are only part of a
        character share its span, so their ends come from the bytes they stand for.
        """
        if not word.isascii():
            at = [0, *accumulate(len(c.encode()) for c in word)]
            a_ends, end = [], 0
            for k, (token, (start, stop)) in enumerate(zip(a_ids, spans)):
                shared = k and spans[k - 1][1] > start or k + 1 < len(spans) and spans[k + 1][0] < stop
                end = end + len(self.a_bytes[token]) if shared else at[stop]
                a_ends.append(end)
        else:
            a_ends = [stop for _, stop in spans]
        b_ends, end = [], 0
        for token, stop in zip(b_ids, stops):
            # These spans count bytes, without the space that begins the word.
            end = end + 1 if self.b_is_byte[token] else stop + 1
            b_ends.append(end)
        return a_ends, b_ends

    def learn(self, words: list[str]) -> None:
        """Align words, each beginning with a space."""
        protos = self.b.encode([w[1:] for w in words], return_type="proto", num_threads=1)
        names = self.names
        for word, a, b in zip(words, self.a.encode_batch(words, add_special_tokens=False), protos):
            a_ids = a.ids
            spans = [(p.id, p.end) for p in b.pieces]
            b_ids = [i for i, _ in spans]
            whole = word.encode()
            if b"".join([self.a_bytes[i] for i in a_ids]) != whole or b"".join([self.b_bytes[i] for i in b_ids]) != whole:
                self.known[word] = None
                continue
            a_ends, b_ends = self._ends(word, a_ids, a.offsets, b_ids, [stop for _, stop in spans])
            groups, links = [], []
            i = j = i0 = j0 = 0
            while i < len(a_ids):
                links.append(a_ids[i] << 16 | b_ids[j])
                step = a_ends[i] - b_ends[j]
                if step <= 0:
                    i += 1
                if step >= 0:
                    j += 1
                if step == 0:
                    groups.append(",".join([names[t] for t in a_ids[i0:i]]) + "|" + ",".join([names[t] for t in b_ids[j0:j]]))
                    i0, j0 = i, j
            text = ";".join(groups)
            self.known[word] = text, array("I", links).tobytes(), len(a_ids), len(b_ids), len(groups)
            self.held += 4 * len(links) + len(text) + len(whole) + 300

    def align(self, texts: list[str]) -> list[tuple[int, int, int, str, bytes]]:
        """For each text the numbers of tokens and groups, the groups as text, and the links."""
        if self.held > self.most_bytes:
            self.known.clear()
            self.held = 0
        split = [[" " + w for w in _CUT.split(t)] if t else [] for t in texts]
        # A text that begins with a space is cut there too, if a word follows.
        self.learn(list(set().union(*split).difference(self.known)))
        found = []
        for words in split:
            parts = [self.known[w] for w in words]
            if not parts or None in parts:
                found.append((0, 0, 0, "", b""))
                continue
            groups, links, n_a, n_b, n_groups = zip(*parts)
            found.append((sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links)))
        return found


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """One aligner for all tasks of a Python worker."""
    return Aligner(byte_level, pieces)


ALIGNED = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs binary, times binary")


def _aligned(docs: DataFrame, byte_level: str, pieces: str, block_pairs: int) -> DataFrame:
    """Each document's numbers of tokens, groups and links, and its distinct pairs with how often each is linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = aligner(byte_level, pieces)
        block, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            texts, ids = batch.column("text"), batch.column("doc_id")
            for first in range(0, len(texts), 256):
                rows = []
                for doc_id, (n_a, n_b, n_groups, groups, links) in zip(
                        ids.slice(first, 256).to_pylist(), words.align([t or "" for t in texts.slice(first, 256).to_pylist()])):
                    pairs = np.sort(np.frombuffer(links, np.uint32))
                    at = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])) if len(pairs) else np.zeros(0, int)
                    times = np.diff(at, append=len(pairs)).astype(np.uint32)
                    digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                    rows.append((block, doc_id, n_a, n_b, n_groups, len(pairs), digest, pairs[at].tobytes(), times.tobytes()))
                    held += len(at)
                    if held > block_pairs:
                        block, held = block + 1, 0
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = [c.split()[0] for c in ALIGNED.split(", ")]
    types = [pa.int64()] * 6 + [pa.string(), pa.binary(), pa.binary()]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, ALIGNED)


def _pairs_of_blocks(aligned: DataFrame) -> DataFrame:
    """block, pair and docs: in how many documents of a block a pair is linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            for block in np.unique(blocks):
                own = batch.column("pairs").filter(pa.array(blocks == block)).to_pylist()
                pairs, docs = np.unique(np.frombuffer(b"".join(own), np.uint32), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(pairs.astype(np.int64)), pa.array(docs)],
                                                 names=["block", "pair", "docs"])

    rows = aligned.select("block", "pairs").mapInArrow(run, "block long, pair long, docs long")
    return rows.groupBy("block", "pair").agg(F.sum("docs").alias("docs"))


def align(docs: DataFrame, byte_level: str, pieces: str, block_pairs: int = 1 << 22) -> DataFrame:
    """Align two tokenizations of every text and say how usual the links are.

    ``byte_level`` is the file of a byte-level tokenizer (A), ``pieces`` that of a
    piece tokenizer with byte fallback (B); both take a text as if a space came
    before it, and read the names of special tokens as plain text.  Both
    vocabularies have at most 65,536 ids.

    Returns one row per row of ``docs``: doc_id; n_a, n_b, n_groups and n_links, the numbers of
    tokens, groups and links; n_best, the links whose pair has the highest count of all pairs with
    its A id; count_sum, the counts of all links together; groups_sha256, of the
    groups' ids as ``a1,a2|b1;a3|b2,b3``.  A pair's count is the number of
    rows in which it is linked, so repeated rows count each.

    Texts that are missing or empty, or that a tokenizer does not give back byte
    for byte, have no tokens: zeros and an empty digest.  Texts may have any
    length, other columns are ignored, and an empty table gives an empty one.

    ``block_pairs`` bounds what a task holds: documents meet the counts in
    blocks of about so many pairs.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    aligned = stored(_aligned(docs, byte_level, pieces, block_pairs), "aligned-texts")
    own = stored(_pairs_of_blocks(aligned), "pairs-of-blocks")
    counts = own.groupBy("pair").agg(F.sum("docs").alias("count"))
    best = counts.groupBy(F.shiftright("pair", 16).alias("a")).agg(F.max("count").alias("most"))
    judged = counts.join(best, F.shiftright("pair", 16) == F.col("a")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    known = own.select("block", "pair").join(judged, "pair")

    def look_up(rows: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs.sort_values("pair")
        keys, count, best = pairs["pair"].to_numpy(), pairs["count"].to_numpy(), pairs["best"].to_numpy()
        sums, hits = [], []
        for own, times in zip(rows["pairs"], rows["times"]):
            at = np.searchsorted(keys, np.frombuffer(own, np.uint32))
            times = np.frombuffer(times, np.uint32).astype(np.int64)
            sums.append(int(count[at] @ times))
            hits.append(int(times[best[at]].sum()))
        return rows.assign(n_best=hits, count_sum=sums)[result]

    result = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    linked = aligned.where("n_links > 0").groupBy("block").cogroup(known.groupBy("block")).applyInPandas(
        look_up, ", ".join(f"{c} long" for c in result[:-1]) + ", groups_sha256 string")
    alone = aligned.where("n_links = 0").select("doc_id", *[F.lit(0).cast("long").alias(c) for c in result[1:-1]], "groups_sha256")
    return linked.unionByName(alone)
