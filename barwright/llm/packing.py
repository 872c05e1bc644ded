"""Packing documents into training sequences of equal attention cost and no padding.

A document of n tokens costs about n + n^2 / ``quadratic_at``: attention grows
with the square of a document's length, all else in proportion.  The longest
document left goes to the cheapest sequence that has room.  If it does not fit
in whole, it is cut, and its rest waits among the other documents.  Sequences
are packed from blocks of documents, in the task that tokenizes them, so
neither texts nor tokens are shuffled.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from barwright.session import ensure_checkpoint_dir

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "sequence_length long")
ENCODED_WORDS = 4096  # words that the tokenizer is given at a time


def taken(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values`` from each of ``starts`` on, as many as ``sizes`` says, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(sizes.sum())]


def without_marks(words: pa.Array) -> pa.Array:
    """Each word as two: its letters and the marks behind them, or the whole word and nothing."""
    stems = pc.utf8_rtrim(words, punctuation)
    sizes = np.where(pc.utf8_is_alpha(stems), pc.binary_length(stems), pc.binary_length(words))
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset :][: len(words) + 1]
    cuts = np.append(np.column_stack([offsets[:-1], offsets[:-1] + sizes]), offsets[-1])
    return pa.LargeStringArray.from_buffers(2 * len(words), pa.py_buffer(cuts), words.buffers()[2])


class WordCache:
    """Token ids of texts, remembering the ids of words.

    For tokenizers that ignore case and drop white space, and so never join words.
    Words are held as Arrow and NumPy arrays, which take far less memory than objects,
    so that rare words are still known when they come again.  The memory is emptied when
    it holds ``most_bytes``.  A worker keeps it after its last task, beside whatever runs next.
    """

    def __init__(self, path: str, most_bytes: int = 1 << 25):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.most_bytes = most_bytes
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids = np.empty(0, np.uint32)
        self.sizes = np.empty(0, np.int64)

    def _learn(self, words: pa.Array) -> None:
        ids, sizes = [self.ids], [self.sizes]
        # An encoding takes far more memory than its ids.
        for first in range(0, len(words), ENCODED_WORDS):
            some = words.slice(first, ENCODED_WORDS).to_pylist()
            found = [encoded.ids for encoded in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
        self.known = pa.concat_arrays([self.known, words])
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)

    def _ids_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        if self.known.nbytes + self.ids.nbytes + self.sizes.nbytes > self.most_bytes:
            self._forget()
        # Letters and marks have ids of their own, so "word", "word." and "word," take one look-up.
        parts = without_marks(words)
        place = pc.index_in(parts, self.known)
        new = parts.filter(pc.is_null(place)).dictionary_encode()
        place = pc.fill_null(place, -1).to_numpy().astype(np.int64)
        place[place < 0] = len(self.known) + new.indices.to_numpy()
        self._learn(new.dictionary)
        sizes = self.sizes[place]
        return taken(self.ids, (np.cumsum(self.sizes) - self.sizes)[place], sizes), sizes.reshape(-1, 2).sum(axis=1)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text as 32-bit numbers.  Missing texts count as empty."""
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
        ends = words.offsets.to_numpy()
        different = words.flatten().dictionary_encode()
        ids, sizes = self._ids_of(different.dictionary)
        # Each word of the texts takes its run of ids.
        place = different.indices.to_numpy()
        own = sizes[place]
        found = taken(ids, (np.cumsum(sizes) - sizes)[place], own)
        return np.split(found, np.append(0, np.cumsum(own))[ends - ends[0]][1:-1])


@lru_cache(maxsize=1)
def word_cache(path: str) -> WordCache:
    """One cache for all tasks of a Python worker."""
    return WordCache(path)


def sequence_sizes(tokens: int, capacity: int) -> list[int]:
    """Capacities that add up to ``tokens``: full ones, and a remainder in powers of two."""
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def assign(lengths: list[int], capacity: int, quadratic_at: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill all sequences exactly."""
    sizes = sequence_sizes(sum(lengths), capacity)
    # The cheapest sequence first; among equals the larger one.
    open_sequences = [(0.0, -size, k) for k, size in enumerate(sizes)]
    heapq.heapify(open_sequences)
    used = [0] * len(sizes)
    waiting = [(-n, i, 0) for i, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    pieces = []
    while waiting:
        left, doc, start = heapq.heappop(waiting)
        cost, size, k = heapq.heappop(open_sequences)
        n = min(-left, sizes[k] - used[k])
        pieces.append((doc, start, n, k, used[k]))
        used[k] += n
        if used[k] < sizes[k]:
            heapq.heappush(open_sequences, (cost + n + n * n / quadratic_at, size, k))
        if n < -left:
            heapq.heappush(waiting, (left + n, doc, start + n))
    return pieces


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_token: int = 2, quadratic_at: float = 4096.0,
         block_tokens: int = 1 << 22) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document's tokens are its text's ids, then ``end_token``; a missing or
    empty text has the end token only.  Returns one row per piece: doc_id,
    start (the document's tokens before it), length, ids_crc32 (of the piece's
    ids as little-endian 32-bit numbers), doc_tokens, sequence_id, offset and
    sequence_length.  Every token lies in exactly one piece.  Sequences are full
    but for a few per block, whose lengths are powers of two.  Rows that repeat
    a doc_id are packed each.

    ``block_tokens`` bounds what a task holds: documents are packed whenever so
    many tokens have gathered.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    end = np.array([end_token], "<u4").tobytes()  # the order of bytes in which ids are checked

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = word_cache(tokenizer_path)
        next_id = TaskContext.get().partitionId() << 40
        ids: list = []
        tokens: list[bytes] = []
        held = 0

        def block() -> pd.DataFrame:
            nonlocal next_id, held
            lengths = [len(t) // 4 for t in tokens]
            rows = []
            for doc, start, n, sequence, offset in assign(lengths, capacity, quadratic_at):
                crc = zlib.crc32(memoryview(tokens[doc])[4 * start : 4 * (start + n)])
                rows.append((ids[doc], start, n, crc, lengths[doc], next_id + sequence, offset))
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
            out["doc_id"] = out["doc_id"].astype("Int64")
            sizes = sequence_sizes(sum(lengths), capacity)
            out["sequence_length"] = np.array(sizes, np.int64)[(out["sequence_id"] - next_id).to_numpy(np.int64)]
            next_id += len(sizes)
            ids.clear(), tokens.clear()
            held = 0
            return out

        for batch in batches:
            doc_ids = batch["doc_id"].astype("Int64").tolist()
            texts = pa.array(batch["text"], pa.large_string(), from_pandas=True)
            # A few megabytes at a time; a longer text comes alone.
            part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()) >> 22
            for first, last in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]):
                for doc_id, encoded in zip(doc_ids[first:last], cache.encode(texts.slice(first, last - first))):
                    ids.append(doc_id)
                    tokens.append(encoded.astype("<u4").tobytes() + end)
                    held += len(tokens[-1]) // 4
                    if held >= block_tokens:
                        yield block()
        if tokens:
            yield block()

    return docs.select("doc_id", "text").mapInPandas(packed, PIECES)
