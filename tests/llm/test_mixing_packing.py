import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from barwright.llm import mixing, packing

from .rows import by_id, docs_table

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizers")


def test_clamped_sources_pass_their_excess_on(spark):
    texts = ["w " * 10] * 10 + ["w " * 5, "w", None, "w w"]
    sources = ["big"] * 10 + ["a", "a", "a", None]
    docs = docs_table(spark, texts, sources)
    weights = {r["source"]: r["weight"] for r in mixing.cyclic_weights(docs).collect()}
    assert weights == {"a": 1.0, "big": 2.0, None: 3.0}
    rows = by_id(mixing.mix(docs, mixing.cyclic_weights(docs)))
    # 108 words: a (6) and the unnamed source (2) stop at three epochs, the rest is left to big.
    targets = {r["source"]: r["target"] for r in rows.values()}
    assert targets == pytest.approx({"a": 18, None: 6, "big": 84})
    taken = defaultdict(int)
    for r in rows.values():
        assert r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    assert taken == {"a": 18, None: 6, "big": 84}
    assert by_id(mixing.mix(docs, mixing.cyclic_weights(docs))) == rows


def test_mixed_documents_hold_the_words_taken(spark):
    docs = docs_table(spark, [f"a{i}  b{i}\nc{i} " for i in range(9)] + ["", "solo"], ["x"] * 9 + ["y", "y"])
    weights = mixing.cyclic_weights(docs)
    taken = {i: r["taken"] for i, r in by_id(mixing.mix(docs, weights)).items()}
    mixed = mixing.mixed_documents(docs, weights)
    assert mixed.columns == docs.columns
    words, whole = defaultdict(int), {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in mixed.collect():
        words[r["doc_id"]] += len(r["text"].split())
        assert whole[r["doc_id"]].startswith(r["text"]) and r["n_chars"] == len(r["text"])
    assert {i: n for i, n in taken.items() if n or i == 9} == words
    assert mixing.mix(docs.limit(0), weights).count() == 0


def test_sequences_are_filled_exactly():
    random = np.random.default_rng(2)
    lengths = [int(n) for n in random.integers(0, 300, 400)] + [5000]
    pieces = packing.assign(lengths, 512, 512.0)
    sizes = packing.sequence_sizes(sum(lengths), 512)
    filled = [sorted((o, n) for _, _, n, k, o in pieces if k == s) for s in range(len(sizes))]
    for size, parts in zip(sizes, filled):
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) == size and (size == 512 or size & (size - 1) == 0)
    costs = [sum(n + n * n / 512 for _, n in parts) for parts in filled if sum(n for _, n in parts) == 512]
    assert np.std(sorted(costs)[: len(costs) - 10]) < 0.1 * np.mean(costs)  # ten are filled by the longest document


@needs_tokenizer
def test_pieces_hold_the_tokens_of_the_text(spark):
    from tokenizers import Tokenizer

    texts = ["ΟΔΟΣ Straße İ don't WE'RE\tx\x1cy  12,345 é \U0001F600", None, "", "word " * 3000, "same", "same", "日本語 <|endoftext|>"]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for t in texts]
    pieces = packing.pack(docs_table(spark, texts), TOKENIZER, capacity=512, block_tokens=2000).collect()
    covered, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        part = ids[p["doc_id"]][p["start"] : p["start"] + p["length"]]
        assert len(part) == p["length"] and zlib.crc32(part.tobytes()) == p["ids_crc32"] and p["doc_tokens"] == len(ids[p["doc_id"]])
        covered[p["doc_id"]].append((p["start"], p["length"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"], p["sequence_length"]))
    for i, own in enumerate(ids):
        assert sum(n for _, n in covered[i]) == len(own) and sorted(covered[i])[0][0] == 0
    for parts in sequences.values():
        assert sum(n for _, n, _ in parts) == parts[0][2] <= 512
    assert packing.pack(docs_table(spark, texts).limit(0), TOKENIZER).count() == 0


@needs_tokenizer
def test_new_words_reach_the_tokenizer_in_small_groups():
    cache, groups = packing.WordCache(TOKENIZER), []
    tokenizer = cache.tokenizer

    class Counted:
        def encode_batch_fast(self, words, **settings):
            groups.append(len(words))
            return tokenizer.encode_batch_fast(words, **settings)

    cache.tokenizer = Counted()
    text = " ".join(f"w{k}" for k in range(10_000))
    assert cache.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(groups) >= 10_000 and max(groups) <= 4096


@needs_tokenizer
def test_rare_words_are_tokenized_once():
    cache, groups = packing.WordCache(TOKENIZER), []
    tokenizer = cache.tokenizer

    class Counted:
        def encode_batch_fast(self, words, **settings):
            groups.append(len(words))
            return tokenizer.encode_batch_fast(words, **settings)

    cache.tokenizer = Counted()
    texts = [pa.array([" ".join(f"w{k}" for k in range(first, first + 100_000))]) for first in range(0, 400_000, 100_000)]
    found = [cache.encode(text)[0].tolist() for text in [*texts, *texts]]
    assert found[:4] == found[4:] and sum(groups) <= 400_001


def test_mixed_documents_keep_columns_with_any_name(spark):
    docs = docs_table(spark, ["a b c", "d e", None]).selectExpr("*", "7 AS taken", "8 AS size", "9 AS part", "10 AS doc", "11 AS _words_of_part")
    mixed = mixing.mixed_documents(docs, mixing.cyclic_weights(docs))
    assert mixed.columns == docs.columns and mixed.count() >= 3
    assert mixed.select("taken", "size", "part", "doc", "_words_of_part").distinct().collect() == [(7, 8, 9, 10, 11)]
    assert mixed.limit(0).count() == mixing.mixed_documents(docs.limit(0), mixing.cyclic_weights(docs.limit(0))).count() == 0
