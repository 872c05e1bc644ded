import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from barwright.llm import exact_copies, near_copies
from barwright.llm.components import connected_components

from .rows import DOCS, by_id, docs_table


def test_exact_copies_with_odd_rows(spark):
    docs = docs_table(spark, ["a", "b", "a", None, "", "A", "a "]).unionByName(
        spark.createDataFrame([(None, "b", None, None, None, None), (5, "A", "de", "t", 1, "mine")], DOCS))
    rows = exact_copies.label_exact_copies(docs).collect()
    assert len(rows) == 9
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in rows}
    assert found == {0: (2, 2, False), 2: (2, 2, True), 1: (1, 2, True), None: (1, 2, False), 3: (4, 2, False), 4: (4, 2, True),
                     5: (5, 2, True), 6: (6, 1, True)}


def test_texts_with_equal_digests_stay_apart(spark):
    docs = docs_table(spark, ["one", "two", "one", "three", "two", "one"])
    weak = lambda text: F.char_length(text).cast("string")
    same, strong = (exact_copies.label_exact_copies(docs, **kw).orderBy("doc_id").collect() for kw in ({"digest": weak}, {}))
    assert same == strong


def test_dropping_exact_copies_keeps_whole_rows(spark):
    docs = docs_table(spark, ["x", None, "x", "", "y"])
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect()) == sorted(r for r in docs.collect() if r["doc_id"] in (2, 3, 4))
    assert exact_copies.drop_exact_copies(docs.limit(0)).count() == 0


def brute_components(texts, words, percent):
    """Smallest reachable index for each text, comparing all pairs."""
    def shingles(text):
        w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        return {tuple(w[i : i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set()
    sets = [shingles(t) for t in texts]
    parent = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((parent[a], parent[b]))
            parent = [low if p == high else p for p in parent]
    return parent, [len(s) for s in sets]


def test_near_copies_match_all_pairs(spark):
    random.seed(3)
    base = [[f"w{random.randrange(500)}" for _ in range(120)] for _ in range(6)]
    texts = []
    for words in base:
        for edits in (0, 1, 2, 4, 6, 9, 14):
            copy = list(words)
            for _ in range(edits):
                copy[random.randrange(120)] = f"x{random.randrange(999)}"
            texts.append(" ".join(copy))
    texts += [None, "", " \t", "One", "one", "two words", "Two\nWords", "words two", texts[0].upper(), "é É", "é é"]
    for words, percent in ((3, 85), (5, 80)):
        expected, sizes = brute_components(texts, words, percent)
        rows = by_id(near_copies.label_near_copies(docs_table(spark, texts), words, percent))
        assert [rows[i]["component_id"] for i in range(len(texts))] == expected
        assert [rows[i]["n_shingles"] for i in range(len(texts))] == sizes
        assert all(r["kept"] == (r["component_id"] == i) for i, r in rows.items())
    kept = near_copies.drop_near_copies(docs_table(spark, texts), 5, 80)
    assert {r["doc_id"] for r in kept.collect()} == set(expected)


def test_near_copies_that_share_an_id_with_another_text(spark):
    text = lambda name, last: " ".join(f"{name}{i}" for i in range(60)) + " " + last
    rows = [(3, text("a", "x")), (5, text("b", "x")), (5, text("a", "y")), (7, text("b", "y")), (9, text("c", "x")), (9, text("c", "y"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = near_copies.label_near_copies(docs, 5, 80).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in labels) == [(3, 3), (5, 3), (5, 5), (7, 5), (9, 9), (9, 9)]
    kept = [tuple(r) for r in near_copies.drop_near_copies(docs, 5, 80).collect()]
    assert len(kept) == 3 and {rows[0], rows[1]} < set(kept) and {i for i, _ in kept} == {3, 5, 9}


def test_near_copies_across_blocks(spark, monkeypatch):
    # Groups are split into blocks; small ones here, so that links between blocks are needed.
    monkeypatch.setattr(near_copies, "BLOCK", 60)
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(words[:i] + ["new"] + words[i:]) for i in range(0, 40, 4)]
    rows = near_copies.label_near_copies(docs_table(spark, texts), 3, 80).collect()
    assert [r["component_id"] for r in sorted(rows)] == brute_components(texts, 3, 80)[0]


def test_near_copies_without_ids_or_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d", None, None, None, None)] * 2 + [(1, "a b c d", None, None, None, None)], DOCS)
    assert sorted((r["component_id"] is None, r["kept"]) for r in near_copies.label_near_copies(docs).collect()) == [
        (False, True), (True, True), (True, True)]
    assert near_copies.label_near_copies(docs.limit(0)).count() == 0


def test_signature_estimates_jaccard():
    random = np.random.default_rng(1)
    shared, a, b = (random.integers(0, 2**63, n, dtype=np.uint64) for n in (600, 200, 200))
    one, two = near_copies.signatures([np.concatenate([shared, a]), np.concatenate([shared, b])], 600)
    assert abs((one == two).mean() - 0.6) < 0.08


def test_components_of_a_long_path(spark):
    path = [(i + 1, i) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}
