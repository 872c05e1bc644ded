"""Language models: probabilities that add up, and predictions for texts they have not seen."""

import numpy as np

from barwright.llm import languages

from .rows import by_id

# Made-up languages: each has syllables of its own, some of which others share.
SYLLABLES = {"aa": ["ka", "mo", "ri", "the"], "bb": ["the", "ing", "str", "ou"], "cc": ["ка", "мо", "ри"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 4))) for _ in range(words)).capitalize() + "."


def text_arrays(texts):
    data = [t.encode() for t in texts]
    return np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])


def test_ngrams_match_a_plain_reading():
    texts = ["", "Ab, cÉ", "!?", "d"]
    grams, firsts = languages.letter_ngrams(*text_arrays(texts))
    expected = []
    for text in texts:
        codes = [0, 0]
        for c in text:
            code = ord(c.lower()) % 511 + 1 if c.isalpha() else 0
            if code or codes[-1]:
                codes.append(code)
        expected.append([codes[i] | codes[i - 1] % 128 << 9 | codes[i - 2] % 16 << 16 for i in range(2, len(codes))])
    assert [grams[a:b].tolist() for a, b in zip(firsts, firsts[1:])] == expected


def test_probabilities_add_up_to_one():
    rng = np.random.default_rng(1)
    grams, n = np.unique(languages.letter_ngrams(*text_arrays([prose(rng, "aa", 300)]))[0], return_counts=True)
    judge = languages.Judge({"aa": languages.kneser_ney(grams, n)})
    every = np.arange(1 << languages.BITS[0])
    for context in {*(grams >> languages.BITS[0]).tolist()[:20], 5, 2047}:
        chances = np.exp(judge.chances(every | context << languages.BITS[0]))
        assert abs(chances.sum() - 1) < 1e-9


def test_unseen_texts_are_recognised(spark):
    rng = np.random.default_rng(2)
    known = [(lang, prose(rng, lang, 40)) for lang in SYLLABLES for _ in range(60)] + [(None, "ka"), ("aa", None), ("aa", "")]
    asked = [(i, prose(rng, lang, 12), lang) for i, lang in enumerate([*SYLLABLES] * 20)]
    odd = [(100, None, "aa"), (101, "", "aa"), (102, "12 !", "aa"), (103, "日本", None), (104, prose(rng, "cc", 30_000), "cc"), (104, "Kamo", "aa")]
    docs = spark.createDataFrame(asked + odd, "doc_id long, text string, lang_pred string")
    labelled = spark.createDataFrame(known, "lang string, text string")
    result = languages.identify_languages(docs, labelled)
    rows = by_id(result.where("doc_id < 104"))
    assert all(rows[i]["lang_pred"] == lang and 0.5 < rows[i]["score"] <= 1 for i, _, lang in asked)
    assert all((rows[i]["lang_pred"], rows[i]["score"]) == ("und", 0.0) for i in (100, 101, 102))
    assert sorted(r["lang_pred"] for r in result.where("doc_id = 104").collect()) == ["aa", "cc"]
    rejected = by_id(languages.identify_languages(docs, labelled, least_score=1.1))
    assert {r["lang_pred"] for r in rejected.values()} == {"und"} and rejected[0]["score"] == rows[0]["score"]
    assert {r["lang_pred"] for r in languages.identify_languages(docs, labelled.limit(0)).collect()} == {"und"}
    assert languages.identify_languages(docs.limit(0), labelled).collect() == []
