"""Aligned tokens against a comparison of all token pairs of whole texts."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
import tokenizers

from barwright.llm import alignment

from .rows import docs_table

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def ranges(tokens):
    end = 0
    for token, part in tokens:
        yield token, end, end + len(part)
        end += len(part)


def expected(texts):
    a = tokenizers.Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = alignment.byte_letters()
    found = []
    for text in texts:
        ids = a.encode(" " + (text or ""), add_special_tokens=False).ids
        one = list(ranges((i, bytes(letters[c] for c in a.id_to_token(i))) for i in ids))
        names = [(i, b.id_to_piece(i)) for i in b.encode(text or "")]
        two = list(ranges((i, bytes([int(n[3:5], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode()) for i, n in names))
        whole = (" " + (text or "")).encode()
        spelled = b"".join(bytes(letters[c] for c in a.id_to_token(i)) for i in ids)
        if not text or spelled != whole or two[-1][2] != len(whole) or "▁" in text:
            found.append(None)
            continue
        links = [(x, y) for x, s, e in one for y, t, f in two if max(s, t) < min(e, f)]
        cuts = sorted({e for _, _, e in one} & {e for _, _, e in two})
        groups = []
        for start, end in zip([0, *cuts], cuts):
            inside = lambda tokens: ",".join(str(i) for i, s, e in tokens if start <= s and e <= end)
            groups.append(f"{inside(one)}|{inside(two)}")
        found.append((len(one), len(two), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for f in found if f for link in set(f[3]))
    most = {}
    for (i, _), n in counts.items():
        most[i] = max(most.get(i, 0), n)
    return [(i, *f[:3], len(f[3]), sum(counts[x] == most[x[0]] for x in f[3]), sum(counts[x] for x in f[3]), f[4])
            if f else (i, 0, 0, 0, 0, 0, 0, "") for i, f in enumerate(found)]


def test_alignment_matches_all_token_pairs(spark):
    rng = random.Random(8)
    parts = ["the ", "  ", "\n", "\t ", "über", "naïve ", "日本語", "\U0001F600", "é ", " <|endoftext|>", "</s> ", "it's ", "1234", "<0x41>", " 　", "\x00", ". "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(60)]
    texts += [None, "", " ", "a ", "x" * 900, "a ▁b", texts[0], texts[0]]
    docs = docs_table(spark, texts)
    # Small blocks, so that pairs of one block get their counts from others.
    rows = alignment.align(docs.repartition(3), *FILES, block_pairs=20).collect()
    assert sorted(map(tuple, rows)) == expected(texts)
    assert alignment.align(docs.limit(0), *FILES).collect() == []


def test_memory_of_words_can_be_emptied():
    words = alignment.Aligner(*FILES, most_bytes=1)
    first = words.align(["one two", "three"])
    assert words.align(["one two", "three"]) == first and len(words.known) == 3
