"""Phrase mining against plain counting of every phrase, and the trie against a dictionary."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from crashlake.llm.collocations import mine_collocations
from crashlake.llm.phrase_trie import PhraseTrie

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_collocations(docs, least, longest, most):
    counts, sizes = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1))
    phrases = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    rows = []
    for (lang, *words), a in phrases.items():
        inside = (p for p, b in phrases.items() if p[0] == lang and len(p) > len(words) + 1 and b >= a)
        if any(list(p[k : k + len(words)]) == words for p in inside for k in range(1, len(p))):
            continue
        parts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((1000 * a * sizes[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
        rows.append((lang, -score, -a, " ".join(words).encode(), left, right, sizes[lang]))
    found, ranks = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(rows):
        ranks[lang] += 1
        if ranks[lang] <= most:
            found.append((lang, ranks[lang], phrase.decode(), -a, left, right, n, -score))
    return found


def test_equals_plain_counting(spark):
    # Made-up texts with a few frequent phrases, odd spacing and marks.
    choose = random.Random(1)
    words = ["the", "The", "of", "new york", "new  york\tcity", "é", "日本", "x\x00y", "a.", "b,", "c\n", "to be or not", "la la la"]
    docs = [(choose.choice(["en", "fr", None]), " ".join(choose.choices(words, k=choose.randint(0, 40)))) for _ in range(150)]
    docs += [("en", None), ("en", ""), ("", "one word"), ("de", "sehr oft " * 3000), *docs[:20]]
    table = spark.createDataFrame(docs, "lang string, text string").withColumn("phrase", F.lit("clash")).repartition(5)
    for least, longest, most in ((3, 5, 50), (20, 3, 2000)):
        found = mine_collocations(table, least=least, longest=longest, most=most)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        expected = plain_collocations(docs, least, longest, most)
        assert sorted(tuple(row) for row in found.collect()) == expected and len(expected) > 30
    assert mine_collocations(table.limit(0)).count() == 0


def test_trie_counts_like_a_dictionary():
    choose = random.Random(2)
    trie, plain, found = PhraseTrie(most=300, burst=5), Counter(), Counter()
    for _ in range(3000):
        root, phrase = choose.choice("ab"), b" ".join(choose.choices([b"x", b"yy", b"z", b"w"], k=choose.randint(0, 5)))
        trie.add(root, phrase, 2)
        plain[root, phrase] += 2
        if trie.full:
            found.update({(r, p): n for r, p, n in trie.spill()})
    rest = list(trie.spill())
    assert len({(r, p) for r, p, _ in rest}) == len(rest) and trie.size == 0
    found.update({(r, p): n for r, p, n in rest})
    assert found == plain
