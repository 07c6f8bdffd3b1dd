"""Phrase collocations against a plain count, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from cinelake.llm.phrases import collocations, frequent_phrases

SCHEMA = "lang string, text string, phrase string, count int"


def counted(rows, longest):
    counts = Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for size in range(1, longest + 1):
                counts.update((lang or "und", tuple(words[k : k + size])) for k in range(len(words) - size + 1))
    return counts


def ranked(rows, longest, least, top, covered):
    counts = counted(rows, longest)
    frequent = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    result = {}
    for (lang, words), a in frequent.items():
        inside = [b for (other, longer), b in frequent.items() if other == lang and len(longer) > len(words) and f" {' '.join(words)} " in f" {' '.join(longer)} "]
        if any(100 * b >= covered * a for b in inside):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((1_000_000 * a * a // (p * q), k, p, q) for k, (p, q) in enumerate(cuts))
        result.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    sizes = Counter()
    for (lang, words), a in counts.items():
        sizes[lang] += a * (len(words) == 1)
    return {
        (lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score)
        for lang, found in result.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    }


def made_up_rows():
    rng = random.Random(7)
    words = ["a", "b", "É", "é", "c\xa0d", "New", "york", "new", "YORK", "city", "x\x1cy"]
    joints = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(words) + rng.choice(joints) for _ in range(rng.randint(0, 50)))) for _ in range(150)]
    return [*rows, ("en", None), (None, ""), ("fr", "new york city. " * 50), ("fr", "one " * 30_000)]


def test_ranking_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr("cinelake.llm.phrases.RANGE_CHARS", 5_000)
    monkeypatch.setattr("cinelake.llm.phrases.BATCH", 3_000)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, "own", 1) for row in rows], SCHEMA).repartition(5)
    for longest, least, top, covered in ((3, 10, 20, 50), (4, 4, 500, 80), (2, 10, 500, 50)):
        found = collocations(frequent_phrases(docs, longest, least), longest, top, covered)
        assert {tuple(r) for r in found.collect()} == ranked(rows, longest, least, top, covered)


def test_texts_without_words_have_no_phrases(spark):
    for rows in ([], [("en", None, None, 1), ("en", " .\n", None, 1)]):
        assert collocations(frequent_phrases(spark.createDataFrame(rows, SCHEMA))).count() == 0
