"""Phrases against a plain count of all of them. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from balmarket.llm import collocations

SPLIT = re.compile("[.,;:!?\n\x0b\x0c\r]")


def plain(rows, most_words, at_least, top):
    """Every phrase counted, and every rule read as it stands."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in SPLIT.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, min(most_words, len(words) - i) + 1):
                    counts[lang, tuple(words[i : i + k])] += 1
    found = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= at_least}
    inside = {
        (lang, phrase[i:j])
        for (lang, phrase), a in found.items()
        for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)
        if (i, j) != (0, len(phrase)) and a >= counts[lang, phrase[i:j]]
    }
    rows = []
    for (lang, phrase), a in found.items():
        if (lang, phrase) in inside:
            continue
        n = totals[lang]
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]], k) for k in range(1, len(phrase))]
        score, _, l, r = min((1000 * a * n // (l * r), k, l, r) for l, r, k in cuts)
        rows.append((lang, -score, -a, " ".join(phrase).encode(), l, r, n))
    result, rank = [], Counter()
    for lang, score, a, phrase, l, r, n in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= top:
            result.append((lang, rank[lang], phrase.decode(), -a, l, r, n, -score))
    return result


@pytest.mark.parametrize("common_share", [1.0, 0.03])
def test_phrases_match_a_plain_count(spark, monkeypatch, common_share):
    monkeypatch.setattr(collocations, "COMMON_SHARE", common_share)
    monkeypatch.setattr(collocations, "PER_ROUTE", 500)
    monkeypatch.setattr(collocations, "CHUNK", 700)
    draw = random.Random(5)
    words = ["The", "of", "é", "day", "night\x00", "x\xa0y", "a", "b", *(f"w{i}" for i in range(60))]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = []
    for i in range(150):
        text = "".join(w + draw.choice("     \t  ,.\n") for w in draw.choices(words, weights, k=draw.randint(0, 60)))
        rows.append((draw.choice(["en", "en", "de", None, "und"]), text + " one very common passage of words"))
    rows += [("en", "again and again and again " * 300), ("en", None), ("en", ""), ("fr", "the the the the the the the"), *rows[:5]]
    table = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(5)
    found = collocations.find_collocations(table, at_least=6, top=40)
    assert sorted(tuple(r) for r in found.collect()) == sorted(plain(rows, 5, 6, 40))


def test_empty_table(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
