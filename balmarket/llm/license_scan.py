"""Finds licence statements in texts, by fixed phrases and by similarity to licence wording.

Phrases are exact runs of words. Templates are found by a set-similarity join
of the texts with a small table of licence wording: a template matches where at
least ``threshold`` of its distinct words stand within a stretch at most
twice as long as it, whatever lines and sentences the stretch runs over. Every match
counts but those whose words a better match at the same place has too.
"""

import math
from bisect import bisect_left
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balmarket.llm.text import per_text, words
from balmarket.sources.tables import read_table

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening statements of public licences, by label.
TEMPLATES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl-2", "This work is licensed under the GNU General Public License, version 2"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it under the terms of the GNU General Public License"),
    ("lgpl", "Licensed under the GNU Lesser General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl-2", "Subject to the terms of the Mozilla Public License, version 2.0"),
    ("mpl-2", "Licensed under the Mozilla Public License, Version 2.0"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International license"),
    ("cc-by", "Licensed under a Creative Commons Attribution 4.0 International license"),
)
THRESHOLD = 0.8


class Match(NamedTuple):
    """A template's best stretch among overlapping ones, which together reach from ``start`` to ``last``."""

    common: int
    share: float
    label: str
    words: frozenset[bytes]
    start: int
    last: int


def template_word_counts(docs: DataFrame, templates=TEMPLATES, text: str = "text") -> dict[bytes, int]:
    """In how many texts each template word occurs, over all texts; one small row per word reaches the driver."""
    known = {word for _, wording in templates for word in words(wording.encode())}

    def start():
        return lambda texts: {"found": [sorted(known.intersection(words(t))) for t in texts]}

    found = docs.select(F.explode(per_text("found array<binary>", start)(text)["found"]).alias("word"))
    return {bytes(row.word): row["count"] for row in found.groupBy("word").count().collect()}


class TemplateIndex:
    """Prefix index over the templates' word sets, ordered from the globally rarest word."""

    def __init__(self, templates, counts: dict[bytes, int], threshold: float):
        self.templates, self.reach = [], []
        known = {word for _, wording in templates for word in words(wording.encode())}
        self.rank = {w: i for i, w in enumerate(sorted(known, key=lambda w: (counts.get(w, 0), w)))}
        self.prefix: dict[bytes, list[tuple[int, int]]] = {}
        for label, wording in templates:
            ordered = sorted(set(words(wording.encode())), key=self.rank.get)
            need = math.ceil(threshold * len(ordered) - 1e-9)
            for position, word in enumerate(ordered[: len(ordered) - need + 1]):
                self.prefix.setdefault(word, []).append((len(self.templates), position))
            self.templates.append((label, frozenset(ordered), need))
            # Room for another licence between the words, as in "licensed under A or B".
            self.reach.append(2 * len(words(wording.encode())))

    def matches(self, block: list[bytes]) -> dict[str, tuple[int, float]]:
        """Labels whose template the block contains to the threshold, with the words shared and their share of it."""
        held = sorted({w for w in block if w in self.rank}, key=self.rank.get)
        found: dict[str, tuple[int, float]] = {}
        tried = set()
        for at, word in enumerate(held):
            for template, position in self.prefix.get(word, ()):
                label, wording, need = self.templates[template]
                # The first common word: all others come later in both orders.
                if template in tried or 1 + min(len(wording) - position - 1, len(held) - at - 1) < need:
                    continue
                tried.add(template)
                common = len(wording.intersection(held))
                if common >= need:
                    found[label] = max(found.get(label, (0, 0.0)), (common, common / len(wording)))
        return found

    def places(self, tokens: list[bytes]) -> list[Match]:
        """The matches within stretches of the text that no better match explains."""
        possible = self.matches(tokens)
        found = [
            stretches(tokens, label, wording, need, reach)
            for (label, wording, need), reach in zip(self.templates, self.reach) if label in possible
        ]
        return [own for matches in found for own in matches if not any(explained(own, others) for others in found)]


def explained(own: Match, others: list[Match]) -> bool:
    """Whether a better one of a template's matches has the same words at the same place.

    A template's matches never overlap and stand in order, so only those at the place are read.
    """
    for i in range(bisect_left(others, own.start, key=lambda m: m.last), len(others)):
        if others[i].start > own.last:
            return False
        if own[:3] < others[i][:3] and own.words <= others[i].words:
            return True
    return False


def stretches(tokens: list[bytes], label: str, wording: frozenset[bytes], need: int, reach: int) -> list[Match]:
    """Where ``reach`` consecutive words hold at least ``need`` of the wording; overlapping places are one."""
    at = [i for i, word in enumerate(tokens) if word in wording]
    held, first, found = Counter(), 0, []
    for last in at:
        held[tokens[last]] += 1
        while last - at[first] >= reach:
            word = tokens[at[first]]
            held[word] -= 1
            if not held[word]:
                del held[word]
            first += 1
        if len(held) >= need:
            own = Match(len(held), len(held) / len(wording), label, frozenset(held), at[first], last)
            if found and found[-1].last >= own.start:
                before = found.pop()
                own = max(before, own, key=lambda m: m.common)._replace(start=before.start, last=last)
            found.append(own)
    return found


def phrase_places(tokens: list[bytes], phrases: dict[tuple[bytes, ...], str]) -> list[tuple[int, str]]:
    """(start, label) of every place where a phrase's words stand consecutively."""
    held, found = set(tokens), []
    for phrase, label in phrases.items():
        if not held.issuperset(phrase):
            continue
        rare = min(range(len(phrase)), key=lambda i: tokens.count(phrase[i]))
        at = -1
        for _ in range(tokens.count(phrase[rare])):
            at = tokens.index(phrase[rare], at + 1)
            start = at - rare
            if start >= 0 and tuple(tokens[start : start + len(phrase)]) == phrase:
                found.append((start, label))
    return found


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates=TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Adds the struct ``licenses`` to every row, in place of a column of that name.

    Its fields: ``n_words``; ``n_base``, the number of places of a phrase, with
    their least and greatest start in ``first_word`` and ``last_word`` (null
    without one); ``base_labels`` and ``labels``, sorted and comma-joined, the
    latter with the templates' labels too; ``score``, 1 for a phrase and else
    the largest contained share of a matching template, 0 without a match.
    Null and empty texts have no words. Repeated rows are scanned alike.
    """
    counts = template_word_counts(docs, templates, text)
    by_words = {tuple(words(p.encode())): label for p, label in phrases.items()}

    def start():
        index = TemplateIndex(templates, counts, threshold)

        def scan(raw: bytes) -> tuple:
            tokens = words(raw)
            places = phrase_places(tokens, by_words)
            labels: dict[str, float] = {}
            if not index.prefix.keys().isdisjoint(tokens):
                for match in index.places(tokens):
                    labels[match.label] = max(labels.get(match.label, 0.0), match.share)
            starts, base = [s for s, _ in places], {label for _, label in places}
            return (
                len(tokens), len(places), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | labels.keys())),
                1.0 if base else max(labels.values(), default=0.0),
            )

        names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
        return lambda texts: dict(zip(names, map(list, zip(*map(scan, texts)))))

    schema = (
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double"
    )
    return docs.withColumn("licenses", per_text(schema, start)(text))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", "licenses.*")
