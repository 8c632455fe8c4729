"""Address rules, licence scan, personal data and benchmark search against plain readings of their rules.

All texts, addresses and numbers are made up for the tests.
"""

import random
import re

import pytest

from balmarket.llm import decontaminate, license_scan, personal_data, url_rules
from balmarket.llm.text import words

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("https://WWW.Example.NET/en/a?x=/de/", "www.example.net", "/en/a", "example.net/en/", "allow"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://a.example.com/de/1#x", "a.example.com", "/de/1", "example.com/de/", "block"),
        ("http://badexample.com/de/1", "badexample.com", "/de/1", None, "allow"),
        ("http://x.org/fr/", "x.org", "/fr/", "org/fr/", "allow"),
        ("http://example.net?q", "example.net", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_url_verdicts(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "other")], "page_id int, url string, rule string")
    found = url_rules.judge_urls(pages, url_rules.RULES).first()
    assert (found.host, found.path, found.rule, found.verdict) == (host, path, rule, verdict)


def test_url_rule_that_ends_inside_a_segment():
    trie = url_rules.Trie(["a.com/en", "a.com/en/x"])
    assert trie.longest("a.com", "/english") == "a.com/en"
    assert trie.longest("b.a.com", "/en/xy") == "a.com/en/x"
    assert trie.longest("a.com", "/de") is None


def test_url_rules_against_every_rule_in_turn(spark):
    rng = random.Random(3)

    def host():
        return ".".join(rng.choices("ab", k=rng.randint(1, 4)))

    def path():
        return "".join(rng.choices("/xy", k=rng.randint(0, 5)))

    rules = {f"{host()}/{path()}": rng.choice(["allow", "block"]) for _ in range(40)}
    urls = [f"http://{host()}/{path()}" for _ in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = url_rules.judge_urls(pages, rules, default="none").collect()
    assert len(found) == len(urls) and sum(r.rule is not None for r in found) > 50
    for row in found:
        fitting = [
            rule for rule in rules for h, _, p in [rule.partition("/")]
            if f".{row.host}".endswith(f".{h}") and row.path.startswith(f"/{p}")
        ]
        best = max(fitting, key=lambda rule: (len(rule), rule.find("/")), default=None)
        assert (row.rule, row.verdict) == (best, rules.get(best, "none"))
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, {}).collect()} == {"allow"}


def test_overlapping_licenses_are_compared_as_if_all_were():
    rng = random.Random(4)
    known = sorted({w for _, wording in license_scan.TEMPLATES for w in license_scan.words(wording.encode())})
    index = license_scan.TemplateIndex(license_scan.TEMPLATES, {}, license_scan.THRESHOLD)
    dropped = 0
    for _ in range(30):
        tokens = []
        for _, wording in rng.choices(license_scan.TEMPLATES, k=12):
            tokens += license_scan.words(wording.encode()) + rng.choices(known, k=rng.randint(0, 3)) + [b"x"] * rng.randint(0, 9)
        every = [
            m for (label, wording, need), reach in zip(index.templates, index.reach)
            for m in license_scan.stretches(tokens, label, wording, need, reach)
        ]
        kept = [
            own for own in every
            if not any(own[:3] < m[:3] and own.words <= m.words and own.start <= m.last and m.start <= own.last for m in every)
        ]
        assert index.places(tokens) == kept
        dropped += len(every) - len(kept)
    assert dropped


def test_licenses(spark):
    texts = [
        "Released under the MIT License. Then released under the mit license again",
        "Licensed under the Apache License, Version 2.0.",
        "This work is licensed under the GNU General Public License, version 3.",
        "cc by\nnc and nothing else",
        "the mit license under a general version of this work",
        "", None, "x " * 50_000, "Licensed under CC BY-SA 4.0", "Licensed under CC BY 4.0",
        "Licensed under the GNU Lesser General Public License.",
    ]
    rows = license_scan.scan_licenses(table(spark, texts)).orderBy("doc_id").select("licenses.*").collect()
    assert tuple(rows[0])[:5] == (12, 2, 1, 7, "mit")
    assert (rows[1].base_labels, rows[1].labels, rows[1].first_word) == ("apache-2", "apache-2", 3)
    assert (rows[2].base_labels, rows[2].labels) == ("", "gpl-3") and 0.8 <= rows[2].score <= 1
    assert rows[3].base_labels == "cc-by-nc"
    assert [tuple(r)[1:] for r in rows[5:8]] == [(0, None, None, "", "", 0.0)] * 3
    assert [r.labels for r in rows[8:]] == ["cc-by-sa", "cc-by", "lgpl"]
    assert rows[4].n_base == 0 and rows[4].labels == ""


def found_labels(text):
    index = license_scan.TemplateIndex(license_scan.TEMPLATES, {}, license_scan.THRESHOLD)
    return sorted({m.label for m in index.places(words(text.encode()))})


def test_license_wording_over_several_lines():
    gpl = "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License"
    bsd = " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that"
    assert (found_labels(gpl), found_labels(bsd)) == (["gpl"], ["bsd"])
    assert found_labels(" and then some more of the same ".join(gpl.split())) == []


def test_every_license_of_a_sentence_counts():
    both = "Licensed under the GNU Lesser General Public License or the Mozilla Public License, Version 2.0"
    assert found_labels(both) == ["lgpl", "mpl-2"]
    assert found_labels("Licensed under the Mozilla Public License, Version 2.0") == ["mpl-2"]
    assert found_labels("This work is licensed under the GNU General Public License, version 2 or version 3") == ["gpl-2", "gpl-3"]


def test_template_index_finds_all_sentences_over_the_threshold():
    random.seed(5)
    vocabulary = [b"w%d" % i for i in range(12)]
    templates = [(str(i), b" ".join(random.sample(vocabulary, 6)).decode()) for i in range(8)]
    counts = {w: random.randint(0, 9) for w in vocabulary}
    index = license_scan.TemplateIndex(templates, counts, 0.7)
    for _ in range(500):
        block = random.choices(vocabulary, k=random.randint(0, 14))
        expected = {}
        for label, wording in templates:
            own = set(words(wording.encode()))
            if len(own & set(block)) / len(own) >= 0.7:
                expected[label] = len(own & set(block)), len(own & set(block)) / len(own)
        assert index.matches(block) == expected


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, rule in PLAIN.items():
        for match in re.finditer(rule, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                (kind == "ip" and max(map(int, match[0].split("."))) > 255)
                or (kind == "card" and not (14 <= len(digits) <= 19 and personal_data.luhn(digits)))
                or (kind == "phone" and not 10 <= len(digits) <= 15)
            ):
                continue
            found.append((*match.span(), kind))
    return sorted(found, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_personal_data_rules_equal_plain_expressions():
    random.seed(3)
    texts = ["".join(random.choices("a.b@-1 2+3(4)5_67890.@", k=random.randint(0, 60))) for _ in range(4000)]
    texts += ["4111 1111 1111 1111", "a@b.c@d.e", "a@b.c_x@d.e", "1" * 3000]
    assert [t for t in texts if plain_spans(t) != personal_data.ruled_spans(t)] == []


def test_personal_data_is_found_and_masked(spark):
    texts = [
        'é mail jo@mail.example.com, token = "9a86d081884c7d659a2feaa0c55ad015a3bf4f1c"', "call +1 (212) 555-0147 now",
        "in 2024 there were 12 pages", "", None,
    ]
    docs = table(spark, texts)
    found = [r.personal for r in personal_data.find_personal_data(docs).orderBy("doc_id").collect()]
    assert [(s.kind, texts[0][s.start : s.end]) for s in found[0].spans] == [
        ("email", "jo@mail.example.com"), ("secret", "9a86d081884c7d659a2feaa0c55ad015a3bf4f1c"),
    ]
    assert [len(f.base) for f in found] == [1, 1, 0, 0, 0]
    masked = [r.text for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked == ['é mail <EMAIL>, token = "<SECRET>"', "call <PHONE> now", *texts[2:]]


def test_personal_data_in_long_words_and_in_letters_alone():
    # Secrets and addresses made up for the test.
    key = "7c4a8d09ca3762af61e59520943dc26494f8941b"
    record = '{"rows":[' + ",".join(f'"cell{i}"' for i in range(100)) + f'],"token":"{key}"' + "}"
    texts = [record, "the password: bluemountainsky works", "ask sam at shop dot example", "password: none", "look at the map"]
    found = personal_data.all_spans([t.encode() for t in texts], personal_data.train())
    assert [[(kind, text[a:b]) for a, b, kind in spans] for text, _, spans in found[:3]] == [
        [("secret", key)], [("secret", "bluemountainsky")], [("email", "sam at shop dot example")],
    ]
    assert [spans for _, _, spans in found[3:]] == [[], []]


def benchmark_hits(text, items, window=10):
    own, hit, names = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)})), set(), set()
    for name, item in items:
        test = WORD.findall((item or "").lower())
        size = min(window, len(test))
        for at in range(len(test) - size + 1 if test else 0):
            for place in range(len(own) - size + 1):
                if own[place : place + size] == test[at : at + size]:
                    hit |= set(range(place, place + size))
                    names.add(str(name))
    return len(own), len(hit), sorted(names)


@pytest.mark.parametrize("block_bytes", [40, 1 << 20])
def test_benchmark_search_equals_brute_force(spark, block_bytes):
    random.seed(8)
    text = lambda n: " ".join(random.choices("ab", k=n))
    items = [(i, text(n)) for i, n in enumerate([3, 12, 14, 14, 25, 10])] + [(7, ""), (8, None), (1, "b A, b")]
    texts = [text(n) for n in (0, 2, 9, 30, 30, 80)] + [None, "!!", "x " * 40 + items[4][1].upper(), "c\0a b"]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    docs = table(spark, texts).selectExpr("*", "1 AS leaks")
    found = decontaminate.find_benchmark(docs, benchmark, block_bytes=block_bytes).orderBy("doc_id").collect()
    assert [(r.leaks.n_words, r.leaks.n_hit, r.leaks["items"]) for r in found] == [benchmark_hits(t, items) for t in texts]
    clean = decontaminate.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, t in enumerate(texts) if not benchmark_hits(t, items)[1]}


def test_empty_tables(spark):
    docs, benchmark = table(spark, ["a b"]), spark.createDataFrame([], "item_id int, text string")
    assert decontaminate.drop_contaminated(docs, benchmark).count() == 1
    none = docs.where("doc_id < 0")
    assert decontaminate.find_benchmark(none, docs.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
    assert personal_data.mask_personal_data(none).count() == 0
