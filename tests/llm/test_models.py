"""Toxicity, quality votes, graded quality, preferences, near copies and encoding. All texts are made up."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from balmarket.llm import bpe, graded_quality, near_duplicates, preferences, quality_votes, toxicity
from balmarket.llm.components import connected_components
from balmarket.llm.labelled import fitted, held_out
from balmarket.llm.text import words


def table(spark, texts, first=0):
    return spark.createDataFrame(list(enumerate(texts, first)), "doc_id bigint, text string")


def prose(n, seed):
    return " ".join(random.Random(seed).choices([a + b + c for a in "bdgk" for b in "aeiou" for c in "lmnrst"], k=n))


def test_toxicity_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    found = toxicity.document_toxicity(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = found.where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    wrong = Counter(r.toxic for r in rows if r.predicted != r.toxic)
    total = Counter(r.toxic for r in rows)
    assert wrong[0] <= 0.01 * total[0] and wrong[1] <= 0.15 * total[1]


def test_toxicity_grammar_marks_clauses():
    lexicon, machine = toxicity.Lexicon({}), toxicity.grammar()
    texts = [b"You are an idiot. Fine", b"he is not, not stupid", b"they said: idiot", b"", b"a fine day"]
    found = toxicity.outcomes(texts, lexicon, machine)
    assert [dict(f) for f in found] == [{"I+aimed": 1}, {"I+aimed+negated": 1}, {"I": 1}, {}, {}]


def test_single_words_do_not_decide(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    stems, weights = fitted(toxicity.train, docs, labels, rows=toxicity.TRAINING_ROWS)
    harmless = [
        b"take out the trash", b"the loser paid the bill", b"he is not stupid", b"the file path is wrong",
        b"She wrote that he called him a moron", b"a pathology report", b"he never said you are stupid",
    ]
    toxic = [b"I will kill you", b"you are a moron", b"We will hurt you badly", b"you pathetic idiot"]
    found = toxicity.outcomes(harmless + toxic, toxicity.Lexicon(stems), toxicity.grammar(), weights)
    odds = toxicity.outcome_matrix(found) @ weights[:-1] + weights[-1]
    limit = math.log(toxicity.PREDICTED_FROM / (1 - toxicity.PREDICTED_FROM))
    assert (odds > limit).tolist() == [False] * len(harmless) + [True] * len(toxic)


def test_long_texts_take_part_in_training(spark):
    docs = table(spark, ["word " * 20_000, "short", None])
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 1)], "doc_id bigint, toxic int")
    assert fitted(lambda sample: {len(text) for text, _ in sample}, docs, labels) == {100_000, 5}


def test_slurs_of_one_passage_count_alike_in_a_long_text():
    lexicon = toxicity.Lexicon({("S", 8): toxicity.stem_codes([b"blorbish"]).tolist()})
    passage, rest = b"you blorbish " * 30, b"calm words " * 5000
    texts = [passage, rest + passage + rest, b"blorbish " + rest + b"blorbish"]
    found = toxicity.outcomes(texts, lexicon, toxicity.grammar())
    assert [dict(f) for f in found] == [{"S+aimed": 30}, {"S+aimed": 30}, {"S": 1}]


def test_toxicity_without_labels_or_rows(spark):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    docs = table(spark, ["you idiot", "hello", "", None])
    scores = [r.toxicity for r in toxicity.score_toxicity(docs, labels).orderBy("doc_id").collect()]
    assert scores[0] > 0.3 > max(scores[1:])
    assert toxicity.drop_toxic(docs.where("doc_id < 0"), labels).columns == docs.columns


def plain_counts(text):
    own = re.findall("[^\x20\x09-\x0d]+", text or "")
    times, inside = Counter(zip(own, own[1:], own[2:])), set()
    for k in range(len(own) - 2):
        if times[tuple(own[k : k + 3])] > 1:
            inside |= {k, k + 1, k + 2}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(inside)


def test_quality_counts_equal_plain_reading(spark):
    random.seed(2)
    texts = ["".join(random.choices("ab \n\t#", k=random.randint(0, 80))) for _ in range(300)] + [None, "", "\x0b \r", "é a b é a b"]
    rows = quality_votes.vote_on_quality(table(spark, texts)).orderBy("id").collect()
    got = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows]
    assert got == [plain_counts(t) for t in texts]
    assert quality_votes.vote_on_quality(table(spark, texts).where("doc_id < 0")).count() == 0


def test_votes_tell_good_from_poor():
    good, poor = ((1, 1, 1), 900), ((1, -1, 1), 100)
    base, weights = quality_votes.vote_weights([good, poor])
    assert quality_votes.good_chance(good[0], base, weights) > 0.8 > quality_votes.good_chance(poor[0], base, weights)


def test_graded_quality_orders_grades(spark):
    texts = [t for i in range(120) for t in (prose(60, i).upper() + "!!!", prose(60, i) + " 1 2 3 4 5 6 7", prose(60, i))]
    docs = table(spark, [*texts, "", None])
    grades = spark.createDataFrame([(i, i % 3) for i in range(300)], "doc_id bigint, grade int")
    rows = graded_quality.grade_texts(docs, grades).orderBy("doc_id").collect()
    means = [np.mean([r.quality.expected_grade for r in rows[300:360] if r.doc_id % 3 == g]) for g in range(3)]
    assert means[0] < 0.5 < means[1] < 1.5 < means[2]
    assert rows[-1].quality == rows[-2].quality


def test_each_grade_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = graded_quality.ratings(spark.read.parquet(f"{folder}/labels.parquet")).where(held_out("doc_id"))
    found = graded_quality.document_grades(spark, folder).join(labels.where("grade IS NOT NULL"), "doc_id").collect()
    total = Counter(r.grade for r in found)
    right = Counter(r.grade for r in found if round(r.expected_grade) == r.grade)
    assert all(right[g] > 0.5 * total[g] for g in graded_quality.GRADES), (right, total)


def test_preferences_share_their_prompt(spark):
    rows = [
        (1, True, 0, "user", "hi"), (1, False, 0, "user", "hi"), (1, False, 0, "user", "hi"),
        (1, True, 1, "assistant", "good"), (1, False, 1, "assistant", "bad"), (1, False, 2, "user", None),
        (2, True, 0, "user", "same"), (2, False, 0, "user", "same"), (3, True, 0, None, "alone"),
    ]
    turns = spark.createDataFrame(rows, "pair_id int, chosen boolean, turn int, role string, text string")
    found = preferences.format_preferences(turns).orderBy("pair_id").collect()
    assert [r.n_shared for r in found] == [1, 1, 0]
    assert found[0].prompt == "<|user|>\nhi<|end|>\n"
    assert [tuple(p) for p in found[0].chosen] == [("<|assistant|>\n", False), ("good<|end|>\n", True)]
    assert [p.text for p in found[0].rejected if p.learned] == ["bad<|end|>\n"]
    assert (found[1].chosen, found[1].rejected, found[2].rejected) == ([], [], [])


def test_preferences_equal_a_plain_reading(spark):
    rng, rows, pairs = random.Random(6), [], {}
    for pair in range(60):
        shared = [(rng.choice("ua"), rng.choice("xyz")) for _ in range(rng.randint(0, 3))]
        pairs[pair] = [shared + [(rng.choice("ua"), rng.choice("xy")) for _ in range(rng.randint(1, 3))] for _ in "ab"]
        rows += [(pair, side == 0, i, *turn) for side in (0, 1) for i, turn in enumerate(pairs[pair][side])]
    turns = spark.createDataFrame(rows, "pair_id int, chosen boolean, turn int, role string, text string")
    found = preferences.format_preferences(turns).collect()
    assert len(found) == len(pairs)
    for row in found:
        sides = pairs[row.pair_id]
        same = 0
        while same < min(map(len, sides)) and sides[0][same] == sides[1][same]:
            same += 1
        written = ["".join(f"<|{role}|>\n{text}<|end|>\n" for role, text in part) for part in (sides[0][:same], sides[0], sides[1])]
        assert (row.n_shared, row.prompt) == (same, written[0])
        assert [row.prompt + "".join(p.text for p in side) for side in (row.chosen, row.rejected)] == written[1:]


def shingles(text):
    own = words((text or "").encode())
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_near_copies_equal_brute_force(spark):
    texts = []
    for family in range(25):
        base = prose(150, family).split()
        for copy in range(5):
            edited, change = list(base), random.Random(100 * family + copy)
            for at in change.sample(range(150), copy):
                edited[at] = f"new{copy}{at}"
            texts.append(" ".join(edited))
    texts += [texts[0], texts[0].upper(), "", None, "!!", "one two", "One, two!", "three"]
    docs = table(spark, texts).selectExpr("*", "'x' AS row")
    found = {r.id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    assert found == {i: root(i) for i in range(len(texts))}
    kept = near_duplicates.drop_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    # Rows without words all stay, but for exact repeats.
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(found.values()))


def test_near_copies_within_a_family_of_one_template(spark):
    # All pages share three quarters of their windows; only page i and page i + 100 are similar enough.
    page = lambda i: " ".join([prose(88, 1), prose(10, 1000 + i % 100), prose(15, 2000 + i), prose(87, 2)])
    found = {r.id: r.class_id for r in near_duplicates.near_duplicates(table(spark, map(page, range(200)))).collect()}
    assert found == {i: i % 100 for i in range(200)}


def test_components_of_a_long_chain(spark):
    order = random.Random(4).sample(range(200), 200)
    links = spark.createDataFrame([*zip(order, order[1:]), (900, 901)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {i: 0 for i in range(200)} | {900: 900, 901: 900}


def test_components_of_a_small_graph_take_few_files(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 600, 2)], "a bigint, b bigint")
    changed = {"spark.sql.shuffle.partitions": "100", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        found = connected_components(links, "a", "b")
        assert found.count() == 600 and len(found.inputFiles()) == 1
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


VOCABULARY = bpe.Vocabulary(bpe.read_definition())
LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("aab  \n't　")))))
def test_encoding_equals_the_library(texts):
    texts += ["a<|endoftext|><|endoftext|> b", "a" * 999, " \n x", ""]
    ids = [np.frombuffer(p, "<u4").tolist() for p in bpe.Encoder(VOCABULARY).encode(texts)]
    assert ids == [e.ids for e in LIBRARY.encode_batch(texts, add_special_tokens=False)]


def test_encoding_round_trip(spark):
    texts = ["héllo  wörld\n", "", None, "x" * 5000, "日本語 🤖"]
    definition = bpe.read_definition()
    tokens = bpe.encode_texts(table(spark, texts), definition).drop("text")
    assert [r.text for r in bpe.decode_tokens(tokens, definition).orderBy("doc_id").collect()] == [t or "" for t in texts]
