"""Judges texts by rules that vote or abstain, weighted by how far they can be trusted.

Nobody labels the texts. Expectation-maximisation over all rows' votes finds
how accurate each rule is, and from that every text's probability of good
quality, which decides. Everything that touches a text is a
built-in Spark expression.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balmarket.llm.text import spare_name
from balmarket.sources.tables import read_table

# Each rule's vote from the text's counts: 1 good, -1 poor, 0 abstains.
RULES = {
    "length": "CASE WHEN n_words < 50 THEN -1 WHEN n_words >= 100 THEN 1 ELSE 0 END",
    "symbols": "CASE WHEN n_symbols > 0.1 * n_words THEN -1 WHEN n_symbols <= 0.02 * n_words THEN 1 ELSE 0 END",
    "repeated_lines": "CASE WHEN n_dup_lines > 0.5 * n_lines THEN -1 WHEN n_dup_lines = 0 THEN 1 ELSE 0 END",
    "repeated_words": (
        "CASE WHEN n_repeat_words > 0.3 * n_words THEN -1 WHEN n_repeat_words <= 0.1 * n_words THEN 1 ELSE 0 END"
    ),
    "capitals": "CASE WHEN n_capitals > 0.3 * word_chars THEN -1 WHEN n_capitals <= 0.1 * word_chars THEN 1 ELSE 0 END",
    "word_size": (
        "CASE WHEN word_chars < 2 * n_words OR word_chars > 15 * n_words THEN -1 "
        "WHEN word_chars BETWEEN 3 * n_words AND 10 * n_words THEN 1 ELSE 0 END"
    ),
}

# Before any data: the share of good texts, and how often a rule casts each vote on good and on poor texts.
# A poor text mostly fails a single rule; a good one hardly fails any.
# They weigh as much as this share of the texts, which keeps a vote's meaning when other rules agree on something else.
PRIOR_GOOD = 0.8
PRIOR = {True: {1: 0.9, 0: 0.095, -1: 0.005}, False: {1: 0.7, 0: 0.1, -1: 0.2}}
PRIOR_SHARE = 1.0
ROUNDS = 50

# A text is kept unless its votes make it less likely to be good than a text without any.
KEEP_FROM = PRIOR_GOOD

# A-Z and the capital letters of Latin-1.
CAPITALS = "".join(map(chr, [*range(65, 91), *range(192, 215), *range(216, 223)]))
BLANKS = " \t\n\x0b\x0c\r"


def _bind(value, use):
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _occurrences(value, letters: str):
    """How many of the value's characters are among ``letters``."""
    return F.length(value) - F.length(F.translate(value, letters, ""))


def _repeat_words(words, n_words):
    """Words inside three-word windows that occur twice or more in the text."""
    hashed = F.transform(
        F.sequence(F.lit(1), n_words - 2),
        lambda i: F.struct(
            F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)).alias("window"), i.alias("at")
        ),
    )

    def starts(ordered):
        """First words of repeated windows: in order of hash, equal windows are neighbours."""
        repeated = F.filter(
            F.transform(
                ordered,
                lambda own, i: F.when(
                    F.coalesce(F.get(ordered, i - 1)["window"] == own["window"], F.lit(False))
                    | F.coalesce(F.get(ordered, i + 1)["window"] == own["window"], F.lit(False)),
                    own["at"],
                ),
            ),
            lambda at: at.isNotNull(),
        )
        return F.sort_array(repeated)

    def covered(at):
        """Each window adds the words that the one before it did not cover."""
        return F.aggregate(
            at,
            F.struct(F.lit(-2).alias("last"), F.lit(0).cast("bigint").alias("n")),
            lambda done, i: F.struct(i.alias("last"), (done["n"] + F.least(F.lit(3), i - done["last"])).alias("n")),
            lambda done: done["n"],
        )

    counted = _bind(F.sort_array(hashed), lambda ordered: covered(starts(ordered)))
    return F.when(n_words >= 3, counted).otherwise(0).cast("bigint")


def text_counts(text: str):
    """A struct of the counts that the rules vote on; a null text has no words."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.translate(line, BLANKS, "")) > 0)
    words = F.filter(F.split(whole, "[\\x20\\x09-\\x0D]+"), lambda word: word != "")
    line_counts = _bind(
        lines,
        lambda own: F.struct(
            F.size(own).cast("bigint").alias("n_lines"),
            (F.size(own) - F.size(F.array_distinct(own))).cast("bigint").alias("n_dup_lines"),
        ),
    )
    word_counts = _bind(
        words,
        lambda own: F.struct(
            F.size(own).cast("bigint").alias("n_words"), _repeat_words(own, F.size(own)).alias("n_repeat_words")
        ),
    )
    return F.struct(
        F.length(F.translate(whole, BLANKS, "")).cast("bigint").alias("word_chars"),
        _occurrences(whole, "#*$%&|<>").cast("bigint").alias("n_symbols"),
        _occurrences(whole, CAPITALS).cast("bigint").alias("n_capitals"),
        line_counts.alias("lines"),
        word_counts.alias("words"),
    )


def vote_weights(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[dict[int, float]]]:
    """Log-odds of good quality before any vote, and by rule what each vote adds to them.

    Expectation-maximisation over how often each pattern of votes occurs finds
    how often a rule casts each vote on good and on poor texts; rules count as
    independent given a text's quality. There are at most 3 ** rules patterns,
    whatever the number of texts.
    """
    rules = len(patterns[0][0]) if patterns else len(RULES)
    base = math.log(PRIOR_GOOD / (1 - PRIOR_GOOD))
    weights = [{vote: math.log(PRIOR[True][vote] / PRIOR[False][vote]) for vote in (-1, 0, 1)} for _ in range(rules)]
    total = sum(n for _, n in patterns)
    prior = PRIOR_SHARE * total
    for _ in range(ROUNDS if total else 0):
        chances = [good_chance(votes, base, weights) for votes, _ in patterns]
        expected = sum(n * chance for (_, n), chance in zip(patterns, chances))
        good = (expected + PRIOR_GOOD * prior) / (total + prior)
        base = math.log(good / (1 - good))
        for k in range(rules):
            cast = {quality: {v: p * prior for v, p in PRIOR[quality].items()} for quality in (True, False)}
            for (votes, n), chance in zip(patterns, chances):
                cast[True][votes[k]] += n * chance
                cast[False][votes[k]] += n * (1 - chance)
            sums = {quality: sum(cast[quality].values()) for quality in cast}
            weights[k] = {v: math.log(cast[True][v] / sums[True] * sums[False] / cast[False][v]) for v in (-1, 0, 1)}
    return base, weights


def good_chance(votes: tuple[int, ...], base: float, weights: list[dict[int, float]]) -> float:
    """Probability of good quality given a pattern of votes."""
    odds = base + sum(weight[vote] for vote, weight in zip(votes, weights))
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def vote_on_quality(docs: DataFrame, id: str = "doc_id", text: str = "text", rules: dict[str, str] = RULES) -> DataFrame:
    """(id, counts, a vote per rule, quality) for each row of ``docs``; ``quality`` is a probability.

    Repeated rows vote alike and each counts. Null, empty and blank texts have
    no words and get what the rules make of that.
    """
    name = spare_name(docs, "counts")
    counts = docs.select(F.col(id).alias("id"), text_counts(text).alias(name))
    counts = counts.select("id", f"{name}.*").select("*", "lines.*", "words.*").drop("lines", "words")
    votes = [F.expr(rule).cast("int").alias(f"vote_{rule_name}") for rule_name, rule in rules.items()]
    voted = counts.select("*", *votes).checkpoint()
    columns = [f"vote_{rule_name}" for rule_name in rules]
    patterns = [(tuple(row)[:-1], row["count"]) for row in voted.groupBy(*columns).count().collect()]
    base, weights = vote_weights(sorted(patterns))
    odds = F.lit(base)
    for column, weight in zip(columns, weights):
        odds = odds + F.when(F.col(column) > 0, weight[1]).when(F.col(column) < 0, weight[-1]).otherwise(weight[0])
    return voted.withColumn("quality", 1 / (1 + F.exp(-odds)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, its quality by the rules' vote, and whether to keep it.

    Texts under 50 words, or with more than half of their words in repeated
    three-word windows, are never kept.
    """
    voted = vote_on_quality(read_table(spark, folder, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return voted.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= KEEP_FROM)).alias("kept"), "quality",
    )
