"""Formats pairs of a chosen and a rejected conversation for preference training.

The turns that both share from the start are the prompt, rendered once. What
follows in each is a completion: a list of text pieces, each marked whether it
is to be learned. Only what the assistant says, with its end mark, is learned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|", "|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"


def shared_turns(a: Column, b: Column) -> Column:
    """How many turns from the start have the same role and text in both."""
    both = F.least(F.size(a), F.size(b))
    same = F.zip_with(
        F.slice(a, 1, both), F.slice(b, 1, both),
        lambda x, y: x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"]),
    )
    first_other = F.array_position(same, False)
    return F.when(first_other > 0, first_other - 1).otherwise(both).cast("int")


def pieces(turns: Column) -> Column:
    """Each turn as its heading and its content; the assistant's content is marked as learned."""
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(
                    F.concat(F.lit(START), F.coalesce(t["role"], F.lit("")), F.lit(MIDDLE)).alias("text"),
                    F.lit(False).alias("learned"),
                ),
                F.struct(
                    F.concat(F.coalesce(t["text"], F.lit("")), F.lit(END)).alias("text"),
                    t["role"].eqNullSafe(F.lit(LEARNED_ROLE)).alias("learned"),
                ),
            ),
        )
    )


def format_preferences(turns: DataFrame, pair: str = "pair_id") -> DataFrame:
    """One row per pair: (pair, n_shared, prompt, chosen, rejected).

    ``turns`` has a row for each turn of either conversation, with ``chosen``
    (true or false), ``turn``, ``role`` and ``text``. A pair makes one training
    record, so its turns meet in one row; turns sort by number, then role and
    text, and an exact repeat counts once. A missing side has no turns, null
    texts count as empty. Pairs with equal sides have two empty completions.
    Rows with a null side are ignored.
    """
    turn = F.struct(F.col("turn").cast("bigint").alias("turn"), "role", "text")
    sides = {
        name: F.array_sort(F.collect_set(F.when(F.col("chosen") == chosen, turn)))
        for name, chosen in (("a", True), ("b", False))
    }
    grouped = turns.where("chosen IS NOT NULL").groupBy(pair).agg(*(s.alias(name) for name, s in sides.items()))
    grouped = grouped.withColumn("n_shared", shared_turns(F.col("a"), F.col("b")))
    rest = {name: pieces(F.slice(name, F.col("n_shared") + 1, F.size(name) + 1)) for name in sides}
    return grouped.select(
        pair, "n_shared",
        F.array_join(pieces(F.slice("a", 1, F.col("n_shared")))["text"], "").alias("prompt"),
        rest["a"].alias("chosen"), rest["b"].alias("rejected"),
    )
