"""Finds benchmark passages that occur word for word in training texts.

Each task builds a suffix array over the words of its texts and binary-searches
every suffix of the benchmark items in it. A window is ``WINDOW`` consecutive
words of an item; an item with fewer words is one window as a whole.
"""

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balmarket.llm.text import per_text, spare_name, words
from balmarket.sources.tables import read_table

WINDOW = 10

# Benchmark text searched for in one pass over the texts; a larger benchmark takes more passes.
BLOCK_BYTES = 1 << 20


class TestSuffixes:
    """The distinct windows at which an item's suffixes start, ready for search.

    Words are numbered from 1; 0 stands for every word that no item has, and
    for the end of a text.
    """

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words((text or "").encode())]
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[at : at + window]), set()).add(item)
        self.owners = [sorted(names) for names in owners.values()]
        self.sizes = np.array([len(key) for key in owners], np.int64)
        self.least = int(self.sizes.min()) if owners else 0
        low = np.zeros((len(owners), window), ">u4")
        high = np.full((len(owners), window), 0xFFFFFFFF, ">u4")
        for i, key in enumerate(owners):
            low[i, : len(key)] = high[i, : len(key)] = key
        self.low, self.high = self._keys(low), self._keys(high)

    def _keys(self, rows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(rows).view(f"S{4 * self.window}").ravel()

    def search(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, first word, window) of every occurrence in the texts."""
        ends = np.cumsum([len(t) + 1 for t in texts])
        ids = np.zeros(int(ends[-1]) + self.window, np.uint32)
        for text, end in zip(texts, ends):
            ids[end - 1 - len(text) : end - 1] = np.fromiter(map(self.numbers.get, text, repeat(0)), np.uint32, len(text))
        # A suffix can only match where at least the shortest window's number of known words follow.
        unknown = np.flatnonzero(ids == 0)
        starts = np.flatnonzero(ids)
        starts = starts[unknown[np.searchsorted(unknown, starts)] - starts >= self.least]
        keys = self._keys(np.lib.stride_tricks.sliding_window_view(ids.astype(">u4"), self.window)[starts])
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], starts[order]
        first, after = np.searchsorted(keys, self.low), np.searchsorted(keys, self.high, side="right")
        counts = after - first
        window = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = suffixes[np.repeat(first, counts) + within]
        text = np.searchsorted(ends, at, side="right")
        return text, at - (ends[text] - 1 - np.array([len(t) for t in texts])[text]), window


def _stretches(first: np.ndarray, size: np.ndarray) -> list[dict]:
    """Overlapping or touching word ranges joined, in order."""
    order = np.argsort(first, kind="stable")
    first, after = first[order], np.maximum.accumulate((first + size)[order])
    new = np.flatnonzero(np.r_[True, first[1:] > after[:-1]])
    return [{"first": int(a), "after": int(b)} for a, b in zip(first[new], after[np.r_[new[1:] - 1, len(after) - 1]])]


def _matches(items: list[tuple[str, str]], window: int) -> Column:
    def start():
        suffixes = TestSuffixes(items, window)

        def find(raw: list[bytes]) -> dict:
            texts = [words(t) for t in raw]
            hits: list[list[dict]] = [[] for _ in texts]
            names: list[list[str]] = [[] for _ in texts]
            if suffixes.owners:
                text, first, found = suffixes.search(texts)
                order = np.argsort(text, kind="stable")
                text, first, found = text[order], first[order], found[order]
                cuts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]]) if len(text) else []
                for a, b in zip(cuts, [*cuts[1:], len(text)]):
                    hits[text[a]] = _stretches(first[a:b], suffixes.sizes[found[a:b]])
                    names[text[a]] = sorted({n for w in set(found[a:b].tolist()) for n in suffixes.owners[w]})
            return {"n_words": [len(t) for t in texts], "hits": hits, "items": names}

        return find

    return per_text("n_words bigint, hits array<struct<first bigint, after bigint>>, items array<string>", start)


def benchmark_blocks(benchmark: DataFrame, item: str, text: str, block_bytes: int):
    """The benchmark's (item, text) rows in lists of about ``block_bytes``, one list on the driver at a time."""
    rows = benchmark.select(
        F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.coalesce(text, F.lit("")).alias("text")
    )
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // block_bytes
    for k in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k) if blocks > 1 else rows
        yield [(row.item, row.text) for row in part.distinct().collect()]


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
    into: str = "leaks",
) -> DataFrame:
    """Adds the struct ``leaks`` (or ``into``) to every row of ``docs``, in place of a column of that name.

    Its fields: ``n_words``; ``hits``, the stretches of words (first, after)
    that occurring windows cover, the longest verbatim matches and their
    places; ``n_hit``, the words in them; ``items``, the ids of the items with
    an occurring window, sorted as strings. Null and empty texts have no
    words and match nothing; an empty benchmark leaves every row clean.
    """
    found, parts = docs, []
    for k, items in enumerate(benchmark_blocks(benchmark, item, item_text, block_bytes)):
        parts.append(spare_name(found, f"{into}_{k}"))
        found = found.withColumn(parts[-1], _matches(items, window)(text))
    hits = F.array_sort(F.flatten(F.array(*[F.col(p)["hits"] for p in parts])))
    start = F.struct(F.lit(0).cast("bigint").alias("after"), F.lit(0).cast("bigint").alias("n"))
    n_hit = F.aggregate(
        hits,
        start,
        lambda done, hit: F.struct(
            F.greatest(done["after"], hit["after"]).alias("after"),
            (done["n"] + F.greatest(F.lit(0), hit["after"] - F.greatest(done["after"], hit["first"]))).alias("n"),
        ),
        lambda done: done["n"],
    )
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(p)["items"] for p in parts]))))
    n_words = F.col(parts[0])["n_words"].alias("n_words")
    leaks = F.struct(n_words, hits.alias("hits"), n_hit.alias("n_hit"), items.alias("items"))
    return found.withColumn(into, leaks).drop(*parts)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with their own columns."""
    into = spare_name(docs, "leaks")
    found = find_benchmark(docs, benchmark, into=into, **options)
    return found.where(F.col(into)["n_hit"] == 0).drop(into)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "leaks.n_words",
        "leaks.n_hit",
        F.size("leaks.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"),
        F.col("leaks.hits").alias("hits"),
    )
