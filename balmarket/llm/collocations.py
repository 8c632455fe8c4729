"""Phrases whose words occur together more often than chance has it.

Every place in a text is a suffix: the words from there to the end of its
piece. All suffixes with the same leading words are brought to one task,
which sorts them by three-way quicksort, one word at a time. A part whose
words are all equal so far is a phrase, and its size is the phrase's count; a
part smaller than the least count is abandoned unsorted.

Very common words would gather too many suffixes. Such words do not decide
where a suffix goes; the first other word among the leading ones does. Phrases
of common words alone are counted where they stand, and the counts added up.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balmarket.llm.stored import stored
from balmarket.sources.tables import read_table

MOST_WORDS = 5
AT_LEAST = 100
PER_LANGUAGE = 2000

# A task turns so many bytes of text into words at a time.
CHUNK = 4 << 20
# Suffixes that one sorting task gets, about.
PER_ROUTE = 2_000_000
# A word is common from this share of all words on, and from this count on in any case.
COMMON_SHARE, COMMON_COUNT = 0.005, 4_000_000
# The most frequent words travel as numbers of two bytes, all others as their hash.
SHORT_CODES = 65_000
# Fixed size of the filter that tells rare words; the more frequent words there are, the fewer rare ones it finds.
FILTER_BITS = 24

BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
KIND = np.array([2 if c in BREAKS else 1 if c in BLANKS else 0 for c in range(256)], np.uint8)

# A word's hash is a sum of its bytes' codes times powers of an odd number, all modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
CODES = np.random.default_rng(1).integers(1, 1 << 64, 256, np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class Words:
    """Splits texts into words of pieces, and gives each word a hash."""

    def __init__(self):
        self.up, self.down = _powers(BASE, CHUNK + 1), _powers(pow(BASE, -1, 1 << 64), CHUNK + 1)

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end, hash and piece number of every word; no hash is 0."""
        if len(text) >= len(self.up):
            self.up, self.down = _powers(BASE, len(text) + 1), _powers(pow(BASE, -1, 1 << 64), len(text) + 1)
        raw = np.frombuffer(text, np.uint8)
        kind = KIND[raw]
        edges = np.flatnonzero(np.diff((kind == 0).view(np.int8), prepend=0, append=0))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(CODES[raw] * self.up[: len(raw)], out=sums[1:])
        hashes = mixed((sums[ends] - sums[starts]) * self.down[starts])
        return starts, ends, np.maximum(hashes, 1), np.cumsum(kind == 2, dtype=np.int32)[starts]


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Spreads the numbers' bits; different numbers stay different."""
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return numbers ^ (numbers >> np.uint64(32))


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """The batch's lower-cased texts by language, in parts of about ``CHUNK`` bytes that end at the end of a piece."""
    table = pa.Table.from_batches([batch])
    for language in table["lang"].unique().to_pylist():
        texts = table.filter(pa.compute.equal(table["lang"], language))["text"].cast(pa.binary())
        waiting: list[bytes] = []
        size = 0
        for scalar in texts:
            text = scalar.as_py().translate(LOWER)
            at = 0
            while len(text) - at > CHUNK:
                cut = max(text.rfind(b, at, at + CHUNK) for b in (b"\n", b".", b","))
                cut = cut if cut >= at else next((i for i in range(at + CHUNK, len(text)) if text[i] in BREAKS), len(text))
                yield language, text[at:cut]
                at = cut + 1
            waiting.append(text[at:])
            size += len(text) - at
            if size > CHUNK:
                yield language, b"\n".join(waiting)
                waiting, size = [], 0
        if waiting:
            yield language, b"\n".join(waiting)


class Codes:
    """Packs columns of word hashes; ``usual`` words take two bytes before compression."""

    def __init__(self, usual: np.ndarray):
        order = np.argsort(usual)
        self.hashes, self.numbers = usual[order], (order + 1).astype(np.uint16)
        # 0 stands for no word, and the number behind the last for any other word.
        self.usual, self.other = np.concatenate([[np.uint64(0)], usual]), np.uint16(len(usual) + 1)

    def short(self, words: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.where(words == 0, 0, self.other).astype(np.uint16)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(words == 0, 0, np.where(self.hashes[at] == words, self.numbers[at], self.other)).astype(np.uint16)

    def pack(self, words: np.ndarray, short: np.ndarray, weights: np.ndarray) -> bytes:
        # High and low bytes apart: each kind repeats more than their mix.
        planes = np.stack([short >> 8, short & 255]).astype(np.uint8)
        raw = weights.astype("<i8").tobytes() + planes.tobytes() + words[short == self.other].tobytes()
        return struct.pack("<q", len(raw)) + pa.compress(raw, "zstd", asbytes=True)

    def unpack(self, code: bytes, n: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
        (size,) = struct.unpack_from("<q", code)
        raw = pa.decompress(code[8:], size, "zstd", asbytes=True)
        planes = np.frombuffer(raw, np.uint8, 2 * depth * n, 8 * n).reshape(2, depth, n).astype(np.uint16)
        short = (planes[0] << 8) + planes[1]
        words = np.append(self.usual, np.uint64(0))[short]
        words[short == self.other] = np.frombuffer(raw, np.uint64, offset=(8 + 2 * depth) * n)
        return words, np.frombuffer(raw, "<i8", n)


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, hash, word, n) for every word of ``docs`` (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Words()
        for batch in batches:
            for language, text in by_language(batch):
                starts, ends, hashes, _ = split(text)
                found, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                words = [text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([language] * len(found), pa.string()), "hash": found.view(np.int64),
                    "word": pa.array(words, pa.binary()).cast(pa.string()), "n": counts,
                })

    table = docs.mapInArrow(count, "lang string, hash bigint, word string, n bigint")
    return table.groupBy("lang", "hash", "word").agg(F.sum("n").alias("n"))


def sort_suffixes(words: np.ndarray, weights: np.ndarray, at_least: int) -> Iterator[tuple[np.ndarray, int]]:
    """Phrases of two words or more and their counts, by three-way quicksort of pointers to suffixes.

    ``words[d]`` holds every suffix's word at depth d, 0 behind its end.
    """
    parts = [(np.arange(len(weights)), 0)]
    while parts:
        at, depth = parts.pop()
        if weights[at].sum() < at_least:
            continue
        column = words[depth][at]
        pivot = column[len(column) // 2]
        less = column < pivot
        equal = column == pivot
        if not equal.all():
            parts += [(at[less], depth), (at[~(less | equal)], depth)]
            at = at[equal]
        count = int(weights[at].sum())
        if pivot and count >= at_least:
            if depth:
                yield words[: depth + 1, at[0]], count
            if depth + 1 < len(words):
                parts.append((at, depth + 1))


def count_phrases(docs: DataFrame, frequent: DataFrame, total: int, most_words: int, at_least: int) -> DataFrame:
    """(lang, phrase, n) for all phrases of 2 to ``most_words`` words with a count of ``at_least``; words are hashes."""
    spark = docs.sparkSession
    slots = frequent.select((F.col("hash").bitwiseAND((1 << FILTER_BITS) - 1)).cast("int").alias("slot")).distinct()
    may_count = np.zeros(1 << FILTER_BITS, bool)
    may_count[slots.toArrow()["slot"].to_numpy()] = True
    limit = max(min(COMMON_COUNT, int(COMMON_SHARE * total)), at_least)
    # At most total / limit words.
    common = np.sort(frequent.where(F.col("n") > limit).select("hash").distinct().toArrow()["hash"].to_numpy().view(np.uint64))
    usual = frequent.groupBy("hash").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "hash").limit(SHORT_CODES)
    usual = usual.toArrow()["hash"].to_numpy().view(np.uint64)
    shared = spark.sparkContext.broadcast((np.packbits(may_count), common, usual))
    routes = np.uint64(total // PER_ROUTE + 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, common, usual = shared.value
        may_count = np.unpackbits(bits).astype(bool)
        codes = Codes(usual)
        split = Words()
        for batch in batches:
            for language, text in by_language(batch):
                _, _, hashes, pieces = split(text)
                yield from messages(language, *suffixes(hashes, pieces, may_count), common, codes)

    def suffixes(hashes, pieces, may_count) -> tuple[np.ndarray, np.ndarray]:
        """Distinct suffixes of two words or more with their counts; each ends before the first rare word."""
        keep = may_count[hashes & np.uint64((1 << FILTER_BITS) - 1)]
        padded = np.concatenate([np.where(keep, hashes, 0), np.zeros(most_words, np.uint64)])
        piece = np.concatenate([pieces, np.full(most_words, -1, pieces.dtype)])
        n = len(hashes)
        words = np.zeros((most_words, n), np.uint64)
        goes_on = np.ones(n, bool)
        for d in range(most_words):
            goes_on &= (padded[d : d + n] != 0) & (piece[d : d + n] == pieces)
            words[d] = np.where(goes_on, padded[d : d + n], 0)
        words = words[:, words[1] != 0]
        # Equal suffixes lie together in order of a hash of all their words.
        key = np.zeros(words.shape[1], np.uint64)
        for column in words:
            key = mixed(key * np.uint64(BASE) + column)
        words = words[:, np.argsort(key)]
        new = np.ones(words.shape[1], bool)
        new[1:] = (words[:, 1:] != words[:, :-1]).any(axis=0)
        first = np.flatnonzero(new)
        return words[:, first], np.diff(first, append=words.shape[1])

    def messages(language, words, weights, common, codes) -> Iterator[pa.RecordBatch]:
        """Suffixes by route, and the counted phrases of common words alone, each to one route."""
        only_common = np.ones(words.shape[1], bool)
        route = np.zeros(words.shape[1], np.uint64)
        counted, counts = [np.zeros((most_words, 0), np.uint64)], [np.zeros(0, np.int64)]
        for d, column in enumerate(words):
            # The route is set by the words up to the first that is not common, but by two at least.
            route = np.where(only_common | (d < 2), mixed(route * np.uint64(BASE) + column), route)
            only_common &= np.isin(column, common)
            if d and only_common.any():
                phrases, back = np.unique(words[: d + 1, only_common], axis=1, return_inverse=True)
                counted.append(np.pad(phrases, ((0, most_words - d - 1), (0, 0))))
                counts.append(np.bincount(back.ravel(), weights[only_common]).astype(np.int64))
        phrases = np.concatenate(counted, axis=1)
        rows = {"route": [], "n": [], "counted": [], "suffixes": []}
        for is_counted, table, numbers, goal in (
            (False, words, weights, route), (True, phrases, np.concatenate(counts), mixed(phrases.sum(axis=0)))
        ):
            goal = goal % routes
            short = codes.short(table)
            # By leading words within each route: neighbours are alike and take little room.
            order = np.argsort((goal << np.uint64(32)) + (short[0].astype(np.uint64) << np.uint64(16)) + short[1])
            ends = np.flatnonzero(np.diff(goal[order].astype(np.int64), append=-1)) + 1
            for start, end in zip([0, *ends[:-1]], ends):
                at = order[start:end]
                rows["route"].append(int(goal[at[0]]))
                rows["n"].append(len(at))
                rows["counted"].append(is_counted)
                rows["suffixes"].append(codes.pack(table[:, at], short[:, at], numbers[at]))
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([language] * len(rows["n"]), pa.string()), "route": pa.array(rows["route"], pa.int64()),
            "n": pa.array(rows["n"], pa.int64()), "counted": pa.array(rows["counted"], pa.bool_()),
            "suffixes": pa.array(rows["suffixes"], pa.binary()),
        })

    def sort(key: tuple, table: pa.Table) -> pa.Table:
        """The frequent phrases of one route: sorted from suffixes, or added up from counts."""
        _, common, usual = shared.value
        codes = Codes(usual)
        found = []
        for is_counted in (False, True):
            rows = table.filter(pa.compute.equal(table["counted"], is_counted))
            parts = [codes.unpack(code, n, most_words) for code, n in zip(rows["suffixes"].to_pylist(), rows["n"].to_pylist())]
            if not parts:
                continue
            words, weights = (np.concatenate(column, axis=-1) for column in zip(*parts))
            if is_counted:
                phrases, back = np.unique(words, axis=1, return_inverse=True)
                sums = np.bincount(back.ravel(), weights).astype(np.int64)
                found += [(p[p != 0], int(n)) for p, n in zip(phrases.T, sums) if n >= at_least]
            else:
                found += [(p, n) for p, n in sort_suffixes(words, weights, at_least) if not np.isin(p, common).all()]
        return pa.table({
            "lang": pa.array([key[0].as_py()] * len(found), pa.string()),
            "phrase": pa.array([p.view(np.int64).tolist() for p, _ in found], pa.list_(pa.int64())),
            "n": pa.array([n for _, n in found], pa.int64()),
        })

    sent = docs.mapInArrow(send, "lang string, route bigint, n bigint, counted boolean, suffixes binary")
    return sent.groupBy("lang", "route").applyInArrow(sort, "lang string, phrase array<bigint>, n bigint")


def find_collocations(
    docs: DataFrame, lang: str = "lang", text: str = "text", most_words: int = MOST_WORDS, at_least: int = AT_LEAST,
    top: int = PER_LANGUAGE,
) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase's score compares its count ``a`` with what the counts ``l`` and
    ``r`` of its two parts would give by chance among ``n`` words, at the cut
    where this is least. Phrases that mostly occur within a longer one are
    left out. A null language is ``und``; null and empty texts have no words,
    and repeated rows count each. Very long texts are read in parts. Counts
    must stay below 10 ** 13. Words are told apart by 64-bit hashes.
    """
    docs = docs.select(
        F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    words = stored(count_words(docs))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    total = totals.agg(F.sum("total")).first()[0] or 0
    frequent = stored(words.where(F.col("n") >= at_least))
    phrases = stored(count_phrases(docs, frequent, total, most_words, at_least))
    counts = phrases.unionByName(frequent.select("lang", F.array("hash").alias("phrase"), "n"))
    # A phrase is left out if one with a word more, before or after it, occurs as often.
    longer = phrases.where("size(phrase) > 2").selectExpr(
        "lang", "explode(array(slice(phrase, 1, size(phrase) - 1), slice(phrase, 2, size(phrase) - 1))) AS phrase", "n"
    )
    kept = phrases.join(longer, ["lang", "phrase", "n"], "left_anti")
    cuts = kept.selectExpr("lang", "phrase", "n AS a", "explode(sequence(1, size(phrase) - 1)) AS k").selectExpr(
        "*", "slice(phrase, 1, k) AS left", "slice(phrase, k + 1, size(phrase)) AS right"
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.selectExpr("lang", f"phrase AS {side}", f"n AS {name}"), ["lang", side])
    exact = "(CAST(a AS DECIMAL(13, 0)) * CAST(total AS DECIMAL(14, 0)) * CAST(1000 AS DECIMAL(4, 0)))"
    chance = "(CAST(l AS DECIMAL(13, 0)) * CAST(r AS DECIMAL(13, 0)))"
    scored = cuts.join(F.broadcast(totals), "lang").withColumn("score", F.expr(f"{exact} DIV {chance}"))
    best = scored.groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("best")
    ).select("lang", "phrase", "best.*")
    texts = best.select("lang", "phrase", F.posexplode("phrase").alias("at", "hash")).join(
        frequent.select("lang", "hash", "word"), ["lang", "hash"]
    )
    texts = texts.groupBy("lang", "phrase").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    named = best.join(texts, ["lang", "phrase"]).withColumn("phrase", F.array_join("words.word", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of every language of the documents."""
    return find_collocations(read_table(spark, folder, "documents").select("lang", "text"))
