"""Groups texts that are near copies of each other, with Order MinHash and banded alignment.

A sketch takes the few least of a text's five-word windows under one hash, each
labelled by its occurrence, and keeps them in text order. Texts that share a
sketch meet in a bucket, where each is first compared with one hub. Where a
bucket still holds several classes, its texts are compared with all texts of
other classes that share one of their rarest windows, as every similar text
does. A comparison aligns the two texts' windows within a band of positions;
texts are linked when the aligned windows make up at least ``SIMILARITY`` of
all windows of the two. Linked texts, directly or through others, are a class.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balmarket.llm.components import connected_components
from balmarket.llm.text import per_text, spare_name, words
from balmarket.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 16
# Windows per sketch.
KEPT = 3
# Hashed window positions held at a time while sketching one text.
CELLS = 1 << 20
# Texts are compared in blocks of about so many bytes, but in this many blocks at least.
BLOCK_BYTES, LEAST_BLOCKS = 32 << 20, 8
# Counters for how common windows are. Windows that share one only pass for more common than they are.
COUNTERS = 1 << 20

MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * MIX_B
    x = (x ^ (x >> np.uint64(29))) * MIX_A
    return x ^ (x >> np.uint64(32))


def windows(codes: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Hash of every run of ``size`` words; a shorter text is one window."""
    codes = codes.astype(np.uint64)
    if len(codes) < size:
        codes = np.r_[codes, np.zeros(size - len(codes), np.uint64)]
    n = len(codes) - size + 1
    return reduce(lambda found, i: mix(found + codes[i : i + n] + MIX_A), range(size), np.zeros(n, np.uint64))


def labelled(found: np.ndarray) -> np.ndarray:
    """Window hashes with repeats told apart by how often they occurred before."""
    order = np.argsort(found, kind="stable")
    ordered = found[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]]
    if new.all():
        return found
    at = np.arange(len(found))
    times = np.empty(len(found), np.uint64)
    times[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return np.where(times > 0, mix(found + times * MIX_A), found)


SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * MIX_A)


def sketches(codes: np.ndarray) -> list[int]:
    """One value per seed: the least windows' hashes, combined in text order."""
    plain = windows(codes)
    unique, keep, result = labelled(plain), min(KEPT, len(plain)), []
    step = max(1, CELLS // len(plain))
    for at in range(0, SKETCHES, step):
        seeds = SEEDS[at : at + step]
        hashed = mix(unique[None, :] ^ seeds[:, None])
        least = np.sort(np.argpartition(hashed, keep - 1, axis=1)[:, :keep], axis=1)
        value = seeds.copy()
        for i in range(keep):
            value = mix(value + plain[least[:, i]])
        result += value.view(np.int64).tolist()
    return result


def word_codes(text: bytes) -> np.ndarray:
    return np.fromiter(map(crc32, words(text)), np.uint32)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of the two texts' windows that a banded alignment pairs up.

    Windows pair with equal ones of the same occurrence. Pairs further off the
    diagonal than ``least`` allows are left out, and of the rest the largest
    set in the order of both texts counts.
    """
    return _aligned(labelled(windows(a)), labelled(windows(b)), least)


def _aligned(x: np.ndarray, y: np.ndarray, least: float) -> float:
    """:func:`aligned_similarity` of two texts' labelled windows."""
    if min(len(x), len(y)) < least * max(len(x), len(y)):
        return 0.0
    band = (1 - least) / (1 + least) * (len(x) + len(y)) + abs(len(x) - len(y))
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= band
    i, j = i[near], j[near]
    order = np.argsort(i)
    j = j[order]
    paired = len(j)
    if paired and (j[1:] < j[:-1]).any():
        paired = _longest_rise(j)
    return paired / (len(x) + len(y) - paired)


def _longest_rise(values: np.ndarray) -> int:
    """Length of the longest increasing subsequence."""
    ends: list[int] = []
    for v in values.tolist():
        at = bisect_left(ends, v)
        ends[at : at + 1] = [v]
    return len(ends)


def fingerprints(docs: DataFrame, id: str, text: str) -> DataFrame:
    """(row, id, content, sketch) of every row: ``content`` is equal for equal word sequences, null without words."""

    def start():
        def sketch(raw: bytes) -> tuple:
            own = words(raw)
            if not own:
                return None, None
            content = int.from_bytes(blake2b(b" ".join(own), digest_size=8).digest(), "little", signed=True)
            return content, sketches(np.fromiter(map(crc32, own), np.uint32, len(own)))

        return lambda texts: dict(zip(("content", "sketch"), map(list, zip(*map(sketch, texts)))))

    found = docs.select(
        F.xxhash64(id, text).alias("row"), F.col(id).alias("id"),
        per_text("content bigint, sketch array<bigint>", start)(text).alias("found"),
    )
    return found.select("row", "id", "found.*")


def _pairs(members: DataFrame, order) -> DataFrame:
    """(content, hub) for every member of a bucket, the hub being the bucket's first member by ``order``."""
    # Written out, so that the join below reads both sides through plain exchanges and skewed buckets are split.
    hubs = members.groupBy("bucket").agg(F.min_by("content", order).alias("hub")).checkpoint()
    return members.join(hubs, "bucket").where("content != hub").select("content", "hub").distinct()


def _text_windows(codes: bytes) -> np.ndarray:
    return labelled(windows(np.frombuffer(codes, np.uint32)))


def _window_counts(codes: DataFrame) -> np.ndarray:
    """How many windows of the texts fall to each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for own in batch.column("codes"):
                np.add.at(total, (_text_windows(own.as_py()) % np.uint64(COUNTERS)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    found = codes.select("codes").mapInArrow(count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n"))
    rows, total = found.toArrow(), np.zeros(COUNTERS, np.int64)
    total[rows["counter"].to_numpy()] = rows["n"].to_numpy()
    return total


def rare_windows(codes: bytes, counts: np.ndarray) -> tuple[int, list[dict]]:
    """The text's number of windows, and those of its rarest windows that other texts may have, with their rank.

    In one order of all windows, two texts of at least ``SIMILARITY`` have
    their first common window among so many of either's first.
    """
    own = _text_windows(codes)
    common = counts[(own % np.uint64(COUNTERS)).astype(np.int64)]
    first = np.lexsort((own, common))[: int((1 - SIMILARITY) * len(own) + 1e-9) + 1]
    shared = np.flatnonzero(common[first] > 1)
    return len(own), [{"window": w, "rank": r} for w, r in zip(own[first[shared]].view(np.int64).tolist(), shared.tolist())]


def _rare_pairs(codes: DataFrame) -> DataFrame:
    """(content, hub) for all texts of different classes that can be similar by their rarest windows."""
    counts = codes.sparkSession.sparkContext.broadcast(_window_counts(codes))

    def rarest(texts: pa.Array) -> pa.Array:
        found = [rare_windows(t.as_py(), counts.value) for t in texts]
        return pa.array([{"size": n, "rare": rare} for n, rare in found], kind)

    kind = pa.struct([("size", pa.int64()), ("rare", pa.list_(pa.struct([("window", pa.int64()), ("rank", pa.int64())])))])
    found = F.arrow_udf(rarest, "struct<size bigint, rare array<struct<window bigint, rank bigint>>>").asNondeterministic()
    rare = codes.select("content", "class", found("codes").alias("own"))
    rare = rare.select("content", "class", "own.size", F.inline("own.rare")).checkpoint()
    # Of two texts of different classes, one at least is outside the window's largest class.
    classes = rare.groupBy("window", "class").agg(F.count("*").alias("n")).groupBy("window").agg(
        F.max_by("class", F.struct("n", "class")).alias("largest"), F.count("*").alias("classes")
    )
    rare = rare.join(classes.where("classes > 1"), "window").checkpoint()
    others = rare.where("class != largest").select(
        "window", F.col("content").alias("hub"), F.col("class").alias("hub_class"), F.col("size").alias("hub_size"),
        F.col("rank").alias("hub_rank"),
    )
    # As many windows as the two can share from this one on, against those that similar texts share.
    most = F.least(F.col("size") - F.col("rank"), F.col("hub_size") - F.col("hub_rank"))
    least = SIMILARITY / (1 + SIMILARITY) * (F.col("size") + F.col("hub_size")) - 1e-6
    pairs = rare.join(others, "window").where((F.col("class") != F.col("hub_class")) & (most >= least))
    return pairs.select(F.greatest("content", "hub").alias("content"), F.least("content", "hub").alias("hub")).distinct()


def _links(pairs: DataFrame, codes: DataFrame) -> DataFrame:
    """The pairs whose texts are similar.

    Texts are dealt to blocks, and pairs to the two blocks that hold their
    texts. A text travels once to each pair of blocks that needs it, however
    many pairs it belongs to there.
    """
    size = codes.agg(F.sum(F.length("codes"))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, size // BLOCK_BYTES)

    def block(column: str):
        return F.pmod(F.xxhash64(column), F.lit(blocks))

    dealt = pairs.select("content", "hub", block("content").alias("a"), block("hub").alias("b"))
    ends = F.explode(F.array("content", "hub")).alias("content")
    needed = dealt.select(F.col("a").alias("first"), F.col("b").alias("second"), ends).distinct()
    texts = needed.join(codes.select("content", "codes"), "content")

    def compare(pairs: pa.Table, texts: pa.Table) -> pa.Table:
        own = {c: _text_windows(t) for c, t in zip(texts["content"].to_pylist(), texts["codes"].to_pylist())}
        ends = zip(pairs["content"].to_pylist(), pairs["hub"].to_pylist())
        return pairs.select(["content", "hub"]).filter(
            pa.array([_aligned(own[c], own[h], SIMILARITY) >= SIMILARITY for c, h in ends], pa.bool_())
        )

    return dealt.groupBy("a", "b").cogroup(texts.groupBy("first", "second")).applyInArrow(compare, "content bigint, hub bigint")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(row, id, class_id, kept) for each row of ``docs``.

    ``class_id`` is the least id of the row's class and ``kept`` marks the row
    that stands for it; of rows with equal id and text all are marked. ``row``
    is a hash of id and text. Texts are compared whole, however long. Rows without words are classes of their own, and
    so keep their id.
    """
    prints = fingerprints(docs, id, text).checkpoint()
    contents = prints.where("content IS NOT NULL").groupBy("content").agg(
        F.min("row").alias("row"), F.first("sketch").alias("sketch")
    )
    members = contents.select("content", "row", F.explode("sketch").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").checkpoint()
    members = members.join(sizes, "bucket").checkpoint()

    # Only texts that share a bucket are read again; their words travel as numbers.
    shared = members.groupBy("content").agg(F.min("row").alias("row"), F.sum("size").alias("met")).checkpoint()

    def start():
        return lambda texts: {"codes": [word_codes(t).tobytes() for t in texts]}

    wanted = docs.select(F.xxhash64(id, text).alias("row"), F.col(text).alias("text")).join(shared.select("row", "content"), "row")
    codes = wanted.select("row", "content", per_text("codes binary", start)("text")["codes"].alias("codes"))
    codes = codes.groupBy("content").agg(F.first("codes").alias("codes")).checkpoint()

    # First hub: the text that meets most others over all sketches, as the source of many copies does.
    ranked = members.join(shared.select("content", "met"), "content")
    links = _links(_pairs(ranked, F.struct(-F.col("met"), "content")), codes)
    classes = connected_components(links, "content", "hub")

    # Texts of buckets that still hold several classes.
    known = members.select("bucket", "content").join(classes.withColumnRenamed("node", "content"), "content", "left")
    known = known.select("bucket", "content", F.coalesce("component", "content").alias("class"))
    mixed = known.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    unsettled = known.join(mixed, "bucket").select("content", "class").distinct()
    apart = _rare_pairs(codes.join(unsettled, "content").checkpoint())
    links = classes.toDF("content", "hub").unionByName(_links(apart, codes))
    classes = connected_components(links, "content", "hub").withColumnRenamed("node", "content")

    grouped = prints.join(classes, "content", "left").select(
        "row", "id", F.coalesce("component", "content").alias("class")
    ).checkpoint()
    first = grouped.where("class IS NOT NULL").groupBy("class").agg(F.min(F.struct("id", "row")).alias("first"))
    found = grouped.join(first, "class", "left")
    alone = F.col("first").isNull()
    return found.select(
        "row", "id",
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("class_id"),
        (alone | (F.col("first.row") == F.col("row"))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each class, with the columns of ``docs``; rows without words all stay.

    Of rows with equal id and text one stays as well, whatever their other columns.
    """
    row, place = spare_name(docs, "row"), spare_name(docs, "place")
    kept = near_duplicates(docs, id, text).where("kept").select(F.col("row").alias(row)).distinct()
    found = docs.withColumn(row, F.xxhash64(id, text)).join(kept, row)
    repeat = Window.partitionBy(row).orderBy(F.col(id))
    return found.withColumn(place, F.row_number().over(repeat)).where(F.col(place) == 1).select(*docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the least id of its class of near copies."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates(docs).select(F.col("id").alias("doc_id"), F.col("class_id"), "kept")
