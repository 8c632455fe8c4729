"""Finds texts that are equal byte for byte.

Every partition sends its texts' short fingerprints, sorted and Golomb-coded,
to the fingerprints' owners. An owner answers each sender with a bitmap of
those that others sent too. Only texts behind a marked fingerprint are then
brought together and compared as a whole; all others are known to be unique.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balmarket.llm import golomb
from balmarket.llm.stored import stored
from balmarket.sources.tables import read_table

# Fingerprints have so many bits beyond those that number the rows: about one unique text in 1000 is suspected.
SPARE_BITS = 10
# An owner handles about so many fingerprints.
PER_OWNER = 2_000_000
# A text is common from this share of all rows on; there are at most 1000 such texts.
COMMON_SHARE = 0.001

SENT = "sender string, owner bigint, n int, code binary, repeated binary"


def suspects(prints: DataFrame, bits: int, owners: int) -> DataFrame:
    """The values of ``prints.print``, of ``bits`` bits, that occur in two rows or more."""
    width = -(-(1 << bits) // owners)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per batch and owner, the distinct fingerprints, and a bitmap of those that repeat in the batch."""
        for batch in batches:
            values, counts = np.unique(batch.column("print").to_numpy(), return_counts=True)
            ends = np.flatnonzero(np.diff(values // width, append=-1)) + 1
            rows = {"owner": [], "n": [], "code": [], "repeated": []}
            for start, end in zip([0, *ends], ends):
                owner = int(values[start]) // width
                rows["owner"].append(owner)
                rows["n"].append(int(end - start))
                rows["code"].append(golomb.encode(values[start:end], owner * width, (owner + 1) * width))
                rows["repeated"].append(np.packbits(counts[start:end] > 1).tobytes())
            # The name that the answer goes to; it lasts, as the messages are stored.
            table = {"sender": [uuid.uuid4().hex] * len(ends), **rows}
            schema = pa.schema([("sender", pa.string()), ("owner", pa.int64()), ("n", pa.int32()),
                                ("code", pa.binary()), ("repeated", pa.binary())])
            yield pa.RecordBatch.from_pydict(table, schema)

    def answer(table: pa.Table) -> pa.Table:
        """For each message a bitmap of its fingerprints that another message to this owner holds too."""
        messages = [golomb.decode(code) for code in table["code"].to_pylist()]
        values, counts = np.unique(np.concatenate(messages), return_counts=True)
        shared = values[counts > 1]
        marks = [np.packbits(np.isin(own, shared, assume_unique=True)).tobytes() for own in messages]
        return pa.table({"sender": table["sender"], "owner": table["owner"], "shared": pa.array(marks, pa.binary())})

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, code, repeated, shared in zip(*(batch.column(c).to_pylist() for c in ("n", "code", "repeated", "shared"))):
                bitmap = np.frombuffer(repeated, np.uint8) | np.frombuffer(shared, np.uint8)
                found = golomb.decode(code)[np.unpackbits(bitmap, count=n).astype(bool)]
                yield pa.RecordBatch.from_pydict({"print": pa.array(found, pa.int64())})

    messages = stored(prints.mapInArrow(send, SENT))
    answers = messages.select("sender", "owner", "code").groupBy("owner").applyInArrow(
        answer, "sender string, owner bigint, shared binary"
    )
    return messages.join(answers, ["sender", "owner"]).mapInArrow(marked, "print bigint").distinct()


def find_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, keep_id, group_size, text_sha256) for each row of ``docs``.

    Texts are equal when their bytes are; a null text equals an empty one. Of
    equal texts the row with the greatest id stays, ``keep_id``. Repeated
    rows, also with equal ids, count each; a null id never stays before
    another. An empty table gives no rows, and other columns are not read.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id).alias("id"), whole.alias("text"))
    total = docs.count()
    bits = min(total.bit_length() + SPARE_BITS, 62)
    rows = rows.withColumn("print", F.shiftrightunsigned(F.xxhash64("text"), 64 - bits))
    suspected = stored(suspects(rows.select("print"), bits, -(-total // PER_OWNER) or 1))
    # Grouping compares the texts themselves. Copies merge within each task before any text moves.
    groups = (
        rows.join(suspected, "print", "left_semi").groupBy("print", "text")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    groups = stored(groups.select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    found = rows.select("id", F.sha2("text", 256).alias("text_sha256"))
    # Rows of common texts meet their group by broadcast, so that no task gets them all.
    common = F.col("group_size") >= COMMON_SHARE * total
    few = groups.where(common).selectExpr("text_sha256", "keep_id AS common_id", "group_size AS common_size")
    found = found.join(F.broadcast(few), "text_sha256", "left")
    key = F.when(F.col("common_size").isNull(), F.col("text_sha256"))
    rest = groups.where(~common).withColumnRenamed("text_sha256", "key")
    spread = F.coalesce(key, F.concat(F.lit("-"), F.xxhash64("id").cast("string")))
    found = found.withColumn("key", spread).join(rest, "key", "left")
    return found.select(
        "id",
        F.coalesce("common_id", "keep_id", "id").alias("keep_id"),
        F.coalesce("common_size", "group_size", F.lit(1)).cast("bigint").alias("group_size"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text no row with a greater id repeats; ids must not repeat."""
    kept = find_duplicates(docs, id, text).where("id <=> keep_id").select(F.col("id").alias(id))
    return docs.join(kept, id, "left_semi")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of all equal ones."""
    found = find_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", F.expr("id <=> keep_id").alias("kept"), "text_sha256"
    )
