"""Fits small models on bounded samples of labelled texts."""

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Training rows of each label value.
ROWS_PER_VALUE = 3000


def held_out(id: str) -> Column:
    """Whether a row's label is kept from training, for a quarter of the ids."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % 4 == 2, F.lit(False))


def fitted(
    fit: Callable[[list[tuple[str, int]]], Any],
    docs: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    values: tuple[int, ...] = (0, 1),
    rows: int = ROWS_PER_VALUE,
) -> Any:
    """What ``fit`` learns from (text, label) of at most ``rows`` labelled texts for each of ``values``.

    None of the texts is held out. The rows are drawn by a hash of their id,
    and their whole texts meet in one task, so ``rows`` bounds its memory; only
    the model reaches the driver. Null ids, labels and texts are skipped.
    Repeated rows are drawn once.
    """
    known = labels.where(~held_out(id)).select(F.col(id).alias("id"), F.col(label).cast("int").alias("label"))
    drawn = [known.where(F.col("label") == v).distinct().orderBy(F.xxhash64("id"), "id").limit(rows) for v in values]
    sample = drawn[0]
    for other in drawn[1:]:
        sample = sample.unionByName(other)
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")
    found = texts.join(F.broadcast(sample), "id").select("text", "label")
    # Repeated ids may match more rows than were drawn.
    found = found.limit(rows * len(values))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = {(row["text"], row["label"]) for batch in batches for row in batch.to_pylist()}
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(fit(sorted(drawn)))], pa.binary())})

    model = found.mapInArrow(run, "model binary").first()
    return pickle.loads(model["model"]) if model else fit([])
