"""Turns embeddings into uncorrelated components of equal spread.

Each partition keeps the eigenvalues and eigenvectors of the vectors it has
read, and updates them with every vector. The partitions' spectra are merged
in a tree by adding one's eigenvectors to the other. A last pass over all
vectors, seen in the basis found, corrects what rounding left.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balmarket.llm.spectrum import EPS, add
from balmarket.llm.stored import stored
from balmarket.sources.tables import read_table

COMPONENTS = 32
# A vector's entries count in steps of 1 / STEPS.
STEPS = 64
# So many spectra are merged in one task.
MERGED = 16

SPECTRUM = "part bigint, n bigint, sums array<bigint>, mean array<double>, d array<double>, q array<double>"


@dataclass
class Whitening:
    """What whitens a vector: centre, components by falling eigenvalue, and how much each explains.

    ``sums`` are exact, over the vectors' whole-number entries.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def apply(self, entries: np.ndarray) -> np.ndarray:
        return (entries - self.sums / self.n) @ self.components / np.sqrt(self.values)

    def deviations(self, entries: np.ndarray) -> np.ndarray:
        """Sum over the entries of ``(n * entry - sum) ** 2``, exact while it fits 64 bits."""
        return ((self.n * entries - self.sums) ** 2).sum(axis=1)


def whole_entries(column: pa.Array, size: int) -> np.ndarray:
    """Entries as whole numbers of steps; the shift that cancels out of all results is left out."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(STEPS * flat).astype(np.int64).reshape(len(column), size)


def usable_vectors(table: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there and holds finite numbers alone."""
    return table.where(
        f"size({vector}) > 0 AND forall({vector}, e -> coalesce(abs(CAST(e AS DOUBLE)) < double('infinity'), false))"
    )


def merge(a: dict, b: dict) -> dict:
    """The spectrum of the vectors of both."""
    if a["n"] < b["n"]:
        a, b = b, a
    d, q, size = a["d"], a["q"], len(a["d"])
    for value, direction in zip(b["d"], b["q"].T):
        if value > 0:
            d, q = add(d, q, direction, value)
    n = a["n"] + b["n"]
    apart = b["mean"] - a["mean"]
    if apart.any():
        d, q = add(d, q, apart, a["n"] * b["n"] / n)
    return {"n": n, "sums": a["sums"] + b["sums"], "mean": a["mean"] + apart * (b["n"] / n), "d": d, "q": q.reshape(size, size)}


def partial_spectra(vectors: DataFrame, size: int) -> DataFrame:
    """One spectrum of centred squares per partition."""

    def spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, mean = 0, np.zeros(size, np.int64), np.zeros(size)
        d, q = np.zeros(size), np.eye(size)
        part = 0
        for batch in batches:
            if len(batch):
                part = batch.column("part")[0].as_py()
            for entry in whole_entries(batch.column("vector"), size):
                n += 1
                sums += entry
                apart = entry - mean
                if n > 1 and apart.any():
                    d, q = add(d, q, apart, (n - 1) / n)
                mean += apart / n
        if n:
            row = {"part": [part], "n": [n], "sums": [sums], "mean": [mean], "d": [d], "q": [q.ravel()]}
            yield pa.RecordBatch.from_pydict(row)

    return vectors.withColumn("part", F.spark_partition_id().cast("bigint")).mapInArrow(spectra, SPECTRUM)


def merged_spectrum(spectra: DataFrame, size: int) -> dict:
    """The spectrum of all vectors; each level of the tree merges ``MERGED`` into one."""

    def unpack(row) -> dict:
        return {"n": int(row.n), "sums": np.array(row.sums), "mean": np.array(row["mean"]), "d": np.array(row.d),
                "q": np.array(row.q).reshape(size, size)}

    def group(rows: pd.DataFrame) -> pd.DataFrame:
        total, *others = (unpack(row) for _, row in rows.iterrows())
        for other in others:
            total = merge(total, other)
        return pd.DataFrame([{"part": int(rows.part.iloc[0]) // MERGED, **total, "q": total["q"].ravel()}])

    spectra = stored(spectra)
    last = spectra.agg(F.max("part")).first()[0]
    while last > 0:
        spectra = spectra.groupBy(F.expr(f"part DIV {MERGED}")).applyInPandas(group, SPECTRUM)
        last //= MERGED
        if last > 0:
            spectra = stored(spectra)
    return unpack(spectra.toPandas().iloc[0])


def summed_products(vectors: DataFrame, size: int, project) -> tuple[np.ndarray, np.ndarray]:
    """Sums, and sums of products, of all vectors' projections; Spark adds up one small matrix per partition."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if len(batch):
                seen = project(whole_entries(batch.column("vector"), size))
                seen = np.column_stack([np.ones(len(seen)), seen])
                total = total + seen.T @ seen
        if isinstance(total, np.ndarray):
            flat = total.ravel()
            yield pa.RecordBatch.from_pydict({"at": pa.array(range(len(flat)), pa.int32()), "value": flat})

    table = vectors.mapInArrow(products, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    flat = table.toPandas().sort_values("at")["value"].to_numpy()
    square = flat.reshape(int(len(flat) ** 0.5), -1)
    return square[0, 1:], square[1:, 1:]


def fit_whitening(vectors: DataFrame, size: int, most: int = COMPONENTS) -> Whitening:
    """Learns from all ``vectors`` (one column ``vector``, each of ``size`` numbers); there must be one at least.

    Components without any spread are left out, so fewer than ``most`` may come.
    """
    rough = merged_spectrum(partial_spectra(vectors, size), size)
    n, sums, basis = rough["n"], rough["sums"], rough["q"]
    centre = sums / n
    means, products = summed_products(vectors, size, lambda entries: (entries - centre) @ basis)
    values, turn = np.linalg.eigh((products - np.outer(means, means) / n) / n)
    values, components = values[::-1], (basis @ turn)[:, ::-1]
    spread = int((values > 64 * size * EPS * max(values[0], 0)).sum())
    kept = min(most, spread)
    return Whitening(n, sums, values[:kept], components[:, :kept], values[:kept] / values.sum() if kept else values[:0])


def whiten(table: DataFrame, id: str = "vec_id", vector: str = "embedding", most: int = COMPONENTS) -> DataFrame:
    """(id, n, deviation, whitened, explained, identity_error) for every row with a usable vector.

    Rows are left out if their vector is null, empty, or holds a null or
    non-finite number, and so are vectors of another length than most have
    (of equally frequent lengths the greater counts). Repeated rows and ties
    each count. Vectors that are all equal, or a single one, have no
    components. An empty table gives no rows; other columns are not read.
    """
    table = usable_vectors(table.select(F.col(id).alias("id"), F.col(vector).alias("vector")), "vector")
    common = table.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = (
        f"id {table.schema['id'].dataType.simpleString()}, n bigint, deviation bigint, whitened array<double>, "
        "explained array<double>, identity_error double"
    )
    if common is None:
        return table.sparkSession.createDataFrame([], schema)
    size = common["size"]
    table = table.where(F.size("vector") == size)
    vectors = table.select("vector")
    fitted = fit_whitening(vectors, size, most)
    error = 0.0
    if len(fitted.values):
        means, products = summed_products(vectors, size, fitted.apply)
        covariance = products / fitted.n - np.outer(means, means) / fitted.n**2
        error = float(np.abs(covariance - np.eye(len(fitted.values))).max())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = whole_entries(batch.column("vector"), size)
            white = fitted.apply(entries)
            lists = pa.FixedSizeListArray.from_arrays(white.ravel(), white.shape[1]) if white.size else None
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"),
                "n": np.full(len(batch), fitted.n, np.int64),
                "deviation": fitted.deviations(entries),
                "whitened": lists.cast(pa.list_(pa.float64())) if lists else pa.array([[]] * len(batch), pa.list_(pa.float64())),
                "explained": pa.array([fitted.explained] * len(batch), pa.list_(pa.float64())),
                "identity_error": np.full(len(batch), error),
            })

    return table.mapInArrow(apply, schema)


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's first 32 whitened components, one row each."""
    found = whiten(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    return found.select(
        F.col("id").alias("vec_id"), "n", "deviation", "explained", "identity_error",
        F.posexplode("whitened").alias("at", "whitened"),
    ).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", F.col("at")).alias("explained"), "identity_error",
    )
