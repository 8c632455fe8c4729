"""Expected quality grade of texts, by ordinal regression on graded ratings.

A cumulative-link model gives the chance that a text's grade exceeds each grade
but the highest. All of them share one weight per hashed feature and differ in
their threshold only, so grades stay ordered. Features are the text's words,
pairs of neighbouring words, the words' beginnings, and runs of three character
classes, hashed to a fixed size. Every grade weighs alike in training.
"""

from typing import NamedTuple
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balmarket.llm.labelled import fitted
from balmarket.llm.text import per_text, words
from balmarket.llm.toxicity import cut, stem_codes
from balmarket.sources.tables import read_table

# Bytes of a longer word that count as its beginning, which its inflected forms share.
BEGINNINGS = (4, 5, 6)
# Of character classes, and of words, their pairs and beginnings.
CLASS_SLOTS, WORD_SLOTS = 1 << 11, 1 << 17
SLOTS = CLASS_SLOTS + WORD_SLOTS
GRADES = (0, 1, 2)

# Training rows of each grade.
ROWS_PER_GRADE = 1500

# A text is selected when it is this likely to exceed the lowest grade.
SELECTED_FROM = 0.5

# Character classes: lower-case and capital letters, digits, other alphabets, and each other ASCII character by itself.
CLASSES = np.array(
    [1 if 97 <= c <= 122 else 2 if 65 <= c <= 90 else 3 if 48 <= c <= 57 else 4 if c >= 128 else c + 5 for c in range(256)],
    np.uint64,
)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Features(NamedTuple):
    """Strengths of the features that ``size`` texts have."""

    size: int
    text: np.ndarray
    slot: np.ndarray
    strength: np.ndarray

    def weighed(self, weights: np.ndarray) -> np.ndarray:
        """Every text's sum of weighted strengths."""
        return np.bincount(self.text, self.strength * weights[self.slot], self.size)

    def gathered(self, values: np.ndarray) -> np.ndarray:
        """Every slot's sum of strengths, times the texts' values."""
        return np.bincount(self.slot, self.strength * values[self.text], SLOTS)


def slots(hashes: np.ndarray, size: int) -> np.ndarray:
    return (hashes * MULTIPLIER >> np.uint64(65 - size.bit_length())).astype(np.int64)


def hashed_features(texts: list[bytes]) -> Features:
    """Character classes, words and words' beginnings of each text, each scaled to length 1; an empty text has none."""
    parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for row, text in enumerate(texts):
        codes = CLASSES[np.frombuffer(text, np.uint8)]
        runs = (codes[:-2] << np.uint64(16) | codes[1:-1] << np.uint64(8) | codes[2:]) + np.uint64(1)
        tokens = words(text)
        own, codes = np.array([crc32(w) for w in tokens], np.uint64), stem_codes(tokens)
        pairs = own[:-1] << np.uint64(32) | own[1:]
        begun = np.concatenate([short[short != codes] for short in (cut(codes, size) for size in BEGINNINGS)])
        word_parts = np.r_[own, pairs ^ pairs >> np.uint64(29)], begun ^ begun >> np.uint64(29)
        for found in (slots(runs, CLASS_SLOTS), *(CLASS_SLOTS + slots(part, WORD_SLOTS) for part in word_parts)):
            if len(found):
                slot, counts = np.unique(found, return_counts=True)
                strength = np.log1p(counts)
                parts.append((np.full(len(slot), row), slot, strength / np.linalg.norm(strength)))
    return Features(len(texts), *map(np.concatenate, zip(*parts)))


def learn(x: Features, grades: np.ndarray, steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """(weights, thresholds) by gradient descent on the cumulative logistic loss.

    Thresholds ascend: each is the one below plus a positive step.
    """
    above = (grades[:, None] > np.array(GRADES[:-1])[None, :]).astype(np.float64)
    weights, first, steps_up = np.zeros(SLOTS), 0.0, np.zeros(len(GRADES) - 2)
    parts = np.r_[weights, first, steps_up]
    share = 1 / np.bincount(grades)[grades]
    share /= share.sum()
    mean, square = np.zeros_like(parts), np.zeros_like(parts)
    for step in range(1, steps + 1):
        weights, thresholds = unpack(parts, SLOTS)
        error = (chances(x.weighed(weights), thresholds) - above) * share[:, None]
        slope = -error.sum(axis=0)
        gradient = np.r_[
            x.gathered(error.sum(axis=1)) + decay * weights,
            slope.sum(),
            [slope[k + 1 :].sum() * np.exp(parts[SLOTS + 1 + k]) for k in range(len(GRADES) - 2)],
        ]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        parts = parts - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return unpack(parts, SLOTS)


def unpack(parts: np.ndarray, features: int) -> tuple[np.ndarray, np.ndarray]:
    return parts[:features], np.cumsum(np.r_[parts[features], np.exp(parts[features + 1 :])])


def chances(strength: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Probability of exceeding each grade but the highest."""
    return 1 / (1 + np.exp(-np.clip(strength[:, None] - thresholds[None, :], -50, 50)))


def train(sample: list[tuple[str, int]]) -> tuple[np.ndarray, np.ndarray]:
    """(weights, thresholds) for rated texts; without any, all texts get the same grade."""
    if not sample:
        return np.zeros(SLOTS), np.arange(len(GRADES) - 1, dtype=float)
    return learn(hashed_features([t.encode() for t, _ in sample]), np.array([g for _, g in sample]))


def grade_texts(
    docs: DataFrame, ratings: DataFrame, id: str = "doc_id", text: str = "text", grade: str = "grade",
    into: str = "quality",
) -> DataFrame:
    """Adds to every row a struct of ``expected_grade`` and ``tail``, the chance to exceed the lowest grade.

    A column named like ``into`` is replaced. Whole texts are read, however long. Learns from a bounded sample of rated texts (see ``fitted``). Null
    and empty texts get the thresholds' own chances; without any rated text all
    rows get the same.
    """
    weights, thresholds = fitted(train, docs, ratings, id=id, text=text, label=grade, values=GRADES, rows=ROWS_PER_GRADE)

    def start():
        def score(texts: list[bytes]) -> dict:
            strength = np.concatenate([hashed_features(texts[i : i + 500]).weighed(weights) for i in range(0, len(texts), 500)])
            above = chances(strength, thresholds)
            return {"expected_grade": GRADES[0] + above.sum(axis=1), "tail": above[:, 0]}

        return score

    return docs.withColumn(into, per_text("expected_grade double, tail double", start)(text))


def ratings(labels: DataFrame) -> DataFrame:
    """(doc_id, grade): 0 for poor texts, 1 for good but toxic ones, 2 for other good ones."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected grade, its chance to be better than poor, and whether to keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    graded = grade_texts(docs, ratings(read_table(spark, folder, "labels")))
    return graded.select("doc_id", "quality.*", (F.col("quality.tail") >= SELECTED_FROM).alias("kept"))
