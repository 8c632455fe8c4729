"""Models, near copies, encoding and the whole pipeline on tables without rows and with clashing column names."""

import pytest

import corpus_pipeline
from balmarket.llm import bpe, graded_quality, near_duplicates, preferences

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def none(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_grades_and_encodings(spark, none):
    grades = spark.createDataFrame([], "doc_id bigint, grade int")
    assert graded_quality.grade_texts(none, grades).count() == 0
    assert bpe.encode_texts(none, bpe.read_definition()).count() == 0


def test_near_copies(none):
    assert near_duplicates.near_duplicates(none).count() == 0
    assert near_duplicates.drop_near_duplicates(none).columns == none.columns


def test_preferences(spark):
    turns = spark.createDataFrame([], "pair_id int, chosen boolean, turn int, role string, text string")
    assert preferences.format_preferences(turns).count() == 0


def test_near_copies_keep_columns_with_clashing_names(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(1, text, "a", 1), (2, text, "b", 2), (3, None, "c", 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row string, place int")
    assert sorted(tuple(r) for r in near_duplicates.drop_near_duplicates(docs).collect()) == [rows[0], rows[2]]


def test_pipeline(spark, none, tmp_path):
    none.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, toxic int, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
