import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm.frames import materialize
from tests.llm.support import CLASHING_COLUMNS, read_table_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def planted(spark, sample_dir):
    """Build 40 unrelated documents, plus synthetic ones (ids 100 and up) that trigger each filter stage."""
    english_words = [
        word
        for row in read_table_rows(sample_dir, "documents")
        if row["lang"] == "en"
        for word in row["text"].split()
    ]
    texts = [" ".join(english_words[start::997][:150]) for start in range(44)]
    benchmark_text = read_table_rows(sample_dir, "benchmark")[0]["text"]
    rows = [*enumerate(texts[:40]), (5, texts[5]), (None, texts[43])]
    rows += [
        (100, None),
        (101, "12345"),
        (102, texts[1]),
        (103, f"{texts[40]}\n{texts[2]}"),
    ]
    rows += [
        (104, f"{texts[3]} the end"),
        (105, f"{texts[41]} {benchmark_text} {texts[42]}"),
    ]
    docs_df = spark.createDataFrame(
        [(doc_id, text, "en", None, None) for doc_id, text in rows], DOCUMENTS_SCHEMA
    )
    return docs_df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS}), texts


def test_each_filter_stage_drops_expected_documents_and_preserves_schema(
    spark, sample_dir, planted
):
    (docs_df, texts), dropped_ids = planted, {}
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, sample_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids[name] = {row.doc_id for row in docs_df.collect()} - {
            row.doc_id for row in filtered_df.collect()
        }
        docs_df = filtered_df
    assert dropped_ids == {
        "language_id": {100, 101},
        "line_dedup": {None, 102},
        "near_dedup": {104},
        "decontamination": {105},
    }
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in [*enumerate(texts[:40]), (103, texts[40])]
    ]
    assert sorted(docs_df.select("doc_id", "text", "n_chars").collect()) == expected
    assert sorted(
        row.doc_id for row in pack_stage(spark, docs_df, sample_dir).collect()
    ) == [*range(40), 103]


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
