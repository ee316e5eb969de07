import random
import zlib

import pytest

from tallyhouse.llm.language import (
    drop_unidentified,
    identify_languages,
    train_dictionaries,
)
from tallyhouse.llm.queries import document_languages, read_table
from tests.llm.support import collect_by_id, make_documents_df, read_table_rows, words

LABELLED_SCHEMA = "lang string, text string"


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = collect_by_id(document_languages(spark, sample_dir))
    assert {doc_id: row.held_out for doc_id, row in predictions.items()} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels
    }
    held_out = [row for row in predictions.values() if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.02 * len(held_out)
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_dictionaries_are_bounded_and_independent_of_partitioning(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    dictionaries = train_dictionaries(docs_df, sample_docs=10, sample_chars=100)
    assert dictionaries == train_dictionaries(
        docs_df.repartition(7), sample_docs=10, sample_chars=100
    )
    assert all(
        500 < len(content.decode()) <= 10 * 101 for content in dictionaries.values()
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_dictionaries(docs_df, max_languages=2)


@pytest.mark.parametrize("ending", ["''", "string(100000 + id)"])
def test_duplicates_do_not_dominate_dictionary_sample(spark, ending):
    rng = random.Random(17)
    distinct_df = spark.createDataFrame(
        [("aa", "".join(words(rng, 20))) for _ in range(200)], LABELLED_SCHEMA
    )
    duplicates_df = spark.range(50_000).selectExpr(
        "'aa' AS lang", f"concat(repeat('z', 60), {ending}) AS text"
    )
    dictionaries = train_dictionaries(
        distinct_df.union(duplicates_df), sample_docs=16, sample_chars=20
    )
    assert len(dictionaries["aa"].split()) == 16
    assert dictionaries == train_dictionaries(
        distinct_df.union(duplicates_df.limit(1)), sample_docs=16, sample_chars=20
    )


def test_scores_full_text_and_rejects_low_margin_predictions(spark):
    rng = random.Random(12)
    vocabularies = {lang: words(rng, 200) for lang in ("aa", "bb")}

    def generate_text(lang, num_words):
        return " ".join(rng.choices(vocabularies[lang], k=num_words))

    training_rows = [
        (lang, generate_text(lang, 80)) for lang in vocabularies for _ in range(30)
    ]
    dictionaries = train_dictionaries(
        spark.createDataFrame(
            [*training_rows, (None, "x"), ("cc", None)], LABELLED_SCHEMA
        )
    )
    texts = [
        generate_text("aa", 50).upper(),
        f"{generate_text('aa', 20_000)} {generate_text('bb', 200_000)}",
        " ".join(words(rng, 500)),
    ]
    docs_df = make_documents_df(
        spark, [*texts, None, "", "12 !? 😀", (None, generate_text("bb", 50))]
    )
    predictions = collect_by_id(identify_languages(docs_df, dictionaries))
    assert [
        (predictions[doc_id].lang_pred, predictions[doc_id].rejected)
        for doc_id in (0, 1, None)
    ] == [
        ("aa", False),
        ("bb", False),
        ("bb", False),
    ]
    assert predictions[2].rejected and predictions[2].lang_pred in vocabularies
    assert {predictions[doc_id][1:] for doc_id in (3, 4, 5)} == {("und", 0, True)}
    identified_df = drop_unidentified(docs_df.union(docs_df), dictionaries)
    assert identified_df.dtypes == docs_df.dtypes
    assert dict(identified_df.groupBy("doc_id").count().collect()) == {
        0: 2,
        1: 2,
        None: 2,
    }


def test_handles_ties_single_language_and_empty_inputs(spark):
    docs_df = make_documents_df(spark, ["one two three four five"])
    dictionary = b"zero one two three four five six"
    assert identify_languages(
        docs_df, {"b": dictionary, "a": dictionary}
    ).collect() == [(0, "a", 0, True)]
    assert identify_languages(docs_df, {"b": dictionary}).select(
        "lang_pred", "rejected"
    ).collect() == [("b", False)]
    empty_dictionaries = train_dictionaries(spark.createDataFrame([], LABELLED_SCHEMA))
    assert identify_languages(docs_df, empty_dictionaries).collect() == [
        (0, "und", 0, True)
    ]
    assert (
        identify_languages(make_documents_df(spark, []), empty_dictionaries).collect()
        == []
    )
