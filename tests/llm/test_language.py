import zlib

import numpy as np
import pyarrow as pa
import pytest

from cardmart.llm.language import (
    UNDETERMINED,
    Passages,
    fit_languages,
    identify_language,
)
from cardmart.llm.queries import document_languages, train_language_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VOCABULARIES,
    collect_by_id,
    make_documents,
    make_text,
)
from tests.support import make_dataframe

EXAMPLE_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (make_text(seed, 5 + 4 * seed, language), language)
        for language in VOCABULARIES
        for seed in range(30)
    ]
    invalid_examples = [(None, "xx"), ("123", "xx"), ("no label", None)]
    return fit_languages(
        make_dataframe(
            spark, EXAMPLE_SCHEMA, *examples, *invalid_examples, *[examples[0]] * 500
        ),
        landmarks=100,
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text):
        padded = f"   {text} "
        return {
            padded[end - length : end]
            for end in range(4, len(padded) + 1)
            for length in range(1, 5)
        }

    texts = ["the little river", "the river the river", "la petite rivière"]
    (features,) = Passages(pa.array([text.upper() for text in texts])).features()
    expected = [
        [len(a & b) / np.sqrt(len(a) * len(b)) for a in map(extract_ngrams, texts)]
        for b in map(extract_ngrams, texts)
    ]
    assert features @ features.T == pytest.approx(np.array(expected), abs=0.02)


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    cases = [
        (language, make_text(100 + n_words, n_words, language))
        for language in VOCABULARIES
        for n_words in (3, 50, 50_000)
    ]
    predictions = identify_language(
        make_documents(spark, [text for _, text in cases]), model
    ).collect()
    assert model.languages == tuple(sorted(VOCABULARIES))
    assert [row.lang_pred for row in predictions] == [language for language, _ in cases]
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    mixed_text = f"{make_text(1, 1000, 'en')} {make_text(1, 3000, 'de')}"
    (language,), (score,) = model.predict(pa.array([mixed_text]))
    assert language == "de"
    assert 0.6 < score < 0.9
    assert model.predict(pa.array(["rivière", mixed_text, "вода"]))[1][
        1
    ] == pytest.approx(score, abs=1e-4)


def test_handles_edge_case_texts_duplicate_rows_and_column_name_collisions(
    spark, model
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "これは学習していない言語です"]
    predictions = identify_language(
        make_documents(spark, texts).selectExpr("*", "'old' AS score"), model
    ).collect()
    for text, row in zip(texts, predictions, strict=True):
        has_letter = any(character.isalpha() for character in text or "")
        assert (
            row.lang_pred in model.languages
            if has_letter
            else (row.lang_pred, row.score) == (UNDETERMINED, 0)
        )
    assert 0 <= predictions[-1].score < 0.15


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_languages(make_dataframe(spark, EXAMPLE_SCHEMA))
    assert identify_language(
        make_documents(spark, ["text"]), empty_model
    ).collect() == [(0, "text", UNDETERMINED, 0)]
    assert identify_language(make_documents(spark, []), model).collect() == []


def test_training_excludes_held_out_documents(spark):
    rows = [
        (
            doc_id,
            make_text(doc_id, 20),
            "secret" if zlib.crc32(b"%d" % doc_id) % 3 == 1 else "en",
        )
        for doc_id in range(30)
    ]
    assert train_language_model(
        make_dataframe(spark, f"doc_id long, {EXAMPLE_SCHEMA}", *rows)
    ).languages == ("en",)


def test_held_out_accuracy_on_corpus(spark, medium_dir):
    docs_by_id = collect_by_id(spark.read.parquet(f"{medium_dir}/documents.parquet"))
    predictions = document_languages(spark, medium_dir).collect()
    assert sorted(row[:2] for row in predictions) == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in sorted(docs_by_id)
    ]
    assert (
        np.mean(
            [
                row.lang_pred == docs_by_id[row.doc_id].lang
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
