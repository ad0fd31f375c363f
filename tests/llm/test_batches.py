import re

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmart.llm.batches import with_text_features, iter_bounded_batches
from cardmart.llm.words import Characters, character_class
from tests.llm.support import make_documents
from tests.support import get_executed_plan


def test_batches_cover_all_texts_with_bounded_size():
    texts = pa.array(["a" * size for size in (10, 5000, 0, 0, 300, 300, 300, 300, 10)])
    batches = list(iter_bounded_batches(texts, 1000))
    assert pa.concat_arrays([batch for _, batch in batches]) == texts
    assert all(
        texts[row_slice] == batch and len("".join(batch.to_pylist()[1:])) <= 1000
        for row_slice, batch in batches
    )
    assert list(iter_bounded_batches(texts[:0])) == []


@settings(deadline=None)
@given(st.lists(st.text("ab é日🙂\n.", max_size=12), max_size=5))
def test_word_splitting_matches_regex(texts):
    characters = Characters(pa.array(texts, pa.string()))
    words = characters.words(character_class(r"[^\s.]").take(characters.points))
    expected = [
        (text_index, word)
        for text_index, text in enumerate(texts)
        for word in re.findall(r"[^\s.]+", text)
    ]
    assert list(zip(words.owners(), words.values.to_pylist())) == expected
    assert [
        characters.joined[start:end] for start, end in zip(words.starts, words.ends)
    ] == words.values.to_pylist()


def test_filter_on_feature_column_does_not_evaluate_udf_twice(spark):
    features_df = with_text_features(
        make_documents(spark, ["abc", None, "abc"]),
        "text",
        "size int",
        lambda texts: [pc.utf8_length(texts)],
    )
    filtered_df = features_df.where("size > 1")
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert filtered_df.collect() == [(0, "abc", 3), (2, "abc", 3)]


def test_invalid_utf8_becomes_replacement_character(spark):
    # The input is intentionally invalid UTF-8.
    malformed_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        with_text_features(malformed_df, "text", "seen string", lambda texts: [texts])
        .first()
        .seen
        == "a\ufffdb"
    )
