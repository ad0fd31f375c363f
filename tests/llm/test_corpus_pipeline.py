"""Corpus pipeline tests. All documents are synthetic, including the toxic examples."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import BYTE_BPE, reference_token_ids, make_text
from tests.support import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, doc int"
BENCHMARK_ITEM = make_text(999, 15)

CLEAN_DOCS = {
    doc_id: make_text(doc_id, 80, ("en", "fr")[doc_id % 2]) for doc_id in range(60)
} | {60: make_text(60, 20_000)}
UNKNOWN_LANGUAGE_DOCS = {
    100: None,
    101: "",
    102: "12 + 34",
    103: "これは学習していない言語です",
}
TOXIC_DOCS = {
    doc_id: f"{make_text(doc_id, 40)} nitwit" for doc_id in range(200, 240, 2)
} | {240: f"{make_text(240, 40)} n1twit"}
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[0],
    302: CLEAN_DOCS[2].upper(),
    304: f"{CLEAN_DOCS[60]} river",
}
CONTAMINATED_DOCS = {
    400: f"{make_text(400, 30)} {BENCHMARK_ITEM} {make_text(401, 30)}",
    402: BENCHMARK_ITEM,
}


def write_corpus(spark, corpus_dir, texts):
    rows = [
        (
            doc_id,
            text,
            None if doc_id in UNKNOWN_LANGUAGE_DOCS else ("en", "fr")[doc_id % 2],
            None,
            text and len(text) or 0,
            "mine",
            7,
        )
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in texts if doc_id < 240]
    make_dataframe(spark, DOCUMENT_SCHEMA, *rows, *rows[:3]).coalesce(2).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_dataframe(spark, "doc_id long, toxic int", *labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_dataframe(
        spark, "item_id long, text string", (1, BENCHMARK_ITEM)
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        CLEAN_DOCS
        | UNKNOWN_LANGUAGE_DOCS
        | TOXIC_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS,
    )
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        filter_stages,
        [UNKNOWN_LANGUAGE_DOCS, TOXIC_DOCS, [*DUPLICATE_DOCS, 0, 1, 2], [402]],
        strict=True,
    ):
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        input_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == input_df.dtypes
        ids_before, ids_after = (
            Counter(row.doc_id for row in df.collect()) for df in (input_df, docs_df)
        )
        assert ids_before == ids_after + Counter(list(removed_ids))

    expected = CLEAN_DOCS | {400: f"{make_text(400, 30)} \n {make_text(401, 30)}"}
    retained_rows = docs_df.select(
        "doc_id", "text", "n_chars", "score", "doc"
    ).collect()
    assert sorted(retained_rows) == [
        (doc_id, text, len(text), "mine", 7) for doc_id, text in expected.items()
    ]
    token_ids = {doc_id: [] for doc_id in expected}
    for piece in pack_stage(spark, docs_df, corpus_dir).orderBy("start").collect():
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert token_ids == {
        doc_id: [*reference_token_ids(BYTE_BPE, text), 1]
        for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    ("texts", "packed"),
    [({}, []), (UNKNOWN_LANGUAGE_DOCS, [103])],
    ids=["no rows", "no languages"],
)
def test_pipeline_runs_without_training_data(spark, tmp_path, texts, packed):
    assert [
        row.doc_id
        for row in corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, texts)
        ).collect()
    ] == packed
