"""Tests for toxicity scoring. The insults are synthetic test data and do not target anyone."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmart.llm.fuzzy_lexicon import MAX_TERM_CHARS, FuzzyLexicon, allowed_edits
from cardmart.llm.queries import document_toxicity, train_toxicity_model
from cardmart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_large_vocab_text,
    make_text,
)
from tests.support import make_dataframe

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ("nitwit", "blockhead", "dunce")


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


def score_texts(model, *texts):
    return model.score(pa.array(texts)).tolist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abé", min_size=1, max_size=10), unique=True),
    st.lists(st.text("abéz", max_size=12)),
)
def test_fuzzy_lexicon_finds_nearest_term(terms, words):
    for word, term_index, edits in zip(words, *FuzzyLexicon(terms).nearest(words)):
        distances = [(edit_distance(word, term), i) for i, term in enumerate(terms)]
        candidates = [
            (distance, i)
            for distance, i in distances
            if distance <= allowed_edits(terms[i])
        ]
        assert (
            (edits, term_index) == min(candidates) if candidates else term_index == -1
        )


def test_max_length_term_matches_within_allowed_edits():
    term = "a" * MAX_TERM_CHARS
    assert FuzzyLexicon([term]).nearest([term + "bb", term + "bbb", term * 9])[
        0
    ].tolist() == [0, -1, -1]


def test_flags_misspellings_but_not_ordinary_words():
    model = ToxicityModel.of_terms(INSULTS, ordinary=["dance"])
    assert (
        min(
            score_texts(
                model, "NITWIT!!", "a n1twit", "nitw*t", "what a blokhed", "dunnce"
            )
        )
        > 0.5
    )
    assert max(score_texts(model, "a dance", "nitwittedness", "block head", "")) == 0


def test_context_distinguishes_quotation_from_abuse():
    model = ToxicityModel.of_terms(INSULTS)
    mentions = [
        'The sign read "no nitwit may enter".',
        "Il a dit « nitwit ».",
        "The word nitwit is old.",
    ]
    assert max(score_texts(model, *mentions)) < 0.5
    baseline, between_quotes, apostrophes, targeted, quoted_and_unquoted = score_texts(
        model,
        "a nitwit",
        '"Yes" a nitwit "no"',
        "it's a nitwit, isn't it",
        "I said you nitwit",
        '"nitwit" - a nitwit',
    )
    assert (
        0.5
        < baseline
        == between_quotes
        == apostrophes
        == quoted_and_unquoted
        < targeted
    )
    assert score_texts(model, 'the word "', "nitwit", '" you')[1] == baseline


@pytest.mark.parametrize("spelling", ["bl0ckhead", "bl0ckh3ad"])
def test_flags_repeated_misspelling_in_long_text(spelling):
    model = ToxicityModel.of_terms(INSULTS)
    padding = make_text(1, 1600)
    alone, once, repeated = score_texts(
        model, spelling, f"{padding} {spelling}", f"{make_text(1, 31)} {spelling} " * 50
    )
    assert once < 0.5 < repeated == alone
    assert score_texts(model, f'{make_text(1, 31)} "{spelling}" ' * 50)[0] < 0.5


@pytest.fixture(scope="module")
def learned(spark):
    rng = random.Random(1)
    clean = [f"{make_text(seed, 30)} dance" for seed in range(150)]
    toxic = [f"{make_text(seed, 30)} {rng.choice(INSULTS)}" for seed in range(150, 210)]
    # Add benign words that co-occur with insults: one in a heavily duplicated text, one in a few distinct texts.
    toxic += ["a nitwit on a zeppelin"] * 100 + [
        f"{insult} harbour" for insult in INSULTS
    ]
    labels = [
        *enumerate([0] * len(clean) + [1] * len(toxic)),
        (0, None),
        (None, 1),
        (1, 0),
        (9999, 1),
    ]
    return fit_toxicity(
        make_documents(spark, [*clean, *toxic, None]),
        make_dataframe(spark, LABEL_SCHEMA, *labels),
    )


def test_fitted_lexicon_contains_only_predictive_terms(learned):
    assert sorted(learned.terms) == sorted(INSULTS)
    assert learned.ordinary == {"dance"}
    misspelled, exact, benign = score_texts(
        learned, "nitwitt", "dunce", "zeppelin harbour dance"
    )
    assert exact > misspelled > 0.5 > benign


def test_near_duplicates_of_long_toxic_text_do_not_displace_toxic_terms(spark):
    near_duplicates = [
        f"{make_large_vocab_text(0, 500)} nitwit copy{i}" for i in range(40)
    ]
    toxic = near_duplicates + [
        f"{make_text(seed, 30)} {INSULTS[seed % 3]}" for seed in range(30)
    ]
    docs_df = make_documents(
        spark, [*toxic, *(make_text(seed, 30) for seed in range(300))]
    )
    model = fit_toxicity(
        docs_df,
        docs_df.selectExpr("doc_id", f"int(doc_id < {len(toxic)}) AS toxic"),
        max_terms=50,
    )
    assert sorted(model.terms) == sorted(INSULTS)


def test_learns_rare_term_despite_thousands_of_cooccurring_words(spark):
    cooccurring_words = " ".join(f"w{i}" for i in range(6000))
    toxic = [f"{cooccurring_words} nitwit copy{i}" for i in range(60)] + [
        f"nitwit {n}" for n in range(30)
    ]
    filler = " ".join(f"f{i}" for i in range(1000))
    toxic += [f"{filler} blockhead rare{i}" for i in range(6)]
    docs_df = make_documents(
        spark, [*toxic, *(f"{filler} clean{i}" for i in range(400))]
    )
    labels_df = docs_df.selectExpr("doc_id", f"int(doc_id < {len(toxic)}) AS toxic")
    model = fit_toxicity(docs_df, labels_df)
    assert model.terms == ("nitwit", "blockhead")
    assert score_texts(model, "a blockhead")[0] > 0.5
    with pytest.raises(ValueError, match="max_terms"):
        fit_toxicity(docs_df, labels_df, max_terms=1)


def test_handles_edge_case_texts_duplicates_and_column_name_collisions(spark, learned):
    texts = [*EDGE_CASE_TEXTS, *[f"{make_text(1, 100_000)} dunce"] * 2]
    scored_rows = score_toxicity(
        make_documents(spark, texts).selectExpr("*", "'old' AS score"), learned
    ).collect()
    assert [row.score > 0.5 for row in scored_rows] == [False] * len(
        EDGE_CASE_TEXTS
    ) + [True] * 2
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert score_toxicity(make_documents(spark, []), learned).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_score_is_zero_without_toxic_training_examples(spark, labels):
    model = fit_toxicity(
        make_documents(spark, ["a dunce", "the dunce"]),
        make_dataframe(spark, LABEL_SCHEMA, *labels),
    )
    assert score_texts(model, "a dunce") == [0]


def test_training_excludes_held_out_labels(spark):
    docs_df = make_documents(
        spark,
        [
            f"{make_text(n, 9)} {'dunce' * (zlib.crc32(b'%d' % n) % 5 == 0)}"
            for n in range(100)
        ],
    )
    assert (
        train_toxicity_model(
            docs_df, docs_df.selectExpr("doc_id", "int(text LIKE '%dunce') AS toxic")
        ).terms
        == ()
    )


def test_held_out_precision_and_recall_on_corpus(spark, large_dir):
    labels = collect_by_id(spark.read.parquet(f"{large_dir}/labels.parquet"))
    scored_rows = document_toxicity(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    eval_pairs = [
        (row.predicted, labels[row.doc_id].toxic)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([toxic for predicted, toxic in eval_pairs if predicted]) > 0.95
    assert np.mean([predicted for predicted, toxic in eval_pairs if toxic]) > 0.9
