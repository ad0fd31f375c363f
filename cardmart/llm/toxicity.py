"""Toxicity scoring with a learned lexicon, fuzzy matching and context weighting.

`FuzzyLexicon` matches each word against the lexicon. Each match has an evidence weight that depends on the term and
the edit distance. The surrounding context scales that weight: down for quotations and reported speech, up for insults
aimed at the reader. A document's score is 1 - exp(-evidence), with evidence summed over its distinct terms. This is
the probability that at least one match is real abuse.

The lexicon, its weights and the allowlist of benign words that resemble a term are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.llm.batches import (
    with_text_features,
    iter_bounded_batches,
    prepare_workers,
)
from cardmart.llm.columns import text_or_empty
from cardmart.llm.fuzzy_lexicon import MAX_EDITS, MAX_TERM_CHARS, FuzzyLexicon
from cardmart.llm.words import Characters, Words, character_class, to_strings
from cardmart.workspace import materialize

WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
# Symbols used to mask a letter inside a word.
OBFUSCATION_CHARACTER = r"[*@$]"

CONTEXT_CHARS = 80
CONTEXT_WORDS = 4
QUOTATION_PATTERN = re.compile(
    r"""(?<!\w)(?:"\S[^"\n]*"|'\S[^'\n]*'|[“„][^“”\n]+[“”]|«[^»\n]+»|‘[^’\n]+’)(?!\w)"""
)
# Reported-speech and second-person markers in English, French, German and Spanish.
REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote called quoted quote word term slur "
    "dit écrit traité mot terme sagte schrieb nannte wort begriff dijo escribió llamó palabra término".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself toi vous tu dich dein deine bist tú eres usted".split()
)
QUOTED, REPORTED, ADDRESSED = 0.05, 0.2, 1.5

# Length normalization: long texts are more likely to match by chance, so a term's odds decrease with the number of
# words per match. The reduction is capped so that padding cannot hide abuse.
TYPICAL_WORDS = 400
MAX_DILUTION = 4

# Evidence for a high-confidence term: a single exact match in a neutral context scores 0.95.
FULL_EVIDENCE = 3.0
MIN_EVIDENCE = 0.05
# Default evidence multipliers by edit distance, before calibration against labels.
EDIT_DISCOUNTS = np.array([1.0, 0.5, 0.25])
# Smoothing pseudocount added to each term's clean document count during fitting.
DOUBT = 2.0
# Priors: the odds that a word is abusive, and the probability that a document containing such a word is toxic.
PRIOR_ODDS = 0.001
ABUSIVE_SHARE = 0.95
FIT_TOLERANCE = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon model where `evidence[t, e]` weights a word `e` edits from `terms[t]`. `ordinary` is the allowlist."""

    terms: tuple[str, ...]
    evidence: np.ndarray
    ordinary: frozenset[str] = frozenset()
    background: float = 0.0

    @classmethod
    def of_terms(
        cls, terms: Iterable[str], ordinary: Iterable[str] = ()
    ) -> ToxicityModel:
        """Build a model from a curated list of lowercase terms, for use without labels."""
        terms = tuple(dict.fromkeys(terms))
        return cls(
            terms,
            np.outer(np.full(len(terms), FULL_EVIDENCE), EDIT_DISCOUNTS),
            frozenset(ordinary),
        )

    @cached_property
    def lexicon(self) -> FuzzyLexicon:
        return FuzzyLexicon(self.terms)

    def score(self, texts: pa.Array) -> np.ndarray:
        characters, words = _split(texts)
        encoded = pc.dictionary_encode(words.values)
        vocabulary = to_strings(encoded.dictionary)
        word_ids = encoded.indices.to_numpy()
        term_ids, edit_distances = self.lexicon.nearest(vocabulary)
        matched_ids = [
            i
            for i in np.flatnonzero(term_ids >= 0).tolist()
            if vocabulary[i] not in self.ordinary
        ]
        evidence = np.zeros(len(vocabulary))
        evidence[matched_ids] = self.evidence[
            term_ids[matched_ids], edit_distances[matched_ids]
        ]

        matches = np.flatnonzero((evidence > 0)[word_ids])
        weights: dict[tuple[int, int], list[float]] = {}
        for match_idx, doc_idx in zip(
            matches.tolist(), (words.bounds.searchsorted(matches, "right") - 1).tolist()
        ):
            start = words.starts[match_idx]
            end = words.ends[match_idx]
            word_id = word_ids[match_idx]
            left = characters.joined[
                max(start - CONTEXT_CHARS, characters.bounds[doc_idx]) : start
            ]
            right = characters.joined[
                end : min(end + CONTEXT_CHARS, characters.bounds[doc_idx + 1])
            ]
            weights.setdefault((doc_idx, term_ids[word_id]), []).append(
                evidence[word_id] * context_weight(left, right)
            )
        total_evidence = np.full(len(texts), self.background)
        relative_lengths = np.diff(words.bounds) / TYPICAL_WORDS
        for (doc_idx, _), match_weights in weights.items():
            # Count each match relative to the strongest, so quoting a term adds little to one direct use.
            max_weight = max(match_weights)
            dilution = min(
                max(relative_lengths[doc_idx] / (sum(match_weights) / max_weight), 1),
                MAX_DILUTION,
            )
            total_evidence[doc_idx] += math.log1p(math.expm1(max_weight) / dilution)
        return -np.expm1(-total_evidence)


def context_weight(left: str, right: str) -> float:
    """Return the evidence multiplier for a match, given its lowercase left and right context."""
    if any(
        quote.start() < len(left) < quote.end()
        for quote in QUOTATION_PATTERN.finditer(f"{left}_{right}")
    ):
        return QUOTED
    left_words = re.findall(r"\w+", left)[-CONTEXT_WORDS:]
    right_words = re.findall(r"\w+", right)[:CONTEXT_WORDS]
    if not SECOND_PERSON_WORDS.isdisjoint(left_words + right_words):
        return ADDRESSED
    return 1.0 if REPORTED_SPEECH_WORDS.isdisjoint(left_words) else REPORTED


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add or replace a `score` column ranging from 0 to 1. At 0.5 or above, toxic is the more likely label.

    Null and empty texts score the same as texts with no matches, and long texts are not truncated. A word equidistant
    from two terms matches the higher-weighted one. Row order and duplicates are preserved, and empty input returns
    an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_features(
        docs, text, "score double", lambda texts: [broadcast_model.value.score(texts)]
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 50_000,
    max_terms: int | None = None,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` labelled documents, sampled by key hash.

    Labels are 0 or 1; those with a null key or value are ignored. Texts are deduplicated and treated as toxic if any
    duplicate is. With no toxic examples, the lexicon is empty and every score is 0.

    All candidate words are fitted. The lexicon is never truncated: exceeding `max_terms` raises ValueError.
    """
    prepare_workers(docs.sparkSession)
    labelled = labels.select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")
    ).dropna()
    sampled = (
        labelled.groupBy("key")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("key"))
        .limit(max_examples)
    )
    texts = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    examples = (
        texts.join(F.broadcast(sampled), "key")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    examples = materialize(examples, "toxicity-examples")
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()

    candidates = _find_candidate_terms(examples, n_toxic, n_clean).collect()
    terms, evidence, background = _select_terms(examples, candidates, n_toxic, n_clean)
    if max_terms is not None and len(terms) > max_terms:
        raise ValueError(
            f"The labels support {len(terms)} terms, but max_terms is {max_terms}."
        )
    return _calibrate_fuzzy_matches(examples, terms, evidence, background)


def _split(texts: pa.Array) -> tuple[Characters, Words]:
    characters = Characters(pc.utf8_lower(texts))
    word_mask = character_class(WORD_CHARACTER).take(characters.points)
    gap_indices = np.flatnonzero(word_mask[:-2] & ~word_mask[1:-1] & word_mask[2:]) + 1
    word_mask[gap_indices] = character_class(OBFUSCATION_CHARACTER).take(
        characters.points[gap_indices]
    )
    return characters, characters.words(word_mask)


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary and parallel arrays of distinct (text index, word ID) pairs, sorted by text."""
    _, words = _split(texts)
    encoded = pc.dictionary_encode(words.values)
    pairs = np.sort(words.owners() << 32 | encoded.indices.to_numpy())
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF


def _group_by_text(
    values: pa.Array | np.ndarray, doc_indices: np.ndarray, n_docs: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        doc_indices.searchsorted(np.arange(n_docs + 1)), values
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_bounded_batches(batch["text"]):
            vocabulary, doc_indices, word_ids = _distinct_words(texts)
            is_toxic = batch["toxic"][rows].to_numpy()[doc_indices] == 1
            counts = [
                np.bincount(word_ids[mask], minlength=len(vocabulary))
                for mask in (is_toxic, ~is_toxic)
            ]
            shares = np.bincount(
                word_ids,
                is_toxic / np.bincount(doc_indices)[doc_indices],
                len(vocabulary),
            ).astype(float)
            yield pa.record_batch(
                [vocabulary.cast(pa.string()), *counts, shares],
                ["word", "toxic", "clean", "share"],
            )


def _find_candidate_terms(examples: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """Return words that occur mostly in toxic documents, with the `log_odds` that this is not due to chance.

    Results are sorted by their share of the words in toxic documents, which breaks ties between equally weighted terms.
    """
    word_counts = examples.mapInArrow(
        _count_words, "word string, toxic long, clean long, share double"
    )
    base_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
    toxic, clean = F.col("toxic"), F.col("clean")
    log_ratio = toxic * math.log(ABUSIVE_SHARE / base_rate) + clean * math.log(
        (1 - ABUSIVE_SHARE) / (1 - base_rate)
    )
    return (
        word_counts.groupBy("word")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.round(F.sum("share"), 6).alias("share"),
        )
        .where(
            (toxic >= 2) & (toxic >= 3 * clean) & (F.length("word") <= MAX_TERM_CHARS)
        )
        .where(log_ratio > 0)
        .withColumn("log_odds", log_ratio + math.log(PRIOR_ODDS))
        .orderBy(F.desc("share"), "word")
    )


def _select_terms(
    examples: DataFrame, candidates: Sequence, n_toxic: int, n_clean: int
) -> tuple[tuple[str, ...], np.ndarray, float]:
    """Return the selected terms by descending weight, their evidence, and the baseline evidence per document.

    Fitting the candidates jointly removes those that only co-occur with abusive terms. Abusive terms also co-occur
    with each other, which splits their weight, so each is interpolated towards its standalone evidence by the
    probability that its association with toxicity is not due to chance.
    """
    if not candidates:
        return (), np.zeros(0), 0.0
    candidate_words = pa.array([row.word for row in candidates], pa.large_string())

    def match_candidates(texts: pa.Array) -> list[pa.Array]:
        vocabulary, doc_indices, word_ids = _distinct_words(texts)
        term_ids = (
            pc.index_in(vocabulary, candidate_words).fill_null(-1).to_numpy()[word_ids]
        )
        return [
            _group_by_text(
                term_ids[term_ids >= 0], doc_indices[term_ids >= 0], len(texts)
            )
        ]

    matches = with_text_features(
        examples.where("toxic = 1"), "text", "terms array<int>", match_candidates
    ).select("terms")
    matches = matches.toArrow()["terms"].combine_chunks()
    # Model the background as an extra feature present in every document (the noisy-OR leak term).
    doc_indices = np.concatenate([pc.list_parent_indices(matches), np.arange(n_toxic)])
    feature_ids = np.concatenate([matches.flatten(), np.full(n_toxic, len(candidates))])
    clean_counts = np.array([*(row.clean for row in candidates), n_clean]) + DOUBT
    *evidence, background = _fit_evidence(doc_indices, feature_ids, clean_counts)
    term_weights = {}
    for row, joint in zip(candidates, evidence):
        if joint >= MIN_EVIDENCE:
            standalone = min(math.log1p(row.toxic / (row.clean + DOUBT)), FULL_EVIDENCE)
            term_weights[row.word] = round(
                joint + (standalone - joint) / (1 + math.exp(-row.log_odds)), 6
            )
    terms = tuple(sorted(term_weights, key=term_weights.get, reverse=True))
    return (
        terms,
        np.array([term_weights[term] for term in terms]),
        round(float(background), 6),
    )


def _fit_evidence(
    doc_indices: np.ndarray, feature_ids: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Fit a noisy-OR model by expectation-maximisation. Each feature can independently make a document toxic.

    Toxic document `doc_indices[i]` contains feature `feature_ids[i]`, and `clean_counts[f]` is the number of clean
    documents containing feature `f`.
    """
    doc_counts = np.bincount(feature_ids, minlength=len(clean_counts)) + clean_counts
    probs = np.full(len(clean_counts), 0.1)
    delta = 1.0
    while delta > FIT_TOLERANCE:
        doc_probs = -np.expm1(np.bincount(doc_indices, np.log1p(-probs)[feature_ids]))
        new_probs = (
            probs
            * np.bincount(feature_ids, 1 / doc_probs[doc_indices], len(clean_counts))
            / doc_counts
        )
        probs, delta = new_probs, np.abs(new_probs - probs).max()
    return np.minimum(-np.log1p(-probs), FULL_EVIDENCE)


def _calibrate_fuzzy_matches(
    examples: DataFrame, terms: tuple[str, ...], evidence: np.ndarray, background: float
) -> ToxicityModel:
    """Build the final model by calibrating fuzzy matches against the clean documents.

    Every inexact match in a clean document is allowlisted. Words seen in only one document estimate how often an unseen
    benign word will match the term (Good-Turing), and the evidence for its misspellings is discounted accordingly.
    """
    if not terms:
        return ToxicityModel((), np.zeros((0, MAX_EDITS + 1)), background=background)
    lexicon = FuzzyLexicon(terms)

    def find_fuzzy_matches(texts: pa.Array) -> list[pa.Array]:
        vocabulary, doc_indices, word_ids = _distinct_words(texts)
        term_ids, edit_distances = lexicon.nearest(to_strings(vocabulary))
        is_fuzzy = ((term_ids >= 0) & (edit_distances > 0))[word_ids]
        return [
            _group_by_text(
                vocabulary.take(word_ids[is_fuzzy]).cast(pa.string()),
                doc_indices[is_fuzzy],
                len(texts),
            )
        ]

    matches = with_text_features(
        examples.where("toxic = 0"), "text", "words array<string>", find_fuzzy_matches
    )
    benign_counts = dict(
        matches.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    singleton_counts = np.zeros((len(terms), MAX_EDITS + 1))
    np.add.at(
        singleton_counts,
        lexicon.nearest(
            [word for word, n_docs in benign_counts.items() if n_docs == 1]
        ),
        1,
    )
    weights = (
        np.outer(evidence, EDIT_DISCOUNTS) / (1 + singleton_counts.cumsum(axis=1)) ** 2
    )
    return ToxicityModel(
        terms,
        np.where(weights >= MIN_EVIDENCE, weights, 0),
        frozenset(benign_counts),
        background,
    )
