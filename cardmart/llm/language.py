"""Language identification by kernel ridge regression on a string kernel.

The kernel is the blended-spectrum presence kernel of Ionescu, Popescu and Cahill, "String Kernels for Native Language
Identification" (2016): the number of character n-grams, up to a maximum length, that two texts share, normalized so
that self-similarity is 1. The Nystroem approximation restricts the regression to a set of landmark texts. One
one-vs-rest regression is fitted per language.

Binary presence features become less informative as a text grows, so each text is split into passages that cover it
entirely, and its score is the length-weighted average of the passage scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmart.llm.batches import with_text_features, prepare_workers
from cardmart.llm.columns import text_or_empty
from cardmart.llm.words import Characters, character_class, offsets, concat_ranges
from cardmart.session import create_small_dataframe
from cardmart.workspace import materialize

UNDETERMINED = "und"
LETTER = r"[\p{L}]"
LETTER_OR_MARK = r"[\p{L}\p{M}]"

MAX_LANGUAGES = 1000
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 15
PASSAGE_CHARS = 2048
PASSAGES_PER_BATCH = 128
# Train on excerpts of several lengths so the model also handles short texts. Each excerpt fits in one passage.
EXCERPT_CHARS = (24, 160, 2000)
# The prime nearest to 2^32 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with one column of `weights` per language.

    `weights` is the product of the landmark feature matrix and the regression coefficients, so prediction takes a
    single matrix multiplication instead of a kernel evaluation against every landmark.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and its score for each text."""
        passages = Passages(texts)
        passage_scores = np.concatenate(
            [features @ self.weights for features in passages.features()]
        )
        text_scores = np.add.reduceat(
            passage_scores * passages.shares[:, None], passages.first[:-1]
        )
        # Column 0 is UNDETERMINED, selected only if the text has no letters or the model has no languages.
        class_scores = np.column_stack(
            [np.where(passages.has_letter, -np.inf, np.inf), text_scores]
        )
        best_class = class_scores.argmax(axis=1)
        # Round away floating-point noise in the matrix products, which varies with the batch shape.
        score = (
            np.where(best_class > 0, class_scores.max(axis=1), 0).clip(0, 1).round(4)
        )
        return np.array([UNDETERMINED, *self.languages], object)[best_class], score


def fit_languages(
    examples: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    texts_per_language: int = 1000,
    landmarks: int = 768,
    ridge: float = 0.05,
) -> LanguageModel:
    """Fit a model on at most `texts_per_language` distinct texts per language, sampled by hash.

    Rows with a null label or no letters are ignored. If no rows remain, the model has no languages.
    """
    excerpts = materialize(
        _sample_excerpts(examples, text, label, texts_per_language), "language-excerpts"
    )
    languages = sorted(
        row.label for row in excerpts.select("label").distinct().collect()
    )
    if not languages:
        return LanguageModel((), np.zeros((2**FEATURE_BITS, 0), np.float32))

    # Select landmarks round-robin to balance them across languages.
    landmark_rows = (
        excerpts.orderBy("turn", "label", "text").select("text").take(landmarks)
    )
    basis = _Landmarks.of(pa.array([row.text for row in landmark_rows]))
    gram, targets = _build_normal_equations(excerpts, basis, languages)
    features = basis.features()
    penalty = ridge * (features @ features.T) + 1e-6 * np.eye(len(features))
    weights = np.zeros((2**FEATURE_BITS, len(languages)), np.float32)
    weights[basis.columns] = features.T @ np.linalg.solve(
        gram + penalty, targets
    ).astype(np.float32)
    return LanguageModel(tuple(languages), weights)


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and its `score` in [0, 1], replacing any existing columns with those names.

    Null texts and texts without letters are UNDETERMINED with score 0, as is every text if the model has no languages.
    Out-of-distribution texts score near 0. Ties are broken by language sort order. Texts are never truncated.
    Row order and duplicates are preserved, and empty input produces empty output.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_features(
        docs,
        text,
        "lang_pred string, score double",
        lambda texts: model_bc.value.predict(texts),
    )


class Passages:
    """A batch of texts, each split into equal-length passages of at most PASSAGE_CHARS characters.

    `first[t]` is the index of the first passage of text `t`. Letters are lowercased, and every character that is not
    a letter or mark maps to the same separator.
    """

    def __init__(self, texts: pa.Array):
        characters = Characters(pc.utf8_lower(texts))
        starts = characters.bounds[:-1]
        sizes = np.diff(characters.bounds)
        counts = -(-sizes // PASSAGE_CHARS)
        self.first = offsets(counts)
        self.shares = np.repeat(1 / counts, counts)
        self.has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
            zero_copy_only=False
        )

        # Left-pad each text with separators so n-grams do not cross text boundaries.
        padding = MAX_NGRAM_LENGTH - 1
        letters = characters.points * character_class(LETTER_OR_MARK).take(
            characters.points
        )
        self._points = np.insert(letters, starts.repeat(padding), 0)
        local_starts = (
            concat_ranges(np.zeros_like(counts), counts)
            * sizes.repeat(counts)
            // counts.repeat(counts)
        )
        splits = (
            (starts + padding * np.arange(len(starts))).repeat(counts)
            + local_starts
            + padding * (local_starts > 0)
        )
        self._bounds = np.append(splits, len(self._points))

    def presence(self) -> Iterator[np.ndarray]:
        """Yield boolean matrices of hashed n-gram presence, one row per passage, up to PASSAGES_PER_BATCH rows each."""
        for batch_start in range(0, len(self._bounds) - 1, PASSAGES_PER_BATCH):
            bounds = self._bounds[batch_start : batch_start + PASSAGES_PER_BATCH + 1]
            overlap = min(bounds[0], MAX_NGRAM_LENGTH - 1)
            code_points = self._points[bounds[0] - overlap : bounds[-1]]
            present = np.zeros((len(bounds) - 1, 2**FEATURE_BITS), bool)
            row_starts = np.repeat(
                np.arange(len(present)) << FEATURE_BITS, np.diff(bounds)
            )
            # Keep only n-grams that end in a letter or in the first separator after a letter.
            valid_mask = (code_points | np.roll(code_points, 1)) != 0
            hashes = np.zeros_like(code_points)
            for length in range(1, MAX_NGRAM_LENGTH + 1):
                hashes = (
                    np.roll(hashes ^ hashes >> 15, 1)
                    + code_points
                    + np.uint32(length << 24)
                ) * HASH_MULTIPLIER
                present.ravel()[
                    row_starts + ((hashes >> 32 - FEATURE_BITS) * valid_mask)[overlap:]
                ] = True
            present[:, 0] = False
            yield present

    def features(self) -> Iterator[np.ndarray]:
        """Yield presence matrices with L2-normalized rows, so the kernel of two passages is their dot product."""
        return map(_normalize_rows, self.presence())


@dataclass(frozen=True)
class _Landmarks:
    """The bit-packed landmark presence matrix, restricted to its nonzero `columns`."""

    columns: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Landmarks:
        present = np.concatenate(list(Passages(texts).presence()))
        columns = np.flatnonzero(present.any(axis=0))
        return cls(columns, np.packbits(present[:, columns], axis=1))

    def features(self) -> np.ndarray:
        return _normalize_rows(
            np.unpackbits(self.bits, axis=1, count=len(self.columns))
        )


def _normalize_rows(present: np.ndarray) -> np.ndarray:
    rows = present.astype(np.float32)
    rows /= np.sqrt(
        [[max(np.count_nonzero(row), 1)] for row in present], dtype=np.float32
    )
    return rows


def _sample_excerpts(
    examples: DataFrame, text: str, label: str, per_language: int
) -> DataFrame:
    """Sample training excerpts as `label`, `text` and `turn`, the source text's rank within its language's sample."""
    labelled = (
        examples.select(
            F.col(label).cast("string").alias("label"),
            text_or_empty(text).alias("text"),
        )
        .where(F.col("label").isNotNull() & F.col("text").rlike(LETTER))
        .withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    )
    # Downsample each language to slightly above the target size to bound the window partitions.
    fractions = labelled.groupBy("label").agg(
        (1.5 * per_language / F.approx_count_distinct("draw")).alias("share")
    )
    fractions = [row.asDict() for row in fractions.take(MAX_LANGUAGES + 1)]
    if len(fractions) > MAX_LANGUAGES:
        raise ValueError(
            f"{label} has over {MAX_LANGUAGES} values, so it does not name languages"
        )
    excerpt_start = (
        F.greatest((F.length("text") - max(EXCERPT_CHARS)) / 2, F.lit(0)).cast("int")
        + 1
    )
    sample = (
        labelled.join(
            F.broadcast(
                create_small_dataframe(
                    examples.sparkSession, fractions, "label string, share double"
                )
            ),
            "label",
        )
        .where("draw <= share")
        .select(
            "label",
            "draw",
            F.substr("text", excerpt_start, F.lit(max(EXCERPT_CHARS))).alias("text"),
        )
        .distinct()
        .withColumn(
            "turn",
            F.row_number().over(Window.partitionBy("label").orderBy("draw", "text")),
        )
        .where(F.col("turn") <= per_language)
    )
    excerpts = F.array_distinct(
        F.array(*(F.right("text", F.lit(size)) for size in EXCERPT_CHARS))
    )
    return sample.select("label", "turn", F.explode(excerpts).alias("text")).where(
        F.col("text").rlike(LETTER)
    )


def _build_normal_equations(
    excerpts: DataFrame, basis: _Landmarks, languages: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'K and K'Y, where K is the excerpt-by-landmark kernel matrix and Y holds the one-hot language labels."""
    prepare_workers(excerpts.sparkSession)
    basis_bc = excerpts.sparkSession.sparkContext.broadcast(basis)
    n_landmarks = len(basis.bits)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        columns = basis_bc.value.columns
        landmarks = basis_bc.value.features()
        total = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for batch in batches:
            kernel = np.concatenate(
                [
                    rows[:, columns] @ landmarks.T
                    for rows in Passages(batch["text"]).features()
                ]
            )
            targets = np.eye(len(languages))[
                pc.index_in(batch["label"], pa.array(languages)).to_numpy()
            ]
            total += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [total.tobytes()]})

    # Each task returns one matrix to the driver, so coalesce to limit how many are collected.
    partial_sums = (
        excerpts.coalesce(8).mapInArrow(compute_partial_sums, "sums binary").collect()
    )
    total = sum(
        np.frombuffer(row.sums).reshape(n_landmarks, -1) for row in partial_sums
    )
    return total[:, :n_landmarks], total[:, n_landmarks:]
