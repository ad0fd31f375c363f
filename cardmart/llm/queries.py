"""Queries that run each operator on a full corpus with production settings, returning one row per input.

A corpus is a directory containing `documents`, `pages`, `labels` and `benchmark` as `<table>.parquet`.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.llm.columns import text_or_empty
from cardmart.llm.corpus import in_fold, read_table
from cardmart.llm.decontamination import find_contamination
from cardmart.llm.html_text import extract_main_text
from cardmart.llm.language import LanguageModel, fit_languages, identify_language
from cardmart.llm.packing import pack_documents
from cardmart.llm.simhash import find_near_duplicate_groups
from cardmart.llm.token_counts import count_tokens
from cardmart.llm.token_store import read_tokens, write_tokens
from cardmart.llm.tokenizer import TOKEN_ID_DTYPE, tokenizer_path
from cardmart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from cardmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    label_urls,
    mine_rules,
)
from cardmart.workspace import create_scratch_dir

SITE_RULES = (
    SiteRule(BLOCK, "net"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)

COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
TRAINING_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 0
PACKING_END_ID = 1

TOXIC_SCORE = 0.5


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to association rules mined from the crawl."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, SITE_RULES, mine_rules(label_urls(pages, SITE_RULES)))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap the benchmark, and a digest of the matched item ids."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest doc_id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte count, token count and whether it exceeds TOKEN_LIMIT."""
    counted = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counted.select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store, then read it back to report each document's offset, length and checksum."""
    store_path = output_dir or create_scratch_dir(spark, "token-store")
    docs = read_table(spark, data_dir, "documents")
    write_tokens(
        docs,
        store_path,
        tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir),
        STORE_END_ID,
    )
    checksum = F.arrow_udf(_checksums, "long")("ids").alias("ids_crc32")
    return read_tokens(spark, store_path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into training sequences and return the position of each document piece."""
    return explode_pieces(
        build_training_sequences(
            read_table(spark, data_dir, "documents"), tokenizer_dir
        )
    ).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. `held_out` flags the third excluded from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(docs, train_language_model(docs))
    return predictions.select(
        "doc_id", _language_holdout().alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. `held_out` flags the fifth excluded from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _toxicity_holdout().alias("held_out"), "score", predicted
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language classifier on the documents' `lang` labels, excluding the holdout set."""
    return fit_languages(docs.where(~_language_holdout()))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on `labels`, excluding the holdout set."""
    return fit_toxicity(docs, labels.where(~_toxicity_holdout()))


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    return pack_documents(
        docs, tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir), PACKING_END_ID
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its slice of the sequence's `ids` and the checksum of that slice."""
    id_bytes = TOKEN_ID_DTYPE.itemsize
    pieces = sequences.select(
        "sequence_id", "window", "step_id", "rank", "ids", F.inline("pieces")
    )
    pieces = pieces.withColumn(
        "ids", F.expr(f"substring(ids, offset * {id_bytes} + 1, length * {id_bytes})")
    )
    meta_cols = "sequence_id", "offset", "window", "step_id", "rank"
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        *meta_cols,
        "ids",
    )


def _language_holdout() -> Column:
    return in_fold(1, 3)


def _toxicity_holdout() -> Column:
    return in_fold(0, 5)


def _checksums(documents: pa.Array) -> pa.Array:
    ids = documents.values.to_numpy().astype(TOKEN_ID_DTYPE)
    bounds = documents.offsets.to_numpy()
    return pa.array(
        np.array(
            [zlib.crc32(ids[start:end]) for start, end in zip(bounds, bounds[1:])],
            np.int64,
        )
    )
