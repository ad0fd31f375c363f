"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Every stage except the last
preserves its input columns, which can have any names and contain nulls. All stages accept empty DataFrames, and text is
never truncated. The first stage drops null and empty texts, and the third drops duplicate rows. When run in isolation,
a stage handles those cases and breaks ties the same way as its underlying operator.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.llm import queries
from cardmart.llm.corpus import read_table
from cardmart.llm.decontamination import remove_contamination
from cardmart.llm.language import LETTER, UNDETERMINED, identify_language
from cardmart.llm.simhash import drop_near_duplicates
from cardmart.llm.toxicity import score_toxicity
from cardmart.session import create_session
from cardmart.workspace import materialize

# Texts scoring below this threshold match none of the corpus languages.
MIN_LANGUAGE_SCORE = 0.15


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in the `lang` column.

    If no document has a language label, keep every document that contains a letter.
    """
    model = queries.train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(LETTER))
    predictions = identify_language(_wrap_in_struct(docs), model, text="doc.text")
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions.where(is_known_language).select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. If there are no toxic labels, keep all documents."""
    model = queries.train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    scored_df = score_toxicity(_wrap_in_struct(docs), model, text="doc.text")
    return scored_df.where(F.col("score") < queries.TOXIC_SCORE).select("doc.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping one row per group with the smallest doc_id."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all benchmark passages, drop documents left empty, and update `n_chars`."""
    return remove_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), length="n_chars"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its position in a packed training sequence."""
    return queries.explode_pieces(queries.build_training_sequences(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing intermediate results as Parquet under the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args(argv)
    run(create_session(), args.corpus).write.parquet(args.output)


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a `doc` struct so that columns added by an operator cannot overwrite input columns."""
    return docs.select(F.struct("*").alias("doc"))


if __name__ == "__main__":
    main()
