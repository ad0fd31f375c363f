"""Extract the main text of web pages with two-pass, rule-based block classification.

The passes follow Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011).

1. Label each block good, bad or ambiguous by its link density, length and stop-word density. An ambiguous block is
   near-good if it resembles prose, is a sibling of a good paragraph, or is in a content region declared by the markup.
   Otherwise it is short.
2. Resolve ambiguous blocks from their nearest good or bad neighbours. They are kept between two good blocks and dropped
   between two bad ones. Between one of each, they are kept from the good block up to the farthest near-good block.

Good blocks are always kept. Page boundaries count as bad neighbours, while content region boundaries count as good
neighbours for the blocks inside, so a content region never causes a block outside it to be dropped. Blocks marked as
boilerplate are filtered out first, so an advert inside an article does not affect the surrounding lines.

Only block segmentation runs in Python. Both passes are Spark expressions over each page's blocks, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.llm.batches import apply_text_udf
from cardmart.llm.columns import temp_column_name
from cardmart.llm.html_blocks import BLOCK_TYPE, UNDECLARED, split_blocks
from cardmart.llm.words import to_strings

STOP_WORD_LANGUAGES = (
    "english",
    "french",
    "german",
    "spanish",
    "italian",
    "portuguese",
    "dutch",
    "russian",
)

SHORT_CHARS = 70
LONG_CHARS = 200
HIGH_STOP_WORD_DENSITY = 0.15
LOW_STOP_WORD_DENSITY = 0.08
LOW_LINK_DENSITY = 0.2
HIGH_LINK_DENSITY = 0.5

GOOD = "G"
NEAR_GOOD = "N"
HEADING = "H"
SHORT = "S"
BAD = "B"


def extract_main_text(
    pages: DataFrame,
    *,
    html: str = "html",
    output: str = "text",
    stop_words: Collection[str] | None = None,
) -> DataFrame:
    """Add or replace the `output` column with each page's main text, one block per line in document order.

    The result is an empty string if the HTML is null, empty or has no main text. Pages are parsed in full, even if long
    or malformed. Row order and duplicate rows are preserved, and empty input yields no rows. `stop_words` must be
    lowercase and defaults to Spark's lists for STOP_WORD_LANGUAGES.
    """
    if stop_words is None:
        stop_words = {
            word
            for language in STOP_WORD_LANGUAGES
            for word in StopWordsRemover.loadDefaultStopWords(language)
        }
    parsed_col, blocks_col, parents_col, regions_col = (
        temp_column_name() for _ in range(4)
    )
    parsed_html = apply_text_udf(
        pages.sparkSession,
        html,
        f"blocks array<{BLOCK_TYPE}>",
        lambda batch: [list(map(split_blocks, to_strings(batch)))],
    )
    return (
        pages.withColumn(parsed_col, parsed_html)
        .withColumn(blocks_col, _classify_blocks(f"{parsed_col}.blocks", stop_words))
        .withColumn(
            parents_col, F.array_distinct(_filter_good_blocks(F.col(blocks_col)).parent)
        )
        .withColumn(regions_col, _content_regions(F.col(blocks_col)))
        .withColumn(
            blocks_col,
            _reclassify_in_context(
                F.col(blocks_col), F.col(parents_col), F.col(regions_col)
            ),
        )
        .withColumn(output, _select_main_text(F.col(blocks_col)))
        .drop(parsed_col, blocks_col, parents_col, regions_col)
    )


def _classify_blocks(blocks_col: str, stop_words: Collection[str]) -> Column:
    """Filter out boilerplate and assign each remaining block a context-free `label`."""
    stop_words_sql = (
        ", ".join(f"'{word}'" for word in sorted(stop_words) if word.isalpha())
        or "NULL"
    )
    features = F.expr(rf"""
        transform(filter({blocks_col}, block -> NOT block.boilerplate), block -> struct(
            block,
            length(block.text) AS chars,
            aggregate(
                split(lower(block.text), '[^\\p{{L}}\\p{{N}}]+'),
                struct(0 AS words, 0 AS stops),
                (n, w) -> struct(n.words + int(w != '') AS words, n.stops + if(w IN ({stop_words_sql}), 1, 0) AS stops),
                n -> n.stops / greatest(n.words, 1)
            ) AS stop_words))""")
    return F.transform(
        features, lambda row: row.block.withField("label", _classify_block(row))
    )


def _classify_block(features: Column) -> Column:
    block = features.block
    n_chars = features.chars
    stop_word_density = features.stop_words
    link_density = block.link_chars / n_chars
    return (
        F.when(link_density > HIGH_LINK_DENSITY, BAD)
        .when(
            (block.heading == 1)
            | ((n_chars >= LONG_CHARS) & (stop_word_density >= HIGH_STOP_WORD_DENSITY)),
            GOOD,
        )
        .when(link_density > LOW_LINK_DENSITY, BAD)
        .when(block.heading > 0, HEADING)
        .when(n_chars < SHORT_CHARS, SHORT)
        .when(stop_word_density >= LOW_STOP_WORD_DENSITY, NEAR_GOOD)
        .otherwise(BAD)
    )


def _filter_good_blocks(blocks: Column) -> Column:
    return F.filter(blocks, lambda block: block.label == GOOD)


def _is_within_link_limit(block: Column) -> Column:
    return block.link_chars <= HIGH_LINK_DENSITY * F.length(block.text)


def _content_regions(blocks: Column) -> Column:
    """Return the declared region levels that contain prose, plus the highest with a block within the link limit."""
    prose_blocks = F.filter(blocks, lambda block: block.label.isin(GOOD, NEAR_GOOD))
    max_region = F.array_max(F.filter(blocks, _is_within_link_limit).region)
    return F.filter(
        F.array_union(prose_blocks.region, F.array(max_region)),
        lambda region: region > UNDECLARED,
    )


def _reclassify_in_context(
    blocks: Column, good_parents: Column, regions: Column
) -> Column:
    """Relabel blocks using page context, adding `place` (the index) and `declared` (whether in a content region).

    Blocks in a content region and siblings of good paragraphs are promoted to near-good unless they are mostly links.
    """

    def relabel(block: Column, position: Column, context: Column) -> Column:
        in_content_region = F.array_contains(context.regions, block.region)
        has_content_signal = in_content_region | F.array_contains(
            context.parents, block.parent
        )
        label = F.when(
            (block.label != GOOD) & _is_within_link_limit(block) & has_content_signal,
            NEAR_GOOD,
        ).otherwise(block.label)
        return (
            block.withField("label", label)
            .withField("place", position)
            .withField("declared", in_content_region)
        )

    # Bind these once per page. If referenced only inside the lambda, they would be inlined and recomputed per block.
    context_array = F.array(
        F.struct(good_parents.alias("parents"), regions.alias("regions"))
    )
    return F.transform(
        context_array,
        lambda context: F.transform(
            blocks, lambda block, i: relabel(block, i, context)
        ),
    )[0]


def _select_main_text(blocks: Column) -> Column:
    """Join the text of the blocks retained by the neighbour rules, across the page or within its content regions."""
    content_blocks = F.filter(blocks, lambda block: block.declared)
    positions = F.sort_array(
        F.array_union(
            _retained_positions(blocks, F.lit(BAD)),
            _retained_positions(content_blocks, F.lit(GOOD)),
        )
    )
    return F.array_join(
        F.transform(positions, lambda position: blocks[position].text), "\n"
    )


def _retained_positions(blocks: Column, boundary_label: Column) -> Column:
    """Return the positions of the blocks to keep, padding both ends of the sequence with `boundary_label`.

    The labels are concatenated and split into runs at each bad block. Only runs containing a good block are kept,
    after trimming leading short blocks and trailing short blocks and headings.
    """
    runs = F.split(
        F.concat(boundary_label, F.array_join(blocks.label, ""), boundary_label), BAD
    )

    def relabel_run(run: Column) -> Column:
        left_trimmed = F.ltrim(run, F.lit(SHORT))
        retained = F.when(
            run.contains(GOOD), F.rtrim(left_trimmed, F.lit(SHORT + HEADING))
        ).otherwise("")
        return F.lpad(F.rpad(retained, F.length(left_trimmed), BAD), F.length(run), BAD)

    final_labels = F.slice(
        F.split(F.array_join(F.transform(runs, relabel_run), BAD), ""),
        2,
        F.size(blocks),
    )
    return F.array_compact(
        F.zip_with(
            blocks.place,
            final_labels,
            lambda position, label: F.when(label != BAD, position),
        )
    )
