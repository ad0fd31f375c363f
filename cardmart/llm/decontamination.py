"""Detect and remove benchmark contamination in training text, using one FM-index per shard.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is an n-gram of
`window_words` words from a benchmark item; a shorter item is a single window. Each task indexes its documents shard by
shard and searches each shard for all windows, so the corpus is never shuffled.

The benchmark is the query set. A Spark job partitions it into blocks of bounded size and writes each block's windows
to a file in the shared directory. The search tasks load those files and make one pass per block.

Null or empty documents and items have no words and no matches. An item with a null ID still matches, but is omitted
from `item_ids`. Item IDs are deduplicated. A document is never split across shards, regardless of length. Row order
and duplicate rows are preserved. An empty corpus yields no rows, and an empty benchmark yields no matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.llm.batches import BATCH_BYTES, apply_text_udf, prepare_workers
from cardmart.llm.columns import temp_column_name, text_or_empty
from cardmart.llm.fm_index import NO_SYMBOL, FMIndex
from cardmart.llm.words import (
    Characters,
    Words,
    character_class,
    offsets,
    concat_ranges,
)
from cardmart.operators.ranking import rank_rows
from cardmart.session import create_small_dataframe
from cardmart.workspace import materialize, create_scratch_dir

WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WINDOW_WORDS = 10
BLOCK_CHARS = 4 * 2**20

SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
FINDINGS_SCHEMA = f"n_words long, spans {SPANS_TYPE}, item_ids array<string>"
WINDOWS_SCHEMA = "vocabulary array<string>, item_ids array<string>, words binary, items binary, item_bounds binary"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = BATCH_BYTES,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Match each document against the windows of `benchmark` (item_id, text), adding or replacing these columns:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a match;
    - `spans`: the matches as word and code point offsets, with overlapping or adjacent matches merged. Offsets are
      zero-based and end-exclusive;
    - `item_ids`: the IDs of the items with a matching window, as sorted strings.
    """
    searches = [
        _ShardSearch(block, window_words)
        for block in _distribute_window_blocks(benchmark, window_words, block_chars)
    ]
    return _with_findings(docs, text, searches, shard_bytes)


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    length: str | None = None,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = BATCH_BYTES,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Replace each span detected by `find_contamination` with a newline.

    If removing a span joins the surrounding words into a new match, that is removed too, so no matches remain.
    If given, the `length` column is updated to the new code point count. Fully contaminated documents are dropped.
    Clean documents and all other columns are unchanged.
    """
    blocks = _distribute_window_blocks(benchmark, window_words, block_chars)
    searches = [_ShardSearch(block, window_words, across_cuts=True) for block in blocks]
    cleaned_doc = F.col("doc").withField(
        text, _remove_spans(text_or_empty(f"doc.{text}"), F.col("spans"))
    )
    if length:
        cleaned_doc = cleaned_doc.withField(
            length, F.length(cleaned_doc[text]).cast(docs.schema[length].dataType)
        )
    is_contaminated = F.col("n_hit") > 0

    def remove_matches(input_df: DataFrame) -> DataFrame:
        retained_df = _with_findings(
            input_df, f"doc.{text}", searches, shard_bytes
        ).where("n_hit = 0 OR n_hit < n_words")
        return retained_df.select(
            F.when(is_contaminated, cleaned_doc).otherwise(F.col("doc")).alias("doc"),
            "n_hit",
        )

    df = remove_matches(docs.select(F.struct("*").alias("doc")))
    clean_dfs = []
    # Removing one block's match can create a match for another, so recheck modified documents against all blocks.
    while (
        len(searches) > 1
        and not (df := materialize(df, "cut-documents"))
        .where(is_contaminated)
        .isEmpty()
    ):
        clean_dfs.append(df.where(~is_contaminated))
        df = remove_matches(df.where(is_contaminated).select("doc"))
    return reduce(DataFrame.union, clean_dfs, df).select("doc.*")


def _with_findings(
    docs: DataFrame, text: str, searches: Sequence[_ShardSearch], shard_bytes: int
) -> DataFrame:
    findings_col = temp_column_name()
    for block_idx, search in enumerate(searches):
        findings = apply_text_udf(
            docs.sparkSession, text, FINDINGS_SCHEMA, search, shard_bytes
        )
        if block_idx == 0:
            docs = docs.withColumn(findings_col, findings)
        else:
            # Materialize the previous pass so that no task holds two blocks in memory at once.
            block_findings_col = temp_column_name()
            docs = materialize(docs, "contamination").withColumn(
                block_findings_col, findings
            )
            docs = docs.withColumn(
                findings_col,
                _merge_findings(F.col(findings_col), F.col(block_findings_col)),
            ).drop(block_findings_col)
    findings = F.col(findings_col)
    n_hit = F.aggregate(
        findings.spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    columns = {
        "n_words": findings.n_words,
        "n_hit": n_hit,
        "spans": findings.spans,
        "item_ids": findings.item_ids,
    }
    return docs.withColumns(columns).drop(findings_col)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a newline. Slicing fixed-width UTF-32 avoids rescanning a long text for every span."""
    byte_ranges = F.zip_with(
        F.array_prepend(spans.end, 0),
        F.array_append(spans.start, F.length(text).cast("long")),
        lambda start, end: F.struct(
            (4 * start + 1).alias("first_byte"), (4 * (end - start)).alias("bytes")
        ),
    )
    # The repeated elements share one buffer. Nested lambdas would too, but Spark cannot pass their result to a Python UDF.
    encoded = F.array_repeat(F.encode(text, "UTF-32"), F.size(spans) + 1)
    segments = F.zip_with(
        encoded,
        byte_ranges,
        lambda data, gap: F.decode(F.substr(data, gap.first_byte, gap.bytes), "UTF-32"),
    )
    return F.array_join(segments, "\n")


@dataclass(frozen=True)
class _BenchmarkWindows:
    """The deduplicated windows of a block of benchmark items, stored as rows of indices into `vocabulary`.

    Window `w` occurs in the items `item_ids[items[item_bounds[w]:item_bounds[w + 1]]]`. `item_ids` is sorted.
    """

    vocabulary: pa.Array
    words: np.ndarray
    item_ids: pa.Array
    items: np.ndarray
    item_bounds: np.ndarray

    @classmethod
    def of(
        cls, items: Sequence[tuple[str | None, str]], window_words: int
    ) -> _BenchmarkWindows:
        _, words = _split(pa.array([text for _, text in items], pa.string()))
        encoded = pc.dictionary_encode(words.values)
        word_counts = np.diff(words.bounds)
        window_counts = np.where(
            word_counts > 0, np.maximum(word_counts - window_words + 1, 1), 0
        )
        item_idx = np.repeat(np.arange(len(items)), window_counts)
        positions = concat_ranges(words.bounds[:-1], window_counts)[
            :, None
        ] + np.arange(window_words)
        symbols = encoded.indices.to_numpy().take(positions, mode="clip")
        symbols[positions >= words.bounds[item_idx + 1, None]] = NO_SYMBOL
        unique_windows, window_idx = np.unique(symbols, axis=0, return_inverse=True)

        raw_ids = pa.array([item_id for item_id, _ in items], pa.string())
        item_ids = raw_ids.drop_null().unique().sort()
        id_codes = pc.index_in(raw_ids, item_ids).fill_null(-1).to_numpy()[item_idx]
        window_items, bounds = _distinct_by_group(
            window_idx[id_codes >= 0], id_codes[id_codes >= 0], len(unique_windows)
        )
        return cls(encoded.dictionary, unique_windows, item_ids, window_items, bounds)

    @classmethod
    def load(cls, path: str, window_words: int) -> _BenchmarkWindows:
        """Load windows from a single-row Parquet file with the fields of WINDOWS_SCHEMA."""
        with pq.ParquetFile(path) as file:
            table = file.read(use_threads=False)
        return cls(
            table["vocabulary"][0].values.cast(pa.large_string()),
            np.frombuffer(table["words"][0].as_buffer(), np.int32).reshape(
                -1, window_words
            ),
            table["item_ids"][0].values,
            np.frombuffer(table["items"][0].as_buffer(), np.int64),
            np.frombuffer(table["item_bounds"][0].as_buffer(), np.int64),
        )

    def stored(self) -> dict[str, pa.Array | list[bytes]]:
        """Serialize the windows to single-row columns matching WINDOWS_SCHEMA."""
        return {
            "vocabulary": pa.ListArray.from_arrays(
                [0, len(self.vocabulary)], self.vocabulary.cast(pa.string())
            ),
            "item_ids": pa.ListArray.from_arrays(
                [0, len(self.item_ids)], self.item_ids
            ),
            "words": [self.words.astype(np.int32).tobytes()],
            "items": [self.items.astype(np.int64).tobytes()],
            "item_bounds": [self.item_bounds.astype(np.int64).tobytes()],
        }


def _distribute_window_blocks(
    benchmark: DataFrame, window_words: int, block_chars: int
) -> list[str]:
    """Distribute window blocks via SparkFiles and return their names. A block exceeds `block_chars` by less than one item."""
    spark = benchmark.sparkSession
    prepare_workers(spark)
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty("text").alias("text")
    )
    # Add an empty placeholder item so that even an empty benchmark produces one block.
    items_df = items_df.union(
        create_small_dataframe(spark, [{"text": ""}], "item_id string, text string")
    )
    sized_df = items_df.withColumn("size", F.length("text") + 1)
    ranked_df = rank_rows(
        sized_df, [F.col("item_id"), F.xxhash64("text")], running=["size"]
    )

    def build_windows(block: pa.Table) -> pa.Table:
        windows = _BenchmarkWindows.of(
            list(zip(block["item_id"].to_pylist(), block["text"].to_pylist())),
            window_words,
        )
        return pa.table({"block": block["block"][:1], **windows.stored()})

    blocks = ranked_df.selectExpr(
        "item_id", "text", f"(size_running - size) div {block_chars} AS block"
    ).groupBy("block")
    output_dir = f"{create_scratch_dir(spark, 'benchmark')}/windows"
    blocks.applyInArrow(build_windows, f"block long, {WINDOWS_SCHEMA}").write.option(
        "maxRecordsPerFile", 1
    ).parquet(output_dir)
    written_df = spark.read.schema("block long").parquet(output_dir)
    paths = [
        path
        for _, path in sorted(
            written_df.select("block", "_metadata.file_path").collect()
        )
    ]
    for path in paths:
        spark.sparkContext.addFile(path)
    return [path.rpartition("/")[2] for path in paths]


@dataclass(frozen=True)
class _ShardSearch:
    """A callable that searches a shard for one block's windows and returns the FINDINGS_SCHEMA fields per document."""

    block: str
    window_words: int
    across_cuts: bool = False

    @cached_property
    def windows(self) -> _BenchmarkWindows:
        return _BenchmarkWindows.load(SparkFiles.get(self.block), self.window_words)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        windows = self.windows
        characters, words = _split(texts)
        search = (
            _find_occurrences_across_cuts if self.across_cuts else _find_occurrences
        )
        window_idx, starts, ends, doc_idx = search(words, windows)
        spans = _merge_spans(starts, ends, doc_idx, characters, words)
        return (
            np.diff(words.bounds),
            spans,
            _items_by_text(window_idx, doc_idx, windows, len(texts)),
        )


def _split(texts: pa.Array) -> tuple[Characters, Words]:
    characters = Characters(pc.ascii_lower(texts))
    return characters, characters.words(
        character_class(WORD_CHARACTER).take(characters.points)
    )


def _find_occurrences(
    words: Words, windows: _BenchmarkWindows
) -> tuple[np.ndarray, ...]:
    """Return the window index, start word, end word and document index of every match, sorted by start word."""
    # Terminate document t with its own sentinel symbol, t, so that matches cannot cross document boundaries.
    sentinels = np.arange(len(words.bounds) - 1)
    encoded = pc.dictionary_encode(words.values)
    index = FMIndex(
        np.insert(
            encoded.indices.to_numpy() + len(sentinels), words.bounds[1:], sentinels
        )
    )

    missing_symbol = NO_SYMBOL - 1
    vocab_idx = (
        pc.index_in(encoded.dictionary, windows.vocabulary).fill_null(-1).to_numpy()
    )
    symbols = np.full(len(windows.vocabulary) + 1, missing_symbol, np.int32)
    symbols[vocab_idx] = np.arange(len(vocab_idx)) + len(sentinels)
    symbols[NO_SYMBOL] = NO_SYMBOL
    patterns = symbols[windows.words]
    candidates = np.flatnonzero((patterns != missing_symbol).all(axis=1))

    window_idx, positions = index.find(patterns[candidates])
    sort_order = np.argsort(positions)
    doc_idx = np.searchsorted(words.bounds[1:] + sentinels, positions[sort_order])
    window_idx = candidates[window_idx[sort_order]]
    starts = positions[sort_order] - doc_idx
    return (
        window_idx,
        starts,
        starts + (windows.words[window_idx] != NO_SYMBOL).sum(axis=1),
        doc_idx,
    )


def _find_occurrences_across_cuts(
    words: Words, windows: _BenchmarkWindows
) -> tuple[np.ndarray, ...]:
    """Iteratively find all matches, including those created by removing others. Ranges include removed inner words."""
    window_idx, starts, ends, doc_idx = _find_occurrences(words, windows)
    passes = [(window_idx, starts, ends, doc_idx)]
    word_to_doc = words.owners()
    remaining_idx = np.arange(len(words.starts))
    while len(window_idx):
        keep_mask = np.isin(word_to_doc[remaining_idx], doc_idx)
        keep_mask[concat_ranges(starts, ends - starts)] = False
        remaining_idx = remaining_idx[keep_mask]
        remaining_words = Words(
            words.values.take(remaining_idx),
            words.starts[remaining_idx],
            words.ends[remaining_idx],
            remaining_idx.searchsorted(words.bounds),
        )
        window_idx, starts, ends, doc_idx = _find_occurrences(remaining_words, windows)
        passes.append(
            (window_idx, remaining_idx[starts], remaining_idx[ends - 1] + 1, doc_idx)
        )
    window_idx, starts, ends, doc_idx = map(np.concatenate, zip(*passes))
    sort_order = np.argsort(starts)
    return (
        window_idx[sort_order],
        starts[sort_order],
        ends[sort_order],
        doc_idx[sort_order],
    )


def _merge_spans(
    starts: np.ndarray,
    ends: np.ndarray,
    doc_idx: np.ndarray,
    characters: Characters,
    words: Words,
) -> pa.Array:
    running_max_end = np.maximum.accumulate(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > running_max_end[:-1]) | (
        doc_idx[1:] != doc_idx[:-1]
    )
    starts = starts[is_new_span]
    ends = running_max_end[np.roll(is_new_span, -1)]
    doc_idx = doc_idx[is_new_span]
    word_base = words.bounds[doc_idx]
    character_base = characters.bounds[doc_idx]
    fields = {
        "first_word": starts - word_base,
        "end_word": ends - word_base,
        "start": words.starts[starts] - character_base,
        "end": words.ends[ends - 1] - character_base,
    }
    bounds = doc_idx.searchsorted(np.arange(len(words.bounds)))
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def _items_by_text(
    window_idx: np.ndarray, doc_idx: np.ndarray, windows: _BenchmarkWindows, texts: int
) -> pa.Array:
    window_idx, bounds = _distinct_by_group(doc_idx, window_idx, texts)
    counts = windows.item_bounds[window_idx + 1] - windows.item_bounds[window_idx]
    doc_idx = np.repeat(np.arange(texts), np.diff(bounds)).repeat(counts)
    items, bounds = _distinct_by_group(
        doc_idx,
        windows.items[concat_ranges(windows.item_bounds[window_idx], counts)],
        texts,
    )
    return pa.ListArray.from_arrays(bounds, windows.item_ids.take(items))


def _distinct_by_group(
    groups: np.ndarray, values: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each of `size` groups, along with the group offsets."""
    pairs = np.unique(groups.astype(np.int64) << 32 | values)
    return pairs & 0xFFFFFFFF, offsets(np.bincount(pairs >> 32, minlength=size))


def _merge_findings(left: Column, right: Column) -> Column:
    """Merge the findings from two benchmark blocks."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end_word", span.end_word).withField("end", span.end)
        return (
            F.when(span.end_word <= last.end_word, acc)
            .when(
                span.first_word <= last.end_word,
                F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended),
            )
            .otherwise(F.array_append(acc, span))
        )

    spans = F.aggregate(
        F.sort_array(F.concat(left.spans, right.spans)),
        F.array().cast(SPANS_TYPE),
        merge_span,
    )
    item_ids = F.sort_array(F.array_union(left.item_ids, right.item_ids))
    return F.struct(
        left.n_words.alias("n_words"), spans.alias("spans"), item_ids.alias("item_ids")
    )
