"""Detect benchmark contamination in documents with a Wu-Manber search for the benchmark items' word n-grams.

The search tables are broadcast, so the documents are not shuffled. A benchmark too large for one set of tables is
searched one block of items at a time, and only the hits are carried over between blocks.
"""

import itertools
import math
import string
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from citeflow.llm.batches import expand_ranges, sizes_to_offsets, sliced_udf
from citeflow.llm.columns import join_lookup, content_hash, to_valid_utf8
from citeflow.llm.wu_manber import Tables, build_tables, search
from citeflow.operators.joins import union_all
from citeflow.scratch import materialize, materialize_with_metric

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BLOCK_BYTES = 8 * 1024 * 1024

# Words are runs of ASCII letters, digits and non-ASCII bytes. This table lowercases ASCII and maps the rest to spaces.
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte) in string.ascii_letters + string.digits else 0x20
    for byte in range(256)
).lower()
_OOV_WORD_ID = 0
_SPANS_SCHEMA = "array<struct<start:long,end:long>>"
_HITS_SCHEMA = f"n_words long, n_hit long, spans {_SPANS_SCHEMA}, items array<string>"

# Index for windows of one length: the search tables, the postings (item indices grouped by pattern), and each
# pattern's offset into the postings.
_WindowIndex = tuple[Tables, np.ndarray, np.ndarray]
# The item ids, the word-to-id vocabulary, and a window index per window length.
_BenchmarkIndex = tuple[list[str | None], dict[bytes, int], dict[int, _WindowIndex]]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark that has ``item_id`` and ``text`` columns.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter. Adds ``n_words``;
    ``hit_spans``, the zero-based, end-exclusive word ranges covered by matching windows; ``n_hit``, the number of words
    in those spans; ``items``, the matched item ids as sorted strings; and ``contaminated``, true if there are hits and
    they cover at least ``min_hit_percent`` of the words. Texts are not truncated.

    Null and empty texts have no words in either input. Item ids are deduplicated, an item with a null id can match but
    is not listed, and an empty benchmark matches nothing. About ``block_bytes`` of item text are broadcast at a time.
    """
    distinct_items = benchmark.select(
        col("item_id").cast("string"), to_valid_utf8("text").alias("text")
    ).distinct()
    items, total_bytes = materialize_with_metric(
        distinct_items, F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    )
    block_count = max(1, math.ceil(total_bytes / block_bytes))
    block_id = pmod(xxhash64("item_id", "text"), lit(block_count))
    *prior_blocks, last_block = (
        items.filter(block_id == i) for i in range(block_count)
    )

    text = to_valid_utf8(text_col)
    prior_spans = lit(None).cast(_SPANS_SCHEMA)
    prior_ids = array().cast("array<string>")
    temp_cols = []
    if prior_blocks:
        documents, hits_col = join_lookup(
            documents,
            content_hash(text),
            _find_hits_by_text(documents, text, prior_blocks, window_words),
        )
        prior_spans = col(hits_col)["spans"]
        prior_ids = coalesce(col(hits_col)["items"], prior_ids)
        temp_cols = [hits_col]
    hits = _match_benchmark_items(text, prior_spans, last_block, window_words)
    n_words, n_hit = hits["n_words"], hits["n_hit"]
    output_columns = {
        "n_words": n_words,
        "n_hit": n_hit,
        "hit_spans": hits["spans"],
        "items": sort_array(array_union(hits["items"], prior_ids)),
        "contaminated": (n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words),
    }
    return documents.withColumns(output_columns).drop(*temp_cols)


def _find_hits_by_text(
    documents: DataFrame, text: Column, blocks: Sequence[DataFrame], window_words: int
) -> DataFrame:
    block_hits = []
    for block in blocks:
        hits = _match_benchmark_items(
            text, lit(None).cast(_SPANS_SCHEMA), block, window_words
        )
        # Use inline to drop texts without hits; a filter would make Spark evaluate the search UDF twice.
        hits_df = documents.select(
            content_hash(text).alias("key"),
            inline(when(hits["n_hit"] > 0, array(hits))),
        )
        block_hits.append(materialize(hits_df.dropDuplicates(["key"])))
    aggregations = (
        flatten(collect_list(name)).alias(name) for name in ("spans", "items")
    )
    return materialize(union_all(block_hits).groupBy("key").agg(*aggregations))


def _match_benchmark_items(
    text: Column, prior_spans: Column, items: DataFrame, window_words: int
) -> Column:
    index_bc = items.sparkSession.sparkContext.broadcast(
        _build_benchmark_index(items.toArrow(), window_words)
    )

    def find_windows(texts: pa.Array, span_lists: pa.Array) -> list[tuple]:
        return _find_matching_windows(
            texts, [spans or [] for spans in span_lists.to_pylist()], index_bc.value
        )

    return sliced_udf(find_windows, _HITS_SCHEMA)(text, prior_spans)


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> list[list[bytes]]:
    return [
        data.translate(_WORD_BYTES).split()
        for data in texts.cast(pa.binary()).to_pylist()
    ]


def _build_benchmark_index(items: pa.Table, window_words: int) -> _BenchmarkIndex:
    texts = _tokenize(items["text"])
    vocab = defaultdict(itertools.count(_OOV_WORD_ID + 1).__next__)
    word_ids = np.array([vocab[word] for text in texts for word in text], np.uint32)
    word_counts = np.array([len(text) for text in texts], np.int64)
    text_offsets = sizes_to_offsets(word_counts)
    window_lengths = np.minimum(word_counts, window_words)
    index_by_length = {}
    # Build separate tables per length; otherwise one short item would reduce the shift distance for all patterns.
    for length in np.unique(window_lengths[window_lengths > 0]).tolist():
        item_indices = np.flatnonzero(window_lengths == length)
        parent_indices, starts = expand_ranges(
            text_offsets[item_indices], word_counts[item_indices] - length + 1
        )
        windows = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
        patterns, pattern_ids, counts = np.unique(
            windows, axis=0, return_inverse=True, return_counts=True
        )
        index_by_length[length] = (
            build_tables(patterns),
            item_indices[parent_indices[np.argsort(pattern_ids)]],
            sizes_to_offsets(counts),
        )
    return items["item_id"].to_pylist(), dict(vocab), index_by_length


def _find_matching_windows(
    column: pa.Array, prior_spans: list[list[dict]], index: _BenchmarkIndex
) -> list[tuple]:
    item_ids, vocab, index_by_length = index
    texts = _tokenize(column)
    # Append an out-of-vocabulary sentinel to each text so that matches cannot cross text boundaries.
    flat_words = itertools.chain.from_iterable(text + [b""] for text in texts)
    word_ids = np.fromiter(
        map(vocab.get, flat_words, itertools.repeat(_OOV_WORD_ID)), np.uint32
    )
    text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])

    is_hit = np.zeros(len(word_ids), bool)
    items_by_row = [set() for _ in texts]
    for length, (tables, postings, posting_offsets) in index_by_length.items():
        starts, pattern_ids = search(word_ids, tables)
        is_hit[starts[:, None] + np.arange(length)] = True
        row_indices = np.searchsorted(text_offsets, starts, "right") - 1
        for row_idx, pattern_id in set(zip(row_indices.tolist(), pattern_ids.tolist())):
            items_by_row[row_idx].update(
                postings[
                    posting_offsets[pattern_id] : posting_offsets[pattern_id + 1]
                ].tolist()
            )

    results = []
    for text, offset, row_prior_spans, row_items in zip(
        texts, text_offsets, prior_spans, items_by_row
    ):
        hit_mask = is_hit[offset : offset + len(text)]
        for span in row_prior_spans:
            hit_mask[span["start"] : span["end"]] = True
        boundaries = (
            np.flatnonzero(np.diff(hit_mask, prepend=False, append=False)).tolist()
            if row_items or row_prior_spans
            else []
        )
        spans = list(zip(boundaries[0::2], boundaries[1::2]))
        matched_ids = list({item_ids[item_idx] for item_idx in row_items} - {None})
        results.append(
            (len(text), sum(end - start for start, end in spans), spans, matched_ids)
        )
    return results
