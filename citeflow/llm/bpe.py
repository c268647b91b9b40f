"""Byte-pair encoding via a distinct-word table, and decoding via a token lookup table.

Texts are pre-tokenized into words and counted. Each distinct word is encoded once, and its token ids are joined back to
the positions where it occurs. A bounded set of the most frequent words is broadcast and looked up map-side. Only
occurrences of the remaining words are shuffled, and hot keys among them, such as a long line of dashes, are salted.
"""

import functools
import gc
import json
import os
import re
import unicodedata
from collections.abc import Callable, Collection, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from citeflow.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    sliced_udf,
    iter_slices,
)
from citeflow.llm.columns import content_hash, to_valid_utf8
from citeflow.operators.joins import unique_column_name, salted_join
from citeflow.operators.partitioning import find_hot_keys
from citeflow.scratch import materialize

DEFAULT_TOKENIZER = "word_bpe_49k.json"
COMMON_WORDS = 400_000

_MAX_COMMON_WORD_BYTES = 32
_RANK_BYTES = 3
# The word lookup rebuilds its hash table for every slice, so use large slices to amortize the cost.
_LOOKUP_SLICE_BYTES = 5 << 20
# Characters that need no NFC composition, lowercase independently of context, and have the same class in every Unicode
# version: Latin, Cyrillic, dashes and quotes, ideographic punctuation, kana, basic CJK ideographs and Hangul syllables.
_PLAIN_CHARACTERS = r"\x00-ɏЀ-џ‐-‧、。ぁ-ゖァ-ヺ一-龥가-힣"
_NON_PLAIN_PATTERN = re.compile(f"[^{_PLAIN_CHARACTERS}]")
# The tokenizer's pre-tokenization pattern and its components.
_SPLIT_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_CONTRACTION_PATTERN = re.compile("'(?:s|t|re|ve|m|ll|d)")
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_PLAIN_SPACES = list(b"\t\n\v\f\r \x85\xa0")
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


class WordTokenizer:
    """Wrapper for a tokenizer that NFC-normalizes and lowercases text, drops whitespace and adds end-of-word markers.

    ``path`` is read on the driver and defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """

    def __init__(self, path: str | None = None):
        config = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
            ).read_bytes()
        )
        split_config = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        normalizers = (config["normalizer"] or {}).get("normalizers")
        if (
            normalizers != _NORMALIZERS
            or split_config.get("pattern") != _SPLIT_PATTERN
            or config["decoder"]
        ):
            raise ValueError(
                f"{path} is not a lower-casing word tokenizer without a decoder"
            )
        self.model = Tokenizer.from_str(
            json.dumps(config | {"truncation": None, "padding": None})
        )
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = config["model"]["vocab"] | self.special_ids
        self.pieces = pa.record_batch(
            {"id": pa.array(vocab.values(), pa.int32()), "piece": list(vocab)}
        )
        self.split = functools.partial(
            split_words, special_tokens=tuple(self.special_ids)
        )


def split_words(texts: pa.Array, special_tokens: Collection[str] = ()) -> pa.ListArray:
    """Pre-tokenize each text into words that can be encoded independently without changing the result.

    Plain text is split exactly as the tokenizer would split it. Other text is split on whitespace only, leaving special
    tokens, normalization and further splitting to the tokenizer at encoding time.
    """
    return pa.concat_arrays(
        [
            _pretokenize_slice(texts[rows].to_pylist(), special_tokens)
            for rows in iter_slices(texts)
        ]
    )


def build_word_table(
    documents: DataFrame, tokenizer: WordTokenizer, text_col: str = "text"
) -> DataFrame:
    """Return each distinct ``word`` in the documents with its ``count`` and token ``ids``."""
    # A broadcast is loaded once per worker. Loading the model per task would leak each copy's cache.
    model_bc = documents.sparkSession.sparkContext.broadcast(tokenizer.model)

    def encode_words(words: pa.Array) -> list[list[int]]:
        return [
            model_bc.value.encode(word, add_special_tokens=False).ids
            for word in words.to_pylist()
        ]

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                split(batch["text"]).flatten().value_counts().flatten(),
                ["word", "count"],
            )

    split = tokenizer.split
    partial_counts = documents.select(to_valid_utf8(text_col).alias("text")).mapInArrow(
        count_words, "word string, count long"
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    return word_counts.withColumn("ids", sliced_udf(encode_words, "array<int>")("word"))


def encode(
    documents: DataFrame,
    tokenizer: WordTokenizer,
    common_words: int = COMMON_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add an ``ids`` column with the tokenizer's output for each text, without truncation or added special tokens.

    Null, empty and blank texts yield no ids. Document ids are only used to distribute duplicate texts across tasks, so
    they may be null or non-unique. ``common_words`` caps the number of words broadcast and does not affect the result.
    """
    if not 0 <= common_words < 128**_RANK_BYTES:
        raise ValueError(f"common_words must be from 0 to {128**_RANK_BYTES - 1}")
    word_table = materialize(build_word_table(documents, tokenizer, text_col))
    gc.collect()
    is_common = _is_common(word_table, common_words)
    common_df = word_table.filter(is_common)
    rare_df = word_table.filter(~is_common)
    text = to_valid_utf8(text_col)
    row_key = content_hash(concat_ws(":", to_valid_utf8(id_col), text))
    extract_rare_words, to_ranks, to_ids = _build_common_word_udfs(
        common_df, tokenizer.split
    )

    # Keep these selects separate, or Spark would rehash the full text for every exploded word.
    keyed_df = documents.select(
        row_key.alias("key"), extract_rare_words(text).alias("words")
    )
    exploded_df = keyed_df.select(
        "key", posexplode_outer("words").alias("position", "word")
    )
    ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
    hot_keys = find_hot_keys(rare_df, ["word"])
    encoded_df = (
        salted_join(exploded_df, rare_df, ["word"], hot=hot_keys)
        if hot_keys
        else exploded_df.join(rare_df, "word")
    )
    rare_ids_df = encoded_df.groupBy("key").agg(ordered_ids)
    # Spark only deletes the word count shuffle files after their plan is garbage-collected. Python releases its
    # reference to that plan with a delay, so trigger the JVM GC after the queries above.
    documents.sparkSession._jvm.System.gc()

    key_col, ranks_col, rare_ids_col = (
        unique_column_name(documents, name) for name in ("key", "ranks", "rare_ids")
    )
    ranked_df = documents.withColumns({key_col: row_key, ranks_col: to_ranks(text)})
    joined_df = ranked_df.join(rare_ids_df.toDF(key_col, rare_ids_col), key_col, "left")
    return joined_df.withColumn("ids", to_ids(ranks_col, rare_ids_col)).drop(
        key_col, ranks_col, rare_ids_col
    )


def decode(
    rows: DataFrame, tokenizer: WordTokenizer, ids_col: str = "ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column of space-separated tokens, including end-of-word markers.

    Special tokens are kept. Null and unknown ids are skipped, and a null or empty list yields an empty string. The
    vocabulary is broadcast and looked up per batch, so no explode or shuffle is needed.
    """
    vocab_bc = rows.sparkSession.sparkContext.broadcast(tokenizer.pieces)

    def decode_ids(ids: pa.Array) -> pa.Array:
        vocab_indices = pc.index_in(ids.flatten(), vocab_bc.value["id"])
        row_indices = (
            ids.value_parent_indices().filter(vocab_indices.is_valid()).to_numpy()
        )
        pieces = vocab_bc.value["piece"].take(vocab_indices.drop_null())
        return pc.binary_join(
            to_list_array(pieces, np.bincount(row_indices, minlength=len(ids))), " "
        )

    return rows.withColumn(
        "decoded", sliced_udf(decode_ids, "string")(col(ids_col).try_cast("array<int>"))
    )


@functools.cache
def _build_character_classes() -> np.ndarray:
    """Classify the first 65,536 code points, which cover all plain characters and their lowercase forms."""
    class_by_category = {"L": _LETTER, "N": _NUMBER}
    classes = np.uint8(
        [
            class_by_category.get(unicodedata.category(chr(code))[0], _OTHER)
            for code in range(1 << 16)
        ]
    )
    classes[_PLAIN_SPACES] = _SPACE
    return classes


def _is_plain(text: str, special_tokens: Collection[str]) -> bool:
    return (text.isascii() or not _NON_PLAIN_PATTERN.search(text)) and not any(
        token in text for token in special_tokens
    )


def _pretokenize_slice(
    texts: list[str], special_tokens: Collection[str]
) -> pa.ListArray:
    """Concatenate the texts, then split at every character class change and before every digit."""
    plain_mask = np.array([_is_plain(text, special_tokens) for text in texts], bool)
    texts = [
        text.lower() if is_plain else text for text, is_plain in zip(texts, plain_mask)
    ]
    joined = " ".join([*texts, " "])
    text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
    classes = _build_character_classes().take(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32), mode="clip"
    )
    for start, end in zip(
        text_offsets[:-1][~plain_mask], text_offsets[1:][~plain_mask]
    ):
        classes[start:end] = np.minimum(classes[start:end], _LETTER)

    is_boundary = np.append(True, classes[1:] != classes[:-1]) | (classes == _NUMBER)
    for start, end in map(re.Match.span, _CONTRACTION_PATTERN.finditer(joined)):
        if is_boundary[start] and classes[start] == _OTHER:
            is_boundary[start + 1], is_boundary[end] = False, True
    boundaries = np.flatnonzero(is_boundary)

    data = np.frombuffer(joined.encode(), np.uint8)
    byte_boundaries = (
        boundaries
        if joined.isascii()
        else np.flatnonzero(data & 0xC0 != 0x80).take(boundaries)
    )
    offsets = np.append(byte_boundaries, len(data)).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries), pa.py_buffer(offsets), pa.py_buffer(data)
    )
    word_indices = np.flatnonzero(classes.take(boundaries) != _SPACE)
    return to_list_array(
        segments.take(word_indices),
        np.diff(np.searchsorted(boundaries.take(word_indices), text_offsets)),
    )


def _is_common(word_table: DataFrame, limit: int) -> Column:
    """Return a predicate that selects at most ``limit`` of the most frequent short words."""
    is_short = octet_length("word") <= _MAX_COMMON_WORD_BYTES
    histogram = (
        word_table.filter(is_short).groupBy("count").agg(count("*").alias("words"))
    )
    top_counts = histogram.orderBy(desc("count")).limit(limit + 1).toArrow()
    excluded_counts = top_counts["count"].to_numpy()[
        np.cumsum(top_counts["words"].to_numpy()) > limit
    ]
    return is_short & (col("count") > int(excluded_counts.max(initial=0)))


def _build_common_word_udfs(
    common_df: DataFrame, split: Callable[[pa.Array], pa.ListArray]
) -> list[Callable[..., Column]]:
    """Build three UDFs that extract rare words, map words to frequency ranks, and assemble the final token ids.

    Common words are ranked from 1 by frequency, and rank 0 marks a rare word. The varint-encoded ranks are a third the
    size of the text and are the only document content shuffled for the join with the rare word ids.
    """
    sorted_words = common_df.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    sc = common_df.sparkSession.sparkContext
    vocab_bc, encodings_bc = (
        sc.broadcast(sorted_words[name].combine_chunks()) for name in ("word", "ids")
    )

    def extract_rare_words(texts: pa.Array) -> pa.Array:
        words = split(texts)
        indices = (
            pc.indices_nonzero(pc.invert(pc.is_in(words.flatten(), vocab_bc.value)))
            .cast(pa.int64())
            .to_numpy()
        )
        return to_list_array(
            words.flatten().take(indices),
            np.diff(np.searchsorted(indices, words.offsets.to_numpy())),
        )

    def to_ranks(texts: pa.Array) -> list[bytes]:
        words = split(texts)
        ranks = (
            pc.index_in(words.flatten(), vocab_bc.value).fill_null(-1).to_numpy() + 1
        )
        return _encode_varints(ranks, words.offsets.to_numpy())

    def to_ids(packed_ranks: pa.Array, rare_ids: pa.Array) -> pa.Array:
        ranks, word_offsets = _decode_varints(packed_ranks)
        is_rare = ranks == 0
        if not np.array_equal(
            np.diff(sizes_to_offsets(is_rare)[word_offsets]),
            rare_ids.value_lengths().fill_null(0),
        ):
            raise ValueError(
                "the rare words of a text do not match its ids; did the documents change while being read?"
            )
        all_ids = pa.concat_arrays(
            [
                rare_ids.flatten().cast(encodings_bc.value.type),
                encodings_bc.value.take(ranks[~is_rare] - 1),
            ]
        )
        ordered_ids = all_ids.take(
            np.where(is_rare, np.cumsum(is_rare), is_rare.sum() + np.cumsum(~is_rare))
            - 1
        )
        return to_list_array(
            ordered_ids.flatten(), np.diff(ordered_ids.offsets.to_numpy()[word_offsets])
        )

    return [
        sliced_udf(extract_rare_words, "array<string>", _LOOKUP_SLICE_BYTES),
        sliced_udf(to_ranks, "binary", _LOOKUP_SLICE_BYTES),
        sliced_udf(to_ids, "array<int>"),
    ]


def _encode_varints(ranks: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Encode each row's ranks as varints: 7 bits per byte, least significant first, with a high continuation bit."""
    shifted = ranks[:, None] >> 7 * np.arange(_RANK_BYTES, dtype=np.int32)
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    data = (shifted & 0x7F | (shifted > 0x7F) * np.int32(0x80))[byte_mask].astype(
        np.uint8
    )
    byte_offsets = sizes_to_offsets(byte_mask.sum(axis=1))[offsets]
    return [
        data[start:end].tobytes() for start, end in zip(byte_offsets, byte_offsets[1:])
    ]


def _decode_varints(packed_ranks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    buffers = packed_ranks.to_pylist()
    data = np.frombuffer(b"".join(buffers), np.uint8)
    byte_offsets = np.concatenate([[0], np.flatnonzero(data < 0x80) + 1])
    starts = byte_offsets[:-1]
    sizes = np.diff(byte_offsets)
    ranks = np.zeros(len(starts), np.int32)
    for byte_idx in range(_RANK_BYTES):
        indices = np.flatnonzero(sizes > byte_idx)
        ranks[indices] |= (data[starts[indices] + byte_idx] & 0x7F).astype(
            np.int32
        ) << 7 * byte_idx
    return ranks, np.searchsorted(
        byte_offsets, sizes_to_offsets([len(buffer) for buffer in buffers])
    )
