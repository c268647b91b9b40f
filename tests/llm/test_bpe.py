"""Tests that BPE encoding via the word table matches running the tokenizer on full texts."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from citeflow.llm import bpe
from citeflow.sources.tables import create_inline_table
from tests.llm.texts import collect_by_id, generate_text
from tests.support.warehouse import assert_same_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TEXTS = [
    "It's 2024: we'RE here!'s ''t a_b",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>",
    "ΟΔΟΣ İstanbul J\u030c e\u0301 \u0301 \u212b \u1100\u1161",
    "a\xa0b\x85c\x1cd\x0be\0f",
    "a\u2003b\u200bc\u3000 \u2028 \U0001f9ec ½²",
    " \t\n",
    "",
    None,
    generate_text(1, 30_000, "south"),
]


def make_character_coverage_texts():
    characters = re.findall(
        f"[{bpe._PLAIN_CHARACTERS}]", "".join(map(chr, range(0xD800)))
    )
    random.Random(0).shuffle(characters)
    low_codepoint_chars = [
        character for character in characters if character < "\u3100"
    ]
    return [
        "".join(low_codepoint_chars),
        " ".join(low_codepoint_chars),
        " ".join(characters),
    ]


@pytest.mark.parametrize("common_words", [0, 200, bpe.COMMON_WORDS])
def test_encode_and_decode_match_reference_tokenizer(
    documents, as_if_large, monkeypatch, common_words
):
    monkeypatch.setattr(bpe, "_LOOKUP_SLICE_BYTES", 100)
    texts = TEXTS + make_character_coverage_texts()
    tokenizer = bpe.WordTokenizer()
    rows = collect_by_id(
        bpe.decode(bpe.encode(documents(texts), tokenizer, common_words), tokenizer)
    )
    reference_tokenizer = Tokenizer.from_file(
        str(TOKENIZER_DIR / bpe.DEFAULT_TOKENIZER)
    )
    for doc_id, text in enumerate(texts):
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows[doc_id]["ids"] == ids, doc_id
        assert rows[doc_id]["decoded"] == reference_tokenizer.decode(
            ids, skip_special_tokens=False
        ), doc_id


def test_salts_frequent_words_too_long_to_broadcast(documents, as_if_large, capsys):
    texts = [f"{'-' * 72} {generate_text(seed, 5)} {'-' * 72}" for seed in range(30)]
    tokenizer = bpe.WordTokenizer()
    encoded_df = bpe.encode(documents(texts), tokenizer)
    encoded_df.explain()
    assert re.search(r"hashpartitioning\(word#\d+, _salt#", capsys.readouterr().out)
    rows = collect_by_id(encoded_df)
    for doc_id, text in enumerate(texts):
        assert (
            rows[doc_id]["ids"]
            == tokenizer.model.encode(text, add_special_tokens=False).ids
        )


def test_per_word_encoding_matches_full_text_encoding_on_random_texts():
    tokenizer = bpe.WordTokenizer()
    rng = random.Random(0)
    fragments = [
        *"'''stmdAé1½.!  \n\xa0\x85\x1c語İΣ\u0301\U0001f9ec",
        "re",
        "LL",
        "ve",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(20_000)
    ]
    for text, words in zip(
        texts, tokenizer.split(pa.array(texts)).to_pylist(), strict=True
    ):
        ids = [
            token
            for word in words
            for token in tokenizer.model.encode(word, add_special_tokens=False).ids
        ]
        assert ids == tokenizer.model.encode(text, add_special_tokens=False).ids, text


def test_word_table_has_one_row_per_word(documents):
    word_table_df = bpe.build_word_table(
        documents(["The cat, the", "THE"]), bpe.WordTokenizer()
    )
    assert_same_rows(
        word_table_df.select("word", "count"), [("the", 3), ("cat", 1), (",", 1)]
    )


def test_decode_skips_invalid_ids_and_preserves_other_columns(spark):
    cases = [
        ([2] * 600_000, " ".join("#" * 600_000)),
        ([0, None, -1, 10**12, 1], '! "'),
        ([], ""),
        *[(None, "")] * 2,
    ]
    df = create_inline_table(
        spark,
        [(ids, "x", "y") for ids, _ in cases * 2],
        "ids array<long>, piece string, decoded string",
    )
    decoded_df = bpe.decode(df.coalesce(1), bpe.WordTokenizer())
    assert_same_rows(decoded_df.drop("ids"), [("x", text) for _, text in cases * 2])
    assert_same_rows(bpe.decode(df.limit(0), bpe.WordTokenizer()), [])


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word tokenizer"):
        bpe.WordTokenizer(str(TOKENIZER_DIR / "byte_bpe_50k.json"))
