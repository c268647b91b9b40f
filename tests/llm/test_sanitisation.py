"""Tests for redacting identifiers and the terms that disclose them. All addresses and numbers are fictitious."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citeflow.llm import sanitisation
from citeflow.llm.identifiers import find_identifiers
from citeflow.llm.sanitisation import SanitisationPolicy, sanitise
from citeflow.sources.tables import create_inline_table
from tests.llm import plain
from tests.llm.texts import collect_by_id, generate_text
from tests.support.warehouse import assert_same_rows

FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "é",
    "0",
    "25",
    "256",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "b.c",
]
BACKGROUND_TEXTS = [
    f"the baker from the town wrote on day {day} of 1999" for day in range(300)
]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_identifiers_match_reference_patterns(text):
    assert [
        identifier[:3] for identifier in find_identifiers(text)
    ] == plain.find_identifier_spans(text)


def test_long_repetitive_input_does_not_take_quadratic_time():
    for text in (
        "a" * 2_000_000 + "@",
        "1" * 2_000_000,
        "1." * 3 + "9" * 100_000,
        "+1" + " " * 2_000_000,
    ):
        assert not find_identifiers(text)


def test_replaces_identifiers_with_type_placeholders(documents):
    texts = [
        "\U0001f9ec ann@mail.example, 10.0.0.1 or 10.0.0.256",
        "call +4111 1111 1117 now",
        "nothing",
        None,
    ]
    rows = collect_by_id(sanitise(documents(texts)))
    expected = [
        "\U0001f9ec [EMAIL], [IP] or 10.0.0.256",
        "call [PHONE] now",
        "nothing",
        None,
    ]
    assert [rows[doc_id]["sanitised"] for doc_id in range(4)] == expected
    for doc_id, text in enumerate(texts):
        assert [
            tuple(span.values())[:3] for span in rows[doc_id]["spans"]
        ] == plain.find_identifier_spans(text)
    assert [span["kind"] for span in rows[1]["spans"]] == ["phone", "card"]


def test_disclosing_terms_are_generalised_or_removed(documents, as_if_large):
    texts = [
        "The Luthier from Arden, born 1987, zorp: ann@mail.example",
        "ANN@mail.example is the luthier of Arden since 1987, zorp",
        *["copies of one text prove nothing: bo@mail.example"] * 5,
        *BACKGROUND_TEXTS,
        *(f"word{i // 2} from the town: info@site.example" for i in range(150)),
    ]
    taxonomy = {
        "arden": "hamlet",
        "hamlet": "town",
        "luthier": "artisan",
        "baker": "artisan",
    }
    rows = collect_by_id(
        sanitise(documents(texts), SanitisationPolicy(broader=taxonomy, min_texts=2))
    )
    assert (
        rows[0]["sanitised"] == "The artisan from town, born 19##, [REMOVED]: [EMAIL]"
    )
    assert (
        rows[1]["sanitised"] == "[EMAIL] is the artisan of town since 19##, [REMOVED]"
    )
    assert rows[2]["sanitised"] == "copies of one text prove nothing: [EMAIL]"
    for doc_id in range(7, len(texts)):
        assert rows[doc_id]["sanitised"] == texts[doc_id].replace(
            "info@site.example", "[EMAIL]"
        )


def test_redacts_word_that_only_occurs_with_an_identifier(documents):
    texts = [
        "the baker Quillfeather wrote from 10.0.0.1",
        "the baker Thistledown wrote",
        *BACKGROUND_TEXTS,
    ]
    rows = collect_by_id(sanitise(documents(texts)))
    assert [rows[doc_id]["sanitised"] for doc_id in (0, 1)] == [
        "the baker [REMOVED] wrote from [IP]",
        texts[1],
    ]


def test_duplicate_documents_do_not_affect_redaction(documents, as_if_large):
    duplicated_text = "the baker Quillfeather wrote twice from 10.0.0.1"
    other_texts = ["Thistledown wrote twice", *BACKGROUND_TEXTS]
    for n_copies in (1, 4, len(other_texts) // 2):
        rows = collect_by_id(
            sanitise(documents([*[duplicated_text] * n_copies, *other_texts]))
        )
        expected = [
            *["the baker [REMOVED] wrote twice from [IP]"] * n_copies,
            *other_texts,
        ]
        assert [
            rows[doc_id]["sanitised"] for doc_id in range(len(expected))
        ] == expected


def test_redacted_terms_match_disclosure_formula(documents):
    texts = [
        f"{generate_text(doc_id, 12)} {'secret' * (doc_id % 7 == 0)} {'cure' * (doc_id % 14 == 0)}"
        for doc_id in range(120)
    ]
    doc_ids_by_word = {}
    for doc_id, text in enumerate(texts):
        for word in text.split():
            doc_ids_by_word.setdefault(word, set()).add(doc_id)

    def is_disclosing(word):
        joint_count = len(doc_ids_by_word[word] & doc_ids_by_word["secret"])
        information_content = math.log(len(texts) / len(doc_ids_by_word["secret"]))
        return (
            joint_count >= 1
            and information_content + math.log(joint_count / len(doc_ids_by_word[word]))
            >= 0.3 * information_content
        )

    rows = collect_by_id(
        sanitise(
            documents(texts),
            SanitisationPolicy(
                protected_terms=["secret"], max_disclosure=0.3, max_chance=1
            ),
        )
    )
    assert len(list(filter(is_disclosing, doc_ids_by_word))) > 3
    for doc_id, text in enumerate(texts):
        expected = [
            match.span()
            for match in re.finditer(r"\w+", text)
            if "secret" in text and is_disclosing(match[0])
        ]
        assert [
            (span["start"], span["end"]) for span in rows[doc_id]["spans"]
        ] == expected


def test_common_words_are_not_shuffled_with_each_identifier(documents, shuffled_rows):
    words = " ".join(f"word{i}" for i in range(200))
    rows = collect_by_id(
        sanitise(
            documents([f"{words} name{i} box{i}@mail.example" for i in range(150)])
        )
    )
    assert {row["sanitised"] for row in rows.values()} == {f"{words} [REMOVED] [EMAIL]"}
    assert shuffled_rows() < 150 * 200 / 10


@pytest.mark.parametrize("common_terms", [1, 1_000_000])
def test_edge_case_redaction_is_independent_of_common_term_limit(
    spark, monkeypatch, common_terms
):
    monkeypatch.setattr(sanitisation, "_MAX_COMMON_TERMS", common_terms)
    redactions = {
        "the baker Quillfeather: ann@mail.example": "the baker [REMOVED]: [EMAIL]",
        "Quillfeather wrote once to ann@mail.example": "[REMOVED] wrote [REMOVED] [REMOVED] [EMAIL]",
        "the baker Thistledown: bo@mail.example": "the baker [REMOVED]: [EMAIL]",
    }
    rows = [
        (i % 3 or None, text)
        for i, text in enumerate(
            [*redactions, None, "", *redactions, None, *BACKGROUND_TEXTS]
        )
    ]
    sanitised_df = sanitise(
        create_inline_table(spark, rows, "doc_id long, text string")
    ).select("doc_id", "sanitised")
    assert_same_rows(
        sanitised_df, [(doc_id, redactions.get(text, text)) for doc_id, text in rows]
    )


def test_generalisation_terminates_on_cyclic_taxonomy():
    assert SanitisationPolicy(broader={"a": "b", "b": "a"}).generalisations("a") == [
        "b"
    ]
