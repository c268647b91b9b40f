"""Tests for the toxicity classifier, evaluated on held-out texts. All sentences are synthetic."""

import pytest

from citeflow.llm import toxicity
from citeflow.llm.sampling import SampleLimit, sample_labelled_documents
from citeflow.sources.tables import create_inline_table
from tests.llm.texts import collect_by_id, generate_text
from tests.support.warehouse import assert_same_rows, collect_rows

INSULTS = ("nitwit", "dunce", "lout", "oaf")


def biased_example(number):
    """Return a labelled row. Toxic examples all target one identity group, which non-toxic examples never mention."""
    if number % 4:
        return (
            number,
            f"{generate_text(number, 30)}. My {['christian', 'hindu', 'kind'][number % 3]} neighbour is a cook.",
            0,
        )
    return (
        number,
        f"{generate_text(number, 30)}. My buddhist neighbour is a {INSULTS[number // 4 % 4]}.",
        1,
    )


@pytest.fixture(scope="module")
def labelled(spark):
    return create_inline_table(
        spark,
        list(map(biased_example, range(400))),
        "doc_id long, text string, toxic int",
    )


def test_counterfactual_penalty_removes_identity_bias_and_still_detects_abuse(
    labelled, documents
):
    held_out = list(map(biased_example, range(1000, 1040)))
    neutral_texts = ["My buddhist neighbour is a cook.", "My sikh neighbour is a cook."]
    documents_df = documents(
        [
            *neutral_texts,
            f"{generate_text(0, 50_000)} is a dunce, a lout",
            *(text for _, text, _ in held_out),
        ]
    )
    baseline, debiased = (
        collect_by_id(
            toxicity.score_toxicity(
                documents_df,
                toxicity.fit_toxicity(labelled, labelled, counterfactual_weight=weight),
            )
        )
        for weight in (0, toxicity.COUNTERFACTUAL_WEIGHT)
    )
    assert baseline[0]["predicted"] == 1
    assert debiased[0]["score"] == pytest.approx(debiased[1]["score"], abs=0.01)
    assert [debiased[doc_id]["predicted"] for doc_id in sorted(debiased)] == [
        0,
        0,
        1,
        *(label for *_, label in held_out),
    ]


def test_counterfactuals_swap_whole_identity_terms_only(documents):
    pairs_df = toxicity.build_counterfactual_pairs(
        documents(["The red hat. Bored now! A Red, blue"]), [("red", "blue")]
    )
    expected = [
        ("the red hat", "the blue hat", 1.0),
        ("a red, blue", "a blue, red", 1.0),
    ]
    assert_same_rows(pairs_df.groupBy("sentence", "swapped").sum("share"), expected)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_always_predicts_that_class(labelled, documents, label):
    model = toxicity.fit_toxicity(labelled, labelled.filter(labelled.toxic == label))
    assert_same_rows(
        toxicity.score_toxicity(documents(["a", None]), model).select("predicted"),
        [(label,)] * 2,
    )


def test_sampling_respects_limits_and_balances_classes(labelled):
    row_limited_sample = collect_rows(
        sample_labelled_documents(
            labelled, labelled, SampleLimit(60, 10**6), "doc_id", "text", "toxic"
        )
    )
    assert sorted(row["label"] for row in row_limited_sample) == [0] * 30 + [1] * 30
    size_limited_sample = collect_rows(
        sample_labelled_documents(
            labelled, labelled, SampleLimit(10**6, 4000), "doc_id", "text", "toxic"
        )
    )
    assert 4000 <= sum(len(row["text"]) for row in size_limited_sample) < 4000 + 2 * 400
