"""Tests for the jobs on the sample warehouse, using reference implementations or held-out evaluation."""

import html
import os
import re
import zlib
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from citeflow.llm import bpe, jobs
from tests.llm import plain
from tests.llm.texts import collect_by_id
from tests.support.warehouse import assert_same_rows


@pytest.fixture(scope="module")
def texts(sample):
    return {row["doc_id"]: row["text"] or "" for row in sample.rows("documents")}


def test_personal_data(spark, sample, texts):
    rows = collect_by_id(jobs.personal_data(spark, sample.dir))
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = [":".join(map(str, span)) for span in plain.find_identifier_spans(text)]
        assert rows[doc_id]["base_sha256"] == plain.sha256(",".join(spans))
        assert set(spans) <= set(rows[doc_id]["spans"].split(","))
        assert rows[doc_id]["n_card"] == sum(span.startswith("card") for span in spans)
        assert (rows[doc_id]["sanitised_sha256"] == plain.sha256(text)) == (not spans)


def test_page_texts_contain_all_body_words(spark, sample):
    rows = collect_by_id(jobs.page_texts(spark, sample.dir), "page_id")
    for page in sample.rows("pages"):
        body = page["html"].partition("</head>")[2].replace("<li>", " * ")
        assert (
            rows[page["page_id"]]["text"].split()
            == html.unescape(re.sub("<[^>]*>", " ", body)).split()
        )


def test_license_scan(spark, sample, texts):
    markers = {
        "Apache": "Apache",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU",
        "MIT": "MIT License",
        "proprietary": "All rights",
    }
    expected = [
        (doc_id, ",".join(family for family in markers if markers[family] in text))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        jobs.license_scan(spark, sample.dir).select("doc_id", "licenses"), expected
    )


def test_toxicity_on_held_out_labels(spark, sample):
    rows = collect_by_id(jobs.toxicity_scores(spark, sample.dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows.items()
    )
    outcomes = [
        (label["toxic"], row["predicted"])
        for label in sample.rows("labels")
        if (row := rows[label["doc_id"]])["held_out"]
    ]
    assert outcomes.count((1, 1)) > outcomes.count((1, 0)) + outcomes.count((0, 1))


def test_benchmark_contamination(spark, sample, texts):
    items = [(item["item_id"], item["text"]) for item in sample.rows("benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            plain.sha256(",".join(item_ids)),
            bool(hits) and 20 * len(hits) >= n_words,
        )
        for doc_id, (n_words, hits, item_ids) in zip(
            texts, plain.compute_contamination(texts.values(), items)
        )
    ]
    assert_same_rows(jobs.benchmark_contamination(spark, sample.dir), expected)


def test_language_accuracy_on_held_out_documents(spark, sample):
    rows = collect_by_id(jobs.document_languages(spark, sample.dir))
    held_out = [
        row
        for row in sample.rows("documents")
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in rows if rows[doc_id]["held_out"]
    }
    assert sum(
        rows[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    ) >= 0.99 * len(held_out)


def test_token_round_trip(spark, sample, texts):
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER))
    )
    expected = []
    for doc_id, text in texts.items():
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        digests = map(
            plain.sha256,
            (
                " ".join(map(str, ids)),
                reference_tokenizer.decode(ids, skip_special_tokens=False),
            ),
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(jobs.token_round_trip(spark, sample.dir), expected)


def test_url_verdicts(spark, sample):
    rows = collect_by_id(jobs.url_verdicts(spark, sample.dir), "page_id")
    for page in sample.rows("pages"):
        row, (*expected, verdict) = rows[page["page_id"]], plain.match_url_rule(
            page["url"], jobs.URL_RULES
        )
        assert [row["host"], row["path"], row["rule"]] == expected
        assert row["verdict"] in ([verdict] if verdict else ["allow", "block"])


def test_near_duplicates(spark, sample, texts):
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in plain.cluster_fingerprints(fingerprints).items()
    ]
    assert_same_rows(jobs.near_duplicates(spark, sample.dir), expected)
