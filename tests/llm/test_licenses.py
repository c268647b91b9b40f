"""Tests for the license classifier, including notices not seen in training. All documents are synthetic."""

import re

import pytest

from citeflow.llm import licenses
from citeflow.llm.license_notices import NOTICES
from tests.llm.texts import collect_by_id, generate_text

UNSEEN_LICENSE_NOTICES = {
    "Our tool is distributed under the MIT licence.": ["MIT"],
    "Copyright 2019 Arden. Licensed under the Apache License, Version 2.0 (the License).": [
        "Apache"
    ],
    "The data set is licensed under CC BY-NC 4.0, see the site.": ["CC-BY-NC"],
    "Photos are licensed under a Creative Commons Attribution-ShareAlike 3.0 License.": [
        "CC-BY-SA"
    ],
    "Provided under the GNU General Public License, version 2 or later.": ["GPL"],
    "Provided under the GNU Lesser General Public License, version 3.": ["LGPL"],
    "Redistribution and use in source and binary\nforms, with or without\nmodification, are permitted.": [
        "BSD"
    ],
    "(c) 2020 Birch Press. ALL RIGHTS RESERVED.\nThe code is released under the MIT License.": [
        "MIT",
        "proprietary",
    ],
    "His driving license was suspended by the public prosecutor.": [],
    "The Apache people reserved their rights to the land.": [],
    "Licensed under the Frobnitz Community License.": [],
}


@pytest.fixture(scope="module")
def model(documents):
    return licenses.fit_licenses(
        documents(
            [f"{generate_text(seed, 30)}.\nAll rights reserved." for seed in range(100)]
        )
    )


def test_detects_unseen_notices_without_false_positives(documents, model):
    texts = [
        f"{generate_text(seed)}.\n{notice}\n\n{generate_text(-seed)}"
        for seed, notice in enumerate(UNSEEN_LICENSE_NOTICES)
    ]
    rows = collect_by_id(licenses.scan_licenses(documents(texts), model))
    assert {
        notice: rows[doc_id]["licenses"]
        for doc_id, notice in enumerate(UNSEEN_LICENSE_NOTICES)
    } == UNSEEN_LICENSE_NOTICES
    assert all(
        row["license"] in (row["licenses"] or ["unknown"]) for row in rows.values()
    )
    assert [finding["paragraph"] for finding in rows[7]["findings"]] == [1, 2]


def test_detects_all_known_notices_including_at_end_of_long_text(documents, model):
    cases = [
        (family, notice) for family, notices in NOTICES.items() for notice in notices
    ]
    texts = [
        f"{generate_text(0, 50_000 if doc_id == 0 else 5)}.\n{notice}."
        for doc_id, (_, notice) in enumerate(cases)
    ]
    rows = collect_by_id(licenses.scan_licenses(documents(texts), model))
    assert [
        (rows[doc_id]["license"], notice) for doc_id, (_, notice) in enumerate(cases)
    ] == cases


def test_prediction_without_notice_text_is_unconfirmed(documents, model):
    [row] = collect_by_id(
        licenses.scan_licenses(documents(["Apache License"]), model)
    ).values()
    assert [
        (finding["family"], finding["confirmed"]) for finding in row["findings"]
    ] == [("Apache", False)]
    assert row["license"] == "unknown"


def test_scan_uses_no_python_udfs(documents, model, stored_plans):
    documents_df = documents([generate_text(1)])
    licenses.scan_licenses(documents_df, model).write.format("noop").mode(
        "overwrite"
    ).save()
    assert stored_plans
    assert not any(re.search("Python|Pandas|Arrow", plan) for plan in stored_plans)
