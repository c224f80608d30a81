"""Tests for the licence classifier on held-out paragraphs. Copyright holders are fictional."""

import numpy as np
import pytest

from labscreen.llm.licence_classifier import generate_examples, train_classifier
from labscreen.llm.licences import sample_background_paragraphs, scan_licences
from tests.llm.corpus import generate_text, texts
from tests.support.compare import assert_rows

HANDWRITTEN_CASES = {
    "Copyright 2020 Acme. All rights reserved. Licensed under the MIT License.": "MIT proprietary",
    "Dual licensed under the MIT license and the Apache License 2.0": "Apache MIT",
    "This library is free software, covered by the GNU Lesser General Public License.": "LGPL",
    "THE SERVER COMES UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE V3": "AGPL",
    "Our photos are CC BY-NC-SA 4.0 unless noted": "CC-BY-NC",
    "Figures: Creative Commons Attribution-ShareAlike 3.0": "CC-BY-SA",
    "Redistribution and use in source and binary forms,\nwith or without modification, are\n"
    "permitted provided that the following conditions are met:": "BSD",
    "// SPDX-License-Identifier: MPL-2.0": "MPL",
    "Licensed under the Frobnitz Community License.": "unknown",
    "He lost his driving license last year.": "",
    "The film was released under a different title.": "",
    "MIT researchers wrote about the rights of the general public.": "",
    "This is the end of it, and that is as it may be for you. " * 40: "",
}


@pytest.fixture(scope="module")
def classifier():
    return train_classifier([generate_text(n, 20) for n in range(50)])


def test_classifier_is_accurate_and_calibrated_on_held_out_paragraphs(classifier):
    paragraphs, labels = generate_examples(
        3000, [generate_text(-n, 30) for n in range(1, 50)], seed=99
    )
    probabilities = classifier.probabilities(paragraphs).T
    assert ((probabilities > 0.5) == labels).all(axis=0).mean() > 0.97
    bin_indices = np.minimum(probabilities * 10, 9).astype(int).ravel()
    calibration_errors = np.bincount(bin_indices, (probabilities - labels).ravel())
    assert np.abs(calibration_errors).sum() / labels.size < 0.01


def test_classifies_paraphrased_notices_by_licence_family(spark, classifier):
    result_df = scan_licences(texts(spark, enumerate(HANDWRITTEN_CASES)), classifier)
    expected = [
        (n, families.split()) for n, families in enumerate(HANDWRITTEN_CASES.values())
    ]
    assert_rows(result_df.select("doc_id", "licences"), expected)


def test_main_licence_prefers_first_grant_over_reserved_rights(spark, classifier):
    cases = {
        "Copyright Acme.\nAll rights reserved.\n\nReleased under the BSD License.": "BSD",
        "GNU LESSER GENERAL PUBLIC LICENSE\n\nSee also the GNU General Public License.": "LGPL",
        "Licensed under the Artistic License.\n\nSamples are under the MIT License.": "unknown",
        "Copyright Acme.\nAll rights reserved.": "proprietary",
        "Nothing to declare.": None,
        None: None,
    }
    result_df = scan_licences(texts(spark, enumerate(cases)), classifier)
    assert_rows(result_df.select("doc_id", "main_licence"), enumerate(cases.values()))


def test_family_is_unknown_below_template_similarity_threshold(spark, classifier):
    fragment = "Permission is hereby granted, free of charge, to any person obtaining"
    docs_df = texts(spark, [(1, fragment)])
    assert scan_licences(docs_df, classifier).first().licences == ["unknown"]
    assert scan_licences(docs_df, classifier, min_similarity=0.4).first().licences == [
        "MIT"
    ]


def test_findings_report_paragraph_offsets_for_edge_case_rows(spark, classifier):
    notice = "Released under the MIT License."
    long_text = f"😀 {generate_text('long', 300_000)}.\n"
    rows = [
        (1, None),
        (2, ""),
        (None, notice),
        (4, f"{long_text}{notice}\nend"),
        (5, "\n"),
        (5, "\n"),
    ]
    result_df = scan_licences(texts(spark, rows), classifier)
    assert_rows(
        result_df.select("doc_id", "findings.start", "findings.end"),
        [(n, [], []) for n in (1, 2, 5, 5)]
        + [
            (None, [0], [len(notice)]),
            (4, [len(long_text)], [len(long_text) + len(notice)]),
        ],
    )


def test_background_sample_is_bounded_and_excludes_notices(spark):
    rows = [
        (n, "All rights reserved." if n % 4 == 0 else generate_text(n, 5))
        for n in range(400)
    ]
    sample = sample_background_paragraphs(texts(spark, [*rows, (None, None)]), 20)
    assert 10 <= len(sample) <= 20 and not any("rights" in line for line in sample)
