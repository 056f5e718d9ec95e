"""Test the license classifier on held-out notices."""

from __future__ import annotations

import textwrap
from pathlib import Path

import pytest

from tests.comparing import assert_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tripline.llm import license_notices as notices
from tripline.llm.licenses import LicenseModel, fit_licenses, scan_licenses

SYSTEM_LICENSES = Path("/usr/share/common-licenses")
# Synthetic license notices and hard negatives.
HELD_OUT = {
    "This library is made available under the MIT license, see LICENSE.txt": "MIT",
    "PERMISSION IS HEREBY GRANTED, FREE OF CHARGE, TO ANY PERSON OBTAINING A COPY of this software": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "We ship it under a BSD 3-clause licence.": "BSD",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "You can redistribute it under the GNU Lesser General Public License as published by the FSF": "LGPL",
    "Covered by the GNU Affero General Public License v3": "AGPL",
    "This form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "Photo by A. Person, CC BY 2.0": "CC-BY",
    "Content is available under CC-BY-SA 3.0 unless noted.": "CC-BY-SA",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "Shared under a Creative Commons Attribution-NoDerivatives licence": "CC-BY-ND",
    "The author has dedicated this map to the public domain under CC0.": "public-domain",
    "© 2031 Example Ltd. All rights reserved.": "proprietary",
    "His fishing licence had run out, so he asked for permission.": "unknown",
    "Licensed under the Lighthouse Source License 1.0.": "unknown",
    "The MIT campus has an Apache cluster.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_licenses(spark)


def test_classifies_held_out_notices_by_family(spark, model):
    texts = [
        f"{generate_text(n, 50)}\n{notice}\n{generate_text(n, 9)}"
        for n, notice in enumerate(HELD_OUT)
    ]
    scanned_df = scan_licenses(documents(spark, enumerate(texts)), model)
    assert_rows(scanned_df.select("doc_id", "license"), enumerate(HELD_OUT.values()))
    assert "Python" not in scanned_df._jdf.queryExecution().executedPlan().toString()


def test_classifies_short_identifiers_after_license_tags(spark, model):
    # Synthetic file headers and hard negatives.
    family_by_id = {
        "MIT": "MIT",
        "MIT-0": "MIT",
        "Expat": "MIT",
        "BSD": "BSD",
        "0BSD": "BSD",
        "BSD-4-Clause": "BSD",
        "Apache": "Apache",
        "Apache-1.1": "Apache",
        "MPL": "MPL",
        "MPL-1.1": "MPL",
        "GPL-2.0-only": "GPL",
        "LGPL-2.1-or-later": "LGPL",
        "AGPL-3.0-only": "AGPL",
        "CC-BY-4.0": "CC-BY",
        "CC0-1.0": "public-domain",
        "Lighthouse": "unknown",
    }
    header_templates = (
        "/* SPDX-License-Identifier: {} */",
        "# License: {}",
        "Package: kite, licence: {}",
    )
    cases = {
        template.format(license_id): family
        for template in header_templates
        for license_id, family in family_by_id.items()
    }
    cases |= {"MIT": "unknown", "BSD runs on it.": "unknown"}
    docs = documents(
        spark,
        enumerate(f"{generate_text(n, 9)}\n{line}" for n, line in enumerate(cases)),
    )
    license_by_doc_id = dict(
        scan_licenses(docs, model).select("doc_id", "license").collect()
    )
    assert {line: license_by_doc_id[n] for n, line in enumerate(cases)} == cases


def detect_main_licenses(spark, model, texts):
    license_by_doc_id = dict(
        scan_licenses(documents(spark, enumerate(texts)), model)
        .select("doc_id", "license")
        .collect()
    )
    return [license_by_doc_id[doc_id] for doc_id in range(len(texts))]


def test_license_mentions_are_not_treated_as_notices(spark, model):
    # Synthetic hard negatives.
    texts = [
        "This work is not in the public domain",
        "The engine was enlarged to 1200 cc by 1960.",
        "The GPL cricket final",
        "I think the MIT License is too permissive for us.",
        "Why did they abandon the Apache License?",
        "The GNU General Public License was written in 1989.",
        "This file is not covered by the GPL.",
        "Is CC BY-NC really a free licence?",
    ]
    assert detect_main_licenses(spark, model, texts) == ["unknown"] * len(texts)


def test_detects_notice_regardless_of_line_wrapping(spark, model):
    notice = "This work is licensed under a Creative Commons Attribution NonCommercial 4.0 International License."
    wrapped = [
        textwrap.fill(notice, width, break_long_words=False)
        for width in range(12, 90, 7)
    ]
    texts = [
        textwrap.indent(text, prefix) for text in wrapped for prefix in ("", " * ")
    ]
    assert set(detect_main_licenses(spark, model, texts)) == {"CC-BY-NC"}


def test_main_license_has_most_evidence_and_outranks_all_rights_reserved(spark, model):
    mit = "Released under the MIT License."
    apache = "Licensed under the Apache License."
    texts = [
        f"All rights reserved.\n{mit}",
        f"{mit}\n{apache}",
        "\n".join([mit, *[apache] * 5]),
    ]
    assert detect_main_licenses(spark, model, texts) == ["MIT", "MIT", "Apache"]


def test_evidence_ties_break_alphabetically(spark):
    tied_model = LicenseModel(
        ["b", "a", "unknown"],
        {"free": [3.0, 3.0, 0.0]},
        [("b", ["free"]), ("a", ["free"])],
    )
    assert detect_main_licenses(spark, tied_model, ["Free for all"]) == ["a"]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system keeps no licence texts there"
)
def test_classifies_full_license_texts_despite_references_to_other_licenses(
    spark, model
):
    family_by_prefix = {"CC0": "public-domain"} | {
        family: family for family in model.families
    }
    family_by_path = {
        path: family_by_prefix.get(path.name.partition("-")[0])
        for path in SYSTEM_LICENSES.iterdir()
    }
    family_by_text = {
        path.read_text(): family for path, family in family_by_path.items() if family
    }
    assert detect_main_licenses(spark, model, list(family_by_text)) == list(
        family_by_text.values()
    )


def test_scans_every_paragraph_of_long_document(spark, model):
    text = f"All rights reserved.\n{generate_text(1, 100_000)} Released under the MIT License. {generate_text(2, 50)}"
    (row,) = scan_licenses(documents(spark, [(1, text)]), model).collect()
    assert row.licenses == ["MIT", "proprietary"]
    assert [
        (finding.paragraph, finding.family, finding.similarity)
        for finding in row.findings
    ] == [(0, "proprietary", 1), (1, "MIT", 1)]


def test_prediction_requires_template_match(spark, model):
    docs = documents(spark, [(1, "Licensed under the Mozilla terms.")])
    assert scan_licenses(docs, model, min_similarity=0).first().license == "MPL"
    assert scan_licenses(docs, model).first().license == "unknown"


def test_paragraph_prefilter_preserves_all_findings(spark, model):
    perturbed_notices = [
        separator.join(words[:i] + words[i + 1 :])
        for _, text in notices.templates()
        for words in [text.split()]
        for i in range(len(words) + 1)
        for separator in (" ", "_", " \u2013 ")
    ]
    docs = documents(spark, enumerate([*perturbed_notices, *HELD_OUT]))

    def collect_findings(min_similarity):
        scanned_df = scan_licenses(docs, model, min_similarity=min_similarity)
        return (
            scanned_df.selectExpr("doc_id", "inline(findings)")
            .drop("probability")
            .collect()
        )

    all_findings = collect_findings(0)
    for threshold in (0.5, 0.8, 1):
        assert sorted(collect_findings(threshold)) == sorted(
            finding for finding in all_findings if finding.similarity >= threshold
        )


def test_detects_custom_license_family(spark):
    # Synthetic license notice.
    notice = "Übernahme frei für jedermann"
    examples = [("frei", f"{notice}, {generate_text(n, 3)}") for n in range(10)]
    examples += [("unknown", generate_text(n, 6)) for n in range(10)]
    custom_model = fit_licenses(spark, examples, [("frei", notice)])
    scanned_df = scan_licenses(
        documents(
            spark,
            [
                (1, f"{generate_text(1, 9)}\n{notice.upper()}!"),
                (2, generate_text(2, 9)),
            ],
        ),
        custom_model,
    )
    assert_rows(scanned_df.select("doc_id", "license"), [(1, "frei"), (2, "unknown")])


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = make_edge_case_rows() + [(None, "All rights reserved.")] * 2
    expected = [(row[0], []) for row in make_edge_case_rows()] + [
        (None, ["proprietary"])
    ] * 2
    assert_rows(
        scan_licenses(documents(spark, rows), model).select("doc_id", "licenses"),
        expected,
    )
    assert scan_licenses(documents(spark, []), model).collect() == []
