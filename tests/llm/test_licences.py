"""Tests for licence detection on notices unseen in training. Notices and holders are fictional."""

from __future__ import annotations

import pytest

from ledgerload.llm import queries
from ledgerload.llm.licences import train_licence_model
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    assert_no_python_workers,
    documents,
    generate_text,
)
from tests.rows import create_df

LICENCE_BY_NOTICE = {
    "This project is released under the MIT licence; see the file for details.": "MIT",
    "# Licensed under the Apache License,\n# Version 2.0": "Apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Our code is licensed under the GNU General Public License, version 2.": "GPL",
    "The library is licensed under the GNU Lesser General Public License.": "LGPL",
    "Server code is released under GNU Affero General Public License terms.": "AGPL",
    "LICENSE: MPL-2.0": "MPL",
    "Photos are released under CC BY 4.0.": "CC-BY",
    "All text is available under the CC BY-SA 3.0 license.": "CC-BY-SA",
    "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC",
    "These data are released under CC0.": "public-domain",
    "© 2031 Nobody Ltd. All rights reserved.": "proprietary",
    "Licensed under the Imaginary Widget License.": "unknown",
    "My brother went to MIT to study the Apache language.": "unknown",
    "His driving license was taken by the general.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        "".join(f"{generate_text((n, i), 9)} of the day.\n" for i in range(20))
        for n in range(60)
    ]
    return train_licence_model(documents(spark, [*enumerate(texts), *EDGE_CASE_DOCS]))


def test_detects_unseen_notices_without_false_positives(spark, model):
    rows = [
        (n, f"{generate_text(n, 30)}.\n{text}\n\n{generate_text(-n, 30)}")
        for n, text in enumerate(LICENCE_BY_NOTICE)
    ]
    scanned_df = model.scan(documents(spark, rows))
    assert_no_python_workers(scanned_df)
    results = sorted(scanned_df.collect())
    assert [row.family for row in results] == list(LICENCE_BY_NOTICE.values())
    assert all(finding.paragraph == 1 for row in results for finding in row.findings)


def test_classifies_prose_as_unknown_with_high_confidence(spark, model):
    paragraphs_df = create_df(
        spark,
        "paragraph string",
        (None,),
        ("",),
        (f"{generate_text(1, 50)} of the sea",),
    )
    for row in model.classify(paragraphs_df).collect():
        assert row.family == "unknown"
        assert 0.9 < row.probability <= 1


def test_handles_edge_cases_and_multiple_or_unconfirmed_licences(spark, model):
    long_text = f"{generate_text(1, 30_000)} Released under the MIT License.\nAll rights reserved."
    rows = [*EDGE_CASE_DOCS, (1, long_text), (1, long_text), (2, "GPLv3, I believe")]
    results = model.scan(documents(spark, rows)).collect()
    assert len(results) == len(rows)
    assert [row.families for row in results if row.families] == [
        ["MIT", "proprietary"]
    ] * 2
    (unconfirmed_row,) = (row for row in results if row.doc_id == 2)
    assert [(f.family, f.confirmed) for f in unconfirmed_row.findings] == [
        ("GPL", False)
    ]
    assert (unconfirmed_row.family, unconfirmed_row.probability) == ("unknown", None)


def test_handles_empty_corpus(spark):
    empty_df = documents(spark, [])
    assert train_licence_model(empty_df).scan(empty_df).collect() == []


def test_detects_all_notices_in_sample_data(spark, sample_dir):
    marker_by_family = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = {
        row.doc_id: [
            family for family, marker in marker_by_family.items() if marker in row.text
        ]
        for row in queries.read_table(spark, sample_dir, "documents").collect()
    }
    scanned_df = queries.licence_scan(spark, sample_dir)
    assert dict(scanned_df.select("doc_id", "families").collect()) == expected
    assert any(expected.values())
