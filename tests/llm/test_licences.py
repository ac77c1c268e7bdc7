"""Test that licence matching ignores formatting but rejects texts with modified terms."""

import hashlib
import textwrap
from importlib import resources

import pytest

from milepost.llm import joins, licence_texts, licences, queries
from milepost.llm.corpus import read_documents
from milepost.llm.licence_texts import ALL_RIGHTS_RESERVED
from tests.llm.corpora import (
    edge_case_rows,
    make_corpus,
    make_numbered_documents,
    generate_text,
)
from tests.support import to_dataframe, values

MIT, BSD = (
    resources.files(licence_texts).joinpath(f"{name}.txt").read_text()
    for name in ("MIT", "BSD-3-Clause")
)


@pytest.fixture(scope="module")
def known(spark):
    return licences.built_in_digests(spark)


def test_scan_ignores_layout_case_spelling_and_copyright_lines(spark, known):
    commented_mit = textwrap.indent(textwrap.fill(MIT.upper(), 40), " * ").replace(
        "\n", "\r\n"
    )
    british_mit = (
        MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "“")
    )
    older_bsd = (
        BSD.replace("HOLDER OR", "OWNER OR").replace("1.", "*").replace("2.", "(b)")
    )
    # The copyright holders are fictional.
    cases = [
        (
            f"MIT Licence\n\nCopyright (c) 2031 A. Nobody\n\n{british_mit}",
            True,
            ["MIT"],
        ),
        (f"/* © Nobody Ltd\r\n{commented_mit}\r\n */", True, ["MIT"]),
        (
            f"Copyright 2030, Nobody.\nAll rights reserved.\n\n{older_bsd}",
            True,
            ["BSD-3-Clause"],
        ),
        (MIT.replace("free of charge", "for a fee"), False, []),
        ("It is not released under the MIT License.", False, []),
        ("Licensed under CC BY 4.0", True, ["CC-BY-4.0"]),
        (
            f"{generate_text(1, 200_000)}\n# SPDX-License-Identifier: GPL-2.0",
            False,
            ["GPL-2.0"],
        ),
        (
            f"{generate_text(2, 50)}\n\nLicensed under the\nApache Licence 2.0\n\nx",
            False,
            ["Apache-2.0"],
        ),
        (
            f"{generate_text(3, 50)}\n(c) 2031 Nobody. All Rights Reserved.",
            False,
            [ALL_RIGHTS_RESERVED],
        ),
        ("License: MIT\nLicense: ISC\nLicense: MIT", False, ["ISC", "MIT"]),
    ]
    result = licences.scan(
        make_corpus(spark, make_numbered_documents(text for text, *_ in cases)), known
    )
    assert values(result, "doc_id", "is_licence", "licence_ids") == [
        (n, *expected) for n, (_, *expected) in enumerate(cases)
    ]


def test_built_in_licence_digests_are_unique(known):
    assert known.filter("size(licence_ids) > 1").isEmpty()


def test_scan_handles_edge_cases_without_broadcast_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    texts = [
        ("B", "Two words!"),
        ("A", "two-words"),
        ("blank", "..."),
        (None, "one"),
        ("C", None),
    ]
    custom_digests = licences.build_digest_table(
        to_dataframe(spark, texts, "licence_id string, text string")
    )
    rows = edge_case_rows()
    result = values(licences.scan(make_corpus(spark, rows), custom_digests))
    assert len(result) == len(set(rows))
    assert [row for row in result if row[3]] == [
        (9004, hashlib.sha256(b"twowords").hexdigest(), True, ["A", "B"])
    ]
    assert (9000, hashlib.sha256(b"").hexdigest(), False, []) in result
    assert licences.scan(make_corpus(spark, []), custom_digests).isEmpty()


def test_query_finds_licence_notices_in_recorded_corpus(spark, recorded_dir):
    notices = {
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    }
    expected = [
        (
            doc_id,
            sorted({notices[line] for line in text.split("\n") if line in notices}),
        )
        for doc_id, text in values(
            read_documents(spark, recorded_dir), "doc_id", "text"
        )
    ]
    assert {name for _, names in expected for name in names} == set(notices.values())
    assert (
        values(queries.licence_matches(spark, recorded_dir), "doc_id", "licence_ids")
        == expected
    )
