"""Tests for license text normalization and matching. The copyright holders and custom license are fictional."""

import textwrap
from pathlib import Path

import pytest

from tarry.llm import jobs
from tarry.llm.known_licenses import LICENSE_TEXTS
from tarry.llm.licenses import scan_licenses
from tarry.session import fallback_settings
from tests.compare import run_duckdb_query, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    get_physical_plan,
    with_conflicting_columns,
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# Directory and filenames of the long license texts on Debian and its derivatives.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_FILENAMES = {
    "Apache-2.0": "Apache-2.0",
    "GPL-2.0": "GPL-2",
    "GPL-3.0": "GPL-3",
    "LGPL-2.1": "LGPL-2.1",
}


def format_as_comment(text, prefix):
    return textwrap.indent(textwrap.fill(text, 50, break_long_words=False), prefix)


def test_job_detects_license_notices_without_python_udfs(spark, sample_dir, capsys):
    keywords = {
        "Apache-2.0": "Apache",
        "CC-BY-NC-4.0": "BY-NC",
        "GPL-3.0": "GNU",
        ALL_RIGHTS_RESERVED: "reserved",
        "MIT": "MIT Lic",
    }
    docs = run_duckdb_query(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", sample_dir
    )
    expected = [
        (doc_id, [name for name, keyword in keywords.items() if keyword in text])
        for doc_id, text in docs
    ]
    result_df = jobs.stated_licenses(spark, sample_dir)
    assert rows(result_df, "doc_id", "licenses") == expected and any(
        names for _, names in expected
    )
    assert "Python" not in get_physical_plan(result_df, capsys)


def test_ignores_formatting_case_copyright_holders_and_spelling_variants(spark):
    british_mit = (
        LICENSE_TEXTS["MIT"]
        .replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace("HOLDERS", "OWNERS")
    )
    bulleted_bsd = (
        LICENSE_TEXTS["BSD-3-Clause"]
        .replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace(" AND ", " & ")
    )
    texts = {
        "MIT": f"The MIT Licence (MIT)\r\n\r\nCopyright © 2001-2020 Some One\r\n\r\n{british_mit.upper()}",
        "BSD-3-Clause": f"Copyright (c) 1999, A Firm. All rights reserved.\n\n{bulleted_bsd}\n",
        "Apache-2.0": "# Copyright [yyyy] [owner]\n"
        + format_as_comment(
            LICENSE_TEXTS["Apache-2.0"].replace("http:", "https:"), "# "
        ),
        "CC-BY-SA-4.0": "This work is licenced under a CC BY-SA 4.0",
    }
    actual = rows(scan_licenses(frame(spark, list(enumerate(texts.values())))))
    assert actual == [(doc_id, [name], True) for doc_id, name in enumerate(texts)]


def test_matches_only_entire_texts_paragraphs_and_lines(spark):
    texts = [
        f"{format_as_comment(LICENSE_TEXTS['ISC'], ' * ')}\n\nint main() {{}}\n// SPDX-License-Identifier: MPL-2.0",
        LICENSE_TEXTS["MIT"].replace("is hereby granted", "is hereby not granted"),
        "It was never released under the MIT License.",
        "Licensed under the Apache License, Version 1.0.",
        "A poem.\n© 2020 Some One. All rights reserved.",
    ]
    expected = [["ISC", "MPL-2.0"], [], [], [], [ALL_RIGHTS_RESERVED]]
    actual = rows(scan_licenses(frame(spark, list(enumerate(texts)))))
    assert actual == [(doc_id, names, False) for doc_id, names in enumerate(expected)]


def test_detects_multi_paragraph_licenses_embedded_in_other_text(spark):
    mit, bsd = (
        LICENSE_TEXTS[name].replace(".\n", ".\n\n") for name in ("MIT", "BSD-2-Clause")
    )
    header = """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# Licence as published by the Free Software Foundation; either
# version 2.1 of the Licence, or (at your option) any later version.
#
# This library is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
# Lesser General Public Licence for more details."""
    cases = [
        (f"/* A tool\n{textwrap.indent(mit, ' * ')} */ int main() {{}}", ["MIT"]),
        (
            "\n".join(
                f"Package {i}\n{text}" for i, text in enumerate([mit, bsd] * 200)
            ),
            ["BSD-2-Clause", "MIT"],
        ),
        (f"#!/bin/sh\n{header}\nexit 0", ["LGPL-2.1"]),
        (f"Read me\n{mit[:-30]}", []),
        (
            "Read me\n"
            + mit.replace(
                "THE SOFTWARE IS", "It shall be used for good.\n\nTHE SOFTWARE IS"
            ),
            [],
        ),
        ("Terms and conditions\n" * 50_000, []),
    ]
    actual = rows(
        scan_licenses(
            frame(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
        )
    )
    assert actual == [(doc_id, names, False) for doc_id, (_, names) in enumerate(cases)]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="this system keeps no licence texts"
)
def test_matches_long_licenses_by_digest_regardless_of_surrounding_text(spark):
    texts = [
        (SYSTEM_LICENSES_DIR / name).read_text()
        for name in SYSTEM_LICENSE_FILENAMES.values()
    ]
    embedded = [
        f"A tool\n{text.partition('END OF TERMS')[0]}\nThanks to all." for text in texts
    ]
    filled_template = (
        texts[0]
        .replace("[yyyy] [name of copyright owner]", "2020 Some One")
        .replace("http:", "https:")
    )
    actual = rows(
        scan_licenses(frame(spark, list(enumerate([filled_template, *embedded]))))
    )
    assert actual == [
        (0, ["Apache-2.0"], True),
        *(
            (doc_id, [name], False)
            for doc_id, name in enumerate(SYSTEM_LICENSE_FILENAMES, 1)
        ),
    ]


@pytest.mark.parametrize("limit, is_broadcast", [(10_000, True), (0, False)])
def test_broadcasts_catalog_only_within_size_limit(
    spark, monkeypatch, capsys, limit, is_broadcast
):
    monkeypatch.setattr("tarry.llm.licenses._MAX_BROADCAST_BYTES", limit)
    catalog_df = frame(
        spark, [("MIT", LICENSE_TEXTS["MIT"])], "license_id string, text string"
    )
    with fallback_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = scan_licenses(
            frame(
                spark,
                [(1, LICENSE_TEXTS["MIT"]), (2, f"A tool\n{LICENSE_TEXTS['MIT']}")],
            ),
            catalog_df,
        )
        assert (
            "BroadcastHashJoin" in get_physical_plan(result_df, capsys)
        ) == is_broadcast
        assert rows(result_df) == [(1, ["MIT"], True), (2, ["MIT"], False)]


def test_handles_edge_case_rows_with_custom_catalog(spark):
    license_texts = [
        ("A", "Do as you like."),
        ("B", "DO AS YOU LIKE"),
        ("C", None),
        ("D", "..."),
        (None, "x"),
    ]
    catalog_df = frame(spark, license_texts, "license_id string, text string")
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, "do as\nyou like")] * 2,
        (None, "Do as you like!\nOr not."),
    ]
    unmatched = [(doc_id, [], False) for doc_id in range(len(EDGE_CASE_TEXTS))]
    actual = rows(
        scan_licenses(with_conflicting_columns(frame(spark, records)), catalog_df)
    )
    assert actual == [*unmatched, (20, ["A", "B"], True), (None, ["A", "B"], False)]
    assert rows(scan_licenses(frame(spark, []), catalog_df)) == []
    assert rows(scan_licenses(frame(spark, [(1, "x")]), catalog_df.limit(0))) == [
        (1, [], False)
    ]
