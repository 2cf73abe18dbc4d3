"""Test license detection on known notices and against brute-force template matching."""

import itertools
import random

import pytest

from secondcart.llm.licenses import (
    LicenseTemplate,
    find_licenses,
    load_templates,
    scan_licenses,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)

# Synthetic notices; the copyright holders are fictional.
NOTICES = {
    "Released under the MIT License.": "MIT",
    "This project is licenced under the terms of the MIT licence": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "LICENSE: GPLv2": "GPL-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": (
        "CC-BY-4.0"
    ),
    "Copyright © 2020 Imaginary Widgets Ltd. All rights reserved.": "All-Rights-Reserved",
    "Released under the Imaginary License.": None,
    "He said that he had read the MIT License twice and was released under caution.": None,
}


def get_license_text(license_id):
    return max(
        (
            template.text
            for template in load_templates()
            if template.license == license_id
        ),
        key=len,
    )


def test_detects_notices_headers_and_full_license_texts(spark):
    header = "".join(
        f"# {line}\r\n" for line in get_license_text("Apache-2.0").splitlines()
    )
    edited_text = get_license_text("BSD-3-Clause").replace(
        "the copyright holder nor", "Imaginary Widgets nor"
    )
    license_by_text = {
        f"{generate_text(1, 40)}\n{notice}\n{generate_text(2, 40)}": license_id
        for notice, license_id in NOTICES.items()
    }
    license_by_text |= {
        f"{generate_text(3, 90)}\n\n{header}\n{generate_text(4, 300)}": "Apache-2.0",
        "MIT License\n\nCopyright (c) 2021 Imaginary Widgets\n\n"
        + get_license_text("MIT"): "MIT",
        edited_text.replace("\n", " "): "BSD-3-Clause",
        get_license_text("BSD-2-Clause").replace("\n\n", "\n"): "BSD-2-Clause",
        f"{generate_text(5, 100_000)}\nAll rights reserved.": "All-Rights-Reserved",
        "a the " * 100_000 + "\n" * 100_000: None,
    }
    rows = [*enumerate(license_by_text), *make_edge_case_rows()]
    scanned_df = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    assert not uses_python_udf(scanned_df)
    actual = scanned_df.collect()
    assert len(actual) == len(rows)
    expected = dict(enumerate(license_by_text.values()))
    assert {row.doc_id: row.license for row in actual} == {
        doc_id: expected.get(doc_id) for doc_id, _ in rows
    }
    assert all(
        (row.dice, row.licenses) == (0, []) for row in actual if row.license is None
    )


def test_most_restrictive_license_determines_category(spark):
    mit_notice = "Released under the MIT License."
    nc_notice = "Licensed under CC BY-NC 4.0."
    rows = [
        (1, f"{mit_notice}\n{mit_notice}\n{nc_notice}"),
        (None, mit_notice),
        (None, mit_notice),
        (None, nc_notice),
    ]
    for row in scan_licenses(documents(spark, rows)).collect():
        assert row[1:] == (
            "CC-BY-NC-4.0",
            1.0,
            ["CC-BY-NC-4.0", "MIT"],
            "non-commercial",
        )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(0)

    def generate_line():
        return " ".join(
            rng.choices(["ka", "lo", "mi", "nu", "po"], k=rng.randint(1, 30))
        )

    def extract_bigrams(text):
        return set(itertools.pairwise(text.split()))

    templates = [
        LicenseTemplate(f"L{n % 7}", "made-up", n % 7 % 2, generate_line())
        for n in range(20)
    ]
    rows = [
        (n, "\n".join(generate_line() for _ in range(rng.randint(1, 3))))
        for n in range(80)
    ]
    expected = {}
    for doc_id, text in rows:
        for passage_bigrams in filter(
            None, map(extract_bigrams, [text, *text.split("\n")])
        ):
            dice, _, license_id = max(
                (
                    2
                    * len(passage_bigrams & template_bigrams)
                    / (len(passage_bigrams) + len(template_bigrams)),
                    template.severity,
                    template.license,
                )
                for template in templates
                for template_bigrams in [extract_bigrams(template.text)]
            )
            if dice >= threshold:
                expected[doc_id, license_id] = max(
                    dice, expected.get((doc_id, license_id), 0)
                )
    actual = find_licenses(documents(spark, rows), templates, threshold).collect()
    assert (
        expected and {(row.doc_id, row.license): row.dice for row in actual} == expected
    )


def test_handles_no_documents_or_no_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert (
        scan_licenses(documents(spark, [(1, "All rights reserved")]), [])
        .first()
        .license
        is None
    )
