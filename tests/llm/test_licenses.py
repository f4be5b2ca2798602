"""Test license detection and inheritance. All files and authors are synthetic."""

import math
import re
from collections import Counter

import pytest

from ordermill.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from ordermill.llm.licenses import scan_licenses
from tests.comparison import assert_rows, collect_dicts
from tests.llm.corpus import make_df, generate_text

FILE_SCHEMA = "path string, text string"
LICENSE_TEXTS = {
    template.license: template.text for template in reversed(COMMON_LICENSES)
}
BSD_3_HEADER = """Copyright (c) 2020 A. Author
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED."""


def count_terms(text):
    words = re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)?", text.lower())
    return Counter(words + list(zip(words, words[1:])))


def compute_unit_vector(text, templates):
    weights = {}
    for term, term_freq in count_terms(text).items():
        doc_freq = sum(term in template for template in templates) or len(templates)
        weights[term] = (1 + math.log(term_freq)) * (
            1 + math.log(len(templates) / doc_freq)
        )
    return {
        term: weight / math.hypot(*weights.values()) for term, weight in weights.items()
    }


def test_detects_notices_anywhere_in_file(spark):
    commented = "\n".join(
        f" * {line}" for line in LICENSE_TEXTS["GPL-2.0"].splitlines()
    )
    cases = [
        *((template.text, template.license) for template in COMMON_LICENSES),
        (
            f"/* Copyright 2020 A. Author\n *\n{commented}\n */\nint main() {{}}",
            "GPL-2.0",
        ),
        ("// SPDX-License-Identifier: BSD-3-Clause\nfn main() {}", "BSD-3-Clause"),
        (f"All rights reserved.\n\n{LICENSE_TEXTS['BSD-2-Clause']}", "BSD-2-Clause"),
        (f"{generate_text(1, 50_000)}\nDistributed under the MIT license.", "MIT"),
        ("(c) 2021 A. Author. All rights reserved.", "LicenseRef-All-Rights-Reserved"),
        ("They lost their driving license at MIT, version 2 of the story says.", None),
        ("See the license.", None),
        (generate_text(2, 200), None),
    ]
    files_df = make_df(
        spark, [(f"{n}.c", text) for n, (text, _) in enumerate(cases)], FILE_SCHEMA
    )
    assert_rows(scan_licenses(files_df).select("text", "license"), cases)


def test_reports_cosine_similarity_to_nearest_template(spark):
    texts = [
        "Released under the MIT License, the MIT way.",
        "licence: gnu general public, v3",
    ]
    templates = [count_terms(template.text) for template in COMMON_LICENSES]
    template_vectors = [
        compute_unit_vector(template.text, templates) for template in COMMON_LICENSES
    ]
    files_df = make_df(spark, [(text, text) for text in texts], FILE_SCHEMA)
    for row in collect_dicts(scan_licenses(files_df, min_similarity=0)):
        text_vector = compute_unit_vector(row["text"], templates)
        max_similarity = max(
            sum(text_vector[term] * vector.get(term, 0) for term in text_vector)
            for vector in template_vectors
        )
        assert math.isclose(row["similarity"], max_similarity, abs_tol=1e-8)


def test_detects_notices_without_license_keyword(spark):
    cases = [
        ("a/LICENSE", LICENSE_TEXTS["MIT"], "MIT"),
        (
            "a/1",
            "Creative Commons Attribution-NonCommercial 4.0 International",
            "CC-BY-NC-4.0",
        ),
        ("a/2", "Available under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        (
            "a/3",
            f"{generate_text(3, 200)}\nReleased under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
        ),
    ]
    result_df = scan_licenses(make_df(spark, [case[:2] for case in cases], FILE_SCHEMA))
    assert_rows(
        result_df.select("path", "license"), [(path, name) for path, _, name in cases]
    )


@pytest.mark.parametrize("least", [0.3, 0.7, 1.0])
def test_detection_matches_brute_force(spark, least):
    template_words = [template.text.split() for template in COMMON_LICENSES]
    texts = {" ".join(words[n:]) for words in template_words for n in range(len(words))}
    texts |= {
        " ".join(words[:n]) for words in template_words for n in range(1, len(words))
    }
    templates = [count_terms(template.text) for template in COMMON_LICENSES]
    template_vectors = [
        compute_unit_vector(template.text, templates) for template in COMMON_LICENSES
    ]
    expected = {}
    for text in texts:
        text_vector = compute_unit_vector(text, templates)
        max_similarity = max(
            sum(text_vector[term] * vector.get(term, 0) for term in text_vector)
            for vector in template_vectors
        )
        if round(max_similarity, 9) >= least:
            expected[text] = max_similarity

    files_df = make_df(spark, [(None, text) for text in texts], FILE_SCHEMA)
    licensed_df = scan_licenses(files_df, min_similarity=least).filter(
        "license IS NOT NULL"
    )
    actual = {row["text"]: row["similarity"] for row in collect_dicts(licensed_df)}
    assert len(actual) == len(expected)
    assert actual == pytest.approx(expected, abs=1e-8)


def test_multi_paragraph_header_is_matched_as_a_whole(spark, large_data_plans):
    bsd_2_header = re.sub(r"(?s)3\. Neither.*?\n\n", "", BSD_3_HEADER)
    cases = []
    for header, name in (
        (BSD_3_HEADER, "BSD-3-Clause"),
        (bsd_2_header, "BSD-2-Clause"),
    ):
        for comment_prefix, line_end in (
            ("", "\n"),
            (" * ", "\n"),
            ("# ", "\r\n"),
            ("// ", "\n\n\n\n"),
        ):
            commented = line_end.join(
                comment_prefix + line for line in header.splitlines()
            )
            cases.append(
                (
                    f"{generate_text(4, 300)}\n\n{commented}\n\n{generate_text(5, 300)}",
                    name,
                )
            )
    rows = [(f"{n}.c", text, name) for n, (text, name) in enumerate(cases)] * 2
    result_df = scan_licenses(make_df(spark, [row[:2] for row in rows], FILE_SCHEMA))
    assert_rows(
        result_df.select("path", "license"), [(path, name) for path, _, name in rows]
    )


def test_matches_full_template_across_any_number_of_paragraphs(spark):
    word_lists = [f"x {template.text} x".split() for template in COMMON_LICENSES]
    rows = [(str(n), "\n\n".join(words)) for n, words in enumerate(word_lists)] * 2
    result_df = scan_licenses(make_df(spark, rows, FILE_SCHEMA)).select(
        "path", "license", "similarity"
    )
    assert_rows(
        result_df, [(path, COMMON_LICENSES[int(path)].license, 1.0) for path, _ in rows]
    )


def test_accepts_custom_templates_and_rejects_empty_ones(spark):
    files_df = make_df(spark, [("a", "Free for all.")], FILE_SCHEMA)
    result_df = scan_licenses(files_df, [LicenseTemplate("Free", "free for all")])
    assert_rows(result_df.select("license"), [("Free",)])
    for templates in ([], [LicenseTemplate("Wordless", "...")]):
        with pytest.raises(ValueError):
            scan_licenses(files_df, templates)


def test_files_inherit_license_from_nearest_directory(spark, large_data_plans):
    mit = f"MIT License\n\nCopyright (c) 2020 A. Author\n\n{LICENSE_TEXTS['MIT']}"
    cases = [
        ("a/LICENSE", mit, "MIT", "a/LICENSE", False),
        ("a/x.py", "print()", "MIT", "a/LICENSE", True),
        ("a/x.py", "print()", "MIT", "a/LICENSE", True),
        ("/a//b/c/d/null.py", None, "MIT", "a/LICENSE", True),
        ("a/b/own.py", LICENSE_TEXTS["ISC"], "ISC", "a/b/own.py", False),
        ("a/b/license.py", "", "MIT", "a/LICENSE", True),
        (
            "a/lib/COPYING.txt",
            LICENSE_TEXTS["GPL-3.0"],
            "GPL-3.0",
            "a/lib/COPYING.txt",
            False,
        ),
        ("a/lib/LICENSE-ISC", LICENSE_TEXTS["ISC"], "ISC", "a/lib/LICENSE-ISC", False),
        ("a/lib/deep/y.c", "", "GPL-3.0", "a/lib/COPYING.txt", True),
        ("a/vendor/LICENSE", "Ask us first.", "NOASSERTION", "a/vendor/LICENSE", False),
        ("a/vendor/z.c", "", "NOASSERTION", "a/vendor/LICENSE", True),
        ("ab/x.py", "print()", None, None, None),
        ("", "", None, None, None),
        (None, None, None, None, None),
        (None, LICENSE_TEXTS["ISC"], "ISC", None, False),
        *((f"a/hot/{n}", "", "MIT", "a/LICENSE", True) for n in range(300)),
    ]
    rows = [(path, text, "f", "old") for path, text, *_ in cases]
    result_df = scan_licenses(
        make_df(spark, rows, f"{FILE_SCHEMA}, file string, license string")
    )
    columns = ["path", "text", "license", "license_path", "inherited", "file"]
    assert_rows(result_df.select(columns), [(*case, "f") for case in cases])


def test_empty_input(spark):
    assert scan_licenses(make_df(spark, [], FILE_SCHEMA)).count() == 0
