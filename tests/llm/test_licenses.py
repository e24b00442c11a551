"""Test license scanning on a synthetic file tree, and cosine similarity against brute force."""

import math
import re
import textwrap
from collections import Counter

import pytest

from landfall.llm.license_templates import LICENSE_TEMPLATES
from landfall.llm.licenses import scan_licenses
from tests.llm.support import (
    assert_columns_preserved,
    make_df,
    make_text,
    with_clashing_columns,
)

SCHEMA = "id bigint, repo string, path string, text string"
MIT_FILE = f"Copyright (c) 2020 Somebody\n\n{LICENSE_TEMPLATES['MIT'][-1].replace(', ', ',\n')}"
BSD_FILE = "\n\n".join(
    [
        "All rights reserved.",
        *(LICENSE_TEMPLATES[f"BSD-{n}-Clause"][-1] for n in (2, 3)),
    ]
)
GPL_HEADER = "".join(f"# {word}\n" for word in LICENSE_TEMPLATES["GPL-2.0"][-1].split())


def run_license_scan(spark, files: list[tuple], **options) -> list:
    files_df = make_df(spark, SCHEMA, [(i, *file) for i, file in enumerate(files)])
    return (
        scan_licenses(with_clashing_columns(files_df), **options).sort("id").collect()
    )


def test_files_declare_or_inherit_nearest_license(spark):
    expected_by_file = {
        ("one", "LICENSE", MIT_FILE): ("MIT", "LICENSE", False),
        ("one", "a/b/c/deep.py", "pass"): ("MIT", "LICENSE", True),
        ("one", "a/own.py", f"{GPL_HEADER}pass"): ("GPL-2.0", "a/own.py", False),
        ("one", "a/id.c", "// SPDX-License-Identifier: MPL-2.0"): (
            "MPL-2.0",
            "a/id.c",
            False,
        ),
        ("one", "a/license.py", "renew a driving license"): ("MIT", "LICENSE", True),
        ("one", "lib/COPYING.txt", BSD_FILE): (
            "BSD-3-Clause",
            "lib/COPYING.txt",
            False,
        ),
        ("one", "./lib//x/y.c", "int y;"): ("BSD-3-Clause", "lib/COPYING.txt", True),
        ("one", "library/z.c", "int z;"): ("MIT", "LICENSE", True),
        ("one", "own/LICENSE", "Ask me first."): ("NOASSERTION", "own/LICENSE", False),
        ("one", "own/secret.c", ""): ("NOASSERTION", "own/LICENSE", True),
        ("two", "lib/x/y.c", "int y;"): (None, None, False),
    }

    actual = run_license_scan(spark, list(expected_by_file))

    assert [(row.license, row.license_path, row.inherited) for row in actual] == list(
        expected_by_file.values()
    )


def test_detects_wrapped_notice_anywhere_in_file(spark):
    # The code is synthetic and the copyright holder is fictitious.
    notice = textwrap.fill(LICENSE_TEMPLATES["MIT"][-1], 60)
    code = "\n".join(f"{make_text(i, 8)};" for i in range(60))
    quotes = '"' * 3
    long_comment = "// and so on\n" * 20_000
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    expected_by_text = {
        f"<?php\n{textwrap.indent(notice, '// ')}\n{code}": "MIT",
        f"/*\n{notice}\n*/\n{code}": "MIT",
        f"package x;\n{code}\n/* {notice} */\n{code}": "MIT",
        f"{code}\n<!-- {notice} -->\n{code}".replace("\n", "\r\n"): "MIT",
        f"{quotes}{notice}{quotes}\n{code}": "MIT",
        f"{code}\n{long_comment}\n{notice}\n\n{code}": "MIT",
        "Copyright (c) 2020 Acme Inc. All rights reserved.": all_rights_reserved,
        f"{code}\n# By Acme Inc. All rights\n# reserved.\n{code}": all_rights_reserved,
    }
    files = [("r", f"file{i}", text) for i, text in enumerate(expected_by_text)]

    actual = run_license_scan(
        spark, [("r", "LICENSE", "Licensed under the ISC License"), *files]
    )

    assert [row.license for row in actual] == ["ISC", *expected_by_text.values()]
    assert not any(row.inherited for row in actual)


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {
        "Red": ["a red red license 1.0"],
        "Blue": ["a blue license", "blue permission"],
    }
    notices = ["the red license 1.0", "blue blue permission, a license", "a license"]

    def count_terms(text: str) -> Counter:
        tokens = re.findall(r"\d+\.\d+|\w+", text.lower())
        return Counter([*tokens, *zip(tokens, tokens[1:])])

    texts_by_license = {
        n: [f"SPDX-License-Identifier: {n}", *texts] for n, texts in templates.items()
    }
    doc_freq = Counter(
        t
        for texts in texts_by_license.values()
        for t in set().union(*map(count_terms, texts))
    )

    def to_unit_vector(text: str) -> dict:
        idf = {
            term: 1 + math.log(3 / (1 + doc_freq[term])) for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * idf[term] for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    actual = run_license_scan(
        spark, [("r", "f", n) for n in notices], templates=templates, min_similarity=0
    )

    for row, notice in zip(actual, notices, strict=True):
        cosine, name = max(
            (
                sum(
                    weight * to_unit_vector(text).get(term, 0)
                    for term, weight in to_unit_vector(notice).items()
                ),
                name,
            )
            for name, texts in texts_by_license.items()
            for text in texts
        )
        assert (row.license, row.similarity) == (name, pytest.approx(cosine, abs=1e-6))


def test_edge_case_rows(spark):
    text_with_trailing_notice = "\n".join(
        [make_text(1, 20)] * 20_000 + ["Licensed under CC BY-NC 4.0."]
    )
    cases = [
        (
            (None, "LICENSE-A", "Licensed under the Apache License, Version 2.0"),
            "Apache-2.0",
        ),
        ((None, "LICENSE-B", "The MIT License"), "MIT"),
        ((None, "tie", None), "MIT"),
        ((None, "tie", None), "MIT"),
        ((None, None, ""), None),
        (("r", "", "All rights reserved."), "LicenseRef-All-Rights-Reserved"),
        (("r", "book", text_with_trailing_notice), "CC-BY-NC-4.0"),
    ]

    actual = run_license_scan(spark, [file for file, _ in cases])

    assert [row.license for row in actual] == [name for _, name in cases]
    assert_columns_preserved(actual)


def test_empty_input(spark):
    assert run_license_scan(spark, []) == []
