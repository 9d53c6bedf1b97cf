from __future__ import annotations

import random

from pawtally.llm.license_catalog import CATEGORIES, RULES, SENTENCE_PATTERNS
from pawtally.llm.licenses import scan_licenses
from pawtally.llm.queries import document_licenses
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import collect_sorted_rows

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Synthetic file headers built from public license text.
BSD_GRANT = """ * Copyright (c) 2020 Example Org. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
"""
BSD_SOURCE = """ * 1. Redistributions of source code must retain the above copyright notice,
 *    this list of conditions and the following disclaimer.
"""
BSD_BINARY = """ * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
BSD_NON_ENDORSEMENT = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be
 *    used to endorse or promote products derived from this software without
 *    specific prior written permission.
"""
BSD_ADVERTISING = """ * 3. All advertising materials mentioning features or use of this software
 *    must display the following acknowledgement: This product includes software by Example.
"""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in the Software without restriction, subject to the following:

The above copyright notice and this permission notice shall be included in all copies.
"""
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU = """# This program is free software; you can redistribute it and/or modify it under
# the terms of the GNU {}General Public License as published by the Free Software
# Foundation; either version {} of the License, or (at your option) any later version.
"""

CASES = [
    (
        BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_NON_ENDORSEMENT,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_GRANT + BSD_SOURCE + BSD_BINARY, ["BSD-2-Clause"], "permissive"),
    (BSD_GRANT + BSD_BINARY + BSD_SOURCE, [ALL_RIGHTS_RESERVED], "restricted"),
    (
        BSD_GRANT + BSD_SOURCE + "Cats may not use it.\n" + BSD_BINARY,
        [ALL_RIGHTS_RESERVED],
        "restricted",
    ),
    (MIT + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    (MIT.split("\n\n")[0] + "\n\n" + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (GNU.format("", "2"), ["GPL-2.0"], "copyleft"),
    (GNU.format("Lesser ", "2.1"), ["LGPL-2.1"], "weak_copyleft"),
    (GNU.format("Affero ", "3"), ["AGPL-3.0"], "copyleft"),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    ("// SPDX-License-Identifier: Apache-2.0\nint x;", ["Apache-2.0"], "permissive"),
    ("SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"], "permissive"),
    ("LICENCED UNDER THE   APACHE LICENCE v2", ["Apache-2.0"], "permissive"),
    ("Distributed under GPLv3.", ["GPL-3.0"], "copyleft"),
    (
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.",
        ["CC-BY-NC-SA-4.0"],
        "restricted",
    ),
    ("Released under CC0 1.0.", ["CC0-1.0"], "public_domain"),
    ("License: MIT\nAll rights reserved", [ALL_RIGHTS_RESERVED, "MIT"], "restricted"),
    (
        f"{generate_text(0, 200_000)}. Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("This is not released under the MIT License.", [], "unknown"),
    ("Licensed under the Apache License, Version 2.5.", [], "unknown"),
    ("Licensed under the Mitten Public License.", [], "unknown"),
    ("SPDX-License-Identifier: MIT AND GPL-3.0-only", ["GPL-3.0", "MIT"], "copyleft"),
    (
        "SPDX-License-Identifier: (MIT OR Apache-2.0)",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception",
        ["Apache-2.0"],
        "permissive",
    ),
    ("SPDX-License-Identifier: MIT AND LicenseRef-Secret", ["MIT"], "unknown"),
    ("SPDX-License-Identifier: MIT-0", ["MIT-0"], "permissive"),
    (
        "Licensed under the MIT License and the GNU General Public License, version 3.",
        ["GPL-3.0", "MIT"],
        "copyleft",
    ),
    ("This work may not be distributed under the MIT License.", [], "unknown"),
    ("This work cannot be distributed under the MIT License.", [], "unknown"),
    ("Released under the MIT License for non-commercial use only.", ["MIT"], "unknown"),
    ("Released under the MIT License to members of the club.", ["MIT"], "unknown"),
    ("Released under the MIT License. For personal use only.", ["MIT"], "unknown"),
    (
        MIT + "The Software shall be used for Good, not Evil. " + WARRANTY_DISCLAIMER,
        ["MIT"],
        "unknown",
    ),
    (
        MIT.replace("without restriction", "on Sundays") + WARRANTY_DISCLAIMER,
        [],
        "unknown",
    ),
    (MIT.replace("\n\n", "\n") + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    (APACHE, ["Apache-2.0"], "permissive"),
    (
        BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_ADVERTISING + BSD_NON_ENDORSEMENT,
        ["BSD-4-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_ADVERTISING,
        ["BSD-2-Clause"],
        "unknown",
    ),
    ("   Apache License\n   Version 2.0, January 2004\n", ["Apache-2.0"], "permissive"),
    (
        "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("She studied at MIT. The Apache trail is 2.0 miles long.", [], "none"),
]


def test_classifies_notices_headers_and_near_misses(spark):
    scanned_df = scan_licenses(create_documents_df(spark, [text for text, *_ in CASES]))
    actual = collect_sorted_rows(scanned_df.select("doc_id", "licenses", "category"))
    assert actual == [
        (i, licenses, category) for i, (_, licenses, category) in enumerate(CASES)
    ]


def test_lists_known_and_unknown_sentences_in_order(spark):
    text = f"Hello. {MIT} You need our permission to smile. {WARRANTY_DISCLAIMER}"
    (row,) = scan_licenses(create_documents_df(spark, [text])).collect()
    assert (row.sentences, row.n_unknown) == (
        ["mit/grant", "mit/condition", "?", "as_is"],
        1,
    )


def test_sentence_sequences_match_reference_implementation(spark):
    sentence_texts = {
        "bsd/grant": BSD_GRANT.split("reserved.")[1],
        "bsd/source": BSD_SOURCE,
        "bsd/binary": BSD_BINARY,
        "bsd/advertising": BSD_ADVERTISING,
        "bsd/name": BSD_NON_ENDORSEMENT,
        **dict(zip(["mit/grant", "mit/condition"], MIT.split("\n\n"))),
        "as_is": WARRANTY_DISCLAIMER,
        "reserved": "All rights reserved.",
        "GPL-2.0/notice": "Distributed under GPLv2.",
        "CC0-1.0/notice": "Released under CC0.",
        "?": "Copyright 2020 Example Org.",
        "!": "Commercial redistribution is prohibited.",
        "-": "The cat sat down.",
    }
    rng = random.Random(0)
    patterns = [
        pattern
        for rule in RULES
        if set(pattern := rule.sentences.split()) <= sentence_texts.keys()
    ]
    patterns += [[name] for name in sentence_texts]
    sequences = [sum(rng.choices(patterns, k=rng.randrange(4)), []) for _ in range(300)]

    def compute_expected_scan(sentence_ids: list[str]) -> tuple:
        remaining_ids = list(sentence_ids)
        matched_rules = []
        legal_ids = [name for name in sentence_ids if name != "-"]
        for rule in RULES:
            pattern = rule.sentences.split()
            for start in range(len(remaining_ids)):
                if remaining_ids[start : start + len(pattern)] == pattern:
                    remaining_ids[start : start + len(pattern)] = ["-"] * len(pattern)
                    matched_rules.append(rule)
        category = max(
            (rule.category for rule in matched_rules),
            key=CATEGORIES.index,
            default=None,
        )
        if (
            not category
            or category in CATEGORIES[:2]
            and set(remaining_ids) - {"-", "?", "as_is"}
        ):
            category = "unknown" if legal_ids else "none"
        return sorted({rule.license for rule in matched_rules}), category, legal_ids

    texts = [
        "\n\n".join(sentence_texts[name] for name in sentence_ids)
        for sentence_ids in sequences
    ]
    actual = collect_sorted_rows(scan_licenses(create_documents_df(spark, texts)))
    assert [row[1:4] for row in actual] == list(map(compute_expected_scan, sequences))


def test_detects_all_notices_in_sample(spark, sample_dir, sample_texts):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        ALL_RIGHTS_RESERVED: "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        normalized_text = " ".join(text.lower().split())
        declared_licenses = [
            name
            for name, notice in notices.items()
            if notice.lower() in normalized_text
        ]
        expected.append((doc_id, ",".join(declared_licenses)))
    actual_df = document_licenses(spark, sample_dir).select("doc_id", "licenses")
    assert collect_sorted_rows(actual_df) == expected and any(
        licenses for _, licenses in expected
    )


def test_rules_use_known_sentences_and_are_not_shadowed():
    for index, rule in enumerate(RULES):
        assert (
            set(rule.sentences.split()) <= SENTENCE_PATTERNS.keys()
            and rule.category in CATEGORIES
        )
        assert not any(
            f" {earlier.sentences} " in f" {rule.sentences} "
            for earlier in RULES[:index]
        )


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs):
    assert collect_sorted_rows(scan_licenses(odd_docs)) == collect_sorted_rows(
        (row[0], [], "none", [], 0) for row in EDGE_CASE_DOCUMENTS
    )


def test_handles_empty_input(no_docs):
    assert scan_licenses(no_docs).collect() == []
