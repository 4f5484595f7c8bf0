"""Test licence recognition on notices and licence excerpts. Copyright holders are fictional."""

import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dosetally.llm.licence_rules import CUES, SENTENCES
from dosetally.llm.licences import LicenceRecogniser, normalise, scan_licences
from dosetally.llm.queries import licence_scan
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import data_dir, read_table_rows

RESERVED = "LicenseRef-All-Rights-Reserved"
BSD_GRANT = """/*
 * Copyright (c) 2001 Example Makers. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example, Inc. nor the names of its contributors may be
 *    used to endorse or promote products derived from this software.
"""
MIT_GRANT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, to deal in the Software without restriction.
#
"""
MIT_NOTICE = (
    "# The above copyright notice and this permission notice shall be included in it.\n"
)
WARRANTY_DISCLAIMER = (
    '# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.\n'
)

NOTICES = {
    "All rights reserved.": [RESERVED],
    "Released under the MIT License.": ["MIT"],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
}
CASES = {
    **NOTICES,
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: ["BSD-2-Clause"],
    BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: [RESERVED, "NOASSERTION"],
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + "You must pay us. "
    + BSD_BINARY_CLAUSE: [RESERVED, "NOASSERTION"],
    MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER: ["MIT"],
    MIT_GRANT + WARRANTY_DISCLAIMER: ["MIT-0"],
    "A heading\nRELEASED  UNDER\r\nTHE mit LICENCE": ["MIT"],
    "// SPDX-License-Identifier: LGPL-2.1-or-later\nint main;": ["LGPL-2.1-or-later"],
    "// SPDX-License-Identifier: MIT\nint main;": ["MIT"],
    "# SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
    "# SPDX-License-Identifier: Example-1.0": ["NOASSERTION"],
    "Name: tool\nLicense: MIT\nAuthor: nobody": ["MIT"],
    "License: GPLv2 or later": ["GPL-2.0-or-later"],
    "The domain identifier is made under license.": [],
    "Apache License\nVersion 2.0, January 2004\n\nTERMS AND CONDITIONS FOR USE, REPRODUCTION, AND "
    "DISTRIBUTION\n\nRights granted under the terms of this License last.": [
        "Apache-2.0"
    ],
    "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991": ["GPL-2.0-only"],
    "Given to us under one or more contributor license agreements.": [],
    "Distributed under GPLv2+.": ["GPL-2.0-or-later"],
    "You can modify it under the terms of the GNU Affero General Public License as published by "
    "the Free Software Foundation, either version 3 of the License, or (at your option) any later "
    "version.": ["AGPL-3.0-or-later"],
    "This form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "Offered under a Creative Commons Attribution-ShareAlike 3.0 licence.": [
        "CC-BY-SA-3.0"
    ],
    "Shared under CC BY-NC-ND.": ["LicenseRef-CC-BY-NC-ND"],
    "Licensed under the Example Community License.": ["NOASSERTION"],
    "This is not released under the MIT License.": [],
    "She studied at MIT, and likes the Apache License. Her driving licence has expired.": [],
}


@pytest.mark.parametrize(("text", "expected"), CASES.items(), ids=range(len(CASES)))
def test_matches_licence_by_sentence_sequence(text, expected):
    recogniser = LicenceRecogniser()
    assert [
        rule.licence for rule in recogniser.match(recogniser.identify(text))
    ] == expected


@pytest.mark.parametrize("identifier", SENTENCES)
@settings(deadline=None, max_examples=30, derandomize=True)
@given(st.data())
def test_cue_regex_matches_every_known_sentence(identifier, data):
    alphabet = f"{string.ascii_lowercase}{string.digits} ."
    sentence = data.draw(
        st.from_regex(SENTENCES[identifier], fullmatch=True, alphabet=alphabet)
    )
    for separator in (" ", "_", "\n * "):
        assert re.search(CUES, sentence.replace(" ", separator))


def test_detects_short_licence_names_across_phrasings(spark):
    notices = {
        "Released under Expat.": ["MIT"],
        "Released under the terms of the MIT.": ["MIT"],
        'Released under\n * "MIT".': ["MIT"],
        "Released under ＭＩＴ.": ["MIT"],
        "Governed by ISC.": ["ISC"],
        "Subject to zlib.": ["Zlib"],
        "Subject to BSL1.0.": ["BSL-1.0"],
        "Shared under _CC0_.": ["CC0-1.0"],
    }
    rows = collect_sorted_by_id(scan_licences(documents(spark, notices)))
    assert [row.licences for row in rows] == list(notices.values())


@pytest.mark.parametrize(
    ("clause", "expected"),
    [("You must pay us", [RESERVED, "NOASSERTION"]), ("iii", ["BSD-2-Clause"])],
)
def test_extra_clause_prevents_rule_match_despite_leading_punctuation(clause, expected):
    recogniser = LicenceRecogniser()
    text = f"{BSD_GRANT}{BSD_SOURCE_CLAUSE}{'-' * 500} {clause}. {BSD_BINARY_CLAUSE}"
    assert [
        rule.licence for rule in recogniser.match(recogniser.identify(text))
    ] == expected


def test_normalise_keeps_only_words_and_versions():
    assert normalise(" * The “Ｆoo” Licence,\n * v2.0.") == "the foo license v2.0"


def test_scan_handles_edge_case_long_and_multi_licence_texts(spark):
    multi_licence = (
        "Released under the MIT License.\nLicensed under CC BY-NC 4.0.\n" * 2
    )
    tied = "Released under the ISC License. Released under the MIT License."
    texts = [
        multi_licence,
        multi_licence,
        tied,
        f"{generate_prose(100_000, 1)}\nAll rights reserved",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        scan_licences(with_conflicting_columns(documents(spark, texts)))
    )
    assert [(row.licences, row.licence, row.licence_kind) for row in rows] == [
        *[(["MIT", "CC-BY-NC-4.0"], "CC-BY-NC-4.0", "noncommercial")] * 2,
        (["ISC", "MIT"], "ISC", "permissive"),
        ([RESERVED], RESERVED, "reserved"),
        *[([], None, None)] * len(EDGE_CASE_TEXTS),
    ]
    assert rows[2].licence_sentences == ["under_ISC", "under_MIT"]


def test_query_detects_all_notices_without_false_positives(spark):
    detected = {
        r.doc_id: set(r.licences)
        for r in licence_scan(spark, data_dir("sf0.01")).collect()
    }
    for doc in read_table_rows(data_dir("sf0.01"), "documents"):
        expected = {
            licence for notice, (licence,) in NOTICES.items() if notice in doc["text"]
        }
        assert detected[doc["doc_id"]] == expected
    assert len(set().union(*detected.values())) == len(NOTICES)
