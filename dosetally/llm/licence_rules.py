"""Licence detection rules: sentence patterns and the sequence that identifies each licence.

Sentence patterns match normalised text: lower case, American spelling, single spaces, and no
punctuation except the dot in a version number. Licences are named by their SPDX identifiers.
"""

from __future__ import annotations

from typing import NamedTuple

# Licence categories, ordered from most to least restrictive.
KINDS = (
    "reserved",
    "noncommercial",
    "no_derivatives",
    "unrecognised",
    "copyleft",
    "permissive",
    "public_domain",
)

# Fallback sentence ids: a grant of an unrecognised licence, and any other sentence.
UNKNOWN_GRANT = "unknown_grant"
OTHER = "other"


class Rule(NamedTuple):
    """A licence and the ids of the consecutive sentences that identify it."""

    licence: str
    kind: str
    sentences: tuple[str, ...]


_UNDER = r"(?:under|subject to|governed by|license|identifier) (?:the terms of )?(?:the |an? )?"
_VERSION = r"(?:version |v ?)?"
_FSF = r"(?: as published by the free software foundation)?(?: either)?"
_OR_LATER = r"(?: of the license)? or (?:at your option )?(?:any )?later"

_GNU_FAMILIES = {
    "AGPL": (r"(?:gnu )?(?:affero general public license|agpl)", ("3.0",)),
    "LGPL": (
        r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
        ("2.1", "2.0", "3.0"),
    ),
    "GPL": (r"(?:gnu )?(?:general public license|gpl)", ("1.0", "2.0", "3.0")),
    "GFDL": (r"(?:gnu )?(?:free documentation license|gfdl)", ("1.1", "1.2", "1.3")),
}
_CC_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:s|atives))",
    "SA": "(?:sa|share ?alike)",
}
_CC_KINDS = {
    "BY-NC-ND": "noncommercial",
    "BY-NC-SA": "noncommercial",
    "BY-NC": "noncommercial",
    "BY-ND": "no_derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf" ?{_VERSION}{major}(?:\.{minor}){'?' if minor == '0' else ''}(?![\d.])"


def _build_notice_patterns() -> list[tuple[str, str, str]]:
    """Return (licence, kind, pattern) for each one-sentence notice, more specific ones first."""
    notices = [
        (
            "Apache-2.0",
            "permissive",
            rf"apache(?: software)?(?: license)?{_version_pattern('2.0')}",
        ),
        ("MIT-0", "permissive", r"mit (?:0|no attribution)"),
        ("MIT", "permissive", r"(?:mit|expat)(?: license|$| (?=or |and ))"),
        ("ISC", "permissive", r"isc(?: license|$)"),
        ("Zlib", "permissive", r"zlib(?: license|$)"),
        (
            "BSD-3-Clause",
            "permissive",
            r"(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
        ),
        ("BSD-2-Clause", "permissive", r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
        (
            "BSL-1.0",
            "permissive",
            rf"(?:boost software license|bsl){_version_pattern('1.0')}",
        ),
        (
            "MPL-2.0",
            "copyleft",
            rf"(?:mozilla public license|mpl){_version_pattern('2.0')}",
        ),
        (
            "EPL-2.0",
            "copyleft",
            rf"(?:eclipse public license|epl){_version_pattern('2.0')}",
        ),
        ("CC0-1.0", "public_domain", r"(?:creative commons )?(?:cc0|cc zero)"),
        ("Unlicense", "public_domain", r"unlicense"),
    ]
    for family, (name_pattern, versions) in _GNU_FAMILIES.items():
        for version in versions:
            versioned_pattern = name_pattern + _FSF + _version_pattern(version)
            notices.append(
                (
                    f"{family}-{version}-or-later",
                    "copyleft",
                    versioned_pattern + _OR_LATER,
                )
            )
            notices.append((f"{family}-{version}-only", "copyleft", versioned_pattern))
        notices.append((f"LicenseRef-{family}", "copyleft", name_pattern))
    for terms, kind in _CC_KINDS.items():
        name_pattern = " ".join(
            ["(?:cc|creative commons)", *map(_CC_TERMS.get, terms.split("-"))]
        )
        notices += [
            (f"CC-{terms}-{v}", kind, name_pattern + _version_pattern(v))
            for v in _CC_VERSIONS
        ]
        notices.append((f"LicenseRef-CC-{terms}", kind, name_pattern))
    return [(licence, kind, _UNDER + pattern) for licence, kind, pattern in notices]


# Patterns for the opening words of sentences in well-known licence texts.
_TEXT_SENTENCES = {
    "rights_reserved": r"all rights reserved",
    "as_is": r"(?:this|the) software is provided (?:by [\w ]{1,80} )?as is",
    "no_liability": r"in no event (?:shall|will) [\w ]{1,80} be (?:held )?liable",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice shall be included",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any",
    "isc_notice": r"provided that the above copyright notice and this permission notice appear",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "unlicense_grant": r"this is free and unencumbered software released into the public domain",
    "unlicense_freedom": r"anyone is free to copy modify publish use compile sell or distribute",
    "apache_title": r"apache license version 2\.0 january 2004",
    "apache_terms": r"terms and conditions for use reproduction and distribution",
    "gpl_2_title": r"gnu general public license version 2 june 1991",
    "gpl_3_title": r"gnu general public license version 3 29 june 2007",
    "public_domain": r"(?:released|placed|dedicated) (?:in|into|to) the public domain",
}

# After these words, "license" is a generic reference rather than part of a licence name.
_NAMED = "".join(
    rf"(?<!\b{word} )" for word in ("a", "the", "this", "that", "such", "contributor")
)

SENTENCES = {
    **_TEXT_SENTENCES,
    **{f"under_{licence}": pattern for licence, _, pattern in _build_notice_patterns()},
    UNKNOWN_GRANT: rf"under (?:[\w.]+ ){{2,9}}{_NAMED}license|(?<=license )identifier \w+",
}

_BSD = ("bsd_grant", "bsd_source", "bsd_binary")
_GRANTS = [
    Rule("BSD-4-Clause", "permissive", (*_BSD, "bsd_advertising", "bsd_endorsement")),
    Rule("BSD-3-Clause", "permissive", (*_BSD, "bsd_endorsement")),
    Rule("BSD-2-Clause", "permissive", _BSD),
    Rule("MIT", "permissive", ("mit_grant", "mit_notice")),
    Rule("MIT-0", "permissive", ("mit_grant", "as_is")),
    Rule("ISC", "permissive", ("isc_grant", "isc_notice")),
    Rule("0BSD", "permissive", ("isc_grant", "as_is")),
    Rule("Zlib", "permissive", ("as_is", "no_liability", "zlib_grant", "zlib_origin")),
    Rule("Apache-2.0", "permissive", ("apache_title", "apache_terms")),
    Rule("GPL-2.0-only", "copyleft", ("gpl_2_title",)),
    Rule("GPL-3.0-only", "copyleft", ("gpl_3_title",)),
    Rule("Unlicense", "public_domain", ("unlicense_grant", "unlicense_freedom")),
    *(
        Rule(licence, kind, (f"under_{licence}",))
        for licence, kind, _ in _build_notice_patterns()
    ),
]

# Rules apply in order and consume the sentences they match. "All rights reserved" immediately
# before a grant is treated as part of that grant.
RULES = (
    *(
        rule._replace(sentences=("rights_reserved", *rule.sentences))
        for rule in _GRANTS
    ),
    *_GRANTS,
    Rule("LicenseRef-Public-Domain", "public_domain", ("public_domain",)),
    Rule("LicenseRef-Public-Domain", "public_domain", ("unlicense_grant",)),
    Rule("LicenseRef-All-Rights-Reserved", "reserved", ("rights_reserved",)),
    *(
        Rule("NOASSERTION", "unrecognised", (grant,))
        for grant in (
            UNKNOWN_GRANT,
            "mit_grant",
            "isc_grant",
            "bsd_grant",
            "zlib_grant",
        )
    ),
)

# Prefilter: every sentence that matches a pattern contains one of these keywords after case
# folding, so other sentences are skipped. Each keyword lies within a single word, so punctuation
# and line breaks cannot prevent a match.
CUES = (
    r"licen[cs]|reserved|permission|software|liable|distribut|domain|commons|gpl|gfdl|apache|bsd"
    r"|(?:\b|_)(?:cc|[em]pl|bsl|(?:mit|expat|isc|zlib)(?:\b|_))"
)
