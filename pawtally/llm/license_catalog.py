"""Sentence patterns and matching rules used by the license scanner.

Patterns match normalised sentences: lowercase, American spelling, words and numbers only, and
versions written as "v" plus the number without a trailing ".0". The wording comes from the
public license texts and their standard notices. License names are SPDX identifiers.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """Maps a sequence of consecutive sentence IDs to a license and its category."""

    license: str
    category: str
    sentences: str


# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "weak_copyleft", "copyleft", "restricted")

# Case-insensitive prefilter: every known sentence contains one of these before normalisation.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "domain",
    "released",
    "distributed",
    "spdx",
    "advertising materials",
)

# Sentences with these keywords are also scanned if the document contains a license keyword.
CONDITION_KEYWORDS = (
    "commercial",
    "prohibit",
    "use only",
    "be used",
    "may not",
    "must not",
)

# (pattern, replacement) pairs that map equivalent phrases to a canonical form, applied in order.
EQUIVALENT_PHRASES = (
    (r"licenc", "licens"),
    (r"(?<=gpl|mpl|epl)(?=v?\d)", " "),
    (r"\b(?:version |ver |v ?)?(\d+)(?:\.0\b|(\.\d+))?\b", "v$1$2"),
    (r"\baffero general public license\b", "agpl"),
    (r"\b(?:lesser|library) general public license\b", "lgpl"),
    (r"\bgeneral public license\b", "gpl"),
    (r"\bmozilla public license\b", "mpl"),
    (r"\beclipse public license\b", "epl"),
    (r"\bcreative commons (?:zero|cc0)\b", "cc0"),
    (r"\bcreative commons attribution\b", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
)

# Licenses that a one-sentence notice can grant, as (SPDX identifier, category, name pattern).
_NAMED_LICENSES = (
    ("AGPL-3.0", "copyleft", r"agpl v3"),
    ("Apache-2.0", "permissive", r"apache(?: software)?(?: license)? v2"),
    ("BSD-2-Clause", "permissive", r"(?:bsd v2 clause|v2 clause bsd|simplified bsd)"),
    (
        "BSD-3-Clause",
        "permissive",
        r"(?:bsd v3 clause|v3 clause bsd|new bsd|modified bsd)",
    ),
    ("BSD-4-Clause", "permissive", r"(?:bsd v4 clause|v4 clause bsd|original bsd)"),
    ("BSL-1.0", "permissive", r"(?:boost software license|bsl) v1"),
    ("CC-BY-4.0", "permissive", r"cc by v4"),
    ("CC-BY-NC-4.0", "restricted", r"cc by nc v4"),
    ("CC-BY-NC-ND-4.0", "restricted", r"cc by nc nd v4"),
    ("CC-BY-NC-SA-4.0", "restricted", r"cc by nc sa v4"),
    ("CC-BY-ND-4.0", "restricted", r"cc by nd v4"),
    ("CC-BY-SA-3.0", "copyleft", r"cc by sa v3"),
    ("CC-BY-SA-4.0", "copyleft", r"cc by sa v4"),
    ("CC0-1.0", "public_domain", r"cc0(?: v1)?"),
    ("EPL-2.0", "weak_copyleft", r"epl v2"),
    ("GPL-2.0", "copyleft", r"gpl v2"),
    ("GPL-3.0", "copyleft", r"gpl v3"),
    ("ISC", "permissive", r"isc"),
    ("LGPL-2.1", "weak_copyleft", r"lgpl v2\.1"),
    ("LGPL-3.0", "weak_copyleft", r"lgpl v3"),
    ("MIT", "permissive", r"mit(?! v0| no attribution)"),
    ("MIT-0", "permissive", r"mit (?:v0|no attribution)"),
    ("MPL-2.0", "weak_copyleft", r"mpl v2"),
    ("Unlicense", "public_domain", r"unlicense"),
)

_GNU_LICENSES = [entry for entry in _NAMED_LICENSES if "GPL" in entry[0]]
_PUBLISHED_BY_FSF = r" (?:as published by the free software foundation )?(?:either )?"
_DATE = r"(?: v\d+)? [a-z]+ v\d{4}"


def _build_word_alternation(text: str) -> str:
    return "|".join(sorted(set(text.split())))


_GRANT = (
    r"(?:(?:licensed|released|distributed|available) under|spdx license identifier)"
)
_DEDICATION = r"(?:dedicated to|released into|placed in) the public domain"
_ANY_LICENSE_NAME = "|".join(pattern for *_, pattern in _NAMED_LICENSES)

# Phrases allowed after the grant in a notice: license names, connectives and standard boilerplate.
_NOTICE_PHRASES = "|".join(
    [
        _ANY_LICENSE_NAME,
        r"with (?:\w+ ){1,3}exception(?: v[\d.]+)?",
        r"you may not use this file except in compliance with the license",
        r"(?<=v\d |\.\d )only",
        _build_word_alternation(
            "the a an terms of gnu license licenses and or both either at your option any later "
            "version international unported universal see file for details"
        ),
    ]
)
_NOTICE = rf"(?:{_GRANT}|license)(?: (?:{_NOTICE_PHRASES})(?![\w.])){{0,20}}?"

# Maps each sentence ID to the regex that identifies the sentence.
SENTENCE_PATTERNS = {
    **{
        f"{name}/notice": f"{_NOTICE} {pattern}" for name, _, pattern in _NAMED_LICENSES
    },
    **{
        f"{name}/title": rf"\A(?:the )?(?:gnu )?{pattern}(?: license)?(?:{_DATE}|$)"
        for name, _, pattern in _NAMED_LICENSES
    },
    **{
        f"{name}/header": r"you can redistribute it and or modify it under the terms of the gnu "
        + pattern.replace(" ", _PUBLISHED_BY_FSF)
        for name, _, pattern in _GNU_LICENSES
    },
    "mit/grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit/condition": r"the above copyright notice and this permission notice shall be included",
    "isc/grant": r"permission to use copy modify and(?: or)? distribute this software for any",
    "bsd/grant": r"redistribution and use in source and binary forms",
    "bsd/source": r"redistributions of source code must retain the above copyright notice",
    "bsd/binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd/advertising": r"all advertising materials mentioning features or use of this software",
    "bsd/name": r"derived from this software without specific prior written permission",
    "mpl/header": r"this source code form is subject to the terms of the mpl v2",
    "unlicense/grant": r"this is free and unencumbered software",
    "as_is": r"software is provided (?:by [a-z ]{1,80} )?as is",
    "dedication": _DEDICATION,
    "reserved": r"(?<!not )all rights reserved",
}

# The rest of each grant or condition sentence, as it appears in the standard license text.
_CONTINUATIONS = {
    "mit/grant": "of this software and associated documentation files the software to deal in the "
    "software without restriction including without limitation the rights to use copy modify merge "
    "publish distribute sublicense and or sell copies of the software and to permit persons to "
    "whom the software is furnished to do so subject to the following conditions",
    "mit/condition": "in all copies or substantial portions of the software",
    "isc/grant": "purpose with or without fee is hereby granted provided that the above copyright "
    "notice and this permission notice appear in all copies",
    "bsd/grant": "with or without modification are permitted provided that the following "
    "conditions are met v1",
    "bsd/source": "this list of conditions and the following disclaimer",
    "bsd/binary": "this list of conditions and the following disclaimer in the documentation and "
    "or other materials provided with the distribution",
}

# Matches the start of the second sentence when a colon or a missing period joins two sentences.
_NEXT_CLAUSE = "|".join(
    [
        "copyright",
        *map(SENTENCE_PATTERNS.get, ("mit/condition", "bsd/source", "reserved")),
    ]
)

# Matches a known sentence that continues with words outside its standard wording.
ALTERED_TEXT_PATTERN = "|".join(
    rf"\b(?>{prefix})(?: (?!{_NEXT_CLAUSE})(?:{allowed})(?![\w.]))*+ (?!{_NEXT_CLAUSE})"
    for prefix, allowed in [
        (rf"{_NOTICE} (?:{_ANY_LICENSE_NAME})(?![\w.])", _NOTICE_PHRASES),
        *(
            (SENTENCE_PATTERNS[name], _build_word_alternation(rest))
            for name, rest in _CONTINUATIONS.items()
        ),
    ]
)

# Matches a grant that is negated within the same sentence.
NEGATED_GRANT_PATTERN = (
    r"(?:\b(?:not|never|cannot|no longer|no part|none|nothing|neither)|n t)"
    rf"(?: \S+){{0,12}}? (?:{_GRANT}|{_DEDICATION})"
)

# Restrictions limit a grant in any sentence; obligations only count in unrecognised sentences.
RESTRICTION_PATTERN = (
    r"\b(?:nc|commercial(?:ly)?|(?:use|purposes?) only|only for|prohibited|forbidden"
    r"|except(?! in compliance| as contained)|(?:academic|educational|personal|research) use)\b"
)
OBLIGATION_PATTERN = (
    rf"\b(?:must|may not|shall(?! the)|only|{_GRANT}(?! the license\b))\b"
)

_EXTRA_BSD_CLAUSES = {
    "BSD-4-Clause": " bsd/advertising bsd/name",
    "BSD-3-Clause": " bsd/name",
    "BSD-2-Clause": "",
}

# Rules consume the sentences they match, so a longer rule must precede any rule it contains.
RULES = (
    *(
        LicenseRule(
            name, "permissive", f"{notice}bsd/grant bsd/source bsd/binary{clauses}"
        )
        for name, clauses in _EXTRA_BSD_CLAUSES.items()
        for notice in ("reserved ", "")
    ),
    LicenseRule("MIT", "permissive", "mit/grant mit/condition"),
    LicenseRule("MIT-0", "permissive", "mit/grant as_is"),
    LicenseRule("ISC", "permissive", "isc/grant as_is"),
    LicenseRule("MPL-2.0", "weak_copyleft", "mpl/header"),
    LicenseRule("Unlicense", "public_domain", "unlicense/grant dedication"),
    *(
        LicenseRule(name, category, f"{name}/header")
        for name, category, _ in _GNU_LICENSES
    ),
    *(
        LicenseRule(name, category, f"{name}/notice")
        for name, category, _ in _NAMED_LICENSES
    ),
    *(
        LicenseRule(name, category, f"{name}/title")
        for name, category, _ in _NAMED_LICENSES
    ),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "dedication"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "restricted", "reserved"),
)
