"""Licence sentence patterns and matching rules, derived from the published licence texts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence and the sequence of sentence IDs that identifies it.

    ``?`` marks an optional step, and ``+`` joins several IDs into one step.
    """

    license: str
    category: str
    sentences: str


# Ordered from most to least restrictive.
CATEGORIES = ("proprietary", "restricted", "copyleft", "permissive", "public_domain")

# A sentence containing one of these stems counts as legal text even if it matches no known pattern.
LEGAL_WORDS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "domain",
    "commons",
    "gpl",
    "cc by",
    "cc-by",
    "cc0",
)

_GRANT_VERBS = (
    "released",
    "distributed",
    "published",
    "provided",
    "available",
    "modify it",
)

# These phrases cover known sentences that have no legal keyword. They also occur in ordinary text
# ("available under the bridge"), so the sentence must match a known pattern to count as legal text.
HINT_PHRASES = (
    *(f"{verb} under" for verb in _GRANT_VERBS),
    "subject to the terms",
    "free and unencumbered",
    "endorse or promote",
    "(c)",
)

# Text that precedes a licence name: a grant, a label, or an earlier licence in the same grant.
_GRANT_PATTERN = (
    r"(?<!not |not be |n t |n t be |never |no longer )"
    rf"(?:(?:licensed|{'|'.join(_GRANT_VERBS)}) under"
    r"|spdx license identifier|^license)"
)
_ADDITIONAL_GRANT_PATTERN = rf"(?<=(?:\d|license|mit|isc|bsd|clause|only|later) )(?:or|and)(?<={_GRANT_PATTERN} .{{1,200}})"
_LICENSE_PREFIX_PATTERN = f"(?:{_GRANT_PATTERN}|(?<!not )license|{_ADDITIONAL_GRANT_PATTERN}) (?:either )?(?:the terms of )?(?:the |a )?"
_VERSION_PREFIX_PATTERN = r"(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)?(?: version)?"

# Name pattern and versions for each GNU licence family.
_GNU_FAMILIES = {
    "AGPL": ("affero general public license|agpl", ("3.0",)),
    "LGPL": ("(?:lesser|library) general public license|lgpl", ("2.0", "2.1", "3.0")),
    "GPL": ("general public license|gpl", ("2.0", "3.0")),
}

# Creative Commons conditions and the licence variants that combine them.
_CC_CONDITIONS = {
    "NC": "nc|non ?commercial",
    "ND": r"nd|no ?deriv\w+",
    "SA": "sa|share ?alike",
}
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}
_CC_VERSIONS = ("2.0", "3.0", "4.0")


def _build_version_pattern(version: str) -> str:
    """Build a version regex, where "3.0" also matches "3" but not the start of "3.1"."""
    return version.replace(".", r"\.").replace(r"\.0", r"(?:\.0)?") + r"(?![.\d])"


def _build_sentence_id(family: str, version: str = "") -> str:
    return f"Under{family.title().replace('-', '')}{version.replace('.', '')}"


def _build_cc_pattern(variant: str) -> str:
    """Build a regex that matches a Creative Commons variant unless further conditions follow."""
    conditions = "".join(
        f" (?:{_CC_CONDITIONS[code]})" for code in variant.split("-")[1:]
    )
    any_condition = "|".join(_CC_CONDITIONS.values())
    return rf"(?:cc|creative commons) (?:by|attribution){conditions}(?! (?:{any_condition})\b)"


def _build_versioned_patterns(
    family: str, name_pattern: str, version_prefix: str, versions: Sequence[str]
) -> dict[str, str]:
    """Build a sentence pattern per licence version, plus one for a missing or unknown version."""
    known_versions = "|".join(map(_build_version_pattern, versions))
    return {
        **{
            _build_sentence_id(
                family, version
            ): f"{_LICENSE_PREFIX_PATTERN}{name_pattern}{version_prefix} {_build_version_pattern(version)}"
            for version in versions
        },
        _build_sentence_id(
            family
        ): f"{_LICENSE_PREFIX_PATTERN}{name_pattern}(?!{version_prefix} (?:{known_versions}))",
    }


_FAMILY_PATTERNS = (
    *(
        _build_versioned_patterns(
            family, f"(?:gnu )?(?:{names})", _VERSION_PREFIX_PATTERN, versions
        )
        for family, (names, versions) in _GNU_FAMILIES.items()
    ),
    *(
        _build_versioned_patterns(
            f"Cc-{variant}", _build_cc_pattern(variant), "", _CC_VERSIONS
        )
        for variant in _CC_CATEGORIES
    ),
)

# Java regular expressions, matched against normalised sentences.
SENTENCE_PATTERNS = {
    "Copyright": r"^copyright|copyright (?:\d{4}|copyright)",
    "AllRightsReserved": "all rights reserved",
    "PublicDomain": "(?<!not )(?:released into|dedicated to|placed in) the public domain",
    "UnlicenseGrant": "this is free and unencumbered software",
    "UnderCc0": f"{_LICENSE_PREFIX_PATTERN}(?:cc0|creative commons zero)",
    "UnderMit": f"{_LICENSE_PREFIX_PATTERN}mit",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "the above copyright notice and this permission notice shall be included",
    "MitAsIs": "the software is provided as is without warranty of any kind",
    "UnderIsc": f"{_LICENSE_PREFIX_PATTERN}isc",
    "IscGrant": "permission to use copy modify and (?:or )?distribute this software "
    "for any purpose with or without fee is hereby granted",
    "UnderBsd2": f"{_LICENSE_PREFIX_PATTERN}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "UnderBsd3": f"{_LICENSE_PREFIX_PATTERN}(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification",
    "BsdSource": "redistributions of source code must retain",
    "BsdBinary": "redistributions in binary form must reproduce",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "UnderApache20": f"{_LICENSE_PREFIX_PATTERN}apache(?: software)?(?: license)?(?: version)? {_build_version_pattern('2.0')}",
    "ApacheCompliance": "you may not use this file except in compliance with the license",
    "ApacheCopy": "you may obtain a copy of the license at",
    "UnderMpl20": f"(?:{_LICENSE_PREFIX_PATTERN}|subject to the terms of the )(?:mozilla public license|mpl)"
    f"(?: version)? {_build_version_pattern('2.0')}",
    "OrLater": r"(?<=\d |license )or (?:at your option )?(?:any )?later",
    "GnuNoWarranty": "distributed in the hope that it will be useful but without any warranty",
    **{
        sentence_id: pattern
        for family in _FAMILY_PATTERNS
        for sentence_id, pattern in family.items()
    },
}


def _build_named_license_rule(
    license_id: str, category: str, sentences: str
) -> LicenseRule:
    """Build a rule for a grant that only names its licence, after an optional copyright notice."""
    return LicenseRule(
        license_id, category, f"Copyright+AllRightsReserved? {sentences}"
    )


# Earlier rules take precedence. "All rights reserved" just before a grant belongs to that licence.
RULES = (
    LicenseRule("MIT", "permissive", "AllRightsReserved? MitGrant MitNotice MitAsIs?"),
    LicenseRule("MIT-0", "permissive", "AllRightsReserved? MitGrant MitAsIs"),
    LicenseRule("MIT", "permissive", "AllRightsReserved? MitGrant"),
    LicenseRule("ISC", "permissive", "AllRightsReserved? IscGrant"),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "AllRightsReserved? BsdGrant BsdSource BsdBinary BsdEndorsement",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "AllRightsReserved? BsdGrant BsdSource BsdBinary"
    ),
    LicenseRule(
        "Apache-2.0", "permissive", "AllRightsReserved? UnderApache20 ApacheCompliance"
    ),
    _build_named_license_rule("Apache-2.0", "permissive", "UnderApache20"),
    _build_named_license_rule("MIT", "permissive", "UnderMit"),
    _build_named_license_rule("ISC", "permissive", "UnderIsc"),
    _build_named_license_rule("BSD-2-Clause", "permissive", "UnderBsd2"),
    _build_named_license_rule("BSD-3-Clause", "permissive", "UnderBsd3"),
    _build_named_license_rule("MPL-2.0", "copyleft", "UnderMpl20"),
    *(
        _build_named_license_rule(
            f"{family}-{version}-{suffix}",
            "copyleft",
            f"{_build_sentence_id(family, version)} {next_step}",
        )
        for family, (_, versions) in _GNU_FAMILIES.items()
        for version in versions
        for suffix, next_step in (("or-later", "OrLater"), ("only", ""))
    ),
    *(
        _build_named_license_rule(
            f"LicenseRef-{family}", "copyleft", _build_sentence_id(family)
        )
        for family in _GNU_FAMILIES
    ),
    *(
        _build_named_license_rule(
            f"CC-{variant}-{version}",
            category,
            _build_sentence_id(f"Cc-{variant}", version),
        )
        for variant, category in _CC_CATEGORIES.items()
        for version in _CC_VERSIONS
    ),
    *(
        _build_named_license_rule(
            f"LicenseRef-CC-{variant}",
            _CC_CATEGORIES[variant],
            _build_sentence_id(f"Cc-{variant}"),
        )
        for variant in _CC_CATEGORIES
    ),
    _build_named_license_rule("CC0-1.0", "public_domain", "UnderCc0"),
    LicenseRule("Unlicense", "public_domain", "UnlicenseGrant PublicDomain"),
    LicenseRule("LicenseRef-PublicDomain", "public_domain", "PublicDomain"),
    LicenseRule("LicenseRef-AllRightsReserved", "proprietary", "AllRightsReserved"),
)
