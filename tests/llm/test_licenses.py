"""Tests that license statements map to the expected license IDs and categories."""

import re

from pyspark.sql import functions as F

from adtally.llm.license_rules import RULES, SENTENCE_PATTERNS, LicenseRule
from adtally.llm.licenses import scan_licenses
from adtally.llm.queries import document_licenses, read_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    physical_plan,
    random_text,
    records,
    runs_python,
)

ALL_RIGHTS_RESERVED = "LicenseRef-AllRightsReserved"
NOTICE = "Copyright (c) 2020 Example Inc. All rights reserved."
BSD = """ * Copyright (c) 2001 Example. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT = """ * 3. Neither the name of Example nor those of its contributors may be used to
 *    endorse or promote products derived from this software without permission."""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GPL_NOTICE = """# You can redistribute it and/or modify it under the terms of the GNU General Public
# License as published by the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""

LICENSE_CASES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "Licensed under the Apache Licence, Version 2.0.": (["Apache-2.0"], "permissive"),
    "LICENSED!! UNDER!! CC!! BY-NC!! 4.0.!!": (["CC-BY-NC-4.0"], "restricted"),
    "Licensed under Creative Commons Attribution-ShareAlike 3.0": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Licence: CC BY-NC-ND 4.0. Released under CC0.": (
        ["CC-BY-NC-ND-4.0", "CC0-1.0"],
        "restricted",
    ),
    "Licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Distributed under LGPLv2.1+": (["LGPL-2.1-or-later"], "copyleft"),
    "// SPDX-License-Identifier: AGPL-3.0-or-later": (
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    GPL_NOTICE: (["GPL-2.0-or-later"], "copyleft"),
    BSD: (["BSD-2-Clause"], "permissive"),
    BSD + ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    f"{ENDORSEMENT}\n{BSD}": (["BSD-2-Clause"], "permissive"),
    MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER: (["MIT"], "permissive"),
    MIT_GRANT + WARRANTY_DISCLAIMER: (["MIT-0"], "permissive"),
    "© 2020 Example. All rights reserved.": ([ALL_RIGHTS_RESERVED], "proprietary"),
    "Released under the MIT License.\nAll rights reserved.": (
        [ALL_RIGHTS_RESERVED, "MIT"],
        "proprietary",
    ),
    f"{NOTICE} Licensed under the BSD 3-Clause License.": (
        ["BSD-3-Clause"],
        "permissive",
    ),
    f"{NOTICE}\nSPDX-License-Identifier: GPL-2.0-or-later": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "© Example. All rights reserved. Released under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    "All rights reserved. Released under the ISC License.": (
        ["ISC", ALL_RIGHTS_RESERVED],
        "proprietary",
    ),
    "SPDX-License-Identifier: MIT OR Apache-2.0": (["Apache-2.0", "MIT"], "permissive"),
    "SPDX-License-Identifier: (GPL-2.0+ OR MIT)": (
        ["GPL-2.0-or-later", "MIT"],
        "copyleft",
    ),
    "License: ISC AND GPL-3.0-or-later": (["GPL-3.0-or-later", "ISC"], "copyleft"),
    "Licensed under either the MIT License or the GPL v2.": (
        ["GPL-2.0-only", "MIT"],
        "copyleft",
    ),
    "Released under the ISC License by Harvard and MIT.": (["ISC"], "permissive"),
    "Licensed under the GNU General Public License.": (["LicenseRef-GPL"], "copyleft"),
    "Licensed under CC BY-NC-SA 2.5.": (["LicenseRef-CC-BY-NC-SA"], "restricted"),
    "This is not licensed under the MIT License.": ([], "unrecognised"),
    "It isn't licensed under the MIT License or the GPL v2.": ([], "unrecognised"),
    "It is no longer available under the MIT License.": ([], "unrecognised"),
    "It may not be distributed under the GPL.": ([], "unrecognised"),
    "Licensed under the Apache License, Version 2.5.": ([], "unrecognised"),
    "Released under MIT.": (["MIT"], "permissive"),
    "Distributed under Apache 2.0.": (["Apache-2.0"], "permissive"),
    "Available under MPL 2.0.": (["MPL-2.0"], "copyleft"),
    "It is subject to the\n# terms of the MPL 2.0.": (["MPL-2.0"], "copyleft"),
    f"{NOTICE} Released under MIT.": (["MIT"], "permissive"),
    "(C) 2020 Example. All rights reserved. Provided\n * under ISC.": (
        ["ISC"],
        "permissive",
    ),
    "Published under GPL v2. It needs Python 3 or later.": (
        ["GPL-2.0-only"],
        "copyleft",
    ),
    "It is not released under MIT.": ([], "none"),
    "Parking is available under the bridge.": ([], "none"),
    "They studied at MIT and flew an Apache.": ([], "none"),
    **dict.fromkeys(EDGE_CASE_TEXTS, ([], "none")),
}


def test_detects_expected_licenses_and_categories(spark):
    rows = records(scan_licenses(documents(spark, LICENSE_CASES)))
    assert {
        row["text"]: (row["licenses"], row["license_category"]) for row in rows
    } == LICENSE_CASES


def test_sentence_ids_are_ordered_and_unknown_sentence_prevents_rule_match(spark):
    text = BSD.replace(" * 2.", " * No licence is given for evil.\n * 2.")
    (row,) = records(scan_licenses(documents(spark, [text])))
    expected_ids = [
        "Copyright",
        "AllRightsReserved",
        "BsdGrant",
        "BsdSource",
        "Unknown",
        "BsdBinary",
    ]
    assert (row["sentence_ids"], row["licenses"]) == (
        expected_ids,
        [ALL_RIGHTS_RESERVED],
    )


def test_every_sentence_pattern_matches_an_example(spark):
    names = [
        "CC0",
        "MIT",
        "ISC",
        "BSD 2-Clause",
        "new BSD",
        "Apache 2.0",
        "MPL 2.0 or later",
    ]
    gnu_names = ["AGPL", "LGPL", "GPL"]
    cc_names = [
        f"CC_BY{suffix}" for suffix in ("", "-SA", "-ND", "-NC", "-NC-SA", "-NC-ND")
    ]
    names += [
        f"{name} {version}"
        for name in gnu_names + cc_names
        for version in ("", 2, 2.1, 3, 4)
    ]
    verbs = [
        "Released",
        "Distributed",
        "Published",
        "Provided",
        "Available",
        "Modify it",
    ]
    examples = [
        *(f"{verb} under {name}" for verb in verbs for name in names),
        *(MIT_GRANT, MIT_NOTICE, WARRANTY_DISCLAIMER, BSD),
        "(c) 2020 Example",
        "Placed in the public domain.",
        "This is free and unencumbered software.",
        "No name may be used to endorse or promote products derived from this software.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "with or without fee is hereby granted.",
        "You may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at",
        "Distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.",
    ]
    matched_ids = [
        row["sentence_ids"]
        for row in records(scan_licenses(documents(spark, examples)))
    ]
    assert all(matched_ids) and set().union(*matched_ids) == SENTENCE_PATTERNS.keys()


def test_rules_reference_only_known_sentence_ids():
    referenced_ids = {
        name for rule in RULES for name in re.findall(r"\w+", rule.sentences)
    }
    assert referenced_ids <= SENTENCE_PATTERNS.keys()


def test_custom_patterns_and_rules_override_defaults(spark):
    rule = LicenseRule("House", "restricted", "Staff Resale?")
    patterns = {"Staff": "for staff only", "Resale": "not for resale"}
    docs_df = documents(
        spark, ["For STAFF only. Not for resale.", "All rights reserved."]
    )
    rows = records(
        scan_licenses(docs_df, patterns, [rule], legal_words=["staff", "resale"])
    )
    assert [row["licenses"] for row in rows] == [["House"], []]


def test_handles_long_texts_duplicate_rows_conflicting_columns_and_empty_input(spark):
    statement = "Released under the MIT License. "
    texts = [
        f"{random_text(1, 200_000)}. {statement}",
        statement * 5000,
        "\n" * 200_000 + statement,
    ]
    docs_df = documents(spark, texts * 2, ids=[None, 1, 1] * 2)
    docs_df = docs_df.withColumns(dict.fromkeys(["licenses", "sentence_ids"], F.lit(1)))
    assert [
        row["licenses"] for row in records(scan_licenses(docs_df).drop("text"))
    ] == [["MIT"]] * 6
    assert records(scan_licenses(documents(spark, []))) == []


def test_sample_scan_runs_in_jvm_without_shuffle(spark, sample_tables):
    result_df = document_licenses(spark, sample_tables)
    assert not runs_python(result_df) and "Exchange" not in physical_plan(result_df)
    license_by_keyword = {
        "apache": "Apache-2.0",
        "by-nc": "CC-BY-NC-4.0",
        "rights reserved": ALL_RIGHTS_RESERVED,
    }
    for row in records(result_df.join(read_documents(spark, sample_tables), "doc_id")):
        expected = {
            name
            for keyword, name in license_by_keyword.items()
            if keyword in row["text"].lower()
        }
        assert set(row["licenses"]) & set(license_by_keyword.values()) == expected
