import random
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from seatloom.llm import license_rules, queries
from seatloom.llm.licenses import scan_licenses
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    uses_python_udf,
)
from tests.support import collect_tuples

# The notices below are synthetic test data based on the wording of public licenses. They grant no rights.
BSD_GRANT = """/* Copyright (c) 2001 Nobody. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice and these conditions.\n"
BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
ADVERTISING_CLAUSE = " * 3. All advertising materials mentioning features or use of this software must display a credit.\n"
ENDORSEMENT_CLAUSE = """ * 4. Neither name may be used to endorse or promote products
 *    derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY NOBODY "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software, to deal in it, subject to the following conditions:

# The above copyright notice and this permission notice shall be included in all copies.
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. IN NO EVENT SHALL THE AUTHORS BE LIABLE."""
GNU_NOTICE_TEMPLATE = """This is free software; you can redistribute it and/or modify it under the terms of the GNU {}General
Public License as published by the Free Software Foundation; either version {} of the License, or (at your option)
any later version."""
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is granted"
ISC_DISCLAIMER = (
    '. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES.'
)
SPDX_PREFIX = "SPDX-License-Identifier: "
CASES = [
    (
        BSD_GRANT + SOURCE_CLAUSE + BINARY_CLAUSE + BSD_DISCLAIMER,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT + SOURCE_CLAUSE + BINARY_CLAUSE + ENDORSEMENT_CLAUSE + BSD_DISCLAIMER,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT
        + SOURCE_CLAUSE
        + BINARY_CLAUSE
        + ADVERTISING_CLAUSE
        + ENDORSEMENT_CLAUSE
        + BSD_DISCLAIMER,
        ["BSD-4-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT + BINARY_CLAUSE + SOURCE_CLAUSE + BSD_DISCLAIMER,
        ["All-Rights-Reserved", "Unknown"],
        "unknown",
    ),
    (MIT, ["MIT"], "permissive"),
    (
        MIT + "\n\n" + GNU_NOTICE_TEMPLATE.format("", 2),
        ["GPL-2.0-or-later", "MIT"],
        "copyleft",
    ),
    (
        GNU_NOTICE_TEMPLATE.format("Lesser ", 2.1),
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    (GNU_NOTICE_TEMPLATE.format("Affero ", 3), ["AGPL-3.0-or-later"], "copyleft"),
    (ISC + ISC_DISCLAIMER, ["0BSD"], "permissive"),
    (
        "This Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    ("SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0-or-later"], "copyleft"),
    (
        "SPDX-License-Identifier: GPL-2.0\nSPDX-License-Identifier: GPL-3.0",
        ["GPL-2.0", "GPL-3.0"],
        "copyleft",
    ),
    (
        "Licence: GPL-2.0-or-later\nLicence: LGPL-2.1-or-later",
        ["GPL-2.0-or-later", "LGPL-2.1-or-later"],
        "copyleft",
    ),
    (
        "released under GPLv2. Licence: BSD-3-Clause",
        ["BSD-3-Clause", "GPL-2.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC-SA 4.0", ["CC-BY-NC-SA-4.0"], "restricted"),
    (
        "Licensed under a Creative Commons Attribution 4.0 International License.",
        ["CC-BY-4.0"],
        "permissive",
    ),
    (
        "This is free and unencumbered software released into the public domain.",
        ["Unlicense"],
        "public_domain",
    ),
    ("© 2020 Nobody\nAll Rights Reserved", ["All-Rights-Reserved"], "proprietary"),
    ("Licensed under the Invented Pickle License.", ["Unknown"], "unknown"),
    (
        "Funds were provided under a grant from Harvard and MIT, subject to MIT rules.",
        [],
        "none",
    ),
    ("This is not licensed under the MIT License.", [], "none"),
    (
        "We compared the MIT License with the GPL. My driving licence expired. Copyright 2020 Nobody.",
        [],
        "none",
    ),
    (
        SPDX_PREFIX + "MIT OR MPL-2.0 OR BSD-3-Clause OR GPL-3.0",
        ["BSD-3-Clause", "GPL-3.0", "MIT", "MPL-2.0"],
        "copyleft",
    ),
    (
        SPDX_PREFIX + "Zlib AND (EPL-2.0 OR GPL-2.0 WITH Classpath-exception-2.0)",
        ["EPL-2.0", "GPL-2.0", "Zlib"],
        "copyleft",
    ),
    (
        SPDX_PREFIX + "ISC OR " * 2000 + "AGPL-3.0-only\nimport org.apache.spark",
        ["AGPL-3.0", "ISC"],
        "copyleft",
    ),
    (
        SPDX_PREFIX + "MIT AND Pickle-1.0 OR GPL-2.0",
        ["GPL-2.0", "MIT", "Unknown"],
        "unknown",
    ),
    (
        "Shared under Zlib, " + "ISC, " * 2000 + "MPL 2.0, GPLv3.",
        ["GPL-3.0", "ISC", "MPL-2.0", "Zlib"],
        "copyleft",
    ),
    (
        f"Licensed under the EPL{', as said' * 2000} or, at your option, the GPL.",
        ["EPL", "GPL"],
        "copyleft",
    ),
    (
        "Licensed under the Invented Pickle License or the LGPL.",
        ["LGPL", "Unknown"],
        "unknown",
    ),
    (
        "Copyright 2001 Nobody Inc. and others. All rights reserved.\n" * 2000 + MIT,
        ["MIT"],
        "permissive",
    ),
    (
        BSD_GRANT.replace("(c) 2001 ", "")
        + SOURCE_CLAUSE
        + BINARY_CLAUSE
        + BSD_DISCLAIMER,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT
        + SOURCE_CLAUSE
        + BINARY_CLAUSE
        + ENDORSEMENT_CLAUSE.replace("name", "Nobody Inc. nor we")
        + BSD_DISCLAIMER,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        MIT.replace("# THE", "The Software shall be used for Good, not Evil.\n# THE"),
        ["Unknown"],
        "unknown",
    ),
    (
        MIT.replace(
            "# The", "Resale needs written permission under this license.\n# The"
        ),
        ["Unknown"],
        "unknown",
    ),
    (MIT + " Commercial use is prohibited.", ["MIT", "Unknown"], "unknown"),
    (
        "The course is offered under MIT supervision. It is offered under MIT and Harvard rules.",
        [],
        "none",
    ),
    (
        generate_text(1, 200_000) + " Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("Released under the MIT License. " * 3000 + "-" * 100_000, ["MIT"], "permissive"),
]


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row[0]: row[1:]
        for row in collect_tuples(
            scan_licenses(documents(spark, [*enumerate(c[0] for c in CASES)]))
        )
    }


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_and_category(scanned, number):
    assert scanned[number][:2] == CASES[number][1:]


def test_sentences_are_listed_in_order(scanned):
    assert scanned[0][2] == [
        "Copyright",
        "AllRightsReserved",
        "BsdGrant",
        "BsdSource",
        "BsdBinary",
        "BsdAsIs",
    ]


SAMPLES = {
    "Copyright": "Copyright Nobody",
    "AllRightsReserved": "All rights reserved",
    "MitGrant": "Permission is hereby granted, free of charge, to any person obtaining a copy",
    "MitKeepNotice": "The above copyright notice and this permission notice shall be included",
    "AsIs": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND',
    "BsdGrant": BSD_GRANT.partition("\n")[2].strip(),
    "BsdSource": SOURCE_CLAUSE,
    "BsdBinary": BINARY_CLAUSE,
    "BsdAdvertising": ADVERTISING_CLAUSE,
    "BsdNoEndorsement": ENDORSEMENT_CLAUSE,
    "BsdAsIs": BSD_DISCLAIMER,
    "Gpl": "Released under the GPL",
    "Other": "Nothing to see under the rug",
}


def licenses_by_hand(identifiers: list[str]) -> list[str]:
    remaining, licenses = [], set()
    for name, _ in groupby(identifiers):
        in_preamble = remaining[-1:] == ["Copyright"] or remaining[-2:] == [
            *license_rules.PREAMBLE
        ]
        if not (in_preamble and name in ("Other", "Copyright", remaining[-1])):
            remaining.append(name)
    for rule in license_rules.RULES:
        required = [name for name in rule.sentences.split() if not name.endswith("?")]
        optional = [name[:-1] for name in rule.sentences.split() if name.endswith("?")]
        for pos in range(len(remaining)):
            end = pos + len(required)
            if remaining[pos:end] == required and not (
                optional and remaining[end : end + 2] == ["Other", *optional]
            ):
                start = pos - 2 * (remaining[:pos][-2:] == [*license_rules.PREAMBLE])
                end += len(optional) * (remaining[end : end + 1] == optional)
                remaining[start:end] = [None] * (end - start)
                licenses.add(rule.license.format(""))
    unmatched = set(remaining) - {None, "Other", *license_rules.NEUTRAL_SENTENCES}
    return sorted(licenses | {"Unknown"} if unmatched else licenses)


def test_random_sentence_sequences_match_reference_implementation(spark):
    rng, sequences = random.Random(0), []
    templates = [
        rule.sentences.replace("?", "").split() for rule in license_rules.RULES
    ] + [[*license_rules.PREAMBLE]] * 3
    templates = [names for names in templates if set(names) <= SAMPLES.keys()]
    for _ in range(400):
        names = (
            name
            for template in rng.choices(templates, k=rng.randrange(4))
            for name in template
        )
        mutations = (
            rng.choice([[name]] * 9 + [[], ["Other", name], [rng.choice([*SAMPLES])]])
            for name in names
        )
        sequences.append([name for mutation in mutations for name in mutation])
    result_df = scan_licenses(
        documents(
            spark,
            [
                *enumerate(
                    ". ".join(map(SAMPLES.get, sequence)) for sequence in sequences
                )
            ],
        )
    )
    assert dict(collect_tuples(result_df.select("doc_id", "licenses"))) == dict(
        enumerate(map(licenses_by_hand, sequences))
    )


def test_detects_every_grant_phrase(spark):
    grants = [
        f"{verb} {recipient}under"
        for verb in license_rules._GRANT_VERBS.split("|")
        for recipient in ("", "to you ")
    ]
    grants += ["subject to the terms of", "SPDX-License-Identifier:"]
    result_df = scan_licenses(
        documents(
            spark, [*enumerate(f"This file is {grant} the GPL v3." for grant in grants)]
        )
    )
    assert collect_tuples(result_df.select("licenses", "category")) == [
        (["GPL-3.0"], "copyleft")
    ] * len(grants)


def test_rules_reference_known_sentences_and_categories():
    for rule in license_rules.RULES:
        assert {
            name.rstrip("?") for name in rule.sentences.split()
        } <= license_rules.SENTENCE_PATTERNS.keys()
        assert rule.category in license_rules.CATEGORIES


def test_handles_edge_cases_and_empty_input(spark):
    result_df = scan_licenses(documents(spark, EDGE_CASE_DOCUMENTS))
    assert (
        not uses_python_udf(result_df) and scan_licenses(documents(spark, [])).isEmpty()
    )
    assert sorted(map(repr, collect_tuples(result_df))) == sorted(
        repr((doc_id, [], "none", [])) for doc_id, _ in EDGE_CASE_DOCUMENTS
    )


def test_query_detects_license_notices_in_documents(spark, delivered):
    license_by_notice = {
        "All rights reserved": "All-Rights-Reserved",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Released under the MIT License": "MIT",
    }
    rows = pq.read_table(f"{delivered(0.01)}/documents.parquet").to_pylist()
    expected = {
        row["doc_id"]: [
            name for notice, name in license_by_notice.items() if notice in row["text"]
        ]
        for row in rows
    }
    assert (
        dict(
            collect_tuples(
                queries.document_licenses(spark, delivered(0.01)).select(
                    "doc_id", "licenses"
                )
            )
        )
        == expected
    )
