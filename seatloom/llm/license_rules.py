"""Sentence patterns and sequence rules for detecting public licences and licence notices."""

from typing import NamedTuple

# Case-insensitive prefilter: every known sentence contains one of these keywords, so other sentences are skipped.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "domain",
    "advertising",
    "endorse",
    "under",
    "terms",
    "commercial",
)

# The patterns match normalised sentences: lower-case words and version numbers separated by single spaces.
_GRANT_VERBS = "licensed|released|distributed|published|provided|available|shared|offered|modify it"
_GRANT_PHRASE = f"(?:{_GRANT_VERBS}) (?:to you )?under|subject to the terms of|spdx license identifier"
_AFFIRMATIVE_GRANT = f"(?<!not )(?<!never )(?<!no longer )(?:{_GRANT_PHRASE}) "
_NAME_PREFIX = "(?:either |the terms (?:and conditions )?of |the |an? )*+"
_NOTICE_PREFIX = _AFFIRMATIVE_GRANT + _NAME_PREFIX
_VERSION_PREFIX = r"(?: (?:international |public ){0,2}license)?(?: as published by (?:\S+ ){1,6}?version| version)? ?v? ?"
_OPTIONAL_VERSION = rf"(?:{_VERSION_PREFIX}([1-4](?:\.\d)?))?"
_CC_BY = "(?:cc by|creative commons (?:attribution|by|cc by))"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv[a-z]*)"


def _ambiguous_name_pattern(name: str) -> str:
    """Build a pattern that matches an ambiguous name only after a licence phrase, or before a related word or the end."""
    suffix_template = r"$| (?:(?:open source |software )?licenses?|terms|version|v?\d\S*|(?:or |and )*(?:the )?{})\b"
    other_names = "(?:mit|isc|apache|bsd|gnu|[al]?gpl\\S*|mpl|epl|mozilla|eclipse|zlib|unlicense|cc0?|creative)"
    return f"(?:(?<=licensed under |licensed under the |identifier ){name}|{name}(?={suffix_template.format(other_names)}))"


# Maps each notice identifier to its licence name pattern. The capture group, if any, is the version.
NAME_PATTERNS = {
    "Mit": _ambiguous_name_pattern("(?:mit|expat)"),
    "Isc": _ambiguous_name_pattern("isc"),
    "Zlib": "zlib",
    "Unlicense": "unlicense",
    "Bsd2": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "Bsd3": "(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
    "Bsd": "bsd(?! [23] clause)",
    "Apache": _ambiguous_name_pattern("apache") + "(?: software)?" + _OPTIONAL_VERSION,
    "Mpl": "(?:mpl|mozilla public)" + _OPTIONAL_VERSION,
    "Epl": "(?:epl|eclipse public)" + _OPTIONAL_VERSION,
    "Gpl": "(?:gnu )?(?:gpl|general public)" + _OPTIONAL_VERSION,
    "Lgpl": "(?:gnu )?(?:lgpl|(?:lesser|library) general public)" + _OPTIONAL_VERSION,
    "Agpl": "(?:gnu )?(?:agpl|affero general public)" + _OPTIONAL_VERSION,
    "Gfdl": "(?:gnu )?(?:gfdl|free documentation)" + _OPTIONAL_VERSION,
    "Cc0": "(?:cc0|creative commons (?:zero|cc0))",
    "CcBy": rf"{_CC_BY}(?! (?:{_NC}|{_SA}|{_ND})\b)" + _OPTIONAL_VERSION,
    "CcBySa": f"{_CC_BY} {_SA}" + _OPTIONAL_VERSION,
    "CcByNd": f"{_CC_BY} {_ND}" + _OPTIONAL_VERSION,
    "CcByNc": rf"{_CC_BY} {_NC}(?! (?:{_SA}|{_ND})\b)" + _OPTIONAL_VERSION,
    "CcByNcSa": f"{_CC_BY} {_NC} {_SA}" + _OPTIONAL_VERSION,
    "CcByNcNd": f"{_CC_BY} {_NC} {_ND}" + _OPTIONAL_VERSION,
}
_KNOWN_NAME = rf"{_NAME_PREFIX}(?:{'|'.join(NAME_PATTERNS.values())})\b"
_OTHER_NAME = rf"(?!{_KNOWN_NAME})(?:(?!{_GRANT_PHRASE}|license\b)\S++ )*+license\b"
_CONJUNCTION = "(?:or|and) (?:or |at your option |under )*+"
_FILLER = r"(?:licenses?|version|v?[\d.]+|only|or later|international)"
# Matches one licence in a list, up to the next. \G anchors at the end of the previous match, so lists can be any length.
LIST_ITEM = (
    rf"(?:\b{_AFFIRMATIVE_GRANT}|\G(?!\A))(?>{_KNOWN_NAME}|{_OTHER_NAME}) "
    rf"(?:(?:(?!{_KNOWN_NAME}){_FILLER} )*+|(?:(?!{_GRANT_PHRASE}|{_CONJUNCTION}{_KNOWN_NAME})\S++ )*+{_CONJUNCTION})(?={_KNOWN_NAME})"
)
# Matches one operand of an SPDX expression. Applied before normalisation, while unknown operands are still single tokens.
SPDX_OPERAND = r"((?:spdx-license-identifier:|\G(?!\A))[ \t(]*+[\w.+-]++(?: +with +[\w.-]++)?[ \t)]++)(?:or|and)\b"

# Maps each sentence identifier to its pattern.
SENTENCE_PATTERNS = {
    "Copyright": r"(?<!\bthe |above |\bor |\bof )copyright(?: c| copyright)?(?! (?:notice|holder|owner|law))",
    "AllRightsReserved": "all rights reserved",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitKeepNotice": "the above copyright notice and this permission notice (?:\\S+ ){0,6}?shall be included",
    "AsIs": "the software is provided as is without warranty of any kind",
    "NoLiability": "in no event (?:shall|will) (?:\\S+ ){1,12}?be (?:held )?liable",
    "IscGrant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "IscKeepNotice": "provided that the above copyright notice and this permission notice appear in all copies",
    "IscAsIs": "the software is provided as is and (?:\\S+ ){1,4}?disclaims? all warranties",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain the (?:above )?copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software must display",
    "BsdNoEndorsement": "be used to endorse or promote products derived from this software without",
    "BsdAsIs": "this software is provided by (?:\\S+ ){1,12}?as is and any express(?:ed)? or implied warranties",
    "ZlibGrant": "permission is granted to anyone to use this software for any purpose including commercial",
    "UnlicenseGrant": "this is free and unencumbered software released into the public domain",
    "ApacheCompliance": "you may not use this file except in compliance with the license",
    **{identifier: _NOTICE_PREFIX + name for identifier, name in NAME_PATTERNS.items()},
    "OrLater": r"(?<=\d |\d of the license )or (?:later|(?:at your option )?any later version)",
    "OtherLicense": f"spdx license identifier(?! {_KNOWN_NAME})|{_AFFIRMATIVE_GRANT}{_OTHER_NAME}",
    "NoCommercialUse": r"commercial use (?:\S+ ){0,6}?(?:prohibited|forbidden|not permitted)|non ?commercial \S+ only",
    "PublicDomain": "(?<!not )(?:released into|dedicated to|placed in|(?:work|file|code) is in) the public domain",
}
# A sentence that states licence terms but matches no pattern above gets the identifier `Unknown`.
UNKNOWN_TERMS = "spdx license|permission is (?:hereby )?granted|redistributions"
# Sentences that do not identify a licence on their own.
NEUTRAL_SENTENCES = (
    "Copyright",
    "AsIs",
    "IscAsIs",
    "BsdAsIs",
    "NoLiability",
    "OrLater",
)

# Ordered from least to most restrictive. Terms that match no rule rank last because they need manual review.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
    "unknown",
)


class LicenseRule(NamedTuple):
    """Maps consecutive `sentences` to a `license`. `?` marks an optional sentence and `{}` is the version placeholder."""

    license: str
    category: str
    sentences: str


# Rules are applied in order, and each consumes the sentences it matches.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdAdvertising BsdNoEndorsement BsdAsIs?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdNoEndorsement BsdAsIs?",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary BsdAsIs"),
    LicenseRule("MIT", "permissive", "MitGrant MitKeepNotice AsIs?"),
    LicenseRule("MIT-0", "permissive", "MitGrant AsIs"),
    LicenseRule("ISC", "permissive", "IscGrant IscKeepNotice IscAsIs?"),
    LicenseRule("0BSD", "permissive", "IscGrant IscAsIs"),
    LicenseRule("Zlib", "permissive", "ZlibGrant"),
    LicenseRule("Unlicense", "public_domain", "UnlicenseGrant PublicDomain?"),
    LicenseRule("AGPL{}-or-later", "copyleft", "Agpl OrLater"),
    LicenseRule("LGPL{}-or-later", "weak_copyleft", "Lgpl OrLater"),
    LicenseRule("GPL{}-or-later", "copyleft", "Gpl OrLater"),
    LicenseRule("AGPL{}", "copyleft", "Agpl"),
    LicenseRule("LGPL{}", "weak_copyleft", "Lgpl"),
    LicenseRule("GPL{}", "copyleft", "Gpl"),
    LicenseRule("GFDL{}", "copyleft", "Gfdl"),
    LicenseRule("MPL{}", "weak_copyleft", "Mpl"),
    LicenseRule("EPL{}", "weak_copyleft", "Epl"),
    LicenseRule("Apache{}", "permissive", "Apache ApacheCompliance?"),
    LicenseRule("MIT", "permissive", "Mit"),
    LicenseRule("ISC", "permissive", "Isc"),
    LicenseRule("Zlib", "permissive", "Zlib"),
    LicenseRule("BSD-2-Clause", "permissive", "Bsd2"),
    LicenseRule("BSD-3-Clause", "permissive", "Bsd3"),
    LicenseRule("BSD", "permissive", "Bsd"),
    LicenseRule("CC-BY-NC-ND{}", "restricted", "CcByNcNd"),
    LicenseRule("CC-BY-NC-SA{}", "restricted", "CcByNcSa"),
    LicenseRule("CC-BY-NC{}", "restricted", "CcByNc"),
    LicenseRule("CC-BY-ND{}", "restricted", "CcByNd"),
    LicenseRule("CC-BY-SA{}", "copyleft", "CcBySa"),
    LicenseRule("CC-BY{}", "permissive", "CcBy"),
    LicenseRule("CC0-1.0", "public_domain", "Cc0"),
    LicenseRule("Unlicense", "public_domain", "Unlicense"),
    LicenseRule("Public-Domain", "public_domain", "PublicDomain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "AllRightsReserved"),
)
# An "all rights reserved" copyright line often precedes open licences too, so it is an optional prefix of every rule.
PREAMBLE = ("Copyright", "AllRightsReserved")
