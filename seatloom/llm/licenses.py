"""Licence detection by sentence matching, using only built-in functions and no shuffle.

Based on German, Manabe and Inoue, "A sentence-matching method for automatic license identification" (2010).
Legal sentences are normalised and replaced by identifiers. Ordered rules are then matched against the sequence of
identifiers, which distinguishes licences that differ by a single clause.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatloom.llm import license_rules as known
from seatloom.llm.documents import let
from seatloom.operators.relational import ensure_min_partitions

UNKNOWN = "Unknown"
# Placeholder for a run of unrecognised sentences.
OTHER = "Other"
# Licence texts are hard-wrapped, so a single newline is not a sentence boundary. Nor is the period in "v. 2.0" or "Inc. nor".
_SENTENCE_END = r"[.!?](?<! [vV]\.)(?<! (?:Inc|Ltd|Corp|Co)\.)\s+|\n\s*\n"
# Excludes clause numbers, which the splitter emits as if they were sentences.
_PROSE_PATTERN = r"\p{L}{4}|\p{L}\s+\p{L}"
_LEGAL_KEYWORD_PATTERN = f"(?i){'|'.join(known.LEGAL_KEYWORDS)}"


def scan_licenses(
    documents: DataFrame,
    sentence_patterns: Mapping[str, str] = known.SENTENCE_PATTERNS,
    rules: Sequence[known.LicenseRule] = known.RULES,
) -> DataFrame:
    """Detect the licences declared in each full text. Returns one row per input row, regardless of its id.

    `licenses` is sorted and deduplicated, and `category` is their most restrictive category. `sentence_ids` lists the
    recognised sentences in order, with `Other` for each unrecognised run between them. Terms that match no rule, such
    as a licence with an inserted or reordered clause, are reported as `Unknown`. Null, empty and licence-free texts get
    no licences and the category `none`. A bare mention or a negated grant does not count as a declaration.

    Texts and licence lists can be any length. Other columns are ignored. Empty input returns an empty result.
    """

    def encode_sentence(sentence: Column) -> Column:
        identifiers = let(
            normalize_sentence(sentence),
            lambda normalized: _classify_sentence(normalized, sentence_patterns),
        )
        encoded = F.when(
            sentence.rlike(_LEGAL_KEYWORD_PATTERN), _serialize_identifiers(identifiers)
        ).otherwise("<>")
        return F.replace(
            encoded,
            F.lit("<>"),
            F.when(sentence.rlike(_PROSE_PATTERN), f"<{OTHER}>").otherwise(""),
        )

    sequence = F.array_join(
        F.transform(F.split("text", _SENTENCE_END), encode_sentence), ""
    )
    sequence = F.regexp_replace(sequence, f"(?:<{OTHER}>)++", f"<{OTHER}>")
    trimmed_ids = F.regexp_extract_all(
        sequence, F.lit(rf"(?!\A<{OTHER}>|<{OTHER}>\z)<([^>]+)>"), 1
    )
    sentence_ids = F.when(
        F.col("text").rlike(_LEGAL_KEYWORD_PATTERN), trimmed_ids
    ).otherwise(F.array())

    findings = F.when(
        F.size("sentence_ids") > 0, _apply_rules(F.col("sentence_ids"), rules)
    )
    category = F.get(F.lit(list(known.CATEGORIES)), F.array_max("found.strictness"))
    return (
        ensure_min_partitions(documents.select("doc_id", "text"))
        .select("doc_id", sentence_ids.alias("sentence_ids"))
        .withColumn("found", findings)
        .select(
            "doc_id",
            F.coalesce(
                F.sort_array(F.array_distinct("found.license")), F.array()
            ).alias("licenses"),
            F.coalesce(category, F.lit("none")).alias("category"),
            "sentence_ids",
        )
    )


def normalize_sentence(sentence: Column) -> Column:
    """Normalise to single-spaced lower-case words and version numbers, repeating the grant before each listed licence."""
    replacements = {
        "licenc": "licens",
        known.SPDX_OPERAND: "$1spdx-license-identifier:",
        r"\blicense:": "licensed under ",
        "©": " copyright ",
        r"\.(?!(?<=\d\.)\d)": " ",
        "[^a-z0-9.]+": " ",
        known.LIST_ITEM: "$0licensed under ",
    }
    sentence = F.lower(sentence)
    for pattern, replacement in replacements.items():
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _serialize_identifiers(identifiers: Column) -> Column:
    """Join identifiers into a string like `<One><Two>` so that sequences can be matched by regex."""
    return F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))


def _classify_sentence(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return a normalised sentence's identifiers by position. Lines with no final period merge, so several can match."""

    def find_matches(name: str, pattern: str) -> Column:
        def build_match(position: Column, version: Column) -> Column:
            suffix = F.regexp_replace(
                F.regexp_replace(version, r"^\d$", "$0.0"), "^.", "-$0"
            )
            return F.struct(
                position.alias("at"), F.concat(F.lit(name), suffix).alias("identifier")
            )

        # The trailing empty group is a fallback for patterns without a version group.
        whole_word_pattern = F.lit(rf"\b(?:{pattern})\b()")
        # Normalised sentences never contain #, so it can safely mark the first word of each match.
        words = F.split(
            F.regexp_replace(sentence, whole_word_pattern, F.lit("#$0")), "[ .]"
        )
        positions = F.array_compact(
            F.transform(words, lambda word, index: F.when(word.contains("#"), index))
        )
        versions = F.regexp_extract_all(sentence, whole_word_pattern, 1)
        return F.when(
            F.rlike(sentence, whole_word_pattern),
            F.zip_with(positions, versions, build_match),
        )

    matches = F.sort_array(
        F.flatten(
            F.array_compact(
                F.array(*(find_matches(*entry) for entry in sentence_patterns.items()))
            )
        )
    )
    fallback = F.when(
        sentence.rlike(rf"\b(?:{known.UNKNOWN_TERMS})\b"), F.array(F.lit(UNKNOWN))
    ).otherwise(F.array())
    return let(
        matches["identifier"],
        lambda ids: F.when(F.size(ids) > 0, ids).otherwise(fallback),
    )


def _apply_rules(sentence_ids: Column, rules: Sequence[known.LicenseRule]) -> Column:
    """Apply `rules` in order and return the `license` and `strictness` of every match."""

    def build_finding(license_name: Column, strictness: Column) -> Column:
        return F.struct(license_name.alias("license"), strictness.alias("strictness"))

    def compile_rule(rule: known.LicenseRule) -> Column:
        name = F.lit(rule.license.format("$1"))
        strictness = F.lit(known.CATEGORIES.index(rule.category))
        return build_finding(name, strictness).withField(
            "pattern", F.lit(_rule_pattern(rule))
        )

    def apply_rule(state: Column, rule: Column) -> Column:
        matches = F.array_distinct(F.regexp_extract_all(state.rest, rule.pattern, 0))
        findings = F.transform(
            matches,
            lambda m: build_finding(
                F.regexp_replace(m, rule.pattern, rule.license), rule.strictness
            ),
        )
        unmatched = F.regexp_replace(state.rest, rule.pattern, F.lit("|"))
        return F.struct(
            unmatched.alias("rest"), F.concat(state.found, findings).alias("found")
        )

    def finalize_findings(state: Column) -> Column:
        has_unmatched_terms = state.rest.rlike(
            f"<(?!(?:{'|'.join([OTHER, *known.NEUTRAL_SENTENCES])})>)"
        )
        unknown = build_finding(
            F.lit(UNKNOWN), F.lit(known.CATEGORIES.index("unknown"))
        )
        return F.when(
            has_unmatched_terms, F.array_append(state.found, unknown)
        ).otherwise(state.found)

    # Collapse repeated copyright lines, and any unrecognised sentences between them, into one.
    copyright_id, reserved_id = known.PREAMBLE
    preamble = f"(<{copyright_id}>)(?:<{copyright_id}>|<{OTHER}>)*+(<{reserved_id}>)?(?:<{copyright_id}>|<{OTHER}>|<{reserved_id}>)*+"
    sequence = F.regexp_replace(_serialize_identifiers(sentence_ids), preamble, "$1$2")
    empty_findings = F.array().cast("array<struct<license: string, strictness: int>>")
    initial_state = F.struct(sequence.alias("rest"), empty_findings.alias("found"))
    return F.aggregate(
        F.array(*map(compile_rule, rules)), initial_state, apply_rule, finalize_findings
    )


def _rule_pattern(rule: known.LicenseRule) -> str:
    """Build the regex for a rule's identifier sequence. Group 1 captures the version of the first identifier."""

    def build_identifier_pattern(name: str) -> str:
        # An optional sentence may be absent, but must not be separated from the others by an unrecognised clause.
        absent_branch = f"|(?!<{OTHER}><{name[:-1]}>)" if name.endswith("?") else ""
        return rf"(?:<{name.rstrip('?')}(-[\d.]+|)>{absent_branch})"

    return f"(?:<{'><'.join(known.PREAMBLE)}>)?{''.join(map(build_identifier_pattern, rule.sentences.split()))}"
