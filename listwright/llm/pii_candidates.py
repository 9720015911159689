"""Candidate span extraction and feature engineering for PII detection.

Each PII kind has a strict pattern, whose matches are PII if they pass format validation, and a
loose pattern that also matches obfuscated, national and undelimited formats along with false
positives. Patterns run independently, so their spans can overlap. No pattern rescans or recurses
over a long run of characters, so matching is linear in the text length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listwright.llm.expressions import let, row_key, text_or_empty

PII_KINDS = ("email", "ip", "card", "phone")

_STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_AT_PATTERN = r"(?: ?@ ?| ?[\[(](?i:at)[\])] ?| (?i:at) )"
_OBFUSCATED_DOT_PATTERN = r"(?: ?[\[(](?i:dot|\.)[\])] ?| (?i:dot) )"
_LOOSE_PATTERNS = {
    "email": rf"(?<![\w.%+-])[\w.%+-]++{_AT_PATTERN}[\w-]++(?:(?:\.|{_OBFUSCATED_DOT_PATTERN})[\w-]++)++",
    "ip": (
        r"(?<![\w:])(?:(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}"
        rf"|[0-9]{{1,3}}(?:(?:\.|{_OBFUSCATED_DOT_PATTERN})[0-9]{{1,3}}){{3}})(?!\w)"
    ),
    "card": (
        r"(?<![0-9])[0-9]{4}"
        r"(?:(?:[ ./-]?[0-9]{4}){3}|[ ./-]?[0-9]{6}[ ./-]?[0-9]{5})(?![0-9])"
    ),
    "phone": (
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})"
        r"(?:(?:[ ./-]?[0-9]{3,4}){2}|(?:[ ./-][0-9]{2}){2,4})(?![0-9])"
    ),
}
# Cheap prefilters: a kind's full patterns only run on texts that match its prefilter.
_PREFILTER_PATTERNS = {
    "email": r"@|[\[(](?i:at|dot|\.)[\])]| (?i:dot) | (?i:at) [\w-]++\.\w",
    "ip": r"[0-9]|:\p{XDigit}{0,4}+:",
    "card": "[0-9]",
    "phone": "[0-9]",
}

# Context words that typically precede PII, and those that precede non-PII numbers and identifiers.
PII_CONTEXT_WORDS = (
    *("call", "phone", "tel", "mobile", "fax", "teléfono", "telefon", "téléphone"),
    *("mail", "email", "write", "contact", "correo"),
    *("card", "visa", "mastercard", "tarjeta", "karte", "carte"),
    *("ip", "host", "client", "login"),
)
NON_PII_CONTEXT_WORDS = (
    *("version", "release", "build", "section", "isbn", "serial", "sku", "ref"),
    *("order", "invoice", "ticket", "total", "price", "amount", "date", "time"),
)
_CONTEXT_CHARS = 24


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return candidate PII spans, deduplicated across identical input rows.

    Each row has the document's ``key``, the ``kind``, ``start`` and ``end`` in code points, the
    ``match``, the context ``before`` and ``after`` it, and ``base``, which is true for matches of a
    strict pattern. Strict matches that fail format validation are dropped.
    """
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    prefiltered = texts.filter(
        F.col("text").rlike("|".join(dict.fromkeys(_PREFILTER_PATTERNS.values())))
    )
    match_arrays = [
        _extract_matches(kind, patterns[kind], is_strict)
        for is_strict, patterns in ((True, _STRICT_PATTERNS), (False, _LOOSE_PATTERNS))
        for kind in PII_KINDS
    ]
    matches = prefiltered.select("key", F.inline_outer(F.concat(*match_arrays))).dropna(
        subset="kind"
    )

    match_window = Window.partitionBy("key", "kind", "base").orderBy("place")
    return (
        matches.distinct()
        .withColumn(
            "end",
            F.sum(F.col("skipped") + F.length("match")).over(match_window).cast("int"),
        )
        .withColumn("start", F.col("end") - F.length("match"))
        .filter(~F.col("base") | _passes_format_check())
        .drop("place", "skipped")
    )


def build_feature_columns() -> dict[str, Column]:
    """Build small integer features that describe a candidate's format and context."""
    match = F.col("match")
    before = F.col("before")
    after = F.col("after")

    def capped_count(pattern: str) -> Column:
        return F.least(F.regexp_count(match, F.lit(pattern)), F.lit(20))

    def capped_length(pattern: str) -> Column:
        return F.least(F.length(F.regexp_extract(match, pattern, 0)), F.lit(5))

    def has_context_word(words: tuple[str, ...]) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})")

    features = {
        **{f"is_{kind}": F.col("kind") == kind for kind in PII_KINDS},
        "passes_check": _passes_format_check(),
        "n_digits": capped_count("[0-9]"),
        "n_groups": capped_count("[0-9]++"),
        "n_colons": capped_count(":"),
        "first_group": capped_length("[0-9]++"),
        "last_group": capped_length(r"(?<![0-9])[0-9]++$"),
        "has_space": match.contains(" "),
        "has_dot": match.contains("."),
        "has_dash": match.contains("-"),
        "has_bracket": match.rlike(r"[\[(]"),
        "has_at_sign": match.contains("@"),
        "has_spelled_dot": match.rlike(_OBFUSCATED_DOT_PATTERN),
        "has_wide_hex": match.rlike(r"::|\p{XDigit}{3}:"),
        "has_dial_prefix": match.rlike(r"^\(?[+0]"),
        "has_issuer_prefix": match.rlike("^[2-6]"),
        "like_date": match.rlike(r"^(?:19|20)[0-9]{2}[ ./-]"),
        "glued_before": before.rlike(r"[\p{L}#$/_=-]\z|[0-9][.,]\z"),
        "glued_after": after.rlike(r"^[\p{L}/_%]|^[.,-][0-9]"),
        "personal_cue": has_context_word(PII_CONTEXT_WORDS),
        "impersonal_cue": has_context_word(NON_PII_CONTEXT_WORDS),
    }
    return {name: value.cast("int") for name, value in features.items()}


def luhn_remainder(number: Column) -> Column:
    """Return the Luhn sum of a string's digits modulo 10, which is 0 for a valid check digit."""
    reversed_digits = F.regexp_extract_all(F.reverse(number), F.lit("[0-9]"), 0)

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    return (
        F.aggregate(
            F.transform(reversed_digits, weight_digit), F.lit(0), lambda acc, x: acc + x
        )
        % 10
    )


def _extract_matches(kind: str, pattern: str, is_strict: bool) -> Column:
    """Extract matches in order. ``skipped`` counts the characters since the previous match."""
    text = F.col("text")

    def build_match_structs(gaps: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(text, F.lit(pattern), 0),
            lambda match, index: F.struct(
                F.lit(kind).alias("kind"),
                F.lit(is_strict).alias("base"),
                index.alias("place"),
                F.length(gaps[index]).alias("skipped"),
                match.alias("match"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(2)).alias("after"),
            ),
        )

    has_match = text.rlike(_PREFILTER_PATTERNS[kind]) & text.rlike(pattern)
    return F.when(
        has_match, let(F.split(text, pattern), build_match_structs)
    ).otherwise(F.array())


def _passes_format_check() -> Column:
    match, kind = F.col("match"), F.col("kind")
    n_digits = F.regexp_count(match, F.lit("[0-9]"))
    over_255_pattern = r"(?<![0-9])0*+(?:[0-9]{4}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])"
    return (
        F.when(kind == "ip", ~match.rlike(over_255_pattern))
        .when(kind == "card", n_digits.between(12, 19) & (luhn_remainder(match) == 0))
        .when(kind == "phone", n_digits.between(9, 15))
        .otherwise(True)
    )
