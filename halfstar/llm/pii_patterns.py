"""Strict patterns, candidate patterns and match features for PII detection.

Quantifiers are possessive and anchored to the start of a run, so no input causes deep recursion or
quadratic backtracking in Java's regex engine. The SQL expressions refer to a match named `m`.
"""

from __future__ import annotations

from typing import NamedTuple

from halfstar.llm.spans import let, quoted

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")


class Pattern(NamedTuple):
    """A PII regex with a cheap prefilter (`sign`) and a SQL predicate to validate matches (`check`).

    Only texts that match the prefilter are searched, so it must accept every text that `pattern`
    matches.
    """

    kind: str
    sign: str
    pattern: str
    check: str = "true"


def _rlike_sql(value: str, pattern: str) -> str:
    return f"{value} RLIKE {quoted(pattern)}"


def _count_chars_sql(char_class: str) -> str:
    return f"length(regexp_replace(m.value, '[^{char_class}]+', ''))"


def _case_by_kind_sql(cases: dict[str, str]) -> str:
    return (
        "CASE m.kind "
        + " ".join(f"WHEN '{kind}' THEN {sql}" for kind, sql in cases.items())
        + " END"
    )


N_DIGITS = _count_chars_sql("0-9")
PASSES_LUHN = let(
    "aggregate(transform(digits, (d, i) -> int(if(i % 2 = 0, d, translate(d, '123456789', "
    "'246813579')))), 0, (total, d) -> total + d) % 10 = 0",
    digits="regexp_extract_all(reverse(m.value), '[0-9]', 0)",
)
PASSES_MOD_97 = (
    "aggregate(regexp_extract_all(concat(substring(m.value, 5), left(m.value, 4)), '[0-9A-Z]', 0), "
    "0, (rest, sign) -> int(concat(rest, conv(sign, 36, 10))) % 97) = 1"
)
HAS_VALID_OCTETS = (
    "forall(split(m.value, '[.]'), part -> nvl(try_cast(part AS INT), 256) <= 255)"
)
IS_CARD_NUMBER = f"{N_DIGITS} BETWEEN 12 AND 19 AND {PASSES_LUHN}"

DIGIT, AT, ASSIGNMENT = "[0-9]", "@", "[:=]"

# Validated matches of these patterns are always treated as PII.
STRICT_PATTERNS = (
    Pattern(
        "email",
        AT,
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Pattern(
        "ip", DIGIT, r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", HAS_VALID_OCTETS
    ),
    Pattern("card", DIGIT, r"[0-9](?:[ -]?[0-9])++", IS_CARD_NUMBER),
    Pattern("phone", DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", f"{N_DIGITS} BETWEEN 9 AND 15"),
)

_FIRST_DIGIT = r"[0-9](?<![0-9A-Za-z][0-9])"
_SPELLED_AT = r"(?: ?[\[(](?i:at)[\])] ?| (?i:at) | ?@ ?)"
_SPELLED_DOT = r"(?: ?[\[(](?i:dot)[\])] ?| (?i:dot) |\.)"
_LONG_RUN = r"(?<![\w+/-])(?=[\w+/-]{20})"
_ASSIGNMENT_OPERATOR = r"[:=] ?[\"']?"
_SECRET_NAME = r"(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)"

# Prefixes of common access key formats.
_KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-|sk[-_])"

# These generate candidates for the model to score. They may overlap strict matches and each other.
CANDIDATE_PATTERNS = (
    Pattern(
        "email",
        r"@|[ \[(](?i:at)[ \])]",
        rf"(?<![\p{{L}}0-9._%+-])[\p{{L}}0-9._%+-]++{_SPELLED_AT}"
        rf"[\p{{L}}0-9-]++(?:{_SPELLED_DOT}[\p{{L}}0-9-]++){{1,6}}",
    ),
    Pattern(
        "ip",
        ASSIGNMENT,
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
    ),
    Pattern("card", DIGIT, _FIRST_DIGIT + r"[0-9]{11,18}(?![0-9A-Za-z])"),
    Pattern(
        "card",
        DIGIT,
        _FIRST_DIGIT + r"\d{3}([ .-])(?:(?:\d{4}\1){2}\d{4}|\d{6}\1\d{4,5})\b",
    ),
    Pattern(
        "phone",
        DIGIT,
        r"(?=[+(0-9])(?<![\w+])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)"
        r"[0-9]{3}[ .-]?[0-9]{4}\b",
    ),
    Pattern(
        "phone",
        DIGIT,
        r"[+(0-9](?<![\w+][+(0-9])[0-9]{1,4}\)?(?:[ ./-]?[0-9]{2,8}+){1,4}\b",
    ),
    Pattern("ssn", DIGIT, _FIRST_DIGIT + r"[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}\b"),
    Pattern(
        "iban",
        DIGIT,
        r"[A-Z](?<!\w[A-Z])[A-Z]\d\d(?: ?[\dA-Z]{4}){2,7}(?: ?[\dA-Z]{1,3})?\b",
    ),
    Pattern(
        "secret",
        ASSIGNMENT,
        rf"(?<={_ASSIGNMENT_OPERATOR})(?<={_SECRET_NAME}[\"']? ?{_ASSIGNMENT_OPERATOR})[^\s\"',;]{{4,}}+",
    ),
    Pattern("secret", _LONG_RUN, _LONG_RUN + r"[\w+/-]++={0,2}"),
)

# Context keywords for each PII kind, followed by keywords that indicate a non-PII number or code.
CONTEXT_KEYWORDS = {
    "email": "mail|contact|write|reach|correo",
    "ip": "ip|ipv6|host|server|address|client",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "ssn": "ssn|social security",
    "iban": "iban|account|konto|compte|cuenta",
    "secret": "password|passwd|pwd|secret|token|key|apikey|bearer",
}
NON_PII_KEYWORDS = (
    "order|invoice|isbn|issn|ean|sku|serial|tracking|ticket|reference|version|build|commit|sha1|"
    "sha256|md5|checksum|total|price|population|timestamp|date|part|model|page|pages"
)


def _preceded_by_keyword_sql(keywords: str) -> str:
    """Return a SQL predicate for a keyword preceding the match, with at most two words between."""
    return _rlike_sql(
        "m.before", rf"(?iu)(?<!\p{{L}})(?:{keywords})(?:\W+\p{{L}}+){{0,2}}\W*$"
    )


FORMAT_FEATURES = {
    **{f"is_{kind}": f"m.kind = '{kind}'" for kind in KINDS},
    "length": "length(m.value)",
    "n_digits": N_DIGITS,
    "digit_share": f"{N_DIGITS} / length(m.value)",
    "upper_share": f"{_count_chars_sql('A-Z')} / length(m.value)",
    "separator_share": f"{_count_chars_sql(' _./:-')} / length(m.value)",
    "n_numbers": "regexp_count(m.value, '[0-9]+')",
    "is_bracketed": _rlike_sql("m.value", r"[\[(]"),
    "is_date": _rlike_sql(
        "m.value", r"^(?:[12]\d{3}(?:[ ./-]\d\d?){2}\b|(?:\d\d?[./-]){2}\d{2,4}\b)"
    ),
    "is_amount": _rlike_sql("m.value", r"^(?:[1-9]\d{0,2}(?:[ .]\d{3})++|\d+\.\d+)$"),
    "is_years": _rlike_sql("m.value", r"^(?:(?:1\d|20)\d\d[ /-]?)++$"),
    "is_placeholder": _rlike_sql(
        "m.value", r"(?i)^(?:[*x]+$|[<$%{]|your|none|null|true|[\w.]++[(\[])"
    ),
    "is_well_formed": _case_by_kind_sql(
        {
            "email": _rlike_sql("m.value", r"(?i)(?:@|[\[(]at[\])]| dot ).*\p{L}{2}$"),
            "ip": _rlike_sql("m.value", r"^\w{4}:(?:(?:\w+:){6}|(?:\w+:){0,5}:)"),
            "card": f"{_rlike_sql('m.value', '^[2-6]')} AND {PASSES_LUHN}",
            "phone": f"{N_DIGITS} BETWEEN 9 AND 15 AND "
            + _rlike_sql(
                "m.value",
                r"^(?:\+|\(\d+\)|0\d++\D|(?:1[ .-])?[2-9]\d\d([.-])\d{3}\1\d{4}$)",
            ),
            "ssn": _rlike_sql("m.value", r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
            "iban": PASSES_MOD_97,
            "secret": _rlike_sql("m.value", rf"^{_KEY_PREFIX}.*[0-9A-Z]"),
        }
    ),
}
CONTEXT_FEATURES = {
    "is_announced": _case_by_kind_sql(
        {
            kind: _preceded_by_keyword_sql(keywords)
            for kind, keywords in CONTEXT_KEYWORDS.items()
        }
    ),
    "is_announced_harmless": _preceded_by_keyword_sql(NON_PII_KEYWORDS),
    "is_assigned": _rlike_sql("m.before", f"{_ASSIGNMENT_OPERATOR}$"),
    "ends_code": _rlike_sql("m.before", r"(?:\w[/.-]|[#$€£])$"),
    "begins_code": _rlike_sql("m.after", r"^[/.-]\w"),
    "has_unit": _rlike_sql(
        "m.after", r"(?i)^ ?(?:%(?!%)|€|(?:usd|eur|km|kg|ms|bytes|people)\b)"
    ),
}
FEATURES = FORMAT_FEATURES | CONTEXT_FEATURES
