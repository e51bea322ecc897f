"""Generate synthetic examples for training the PII detector when no labelled data is available.

Each example embeds a random PII value or a hard negative in filler text. In a template, `#` is a
digit, `N` a digit from 2 to 9, `h` a hex digit, `U` an uppercase letter or digit, `b` any letter or
digit, and `w` a word. Text in braces is literal.
"""

from __future__ import annotations

import json
import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from halfstar.llm.pii_patterns import CONTEXT_KEYWORDS, NON_PII_KEYWORDS

SPAN_TYPE = "STRUCT<kind: STRING, start: INT, end: INT>"

ALPHABETS = {
    "#": string.digits,
    "N": string.digits[2:],
    "h": string.hexdigits[:16],
    "U": string.ascii_uppercase + string.digits[2:8],
    "b": string.ascii_letters + string.digits,
}

# Formats that are PII in any context. Card numbers and IBANs are generated with valid check digits.
UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "w [at] w [dot] com",
        "w(at)w.org",
        "w at w dot net",
        "w.w @ w.com",
        "wé@wü.de",
    ),
    "ip": (
        "2001:" + "hhhh:" * 6 + "hhh",
        "2a0h:hhh:hhhh::hh",
        "fe80::hhhh:hhh:hhhh:hhhh",
    ),
    "card": (
        "4" + "#" * 15,
        "5###.####.####.####",
        "4### #### #### ####",
        "37##-######-#####",
    ),
    "phone": (
        *(
            "(N##) ###-####",
            "N##-###-####",
            "N##.###.####",
            "+1 (###) ###-####",
            "1-8##-###-####",
        ),
        *("+N# ### ### ####", "0N# ########", "0N ## ## ## ##", "(0N#) #### ####"),
    ),
    "ssn": ("1##-N#-N###", "4##-N#-###N", "5##-#N-#N##"),
    "iban": (
        "DE" + "#" * 20,
        "GB## WEST #### #### #### ##",
        "FR## " + "#### " * 5 + "###",
    ),
    "secret": (
        "AKIA" + "U" * 16,
        "{ghp_}" + "b" * 36,
        "sk-" + "b" * 32,
        "AIza" + "b" * 35,
    ),
}

# Formats that are PII only when preceded by a context keyword for their kind.
AMBIGUOUS_TEMPLATES = {
    "card": ("#" * 16, "#" * 13, "#### #### #### ####"),
    "phone": ("N#########", "N##-####", "N## ### ####"),
    "ssn": ("#########", "### ## ####"),
    "iban": ("AB" + "#" * 18,),
    "secret": ("h" * 40, "h" * 32, "b" * 28),
}

ASSIGNMENT_PREFIXES = (
    "password=",
    "password: ",
    'token = "',
    "API_KEY=",
    '"secret": "',
    "pwd='",
)
PASSWORD_TEMPLATES = ("h" * 18, "h" * 40, "b" * 12, "w##!", "wU#w")
PLACEHOLDERS = ("********", "<w>", "$w", "None", "true", "your_w", "os.w()")

NON_PII_TEMPLATES = (
    *(
        "20##-0N-1#",
        "1#.0N.19##",
        "1#/0N/20##",
        "19##-20##",
        "19## 19## 20##",
        "1#:3#:4#",
        "N##",
    ),
    *(
        "N# ### ###",
        "N## ### ### ###",
        "N#.######",
        "N###",
        "N####",
        "##.##.##",
        "###-###",
    ),
    *(
        "978-N-##-######-#",
        "978##########",
        "N###-N###",
        "## ## ##",
        "w at w.com",
        "abc::def",
    ),
    *(
        "w_w_w_w_w_w",
        "w/w/w-w/w/w/w",
        "wwwwww",
        "w-w-w-w-w-w-20##",
        "N#.N#.1##.N#",
        "(19##)",
    ),
    "hhhhhhhh-hhhh-hhhh-hhhh-hhhhhhhhhhhh",
)
NON_PII_CONTEXTS = (
    ("example.org/item/", ""),
    ("#", ""),
    ("$", ""),
    ("", " bytes"),
    ("A7-", "-X"),
)


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 4000, seed: int = 1
) -> DataFrame:
    """Generate labelled `(text, spans)` rows, deterministically for a given seed."""
    rng = Random(seed)
    examples_json = json.dumps([_generate_example(rng) for _ in range(n_examples)])
    schema = f"ARRAY<STRUCT<text: STRING, spans: ARRAY<{SPAN_TYPE}>>>"
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(examples_json), schema))
    )


def _generate_example(rng: Random) -> dict:
    kind, prefix, value, suffix = _generate_item(rng)
    prefix = (
        _fill_template(rng, rng.choice(["", "w w w ", "w, w. ", "w #### ", "w | "]))
        + prefix
    )
    suffix += _fill_template(rng, rng.choice(["", " w w", ". w", ", w", "!! w", "\nw"]))
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
        if kind
        else []
    )
    return {"text": prefix + value + suffix, "spans": spans}


def _generate_item(rng: Random) -> tuple[str | None, str, str, str]:
    """Return a random `(kind, prefix, value, suffix)`, where `kind` is None for non-PII values."""

    def sample_keyword_prefix(keywords: str) -> str:
        return rng.choice(keywords.split("|")) + rng.choice(
            [" ", ": ", " number ", " is "]
        )

    draw = rng.random()
    if draw < 0.35:
        kind, template = rng.choice(
            [
                (k, t)
                for k, templates in UNAMBIGUOUS_TEMPLATES.items()
                for t in templates
            ]
        )
        while not _has_valid_check_digits(kind, value := _fill_template(rng, template)):
            continue
        return (
            kind,
            rng.choice(["", "", sample_keyword_prefix(CONTEXT_KEYWORDS[kind])]),
            value,
            "",
        )
    if draw < 0.65:
        kind, template = rng.choice(
            [(k, t) for k, templates in AMBIGUOUS_TEMPLATES.items() for t in templates]
        )
        if rng.random() < 0.4:
            return (
                kind,
                sample_keyword_prefix(CONTEXT_KEYWORDS[kind]),
                _fill_template(rng, template),
                "",
            )
        prefix, suffix = rng.choice(
            [("", ""), (sample_keyword_prefix(NON_PII_KEYWORDS), "")] * 4
            + [*NON_PII_CONTEXTS]
        )
        return None, prefix, _fill_template(rng, template), suffix
    if draw < 0.75:
        kind, templates = rng.choice(
            [("secret", PASSWORD_TEMPLATES), (None, PLACEHOLDERS)]
        )
        prefix = rng.choice(ASSIGNMENT_PREFIXES)
        return (
            kind,
            prefix,
            _fill_template(rng, rng.choice(templates)),
            prefix[-1].strip(" ="),
        )
    prefix = rng.choice(["", "", sample_keyword_prefix(NON_PII_KEYWORDS)])
    return None, prefix, _fill_template(rng, rng.choice(NON_PII_TEMPLATES)), ""


def _fill_template(rng: Random, template: str) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[0] == "w":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        return match[1] or rng.choice(ALPHABETS[match[0]])

    return re.sub(r"\{(.+?)\}|[#NhUbw]", expand_placeholder, template)


def _has_valid_check_digits(kind: str, value: str) -> bool:
    digits = [int(char, 36) for char in value if char.isascii() and char.isalnum()]
    if kind == "card":
        return (
            sum(digits[::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        ) % 10 == 0
    return kind != "iban" or int("".join(map(str, digits[4:] + digits[:4]))) % 97 == 1
