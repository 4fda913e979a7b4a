"""Synthetic training data for the default detector: PII examples and similar-looking hard negatives.

Every value is randomly generated from a template. No real personal data is used.
"""

import random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from farelens.llm.kernels.candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    Span,
    iban_remainder,
)

# Each placeholder in a template is replaced with one random character from its alphabet.
_PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "%": "23456789",
    "~": "0123456789abcdef",
    "<": ascii_lowercase,
    "^": ascii_uppercase + "234567",
    "*": ascii_letters + digits,
}

# Templates labeled as PII unless a preceding keyword indicates otherwise.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "<<<<.<<<<< [at] <<<<<< [dot] com",
        "<<<<<##(at)<<<<<.org",
        "<<<<<< (at) <<<< (dot) <<",
    ],
    "ip": [
        "2~~~:~~~:~~~~:~~~~:~~~~:~~~:~~~~:~~~~",
        "2001:~~~::~~~~:~~",
        "fe80::~~~~:~~~:~~~~:~~~~",
    ],
    "card": [
        "4### #### #### ####",
        "5###-####-####-####",
        "4###.####.####.####",
        "37## ###### #####",
    ],
    "phone": [
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "0% ## ## ## ##",
        "0%# #### ####",
        "0%##/#######",
    ],
    "national_id": ["###-##-####"],
    "iban": [
        "DE00 #### #### #### #### ##",
        "ES00####################",
        "GB00 ^^^^ #### #### #### ##",
    ],
    "secret": [
        "AKIA" + "^" * 16,
        "ghp_" + "*" * 36,
        "sk-" + "*" * 32,
        "sk_live_" + "*" * 24,
        "AIza" + "*" * 35,
    ],
}

# Templates labeled as PII only when preceded by a matching context keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": ["#" * 16, "#" * 15, "4" + "#" * 12],
    "phone": ["%#########", "%##-####", "%## ### ###", "0%#########"],
    "national_id": ["#########", "### ## ####"],
    "birth_date": ["19##-0%-1#", "1#.0%.19##", "0%/2#/200#", "20##-0%-2#"],
    "secret": [
        "~" * 40,
        "~" * 32,
        "~" * 18,
        "~" * 64,
        "^" * 24,
        "*" * 24,
        "*" * 12,
        "<<<<<<##",
        "<<<<<<<<<",
    ],
}

_NON_PII_TEMPLATES = [
    *(
        "1#:2#",
        "0#:3#:4#",
        "2#:1#:5#",
        "19##-20##",
        "19## - 19##",
        "20##-0%-1# 1#",
        "%.##.##",
        "%.#.####",
        "#.######",
    ),
    *(
        "% ### ###",
        "##.###.###",
        "%###.##",
        "978-#-###-#####-#",
        "978##########",
        "## ## ##",
        "# # # # # #",
        "###-###",
    ),
    *(
        "~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~",
        "<<<<<<_<<<<<_v#_20##",
        "<<<<<-<<<<<<-<<<-20##",
        "AB##########",
    ),
    *(
        "https://<<<<<<.org/<<<</########",
        "<<<<<: <<<<<<<<",
        "<<<<=<<<<<<<",
        "<<<<<: *<<<<<<<<<<",
        "<<<<::<<<",
    ),
]

_KEYWORD_DELIMITERS = [
    ("", " "),
    ("", ": "),
    ("", " is "),
    ("", " number "),
    ("", "="),
    ("", " = "),
    ('"', ' = "'),
    ('"', '": "'),
]
_ENDINGS = ["", "", "", ".", ",", ";", "!!", ")", " |", "\n"]


def generate_synthetic_examples(
    count: int = 6_000, seed: int = 42
) -> list[tuple[str, set[Span]]]:
    """Generate ``(text, spans)`` examples containing one value each. ``spans`` is empty for non-PII values."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: random.Random) -> tuple[str, set[Span]]:
    templates_by_kind = rng.choice(
        [
            _UNAMBIGUOUS_TEMPLATES,
            _AMBIGUOUS_TEMPLATES,
            _AMBIGUOUS_TEMPLATES,
            {None: _NON_PII_TEMPLATES},
        ]
    )
    kind, template = rng.choice(
        [
            (kind, template)
            for kind, templates in templates_by_kind.items()
            for template in templates
        ]
    )
    value = "".join(
        rng.choice(_PLACEHOLDER_ALPHABETS.get(char, char)) for char in template
    )
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    keywords = rng.choice(
        [
            CONTEXT_KEYWORDS.get(kind),
            CONTEXT_KEYWORDS.get(kind),
            None,
            None,
            NON_PII_KEYWORDS,
        ]
    )
    closing_quote, separator = rng.choice(_KEYWORD_DELIMITERS) if keywords else ("", "")
    keyword = (
        rng.choice([str.lower, str.title, str.upper])(rng.choice(keywords))
        if keywords
        else ""
    )
    prefix = f"{_generate_filler_text(rng)}{rng.choice(_ENDINGS)} {keyword}{separator}"
    text = f"{prefix}{value}{closing_quote}{rng.choice(_ENDINGS)} {_generate_filler_text(rng)}"
    if templates_by_kind is _UNAMBIGUOUS_TEMPLATES:
        is_pii = keywords is not NON_PII_KEYWORDS or kind not in (
            "card",
            "phone",
            "national_id",
        )
    else:
        is_pii = keywords not in (None, NON_PII_KEYWORDS)
    return text, {(kind, len(prefix), len(prefix) + len(value))} if is_pii else set()


def _generate_filler_text(rng: random.Random) -> str:
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(rng.randint(0, 7))
    )
