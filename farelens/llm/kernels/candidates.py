"""Find high-confidence and candidate PII spans, and extract the features used to classify candidates."""

import math
from collections import Counter
from collections.abc import Iterator

import regex

Span = tuple[str, int, int]

PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "iban",
    "birth_date",
    "secret",
)

# Every pattern below requires one of these, so a text that does not match has no spans.
PREFILTER_PATTERN = r"[0-9@:=]|[\[(]at[\])]"

# Matches that pass validation are always redacted. (*SKIP) does not change the results, but prevents a long failed
# match from being retried at every character.
_HIGH_CONFIDENCE_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9]+)+"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Loose patterns that overlap each other and also match false positives such as order numbers, times, dates and hashes.
_CANDIDATE_PATTERNS = [
    (kind, regex.compile(pattern))
    for kind, pattern in [
        (
            "email",
            r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]+)+",
        ),
        ("ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
        ("card", r"\b[0-9](?:[ .-]?[0-9]){12,18}\b"),
        ("phone", r"(?<![\w+(])[+(]?[0-9][0-9 ()./-]{5,18}[0-9]\b"),
        ("national_id", r"\b[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}\b"),
        ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
        ("birth_date", r"\b[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}\b"),
        ("secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}"),
        ("secret", r"""[:=] ?["']?\K[\w!@#^+/-]{5,}\w"""),
    ]
]

# Context keywords that indicate each kind of PII, and keywords that indicate a non-PII number or code.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "write to", "contact", "correo", "courriel"),
    "ip": ("ip", "ipv6", "client", "address", "logged in from"),
    "card": (
        "card",
        "credit card",
        "visa",
        "mastercard",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social security", "tax id", "passport"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "birth_date": (
        "born",
        "dob",
        "date of birth",
        "birthday",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "secret": (
        "password",
        "passwd",
        "token",
        "secret",
        "api_key",
        "apikey",
        "bearer",
        "passwort",
        "contraseña",
    ),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "version",
    "commit",
    "sha",
    "checksum",
    "serial",
    "sku",
    "total",
    "ref",
)

_KEYWORD_PATTERNS = {
    kind: regex.compile(rf"(?ir)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})")
    for kind, keywords in (CONTEXT_KEYWORDS | {"harmless": NON_PII_KEYWORDS}).items()
}
_API_KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "sk-", "sk_live_", "xoxb-")
_DIGIT_GROUP = regex.compile("[0-9]+")
_CONTEXT_CHARS = 40


def find_high_confidence_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII kind that pass validation."""
    return [
        (kind, *match.span())
        for kind, pattern in _HIGH_CONFIDENCE_PATTERNS.items()
        for match in pattern.finditer(text)
        if _is_valid(kind, match[0])
    ]


def find_candidate_spans(text: str) -> list[Span]:
    """Return the deduplicated spans matched by any candidate pattern."""
    return list(
        dict.fromkeys(
            (kind, *match.span())
            for kind, pattern in _CANDIDATE_PATTERNS
            for match in pattern.finditer(text)
        )
    )


def features(text: str, span: Span) -> list[float]:
    """Build a span's feature vector from its one-hot encoded kind, its format and its surrounding context."""
    kind, start, stop = span
    before = text[max(start - _CONTEXT_CHARS, 0) : start]
    after = text[stop : stop + 2]
    return [
        *(kind == pii_kind for pii_kind in PII_KINDS),
        *_extract_format_features(text[start:stop]),
        *_extract_context_features(kind, before, after),
    ]


def _extract_format_features(value: str) -> Iterator[float]:
    groups = _DIGIT_GROUP.findall(value) or [""]
    digits = "".join(groups)
    char_counts = Counter(value)
    yield from (
        len(value),
        len(digits),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        min(map(len, groups)),
    )
    yield from (
        sum(map(predicate, value)) / len(value)
        for predicate in (str.isupper, str.islower, str.isdigit)
    )
    yield from (char_counts[char] for char in " .-/:(+")
    yield -sum(
        count * math.log2(count / len(value)) for count in char_counts.values()
    ) / len(value)
    yield set(value.lower()) <= set("0123456789abcdef:-")
    yield from (
        value.startswith("0"),
        value.startswith(_API_KEY_PREFIXES),
        "::" in value,
    )
    yield any(len(group) == 4 and group.startswith(("19", "20")) for group in groups)
    yield from (
        13 <= len(digits) <= 19 and passes_luhn(digits),
        iban_remainder(value) == 1,
    )


def _extract_context_features(kind: str, before: str, after: str) -> Iterator[float]:
    distances = [
        (
            len(before) - match.end()
            if (match := _KEYWORD_PATTERNS[category].search(before))
            else _CONTEXT_CHARS
        )
        for category in (kind, "harmless")
    ]
    yield from (*distances, distances[0] < distances[1])
    yield from (
        before.rstrip("\"' ").endswith("="),
        before.endswith(("'", '"')),
        before.endswith(("/", "#", "-", ".")),
    )
    yield after.startswith(("/", "-", ".", ":")) and after[1:].isalnum()


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    digits = "".join(_DIGIT_GROUP.findall(value))
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for card numbers."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(value: str) -> int | None:
    """Return the mod-97 checksum (1 for a valid IBAN), or None if the value is not in IBAN format."""
    normalized = value.replace(" ", "")
    if not (
        15 <= len(normalized) <= 34
        and normalized.isascii()
        and normalized.isalnum()
        and normalized[:2].isalpha()
    ):
        return None
    return (
        int("".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4]))
        % 97
    )
