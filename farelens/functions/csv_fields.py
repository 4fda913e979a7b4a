"""SQL expressions for strict parsing of CSV lines in batch files.

Spark's CSV reader accepts stray quotes and numbers such as ``1e3``, so lines are validated with regular expressions.
A field either has no commas or quotes, or is fully quoted with inner quotes doubled. Whitespace is not trimmed.
"""

# Possessive quantifiers keep matching linear in time and constant in stack depth for input of any length.
_FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'

INTEGER_PATTERN = "-?[0-9]{1,18}"
_STORED_INTEGER_PATTERN = f"{INTEGER_PATTERN}(?:[.]0)?"
_DECIMAL_PATTERN = "-?[0-9]++(?:[.][0-9]++)?|NaN"
_TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]{1,6})?(?:[+]00:00)?"


def matches(text: str, pattern: str) -> str:
    """Return a predicate that is true if the entire text matches ``pattern``."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def split_fields(line: str, count: int) -> str:
    """Split a line into an array of fields, preserving quotes; null unless it has exactly ``count`` well-formed fields."""
    is_well_formed = matches(
        line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{count - 1}}}"
    )
    return f"""CASE
        WHEN NOT {is_well_formed} THEN NULL
        WHEN contains({line}, '"') THEN regexp_extract_all(concat({line}, ','), '({_FIELD_PATTERN}),', 1)
        ELSE split({line}, ',')
    END"""


def unquote(field: str) -> str:
    """Strip a field's enclosing quotes and unescape inner ones. Empty fields, quoted or not, become null."""
    return f"""CASE
        WHEN {field} IN ('', '""') THEN NULL
        WHEN startswith({field}, '"') THEN replace(substring({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field}
    END"""


def matches_type(text: str, dtype: str) -> str:
    """Return a predicate that is true if a non-empty field is a valid ``dtype`` value."""
    return {
        "string": "true",
        "bigint": matches(text, _STORED_INTEGER_PATTERN),
        "double": matches(text, _DECIMAL_PATTERN),
        "timestamp_ntz": f"({matches(text, _TIMESTAMP_PATTERN)} AND {cast_field(text, 'timestamp_ntz')} IS NOT NULL)",
    }[dtype]


def cast_field(text: str, dtype: str) -> str:
    """Cast a validated field to ``dtype``. A NaN double becomes null."""
    return {
        "string": text,
        "bigint": f"try_cast(substring_index({text}, '.', 1) AS BIGINT)",
        "double": f"nanvl(try_cast({text} AS DOUBLE), NULL)",
        "timestamp_ntz": f"try_cast({text} AS TIMESTAMP_NTZ)",
    }[dtype]
