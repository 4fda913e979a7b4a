"""Brute-force reference implementations of the text operators."""

import re
from collections import Counter
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None) -> set[tuple]:
    tokens = [word.encode().lower() for word in words(text)]
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups[src] |= groups[dst]
            groups.update(dict.fromkeys(groups[dst], groups[src]))
    return {node: min(group) for node, group in groups.items()}


def similarity_components(sets: Mapping[Hashable, set], threshold_pct: int) -> dict:
    def meets_jaccard_threshold(left: set, right: set) -> bool:
        intersection_size = len(left & right)
        return 100 * intersection_size >= threshold_pct * (
            len(left) + len(right) - intersection_size
        )

    pairs = combinations([node for node in sets if sets[node]], 2)
    return components(
        sets, ((a, b) for a, b in pairs if meets_jaccard_threshold(sets[a], sets[b]))
    )


def text_counts(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def remove_duplicate_substrings(
    texts: Mapping[int, str | None], min_length: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed byte spans and the remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + min_length]
            for start in range(len(data) - min_length + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return result


def find_validated_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def compute_luhn_sum(value: str) -> int:
        reversed_digits = extract_digits(value)[::-1]
        return sum(reversed_digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and compute_luhn_sum(value) % 10 == 0,
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
