"""Regex-based personal data detection: email addresses, IP addresses, card numbers and international phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa

from rowferry.llm.spans import Span, iter_matching_texts


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each kind to (prefilter, pattern, validator). To avoid quadratic rescanning of long runs of letters or digits,
# the email pattern consumes a run even when no domain follows it, and the IP pattern matches only at the start of a
# number.
_PATTERNS: dict[str, tuple[str, str, Callable[[re.Match], object]]] = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?",
        lambda match: match[1],
    ),
    "ip": (
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
    ),
    "card": (r"[0-9](?:[ -]?[0-9]){11}", r"[0-9]++(?:[ -][0-9]++)*", _is_card),
    "phone": (
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PATTERNS)


def find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """Return each text's leftmost non-overlapping matches of each kind that pass validation.

    A match that fails validation is skipped and is not searched for a shorter match.
    """
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (prefilter, pattern, is_valid) in _PATTERNS.items():
        for row, text in iter_matching_texts(texts, prefilter):
            spans[row] += [
                Span(kind, *match.span())
                for match in re.finditer(pattern, text)
                if is_valid(match)
            ]
    return spans
