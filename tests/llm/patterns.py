"""Naive reference implementation of the fixed patterns in the secret and PII scanners."""

from __future__ import annotations

import re


def _extract_digits(match):
    return re.sub(r"\D", "", match[0])


def _passes_luhn(digits):
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(_extract_digits(match)) <= 19
        and _passes_luhn(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}


def reference_spans(text, patterns):
    """Return (kind, start, end) for each match that passes validation, sorted by start and then pattern order."""
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )
    return sorted(spans, key=lambda span: span[1])
