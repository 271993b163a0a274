"""Regex-based detection of structured personally identifiable information (PII)."""

import re
from collections.abc import Iterator

EMAIL = "email"
IP = "ip"
CARD = "card"
PHONE = "phone"
NAME = "name"
BASE_KINDS = (EMAIL, IP, CARD, PHONE)
# A number that matches the IP address or card pattern but fails validation.
LOOKALIKE = "lookalike"

# The suffix groups are optional so that a long run without a suffix is scanned only once,
# rather than again from every character.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9][0-9]*(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, exclusive end) for each pattern's leftmost non-overlapping matches."""
    if "@" in text:
        yield from (
            (EMAIL, *match.span()) for match in _EMAIL.finditer(text) if match[1]
        )
    if not any(digit in text for digit in "0123456789"):
        return
    for match in _IP.finditer(text):
        if match[1]:
            yield (
                IP if all(map(_is_octet, match[0].split("."))) else LOOKALIKE,
                *match.span(),
            )
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _NOT_DIGIT.sub("", match[0])) <= 19:
            yield (CARD if _passes_luhn(digits) else LOOKALIKE, *match.span())
    for match in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            yield (PHONE, *match.span())


def _is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) < 3 or (len(significant) == 3 and significant <= "255")


def _passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0
