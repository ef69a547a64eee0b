"""Rule-based detection of PII in standard formats, using regex matching followed by validation.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped without retrying.
Patterns match only at the start of a run of their leading characters, which gives the same matches in linear time.
"""

import re
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")

_EMAIL_ADDRESS = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL_HERE = re.compile(_EMAIL_ADDRESS)
_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL_ADDRESS)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_rule_spans(text: str) -> list[tuple[int, int, int]]:
    """Return all matches as sorted (start, index into ``KINDS``, exclusive end) tuples."""
    matches_by_kind = (
        _find_emails(text) if "@" in text else (),
        (
            match
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        (
            match
            for match in _CARD.finditer(text)
            if _is_card_number(_extract_digits(match[0]))
        ),
        (
            match
            for match in _PHONE.finditer(text)
            if 10 <= len(_extract_digits(match[0])) <= 15
        ),
    )
    return sorted(
        (match.start(), kind, match.end())
        for kind, matches in enumerate(matches_by_kind)
        for match in matches
    )


def _find_emails(text: str) -> Iterator[re.Match]:
    end = 0
    while match := _EMAIL_HERE.match(text, end) or _EMAIL.search(text, end):
        yield match
        end = match.end()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_octet(part: str) -> bool:
    return int(part.lstrip("0")[:4] or 0) <= 255


def _is_card_number(digits: list[int]) -> bool:
    luhn_doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + luhn_doubled_sum) % 10 == 0
