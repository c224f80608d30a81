"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers.

Each kind is matched independently, left to right and without overlaps. A match that fails
validation is discarded, and its substrings are not retried. Every search runs in linear time.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
# Every identifier contains a match. The single leading character class keeps the JVM scan fast.
PREFILTER_PATTERN = (
    r"[@+0-9](?:(?<=@)[A-Za-z0-9-]|(?<=\+)[0-9]|\.[0-9]+\.[0-9]|(?:[ -]?[0-9]){15})"
)

_LOCAL_PART_CHARS = f"{ascii_letters}{digits}._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")


def find_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each identifier, ordered by kind and then by start."""
    spans = [("email", *span) for span in _find_emails(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def normalise_identifier(kind: str, written: str) -> str:
    """Return the canonical form of an identifier, prefixed with its kind."""
    return f"{kind}:{_extract_digits(written) if kind in ('card', 'phone') else written.lower()}"


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning backwards from each domain to avoid a quadratic search."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = start + 1


def _extract_digits(written: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", written)


def _is_ip(written: str) -> bool:
    octets = [octet.lstrip("0") for octet in written.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(written: str) -> bool:
    number = _extract_digits(written)
    if not 16 <= len(number) <= 19:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(luhn_doubled)) % 10 == 0


def _is_phone(written: str) -> bool:
    return 8 <= len(_extract_digits(written)) <= 15
