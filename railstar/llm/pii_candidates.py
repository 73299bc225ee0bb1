"""High-confidence rules, candidate generation and feature extraction for PII detection."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from ipaddress import AddressValueError, IPv6Address

from railstar.llm.spans import Span

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "birth_date")

# Keywords that typically precede each PII kind, and keywords that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("contact", "correo", "courriel", "email", "mail", "write"),
    "ip": ("address", "client", "host", "ip", "login"),
    "card": ("amex", "card", "carte", "karte", "mastercard", "tarjeta", "visa"),
    "phone": (
        "call",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    "national_id": ("insurance", "security", "social", "ssn", "taxpayer"),
    "iban": ("account", "bank", "compte", "cuenta", "iban", "konto"),
    "birth_date": (
        "birth",
        "birthday",
        "born",
        "dob",
        "geboren",
        "nacimiento",
        "naissance",
    ),
}
NON_PII_KEYWORDS = (
    *(
        "build",
        "invoice",
        "isbn",
        "order",
        "part",
        "price",
        "published",
        "release",
        "serial",
    ),
    *("ticket", "timestamp", "total", "tracking", "updated", "version"),
)
CONTEXT_CHARS = 48
MAX_DIGIT_GROUPS = 7

# PII kinds that a run of digit groups can match, as (kind, min digits, max digits).
NUMERIC_KINDS = (("card", 13, 19), ("phone", 7, 15), ("national_id", 9, 9))

_DIGITS = re.compile("[0-9]+")
_GROUPS = re.compile("[0-9A-Za-z]+")
_WORDS = re.compile(r"\w+")
_PREFILTER_PATTERN = re.compile(r"[0-9@:\[({<]")
_GROUP_SEPARATOR = re.compile(r"[ ./-]|[ .-]?\(|\)[ .-]?")
_DOT = r"(?:\.| ?[\[({<]dot[\])}>] ?| dot )"
_CANDIDATE_PATTERNS = {
    "email": re.compile(
        rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+(?:@| @ | ?[\[({{<]at[\])}}>] ?)"
        rf"[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,8}}"
    ),
    "ip": re.compile(r"(?i)(?<![\w:])[0-9a-f]{0,4}(?::[0-9a-f]{0,4}){2,7}(?![\w:])"),
}
_IBAN = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})\b)")


def passes_luhn(number: str) -> bool:
    """Return whether the number passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the IBAN mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _is_ip_address(value: str) -> bool:
    if ":" not in value:
        octets = (octet.lstrip("0") for octet in value.split("."))
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    try:
        return bool(IPv6Address(value))
    except AddressValueError:
        return False


def _is_date(value: str) -> bool:
    month, day, year = sorted(map(int, _DIGITS.findall(value)))
    return 1 <= month <= 12 and day <= 31 and 1900 <= year <= 2100


_FORMAT_VALIDATORS = {
    "email": lambda value: value[-2:].isalpha(),
    "ip": _is_ip_address,
    "card": lambda value: passes_luhn(_extract_digits(value)),
    "phone": lambda value: value.count("(") == value.count(")"),
    "national_id": lambda value: "001" <= value[:3] < "900",
    "iban": lambda value: iban_remainder(value.replace(" ", "")) == 1,
    "birth_date": _is_date,
}

# Each rule is (kind, pattern, validator). A run that can't start an email or IP address is skipped
# entirely, which finds the same matches as retrying at each position but in linear time.
_HIGH_CONFIDENCE_RULES = (
    (
        "email",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda value: "@" in value,
    ),
    ("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    (
        "card",
        re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
        lambda value: 14 <= len(number := _extract_digits(value)) <= 19
        and passes_luhn(number),
    ),
    (
        "phone",
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
)


def may_contain_pii(text: str) -> bool:
    """Return whether the text contains any of the characters required for a PII pattern to match."""
    return _PREFILTER_PATTERN.search(text) is not None


def find_high_confidence_spans(text: str) -> list[Span]:
    """Find email and IPv4 addresses, valid card numbers and international phone numbers.

    The returned spans are grouped by kind.
    """
    return [
        Span(kind, *match.span())
        for kind, pattern, is_valid in _HIGH_CONFIDENCE_RULES
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def candidates(text: str) -> Iterator[Span]:
    """Yield spans that loosely match a PII format, including many overlaps and false positives."""
    for kind, pattern in _CANDIDATE_PATTERNS.items():
        yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
    for match in _IBAN.finditer(text):
        end_offsets = (group.end() for group in _GROUPS.finditer(text, *match.span(1)))
        yield from (
            Span("iban", match.start(), end)
            for end in end_offsets
            if end - match.start() >= 15
        )
    yield from _find_numeric_candidates(text)


def _find_numeric_candidates(text: str) -> Iterator[Span]:
    """Yield candidates from each run of adjacent digit groups, to find PII next to other numbers."""
    recent_groups: deque[re.Match] = deque(maxlen=MAX_DIGIT_GROUPS)
    for last_group in _DIGITS.finditer(text):
        if recent_groups and not _GROUP_SEPARATOR.fullmatch(
            text, recent_groups[0].end(), last_group.start()
        ):
            recent_groups.clear()
        recent_groups.appendleft(last_group)
        num_digits, end = 0, last_group.end()
        for num_groups, first_group in enumerate(recent_groups, 1):
            num_digits = num_digits + len(first_group[0])
            start = first_group.start()
            for kind, min_digits, max_digits in NUMERIC_KINDS:
                if min_digits <= num_digits <= max_digits:
                    has_phone_prefix = kind == "phone" and text[start - 1 : start] in (
                        "+",
                        "(",
                    )
                    yield Span(kind, start - has_phone_prefix, end)
            if num_groups == 3 and 6 <= num_digits <= 8:
                yield Span("birth_date", start, end)
            if (
                num_groups == 4
                and num_digits <= 12
                and _DIGITS.sub("", text[start:end]) == "..."
            ):
                yield Span("ip", start, end)


def features(text: str, span: Span) -> list[int]:
    """Extract small integer features describing a candidate's format and surrounding context."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    right_context = text[span.end : span.end + 2]
    digits = _extract_digits(value)
    group_lengths = list(map(len, _GROUPS.findall(value))) or [0]
    preceding_words = _WORDS.findall(left_context.lower())[::-1]

    def get_keyword_distance(keywords: tuple[str, ...]) -> int:
        return next(
            (i for i, word in enumerate(preceding_words) if word in keywords),
            CONTEXT_CHARS,
        )

    return [
        *(span.kind == kind for kind in PII_KINDS),
        _FORMAT_VALIDATORS[span.kind](value),
        len(value),
        len(digits),
        int(digits[:1] or 0),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        *map(value.count, "+( .-"),
        *map(_character_class, left_context[-2:].rjust(2) + right_context.ljust(2)),
        get_keyword_distance(CONTEXT_KEYWORDS[span.kind]),
        get_keyword_distance(NON_PII_KEYWORDS),
    ]


def _character_class(character: str) -> int:
    """Rank how likely a character is to continue a number, from 0 (whitespace) to 4 (digit)."""
    if character.isalnum():
        return 4 if character.isdigit() else 1
    return 0 if character.isspace() else 3 if character in "+-./()" else 2
