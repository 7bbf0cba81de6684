"""Parsers that expand an anchor into a candidate PII span, and validators for those candidates.

A parser takes the text, the anchor's start offset, and `floor`, the minimum allowed start offset
(the end of the previous candidate of the same kind). It returns the candidate's bounds, or None.
"""

import ipaddress
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from string import ascii_letters, digits, hexdigits

Bounds = tuple[int, int]
Parser = Callable[[str, int, int], Bounds | None]

# Characters allowed before the "@" in an email address.
EMAIL_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"

# Keywords that precede an identifier, and street name suffixes.
ACCOUNT_KEYWORDS = (
    "account",
    "acct",
    "a/c",
    "konto",
    "compte",
    "cuenta",
    "passport",
    "routing",
)
SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
)
STREET_SUFFIXES = (
    "street",
    "st.",
    "avenue",
    "ave.",
    "road",
    "rd.",
    "boulevard",
    "blvd.",
    "lane",
)

# Maximum distance from the start of a street address to its suffix.
STREET_LOOKBACK_CHARS = 80


@dataclass(frozen=True)
class PiiKind:
    """A PII category with its lowercase trigger strings (`anchors`), parser and validator.

    A candidate may fail validation only because the match extends into an adjacent number.
    `salvage` then returns its valid subspans, which are reported as `adjoining_<name>`.
    """

    name: str
    anchors: tuple[str, ...]
    parse: Parser
    is_valid: Callable[[str], bool] = bool
    salvage: Callable[[str], Iterable[Bounds]] = lambda candidate: ()


def _make_forward_parser(pattern: str) -> Parser:
    """Build a parser that matches at the anchor. A capture group, if present, defines the span."""
    compiled = re.compile(pattern, re.ASCII)

    def parse(text: str, anchor: int, floor: int) -> Bounds | None:
        match = compiled.match(text, anchor)
        return match and match.span(match.lastindex or 0)

    return parse


def _make_bidirectional_parser(prefix_chars: str, pattern: str) -> Parser:
    """Build a parser that matches at the anchor and extends left over one or more `prefix_chars`."""
    parse_forward = _make_forward_parser(pattern)
    allowed_chars = frozenset(prefix_chars)

    def parse(text: str, anchor: int, floor: int) -> Bounds | None:
        start = anchor
        while start > floor and text[start - 1] in allowed_chars:
            start -= 1
        forward_bounds = parse_forward(text, anchor, floor) if start < anchor else None
        return forward_bounds and (start, forward_bounds[1])

    return parse


def _regex_alternation(words: tuple[str, ...]) -> str:
    return f"(?i:{'|'.join(map(re.escape, words))})"


_parse_street_suffix = _make_forward_parser(
    rf" {_regex_alternation(STREET_SUFFIXES)}(?![A-Za-z])"
)
_STREET_PREFIX_PATTERN = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z0-9][\w'.-]*){1,4}\Z"
)


def _parse_street_address(text: str, anchor: int, floor: int) -> Bounds | None:
    suffix_bounds = _parse_street_suffix(text, anchor, floor)
    prefix_match = suffix_bounds and _STREET_PREFIX_PATTERN.search(
        text, max(floor, anchor - STREET_LOOKBACK_CHARS), anchor
    )
    return prefix_match and (prefix_match.start(), suffix_bounds[1])


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in digits]


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len([group for group in value.split(":") if group]) >= 3


def _is_card(value: str) -> bool:
    reversed_digits = _extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


def _find_card_spans(run: str) -> Iterable[Bounds]:
    matches = re.finditer(r"\b(?:[0-9]{13,19}|[3-6][0-9]{3}(?:[ -][0-9]{4}){3})\b", run)
    return (match.span() for match in matches if _is_card(match[0]))


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _find_leading_phone(run: str) -> Iterable[Bounds]:
    match = re.match(r"\+(?:[^0-9]*+[0-9]){9,15}(?=\.? )", run)
    return [match.span()] if match else []


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


PII_KINDS = (
    PiiKind(
        "email",
        ("@",),
        _make_bidirectional_parser(
            EMAIL_LOCAL_PART_CHARS, r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
        ),
    ),
    PiiKind(
        "ip",
        tuple(f".{digit}" for digit in digits),
        _make_bidirectional_parser(digits, r"(?:\.[0-9]+){3}"),
        _is_ipv4,
    ),
    PiiKind(
        "card",
        tuple(digits),
        _make_forward_parser(r"[0-9](?:[ -]?[0-9])+"),
        _is_card,
        _find_card_spans,
    ),
    PiiKind(
        "phone",
        ("+",),
        _make_forward_parser(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        _find_leading_phone,
    ),
    PiiKind(
        "spelt_email",
        ("[at]", "(at)", " [at]", " (at)"),
        _make_bidirectional_parser(
            EMAIL_LOCAL_PART_CHARS,
            r"(?i) ?[\[(]at[\])] ?[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]+)+",
        ),
    ),
    PiiKind(
        "ipv6",
        (":",),
        _make_bidirectional_parser(hexdigits, r"(?:::?[0-9A-Fa-f]{1,4}){2,7}(?!\w)"),
        _is_ipv6,
    ),
    PiiKind("url_login", ("://",), _make_forward_parser(r"://([^\s/?#@]+)@[\w\[]")),
    PiiKind(
        "dialled",
        ("tel:", "sms:"),
        _make_forward_parser(r"\b\w{3}:(\+?[0-9][0-9().-]{5,18}[0-9])\b"),
    ),
    PiiKind(
        "street",
        tuple(f" {suffix}" for suffix in STREET_SUFFIXES),
        _parse_street_address,
    ),
    PiiKind(
        "iban",
        ("iban",),
        _make_forward_parser(
            r"\w{4}\W{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]\w{0,2})?)\b"
        ),
        _is_iban,
    ),
    PiiKind(
        "ssn",
        ("ssn", "social security"),
        _make_forward_parser(r"\b[^0-9\n]{3,30}([0-9]{3}-[0-9]{2}-[0-9]{4})\b"),
        _is_social_security_number,
    ),
    PiiKind(
        "account",
        ACCOUNT_KEYWORDS,
        _make_forward_parser(
            rf"\b{_regex_alternation(ACCOUNT_KEYWORDS)}(?i: ?(?:number|nummer|no\.?|nr\.?))?[ :#]{{1,3}}"
            r"([A-Z]{0,3}[0-9][0-9-]{4,24}[0-9])\b"
        ),
        lambda value: len(_extract_digits(value)) >= 6,
    ),
    PiiKind(
        "secret",
        SECRET_KEYWORDS,
        _make_forward_parser(
            rf"""{_regex_alternation(SECRET_KEYWORDS)}["']? ?[=:] ?["']?([^\s"']{{8,}})"""
        ),
        lambda value: bool(_extract_digits(value)),
    ),
)
