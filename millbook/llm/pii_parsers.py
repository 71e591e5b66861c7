"""Parsers that expand an anchor match into the surrounding PII span.

Each parser takes the text, the anchor's start and end offsets, and `floor`, the end of its own previous
match and the lower bound for scanning left. It returns a `ParseResult`, or None if the text does not have the
expected format. Parsers scan outwards over runs of allowed characters and never backtrack.
"""

from __future__ import annotations

import ipaddress
import string
from typing import NamedTuple

_DIGIT_CHARS = frozenset(string.digits)
_ALPHANUMERIC_CHARS = frozenset(string.ascii_letters) | _DIGIT_CHARS
_MAILBOX_CHARS = _ALPHANUMERIC_CHARS | set("._%+-")
_HOST_LABEL_CHARS = _ALPHANUMERIC_CHARS | {"-"}
_PHONE_CHARS = _DIGIT_CHARS | set(" ().-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_URL_CHARS = _ALPHANUMERIC_CHARS | set("-._~:/?#@!$&*+,;=%")
_KEY_CHARS = _ALPHANUMERIC_CHARS | set("_-")
_SECRET_CHARS = _KEY_CHARS | set("+/=.!@#$%^&*~")
_TOKEN_CHARS = _KEY_CHARS | set("+/=.~")
_MULTILINE_BASE64_CHARS = _ALPHANUMERIC_CHARS | set("+/=\r\n")
_BLANK_CHARS = frozenset(" \t")
_BLANK_AND_QUOTE_CHARS = _BLANK_CHARS | set("\"'")
_LABEL_SEPARATOR_CHARS = _BLANK_AND_QUOTE_CHARS | set(":=#.")

# URL query parameters and path segments that identify an individual.
_PERSONAL_PARAMETERS = frozenset(
    "email user username uid token access_token key api_key password session".split()
)
_PERSONAL_PATHS = ("/~", "/user/", "/users/", "/profile/")

_OBFUSCATED_DOTS = ("[dot]", "(dot)", "{dot}")
# Suffix shared by the header and footer lines of a PEM private key.
PRIVATE_KEY_MARK = "PRIVATE KEY-----"
_MAX_PEM_LINE_LENGTH = len("-----BEGIN ENCRYPTED " + PRIVATE_KEY_MARK)

# IBAN length by European country code (ISO 13616).
IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "BG": 22,
    "CH": 21,
    "CY": 28,
    "CZ": 24,
    "DE": 22,
    "DK": 18,
    "EE": 20,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "GR": 27,
    "HR": 21,
    "HU": 28,
    "IE": 22,
    "IS": 26,
    "IT": 27,
    "LI": 21,
    "LT": 20,
    "LU": 20,
    "LV": 21,
    "MC": 27,
    "MT": 31,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "RO": 24,
    "SE": 24,
    "SI": 19,
    "SK": 24,
}


class ParseResult(NamedTuple):
    """A candidate span. It is consumed even if it isn't `valid`, so no part of it is parsed again."""

    start: int
    end: int
    valid: bool = True


def _scan_right(text: str, pos: int, allowed: frozenset[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_left(text: str, pos: int, allowed: frozenset[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_dotted_parts(
    text: str, pos: int, allowed: frozenset[str], most: int | None = None
) -> tuple[int, int]:
    """Scan up to `most` dot-separated parts from `pos` and return their end offset and count."""
    end = _scan_right(text, pos, allowed)
    n_parts = int(end > pos)
    while (
        n_parts
        and n_parts != most
        and text[end : end + 1] == "."
        and text[end + 1 : end + 2] in allowed
    ):
        end = _scan_right(text, end + 1, allowed)
        n_parts = n_parts + 1
    return end, n_parts


def _find_digit_groups_end(text: str, pos: int) -> int:
    """Return the end offset of the digits starting at `pos`, allowing single spaces or hyphens as separators."""
    end = _scan_right(text, pos, _DIGIT_CHARS)
    while (
        end > pos
        and text[end : end + 1] in (" ", "-")
        and text[end + 1 : end + 2] in _DIGIT_CHARS
    ):
        end = _scan_right(text, end + 1, _DIGIT_CHARS)
    return end


def _extract_digits(substring: str) -> list[int]:
    return [int(char) for char in substring if char in _DIGIT_CHARS]


def _is_word_start(text: str, pos: int) -> bool:
    return pos == 0 or not text[pos - 1].isalnum()


def email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an email address around `@`: a mailbox on the left and a host of at least two labels on the right."""
    span_start = _scan_left(text, start, _MAILBOX_CHARS, floor)
    span_end, n_labels = _scan_dotted_parts(text, end, _HOST_LABEL_CHARS)
    return (
        ParseResult(span_start, span_end)
        if span_start < start and n_labels >= 2
        else None
    )


def spelled_email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an obfuscated email address around an anchor such as `[at]`. Dots in the host may be obfuscated too."""
    mailbox_end = _scan_left(text, start, _BLANK_CHARS, floor)
    span_start = _scan_left(text, mailbox_end, _MAILBOX_CHARS, floor)
    span_end = end
    n_labels = 0
    while (
        host := _scan_dotted_parts(
            text, _scan_right(text, end, _BLANK_CHARS), _HOST_LABEL_CHARS
        )
    )[1]:
        span_end, n_labels = host[0], n_labels + host[1]
        dot_start = _scan_right(text, span_end, _BLANK_CHARS)
        end = dot_start + len(_OBFUSCATED_DOTS[0])
        if text[dot_start:end].lower() not in _OBFUSCATED_DOTS:
            break
    return (
        ParseResult(span_start, span_end)
        if span_start < mailbox_end and n_labels >= 2
        else None
    )


def ip(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an IPv4 address anchored at a digit followed by a dot: four octets, each at most 255."""
    span_start = _scan_left(text, start, _DIGIT_CHARS, floor)
    span_end, n_parts = _scan_dotted_parts(text, span_start, _DIGIT_CHARS, most=4)
    if n_parts < 4:
        return None
    octets = [part.lstrip("0") for part in text[span_start:span_end].split(".")]
    return ParseResult(
        span_start,
        span_end,
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a payment card number from its first digit: 12 to 19 grouped digits that pass the Luhn check."""
    span_end = _find_digit_groups_end(text, start)
    digits = _extract_digits(text[start:span_end])
    checksum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return ParseResult(start, span_end, 12 <= len(digits) <= 19 and checksum % 10 == 0)


def phone(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a phone number from `+` and a digit: 9 to 15 digits, allowing spaces, parentheses, dots and hyphens."""
    span_end = _scan_left(
        text, _scan_right(text, end, _PHONE_CHARS), _PHONE_CHARS - _DIGIT_CHARS, end
    )
    return (
        ParseResult(
            start, span_end, 9 <= len(_extract_digits(text[start:span_end])) <= 15
        )
        if span_end >= end + 2
        else None
    )


def dialled_number(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a phone number after a scheme such as `tel:`: 7 to 15 digits without a country code."""
    span_start = _scan_right(text, end, _BLANK_AND_QUOTE_CHARS)
    span_end = _scan_left(
        text,
        _scan_right(text, span_start, _PHONE_CHARS),
        _PHONE_CHARS - _DIGIT_CHARS,
        span_start,
    )
    return (
        ParseResult(
            span_start,
            span_end,
            7 <= len(_extract_digits(text[span_start:span_end])) <= 15,
        )
        if _is_word_start(text, start)
        else None
    )


def ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv6 address around a colon, requiring at least three groups to exclude times and `a::b` in code.

    A preceding label's colon or a single trailing colon is treated as punctuation.
    """
    span_start, span_end = _scan_left(text, start, _IPV6_CHARS, floor), _scan_right(
        text, end, _IPV6_CHARS
    )
    if not _is_word_start(text, span_start) or (
        span_start == start and not text.startswith("::", start)
    ):
        span_start = end
    if text.endswith(":", end, span_end) and not text.endswith("::", start, span_end):
        span_end -= 1
    groups = [group for group in text[span_start:span_end].split(":") if group]
    if (
        len(groups) < 3
        or not _is_word_start(text, span_start)
        or text[span_end : span_end + 1].isalnum()
    ):
        return ParseResult(span_start, span_end, False)
    try:
        ipaddress.IPv6Address(text[span_start:span_end])
    except ValueError:
        return ParseResult(span_start, span_end, False)
    return ParseResult(span_start, span_end)


def personal_url(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a URL around `://`. It is PII only if it has user info, a personal path or an identifying parameter."""
    span_start = _scan_left(text, start, _ALPHANUMERIC_CHARS, floor)
    if span_start == start or not (
        after_scheme := text[end : _scan_right(text, end, _URL_CHARS)].rstrip(".,;:!?")
    ):
        return None
    location, _, query = after_scheme.lower().partition("?")
    param_names = {
        name
        for name, _, value in (param.partition("=") for param in query.split("&"))
        if value
    }
    is_personal = "@" in location.partition("/")[0] or any(
        path in location for path in _PERSONAL_PATHS
    )
    return ParseResult(
        span_start,
        end + len(after_scheme),
        is_personal or bool(param_names & _PERSONAL_PARAMETERS),
    )


def assigned_secret(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a secret assigned with `:` or `=` to a key such as `password`. It must be quoted or contain a digit."""
    separator_pos = _scan_right(text, end, _BLANK_AND_QUOTE_CHARS)
    if not _is_word_start(text, start) or text[
        separator_pos : separator_pos + 1
    ] not in (":", "="):
        return None
    span_start = _scan_right(text, separator_pos + 1, _BLANK_AND_QUOTE_CHARS)
    value = text[span_start : _scan_right(text, span_start, _SECRET_CHARS)].rstrip(".")
    span_end = span_start + len(value)
    is_quoted = (
        text[span_start - 1] in "\"'"
        and text[span_end : span_end + 1] == text[span_start - 1]
    )
    return ParseResult(
        span_start,
        span_end,
        len(value) >= 6 and (is_quoted or not _DIGIT_CHARS.isdisjoint(value)),
    )


def prefixed_key(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an access key: a known prefix followed by at least 16 key characters."""
    if not _is_word_start(text, start):
        return None
    span_end = _scan_right(text, end, _KEY_CHARS)
    return ParseResult(start, span_end, span_end - end >= 16)


def bearer_token(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the token after `Bearer`, requiring at least 16 characters including a digit to exclude placeholders."""
    token = text[end : _scan_right(text, end, _TOKEN_CHARS)].rstrip(".")
    return ParseResult(
        end, end + len(token), len(token) >= 16 and not _DIGIT_CHARS.isdisjoint(token)
    )


def private_key(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a PEM private key from its header through its footer, or through its Base64 body if truncated."""
    span_start = text.rfind(
        "-----BEGIN ", max(floor, end - _MAX_PEM_LINE_LENGTH), start
    )
    if span_start < 0:
        return None
    footer_start = text.find("-----", end)
    marker_pos = text.find(
        PRIVATE_KEY_MARK, footer_start, footer_start + _MAX_PEM_LINE_LENGTH
    )
    has_footer = marker_pos >= 0 and text.startswith("-----END ", footer_start)
    span_end = (
        marker_pos + len(PRIVATE_KEY_MARK)
        if has_footer
        else _scan_right(text, end, _MULTILINE_BASE64_CHARS)
    )
    content = text[end:span_end].rstrip()
    return ParseResult(
        span_start, end + len(content), any(len(line) >= 32 for line in content.split())
    )


def account_number(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an account number of 6 to 20 grouped digits after a label such as `account no`."""
    span_start = _scan_right(text, end, _LABEL_SEPARATOR_CHARS)
    span_end = _find_digit_groups_end(text, span_start)
    if span_end == span_start or not _is_word_start(text, start):
        return None
    return ParseResult(
        span_start, span_end, 6 <= len(_extract_digits(text[span_start:span_end])) <= 20
    )


def iban(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an IBAN after the label `IBAN`, consuming whole groups until 15 to 34 characters pass the mod-97 check.

    An unlabelled IBAN, anchored at a country code and a digit, must also match that country's IBAN length.
    """
    if country_length := IBAN_LENGTHS.get(text[start : end - 1]):
        span_start = start
        valid_lengths = range(country_length, country_length + 1)
    else:
        span_start = _scan_right(text, end, _LABEL_SEPARATOR_CHARS)
        valid_lengths = range(15, 35)
    if not _is_word_start(text, span_start):
        return None
    candidate, pos = "", span_start
    while (
        len(candidate) < valid_lengths[-1]
        and (span_end := _scan_right(text, pos, _ALPHANUMERIC_CHARS)) > pos
    ):
        candidate += text[pos:span_end]
        if (
            len(candidate) in valid_lengths
            and candidate[:2].isalpha()
            and candidate[2:4].isdigit()
        ):
            if (
                int(
                    "".join(
                        str(int(char, 36)) for char in candidate[4:] + candidate[:4]
                    )
                )
                % 97
                == 1
            ):
                return ParseResult(span_start, span_end)
        pos = span_end + (text[span_end : span_end + 1] == " ")
    return None
