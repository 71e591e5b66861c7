"""Detecting and redacting personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass over a text finds the anchors: at-signs, URL schemes, digits, and keywords such as
`password`. The parsers in `pii_parsers` run only at those anchors, to find the span boundaries and validate the
match. No shuffle is required.

Edge cases: a null or empty text has no spans and is unchanged by redaction. Spans of different kinds may
overlap; those with the same start offset follow the order of `KINDS`. Every row is processed in full and
independently, so duplicate rows and null ids pass through. An empty table gives an empty result, and extra
columns may have any name.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from millbook.llm import pii_parsers as parsers
from millbook.llm.corpus import sanitized_text, with_text
from millbook.llm.tasks import make_text_udf


class Detector(NamedTuple):
    kind: str
    anchors: Sequence[str]
    parse: Callable[[str, int, int, int], parsers.ParseResult | None]


class Span(NamedTuple):
    """A PII match. Offsets are 0-based code point indices, and `end` is exclusive."""

    kind: str
    start: int
    end: int


def _case_variants(*keywords: str) -> list[str]:
    return sorted(
        {
            variant
            for word in keywords
            for variant in (word, word.upper(), word.title(), word.capitalize())
        }
    )


DETECTORS = (
    Detector("email", ["@"], parsers.email),
    Detector("ip", [f"{digit}." for digit in string.digits], parsers.ip),
    Detector("card", list(string.digits), parsers.card),
    Detector("phone", [f"+{digit}" for digit in string.digits], parsers.phone),
    Detector(
        "local_phone",
        _case_variants("tel:", "fax:", "sms:", "phone:"),
        parsers.dialled_number,
    ),
    Detector("ipv6", [":"], parsers.ipv6),
    Detector("url", ["://"], parsers.personal_url),
    Detector(
        "secret",
        _case_variants(
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "api-key",
            "apiKey",
            "access_key",
            "secret_key",
        ),
        parsers.assigned_secret,
    ),
    # The published prefixes of cloud, code-hosting, chat and payment access keys.
    Detector(
        "key",
        ["AKIA", "AIza", "ghp_", "glpat-", "xoxb-", "xoxp-", "sk_live_"],
        parsers.prefixed_key,
    ),
    Detector(
        "account",
        _case_variants("account", "account no", "account number", "acct", "ssn"),
        parsers.account_number,
    ),
    Detector(
        "iban",
        _case_variants("iban")
        + [
            country + digit
            for country in parsers.IBAN_LENGTHS
            for digit in string.digits
        ],
        parsers.iban,
    ),
    Detector(
        "spelled_email", _case_variants("[at]", "(at)", "{at}"), parsers.spelled_email
    ),
    Detector("bearer_token", _case_variants("bearer "), parsers.bearer_token),
    Detector("private_key", [parsers.PRIVATE_KEY_MARK], parsers.private_key),
)
KINDS = tuple(detector.kind for detector in DETECTORS)


@cache
def _build_automaton() -> ahocorasick.Automaton:
    detectors_by_anchor = defaultdict(list)
    for i, detector in enumerate(DETECTORS):
        for anchor in detector.anchors:
            detectors_by_anchor[anchor].append(i)
    automaton = ahocorasick.Automaton()
    for anchor, detector_indices in detectors_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), detector_indices))
    automaton.make_automaton()
    return automaton


def find_pii_spans(text: str) -> list[Span]:
    """Return the PII spans sorted by start offset, keeping the leftmost non-overlapping matches of each kind."""
    min_starts, matches = [0] * len(DETECTORS), []
    for last_index, (length, detector_indices) in _build_automaton().iter(text):
        start = last_index + 1 - length
        for i in detector_indices:
            if start >= min_starts[i] and (
                result := DETECTORS[i].parse(text, start, last_index + 1, min_starts[i])
            ):
                min_starts[i] = result.end
                if result.valid:
                    matches.append((result.start, i, result.end))
    return [Span(KINDS[i], start, end) for start, i, end in sorted(matches)]


def redact_text(text: str) -> str:
    """Replace each PII span with a tag such as `[EMAIL]`. Overlapping spans are merged under the first span's tag."""
    parts, cursor = [], 0
    for kind, start, end in find_pii_spans(text):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """For each (doc_id, text) row, return doc_id and `spans`, an array of (kind, start, end)."""
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    )
    find_spans_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(
            [find_pii_spans(text) for text in texts.to_pylist()], spans_type
        ),
        "array<struct<kind: string, start: int, end: int>>",
    )
    return docs.select("doc_id", find_spans_udf(sanitized_text()).alias("spans"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace every PII span in `text` with its tag, preserving all rows and columns."""
    redact_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(
            [redact_text(text) for text in texts.to_pylist()], pa.string()
        ),
        "string",
    )
    return with_text(docs, redact_udf(sanitized_text()))
