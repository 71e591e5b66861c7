"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millbook.llm.pii import (
    find_personal_data,
    redact_personal_data,
    redact_text,
    find_pii_spans,
)
from millbook.llm.queries import BASE_PII_KINDS, personal_data
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    has_conflicting_columns,
    sort_rows,
    read_sample_rows,
    with_conflicting_columns,
)


def is_card(match):
    digits = re.sub(r"\D", "", match)[::-1]
    luhn_digits = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


PATTERNS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (r"[0-9]+(\.[0-9]+){3}", lambda match: max(map(int, match.split("."))) <= 255),
    (r"[0-9]([ -]?[0-9])+", is_card),
    (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(re.sub(r"\D", "", match)) <= 15,
    ),
]


def reference_pii_spans(text):
    spans = [
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, is_valid) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [
        (BASE_PII_KINDS[kind_index], start, end)
        for start, kind_index, end in sorted(spans)
    ]


FRAGMENTS = [
    *"a@.-+ ()_é٣07",
    "0000",
    "255",
    "256",
    "1.2",
    ".3",
    "x@y.z",
    "+1 555",
    "4111 1111",
    "4111111111111111",
]


@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
@settings(max_examples=1500, deadline=None, database=None)
def test_parsers_match_regex_reference(text):
    assert [
        span for span in find_pii_spans(text) if span.kind in BASE_PII_KINDS
    ] == reference_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Mail é.jo+x@mail.example.org.", "Mail é[EMAIL]."),
        ("10.0.0.1, 999.1.1.1.1", "[IP], 999.1.1.1.1"),
        ("a@1.2.3.4 paid 4111-1111-1111-1111", "[EMAIL] paid [CARD]"),
        ("+1 (555) 010-0199. Tel: (555) 0100-22.", "[PHONE]. Tel: [LOCAL_PHONE]."),
        ("at 2001:db8::8a2e:7334 now", "at [IPV6] now"),
        ("ftp://jo:pw@host/x, https://example.org/?a=1&token=abc.", "[URL], [URL]."),
        (
            'token = "madeupvalue" and DB_PASSWORD: made4up.',
            'token = "[SECRET]" and DB_PASSWORD: [SECRET].',
        ),
        ("AKIA" + "MADEUP" * 3, "[KEY]"),
        (
            "Account no. 12-3456-78, SSN: 000-12-3456",
            "Account no. [ACCOUNT], SSN: [ACCOUNT]",
        ),
        ("IBAN: GB82 WEST 1234 5698 7654 32 please", "IBAN: [IBAN] please"),
        (
            "Pay GB82 WEST 1234 5698 7654 32 or GB82WEST12345698765432.",
            "Pay [IBAN] or [IBAN].",
        ),
        (
            "host:2001:db8::1, IPv6:2001:db8::2, 2001:db8::7: refused",
            "host:[IPV6], IPv6:[IPV6], [IPV6]: refused",
        ),
        ("net 2001:db8:1:: and ::ffff:1:2", "net [IPV6] and [IPV6]"),
        (
            "jo [at] mail.example [dot] org. Or al(AT)example.org (dot)",
            "[SPELLED_EMAIL]. Or [SPELLED_EMAIL] (dot)",
        ),
        (
            "Authorization: Bearer made.up-4-the_test.",
            "Authorization: Bearer [BEARER_TOKEN].",
        ),
        (
            f"a -----BEGIN EC PRIVATE KEY-----\n{'MadeUp' * 9}\n-----END EC PRIVATE KEY----- b",
            "a [PRIVATE_KEY] b",
        ),
        (f"-----BEGIN PRIVATE KEY-----\n{'MadeUp' * 9}\n(cut)", "[PRIVATE_KEY]\n(cut)"),
    ],
)
def test_redaction(text, expected):
    assert redact_text(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "See https://www.example.org/licenses/LICENSE-2.0 at 10:30:15, or std::vector.",
        "The secret: patience. A token of thanks, on account 7. Hotel: 1200-1800",
        "IBAN GB00 WEST 1234 5698 7654 32 and 4111 1111 1111 1112, @you or a@b",
        "9" * 10_000 + ".1.1.1",
        "Meet (at) noon, flight DE2 or GB00WEST12345698765432. The bearer of Bearer YOUR_ACCESS_TOKEN_HERE",
        "It starts with -----BEGIN PRIVATE KEY----- and ends with -----END PRIVATE KEY-----.",
        "".join(
            anchor * 20_000
            for anchor in ("DE1", "[at] ", "Bearer ", "-----BEGIN PRIVATE KEY-----")
        ),
    ],
    ids=[
        "public",
        "cues",
        "invalid",
        "digits",
        "lookalikes",
        "key without content",
        "anchors only",
    ],
)
def test_text_without_pii_is_unchanged(text):
    assert redact_text(text) == text


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    filler = "word " * 600_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a@b.c"),
        (None, "a@b.c"),
        (50, filler + "a@b.c"),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    redacted_df = redact_personal_data(df)
    actual = redacted_df.collect()
    assert redacted_df.dtypes == df.dtypes and has_conflicting_columns(actual)
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "[EMAIL]"),
        (None, "[EMAIL]"),
        (50, filler + "[EMAIL]"),
    ]
    assert sort_rows(row[:2] for row in actual) == sort_rows(expected)
    assert (
        sorted(len(row.spans) for row in find_personal_data(df).collect())
        == [0] * len(EDGE_CASE_TEXTS) + [1] * 3
    )
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_personal_data_query_matches_reference_on_sample_corpus(spark, small_dir):
    rows_by_doc_id = {
        row.doc_id: row for row in personal_data(spark, small_dir).collect()
    }
    for doc in read_sample_rows(small_dir):
        row, spans = rows_by_doc_id[doc["doc_id"]], reference_pii_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in BASE_PII_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
