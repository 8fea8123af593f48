"""All keys, passwords, usernames and hosts in this file are fake test data."""

import random
import re

import pytest

from tests.llm.corpora import make_edge_case_rows, generate_text, table
from tests.support import to_multiset
from tierforge.llm.credentials import find_credentials

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
UNLABELLED_SECRET = "MadeUp/0" * 5
HEX = "0123456789abcdef"

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)

# Input texts paired with their expected (kind, value) findings.
CASES = [
    ("user=alice and host=db.example.org", []),
    ("pwd: sesame", []),
    (UNLABELLED_SECRET, []),
    ("user=alice\npwd: sesame", [("user", "alice"), ("password", "sesame")]),
    ("user=alice\n \r\npwd: sesame", []),
    ("[one]\nuser=alice\n[two]\npwd: sesame", []),
    ("user=alice pwd: <yours>", []),
    (f"user=alice{' ' * 200}pwd=sesame", [("user", "alice"), ("password", "sesame")]),
    (f"user=alice{' ' * 201}pwd=sesame", []),
    (
        f"😀 {FAKE_ACCESS_KEY} é {UNLABELLED_SECRET}",
        [("access", FAKE_ACCESS_KEY), ("bare_key", UNLABELLED_SECRET)],
    ),
    (f"{FAKE_ACCESS_KEY} https://example.org/a", [("access", FAKE_ACCESS_KEY)]),
    (
        "db://bob:sesame@example.org:54/x",
        [("url", "example.org:54"), ("url_password", "sesame")],
    ),
    (
        f"server: db.example token='{HEX}'",
        [("host", "db.example"), ("assign", HEX), ("hex", HEX)],
    ),
    (
        f"login=bob {HEX * 99} login=eve",
        [("user", "bob"), ("hex", HEX * 99), ("user", "eve")],
    ),
]


def find_strong_spans(text):
    spans = [
        ("assign", *match.span())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 12
    ]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 18),
        ("hex", "[0-9a-f]+", 16),
    ):
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if len(match[0]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_findings_match_reference_regexes(spark):
    rng = random.Random(11)
    fragments = [
        "Token",
        "API_KEY",
        "secret",
        "toKen",
        " ",
        ":",
        "=",
        "=",
        '"',
        "\n\n",
        "😀",
        "é",
    ]
    fragments += [
        "AKIA",
        FAKE_ACCESS_KEY[:17],
        "Z",
        HEX[:15],
        "a",
        "elevenchars",
        "user=bob",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=40))) for n in range(500)]
    rows += [
        (500, "token=secret: twelve_chars"),
        (501, f"{generate_text(rng, 60_000)} {HEX} " * 2),
    ]
    rows += [
        (502, f"{HEX} " * 20_000),
        (503, HEX),
        (503, HEX),
        (503, FAKE_ACCESS_KEY),
        (None, HEX),
    ]
    rows += make_edge_case_rows()
    actual = [
        (
            doc_id,
            *(
                (finding.kind, finding.start, finding.stop)
                for finding in findings
                if finding.strong
            ),
        )
        for doc_id, findings in find_credentials(table(spark, rows)).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, *find_strong_spans(text or "")) for doc_id, text in rows
    )


@pytest.fixture(scope="module")
def findings(spark):
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(CASES)]
    return dict(find_credentials(table(spark, rows)).collect())


@pytest.mark.parametrize("number", range(len(CASES)))
def test_weak_findings_require_complementary_match_in_scope(findings, number):
    text, expected = CASES[number]
    assert [
        (finding.kind, text[finding.value_start : finding.stop])
        for finding in findings[number]
    ] == expected


def test_strong_findings_report_linked_flag(findings):
    assert [findings[doc_id][0].linked for doc_id in (9, 10)] == [True, False]


def test_empty_input(spark):
    assert find_credentials(table(spark, [])).collect() == []
