"""Tests for secret scanning. All passwords, keys and tokens in this file are fake."""

import random
from functools import cache
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm.guess_cost import (
    SEGMENT_PENALTY_BITS,
    GuessCostEstimator,
    brute_force_bits,
)
from hearthline.llm.jobs import secret_findings
from hearthline.llm.secret_scan import (
    build_guess_estimator,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMA, prose

GUESSER = GuessCostEstimator(["horse", "battery"])
HEX = "9f86d081884c7d659a2feaa0c55ad015"


def found(text):
    return [
        (span.kind, text[span.start : span.end]) for span in find_secrets(text, GUESSER)
    ]


@pytest.mark.parametrize(
    "parts",
    [
        [("word", "H0rse"), ("date", "1987-06-25")],
        [("walk", "qwertyuiop"), ("repeat", "x7x7x7x7x7x7"), ("word", "battery")],
        [("word", "P@ssw0rd"), ("brute force", "z8Kq"), ("walk", "abcdefg")],
        [("walk", "1qazxsw2")],
        [("brute force", "Zk8q0Vw3")],
        [],
    ],
)
def test_detects_common_password_patterns(parts):
    value = "".join(text for _, text in parts)
    assert [
        (segment.pattern, value[segment.start : segment.end])
        for segment in GUESSER.segment(value)
    ] == parts


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["horse", "Key", "2019", "0101", "asdf", "aa", "ab", "_", "7", "Q", "é"]
        ),
        max_size=6,
    ).map("".join)
)
def test_segmentation_has_minimum_guess_cost(value):
    matches = list(GUESSER.matches(value))

    @cache
    def min_cost(start):
        brute_force = [
            (end, (end - start) * brute_force_bits(value))
            for end in range(start + 1, len(value) + 1)
        ]
        candidates = brute_force + [
            (match.end, match.bits) for match in matches if match.start == start
        ]
        return min(
            (SEGMENT_PENALTY_BITS + bits + min_cost(end) for end, bits in candidates),
            default=0,
        )

    assert GUESSER.bits(value) == pytest.approx(min_cost(0))


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            f'😀 API_Key" = "{HEX}"',
            [("assign", HEX), ("hex", HEX), ("credential", HEX)],
        ),
        ("password: changeme", [("assign", "changeme")]),
        (
            "token=your_api_key_here secret=xxxxxxxxxxxx",
            [("assign", "your_api_key_here"), ("assign", "xxxxxxxxxxxx")],
        ),
        ("secret=token=a", []),
        (f"AKIA{'Q7' * 6} AKIA{'Q' * 11} {HEX[1:]}", [("access", f"AKIA{'Q7' * 6}")]),
        ("pwd = 'Zk8!q 0Vw3'", [("credential", "Zk8!q 0Vw3")]),
        ("My password is Zk8q0Vw3.", [("credential", "Zk8q0Vw3")]),
        (
            "db://anna:Zk8q0Vw3@host --token Zk8q0Vw4",
            [("credential", "Zk8q0Vw3"), ("credential", "Zk8q0Vw4")],
        ),
        ("Authorization: Bearer Zk8q0Vw3.x", [("credential", "Zk8q0Vw3.x")]),
        (
            "pwd=${DB_PASSWORD} pwd: <fill-this-in> pwd = read_vault() The password is unbreakable",
            [],
        ),
        ("paſſword=abcdefghij toKen=abcdefghij Zk8q0Vw3", []),
    ],
)
def test_detects_expected_secrets(frame, text, expected):
    assert found(text) == expected
    assert scan_secrets(
        frame(SCHEMA, [(1, text)]), GUESSER
    ).first().secrets == find_secrets(text, GUESSER)


def test_findings_start_assignment_spans_at_key_name(spark, frame, tmp_path):
    cases = [
        (
            f'😀 API_Key" = "{HEX}"',
            (1, 0, 1),
            "assign:2:46,hex:14:46",
            "assign:2:46,hex:14:46,credential:14:46",
        ),
        (
            f"token=AKIA{'A' * 12}",
            (1, 1, 0),
            "assign:0:22,access:6:22",
            "assign:0:22,access:6:22",
        ),
        ("pwd=token=Zk8q0Vw3", (1, 0, 0), "assign:4:18", "assign:4:18,credential:4:18"),
        ("secret=abcdefg", (0, 0, 0), "", ""),
        (None, (0, 0, 0), "", ""),
    ]
    frame(SCHEMA, list(enumerate(text for text, *_ in cases))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(secret_findings(spark, str(tmp_path)).collect()) == [
        (doc_id, *counts, sha256(base_spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, base_spans, spans) in enumerate(cases)
    ]


def test_guess_cost_does_not_truncate_long_values():
    suffix = "".join(random.Random(0).choices("ghjkmnpqXZ249", k=30))
    assert [kind for kind, _ in found(f"pwd={'x' * 20_000}")] == []
    assert [kind for kind, _ in found(f"pwd={'x' * 20_000}{suffix}")] == ["credential"]


def test_frequent_corpus_words_have_low_guess_cost(frame):
    estimator = build_guess_estimator(
        frame(
            SCHEMA, [(1, "Quizzical, quizzical. vexjumbo"), *enumerate(EDGE_CASE_TEXTS)]
        )
    )
    assert estimator.bits("quizzical") < 20 < 30 < estimator.bits("vexjumbo")


def test_redaction_removes_all_secrets_and_preserves_other_data(frame):
    long_text = prose(1, 30_000)
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one")]
    documents = frame(
        SCHEMA,
        [
            *clean_rows,
            (None, f'é token = "{HEX}" and {HEX}'),
            (9, f"{long_text} pwd=Zk8q0Vw3"),
        ],
    )
    redacted = redact_secrets(documents.selectExpr("*", "'mine' AS secrets"), GUESSER)
    expected = [
        *clean_rows,
        (None, 'é token = "[SECRET]" and [SECRET]'),
        (9, f"{long_text} pwd=[SECRET]"),
    ]
    assert redacted.collect() == [(*row, "mine") for row in expected]
    assert [row.secrets for row in scan_secrets(redacted, GUESSER).collect()] == [
        []
    ] * len(expected)


def test_empty_input(frame):
    documents = frame(SCHEMA, [])
    assert (
        scan_secrets(documents, build_guess_estimator(documents)).collect()
        == redact_secrets(documents, GUESSER).collect()
        == []
    )
