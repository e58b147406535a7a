"""Tests for guess costs against exhaustive search, and for secret detection on known examples.

All credentials in this module are fake.
"""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyshire.llm.guess_cost import BRUTE_FORCE_COST, SEGMENT_COST, GuessModel
from tallyshire.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpora import make_docs_df
from tests.support.compare import assert_rows

MODEL = GuessModel()
HEX_SECRET = "9f86d081884c7d659a2feaa0c55ad015"
ACCESS_KEY = "AKIA" + "Q7" * 6
PASSWORD_FRAGMENTS = [
    "pass",
    "W0rd",
    "1987",
    "03",
    "-",
    "qwer",
    "aa",
    "x",
    "7",
    "İ",
    "\N{GRINNING FACE}",
]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(PASSWORD_FRAGMENTS), min_size=1, max_size=8).map("".join)
)
def test_cheapest_split_matches_exhaustive_search(password):
    matches = list(MODEL.matches(password))

    @cache
    def min_cost_from(start):
        candidates = [
            (end, cost) for match_start, end, _, cost in matches if match_start == start
        ]
        candidates += [
            (start + n, n * BRUTE_FORCE_COST)
            for n in range(1, len(password) - start + 1)
        ]
        return min(
            (SEGMENT_COST + cost + min_cost_from(end) for end, cost in candidates),
            default=0,
        )

    cost, segments = MODEL.cheapest_split(password)
    assert cost == pytest.approx(min_cost_from(0) - SEGMENT_COST)
    assert "".join(text for _, text in segments) == password


def test_recognises_all_pattern_types():
    assert MODEL.cheapest_split("P@ssw0rd24.12.1987zxcvbnm#Q%k9k9k9k9")[1] == [
        ("word", "P@ssw0rd"),
        ("date", "24.12.1987"),
        ("keyboard_walk", "zxcvbnm"),
        ("brute_force", "#Q%"),
        ("repeat", "k9k9k9k9"),
    ]
    assert GuessModel(["tallyshire"]).cheapest_split("Tallyshire")[0] < 1
    assert MODEL.cheapest_split("") == (0, [])


def test_scan_secrets_returns_expected_findings(spark):
    cases = {
        f'\N{GRINNING FACE} API_Key\' : "{HEX_SECRET}"': [
            ("assign", HEX_SECRET),
            ("hex", HEX_SECRET),
        ],
        "password=password": [("assign", "password")],
        f"{ACCESS_KEY} {ACCESS_KEY[:-1]} {HEX_SECRET[1:]} {HEX_SECRET.upper()}": [
            ("access", ACCESS_KEY)
        ],
        "token=1234567 ſecret=aaaaaaaaaa": [],
        "token: secret: aaaaaaaaaa": [],
        "pwd = 'k7#V q!x2Lm', pwd = changeme123, pwd: xxxxxxxxxxxx": [
            ("password", "k7#V q!x2Lm")
        ],
        "Your password is incorrect. My password is Zq8!mP2$vLx.": [
            ("password", "Zq8!mP2$vLx")
        ],
        "db://me:Hn4%tG8^wKp@host db://me:qwertyuiop@host": [
            ("password", "Hn4%tG8^wKp")
        ],
        "Authorization: Bearer gH7k.Lp2v-Qx9m": [("password", "gH7k.Lp2v-Qx9m")],
        "é " * 1_000_000 + "f" * 50_000: [("hex", "f" * 50_000)],
        "": [],
        None: [],
    }
    texts = list(cases)
    results = scan_secrets(
        make_docs_df(spark, [*enumerate(texts), (0, texts[0])])
    ).collect()
    assert len(results) == len(cases) + 1
    for doc_id, findings in results:
        text = texts[doc_id]
        assert [
            (finding.kind, text[finding.start : finding.end]) for finding in findings
        ] == cases[text]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = [
        (1, f"é token={HEX_SECRET}XY, {ACCESS_KEY}{HEX_SECRET}.", "é token=*, *."),
        (1, HEX_SECRET, "*"),
        (None, "nothing here", "nothing here"),
        (2, None, None),
        (3, "", ""),
    ]
    docs_df = make_docs_df(spark, [case[:2] for case in cases])
    redacted_df = redact_secrets(docs_df, mask="*")
    assert redacted_df.columns == docs_df.columns
    assert_rows(redacted_df.select("doc_id", "text"), [case[::2] for case in cases])


def test_empty_input_returns_no_rows(spark):
    assert_rows(scan_secrets(make_docs_df(spark, [])), [])
