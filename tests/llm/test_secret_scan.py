"""Tests for pattern-based and randomness-based secret detection. All credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_documents_dir,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from tripatlas.llm import queries
from tripatlas.llm.randomness import ENCODINGS, run_randomness_tests
from tripatlas.llm.secret_scan import find_secrets

ORDINARY_TOKENS = """
    internationalization AbstractSingletonProxyFactoryBean getElementsByTagNameNS MAX_BUFFER_SIZE_IN_BYTES_64
    https://example.com/docs/2024/getting-started-with-spark 0123456789abcdef 00000000000000000000 4111111111111111
    abcdefghijklmnopqrstuvwxyz0123456789 report_2023_q4_final_v2 x86_64-unknown-linux-gnu a1a1a1a1a1a1a1a1a1a1a1a1
    Donaudampfschifffahrtsgesellschaft parseHttp2ResponseHeaders
"""


def reference_pattern_report(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) >= 8
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 16
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 32
        ],
    }
    spans = sorted(
        ((kind, *match.span()) for kind in matches for match in matches[kind]),
        key=lambda span: span[1],
    )
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    return (
        *map(len, matches.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_secret_patterns_match_reference_regexes(spark, tiny_dir, tmp_path):
    edge_cases = [
        "😀é PassWord : 'abcdefgh' token=short secret=1234567 API_KEY\"=x.y/z+1_2 apikey:token=abcdefgh",
        "toKen=abcdefghij ſecret=abcdefghij token\t=abcdefghij token=a token=abcdefgh",
        f"AKIA{'A' * 11} AKIAAKIA{'7' * 8} xAKIA{'Z' * 40}z {'a' * 31} G{'0' * 32}G secret={'f' * 40}",
    ]
    rows = read_table_rows(tiny_dir) + EDGE_CASE_ROWS + list(enumerate(edge_cases, 900))
    report_df = queries.scan_secrets(spark, write_documents_dir(spark, tmp_path, rows))
    assert_rows(
        report_df.drop("spans"),
        [(doc_id, *reference_pattern_report(text or "")) for doc_id, text in rows],
    )


@pytest.mark.parametrize("name", ["hex", "base32", "base36", "base62"])
def test_random_tokens_pass_randomness_tests_with_correct_encoding(name):
    char_codes = np.frombuffer(
        "".join(random.Random(1).choices(ENCODINGS[name], k=80_000)).encode(), np.uint8
    )
    starts = np.arange(0, len(char_codes), 40)
    results = run_randomness_tests(char_codes, starts, starts + 40)
    assert set(results.encoding) == {list(ENCODINGS).index(name)}
    assert (results.p_random < 0.01).mean() < 0.02
    short_token_results = run_randomness_tests(char_codes, starts, starts + 16)
    assert np.median(results.p_name) < np.median(short_token_results.p_name) / 10


def test_detects_standalone_keys_and_ignores_ordinary_tokens(spark):
    rng = random.Random(2)
    alphabets = [
        ENCODINGS[name]
        for name in ("upper hex", "base36", "base62", "base64", "base64url")
    ] * 40
    keys = [
        "".join(rng.choices(alphabet, k=rng.choice([32, 40, 64])))
        for alphabet in alphabets
    ]
    rows = [
        (doc_id, f"é😀 {generate_text(doc_id, 9)} ({key}) {ORDINARY_TOKENS}")
        for doc_id, key in enumerate(keys)
    ]
    results = find_secrets(make_documents_df(spark, rows)).collect()
    detected_keys = [
        rows[row.doc_id][1][span.start : span.end]
        for row in results
        for span in row.spans
    ]
    assert set(detected_keys) <= set(keys)
    assert len(detected_keys) >= 0.95 * len(keys)


def test_detects_key_in_url_path_and_reports_rule_match_only_once(spark):
    key = "q7ZxK2mB9vTr4LcW8nYd1HsF5gJp3AeU"
    rows = [
        (1, f"https://example.com/services/internal/settings/access/{key}"),
        (2, f"token={key}"),
    ]
    assert_rows(
        find_secrets(make_documents_df(spark, rows)),
        [(1, [("random", 54, 86)]), (2, [("assign", 0, 38)])],
    )


def test_borderline_token_is_not_flagged_among_many_ordinary_tokens(spark):
    borderline_rows = [(1, "k3x9q0w7m2z8v5b1")]
    assert find_secrets(make_documents_df(spark, borderline_rows)).first().spans
    ordinary_rows = [(2, "responsibilities " * 20_000)]
    assert not any(
        row.spans
        for row in find_secrets(
            make_documents_df(spark, borderline_rows + ordinary_rows)
        ).collect()
    )


def test_find_secrets_handles_empty_input(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []
