"""Tests for detecting and redacting PII and terms that disclose it. All names, addresses and numbers are synthetic."""

import hashlib
import math
import re
import time
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    write_documents_dir,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from tripatlas.llm import queries
from tripatlas.llm.disclosure import find_disclosing_terms
from tripatlas.llm.identifiers import RULES
from tripatlas.llm.personal_data import RedactionPolicy, sanitise, sanitise_documents
from tripatlas.llm.shingles import minhash_key
from tripatlas.llm.spans import Span, match_rules


def passes_luhn(digits):
    return (
        sum(
            sum(map(int, str(int(digit) << index % 2)))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+){3}",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def is_valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return {
            "email": True,
            "card": 12 <= len(digits) <= 19 and passes_luhn(digits),
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    spans = [
        (kind, *m.span())
        for kind in patterns
        for m in re.finditer(patterns[kind], text)
        if is_valid(kind, m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@given(
    st.lists(
        st.sampled_from(
            [*"a@._+- (0é😀", *"b.c,a@b.c,256,1.2,0255.,4111 1111,+1".split(",")]
        )
    ).map("".join)
)
@settings(max_examples=800, deadline=None)
def test_pii_rules_match_reference_regexes(text):
    texts = [
        text,
        f"{text}a@b.c_d@e.f{text}",
        f"{text}1.2.3.4.5.6.7.8{text}",
        f"{text}+4111-1111-1111-1111{text}",
    ]
    assert match_rules(pa.array(texts), RULES) == [
        reference_spans(text) for text in texts
    ]


def test_matches_long_character_runs_in_linear_time():
    start_time = time.process_time()
    text = f"{'a' * 300_000} {'1' * 300_000} x@y.z {'0' * 9000}.1.2.3"
    assert [span.kind for span in match_rules(pa.array([text]), RULES)[0]] == [
        "email",
        "ip",
    ]
    assert time.process_time() - start_time < 10


def test_reports_pii_in_realistic_and_edge_case_documents(spark, tiny_dir, tmp_path):
    rows = (
        read_table_rows(tiny_dir)
        + EDGE_CASE_ROWS
        + [(None, "4111111111111111@example.com")] * 2
    )
    expected = []
    for doc_id, text in rows:
        spans = reference_spans(text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == rule.kind for span in spans) for rule in RULES)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_rows(
        queries.scan_personal_data(spark, write_documents_dir(spark, tmp_path, rows)),
        expected,
    )


@pytest.fixture(scope="module")
def letters():
    """Return rows where a surname always and a village usually co-occur with one email, plus many duplicate ads."""
    signed_texts = [
        f"{generate_text(n)} write to Quillfeather of Thornwick at jq@example.org {generate_text(-n)}"
        for n in range(1, 9)
    ]
    filler_texts = [
        f"{generate_text(n, 900)} write to us at the office of records"
        for n in range(100, 160)
    ]
    adverts = ["Buy zorblax widgets, call +1 (555) 010-9999 today"] * 30
    return list(
        enumerate([*signed_texts, "A walk through Thornwick.", *filler_texts, *adverts])
    )


def test_disclosure_score_is_pmi_normalized_by_entity_self_information(spark, letters):
    scores = dict(find_disclosing_terms(make_documents_df(spark, letters)).collect())
    self_information = -math.log(8 / 100)
    assert scores["quillfeather"] == pytest.approx(1)
    assert scores["thornwick"] == pytest.approx(1 + math.log(8 / 9) / self_information)
    assert scores["write"] == pytest.approx(1 + math.log(8 / 68) / self_information)
    assert not {"zorblax", "example", "jq"} & set(scores)


def test_redacts_author_of_heavily_duplicated_document(spark, letters):
    docs = make_documents_df(
        spark, letters + [(1000 + n, letters[0][1]) for n in range(1000)]
    )
    scores = dict(find_disclosing_terms(docs).collect())
    assert scores["quillfeather"] == pytest.approx(1)
    assert scores["thornwick"] == pytest.approx(
        1 - math.log(1008 / 1009) / math.log(1008 / 1100)
    )
    assert "zorblax" not in scores
    assert not any(
        "Quillfeather" in row.text for row in sanitise_documents(docs).collect()
    )


@pytest.fixture(scope="module")
def columns(letters):
    """Extend ``letters`` with articles that have a name in the byline and an email address 300 words later."""
    signed_texts = [
        f"Marrowgate of Inkwold. {generate_text(n, 300)} {'Inkwold' * (n % 2)} mg@example.org"
        for n in range(200, 208)
    ]
    return letters + list(enumerate(signed_texts, 200))


def test_redacts_name_far_from_email_address(spark, columns):
    texts = [
        row.text
        for row in sanitise_documents(make_documents_df(spark, columns))
        .filter("doc_id >= 200")
        .collect()
    ]
    expected = [
        f"[removed] of [removed]. {generate_text(n, 300)} {'[removed]' * (n % 2)} [email]"
        for n in range(200, 208)
    ]
    # One filler word is also redacted because it occurs in three of these texts and nowhere else.
    assert sorted(texts) == sorted(
        text.replace("zibasul", "[removed]") for text in expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_pruned_scores_match_brute_force_pair_counting(
    spark, columns, configure, broadcast_bytes
):
    configure("spark.tripatlas.broadcastBytes", broadcast_bytes)
    configure("spark.tripatlas.hotKeyRows", 5)
    rows = (
        columns
        + columns[:2] * 3
        + [
            (
                None,
                f"mg@example.org {generate_text(300)} Inkwold jq@example.org jq@example.org",
            )
        ]
    )
    docs_by_term = defaultdict(set)
    docs_by_entity = defaultdict(set)
    for index, (_, text) in enumerate(rows):
        for term in re.findall("[a-z0-9]+", text.lower()):
            docs_by_term[term].add(index)
        for _, start, end in reference_spans(text):
            docs_by_entity[text[start:end]].add(index)
    expected = {}
    for term in docs_by_term.keys() - {"jq", "mg", "example", "org"}:
        for entity_docs in docs_by_entity.values():
            shared_docs = entity_docs & docs_by_term[term]
            if len({minhash_key(rows[index][1]) for index in shared_docs}) >= 3:
                score = 1 - math.log(
                    len(shared_docs) / len(docs_by_term[term])
                ) / math.log(len(entity_docs) / (len(rows) + 1))
                expected[term] = max(score, expected.get(term, score))
    actual = dict(
        find_disclosing_terms(make_documents_df(spark, rows), at_least=0.3).collect()
    )
    assert 4 < len(actual) < len(expected)
    assert actual == pytest.approx(
        {term: score for term, score in expected.items() if score >= 0.3}
    )


def test_redacts_disclosing_terms_in_all_documents_and_preserves_other_text(
    spark, letters, configure
):
    configure("spark.tripatlas.hotKeyRows", 3)
    replacements = {
        "Quillfeather": "[removed]",
        "Thornwick": "[name]",
        "jq@example.org": "[email]",
        "+1 (555) 010-9999": "[phone]",
    }
    rows = letters + EDGE_CASE_ROWS
    pattern = re.compile("|".join(map(re.escape, replacements)))
    expected = [
        (
            doc_id,
            text and pattern.sub(lambda m: replacements[m[0]], text),
            *CONFLICTING_COLUMNS,
        )
        for doc_id, text in rows
    ]
    assert_rows(sanitise_documents(make_documents_df(spark, rows)), expected)


def test_masking_merges_overlapping_spans():
    spans = [
        Span("email", 2, 6),
        Span("card", 2, 4),
        Span("ip", 5, 8),
        Span("generalised", 9, 11),
    ]
    assert sanitise("a 123456 78.", spans) == "a [email] [number]."


def test_sanitise_documents_handles_empty_input(spark):
    assert (
        sanitise_documents(
            make_documents_df(spark, []), RedactionPolicy(min_support=1)
        ).collect()
        == []
    )
