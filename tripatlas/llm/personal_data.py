"""Detect and redact personal data (PII): direct identifiers and the terms that could disclose them.

Masking an address is not enough if a name that only occurs alongside it remains. A term whose disclosure score
reaches ``generalise_at`` is therefore replaced by its general category, and one that reaches ``remove_at`` is
removed, in every document that contains it.

Null or empty text has no spans and is left unchanged. Text is never truncated, and duplicate rows and null ids
are preserved.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline,
    isnotnull,
    size,
    struct,
    when,
)

from tripatlas.llm.batches import Columns, map_texts
from tripatlas.llm.disclosure import (
    TermBloomFilter,
    find_disclosing_terms,
    outside_spans_mask,
)
from tripatlas.llm.documents import row_key, select_texts, clean_text_column
from tripatlas.llm.identifiers import RULES
from tripatlas.llm.spans import SPANS_TYPE, Rule, Span, match_rules, merge_spans
from tripatlas.scaling.joins import SkewedKeys
from tripatlas.storage.workspace import materialize

GENERALISED, REMOVED = "generalised", "removed"
_CANDIDATE_TERMS_TYPE = "array<struct<term: string, start: int, end: int>>"


@dataclass(frozen=True)
class RedactionPolicy:
    """Identifier rules and redaction thresholds. See ``disclosure.find_disclosing_terms`` for ``min_support``."""

    rules: Sequence[Rule] = RULES
    generalise_at: float = 0.93
    remove_at: float = 0.99
    min_support: int = 3


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key`` and PII ``spans`` sorted by start. The text is never shuffled.

    A span's kind comes from the matching policy rule, or is ``generalised`` or ``removed`` for a disclosing term.
    """
    terms_df = find_disclosing_terms(
        docs,
        policy.rules,
        policy.min_support,
        min(policy.generalise_at, policy.remove_at),
    )
    bloom_filter = TermBloomFilter.of(terms_df)

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        spans = match_rules(batch["text"], policy.rules)
        words = bloom_filter.words_of(batch["text"])
        uncovered = outside_spans_mask(words, spans)
        offsets = [
            words.start[uncovered].astype(np.int32),
            words.end[uncovered].astype(np.int32),
        ]
        hits = pa.StructArray.from_arrays(
            [words.terms.take(words.term[uncovered]), *offsets],
            ["term", "start", "end"],
        )
        candidates = pa.ListArray.from_arrays(
            np.searchsorted(words.row[uncovered], np.arange(len(batch) + 1)), hits
        )
        return {
            "doc_id": batch["doc_id"],
            "row_key": batch["row_key"],
            "spans": spans,
            "suspects": candidates,
        }

    schema = f"doc_id bigint, row_key string, spans {SPANS_TYPE}, suspects {_CANDIDATE_TERMS_TYPE}"
    scanned = materialize(
        map_texts(select_texts(docs).select("*", row_key()), scan_batch, schema)
    )
    candidates = scanned.select("row_key", inline("suspects"))
    kind = (
        when(col("disclosure") >= policy.remove_at, REMOVED)
        .otherwise(GENERALISED)
        .alias("kind")
    )
    term_spans = (
        SkewedKeys.among(candidates.groupBy("term").count(), ["term"])
        .join(candidates, terms_df, ["term"])
        .groupBy("row_key")
        .agg(collect_set(struct(kind, "start", "end")).alias("terms"))
    )
    spans = merge_spans(col("spans"), coalesce("terms", array()))
    return scanned.join(term_spans, "row_key", "left").select(
        "doc_id", "row_key", spans.alias("spans")
    )


def sanitise_documents(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Redact the ``text`` column with ``sanitise``, preserving all rows and all other columns."""
    redactions = (
        find_personal_data(docs, policy)
        .filter(size("spans") > 0)
        .dropDuplicates(["row_key"])
    )
    joined = docs.select(struct("*").alias("row"), row_key()).join(
        redactions, "row_key", "left"
    )
    # Texts without spans are not sent to the Python UDF.
    redacted = arrow_udf(_sanitise_batch, "string")(
        when(isnotnull("spans"), clean_text_column("row.text")), "spans"
    )
    return joined.select(
        col("row").withField("text", coalesce(redacted, "row.text")).alias("row")
    ).select("row.*")


def sanitise(text: str, spans: Sequence[Span]) -> str:
    """Replace each identifier with its kind, e.g. ``[email]``, and each term with ``[name]``, ``[number]``,
    ``[word]`` or ``[removed]``. Spans must be sorted by start; overlapping spans share one placeholder.
    """
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [
                text[cursor : span.start],
                f"[{_placeholder_label(span.kind, text[span.start])}]",
            ]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _placeholder_label(kind: str, first_char: str) -> str:
    if kind != GENERALISED:
        return kind
    return (
        "number" if first_char.isdigit() else "name" if first_char.isupper() else "word"
    )


def _sanitise_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    return pa.array(
        [
            text and sanitise(text, [Span(**span) for span in matches])
            for text, matches in rows
        ],
        pa.string(),
    )
