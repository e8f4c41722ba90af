"""Detect secrets using regex rules for known formats and randomness tests for unknown ones.

Every long token in the corpus is run through the tests in ``randomness``. Across billions of ordinary tokens some
pass by chance, especially short ones. To control the false discovery rate, the Benjamini-Hochberg procedure sets
a corpus-wide threshold for each stratum (encoding and length bucket). The threshold is strict in strata dominated
by words and lenient in strata dominated by keys.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, desc, inline, lit, struct, transform

from tripatlas.llm.batches import (
    Columns,
    map_texts,
    sizes_to_offsets,
    find_true_runs,
    expand_ranges,
)
from tripatlas.llm.documents import select_texts
from tripatlas.llm.randomness import ENCODINGS, run_randomness_tests
from tripatlas.llm.spans import SPANS_TYPE, Rule, Span, match_rules, merge_spans
from tripatlas.storage.workspace import materialize

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule(
        "assign",
        _ASSIGNMENT_PATTERN,
        hint=_ASSIGNMENT_PATTERN,
        accepts=lambda match: len(match[2]) >= 8,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}", hint="AKIA"),
    Rule("hex", "[0-9a-f]{32,}", hint="[0-9a-f]{32}"),
)
RANDOM_KIND = "random"

_IS_ALPHANUMERIC = np.array([chr(code).isalnum() for code in range(128)])
_IS_ENCODING_CHAR = np.array(
    [
        any(chr(code) in alphabet for alphabet in ENCODINGS.values())
        for code in range(128)
    ]
)
# A token is classified as non-random if its p_random is below this threshold.
_NON_RANDOM_P_THRESHOLD = 1e-4
# A token at level L has a p-value of at most 2 ** (-L / 4). Quantising p-values to levels keeps their histogram small.
_LEVELS_PER_HALVING = 4
_MIN_P_VALUE = 2.0**-100
_CANDIDATE_FIELDS = ("start", "end", "stratum", "level", "covered")
_CANDIDATES_TYPE = (
    "array<struct<start: int, end: int, stratum: int, level: int, covered: boolean>>"
)


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, min_length: int = 16
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of detected secrets, sorted by start.

    A span's kind comes from the matching rule in ``RULES``, or is ``random`` for a token of at least
    ``min_length`` symbols that the tests flag and no rule covers. Null or empty text has no spans, and duplicate
    rows and null ids are preserved. The text is read once and never truncated or shuffled.
    """
    if not 0 < false_discovery_rate < 1 or min_length < 2:
        raise ValueError(
            "false_discovery_rate must lie between 0 and 1, and min_length be at least 2"
        )

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        spans = match_rules(batch["text"], RULES)
        candidates = _find_candidates(batch["text"].to_pylist(), spans, min_length)
        return {"doc_id": batch["doc_id"], "spans": spans, "candidates": candidates}

    scanned = materialize(
        map_texts(
            select_texts(docs),
            scan_batch,
            f"doc_id bigint, spans {SPANS_TYPE}, candidates {_CANDIDATES_TYPE}",
        )
    )
    min_levels = _fdr_threshold_levels(
        scanned.select(inline("candidates")), false_discovery_rate
    )
    random_spans = transform(
        F.filter(
            "candidates",
            lambda token: ~token["covered"]
            & (token["level"] >= min_levels[token["stratum"]]),
        ),
        lambda token: struct(
            lit(RANDOM_KIND).alias("kind"),
            token["start"].alias("start"),
            token["end"].alias("end"),
        ),
    )
    return scanned.select(
        "doc_id", merge_spans(col("spans"), random_spans).alias("spans")
    )


def _fdr_threshold_levels(candidates: DataFrame, fdr: float) -> Column:
    """Map each stratum with discoveries to its minimum significant level. Collects at most a few hundred strata."""
    window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(window.orderBy(desc("level"))) / F.sum(
        "count"
    ).over(window)
    min_levels = (
        candidates.groupBy("stratum", "level")
        .count()
        .withColumn("allowed", fdr * cumulative_fraction)
        .filter(F.pow(2, -col("level") / _LEVELS_PER_HALVING) <= col("allowed"))
        .groupBy("stratum")
        .agg(F.min("level"))
    )
    return create_map(
        *(lit(value) for row in min_levels.collect() for value in row)
    ).cast("map<int, int>")


def _find_candidates(
    texts: list[str], spans: list[list[Span]], min_length: int
) -> pa.ListArray:
    """Return the tested tokens for each text, flagging those already covered by its spans."""
    # Encode one byte per code point so that array offsets match character offsets.
    codes = np.frombuffer(" ".join(texts).encode("ascii", "replace"), np.uint8)
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    uncovered = np.ones(len(codes), bool)
    for offset, text_spans in zip(text_starts, spans, strict=False):
        for span in text_spans:
            uncovered[offset + span.start : offset + span.end] = False
    results = np.concatenate(list(_test_tokens(codes, min_length)), axis=1)
    starts, ends, strata, levels = results[:, np.argsort(results[0], kind="stable")]
    token_idx, positions = expand_ranges(starts, ends - starts)
    covered = np.bincount(token_idx, uncovered[positions], len(starts)) == 0
    offsets = text_starts[np.searchsorted(text_starts, starts, side="right") - 1]
    int_columns = [
        column.astype(np.int32)
        for column in (starts - offsets, ends - offsets, strata, levels)
    ]
    tokens = pa.StructArray.from_arrays([*int_columns, covered], _CANDIDATE_FIELDS)
    return pa.ListArray.from_arrays(np.searchsorted(starts, text_starts), tokens)


def _test_tokens(codes: np.ndarray, min_length: int) -> Iterator[np.ndarray]:
    """Yield starts, ends, strata and levels for whole tokens, then for parts of non-random tokens such as paths."""
    in_token = _IS_ENCODING_CHAR[codes]
    for _ in ("whole tokens", "their parts"):
        starts, ends = find_true_runs(in_token)
        meets_min_length = ends - starts >= min_length
        starts = starts[meets_min_length]
        ends = ends[meets_min_length]
        results = run_randomness_tests(codes, starts, ends)
        is_non_random = results.p_random < _NON_RANDOM_P_THRESHOLD
        levels = np.where(
            is_non_random,
            0,
            -np.log2(np.maximum(results.p_name, _MIN_P_VALUE)) * _LEVELS_PER_HALVING,
        )
        length_buckets = np.floor(2 * np.log2(ends - starts))
        yield np.array(
            [starts, ends, length_buckets * len(ENCODINGS) + results.encoding, levels],
            np.int64,
        )

        token_idx, positions = expand_ranges(
            starts[is_non_random], (ends - starts)[is_non_random]
        )
        is_alnum = _IS_ALPHANUMERIC[codes[positions]]
        has_separator = np.bincount(token_idx, ~is_alnum) > 0
        in_token = np.zeros(len(codes), bool)
        in_token[positions] = is_alnum & has_separator[token_idx]
