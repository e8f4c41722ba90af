"""Regex-based text span matching. Offsets are in code points and end offsets are exclusive."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import array_join, array_sort, concat, concat_ws, transform

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Rule:
    """A rule that selects the leftmost, non-overlapping matches of ``pattern`` that satisfy ``accepts``.

    ``hint`` is a prefilter regex that must occur in every accepted match. Arrow evaluates it on whole batches,
    so the full pattern runs on only a few texts.
    """

    kind: str
    pattern: str
    hint: str
    accepts: Callable[[regex.Match], bool] = bool


def match_rules(texts: pa.Array, rules: Sequence[Rule]) -> list[list[Span]]:
    """Return each text's spans, sorted by start offset and then rule order. Spans of different kinds may overlap."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for rule in rules:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.hint)
        ).to_pylist():
            matches = regex.finditer(rule.pattern, texts[row].as_py(), regex.ASCII)
            spans_by_row[row] += (
                Span(rule.kind, *match.span())
                for match in matches
                if rule.accepts(match)
            )
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def merge_spans(first: Column, second: Column) -> Column:
    """Concatenate two span arrays and stably sort the result by start offset."""
    return array_sort(
        concat(first, second), lambda left, right: left["start"] - right["start"]
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", *(span[name] for name in Span._fields))
        ),
        ",",
    )
