"""Corpus-based estimates of each term's disclosure risk for protected entities (based on Sanchez and Batet).

An entity c, such as an email address, has information content ``-log p(c)``. A term t reveals the pointwise
mutual information ``log p(c | t) - log p(c)``. The term's *disclosure* is PMI divided by information content. It is 1
when every document containing the term also contains the entity, such as a rare surname and its owner's address.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tripatlas.llm.batches import (
    Columns,
    map_batches,
    map_texts,
    expand_ranges,
    slice_text_batches,
)
from tripatlas.llm.documents import select_texts
from tripatlas.llm.identifiers import RULES
from tripatlas.llm.shingles import SEED, minhash_key
from tripatlas.llm.spans import Rule, Span, match_rules
from tripatlas.llm.words import TokenizedWords, count_pairs
from tripatlas.scaling.joins import SkewedKeys, LookupTable
from tripatlas.storage.workspace import IterationStateStore, materialize, step_tables

_FILTER_BITS = 1 << 24


def find_disclosing_terms(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_support: int = 3,
    at_least: float = -math.inf,
) -> DataFrame:
    """Return each ``term`` and its maximum ``disclosure`` over co-occurring entities, if it reaches ``at_least``.

    Entities are the distinct values matched by ``rules``. A term and an entity must co-occur in at least
    ``min_support`` unrelated documents. Duplicates and most near-duplicates count once toward support, so a heavily
    duplicated page does not make its words look revealing. Probabilities use all documents, including duplicates.
    Only terms and counts are shuffled, and pairs are pruned only if they cannot appear in the result.
    """
    texts = select_texts(docs).select("text")
    # Add 1 to the document count so that an entity found in every document has nonzero information content.
    information = -log(col("with_entity") / (texts.count() + 1))

    def compute_disclosure(cooccurrences: Column) -> Column:
        return (log(cooccurrences / col("with_term")) + information) / information

    with step_tables(docs.sparkSession) as steps:
        schema = "family bigint, entities array<bigint>, terms array<string>"
        extracted = map_texts(
            texts,
            lambda batch: _extract_entities_and_terms(batch["text"], rules),
            schema,
        )
        entity_docs = steps.save(
            extracted.withColumn("holder", monotonically_increasing_id())
        )
        supported = steps.save(
            _filter_entities_by_support(entity_docs, min_support, steps)
        )
        contexts = steps.save(entity_docs.drop("entities").join(supported, "holder"))
        doc_terms = contexts.select(
            "holder", "family", "entities", explode("terms").alias("term")
        )
        term_counts = steps.save(
            doc_terms.groupBy("term").count().filter(col("count") >= min_support)
        )
        frequencies = LookupTable.of(
            _document_frequencies(texts, TermBloomFilter.of(term_counts)), ["term"]
        )
        pairs = (
            frequencies.join_to(doc_terms, sizes=term_counts)
            .select("family", "term", "with_term", inline("entities"))
            # Prune by upper bound: co-occurrences cannot exceed the smaller of the two document frequencies.
            .filter(compute_disclosure(least("with_entity", "with_term")) >= at_least)
            .groupBy("entity", "with_entity", "term", "with_term")
            .agg(
                count("*").alias("together"), count_distinct("family").alias("families")
            )
            .filter(col("families") >= min_support)
        )
        max_scores = pairs.groupBy("term").agg(
            F.max(compute_disclosure(col("together"))).alias("disclosure")
        )
        return materialize(max_scores.filter(col("disclosure") >= at_least))


@dataclass(frozen=True)
class TermBloomFilter:
    """A single-hash Bloom filter over terms. The bitmap is a fixed 2 MB, or empty if there are no terms.

    It lets a scan discard most words before an exact join removes the false positives.
    """

    bitmap: np.ndarray

    @classmethod
    def of(cls, terms: DataFrame) -> Self:
        positions = terms.select(
            pmod(xxhash64("term"), lit(_FILTER_BITS)).cast("int").alias("place")
        )
        bits = bit_or(expr("shiftleft(1L, place % 64)")).alias("bits")
        bitmap_words = (
            positions.groupBy(shiftright("place", 6).alias("word")).agg(bits).toArrow()
        )
        bitmap = np.zeros(_FILTER_BITS // 64 if len(bitmap_words) else 0, np.int64)
        bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
        return cls(bitmap)

    def words_of(self, texts: pa.Array) -> TokenizedWords:
        """Tokenize the texts and return the words that pass the filter."""
        words = TokenizedWords.of(texts.to_pylist() if len(self.bitmap) else [])
        terms = words.terms.view(pa.binary()).to_numpy(zero_copy_only=False)
        positions = np.array(
            [xxh64_intdigest(term, SEED) % _FILTER_BITS for term in terms], np.int64
        )
        matches = np.flatnonzero(
            ((self.bitmap[positions >> 6] >> (positions & 63)) & 1)[words.term]
        )
        return TokenizedWords(
            words.row[matches],
            words.start[matches],
            words.end[matches],
            words.term[matches],
            words.terms,
        )


def find_overlapping_words(
    words: TokenizedWords, spans: Sequence[Sequence[Span]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index and the index range of the words that overlap it."""
    flat_spans = [
        (row, span.start, span.end)
        for row, doc_spans in enumerate(spans)
        for span in doc_spans
    ]
    row, start, end = np.array(flat_spans, np.int64).reshape(-1, 3).T
    first = np.searchsorted(
        (words.row << 32) | words.end, (row << 32) | start, side="right"
    )
    return (
        row,
        first,
        np.searchsorted((words.row << 32) | words.start, (row << 32) | end),
    )


def outside_spans_mask(
    words: TokenizedWords, spans: Sequence[Sequence[Span]]
) -> np.ndarray:
    """Return a boolean mask of the words that do not overlap any span in their text."""
    _, first, stop = find_overlapping_words(words, spans)
    mask = np.ones(len(words.row), bool)
    mask[expand_ranges(first, stop - first)[1]] = False
    return mask


def _extract_entities_and_terms(texts: pa.Array, rules: Sequence[Rule]) -> Columns:
    """For each document with entities, return its MinHash key, entity hashes and distinct non-entity terms."""
    spans_by_row = {
        row: spans for row, spans in enumerate(match_rules(texts, rules)) if spans
    }
    matched_texts = [texts[row].as_py() for row in spans_by_row]
    spans = list(spans_by_row.values())
    words = TokenizedWords.of(matched_texts)
    context_mask = outside_spans_mask(words, spans)
    row, term, _ = count_pairs(words.row[context_mask], words.term[context_mask])
    return {
        "family": [minhash_key(text) for text in matched_texts],
        "entities": [
            sorted({_hash_entity(text, span) for span in doc_spans})
            for text, doc_spans in zip(matched_texts, spans, strict=True)
        ],
        "terms": pa.ListArray.from_arrays(
            np.searchsorted(row, np.arange(len(matched_texts) + 1)),
            words.terms.take(term),
        ),
    }


def _filter_entities_by_support(
    entity_docs: DataFrame, min_support: int, steps: IterationStateStore
) -> DataFrame:
    """Return the ``entities`` that meet ``min_support`` in each document (``holder``), with their document counts.

    Support is the number of distinct near-duplicate groups (``family``). Documents with no such entity are dropped.
    """
    mentions = entity_docs.select(
        "holder", "family", explode("entities").alias("entity")
    )
    counts = steps.save(
        mentions.groupBy("entity").agg(
            count("*").alias("with_entity"), count_distinct("family").alias("families")
        )
    )
    return (
        SkewedKeys.among(counts, ["entity"], "with_entity")
        .join(mentions, counts.filter(col("families") >= min_support), ["entity"])
        .groupBy("holder")
        .agg(
            sort_array(collect_list(struct("entity", "with_entity"))).alias("entities")
        )
    )


def _hash_entity(text: str, span: Span) -> int:
    """Return a 63-bit hash of a matched value, ignoring case, spaces, parentheses and hyphens."""
    value = "".join(
        character
        for character in text[span.start : span.end].lower()
        if character not in " ()-"
    )
    return xxh64_intdigest(f"{span.kind}:{value}".encode()) >> 1


def _document_frequencies(texts: DataFrame, bloom_filter: TermBloomFilter) -> DataFrame:
    def get_distinct_terms(batch_slice: pa.RecordBatch) -> pa.Array:
        words = bloom_filter.words_of(batch_slice["text"])
        return words.terms.take(count_pairs(words.term, words.row)[0])

    def count_terms(batch: pa.RecordBatch) -> Columns:
        # Most terms recur in every slice, so pre-aggregate per batch before returning to the JVM.
        totals = pa.chunked_array(
            map(get_distinct_terms, slice_text_batches([batch])), pa.string()
        ).value_counts()
        return {"term": totals.field("values"), "count": totals.field("counts")}

    counts = map_batches(
        texts, lambda batches: map(count_terms, batches), "term string, count bigint"
    )
    return counts.groupBy("term").agg(F.sum("count").alias("with_term"))
