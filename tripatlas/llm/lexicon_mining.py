"""Lexicons of a corpus's own abusive words and stems, mined from its labelled documents."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tripatlas.llm.batches import Columns, map_texts
from tripatlas.llm.linear import Sparse
from tripatlas.llm.voters import STEM_LENGTHS, term_forms
from tripatlas.llm.words import TokenizedWords, count_pairs

# One document is evidence for a term at most this many times over.
_MAX_TERM_FREQUENCY = 3
# The log-likelihood that a term must gain to be more than the luckiest of some ten thousand.
_MIN_GAIN = 9.0
# Abusive texts use several terms, so the toxic documents are explained this many times over, by different ones.
_COVER_ROUNDS = 4
# The mined lexicons, each with the least share of a term's documents that must be toxic.
_RELIABILITY_TIERS = {"mined sure": 0.97, "mined likely": 0.8, "mined possible": 0.0}


def select_discriminative_terms(
    sample: DataFrame, toxic_share: float, limit: int
) -> list[str]:
    """The ``limit`` terms that most set apart the rows of a sample whose ``guess`` is toxic."""

    def tally(batch: pa.RecordBatch) -> Columns:
        words = TokenizedWords.of(batch["text"].to_pylist())
        forms = pa.concat_arrays(list(term_forms(words.terms))).dictionary_encode()
        terms = (
            forms.indices.fill_null(-1)
            .to_numpy()
            .reshape(len(STEM_LENGTHS) + 1, -1)[:, words.term]
        )
        row, term, counts = count_pairs(
            np.broadcast_to(words.row, terms.shape)[terms >= 0], terms[terms >= 0]
        )
        uses = np.minimum(counts, _MAX_TERM_FREQUENCY)
        is_toxic = batch["guess"].to_numpy(zero_copy_only=False)[row]
        toxic, clean = (
            np.bincount(term, uses * side, len(forms.dictionary))
            for side in (is_toxic, ~is_toxic)
        )
        return {"term": forms.dictionary, "toxic": toxic, "clean": clean}

    if not 0 < toxic_share < 1:
        return []
    tallies = map_texts(
        sample.select("text", "guess"), tally, "term string, toxic double, clean double"
    )
    totals = tallies.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    telling = totals.filter((toxic >= 2) & (toxic / (toxic + clean) > toxic_share))
    ranked = telling.orderBy(
        desc(_log_likelihood_gain(toxic, clean, toxic_share, F.log)), "term"
    ).limit(limit)
    return [row.term for row in ranked.collect()]


def mine_lexicons(
    terms: Sequence[str], counts: Sparse, labels: np.ndarray, explained: np.ndarray
) -> dict[str, np.ndarray]:
    """Lexicons by reliability, as masks of the terms that head ``counts``. A label is 1, 0, or -1 if unknown.

    The best term is taken, its documents count as ``explained``, and the rest are weighed again. A word that merely
    shares documents with abuse, as all words of a much copied text do, thus has nothing left to explain.
    """
    uses = replace(
        counts, value=np.minimum(counts.value, _MAX_TERM_FREQUENCY)
    ).transposed()
    presence = replace(uses, value=np.ones(len(uses.value)))
    is_toxic, is_clean = labels == 1, labels == 0
    share = (is_toxic.sum() + 0.5) / (is_toxic.sum() + is_clean.sum() + 1)
    tiers = np.full(len(terms), "", object)
    free = np.ones(len(terms), bool)
    for _ in range(_COVER_ROUNDS):
        left = ~explained
        while True:
            toxic = uses.times(is_toxic & left)
            clean = uses.times(is_clean & ~explained)
            toxic_documents = presence.times(is_toxic & left)
            telling = (
                free
                & (toxic_documents >= 2)
                & (toxic > max(share, 0.5) * (toxic + clean))
            )
            gains = _log_likelihood_gain(toxic, clean, share, np.log) * telling
            if gains.max() < _MIN_GAIN:
                break
            # Of equally good stems, the longest is the least likely to match harmless words elsewhere.
            tied = np.flatnonzero(gains == gains.max())
            best = max(tied, key=lambda column: len(terms[column]))
            free[
                [
                    column
                    for column in tied
                    if terms[best].startswith(terms[column].rstrip("*"))
                ]
            ] = False
            # A stem takes the place of the terms that it covers, so that no word counts twice.
            covered = (
                np.char.startswith(terms, terms[best][:-1])
                if terms[best].endswith("*")
                else best
            )
            tiers[covered], free[covered] = "", False
            precision = (
                toxic_documents[best]
                / presence.times((is_toxic & left) | (is_clean & ~explained))[best]
            )
            tiers[best] = next(
                name for name, least in _RELIABILITY_TIERS.items() if precision >= least
            )
            left[counts.row[counts.column == best]] = False
    return {name: tiers == name for name in _RELIABILITY_TIERS}


def _log_likelihood_gain(toxic, clean, share: float, log):
    """How much likelier a term's uses are at their own toxic share than at the sample's, for arrays or columns."""
    own = (toxic + 0.01) / (toxic + clean + 0.02)
    return toxic * log(own / share) + clean * log((1 - own) / (1 - share))
