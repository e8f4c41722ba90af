"""Weak-supervision labeling functions (voters) for toxicity. Each voter emits one fixed label or abstains.

A *term* is a lowercase word, or a word prefix followed by ``*``, which also matches its inflections.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripatlas.llm.linear import Sparse
from tripatlas.llm.words import TokenizedWords, count_pairs

# Common abusive terms: English by category, then German, French and Spanish.
TOXIC_LEXICONS = {
    "stupidity": "idiot* moron* stupid* dumb dumbass imbecil* cretin* dimwit* halfwit* brainless fool fools",
    "contempt": "loser* pathetic worthless useless clown clowns jerk jerks coward* freak freaks creep",
    "disgust": "scum* trash garbage filth* vermin disgusting repulsive vile subhuman",
    "profanity": "fuck* shit shitty bullshit asshole* bastard* bitch* crap dickhead* wanker*",
    "german abuse": "arschloch* dummkopf* trottel* vollidiot* abschaum scheiß* mistkerl* wichser*",
    "french abuse": "connard* connasse* salaud* salope* abruti* crétin* imbécile* merde ordure",
    "spanish abuse": "gilipollas estúpid* imbécil imbéciles cabrón pendej* mierda escoria",
}
CIVIL_LEXICONS = {
    "courtesy": "thank thanks please appreciat* regards sincerely danke bitte merci cordialement gracias saludos",
    "exposition": "therefore furthermore moreover respectively hypothes* analys* according",
}
# Matched by RE2, which runs in linear time in the text length.
TOXIC_PATTERNS = {
    "name-calling": r"(?i)\byou(?:'re| are)? (?:such an?|nothing but|a (?:complete|total)|piece of|little|filthy)\b",
    "threat": r"(?i)\b(?:i(?:'ll| will)|gonna|going to) (?:kill|hurt|beat|destroy) you\b|\bhope you die\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|kill yourself|nobody likes you)\b",
    "masked swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]+t|b[*#!1]+tch|a[$*]{2}hole|[i1]d[i1]0t)",
    "shouting": r"(?:[A-Z]{3,}[ !?,.]+){4}",
    "outburst": r"[!?]{3}",
}
STEM_LENGTHS = range(3, 9)
# Each density voter fires when a text has more than one abusive term per N words, excluding the first match.
_DENSITY_THRESHOLDS = {"some abuse": 250, "much abuse": 100, "dense abuse": 40}


def term_forms(words: pa.StringArray) -> Iterator[pa.StringArray]:
    """Yield the words, then their wildcard stems for each stem length (null where a word is too short)."""
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        eligible_words = pc.if_else(pc.greater_equal(lengths, length), words, None)
        yield pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(eligible_words, 0, length), "*", ""
        )


@dataclass(frozen=True)
class Evidence:
    """Per-text features: vocabulary term ``counts``, matched ``patterns`` and the word count."""

    counts: Sparse
    patterns: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.StringArray) -> Self:
        words = TokenizedWords.of(texts.to_pylist())
        forms = pa.concat_arrays(list(term_forms(words.terms)))
        vocab_indices = (
            pc.index_in(forms, vocabulary)
            .fill_null(-1)
            .to_numpy()
            .reshape(len(STEM_LENGTHS) + 1, -1)
        )
        matched_tokens = np.flatnonzero((vocab_indices >= 0).any(axis=0)[words.term])
        columns = vocab_indices[:, words.term[matched_tokens]]
        rows = np.broadcast_to(words.row[matched_tokens], columns.shape)
        counts = Sparse(
            (len(texts), len(vocabulary)),
            *count_pairs(rows[columns >= 0], columns[columns >= 0]),
        )
        return cls(
            counts,
            _pattern_matches(texts),
            np.bincount(words.row, minlength=len(texts)),
        )


@dataclass(frozen=True)
class VoterEnsemble:
    """An ensemble of one voter per lexicon, one per pattern, and several over the combined toxic lexicons.

    ``toxic`` and ``civil`` map each lexicon name to a boolean mask over ``vocabulary``.
    """

    vocabulary: pa.StringArray
    toxic: Mapping[str, np.ndarray]
    civil: Mapping[str, np.ndarray]

    @classmethod
    def seeded(cls, extra_terms: Sequence[str] = ()) -> Self:
        """Create an ensemble of the built-in voters, adding ``extra_terms`` to the vocabulary."""
        terms = sorted(
            {
                *extra_terms,
                *" ".join([*TOXIC_LEXICONS.values(), *CIVIL_LEXICONS.values()]).split(),
            }
        )
        toxic, civil = (
            {
                name: np.isin(terms, entries.split())
                for name, entries in lexicons.items()
            }
            for lexicons in (TOXIC_LEXICONS, CIVIL_LEXICONS)
        )
        return cls(pa.array(terms), toxic, civil)

    def joined_by(self, lexicons: Mapping[str, np.ndarray]) -> Self:
        return replace(self, toxic={**self.toxic, **lexicons})

    @property
    def names(self) -> list[str]:
        return [
            *self.toxic,
            *TOXIC_PATTERNS,
            "any abuse",
            "repeated abuse",
            *_DENSITY_THRESHOLDS,
            *self.civil,
        ]

    @property
    def polarity(self) -> np.ndarray:
        """Boolean mask of the voters whose label is toxic."""
        return np.array([name not in self.civil for name in self.names])

    def abuse(self, evidence: Evidence) -> np.ndarray:
        """Count each text's term matches across all toxic lexicons."""
        return evidence.counts.times(np.any(list(self.toxic.values()), axis=0))

    def lexicon_counts(self, evidence: Evidence) -> np.ndarray:
        """Count each text's term matches per toxic lexicon."""
        return np.column_stack(
            [evidence.counts.times(mask) for mask in self.toxic.values()]
        )

    def votes(self, evidence: Evidence) -> np.ndarray:
        """Return a boolean vote matrix with one row per text and one column per voter, in ``names`` order."""
        abuse_counts = self.abuse(evidence)
        pooled_votes = [
            abuse_counts > 0,
            abuse_counts > 1,
            *(
                (abuse_counts - 1) * words_per_term > evidence.n_words
                for words_per_term in _DENSITY_THRESHOLDS.values()
            ),
        ]
        civil_votes = [evidence.counts.times(mask) > 0 for mask in self.civil.values()]
        return np.column_stack(
            [
                self.lexicon_counts(evidence) > 0,
                evidence.patterns,
                *pooled_votes,
                *civil_votes,
            ]
        )


def _pattern_matches(texts: pa.Array) -> np.ndarray:
    combined_pattern = "|".join(f"(?:{pattern})" for pattern in TOXIC_PATTERNS.values())
    rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, combined_pattern)
    ).to_numpy()
    matches = np.zeros((len(texts), len(TOXIC_PATTERNS)), bool)
    candidates = texts.take(rows)
    for column, pattern in enumerate(TOXIC_PATTERNS.values()):
        matches[rows, column] = pc.match_substring_regex(candidates, pattern).to_numpy(
            zero_copy_only=False
        )
    return matches
