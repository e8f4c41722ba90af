"""Document toxicity scoring using weak supervision.

1. Lexicon and pattern voters (labeling functions) vote on every document. Some lexicons are mined from labeled data.
2. A generative label model, fitted to the votes on the whole corpus, maps each vote pattern to a toxicity probability.
3. A linear classifier is trained on those soft labels. It also uses term features to generalize beyond the voters.

Scores depend only on the text. Null texts are scored as empty, texts are never truncated, and duplicate rows and
null ids are preserved.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    isnotnull,
    lit,
    struct,
    xxhash64,
)

from tripatlas.llm.batches import Columns, map_texts, slice_text_batches
from tripatlas.llm.documents import doc_id, select_texts, clean_text_column
from tripatlas.llm.label_model import LabelModel, sigmoid
from tripatlas.llm.lexicon_mining import mine_lexicons, select_discriminative_terms
from tripatlas.llm.linear import Sparse, fit_logistic
from tripatlas.llm.shingles import minhash_key
from tripatlas.llm.voters import TOXIC_PATTERNS, Evidence, VoterEnsemble
from tripatlas.storage.shipping import ship_package
from tripatlas.storage.workspace import step_tables

_UNKNOWN_LABEL = -1
# Term features are numerous and sparse, so they get the strongest regularization. Lexicon presence gets the
# weakest, so that counts and densities matter only for lexicons that also occur in non-toxic texts.
_TERM_PENALTY = 4.0
_SIGNAL_PENALTY = 0.2
_PRESENCE_PENALTY = 0.005


@dataclass(frozen=True)
class ToxicityModel:
    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 8_000,
        max_terms: int = 4096,
    ) -> Self:
        """Train on a corpus and a ``labels`` table of ``doc_id`` and ``toxic`` (1 or 0), which may be small or empty.

        Null labels are ignored, and conflicting labels resolve to toxic. Lexicon mining and classifier training
        use a hash-based sample of up to ``sample_rows`` labeled documents plus up to as many from the whole corpus,
        with ``max_terms`` terms in addition to the built-in ones. The label model is fitted on every document.
        """
        with step_tables(docs.sparkSession) as steps:
            sample, metrics = steps.save_and_measure(
                _sample_training_docs(docs, labels, sample_rows),
                share=avg(col("guess").cast("int")),
            )
            voters = VoterEnsemble.seeded(
                select_discriminative_terms(sample, metrics["share"] or 0, max_terms)
            )
            evidence, sample_labels = _collect_evidence(sample, voters)
        lexicons = mine_lexicons(
            voters.vocabulary.to_pylist(),
            evidence.counts,
            sample_labels,
            voters.abuse(evidence) > 0,
        )
        voters = voters.joined_by(lexicons)
        votes = voters.votes(evidence)
        label_model = _fit_label_model(docs, voters, votes, sample_labels)
        # Observed labels take precedence over the label model's posterior.
        targets = np.where(
            sample_labels == _UNKNOWN_LABEL, label_model.posterior(votes), sample_labels
        )
        features = _build_features(evidence, voters)
        penalties = np.full(features.shape[1], _SIGNAL_PENALTY)
        penalties[: len(voters.vocabulary)], penalties[-len(voters.toxic) - 1 :] = (
            _TERM_PENALTY,
            _PRESENCE_PENALTY,
        )
        return cls(voters, label_model, fit_logistic(features, targets, penalties))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a toxicity ``score`` between 0 and 1."""
        return docs.select(doc_id(), self._score_column(docs).alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Keep rows that score below ``threshold``, preserving all columns. Does not shuffle."""
        return docs.filter(self._score_column(docs) < threshold)

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            _build_features(
                Evidence.of(texts, self.panel.vocabulary), self.panel
            ).times(self.weights)
        )

    def _score_column(self, docs: DataFrame) -> Column:
        ship_package(docs.sparkSession)

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                slices = slice_text_batches([pa.record_batch({"text": texts})])
                yield pa.array(
                    np.concatenate(
                        [[], *(self.score_texts(batch["text"]) for batch in slices)]
                    )
                )

        return arrow_udf(score_batches, "double")(clean_text_column())


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    """Sample one ``text`` per near-duplicate cluster (``family``), with its ``label`` and an initial ``guess``."""

    def sample_ids(df: DataFrame) -> DataFrame:
        return (
            df.filter(isnotnull("doc_id"))
            .orderBy(xxhash64("doc_id"))
            .limit(sample_rows)
        )

    seed_voters = VoterEnsemble.seeded()

    def annotate_batch(batch: pa.RecordBatch) -> Columns:
        label = batch["label"].to_numpy()
        abuse = seed_voters.abuse(Evidence.of(batch["text"], seed_voters.vocabulary))
        cluster_keys = [minhash_key(text) for text in batch["text"].to_pylist()]
        initial_label = np.where(label == _UNKNOWN_LABEL, abuse, label) > 0
        return {
            "family": cluster_keys,
            "label": label,
            "guess": initial_label,
            "text": batch["text"],
        }

    is_toxic = (F.max(col("toxic").cast("int")) > 0).cast("int").alias("label")
    doc_labels = labels.filter(isnotnull("toxic")).groupBy(doc_id()).agg(is_toxic)
    # At most 2 * `sample_rows` ids, which bounds the broadcast and the text shuffles below.
    sampled_ids = sample_ids(doc_labels).union(
        sample_ids(docs.select(doc_id(), lit(_UNKNOWN_LABEL)))
    )
    texts = (
        select_texts(docs)
        .join(broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"), F.max("text").alias("text"))
    )
    annotated = map_texts(
        texts, annotate_batch, "family bigint, label int, guess boolean, text string"
    )
    representatives = annotated.groupBy("family").agg(
        F.max(struct("label", "guess", "text")).alias("best")
    )
    return representatives.select("family", "best.*")


def _collect_evidence(
    sample: DataFrame, voters: VoterEnsemble
) -> tuple[Evidence, np.ndarray]:
    def extract_evidence(batch: pa.RecordBatch) -> Columns:
        evidence = Evidence.of(batch["text"], voters.vocabulary)
        offsets = np.searchsorted(evidence.counts.row, np.arange(len(batch) + 1))
        return {
            "family": batch["family"],
            "label": batch["label"],
            "terms": pa.ListArray.from_arrays(
                offsets, evidence.counts.column.astype(np.int32)
            ),
            "counts": pa.ListArray.from_arrays(
                offsets, evidence.counts.value.astype(np.int32)
            ),
            "patterns": _pack_flags(evidence.patterns),
            "n_words": evidence.n_words,
        }

    schema = "family bigint, label int, terms array<int>, counts array<int>, patterns bigint, n_words bigint"
    table = map_texts(sample, extract_evidence, schema).toArrow().sort_by("family")
    row_idx = np.repeat(
        np.arange(len(table), dtype=np.int32),
        pc.list_value_length(table["terms"]).to_numpy(),
    )
    col_idx, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "counts")
    )
    counts = Sparse((len(table), len(voters.vocabulary)), row_idx, col_idx, values)
    patterns = _unpack_flags(table["patterns"].to_numpy(), len(TOXIC_PATTERNS))
    return (
        Evidence(counts, patterns, table["n_words"].to_numpy()),
        table["label"].to_numpy(),
    )


def _fit_label_model(
    docs: DataFrame, voters: VoterEnsemble, sample_votes: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the label model to corpus-wide vote pattern counts. The number of voters bounds the number of patterns."""

    def count_patterns(batch: pa.RecordBatch) -> Columns:
        votes = voters.votes(Evidence.of(batch["text"], voters.vocabulary))
        patterns, counts = np.unique(_pack_flags(votes), return_counts=True)
        return {"pattern": patterns, "count": counts}

    partial_counts = map_texts(
        select_texts(docs).select("text"),
        count_patterns,
        "pattern bigint, count bigint",
    )
    totals = (
        partial_counts.groupBy("pattern")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("pattern")
    )
    patterns = totals["pattern"].to_numpy()
    counts = totals["count"].to_numpy()
    pattern_idx = np.searchsorted(patterns, _pack_flags(sample_votes))
    labeled = np.column_stack(
        [
            np.bincount(pattern_idx[labels == label], minlength=len(patterns))
            for label in (0, 1)
        ]
    )
    unlabeled = counts - labeled.sum(axis=1)
    # Upweight labeled documents to match the unlabeled total, so that a large corpus cannot outweigh them.
    label_weight = max(1, unlabeled.sum() / max(labeled.sum(), 1))
    return LabelModel.fit(
        _unpack_flags(patterns, len(voters.names)),
        unlabeled,
        labeled * label_weight,
        voters.polarity,
    )


def _build_features(evidence: Evidence, voters: VoterEnsemble) -> Sparse:
    """Build the classifier's feature matrix.

    The columns are log-scaled term counts; votes; per-lexicon log-scaled hit counts, log-scaled text lengths
    (zero without a hit) and presence flags; and an intercept.
    """
    hits = voters.lexicon_counts(evidence)
    lengths = (hits > 0) * np.log1p(evidence.n_words / 500)[:, None]
    dense_features = np.column_stack(
        [voters.votes(evidence), np.log1p(hits), lengths, hits > 0, np.ones(len(hits))]
    )
    return replace(evidence.counts, value=np.log1p(evidence.counts.value)).beside(
        dense_features
    )


def _pack_flags(flags: np.ndarray) -> np.ndarray:
    return flags @ (1 << np.arange(flags.shape[1]))


def _unpack_flags(bitmasks: np.ndarray, n_flags: int) -> np.ndarray:
    return (bitmasks[:, None] >> np.arange(n_flags)) & 1 == 1
