"""Near-duplicate detection using SimHash fingerprints.

Two documents share an edge if the Hamming distance between their fingerprints is at most ``max_distance``, and
each connected component is a duplicate group. Null texts and texts without words have fingerprint zero and are
matched like any other. Texts are never truncated. Fingerprints are deduplicated before the search, so only
distinct fingerprints are compared.
"""

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct

from tripatlas.llm.batches import Columns, map_texts
from tripatlas.llm.components import connected_components
from tripatlas.llm.documents import filter_by_row_keys, row_key, select_texts
from tripatlas.llm.hamming_links import find_spanning_edges
from tripatlas.llm.pigeonhole import FINGERPRINT_BITS
from tripatlas.llm.shingles import shingle_hashes
from tripatlas.scaling.joins import SkewedKeys
from tripatlas.storage.workspace import materialize

# The largest batch whose per-bit counts fit in a 16-bit counter.
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, bigint ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Duplicate rows are preserved. Null ids are ignored when choosing ``component_id``, so it is null only if every
    id in the group is null. Empty input returns no rows.
    """
    fingerprinted_docs = materialize(fingerprint_documents(docs, shingle_words))
    groups = _group_fingerprints(fingerprinted_docs, max_distance)
    joined = SkewedKeys.among(groups, ["fingerprint"]).join(
        fingerprinted_docs, groups, ["fingerprint"]
    )
    return joined.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row with the smallest id from each duplicate group, preserving all columns."""
    groups = _group_fingerprints(
        fingerprint_documents(docs, shingle_words), max_distance
    )
    return filter_by_row_keys(
        docs, groups.filter("holds_first").select("first.row_key")
    )


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``doc_id``, ``row_key`` and SimHash ``fingerprint`` of each row."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        bits = np.array(
            [_majority_bits(text, shingle_words) for text in batch["text"].to_pylist()]
        )
        return {
            "doc_id": batch["doc_id"],
            "row_key": batch["row_key"],
            "fingerprint": np.packbits(bits).view("<i8"),
        }

    keyed_docs = select_texts(docs).select("*", row_key())
    return map_texts(
        keyed_docs,
        fingerprint_batch,
        "doc_id bigint, row_key string, fingerprint bigint",
    )


def _majority_bits(text: str, shingle_words: int) -> np.ndarray:
    """Return a mask of the bits set in more than half of the shingle hashes."""
    hashes = shingle_hashes(text, shingle_words)
    bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        ones = (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * ones.astype(np.int64) - len(hash_batch)
    return bit_votes > 0


def _group_fingerprints(docs: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to the representative row of its duplicate group.

    Returns the fingerprint's row ``count``, the representative as ``first``, and ``holds_first``, which is true
    if the representative has this fingerprint.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must be at least 0 and under {FINGERPRINT_BITS}"
        )
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")
    nodes = materialize(
        docs.groupBy("fingerprint").agg(
            count("*").alias("count"), F.min(sort_key).alias("own")
        )
    )
    roots = connected_components(
        find_spanning_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    linked_nodes = nodes.join(roots, "fingerprint")
    components = materialize(
        linked_nodes.groupBy("root").agg(
            count("*").alias("count"), F.min("own").alias("first")
        )
    )
    assignments = SkewedKeys.among(components, ["root"]).join(
        roots, components.drop("count"), ["root"]
    )
    first_row = coalesce("first", "own")
    return materialize(
        nodes.join(assignments, "fingerprint", "left").select(
            "fingerprint",
            "count",
            first_row.alias("first"),
            first_row.eqNullSafe(col("own")).alias("holds_first"),
        )
    )
