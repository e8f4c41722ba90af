"""Incremental exact deduplication against snapshots of previous batches.

Texts are duplicates if they are equal after removing ASCII whitespace. Null text is treated as empty, so null, empty
and blank texts form one group. Each group keeps the row with the longest original text, breaking ties by smallest
id (nulls last). Among rows with the same id and text, only one is kept.

Duplicates within a batch are aggregated before the shuffle. The batch is then written as a snapshot and checked against
each earlier one. Writing a persistent snapshot shuffles its distinct texts once. Across batches of the same corpus,
a text is shuffled for byte comparison only if its digest passes a filter.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    isnull,
    length,
    lit,
    lower,
    pmod,
    replace,
    row_number,
    sha2,
    stack,
    struct,
    unhex,
)

from tripatlas.llm.documents import (
    doc_id,
    filter_by_row_keys,
    row_key,
    select_texts,
    clean_text_column,
)
from tripatlas.llm.snapshots import ContentStore, Snapshot
from tripatlas.scaling.joins import SkewedKeys
from tripatlas.storage.workspace import materialize, scratch_directory

_WHITE_SPACE = "\t\n\v\f\r "


def deduplicate_batch(
    docs: DataFrame, path: str, previous_snapshots: Sequence[Snapshot] = ()
) -> DataFrame:
    """Write a new batch as a snapshot at ``path`` and report its rows in the ``exact_duplicates`` format.

    Groups include rows from ``previous_snapshots``, so the retained row may belong to an earlier batch.
    """
    new_snapshot = _write_batch_snapshot(docs, path)
    matches = [
        snapshot.matches(new_snapshot).select("digest", "known.*")
        for snapshot in previous_snapshots
    ]
    groups = materialize(
        _add_up([new_snapshot.entries.drop("content"), *matches], ["digest"])
    )
    return _build_duplicate_report(
        docs.select(doc_id(), row_key(), _content_digest(_normalized_content())),
        groups,
        ["digest"],
    )


def exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, a ``kept`` flag and ``text_sha256``.

    The corpus is processed in ``batches`` parts, which bounds the size of each shuffle without changing the
    result. Empty input returns no rows.
    """
    with _snapshot_batches(docs, batches) as snapshots:
        batch_dfs = (
            snapshot.store.rows.withColumn("batch", lit(n))
            for n, snapshot in enumerate(snapshots)
        )
        members = reduce(DataFrame.union, batch_dfs).select(
            "claim.doc_id", "claim.row_key", "batch", "digest"
        )
        return _build_duplicate_report(
            materialize(members),
            _aggregate_duplicate_groups(snapshots),
            ["batch", "digest"],
        )


def drop_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Remove exact duplicates, preserving all columns of the retained rows."""
    with _snapshot_batches(docs, batches) as snapshots:
        return filter_by_row_keys(
            docs, _aggregate_duplicate_groups(snapshots).select("keeper.row_key")
        )


@contextmanager
def _snapshot_batches(docs: DataFrame, batches: int) -> Iterator[list[Snapshot]]:
    """Yield temporary snapshots, one per batch, each backed by a content store and cleaned up on exit."""
    if batches < 1:
        raise ValueError("batches must be at least 1")
    with scratch_directory(docs.sparkSession, "snapshots") as folder:
        yield [
            _write_batch_snapshot(
                select_texts(docs).filter(_batch_column(batches) == n),
                f"{folder}/{n}",
                f"{folder}/contents-{n}",
            )
            for n in range(batches)
        ]


def _aggregate_duplicate_groups(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return the corpus-wide row count (``copies``) and retained row (``keeper``) for each batch and digest."""
    partials = [
        snapshot.entries.drop("address").withColumn("batch", lit(n))
        for n, snapshot in enumerate(snapshots)
    ]
    for earlier, later in combinations(range(len(snapshots)), 2):
        # Emit each match in both directions so that each batch gets the other's partial aggregate.
        both_directions = stack(lit(2), lit(later), "known", lit(earlier), "new").alias(
            "batch", "other"
        )
        matches = materialize(snapshots[earlier].matches(snapshots[later]))
        partials.append(
            matches.select("digest", both_directions).select(
                "digest", "other.*", "batch"
            )
        )
    return materialize(_add_up(partials, ["batch", "digest"]))


def _write_batch_snapshot(
    docs: DataFrame, path: str, store_path: str | None = None
) -> Snapshot:
    """Write a batch as a snapshot with one entry per digest.

    If ``store_path`` is set, the contents are written there without a shuffle and the entries hold their addresses.
    """
    # The row with the smallest sort key is retained.
    sort_key = struct(
        (-length(clean_text_column())).alias("shortness"),
        isnull("doc_id").alias("lacks_id"),
        doc_id(),
        row_key(),
    )
    df = docs.select(
        _normalized_content().alias("content"), sort_key.alias("claim")
    ).select("*", _content_digest(col("content")))
    store = ContentStore.write(df, store_path) if store_path else None
    df, payload_column = (store.rows, "address") if store else (df, "content")
    entries = df.groupBy("digest").agg(
        first(payload_column).alias(payload_column),
        count("*").alias("copies"),
        F.min("claim").alias("keeper"),
    )
    return Snapshot.seal(entries, path, store)


def _add_up(partials: Sequence[DataFrame], group_keys: Sequence[str]) -> DataFrame:
    combined = reduce(DataFrame.unionByName, partials)
    return combined.groupBy(*group_keys).agg(
        F.sum("copies").alias("copies"), F.min("keeper").alias("keeper")
    )


def _build_duplicate_report(
    members: DataFrame, groups: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    is_first = row_number().over(Window.partitionBy("row_key").orderBy("digest")) == 1
    joined = SkewedKeys.among(groups, join_keys, "copies").join(
        members.withColumn("is_first", is_first), groups, join_keys
    )
    return joined.select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        col("copies").alias("group_size"),
        (col("is_first") & (col("row_key") == col("keeper.row_key"))).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _batch_column(batches: int) -> Column:
    return pmod(F.hash(col("doc_id").cast("bigint")), lit(batches)).alias("batch")


def _normalized_content() -> Column:
    return reduce(
        lambda text, char: replace(text, lit(char)), _WHITE_SPACE, clean_text_column()
    ).cast("binary")


def _content_digest(content: Column) -> Column:
    return unhex(sha2(content, 256)).alias("digest")
