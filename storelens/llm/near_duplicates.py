"""Near-duplicate detection with SimHash: group documents whose fingerprints are within a small Hamming distance.

Exact duplicates share a fingerprint, and only distinct fingerprints are joined, so duplicates add no join cost.
"""

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from storelens.functions.columns import evaluate_once, text_or_empty
from storelens.joins import join_group_totals, never_broadcast
from storelens.llm.arrays import lengths_to_offsets, slice_by_size
from storelens.llm.frames import (
    restore_source_columns,
    prepare_session,
    row_key,
    stash_source_columns,
    split_words,
)
from storelens.llm.simhash import BitCounts
from storelens.llm.trie_join import find_near_duplicate_edges
from storelens.operators.components import find_connected_components
from storelens.session import cut_lineage

_SHINGLE_BATCH_SIZE = 1 << 13


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    block_size: int = 30_000,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ in at most `max_distance` bits.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles, after ASCII
    lowercasing. The search finds every edge. Each task holds a few blocks of at most `block_size` fingerprints at once.

    Returns one row per input row: `doc_id`, `text_hash`, `fingerprint`, `component_id` (the smallest id in the group)
    and `is_representative`. The representative is the document with that id, with ties broken by the smallest text
    hash. Duplicate rows get identical results. Null ids sort last, so `component_id` is null only if every id in the
    group is null. A text shorter than `shingle_words` forms a single shingle. Null and empty texts have fingerprint 0
    and are matched like any other. Texts are never truncated, empty input yields empty output, and other columns are
    ignored.
    """
    prepare_session(docs.sparkSession)
    fingerprinted = cut_lineage(_fingerprints(docs, shingle_words))
    sort_key = struct(col("key.doc_id").isNull(), "key")
    distinct = cut_lineage(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("senior"))
    )

    components = find_connected_components(
        find_near_duplicate_edges(distinct, max_distance, block_size)
    ).withColumnRenamed("node", "fingerprint")
    with_root = distinct.join(components, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives = with_root.groupBy("root").agg(F.min("senior").key.alias("leader"))
    with_representative = join_group_totals(
        with_root.select("fingerprint", "root"), representatives, ["root"]
    )
    return join_group_totals(
        fingerprinted, with_representative, ["fingerprint"]
    ).select(
        "key.*",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (col("leader") == col("key")).alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `near_duplicate_groups`.

    The row with the smallest `doc_id` is kept, with nulls last and ties broken by the smallest text hash. Identical
    rows count as duplicates. Null and empty texts fall into one group, and texts are never truncated. Empty input
    yields empty output, and other columns pass through regardless of their names.
    """
    representatives = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "is_representative"
    )
    representative_keys = representatives.select(
        struct("doc_id", "text_hash").alias("key")
    ).distinct()
    deduplicated = stash_source_columns(docs, key=row_key()).dropDuplicates(["key"])
    return restore_source_columns(
        deduplicated.join(never_broadcast(representative_keys), "key", "left_semi"),
        docs,
    )


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's `key` and SimHash `fingerprint` (a signed long).

    Spark hashes the shingles, and NumPy computes the bitwise majority vote.
    """

    @arrow_udf("long")
    def compute_simhash(hash_lists: pa.Array) -> pa.Array:
        sizes = hash_lists.value_lengths().to_numpy()
        fingerprints = np.zeros(len(hash_lists), np.uint64)
        for rows in slice_by_size(sizes, _SHINGLE_BATCH_SIZE):
            bit_counts = BitCounts(
                hash_lists[rows].flatten().to_numpy().view(np.uint64), sizes[rows].max()
            )
            fingerprints[rows] = bit_counts.fingerprints(
                lengths_to_offsets(sizes[rows])[:-1], sizes[rows]
            )
        return pa.array(fingerprints.view(np.int64))

    def hash_shingle(start: Column) -> Column:
        return xxhash64(
            concat_ws(
                " ", *[get("words", start + offset) for offset in range(shingle_words)]
            )
        )

    words = split_words(
        translate(text_or_empty("text"), ascii_uppercase, ascii_lowercase)
    )
    tokenized = evaluate_once(
        docs.select(row_key().alias("key"), "text"), "words", words
    )
    shingle_starts = sequence(lit(0), greatest(size("words") - shingle_words, lit(0)))
    hashes = when(size("words") > 0, transform(shingle_starts, hash_shingle)).otherwise(
        array()
    )
    return evaluate_once(tokenized, "hashes", hashes).select(
        "key", compute_simhash("hashes").alias("fingerprint")
    )
