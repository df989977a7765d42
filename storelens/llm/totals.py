"""Corpus-wide totals for the keys in each block of a corpus, optionally excluding each key's own fold.

This is equivalent to joining an aggregate back to its input, but with one row per key and block that join would
shuffle several times the corpus size. Instead, a block sends each bucket one row with all its keys for that bucket
and receives one row of totals. A key is sent once per block, however often it occurs. If that is still too much
for one task, requests are routed through intermediaries that pre-aggregate them.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from storelens.llm.arrays import pack_varints, run_starts, unpack_varints

# Schema shared by requests and replies. Request entries hold keys and counts; reply entries hold only totals.
MESSAGE_SCHEMA = "bucket long, sender long, entries binary"
MAX_SENDERS_PER_TASK = 20_000
# The lowest bits of a key encode its fold. Keys that differ only in these bits refer to the same item.
FOLD_BITS = 3
FOLDS = 1 << FOLD_BITS


def _pack_rows(rows: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pack_varints(rows.ravel(), offsets * rows.shape[1])


def _pack_requests(entries: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack rows of a key and its counts. Keys are sorted within each message, so they are delta-encoded."""
    deltas = entries.copy()
    deltas[1:, 0] -= entries[:-1, 0]
    deltas[offsets[:-1]] = entries[offsets[:-1]]
    return _pack_rows(deltas, offsets)


def _unpack_requests(
    column: pa.ChunkedArray, counters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `_pack_requests` into entries and message offsets."""
    values, offsets = unpack_varints(column)
    entries = values.reshape(-1, 1 + counters)
    offsets = offsets // (1 + counters)
    last_keys = np.add.reduceat(entries[:, 0], offsets[:-1])
    entries[offsets[1:-1], 0] -= last_keys[:-1]
    entries[:, 0] = np.cumsum(entries[:, 0])
    return entries, offsets


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each 63-bit hash to a bucket. Range partitioning keeps the keys of a message close together."""
    return (keys >> 32) * num_buckets >> 31


def build_requests(
    sender: int, keys: np.ndarray, counts: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Build a block's per-bucket requests from its distinct `keys` and one row of `counts` per key."""
    order = np.argsort(keys)
    bucket_ids = assign_buckets(keys.take(order), num_buckets)
    starts = run_starts(bucket_ids)
    entries = _pack_requests(
        np.column_stack([keys, counts]).take(order, axis=0),
        np.append(starts, len(keys)),
    )
    return pa.record_batch(
        {
            "bucket": bucket_ids[starts],
            "sender": np.full(len(starts), sender),
            "entries": entries,
        }
    )


def read_replies(replies: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Return the totals for a block's requested keys, in the order of `keys`."""
    sorted_totals = unpack_varints(replies.sort_by("bucket")["entries"])[0].reshape(
        len(keys), -1
    )
    totals = np.empty_like(sorted_totals)
    totals[np.argsort(keys)] = sorted_totals
    return totals


def _sum_out_of_fold_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each key, sum the counts of the keys that differ only in fold. `keys` must be sorted and distinct."""
    starts = run_starts(keys >> FOLD_BITS)
    return (
        np.repeat(
            np.add.reduceat(counts, starts), np.diff(starts, append=len(keys)), axis=0
        )
        - counts
    )


def build_replies(
    requests: DataFrame, num_senders: int, counters: int, held_out: bool = True
) -> DataFrame:
    """Build a reply to each request with its keys' counts summed over all senders. Each key has `counters` counts.

    If `held_out` is true, return out-of-fold totals; otherwise, return the totals of the key itself.
    """

    def aggregate_entries(
        messages: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct keys with their sums, each entry's index into them, and the message offsets."""
        entries, offsets = _unpack_requests(messages["entries"], counters)
        key_indices, keys = pd.factorize(entries[:, 0], sort=True)
        sums = [
            np.bincount(key_indices, counts).astype(np.int64)
            for counts in entries.T[1:]
        ]
        return np.column_stack([keys, *sums]), key_indices, offsets

    def answer_requests(
        messages: pa.Table, upstream_replies: pa.Table | None = None
    ) -> pa.Table:
        aggregated, key_indices, offsets = aggregate_entries(messages)
        if upstream_replies is None:
            totals = (
                _sum_out_of_fold_counts(aggregated[:, 0], aggregated[:, 1:])
                if held_out
                else aggregated[:, 1:]
            )
        else:
            totals = unpack_varints(upstream_replies["entries"])[0].reshape(
                -1, counters
            )
        entries = _pack_rows(totals.take(key_indices, axis=0), offsets)
        return messages.select(["bucket", "sender"]).append_column("entries", entries)

    def merge_requests(messages: pa.Table) -> pa.Table:
        aggregated = aggregate_entries(messages)[0]
        header = {
            "bucket": messages["bucket"][:1],
            "sender": messages["intermediary"][:1],
        }
        return pa.table(
            header
            | {"entries": _pack_requests(aggregated, np.array([0, len(aggregated)]))}
        )

    if num_senders <= MAX_SENDERS_PER_TASK:
        return requests.groupBy("bucket").applyInArrow(
            lambda messages: answer_requests(messages), MESSAGE_SCHEMA
        )
    num_intermediaries = math.ceil(num_senders / MAX_SENDERS_PER_TASK)
    routed = requests.withColumn(
        "intermediary", pmod(xxhash64("sender"), lit(num_intermediaries))
    )
    groups = routed.groupBy("bucket", "intermediary")
    replies = build_replies(
        groups.applyInArrow(merge_requests, MESSAGE_SCHEMA),
        num_intermediaries,
        counters,
        held_out,
    )
    return groups.cogroup(replies.groupBy("bucket", "sender")).applyInArrow(
        answer_requests, MESSAGE_SCHEMA
    )
