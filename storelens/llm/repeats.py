"""Deduplicate repeated substrings with a distributed merge sort of suffixes.

1. Sample windows to choose the range splitters and to detect hot seeds, which are too frequent for a single task.
2. Each task sorts its suffixes in bounded-size runs, deduplicates exact copies locally, range-partitions the rest
   at the splitters, and shuffles the resulting segments front-coded.
3. Merge the segments of each range with LCP (longest common prefix) loser trees. The LCPs identify repeated windows.

Equal suffixes from different texts with the same id are not duplicates of each other, so step 2 cannot remove them.
Large groups are replaced by a single proxy for the merge, and a join propagates its result to its followers.

If a corpus needs more buckets than the maximum number of ranges, it is merged in two stages to avoid tiny segments:
each range is first merged in several subpartitions, whose suffixes are then repartitioned by seed hash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from storelens.functions.columns import evaluate_once, text_or_empty
from storelens.joins import never_broadcast
from storelens.llm.arrays import batch_by_size, pack, run_starts, unpack
from storelens.llm.frames import (
    checkpoint_and_release,
    restore_source_columns,
    join_findings,
    prepare_session,
    stash_source_columns,
)
from storelens.llm.suffixes import (
    FOLLOWER_DTYPE,
    MAX_WINDOW_BYTES,
    SEED_BYTES,
    SPAN_DTYPE,
    Suffixes,
    merge_spans,
    row_hashes,
)
from storelens.session import cut_lineage

MAX_RANGES = 8192
# Maximum number of seeds to split, prioritised by distinct key count. Results are exact whichever seeds are split.
MAX_HOT_SEEDS = 2_000_000
# Maximum number of suffixes a run emits per key when the input has duplicate ids.
MAX_TIES = 8
_SAMPLES_PER_BUCKET = 256
_SAMPLES_PER_SPLITTER = 64
_NULL_ID_SENTINEL = (1 << 63) - 1

_PIECES_SCHEMA = (
    "range int, part int, headers binary, tails binary, spans binary, followers binary"
)
# Each row is either a span or a follower. Columns that do not apply to its record type are null.
_MATCHES_SCHEMA = "doc long, variant long, start int, end int, proxy long, shift int"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, bucket_suffixes: int = 400_000
) -> DataFrame:
    """Remove from each `text` every window of `min_bytes` bytes that also occurs under a smaller `doc_id`.

    Texts are compared as UTF-8 bytes without normalisation, never across document boundaries. The result is exact.
    `bucket_suffixes` is the approximate number of suffixes a task holds in memory, at roughly 500 bytes each.

    Returns every row with `n_bytes`, `removed_spans` (maximal byte ranges as `start` and exclusive `end`) and
    `kept_bytes`, which is binary because a span boundary may fall inside a character. Null text is treated as empty,
    texts shorter than `min_bytes` are unchanged, and texts of any length are processed in chunks. Rows with the same
    id are not deduplicated against each other, so duplicate rows get identical results. Null ids sort last. Empty
    input yields empty output, and input columns with the same name as an output column are overwritten.
    """
    if not SEED_BYTES <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(
            f"min_bytes must lie between {SEED_BYTES} and {MAX_WINDOW_BYTES}."
        )
    prepare_session(docs.sparkSession)
    doc_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    content = text_or_empty("text").cast("binary")
    ids_repeat, total_bytes = docs.agg(
        count_distinct(doc_id) < count("*"), F.sum(length(content))
    ).first()
    # A content hash adds about 20% to the shuffle size, so only use it when ids are not unique.
    variant = xxhash64(content) if ids_repeat else lit(0).cast("long")
    keyed_df = stash_source_columns(
        docs, key=struct(doc_id.alias("doc"), variant.alias("variant")), content=content
    )

    texts_df = keyed_df.select("key.*", "content").filter(
        length("content") >= min_bytes
    )
    spans_df = _find_repeated_spans(
        texts_df,
        _plan_sort(texts_df, total_bytes or 0, min_bytes, bucket_suffixes, ids_repeat),
    )
    spans_df = spans_df.select(
        struct("doc", "variant").alias("key"), struct("start", "end").alias("spans")
    )
    keyed_df = evaluate_once(
        join_findings(keyed_df, spans_df, "key", "spans"),
        "cut",
        _remove_spans("content", "spans"),
    )
    return restore_source_columns(
        keyed_df,
        docs,
        n_bytes=length("content").cast("long"),
        removed_spans=col("cut.spans"),
        kept_bytes=coalesce("cut.rest", "content"),
    )


@dataclass(frozen=True)
class _SuffixSort:
    """Partitioning plan and per-task stages of the suffix sort. A bucket is one subpartition (`part`) of a range."""

    window: int
    run_suffixes: int
    splitters: np.ndarray
    parts: int
    hot_seeds: np.ndarray
    ids_repeat: bool

    def sort_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract suffixes from the texts, sort them into runs, and yield the runs as front-coded segments."""
        suffix_batches = (
            suffixes
            for batch in batches
            for suffixes in Suffixes.of_texts(
                *unpack(batch["content"], np.uint8),
                batch["doc"].to_numpy(),
                batch["variant"].to_numpy(),
                self.window,
            )
        )
        for buffer in batch_by_size(suffix_batches, len, self.run_suffixes):
            run = Suffixes.concatenate(buffer)
            buffer.clear()
            run = run.sorted()
            run, lcps, spans = run.without_copies(run.lcps())
            if (is_hot := self._is_hot(run)).any():
                hot_suffixes = run[np.flatnonzero(is_hot)]
                for indices in np.array_split(
                    np.arange(len(hot_suffixes)), self._runs_for(hot_suffixes)
                ):
                    dense_run = hot_suffixes[indices].one_per_window().sorted()
                    yield self._to_ranges(
                        *dense_run.without_copies(dense_run.lcps()), spans
                    )
                    spans = spans[:0]
                run = run[np.flatnonzero(~is_hot)]
                lcps = run.lcps()
            if len(run):
                yield self._to_ranges(run, lcps, spans)

    def deal_within_range(self, segments: pa.Table) -> pa.Table:
        """Merge a subset of a range's segments, then hash-partition the result to co-locate equal windows."""
        run, _, spans, followers = self._merge(segments)
        hashes = np.where(
            self._is_hot(run),
            row_hashes(run.keys),
            row_hashes(run.keys[:, :SEED_BYTES]),
        )
        part_ids = (hashes % self.parts).astype(np.int32)
        order = np.argsort(part_ids, kind="stable")
        run = run[order]
        segment_starts = run_starts(part_ids[order])
        range_ids = np.full(len(segment_starts), segments["range"][0].as_py())
        return pa.table(
            _serialize_pieces(
                run,
                run.lcps(),
                segment_starts,
                range_ids,
                part_ids[order][segment_starts],
                spans,
                followers,
            )
        )

    def find_repeats(self, segments: pa.Table) -> pa.Table:
        """Merge a bucket's segments into its slice of the suffix array, and return repeated spans and followers."""
        run, lcps, spans, followers = self._merge(segments)
        spans = merge_spans(np.concatenate([spans, run.repeated_spans(lcps)]))
        tables = [
            pa.table({name: records[name] for name in records.dtype.names})
            for records in (spans, followers)
        ]
        return pa.concat_tables(tables, promote_options="default")

    def _is_hot(self, run: Suffixes) -> np.ndarray:
        return _isin_sorted(run.keys[:, :SEED_BYTES], self.hot_seeds)

    def _runs_for(self, suffixes: Suffixes) -> int:
        return min(
            len(suffixes),
            math.ceil(
                len(suffixes) * (self.window - SEED_BYTES + 1) / self.run_suffixes
            ),
        )

    def _to_ranges(
        self, run: Suffixes, lcps: np.ndarray, *spans: np.ndarray
    ) -> pa.RecordBatch:
        followers = np.empty(0, FOLLOWER_DTYPE)
        if self.ids_repeat:
            run, lcps, followers = run.with_proxies(lcps, MAX_TIES)
        offsets = np.concatenate(
            [
                [0],
                np.searchsorted(_to_byte_strings(run.keys), self.splitters),
                [len(run)],
            ]
        )
        range_ids = np.flatnonzero(np.diff(offsets))
        # The first merge can use any subpartition, as long as segments are evenly distributed.
        part_ids = (
            row_hashes(
                run.origins[offsets[range_ids]]
                .view(np.uint8)
                .reshape(len(range_ids), -1)
            )
            % self.parts
        )
        return _serialize_pieces(
            run,
            lcps,
            offsets[range_ids],
            range_ids,
            part_ids,
            np.concatenate(spans),
            followers,
        )

    def _merge(
        self, segments: pa.Table
    ) -> tuple[Suffixes, np.ndarray, np.ndarray, np.ndarray]:
        run, lcps = Suffixes.merged(
            segments["headers"].to_pylist(), segments["tails"].to_pylist(), self.window
        )
        run, lcps, spans = run.without_copies(lcps)
        spans = np.concatenate([spans, unpack(segments["spans"], SPAN_DTYPE)[0]])
        return run, lcps, spans, unpack(segments["followers"], FOLLOWER_DTYPE)[0]


def _to_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _isin_sorted(seeds: np.ndarray, sorted_seeds: np.ndarray) -> np.ndarray:
    seeds = _to_byte_strings(seeds)
    return np.searchsorted(sorted_seeds, seeds, "left") < np.searchsorted(
        sorted_seeds, seeds, "right"
    )


def _serialize_pieces(
    run: Suffixes,
    lcps: np.ndarray,
    segment_starts: np.ndarray,
    range_ids: np.ndarray,
    part_ids: np.ndarray,
    spans: np.ndarray,
    followers: np.ndarray,
) -> pa.RecordBatch:
    """Serialize a run as one row per segment, distributing resolved spans and followers evenly across the rows."""

    def pack_evenly(records: np.ndarray) -> pa.Array:
        return pack(
            records,
            np.arange(len(segment_starts) + 1) * len(records) // len(segment_starts),
        )

    headers, tails = run.front_coded(lcps, np.append(segment_starts, len(run)))
    columns = {
        "range": range_ids.astype(np.int32),
        "part": part_ids.astype(np.int32),
        "headers": headers,
        "tails": tails,
    }
    return pa.record_batch(
        columns
        | {
            "spans": pack_evenly(merge_spans(spans)),
            "followers": pack_evenly(followers),
        }
    )


def _sample_keys(texts_df: DataFrame, window: int, step: int) -> DataFrame:
    """Return the distinct sort keys of roughly every `step`-th window, treating each as a standalone suffix."""
    first_start = pmod(xxhash64("doc", "variant"), lit(step)) + 1
    last_start = length("content") - window + 1
    starts = when(
        first_start <= last_start,
        sequence(first_start, last_start.cast("long"), lit(step).cast("long")),
    )
    windows = transform(
        starts, lambda start: substring("content", start.cast("int"), lit(window))
    )

    @arrow_udf("binary")
    def compute_sort_key(sampled_windows: pa.Array) -> pa.Array:
        dummy_ids = np.zeros(len(sampled_windows), np.int64)
        suffixes = Suffixes.concatenate(
            list(
                Suffixes.of_texts(
                    *unpack(sampled_windows, np.uint8), dummy_ids, dummy_ids, window
                )
            )
        )
        return pack(suffixes.keys, np.arange(len(suffixes) + 1))

    return (
        texts_df.select(explode(windows).alias("window"))
        .distinct()
        .select(compute_sort_key("window").alias("key"))
    )


def _plan_sort(
    texts_df: DataFrame,
    total_bytes: int,
    window: int,
    bucket_suffixes: int,
    ids_repeat: bool = False,
) -> _SuffixSort:
    """Choose range splitters and hot seeds from a sample. Both lists are bounded in size."""
    windows_per_suffix = (window - SEED_BYTES + 2) / 2
    num_buckets = math.ceil(total_bytes / windows_per_suffix / bucket_suffixes)
    num_ranges = min(
        max(num_buckets, texts_df.sparkSession.sparkContext.defaultParallelism),
        MAX_RANGES,
    )
    step = max(1, total_bytes // (max(num_buckets, num_ranges) * _SAMPLES_PER_BUCKET))
    sample_df = cut_lineage(_sample_keys(texts_df, window, step))

    seed_counts_df = sample_df.groupBy(
        substring("key", 1, SEED_BYTES).alias("seed")
    ).count()
    hot_seeds_df = seed_counts_df.filter(col("count") > _SAMPLES_PER_BUCKET // 4)
    if hot_seeds_df.count() > MAX_HOT_SEEDS:
        hot_seeds_df = hot_seeds_df.orderBy(desc("count"), "seed").limit(MAX_HOT_SEEDS)
    hot_seeds = np.sort(
        unpack(hot_seeds_df.select("seed").toArrow()["seed"], f"S{SEED_BYTES}")[0]
    )

    target_samples = MAX_RANGES * _SAMPLES_PER_SPLITTER
    subsample = (
        sample_df.filter(
            pmod(xxhash64("key"), lit(1 + sample_df.count() // target_samples)) == 0
        )
        .limit(2 * target_samples)
        .toArrow()
    )
    keys = (
        unpack(subsample["key"], np.uint8)[0]
        .reshape(len(subsample), 2 * window - SEED_BYTES + 2)
        .copy()
    )
    # Keep suffixes that share a seed in one range. Hot seeds are expanded per window, so they can be split anywhere.
    is_hot = _isin_sorted(keys[:, :SEED_BYTES], hot_seeds)
    keys[~is_hot, SEED_BYTES:] = 0
    order = np.argsort(_to_byte_strings(keys))
    weights = np.where(is_hot, windows_per_suffix, 1.0)[order]
    split_indices = run_starts(
        (np.cumsum(weights) - weights) * num_ranges // max(1.0, weights.sum())
    )[1:]
    splitters = np.unique(_to_byte_strings(keys)[order[split_indices]])
    return _SuffixSort(
        window,
        bucket_suffixes,
        splitters,
        max(1, math.ceil(num_buckets / num_ranges)),
        hot_seeds,
        ids_repeat,
    )


def _find_repeated_spans(texts_df: DataFrame, plan: _SuffixSort) -> DataFrame:
    broadcast_plan = texts_df.sparkSession.sparkContext.broadcast(plan)
    buckets = texts_df.mapInArrow(
        lambda batches: broadcast_plan.value.sort_runs(batches), _PIECES_SCHEMA
    ).groupBy("range", "part")
    if plan.parts > 1:
        repartitioned_df = buckets.applyInArrow(
            lambda segments: broadcast_plan.value.deal_within_range(segments),
            _PIECES_SCHEMA,
        )
        buckets = repartitioned_df.groupBy("range", "part")
    matches_df = buckets.applyInArrow(
        lambda segments: broadcast_plan.value.find_repeats(segments), _MATCHES_SCHEMA
    )
    return (
        _propagate_spans_to_followers(checkpoint_and_release(matches_df))
        if plan.ids_repeat
        else matches_df.select(*SPAN_DTYPE.names)
    )


def _propagate_spans_to_followers(matches_df: DataFrame) -> DataFrame:
    """Return the matched spans plus those that followers inherit from proxies. AQE handles skewed proxy keys."""
    spans_df = matches_df.filter(isnull("proxy")).select(*SPAN_DTYPE.names)
    followers_df = matches_df.filter(isnotnull("proxy")).select(*FOLLOWER_DTYPE.names)
    joined_df = followers_df.join(
        never_broadcast(spans_df.withColumnRenamed("variant", "proxy")),
        ["doc", "proxy"],
    )
    shifted_df = joined_df.withColumns(
        {col_name: col(col_name) + col("shift") for col_name in ("start", "end")}
    )
    return spans_df.union(shifted_df.select(*SPAN_DTYPE.names))


def _remove_spans(content: str, sorted_spans: str) -> Column:
    """Return a struct of the merged `spans` and the remaining content, `rest`, which is null if nothing was removed."""

    @arrow_udf("struct<spans: array<struct<start: int, end: int>>, rest: binary>")
    def merge_and_remove_spans(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        flat_spans = span_lists.flatten()
        spans = np.zeros(len(flat_spans), SPAN_DTYPE)
        spans["doc"] = span_lists.value_parent_indices()
        spans["start"], spans["end"] = flat_spans.field("start"), flat_spans.field(
            "end"
        )
        spans = merge_spans(spans)
        offsets = np.searchsorted(spans["doc"], np.arange(len(contents) + 1))

        remaining_contents = [None] * len(contents)
        for row in np.unique(spans["doc"]).tolist():
            text, row_spans = (
                contents[row].as_py(),
                spans[offsets[row] : offsets[row + 1]],
            )
            gaps = zip(
                [0, *row_spans["end"].tolist()],
                [*row_spans["start"].tolist(), len(text)],
            )
            remaining_contents[row] = b"".join(text[start:end] for start, end in gaps)
        span_structs = pa.StructArray.from_arrays(
            [spans["start"], spans["end"]], ["start", "end"]
        )
        columns = [
            pa.ListArray.from_arrays(offsets, span_structs),
            pa.array(remaining_contents, pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, ["spans", "rest"])

    return merge_and_remove_spans(content, sorted_spans)
