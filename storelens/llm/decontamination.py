"""Benchmark contamination detection: look up SimHash windows in a Hamming index, then verify candidates exactly.

One window per item length and position would cost dozens of fingerprints per word, so items are bucketed into size
classes. A class's window is slightly shorter than its shortest item, and every such window of an item is indexed.
Documents can then be scanned with a stride, and a copied item still contains one complete window.

The benchmark is indexed in blocks of bounded size. Each task fingerprints its texts once and probes the blocks
sequentially. Extra passes are needed only if the benchmark exceeds one broadcast, and they checkpoint only the leaks.
"""

import math
import pickle
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import lru_cache, partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    log2,
    map_from_entries,
    sort_array,
    struct,
    xxhash64,
)

from storelens.functions.columns import evaluate_once, union_all
from storelens.joins import join_group_totals
from storelens.llm.arrays import batch_by_size, mix64, owners, concat_ranges
from storelens.llm.frames import (
    restore_source_columns,
    join_findings,
    prepare_session,
    row_key,
    stash_source_columns,
    valid_utf8_text,
)
from storelens.llm.simhash import BitCounts, HammingIndex
from storelens.llm.words import TokenizedTexts, folded, iter_text_batches
from storelens.session import cut_lineage

_LEAKS_TYPE = "array<struct<item_id: long, start: int, end: int, similarity: double>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "start": pa.int32(),
            "end": pa.int32(),
            "similarity": pa.float64(),
        }
    )
)


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    text: str
    weights: Mapping[str, int]


class _SizeClass(NamedTuple):
    size: int
    stride: int


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.8,
    shingle_words: int = 5,
    radius: int = 11,
    block_chars: int = 500_000,
    blocks_per_pass: int = 100,
) -> DataFrame:
    """Find the spans of each `text` that match an item in `benchmark`, which has a numeric `item_id` and `text`.

    Words are case-insensitive alphanumeric runs, or single characters in scripts without spaces. Fingerprints are
    computed over word bigrams, and every window within Hamming distance `radius` of an item's window is a candidate.
    Its similarity is the weighted fraction of the item's shingles found in the best nearby window of exactly the
    item's length. Shingles are weighted by inverse item frequency, so a shared instruction alone is not a leak. Exact
    copies are always found. An item with fewer than `shingle_words` words, even just one, is a single shingle, and an
    item with no words matches nothing. Each task indexes about `block_chars` characters of items at a time, and
    `blocks_per_pass` such blocks are broadcast per scan of the documents.

    Returns every row with `contaminated` and `leaks`, a sorted array of `item_id`, `start`, `end` (code points,
    exclusive) and `similarity`. Ties go to the first window. Null and empty texts are never flagged, and an empty
    benchmark flags nothing. Texts are never truncated. Rows are searched independently, so null ids and duplicate rows
    are preserved, and empty input gives empty output. Existing columns with a result column's name are replaced.
    """
    prepare_session(docs.sparkSession)
    df = stash_source_columns(docs, key=row_key(), text=valid_utf8_text())
    search = partial(
        _find_leaks,
        min_similarity=min_similarity,
        shingle_words=shingle_words,
        radius=radius,
    )
    items = (
        _BenchmarkItem(*row)
        for row in _compute_item_weights(benchmark, shingle_words).toLocalIterator()
    )
    item_blocks = batch_by_size(items, lambda item: len(item.text), block_chars)
    blocks = (zlib.compress(pickle.dumps(block)) for block in item_blocks)
    passes = iter(lambda: list(islice(blocks, blocks_per_pass)), [])
    # The first pass, usually the only one, produces the output rows.
    first_pass = next(passes, None)
    leaks = (
        search(docs.sparkSession.sparkContext.broadcast(first_pass))
        if first_pass
        else array().cast(_LEAKS_TYPE)
    )
    if extra_leak_dfs := [
        _checkpoint_leaks(df, pass_blocks, search) for pass_blocks in passes
    ]:
        df, leaks = join_findings(
            df, union_all(extra_leak_dfs), "key", "stored"
        ), concat(leaks, "stored")
    df = evaluate_once(df, "leaks", leaks)
    return restore_source_columns(
        df, docs, contaminated=F.size("leaks") > 0, leaks=sort_array("leaks")
    )


def _checkpoint_leaks(
    df: DataFrame, blocks: Sequence[bytes], search: Callable[[Broadcast], Column]
) -> DataFrame:
    """Broadcast `blocks`, checkpoint one row per leak of their items, then destroy the broadcast."""
    broadcast_blocks = df.sparkSession.sparkContext.broadcast(blocks)
    leaks_df = evaluate_once(df, "leaks", search(broadcast_blocks))
    try:
        return cut_lineage(leaks_df.select("key", explode("leaks").alias("stored")))
    finally:
        broadcast_blocks.destroy()


def _tokenize_words(texts: Sequence[str]) -> TokenizedTexts:
    return TokenizedTexts(texts, folded(), split_unspaced=True)


def _shingles(
    text: str, words: TokenizedTexts, start: int, end: int, width: int
) -> list[str]:
    """Return the shingles of a single text for the word range [`start`, `end`)."""
    spans = zip(words.starts[start:end].tolist(), words.lengths[start:end].tolist())
    tokens = [text[offset : offset + length].casefold() for offset, length in spans]
    return [" ".join(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]


def _compute_item_weights(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each distinct item with its shingles' IDF weights, in integer thousandths so that sums are exact."""

    @arrow_udf("array<string>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        tokenized = ((text, _tokenize_words([text])) for text in texts.to_pylist())
        shingles = [
            _shingles(text, words, 0, len(words), min(shingle_words, len(words) or 1))
            for text, words in tokenized
        ]
        return pa.array(shingles, pa.list_(pa.string()))

    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"), valid_utf8_text().alias("text")
    ).distinct()
    num_items, num_chars = items.agg(count("*"), F.sum(F.length("text"))).first()
    items = items.withColumn("item", struct("item_id", xxhash64("text")))
    items = cut_lineage(items.repartition(1 + (num_chars or 0) // 1_000_000))
    item_shingles = items.select(
        "item", explode(array_distinct(extract_shingles("text"))).alias("shingle")
    )
    weights = item_shingles.groupBy("shingle").agg(
        ceil(1000 * log2(1 + num_items / count("*"))).alias("weight")
    )
    weighted = join_group_totals(item_shingles, weights, ["shingle"]).groupBy("item")
    weighted = weighted.agg(
        map_from_entries(collect_list(struct("shingle", "weight"))).alias("weights")
    )
    return (
        items.join(weighted, "item")
        .select("item_id", "text", "weights")
        .repartition(1 + (num_chars or 0) // 1_000_000)
    )


def _find_leaks(
    blocks: Broadcast, min_similarity: float, shingle_words: int, radius: int
) -> Column:
    @arrow_udf(_LEAKS_TYPE)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1)
        def build_index(block: bytes) -> _ItemIndex:
            return _ItemIndex(
                pickle.loads(zlib.decompress(block)),
                min_similarity,
                shingle_words,
                radius,
            )

        for texts in batches:
            groups = [_FingerprintedTexts(group) for group in iter_text_batches(texts)]
            leaks_by_row = [[] for _ in range(len(texts))]
            for index in map(build_index, blocks.value):
                for leaks, matches in zip(
                    leaks_by_row,
                    (matches for group in groups for matches in index.leaks(group)),
                ):
                    leaks += matches
            yield pa.array(leaks_by_row, _LEAKS_ARROW_TYPE)

    return search("text")


def _get_size_class(num_bigrams: int) -> _SizeClass:
    """Return the size class for an item with `num_bigrams` bigrams. Class lower bounds grow by a factor of 4/3."""
    if num_bigrams == 0:
        return _SizeClass(0, 1)
    lower_bound = 1
    while (next_bound := math.ceil(lower_bound * 4 / 3)) <= num_bigrams:
        lower_bound = next_bound
    stride = max(1, lower_bound // 4)
    return _SizeClass(lower_bound - stride + 1, stride)


def _hash_bigrams(texts: Sequence[str]) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized texts and their bigram hashes. ß is normalized to ss because its uppercase is SS."""
    words = _tokenize_words([text.replace("ß", "ss") for text in texts])
    return words, mix64(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])


def _windows(
    word_counts: np.ndarray, size: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and starting word offset of every window of `size` bigrams."""
    counts = np.maximum((word_counts - 1 - size) // stride + 1, 0)
    return owners(counts), concat_ranges(0, counts) * stride


def _fingerprints(
    words: TokenizedTexts, bit_counts: BitCounts, starts: np.ndarray, size: int
) -> np.ndarray:
    """Return the SimHash of each window of `size` bigrams at `starts`. A single-word window uses the word's hash."""
    return bit_counts.fingerprints(starts, size) if size else words.hashes[starts]


class _FingerprintedTexts:
    """A batch of texts whose window fingerprints are computed lazily and cached per size class."""

    def __init__(self, texts: Sequence[str]):
        self.texts = texts
        self._windows: dict[_SizeClass, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def windows(
        self, size_classes: Collection[_SizeClass]
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return the text index, starting word offset and fingerprint of every window, per size class."""
        if uncached := [
            size_class for size_class in size_classes if size_class not in self._windows
        ]:
            words, bigram_hashes = _hash_bigrams(self.texts)
            bit_counts = BitCounts(
                bigram_hashes, max(size_class.size for size_class in uncached)
            )
            for size_class in uncached:
                rows, starts = _windows(words.counts, *size_class)
                fingerprints = _fingerprints(
                    words, bit_counts, words.offsets[rows] + starts, size_class.size
                )
                self._windows[size_class] = (
                    rows.astype(np.int32),
                    starts.astype(np.int32),
                    fingerprints,
                )
        return [self._windows[size_class] for size_class in size_classes]


class _ItemIndex:
    """Hamming indexes over the windows of a block of benchmark items, one per size class."""

    def __init__(
        self,
        items: Sequence[_BenchmarkItem],
        min_similarity: float,
        shingle_words: int,
        radius: int,
    ):
        self._items = items
        self._min_similarity = min_similarity
        self._shingle_words = shingle_words
        words, bigram_hashes = _hash_bigrams([item.text for item in items])
        self._lengths = words.counts.tolist()
        bit_counts = BitCounts(bigram_hashes, max(self._lengths))
        classes = [_get_size_class(length - 1) for length in self._lengths]
        self._indexes = {}
        for size_class in set(classes):
            item_indices, starts = _windows(
                words.counts * [item_class == size_class for item_class in classes],
                size_class.size,
                1,
            )
            fingerprints = _fingerprints(
                words, bit_counts, words.offsets[item_indices] + starts, size_class.size
            )
            self._indexes[size_class] = (
                HammingIndex(fingerprints, radius),
                item_indices,
                starts,
            )

    def leaks(self, group: _FingerprintedTexts) -> list[list[tuple]]:
        """Return the verified leaks for each text."""
        leaks_by_row = [[] for _ in group.texts]
        for row, starts_by_item in self._candidates(group).items():
            words = _tokenize_words([group.texts[row]])
            for item_idx, starts in starts_by_item.items():
                leaks_by_row[row] += self._verify(
                    group.texts[row], words, item_idx, np.array(sorted(starts))
                )
        return leaks_by_row

    def _candidates(self, group: _FingerprintedTexts) -> dict[int, dict[int, set[int]]]:
        """Return candidate starting word offsets by text and item, derived by aligning matching windows."""
        candidates = defaultdict(lambda: defaultdict(set))
        windows = group.windows(self._indexes)
        for (index, item_indices, item_starts), (
            rows,
            window_starts,
            fingerprints,
        ) in zip(self._indexes.values(), windows):
            for queries, matches in index.search(fingerprints):
                starts = window_starts[queries] - item_starts[matches]
                for row, item_idx, start in zip(
                    rows[queries].tolist(),
                    item_indices[matches].tolist(),
                    starts.tolist(),
                ):
                    candidates[row][item_idx].add(start)
        return candidates

    def _verify(
        self, text: str, words: TokenizedTexts, item_idx: int, starts: np.ndarray
    ) -> set[tuple]:
        """Verify each cluster of candidate offsets by sliding an item-length window over the surrounding words."""
        item_id, _, weights = self._items[item_idx]
        length = min(self._lengths[item_idx], len(words))
        width = min(self._lengths[item_idx], self._shingle_words)
        margin, leaks = length // 4 + 1, set()
        for cluster in np.split(
            starts, np.flatnonzero(np.diff(starts) > 2 * margin) + 1
        ):
            low, high = np.clip(
                [cluster[0] - margin, cluster[-1] + margin], 0, len(words) - length
            ).tolist()
            shingles = _shingles(text, words, low, high + length, width)
            weight, offset = _find_max_weight_window(
                shingles, length - width + 1, weights
            )
            if (similarity := weight / sum(weights.values())) >= self._min_similarity:
                first = low + offset
                last = low + offset + length - 1
                leaks.add(
                    (
                        item_id,
                        words.starts[first],
                        words.starts[last] + words.lengths[last],
                        similarity,
                    )
                )
        return leaks


def _find_max_weight_window(
    shingles: Sequence[str], size: int, weights: Mapping[str, int]
) -> tuple[int, int]:
    """Return the maximum total weight of distinct shingles in a window of `size`, and the first such window's start."""
    window_counts, weight, best = Counter(), 0, (0, 0)
    for end, incoming in enumerate(shingles, 1):
        window_counts[incoming] += 1
        weight += weights.get(incoming, 0) if window_counts[incoming] == 1 else 0
        if end >= size:
            best = (weight, end - size) if weight > best[0] else best
            window_counts[outgoing := shingles[end - size]] -= 1
            weight -= weights.get(outgoing, 0) if window_counts[outgoing] == 0 else 0
    return best
