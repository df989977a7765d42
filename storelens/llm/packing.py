"""Pack documents into training sequences so that related documents share a context window.

Each window starts with a seed document. A sharded BM25 index retrieves the seed's neighbours from the whole corpus,
and unused neighbours fill the window in score order. A document that overflows is split, and its remainder becomes a
new seed. See Zhao et al., "Analysing the Impact of Sequence Composition on Language Model Pre-Training" (ACL 2024).

A seed and its fillers form a *run*. Retrieval continues while the window has capacity and an unused document shares a
term with the seed. Runs that still do not end on a window boundary are concatenated in topic order, so only the final
window is padded. The layout is computed without shuffling any text.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.window import WindowSpec

from storelens.joins import join_group_totals, never_broadcast
from storelens.llm.arrays import (
    lengths_to_offsets,
    owners,
    pack,
    concat_ranges,
    slice_by_size,
    unpack,
)
from storelens.llm.claims import fill_from_index
from storelens.llm.frames import (
    checkpoint_and_release,
    estimate_num_partitions,
    valid_utf8_text,
)
from storelens.llm.neighbours import NeighbourIndex, RetrievalConfig
from storelens.llm.tokenizing import encoder_for

_ENCODE_BATCH_BYTES = 6 << 20
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 1024,
    eos_id: int = 0,
    retrieval: RetrievalConfig = RetrievalConfig(),
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize every `text`, append `eos_id`, and pack the token ids into sequences of `sequence_length`.

    `tokenizer_file` is a `tokenizers` file that the calling process can read. `retrieval` configures the neighbour
    search. The index has roughly one shard per `shard_bytes` of text, which bounds task memory and does not affect the
    result.

    Returns one row per piece: `doc_id`, `start` and `length` within the document's `doc_tokens`, a zero-based
    `sequence_id`, the `offset` in that sequence, and `ids` as little-endian 32-bit integers. Every token belongs to
    exactly one piece, and all sequences except the last are full. Null and empty texts produce only `eos_id`, and texts
    are never truncated. Score ties are broken by row hash. Every row is packed, including duplicates and rows with a
    null id. Empty input yields empty output, and other columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long"), valid_utf8_text(), xxhash64("doc_id", "text")
    )
    texts = texts.toDF("doc_id", "text", "node")
    index = NeighbourIndex.of(texts, retrieval, shard_bytes)

    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = np.promote_types(
        encoder_for(tokenizer_json).id_type, np.min_scalar_type(eos_id)
    )
    encoded = checkpoint_and_release(
        _tokenize_texts(texts, tokenizer_json, id_type, eos_id)
    )
    token_counts = checkpoint_and_release(encoded.select("row", "node", "tokens"))
    num_partitions = estimate_num_partitions(docs.sparkSession, token_counts.count())
    runs = _build_runs(
        token_counts,
        index,
        sequence_length,
        retrieval.neighbours or math.inf,
        num_partitions,
    )
    parts = _assign_global_offsets(runs, sequence_length, num_partitions)
    with_parts = encoded.join(never_broadcast(parts), "row").select(
        "doc_id", "tokens", "ids", "parts"
    )
    return with_parts.mapInArrow(
        lambda batches: (
            _split_into_pieces(batch, id_type, sequence_length) for batch in batches
        ),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate each sequence's pieces into `ids`, with `n_tokens` giving the token count before padding.

    A sequence is padded to `sequence_length`, unless its own length is a power of two. `pieces` must match the output
    of `pack_documents`, which has no nulls, ties or duplicates in the columns used here. Empty input yields empty
    output, and other columns are ignored.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids"))).ids
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(ordered_ids, lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
    )
    padded = rpad("ids", 4 * sequence_length, lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    )


def _tokenize_texts(
    texts: DataFrame, tokenizer_json: str, id_type: np.dtype, eos_id: int
) -> DataFrame:
    """Replace each `text` with its token `ids` and their count, `tokens`, and add a unique `row` id.

    The caller must checkpoint the result to keep the `row` ids stable.
    """
    tokenizer_broadcast = texts.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), _ENCODE_BATCH_BYTES
            ):
                ids, offsets = encoder_for(tokenizer_broadcast.value).encode(
                    batch["text"][rows]
                )
                ids_with_eos = np.insert(
                    ids.astype(id_type, copy=False), offsets[1:], eos_id
                )
                token_columns = {
                    "tokens": np.diff(offsets) + 1,
                    "ids": pack(ids_with_eos, offsets + np.arange(len(offsets))),
                }
                yield pa.record_batch(
                    {name: batch[name][rows] for name in ("doc_id", "node")}
                    | token_columns
                )

    encoded = texts.mapInArrow(
        encode, "doc_id long, node long, tokens long, ids binary"
    )
    return encoded.withColumn("row", monotonically_increasing_id())


def _build_runs(
    token_counts: DataFrame,
    index: NeighbourIndex,
    sequence_length: int,
    max_neighbours: float,
    num_partitions: int,
) -> DataFrame:
    """Assign every row's `tokens` to runs. Each run lists its (`row`, `start`, `length`) spans in `stretches`."""
    # Among duplicate rows, only the first can be a seed or a filler. The others each form their own run.
    first_rows = token_counts.groupBy("node").agg(
        F.min("row").alias("first"), min_by("tokens", "row").alias("tokens")
    )
    first_rows = checkpoint_and_release(first_rows.coalesce(num_partitions))
    fillers, topics = fill_from_index(
        index, first_rows.drop("first"), sequence_length, max_neighbours
    )
    fillers = fillers.join(never_broadcast(first_rows), "node")
    filler_span = struct(
        "before",
        col("first").alias("row"),
        lit(0).alias("start"),
        col("taken").alias("length"),
    )
    fillers_by_seed = fillers.groupBy(col("seed").alias("node")).agg(
        F.max("turn").alias("turn"),
        F.sum("taken").alias("filling"),
        collect_list(filler_span).alias("fillers"),
    )
    nodes = first_rows.drop("tokens")
    for node_attributes in (topics, fillers.select("node", "taken"), fillers_by_seed):
        nodes = nodes.join(never_broadcast(node_attributes), "node", "left")

    def get_if_first_row(name: str, default: Column) -> Column:
        return coalesce(when(col("row") == col("first"), col(name)), default)

    start = get_if_first_row("taken", lit(0))
    seed_length = col("tokens") - start
    seed_span = struct(
        (-seed_length).alias("before"),
        "row",
        start.alias("start"),
        seed_length.alias("length"),
    )
    runs = join_group_totals(token_counts, nodes, ["node"]).filter(seed_length > 0)
    return runs.select(
        *("turn", "topic", "node", "row", seed_length.alias("own")),
        (seed_length + get_if_first_row("filling", lit(0))).alias("length"),
        concat(array(seed_span), get_if_first_row("fillers", array())).alias(
            "stretches"
        ),
    )


def _assign_global_offsets(
    runs: DataFrame, sequence_length: int, num_partitions: int
) -> DataFrame:
    """Order all runs globally and return each `row` with its `parts`: its spans and their global offsets, `at`.

    Prefix sums are computed per range partition. Partition bounds are sampled, so the partitions are checkpointed.
    """
    is_aligned = col("length") % sequence_length == 0
    sort_keys = [
        ~is_aligned,
        when(is_aligned, col("turn")).asc_nulls_last(),
        "topic",
        "node",
        "row",
    ]
    partitioned = checkpoint_and_release(
        runs.coalesce(num_partitions)
    ).repartitionByRange(*sort_keys)
    partitioned = checkpoint_and_release(
        partitioned.withColumn("slice", spark_partition_id())
    )

    def sum_preceding_lengths(window: WindowSpec) -> Column:
        return F.sum("length").over(window) - col("length")

    partitions = partitioned.groupBy("slice").agg(F.sum("length").alias("length"))
    partitions = partitions.select(
        "slice", sum_preceding_lengths(Window.orderBy("slice")).alias("slice_start")
    )
    seed_end = (
        col("slice_start")
        + sum_preceding_lengths(Window.partitionBy("slice").orderBy(*sort_keys))
        + col("own")
    )
    spans = (
        partitioned.join(partitions, "slice")
        .withColumn("seed_end", seed_end)
        .select("seed_end", inline("stretches"))
    )
    part = struct("start", "length", (col("seed_end") + col("before")).alias("at"))
    return spans.groupBy("row").agg(sort_array(collect_list(part)).alias("parts"))


def _split_into_pieces(
    docs: pa.RecordBatch, id_type: np.dtype, sequence_length: int
) -> pa.RecordBatch:
    """Split each document's token ids at part and sequence boundaries."""
    starts, lengths, global_offsets = (
        field.to_numpy() for field in docs["parts"].flatten().flatten()
    )
    piece_counts = (
        (global_offsets + lengths - 1) // sequence_length
        - global_offsets // sequence_length
        + 1
    )
    part_indices = owners(piece_counts)
    sequence_ids = concat_ranges(global_offsets // sequence_length, piece_counts)
    piece_starts = np.maximum(
        global_offsets[part_indices], sequence_ids * sequence_length
    )
    piece_lengths = (
        np.minimum(
            (global_offsets + lengths)[part_indices],
            (sequence_ids + 1) * sequence_length,
        )
        - piece_starts
    )
    row_indices = owners(docs["parts"].value_lengths().to_numpy())[part_indices]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(row_indices),
            "start": (starts - global_offsets)[part_indices] + piece_starts,
            "length": piece_lengths,
            "doc_tokens": docs["tokens"].take(row_indices),
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "ids": pack(
                unpack(docs["ids"], id_type)[0].astype("<u4"),
                lengths_to_offsets(piece_lengths),
            ),
        }
    )
