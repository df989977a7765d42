"""Build a trie of conversation prefixes and count the tokens saved by computing each shared prefix only once.

Each turn is reduced to a 128-bit hash on the map side, so no text is shuffled. A prefix is keyed by the cumulative XOR
of its turn hashes, each mixed with its position, so a single aggregation on that key produces all nodes.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    xxhash64,
)

from storelens.functions.columns import text_or_empty
from storelens.joins import join_group_totals, never_broadcast
from storelens.llm.frames import checkpoint_and_release, prepare_session
from storelens.llm.tree_contraction import subtree_totals
from storelens.ranking import add_group_row_numbers

# Turns per chunk. Long conversations are split into chunks that can be hashed in separate tasks.
STRETCH_TURNS = 4096
# Maximum ids per chunk when collecting the conversations that end at a node.
STRETCH_IDS = 1 << 16

_HASH_COLUMNS = ["high", "low"]
_PARENT_HASH_COLUMNS = ["parent_high", "parent_low"]
_PREFIX_KEY = ["depth", *_HASH_COLUMNS]
_DIGEST_BATCH_SIZE = 10_000


class ConversationTrie(NamedTuple):
    """Trie `nodes`, keyed by `conv_id` and `depth`, and `ends`, which maps each `member` to its terminal node."""

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
) -> ConversationTrie:
    """Build a prefix trie from `turns`, which has the columns `conv_id`, `turn`, `role` and `text`.

    Each distinct prefix of d turns is a node at depth d, and the conversations that share the prefix are its members.
    The root is the empty prefix. `conversations` may supply additional `conv_id` values that have no turns and
    therefore end at the root. `tokens` is the token count per turn and defaults to the text length in code points.

    Each node has `conv_id` (smallest member id), `depth`, `parent_conv_id` (null for the root), `n_convs`, `n_ends`
    (members that end at the node), `n_tokens` (of its last turn) and `n_children`. Two more columns aggregate over its
    subtree, including the node itself: `n_leaves` counts leaves, and `saved_tokens` sums `(n_convs - 1) * n_tokens`.

    A null role or text is treated as empty, and texts are never truncated. A null `turn` sorts first. Rows are not
    deduplicated, and ties on `turn` are broken by content hash, so the order is consistent across conversations. Rows
    with a null `conv_id` are dropped. If there are no conversations, the trie is empty and has no root. Other columns
    are ignored.
    """
    prefixes = checkpoint_and_release(_build_prefixes(turns, conversations, tokens))
    nodes = prefixes.groupBy(*_PREFIX_KEY, *_PARENT_HASH_COLUMNS).agg(
        F.min("member").alias("conv_id"),
        count("*").alias("n_convs"),
        count_if("is_end").alias("n_ends"),
        F.max("n_tokens").alias("n_tokens"),
    )
    nodes = checkpoint_and_release(
        nodes.withColumn("node", monotonically_increasing_id())
    )
    tree = checkpoint_and_release(_with_parent_and_child_count(nodes))
    weights = {
        "n_leaves": (col("n_children") == 0).cast("long"),
        "saved_tokens": (col("n_convs") - 1) * col("n_tokens"),
    }
    totals = subtree_totals(tree.withColumns(weights), list(weights))
    ends = join_group_totals(
        prefixes.filter("is_end"), nodes.select(*_PREFIX_KEY, "conv_id"), _PREFIX_KEY
    )
    return ConversationTrie(
        tree.join(never_broadcast(totals), "node").drop("node", "parent"),
        ends.select("member", "conv_id", "depth"),
    )


def with_end_digests(trie: ConversationTrie) -> DataFrame:
    """Return the nodes with `ends_sha256`, the SHA-256 of the sorted, comma-separated ids of the members ending there.

    Nodes where no member ends get the hash of the empty string. Hashing needs ordered input but can be incremental, so
    the ids are collected into chunks in parallel, and a single task then streams each node's chunks through the hash.
    """
    prepare_session(trie.nodes.sparkSession)
    node_key = ["conv_id", "depth"]
    chunk_id = shiftright("member", STRETCH_IDS.bit_length() - 1).alias("stretch")
    ids_csv = array_join(sort_array(collect_list("member")).cast("array<string>"), ",")
    chunks = trie.ends.groupBy(*node_key, chunk_id).agg(ids_csv.alias("listed"))
    sorted_chunks = (
        chunks.repartition(*node_key)
        .sortWithinPartitions(*node_key, "stretch")
        .drop("stretch")
    )
    digests = checkpoint_and_release(
        sorted_chunks.mapInArrow(
            _compute_digests, "conv_id long, depth long, ends_sha256 string"
        )
    )
    return trie.nodes.join(never_broadcast(digests), node_key, "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[tuple[int, int, str]]) -> str:
        hasher = hashlib.sha256()
        for i, (_, _, ids_csv) in enumerate(chunks):
            hasher.update(f"{',' if i else ''}{ids_csv}".encode())
        return hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        (*node_key, hash_chunks(chunks))
        for node_key, chunks in groupby(rows, lambda row: row[:2])
    )
    while digest_batch := list(islice(digests, _DIGEST_BATCH_SIZE)):
        yield pa.record_batch(
            list(zip(*digest_batch)), ["conv_id", "depth", "ends_sha256"]
        )


def _build_prefixes(
    turns: DataFrame, conversations: DataFrame | None, tokens: Column | None
) -> DataFrame:
    """Return one row per `member` and `depth` (starting at 0), with the hashes of that prefix and its parent."""
    role = text_or_empty("role")
    text = text_or_empty("text")
    hashed_turns = turns.filter(isnotnull("conv_id")).select(
        col("conv_id").cast("long").alias("member"),
        "turn",
        coalesce(length(text) if tokens is None else tokens, lit(0))
        .cast("long")
        .alias("n_tokens"),
        *[
            xxhash64(lit(half), role, text).alias(f"turn_{half}")
            for half in _HASH_COLUMNS
        ],
    )
    numbered_turns = add_group_row_numbers(
        checkpoint_and_release(hashed_turns),
        ["member"],
        ["turn", "turn_high", "turn_low"],
    )
    steps = numbered_turns.select(
        "member",
        col("position").alias("depth"),
        (col("position") == col("group_size")).alias("is_end"),
        "n_tokens",
        *[
            xxhash64(f"turn_{half}", "position").alias(f"step_{half}")
            for half in _HASH_COLUMNS
        ],
    )
    steps = checkpoint_and_release(steps)
    members = steps.select("member", lit(False).alias("is_end"))
    if conversations is not None:
        members = members.union(
            conversations.select(col("conv_id").cast("long"), lit(True)).dropna()
        )
    roots = members.groupBy("member").agg(bool_and("is_end").alias("is_end"))
    roots = roots.withColumns(
        dict.fromkeys([*_PREFIX_KEY, "n_tokens"], lit(0).cast("long"))
    )
    return _with_prefix_hashes(steps).unionByName(roots, allowMissingColumns=True)


def _with_prefix_hashes(steps: DataFrame) -> DataFrame:
    """Replace each turn's step hash with its prefix and parent hashes: the inclusive and exclusive cumulative XOR."""
    chunk_key = ["member", "stretch"]
    steps = steps.withColumn("stretch", floor((col("depth") - 1) / STRETCH_TURNS))
    chunk_window = Window.partitionBy(*chunk_key).orderBy("depth")
    member_window = Window.partitionBy("member").orderBy("stretch")
    xor_exprs = [bit_xor(f"step_{half}").alias(half) for half in _HASH_COLUMNS]
    chunk_hashes = steps.groupBy(chunk_key).agg(count("*").alias("turns"), *xor_exprs)
    carry_hashes = chunk_hashes.filter(col("turns") == STRETCH_TURNS).select(
        "member",
        (col("stretch") + 1).alias("next_stretch"),
        *[
            bit_xor(half).over(member_window).alias(f"carried_{half}")
            for half in _HASH_COLUMNS
        ],
    )
    joined = steps.join(
        never_broadcast(carry_hashes.withColumnRenamed("next_stretch", "stretch")),
        chunk_key,
        "left",
    )
    prefix_hashes = {
        half: bit_xor(f"step_{half}")
        .over(chunk_window)
        .bitwiseXOR(coalesce(f"carried_{half}", lit(0)))
        for half in _HASH_COLUMNS
    }
    parent_hashes = [
        col(half).bitwiseXOR(col(f"step_{half}")).alias(f"parent_{half}")
        for half in _HASH_COLUMNS
    ]
    return joined.withColumns(prefix_hashes).select(
        "member", "is_end", "n_tokens", *_PREFIX_KEY, *parent_hashes
    )


def _with_parent_and_child_count(nodes: DataFrame) -> DataFrame:
    """Replace the prefix hash columns with each node's `parent`, `parent_conv_id` and `n_children`."""
    parent_key = ["parent_depth", *_PARENT_HASH_COLUMNS]
    nodes = nodes.withColumn("parent_depth", col("depth") - 1)
    parents = nodes.select(*_PREFIX_KEY, "node", "conv_id").toDF(
        *parent_key, "parent", "parent_conv_id"
    )
    child_counts = nodes.groupBy(parent_key).count().toDF(*_PREFIX_KEY, "n_children")
    nodes_with_counts = nodes.join(
        never_broadcast(child_counts), _PREFIX_KEY, "left"
    ).fillna({"n_children": 0})
    columns = [
        "node",
        "parent",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_ends",
        "n_tokens",
        "n_children",
    ]
    return join_group_totals(nodes_with_counts, parents, parent_key, "left").select(
        columns
    )
