"""Tests for the prefix trie and tree contraction against pure Python references. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import size, split

from storelens.llm import prefix_trie, tree_contraction
from storelens.llm.prefix_trie import build_trie, with_end_digests
from storelens.llm.tree_contraction import subtree_totals
from tests.comparing import to_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

TURN_SCHEMA = pa.struct(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
]


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, TURN_SCHEMA))
    ).repartition(3)


def reference_trie(conversations):
    """Return the expected trie nodes for a mapping of conversation IDs to lists of (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    child_counts = Counter()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[
                tuple((role or "", text or "") for role, text in turns[:depth])
            ].append(conv_id)
    child_counts.update(prefix[:-1] for prefix in ids_by_prefix if prefix)

    def build_node(prefix):
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in ids_by_prefix[prefix]
            if len(conversations[conv_id]) == len(prefix)
        )
        return (
            *(
                ids_by_prefix[prefix][0],
                len(prefix),
                ids_by_prefix[prefix[:-1]][0] if prefix else None,
                len(ids_by_prefix[prefix]),
            ),
            *(child_counts[prefix], sum(not child_counts[other] for other in subtree)),
            sum(
                (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
            hashlib.sha256(ending_ids.encode()).hexdigest(),
        )

    return sorted(map(build_node, ids_by_prefix), key=lambda row: row[:2])


def test_subtree_totals_converge_in_few_rounds_for_varied_tree_shapes(
    spark, monkeypatch
):
    rng, tree_size = random.Random(1), 500
    parent_fns = [
        lambda n: n - 1,
        lambda n: 0,
        lambda n: (n - 1) // 2,
        lambda n: (n - 1) // 2 * 2,
        rng.randrange,
    ]
    parents = {-1: None}
    for root, parent_fn in zip(range(0, 5 * tree_size, tree_size), parent_fns):
        parents |= {root: None} | {
            root + n: root + parent_fn(n) for n in range(1, tree_size)
        }
    weights = {node: rng.choice([None, *range(-5, 50)]) for node in parents}
    depths = {None: -1}
    for node, parent in parents.items():
        depths[node] = depths[parent] + 1
    child_counts = Counter(parents.values())
    totals = Counter()
    sizes = Counter()
    for node, parent in reversed(parents.items()):
        totals[node] += weights[node] or 0
        sizes[node] += 1
        totals[parent], sizes[parent] = (
            totals[parent] + totals[node],
            sizes[parent] + sizes[node],
        )

    rows = [
        (node, parent, depths[node], child_counts[node], weights[node], 1)
        for node, parent in parents.items()
    ]
    nodes = spark.createDataFrame(
        rows,
        "node long, parent long, depth long, n_children long, is_leaf long, sum_0 long",
    )
    rake_calls = []
    original_rake = tree_contraction._rake
    monkeypatch.setattr(
        tree_contraction,
        "_rake",
        lambda *args: rake_calls.append(1) or original_rake(*args),
    )
    results = to_sorted_rows(subtree_totals(nodes, ["is_leaf", "sum_0"]))
    assert (
        results == [(node, totals[node], sizes[node]) for node in sorted(parents)]
        and len(rake_calls) <= 10
    )


def test_trie_matches_reference_for_edge_case_long_and_duplicate_conversations(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "STRETCH_TURNS", 4)
    monkeypatch.setattr(prefix_trie, "STRETCH_IDS", 8)
    rng = random.Random(2)
    turn_pool = [
        ("user", "Hi"),
        ("user", "Hi"),
        ("use", "rHi"),
        ("assistant", "Hi"),
        (None, None),
        ("", ""),
    ]
    conversations = {
        conv_id: rng.choices(turn_pool, k=rng.randrange(6))
        for conv_id in range(-20, 150)
    }
    long_conv = [("user", text) for text in [*EDGE_CASE_TEXTS, "x" * 200_000]] * 3
    conversations |= {
        200: long_conv,
        201: long_conv[:13] + turn_pool,
        202: long_conv[:8],
        203: long_conv[::-1],
        1 << 40: long_conv,
    }
    rows = [
        (conv_id, 3 * position - 4, *turn)
        for conv_id, conv in conversations.items()
        for position, turn in enumerate(conv)
    ]
    turns = with_conflicting_columns(
        make_turns_df(spark, [*rows, (None, 0, "user", "lost")]),
        "member",
        "depth",
        "position",
        "high",
    )
    conv_ids = spark.createDataFrame(
        [(conv_id,) for conv_id in [*conversations, 7, None]], "conv_id long"
    )
    trie = build_trie(turns, conv_ids)
    assert to_sorted_rows(with_end_digests(trie), *COLUMNS) == reference_trie(
        conversations
    )
    assert to_sorted_rows(trie.ends, "member", "depth") == sorted(
        (conv_id, len(conv)) for conv_id, conv in conversations.items()
    )


def test_null_turns_sort_first_and_ties_break_deterministically(spark):
    tied_turns = [
        (5, "user", "a b"),
        (5, "user", "c"),
        (5, "user", "c"),
        (None, "system", "Be brief"),
    ]
    rows = [
        *((1, *turn) for turn in tied_turns),
        *((2, *turn) for turn in tied_turns[::-1]),
        (3, 9, "system", "Be brief"),
    ]
    nodes = build_trie(
        make_turns_df(spark, rows), tokens=size(split("text", " "))
    ).nodes
    assert to_sorted_rows(nodes, "depth", "n_convs", "n_ends") == [
        (0, 3, 0),
        (1, 3, 1),
        (2, 2, 0),
        (3, 2, 0),
        (4, 2, 2),
    ]
    assert to_sorted_rows(nodes.filter("depth = 0"), "saved_tokens") == [(2 * 2 + 4,)]


@pytest.mark.parametrize("turnless", [[], [4, 3]])
def test_empty_turns_produce_at_most_a_root_node(spark, turnless):
    conv_ids = spark.createDataFrame(
        [(conv_id,) for conv_id in turnless], "conv_id long"
    )
    nodes = with_end_digests(build_trie(make_turns_df(spark, []), conv_ids))
    assert to_sorted_rows(nodes, *COLUMNS) == reference_trie(
        dict.fromkeys(turnless, [])
    )


def test_final_query_plan_does_not_grow_with_depth(spark, capsys):
    nodes = with_end_digests(
        build_trie(make_turns_df(spark, [(1, turn, "user", "Hi") for turn in range(8)]))
    )
    nodes.explain()
    assert capsys.readouterr().out.count("SortMergeJoin") == 2
    assert to_sorted_rows(nodes, *COLUMNS) == reference_trie({1: [("user", "Hi")] * 8})


def test_plan_size_estimates_do_not_compound_across_rounds(spark):
    node_exprs = [
        "id AS node",
        "nullif(id - 1, -1) AS parent",
        "id AS depth",
        "int(id < 15) AS n_children",
        "1 AS weight",
    ]
    totals = subtree_totals(spark.range(16).selectExpr(*node_exprs), ["weight"])
    assert (
        int(
            totals._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        ).bit_length()
        < 70
    )
    assert to_sorted_rows(totals) == [(node, 16 - node) for node in range(16)]
