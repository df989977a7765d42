"""Parallel packing of context windows, with the same result as a sequential greedy pass over the seeds.

In each round, every seed claims itself and as many of its best unused neighbours as fit in its window. Conflicting
claims go to the seed with the lowest priority hash, and a seed wins only if all of its claims are granted. Winners
therefore share no documents, as if they had been processed sequentially. The other seeds retry with the remaining
documents. As in Luby's independent set algorithm, few rounds are needed and the work per round shrinks geometrically.
Task and file counts shrink with it, regardless of the session's shuffle partition count.

Seeds that run out of neighbours then repeat the search over the unused documents until it finds no more.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bool_and,
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    row_number,
    size,
    when,
    xxhash64,
)

from storelens.functions.columns import union_all
from storelens.joins import join_group_totals, never_broadcast
from storelens.llm.frames import (
    ROWS_PER_TASK,
    checkpoint_and_release,
    checkpoint_in_loop,
    estimate_num_partitions,
)
from storelens.llm.neighbours import NeighbourIndex
from storelens.session import delete_checkpoints

_CANDIDATE_COLUMNS = ["seed", "place", "node", "tokens"]
_ALLOCATION_COLUMNS = ["before", "taken", "rest"]


def fill_from_index(
    index: NeighbourIndex, sizes: DataFrame, window_tokens: int, max_topic_size: float
) -> tuple[DataFrame, DataFrame]:
    """Alternate neighbour search and `fill_windows` until no unfilled seed shares a term with an unused document.

    If a topic has more than `max_topic_size` unused documents, every search would return the same few neighbours for
    all of them. They and the topic's other seeds are therefore removed from the search at once, and fill each other's
    windows when ordered by topic.
    Returns the fillers and the `topic` of every node that has one. Releases the index's lists.
    """
    topic_columns = ["node", "sender", "topic"]
    remainder = col("tokens") % window_tokens
    pending = sizes.select(
        "node", "tokens", lit(0).alias("filled"), lit(True).alias("on_offer")
    )
    topics = [index.found.select("node", "topic", lit(-1).alias("search"))]
    filler_dfs = []
    for iteration in count():
        num_partitions = estimate_num_partitions(sizes.sparkSession, pending.count())
        fillers = fill_windows(index.found, pending, window_tokens)
        joined = fillers.join(
            never_broadcast(pending.select(col("node").alias("seed"), "filled")), "seed"
        )
        cumulative = {
            "before": col("before") + col("filled"),
            "turn": col("turn").cast("long") + (iteration << 32),
        }
        filler_dfs.append(
            checkpoint_and_release(
                joined.withColumns(cumulative).drop("filled").coalesce(num_partitions)
            )
        )
        delete_checkpoints(fillers)
        if iteration and filler_dfs[-1].isEmpty():
            break
        pending = _apply_fillers(pending, filler_dfs[-1]).filter(
            col("on_offer") | (remainder != 0)
        )
        pending = checkpoint_in_loop(
            pending.join(
                never_broadcast(index.found.select(topic_columns)), "node"
            ).coalesce(num_partitions)
        )
        unused_counts = (
            pending.filter("on_offer").groupBy("topic").count().coalesce(num_partitions)
        )
        min_count, max_count = unused_counts.agg(F.min("count"), F.max("count")).first()
        if max_count and max_count > max_topic_size:
            hot_topics = unused_counts.filter(col("count") > max_topic_size)
            pending = checkpoint_and_release(
                join_group_totals(pending, hot_topics, ["topic"], "left").coalesce(
                    num_partitions
                )
            )
            topics.append(
                pending.filter(isnotnull("count")).select(
                    "node", "topic", lit(iteration).alias("search")
                )
            )
            pending = pending.filter(isnull("count"))
        if not min_count or min_count > max_topic_size:
            break
        index = index.narrowed(pending)
    index.release_lists()
    return union_all(filler_dfs), union_all(topics).groupBy("node").agg(
        max_by("topic", "search").alias("topic")
    )


def _apply_fillers(pending: DataFrame, fillers: DataFrame) -> DataFrame:
    """Update each node's `tokens`, received tokens (`filled`) and unused flag (`on_offer`) from `fillers`."""
    taken, unavailable = col("taken"), lit(False)
    deltas = fillers.select("node", -taken, lit(0), unavailable).union(
        fillers.select("seed", taken, taken, unavailable)
    )
    by_node = (
        pending.select("node", "tokens", "filled", "on_offer")
        .union(deltas)
        .groupBy("node")
    )
    sums = [F.sum(name).alias(name) for name in ("tokens", "filled")]
    return by_node.agg(*sums, bool_and("on_offer").alias("on_offer"))


def fill_windows(
    neighbours: DataFrame, sizes: DataFrame, window_tokens: int
) -> DataFrame:
    """Fill each seed's last, partial window with its unused `neighbours` in rank order, until they run out.

    Both DataFrames have one row per `node`, and `sizes` provides its `tokens`. A neighbour that overflows a window is
    split, and its remainder continues as a seed. Returns a checkpointed DataFrame with one row per filler `node`: its
    `seed`, the round the seed won (`turn`), the neighbour tokens `before` it, and the number of leading tokens `taken`.
    """
    # Each seed is its own candidate at position 0, so one join covers both its neighbours and its own remainder.
    exploded = posexplode(array_prepend("neighbours", col("node"))).alias(
        "place", "node"
    )
    candidates = neighbours.select(col("node").alias("seed"), exploded)
    spark, (num_candidates,) = (
        neighbours.sparkSession,
        neighbours.agg(F.sum(size("neighbours") + 1)).first(),
    )
    num_partitions = max_partitions = estimate_num_partitions(
        spark, num_candidates or 0
    )
    candidates = candidates.join(
        _hint_shuffle_hash(sizes.select("node", "tokens")), "node"
    )
    candidates = checkpoint_in_loop(
        _with_claims(candidates, window_tokens, num_partitions)
    )
    winner_dfs = []
    for turn in count():
        winner_dfs.append(
            checkpoint_and_release(
                _resolve_claim_conflicts(candidates, turn, num_partitions)
            )
        )
        remaining = _drop_used_candidates(candidates, winner_dfs[-1], num_partitions)
        previous = candidates
        candidates = checkpoint_in_loop(
            _with_claims(remaining, window_tokens, num_partitions)
        )
        delete_checkpoints(previous)
        if not (num_remaining := candidates.count()):
            break
        # Most rounds process only a few remaining candidates, and a single partition avoids shuffling them.
        num_partitions = (
            estimate_num_partitions(spark, num_remaining)
            if num_remaining > ROWS_PER_TASK
            else 1
        )
    winners = union_all(
        df.withColumn("turn", lit(turn)) for turn, df in enumerate(winner_dfs)
    )
    # Repartition to avoid writing one file per partition per round.
    fillers = (
        winners.filter(col("node") != col("seed")).drop("rest").repartition("seed")
    )
    fillers = checkpoint_in_loop(fillers.coalesce(max_partitions))
    delete_checkpoints(candidates, *winner_dfs)
    return fillers


def _hint_shuffle_hash(nodes: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the narrow per-node side, to avoid sorting the much larger candidate side."""
    return nodes.hint("shuffle_hash")


def _with_claims(
    candidates: DataFrame, window_tokens: int, num_partitions: int
) -> DataFrame:
    """Add each candidate's token offset (`before`) and claimed tokens (`taken`), dropping full or isolated seeds.

    `taken` is null for candidates beyond the window. A seed's last claim holds its total claim count in `needed`.
    """
    seed_window = Window.partitionBy("seed").orderBy("place")
    running_window = seed_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tokens = col("tokens")
    is_seed = col("place") == 0
    running_totals = candidates.coalesce(num_partitions).select(
        *_CANDIDATE_COLUMNS,
        pmod(
            -F.max(when(is_seed, tokens)).over(running_window), lit(window_tokens)
        ).alias("room"),
        F.sum(when(is_seed, 0).otherwise(tokens)).over(running_window).alias("end"),
        row_number().over(seed_window).alias("number"),
        lead("place").over(seed_window).alias("next"),
    )
    capacity = col("room")
    end = col("end")
    is_last = isnull("next")
    start = when(is_seed, 0).otherwise(end - tokens)
    eligible = running_totals.filter((capacity > 0) & ~(is_seed & is_last)).coalesce(
        num_partitions
    )
    return eligible.select(
        *_CANDIDATE_COLUMNS,
        start.alias("before"),
        when(start < capacity, least(end, capacity) - start).alias("taken"),
        when(is_last | (end >= capacity), col("number")).alias("needed"),
    )


def _resolve_claim_conflicts(
    candidates: DataFrame, turn: int, num_partitions: int
) -> DataFrame:
    """Return the claims of seeds that won all of theirs, with the leftover tokens in `rest` (0 for a self-claim)."""
    remainder = when(col("place") == 0, 0).otherwise(col("tokens") - col("taken"))
    claims = (
        candidates.filter(isnotnull("taken"))
        .withColumn("rest", remainder)
        .coalesce(num_partitions)
    )
    # The hash is injective on longs, so no two seeds get the same priority.
    priority = xxhash64(lit(str(turn)), "seed")
    granted = claims.groupBy("node").agg(
        *[
            min_by(name, priority).alias(name)
            for name in ("seed", "needed", *_ALLOCATION_COLUMNS)
        ]
    )
    seed_window = Window.partitionBy("seed")
    flagged = granted.coalesce(num_partitions).withColumn(
        "has_all", F.count("*").over(seed_window) == F.max("needed").over(seed_window)
    )
    return flagged.filter("has_all").drop("has_all", "needed").coalesce(num_partitions)


def _drop_used_candidates(
    candidates: DataFrame, winners: DataFrame, num_partitions: int
) -> DataFrame:
    """Drop candidates whose documents are now used. A used document remains a seed only for its leftover tokens."""
    used = winners.select("node", "rest")
    joined = candidates.select(_CANDIDATE_COLUMNS).join(
        broadcast(used) if num_partitions == 1 else _hint_shuffle_hash(used),
        "node",
        "left",
    )
    remaining = joined.filter(isnull("rest") | (col("place") == 0))
    return remaining.withColumn("tokens", coalesce("rest", "tokens")).select(
        _CANDIDATE_COLUMNS
    )
