"""Learn a credential format as a probabilistic automaton by merging prefix tree states.

This is ALERGIA (Carrasco and Oncina, ICGI 1994) with one modification. Credential bodies are random, so branching
on every character would leave one example per path after a few steps, too few for any test to distinguish states.
A character therefore gets its own branch only where it is too frequent to be random, as in a fixed prefix.
All other characters share a wildcard branch, and each state tracks the counts of the characters that follow it.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase, digits
from typing import Self

import numpy as np

CHARACTER_CLASSES = (digits, ascii_lowercase, ascii_uppercase, "+/_.-")
# Symbol 0 is the end-of-string marker; characters start at index 1.
SYMBOLS = "$" + "".join(CHARACTER_CLASSES)

_ANY_SYMBOL = -1
# Maximum expected character frequency in a random body, reached when it has only decimal digits.
_RANDOM_SHARE = 0.1
# Maximum depth for comparing states. Lengths up to this are learned exactly; longer bodies become loops.
_LOOKAHEAD = 72
# Indicator matrix of the events whose frequencies are compared: each symbol and each character class.
_EVENTS = np.array(
    [
        [symbol in event for symbol in SYMBOLS]
        for event in [*SYMBOLS, *CHARACTER_CLASSES]
    ],
    float,
)


@dataclass(eq=False)
class _State:
    counts: np.ndarray = field(default_factory=lambda: np.zeros(len(SYMBOLS)))
    children: dict[int, "_State"] = field(default_factory=dict)

    def margin(self, significance: float) -> float:
        """Return the Hoeffding bound on the difference between an observed and a true frequency."""
        return math.sqrt(math.log(2 / significance) / (2 * self.counts.sum()))

    def shares(self) -> np.ndarray:
        return self.counts / self.counts.sum()


@dataclass(frozen=True)
class Automaton:
    """Transitions and log2 probabilities by state and symbol. State 0 is the start state; the last is the dead state."""

    successors: np.ndarray
    bits: np.ndarray

    @classmethod
    def learn(cls, examples: Sequence[str], significance: float = 0.05) -> Self:
        """Infer an automaton from one or more strings over the `SYMBOLS` alphabet."""
        states = _merge_states(_build_prefix_tree(examples, significance), significance)
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        prior_counts = sum(state.counts for state in states) + 0.5
        successors = np.full((len(states) + 1, len(SYMBOLS)), len(states))
        log_probs = np.full(successors.shape, -np.inf)
        for state, state_id in state_ids.items():
            for symbol, child in sorted(state.children.items()):
                successors[
                    state_id, slice(None) if symbol == _ANY_SYMBOL else symbol
                ] = state_ids[child]
            # Witten-Bell smoothing: states with more distinct symbols give more probability to unseen symbols.
            smoothed = (
                state.counts
                + np.count_nonzero(state.counts) * prior_counts / prior_counts.sum()
            )
            log_probs[state_id] = np.log2(smoothed / smoothed.sum())
        return cls(successors, log_probs)

    def log_likelihoods(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the log2 probability of each segment of `symbols`, scored as a complete string."""
        states = np.zeros(len(starts), np.int64)
        log_probs = np.zeros(len(starts))
        active_idx, step = np.flatnonzero(lengths), 0
        while len(active_idx):
            flat_idx = (
                states[active_idx] * len(SYMBOLS) + symbols[starts[active_idx] + step]
            )
            log_probs[active_idx] += self.bits.take(flat_idx)
            states[active_idx] = next_states = self.successors.take(flat_idx)
            step += 1
            active_idx = active_idx[
                (lengths[active_idx] > step) & (next_states < len(self.bits) - 1)
            ]
        return log_probs + self.bits[states, 0]


def _build_prefix_tree(examples: Sequence[str], significance: float) -> _State:
    root = _State()
    stack = [(root, 0, [[*map(SYMBOLS.index, example), 0] for example in examples])]
    while stack:
        state, depth, sequences = stack.pop()
        np.add.at(state.counts, [sequence[depth] for sequence in sequences], 1)
        is_literal = state.shares() - state.margin(significance) > _RANDOM_SHARE
        branches = defaultdict(list)
        for sequence in sequences:
            if symbol := sequence[depth]:
                branches[symbol if is_literal[symbol] else _ANY_SYMBOL].append(sequence)
        for symbol, child_sequences in sorted(branches.items()):
            state.children[symbol] = _State()
            stack.append((state.children[symbol], depth + 1, child_sequences))
    return root


def _merge_states(root: _State, significance: float) -> list[_State]:
    """Traverse from the root, merging each candidate (blue) state into the first compatible retained (red) state."""
    red_states = {root: None}
    while True:
        edges = ((state, symbol) for state in red_states for symbol in state.children)
        parent, symbol = next(
            (edge for edge in edges if edge[0].children[edge[1]] not in red_states),
            (None, None),
        )
        if parent is None:
            return list(red_states)
        blue_state = parent.children[symbol]
        if match := next(
            (
                state
                for state in red_states
                if _are_compatible(state, blue_state, significance)
            ),
            None,
        ):
            parent.children[symbol] = match
            _fold_subtree(match, blue_state)
        else:
            red_states[blue_state] = None


def _are_compatible(red_state: _State, blue_state: _State, significance: float) -> bool:
    """Check whether two states and their corresponding successors have statistically compatible distributions."""
    stack = [(red_state, blue_state, 0)]
    while stack:
        left, right, depth = stack.pop()
        max_diff = np.abs(_EVENTS @ (left.shares() - right.shares())).max()
        if max_diff > left.margin(significance) + right.margin(significance):
            return False
        if depth < _LOOKAHEAD:
            shared_symbols = left.children.keys() & right.children.keys()
            stack += [
                (left.children[symbol], right.children[symbol], depth + 1)
                for symbol in shared_symbols
            ]
    return True


def _fold_subtree(red_state: _State, blue_state: _State) -> None:
    """Add the counts in the `blue_state` subtree to the states reached by the same paths from `red_state`."""
    stack = [(red_state, blue_state)]
    while stack:
        target, source = stack.pop()
        target.counts += source.counts
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                stack.append((target.children[symbol], child))
