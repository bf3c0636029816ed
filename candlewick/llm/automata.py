"""Probabilistic automata inferred from example strings by ALERGIA.

See Carrasco and Oncina, "Learning Stochastic Regular Grammars by Means of a State Merging Method"
(1994).
"""

import math
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

_END = -1
# Additive smoothing pseudocount, which gives unseen symbols a non-zero probability.
_SMOOTHING = 0.02


class Automaton(NamedTuple):
    """A probabilistic automaton, with both fields indexed by state.

    ``moves`` maps each symbol to its log2 probability and next state. ``unseen`` holds the log2
    probability of a symbol that was not observed in that state.
    """

    moves: list[dict[int, tuple[float, int]]]
    unseen: list[float]

    def log_likelihood(self, symbols: bytes) -> float:
        """Return the log2 probability of the string. Unseen symbols leave the state unchanged."""
        state, total = 0, 0.0
        for symbol in (*symbols, _END):
            log_prob, state = self.moves[state].get(symbol) or (
                self.unseen[state],
                state,
            )
            total += log_prob
        return total


class _State:
    def __init__(self):
        self.counts: Counter[int] = Counter()
        self.children: dict[int, _State] = {}


def infer(
    examples: Iterable[bytes], alphabet_size: int, significance: float = 0.01
) -> Automaton:
    """Infer an automaton by merging prefix tree states that a Hoeffding test cannot distinguish."""
    margin = math.sqrt(math.log(2 / significance) / 2)
    root = _prefix_tree(examples)
    state_ids = {root: 0}
    while frontier := [
        (state, symbol)
        for state in state_ids
        for symbol, child in sorted(state.children.items())
        if child not in state_ids
    ]:
        for parent, symbol in frontier:
            child = parent.children[symbol]
            merge_target = next(
                (state for state in state_ids if _are_compatible(state, child, margin)),
                None,
            )
            if merge_target is None:
                state_ids[child] = len(state_ids)
            else:
                parent.children[symbol] = merge_target
                _merge_subtree(child, merge_target)

    automaton = Automaton([], [])
    for state in state_ids:
        total = state.counts.total() + _SMOOTHING * (alphabet_size + 1)
        log_probs = {
            symbol: math.log2((n + _SMOOTHING) / total)
            for symbol, n in state.counts.items()
        }
        targets = {symbol: state_ids[child] for symbol, child in state.children.items()}
        automaton.moves.append(
            {
                symbol: (log_probs[symbol], targets.get(symbol, 0))
                for symbol in log_probs
            }
        )
        automaton.unseen.append(math.log2(_SMOOTHING / total))
    return automaton


def _prefix_tree(examples: Iterable[bytes]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            if symbol not in state.children:
                state.children[symbol] = _State()
            state = state.children[symbol]
        state.counts[_END] += 1
    return root


def _are_compatible(state: _State, subtree: _State, margin: float) -> bool:
    """Check that two states and their corresponding descendants all pass the Hoeffding test."""
    pairs = [(state, subtree)]
    while pairs:
        left, right = pairs.pop()
        n, m = left.counts.total(), right.counts.total()
        bound = margin * (n**-0.5 + m**-0.5)
        symbols = left.counts.keys() | right.counts.keys()
        if any(abs(left.counts[s] / n - right.counts[s] / m) > bound for s in symbols):
            return False
        shared_symbols = left.children.keys() & right.children.keys()
        pairs += [
            (left.children[symbol], right.children[symbol]) for symbol in shared_symbols
        ]
    return True


def _merge_subtree(subtree: _State, merge_target: _State) -> None:
    pairs = [(subtree, merge_target)]
    while pairs:
        source, target = pairs.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                pairs.append((child, target.children[symbol]))
