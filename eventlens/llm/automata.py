"""Probabilistic automata learned from example strings, and a background model to score them against.

Learning follows ALERGIA (Carrasco and Oncina, "Learning stochastic regular grammars by means of a state
merging method", 1994): build the prefix tree of the examples, then merge each state into the first
earlier state with a statistically equivalent suffix distribution.
"""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import chain, pairwise

# Characters that are interchangeable in a random string. Every other character is its own class.
CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
)
ALPHABET = "".join(CHAR_CLASSES) + "+/_.=-"
END = ""
# A character gets a literal edge if it starts at least this count and fraction of a state's suffixes.
# The rest share a wildcard edge; otherwise the random part of every example would create a branch.
MIN_LITERAL_COUNT = 8
MIN_LITERAL_SHARE = 0.2
ANY = "any"

_CLASS_OF = {symbol: symbol for symbol in [*ALPHABET, END]} | {
    c: char_class for char_class in CHAR_CLASSES for c in char_class
}


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton, where ``steps[state][symbol]`` is ``(log probability, next state)``."""

    steps: Sequence[dict[str, tuple[float, int]]]

    def log_likelihood(self, text: str) -> float:
        """Return the base-2 log probability of generating exactly ``text``."""
        state, total = 0, 0.0
        for symbol in chain(text, [END]):
            if symbol not in self.steps[state]:
                return -math.inf
            log_prob, state = self.steps[state][symbol]
            total += log_prob
        return total


class BackgroundModel:
    """Scores a string with two character bigram models and uses the higher likelihood.

    One is learned from the examples. The other is a prior that favors runs of one character class,
    mostly lowercase letters, so words from unseen languages are not scored as anomalous.
    """

    # Weight of the prior in the learned model, as a pseudocount per preceding character.
    PRIOR = 20

    def __init__(self, examples: Iterable[str] = ()) -> None:
        bigram_counts: defaultdict[str, Counter] = defaultdict(Counter)
        for example in examples:
            for prev_symbol, symbol in pairwise([END, *example, END]):
                bigram_counts[prev_symbol][symbol] += 1
        prior_model, learned_model = {}, {}
        for prev_symbol in [*ALPHABET, END]:
            total = bigram_counts[prev_symbol].total() + self.PRIOR
            for symbol, prior_prob in _prior_bigram_weights(prev_symbol).items():
                prior_model[prev_symbol, symbol] = math.log2(prior_prob)
                learned_model[prev_symbol, symbol] = math.log2(
                    (bigram_counts[prev_symbol][symbol] + self.PRIOR * prior_prob)
                    / total
                )
        self._models = prior_model, learned_model

    def log_likelihood(self, text: str) -> float:
        """Return the base-2 log probability of exactly ``text``, whose characters must be in ``ALPHABET``."""
        return max(
            sum(map(log_probs.get, pairwise(chain([END], text, [END]))))
            for log_probs in self._models
        )


def learn_automaton(examples: Sequence[str], significance: float = 0.05) -> Automaton:
    """Learn an automaton from strings over ``ALPHABET``. A lower ``significance`` merges more states."""
    margin = math.sqrt(math.log(2 / significance) / 2)
    retained_states = [_build_prefix_tree(examples)]
    while edge := _find_frontier_edge(retained_states):
        parent, label = edge
        state = parent.edges[label]
        merge_target = next(
            (
                retained
                for retained in retained_states
                if _are_compatible(retained, state, margin)
            ),
            None,
        )
        if merge_target is None:
            retained_states.append(state)
        else:
            parent.edges[label] = merge_target
            _merge_subtree(state, merge_target)
    state_ids = {state: state_id for state_id, state in enumerate(retained_states)}
    return Automaton(
        [_estimate_transitions(state, state_ids) for state in retained_states]
    )


@dataclass(eq=False)
class _State:
    # The remaining suffix of each example reaching this state, with next-symbol and next-class counts.
    futures: list[str] = field(default_factory=list)
    symbols: Counter = field(default_factory=Counter)
    classes: Counter = field(default_factory=Counter)
    edges: dict[str, _State] = field(default_factory=dict)

    def observe(self, suffix: str) -> None:
        self.futures.append(suffix)
        self.symbols[suffix[:1]] += 1
        self.classes[_CLASS_OF[suffix[:1]]] += 1


def _build_prefix_tree(examples: Sequence[str]) -> _State:
    root = _State()
    stack = [(root, examples)]
    while stack:
        state, suffixes = stack.pop()
        for suffix in suffixes:
            state.observe(suffix)
        literal_threshold = max(MIN_LITERAL_COUNT, MIN_LITERAL_SHARE * len(suffixes))
        branches = defaultdict(list)
        for suffix in filter(None, suffixes):
            branches[
                suffix[0] if state.symbols[suffix[0]] >= literal_threshold else ANY
            ].append(suffix[1:])
        for label in sorted(branches):
            state.edges[label] = _State()
            stack.append((state.edges[label], branches[label]))
    return root


def _find_frontier_edge(retained_states: list[_State]) -> tuple[_State, str] | None:
    """Return the first edge from a retained state to one that is not yet retained or merged, if any."""
    retained_set = set(retained_states)
    edges = (
        (state, label)
        for state in retained_states
        for label, next_state in state.edges.items()
        if next_state not in retained_set
    )
    return next(edges, None)


def _are_compatible(retained: _State, candidate: _State, margin: float) -> bool:
    """Return whether two states and all their corresponding successors pass the Hoeffding test."""
    stack = [(retained, candidate)]
    while stack:
        left, right = stack.pop()
        n, m = left.classes.total(), right.classes.total()
        counts = [
            (left.classes[char_class], right.classes[char_class])
            for char_class in {*left.classes, *right.classes}
        ]
        counts += [
            (left.symbols[label], right.symbols[label])
            for label in {*left.edges, *right.edges}
        ]
        if max(abs(a / n - b / m) for a, b in counts) > margin * (n**-0.5 + m**-0.5):
            return False
        stack += [
            (left.edges[label], next_state)
            for label, next_state in right.edges.items()
            if label in left.edges
        ]
    return True


def _merge_subtree(subtree: _State, target: _State) -> None:
    """Merge ``subtree`` into ``target`` by replaying its suffixes, adding states where no edge matches."""
    for suffix in subtree.futures:
        state = target
        for position, symbol in enumerate(suffix):
            state.observe(suffix[position:])
            state = (
                state.edges.get(symbol)
                or state.edges.get(ANY)
                or state.edges.setdefault(ANY, _State())
            )
        state.observe(END)


def _estimate_transitions(
    state: _State, state_ids: dict[_State, int]
) -> dict[str, tuple[float, int]]:
    """Estimate transition log probabilities, smoothing each class by its number of distinct observed symbols."""
    transitions = {}
    for char_class, count in state.classes.items():
        if char_class == END:
            transitions[END] = (math.log2(count / state.classes.total()), 0)
        distinct_count = sum(symbol in state.symbols for symbol in char_class)
        for symbol in char_class:
            if next_state := state.edges.get(symbol) or state.edges.get(ANY):
                prob_in_class = (
                    state.symbols[symbol] + distinct_count / len(char_class)
                ) / (count + distinct_count)
                transitions[symbol] = (
                    math.log2(prob_in_class * count / state.classes.total()),
                    state_ids[next_state],
                )
    return transitions


def _prior_bigram_weights(prev_symbol: str) -> dict[str, float]:
    char_classes = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    prev_class = next(
        (char_class for char_class in char_classes if prev_symbol in char_class),
        string.ascii_lowercase,
    )
    weights = {symbol: 0.1 / (len(ALPHABET) + 1) for symbol in [*ALPHABET, END]}
    for members, class_weight in ((prev_class, 0.6), (string.ascii_lowercase, 0.3)):
        for symbol in members:
            weights[symbol] += class_weight / len(members)
    return weights
