"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024): start with a single state that has a transition for every symbol, then apply the merges in
order. Applying ``left + right -> merged``

1. adds a ``merged`` transition wherever ``left`` followed by ``right`` could be read, and
2. redirects ``left`` to a copy of its old target state that has no ``right`` transition.

Each word has exactly one accepting path, and the labels on that path are the word's tokens.

Two properties keep the tables small. First, all transitions with the same label share a target
state. Second, the transitions a merge removes (``right`` and every label that later merges form by
appending to it) are contiguous when labels are numbered depth-first by left operand. Each merge
therefore changes only a few bits of a state.
"""

from array import array
from collections import deque
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np

from orderloom.llm.arrays import counts_to_offsets

_NONE = -1
# Below this many words, a vectorized step is slower than processing each word individually.
_MIN_VECTORIZED_BATCH = 16


class TokenAutomaton:
    """BPE tokenization DFA.

    Labels below ``n_symbols`` are base symbols; ``merges[i]`` produces label ``n_symbols + i``.
    """

    def __init__(self, n_symbols: int, merges: Sequence[tuple[int, int]]):
        # Represent each token as a string with one character per base symbol.
        token_strings = [chr(symbol) for symbol in range(n_symbols)]
        for left, right in merges:
            token_strings.append(token_strings[left] + token_strings[right])
        self._lengths = np.array([len(token) for token in token_strings], np.int32)
        self._endings = _AhoCorasick(token_strings, n_symbols)
        self._arcs = _TransitionTable(n_symbols, merges)

    def accepts(self, labels: Sequence[int]) -> bool:
        """Return whether ``labels`` is the BPE encoding of the word it decodes to."""
        labels = np.asarray(labels, np.int64)
        return bool(self._arcs.exist(np.append(_NONE, labels)[:-1], labels).all())

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word ``symbols[offsets[i]:offsets[i + 1]]``, returning labels and offsets.

        Every prefix of a word also has a unique accepting path. Among the labels that end at a
        given symbol, exactly one has a transition from the state reached by the preceding prefix,
        so no backtracking is needed. Words are processed as a vectorized batch, one symbol per
        step, and the few longest are finished individually.
        """
        word_lengths = np.diff(offsets)
        longest_first = np.argsort(-word_lengths)
        starts = offsets[:-1][longest_first]
        ends = offsets[1:][longest_first]
        active_counts = len(word_lengths) - np.cumsum(
            np.bincount(word_lengths, minlength=1)
        )
        vectorized_steps = np.count_nonzero(active_counts >= _MIN_VECTORIZED_BATCH)
        last_labels = np.empty(len(symbols), np.int32)
        nodes = np.zeros(len(word_lengths), np.int32)
        for step, count in enumerate(active_counts[:vectorized_steps]):
            positions = starts[:count] + step
            nodes = self._endings.advance(nodes[:count], symbols[positions])
            labels = self._endings.longest[nodes]
            while len(positions):
                last_labels[positions] = labels
                lengths = self._lengths[labels]
                prev_labels = np.where(
                    lengths > step, _NONE, last_labels[positions - lengths]
                )
                rejected = ~self._arcs.exist(prev_labels, labels)
                positions = positions[rejected]
                labels = self._endings.shorter[labels[rejected]]
        for node, start, end in zip(
            nodes[: active_counts[vectorized_steps]], starts, ends
        ):
            self._finish(
                symbols[start:end], last_labels[start:end], vectorized_steps, node
            )

        is_token_end = np.zeros(len(symbols), bool)
        positions, starts = offsets[1:] - 1, offsets[:-1]
        while (in_bounds := positions >= starts).any():
            positions = positions[in_bounds]
            starts = starts[in_bounds]
            is_token_end[positions] = True
            positions = positions - self._lengths[last_labels[positions]]
        return last_labels[is_token_end], counts_to_offsets(is_token_end)[offsets]

    def _finish(
        self, word: np.ndarray, last_labels: np.ndarray, start: int, node: int
    ) -> None:
        """Fill in the last label of each remaining prefix of ``word``, resuming at ``start``."""
        for pos, symbol in enumerate(word[start:].tolist(), start):
            node = self._endings.advance(node, symbol)
            label = self._endings.longest[node]
            while True:
                prev_end = pos - self._lengths[label]
                if self._arcs.exist(
                    last_labels[prev_end] if prev_end >= 0 else _NONE, label
                ):
                    break
                label = self._endings.shorter[label]
            last_labels[pos] = label


class _TransitionTable:
    """Per-state bitmaps of missing transitions, stored as deduplicated 256-bit rows."""

    def __init__(self, n_symbols: int, merges: Sequence[tuple[int, int]]):
        self._column, ends = _depth_first_columns(n_symbols, merges)
        # State 0 is the start state and the target of _NONE, the sentinel before the first label.
        self._target = target = np.zeros(len(ends) + 1, np.int32)
        width = (len(ends) + 255) // 256
        row_ids = array("i", [0] * width)
        rows = [0]
        row_to_id = {0: 0}

        def copy_state(state: int) -> int:
            row_ids.extend(row_ids[state * width : (state + 1) * width])
            return len(row_ids) // width - 1

        def remove_transitions(state: int, start: int, end: int) -> None:
            for block in range(start >> 8, (end + 255) >> 8):
                low = max(start - 256 * block, 0)
                high = min(end - 256 * block, 256)
                row = rows[row_ids[state * width + block]] | (1 << high) - (1 << low)
                if row_to_id.setdefault(row, len(rows)) == len(rows):
                    rows.append(row)
                row_ids[state * width + block] = row_to_id[row]

        self._reachable = np.ones(len(ends), bool)
        for merged, (left, right) in enumerate(merges, n_symbols):
            column = int(self._column[right])
            missing = (
                rows[row_ids[target[left] * width + (column >> 8)]] >> (column & 255)
                & 1
            )
            if missing or not self._reachable[column]:
                self._reachable[self._column[merged] : ends[merged]] = False
            # Later merges may modify a label's target state, so only the start state is shared.
            target[merged] = target[right] and copy_state(target[right])
            target[left] = target[left] or copy_state(0)
            remove_transitions(target[left], column, ends[right])
            ends[left] = int(self._column[merged])

        self._row_of = np.array(row_ids, np.min_scalar_type(len(rows))).reshape(
            -1, width
        )
        packed = b"".join(row.to_bytes(32, "little") for row in rows)
        self._rows = np.frombuffer(packed, np.uint8).reshape(-1, 32)

    def exist(self, prev_labels: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return whether each label has a transition from its previous label's target state."""
        columns = self._column[labels]
        row_ids = self._row_of[self._target[prev_labels], columns >> 8]
        missing = self._rows[row_ids, columns >> 3 & 31] >> (columns & 7) & 1
        return self._reachable[columns] & (missing == 0)


def _depth_first_columns(
    n_symbols: int, merges: Sequence[tuple[int, int]]
) -> tuple[np.ndarray, list[int]]:
    """Number labels depth-first, so each is followed by those that extend it, latest merge first.

    Return each label's column index and the exclusive end of its subtree's range.
    """
    subtree_sizes = [1] * (n_symbols + len(merges))
    for merged in reversed(range(n_symbols, len(subtree_sizes))):
        subtree_sizes[merges[merged - n_symbols][0]] += subtree_sizes[merged]
    free_ends = counts_to_offsets(subtree_sizes[:n_symbols])[1:].tolist()
    ends = list(free_ends)
    for merged, (left, _) in enumerate(merges, n_symbols):
        ends.append(free_ends[left])
        free_ends.append(free_ends[left])
        free_ends[left] -= subtree_sizes[merged]
    return np.subtract(ends, subtree_sizes).astype(np.int32), ends


class _AhoCorasick:
    """Aho-Corasick automaton that finds the labels ending at each input symbol.

    ``longest[node]`` is the longest match, and ``shorter[label]`` the next longest after ``label``.
    """

    def __init__(self, patterns: list[str], n_symbols: int):
        pattern_to_label = {pattern: label for label, pattern in enumerate(patterns)}
        # Apart from its children, a node has the same transitions as its failure link, so the two
        # share rows of 16 symbols.
        width = (n_symbols + 15) // 16
        rows = array("i", [0] * 16)
        row_ids = array("i", [0] * width)
        longest = array("i", [_NONE])
        self.shorter = np.full(len(patterns), _NONE, np.int32)
        # Breadth-first queue of (prefix, failure link, patterns that start with the prefix).
        queue = deque([("", 0, sorted(patterns))])
        node = 0
        while queue:
            prefix, fail_link, matches = queue.popleft()
            if node:
                row_ids.extend(row_ids[fail_link * width : (fail_link + 1) * width])
                longest.append(pattern_to_label.get(prefix, longest[fail_link]))
            if prefix in pattern_to_label:
                self.shorter[pattern_to_label[prefix]], matches = (
                    longest[fail_link],
                    matches[1:],
                )
            for character, child_patterns in groupby(matches, itemgetter(len(prefix))):
                slot = node * width + (ord(character) >> 4)
                column = ord(character) & 15
                transitions = rows[16 * row_ids[slot] : 16 * row_ids[slot] + 16]
                queue.append(
                    (prefix + character, transitions[column], list(child_patterns))
                )
                transitions[column], row_ids[slot] = node + len(queue), len(rows) // 16
                rows.extend(transitions)
            node += 1
        self.longest = np.asarray(longest)
        self._row_of = np.reshape(row_ids, (-1, width))
        self._rows = np.reshape(rows, (-1, 16))

    def advance(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the nodes reached by consuming one symbol from each of ``nodes``."""
        return self._rows[self._row_of[nodes, symbols >> 4], symbols & 15]
