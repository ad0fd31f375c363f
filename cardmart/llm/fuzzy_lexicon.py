"""Batch fuzzy matching of words against a lexicon, within a bounded edit distance.

Each word has a Levenshtein automaton, simulated with bitmasks as in Wu and Manber, "Fast Text Searching Allowing
Errors" (1992). All automata traverse the lexicon's trie together, and each is pruned once it has no active states.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

from cardmart.llm.words import code_points, offsets

# An automaton needs one state bit per prefix of its word, including the empty prefix.
STATE_DTYPE = np.dtype(np.uint32)
MAX_EDITS = 2
MAX_TERM_CHARS = 8 * STATE_DTYPE.itemsize - 1 - MAX_EDITS
MASKS_PER_BATCH = 2**22


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for `term`. Short terms allow fewer edits to avoid matching ordinary words."""
    return min(len(term) // 4, MAX_EDITS)


@dataclass
class _TrieNode:
    """A trie node. `edits` is the maximum edit distance allowed by any term at or below it."""

    children: dict[int, _TrieNode] = field(default_factory=dict)
    term: int | None = None
    edits: int = 0


class FuzzyLexicon:
    """A trie of distinct terms, each 1 to MAX_TERM_CHARS characters long."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_CHARS for term in terms):
            raise ValueError(f"A term has 1 to {MAX_TERM_CHARS} characters.")
        self._terms = list(terms)
        self._alphabet = np.unique(code_points("".join(terms)))
        self._root = _TrieNode()
        for term_idx, term in enumerate(terms):
            node = self._root
            for letter in self._alphabet.searchsorted(code_points(term)).tolist():
                node = node.children.setdefault(letter, _TrieNode())
                node.edits = max(node.edits, allowed_edits(term))
            node.term = term_idx

    def nearest(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and edit distance of the nearest term for each word.

        The index is -1 if no term matches within its `allowed_edits`. Ties are broken by the lowest term index.
        """
        best_terms = np.full(len(words), -1)
        best_distances = np.full(len(words), MAX_EDITS + 1)
        batch_size = max(MASKS_PER_BATCH // (len(self._alphabet) + 1), 1)
        for batch_start in range(0, len(words) if self._terms else 0, batch_size):
            for term_idx, word_idx, distances in self._intersect(
                words[batch_start : batch_start + batch_size]
            ):
                word_idx = word_idx + batch_start
                is_better = (distances < best_distances[word_idx]) | (
                    (distances == best_distances[word_idx])
                    & (term_idx < best_terms[word_idx])
                )
                best_terms[word_idx[is_better]], best_distances[word_idx[is_better]] = (
                    term_idx,
                    distances[is_better],
                )
        return best_terms, best_distances

    def _intersect(
        self, words: Sequence[str]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (term index, matching word indices, edit distances) for each term reached in the trie."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        candidates = np.flatnonzero(
            lengths <= max(len(term) + allowed_edits(term) for term in self._terms)
        )
        masks = self._letter_masks(words, lengths, candidates)

        def traverse(
            node: _TrieNode, active_idx: np.ndarray, states: np.ndarray
        ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
            """Yield the matches at or below `node`.

            Bit i of states[d] is set if a word's first i characters are within d edits of the path to `node`.
            """
            if node.term is not None:
                accept_bits = (
                    states[: allowed_edits(self._terms[node.term]) + 1]
                    >> lengths[active_idx].astype(STATE_DTYPE)
                    & 1
                )
                accepted = np.flatnonzero(accept_bits[-1])
                yield node.term, active_idx[accepted], accept_bits[:, accepted].argmax(
                    axis=0
                )
            for letter, child in node.children.items():
                prev_states = states[: child.edits + 1]
                next_states = prev_states << 1 & masks[letter].take(active_idx)
                for edits in range(1, child.edits + 1):
                    next_states[edits] |= (
                        prev_states[edits - 1]
                        | (prev_states[edits - 1] | next_states[edits - 1]) << 1
                    )
                still_active = np.flatnonzero(next_states[-1] != 0)
                if len(still_active):
                    yield from traverse(
                        child,
                        active_idx.take(still_active),
                        next_states.take(still_active, axis=1),
                    )

        initial_states = np.array(
            [[2 ** (edits + 1) - 1] for edits in range(MAX_EDITS + 1)], STATE_DTYPE
        )
        return traverse(
            self._root, candidates, initial_states.repeat(len(candidates), axis=1)
        )

    def _letter_masks(
        self, words: Sequence[str], lengths: np.ndarray, word_idx: np.ndarray
    ) -> np.ndarray:
        """Build bitmasks where bit i + 1 of masks[letter, word] is set if the word has that letter at position i."""
        alphabet_size = len(self._alphabet)
        letter_lookup = np.full(self._alphabet[-1] + 2, alphabet_size)
        letter_lookup[self._alphabet] = np.arange(alphabet_size)
        letters = letter_lookup.take(code_points("".join(words)), mode="clip")
        starts = offsets(lengths)
        masks = np.zeros((alphabet_size + 1, len(words)), STATE_DTYPE)
        for position in range(lengths[word_idx].max(initial=0)):
            word_idx = word_idx[lengths[word_idx] > position]
            masks[letters[starts[word_idx] + position], word_idx] |= STATE_DTYPE.type(
                2 << position
            )
        return masks
