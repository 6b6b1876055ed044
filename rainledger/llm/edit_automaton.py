"""Vectorised fuzzy matching of words against a lexicon, within a bounded edit distance.

Each word gets a Levenshtein automaton, stored as one bitset per edit count: bit ``i`` is set if the
word's first ``i`` letters are within that many edits of the input consumed (Wu and Manber, CACM
1992). All automata traverse the lexicon's trie together, breadth first, and prune a branch as soon
as no state is active. Each word therefore visits only the small part of the lexicon similar to it.

An edit is an insertion, deletion, substitution or adjacent transposition (a common typo).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from rainledger.llm import batches

MAX_EDITS = 2
# A state must fit in 64 bits, even when the word is longer than the term it matches.
MAX_TERM_LETTERS = 60
# Words are processed in blocks whose letter-position mask table has about this many cells.
BLOCK_CELLS = 1 << 17
ONE, TWO = np.uint64(1), np.uint64(2)


def allowed_edits(lengths: np.ndarray) -> np.ndarray:
    """Return the maximum edit distance: 0 below four letters, 1 below eight, otherwise 2."""
    return np.minimum(lengths // 4, MAX_EDITS)


@dataclass(frozen=True)
class Trie:
    """An array-backed trie of lexicon terms. Node 0 is the root, and siblings are contiguous."""

    alphabet: np.ndarray
    symbol: np.ndarray
    first_child: np.ndarray
    children: np.ndarray
    term: np.ndarray
    depth: int

    @classmethod
    def of(cls, terms: Sequence[str]) -> Trie:
        """Build the trie; ``term`` holds each node's index in ``terms``, or -1 if non-terminal."""
        if any(not 0 < len(term) <= MAX_TERM_LETTERS for term in terms):
            raise ValueError(f"A term must have 1 to {MAX_TERM_LETTERS} letters")
        unique_prefixes = {
            term[:end] for term in terms for end in range(1, len(term) + 1)
        }
        prefixes = sorted(unique_prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(["", *prefixes])}
        parents = np.array([node_ids[prefix[:-1]] for prefix in prefixes], np.int64)
        last_letters = np.array(
            [0, *(ord(prefix[-1]) for prefix in prefixes)], np.uint32
        )
        alphabet, symbols = np.unique(last_letters, return_inverse=True)
        child_counts = np.bincount(parents, minlength=len(node_ids))
        term_ids = np.full(len(node_ids), -1)
        term_ids[[node_ids[term] for term in terms]] = np.arange(len(terms))
        first_child = batches.lengths_to_offsets(child_counts)[:-1] + 1
        return cls(
            alphabet,
            symbols,
            first_child,
            child_counts,
            term_ids,
            max(map(len, node_ids)),
        )

    def nearest(
        self, code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the closest term's index (-1 if none) and edit distance for each word span.

        :func:`allowed_edits` applies to the shorter of word and term. Ties go to the earlier term.
        """
        scale = len(self.term)
        best_scores = np.full(len(starts), (MAX_EDITS + 1) * scale)
        candidates = np.flatnonzero(lengths <= self.depth + MAX_EDITS)
        block_size = max(1, BLOCK_CELLS // len(self.alphabet))
        for offset in range(0, len(candidates), block_size):
            block = candidates[offset : offset + block_size]
            position_masks = self._letter_positions(
                code_points, starts[block], lengths[block]
            )
            for word_ids, term_ids, distances in self._intersect(
                position_masks, lengths[block]
            ):
                np.minimum.at(
                    best_scores, block[word_ids], distances * scale + term_ids
                )
        distances, term_ids = np.divmod(best_scores, scale)
        return np.where(distances > MAX_EDITS, -1, term_ids), np.minimum(
            distances, MAX_EDITS
        )

    def _letter_positions(
        self, code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Build a mask per (word, symbol), with bit ``i`` set if letter ``i`` (1-based) matches."""
        letters = code_points[batches.concat_ranges(starts, lengths)]
        symbols = np.searchsorted(self.alphabet, letters, side="right") - 1
        bits = ONE << batches.concat_ranges(np.ones_like(lengths), lengths).astype(
            np.uint64
        )
        position_masks = np.zeros(len(starts) * len(self.alphabet), np.uint64)
        flat_indices = (
            np.repeat(np.arange(len(starts)) * len(self.alphabet), lengths) + symbols
        )
        np.add.at(
            position_masks, flat_indices, bits * (self.alphabet[symbols] == letters)
        )
        return position_masks

    def _intersect(self, position_masks: np.ndarray, lengths: np.ndarray):
        """Run all automata over the trie; yield matching words, terms and distances per level."""
        max_edits = allowed_edits(lengths)
        accept_masks = ONE << lengths.astype(np.uint64)
        word_ids, node_ids = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
        states = [
            np.full(len(word_ids), (2 << edits) - 1, np.uint64)
            for edits in range(MAX_EDITS + 1)
        ]
        transpositions = [np.zeros(len(word_ids), np.uint64)] * MAX_EDITS
        for depth in range(1, self.depth + 1):
            fanout = self.children[node_ids]
            node_ids, word_ids = batches.concat_ranges(
                self.first_child[node_ids], fanout
            ), np.repeat(word_ids, fanout)
            match_masks = position_masks[
                word_ids * len(self.alphabet) + self.symbol[node_ids]
            ]
            states, transpositions = (
                [np.repeat(bits, fanout) for bits in bitsets]
                for bitsets in (states, transpositions)
            )
            states, transpositions = _advance_states(
                states, transpositions, match_masks
            )

            length_masks = (accept_masks[word_ids] << ONE) - ONE
            active = np.flatnonzero(
                np.choose(max_edits[word_ids], states) & length_masks
            )
            word_ids, node_ids = word_ids[active], node_ids[active]
            states, transpositions = (
                [bits[active] for bits in bitsets]
                for bitsets in (states, transpositions)
            )
            distances = sum((state & accept_masks[word_ids]) == 0 for state in states)
            limit = np.minimum(max_edits[word_ids], allowed_edits(np.int64(depth)))
            accepted = (self.term[node_ids] >= 0) & (distances <= limit)
            yield word_ids[accepted], self.term[node_ids[accepted]], distances[accepted]


def _advance_states(
    states: list[np.ndarray], transpositions: list[np.ndarray], match_masks: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Consume one letter as a match, an edit, or the second half of a transposition.

    ``transpositions`` holds, for each edit count from 1, the positions where the previous letter
    matched one position early.
    """
    next_states = [(states[0] << ONE) & match_masks]
    for lower_state, state, pending in zip(states, states[1:], transpositions):
        edited = lower_state | (lower_state | next_states[-1]) << ONE
        next_states.append(
            (state << ONE) & match_masks | edited | pending & (match_masks << ONE)
        )
    return next_states, [
        (lower_state << TWO) & match_masks for lower_state in states[:-1]
    ]
