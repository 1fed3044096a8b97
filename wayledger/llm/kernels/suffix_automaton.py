"""Suffix automaton construction (Blumer et al., 1985) and vectorised greedy parsing of text blocks."""

from collections.abc import Sequence

import numpy as np

# Pads the last block of a text. Input texts must not contain this byte.
PADDING = b"\0"


def build_transitions(text: bytes) -> np.ndarray:
    """Build the suffix automaton of ``text`` as (state, byte, next state) rows.

    The paths from state 0 are exactly the substrings of ``text``.
    """
    transitions = [{}]
    suffix_link = [-1]
    max_len = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_len.append(max_len[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state][byte]
        if max_len[target] > max_len[state] + 1:
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_len.append(max_len[state] + 1)
            suffix_link[last] = suffix_link[target] = clone = len(transitions) - 1
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    rows = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


def split_into_blocks(
    texts: Sequence[bytes], block_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one padded block per column, and the index of each block's source text."""
    block_counts = [-(-len(text) // block_bytes) for text in texts]
    padded = b"".join(
        text.ljust(n * block_bytes, PADDING) for text, n in zip(texts, block_counts)
    )
    matrix = np.frombuffer(padded, np.uint8).reshape(-1, block_bytes)
    return np.ascontiguousarray(matrix.T), np.repeat(
        np.arange(len(texts)), block_counts
    )


def count_phrases(automaton: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Count the phrases in a greedy longest-match parse of each column of ``blocks``.

    An unknown byte counts as one phrase. Each table entry is twice the next state's row offset,
    plus 1 if the byte starts a phrase. Missing transitions fall back to the start state's entry,
    so each step is a single lookup.
    """
    states, symbols, targets = automaton.T
    alphabet = np.unique(symbols)
    codes = np.ones(256, np.int32)
    codes[ord(PADDING)] = 0
    codes[alphabet] = np.arange(2, width := len(alphabet) + 2)

    start_row = np.zeros(width, np.int32)
    start_row[codes[symbols[states == 0]]] = 2 * width * targets[states == 0]
    start_row[1:] += 1
    table = np.tile(start_row, targets.max(initial=0) + 1)
    table[states * width + codes[symbols]] = 2 * width * targets + (states == 0)

    entries = np.zeros(blocks.shape[1], np.int32)
    phrase_counts = np.zeros_like(entries)
    for current_bytes in blocks:
        entries = table.take((entries >> 1) + codes.take(current_bytes))
        phrase_counts += entries & 1
    return phrase_counts
