"""Suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and LCP arrays."""

import numpy as np

_EMPTY = -1
_MAX_STEP_SIZE = 2**16


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes: the sentinel and those smaller than the next suffix."""
    is_s_type = np.append(text[:-1] < text[1:], True)
    # In a run of equal symbols, every position takes the type of the last one.
    ties = np.flatnonzero(text[:-1] == text[1:])
    run_ends = np.flatnonzero(np.diff(ties, append=-1) != 1)
    is_s_type[ties] = np.repeat(
        is_s_type[ties[run_ends] + 1], np.diff(run_ends, prepend=-1)
    )
    return is_s_type


def _offsets_within_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's offset within its run of equal values. The input must be sorted."""
    offsets = np.arange(len(values))
    offsets[1:] -= np.maximum.accumulate(offsets[1:] * (values[1:] != values[:-1]))
    return offsets


def _append_to_buckets(
    sa: np.ndarray, heads: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray
):
    """Write suffixes to the next free slots of their buckets. They must be sorted by bucket."""
    indices = np.arange(len(buckets))
    # No bucket overflows into the next, so the running maximum comes from the bucket's first entry.
    slots = np.maximum.accumulate(heads[buckets] - indices)
    slots += indices
    sa[slots] = suffixes
    heads[buckets] = slots + 1


def _induce_pass(sa: np.ndarray, heads: np.ndarray, buckets: np.ndarray) -> None:
    """Scan ``sa`` once and append each suffix's predecessor to its bucket, skipping bucket 0.

    Filled slots are independent of each other, so each step processes a whole run of them, up to
    the next empty slot.
    """
    should_induce = buckets != 0
    sort_keys = buckets << 32
    cursor = step = 0
    while cursor < len(sa):
        chunk = sa[cursor : cursor + min(4 * step + 256, _MAX_STEP_SIZE)]
        min_index = int(chunk.argmin())
        step = min_index if chunk.item(min_index) == _EMPTY else len(chunk)
        predecessors = chunk[:step] - 1
        selected = should_induce[predecessors].nonzero()[0]
        keys = sort_keys[predecessors[selected]]
        keys |= selected
        keys.sort()
        _append_to_buckets(sa, heads, predecessors[keys & 0xFFFFFFFF], keys >> 32)
        cursor += step


def _induced_sort(
    buckets: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of L-type, then S-type suffixes from sorted leftmost S-type (LMS) suffixes."""
    sizes = np.bincount(buckets)
    is_s_slot = np.repeat(np.arange(len(sizes)) & 1, sizes)
    ends = np.cumsum(sizes)
    # Suffix 0 has no predecessor, so it is a placeholder for the slots the first pass must skip.
    sa = is_s_slot + _EMPTY
    _append_to_buckets(sa, ends - sizes, lms_positions, buckets[lms_positions])
    _induce_pass(sa, ends - sizes, buckets * ~is_s_type)

    # The second pass scans the reversed array, so buckets are numbered from the end.
    target_buckets = (len(sizes) - buckets) * is_s_type
    target_buckets[-1] = is_s_slot[0] = 0
    reversed_sa = (sa | is_s_slot * _EMPTY)[::-1].copy()
    _induce_pass(reversed_sa, np.append(0, len(sa) - ends[::-1]), target_buckets)
    return reversed_sa[::-1]


def _name_lms_substrings(symbols: np.ndarray, lms_positions: np.ndarray) -> np.ndarray:
    """Return the dense rank of each LMS substring, which spans one LMS position through the next.

    Each symbol encodes its suffix type, so no substring is a prefix of another. Each iteration
    refines the ranks by as many symbols as fit in an int64.
    """
    symbol_bits = int(symbols.max()).bit_length()
    ranks = np.zeros(len(lms_positions), np.int64)
    active = np.arange(len(lms_positions))
    starts = lms_positions
    ends = np.append(lms_positions[1:], lms_positions[-1])
    rank_bits = 0
    while len(active):
        symbols_per_key = (63 - rank_bits) // symbol_bits
        keys = ranks[active]
        for offset in range(symbols_per_key):
            keys <<= symbol_bits
            keys |= symbols[np.minimum(starts + offset, ends)]
        order = np.argsort(keys)
        keys = keys[order]
        prev_ranks = keys >> symbols_per_key * symbol_bits
        ranks[active[order]] = (
            prev_ranks + _offsets_within_runs(prev_ranks) - _offsets_within_runs(keys)
        )
        remaining = np.flatnonzero(starts + symbols_per_key <= ends)
        active = active[remaining]
        starts = starts[remaining] + symbols_per_key
        ends = ends[remaining]
        rank_bits = len(lms_positions).bit_length()
    return (np.cumsum(np.bincount(ranks) > 0) - 1)[ranks]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of two or more integers that end in a unique 0 sentinel.

    LMS suffixes are ordered by sorting the suffixes of the reduced text of LMS substring names,
    which is at most half as long as the input.
    """
    is_s_type = _classify_suffixes(text)
    buckets = 2 * text + is_s_type
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    names = _name_lms_substrings(buckets, lms_positions)
    lms_order = (
        _sort_suffixes(names)
        if names.max() + 1 < len(lms_positions)
        else np.argsort(names)
    )
    return _induced_sort(buckets, is_s_type, lms_positions[lms_order])


def suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. ``data`` must be non-empty."""
    text = np.zeros(len(data) + 1, np.int64)
    text[:-1] = np.frombuffer(data, np.uint8)
    text[:-1] += 1
    return np.ascontiguousarray(_sort_suffixes(text)[1:])


def compute_permuted_lcp(data: bytes, sa: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's common prefix length with its predecessor in ``sa``.

    If both suffixes are preceded by the same byte, the value is one less than at the previous
    position (Kärkkäinen, Manzini and Puglisi, 2009). Only the remaining, irreducible positions are
    compared, eight bytes at a time.
    """
    size = len(data)
    padded = np.frombuffer(data + bytes(8), np.uint8)
    words = np.ndarray(size + 1, "<u8", padded, strides=1)
    predecessors = np.full(size, size, np.int32)
    predecessors[sa[1:]] = sa[:-1]
    is_reducible = (padded[: size - 1] == padded[predecessors[1:] - 1]) & (
        predecessors[1:] > 0
    )
    active = np.flatnonzero(np.append(True, ~is_reducible))

    match_ends = np.zeros(size, np.int32)
    left = active
    right = predecessors[active].astype(np.int64)
    while len(active):
        diff_bits = words[left] ^ words[right]
        matched_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        matched_bytes = np.minimum(matched_bytes, size - np.maximum(left, right))
        match_ends[active] = left + matched_bytes
        remaining = np.flatnonzero(matched_bytes == 8)
        active = active[remaining]
        left = left[remaining] + 8
        right = right[remaining] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)
