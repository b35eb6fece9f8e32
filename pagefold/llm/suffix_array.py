"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and their permuted LCP arrays."""

from __future__ import annotations

import numpy as np

from pagefold.llm.batches import sliding_uint64_view, concat_ranges

_WAITING, _UNUSED = -1, 0


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of an array of small unsigned integers, in lexicographic order.

    A suffix is *S-type* if it sorts before the next one, and *L-type* otherwise. An S-type suffix preceded by an
    L-type one is *LMS* (leftmost S-type). The order of the LMS suffixes induces the order of all others. It is found
    by sorting the LMS substrings and, if there are ties, recursing on their ranks.
    """
    if len(text) < 2:
        return np.arange(len(text))
    is_s_type = _classify(text)
    is_lms = np.concatenate([[False], is_s_type[1:] > is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)
    if len(lms_positions) > 1:
        approx_suffixes = _induced_sort(
            text,
            is_s_type,
            lms_positions[np.argsort(text[lms_positions], kind="stable")],
        )
        order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
            approx_suffixes[is_lms[approx_suffixes]]
        ]
        ranks = _substring_ranks(text, lms_positions, order)
        if ranks[-1] + 1 < len(lms_positions):
            reduced = np.empty(len(lms_positions), np.min_scalar_type(ranks[-1]))
            reduced[order] = ranks
            order = suffix_array(reduced)
        lms_positions = lms_positions[order]
    return _induced_sort(text, is_s_type, lms_positions)


def permuted_lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, the longest common prefix (LCP) length of each suffix and its sorted predecessor.

    Most values are one less than the previous value. Only the irreducible ones are computed by comparing bytes
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(text)
    positions = np.arange(size)
    previous = np.full(size, size)
    previous[suffixes[1:]] = suffixes[:-1]
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    is_reducible = (previous[1:] == previous[:-1] + 1) & (
        text[:-1] == padded[previous[:-1]]
    )
    starts = positions[np.concatenate([[True], ~is_reducible])[:size]]
    words = sliding_uint64_view(padded)
    match_ends = np.zeros(size, np.int64)
    pos, prev_pos = starts, previous[starts]
    while len(starts):
        difference = words[pos] ^ words[prev_pos]
        equal_bytes = np.bitwise_count(~difference & (difference - np.uint64(1))) // 8
        n_matched = np.minimum(equal_bytes, size - np.maximum(pos, prev_pos))
        match_ends[starts] = pos + n_matched
        is_full_match = n_matched == 8
        starts = starts[is_full_match]
        pos = pos[is_full_match] + 8
        prev_pos = prev_pos[is_full_match] + 8
    return np.maximum.accumulate(match_ends) - positions


def _classify(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. The last suffix is L-type because it sorts after the empty suffix."""
    run_ends = np.flatnonzero(np.append(text[:-1] != text[1:], True))
    is_ascending = np.append(text[:-1] < text[1:], False)
    return np.repeat(is_ascending[run_ends], np.diff(run_ends, prepend=-1))


def _substring_ranks(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense ranks of the sorted LMS substrings. The last substring in the text is always unique."""
    starts = lms_positions[order]
    lengths = np.append(np.diff(lms_positions) + 1, 0)[order]
    differs = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~differs)
    sizes = lengths[same_length]
    positions = concat_ranges(starts[same_length], sizes)
    mismatches = (
        text[positions]
        != text[
            positions + np.repeat(starts[same_length + 1] - starts[same_length], sizes)
        ]
    )
    differs[np.repeat(same_length, sizes)[mismatches]] = True
    return np.concatenate([[0], np.cumsum(differs)])


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Sort all suffixes given the sorted LMS suffixes: L-type in a forward scan, then S-type in a backward scan."""
    size, counts = len(text), np.bincount(text)
    ends = np.cumsum(counts)
    n_s_type = np.bincount(text[is_s_type], minlength=len(counts))
    sub_bucket_sizes = np.column_stack([counts - n_s_type, n_s_type]).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(counts)), sub_bucket_sizes)
    suffixes = np.where(is_s_slot, _UNUSED, _WAITING)
    n_lms = np.bincount(text[sorted_lms], minlength=len(counts))
    suffixes[concat_ranges(ends - n_lms, n_lms)] = sorted_lms

    heads = ends - counts
    suffixes[heads[text[-1]]] = size - 1
    heads[text[-1]] += 1
    _induction_scan(suffixes, heads, text, np.concatenate([[False], ~is_s_type[:-1]]))
    suffixes[is_s_slot] = _WAITING
    _induction_scan(
        suffixes[::-1], size - ends, text, np.concatenate([[False], is_s_type[:-1]])
    )
    return suffixes


def _induction_scan(
    slots: np.ndarray, heads: np.ndarray, text: np.ndarray, should_induce: np.ndarray
) -> None:
    """Scan the slots and append the predecessor of each suffix flagged in ``should_induce`` to its bucket.

    All slots before the next ``_WAITING`` one are already known, so they are processed in one vectorized step.
    """
    cursor = 0
    look_ahead = 256
    indices = np.arange(len(slots))
    while cursor < len(slots):
        block = slots[cursor : cursor + look_ahead]
        min_index = block.argmin()
        block = block[:min_index] if block[min_index] == _WAITING else block
        cursor = cursor + len(block)
        look_ahead = 2 * len(block) + 256
        induced = block[should_induce[block]] - 1
        symbols = text[induced]
        order = symbols.argsort(kind="stable")
        symbols = symbols[order].astype(np.intp)
        slots[
            heads[symbols] + indices[: len(symbols)] - symbols.searchsorted(symbols)
        ] = induced[order]
        np.add.at(heads, symbols, 1)
