"""Suffix arrays of byte strings by induced sorting, and their permuted common prefixes.

A suffix is of type S if it is smaller than the one after it, else of type L. Suffixes of
type S behind one of type L are the leftmost-smaller ones. Once those are in order, one sweep
up and one sweep down put all others in place, each induced by its right neighbour. Sweeps
go character by character, and all suffixes that a character induces move at once.
"""

from __future__ import annotations

import numpy as np

from .arrays import Powers, prefix_sums, span_hashes

END, SEPARATOR, SHIFT = 0, 1, 2  # UTF-8 has no bytes 254 and 255, so shifted text has no 0 and 1


def _place(sa, targets, text, room, step: int) -> None:
    """Put ``targets``, in order, at the next free places of their first characters."""
    first = text[targets]
    order = np.argsort(first, kind="stable")
    counts = np.bincount(first, minlength=256)
    within = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = first[order]
    sa[room[first] + (within if step > 0 else -within - 1)] = targets[order]
    room += step * counts


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost-smaller ones in order."""
    n = len(text)
    sa = np.full(n, -1, np.int64)
    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    limits = np.searchsorted(text[leftmost], np.arange(257))
    present = np.flatnonzero(sizes)

    room = starts.copy()
    for c in present:
        done = starts[c]
        while done < room[c]:
            found, done = sa[done:room[c]] - 1, room[c]
            found = found[found >= 0]
            _place(sa, found[~smaller[found]], text, room, 1)
        found = leftmost[limits[c]:limits[c + 1]] - 1
        found = found[found >= 0]
        _place(sa, found[~smaller[found]], text, room, 1)
    larger_ends = room.copy()

    room = ends.copy()
    for c in present[::-1]:
        done = ends[c]
        while done > room[c]:
            found, done = sa[room[c]:done][::-1] - 1, room[c]
            found = found[found >= 0]
            _place(sa, found[smaller[found]], text, room, -1)
        found = sa[starts[c]:larger_ends[c]][::-1] - 1
        found = found[found >= 0]
        _place(sa, found[smaller[found]], text, room, -1)
    sa[0] = n - 1
    return sa


def _order_of_ranks(ranks: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a sequence of ranks, comparing twice as many in each round."""
    n, reach = len(ranks), 1
    while True:
        after = np.zeros(n, np.int64)
        after[:n - reach] = ranks[reach:] + 1
        keys = ranks * (n + 2) + after
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
        ranks = np.empty(n, np.int64)
        ranks[order] = new
        reach *= 2
        if new[-1] == n - 1 or reach >= n:
            return order


def suffix_array(text: np.ndarray, sums: np.ndarray, powers: Powers) -> np.ndarray:
    """Starts of all suffixes of ``text`` in order. Its last byte must be ``END``, which occurs once."""
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    change = np.where(text[:-1] != text[1:], np.arange(n - 1), n)
    change = np.minimum.accumulate(change[::-1])[::-1]
    smaller = np.append(text[change] < text[change + 1], True)
    is_left = np.zeros(n, bool)
    is_left[1:] = smaller[1:] & ~smaller[:-1]
    left = np.flatnonzero(is_left)
    rough = _induce(text, smaller, left[np.argsort(text[left], kind="stable")])
    # Now the substrings between leftmost-smaller places are in order; equal ones share a name.
    rough = rough[is_left[rough]]
    number = np.cumsum(is_left) - 1
    ends = np.append(left[1:] + 1, n)[number[rough]]
    hashes = span_hashes(sums, rough, ends, powers)
    other = (hashes[1:] != hashes[:-1]) | (np.diff(ends - rough) != 0)
    names = np.empty(len(left), np.int64)
    names[number[rough]] = np.concatenate([[0], np.cumsum(other)])
    return _induce(text, smaller, rough if other.all() else left[_order_of_ranks(names)])


def repeated_starts(text: np.ndarray, length: int, powers: Powers) -> np.ndarray:
    """Group number of each start of ``length`` bytes that also start elsewhere in ``text``, else -1.

    Common prefixes of neighbouring suffixes are computed in text order: where the bytes
    before the two differ, by comparing; elsewhere each is one less than the one before.
    """
    n = len(text)
    sums = prefix_sums(text, powers)
    sa = suffix_array(text, sums, powers)
    before = np.full(n, -1, np.int64)
    before[sa[1:]] = sa[:-1]
    at = np.arange(n)
    fresh = (before <= 0) | (at == 0)
    fresh[~fresh] = text[at[~fresh] - 1] != text[before[~fresh] - 1]
    fresh = np.flatnonzero(fresh)
    # Only prefixes of length bytes matter, so the others are not measured.
    a = fresh[(before[fresh] >= 0) & (np.maximum(fresh, before[fresh]) + length <= n)]
    a = a[span_hashes(sums, a, a + length, powers) == span_hashes(sums, before[a], before[a] + length, powers)]
    b, common = before[a], np.full(len(a), length)
    for bit in 1 << np.arange(n.bit_length())[::-1]:
        longer = common + bit
        fits = np.flatnonzero(np.maximum(a, b) + longer <= n)
        same = span_hashes(sums, a[fits], a[fits] + longer[fits], powers) == span_hashes(
            sums, b[fits], b[fits] + longer[fits], powers)
        common[fits[same]] = longer[fits[same]]
    reach = np.full(n, -1, np.int64)
    reach[fresh] = fresh
    reach[a] = a + common
    started = np.zeros(n, np.int64)
    started[fresh] = fresh
    shared = reach[np.maximum.accumulate(started)] - at >= length
    joined = shared[sa]  # this suffix goes on the group of the one before it
    groups = np.cumsum(~joined)
    held = np.bincount(groups)
    out = np.full(n, -1, np.int64)
    out[sa] = np.where(held[groups] > 1, groups, -1)
    return out
