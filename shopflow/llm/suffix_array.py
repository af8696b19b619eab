"""Suffix arrays of byte strings by induced sorting, ordered as far as a match length needs."""

from __future__ import annotations

import numpy as np

_WORD = 8
_BLOCK = 1 << 18  # suffixes compared at once


def words_at(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Eight bytes from each position as one big-endian number; zeros follow the end."""
    whole = len(data) - _WORD
    words = np.zeros(len(positions), np.uint64)
    inner = positions <= whole
    if whole >= 0:
        octets = np.lib.stride_tricks.sliding_window_view(data, _WORD)[positions[inner]]
        words[inner] = octets.view(">u8")[:, 0]
    rest = np.concatenate((data[max(whole + 1, 0) :], np.zeros(_WORD, np.uint8)))
    for i in np.flatnonzero(~inner & (positions < len(data))).tolist():
        at = positions[i] - max(whole + 1, 0)
        words[i] = int.from_bytes(rest[at : at + _WORD].tobytes(), "big")
    return words


def classify(data: np.ndarray) -> np.ndarray:
    """True for each suffix that is smaller than the next one; the last one is not."""
    smaller = np.zeros(len(data), bool)
    if len(data) > 1:
        # Equal neighbours take the type of the first position where the bytes change.
        change = np.flatnonzero(data[:-1] != data[1:])
        rising = data[change] < data[change + 1]
        smaller[: change[-1] + 1 if len(change) else 0] = np.repeat(rising, np.diff(change, prepend=-1))
    return smaller


def _sort_leftmost(starts: np.ndarray, data: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes: ties of one word are sorted by the next one."""
    key = words_at(data, starts)
    order = np.argsort(key, kind="stable")
    starts, key = starts[order], key[order]
    same = np.concatenate(([False], key[1:] == key[:-1]))
    for ahead in range(_WORD, depth, _WORD):
        tied = np.flatnonzero(same | np.concatenate((same[1:], [False])))
        if not len(tied):
            break
        group = np.cumsum(~same)[tied]
        at = starts[tied]
        key = words_at(data, at + ahead)
        order = np.lexsort((key, group))
        starts[tied], key = at[order], key[order]
        again = np.concatenate(([False], (key[1:] == key[:-1]) & (group[1:] == group[:-1])))
        same[tied] = again
    return starts


def _induce(data: np.ndarray, seeds: list[np.ndarray], wanted: np.ndarray, upwards: bool) -> list[np.ndarray]:
    """Place the suffixes of one type, bucket by bucket, from the suffixes that follow them.

    ``seeds`` are the sorted suffixes of the other type per first byte. Going
    upwards places larger-type suffixes after their successors, going downwards smaller-type ones before.
    """
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    done = []
    for byte in range(256) if upwards else range(255, -1, -1):
        placed = []
        waiting = buckets[byte]
        while waiting:  # a run of one byte places its suffixes in the same bucket, one round each
            front = np.concatenate(waiting)
            placed.append(front)
            waiting = _deal(data, front, wanted, buckets, byte)
        _deal(data, seeds[byte] if upwards else seeds[byte][::-1], wanted, buckets, byte)
        done.append(np.concatenate(placed) if placed else np.zeros(0, np.int64))
    return done if upwards else [bucket[::-1] for bucket in reversed(done)]


def _deal(data: np.ndarray, front: np.ndarray, wanted: np.ndarray, buckets: list, byte: int) -> list[np.ndarray]:
    """Append the predecessors of ``front`` to their buckets; return those of the bucket at hand."""
    before = front[front > 0] - 1
    before = before[wanted[before]]
    if not len(before):
        return []
    first = data[before]
    order = np.argsort(first, kind="stable")
    before, first = before[order], first[order]
    cuts = np.concatenate(([0], np.flatnonzero(first[1:] != first[:-1]) + 1, [len(first)]))
    here = []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        (here if first[a] == byte else buckets[first[a]]).append(before[a:b])
    return here


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, in the order of at least their first ``depth`` bytes.

    The last byte must be zero; earlier zeros may separate texts but not be
    neighbours. Suffixes are classified, the leftmost smaller
    ones sorted, and all others induced from them in two linear scans.
    """
    smaller = classify(data)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    leftmost = np.concatenate(([len(data) - 1], _sort_leftmost(leftmost, data, depth + _WORD)))
    seeds = _by_first_byte(data, leftmost)
    larger = _induce(data, seeds, ~smaller, upwards=True)
    lower = _induce(data, larger, smaller, upwards=False)
    larger[0] = np.concatenate(([len(data) - 1], larger[0]))
    return np.concatenate([part for pair in zip(larger, lower) for part in pair])


def _by_first_byte(data: np.ndarray, suffixes: np.ndarray) -> list[np.ndarray]:
    first = data[suffixes]
    order = np.argsort(first, kind="stable")
    return np.split(suffixes[order], np.cumsum(np.bincount(first, minlength=256))[:-1])


def shares_prefix(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Per text position: whether its first ``length`` bytes equal those of the suffix before it in ``order``."""
    shared = np.zeros(len(data), bool)
    for at in range(1, len(order), _BLOCK):
        here, there = order[at : at + _BLOCK], order[at - 1 : at - 1 + _BLOCK][: len(order) - at]
        whole = np.maximum(here, there) + length <= len(data)
        here, there = here[whole], there[whole]
        for ahead in [*range(0, length - _WORD, _WORD), length - _WORD]:
            equal = words_at(data, here + ahead) == words_at(data, there + ahead)
            here, there = here[equal], there[equal]
        shared[here] = True
    return shared
