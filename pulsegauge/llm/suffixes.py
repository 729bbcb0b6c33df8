"""Suffix arrays by two-stage sorting.

A suffix is either smaller or larger than the one that starts a byte later.  Only
the smaller ones are sorted directly.  The larger ones follow from them: going
through the suffixes of one first byte after the other, in their order, the bytes
in front of them name the larger suffixes in theirs.  Each first byte is handled
as a few NumPy steps.
"""

from __future__ import annotations

import numpy as np

# Bytes that the order is guaranteed to respect; suffixes that agree in more stand in any order.
DEPTH = 56


def packed(text: np.ndarray) -> np.ndarray:
    """The 8 bytes from every position on as one number that sorts like them; zeros follow the end."""
    word = np.concatenate([text, np.zeros(DEPTH + 8, np.uint8)]).astype(np.uint64)
    for size in (1, 2, 4):
        word = word[:-size] << np.uint64(8 * size) | word[size:]
    return word


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last counts as larger."""
    change = np.flatnonzero(text[1:] != text[:-1])
    rises = np.append(text[change] < text[change + 1], False)
    return rises[np.searchsorted(change, np.arange(len(text)))]


def suffix_array(text: np.ndarray, words: np.ndarray | None = None) -> np.ndarray:
    """Starts of all suffixes of a byte array in their order; ``words`` is :func:`packed` of it, if known."""
    if not len(text):
        return np.zeros(0, np.int64)
    words = packed(text) if words is None else words
    direct = _sorted_directly(np.flatnonzero(smaller_than_next(text)), words)
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([len(text) - 1]))
    placed = []
    for byte in range(256):
        larger = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        begin = len(placed)
        while len(larger):
            placed.append(larger)
            before = larger[larger > 0] - 1
            larger = before[text[before] == byte]
        placed.append(direct[bounds[byte] : bounds[byte + 1]])
        before = np.concatenate(placed[begin:])
        before = before[before > 0] - 1
        before = before[text[before] > byte]
        first = text[before]
        order = np.argsort(first, kind="stable")
        names, starts = np.unique(first[order], return_index=True)
        for name, part in zip(names.tolist(), np.split(before[order], starts[1:]), strict=False):
            waiting[name].append(part)
    return np.concatenate(placed)


def _sorted_directly(starts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Order suffixes by eight bytes at a time; each round takes only those that still agree with a neighbour."""
    key = words[starts]
    order = np.argsort(key, kind="stable")
    starts, key = starts[order], key[order]
    group = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])]) if len(key) else np.zeros(0, np.int64)
    where = np.arange(len(starts))
    for depth in range(8, DEPTH, 8):
        same = group[1:] == group[:-1]
        tied = np.append(same, False) | np.insert(same, 0, False) if len(group) else np.zeros(0, bool)
        where, group = where[tied], group[tied]
        if not len(where):
            break
        part = starts[where]
        key = words[part + depth]
        order = np.lexsort((key, group))
        starts[where], key, group = part[order], key[order], group[order]
        group = np.concatenate([[0], np.cumsum((key[1:] != key[:-1]) | (group[1:] != group[:-1]))])
    return starts


def common_prefix_reaches(order: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` shares its first ``length`` bytes (8 to 56) with the one before it."""
    same = np.ones(len(order), bool)
    same[:1] = False
    for offset in [*range(0, length - 7, 8), length - 8]:
        word = words[order + offset]
        same[1:] &= word[1:] == word[:-1]
    return same
