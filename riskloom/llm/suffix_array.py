"""Suffix arrays by induced sorting, and common prefixes in text order."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray, size: int, depth: int | None = None) -> np.ndarray:
    """Starts of the suffixes of ``text`` in ascending order, in linear time.

    Values lie between 1 and ``size - 1``.  A suffix is small if it is less
    than the next one, and a leftmost small one follows a large one.  These are
    sorted by the substrings between them, recursively where some are equal;
    their order then induces that of all large suffixes, and that of the rest.
    With ``depth``, suffixes that agree so far may come in any order.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    # A suffix is small if the next different value is greater; the last one is large.
    change = np.flatnonzero(text[1:] != text[:-1])
    rising = text[change + 1] > text[change]
    small = np.repeat(np.append(rising, False), np.diff(np.append(change + 1, n), prepend=0))
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    ends = np.cumsum(np.bincount(text, minlength=size))
    heads = np.concatenate([[0], ends[:-1]])
    # Few different values: whole buckets at a time.  Many: suffix by suffix.
    induce = _induced_by_bucket if size <= 512 else _induced_one_by_one
    induced = lambda seeds: induce(text, small, heads, ends, seeds)

    if not len(leftmost):
        return induced(leftmost)
    # Sort the substrings from one leftmost small suffix to the next and name them.
    rough = induced(leftmost)
    which = np.full(n, -1)
    which[leftmost] = np.arange(len(leftmost))
    ranked = which[rough]
    ranked = ranked[ranked >= 0]
    lengths = np.diff(leftmost, append=n - 1) + 1
    first, second = ranked[:-1], ranked[1:]
    differs = lengths[first] != lengths[second]
    # The last substring runs to the end of the text and equals no other.
    differs |= (first == len(leftmost) - 1) | (second == len(leftmost) - 1)
    open_pairs, step = np.flatnonzero(~differs), 0
    while len(open_pairs):
        a, b = leftmost[first[open_pairs]] + step, leftmost[second[open_pairs]] + step
        unequal = text[a] != text[b]
        differs[open_pairs[unequal]] = True
        step += 1
        open_pairs = open_pairs[~unequal & (step < lengths[first[open_pairs]])]
    names = np.empty(len(leftmost), dtype=np.int64)
    names[ranked] = np.concatenate([[1], 1 + np.cumsum(differs)])
    if names.max() < len(leftmost):
        # A leftmost small suffix starts at least two values after the one before.
        ranked = (suffix_array(names, int(names.max()) + 1) if depth is None
                  else _ordered(names, ranked, differs, depth // 2 + 1))
    return induced(leftmost[ranked])


def _ordered(names: np.ndarray, order: np.ndarray, differs: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of ``names`` by their first ``depth`` values.

    ``order`` sorts them by the first value, and ``differs`` tells where it
    changes.  Each step doubles the length that counts, for those still tied.
    """
    n, length = len(names), 1
    order = order.copy()
    start = np.maximum.accumulate(np.where(np.append(True, differs), np.arange(n), 0))  # of each one's tie
    rank = np.empty(n, dtype=np.int64)
    rank[order] = start
    while length < depth:
        tied = np.zeros(n, dtype=bool)
        tied[1:] = start[1:] == start[:-1]
        tied[:-1] |= tied[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        after = order[at] + length
        key = start[at] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by_key = np.argsort(key)
        key = key[by_key]
        order[at] = order[at][by_key]
        new = np.flatnonzero(np.diff(key, prepend=-1))
        start[at] = np.repeat(at[new], np.diff(new, append=len(at)))
        rank[order[at]] = start[at]
        length *= 2
    return order


def _induced_one_by_one(text, small, heads, ends, seeds) -> np.ndarray:
    """Order of all suffixes, induced from ``seeds``, the ordered leftmost small ones."""
    n, codes, is_small = len(text), text.tolist(), small.tolist()
    order = [-1] * n
    at = ends.tolist()
    for i in reversed(seeds.tolist()):
        c = codes[i]
        at[c] -= 1
        order[at[c]] = i
    at = heads.tolist()
    order[at[codes[-1]]] = n - 1
    at[codes[-1]] += 1
    for i in order:  # grows ahead of the loop
        if i > 0 and not is_small[i - 1]:
            c = codes[i - 1]
            order[at[c]] = i - 1
            at[c] += 1
    at = ends.tolist()
    for k in range(n - 1, -1, -1):
        i = order[k]
        if i > 0 and is_small[i - 1]:
            c = codes[i - 1]
            at[c] -= 1
            order[at[c]] = i - 1
    return np.array(order)


def _induced_by_bucket(text, small, heads, ends, seeds) -> np.ndarray:
    """As ``_induced_one_by_one``, with each bucket of one first value taken in a few steps."""
    n, size = len(text), len(heads)
    text = text.astype(np.uint16)
    order = np.full(n, -1)

    def put(which: np.ndarray, at: np.ndarray, way: int) -> None:
        """Append to the buckets, forwards from their heads or backwards from their ends."""
        values = text[which]
        by_value = np.argsort(values, kind="stable")
        values = values[by_value]
        counts = np.bincount(values, minlength=size)
        rank = np.arange(len(which)) - (np.cumsum(counts) - counts)[values]
        order[at[values] + (rank if way > 0 else -1 - rank)] = which[by_value]
        at += way * counts

    at = ends.copy()
    put(seeds[::-1], at, -1)
    first_seed = at
    at = heads.copy()
    put(np.array([n - 1]), at, 1)
    for c in range(size):
        done = heads[c]
        while done < at[c]:  # a run of one value adds to its own bucket
            before = order[done:at[c]] - 1
            done = at[c]
            put(before[(before >= 0) & ~small[before]], at, 1)
        before = order[first_seed[c]:ends[c]] - 1
        put(before[(before >= 0) & ~small[before]], at, 1)
    large_end, at = at, ends.copy()
    for c in range(size - 1, -1, -1):
        done = ends[c]
        while done > at[c]:
            before = order[at[c]:done][::-1] - 1
            done = at[c]
            put(before[(before >= 0) & small[before]], at, -1)
        before = order[heads[c]:large_end[c]][::-1] - 1
        put(before[(before >= 0) & small[before]], at, -1)
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Number of bytes, up to ``most``, that each suffix shares with the one before it in ``order``.

    Permuted: values stand in text order, where equal steps read memory in a row.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(most + 8, dtype=np.uint8)])
    eights = np.ndarray(len(padded) - 7, dtype="<u8", buffer=padded, strides=(1,))
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, dtype=np.int64)
    at = np.flatnonzero(before >= 0)
    for step in range(0, most, 8):
        off = eights[at + step] ^ eights[before[at] + step]
        ends = off != 0
        lowest = off[ends] & (~off[ends] + np.uint64(1))  # its lowest set bit lies in the first byte that differs
        shared[at[ends]] = step + np.log2(lowest.astype(np.float64)).astype(np.int64) // 8
        at = at[~ends]
        shared[at] = step + 8
    shared = np.minimum(shared, n - np.arange(n))
    shared = np.minimum(shared, np.where(before >= 0, n - before, 0))
    return np.minimum(shared, most)
