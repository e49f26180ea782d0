"""Suffix arrays by induced sorting, and common prefixes in text order, with numpy."""

from __future__ import annotations

import numpy as np

from litlake.llm.common import prefix_hash, substring_hash


def _is_larger(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is larger than the next one (the end counts as smaller than any byte)."""
    last = len(text) - 1
    change = np.where(np.append(text[:-1] != text[1:], True), np.arange(len(text)), last)
    run_end = np.minimum.accumulate(change[::-1])[::-1]
    return (run_end == last) | (text[run_end] > text[np.minimum(run_end + 1, last)])


def _induce(text: np.ndarray, larger: np.ndarray, seeds: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in order.

    Each sorted suffix puts the one before it into its place. Buckets of a first byte are taken
    whole, so one step places many suffixes; only runs of one byte need several steps in a bucket.
    """
    starts = np.concatenate([[0], ends[:-1]])
    out = np.empty(len(text), np.int32)

    def before(block: np.ndarray, kind: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        previous = block[block > 0] - 1
        previous = previous[larger[previous] == kind]
        order = np.argsort(text[previous], kind="stable")
        previous = previous[order]
        first = text[previous]
        counts = np.bincount(first, minlength=256)
        return previous, first, counts, np.arange(len(previous)) - (np.cumsum(counts) - counts)[first]

    head = starts.copy()
    out[head[text[-1]]] = len(text) - 1
    head[text[-1]] += 1
    seed_ends = np.searchsorted(text[seeds], np.arange(257))
    used = np.flatnonzero(ends > starts)
    for byte in used:
        done = starts[byte]
        while done < head[byte]:
            block, done = out[done : head[byte]], head[byte]
            previous, first, counts, rank = before(block, True)
            out[head[first] + rank] = previous
            head += counts
        previous, first, counts, rank = before(seeds[seed_ends[byte] : seed_ends[byte + 1]], True)
        out[head[first] + rank] = previous
        head += counts
    tail = ends.copy()
    for byte in used[::-1]:
        done = ends[byte]
        while done > tail[byte]:
            block, done = out[tail[byte] : done][::-1], tail[byte]
            previous, first, counts, rank = before(block, False)
            out[tail[first] - 1 - rank] = previous
            tail -= counts
        previous, first, counts, rank = before(out[starts[byte] : head[byte]][::-1], False)
        out[tail[first] - 1 - rank] = previous
        tail -= counts
    return out


def _order_names(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of a string of names: by a few names, then by as many such groups, and so on.

    Each round sorts only what is still tied. A name's rank is the place where its ties begin,
    counted from 1; the end has rank 0. As many ranks as fit in 63 bits, four at most, make a key.
    """
    size = len(names)
    group = max(k for k in (1, 2, 3, 4) if (size + 2) ** k < 1 << 63)
    rank = np.append(names + 1, 0)
    order, tied, width = np.arange(size), np.arange(size), 1
    while len(tied):
        items = order[tied]
        keys = rank[items]
        for k in range(1, group):
            keys = keys * (size + 2) + rank[np.minimum(items + k * width, size)]
        by_key = np.argsort(keys)
        items, keys = items[by_key], keys[by_key]
        order[tied] = items
        new = np.append(True, keys[1:] != keys[:-1])
        rank[items] = tied[np.flatnonzero(new)[np.cumsum(new) - 1]] + 1
        tied = tied[~(new & np.append(new[1:], True))]
        width *= group
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of a byte array in lexicographic order."""
    if not len(text):
        return np.zeros(0, np.int64)
    larger = _is_larger(text)
    ends = np.cumsum(np.bincount(text, minlength=256))
    seeds = np.flatnonzero(~larger[1:] & larger[:-1]) + 1
    if len(seeds) > 1:
        is_seed = np.zeros(len(text), bool)
        is_seed[seeds] = True
        found = _induce(text, larger, seeds[np.argsort(text[seeds], kind="stable")], ends)
        found = found[is_seed[found]]  # by the bytes up to the next seed
        until = np.zeros(len(text), np.int64)
        until[seeds] = np.append(seeds[1:] + 1, len(text))
        content = substring_hash(prefix_hash(text), found, until[found])
        length = until[found] - found
        length[found == seeds[-1]] = 0  # the end makes the last one unlike any other
        name = np.zeros(len(text), np.int64)
        name[found] = np.concatenate([[0], np.cumsum((content[1:] != content[:-1]) | (length[1:] != length[:-1]))])
        seeds = seeds[_order_names(name[seeds])]
    return _induce(text, larger, seeds, ends)


def repeated_starts(text: np.ndarray, order: np.ndarray, length: int, candidates: np.ndarray) -> np.ndarray:
    """Which positions start a string of ``length`` bytes that also starts at another position.

    Common prefixes are compared in text order: each suffix with its predecessor in the suffix
    array, eight bytes at a time, as far as they agree. A common prefix reaches ``length`` or does
    not, which is all that is asked. Only matches that begin at ``candidates`` count.
    """
    before = np.full(len(text), -1, np.int32)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text, np.full(length + 8, 255, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), (len(text) + length,), (1,))
    alive = np.flatnonzero((before >= 0) & candidates)
    alive = alive[candidates[before[alive]]]
    for at in [*range(0, length - 7, 8), length - 8]:
        alive = alive[words[alive + at] == words[before[alive] + at]]
    out = np.zeros(len(text), bool)
    out[alive] = True
    out[before[alive]] = True
    return out
