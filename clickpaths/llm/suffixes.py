"""Suffix sorting in two stages, by numpy.

A suffix that is smaller than its successor (the suffix one byte later) is sorted
directly. The others follow from a single scan over the buckets of first bytes:
each sorted suffix puts the one that starts a byte earlier in its place.
"""

from __future__ import annotations

import numpy as np

from clickpaths.llm.words import BYTE_CODES, POWERS, codes_between


def byte_sums(text: np.ndarray) -> np.ndarray:
    """Running sums that `codes_between` turns into codes of any stretch of the text."""
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(BYTE_CODES[text] * POWERS.upto(len(text)), out=sums[1:])
    return sums


def eight_bytes(text: np.ndarray, beyond: int) -> np.ndarray:
    """At each position the next eight bytes as one number, first byte on top. The
    text is followed by `beyond` zeros."""
    padded = np.concatenate([text, np.zeros(beyond + 8, np.uint8)]).astype(np.uint64)
    words = np.zeros(len(padded) - 7, np.uint64)
    for place in range(8):
        words |= padded[place:place + len(words)] << np.uint64(56 - 8 * place)
    return words


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than its successor. The next byte that differs decides."""
    change = np.append(text[:-1] != text[1:], True)
    at = np.flatnonzero(change)[np.cumsum(change) - change]
    following = np.append(text, 0).astype(np.int16)
    following[-1] = -1
    return text[at] < following[at + 1]


def sort_directly(starts: np.ndarray, words: np.ndarray, whole: np.ndarray, depth: int) -> np.ndarray:
    """Sorts suffixes by their first `depth` bytes, eight at a time. Only ties are
    taken further, and only while `whole`, a code of all `depth` bytes, differs."""
    starts = starts[np.argsort(words[starts], kind="stable")]
    tied = np.arange(len(starts))
    group = np.cumsum(np.diff(words[starts], prepend=words[starts[:1]]) != 0)
    for deeper in range(8, depth, 8):
        first = np.flatnonzero(np.diff(group, prepend=-1))
        codes = whole[starts[tied]]
        size = np.diff([*first, len(group)])
        mixed = np.repeat(np.maximum.reduceat(codes, first) != np.minimum.reduceat(codes, first), size) if len(first) else first
        tied, group = tied[mixed], group[mixed]
        if not len(tied):
            break
        own = starts[tied]
        key = words[own + deeper]
        order = np.lexsort((key, group))
        starts[tied] = own[order]
        key = key[order]
        change = np.diff(group, prepend=-1) != 0
        change[1:] |= key[1:] != key[:-1]
        group = np.cumsum(change)
    return starts


def with_sources(wanted: np.ndarray, direct: np.ndarray) -> np.ndarray:
    """The wanted starts and those that they follow from: the ones after each, up to
    the next suffix that is sorted directly."""
    starts = np.flatnonzero(wanted)
    sorted_starts = np.append(np.flatnonzero(direct), len(wanted) - 1)
    last = sorted_starts[np.minimum(np.searchsorted(sorted_starts, starts), len(sorted_starts) - 1)]
    change = np.zeros(len(wanted) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, last + 1, -1)
    return np.cumsum(change[:-1]) > 0


def sort_suffixes(text: np.ndarray, wanted: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """The `wanted` starts of suffixes (a mask) in order of their first `depth` bytes
    at least. `words` comes from `eight_bytes(text, depth)`."""
    n = len(text)
    if not wanted.any():
        return np.zeros(0, np.int64)
    sums, starts = byte_sums(text), np.arange(n)
    whole = codes_between(sums, starts, np.minimum(starts + depth, n))
    direct = smaller_than_next(text)
    needed = with_sources(wanted, direct)
    direct = sort_directly(np.flatnonzero(direct & needed), words, whole, depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.flatnonzero(needed[n - 1:]) + n - 1)
    done = []
    for byte in range(256):
        bucket, wave = [], np.concatenate(waiting[byte]) if waiting[byte] else starts[:0]
        while len(wave):
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[(text[before] == byte) & needed[before]]
        full = np.concatenate([*bucket, direct[bounds[byte]:bounds[byte + 1]]])
        done.append(full)
        before = full[full > 0] - 1
        first = text[before]
        larger = (first > byte) & needed[before]
        before, first = before[larger], first[larger]
        order = np.argsort(first, kind="stable")
        edges = np.flatnonzero(np.diff(first[order].astype(np.int16), prepend=-1))
        for part in np.split(order, edges[1:]) if len(edges) else []:
            waiting[first[part[0]]].append(before[part])
    order = np.concatenate(done)
    return order[wanted[order]]


def repeated_starts(text: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """Which of the `wanted` starts (a mask) begin `length` bytes that also begin at
    another one. Neighbours in suffix order are compared byte by byte."""
    words = eight_bytes(text, length)
    order = sort_suffixes(text, wanted, words, length)
    left, right = order[:-1], order[1:]
    equal = np.arange(len(left))
    for deeper in range(0, length, 8):
        at = min(deeper, length - 8)
        equal = equal[words[left[equal] + at] == words[right[equal] + at]]
    found = np.zeros(len(text), bool)
    found[left[equal]] = True
    found[right[equal]] = True
    return found
