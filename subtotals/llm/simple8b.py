"""Simple-8b: unsigned integers packed word-aligned into 64-bit words.

A word holds a selector in its top four bits and as many values of equal width as fit the
other 60. Values of 60 bits or more are escaped: their word has selector 15, and they
stand in a list of their own. Values are packed in blocks of ``BLOCK``; the position of each
block's first word lets a reader decode any block alone, all its words at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
ESCAPE = 15
#: Values in a word and bits of each, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60, 0])
_USED = [*range(14)]


def _fits(bits: np.ndarray) -> np.ndarray:
    """For each place the densest selector that holds the values from there on."""
    largest = {1: bits}  # bits of the largest of so many values from each place on
    for n in sorted(set(COUNTS.tolist()) - {1}):
        half = max(k for k in largest if k >= n / 2)
        largest[n] = largest[half].copy()
        np.maximum(largest[half][:, : half - n], largest[half][:, n - half :], out=largest[n][:, : half - n])
    selector = np.full(bits.shape, ESCAPE, np.uint8)
    for s in reversed(_USED):
        np.copyto(selector, np.uint8(s), where=largest[int(COUNTS[s])] <= WIDTHS[s])
    return selector


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, first word of each block, escaped values)."""
    values = np.asarray(values).astype(np.uint64)
    n = len(values)
    blocks = -(-n // BLOCK)
    width = BLOCK + int(COUNTS[0])  # zeros follow each block, so its last word may be padded
    padded = np.zeros((blocks, width), np.uint64)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[:n] = values
    padded[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    bits = np.frexp(padded.astype(np.float64))[1].astype(np.uint8)
    selector = _fits(bits)
    step = COUNTS[selector]
    begins = np.zeros(padded.shape, bool)
    size = np.minimum(n - np.arange(blocks) * BLOCK, BLOCK)
    row, at = np.arange(blocks), np.zeros(blocks, np.int64)
    while len(row):  # all blocks side by side
        begins[row, at] = True
        at = at + step[row, at]
        more = at < size[row]
        row, at = row[more], at[more]
    starts = np.flatnonzero(begins)
    chosen = selector.ravel()[starts].astype(np.int64)
    words = chosen.astype(np.uint64) << np.uint64(60)
    padded = padded.ravel()
    for s in _USED:
        own = np.flatnonzero(chosen == s)
        for k in range(int(COUNTS[s]) if len(own) else 0):
            words[own] |= padded[starts[own] + k] << np.uint64(k * int(WIDTHS[s]))
    return words, np.searchsorted(starts, np.arange(blocks) * width), padded[starts[chosen == ESCAPE]]


def decode(words: np.ndarray, blocks: np.ndarray, escaped: np.ndarray, total: int) -> np.ndarray:
    """The values; ``total`` is their number."""
    words = np.asarray(words, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    block = np.zeros(len(words), np.int64)
    block[blocks[1:]] = 1
    block = np.cumsum(block)
    before = np.cumsum(COUNTS[selector]) - COUNTS[selector]
    starts = before - before[blocks][block] + block * BLOCK if len(words) else before
    ends = np.minimum((block + 1) * BLOCK, total)
    out = np.zeros(total, np.uint64)
    for s in _USED:
        at = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(int(COUNTS[s]) if len(at) else 0):
            place = starts[at] + k
            inside = place < ends[at]
            out[place[inside]] = (words[at[inside]] >> np.uint64(k * int(WIDTHS[s]))) & mask
    out[starts[selector == ESCAPE]] = escaped
    return out
