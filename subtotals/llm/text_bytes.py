"""Words of whole Arrow text columns as 64-bit hashes, without a Python object per word.

The operators that count or compare words run on the UTF-8 bytes of a batch at once. A
text is never cut: a long one makes a slice of its own. Null counts as empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 512 << 10
#: A slice has at most two to the power of so many texts.
TEXT_BITS = 18

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_table(*, lower_case: bool, word: str = "letters") -> np.ndarray:
    """What each byte becomes in a word; 0 ends the word.

    ``word``: "letters" (a-z, A-Z, non-ASCII), "alphanumeric" (these and digits) or
    "visible" (all but ASCII white space).
    """
    table = np.arange(256, dtype=np.uint8)
    keep = table >= 0x80
    keep[[*range(65, 91), *range(97, 123)]] = True
    if word == "alphanumeric":
        keep[48:58] = True
    if word == "visible":
        keep[:] = True
        keep[[*range(9, 14), 32]] = False
        table[0] = 0xFF  # a null byte belongs to its word; 0xFF never occurs in UTF-8
    if lower_case:
        table[65:91] += 32
    table[~keep] = 0
    return table


class Words(NamedTuple):
    """Words of a slice in text order: the slice's text they are in, hash, first byte, end."""

    text: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, text offsets) of consecutive rows with about ``max_bytes`` together."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        end = min(end, len(column), row + (1 << TEXT_BITS))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[str, np.ndarray] = {}


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, beginning: int | None = None) -> Words:
    """The words of a slice. A polynomial over the bytes, so equal words hash alike anywhere.

    With ``beginning``, only the first so many bytes of each word count for its hash.
    """
    n = len(data)
    if len(_POWERS.get("up", ())) <= n:
        size = max(n, SLICE_BYTES)
        _POWERS.update(up=_powers(_BASE, size), down=_powers(_INVERSE, size))
    mapped = table[data]
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = mapped != 0
    first = inside[1:] & ~inside[:-1]  # at n: never
    last = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # a text ends and the next begins within a run
    first[joined] = True
    last[joined] = True
    start, end = np.flatnonzero(first), np.flatnonzero(last)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[mapped] * _POWERS["up"][:n], out=total[1:])
    until = end if beginning is None else np.minimum(end, start + beginning)
    h = mix((total[until] - total[start]) * _POWERS["down"][start])
    return Words(np.searchsorted(offsets, start, "right") - 1, h, start, end)


def shingles(text: np.ndarray, h: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of ``size`` words; a shorter text is one run of its words."""
    n = len(h)
    if not n:
        return text, h
    total = np.zeros(n, np.uint64)
    factor = 1
    for k in range(min(size, n)):
        total[: n - k] += np.where(text[k:] == text[: n - k], h[k:], np.uint64(0)) * np.uint64(factor)
        factor = factor * 0xA24BAED4963EE407 % (1 << 64)
    whole = np.zeros(n, bool)
    whole[: max(n - size + 1, 0)] = text[size - 1 :] == text[: max(n - size + 1, 0)]
    first = np.ones(n, bool)
    first[1:] = text[1:] != text[:-1]
    kept = whole | first
    return text[kept], mix(total[kept])


def counts_by_text(text: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, short hash, count) of the distinct hashes of each text, sorted by text and hash."""
    keys = np.sort((text.astype(np.uint64) << np.uint64(64 - TEXT_BITS)) | short(h))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(new)
    keys = keys[at]
    return (keys >> np.uint64(64 - TEXT_BITS)).astype(np.int64), keys & short(~np.uint64(0)), np.diff(np.append(at, len(h)))


def short(h: np.ndarray) -> np.ndarray:
    """The upper bits of hashes, as ``counts_by_text`` keeps them."""
    return h >> np.uint64(TEXT_BITS)
