"""Words of whole texts as 64-bit codes, computed on Arrow buffers with numpy.

A word is a maximal run of word characters.  Both character classes used in
this package can be told from single UTF-8 bytes, so the text is never
decoded: every byte of a non-ASCII character belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
#: Letters, digits and everything outside ASCII.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) \
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
#: Everything but white space.
NON_BLANK = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))

#: Texts are handled in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A code for each byte, and one that is the same for A-Z and a-z.
LETTERS = mix(_BYTES.astype(np.uint64) + np.uint64(1))
ANY_CASE = LETTERS[np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)]


def hash_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse."""
    one = np.ones(1, np.uint64)
    return tuple(np.cumprod(np.concatenate((one, np.full(n, base)))) for base in (_BASE, _INVERSE))


@dataclass(frozen=True)
class Words:
    """The words of rows ``first`` to ``first + len(counts)`` of a column, row after row."""

    first: int
    counts: np.ndarray
    codes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """Where each row's words begin in ``codes``; one more entry ends the last row."""
        return np.concatenate(([0], np.cumsum(self.counts)))

    def by_row(self) -> Iterator[np.ndarray]:
        """The codes of each row in turn."""
        starts = self.starts.tolist()
        for a, b in zip(starts, starts[1:]):
            yield self.codes[a:b]


def buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a text column; nulls become empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return offsets, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def row_slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes; a longer text is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def range_codes(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                powers: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Codes of the stretches from ``starts`` to ``ends`` of a text given by its letters' codes."""
    ups, downs = powers if len(powers[0]) > len(letters) else hash_powers(len(letters))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(letters * ups[:len(letters)])))
    return mix((sums[ends] - sums[starts]) * downs[starts])


def _codes(data: np.ndarray, bounds: np.ndarray, wanted: np.ndarray,
           powers: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Word codes of adjacent texts and the number of words in each."""
    inside = wanted[data]
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = bounds[:-1][np.diff(bounds) > 0]
    before[filled] = False
    after[np.append(filled[1:], len(data)) - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return range_codes(ANY_CASE[data], starts, ends, powers), np.diff(np.searchsorted(starts, bounds))


def _long_text(data: np.ndarray, wanted: np.ndarray, powers: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Word codes of one long text, taken in pieces that end between two words."""
    found, at = [], 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        while end < len(data) and wanted[data[end]]:
            gap = np.flatnonzero(~wanted[data[end:end + SLICE_BYTES]])
            end = end + int(gap[0]) if len(gap) else min(end + SLICE_BYTES, len(data))
        found.append(_codes(data[at:end], np.array([0, end - at]), wanted, powers)[0])
        at = end
    return np.concatenate(found)


def word_codes(texts: pa.Array | pa.ChunkedArray, wanted: np.ndarray) -> Iterator[Words]:
    """Codes of all words, A-Z read as a-z, in slices of whole rows.

    Equal words have equal codes; different words differ but for a chance
    of about 2**-64.  ``wanted`` tells which bytes belong to words.  A null
    or empty text has no words.
    """
    offsets, data = buffers(texts)
    powers = hash_powers(min(SLICE_BYTES, int(offsets[-1] - offsets[0])))
    for first, last in row_slices(offsets):
        part = data[offsets[first]:offsets[last]]
        if last == first + 1 and len(part) > SLICE_BYTES:
            codes = _long_text(part, wanted, powers)
            yield Words(first, np.array([len(codes)]), codes)
        elif len(part):
            codes, counts = _codes(part, offsets[first:last + 1] - offsets[first], wanted, powers)
            yield Words(first, counts, codes)
        else:
            yield Words(first, np.zeros(last - first, np.int64), np.zeros(0, np.uint64))


def grams(codes: np.ndarray, size: int) -> np.ndarray:
    """Codes of all runs of ``size`` neighbouring words, ignoring where texts end."""
    if len(codes) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        total *= _BASE
        total += codes[i:i + len(total)]
    return mix(total)


def phrase_code(codes: np.ndarray) -> np.uint64:
    """The code of one whole word sequence, equal to its entry in ``grams``."""
    return grams(codes, len(codes))[0]
