"""Static range asymmetric numeral system (rANS) for token ids, in independent blocks.

All blocks of a segment share one frequency table.  A block deals its ids out
to LANES coders in turn and keeps its own stream of 32-bit words, the coders'
last states (where decoding starts) and a checksum, so any block can be decoded
and checked without the others.  All blocks of a segment are coded side by
side in numpy.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 64
#: Ids in a block: LANES coders with so many ids each.
STEPS = 512
BLOCK_IDS = LANES * STEPS
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


@dataclass(frozen=True)
class Segment:
    """Coded ids; every field is a plain little-endian array in bytes.

    ``symbols`` (32-bit) and ``frequencies`` (32-bit, adding up to a power of
    two) are the shared table.  For each block, ``states`` (64-bit) has LANES
    states, ``words`` (32-bit) the number of words in ``stream`` (32-bit), and
    ``checksums`` (32-bit) the crc32 of its ids as 32-bit integers.
    """

    n_ids: int
    symbols: bytes
    frequencies: bytes
    states: bytes
    words: bytes
    checksums: bytes
    stream: bytes


def _frequencies(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Counts scaled to add up to a power of two, each at least 1, and that power."""
    bits = max(16, int(len(counts)).bit_length() + 2)
    space = 1 << bits
    scaled = np.maximum(counts * (space - len(counts)) // counts.sum(), 0) + 1
    scaled[np.argmax(scaled)] += space - scaled.sum()
    return scaled.astype(np.uint64), bits


def _symbols(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids in order, the place of each id among them, and how often each occurs."""
    if ids.max() >= 1 << 20:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    places = np.zeros(len(counts), np.int32)
    places[symbols] = np.arange(len(symbols))
    return symbols.astype(np.uint32), places[ids], counts[symbols]


def _checksums(ids: np.ndarray) -> np.ndarray:
    return np.array([zlib.crc32(ids[i:i + BLOCK_IDS].tobytes()) for i in range(0, len(ids), BLOCK_IDS)], np.uint32)


def encode_ids(ids: np.ndarray) -> Segment:
    """Codes ids from 0 to 2**32 - 1; the last block is filled up with the first id of the table."""
    ids = ids.astype(np.uint32)
    if not len(ids):
        return Segment(0, b"", b"", b"", b"", b"", b"")
    symbols, places, counts = _symbols(ids)
    frequencies, bits = _frequencies(counts)
    below = np.concatenate(([np.uint64(0)], np.cumsum(frequencies)[:-1]))
    blocks = -(-len(ids) // BLOCK_IDS)
    padded = np.zeros(blocks * BLOCK_IDS, np.int32)
    padded[:len(ids)] = places
    padded = padded.reshape(blocks, STEPS, LANES)
    state = np.full((blocks, LANES), _LOW, np.uint64)
    words, emitted = np.zeros(padded.shape, np.uint32), np.zeros(padded.shape, bool)
    shift, most = np.uint64(bits), np.uint64(63 - bits)
    for step in range(STEPS - 1, -1, -1):
        symbol = padded[:, step]
        own = frequencies[symbol]
        full = state >= own << most
        emitted[:, step], words[:, step] = full, state  # the low 32 bits
        state = np.where(full, state >> _WORD, state)
        high = state // own
        state = (high << shift) + (state - high * own) + below[symbol]
    return Segment(len(ids), symbols.tobytes(), frequencies.astype(np.uint32).tobytes(), state.tobytes(),
                   emitted.sum(axis=(1, 2)).astype(np.uint32).tobytes(), _checksums(ids).tobytes(),
                   words[emitted].tobytes())


def decode_ids(segment: Segment) -> np.ndarray:
    """The ids of a segment; raises ValueError where a block does not meet its checksum."""
    if not segment.n_ids:
        return np.zeros(0, np.uint32)
    symbols = np.frombuffer(segment.symbols, np.uint32)
    frequencies = np.frombuffer(segment.frequencies, np.uint32).astype(np.uint64)
    below = np.concatenate(([np.uint64(0)], np.cumsum(frequencies)[:-1]))
    space = int(frequencies.sum())
    owner = np.repeat(np.arange(len(symbols)), frequencies.astype(np.int64))
    shift, mask = np.uint64(space.bit_length() - 1), np.uint64(space - 1)
    state = np.frombuffer(segment.states, np.uint64).reshape(-1, LANES)
    lengths = np.frombuffer(segment.words, np.uint32).astype(np.int64)
    at = np.cumsum(lengths) - lengths
    stream = np.append(np.frombuffer(segment.stream, np.uint32), np.uint32(0)).astype(np.uint64)
    found = np.empty((len(state), STEPS, LANES), np.uint32)
    for step in range(STEPS):
        slot = state & mask
        symbol = owner[slot]
        found[:, step] = symbols[symbol]
        state = frequencies[symbol] * (state >> shift) + slot - below[symbol]
        empty = state < _LOW
        order = np.cumsum(empty, axis=1)
        refill = stream[np.minimum(at[:, None] + order - 1, len(stream) - 1)]
        state = np.where(empty, state << _WORD | refill, state)
        at = at + order[:, -1]
    ids = found.ravel()[:segment.n_ids]
    if _checksums(ids).tobytes() != segment.checksums:
        raise ValueError("a block of token ids does not meet its checksum")
    return ids
