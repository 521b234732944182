"""Token ids of whole texts from a tokenizer file, with every word encoded once.

A byte-level BPE tokenizer first cuts a text into words and then encodes each
word by itself.  So a text may be cut before any space that a word follows,
behind the letters of a word and around a single line end, and equal pieces
have equal ids wherever they stand.  Tokens that the file adds to the
vocabulary, such as the end of a text, are found before that and are pieces of
their own.  Each new piece goes through the tokenizers library once; the rest
is looked up.  New pieces that are plain words go there many at a time, joined
by a byte that the tokenizer never merges with another.
"""

from __future__ import annotations

import gc
import json
import os
import re
import sys
import types
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerflow.llm.words import LETTERS, buffers, hash_powers, range_codes, row_slices

#: Texts are encoded in slices of about this many bytes.
SLICE_BYTES = 1 << 18
#: An encoder keeps about this many different pieces.
MAX_PIECES = 1_000_000
#: Pieces are joined to strings of about this many bytes for the library.
STRING_BYTES = 100_000
#: The same for plain words, which the library merges as if they were one.
WORDS_BYTES = 1000

_BYTES = np.arange(256)
_PRINTED = (_BYTES > 0x20) & (_BYTES < 0x7F)
# First bytes of characters that are never white space, in ASCII and beyond.
_WORD_STARTS = _PRINTED | ((_BYTES >= 0xC3) & (_BYTES <= 0xE0)) | (_BYTES >= 0xE4)
# What a byte is, by the byte before it (the upper half of the place) and itself.
_LETTER, _NO_LETTER, _SPACED = 1, 2, 4


def _byte_marks() -> np.ndarray:
    before, byte = _BYTES[:, None], _BYTES[None, :]
    # Both bytes of Latin and Cyrillic letters from U+00C0 to U+017F and U+0400 to U+047F.
    leads = np.isin(_BYTES, (0xC3, 0xC4, 0xC5, 0xD0, 0xD1))
    signs = (before == 0xC3) & ((byte == 0x97) | (byte == 0xB7))  # multiplication and division
    ascii_letter = ((byte | 0x20) >= 0x61) & ((byte | 0x20) <= 0x7A) & (byte < 0x80)
    letter = ascii_letter | leads[byte] | (leads[before] & (byte >= 0x80) & (byte < 0xC0) & ~signs)
    marks = _LETTER * letter + _NO_LETTER * ((byte < 0x80) & ~ascii_letter) + _SPACED * ((before == 0x20) & _WORD_STARTS[byte])
    return marks.astype(np.uint8).ravel()


_MARKS = _byte_marks()


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of all elements of many stretches, one stretch after the other."""
    before = np.concatenate(([0], np.cumsum(lengths)))
    places = np.repeat(starts - before[:-1], lengths)
    places += np.arange(before[-1])
    return places


class TextEncoder:
    """Encodes columns of texts; ``tokenizer`` is the content of a tokenizer's JSON file.

    After ``most_pieces`` different pieces it starts its collection anew.
    """

    def __init__(self, tokenizer: str, most_pieces: int = MAX_PIECES):
        self.most_pieces = most_pieces
        self.library = Tokenizer.from_str(tokenizer)
        settings = json.loads(tokenizer)
        cut, added = settings["pre_tokenizer"] or {}, settings.get("added_tokens") or []
        # Added tokens that depend on what surrounds them, or on each other, need whole texts.
        plain = len({token["normalized"] for token in added}) < 2 and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"] or " " in token["content"] for token in added)
        self.by_piece = (settings["normalizer"] is None and cut.get("type") == "ByteLevel"
                         and cut.get("use_regex", True) and not cut.get("add_prefix_space") and plain)
        # As in the library, the longest of the tokens that start at a place counts.
        contents = sorted((token["content"].encode() for token in added), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, contents))) if contents else None
        self.token_bytes = np.zeros(self.library.get_vocab_size() + 1, np.int64)
        for token, number in self.library.get_vocab().items():
            self.token_bytes[number] = len(token)  # one character stands for each byte
        for token in added:
            self.token_bytes[token["id"]] = len(token["content"].encode())
        self.words = _WordEncoder.of(settings) if self.by_piece else None
        # A piece has its place by its code; a later one may take it over.
        self.slots = 1 << (2 * most_pieces - 1).bit_length()
        self._forget()

    def _forget(self) -> None:
        self.n_known = self.n_ids = 0
        self.codes = np.zeros(self.slots, np.uint64)
        self.starts, self.lengths = np.zeros(self.slots, np.int32), np.zeros(self.slots, np.int32)
        self.ids = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For slices of rows, the number of ids of each text and all ids; null is an empty text."""
        offsets, data = buffers(texts)
        powers = hash_powers(min(SLICE_BYTES, int(offsets[-1] - offsets[0]))) if self.by_piece else None
        for first, last in row_slices(offsets, SLICE_BYTES):
            part, bounds = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
            if self.by_piece and len(part):
                yield self._encode_pieces(part, bounds, powers)
            else:
                found = self.library.encode_batch([part[a:b].tobytes().decode() for a, b in zip(bounds, bounds[1:])],
                                                  add_special_tokens=False)
                yield (np.array([len(text.ids) for text in found], np.int64),
                       np.concatenate([np.array(text.ids, np.int64) for text in found]))

    def _encode_pieces(self, data: np.ndarray, bounds: np.ndarray, powers) -> tuple[np.ndarray, np.ndarray]:
        starts, letters = self._cut(data, bounds)
        ends = np.append(starts[1:], len(data))
        codes = range_codes(LETTERS[data], starts, ends, powers)
        if self.n_known > self.most_pieces:
            self._forget()
        slots = (codes & np.uint64(self.slots - 1)).astype(np.int64)
        firsts, lengths = self.starts[slots], self.lengths[slots]
        new = np.flatnonzero(self.codes[slots] != codes)
        if len(new):
            kinds, different = pd.factorize(codes[new])
            where = np.empty(len(different), np.int64)
            where[kinds[::-1]] = new[::-1]
            places, sizes = self._learn(data, letters, starts[where], ends[where])
            firsts[new], lengths[new] = places[kinds], sizes[kinds]
            slots = slots[where]
            self.codes[slots], self.starts[slots], self.lengths[slots] = different, places, sizes
            self.n_known += len(different)
        totals = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))[np.searchsorted(starts, bounds)]
        return np.diff(totals), self.ids[spread(firsts, lengths)]

    def _cut(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces start, and which bytes belong to letters."""
        pairs = data.astype(np.uint16)
        pairs[1:] |= pairs[:-1] << 8
        marks = _MARKS[pairs]
        letters = (marks & _LETTER).astype(bool)
        starts = np.zeros(len(data) + 1, bool)
        starts[:-2] = marks[1:] & _SPACED
        added = self._added_tokens(data, bounds)
        # To the library, a text ends there, and so does the text before an added token.
        starts[bounds[1:] - 1] = False
        starts[added[:, 0] - 1] = False
        starts[1:-1] |= letters[:-1] & (marks[1:] & _NO_LETTER).astype(bool)
        lines = np.flatnonzero(data[1:-1] == 0x0A) + 1
        lines = lines[_PRINTED[data[lines - 1]] & _PRINTED[data[lines + 1]]]
        starts[lines] = starts[lines + 1] = True
        starts[spread(added[:, 0], added[:, 1] - added[:, 0])] = False
        starts[added] = True
        starts[bounds[:-1]] = True
        return np.flatnonzero(starts[:-1]), letters

    def _added_tokens(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Start and end of every added token that stands within one text."""
        found = []
        if self.added and self.added.search(data):
            for first, last in zip(bounds.tolist(), bounds[1:].tolist()):
                found += [match.span() for match in self.added.finditer(data, first, last)]
        return np.array(found, np.int64).reshape(-1, 2)

    def _learn(self, data: np.ndarray, letters: np.ndarray, starts: np.ndarray,
               ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encodes new pieces; returns where the ids of each begin and how many it has."""
        before = np.concatenate(([0], np.cumsum(letters)))
        plain = before[ends] - before[starts] == ends - starts - (data[starts] == 0x20)
        if not self.words:
            plain[:] = False
        places, lengths = np.empty(len(starts), np.int32), np.empty(len(starts), np.int32)
        for chosen, encode in ((plain, self.words and self.words.encode), (~plain, self._encode_others)):
            if chosen.any():
                ids, firsts, lengths[chosen] = encode(data, starts[chosen], ends[chosen])
                places[chosen] = firsts + self.n_ids
                self._keep(ids)
        return places, lengths

    def _keep(self, ids: np.ndarray) -> None:
        end = self.n_ids + len(ids)
        if end > len(self.ids):
            self.ids = np.concatenate((self.ids[:self.n_ids], np.empty(end + end // 2 - self.n_ids, np.int32)))
        self.ids[self.n_ids:end] = ids
        self.n_ids = end

    def _encode_others(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces that start with a space and a word are joined and told apart by their bytes."""
        spaced = (data[starts] == 0x20) & (ends - starts > 1) & _WORD_STARTS[data[np.minimum(starts + 1, len(data) - 1)]]
        order = np.concatenate((np.flatnonzero(spaced), np.flatnonzero(~spaced)))
        sizes = (ends - starts)[order]
        text = data[spread(starts[order], sizes)].tobytes()
        edges = np.concatenate(([0], np.cumsum(sizes)))
        joined = int(spaced.sum())
        steps = np.searchsorted(edges[:joined + 1], np.arange(0, edges[joined], STRING_BYTES))
        cuts = np.unique(np.concatenate((edges[steps], edges[joined:])))
        strings = [text[a:b].decode() for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
        found = self.library.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.concatenate([np.array(string.ids, np.int32) for string in found])
        token_ends = np.cumsum(self.token_bytes[ids])
        firsts = np.concatenate(([0], np.searchsorted(token_ends, edges[1:]) + 1))
        places, lengths = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        places[order], lengths[order] = firsts[:-1], np.diff(firsts)
        return ids, places, lengths


class _WordEncoder:
    """Encodes plain words: letters, with or without a space before them.

    The tokenizer's merges run over many words at once.  Between two words
    stands a control character that is part of no merge, so none reaches from
    one word into the next.
    """

    def __init__(self, settings: dict, alphabet: np.ndarray, separator: int):
        self.library = Tokenizer.from_str(json.dumps(
            settings | {"pre_tokenizer": None, "post_processor": None, "decoder": None, "added_tokens": []}))
        self.alphabet, self.separator = alphabet, separator
        self.end = self.library.token_to_id(chr(alphabet[separator]))

    @classmethod
    def of(cls, settings: dict) -> _WordEncoder | None:
        """The encoder for a tokenizer's settings, or None if its words can't be joined."""
        model = settings["model"]
        if model.get("type") != "BPE" or any(model.get(name) for name in (
                "dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")):
            return None
        # The characters that stand for bytes: printed ones for themselves, the others from U+0100 on.
        alphabet = np.arange(256, dtype=np.uint32)
        hidden = ~(_PRINTED | ((_BYTES > 0xA0) & (_BYTES != 0xAD)))
        alphabet[hidden] = 256 + np.arange(hidden.sum())
        merged = {c for merge in model["merges"] for c in "".join(merge)}
        free = [byte for byte in range(0x20) if chr(alphabet[byte]) in model["vocab"] and chr(alphabet[byte]) not in merged]
        return cls(settings, alphabet, free[0]) if free else None

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, and for each word where its own begin and how many they are."""
        sizes = ends - starts + 1
        edges = np.concatenate(([0], np.cumsum(sizes)))
        joined = data[np.minimum(spread(starts, sizes), len(data) - 1)]
        joined[edges[1:] - 1] = self.separator
        text = self.alphabet[joined].astype("<u4").tobytes().decode("utf-32-le")
        cuts = np.unique(np.append(edges[np.searchsorted(edges, np.arange(0, len(text), WORDS_BYTES))], len(text))).tolist()
        found = self.library.encode_batch_fast([text[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
        ids = np.concatenate([np.array(string.ids, np.int32) for string in found])
        lasts = np.flatnonzero(ids == self.end)
        lengths = np.diff(lasts, prepend=-1) - 1
        return ids, lasts - lengths, lengths


def worker_encoder(tokenizer: str, most_pieces: int = MAX_PIECES) -> TextEncoder:
    """The encoder of this Python process, with all pieces it has met so far.

    A Python worker serves many tasks, but gets this module's code anew with
    each, so the encoder is kept among the process's modules.
    """
    kept = sys.modules.setdefault("ledgerflow_worker", types.ModuleType("ledgerflow_worker"))
    if getattr(kept, "tokenizer", None) != (tokenizer, most_pieces):
        kept.tokenizer, kept.encoder = (tokenizer, most_pieces), TextEncoder(tokenizer, most_pieces)
    return kept.encoder


def encode_on_one_core() -> None:
    """Keeps the tokenizers library from starting threads in this Python worker.

    A task has one core, and each thread would keep memory of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"


def release_encoders() -> None:
    """Frees what earlier tasks of this Python worker have kept, for tasks that don't encode."""
    for name in [name for name in sys.modules if name.startswith("ledgerflow_worker")]:
        del sys.modules[name]
    gc.collect()
    pa.default_memory_pool().release_unused()
