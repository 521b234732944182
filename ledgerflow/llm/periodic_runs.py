"""Stretches of a text in which the same words recur again and again, and texts without them.

A run is a stretch of words with period q (words q apart are equal) that no
neighbouring word extends.  Every run holds a Lyndon word of q words, a word
sequence smaller than all its own endings, which is the longest one at its
place under one of the two orders of the words.  So it is enough to extend the
longest Lyndon words of all places.  Their lengths come from the first phase
of a suffix sorter that works group by group.

Only stretches in which a window of words occurs twice can hold a run that is
long enough; the rest of a text is passed over.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.tokenizing import spread
from ledgerflow.llm.words import LETTERS, NON_BLANK, SLICE_BYTES, buffers, grams, hash_powers, mix, range_codes, row_slices

#: A run has at least so many words, and its period at least so many times.
LEAST_WORDS, LEAST_REPEATS = 24, 3

_RUNS = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
_SPACE = 0x20


# ------------------------------------------------------------ runs of one word sequence

def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """For each place the length of the longest Lyndon word that starts there.

    Places are grouped by the Lyndon words known to start there, at first
    single symbols, and groups are taken from the greatest word down.  Each
    place of a group extends the word of the nearest place before it that
    belongs to a lower group; those that are extended alike form a new group
    just above their old one.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    cuts = np.flatnonzero(np.diff(symbols[order])) + 1
    members = [part.tolist() for part in np.split(order, cuts)]
    group = array("q", [0]) * n
    for number, places in enumerate(members):
        for place in places:
            group[place] = number
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    # Neighbours among the places whose groups are still to be taken.
    left, right = array("q", range(-1, n - 1)), array("q", range(1, n + 1))
    lengths = array("q", [1]) * n
    current = len(members) - 1
    while current >= 0:
        places, members[current] = [place for place in members[current] if group[place] == current], None
        followers: dict[int, int] = {}
        for place in places:
            before, after = left[place], right[place]
            if after < n:
                left[after] = before
            if before >= 0:
                right[before] = after
                followers[before] = followers.get(before, 0) + 1
        extended: dict[tuple[int, int], list[int]] = {}
        for place, count in followers.items():
            lengths[place] += count * lengths[places[0]]
            extended.setdefault((count, group[place]), []).append(place)
        for count, old in sorted(extended, reverse=True):
            number = len(members)
            members.append(extended[count, old])
            for place in members[number]:
                group[place] = number
            below.append(old)
            above.append(above[old])
            below[above[old]] = above[old] = number
        current = below[current]
    return np.frombuffer(lengths, np.int64)


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many symbols two sequences have in common at their front."""
    at, step, most = 0, 32, min(len(a), len(b))
    while at < most:
        end = min(at + step, most)
        differ = a[at:end] != b[at:end]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, step = end, 2 * step
    return most


def find_runs(symbols: np.ndarray, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> set[tuple[int, int, int]]:
    """Start, length and period of every run of ``least`` symbols and ``repeats`` (3 at least) periods or more."""
    if repeats < 3:
        raise ValueError("runs of fewer than three periods are not found")
    found, n = set(), len(symbols)
    symbols = np.unique(symbols, return_inverse=True)[1]
    for ordered in (symbols, -symbols):
        lengths = lyndon_lengths(ordered)
        # A run of three periods has two whole Lyndon words in succession.
        places = np.flatnonzero(np.arange(n) + 2 * lengths <= n)
        periods = lengths[places]
        same = (lengths[places + periods] == periods) & (symbols[places] == symbols[places + periods]) \
            & (symbols[places + periods - 1] == symbols[places + 2 * periods - 1])
        seen: dict[int, int] = {}  # for each period, where the last extended stretch ends
        for place, period in zip(places[same].tolist(), periods[same].tolist()):
            if place + period < seen.get(period, 0):
                continue
            end = place + period + common_length(symbols[place:], symbols[place + period:])
            start = place - common_length(symbols[:place][::-1], symbols[:place + period][::-1])
            seen[period] = end
            if end - start >= max(least, repeats * period):
                found.add((start, end - start, period))
    return found


# ------------------------------------------------------------ texts

def _word_chunks(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of words of about SLICE_BYTES; a longer word is a range of its own."""
    first = 0
    while first < len(starts):
        last = max(int(np.searchsorted(ends, starts[first] + SLICE_BYTES, "right")), first + 1)
        yield first, last
        first = last


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end in adjacent texts, and a code for each word as it is written."""
    inside = NON_BLANK[data]
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    edges = edges[inside[edges] & inside[edges - 1]]  # texts that meet without a blank
    edges = edges[np.append(edges[1:] != edges[:-1], True)[:len(edges)]]
    starts, ends = (np.sort(np.concatenate((change[inside[change] == begins], edges)), kind="stable") for begins in (True, False))
    starts = np.concatenate(([0], starts)) if len(data) and inside[0] else starts
    ends = np.concatenate((ends, [len(data)])) if len(data) and inside[-1] else ends
    codes, powers = np.zeros(len(starts), np.uint64), hash_powers(min(SLICE_BYTES, len(data)))
    for a, b in _word_chunks(starts, ends):
        at = starts[a]
        codes[a:b] = range_codes(LETTERS[data[at:ends[b - 1]]], starts[a:b] - at, ends[a:b] - at, powers)
    return starts, ends, codes


def repeated_stretches(codes: np.ndarray, texts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Maximal stretches made of windows of ``window`` words that occur twice in their text."""
    if len(codes) < window:
        return []
    keys = grams(codes, window) + mix(texts[:len(codes) - window + 1].astype(np.uint64))
    twice = pd.Index(keys).duplicated(keep=False) & (texts[:len(keys)] == texts[window - 1:])
    starts = np.flatnonzero(twice)
    if not len(starts):
        return []
    apart = np.flatnonzero((np.diff(starts) > window) | (np.diff(texts[starts]) != 0)) + 1
    return list(zip(starts[np.append(0, apart)].tolist(), (starts[np.append(apart - 1, len(starts) - 1)] + window).tolist()))


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The words of one text, joined by single spaces."""
    parts = []
    for a, b in _word_chunks(starts, ends):
        sizes = ends[a:b] - starts[a:b] + 1
        places = spread(starts[a:b], sizes)
        places[-1] = min(places[-1], len(data) - 1)
        part = data[places]
        part[np.cumsum(sizes) - 1] = _SPACE
        parts.append(part.tobytes())
    return b"".join(parts)[:-1]


def _collapse_texts(least: int, repeats: int):
    # A run without one period still has so many words, which stand twice.
    window = -(-least * (repeats - 1) // repeats)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = buffers(batch.column("text"))
            for first, last in row_slices(offsets):
                part, bounds = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
                starts, ends, codes = _words(part, bounds)
                edges = np.searchsorted(starts, bounds)
                runs, keep = [[] for _ in range(last - first)], np.ones(len(codes), bool)
                texts = np.repeat(np.arange(last - first), np.diff(edges))
                for a, b in repeated_stretches(codes, texts, window):
                    for start, length, period in find_runs(codes[a:b], least, repeats):
                        keep[a + start + period:a + start + length] = False
                        text = int(texts[a])
                        runs[text].append({"start": a + start - int(edges[text]), "length": length, "period": period})
                collapsed = []
                for a, b in zip(edges.tolist(), edges[1:].tolist()):
                    kept = keep[a:b]
                    collapsed.append(_joined(part, starts[a:b][kept], ends[a:b][kept]).decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first),
                     pa.array([sorted(some, key=lambda run: (run["start"], run["period"])) for some in runs],
                              pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
                     pa.array(collapsed, pa.large_string()).cast(batch.schema.field("text").type)],
                    ["doc_id", "runs", "collapsed"])
    return collapse


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> DataFrame:
    """Runs of repeated words in each of ``docs`` (doc_id, text), and the texts without the repeats.

    Words are what stands between white space, told apart exactly.  ``runs``
    lists start (counted in words from 0), length and smallest period of every
    run of at least ``least`` words and ``repeats`` periods.  ``collapsed`` has
    the first period of each run and all words outside runs, joined by single
    spaces.  A null or empty text has no runs and collapses to an empty one.
    Every row of ``docs`` gives one row, also if ids are null or repeated;
    other columns are left out.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *T.StructType.fromDDL(_RUNS)])
    return docs.select("doc_id", "text").mapInArrow(_collapse_texts(least, repeats), schema)


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """One row for each result of ``collapse_runs`` with its strongest run and digests.

    The strongest run has most periods, exactly compared; of equal ones the
    first counts, then the one of the shorter period.  ``runs_sha256`` is taken
    over a line ``start,length,period`` for each run.
    """
    strongest = F.expr("""aggregate(runs, cast(null AS struct<start: bigint, length: bigint, period: bigint>), (best, run) ->
        CASE WHEN best IS NULL OR run.length * best.period > best.length * run.period THEN run ELSE best END)""")
    lines = F.expr(r"array_join(transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n'), '')")
    found = collapsed.select("doc_id", "runs", "collapsed", strongest.alias("run"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "run.start", "run.length", "run.period",
        F.expr("run.length * 1000 div run.period").alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
