"""How the tokens of two tokenizers correspond over whole texts.

Both token sequences of a text are cut into groups wherever a token of either
ends at the same byte.  Tokens whose bytes overlap are linked, and the corpus
tells which link is the usual one for a token.  Most tokens of one vocabulary
have a twin of the same bytes in the other, known from the vocabularies alone:
such pairs are counted in an array with one place for each token, and only the
other pairs are shuffled.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
import types
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from ledgerflow.llm.tokenizing import SLICE_BYTES, TextEncoder, encode_on_one_core, release_encoders, spread
from ledgerflow.llm.words import LETTERS, buffers, hash_powers, range_codes, row_slices
from ledgerflow.session import written_table
from ledgerflow.sources.tables import read_table

#: At most this many pairs, the most frequent ones, are sent to every task.
FREQUENT_PAIRS = 1 << 21
#: Different words whose ids a Python worker keeps, for each of the two tokenizers.
KNOWN_WORDS = 100_000
#: A task passes its counts of other pairs on after about this many.
WAITING_PAIRS = 1 << 20

_SPACE, _MARK = 0x20, "▁"
_PAIR_BITS = 20  # a pair is one number: the first id above, the second in these bits


#: Documents that go to a Python worker at once; their ids take more room than their texts.
BATCH_DOCUMENTS = 300


def _written(df: DataFrame, name: str) -> DataFrame:
    """``written_table`` with BATCH_DOCUMENTS rows in each batch between Spark and Python."""
    conf, rows = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(rows)
    conf.set(rows, BATCH_DOCUMENTS)
    try:
        return written_table(df, name)
    finally:
        conf.set(rows, before)


# ------------------------------------------------------------ vocabularies

def byte_alphabet() -> dict[str, int]:
    """The characters in which a byte-level vocabulary writes the 256 bytes."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def without_added_tokens(tokenizer: str) -> str:
    """The tokenizer's JSON without its added tokens, whose strings are then ordinary text."""
    return json.dumps(json.loads(tokenizer) | {"added_tokens": []})


def byte_level_tokens(tokenizer: str) -> dict[int, bytes]:
    """The bytes of each id of a byte-level tokenizer."""
    alphabet = byte_alphabet()
    return {number: bytes(alphabet[c] for c in token)
            for token, number in json.loads(tokenizer)["model"]["vocab"].items()}


def piece_tokens(library: SentencePieceProcessor) -> dict[int, bytes]:
    """The bytes of each id of a piece tokenizer with byte fallback, but its control tokens."""
    found = {}
    for number in range(library.get_piece_size()):
        piece = library.id_to_piece(number)
        if library.is_byte(number):
            found[number] = bytes([int(piece[3:5], 16)])
        elif not library.is_control(number) and not library.is_unknown(number):
            found[number] = piece.replace(_MARK, " ").encode()
    return found


def _lengths(tokens: dict[int, bytes]) -> np.ndarray:
    sizes = np.zeros(max(tokens) + 1, np.int64)
    sizes[list(tokens)] = [len(token) for token in tokens.values()]
    return sizes


class Vocabularies:
    """What is known of a pair of vocabularies without any text: token lengths and twins."""

    def __init__(self, first: str, second: bytes):
        a, b = byte_level_tokens(first), piece_tokens(SentencePieceProcessor(model_proto=second))
        self.first_lengths, self.second_lengths = _lengths(a), _lengths(b)
        # Single bytes come first, so that a piece of the same bytes takes their place.
        ids = {token: number for number, token in sorted(b.items())}
        #: For each id of the first vocabulary the id of the same bytes in the second, or -1.
        self.twins = np.full(len(self.first_lengths), -1, np.int64)
        self.twins[list(a)] = [ids.get(token, -1) for token in a.values()]


# ------------------------------------------------------------ encoding

class PieceEncoder:
    """Encodes texts that start with a space with a piece tokenizer, every word once.

    Pieces have spaces at their front only, so a text may be cut before each
    space that follows another character.  The library adds the space at the
    front of what it is given.
    """

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        if any(_MARK in piece.lstrip(_MARK) for piece in map(self.library.id_to_piece, range(len(self.library)))):
            raise ValueError("a piece of this tokenizer spans several words")
        tokens = piece_tokens(self.library)
        self.sizes = _lengths(tokens)
        self.spelled = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(len(self.sizes))), np.uint8)
        self.blank = self.library.piece_to_id(_MARK)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.starts, self.lengths = (np.zeros(0, np.int64) for _ in range(3))
        self.exact = np.zeros(0, bool)

    def _learn(self, text: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encodes the pieces of ``text`` from ``starts`` to ``ends``."""
        words = [text[a + 1:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]
        found = [ids or [self.blank] for ids in self.library.encode(words, num_threads=1)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int64, int(lengths.sum()))
        firsts = np.cumsum(lengths) - lengths
        # A piece is spelled exactly if its tokens have as many bytes, and the same ones.
        sizes = np.add.reduceat(self.sizes[ids], firsts)
        exact = sizes == ends - starts
        right = ids[np.repeat(exact, lengths)]
        spelled = self.spelled[spread((np.cumsum(self.sizes) - self.sizes)[right], self.sizes[right])]
        written = np.frombuffer(text, np.uint8)[spread(starts[exact], sizes[exact])]
        if exact.any():
            exact[exact] = ~np.logical_or.reduceat(spelled != written, np.cumsum(sizes[exact]) - sizes[exact])
        self.starts = np.concatenate((self.starts, len(self.ids) + firsts))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.ids = np.concatenate((self.ids, ids))
        self.exact = np.concatenate((self.exact, exact))

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text its number of ids and whether they spell it exactly, and all ids."""
        if not len(data):
            return np.zeros(len(bounds) - 1, np.int64), np.ones(len(bounds) - 1, bool), np.zeros(0, np.int64)
        cut = data == _SPACE
        cut[1:] &= data[:-1] != _SPACE
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        kinds, codes = pd.factorize(range_codes(LETTERS[data], starts, ends, hash_powers(len(data))))
        where = np.empty(len(codes), np.int64)
        where[kinds[::-1]] = np.arange(len(kinds))[::-1]
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        codes = codes.tolist()
        places = list(map(self.known.get, codes))
        new = [i for i, place in enumerate(places) if place is None]
        if new:
            first = len(self.starts)
            self._learn(data.tobytes(), starts[where[new]], ends[where[new]])
            for place, i in enumerate(new, first):
                places[i] = self.known[codes[i]] = place
        pieces = np.array(places, np.int64)[kinds]
        edges, lengths = np.searchsorted(starts, bounds), self.lengths[pieces]
        counts = np.diff(np.concatenate(([0], np.cumsum(lengths)))[edges])
        wrong = np.diff(np.concatenate(([0], np.cumsum(~self.exact[pieces])))[edges])
        return counts, wrong == 0, self.ids[spread(self.starts[pieces], lengths)]


def _worker_encoders(first: str, second: bytes) -> tuple[TextEncoder, PieceEncoder]:
    """The encoders of this Python process, which serve all of its tasks."""
    kept = sys.modules.setdefault("ledgerflow_worker_pair", types.ModuleType("ledgerflow_worker_pair"))
    if getattr(kept, "files", None) != (first, second):
        kept.files, kept.encoders = (first, second), (TextEncoder(first, KNOWN_WORDS), PieceEncoder(second))
    return kept.encoders


def _lists(counts: np.ndarray, values: np.ndarray, kind: pa.DataType = pa.int32()) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum(counts)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def _places(ends: np.ndarray, every: np.ndarray) -> np.ndarray:
    """For the stretch that ends at each of ``every``, the number of the token that holds it."""
    return np.searchsorted(ends, every)


def _boundaries(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """All byte offsets at which a token of either sequence ends, ascending and once each."""
    both = np.sort(np.concatenate((first, second)), kind="stable")
    return both[np.append(both[1:] != both[:-1], True)[:len(both)]]


def _group_sizes(a: np.ndarray, b: np.ndarray, v: Vocabularies) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where groups end, in bytes, and how many tokens of each side they have."""
    a_ends, b_ends = np.cumsum(v.first_lengths[a]), np.cumsum(v.second_lengths[b])
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    return common, *(np.diff(np.searchsorted(ends, common), prepend=-1) for ends in (a_ends, b_ends))


def _align_texts(first: str, second: bytes, v: Vocabularies):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_on_one_core()
        one, other = _worker_encoders(first, second)
        for batch in batches:
            texts = batch.column("text").cast(pa.large_string())
            texts = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), pc.replace_with_mask(
                texts, pc.fill_null(pc.equal(texts, ""), True), pa.scalar(None, pa.large_string())),
                pa.scalar("", pa.large_string()))
            offsets, _ = buffers(texts)
            for start, end in row_slices(offsets, SLICE_BYTES):
                part = texts.slice(start, end - start)
                bounds, data = buffers(part)
                data, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
                (a_counts, a), = one.encode(part)
                b_counts, exact, b = other.encode(data, bounds)
                if not exact.all():
                    a, b = a[np.repeat(exact, a_counts)], b[np.repeat(exact, b_counts)]
                    a_counts, b_counts = a_counts * exact, b_counts * exact
                common, a_sizes, b_sizes = _group_sizes(a, b, v)
                text_ends = np.cumsum(np.diff(bounds) * exact)
                groups = np.diff(np.searchsorted(common, text_ends, "right"), prepend=0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), batch.column("row").slice(start, end - start),
                     _lists(a_counts, a), _lists(b_counts, b), _lists(groups, a_sizes), _lists(groups, b_sizes)],
                    ["doc_id", "row", "first_ids", "second_ids", "first_sizes", "second_sizes"])
    return align


def align_documents(docs: DataFrame, first: str, second: bytes) -> DataFrame:
    """The token ids of both tokenizers for each of ``docs`` (doc_id, text), cut into groups.

    ``first`` is the JSON of a byte-level tokenizer and ``second`` the model of
    a piece tokenizer that puts a space before each text; the first gets the
    same space.  Strings of special tokens are ordinary text.

    Returns ``doc_id``, a number ``row`` of its own for each document, the
    ids, and ``first_sizes`` and ``second_sizes``: how many tokens of either
    side each group has, in order.  Texts that are null or empty, or that the
    second tokenizer can't spell exactly, have no tokens.  Every row of
    ``docs`` gives one row, also if ids are null or repeated; other columns
    of ``docs`` are left out.
    """
    texts = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    numbers = T.ArrayType(T.IntegerType())
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("row", T.LongType()),
                           *(T.StructField(name, numbers) for name in ("first_ids", "second_ids", "first_sizes", "second_sizes"))])
    return texts.mapInArrow(_align_texts(without_added_tokens(first), second, Vocabularies(first, second)), schema)


# ------------------------------------------------------------ links

def _ids(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return np.diff(column.offsets.to_numpy()), column.flatten().to_numpy().astype(np.int64)


def _links(batch: pa.RecordBatch, v: Vocabularies) -> tuple[np.ndarray, np.ndarray]:
    """The document (by its place in the batch) and the pair of each link.

    Between two neighbouring token ends of either side lies exactly one token
    of each, so every stretch between them is one link.
    """
    counts, a = _ids(batch.column("first_ids"))
    _, b = _ids(batch.column("second_ids"))
    a_ends, b_ends = np.cumsum(v.first_lengths[a]), np.cumsum(v.second_lengths[b])
    every = _boundaries(a_ends, b_ends)
    at = _places(a_ends, every)
    return np.repeat(np.arange(len(counts)), counts)[at], (a[at] << _PAIR_BITS) | b[_places(b_ends, every)]


def _distinct(docs: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's different pairs and how often it has them."""
    keys, counts = np.unique((docs << 40) | pairs, return_counts=True)
    return keys >> 40, keys & ((1 << 40) - 1), counts


def _small_batches(batches: Iterator[pa.RecordBatch], ids: int = 1 << 17) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``ids`` ids; a longer document is a batch of its own."""
    for batch in batches:
        offsets = batch.column("first_ids").offsets.to_numpy().astype(np.int64)
        for start, end in row_slices(offsets, ids):
            yield batch.slice(start, end - start)


def _count_pairs(v: Vocabularies):
    def counted(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "documents"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        twins, others, waiting = np.zeros(len(v.twins), np.int64), [], 0
        for batch in _small_batches(batches):
            _, pairs, _ = _distinct(*_links(batch, v))
            first = pairs >> _PAIR_BITS
            same = v.twins[first] == pairs & ((1 << _PAIR_BITS) - 1)
            twins += np.bincount(first[same], minlength=len(twins))
            others.append(pairs[~same])
            waiting += len(others[-1])
            if waiting > WAITING_PAIRS:
                yield counted(*np.unique(np.concatenate(others), return_counts=True))
                others, waiting = [], 0
        if waiting:
            yield counted(*np.unique(np.concatenate(others), return_counts=True))
        used = np.flatnonzero(twins)
        yield counted((used << _PAIR_BITS) | v.twins[used], twins[used])
    return count


def count_pairs(aligned: DataFrame, v: Vocabularies) -> DataFrame:
    """How many documents link each pair of ids, from the result of ``align_documents``.

    Returns ``first_id``, ``second_id``, ``documents`` and whether this is the
    pair that most documents link for its first id (``best``, ties included).
    """
    counts = aligned.select("first_ids", "second_ids").mapInArrow(_count_pairs(v), "pair long, documents long")
    counts = _written(counts.groupBy("pair").agg(F.sum("documents").alias("documents")), "token-pairs")
    first = F.shiftright("pair", _PAIR_BITS)
    most = counts.groupBy(first.alias("first_id")).agg(F.max("documents").alias("most"))
    # One row for each token of the first vocabulary at most.
    return counts.withColumn("first_id", first).join(F.broadcast(most), "first_id").select(
        "first_id", F.col("pair").bitwiseAND((1 << _PAIR_BITS) - 1).alias("second_id"), "documents",
        (F.col("documents") == F.col("most")).alias("best"))


# ------------------------------------------------------------ documents against the corpus

def _written_numbers(most: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of all numbers below ``most``, in six places with one left free, and how many each has."""
    numbers = np.arange(most)[:, None]
    powers = 10 ** np.arange(5, -1, -1)
    digits = np.zeros((most, 7), np.uint8)
    digits[:, :6] = numbers // powers % 10 + ord("0")
    return digits, np.maximum((numbers >= powers).sum(1), 1)


def group_texts(numbers: tuple[np.ndarray, np.ndarray], a: np.ndarray, b: np.ndarray,
                a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups as ``a1,a2|b1;a3|b2,b3;``: ids of the first, then of the second tokenizer.

    Returns the bytes of all groups in turn, and where each group ends.
    """
    sizes = np.column_stack((a_sizes, b_sizes)).ravel()
    ends = np.cumsum(sizes)
    ids = np.empty(len(a) + len(b), np.int64)
    from_second = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
    ids[~from_second], ids[from_second] = a, b
    digits, lengths = numbers[0][ids], numbers[1][ids]
    digits[:, 6] = ord(",")
    digits[ends[0::2] - 1, 6], digits[ends[1::2] - 1, 6] = ord("|"), ord(";")
    return digits[_SHOWN[lengths]], np.cumsum(lengths + 1)[ends[1::2] - 1]


#: For a number of so many digits, which of the seven places are written.
_SHOWN = np.arange(7) >= 6 - np.arange(7)[:, None]


def _compare(v: Vocabularies, pairs: np.ndarray, documents: np.ndarray, best: np.ndarray):
    missing = pa.struct([("pair", pa.int64()), ("links", pa.int64())])
    numbers = _written_numbers(max(len(v.first_lengths), len(v.second_lengths)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        for batch in _small_batches(batches):
            n = batch.num_rows
            docs, found = _links(batch, v)
            n_links = np.bincount(docs, minlength=n)
            docs, found, links = _distinct(docs, found)
            at = np.minimum(np.searchsorted(pairs, found), max(len(pairs) - 1, 0))
            here = pairs[at] == found if len(pairs) else np.zeros(len(found), bool)
            edges = np.searchsorted(docs, np.arange(n + 1))
            total = lambda values: np.diff(np.concatenate(([0], np.cumsum(values)))[edges])
            known = links * here
            sums, hits = (total(known * of[at] if len(pairs) else known) for of in (documents, best))
            rest = pa.StructArray.from_arrays([pa.array(found[~here]), pa.array(links[~here])], fields=list(missing))
            lists = [_ids(batch.column(name)) for name in ("first_ids", "second_ids", "first_sizes", "second_sizes")]
            text, ends = group_texts(numbers, *(values for _, values in lists))
            ends = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(lists[2][0])))].tolist()
            digests = [hashlib.sha256(text[a:b - 1]).hexdigest() if a < b else "" for a, b in zip(ends, ends[1:])]
            offsets = np.concatenate(([0], np.cumsum(np.bincount(docs[~here], minlength=n))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), *(pa.array(lists[i][0], pa.int64()) for i in (0, 1, 2)),
                 pa.array(n_links), pa.array(hits), pa.array(sums), pa.array(digests),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rest)],
                ["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "rest"])
    return compare


def compare_with_corpus(aligned: DataFrame, counts: DataFrame, v: Vocabularies) -> DataFrame:
    """How usual each document's links are, given ``count_pairs`` of the corpus.

    Counts tokens, groups and links of each document, and sums over its links
    how many documents have the same pair (``count_sum``) and how often that is
    the best pair for its first id (``n_best``).  The most frequent pairs, at
    most FREQUENT_PAIRS by their share of all counts, go to every task; what
    documents have of the others is joined by shuffle.
    """
    counts = counts.select(F.shiftleft("first_id", _PAIR_BITS).bitwiseOR(F.col("second_id")).alias("pair"), "documents", "best")
    total = counts.agg(F.sum("documents")).first()[0] or 0
    # Fewer than FREQUENT_PAIRS pairs can have more than this share of the sum.
    frequent = F.col("documents") * FREQUENT_PAIRS > total
    table = counts.where(frequent).toArrow()
    pairs, documents, best = (table.column(name).to_numpy() for name in ("pair", "documents", "best"))
    order = np.argsort(pairs)
    schema = T.StructType([aligned.schema["doc_id"], *T.StructType.fromDDL(
        "row long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
        "groups_sha256 string, rest array<struct<pair: long, links: long>>")])
    found = _written(aligned.mapInArrow(_compare(v, pairs[order], documents[order], best[order]), schema), "token-links")
    rest = (found.select("row", F.inline("rest")).join(counts.where(~frequent), "pair")
            .groupBy("row").agg(F.sum(F.col("links") * F.col("documents")).alias("more"),
                                F.sum(F.col("links") * F.col("best").cast("long")).alias("more_best")))
    add = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return found.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", add("n_best", "more_best"), add("count_sum", "more"), "groups_sha256")


def compare_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents under a byte-level and a piece tokenizer, compared group by group.

    The tokenizer files lie in the folder that TOKENIZER_DIR names.
    """
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        first = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        second = file.read()
    vocabularies = Vocabularies(first, second)
    aligned = _written(align_documents(read_table(spark, data_dir, "documents"), first, second), "aligned-tokens")
    return compare_with_corpus(aligned, count_pairs(aligned, vocabularies), vocabularies)
