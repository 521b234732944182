"""Packing tokenized documents into training sequences of equal length with little padding.

Every document is cut into pieces of one whole sequence each and a last,
shorter piece.  The short pieces are dealt at random into groups of bounded
size, and each group is packed on its own: longest piece first, always into
the first sequence that has room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ledgerflow.llm.tokenizing import encode_on_one_core, release_encoders, spread, worker_encoder
from ledgerflow.llm.token_files import END, default_tokenizer
from ledgerflow.session import written_table
from ledgerflow.sources.tables import read_table

SEQUENCE_TOKENS = 1024
#: Short pieces that are packed together, on average; more leave less padding and need more memory.
GROUP_PIECES = 4096
#: Different words whose ids a Python worker keeps; the files that a task writes need memory too.
KNOWN_WORDS = 500_000

# Whole sequences stay where they are; what is left of each text goes to its group, as narrow as its ids allow.
_PIECES = "start long, length long, doc_tokens long, ids array<int>, rest array<{}>"
_LISTS = "starts array<long>, lengths array<long>, doc_tokens array<long>, ids array<int>"


def _id_lists(ids: np.ndarray, lengths: np.ndarray, chosen: np.ndarray, kind: type) -> pa.ListArray:
    """One list for each piece, which is empty unless the piece is chosen."""
    offsets = np.concatenate(([0], np.cumsum(lengths * chosen)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids[np.repeat(chosen, lengths)].astype(kind)))


def _cut_documents(tokenizer: str, end: int, size: int, narrow: bool):
    # Spark has no unsigned types, so larger ids become negative until they are packed.
    rest_type = np.int16 if narrow else np.int32

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_on_one_core()
        encoder = worker_encoder(tokenizer, KNOWN_WORDS)
        for batch in batches:
            row = 0
            for counts, ids in encoder.encode(batch.column("text")):
                ids, counts = np.insert(ids, np.cumsum(counts), end), counts + 1
                pieces = -(-counts // size)
                docs = np.repeat(np.arange(len(counts)), pieces)
                starts = spread(np.zeros(len(counts), np.int64), pieces) * size
                lengths = np.minimum(counts[docs] - starts, size)
                whole = lengths == size
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(docs + row)), pa.array(starts), pa.array(lengths),
                     pa.array(counts[docs]), _id_lists(ids, lengths, whole, np.int32),
                     _id_lists(ids, lengths, ~whole, rest_type)],
                    ["doc_id", "start", "length", "doc_tokens", "ids", "rest"])
                row += len(counts)
    return cut


def first_fit(lengths: list[int], capacity: int) -> list[int]:
    """For each length in turn, the first bin that still has room for it.

    A tournament tree holds the greatest room among the bins below each node,
    so a bin is found in as many steps as the tree has levels.
    """
    leaves = 1
    while leaves < len(lengths):
        leaves *= 2
    room, bins = [capacity] * (2 * leaves), []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins.append(node - leaves)
        room[node] -= length
        while node > 1:
            node //= 2
            greatest = max(room[2 * node], room[2 * node + 1])
            if room[node] == greatest:
                break
            room[node] = greatest
    return bins


def _pack_group(size: int):
    def pack(group: pa.Table) -> pa.Table:
        release_encoders()
        group = group.combine_chunks()
        lengths, pieces = (group.column(name).to_numpy() for name in ("length", "piece"))
        order = np.lexsort((pieces, -lengths))
        bins = np.array(first_fit(lengths[order].tolist(), size), np.int64)
        order, bins = order[np.argsort(bins, kind="stable")], np.sort(bins)
        in_bin = np.concatenate(([0], np.cumsum(np.bincount(bins))))
        lists = lambda offsets, values: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
        rest = group.column("rest").combine_chunks()
        firsts = rest.offsets.to_numpy()[:-1].astype(np.int64)
        ids = rest.values.to_numpy()[spread(firsts[order], lengths[order])]
        ids = ids.view(np.uint16 if ids.dtype == np.int16 else np.uint32).astype(np.int32)
        ends = np.concatenate(([0], np.cumsum(lengths[order])))
        column = lambda name: group.column(name).combine_chunks().take(pa.array(order))
        number = group.column("pack")[0].as_py()
        return pa.table({
            # Odd numbers; whole sequences have even ones.
            "sequence_id": (number << 33) + 2 * np.arange(len(in_bin) - 1) + 1,
            "doc_ids": lists(in_bin, column("doc_id")), "starts": lists(in_bin, column("start")),
            "lengths": lists(in_bin, column("length")), "doc_tokens": lists(in_bin, column("doc_tokens")),
            "ids": lists(ends[in_bin], pa.array(ids))})
    return pack


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end: int = END) -> DataFrame:
    """Sequences of at most ``size`` tokens that hold all texts of ``docs`` (doc_id, text).

    ``tokenizer`` is the path of a tokenizer's JSON file on the driver.  Every
    text is followed by the id ``end``; a null or empty text has only that.

    One row for each sequence: ``sequence_id``, its tokens ``ids``, and in the
    order in which they stand there the pieces' ``doc_ids``, ``starts`` (tokens
    of the document before the piece), ``lengths`` and ``doc_tokens`` (tokens
    of the whole document).  Every row of ``docs`` is packed, also if ids are
    null or repeated; other columns are left out.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    narrow = max(end, *Tokenizer.from_str(content).get_vocab().values()) < 1 << 16
    doc_id = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", doc_id), *T.StructType.fromDDL(_PIECES.format("short" if narrow else "int"))])
    pieces = docs.select("doc_id", "text").mapInArrow(_cut_documents(content, end, size, narrow), schema)
    # Once written, a piece keeps its number, and with it its group, whatever has to be run again.
    pieces = written_table(pieces.withColumn("piece", F.monotonically_increasing_id()), "token-pieces")
    whole = pieces.where(F.col("length") == size).select(
        (F.col("piece") * 2).alias("sequence_id"), F.array("doc_id").alias("doc_ids"), F.array("start").alias("starts"),
        F.array("length").alias("lengths"), F.array("doc_tokens").alias("doc_tokens"), "ids")
    short = pieces.where(F.col("length") < size).drop("ids")
    groups = -(-short.count() // GROUP_PIECES)
    dealt = short.withColumn("pack", F.pmod(F.xxhash64("piece"), F.lit(max(groups, 1))))
    schema = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("doc_ids", T.ArrayType(doc_id)),
                           *T.StructType.fromDDL(_LISTS)])
    return whole.unionByName(dealt.groupBy("pack").applyInArrow(_pack_group(size), schema))


def _list_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_encoders()
    for batch in batches:
        column = lambda name: batch.column(name).flatten()
        lengths, ids = column("lengths").to_numpy(), column("ids").to_numpy().astype("<u4")
        per_sequence = np.diff(batch.column("lengths").offsets.to_numpy())
        ends = np.cumsum(lengths)
        before = np.concatenate(([0], ends))[np.cumsum(per_sequence) - per_sequence]
        sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
        yield pa.RecordBatch.from_arrays(
            [column("doc_ids"), column("starts"), column("lengths"), pa.array(sums, pa.int64()), column("doc_tokens"),
             pa.array(np.repeat(batch.column("sequence_id").to_numpy(), per_sequence)),
             pa.array(ends - lengths - np.repeat(before, per_sequence))],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Where each piece stands, from the result of ``pack_documents``.

    ``offset`` counts the tokens before the piece in its sequence, and
    ``ids_crc32`` is the crc32 of its ids as little-endian 32-bit integers.
    """
    schema = T.StructType([T.StructField("doc_id", sequences.schema["doc_ids"].dataType.elementType), *T.StructType.fromDDL(
        "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")])
    return sequences.mapInArrow(_list_pieces, schema)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, one row for each piece."""
    return list_pieces(pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer()))
