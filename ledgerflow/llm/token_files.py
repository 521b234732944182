"""Documents as files of entropy-coded token ids, and back.

A data set of token files is a folder of Parquet files that any Spark job can
read, with one row per segment.  A segment has whole documents: their ids
(``doc_ids``), numbers of tokens (``lengths``) and all tokens in the coded form
of ``entropy_coding``.  ``part`` and ``segment`` give the order.  Segments are
coded and decoded independently, each in bounded memory, and a lost task
writes its own segments again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.llm.entropy_coding import Segment, decode_ids, encode_ids
from ledgerflow.llm.tokenizing import worker_encoder
from ledgerflow.session import scratch_path
from ledgerflow.sources.tables import read_table

#: A segment is closed once it has this many tokens.
SEGMENT_TOKENS = 500_000
#: Id after the last token of every document.
END = 0

_CODED = ["symbols", "frequencies", "states", "words", "checksums", "stream"]
_SEGMENTS = "part long, segment long, doc_ids array<long>, lengths array<long>, n_ids long, " \
    + ", ".join(f"{name} binary" for name in _CODED)
_DOCUMENTS = "part long, segment long, doc_id long, before long, n_tokens long, ids_crc32 long"


def _write_segments(tokenizer: str, end: int):
    numbers = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int64()), ("segment", pa.int64()), ("doc_ids", numbers), ("lengths", numbers),
                        ("n_ids", pa.int64()), *[(name, pa.binary()) for name in _CODED]])

    def segment_row(number: int, doc_ids: list, lengths: list, tokens: list) -> pa.RecordBatch:
        coded = encode_ids(np.concatenate(tokens))
        return pa.RecordBatch.from_pylist([{
            "part": TaskContext.get().partitionId(), "segment": number, "doc_ids": pa.concat_arrays(doc_ids).to_pylist(),
            "lengths": np.concatenate(lengths), "n_ids": coded.n_ids, **{name: getattr(coded, name) for name in _CODED},
        }], schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number, waiting = worker_encoder(tokenizer), 0, 0
        doc_ids, lengths, tokens = [], [], []
        for batch in batches:
            row = 0
            for counts, ids in encoder.encode(batch.column("text")):
                ends = np.cumsum(counts)
                doc_ids.append(batch.column("doc_id").slice(row, len(counts)).cast(pa.int64()))
                lengths.append(counts + 1)
                tokens.append(np.insert(ids, ends, end).astype(np.uint32))
                row, waiting = row + len(counts), waiting + len(tokens[-1])
                if waiting >= SEGMENT_TOKENS:
                    yield segment_row(number, doc_ids, lengths, tokens)
                    number, waiting, doc_ids, lengths, tokens = number + 1, 0, [], [], []
        if waiting:
            yield segment_row(number, doc_ids, lengths, tokens)
    return write


def write_token_files(docs: DataFrame, path: str, tokenizer: str, by_id: bool = True, end: int = END) -> None:
    """Writes the texts of ``docs`` (doc_id, text) as token files into the new folder ``path``.

    ``tokenizer`` is the path of a tokenizer's JSON file on the driver.  Every
    text is followed by the id ``end``; a null or empty text has only that.
    Documents are written in ascending order of their ids, null first, or,
    without ``by_id``, in the order in which they lie in ``docs``, which
    keeps a shuffled corpus shuffled.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    texts = docs.select("doc_id", "text")
    if by_id:
        texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    texts.mapInArrow(_write_segments(content, end), _SEGMENTS).write.option("compression", "none").parquet(path)


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            value = lambda name: batch.column(name)[row].as_py()
            ids = decode_ids(Segment(value("n_ids"), *[value(name) for name in _CODED])).astype("<u4")
            lengths = batch.column("lengths")[row].values.to_numpy()
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends)]
            same = [pa.array(np.full(len(lengths), value(name)), pa.int64()) for name in ("part", "segment")]
            yield pa.RecordBatch.from_arrays(
                [*same, batch.column("doc_ids")[row].values, pa.array(ends - lengths), pa.array(lengths),
                 pa.array(sums, pa.int64())], ["part", "segment", "doc_id", "before", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What token files hold, one row per document, decoded and checked.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own
    with the end id, and ``ids_crc32`` is the crc32 of these as little-endian
    32-bit integers.
    """
    segments = spark.read.parquet(path)
    # Segments are added up within their part, and then one row for each part.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("part_start"))
    earlier = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.select("part", "segment", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("segment_start"))
    starts = starts.join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("segment_start")).alias("start"))
    found = segments.mapInArrow(_read_documents, _DOCUMENTS).join(starts, ["part", "segment"])
    return found.select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def default_tokenizer() -> str:
    """A byte-level BPE tokenizer for English and code, from the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token files in order of their ids, read back document by document."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, default_tokenizer())
    return read_token_files(spark, path)
