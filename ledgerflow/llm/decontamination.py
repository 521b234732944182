"""Finding benchmark passages in training texts by winnowed fingerprints.

A text is cut into overlapping runs of GRAM words.  Of every SPAN neighbouring
runs the one with the smallest hash is its fingerprint.  Two texts that share
GRAM + SPAN - 1 words in a row therefore share a fingerprint inside them,
wherever the passage stands: no shared window of WINDOW words is missed.
Matching fingerprints are then extended to the windows around them, which
decide.

A benchmark is mostly a small set of queries against a large corpus.  Up to
INDEX_CHARS its index is sent to the executors, and documents are searched where
they lie: they are neither shuffled nor joined.  The fingerprints of a larger
benchmark are joined with those of the documents instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerflow.llm.words import ALPHANUMERIC, grams, word_codes
from ledgerflow.session import written_table
from ledgerflow.sources.tables import read_table

WINDOW = 10
GRAM = 5
SPAN = WINDOW - GRAM + 1
#: Characters of benchmark text up to which one index holds it.  An index takes about
#: five bytes for each on the driver and in every Python worker.
INDEX_CHARS = 40_000_000
#: Bits, as a power of two, of the filter that documents pass before fingerprints are joined.
FILTER_BITS = 27

FOUND = (
    StructField("n_words", LongType()),
    StructField("hits", ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))),
    StructField("items", ArrayType(StringType())),
)


def fingerprints(runs: np.ndarray) -> np.ndarray:
    """Places of the chosen ones among a text's runs; of equal minima the last counts."""
    n = len(runs) - SPAN + 1
    if n < 1:
        return np.zeros(0, np.int64)
    least, place = runs[:n].copy(), np.zeros(n, np.int64)
    for i in range(1, SPAN):
        smaller = runs[i:i + n] <= least
        np.copyto(least, runs[i:i + n], where=smaller)
        place[smaller] = i
    place += np.arange(n)
    return place[np.concatenate(([True], place[1:] != place[:-1]))]


@dataclass(frozen=True)
class Windows:
    """Sorted codes of windows of one length; the i-th occurs in ``owners[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray


@dataclass(frozen=True)
class Index:
    """Benchmark items: fingerprints and, by length, windows.

    An item with fewer than WINDOW words is one window of that length.
    """

    prints: np.ndarray
    windows: dict[int, Windows]
    items: list[str]


def _places_in(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``values`` are in the sorted ``among``, and where there."""
    if not len(among):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    found = np.flatnonzero(among[at] == values)
    return found, at[found]


def item_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and windows of a benchmark item with at least one word."""
    runs = grams(codes, GRAM)
    return np.unique(runs[fingerprints(runs)]), np.unique(grams(codes, min(len(codes), WINDOW)))


def build_index(items: list[str], texts: pa.Array) -> Index:
    """Index of benchmark items; an item without a word matches nothing."""
    prints, by_size = [np.zeros(0, np.uint64)], {}
    for words in word_codes(texts, ALPHANUMERIC):
        for i, codes in enumerate(words.by_row()):
            if len(codes):
                chosen, own = item_codes(codes)
                prints.append(chosen)
                by_size.setdefault(min(len(codes), WINDOW), []).append((own, np.full(len(own), words.first + i)))
    windows = {}
    for size, parts in by_size.items():
        codes, owners = (np.concatenate(part) for part in zip(*parts))
        order = np.argsort(codes, kind="stable")
        unique, first = np.unique(codes[order], return_index=True)
        windows[size] = Windows(unique, np.append(first, len(codes)), owners[order])
    return Index(np.unique(np.concatenate(prints)), windows, items)


def starts_near(codes: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Where the windows around those fingerprints of a text start that are in the sorted ``prints``."""
    runs = grams(codes, GRAM)
    places = fingerprints(runs)
    places = places[_places_in(runs[places], prints)[0]]
    starts = np.unique(places[:, None] - np.arange(SPAN))
    return starts[(starts >= 0) & (starts <= len(codes) - WINDOW)]


def stretches(n_words: int, windows: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Start and end of each stretch of words inside windows, given by length and starts."""
    edges = np.zeros(n_words + 1, np.int64)
    for size, starts in windows:
        edges[starts] += 1
        edges[starts + size] -= 1
    inside = np.cumsum(edges[:-1]) > 0
    return np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2)


def find_windows(codes: np.ndarray, index: Index) -> tuple[np.ndarray, set[str]]:
    """The stretches of a text inside windows of the index, and the items they are from."""
    places, items = [], set()
    for size, windows in index.windows.items():
        runs = grams(codes, size)
        near = starts_near(codes, index.prints) if size == WINDOW else np.arange(len(runs))
        found, at = _places_in(runs[near], windows.codes)
        places.append((size, near[found]))
        for i in np.unique(at):
            items.update(index.items[k] for k in windows.owners[windows.bounds[i]:windows.bounds[i + 1]])
    return stretches(len(codes), places), items


def _results(rows: pa.Array, found: list[tuple[int, np.ndarray]], items: pa.Array) -> pa.RecordBatch:
    """Rows with the number of words and the stretches found in each, and the items."""
    hits = [[{"start": int(a), "end": int(b)} for a, b in spans] for _, spans in found]
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.RecordBatch.from_arrays([rows, pa.array([n for n, _ in found], pa.int64()), pa.array(hits, spans), items],
                                      ["row", "n_words", "hits", "items"])


def _search(index: Index) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, items = batch.column("row"), [], []
            for words in word_codes(pc.struct_field(rows, "text"), ALPHANUMERIC):
                for codes in words.by_row():
                    spans, owners = find_windows(codes, index)
                    found.append((len(codes), spans))
                    items.append(list(owners))
            yield _results(rows, found, pa.array(items, pa.list_(pa.string())))
    return search


def _benchmark_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints, with size 0, and windows of benchmark items."""
    for batch in batches:
        for words in word_codes(batch.column("text"), ALPHANUMERIC):
            for i, codes in enumerate(words.by_row()):
                if len(codes):
                    prints, windows = item_codes(codes)
                    sizes = np.repeat([0, min(len(codes), WINDOW)], [len(prints), len(windows)])
                    item = batch.column("item_id")[words.first + i].as_py()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate((prints, windows)).view(np.int64)), pa.array(sizes, pa.int32()),
                         pa.array([item] * len(sizes), pa.string())], ["code", "size", "item_id"])


def _lists(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted codes in each row of a list column; null is an empty list."""
    for row in column:
        yield np.sort(np.asarray(row.values).view(np.uint64)) if row.is_valid else np.zeros(0, np.uint64)


def _code_rows(choose: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Callable:
    """Emits, with the row's number, the distinct codes that ``choose`` takes from its words and its listed codes."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = _lists(batch.column("codes"))
            for words in word_codes(batch.column("text"), ALPHANUMERIC):
                chosen = [np.unique(choose(codes, known)) for codes, known in zip(words.by_row(), listed)]
                numbers = batch.column("number").to_numpy()[words.first:words.first + len(chosen)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(numbers, [len(codes) for codes in chosen])),
                     pa.array(np.concatenate(chosen).view(np.int64))], ["number", "code"])
    return emit


def _bit_filter(codes: DataFrame) -> np.ndarray:
    """One bit for the last FILTER_BITS bits of every code: of one size for any number of codes."""
    cells = codes.groupBy(F.expr(f"shiftright(code & {(1 << FILTER_BITS) - 1}L, 5)").alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, cast(code & 31L as int)))").alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 5, np.uint32)
    bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bits


def _mark(sizes: list[int]) -> Callable:
    """Finds where the windows listed with each row stand in its text."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, listed = batch.column("row"), [], _lists(batch.column("codes"))
            for words in word_codes(pc.struct_field(rows, "text"), ALPHANUMERIC):
                for codes, known in zip(words.by_row(), listed):
                    windows = [(size, _places_in(grams(codes, size), known)[0]) for size in sizes if len(known)]
                    found.append((len(codes), stretches(len(codes), windows)))
            yield _results(rows, found, batch.column("items"))
    return mark


def _join_fingerprints(docs: DataFrame, benchmark: DataFrame, schema: StructType) -> DataFrame:
    """Contamination by a benchmark of any size, found by joins on codes.

    A document first sends its fingerprints, then the windows around those that
    the benchmark has too.  Windows of items with fewer than WINDOW words have no
    fingerprints and are sent themselves.  A filter of fixed size keeps most of
    what has no partner from being shuffled.
    """
    codes = written_table(benchmark.mapInArrow(_benchmark_codes, "code long, size int, item_id string"), "benchmark-codes")
    short = [row["size"] for row in codes.where(f"size between 1 and {WINDOW - 1}").select("size").distinct().collect()]
    keys = written_table(codes.where(f"size < {WINDOW}").select("code").distinct(), "benchmark-keys")
    bits = _bit_filter(keys)

    def to_join(words: np.ndarray, _: np.ndarray) -> np.ndarray:
        runs = grams(words, GRAM)
        sent = np.concatenate([runs[fingerprints(runs)], *(grams(words, size) for size in short)])
        cell = (sent & np.uint64((1 << FILTER_BITS) - 1)) >> np.uint64(5)
        return sent[(bits[cell] >> (sent & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1]

    def to_confirm(words: np.ndarray, known: np.ndarray) -> np.ndarray:
        runs = [grams(words, size) for size in short]
        return np.concatenate([grams(words, WINDOW)[starts_near(words, known)],
                               *(run[_places_in(run, known)[0]] for run in runs)])

    numbered = written_table(docs.select(F.monotonically_increasing_id().alias("number"),
                                         F.struct(*docs.columns).alias("row")), "numbered-documents")
    texts = numbered.select("number", F.col("row.text").alias("text"))
    code_rows = "number long, code long"
    near = (texts.withColumn("codes", F.array().cast("array<long>")).mapInArrow(_code_rows(to_join), code_rows)
            .join(keys, "code", "left_semi").groupBy("number").agg(F.collect_list("code").alias("codes")))
    owners = codes.where("size > 0").groupBy("code").agg(F.collect_set("item_id").alias("items"))
    found = (texts.join(near, "number").select("number", "text", "codes").mapInArrow(_code_rows(to_confirm), code_rows)
             .join(owners, "code").groupBy("number").agg(
                 F.collect_list("code").alias("codes"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")))
    return (numbered.join(found, "number", "left")
            .select("row", "codes", F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .mapInArrow(_mark([*short, WINDOW]), schema))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Searches every text of ``docs`` for windows of ``benchmark`` (item_id, text).

    Returns each row of ``docs`` as the struct ``row``, with the number of
    its words (``n_words``), the stretches of words inside benchmark windows
    (``hits``) and the ids of the items they come from (``items``).  Words are
    runs of letters and digits with A-Z in lower case.  Null and empty texts have
    no words and no hits; an empty benchmark matches nothing; a null item id is
    shown as an empty one.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    schema = StructType([rows.schema["row"], *FOUND])
    if (items.agg(F.sum(F.length("text"))).first()[0] or 0) > INDEX_CHARS:
        return _join_fingerprints(docs, items, schema)
    found = items.collect()
    index = build_index([item["item_id"] for item in found], pa.array([item["text"] for item in found], pa.string()))
    return rows.mapInArrow(_search(index), schema)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text shares no window with the benchmark."""
    return find_contamination(docs, benchmark).where(F.size("items") == 0).select("row.*")


def check_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark: its words hit and the items found."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    # Stretches sorted by start: each adds the words after the furthest end so far.
    n_hit = F.expr("""aggregate(array_sort(hits), named_struct('to', 0L, 'n', 0L),
        (s, h) -> named_struct('to', greatest(s.to, h.end), 'n', s.n + greatest(0L, h.end - greatest(s.to, h.start))),
        s -> s.n)""")
    items = F.array_sort(F.array_distinct("items"))
    return found.select("row.doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))
