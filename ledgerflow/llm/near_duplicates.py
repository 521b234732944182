"""Near-duplicate documents by circulant MinHash, with exact confirmation.

A document is the set of its runs of SHINGLE words.  Its signature needs only
two permutations of the shingle universe: the first scatters the shingles, the
second is shifted by one place for every further signature coordinate.  Bands
of coordinates put similar documents into common buckets, and candidates from
the buckets are confirmed on their full sets.

Groups of copies may be very large, so no bucket is ever expanded into pairs:

1. documents with equal sets are one class and go on as one;
2. in every bucket all members are compared with one of them, drawn anew per
   band, which connects nearly everything that belongs together;
3. where a bucket still holds several components, the few members outside
   its largest one are compared with the rest in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerflow.llm.words import NON_BLANK, grams, mix, word_codes
from ledgerflow.session import written_table
from ledgerflow.sources.tables import read_table

SHINGLE = 5
#: Documents are linked from this Jaccard similarity on, in percent, unless a caller asks for another.
SIMILARITY = 85
#: Coordinates of a signature.
COORDINATES = 120
#: A pair at just the wanted similarity shares no bucket with at most this chance.
MISSED_BY_BUCKETS = 8e-7
#: It differs in more last bits than are allowed with at most this chance.
MISSED_BY_BITS = 2e-7
#: Members of one block when a bucket is compared in blocks.
BLOCK_ROWS = 512
#: Ids up to this number (about 100 MB) are broadcast; more are joined by shuffle.
BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class Linking:
    """What links two documents: ``similarity`` in percent, and how candidates for it are found.

    A signature has ``bands`` of ``rows`` coordinates, and a pair is out once
    more than ``bits_apart`` coordinates differ in their last bit.
    """

    similarity: int
    bands: int
    rows: int
    bits_apart: int


def linking(similarity: int) -> Linking:
    """The longest bands and the fewest bits that miss a pair at ``similarity`` percent rarely enough."""
    share = similarity / 100
    rows = next((rows for rows in range(COORDINATES, 0, -1) if COORDINATES % rows == 0
                 and (1 - share ** rows) ** (COORDINATES // rows) <= MISSED_BY_BUCKETS), None)
    if rows is None:
        raise ValueError(f"{COORDINATES} coordinates can't find pairs at {similarity} % similarity")
    # Different coordinates have different last bits half of the time.
    differ, bits, beyond = (1 - share) / 2, COORDINATES, 0.0
    while bits:
        beyond += math.comb(COORDINATES, bits) * differ ** bits * (1 - differ) ** (COORDINATES - bits)
        if beyond > MISSED_BY_BITS:
            break
        bits -= 1
    return Linking(similarity, COORDINATES // rows, rows, bits)


def shingles(codes: np.ndarray) -> np.ndarray:
    """The sorted set of a text's shingles; a shorter text is one shingle, no words are none."""
    found = np.sort(grams(codes, min(SHINGLE, max(len(codes), 1))))
    return found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found


def _permute(x: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the 32-bit integers."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(first)
    x ^= x >> np.uint32(13)
    x *= np.uint32(second)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """COORDINATES coordinates for each non-empty set of shingles."""
    scattered = _permute(np.concatenate(sets).astype(np.uint32), 0x85EBCA6B, 0xC2B2AE35)
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    result = np.empty((len(sets), COORDINATES), np.uint32)
    for shift in range(COORDINATES):
        result[:, shift] = np.minimum.reduceat(
            _permute(scattered + np.uint32(shift), 0x7FEB352D, 0x846CA68B), starts)
    return result


def bucket_keys(signature: np.ndarray, rule: Linking) -> np.ndarray:
    """One bucket for each band of each signature."""
    bands = signature.reshape(-1, rule.bands, rule.rows).astype(np.uint64)
    keys = np.arange(rule.bands, dtype=np.uint64)
    for i in range(rule.rows):
        keys = mix(keys + bands[:, :, i])
    return keys


_PRINTS = "doc_id long, n_shingles long, set_code binary, buckets array<long>, bits array<long>"


def _fingerprint(rule: Linking) -> Callable:
    """For each text the size and a code of its set, its buckets and the last bits of its signature."""
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.uint64(1) << np.arange(60, dtype=np.uint64)
        for batch in batches:
            sizes, codes, buckets, bits = [], [], [], []
            for words in word_codes(batch.column("text"), NON_BLANK):
                sets = [shingles(row) for row in words.by_row()]
                sizes += [len(s) for s in sets]
                codes += [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                filled = [s for s in sets if len(s)]
                if filled:
                    signature = signatures(filled)
                    last_bits = (signature & np.uint32(1)).reshape(len(filled), -1, 60).astype(np.uint64) @ weights
                    own = zip(bucket_keys(signature, rule).view(np.int64), last_bits.view(np.int64))
                for s in sets:
                    key, last = next(own) if len(s) else (None, None)
                    buckets.append(key)
                    bits.append(last)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(codes, pa.binary()),
                 pa.array(buckets, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_code", "buckets", "bits"])
    return fingerprint


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_codes(batch.column("text"), NON_BLANK):
            sets = [shingles(row).view(np.int64) for row in words.by_row()]
            ids = batch.column("doc_id").slice(words.first, len(sets)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])


def _may_link(a: str, b: str, rule: Linking) -> Column:
    """What a linked pair must meet: sizes near enough and few signature bits apart."""
    return F.expr(f"""100 * least({a}.n_shingles, {b}.n_shingles) >= {rule.similarity} * greatest({a}.n_shingles, {b}.n_shingles)
        and bit_count({a}.bits[0] ^ {b}.bits[0]) + bit_count({a}.bits[1] ^ {b}.bits[1]) <= {rule.bits_apart}""")


def _small(ids: DataFrame) -> DataFrame:
    """Marks a written list of ids for broadcast if it is short enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: every node's larger, then its
    smaller neighbours are linked to the smallest node around it.  Links only
    ever move towards smaller nodes, and a component ends as a star.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, before = written_table(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b")).groupBy("node").agg(F.min("component").alias("component"))
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))))
        edges = written_table(small.select("col.a", F.col("col.low").alias("b")).where("a != b").distinct(), "links")


def _compare_blocks(rule: Linking) -> Callable:
    """Links between different components within two blocks of a bucket's members."""
    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        first, second = key[1].as_py(), key[2].as_py()
        block = rows["block"].to_numpy()
        component, sizes = rows["component"].to_numpy().copy(), rows["n_shingles"].to_numpy()
        bits = np.stack(rows["bits"].to_pylist()).astype(np.int64)
        sets = [np.asarray(s.values) for s in rows["shingles"]]
        others, found = np.flatnonzero(block == second), []
        for i in np.flatnonzero(block == first):
            apart = np.bitwise_count((bits[others] ^ bits[i]).view(np.uint64)).sum(axis=1)
            fits = (100 * np.minimum(sizes[others], sizes[i]) >= rule.similarity * np.maximum(sizes[others], sizes[i]))
            for j in others[fits & (apart <= rule.bits_apart) & (component[others] != component[i])]:
                if component[i] == component[j]:
                    continue
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= rule.similarity * (sizes[i] + sizes[j] - shared):
                    found.append((component[i], component[j]))
                    component[component == component[j]] = component[i]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})
    return compare


def _link_components(members: DataFrame, sets: DataFrame, components: DataFrame, rule: Linking) -> DataFrame:
    """Links (a, b) between components that share a bucket, found by comparing all their members there.

    The largest component of a bucket is not compared with itself.  Its
    members and the others are dealt into blocks, and each block of others
    meets every block, so that a task has two blocks of bounded size.
    """
    labelled = (members.join(components, F.col("doc_id") == F.col("node"), "left")
                .withColumn("component", F.coalesce("component", "doc_id")).drop("node"))
    labelled = written_table(labelled, "bucket-members")
    parts = labelled.groupBy("bucket", "component").agg(F.count("*").alias("rows"))
    open_buckets = written_table(parts.groupBy("bucket").agg(
        F.max_by("component", "rows").alias("largest"), F.max("rows").alias("inner"), F.sum("rows").alias("all"))
        .where("all > inner and all > 2"), "open-buckets")
    outer_blocks = F.ceil((F.col("all") - F.col("inner")) / BLOCK_ROWS)
    dealt = (labelled.join(open_buckets, "bucket")
             .withColumn("outside", F.col("component") != F.col("largest"))
             .withColumn("outer_blocks", outer_blocks).withColumn("blocks", outer_blocks + F.ceil(F.col("inner") / BLOCK_ROWS))
             .withColumn("block", F.expr("""if(outside, pmod(xxhash64(doc_id), outer_blocks),
                 outer_blocks + pmod(xxhash64(doc_id), blocks - outer_blocks))"""))
             .withColumn("other", F.explode(F.expr("sequence(0L, if(outside, blocks, outer_blocks) - 1)")))
             .select("bucket", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                     "block", "doc_id", "component", "n_shingles", "bits"))
    return dealt.join(sets, "doc_id").groupBy("bucket", "first", "second").applyInArrow(
        _compare_blocks(rule), "a long, b long").distinct()


def _links_by_center(members: DataFrame, sets: DataFrame, rule: Linking) -> DataFrame:
    """Confirmed links (a, b) of each bucket's members with the bucket's centre."""
    centers = members.where("draw = center")
    pairs = (members.alias("x").join(centers.alias("y"), "bucket").where("x.doc_id != y.doc_id").where(_may_link("x", "y", rule))
             .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct())
    pairs = written_table(pairs, "candidates")
    shared = F.size(F.array_intersect("one", "two"))
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("two")), "b")
            .where(100 * shared >= rule.similarity * (F.size("one") + F.size("two") - shared)).select("a", "b"))


def group_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (doc_id, text).

    Documents are linked from ``similarity`` percent on.  Words are separated
    by white space, with A-Z in lower case.  The
    component is named after its smallest id, and that document is the one
    kept.  Null and empty texts have no shingles and are linked with nothing.
    Rows with equal ids count as one document; a row without an id is kept
    and linked with nothing.
    """
    rule, texts = linking(similarity), docs.select("doc_id", "text")
    prints = written_table(texts.mapInArrow(_fingerprint(rule), _PRINTS), "fingerprints")
    classes = written_table(
        prints.where("doc_id is not null and n_shingles > 0").groupBy("set_code").agg(
            F.min("doc_id").alias("class_id"), F.first("n_shingles").alias("n_shingles"),
            F.first("buckets").alias("buckets"), F.first("bits").alias("bits")), "equal-sets")
    rows = classes.select(F.col("class_id").alias("doc_id"), "n_shingles", "bits", F.explode("buckets").alias("bucket"))
    rows = rows.withColumn("draw", F.xxhash64("doc_id", "bucket"))
    shared = written_table(rows.groupBy("bucket").agg(F.min("draw").alias("center"), F.count("*").alias("rows"))
                           .where("rows > 1").select("bucket", "center"), "shared-buckets")
    members = written_table(rows.join(shared, "bucket"), "bucket-members")
    involved = written_table(members.select("doc_id").distinct(), "involved")
    sets = written_table(texts.join(_small(involved), "doc_id", "left_semi").mapInArrow(
        _full_sets, "doc_id long, shingles array<long>").dropDuplicates(["doc_id"]), "shingle-sets")

    components = written_table(connected_components(_links_by_center(members, sets, rule)), "components")
    more = written_table(_link_components(members, sets, components, rule), "component-links")
    merged = connected_components(more).select(F.col("node").alias("component"), F.col("component").alias("final"))
    components = components.union(more.select("a", "a")).union(more.select("b", "b")).groupBy("node").agg(
        F.min("component").alias("component"))
    components = written_table(components.join(merged, "component", "left").select(
        F.col("node").alias("class_id"), F.coalesce("final", "component").alias("component_id")), "components")
    named = written_table(classes.select("set_code", "class_id").join(components, "class_id", "left").select(
        "set_code", F.coalesce("component_id", "class_id").alias("component_id")), "classes")
    component = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component_id")), F.col("doc_id"))
    return (prints.select("doc_id", "n_shingles", "set_code").join(named, "set_code", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_one_of_each(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The rows of ``docs``, unchanged, without all but one of each group of near-duplicates.

    Rows go for their texts alone.  Of a group the document with the smallest id
    stays.  Where ids are repeated, missing or no whole numbers, as in corpora merged from
    several sources, the rows are numbered in their written order instead.
    """
    clashes = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if isinstance(docs.schema["doc_id"].dataType, IntegralType) and clashes.isEmpty():
        groups = group_near_duplicates(docs, similarity)
        return docs.join(_removed(groups), "doc_id", "left_anti").select(*docs.columns)
    number = "row_number"
    while number in docs.columns:
        number += "_"
    numbered = written_table(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    groups = group_near_duplicates(numbered.select(F.col(number).alias("doc_id"), "text"), similarity)
    return numbered.join(_removed(groups).withColumnRenamed("doc_id", number), number, "left_anti").select(*docs.columns)


def _removed(groups: DataFrame) -> DataFrame:
    """Ids of the documents that don't stay, marked for broadcast if they are few enough."""
    return _small(written_table(groups.where("not kept").select("doc_id"), "removed"))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))
