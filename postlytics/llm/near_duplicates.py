"""Near-duplicate documents through dart signatures.

Two texts are near duplicates if their sets of five-word shingles have a
Jaccard similarity of at least 0.8. Comparing all pairs is out of the
question, so each document gets a signature by throwing darts (DartMinHash):

* A shingle of weight w owns a region of w units. Hashes throw the same
  darts, each with a time and a coordinate, into a unit wherever it occurs.
* The earliest dart at each coordinate forms the signature. Two documents
  agree at a coordinate with the probability of their weighted similarity.
* Darts are thrown only until about every coordinate has one, so a long
  document needs hardly more darts than a short one.

Documents that agree on a whole band of coordinates are candidates, and exact
similarity decides. Groups of copies may be huge, so this goes in two steps:

* Documents with equal shingles count as one, and members of a band are
  compared with the band's first document and with their next neighbour. This
  joins most of a group at the cost of two comparisons for each member.
* Members that still lie outside the largest class of their band meet all
  members of other classes in blocks of bounded size. Of a pair, one byte of
  each coordinate is compared first; if these agree about as often as those of
  similar texts do, exact similarity decides again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from postlytics.llm.tables import stored
from postlytics.llm.words import Words, chunks, mix, run_ends
from postlytics.operators.graph import connected_components

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 24
ROWS = 4
COORDINATES = BANDS * ROWS
# Members of one comparison group; larger groups are split, each part with its own copy of the first document.
_GROUP = 500
# Shingles on each side of one block of comparisons between classes.
_BLOCK = 1_000_000


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, by_count: bool = False) -> DataFrame:
    """The near-duplicate class of every document.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are
    ignored. Documents linked by pairs of at least the given similarity, also
    through others, share a class. With ``by_count``, a shingle weighs as much
    as it occurs in the text, otherwise 1. Returns doc_id and class_id, the
    smallest doc_id of the class. Texts of fewer than five words are one
    shingle; null and empty texts stand alone. Repeated rows stay in one class.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(docs.mapInArrow(_signer(by_count), "doc_id long, same_a long, same_b long, bands array<long>, sketch binary, size long"), "signatures")
    same = ["same_a", "same_b"]
    distinct = signed.where("bands is not null").groupBy(*same).agg(F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands"),
                                                                    F.min_by("sketch", "doc_id").alias("sketch"), F.max("size").alias("size"))
    first = stored(distinct, "distinct-documents")
    members = stored(band_members(first), "band-members")
    # Only these texts are compared; taking them out once spares later joins the rest.
    compared = members.select(F.col("first").alias("doc_id")).distinct().hint("shuffle_hash")
    docs = stored(docs.join(compared, "doc_id", "left_semi"), "compared-texts")
    links = stored(verified_links(docs, stored(candidate_links(members), "candidate-links"), similarity, by_count), "links")
    more = stored(links_between_classes(docs, first, members, connected_components(links), similarity, by_count), "links-between-classes")
    classes = connected_components(links.union(more))
    of_first = (first.select(*same, "first").join(classes, F.col("first") == F.col("node"), "left")
                .select(*same, F.coalesce("label", "first").alias("class_id")))
    return signed.join(of_first, same, "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def band_members(first: DataFrame) -> DataFrame:
    """Documents that share a band with others: band, first, its smallest id as lead and its number of members n."""
    members = first.select("first", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("first").alias("lead"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return members.join(shared, "band")


def candidate_links(members: DataFrame) -> DataFrame:
    """Pairs of documents to compare first: src, dst and parts, into how many the group of src is split."""
    parts = F.floor(F.col("n") / _GROUP) + 1
    joined = members.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("first"), F.col("parts")))
    before = F.lag("first").over(Window.partitionBy("band", "part").orderBy("first"))
    pairs = joined.withColumn("before", before).select("first", "parts", F.explode(F.array_distinct(F.array("lead", "before"))).alias("src"))
    return pairs.where("src != first").groupBy("src", F.col("first").alias("dst")).agg(F.max("parts").alias("parts"))


def links_between_classes(docs: DataFrame, first: DataFrame, members: DataFrame, classes: DataFrame,
                          similarity: float, by_count: bool) -> DataFrame:
    """Links from documents to other classes that share a band with them, one for each such class and block.

    In each band, members outside its largest class are compared with all
    members, in blocks of bounded size. Bands of up to three members are left
    out, as all their pairs have been compared before.
    """
    known = (members.where("n > 3").select("band", "first").join(first.select("first", "size", "sketch"), "first")
             .join(classes, F.col("first") == F.col("node"), "left").drop("node").withColumn("class", F.coalesce("label", "first")).drop("label"))
    sizes = known.groupBy("band", "class").agg(F.sum(F.col("size") + 20).alias("size"))
    split = (sizes.groupBy("band").agg(F.max_by("class", F.struct("size", "class")).alias("largest"), F.max("size").alias("most"), F.sum("size").alias("all"))
             .where("most < all")
             .select("band", "largest", (F.floor((F.col("all") - F.col("most")) / _BLOCK) + 1).alias("rows"), (F.floor(F.col("all") / _BLOCK) + 1).alias("columns")))
    apart = stored(known.join(split, "band"), "members-between-classes")
    shingles = (docs.join(apart.select(F.col("first").alias("doc_id")).distinct().hint("shuffle_hash"), "doc_id", "left_semi")
                .mapInArrow(_shingles(by_count), "first long, shingles binary").where("length(shingles) > 0").dropDuplicates(["first"]))
    looks = apart.join(shingles, "first")
    one = F.struct("first", "class", "sketch", "shingles")
    row, column = (F.pmod(F.xxhash64("first"), F.col(n)) for n in ("rows", "columns"))
    # Each member is an answer in its column of blocks and, outside the largest class, also asks in its row.
    places = F.concat(
        F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda i: F.struct(i.alias("row"), column.alias("column"), F.lit(False).alias("asks"))),
        F.when(F.col("class") != F.col("largest"), F.transform(
            F.sequence(F.lit(0), F.col("columns") - 1), lambda i: F.struct(row.alias("row"), i.alias("column"), F.lit(True).alias("asks"))))
        .otherwise(F.array()))
    blocks = (looks.select("band", one.alias("one"), F.explode(places).alias("at")).groupBy("band", "at.row", "at.column")
              .agg(F.collect_list(F.when(F.col("at.asks"), F.col("one"))).alias("asks"),
                   F.collect_list(F.when(~F.col("at.asks"), F.col("one"))).alias("answers")))
    return blocks.where("size(asks) > 0 and size(answers) > 0").select("asks", "answers").mapInArrow(_compare_blocks(similarity), "src long, dst long").distinct()


def verified_links(docs: DataFrame, links: DataFrame, similarity: float, by_count: bool) -> DataFrame:
    """Those links whose texts are similar enough.

    Each text travels to the groups it is compared in. A group begins with
    its src, whose shingles the task keeps while the others pass by.
    """
    others = links.select("src", F.col("dst").alias("doc_id"), F.pmod(F.xxhash64("dst"), F.col("parts")).alias("part"))
    own = (links.groupBy("src").agg(F.max("parts").alias("parts"))
           .select("src", F.col("src").alias("doc_id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    wanted = others.union(own)
    texts = docs.join(wanted.hint("shuffle_hash"), "doc_id").select("src", "part", "doc_id", "text")
    grouped = texts.repartition("src", "part").sortWithinPartitions("src", "part", F.col("doc_id") != F.col("src"), "doc_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead, shingles = None, None
        for batch in chunks(batches):
            key, bounds = elements(batch.column("text"), by_count)
            src, dst = batch.column("src").to_pylist(), batch.column("doc_id").to_pylist()
            found = []
            for i, (a, b) in enumerate(zip(src, dst)):
                mine = key[bounds[i]:bounds[i + 1]]
                if a == b:
                    lead, shingles = a, mine.copy()
                elif a == lead:
                    both = len(np.intersect1d(shingles, mine, assume_unique=True))
                    if both >= similarity * (len(shingles) + len(mine) - both):
                        found.append((a, b))
            yield pa.record_batch({"src": pa.array([a for a, _ in found], pa.int64()), "dst": pa.array([b for _, b in found], pa.int64())})

    return grouped.mapInArrow(compare, "src long, dst long").distinct()


def elements(texts: pa.Array, by_count: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the unit regions of each text, sorted, and where each text's begin.

    A shingle of weight w has w regions, so weighted similarity is the plain
    similarity of these sets.
    """
    words = Words(texts)
    size = np.minimum(words.counts, SHINGLE)
    number = np.where(words.counts > 0, words.counts - size + 1, 0)
    doc = np.repeat(np.arange(len(number)), number)
    begin = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number) + words.offsets[doc]
    key = np.zeros(len(doc), np.uint64)
    for i in range(SHINGLE):
        there = i < size[doc]
        word = words.key[np.minimum(begin + i, max(0, len(words) - 1))] if len(doc) else key
        key = np.where(there, key * np.uint64(0xA24BAED4963EE407) + word, key)
    key = mix(key)
    order = np.lexsort((key, doc))
    key, doc = key[order], doc[order]
    new = np.append(True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]))[:len(key)]
    if by_count:
        start, length = run_ends(new)
        copy = np.arange(len(key)) - np.repeat(start, length)
        key = np.where(copy > 0, mix(key + copy.astype(np.uint64)), key)
        order = np.lexsort((key, doc))
        key = key[order]
    else:
        key, doc = key[new], doc[new]
    return key, np.searchsorted(doc, np.arange(len(number) + 1))


def dart_signatures(key: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Time of the earliest dart at each coordinate, a row for each text that has shingles."""
    size = np.diff(bounds)
    out = np.full((len(size), COORDINATES), np.inf)
    open_, until = np.flatnonzero(size), COORDINATES * (np.log(COORDINATES) + 2) / np.maximum(size, 1)
    while len(open_):
        doc = np.repeat(open_, size[open_])
        unit = key[np.repeat(bounds[open_] - np.cumsum(size[open_]) + size[open_], size[open_]) + np.arange(len(doc))]
        time = np.zeros(len(unit))
        while len(unit):  # the next dart of every unit, as long as it comes in time
            unit = mix(unit + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((unit >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))
            thrown = time < until[doc]
            unit, time, doc = unit[thrown], time[thrown], doc[thrown]
            np.minimum.at(out, (doc, (mix(unit) % np.uint64(COORDINATES)).astype(np.int64)), time)
        open_ = open_[np.isinf(out[open_]).any(1)]
        until = until * 2
    return out


def _shingles(by_count: bool):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            key, bounds = elements(batch.column("text"), by_count)
            yield pa.record_batch({"first": batch.column("doc_id"), "shingles": pa.array([key[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())})

    return of


def _compare_blocks(similarity: float):
    """Links between the classes of each block; signatures of similar texts fall below the bar about once in a million pairs."""
    bar = COORDINATES * similarity - 5 * np.sqrt(COORDINATES * similarity * (1 - similarity))

    def columns(side: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        rows = side.values
        sketch = np.frombuffer(b"".join(rows.field("sketch").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        return (rows.field("first").to_numpy(), rows.field("class").to_numpy(), sketch,
                [np.frombuffer(x, np.uint64) for x in rows.field("shingles").to_pylist()])

    def links(asks: pa.ListScalar, answers: pa.ListScalar) -> Iterator[tuple[int, int]]:
        docs, classes, sketches, shingles = columns(answers)
        size = np.array([len(x) for x in shingles])
        for doc, own, sketch, mine in zip(*columns(asks)):
            alike = np.flatnonzero(((sketches == sketch).sum(1) >= bar) & (classes != own))
            if len(alike):
                theirs = np.concatenate([shingles[j] for j in alike])
                there = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
                both = np.add.reduceat(there, np.cumsum(size[alike]) - size[alike], dtype=np.int64)
                near = alike[both >= similarity * (len(mine) + size[alike] - both)]
                _, one = np.unique(classes[near], return_index=True)
                yield from ((int(doc), int(other)) for other in docs[near[one]])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [link for asks, answers in zip(batch.column("asks"), batch.column("answers")) for link in links(asks, answers)]
            yield pa.record_batch({"src": pa.array([a for a, _ in found], pa.int64()), "dst": pa.array([b for _, b in found], pa.int64())})

    return compare


def _signer(by_count: bool):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            key, bounds = elements(batch.column("text"), by_count)
            signature = dart_signatures(key, bounds).view(np.uint64)
            sketch = mix(signature).astype(np.uint8)
            times = signature.reshape(-1, BANDS, ROWS)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), times.shape[:2])
            for row in range(ROWS):
                bands = mix(bands * np.uint64(0xA24BAED4963EE407) + times[:, :, row])
            full = np.diff(bounds) > 0
            sums = [np.diff(np.concatenate([[np.uint64(0)], np.cumsum(mix(key ^ np.uint64(seed)))])[bounds]).view(np.int64) for seed in (1, 2)]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1) * BANDS, pa.int32()), pa.array(bands.ravel().view(np.int64)),
                                             mask=pa.array(~full))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "same_a": pa.array(sums[0], mask=~full),
                                   "same_b": pa.array(sums[1], mask=~full), "bands": lists,
                                   "sketch": pa.array([row.tobytes() for row in sketch], pa.binary()),
                                   "size": pa.array(np.diff(bounds), pa.int64())})

    return sign
