"""Removal of passages that repeat across or within documents.

A passage repeats when a window of consecutive words also starts earlier in
the corpus. To find equal windows without shuffling each of them, consecutive
windows are packed together (super-k-mers): every window has a minimiser, the
smallest hash among its short word groups, and neighbouring windows mostly
share it. One packed string per run of windows with the same minimiser goes to
that minimiser's bucket. Equal windows have equal minimisers, so they meet in
one bucket, where sorting the windows shows which of them came first.

Even load: word groups that are common in the corpus rank last as minimisers,
so that a frequent line does not draw the windows around it into one bucket.
Windows inside a frequent passage give the same packed string in every copy;
each task sends such a string once and settles its later copies itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.words import SliceHasher, Words, chunks, covered, ranges, run_ends, text_bytes

WINDOW = 20
GROUP = 4
# A word group holding more than this share of all groups ranks last; at most 1/share groups can.
COMMON_SHARE = 1 / 20_000
BUCKET_BYTES = 8 << 20
_TOP = np.uint64(1 << 63)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without the words of windows that occur earlier in the corpus.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.
    Words are runs of non-blank characters. Returns doc_id, text (the kept
    words joined by single spaces), n_words and n_removed. A null or empty
    text has no words and gives an empty text; documents shorter than the
    window are kept whole.
    """
    docs = docs.select("doc_id", "text")
    size, common = _common_groups(docs, window)
    buckets = max(1, -(-3 * size // BUCKET_BYTES))
    packed = docs.mapInArrow(_packer(window, buckets, common), "bucket long, packed binary")
    runs = packed.groupBy("bucket").applyInArrow(_finder(window), "doc_id long, start int, length int")
    per_doc = runs.groupBy("doc_id").agg(
        F.collect_list(F.shiftleft(F.col("start").cast("long"), 32) + F.col("length")).alias("runs"))
    joined = docs.join(per_doc.hint("shuffle_hash"), "doc_id", "left")
    return joined.mapInArrow(_cutter(window), "doc_id long, text string, n_words long, n_removed long")


def _common_groups(docs: DataFrame, window: int) -> tuple[int, np.ndarray]:
    """Bytes of text, and the word groups too common to be minimisers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = Words(batch.column("text"))
            groups = np.sort(_group_hashes(words.key))
            starts, lengths = run_ends(np.append(True, groups[1:] != groups[:-1])[:len(groups)])
            often = lengths >= max(4, len(groups) * COMMON_SHARE / 2)
            yield pa.record_batch({
                "group": np.append(groups[starts[often]].view(np.int64), 0),
                "n": np.append(lengths[often], len(groups)),
                "bytes": np.append(np.zeros(often.sum(), np.int64), len(words.data)),
            })

    counted = (docs.select("text").mapInArrow(count, "group long, n long, bytes long")
               .groupBy("group", (F.col("bytes") > 0).alias("is_total"))
               .agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))
               .where(F.col("is_total") | (F.col("n") >= 32)))
    # Few rows are left: one total, and groups that alone fill a fixed share of some chunk.
    total = counted.where("is_total").first()
    if total is None:
        return 0, np.zeros(0, np.uint64)
    common = counted.where(~F.col("is_total") & (F.col("n") >= total["n"] * COMMON_SHARE)).select("group").toPandas()
    return int(total["bytes"]), np.sort(common["group"].to_numpy(np.int64).view(np.uint64))


def _group_hashes(keys: np.ndarray) -> np.ndarray:
    """Hash of every ``GROUP`` consecutive words."""
    n = max(0, len(keys) - GROUP + 1)
    out = np.zeros(n, np.uint64)
    for i in range(GROUP):
        out = out * np.uint64(0xA24BAED4963EE407) + keys[i:i + n]
    return (out ^ (out >> np.uint64(31))) >> np.uint64(1)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:len(x) - (width - span)], x[width - span:]) if width > span else x


def _normalised(texts: pa.Array) -> tuple[np.ndarray, Words]:
    """Texts with single spaces between words, as bytes, and their words."""
    words = Words(texts, keys=False)
    keep = words.data != 0
    keep[words.end[words.end < len(keep)]] = True
    # Texts that touch have no blank between them to keep; their words are still apart by position.
    raw, _ = text_bytes(texts)
    places = np.cumsum(keep) - keep
    data = np.where(words.data == 0, np.uint8(32), raw)[keep]
    last = words.end - 1
    words.start, words.end = places[words.start], places[last] + 1 if len(last) else last
    return data, words


def _packer(window: int, buckets: int, common: np.ndarray):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            data, words = _normalised(batch.column("text"))
            n = len(words) - window + 1
            if n <= 0:
                continue
            hasher = SliceHasher(data)
            groups = _group_hashes(hasher(words.start, words.end))
            if len(common):
                at = np.minimum(np.searchsorted(common, groups), len(common) - 1)
                groups |= np.where(common[at] == groups, _TOP, np.uint64(0))
            lowest = _sliding_min(groups, window - GROUP + 1)[:n]
            doc = words.doc
            whole = doc[:n] == doc[window - 1:]
            at = np.flatnonzero(whole)
            if not len(at):
                continue
            new = np.ones(len(at), bool)
            new[1:] = (lowest[at[1:]] != lowest[at[:-1]]) | (np.diff(at) != 1) | (doc[at[1:]] != doc[at[:-1]])
            first, length = run_ends(new)
            begin = at[first]
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            run_doc = ids[doc[begin]]
            run_start = (begin - words.offsets[doc[begin]]).astype(np.int32)
            a, b = words.start[begin], words.end[begin + length + window - 2]
            bucket = ((lowest[begin] & ~_TOP) % np.uint64(buckets)).astype(np.int64)
            yield _packed(data.tobytes(), hasher(a, b), bucket, run_doc, run_start, length.astype(np.int32), a, b)

    return pack


def _packed(text: bytes, key, bucket, doc, start, length, a, b) -> pa.RecordBatch:
    """One row per bucket with its packed strings; repeated strings are settled here, except the first."""
    order = np.lexsort((start, doc, key))
    same = np.zeros(len(order), bool)
    same[1:] = key[order[1:]] == key[order[:-1]]
    head = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    later = np.flatnonzero(same)
    if len(later):
        one, other = order[later], head[later]
        equal = [text[p:q] == text[r:s] for p, q, r, s in
                 zip(a[one].tolist(), b[one].tolist(), a[other].tolist(), b[other].tolist())]
        settled = one[np.array(equal) & _elsewhere(doc, start, one, other)]
    else:
        settled = later
    send = np.ones(len(order), bool)
    send[settled] = False
    out_bucket, out = [], []
    if len(settled):
        # A key of its own, below zero, takes settled runs through the shuffle to any one task.
        out_bucket.append(-1 - (int(doc[settled[0]]) * 31 + int(start[settled[0]])) % (1 << 40))
        out.append(_row(doc[settled], start[settled], length[settled], b""))
    kept = np.flatnonzero(send)
    kept = kept[np.argsort(bucket[kept], kind="stable")]
    firsts, sizes = run_ends(np.append(True, np.diff(bucket[kept]) != 0)[:len(kept)])
    for i, n in zip(firsts.tolist(), sizes.tolist()):
        these = kept[i:i + n]
        strings = b"\n".join([text[p:q] for p, q in zip(a[these].tolist(), b[these].tolist())])
        out_bucket.append(int(bucket[these[0]]))
        out.append(_row(doc[these], start[these], length[these], strings))
    return pa.record_batch({"bucket": pa.array(out_bucket, pa.int64()), "packed": pa.array(out, pa.binary())})


def _row(doc, start, length, strings: bytes) -> bytes:
    head = np.array([len(doc), len(strings)]).tobytes() + doc.tobytes() + start.tobytes() + length.tobytes()
    return head + (pa.compress(strings, codec="zstd", asbytes=True) if strings else b"")


def _elsewhere(doc, start, one, other) -> np.ndarray:
    """Whether two places differ: a document row given twice does not repeat itself."""
    return (doc[one] != doc[other]) | (start[one] != start[other])


def _unpacked(row: bytes):
    n, size = np.frombuffer(row, np.int64, 2).tolist()
    doc = np.frombuffer(row, np.int64, n, 16)
    start = np.frombuffer(row, np.int32, n, 16 + 8 * n)
    length = np.frombuffer(row, np.int32, n, 16 + 12 * n)
    rest = row[16 + 16 * n:]
    return doc, start, length, pa.decompress(rest, size, codec="zstd", asbytes=True) if size else b""


def _finder(window: int):
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("length", pa.int32())])

    def find(table: pa.Table) -> pa.Table:
        parts = [_unpacked(x) for x in table.column("packed").to_pylist()]
        doc, start, length = (np.concatenate([p[i] for p in parts]) for i in range(3))
        if table.column("bucket")[0].as_py() < 0:
            return pa.table([doc, start, length], schema=schema)
        text = b"\n".join([p[3] for p in parts])
        del parts
        data = np.frombuffer(text, np.uint8)
        breaks = np.flatnonzero((data == 32) | (data == 10))
        word_start = np.concatenate([[0], breaks + 1])
        word_end = np.append(breaks, len(data))
        first_word = np.concatenate([[0], np.cumsum(length + window - 1)[:-1]])
        order = np.lexsort((start, doc))
        doc, start, length, first_word = doc[order], start[order], length[order], first_word[order]
        at = ranges(first_word, length)
        run = np.repeat(np.arange(len(length)), length)
        a, b = word_start[at], word_end[at + window - 1]
        place = ranges(start.astype(np.int64), length)
        later = _repeats(text, SliceHasher(data)(a, b), a, b, doc[run], place)
        hit = np.flatnonzero(later)
        new = np.ones(len(hit), bool)
        new[1:] = (np.diff(hit) != 1) | (run[hit[1:]] != run[hit[:-1]])
        head, size = run_ends(new)
        return pa.table([doc[run[hit[head]]], place[hit[head]].astype(np.int32), size.astype(np.int32)], schema=schema)

    return find


def _repeats(text: bytes, key, a, b, doc, place) -> np.ndarray:
    """Which slices equal an earlier one. Hashes sort them; comparing the bytes decides."""
    order = np.argsort(key, kind="stable")
    same = np.zeros(len(order), bool)
    same[1:] = key[order[1:]] == key[order[:-1]]
    head = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    later = np.flatnonzero(same)
    one, other = order[later], head[later]
    out = np.zeros(len(order), bool)
    equal = np.array([text[p:q] == text[r:s] for p, q, r, s in
                      zip(a[one].tolist(), b[one].tolist(), a[other].tolist(), b[other].tolist())], bool)
    out[one] = equal & _elsewhere(doc, place, one, other)
    if not equal.all():  # different slices under one hash: settle these few by their bytes
        clash = np.isin(key, key[one[~equal]])
        seen: set[bytes] = set()
        for i in np.flatnonzero(clash).tolist():
            piece = text[a[i]:b[i]]
            out[i] = piece in seen
            seen.add(piece)
    return out


def _cutter(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts, counts, removed = [], [], []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                if runs.is_valid:
                    packed = runs.values.to_numpy(zero_copy_only=False)
                    gone = covered(packed >> 32, (packed & 0xFFFFFFFF) + window - 1, len(words))
                    words = [w for w, x in zip(words, gone.tolist()) if not x]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": texts,
                                   "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    return cut
