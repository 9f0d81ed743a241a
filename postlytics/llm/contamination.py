"""Passages of benchmark items inside training documents.

The items' windows of consecutive words are the patterns of a Wu-Manber
search. Words, not bytes, are its symbols: in ordinary prose every short group
of letters occurs somewhere in the patterns, while most groups of three words
occur in none, so the search can jump ahead by almost a whole window.

* The shift table says, for the group of words that ends at a position, how
  far the search may move on without missing a pattern.
* Where it may not move, the patterns ending in the same group are looked up
  by the group's hash and compared with the text in full.

Positions of many text pieces advance together, as arrays.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.words import Words, byte_table, chunks, covered, mix, ranges

WINDOW = 13
# Item text that is searched for at once; more items are searched for in further steps of the same pass.
BLOCK_BYTES = 32 << 20
# Words are runs of digits, letters and anything outside ASCII.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
LETTERS = byte_table(SEPARATORS, fold_case=True)
_PIECE = 256
_SLOTS = 1 << 20


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which words of each document lie in a passage of a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and
    ``text``; other columns are ignored. A passage is ``window`` consecutive
    words of an item, or all words of a shorter one; case is ignored in A-Z.
    Returns doc_id, n_words, n_hit (words in passages) and items (sorted ids,
    as text, of the items with passages in the document; a null id is left
    out). Null and empty texts have no words. Repeated items count once,
    repeated documents give a row each.
    """
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    context = docs.sparkSession.sparkContext
    blocks = _blocks(items.select(F.col("item_id").cast("string"), "text").dropDuplicates(), window)
    block = next(blocks)
    while block is not None:
        after = next(blocks, None)
        found = found.mapInArrow(_searcher(context.broadcast(block), keep_text=after is not None), found.schema)
        block = after
    return found.select("doc_id", "n_words", F.size(F.array_distinct("hits")).cast("long").alias("n_hit"),
                        F.array_sort(F.array_distinct("items")).alias("items"))


def is_contaminated(n_hit, n_words):
    """A document is contaminated if a twentieth of its words or more lie in benchmark passages."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def _blocks(items: DataFrame, window: int) -> Iterator[list]:
    """Search tables for the items, in blocks of bounded size; at least one, which may be empty."""
    ids, texts, size, made = [], [], 0, False
    for row in items.toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"] or "")
        size += len(texts[-1])
        if size >= BLOCK_BYTES:
            yield patterns(ids, texts, window)
            ids, texts, size, made = [], [], 0, True
    if ids or not made:
        yield patterns(ids, texts, window)


class Patterns:
    """Windows of one length with their shift table and suffix groups."""

    def __init__(self, windows: np.ndarray, owners: list[list[str]]):
        self.length = windows.shape[1]
        self.group = min(3, self.length)
        suffix = _groups(windows[:, -self.group:].ravel(), self.group)[::self.group]
        order = np.argsort(suffix, kind="stable")
        self.suffix, self.windows, self.owners = suffix[order], windows[order], [owners[i] for i in order]
        self.shift = np.full(_SLOTS, self.length - self.group + 1, np.uint8 if self.length < 250 else np.int32)
        for end in range(self.group, self.length + 1):  # later groups allow smaller shifts and overwrite
            here = _groups(np.ascontiguousarray(windows[:, end - self.group:end]).ravel(), self.group)[::self.group]
            self.shift[here % np.uint64(_SLOTS)] = self.length - end


def patterns(ids: list, texts: list[str], window: int) -> list[Patterns]:
    words = Words(pa.array(texts, pa.string()), LETTERS)
    by_length = defaultdict(lambda: defaultdict(list))
    for i, (a, b) in enumerate(zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist())):
        length = min(window, b - a)
        for at in range(a, b - length + 1 if length else a):
            owners = by_length[length][words.key[at:at + length].tobytes()]
            if ids[i] is not None and (not owners or owners[-1] != ids[i]):
                owners.append(ids[i])
    return [Patterns(np.frombuffer(b"".join(found), np.uint64).reshape(-1, length), list(found.values()))
            for length, found in sorted(by_length.items())]


def _groups(keys: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words."""
    n = max(0, len(keys) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(0xA24BAED4963EE407) + keys[i:i + n]
    return mix(out)


def search(words: Words, wanted: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """First words of all occurrences, and which pattern each is."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    length, group = wanted.length, wanted.group
    long = np.flatnonzero(words.counts >= length)
    if not len(long):
        return none
    keys = _groups(words.key, group)  # of the group that starts at a word
    shifts = wanted.shift[keys % np.uint64(_SLOTS)]
    # Long documents are searched in several pieces at a time; a piece holds places where a window may end.
    begin, end = words.offsets[long] + length - group, words.offsets[long + 1] - group
    pieces = (end - begin) // _PIECE + 1
    at = np.repeat(begin, pieces) + _PIECE * ranges(np.zeros(len(pieces), np.int64), pieces)
    last = np.minimum(at + _PIECE - 1, np.repeat(end, pieces))
    stops = []
    while len(at):
        move = shifts[at]
        stops.append(at[move == 0])
        at = at + np.maximum(move, 1)
        going = at <= last
        at, last = at[going], last[going]
    stops = np.concatenate(stops)
    low = np.searchsorted(wanted.suffix, keys[stops], "left")
    many = np.searchsorted(wanted.suffix, keys[stops], "right") - low
    place, which = np.repeat(stops, many) - (length - group), ranges(low, many)
    for i in range(length):
        same = words.key[place + i] == wanted.windows[which, i]
        place, which = place[same], which[same]
    return place, which


def _searcher(block, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = Words(batch.column("text"), LETTERS)
            hits = [x or [] for x in batch.column("hits").to_pylist()]
            items = [x or [] for x in batch.column("items").to_pylist()]
            for wanted in block.value:
                place, which = search(words, wanted)
                doc = np.searchsorted(words.offsets, place, "right") - 1
                for d in np.unique(doc).tolist():
                    own = doc == d
                    inside = covered(place[own] - words.offsets[d], np.full(own.sum(), wanted.length), int(words.counts[d]))
                    hits[d] = hits[d] + np.flatnonzero(inside).tolist()
                    items[d] = items[d] + sorted({x for i in np.unique(which[own]).tolist() for x in wanted.owners[i]})
            text = batch.column("text") if keep_text else pa.nulls(batch.num_rows, pa.string())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "text": text, "n_words": pa.array(words.counts, pa.int64()),
                "hits": pa.array(hits, pa.list_(pa.int32())), "items": pa.array(items, pa.list_(pa.string()))})

    return run
