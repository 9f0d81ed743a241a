"""Phrases whose words belong together, counted by stripes.

A stripe belongs to a prefix, a sequence of words, and counts the words that
follow it. All that the mining needs comes from these stripes:

* An entry is the count of the prefix extended by one word. The stripe of the
  empty prefix therefore holds the counts of single words, and each entry is
  the total of the next longer prefix.
* The largest entry of a stripe tells whether a phrase hardly occurs without
  one particular next word; the same entries, seen by their last words, tell
  it for the word before.

Stripes are made for prefixes of no word first, then of one word, two and so
on. A phrase can only be frequent if both its parts without the last and
without the first word are, so each pass leaves out all others. A bit field of
bounded size tells the tasks which parts are frequent. It never misses one; where
it errs, a rare phrase is counted in vain and dropped afterwards.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.llm.fields import bit_field, in_field
from postlytics.llm.tables import stored
from postlytics.llm.words import chunks, hash_slices, mix, run_ends, slices, text_bytes

LONGEST = 4
MIN_COUNT = 30
# A phrase is part of a longer one if that has at least this share of its occurrences, in percent.
SUBSUMED = 80
SCALE = 2_000_000
TOP = 2000
NO_LANGUAGE = "und"

_CHUNK = 8 << 20
# Stripes of the empty prefix and of prefixes with this share of all words are long, so they are cut by their next words.
_LONG_STRIPE = 1 / 2000
_PARTS = 64
# The next words stand in one string with blanks between them, their counts (32 bits each) side by side.
_STRIPES = "lang string, prefix string, part int, next string, n binary"
_ENTRIES = "lang string, prefix string, next string, n long"
# What bytes are: part of a word (0), blank (1) or end of a piece (2).
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[list(b".,;:!?\x0a\x0b\x0c\x0d")] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The strongest phrases of each language.

    ``docs`` needs ``lang`` and ``text``; other columns are ignored. Texts are
    lower-cased in A-Z and cut into pieces at ``.,;:!?`` and line breaks, and
    these into words at blanks. A phrase has 2 to ``longest`` words of one piece and
    occurs ``min_count`` times or more, overlaps included. Its score
    is floor(2000000 a / (l + r)): a counts the phrase, l and r the two parts of
    the cut that gives the lowest score (of equal ones, the first). Phrases
    that mostly occur inside one longer phrase are left out.

    Returns the first ``top`` of each language by score, then by a, then in
    byte order: lang, rank, phrase, a, l, r, n (all words of the language) and
    score. A null language is ``und``. Null and empty texts have no words;
    repeated rows count each time; no documents give no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    levels = [stored(stripe_entries(docs, 1, None, min_count), "phrases-1")]
    words = levels[0].where("next = ''").agg(F.sum("n")).first()[0] or 0
    for size in range(2, longest + 1):
        long = F.col("n") >= words * _LONG_STRIPE
        known = docs.sparkSession.sparkContext.broadcast([_phrase_field(phrases, size - 1) for phrases in (levels[-1], levels[-1].where(long))])
        levels.append(stored(stripe_entries(docs, size, known, min_count), f"phrases-{size}"))
    totals = levels[0].where("next = ''").select("lang", F.col("n").alias("words"))
    levels[0] = levels[0].where("next != ''")
    counts = reduce(DataFrame.union, (_phrases(level, i + 1) for i, level in enumerate(levels)))
    scored = _strongest_cuts(counts).join(_longer(counts), ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * SUBSUMED))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")


def stripe_entries(docs: DataFrame, size: int, known, min_count: int) -> DataFrame:
    """Entries of at least ``min_count`` of all stripes whose prefix has ``size - 1`` words.

    With the empty prefix, the entry of the empty word counts all words of
    the language and is kept in any case.
    """
    stripes = docs.mapInArrow(_count_stripes(size, known), _STRIPES)
    key = ["lang", "prefix", "part"]
    return stripes.repartition(*key).sortWithinPartitions(*key).mapInArrow(_merge_stripes(min_count), _ENTRIES)


def _phrases(level: DataFrame, size: int) -> DataFrame:
    return level.select("lang", (F.col("next") if size == 1 else F.concat_ws(" ", "prefix", "next")).alias("phrase"),
                        F.col("n").alias("a"), F.lit(size).alias("size"))


def _part(phrase: str, start, length) -> F.Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def _longer(counts: DataFrame) -> DataFrame:
    """How often each phrase occurs inside the most frequent phrase that is one word longer.

    Still longer ones can't be more frequent than that, so they need no look.
    """
    inner = F.explode(F.array(_part("phrase", 1, F.col("size") - 1), _part("phrase", 2, F.col("size") - 1)))
    return counts.where("size > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))


def _strongest_cuts(counts: DataFrame) -> DataFrame:
    """Each phrase of two words or more with the cut of the lowest score."""
    cuts = counts.where("size > 1").select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": _part("phrase", 1, F.col("k")), "rest": _part("phrase", F.col("k") + 1, F.col("size"))})
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    score = F.expr(f"cast(a as decimal(20,0)) * {SCALE} div (cast(l as decimal(20,0)) + r)")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")


class _Pieces:
    """Words of texts, written with one space after each, and which of them stand in one piece."""

    def __init__(self, raw: np.ndarray):
        kind = _KIND[raw]
        inside = np.zeros(len(raw) + 1, bool)
        inside[1:] = kind == 0
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        # Buffers end with a line break, so every word has an end.
        self.at, end = edges[::2], edges[1::2]
        self.piece = np.searchsorted(np.flatnonzero(kind == 2), self.at)
        keep = inside[1:]
        keep[end] = True
        letters = _LOWER[raw]
        letters[end] = 32
        self.letters = letters[keep]
        size = end - self.at + 1
        self.end = np.cumsum(size) - 1
        self.start = self.end - size + 1

    def hashes(self, seed: np.ndarray, size: int) -> Iterator[np.ndarray]:
        """Hashes of the phrases of 1, 2, ... ``size`` words that begin at each word; ``seed`` tells languages apart."""
        word = hash_slices(self.letters, self.start, self.end)
        phrase = mix(word ^ seed)
        yield phrase
        for more in range(1, size):
            phrase = mix(phrase[:-1] * np.uint64(0xA24BAED4963EE407) + word[more:])
            yield phrase


def _buffers(texts: pa.Array, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts as bytes with a line break after each, in parts of about ``limit`` bytes that end where a piece ends; and the text of each byte's part."""
    raw, bounds = text_bytes(_lines(texts))
    start = 0
    while start < len(raw):
        stop = min(start + limit, len(raw))
        ends = np.flatnonzero(_KIND[raw[start:stop]] == 2)
        if len(ends):
            stop = start + int(ends[-1]) + 1
        else:  # a piece longer than the limit stays whole
            while _KIND[raw[stop - 1]] != 2:
                stop += 1
        yield raw[start:stop], np.maximum(bounds - start, 0)
        start = stop


def _lines(texts: pa.Array) -> pa.Array:
    end, nothing = (pa.scalar(x, pa.large_string()) for x in ("\n", ""))
    return pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), end, nothing)


def _seeds(languages: list[str]) -> np.ndarray:
    return mix(np.array([zlib.crc32(x.encode()) + 1 for x in languages], np.uint64))


def _count_stripes(size: int, known):
    """Stripes of each piece of input: the next words of every prefix of ``size - 1`` words, with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=_CHUNK):
            language = batch.column("lang").dictionary_encode()
            names, code = language.dictionary.to_pylist(), language.indices.to_numpy()
            for raw, bounds in _buffers(batch.column("text"), _CHUNK):
                words = _Pieces(raw)
                if len(words.at) >= size:
                    lang = code[np.searchsorted(bounds, words.at, "right") - 1]
                    yield from stripes(words, lang, names)

    def stripes(words: _Pieces, lang: np.ndarray, names: list[str]) -> Iterator[pa.RecordBatch]:
        *_, shorter, phrase = [None, *words.hashes(_seeds(names)[lang], size)]
        at = np.arange(len(phrase))
        if size > 1:
            frequent, long = known.value
            there = in_field(frequent, shorter)
            at = np.flatnonzero((words.piece[:len(phrase)] == words.piece[size - 1:]) & there[:-1])
            # The part without the first word begins one word later.
            at = at[there[at + 1]]
        found, first, n = np.unique(phrase[at], return_index=True, return_counts=True)
        at = at[first]
        last = at + size - 1
        part = (found % np.uint64(_PARTS)).astype(np.int32)
        prefix = shorter[at] if size > 1 else lang[at].astype(np.uint64)
        if size > 1:
            part[~in_field(long, prefix)] = 0
        order = np.lexsort((part, prefix))
        at, last, part, prefix, n = at[order], last[order], part[order], prefix[order], n[order]
        begin, length = run_ends(np.append(True, (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1]))[:len(at)])
        own = at[begin]
        before = (slices(words.letters, words.start[own], words.end[own + size - 2]) if size > 1 else pa.array([""] * len(own), pa.large_string()))
        # Every word but a stripe's last keeps the blank after it.
        blank = np.ones(len(at), np.int64)
        blank[begin + length - 1] = 0
        offsets = pa.py_buffer((4 * np.append(begin, len(at))).astype(np.int32).tobytes())
        yield pa.record_batch({
            "lang": pa.array(names, pa.string()).take(pa.array(lang[own])), "prefix": before.cast(pa.string()), "part": part[begin],
            "next": slices(words.letters, words.start[last], words.end[last] + blank, begin).cast(pa.string()),
            "n": pa.Array.from_buffers(pa.binary(), len(own), [None, offsets, pa.py_buffer(n.astype(np.int32).tobytes())])})
        if size == 1:
            total = np.bincount(lang, minlength=len(names))
            yield pa.record_batch({"lang": pa.array(names, pa.string()), "prefix": pa.array([""] * len(names)), "part": pa.array([-1] * len(names), pa.int32()),
                                   "next": pa.array([""] * len(names)), "n": pa.array([np.int32(x).tobytes() for x in total], pa.binary())})

    return count


def _merge_stripes(min_count: int):
    """Adds up stripes of the same prefix and part, which arrive one after another."""
    key = ["lang", "prefix", "part"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            following = pc.split_pattern(batch.column("next"), " ")
            row, counts = pc.list_parent_indices(following), np.frombuffer(text_bytes(batch.column("n"))[0], np.int32)
            entries = pa.table([*(batch.column(k).take(row) for k in key), following.flatten(), pa.array(counts, pa.int64())], [*key, "next", "n"])
            entries = added(entries if held is None else pa.concat_tables([held, entries]))
            last = reduce(pc.and_, (pc.equal(entries[k], batch.column(k)[-1]) for k in key))
            held = entries.filter(last)
            yield from frequent(entries.filter(pc.invert(last)))
        if held is not None:
            yield from frequent(held)

    def added(entries: pa.Table) -> pa.Table:
        return entries.group_by([*key, "next"]).aggregate([("n", "sum")]).rename_columns([*key, "next", "n"])

    def frequent(entries: pa.Table) -> Iterator[pa.RecordBatch]:
        kept = pc.or_(pc.greater_equal(entries["n"], min_count), pc.and_(pc.equal(entries["part"], -1), pc.greater(entries["n"], 0)))
        yield from entries.filter(kept).select(["lang", "prefix", "next", "n"]).to_batches()

    return merge


def _phrase_field(level: DataFrame, size: int) -> np.ndarray:
    """The bit field of all phrases of a level, which have ``size`` words."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").dictionary_encode()
            raw, _ = text_bytes(_lines(batch.column("phrase")))
            if len(raw):
                *_, phrase = _Pieces(raw).hashes(np.repeat(_seeds(names.dictionary.to_pylist())[names.indices.to_numpy()], size), size)
                yield pa.record_batch({"hash": phrase[::size].view(np.int64)})

    phrases = _phrases(level.where("next != ''"), size).select("lang", "phrase")
    return bit_field(phrases.mapInArrow(hashes, "hash long"), "hash")
