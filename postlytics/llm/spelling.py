"""Spelling variants of words, found through grams of variable length.

Two words are near if one edit, an inserted, deleted or replaced character,
turns one into the other. Words that are near share grams, but grams of one
fixed length are either too common or too long to survive an edit. So their
length varies:

* A word with an end mark is written as a ring. From each place, a gram goes on
  until few other words have it. A dictionary of the grams that are still too
  frequent decides where to go on, so no gram's list of words is long.
* On a ring, what an edit leaves is one unbroken stretch. An edit affects only
  the grams that reach over its place; all others appear in both words.
* Lists of a word's grams are merged until no edit can affect all grams taken.
  Every near word is then on one of these lists, and comparing the words
  confirms it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.fields import bit_field, in_field
from postlytics.llm.tables import stored
from postlytics.llm.words import SliceHasher, chunks

MIN_LENGTH = 7
MIN_COUNT = 2
# How many times as frequent as a word its form must be.
RATIO = 10
# Every so many-th word of a text loses a character, by the checksum of its document and the word.
MISTYPED = 31

_RUNS = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {c: c + 32 for c in range(65, 91)}
_END = "$"
# A gram that more places have than this is made longer. Lengths to try before a gram goes around the ring.
_FREQUENT = 24
_LENGTHS = (5, 7, 9, 12, 18, 40)
# Longer words are looked up by their halves.
_LONG = 60
# A chain of forms multiplies counts by RATIO at each step, so 64-bit counts allow 18 steps; this many doublings cover 32.
_DOUBLINGS = 5


def count_words(docs: DataFrame, mistyped: int = MISTYPED) -> DataFrame:
    """How often each word occurs: word and n.

    ``docs`` needs ``doc_id`` and ``text``. Words are runs of letters, with A-Z
    in lower case. To have misspellings that are known, one of ``mistyped`` words
    of each document loses a character; 0 leaves all as they are. Null and
    empty texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            n: Counter[str] = Counter()
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = Counter(_RUNS.findall((text or "").translate(_LOWER)))
                if mistyped:
                    seed = zlib.crc32(f"{doc}:".encode())
                    for word in [word for word in words if not zlib.crc32(word.encode(), seed) % mistyped]:
                        at = zlib.crc32(word.encode(), seed) % len(word)
                        n[word[:at] + word[at + 1:]] += words.pop(word)
                n.update(words)
            n.pop("", None)
            yield pa.record_batch({"word": pa.array(n.keys(), pa.string()), "n": pa.array(n.values(), pa.int64())})

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def spelling_variants(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """The usual form of each word.

    ``counts`` needs ``word`` (unique, not null, without ``$``) and ``n``; other
    columns are ignored. A word's form is the most frequent word near it (of
    equals, the first in code-point order), if that is at least ``ratio`` times
    as frequent. Returns word, form, root (the end of the chain of forms, or
    the word itself), n, n_near (how many words are near) and form_n. Words
    without a form have null there. No words give no rows.
    """
    words = stored(counts.select("word", "n"), "words")
    near = near_words(words)
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    found = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    usual = F.col("form_n").cast("decimal(20,0)") >= F.col("n").cast("decimal(20,0)") * ratio
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                F.when(usual, F.col("best.form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")), "word-forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for i in range(_DOUBLINGS):
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"word-roots-{i}")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, from both sides: word, near and near_n."""
    dictionary: list[tuple[int, object]] = []
    for length in _LENGTHS:
        open_ = words.select("word").mapInArrow(_open_grams(dictionary, length), "gram long")
        frequent = open_.groupBy("gram").agg(F.count(F.lit(1)).alias("places")).where(F.col("places") > _FREQUENT)
        dictionary.append((length, words.sparkSession.sparkContext.broadcast(bit_field(frequent, "gram"))))
    grams = stored(words.select("word", "n").mapInArrow(_grams(dictionary), "gram long, word string, n long, asks boolean"), "grams")
    lists = grams.select("gram", F.col("word").alias("near"), F.col("n").alias("near_n"))
    # A word looks for words of its length and of one character less; of the former, one side is enough.
    more = F.char_length("word") - F.char_length("near")
    close = ((more == 1) | (more == 0) & (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1)
    pairs = grams.where("asks").select("gram", "word", "n").join(lists, "gram").where(close).select("word", "near", "n", "near_n").distinct()
    other = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.explode(F.array(F.struct("word", "near", "near_n"), other)).alias("pair")).select("pair.*")


class _Rings:
    """Rings of words, each written twice in a row so that every gram is a slice."""

    def __init__(self, words: list[str]):
        self.size = np.array([len(word) + 1 for word in words])
        self.hasher = SliceHasher(np.frombuffer("".join((word + _END) * 2 for word in words).encode("utf-32-le"), np.uint8))
        self.word = np.repeat(np.arange(len(words)), self.size)
        self.at = np.arange(len(self.word)) - np.repeat(np.cumsum(self.size) - self.size, self.size)
        self.first = 2 * (np.cumsum(self.size) - self.size)

    def gram(self, place: np.ndarray, length) -> np.ndarray:
        start = self.first[self.word[place]] + self.at[place]
        return self.hasher(4 * start, 4 * (start + length))

    def settle(self, dictionary: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Gram and length at each place, and the places whose grams are all frequent. A gram leaves out one place of the ring at least."""
        gram, length = np.zeros(len(self.at), np.uint64), np.zeros(len(self.at), np.int64)
        open_ = np.arange(len(self.at))
        for size, frequent in dictionary:
            fits = open_[self.size[self.word[open_]] > size]
            found = self.gram(fits, size)
            rare = ~in_field(frequent.value, found)
            gram[fits[rare]], length[fits[rare]] = found[rare], size
            open_ = open_[length[open_] == 0]
        return gram, length, open_


def _open_grams(dictionary: list, length: int):
    """Grams of the next length at all places where shorter ones are frequent."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rings = _Rings([word for word in batch.column("word").to_pylist() if len(word) <= _LONG])
            *_, open_ = rings.settle(dictionary)
            yield pa.record_batch({"gram": rings.gram(open_[rings.size[rings.word[open_]] > length], length).view(np.int64)})

    return find


def _grams(dictionary: list):
    """Every word on the list of each of its grams; ``asks`` marks the lists to merge for the word."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            short = np.flatnonzero([len(word) <= _LONG for word in words])
            rings = _Rings([words[i] for i in short])
            gram, length, around = rings.settle(dictionary)
            # What is still frequent goes around the ring, up to its last place; words that share that are near. Words with
            # one character more look for the whole ring.
            size = rings.size[rings.word[around]]
            gram[around], length[around] = rings.gram(around, size - 1), size - 1
            asks = np.zeros(len(gram), bool)
            first = np.cumsum(rings.size) - rings.size
            for start, size, own in zip(first.tolist(), rings.size.tolist(), np.split(length, first[1:])):
                asks[[start + at for at in merged(own.tolist(), size)]] = True
            row = short[rings.word]
            long_row, long_gram, long_asks = _halves(words)
            row = np.concatenate([row, row[around], long_row])
            yield pa.record_batch({
                "gram": np.concatenate([gram, rings.gram(around, rings.size[rings.word[around]]), long_gram]).view(np.int64),
                "word": batch.column("word").take(pa.array(row)), "n": batch.column("n").take(pa.array(row)),
                "asks": np.concatenate([asks, np.zeros(len(around), bool), long_asks])})

    return find


def merged(length: list[int], size: int) -> list[int]:
    """Places of the grams to merge, so that no edit of the ring affects them all."""
    step = -(-size // 3)
    common, taken = (1 << size) - 1, []
    for at in (at for first in range(step) for at in range(first, size, step)):
        reach = ((1 << length[at]) - 1) << at
        left = common & (reach | reach >> size)
        if left != common:
            taken.append(at)
            common = left
        if not common:
            break
    return taken


def _halves(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Long words by what an edit in their other half leaves; also as words with one character more look for it."""
    rows = [(i, side, half, size == len(word) and len(word) > _LONG)
            for i, word in enumerate(words) if len(word) >= _LONG
            for size in (len(word), len(word) + 1)
            for side, half in (("<", word[:size // 2]), (">", word[len(word) - (size - size // 2):]))]
    gram = [int.from_bytes(blake2b((side + half).encode(), digest_size=8).digest(), "little") for _, side, half, _ in rows]
    return np.array([r[0] for r in rows], np.int64), np.array(gram, np.uint64), np.array([r[3] for r in rows], bool)
